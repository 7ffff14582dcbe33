"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. This bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 128


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    boundaries = find_run_boundaries(values)
    return values[boundaries[:-1]], np.diff(boundaries)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous (start, stop) ranges that exceed ``target_size`` by at most their last item."""
    return pairwise(
        find_run_boundaries(
            lengths_to_offsets(sizes + ROW_OVERHEAD_BYTES)[:-1] // target_size
        ).tolist()
    )


def _text_chunk_ranges(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    yield from split_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
    # Python workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes`` from an array of non-null texts. Individual texts are never split."""
    return (
        texts[start:stop] for start, stop in _text_chunk_ranges(texts, target_bytes)
    )


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield record batch slices with about ``target_bytes`` of data in ``column``, which must be non-null."""
    for batch in batches:
        for start, stop in _text_chunk_ranges(batch[column], target_bytes):
            yield batch.slice(start, stop - start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )
