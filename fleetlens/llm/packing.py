"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Only the histogram of chunk lengths is collected to the driver. The resulting plan reserves numbered slots for each
length, and each chunk is assigned a slot by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from fleetlens.llm.corpus import select_id_and_text, get_shuffle_partitions
from fleetlens.llm.packing_plan import Layout, plan_packing
from fleetlens.llm.tokens import Encoder, load_encoder
from fleetlens.operators.joins import slice_rows
from fleetlens.operators.ordered import count_before, over_groups
from fleetlens.sources.scratch import materialize

CAPACITY = 4096
ENCODE_BYTES = 4 << 20

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "n_places",
    "first_sequence",
    "copies",
    "offset",
]


def _encode_and_chunk(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches, ENCODE_BYTES):
        token_ids, n_tokens = encoder.encode(batch["text"])
        n_chunks = -(-n_tokens // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        lengths = np.minimum(n_tokens[row_indices] - chunk_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, an index ``piece``, a ``start`` offset in the document, a ``length``, and token ``ids``
    as little-endian unsigned 32-bit integers. Every row produces at least one chunk, including rows with null or
    duplicate ids. A null or empty text produces a single chunk containing only ``end_id``.
    """
    chunk_batches = partial(
        _encode_and_chunk,
        encoder=load_encoder(docs.sparkSession, end_id, tokenizer_file),
        capacity=capacity,
    )
    return select_id_and_text(docs).mapInArrow(
        chunk_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _build_placements(layouts: list[Layout]) -> pa.Table:
    """Build a lookup table that maps each layout entry to the range of chunk ranks assigned to it."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    layout.count * copies,
                    first_sequence,
                    copies,
                    offset,
                )
            )
            next_rank[length] += layout.count * copies
            offset += length * copies
        first_sequence += layout.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def pack(
    chunks_df: DataFrame,
    capacity: int = CAPACITY,
    large_share: float = 1 / 3,
    n_groups: int = 256,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence. Both are zero-based and contiguous.

    Chunks longer than ``large_share`` of the capacity are divided into ``n_groups`` equal-count groups and rounded up
    to their group's maximum length. Linear programming finds the best configurations of these few sizes. The actual
    chunks then replace the rounded ones, and small chunks fill the remaining space by best fit.

    ``chunks_df`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and the capacity; other columns are passed
    through. Chunks of equal length are assigned slots in order of ``doc_id`` (nulls first) and ``piece``. Duplicate
    rows each get their own slot, and empty input produces no sequences.
    """
    spark = chunks_df.sparkSession
    tiebreaker = struct(
        xxhash64("*").alias("content"), monotonically_increasing_id().alias("number")
    ).alias("tie")
    keyed_df = materialize(
        chunks_df.select(
            "length", "doc_id", "piece", tiebreaker, struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    # The planner adds a layout only when a length or group is exhausted, so capacity and n_groups bound the table size.
    placements_df = spark.createDataFrame(
        _build_placements(plan_packing(histogram, capacity, large_share, n_groups))
    )
    # Group only the narrow key columns by length. Token ids are joined back on the unique row key to avoid skew.
    rows_per_slice = min(
        sum(histogram.values()) // get_shuffle_partitions(spark) + 1, slice_rows(spark)
    )
    order_cols = ["doc_id", "piece", "tie"]
    ranked_df = over_groups(
        keyed_df.drop("row"),
        ["length"],
        order_cols,
        rows_per_slice=rows_per_slice,
        rank=count_before(),
    )
    assigned_df = ranked_df.join(broadcast(placements_df), "length").where(
        "rank - first_rank BETWEEN 0 AND n_places - 1"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV copies")
    offset = expr("offset + (rank - first_rank) % copies * length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        assigned_df.join(keyed_df.select("tie", "row"), "tie")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids``, keeping its chunks' ``doc_ids`` and ``offsets`` for building masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
