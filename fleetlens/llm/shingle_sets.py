"""Build the shingle set of each distinct text, ordered by document frequency.

Frequencies are computed over the whole corpus without exploding to one row per shingle. Texts are hash-partitioned into
blocks, one per node of a ``count_network``. Each block sends its distinct shingles through the network, which returns
only those that occur more than once.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetlens.llm.batches import count_unique, lengths_to_offsets, iter_text_slices
from fleetlens.llm.corpus import get_shuffle_partitions
from fleetlens.llm.count_network import (
    MESSAGE_SCHEMA,
    CountNetwork,
    Tally,
    group_by_node,
    get_node_id,
    unpack_messages,
)
from fleetlens.llm.words import split_words

BLOCK_BYTES = 8 << 20

_SETS_SCHEMA = "text_key BINARY, node BIGINT, size BIGINT, shingles ARRAY<BIGINT>, frequencies ARRAY<INT>"


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct shingles in each non-null text.

    A text with fewer than ``shingle_words`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)
    # Zero-pad each text so that the window of a short text does not extend into the next one.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * shingle_words] = word_hashes.take(
        words.codes
    )
    hashes = padded
    for offset in range(1, shingle_words):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 31) * np.uint64(
            0x9E3779B97F4A7C15
        ) + padded[offset:]
    n_words = words.per_text()
    starts = lengths_to_offsets(n_words + shingle_words)[:-1]
    stops = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        count_unique(hashes[start:stop])[0]
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _iter_block_shingle_sets(
    block: pa.Table, shingle_words: int
) -> Iterator[np.ndarray]:
    for chunk in block["text"].chunks:
        for texts in iter_text_slices(chunk):
            yield from hash_shingles(texts, shingle_words)


def _deduplicate_batch_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"text": batch["text"].unique()}) for batch in batches)


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct ``text``, with its ``text_key``, ``node`` id and shingle set ``size``.

    ``shingles`` holds the shingles shared with other texts, rarest first, and ``frequencies`` holds their counts. Both
    are null if the text shares too few shingles to meet the threshold with any other. Counts may be overestimated,
    which adds a little work but never loses a match: the join only needs a consistent shingle order across texts.
    """
    spark = texts.sparkSession
    n_blocks = max(total_bytes // BLOCK_BYTES, spark.sparkContext.defaultParallelism)
    network = CountNetwork.with_at_least(n_blocks, get_shuffle_partitions(spark))

    def count_block_shingles(block: pa.Table) -> pa.Table:
        addresses = network.addresses(
            np.concatenate(list(_iter_block_shingle_sets(block, shingle_words)))
        )
        return network.pack(
            Tally(*count_unique(addresses)), get_node_id(block), network.top
        )

    def build_block_sets(block: pa.Table, replies: pa.Table) -> pa.Table:
        shared_counts = unpack_messages(replies, network.top)
        sizes, shared_shingles, frequencies = [], [], []
        for shingles in _iter_block_shingle_sets(block, shingle_words):
            shared_indices, counts = shared_counts.look_up(network.addresses(shingles))
            can_match = len(shared_indices) >= max(ceil(threshold * len(shingles)), 1)
            rarest_first = np.argsort(counts, kind="stable")
            sizes.append(len(shingles))
            shared_shingles.append(
                shingles[shared_indices[rarest_first]].view(np.int64)
                if can_match
                else None
            )
            frequencies.append(
                counts[rarest_first].astype(np.int32) if can_match else None
            )
        text_keys = [
            hashlib.md5(text.as_buffer(), usedforsecurity=False).digest()
            for text in block["text"]
        ]
        return pa.table(
            {
                "text_key": text_keys,
                "node": (get_node_id(block) << 32) + np.arange(len(block)),
                "size": sizes,
                "shingles": pa.array(shared_shingles, pa.list_(pa.int64())),
                "frequencies": pa.array(frequencies, pa.list_(pa.int32())),
            }
        )

    # Deduplicate per batch before the shuffle and fully after it; calling distinct() first would shuffle the text twice.
    blocks = (
        texts.select("text")
        .mapInArrow(_deduplicate_batch_texts, "text STRING")
        .withColumn("station", pmod(xxhash64("text"), lit(network.n_stations)))
        .transform(network.deliver)
        .distinct()
    )
    replies = network.replies(
        group_by_node(blocks).applyInArrow(count_block_shingles, MESSAGE_SCHEMA),
        network.top,
    )
    return (
        group_by_node(blocks)
        .cogroup(group_by_node(replies))
        .applyInArrow(build_block_sets, _SETS_SCHEMA)
    )
