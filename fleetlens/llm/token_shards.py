"""Store a tokenized corpus as a single token stream in Re-Pair compressed shards that support random access.

A store is a directory with the shard files in ``shards`` and a Parquet ``manifest`` of their offsets in the stream.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from fleetlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_by_size,
    find_run_boundaries,
    iter_batch_slices,
)
from fleetlens.llm.corpus import select_id_and_text, get_shuffle_partitions
from fleetlens.llm.shard_file import DOCUMENT_DTYPE, ShardReader, write_shard
from fleetlens.llm.storage import (
    create_file,
    file_name,
    prepare_output_dir,
    open_random_access_file,
)
from fleetlens.llm.tokens import Encoder, load_encoder
from fleetlens.sources.files import get_qualified_uri
from fleetlens.sources.scratch import materialize

# Per-task batch sizes for encoding and decoding. A shard never holds more text than one encoding batch.
ENCODE_BYTES, READ_TOKENS = 16 << 20, 1 << 18


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple]:
    """Group whole documents into similarly sized shards and yield each shard's document metadata and token ids."""
    for batch in iter_batch_slices(batches, ENCODE_BYTES):
        token_ids, lengths = encoder.encode(batch["text"])
        doc_ids = batch["doc_id"]
        offsets = lengths_to_offsets(lengths)
        documents = np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_valid(), lengths], dtype=DOCUMENT_DTYPE
        )
        n_shards = max(round(len(token_ids) / shard_tokens), 1)
        for doc_start, doc_stop in pairwise(
            find_run_boundaries(offsets[:-1] * n_shards // len(token_ids))
        ):
            yield documents[doc_start:doc_stop], token_ids[
                offsets[doc_start] : offsets[doc_stop]
            ]


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, size: int
) -> Iterator[pa.RecordBatch]:
    for shard_index, (documents, token_ids) in enumerate(
        _build_shards(batches, encoder, size)
    ):
        name = file_name(shard_index, "repair")
        with create_file(uri, name) as file:
            write_shard(file, documents, token_ids)
            n_bytes = file.tell()
        entry = {
            "file": name,
            "n_docs": len(documents),
            "n_tokens": len(token_ids),
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist(
            [{"partition": TaskContext.get().partitionId(), **entry}]
        )


def write_token_store(
    docs: DataFrame,
    end_id: int,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    shard_tokens: int = 2_000_000,
) -> str:
    """Tokenize documents in ascending ``doc_id`` order, append ``end_id`` to each, and return the store directory.

    Texts are shuffled once, range-partitioned by id. Each task then encodes and compresses shards of about
    ``shard_tokens`` tokens, which bounds its memory use. Documents never span shards, and every row is stored. Null
    ids sort first, duplicate ids are ordered by text hash, and a null or empty text is encoded as just ``end_id``.
    """
    spark = docs.sparkSession
    folder = prepare_output_dir(spark, output_dir)
    encoder = load_encoder(spark, end_id, tokenizer_file)
    sort_keys = ["doc_id", xxhash64("text")]
    shard_stats = materialize(
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_shards,
                uri=get_qualified_uri(spark, f"{folder}/shards"),
                encoder=encoder,
                size=shard_tokens,
            ),
            "partition BIGINT, file STRING, n_docs BIGINT, n_tokens BIGINT, n_bytes BIGINT",
        )
    )
    # Compute the cumulative sum in two stages so the single-task global window only sees one row per partition.
    partition_offset = F.sum("n_tokens").over(Window.orderBy("partition")) - col(
        "n_tokens"
    )
    partition_totals = shard_stats.groupBy("partition").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("partition").orderBy("file")
    ) - col("n_tokens")
    joined = shard_stats.join(
        partition_totals.select("partition", partition_offset.alias("before")),
        "partition",
    )
    manifest = joined.select(
        "file",
        (col("before") + local_offset).alias("start"),
        "n_tokens",
        "n_docs",
        "n_bytes",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return folder


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def _read(
    batches: Iterator[pa.RecordBatch], uri: str, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        with open_random_access_file(uri, shard["file"]) as file:
            reader = ShardReader(file)
            offsets = lengths_to_offsets(reader.documents["n_tokens"])
            selected = np.flatnonzero(
                (shard["start"] + offsets[1:] > start)
                & (shard["start"] + offsets[:-1] < stop)
            )
            for lo, hi in split_by_size(np.diff(offsets)[selected], READ_TOKENS):
                documents, doc_offsets = (
                    reader.documents[selected[lo:hi]],
                    offsets[selected[lo] : selected[hi - 1] + 2],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": shard["start"] + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "ids": to_binary_array(
                            reader.read(doc_offsets[0], doc_offsets[-1]),
                            doc_offsets - doc_offsets[0],
                        ),
                    }
                )


def read_token_store(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that overlap a token range (all by default), without reading or decompressing the rest.

    Each row has ``doc_id``, ``start``, ``n_tokens``, and ``ids`` packed as little-endian unsigned 32-bit integers.
    """
    return (
        read_manifest(spark, folder)
        .where((col("start") + col("n_tokens") > start) & (col("start") < stop))
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(
            partial(
                _read,
                uri=get_qualified_uri(spark, f"{folder}/shards"),
                start=start,
                stop=stop,
            ),
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )
    )
