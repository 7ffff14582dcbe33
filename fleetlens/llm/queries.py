"""Queries that run each operator on the tables in a data directory and flatten the output for easy comparison."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from fleetlens.llm import (
    chat,
    infilling,
    language,
    packing,
    quality,
    token_shards,
    toxicity,
    warc,
)
from fleetlens.llm.batches import iter_text_slices
from fleetlens.llm.corpus import assign_fold
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.near_duplicates import find_similar_groups
from fleetlens.llm.personal_data import PII_DETECTORS, sanitise
from fleetlens.llm.secret_scan import FORMAT_DETECTORS, find_secrets
from fleetlens.llm.spans import Detector
from fleetlens.llm.token_alignment import (
    align_documents,
    count_pairs,
    score_documents,
    format_groups,
)
from fleetlens.sources.scratch import materialize


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _summarise_spans(
    detections: DataFrame, base_detectors: Sequence[Detector]
) -> DataFrame:
    """Return per-kind counts and a digest of the base detectors' spans, plus all spans formatted as a string."""
    kinds = [detector.kind for detector in base_detectors]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spans of secrets in each document."""
    return _summarise_spans(find_secrets(_table(spark, data_dir)), FORMAT_DETECTORS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spans of PII and PII-revealing terms in each document."""
    return _summarise_spans(sanitise(_table(spark, data_dir)), PII_DETECTORS)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each document and benchmark item that it quotes."""
    return find_contamination(
        _table(spark, data_dir), _table(spark, data_dir, "benchmark")
    ).drop("text_key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back and summarise each record."""
    pages = warc.read_pages(spark, warc.write_archive(_table(spark, data_dir, "pages")))
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return pages.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    docs = _table(spark, data_dir)
    held_out = assign_fold(4) == 2
    predictions = language.identify_language(
        docs, language.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and the results of the base and current policies on the stored metrics."""
    results = quality.apply_policy(
        materialize(quality.compute_quality_metrics(_table(spark, data_dir)))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.BASE_POLICY.keeps(col("failed_bits"))).alias("base_failed")
    return results.select(
        "doc_id", *metric_cols, base_failed, "kept", "failed_bits", "policy_version"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and summarise each document."""
    stored = token_shards.read_token_store(
        spark, token_shards.write_token_store(_table(spark, data_dir), end_id=2)
    )
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.85."""
    return find_similar_groups(_table(spark, data_dir), shingle_words=4, threshold=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the documents ``held_out`` from training."""
    docs = _table(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = toxicity.train(
        docs.where(~held_out), _table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return the position of each chunk."""
    chunks = packing.chunk_documents(_table(spark, data_dir), end_id=1)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _compute_chained_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally hash the sorted parts of each conversation, holding one part in memory at a time."""
    parts = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        row = totals | {
            f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist([row]).add_column(
            0, "conv_id", pa.array([conv_id], pa.int64())
        )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, parse them back from the formatted text and loss mask, and summarise each one."""
    parts = chat.format_conversations(turns)
    is_single_part = col("n_turns") == col("total_turns")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("text"),
    }
    single_part, multi_part = (
        chat.parse_formatted_conversations(parts.where(condition)).select(
            col("conv_id").cast("long"),
            "first_turn",
            *(size.cast("long").alias(name) for name, size in sizes.items()),
            array_join(lines, "").alias("turns"),
            col("loss_text").alias("loss"),
        )
        for condition in (is_single_part, ~is_single_part)
    )
    single_part = single_part.select(
        "conv_id",
        *sizes,
        *(sha2(name, 256).alias(f"{name}_sha256") for name in ("turns", "loss")),
    )
    # Partial SHA-256 digests cannot be merged, so the parts of a very long conversation are hashed sequentially.
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return single_part.union(
        sorted_parts.mapInArrow(
            _compute_chained_digests, single_part.schema.toNullable()
        )
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score it by the corpus frequency of its id pairs."""

    @arrow_udf("STRING")
    def hash_groups(groups: pa.Array) -> pa.Array:
        buffers = (
            text.as_buffer()
            for chunk in iter_text_slices(groups)
            for text in format_groups(chunk)
        )
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text.size else "" for text in buffers],
            pa.string(),
        )

    alignment = align_documents(_table(spark, data_dir))
    digests = alignment.table.select(
        "row_id", hash_groups("groups").alias("groups_sha256")
    )
    return (
        score_documents(alignment, count_pairs(alignment))
        .join(digests, "row_id")
        .drop("row_id")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle (FIM) transform to each document, and hash the output and the restored text."""
    output, form = col("output"), col("form")
    sizes = {
        f"{part}_chars": length(infilling.extract_fim_part(part, output, form))
        for part in ("prefix", "middle")
    }
    return infilling.fill_in_middle(_table(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        *(size.cast("long").alias(name) for name, size in sizes.items()),
        sha2(output, 256).alias("output_sha256"),
        sha2(infilling.restore_original_text(output, form), 256).alias(
            "restored_sha256"
        ),
    )
