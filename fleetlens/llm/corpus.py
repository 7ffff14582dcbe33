"""DataFrame helpers for document tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)

from fleetlens.llm.batches import iter_batch_slices
from fleetlens.llm.words import extract_terms
from fleetlens.operators.joins import lookup_join

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, since each batch occupies both JVM off-heap and Python memory."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def to_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, converting null to an empty string and replacing invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key(text: Column | str = "text") -> Column:
    """Hash the text into a 16-byte join key, to avoid shuffling the text itself."""
    return unhex(md5(text))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_columns``, to avoid column name collisions downstream."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8().alias("text"),
        *extra_columns,
    )


def wrap_input_row(docs: DataFrame) -> DataFrame:
    """Apply ``select_id_and_text``, keeping the original columns in a ``row`` struct. Select ``row.*`` to unwrap it."""
    return select_id_and_text(docs, struct("*").alias("row"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to distinct ``keys`` on ``text_key`` and, if present, ``doc_id``."""
    keyed_df = wrap_input_row(docs).withColumn("text_key", text_key())
    return lookup_join(keyed_df, keys, keys.columns, how, spread_by="doc_id").select(
        "row.*"
    )


def assign_fold(n_folds: int) -> Column:
    """Deterministically assign each document to a fold by the CRC32 of its id. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        terms = extract_terms(batch["text"]).distinct()
        weight_sums = {
            name: terms.per_word(batch[name].to_numpy())
            for name in batch.schema.names[1:]
        }
        yield pa.record_batch({"term": terms.vocabulary, **weight_sums})


def sum_weights_by_term(docs: DataFrame, /, **weights: Column) -> DataFrame:
    """Return one row per ``term``, summing each non-null weight column over the documents that contain the term."""
    weighted_df = docs.select(
        to_valid_utf8().alias("text"),
        *(weight.cast("double").alias(name) for name, weight in weights.items()),
    )
    schema = ", ".join(["term STRING", *(f"{name} DOUBLE" for name in weights)])
    return (
        weighted_df.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
