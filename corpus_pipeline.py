"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Every stage
except the last preserves the input schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from fleetlens.llm import language, packing
from fleetlens.llm.corpus import configure_small_batches
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.near_duplicates import drop_near_duplicates
from fleetlens.llm.personal_data import RedactionPolicy, sanitise
from fleetlens.llm.secret_scan import HIGH_CONFIDENCE_DETECTORS
from fleetlens.sources.scratch import output_folder, scratch_scope

END_OF_DOCUMENT = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents and drop those where no language reaches a probability of 0.5.

    Null, empty and letterless texts are dropped. A null or incorrect ``lang`` does not cause a row to be dropped.
    Texts are scored without truncation, ties between two languages are kept, and duplicate rows get the same result.
    """
    configure_small_batches(spark)
    return language.filter_by_language_score(docs, language.train(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each cluster of exact or near duplicates.

    Ties on id are broken by text hash. Texts are compared without truncation; null and blank texts are always kept.
    """
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote an item from the ``benchmark`` table anywhere in their text, regardless of its length.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, PII and text that reveals PII, and update ``n_chars`` for modified rows.

    All rows are kept, including duplicates. Texts are scanned without truncation; null and empty texts are unchanged.
    """
    configure_small_batches(spark)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("spans") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return (
        sanitise(docs, RedactionPolicy(masked=HIGH_CONFIDENCE_DETECTORS))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack every row, including duplicates, returning each chunk's token ids, sequence and offset.

    A null or empty text yields only the end-of-document token. A text longer than one sequence yields several chunks.
    """
    configure_small_batches(spark)
    return packing.pack(packing.chunk_documents(docs, END_OF_DOCUMENT))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    output_dir = output_folder(spark, None)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
