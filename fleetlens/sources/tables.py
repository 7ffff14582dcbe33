"""Read input tables from ``<data_dir>/<table>.parquet``, falling back to ``.jsonl`` or ``.json`` (file or directory)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetlens.errors import MissingInputError, MissingSettingError
from fleetlens.session import get_choice_setting
from fleetlens.sources import files
from fleetlens.sources.json_files import read_json_table
from fleetlens.sources.schemas import get_input_schema

# How Parquet payloads encode the ``qnwinfo`` modem field: JSON text, a raw reply string, or an array of replies.
QNWINFO_SETTING = "spark.fleetlens.qnwinfo"
_QNWINFO_TYPES = {"reply": "STRING", "replies": "ARRAY<STRING>"}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _find_input_path(
    spark: SparkSession, data_dir: str, table: str, formats: Sequence[str]
) -> str:
    if not data_dir:
        raise MissingSettingError("No input folder was given.")
    file_names = [f"{table}.{extension}" for extension in formats]
    for file_name in file_names:
        if files.exists(spark, f"{data_dir}/{file_name}"):
            return f"{data_dir}/{file_name}"
    raise MissingInputError(
        f"The input table '{table}' is missing: {data_dir} holds no {' or '.join(file_names)}."
    )


def _read_parquet(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: str,
) -> DataFrame:
    """Read a Parquet table with its declared schema, normalizing ``qnwinfo`` to JSON text if needed."""
    encoding = (
        get_choice_setting(spark, QNWINFO_SETTING, ["json", *_QNWINFO_TYPES])
        if table == "payloads"
        else "json"
    )
    if encoding == "json":
        return reader.schema(get_input_schema(spark, table)).parquet(path)
    typed_reader = reader.schema(
        get_input_schema(spark, table).replace(
            "qnwinfo STRING", f"qnwinfo {_QNWINFO_TYPES[encoding]}"
        )
    )
    return typed_reader.parquet(path).withColumn(
        "qnwinfo", to_json(col("qnwinfo").cast("variant"))
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = _find_input_path(spark, data_dir, table, ["parquet", "jsonl", "json"])
    if path.endswith(".parquet"):
        return _read_parquet(spark, spark.read, path, table)
    return read_json_table(spark, path, table)


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet table as a file stream that includes both existing and new files."""
    path = _find_input_path(spark, data_dir, table, ["parquet"])
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{table}.parquet}}"
    return _read_parquet(
        spark,
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        path,
        table,
    )
