"""Read and write the CSV format of the published reports.

Files are UTF-8 and semicolon-delimited, each with a header. Nulls are written as empty fields and whitespace is
preserved. Fields are quoted only if they contain a semicolon, a quote or a line break; embedded quotes are doubled.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from fleetlens.sources.versions import Versions

_DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a record that starts with the comment character, so use one that needs quoting anyway.
    "comment": '"',
}


def csv_writer(df: DataFrame, records_per_file: int = 0) -> DataFrameWriter:
    """Return a CSV writer. Timestamps are formatted like ``2025-01-31 23:59:59``, plus any fractional seconds."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    return string_df.write.format("csv").options(
        **_DIALECT, **_WRITE_OPTIONS, maxRecordsPerFile=records_per_file
    )


def publish_csv(df: DataFrame, path: str, records_per_file: int = 0) -> str:
    """Replace the CSV output at ``path`` and return the folder containing its files.

    Sort order is preserved when the files are read in file name order.
    """
    return Versions(df.sparkSession, path).publish(csv_writer(df, records_per_file))


def read_csv_files(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the CSV files in a folder. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the latest version published at ``path``."""
    return read_csv_files(spark, Versions(spark, path).require_live()[0].path, schema)


def read_raw_records(spark: SparkSession, folder: str, n_columns: int) -> DataFrame:
    """Read the raw text of every data ``record`` in a folder's files, without its line terminator.

    Each file is streamed through one task's CSV parser, which handles quoted multiline records, so files can be any
    size and no shuffle is needed. The parser only retains the raw text of corrupt records, so the schema deliberately
    declares one more column than any record has.
    """
    schema = ", ".join(
        f"{name} STRING"
        for name in [*(f"_{n}" for n in range(n_columns)), "absent", "record"]
    )
    options = {
        "multiLine": True,
        "columnPruning": False,
        "columnNameOfCorruptRecord": "record",
    }
    parsed_df = spark.read.schema(schema).options(**_DIALECT, **options).csv(folder)
    # Spark disallows queries that reference only the corrupt record column.
    return parsed_df.select(coalesce("absent", "record").alias("record"))
