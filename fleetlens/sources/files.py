"""File system operations that Spark's readers and writers lack. They work on any Hadoop-compatible storage."""

import secrets
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# The marker file for a completed write, and the option that enables it even if the cluster has it disabled.
SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, as required by libraries outside Spark."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def append_parquet(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Append rows to a Parquet folder without committing files staged by other writes.

    Writes stage their files under an attempt ID that is normally 0 and commit everything found there, including
    leftovers from a killed run. A random attempt ID isolates this write.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    rows.write.options(**MARK_SUCCESS, **attempt_options).partitionBy(
        *partition_by
    ).parquet(folder, mode="append")


class FolderTracker:
    """Tracks the folders created by this run and only ever deletes those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Register a path as owned by this run. The path must not exist yet."""
        if exists(self._spark, path):
            raise FileExistsError(
                f"{path} already exists; is another job writing to the same output?"
            )
        self._paths.add(path)
        return path

    def remove_if_own(self, path: str) -> None:
        if path in self._paths:
            file_system, hadoop_path = _resolve_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)

    def remove_all(self) -> None:
        for path in list(self._paths):
            self.remove_if_own(path)
