"""Write binary files to shared storage from Spark tasks, and read byte ranges from them.

Each task attempt writes to unique file names, and a Parquet manifest written by Spark lists the files of the committed
attempts. Readers rely on that manifest, so they are unaffected by failed, retried or speculative tasks.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from fleetlens.sources import files
from fleetlens.sources.scratch import output_folder


def prepare_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """An output folder that holds nothing yet; by default a new one in the cluster's shared folder."""
    folder = output_folder(spark, output_dir)
    if files.list_folder(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; give every run a folder of its own."
        )
    return folder


def file_name(file_index: int, extension: str) -> str:
    """Return a unique file name for the current task. Names sort by partition id, then ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid.uuid4().hex}.{extension}"


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing under a temporary ``.open`` suffix, and rename it once the write completes."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    with fs.open_output_stream(
        f"{folder}/{name}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(f"{folder}/{name}.open", f"{folder}/{name}")


def open_random_access_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")
