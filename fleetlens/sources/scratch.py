"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlens.errors import MissingSettingError
from fleetlens.sources.files import FolderTracker

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[FolderTracker | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise MissingSettingError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return context.getCheckpointDir()


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/fleetlens/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """The given output folder, or a new one in the shared folder when there is none."""
    if output_dir is None:
        return _new_folder(spark, "output")
    if not str(output_dir).strip("/ "):
        raise MissingSettingError("The output folder must not be blank or the root.")
    return str(output_dir).rstrip("/")


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet to truncate lineage, then read them back with ``spark`` (default: their own session).

    Unlike a checkpoint, a Parquet table allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = _new_folder(spark, "scratch")
    if (tracker := _scope.get()) is not None:
        tracker.claim(path)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the number of its rows that match ``condition``."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.where(lit(condition)).count()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Results must be consumed before the block ends."""
    tracker = FolderTracker(spark)
    token = _scope.set(tracker)
    try:
        yield
    finally:
        _scope.reset(token)
        tracker.remove_all()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lineage is preserved, so lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
