"""Helpers for creating a Spark session, reading its settings and running actions concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from fleetlens.errors import MissingSettingError

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming queries keep one state row per device or link, which outgrows the heap in a large fleet.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Master and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("fleetlens")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def get_choice_setting(spark: SparkSession, key: str, choices: Sequence[str]) -> str:
    """Return a session setting that must be one of ``choices``, defaulting to the first."""
    value = spark.conf.get(key, choices[0])
    if value not in choices:
        raise MissingSettingError(
            f"Set {key} to one of {', '.join(choices)}; got '{value}'."
        )
    return value


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so a small one does not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
