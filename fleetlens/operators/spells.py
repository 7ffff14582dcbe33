"""Sessionize events by inactivity gap. Sessions (spells) can be built incrementally and in any order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from fleetlens.functions.times import seconds, interval_since_epoch


def build_session_fragments(
    events: DataFrame, keys: Sequence[str], timestamp_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into ``start``, ``end`` and ``messages`` per key and tumbling window of length ``gap``.

    A window cannot contain inactivity longer than ``gap``. Even a hot key produces only one row per window.
    """
    time_bucket = floor(
        seconds(interval_since_epoch(col(timestamp_col))) / gap.total_seconds()
    )
    return (
        events.groupBy(*keys, time_bucket.alias("slot"))
        .agg(
            F.min(timestamp_col).alias("start"),
            F.max(timestamp_col).alias("end"),
            count("*").alias("messages"),
        )
        .drop("slot")
    )


def unite(pieces: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's fragments or sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("follows_pause", col("start") - previous_max_end > lit(gap))
        .withColumn("spell", count_if("follows_pause").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("messages").alias("messages"),
        )
        .drop("spell")
    )
