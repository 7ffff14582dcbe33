"""Approximate metrics from mergeable sketches, whose size does not grow with the fleet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from fleetlens.functions.times import (
    truncate_to_day,
    has_plausible_timestamp,
    seconds,
    truncate_to_week,
)
from fleetlens.operators import messages as msg
from fleetlens.plans.fleet import FleetTables

ACTIVITY_WINDOWS_DAYS = (1, 7, 30)
# 2**14 registers give distinct counts with a standard error of 0.8 percent.
HLL_PRECISION = 14
DELAY_PERCENTILES = (50, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the error in a sender's count is below 0.1 percent of all rows.
MAX_TRACKED_SENDERS = 4096


def estimate_active_devices(messages: DataFrame) -> DataFrame:
    """Estimate distinct devices per operator over sliding windows by merging daily HyperLogLog sketches."""
    operator_window = Window.partitionBy("operator").orderBy(unix_date("day"))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("sketch").over(operator_window.rangeBetween(1 - days, 0))
        ).alias(f"things_{days}d")
        for days in ACTIVITY_WINDOWS_DAYS
    )
    return (
        msg.filter_known_network(msg.filter_with_device_id(messages))
        .groupBy(truncate_to_day(col("received_at")).alias("day"), "operator")
        # Hash the IDs first: the sketch ignores empty strings, which are valid device IDs.
        .agg(hll_sketch_agg(xxhash64("prod_name"), HLL_PRECISION).alias("sketch"))
        .select("operator", "day", *estimates)
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active devices per operator for every day."""
    return estimate_active_devices(FleetTables(spark, data_dir).messages)


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from event time to ingestion, for messages with a plausible timestamp."""
    delay = seconds(col("received_at") - col("time_stamp"))
    quantiles = percentile_approx(
        "delay",
        [percentile / 100 for percentile in DELAY_PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        msg.with_operator(messages.where(has_plausible_timestamp()))
        .transform(
            msg.without_copies,
            "operator",
            truncate_to_week(col("received_at")).alias("week"),
            delay.alias("delay"),
        )
        .groupBy("week", "operator")
        .agg(count("*").alias("messages"), quantiles.alias("quantiles"))
        .select(
            "operator",
            "week",
            "messages",
            *(
                col("quantiles")[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message ingestion latency per operator and week."""
    return estimate_delay_quantiles(FleetTables(spark, data_dir).messages)


def find_heavy_senders(messages: DataFrame, min_share: float) -> DataFrame:
    """Return devices whose estimated share of a week's rows, including duplicates, is at least ``min_share``.

    Each task keeps a frequent-items sketch per week, which avoids shuffling one row per device.
    """
    if not 2 / MAX_TRACKED_SENDERS <= min_share <= 1:
        raise ValueError(
            f"The share must lie between {2 / MAX_TRACKED_SENDERS} and 1; got {min_share}."
        )
    top_senders = call_function(
        "approx_top_k",
        col("prod_name"),
        lit(int(2 / min_share)),
        lit(MAX_TRACKED_SENDERS),
    )
    return (
        msg.filter_with_device_id(messages)
        .groupBy(truncate_to_week(col("received_at")).alias("week"))
        .agg(top_senders.alias("leaders"), count("*").alias("week_rows"))
        .select("week", inline("leaders").alias("prod_name", "sent_rows"), "week_rows")
        .where(col("sent_rows") >= min_share * col("week_rows"))
    )


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0075
) -> DataFrame:
    """Find heavy hitters: by default, every device above 1 percent of a week's rows and none below 0.5 percent."""
    return find_heavy_senders(FleetTables(spark, data_dir).messages, min_share)
