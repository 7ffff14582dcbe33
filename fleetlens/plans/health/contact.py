"""Detect silent sensors and reporting gaps, and compute sensor availability."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    last_day,
    least,
    length,
    lit,
    map_from_entries,
    reverse,
    rpad,
    sequence,
    split,
    struct,
    substring,
    translate,
    try_element_at,
)

from fleetlens.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    truncate_to_month,
    seconds,
)
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import last_before, over_groups, with_median_flag
from fleetlens.operators.sensors import ACTIVE, PAIR_KEYS, names, select_by_status
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize


def find_overdue_sensors(
    sensors: DataFrame, messages: DataFrame, max_silence: timedelta
) -> DataFrame:
    """Return the active sensors that have no messages or whose latest message is older than ``max_silence``."""
    last_arrivals = msg.get_last_arrivals(messages, "human_name", ["prod_name"])
    silence = col("silence")
    return (
        names(select_by_status(sensors, ACTIVE))
        .join(last_arrivals, "human_name", "left")
        .withColumn("silence", msg.max_received_at(messages) - col("last_received"))
        .where(silence.isNull() | (silence > lit(max_silence)))
        .select(
            "human_name",
            "last_received",
            col("prod_name").alias("last_thing"),
            (seconds(silence) / SECONDS_PER_HOUR).alias("silent_hours"),
        )
    )


def silent_sensors(
    spark: SparkSession, data_dir: str, *, hours: float = 72.0
) -> DataFrame:
    """List the active sensors that have never reported or have not reported recently (three days by default)."""
    fleet = FleetTables(spark, data_dir)
    return find_overdue_sensors(fleet.sensors, fleet.messages, timedelta(hours=hours))


def find_unusual_gaps(
    messages: DataFrame, factor: int, min_gap: timedelta, busy: str | None = None
) -> DataFrame:
    """Return the gaps between a pair's measurements that exceed both ``factor`` times its median and ``min_gap``.

    ``busy`` names the ``hot_key_row_id`` column of stored messages. When it is set, duplicate timestamps are filtered
    out after the window, which avoids a separate shuffle for deduplication.
    """
    gap = col("gap")
    median_gap = col("usual")
    gap_end = col("gap_end")
    row_id_columns = [busy] if busy else []
    intervals = materialize(
        msg.filter_plausible_timestamps(messages)
        .select(*PAIR_KEYS, *row_id_columns, col("time_stamp").alias("gap_end"))
        .transform(
            over_groups,
            PAIR_KEYS,
            ["gap_end", *row_id_columns],
            drop_copies=not busy,
            busy=busy,
            gap_start=last_before(gap_end),
        )
        .where(col("gap_start") < gap_end)
        .select(
            *PAIR_KEYS,
            *row_id_columns,
            "gap_start",
            (gap_end - col("gap_start")).alias("gap"),
        )
    )
    medians = with_median_flag(intervals, PAIR_KEYS, "gap", ["gap_start"], busy).where(
        "is_median"
    )
    return (
        intervals.where(gap > lit(min_gap))
        .transform(
            lookup_join,
            medians.select(*PAIR_KEYS, gap.alias("usual")),
            PAIR_KEYS,
            "inner",
            "gap_start",
        )
        .where(gap > median_gap * factor)
        .select(
            *PAIR_KEYS,
            "gap_start",
            (col("gap_start") + gap).alias("gap_end"),
            seconds(gap).alias("gap_seconds"),
            seconds(median_gap).alias("usual_seconds"),
        )
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, *, factor: int = 3, hours: float = 1.0
) -> DataFrame:
    """Find gaps in each sensor-device pair's measurements, relative to its median reporting interval."""
    return find_unusual_gaps(
        FleetTables(spark, data_dir).messages, factor, timedelta(hours=hours)
    )


def compute_monthly_availability(sensors: DataFrame, messages: DataFrame) -> DataFrame:
    """Count expected and reported days per sensor and month, from the sensor's first message to the latest arrival.

    The days of a month are encoded as a bitmask, so partial aggregation leaves one row per sensor and month before
    the first shuffle.
    """
    day = truncate_to_day(col("received_at"))
    monthly_bitmasks = (
        messages.where(col("human_name").isNotNull())
        .groupBy("human_name", truncate_to_month(day).alias("month"))
        .agg(
            bit_or(call_function("shiftleft", lit(1), dayofmonth(day) - 1)).alias(
                "heard"
            ),
            F.min(day).alias("first_day"),
        )
    )
    day_bitmask = coalesce(try_element_at("heard", "month"), lit(0))
    first_expected = greatest("first_day", "month")
    last_expected = least("today", last_day("month"))
    # One character per expected day of the month, in order: 1 if a message arrived that day, otherwise 0.
    daily_flags = substring(
        rpad(reverse(F.bin(day_bitmask)), 31, "0"),
        dayofmonth(first_expected),
        datediff(last_expected, first_expected) + 1,
    )
    days_expected = length("calendar")
    days_reported = length(translate("calendar", "0", ""))
    return (
        monthly_bitmasks.groupBy("human_name")
        .agg(
            map_from_entries(collect_list(struct("month", "heard"))).alias("heard"),
            F.min("first_day").alias("first_day"),
        )
        .join(names(sensors), "human_name")
        .withColumn("today", truncate_to_day(msg.max_received_at(messages)))
        .withColumn(
            "month",
            explode(
                sequence(
                    truncate_to_month(col("first_day")),
                    "today",
                    expr("INTERVAL 1 MONTH"),
                )
            ),
        )
        .withColumn("calendar", daily_flags)
        .select(
            "human_name",
            "month",
            days_expected.alias("days_expected"),
            days_reported.alias("days_heard"),
            (days_reported / days_expected).alias("availability"),
            length(array_max(split("calendar", "1"))).alias("longest_silence"),
        )
    )


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of days with at least one message per sensor and month, across device swaps."""
    fleet = FleetTables(spark, data_dir)
    return compute_monthly_availability(fleet.sensors, fleet.messages)
