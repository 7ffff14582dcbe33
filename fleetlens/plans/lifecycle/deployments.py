"""Deployment periods of devices on sensors, and the gaps and overlaps between them.

Sensor keys can be skewed: a test bench may be linked to much of the fleet. No job here processes all of a sensor's
links in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from fleetlens.functions.hardware import get_capabilities
from fleetlens.functions.times import seconds
from fleetlens.operators import links
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.ordered import (
    count_before,
    last_before,
    max_before,
    over_groups,
)
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize

_PERIODS_PER_BLOCK = 64


def trusted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the link history, excluding implausible timestamps and filling missing operators; flag the corrections."""
    fleet = FleetTables(spark, data_dir)
    return links.corrected(fleet.pairs, fleet.messages)


def find_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Return all pairs of periods that share a device or a sensor and overlap in time.

    With a group's periods ranked by start time, each overlaps exactly the later ones that start before it ends: a
    contiguous range of ranks. A range join on blocks of ranks keeps the work proportional to the output size.
    """
    group_keys = ["kind", "shared"]
    unpivot_sides = """stack(2, 'thing', prod_name, human_name, 'sensor', human_name, prod_name) AS (kind, shared, side)"""
    unpivot_endpoints = (
        """stack(2, link_date, false, unlink_date, true) AS (moment, is_end)"""
    )
    ranked_periods = materialize(
        periods.selectExpr("link_date", "unlink_date", unpivot_sides)
        .selectExpr(*group_keys, "side", unpivot_endpoints)
        .transform(
            over_groups,
            group_keys,
            ["moment", "is_end", "side"],
            started=count_before(~col("is_end")),
        )
        .groupBy(*group_keys, "side")
        .agg(
            F.min("moment").alias("start"),
            F.max("moment").alias("end"),
            F.min("started").alias("place"),
            (F.max("started") - 1).alias("reach"),
        )
    )
    block_ids = sequence(
        floor((col("place") + 1) / _PERIODS_PER_BLOCK),
        floor(col("reach") / _PERIODS_PER_BLOCK),
    )
    earlier_periods = ranked_periods.where(col("reach") > col("place")).withColumn(
        "block", explode(block_ids)
    )
    later_periods = ranked_periods.select(
        *group_keys,
        floor(col("place") / _PERIODS_PER_BLOCK).alias("block"),
        struct("side", "start", "end", "place").alias("later"),
    )
    return (
        balanced_join(earlier_periods, later_periods, [*group_keys, "block"])
        .where(col("later.place").between(col("place") + 1, col("reach")))
        .select(
            *group_keys,
            least("side", "later.side").alias("side_a"),
            greatest("side", "later.side").alias("side_b"),
            col("later.start").alias("overlap_start"),
            least("end", "later.end").alias("overlap_end"),
        )
    )


def link_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when one device was linked to two sensors, or two devices to one sensor, at the same time."""
    return find_overlapping_periods(materialize(FleetTables(spark, data_dir).periods))


def find_device_swaps(periods: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per period that follows another on the same sensor."""
    previous_period = last_before(struct("prod_name", "unlink_date", "version"))
    had_thermometer, has_thermometer = (
        get_capabilities(col(name))["temperature"]
        for name in ("old.version", "version")
    )
    return (
        materialize(
            balanced_join(
                periods, devices.select("prod_name", "version"), ["prod_name"], "left"
            )
        )
        .transform(
            over_groups, ["human_name"], ["link_date", "prod_name"], old=previous_period
        )
        .where(col("old").isNotNull())
        .select(
            "human_name",
            col("prod_name").alias("new_thing"),
            col("old.prod_name").alias("old_thing"),
            col("link_date").alias("replaced_at"),
            seconds(col("link_date") - col("old.unlink_date")).alias(
                "downtime_seconds"
            ),
            col("old.version").alias("old_version"),
            col("version").alias("new_version"),
            (had_thermometer & ~has_thermometer).alias("loses_temperature"),
        )
    )


def device_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every device swap on a sensor, with its downtime and whether temperature measurement was lost."""
    fleet = FleetTables(spark, data_dir)
    return find_device_swaps(fleet.periods, fleet.devices)


def compute_service_times(periods: DataFrame) -> DataFrame:
    """Return, per device, the time covered by at least one period and the idle time between periods."""
    gap = when(
        col("link_date") > col("covered_until"), col("link_date") - col("covered_until")
    )
    total_span = F.max("unlink_date") - F.min("link_date")
    idle_time = coalesce(F.sum(gap), make_dt_interval())
    return (
        over_groups(
            periods,
            ["prod_name"],
            ["link_date", "human_name"],
            covered_until=max_before(col("unlink_date")),
        )
        .groupBy("prod_name")
        .agg(
            count("*").alias("sensors"),
            (count(gap) + 1).alias("periods"),
            seconds(total_span - idle_time).alias("service_seconds"),
            seconds(idle_time).alias("idle_seconds"),
        )
    )


def device_service_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each device was in service, and how long it was idle between deployments."""
    return compute_service_times(materialize(FleetTables(spark, data_dir).periods))
