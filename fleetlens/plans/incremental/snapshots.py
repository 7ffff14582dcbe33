"""Weekly point-in-time snapshots of the fleet.

Messages are aggregated once, to one row per pair and arrival week, regardless of how many snapshots are built. Each
week's state is then forward-filled until the next week with new data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    greatest,
    lead,
    lit,
    struct,
)

from fleetlens.functions.times import day_literal, truncate_to_week
from fleetlens.operators import devices, links
from fleetlens.operators import messages as msg
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import DatedTable

SNAPSHOT_SCHEMA = """
    as_of DATE, prod_name STRING, status STRING, version STRING, links BIGINT, last_link_sensor STRING,
    last_link_date TIMESTAMP_NTZ, last_link_operator STRING, first_link_date TIMESTAMP_NTZ,
    last_unlink_date TIMESTAMP_NTZ"""


def _next_monday(timestamp_column: str) -> Column:
    return date_add(truncate_to_week(col(timestamp_column)), 7)


def get_snapshot_dates(
    messages: DataFrame, updates: DataFrame, first: Column, last: Column
) -> DataFrame:
    """Return one row with a ``days`` array: the Mondays in the range that follow a week with a message or update."""
    mondays = (
        messages.select(_next_monday("received_at"))
        .union(updates.select(_next_monday("changed_at")))
        .toDF("day")
    )
    return mondays.where(col("day").between(first, last)).agg(
        collect_set("day").alias("days")
    )


def _known(
    df: DataFrame, timestamp_column: str, first: Column, last: Column
) -> DataFrame:
    """Filter to rows before ``last`` and add ``known_from``: the next Monday, or ``first`` if that is later."""
    before_cutoff = df.where(col(timestamp_column) < last.cast("timestamp_ntz"))
    return before_cutoff.withColumn(
        "known_from", greatest(_next_monday(timestamp_column), first)
    )


def _forward_fill(
    weekly: DataFrame, keys: Sequence[str], days: DataFrame, **so_far: Column
) -> DataFrame:
    """Repeat each row for every ``as_of`` date until its key's next row, adding ``so_far`` as running aggregates."""
    window = Window.partitionBy(*keys).orderBy("known_from")
    running_aggregates = {
        name: aggregate.over(window) for name, aggregate in so_far.items()
    }
    valid_until = coalesce(lead("known_from").over(window), lit(date.max))
    as_of_dates = F.filter(
        "days", lambda day: (day >= col("known_from")) & (day < col("until"))
    )
    intervals = weekly.withColumns(
        {**running_aggregates, "until": valid_until}
    ).withColumn("days", days.scalar())
    return intervals.withColumn("as_of", explode(as_of_dates))


def build_weekly_snapshots(
    pairs: DataFrame,
    messages: DataFrame,
    updates: DataFrame,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Return one row per snapshot date from ``first`` to ``last`` and device with an earlier update or dated link."""
    date_range = day_literal(first), day_literal(last)
    snapshot_dates = materialize(get_snapshot_dates(messages, updates, *date_range))
    link_bounds = {"first": F.min("first"), "unlink_date": F.max("unlink_date")}
    link_snapshots = (
        _known(msg.dated(messages), "received_at", *date_range)
        .groupBy(*PAIR_KEYS, "known_from")
        .agg(
            F.min(struct("time_stamp", "seq", "qnwinfo")).alias("first"),
            F.max("time_stamp").alias("unlink_date"),
        )
        .join(pairs, PAIR_KEYS)
        .transform(msg.with_operator, "first.qnwinfo")
        .withColumn("first", struct("first.time_stamp", "first.seq", "operator"))
        .transform(_forward_fill, PAIR_KEYS, snapshot_dates, **link_bounds)
        .withColumns(
            {
                "link_date": col("first.time_stamp"),
                "link_operator": col("first.operator"),
            }
        )
        .groupBy("as_of", "prod_name")
        .agg(
            count("*").alias("links"),
            links.latest_link("human_name").alias("latest"),
            F.min("link_date").alias("first_link_date"),
            F.max("unlink_date").alias("last_unlink_date"),
        )
    )
    status_snapshots = (
        _known(
            devices.with_version(updates).where(col("prod_name").isNotNull()),
            "changed_at",
            *date_range,
        )
        .groupBy("prod_name", "known_from")
        .agg(
            F.max(struct("changed_at", "update_id", "status", "version")).alias(
                "change"
            )
        )
        .transform(_forward_fill, ["prod_name"], snapshot_dates)
    )
    return status_snapshots.join(
        link_snapshots, ["as_of", "prod_name"], "full"
    ).selectExpr(
        "as_of",
        "prod_name",
        "change.status",
        "change.version",
        "coalesce(links, 0) AS links",
        "latest.human_name AS last_link_sensor",
        "latest.link_date AS last_link_date",
        "latest.link_operator AS last_link_operator",
        "first_link_date",
        "last_unlink_date",
    )


def fleet_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Backfill the ``fleet_snapshots`` table with each device's status, version and links as of each Monday.

    Snapshots dated from ``first`` to ``last`` are replaced atomically; the others are left unchanged. A late-arriving
    message never changes a snapshot dated before its arrival. Returns the full table.
    """
    if first > last:
        raise ValueError(f"The first snapshot, {first}, lies after the last, {last}.")
    fleet = FleetTables(spark, data_dir)
    table = DatedTable(
        spark,
        f"{output_folder(spark, output_dir)}/fleet_snapshots",
        SNAPSHOT_SCHEMA,
        "as_of",
    )
    table.replace(
        build_weekly_snapshots(fleet.pairs, fleet.messages, fleet.updates, first, last),
        first,
        last,
    )
    return table.read()
