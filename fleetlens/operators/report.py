"""Assemble the fleet report from the catalog, the sensors and the link history.

``prod_name`` is not unique in the report: a device fans out to every sensor record that lists it as active, and
again to every sensor whose latest link points to it. Use ``summary`` for one row per device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetlens.operators import links as link_ops
from fleetlens.operators.devices import CATALOG_COLUMNS, catalog, with_deactivation_date
from fleetlens.operators.joins import (
    balanced_join,
    find_hot_keys,
    left_join_all,
    left_join_many,
)

_LINK_DATE_COLUMNS = (
    "last_link_date",
    "last_link_operator",
    "first_link_date",
    "last_unlink_date",
)
REPORT_COLUMNS = (*CATALOG_COLUMNS, "human_name", *_LINK_DATE_COLUMNS)


def with_sensor_name(things: DataFrame, sensors: DataFrame) -> DataFrame:
    """Left join the sensors on which each device is active. A null device ID matches every sensor without a device."""
    return left_join_many(
        things, sensors.select("prod_name", "human_name"), ["prod_name"]
    )


def _get_last_links(links: DataFrame) -> DataFrame:
    return link_ops.get_latest_link_per_sensor(links).select(
        "prod_name",
        col("link_date").alias("last_link_date"),
        col("link_operator").alias("last_link_operator"),
    )


def with_last_link(things: DataFrame, links: DataFrame) -> DataFrame:
    """Left join each sensor's latest link to its device. Devices replaced on all of their sensors get nulls."""
    return left_join_many(things, _get_last_links(links), ["prod_name"])


def with_link_span(things: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``first_link_date`` and ``last_unlink_date`` without changing the row count."""
    return balanced_join(
        things, link_ops.get_link_span_per_device(links), ["prod_name"], "left"
    )


def assemble_report(
    things: DataFrame, sensors: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the 15-column fleet report. ``links`` is scanned several times, so materialize it first."""
    right_dfs = [
        link_ops.get_link_span_per_device(links),
        sensors.select("prod_name", "human_name"),
        _get_last_links(links),
    ]
    hot_keys = find_hot_keys([things, sensors, links], "prod_name")
    return left_join_all(catalog(things), right_dfs, "prod_name", hot_keys).select(
        *REPORT_COLUMNS
    )


def summary(devices: DataFrame, sensors: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per current device with that device's latest link. Expects deduplicated ``links``."""
    assignments = sensors.groupBy("prod_name").agg(
        F.min("human_name").alias("human_name")
    )
    link_stats = link_ops.get_link_span_per_device(
        links,
        count("*").alias("sensors_served"),
        link_ops.latest_link("human_name").alias("latest"),
    )
    return (
        with_deactivation_date(devices)
        .join(assignments, "prod_name", "left")
        .join(link_stats, "prod_name", "left")
        .select(
            "prod_name",
            "serial_number",
            "version",
            "status",
            "human_name",
            coalesce("sensors_served", lit(0)).alias("sensors_served"),
            when(col("latest.link_date").isNotNull(), col("latest.human_name")).alias(
                "last_link_sensor"
            ),
            col("latest.link_date").alias("last_link_date"),
            col("latest.link_operator").alias("last_link_operator"),
            "first_link_date",
            "last_unlink_date",
            "deactivation_date",
        )
    )
