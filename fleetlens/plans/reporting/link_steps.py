"""Views of the link history, and the steps that join it to the device catalog."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import devices, links, report
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize


def attach_payload_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the first and last message timestamps to every registered pair."""
    return FleetTables(spark, data_dir).link_history.drop("link_operator")


def sort_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link history in its published order, without publishing it."""
    return links.sort_for_publishing(
        materialize(FleetTables(spark, data_dir).link_history)
    )


def latest_link_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's most recently linked device and the number of devices ever linked to it."""
    return links.get_latest_link_per_sensor(
        FleetTables(spark, data_dir).links
    ).withColumnRenamed("links", "things")


def first_link_per_thing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each device in the link history was first linked to any sensor."""
    return links.get_link_span_per_device(FleetTables(spark, data_dir).links).drop(
        "last_unlink_date"
    )


def last_unlink_per_thing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each device in the link history was last seen on any sensor."""
    return links.get_link_span_per_device(FleetTables(spark, data_dir).links).drop(
        "first_link_date"
    )


def attach_last_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the device catalog with the latest link of each sensor."""
    fleet = FleetTables(spark, data_dir)
    return report.with_last_link(
        devices.catalog(fleet.things), materialize(fleet.links)
    )


def attach_first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the device catalog with the date of each device's first link."""
    fleet = FleetTables(spark, data_dir)
    return report.with_link_span(devices.catalog(fleet.things), fleet.links).drop(
        "last_unlink_date"
    )


def attach_last_unlink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the device catalog with the time each device was last seen."""
    fleet = FleetTables(spark, data_dir)
    return report.with_link_span(devices.catalog(fleet.things), fleet.links).drop(
        "first_link_date"
    )
