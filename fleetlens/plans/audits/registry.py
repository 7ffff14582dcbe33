"""Audits of the registry's internal consistency."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    when,
)

from fleetlens.functions.names import folded_serial
from fleetlens.operators import links
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.sensors import ACTIVE, PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources import registry_export
from fleetlens.sources.scratch import output_folder
from fleetlens.sources.versions import publish_table


def count_rows_by_key(keys: list[str], **tables: DataFrame) -> DataFrame:
    """Count the rows per key in each of several tables with a single shuffle. Null keys are counted too."""
    tagged_dfs = (
        table.select(*keys, lit(name).alias("table")) for name, table in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*counts)


def _explode_issues(**conditions: Column) -> Column:
    """Generate one row per true condition, with the condition's name in ``issue``."""
    issues = array(*(when(condition, issue) for issue, condition in conditions.items()))
    return explode(array_compact(issues)).alias("issue")


def find_integrity_issues(
    things: DataFrame, sensors: DataFrame, details: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the distinct missing, duplicate and orphaned keys in the registry."""
    has_name = col("human_name").isNotNull()
    has_id = col("prod_name").isNotNull()
    record_count = col("records")
    pair_counts = count_rows_by_key(
        PAIR_KEYS, active=sensors.where(has_name & has_id), listed=history
    )
    name_counts = count_rows_by_key(["human_name"], records=sensors, details=details)
    thing_counts = count_rows_by_key(
        ["prod_name"], records=things, active_on=pair_counts.where(col("active") > 0)
    )
    findings = [
        name_counts.select(
            _explode_issues(
                sensor_without_name=~has_name,
                repeated_sensor=has_name & (record_count > 1),
                missing_detail=has_name & (col("details") == 0),
            ),
            "human_name",
        ),
        thing_counts.select(
            _explode_issues(
                thing_without_id=~has_id,
                repeated_thing=has_id & (record_count > 1),
                shared_active_thing=col("active_on") > 1,
            ),
            "prod_name",
        ),
        balanced_join(
            pair_counts,
            count_rows_by_key(["prod_name"], records=things),
            ["prod_name"],
            "left",
        ).select(
            _explode_issues(
                active_not_in_history=col("listed") == 0,
                unknown_thing=record_count.isNull(),
            ),
            *PAIR_KEYS,
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )


def registry_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the registry for missing, duplicate and orphaned keys, and publish the ``registry_findings`` table."""
    fleet = FleetTables(spark, data_dir)
    findings = find_integrity_issues(
        fleet.things, fleet.sensors, fleet.table("sensor_details"), fleet.history
    )
    return publish_table(
        findings, f"{output_folder(spark, output_dir)}/registry_findings"
    )


def find_serial_issues(devices: DataFrame) -> DataFrame:
    """Return one row per device and serial number issue. ``holders`` counts the devices with that serial."""
    serials = devices.withColumn(
        "folded", nullif(folded_serial(col("serial_number")), lit(""))
    )
    is_present = col("folded").isNotNull()
    is_shared = col("holders") > 1
    shared_serials = (
        serials.groupBy("folded").agg(count("folded").alias("holders")).where(is_shared)
    )
    return balanced_join(serials, shared_serials, ["folded"], "left").select(
        "prod_name",
        _explode_issues(
            missing=~is_present,
            no_version=is_present & col("version").isNull(),
            shared=is_shared,
        ),
        "serial_number",
        when(is_present, coalesce("holders", lit(1))).alias("holders"),
    )


def serial_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices whose serial number is missing, has no parsable version or is shared with another device."""
    return find_serial_issues(FleetTables(spark, data_dir).devices)


def find_feed_mismatches(feed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the sensor names for which the active sensor feed disagrees with the status in the sensor list."""
    in_feed = col("in_feed")
    is_listed = col("is_listed")
    is_active = col("is_active")
    finding = (
        when(~in_feed, "missing_from_feed")
        .when(~is_listed, "not_listed")
        .otherwise("not_active")
    )
    return (
        sensors.select("human_name", "status", lit(False).alias("from_feed"))
        .unionByName(
            feed.select("human_name", lit(True).alias("from_feed")),
            allowMissingColumns=True,
        )
        .where(col("human_name").isNotNull())
        .groupBy("human_name")
        .agg(
            F.max("from_feed").alias("in_feed"),
            F.max(~col("from_feed")).alias("is_listed"),
            F.max(col("status").eqNullSafe(ACTIVE)).alias("is_active"),
            F.min("status").alias("listed_status"),
        )
        .where(in_feed != is_active)
        .select("human_name", finding.alias("finding"), "listed_status")
    )


def active_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry's feed of active sensors with the statuses in its full sensor list."""
    responses = registry_export.check_responses(
        FleetTables(spark, data_dir).table("registry_responses")
    )
    feed = registry_export.extract_sensors(responses, "active_sensors")
    return find_feed_mismatches(feed, registry_export.extract_sensors(responses))


def compute_report_fanout(
    things: DataFrame, sensors: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Compute the three join fan-out factors for each device with multiple report rows, without building the report."""
    join_inputs = {
        "records": things,
        "active_sensors": sensors,
        "latest_links": links.get_latest_link_per_sensor(links_df),
    }
    row_count = (
        col("records")
        * greatest("active_sensors", lit(1))
        * greatest("latest_links", lit(1))
    )
    return (
        count_rows_by_key(["prod_name"], **join_inputs)
        .withColumn("report_rows", row_count)
        .where(col("report_rows") > 1)
    )


def report_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why a device appears more than once in the fleet report."""
    fleet = FleetTables(spark, data_dir)
    return compute_report_fanout(fleet.things, fleet.sensors, fleet.links)
