"""Diff the fleet report between two runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    concat_ws,
    lit,
    posexplode,
    when,
)

from fleetlens.operators import links, report, sensors
from fleetlens.operators.devices import RECORD_COLUMNS
from fleetlens.plans.fleet import FleetTables, RegistrySnapshot
from fleetlens.plans.ingest.next_run import (
    validate_exports,
    get_new_messages,
    read_registry,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import publish_table


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per device whose distinct report rows differ, listing the columns whose distinct values differ.

    The sets are compared by grouping on their elements, so a device's rows are never collected into one partition.
    """
    columns = [name for name in before.columns if name != "prod_name"]
    presence_flags = [
        F.max("in_before").alias("in_before"),
        F.max("in_after").alias("in_after"),
    ]
    in_one_report_only = col("in_before") != col("in_after")
    distinct_rows = materialize(
        before.withColumns({"in_before": lit(1), "in_after": lit(0)})
        .unionByName(after.withColumns({"in_before": lit(0), "in_after": lit(1)}))
        .where(col("prod_name").isNotNull())
        .groupBy("prod_name", *columns)
        .agg(*presence_flags)
    )
    changed_devices = (
        distinct_rows.groupBy("prod_name")
        .agg(
            F.sum("in_before").alias("rows_before"),
            F.sum("in_after").alias("rows_after"),
            F.max(in_one_report_only).alias("differs"),
        )
        .where("differs")
    )
    values = array(*(col(name).cast("string") for name in columns))
    column_diffs = (
        distinct_rows.select(
            "prod_name",
            "in_before",
            "in_after",
            posexplode(values).alias("column", "value"),
        )
        .groupBy("prod_name", "column", "value")
        .agg(*presence_flags)
        .where(in_one_report_only)
        .groupBy("prod_name")
        .agg(collect_set("column").alias("columns"))
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(array_contains("columns", index), name)
            for index, name in enumerate(columns)
        ),
    )
    change = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return changed_devices.join(column_diffs, "prod_name", "left").select(
        "prod_name",
        change.alias("change"),
        "rows_before",
        "rows_after",
        when(change == "changed", changed_columns).alias("changed_columns"),
    )


def _build_identified_report(
    registry: RegistrySnapshot, observed_links: DataFrame
) -> DataFrame:
    """Build the report rows with a non-null ``prod_name``, deduplicating the inputs first to avoid join fan-out."""
    device_records = (
        registry.things.select(*RECORD_COLUMNS).dropna(subset="prod_name").distinct()
    )
    assignments = (
        registry.sensors.select(*sensors.PAIR_KEYS)
        .dropna(subset="prod_name")
        .distinct()
    )
    link_rows = links.attach_link_dates(
        sensors.get_distinct_pairs(registry.sensors, registry.history), observed_links
    )
    return report.assemble_report(device_records, assignments, materialize(link_rows))


def fleet_report_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the devices whose report rows are changed by the raw exports and publish the ``report_changes`` table.

    The links observed in the stored messages are computed once and reused for both reports.
    """
    fleet = FleetTables(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    (checked_responses, checked_lines), observed_links = run_concurrently(
        spark,
        lambda: validate_exports(fleet),
        lambda: materialize(links.get_observed_links(fleet.messages)),
    )
    merged_links = links.merge_observed_links(
        observed_links,
        links.get_observed_links(get_new_messages(checked_lines, fleet.messages)),
    )
    before, after = run_concurrently(
        spark,
        lambda: _build_identified_report(fleet.registry, observed_links),
        lambda: _build_identified_report(
            read_registry(checked_responses), merged_links
        ),
    )
    return publish_table(compare_reports(before, after), f"{output_dir}/report_changes")
