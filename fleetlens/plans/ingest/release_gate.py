"""Block the release of a fleet report built from an incomplete registry export.

A missing page or a failed detail request does not fail a run; it silently drops devices and links from the report. The
next run is therefore staged, compared with the published one, and released only if the losses are within thresholds.
"""

import logging
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fleetlens.operators import links, report, sensors
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables, RegistrySnapshot
from fleetlens.plans.ingest.next_run import (
    validate_exports,
    get_new_messages,
    read_registry,
)
from fleetlens.session import run_concurrently
from fleetlens.sources import payload_export, registry_export
from fleetlens.sources.csv_files import csv_writer, read_csv
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import (
    Release,
    Versions,
    update_release_manifest,
    publish_table,
)

logger = logging.getLogger(__name__)


class ReportOutputs(NamedTuple):
    """The two report DataFrames. Field names match the output names."""

    things: DataFrame
    link_dates: DataFrame


def _build_outputs(
    registry: RegistrySnapshot, messages: DataFrame, release: Release
) -> ReportOutputs:
    pairs = sensors.get_listed_pairs(registry.sensors, registry.history)
    link_dates = materialize(
        links.attach_link_dates(pairs, links.get_observed_links(messages))
    )
    things = materialize(
        report.assemble_report(registry.things, registry.sensors, link_dates)
    )
    run_concurrently(
        messages.sparkSession,
        lambda: release.stage("things", csv_writer(things)),
        lambda: release.stage(
            "link_dates", csv_writer(links.sort_for_publishing(link_dates))
        ),
    )
    return ReportOutputs(things, link_dates)


def _read_current_outputs(spark: SparkSession, output_dir: str) -> ReportOutputs:
    """Read the published CSVs. CSV conflates empty strings and nulls; link keys are never null, so restore them to ''."""
    things, link_dates = (
        read_csv(
            spark,
            f"{output_dir}/{output}",
            ", ".join(f"{name} STRING" for name in columns),
        )
        for output, columns in zip(
            ReportOutputs._fields, (report.REPORT_COLUMNS, links.LINK_COLUMNS)
        )
    )
    return ReportOutputs(things, link_dates.fillna("", PAIR_KEYS))


def _get_or_publish_baseline(fleet: FleetTables, output_dir: str) -> ReportOutputs:
    """Return the published outputs. If there are none, first publish a baseline built from the input tables."""
    if all(
        Versions(fleet.spark, f"{output_dir}/{output}").live()
        for output in ReportOutputs._fields
    ):
        # A previous run may have been interrupted after publishing but before writing its manifests.
        update_release_manifest(fleet.spark, output_dir)
        return _read_current_outputs(fleet.spark, output_dir)
    release = Release(fleet.spark, output_dir)
    baseline = _build_outputs(fleet.registry, fleet.messages, release)
    release.publish()
    return baseline


def build_check_items(
    published: ReportOutputs, candidate: ReportOutputs, checked_responses: DataFrame
) -> DataFrame:
    """Return one row per distinct sensor name, device and pair checked, with its ``check_name`` and ``fails`` flag."""

    def flag_missing_keys(
        check_name: str, keys: list[str], expected: DataFrame, actual: DataFrame
    ) -> DataFrame:
        actual_keys = (
            actual.select(*keys).distinct().withColumn("is_present", lit(True))
        )
        items = (
            expected.select(*keys).dropna().distinct().join(actual_keys, keys, "left")
        )
        return items.select(
            lit(check_name).alias("check_name"),
            *keys,
            col("is_present").isNull().alias("fails"),
        )

    listed_sensors = registry_export.extract_sensors(checked_responses)
    sensor_details = registry_export.accepted_responses(checked_responses, "sensor")
    checks = [
        flag_missing_keys(
            "lost_links", PAIR_KEYS, published.link_dates, candidate.link_dates
        ),
        flag_missing_keys(
            "lost_devices", ["prod_name"], published.things, candidate.things
        ),
        flag_missing_keys(
            "unanswered_sensors", ["human_name"], listed_sensors, sensor_details
        ),
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checks)


def evaluate_checks(
    items: DataFrame, max_failure_rates: dict[str, float]
) -> list[tuple[str, int, int, bool]]:
    """Return each check's name, examined count, failing count and whether its failure rate is within the limit."""
    count_rows = (
        items.groupBy("check_name").agg(count("*"), count_if("fails")).collect()
    )
    counts = dict.fromkeys(max_failure_rates, (0, 0)) | {
        name: (examined, failing) for name, examined, failing in count_rows
    }
    return [
        (
            name,
            examined,
            failing,
            failing <= Decimal(str(max_failure_rates[name])) * examined,
        )
        for name, (examined, failing) in counts.items()
    ]


def report_release_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unanswered_sensors: float = 0.0,
    lost_devices: float = 0.02,
    lost_links: float = 0.02,
) -> DataFrame:
    """Build the next fleet report from the raw exports, and replace both CSV outputs only if it passes three checks.

    The options are maximum failure rates: the fraction of listed sensors without a valid detail record, and of
    published devices and links missing from the next report. Failures are written to the ``release_findings`` table.
    A blocked report remains in its version directories, whose paths are logged. Returns one row per check.
    """
    fleet, output_dir = FleetTables(spark, data_dir), output_folder(spark, output_dir)
    checked_responses, checked_lines = validate_exports(fleet)
    rejects = registry_export.rejected_responses(checked_responses).union(
        payload_export.rejected_lines(checked_lines)
    )
    open_quarantine(spark, output_dir).add(rejects)
    published = _get_or_publish_baseline(fleet, output_dir)
    release = Release(spark, output_dir)
    messages = fleet.messages.unionByName(
        get_new_messages(checked_lines, fleet.messages), allowMissingColumns=True
    )
    candidate = _build_outputs(read_registry(checked_responses), messages, release)

    items = materialize(build_check_items(published, candidate, checked_responses))
    publish_table(items.where("fails").drop("fails"), f"{output_dir}/release_findings")
    max_failure_rates = {
        "unanswered_sensors": unanswered_sensors,
        "lost_devices": lost_devices,
        "lost_links": lost_links,
    }
    check_results = evaluate_checks(items, max_failure_rates)
    if released := all(passed for *_, passed in check_results):
        release.publish()
    else:
        logger.warning("Held back %s", ", ".join(release.staged.values()))

    report_count, link_count = (
        lit(df.count()).cast("long") for df in _read_current_outputs(spark, output_dir)
    )
    summary_cols = {
        "released": lit(released),
        "report_rows": report_count,
        "link_rows": link_count,
    }
    schema = "check_name STRING, examined BIGINT, failing BIGINT, passed BOOLEAN"
    return spark.createDataFrame(check_results, schema).withColumns(summary_cols)
