"""Build the next run's fleet report from the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import links, messages
from fleetlens.plans.fleet import FleetTables, RegistrySnapshot
from fleetlens.plans.reporting.reports import publish_report
from fleetlens.session import run_concurrently
from fleetlens.sources import payload_export, registry_export
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.scratch import materialize, output_folder


def read_registry(checked_responses: DataFrame) -> RegistrySnapshot:
    """Build a registry snapshot from API responses. Materialize them first: the report reads them several times."""
    return RegistrySnapshot(
        registry_export.extract_things(checked_responses),
        registry_export.extract_sensors(checked_responses),
        registry_export.extract_history(checked_responses),
    )


def validate_exports(fleet: FleetTables) -> list[DataFrame]:
    """Parse and validate the registry responses and payload lines once, and materialize them without readings."""
    responses = fleet.table("registry_responses")
    lines = fleet.table("payload_lines")
    return run_concurrently(
        fleet.spark,
        lambda: materialize(registry_export.check_responses(responses)),
        lambda: payload_export.check_and_materialize_lines(lines, with_readings=False),
    )


def get_new_messages(checked_lines: DataFrame, stored_messages: DataFrame) -> DataFrame:
    """Return the valid messages from a payload export that are not already stored."""
    return messages.exclude_stored(
        messages.from_payloads(payload_export.accepted_lines(checked_lines)),
        stored_messages,
    )


def fleet_report_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fleet report from raw JSON, quarantine invalid records and publish both CSV outputs."""
    fleet = FleetTables(spark, data_dir)
    stored_messages, output_dir = fleet.messages, output_folder(spark, output_dir)
    checked_responses, checked_lines = validate_exports(fleet)
    rejected_responses = registry_export.rejected_responses(checked_responses)
    rejects = rejected_responses.unionByName(
        payload_export.rejected_lines(checked_lines)
    )
    observed_links = links.get_observed_links(
        stored_messages.unionByName(
            get_new_messages(checked_lines, stored_messages), allowMissingColumns=True
        )
    )
    _, report = run_concurrently(
        spark,
        lambda: open_quarantine(spark, output_dir).add(rejects),
        lambda: publish_report(
            read_registry(checked_responses), observed_links, output_dir
        ),
    )
    return report
