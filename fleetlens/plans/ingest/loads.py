"""Load the raw exports into typed tables. Invalid records go to the ``quarantine`` table instead of failing the run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.operators import messages
from fleetlens.session import run_concurrently
from fleetlens.sources import payload_export, registry_export
from fleetlens.sources.ledger import open_loaded_messages, open_quarantine
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.tables import read_input
from fleetlens.sources.versions import publish_table


def _load_endpoint(
    responses: DataFrame,
    endpoint: str,
    output_dir: str | None,
    table_name: str,
    extract_records: Callable[
        [DataFrame, str], DataFrame
    ] = registry_export.listed_records,
) -> DataFrame:
    spark = responses.sparkSession
    output_dir = output_folder(spark, output_dir)
    loaded, _ = run_concurrently(
        spark,
        lambda: publish_table(
            extract_records(responses, endpoint), f"{output_dir}/{table_name}"
        ),
        lambda: open_quarantine(spark, output_dir).add(
            registry_export.scan_rejected_responses(responses, endpoint)
        ),
    )
    return loaded


def scan_things(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the registry's device records into the ``thing_records`` table, overwriting the previous load."""
    return _load_endpoint(
        read_input(spark, data_dir, "registry_responses"),
        "things",
        output_dir,
        "thing_records",
    )


def scan_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the registry's sensor list into the ``sensor_records`` table, overwriting the previous load."""
    return _load_endpoint(
        read_input(spark, data_dir, "registry_responses"),
        "sensors",
        output_dir,
        "sensor_records",
    )


def scan_active_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the registry's feed of active sensors into the ``active_sensors`` table, overwriting the previous load."""

    def extract_records(responses: DataFrame, endpoint: str) -> DataFrame:
        return registry_export.listed_records(responses, endpoint).drop("status")

    responses = read_input(spark, data_dir, "registry_responses")
    return _load_endpoint(
        responses, "active_sensors", output_dir, "active_sensors", extract_records
    )


def scan_sensor_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each sensor's device history into the ``sensor_histories`` table, overwriting the previous load."""

    def extract_records(responses: DataFrame, endpoint: str) -> DataFrame:
        details = responses.where(col("endpoint") == endpoint)
        return registry_export.extract_history(registry_export.check_responses(details))

    return _load_endpoint(
        read_input(spark, data_dir, "registry_responses"),
        "sensor",
        output_dir,
        "sensor_histories",
        extract_records,
    )


def scan_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw payload lines into the ``loaded_messages`` table. Reloading the same export is a no-op."""
    checked_lines = payload_export.check_and_materialize_lines(
        read_input(spark, data_dir, "payload_lines")
    )
    output_dir = output_folder(spark, output_dir)
    table = open_loaded_messages(spark, output_dir)
    run_concurrently(
        spark,
        lambda: table.add(
            messages.with_operator(payload_export.accepted_lines(checked_lines))
        ),
        lambda: open_quarantine(spark, output_dir).add(
            payload_export.rejected_lines(checked_lines)
        ),
    )
    return table.records()


def export_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every failed response and invalid line in both exports, with its raw text and rejection reason.

    Returns the rejected records of these exports only. The quarantine table also retains those of earlier exports.
    """
    responses = registry_export.check_responses(
        read_input(spark, data_dir, "registry_responses")
    )
    lines = payload_export.check_lines(
        read_input(spark, data_dir, "payload_lines"), with_readings=False
    )
    rejected_lines = payload_export.rejected_lines(lines).distinct()
    rejects = materialize(
        registry_export.rejected_responses(responses).unionByName(rejected_lines)
    )
    open_quarantine(spark, output_folder(spark, output_dir)).add(rejects)
    return rejects.drop("received_at")
