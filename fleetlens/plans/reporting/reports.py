"""Jobs that build and publish reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from fleetlens.operators import devices, links, messages, report, sensors
from fleetlens.plans.fleet import FleetTables, RegistrySnapshot
from fleetlens.session import run_concurrently
from fleetlens.sources.csv_files import publish_csv, read_raw_records
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import publish_table


def _publish_links(links_df: DataFrame, output_dir: str) -> None:
    """Publish the sorted links. Materialize them first: sorting samples its input, which would rescan the messages."""
    publish_csv(links.sort_for_publishing(links_df), f"{output_dir}/link_dates")


def _publish_and_materialize(df: DataFrame, path: str) -> DataFrame:
    """Publish a CSV and return the materialized rows, since the CSV cannot distinguish empty strings from nulls."""
    df = materialize(df)
    publish_csv(df, path)
    return df


def publish_report(
    registry: RegistrySnapshot, observed_links: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``link_dates`` and the fleet report, ``things``, and return the report."""
    links_df = materialize(
        links.attach_link_dates(
            sensors.get_listed_pairs(registry.sensors, registry.history), observed_links
        )
    )
    things_path = f"{output_dir}/things"
    _, report_df = run_concurrently(
        links_df.sparkSession,
        lambda: _publish_links(links_df, output_dir),
        lambda: _publish_and_materialize(
            report.assemble_report(registry.things, registry.sensors, links_df),
            things_path,
        ),
    )
    return report_df


def fleet_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every device with its hardware, sensor, link dates and operator; publish both CSV outputs.

    The messages are scanned once. A missing input fails the job before anything is written.
    """
    fleet = FleetTables(spark, data_dir)
    return publish_report(
        fleet.registry,
        links.get_observed_links(fleet.messages),
        output_folder(spark, output_dir),
    )


def device_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every device record with its hardware version and capabilities; publish the CSV ``things``."""
    catalog = devices.catalog(FleetTables(spark, data_dir).things)
    publish_csv(catalog, f"{output_folder(spark, output_dir)}/things")
    return catalog


def link_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the dates of past and current links from their first and last messages; publish the CSV ``link_dates``."""
    output_dir = output_folder(spark, output_dir)
    links_df = materialize(FleetTables(spark, data_dir).link_history)
    _publish_links(links_df, output_dir)
    return links_df


def current_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the device list to one validated, typed record per device; publish the table ``devices``."""
    return publish_table(
        FleetTables(spark, data_dir).devices,
        f"{output_folder(spark, output_dir)}/devices",
    )


def device_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report exactly one row per device, suitable for import by key; publish the CSV ``device_summary``.

    Unlike in the fleet report, a replaced device keeps its own last link.
    """
    fleet = FleetTables(spark, data_dir)
    summary = report.summary(fleet.devices, fleet.sensors, fleet.links)
    return _publish_and_materialize(
        summary, f"{output_folder(spark, output_dir)}/device_summary"
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the decoded messages as the CSV ``decoded_messages`` and return the raw records read back from it.

    One file is written per shuffle partition, which adaptive query execution sizes by bytes.
    """
    payloads = messages.to_payloads(
        messages.decode_messages(FleetTables(spark, data_dir).messages)
    )
    csv_dir = publish_csv(
        payloads, f"{output_folder(spark, output_dir)}/decoded_messages"
    )
    seq = substring_index("record", ";", 1).cast("long")
    return read_raw_records(spark, csv_dir, len(payloads.columns)).select(
        seq.alias("seq"), "record"
    )
