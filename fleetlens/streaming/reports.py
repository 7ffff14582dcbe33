"""Incrementally update the link history and the fleet report.

The state holds one row per pair. It never expires, because no event ends a link and a late message can still change
one. The registry is read at job startup. Pairs added or removed since the previous startup enter the state through a
second stream, ``listings``, which avoids joining each batch to the registry. Timestamps are also tracked for unlisted
pairs but hidden from the output, so a pair that is listed later gets its full history without reprocessing old
messages.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import links, report
from fleetlens.operators.sensors import (
    LISTING_SCHEMA,
    PAIR_KEYS,
    compute_listing_changes,
)
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources import files
from fleetlens.sources.csv_files import csv_writer
from fleetlens.sources.scratch import materialize, scratch_scope
from fleetlens.sources.versions import KeyedTable, Versions, read_table
from fleetlens.streaming.runner import StreamFlow, Pace, StreamJob


class LiveLinks:
    """The table ``live_links`` in a job's output folder. A pair that the registry drops is marked, and not read."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._table = KeyedTable(
            spark,
            f"{output_dir}/live_links",
            f"{links.LINK_SCHEMA}, is_listed BOOLEAN",
            PAIR_KEYS,
        )

    def update(self, changed_links: DataFrame, _: int) -> None:
        self._table.upsert(changed_links)

    def read(self) -> DataFrame:
        return self._table.read().where("is_listed").select(*links.LINK_COLUMNS)


def _stream_listed_pairs(fleet: FleetTables, output_dir: str) -> DataFrame:
    """Sync the job's changelog of listed pairs with the registry and return it as a stream."""
    spark = fleet.spark
    path = f"{output_dir}/listings"
    if files.exists(spark, path):
        with scratch_scope(spark):
            changes = materialize(
                compute_listing_changes(
                    spark.read.schema(LISTING_SCHEMA).parquet(path), fleet.pairs
                )
            )
            if not changes.isEmpty():
                changes.write.parquet(path, mode="append")
    else:
        fleet.pairs.selectExpr(
            *PAIR_KEYS, "1L AS edition", "true AS is_listed"
        ).write.parquet(path)
    return spark.readStream.schema(LISTING_SCHEMA).parquet(path)


def stream_link_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert link history changes into the ``live_links`` table as messages arrive."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    changes = links.get_links_with_listing_status(
        job.messages, _stream_listed_pairs(FleetTables(spark, data_dir), job.folder)
    )
    live_links = LiveLinks(spark, job.folder)
    job.run(StreamFlow("links", changes, live_links.update))
    return live_links.read()


def stream_fleet_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Republish the fleet report after every batch, as the ``report`` table and the ``things`` CSV.

    Only the registry and the stored links are reread; old messages are never reprocessed.
    """
    fleet = FleetTables(spark, data_dir)
    job = StreamJob(spark, data_dir, output_dir, pace)
    things, sensors = fleet.things, fleet.sensors
    changes = links.get_links_with_listing_status(
        job.messages, _stream_listed_pairs(fleet, job.folder)
    )
    live_links = LiveLinks(spark, job.folder)
    table_versions = Versions(spark, f"{job.folder}/report")
    csv_versions = Versions(spark, f"{job.folder}/things")

    def publish_report() -> None:
        report_df = report.assemble_report(
            things, sensors, materialize(live_links.read())
        )
        published_df = spark.read.schema(report_df.schema).parquet(
            table_versions.publish(report_df.write.format("parquet"))
        )
        csv_versions.publish(csv_writer(published_df))

    def process_batch(changed_links: DataFrame, batch_id: int) -> None:
        live_links.update(changed_links, batch_id)
        publish_report()

    job.run(StreamFlow("report", changes, process_batch))
    if not csv_versions.live():
        publish_report()
    return read_table(spark, f"{job.folder}/report")
