"""Streaming tables with one row per device. The state store also holds one row per device and never evicts it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_json, when

from fleetlens.functions.columns import is_finite
from fleetlens.operators import devices
from fleetlens.operators import messages as msg
from fleetlens.sources.json_records import rejects_of
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.versions import KeyedTable
from fleetlens.streaming.runner import StreamFlow, Pace, StreamJob

CATALOG_SCHEMA = """
    prod_name STRING, update_id BIGINT, changed_at TIMESTAMP_NTZ, status STRING, serial_number STRING, version STRING,
    hauteur STRING, temperature STRING, image STRING, deactivation_date STRING"""
STATE_SCHEMA = """
    prod_name STRING, first_received TIMESTAMP_NTZ, last_received TIMESTAMP_NTZ, last_seq BIGINT, human_name STRING,
    operator STRING, battery DOUBLE"""


def stream_catalog_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert registry updates into the ``live_catalog`` table, quarantining those without a device ID."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    table = KeyedTable(
        spark, f"{job.folder}/live_catalog", CATALOG_SCHEMA, ["prod_name"]
    )
    quarantine = open_quarantine(spark, job.folder)
    catalog_df = (
        devices.get_latest_updates(job.updates)
        .transform(devices.with_version)
        .transform(devices.with_capabilities)
        .transform(devices.with_deactivation_date)
    )
    rejected_df = (
        job.stream("thing_updates")
        .where(col("id").isNull())
        .select(
            "update_id",
            "changed_at",
            lit("no_key").alias("reason"),
            to_json(struct("*")).alias("raw"),
        )
        .transform(rejects_of, "thing_updates", "update_id", "changed_at")
    )
    job.run(
        StreamFlow("catalog", catalog_df, lambda batch_df, _: table.upsert(batch_df)),
        StreamFlow(
            "catalog_rejects", rejected_df, lambda batch_df, _: quarantine.add(batch_df)
        ),
    )
    return table.read()


def device_states(messages: DataFrame) -> DataFrame:
    """Return each device's first and last arrival time, and the latest valid value of each field by arrival order."""
    arrival_order = struct("received_at", "seq")

    def get_latest_valid(col_name: str, is_valid: Column) -> Column:
        return max_by(col_name, when(is_valid, arrival_order)).alias(col_name)

    return (
        msg.with_operator(msg.filter_with_device_id(messages))
        .groupBy("prod_name")
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            max_by("seq", arrival_order).alias("last_seq"),
            get_latest_valid("human_name", col("human_name").isNotNull()),
            get_latest_valid("operator", col("operator").isNotNull()),
            get_latest_valid("battery", is_finite(col("battery"))),
        )
    )


def stream_device_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each device's latest arrival time, sensor, operator and battery level into the ``device_state`` table."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    table = KeyedTable(spark, f"{job.folder}/device_state", STATE_SCHEMA, ["prod_name"])
    job.run(
        StreamFlow(
            "device_state",
            device_states(job.messages),
            lambda batch_df, _: table.upsert(batch_df),
        )
    )
    return table.read()
