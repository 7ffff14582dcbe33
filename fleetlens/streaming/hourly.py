"""Count messages per operator and event-time hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, hour, unix_date, when

from fleetlens.functions.times import truncate_to_day, has_plausible_timestamp, hour_of
from fleetlens.operators import messages as msg
from fleetlens.sources.ledger import Ledger, message_ledger
from fleetlens.sources.scratch import materialize
from fleetlens.sources.versions import KeyedTable
from fleetlens.streaming.runner import StreamFlow, Pace, StreamJob

ON_TIME_DELAY = timedelta(hours=24)
HOURLY_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, operator STRING, messages BIGINT, things BIGINT"
)
COUNTED_SCHEMA = (
    "seq BIGINT, hour_start TIMESTAMP_NTZ, operator STRING, prod_name STRING"
)
SENDERS_SCHEMA = (
    "hour BIGINT, hour_start TIMESTAMP_NTZ, operator STRING, prod_name STRING"
)
EXCLUDED_SCHEMA = """
    seq BIGINT, prod_name STRING, human_name STRING, time_stamp TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
    operator STRING, reason STRING"""

_SENDER_KEYS = ["operator", "prod_name"]


def classify(messages: DataFrame) -> DataFrame:
    """Add an exclusion ``reason`` to each message, or null if the message is on time.

    Event time is compared with the message's own arrival time rather than a watermark, so a device clock that runs
    ahead cannot cause other messages to be marked late.
    """
    reason = (
        when(has_plausible_timestamp(ON_TIME_DELAY), None)
        .when(col("time_stamp").isNull(), "undated")
        .when(col("time_stamp") < col("received_at"), "late")
        .otherwise("ahead")
    )
    return msg.with_operator(messages).select(
        "seq",
        "prod_name",
        "human_name",
        "time_stamp",
        "received_at",
        "operator",
        reason.alias("reason"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "operator").agg(
        *(F.sum(name).alias(name) for name in ("messages", "things"))
    )


def compute_count_deltas(new_messages: DataFrame, new_senders: DataFrame) -> DataFrame:
    """Return a batch's message and device count increments. A device is counted once per hour and operator."""
    message_deltas = new_messages.selectExpr(
        "hour_start", "operator", "1L AS messages", "0L AS things"
    )
    return _sum_counts(
        message_deltas.union(
            new_senders.selectExpr("hour_start", "operator", "0L", "1L")
        )
    )


def apply_count_deltas(current_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated counts of all operators for the hours present in ``deltas``."""
    return _sum_counts(
        current_counts.join(deltas, "hour_start", "left_semi").union(deltas)
    )


def stream_operator_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count messages and devices per hour in ``operator_hourly``; late and misdated messages go to ``set_aside``."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    day = truncate_to_day(col("hour_start"))
    table = KeyedTable(
        spark,
        f"{job.folder}/operator_hourly",
        HOURLY_SCHEMA,
        ["hour_start"],
        period=day,
    )
    counted_ledger = message_ledger(
        spark, f"{job.folder}/hourly_messages", COUNTED_SCHEMA, "hour_start"
    )
    sender_ledger = Ledger(
        spark,
        f"{job.folder}/hourly_senders",
        SENDERS_SCHEMA,
        "hour",
        "day",
        day,
        _SENDER_KEYS,
    )
    excluded_ledger = message_ledger(spark, f"{job.folder}/set_aside", EXCLUDED_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.last_batch_id() == batch_id:
            return
        on_time = batch.where(col("reason").isNull()).withColumn(
            "hour_start", hour_of(col("time_stamp"))
        )
        excluded_ledger.add(batch.where(col("reason").isNotNull()))
        new_messages = counted_ledger.add_and_list(on_time, str(batch_id))
        epoch_hour = (24 * unix_date(day) + hour("hour_start")).cast("long")
        new_senders = sender_ledger.add_and_list(
            msg.filter_with_device_id(new_messages).withColumn("hour", epoch_hour),
            str(batch_id),
        )
        deltas = materialize(compute_count_deltas(new_messages, new_senders))
        (affected_days,) = deltas.agg(collect_set(day)).first()
        table.upsert(
            apply_count_deltas(table.read(affected_days.__contains__), deltas), batch_id
        )

    job.run(StreamFlow("operator_hourly", classify(job.messages), process_batch))
    return table.read()
