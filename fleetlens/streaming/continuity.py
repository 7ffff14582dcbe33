"""Sessionize messages into intervals of continuous service and detect the gaps between them.

Each micro-batch is pre-aggregated into session fragments, which are merged with the stored intervals for the same
keys. A late message can therefore extend an interval or merge two, and a high-volume device adds only a few rows to
the merge.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from fleetlens.functions.times import truncate_to_week
from fleetlens.operators import messages as msg
from fleetlens.operators import spells
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.sources.ledger import message_ledger
from fleetlens.sources.scratch import materialize
from fleetlens.sources.versions import KeyedTable
from fleetlens.streaming.runner import StreamFlow, Pace, StreamJob

MAX_SESSION_GAP = timedelta(hours=72)
SESSIONS_SCHEMA = """
    human_name STRING, prod_name STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, messages BIGINT,
    closed_in DATE"""
SESSION_MESSAGES_SCHEMA = """
    seq BIGINT, human_name STRING, prod_name STRING, time_stamp TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"""
CONTACT_SCHEMA = """
    prod_name STRING, first_received TIMESTAMP_NTZ, last_received TIMESTAMP_NTZ, alert_at TIMESTAMP_NTZ,
    recovered_at TIMESTAMP_NTZ, closed_in DATE"""
# Intervals are partitioned by the week the next one starts. A device's latest interval uses this sentinel date.
OPEN_END_DATE = date.max
CLOCK_SCHEMA = "clock STRING, received_at TIMESTAMP_NTZ"


def update_sessions(existing_df: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Return the updated sessions for the sensor-device pairs that have new messages.

    ``existing_df`` may omit sessions closed before the earliest new event time. If a pair has no sessions left in a
    weekly partition, a tombstone row of nulls is emitted for it.
    """
    affected_df = existing_df.join(
        new_messages.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi"
    )
    affected_df = materialize(affected_df.where(col("session_start").isNotNull()))
    next_start = lead("start").over(Window.partitionBy(*PAIR_KEYS).orderBy("start"))
    return (
        affected_df.selectExpr(
            *PAIR_KEYS, "session_start AS start", "session_end AS end", "messages"
        )
        .unionByName(
            spells.build_session_fragments(
                new_messages, PAIR_KEYS, "time_stamp", MAX_SESSION_GAP
            )
        )
        .transform(spells.unite, PAIR_KEYS, MAX_SESSION_GAP)
        .withColumn(
            "closed_in", coalesce(truncate_to_week(next_start), lit(OPEN_END_DATE))
        )
        .withColumnsRenamed({"start": "session_start", "end": "session_end"})
        .join(
            affected_df.select(*PAIR_KEYS, "closed_in").distinct(),
            [*PAIR_KEYS, "closed_in"],
            "full",
        )
    )


def _read_affected_intervals(
    table: KeyedTable, batch_df: DataFrame, time_col: str
) -> DataFrame:
    """Read the stored intervals that the batch can affect. Earlier weekly partitions are pruned before file listing."""
    (first_week,) = batch_df.agg(
        coalesce(truncate_to_week(F.min(time_col)), lit(OPEN_END_DATE))
    ).first()
    return table.read(lambda week: week >= first_week)


def stream_link_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``sessions``, splitting each pair's messages at gaps of over three days. Open sessions are included."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    closed_in = col("closed_in")
    table = KeyedTable(
        spark,
        f"{job.folder}/sessions",
        SESSIONS_SCHEMA,
        [*PAIR_KEYS, "closed_in"],
        period=closed_in,
    )
    ledger = message_ledger(
        spark, f"{job.folder}/session_messages", SESSION_MESSAGES_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch_id() == batch_id:
            return
        new_messages = ledger.add_and_list(batch_df, str(batch_id))
        table.upsert(
            update_sessions(
                _read_affected_intervals(table, batch_df, "time_stamp"), new_messages
            ),
            batch_id,
        )

    job.run(
        StreamFlow(
            "sessions",
            msg.filter_plausible_timestamps(job.messages).select(
                "seq", *PAIR_KEYS, "time_stamp", "received_at"
            ),
            process_batch,
        )
    )
    return table.read().where(col("session_start").isNotNull()).drop("closed_in")


def update_contact_intervals(
    existing_df: DataFrame, arrivals: DataFrame, now: Column
) -> DataFrame:
    """Return the updated contact intervals for devices that have new arrivals or have just become overdue.

    An interval has ``alert_at`` set if the gap after it exceeds the limit as of ``now``. ``existing_df`` may omit
    intervals closed before the earliest arrival. If a device has no intervals left in a weekly partition, a tombstone
    row of nulls is emitted for it.
    """
    key_cols = ["prod_name"]
    deadline = col("end") + lit(MAX_SESSION_GAP)
    existing_df = existing_df.withColumnsRenamed(
        {"first_received": "start", "last_received": "end"}
    )
    overdue_df = existing_df.where(col("alert_at").isNull() & (deadline < now))
    affected_df = existing_df.join(
        arrivals.select(*key_cols).union(overdue_df.select(*key_cols)).distinct(),
        key_cols,
        "left_semi",
    )
    affected_df = materialize(affected_df.where(col("start").isNotNull()))
    return (
        affected_df.unionByName(
            spells.build_session_fragments(
                arrivals, key_cols, "received_at", MAX_SESSION_GAP
            ),
            allowMissingColumns=True,
        )
        .transform(spells.unite, key_cols, MAX_SESSION_GAP)
        .select(
            *key_cols,
            col("start").alias("first_received"),
            col("end").alias("last_received"),
            when(deadline < now, deadline).alias("alert_at"),
            lead("start")
            .over(Window.partitionBy(*key_cols).orderBy("start"))
            .alias("recovered_at"),
        )
        .withColumn(
            "closed_in",
            coalesce(truncate_to_week(col("recovered_at")), lit(OPEN_END_DATE)),
        )
        .join(
            affected_df.select(*key_cols, "closed_in").distinct(),
            [*key_cols, "closed_in"],
            "full",
        )
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record an alert in ``contact`` when a device sends nothing for three days, and resolve it on the next message.

    The current time is the maximum ``received_at`` of all messages, so a replay raises the same alerts as the live run.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    key_cols = ["prod_name", "closed_in"]
    table = KeyedTable(
        spark,
        f"{job.folder}/contact",
        CONTACT_SCHEMA,
        key_cols,
        period=col("closed_in"),
    )
    clock_table = KeyedTable(
        spark, f"{job.folder}/clock", CLOCK_SCHEMA, ["clock"], max_change_sets=0
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        timestamps_df = (
            clock_table.read()
            .select("received_at")
            .union(batch_df.select("received_at"))
        )
        clock_table.upsert(
            timestamps_df.agg(
                lit("arrival").alias("clock"), F.max("received_at").alias("received_at")
            )
        )
        existing_df = _read_affected_intervals(table, batch_df, "received_at")
        table.upsert(
            update_contact_intervals(
                existing_df,
                msg.filter_with_device_id(batch_df),
                msg.max_received_at(clock_table.read()),
            )
        )

    job.run(
        StreamFlow(
            "silence_alerts",
            job.messages.select("prod_name", "received_at"),
            process_batch,
        )
    )
    return (
        table.read()
        .where(col("alert_at").isNotNull())
        .drop("first_received", "closed_in")
    )
