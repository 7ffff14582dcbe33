"""Match each in-service registration to the first subsequent message from its device.

A stream-stream join would either drop rows behind a watermark or keep every message in state. Instead, both sides
are stored in tables and each micro-batch recomputes only the affected registrations, so either side can arrive
arbitrarily late.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from fleetlens.functions.hardware import IN_SERVICE
from fleetlens.functions.times import truncate_to_day, interval_since_epoch
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.ordered import last_before, over_groups
from fleetlens.sources.ledger import message_ledger
from fleetlens.sources.scratch import materialize
from fleetlens.sources.versions import KeyedTable
from fleetlens.streaming.runner import StreamFlow, Pace, StreamJob

CONFIRMATION_WINDOW = timedelta(hours=24)
CONFIRMATIONS_SCHEMA = """
    update_id BIGINT, prod_name STRING, changed_at TIMESTAMP_NTZ, seq BIGINT, confirmed_at TIMESTAMP_NTZ,
    human_name STRING, operator STRING"""
ARRIVALS_SCHEMA = "seq BIGINT, prod_name STRING, received_at TIMESTAMP_NTZ, human_name STRING, operator STRING"

_REGISTRATION_COLUMNS = ("update_id", "prod_name", "changed_at")


def _deadline() -> Column:
    return col("changed_at") + lit(CONFIRMATION_WINDOW)


def confirm_registrations(registrations: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Join each distinct registration to its device's first arrival within the confirmation window, or to nulls.

    This is a forward as-of join: both inputs are unioned and sorted by descending time per device, so each
    registration matches the closest preceding arrival row.
    """
    window_days = explode(
        sequence(truncate_to_day(col("changed_at")), truncate_to_day(_deadline()))
    )
    device_days_df = registrations.select(
        "prod_name", window_days.alias("day")
    ).distinct()
    candidates_df = (
        arrivals.withColumn("day", truncate_to_day(col("received_at")))
        .transform(balanced_join, device_days_df, ["prod_name", "day"], "left_semi")
        .select(
            "prod_name",
            (-interval_since_epoch(col("received_at"))).alias("age"),
            lit(False).alias("is_registration"),
            bitwise_not("seq").alias("tie_breaker"),
            struct(
                "seq",
                col("received_at").alias("confirmed_at"),
                "human_name",
                "operator",
            ).alias("arrival"),
        )
    )
    events_df = registrations.select(
        *_REGISTRATION_COLUMNS,
        (-interval_since_epoch(col("changed_at"))).alias("age"),
        lit(True).alias("is_registration"),
        col("update_id").alias("tie_breaker"),
    ).unionByName(candidates_df, allowMissingColumns=True)
    sort_cols = ["age", "is_registration", "tie_breaker"]
    return (
        over_groups(
            materialize(events_df),
            ["prod_name"],
            sort_cols,
            next=last_before(col("arrival")),
        )
        .where("is_registration")
        .withColumn("next", when(col("next.confirmed_at") <= _deadline(), col("next")))
        .select(*_REGISTRATION_COLUMNS, "next.*")
    )


def find_affected_registrations(
    existing_df: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return the existing registrations that the new arrivals may confirm for the first time or at an earlier time."""
    time_ranges_df = arrivals.groupBy("prod_name").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return (
        balanced_join(existing_df, time_ranges_df, ["prod_name"])
        .where(
            (col("changed_at") <= col("last"))
            & (col("first") <= coalesce("confirmed_at", _deadline()))
        )
        .select(*_REGISTRATION_COLUMNS)
    )


def _candidate_registration_dates(arrivals: DataFrame) -> set[date]:
    """Return the dates of the registrations that these arrivals could confirm."""
    days = sequence(
        truncate_to_day(col("received_at") - lit(CONFIRMATION_WINDOW)),
        truncate_to_day(col("received_at")),
    )
    return {day for (day,) in arrivals.select(explode(days)).distinct().collect()}


def stream_install_confirmation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``confirmations``, matching each in-service registration to its device's first message within 24 hours."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    registration_date = truncate_to_day(col("changed_at"))
    table = KeyedTable(
        spark,
        f"{job.folder}/confirmations",
        CONFIRMATIONS_SCHEMA,
        ["update_id"],
        period=registration_date,
    )
    ledger = message_ledger(spark, f"{job.folder}/arrivals", ARRIVALS_SCHEMA)
    registrations = job.updates.where(col("status") == IN_SERVICE).select(
        *_REGISTRATION_COLUMNS
    )
    arrivals = msg.with_operator(job.messages).select(
        "seq", "prod_name", "received_at", "human_name", "operator"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_arrivals = batch_df.where(col("seq").isNotNull())
        new_registrations = batch_df.where(col("update_id").isNotNull()).select(
            *_REGISTRATION_COLUMNS
        )
        ledger.add(new_arrivals)
        existing_df = table.read(
            _candidate_registration_dates(new_arrivals).__contains__
        )
        pending_df = materialize(
            new_registrations.union(
                find_affected_registrations(existing_df, new_arrivals)
            ).distinct()
        )
        window_bounds_df = pending_df.select(
            explode(array("changed_at", _deadline())).alias("received_at")
        )
        table.upsert(
            confirm_registrations(
                pending_df, ledger.around(window_bounds_df, "received_at")
            )
        )

    events_df = msg.filter_with_device_id(
        registrations.unionByName(arrivals, allowMissingColumns=True)
    )
    job.run(StreamFlow("confirmations", events_df, process_batch))
    return table.read()
