"""Archive expired messages from the payload store without changing the link history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from fleetlens.operators import messages as msg
from fleetlens.operators.joins import lookup_join, split_by_key
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.sources.archive import ArchivedStore
from fleetlens.sources.schemas import get_input_schema
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.tables import read_input

EXPIRED = "expired"


class RetentionRule:
    """Retention policy that keeps recent messages and the first and last message of each pair.

    The cutoff and the boundary messages are computed once. Age is measured from the latest ``received_at`` rather than
    the wall clock, so reruns are deterministic. Pairs are partially aggregated before the shuffle and joined back on
    ``seq``, so a high-volume pair does not become a hot key.
    """

    def __init__(self, payloads: DataFrame, period: timedelta):
        sort_key = struct("time_stamp", "seq")
        self.ends = materialize(
            msg.dated(msg.from_payloads(payloads))
            .groupBy(*PAIR_KEYS)
            .agg(
                F.min(sort_key)["seq"].alias("first"),
                F.max(sort_key)["seq"].alias("last"),
            )
            .selectExpr(
                "stack(2, first, 'first', nullif(last, first), 'last') AS (seq, reason)"
            )
            .dropna()
        )
        # The cutoff is passed as a string because a datetime literal would be interpreted in the local time zone.
        cutoff_expr = (F.max("received_at") - lit(period)).cast("string")
        cutoff, self.messages, seq_count = payloads.agg(
            cutoff_expr, count("*"), count("seq")
        ).first()
        self._cutoff = lit(cutoff).cast("timestamp_ntz")
        self.all_have_seq = seq_count == self.messages

    def by_age(self, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split messages at the cutoff into recent ones, with ``reason`` set to ``recent``, and all others."""
        received_at = col("received_at")
        recent_df = payloads.where(received_at >= self._cutoff).withColumn(
            "reason", lit("recent")
        )
        return recent_df, payloads.where(
            (received_at < self._cutoff) | received_at.isNull()
        )

    def look_up(self, older_df: DataFrame) -> DataFrame:
        """Add the retention ``reason`` to messages that are not recent."""
        return lookup_join(older_df, self.ends, ["seq"], "left", "seq").fillna(
            {"reason": EXPIRED}
        )


def with_retention_reason(payloads: DataFrame, rule: RetentionRule) -> DataFrame:
    """Add each message's retention ``reason``: ``recent``, ``first`` or ``last`` of its pair, or else ``expired``.

    Only older messages that may be the first or last of a pair are joined, and only once; the rest are never shuffled.
    Selecting either the expired or the retained messages takes one scan of the payloads.
    """
    recent_df, older_df = rule.by_age(payloads)
    candidates_df, unmatched_df = split_by_key(older_df, rule.ends, "seq")
    expired_df = unmatched_df.withColumn("reason", lit(EXPIRED))
    return recent_df.unionByName(materialize(rule.look_up(candidates_df))).unionByName(
        expired_df
    )


def payload_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: float = 30.0,
) -> DataFrame:
    """Move messages older than ``days`` from ``payload_store`` to ``payload_archive``, except each pair's first and last.

    Input messages that are in neither table are first inserted into the store; the input is never modified. Returns
    every message with its ``place`` and retention ``reason``. ``time_stamp`` may have any type the session declares.
    """
    if days < 0:
        raise ValueError(f"The retention period must not be negative; got {days} days.")
    payloads = read_input(spark, data_dir, "payloads")
    period = timedelta(days=days)
    store = ArchivedStore(
        spark, output_folder(spark, output_dir), get_input_schema(spark, "payloads")
    )
    store.admit(payloads)
    rule = RetentionRule(store.stored(), period)
    labeled_df = with_retention_reason(store.stored(), rule)
    is_expired = col("reason") == EXPIRED
    store.move(
        leaving=labeled_df.where(is_expired),
        staying=labeled_df.where(~is_expired),
        messages=rule.messages,
    )
    if not rule.all_have_seq:
        # A null seq never matches the lookup, so the first or last message of a pair may have been archived.
        rule = RetentionRule(store.stored(), period)
    recent_df, older_df = rule.by_age(store.stored())
    key_columns = ["seq", "id", "human_name", "time_stamp", "received_at"]
    retained_df = recent_df.unionByName(rule.look_up(older_df)).select(
        *key_columns, lit("store").alias("place"), "reason"
    )
    return retained_df.union(
        store.archived().select(*key_columns, lit("archive"), lit(EXPIRED))
    )
