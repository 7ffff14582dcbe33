"""Operators for links: sensor-device pairs with the timestamps of their first and last messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from fleetlens.functions import modem
from fleetlens.functions.columns import descending_sort_key
from fleetlens.functions.times import has_plausible_timestamp
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.sensors import PAIR_KEYS

LINK_VALUE_COLUMNS = ("link_date", "link_operator", "unlink_date")
LINK_COLUMNS = (*PAIR_KEYS, *LINK_VALUE_COLUMNS)
LINK_SCHEMA = """
    human_name STRING, prod_name STRING, link_date TIMESTAMP_NTZ, link_operator STRING, unlink_date TIMESTAMP_NTZ"""


def get_observed_links(messages: DataFrame) -> DataFrame:
    """Compute link dates for every pair that has sent a message, whether listed or not. Supports streaming input.

    The operator comes from the first message, even if it is null. ``unlink_date`` is the last-seen time, so it is also
    set for devices still in use. ``first_seq`` breaks ties on ``link_date`` when a later batch is merged.
    """
    return (
        msg.get_pair_bounds(messages, F.max("time_stamp").alias("unlink_date"))
        .transform(msg.with_operator, "first.qnwinfo", "link_operator")
        .withColumns(
            {"link_date": col("first.time_stamp"), "first_seq": col("first.seq")}
        )
        .select(*LINK_COLUMNS, "first_seq")
    )


def get_links_with_listing_status(
    messages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return link dates and the current ``is_listed`` flag for every pair from ``sensors.compute_listing_changes``.

    Dates are computed as in ``get_observed_links``. Both inputs feed a single aggregation with no join, so a streaming
    micro-batch updates only the pairs it contains.
    """
    message = struct("time_stamp", "seq", "qnwinfo").alias("message")
    return (
        msg.dated(messages)
        .select(*PAIR_KEYS, message)
        .unionByName(listings, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("message").alias("first"),
            F.max("message.time_stamp").alias("unlink_date"),
            max_by("is_listed", "edition").alias("is_listed"),
        )
        .where(col("is_listed").isNotNull())
        .transform(msg.with_operator, "first.qnwinfo", "link_operator")
        .withColumn("link_date", col("first.time_stamp"))
        .select(*LINK_COLUMNS, "is_listed")
    )


def merge_observed_links(earlier_links: DataFrame, later_links: DataFrame) -> DataFrame:
    """Merge the observed links of two message batches. The earlier batch takes precedence on an exact tie."""
    link_start = struct("link_date", "first_seq", "batch", "link_operator")
    return (
        earlier_links.withColumn("batch", lit(0))
        .unionByName(later_links.withColumn("batch", lit(1)))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(when(col("link_date").isNotNull(), link_start)).alias("first"),
            F.max("unlink_date").alias("unlink_date"),
        )
        .select(
            *PAIR_KEYS,
            "first.link_date",
            "first.link_operator",
            "unlink_date",
            "first.first_seq",
        )
    )


def attach_link_dates(pairs: DataFrame, observed_links: DataFrame) -> DataFrame:
    """Return the link history of the given pairs. Pairs without messages are kept with null dates."""
    return balanced_join(pairs, observed_links, PAIR_KEYS, "left").select(*LINK_COLUMNS)


def sort_for_publishing(links: DataFrame) -> DataFrame:
    """Sort by sensor. The secondary sort keys let a long history, or many identical rows, span several partitions."""
    return (
        links.withColumn("_origin", spark_partition_id())
        .orderBy(*PAIR_KEYS, "_origin")
        .drop("_origin")
    )


def latest_link(tie_breaker: str) -> Column:
    """Aggregate to the link with the latest ``link_date``. Nulls rank last; ties go to the smallest ``tie_breaker``."""
    return max_by(
        struct(tie_breaker, *LINK_VALUE_COLUMNS),
        struct("link_date", descending_sort_key(col(tie_breaker))),
    )


def get_latest_link_per_sensor(links: DataFrame) -> DataFrame:
    """Return the latest link for each sensor, with the sensor's link count in ``links``."""
    return (
        links.groupBy("human_name")
        .agg(latest_link("prod_name").alias("latest"), count("*").alias("links"))
        .select("human_name", "latest.*", "links")
    )


def get_link_span_per_device(links: DataFrame, *aggregates: Column) -> DataFrame:
    """Return when each device was first linked and last seen, across all its sensors."""
    return links.groupBy("prod_name").agg(
        F.min("link_date").alias("first_link_date"),
        F.max("unlink_date").alias("last_unlink_date"),
        *aggregates,
    )


def get_trusted_periods(pairs: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute link dates for the distinct pairs from plausible timestamps only. Pairs without any are dropped."""
    # Avoid a semi-join: Catalyst would push it below the aggregation and shuffle every message by its pair keys.
    return (
        msg.filter_plausible_timestamps(messages)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("time_stamp").alias("link_date"),
            F.max("time_stamp").alias("unlink_date"),
        )
        .join(pairs, PAIR_KEYS)
    )


def corrected(pairs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the trusted periods with their first known operator, flagging those that differ from the raw link history.

    Both versions of each link are computed in a single pass over the messages.
    """
    message = struct("time_stamp", "seq", "plmn_code")
    is_trusted = col("is_trusted")
    raw_columns = {
        "link_date": col("first.time_stamp"),
        "link_operator": modem.lookup_operator_name(col("first.plmn_code")),
        "unlink_date": col("last_time"),
    }
    return (
        msg.with_network(msg.dated(messages))
        .withColumn("is_trusted", has_plausible_timestamp())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(when(is_trusted, col("time_stamp"))).alias("link_date"),
            F.max(when(is_trusted, col("time_stamp"))).alias("unlink_date"),
            F.min(when(is_trusted & col("plmn_code").isNotNull(), message)).alias(
                "first_known"
            ),
            F.min(message).alias("first"),
            F.max("time_stamp").alias("last_time"),
        )
        .where(col("link_date").isNotNull())
        .join(pairs, PAIR_KEYS)
        .withColumn(
            "link_operator", modem.lookup_operator_name(col("first_known.plmn_code"))
        )
        .select(
            *LINK_COLUMNS,
            (
                struct(*raw_columns)
                != struct(*(value.alias(name) for name, value in raw_columns.items()))
            ).alias("corrected"),
        )
    )
