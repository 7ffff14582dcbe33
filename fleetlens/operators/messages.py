"""Operators for messages: payload store rows with ``id`` renamed to ``prod_name``, to match the other tables.

Rows with the same ``seq`` are *duplicates* (copies) of one message. *Resends* repeat a measurement under a new ``seq``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, min_by, sequence, struct

from fleetlens.functions import modem
from fleetlens.functions.columns import evaluated_once, is_non_empty, is_finite
from fleetlens.functions.times import truncate_to_day, has_plausible_timestamp
from fleetlens.operators.joins import (
    balanced_join,
    build_range_filter,
    filter_by_keys,
    split_by_key,
)
from fleetlens.operators.sensors import PAIR_KEYS


def from_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.withColumnRenamed("id", "prod_name")


def to_payloads(messages: DataFrame) -> DataFrame:
    return messages.withColumnRenamed("prod_name", "id")


def without_copies(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``seq``, keeping and shuffling only ``seq`` and the given columns."""
    # Faster than dropDuplicates, which runs one aggregate per column.
    return (
        messages.groupBy("seq")
        .agg(first(struct(*columns)).alias("message"))
        .select("seq", "message.*")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``seq``, keeping all columns. The input is read three times.

    Duplicates are detected from ``seq`` alone, so only candidate duplicates are sorted and shuffled as full rows.
    """
    duplicate_seqs = messages.groupBy("seq").count().where(col("count") > 1)
    candidates_df, unique_df = split_by_key(messages, duplicate_seqs, "seq")
    return unique_df.unionByName(
        without_copies(candidates_df, *messages.drop("seq").columns)
    )


def without_resends(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by pair and ``time_stamp``, taking the given columns from the message with the smallest ``seq``."""
    return messages.groupBy("time_stamp", *PAIR_KEYS).agg(
        *(min_by(name, "seq").alias(name) for name in columns)
    )


def filter_with_device_id(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null device ID."""
    return messages.where(col("prod_name").isNotNull())


def filter_with_pair_keys(messages: DataFrame) -> DataFrame:
    """Keep messages with non-null device and sensor IDs."""
    return filter_with_device_id(messages).where(col("human_name").isNotNull())


def dated(messages: DataFrame) -> DataFrame:
    """Keep messages with both pair keys and a non-null ``time_stamp``, whether or not it is plausible."""
    return filter_with_pair_keys(messages).where(col("time_stamp").isNotNull())


def filter_plausible_timestamps(messages: DataFrame) -> DataFrame:
    """Keep messages with both pair keys and a ``time_stamp`` consistent with their arrival time."""
    return filter_with_pair_keys(messages).where(has_plausible_timestamp())


def delivered() -> dict[str, Column]:
    """Map each capability to a predicate that checks whether a message has a usable value for it."""
    return {
        "hauteur": is_finite(col("hauteur")),
        "temperature": is_finite(col("temperature")),
        "image": is_non_empty(col("image")),
    }


def with_reply(messages: DataFrame) -> DataFrame:
    """Add the modem's ``reply``."""
    return messages.withColumn(
        "reply", evaluated_once(modem.extract_reply(col("qnwinfo")))
    )


def with_operator(
    messages: DataFrame, qnwinfo: str = "qnwinfo", name: str = "operator"
) -> DataFrame:
    """Add ``plmn_code`` and the network operator, decoded from a modem field."""
    decoded = messages.withColumn(
        "plmn_code", evaluated_once(modem.extract_network_code(col(qnwinfo)))
    )
    return decoded.withColumn(name, modem.lookup_operator_name(col("plmn_code")))


def with_network(messages: DataFrame) -> DataFrame:
    """Add the operator as ``with_operator`` does, but skip decoding if the ``plmn_code`` column already exists."""
    if "plmn_code" in messages.columns:
        return messages.withColumn(
            "operator", modem.lookup_operator_name(col("plmn_code"))
        )
    return with_operator(messages)


def filter_known_network(messages: DataFrame) -> DataFrame:
    """Add ``plmn_code`` and ``operator``, and keep messages with a non-null ``plmn_code``."""
    return with_network(messages).where(col("plmn_code").isNotNull())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message with its modem ``reply``, ``plmn_code`` and ``operator``."""
    return (
        without_copies(messages, "prod_name", "qnwinfo")
        .transform(with_reply)
        .withColumn("plmn_code", evaluated_once(modem.parse_network_code(col("reply"))))
        .select(
            "seq",
            "prod_name",
            "reply",
            "plmn_code",
            modem.lookup_operator_name(col("plmn_code")).alias("operator"),
        )
    )


def filter_by_pair(messages: DataFrame, human_name: str, prod_name: str) -> DataFrame:
    """Return all rows for one pair. The filter is pushed down to the scan."""
    return messages.where(
        (col("human_name") == human_name) & (col("prod_name") == prod_name)
    )


def filter_by_pairs(messages: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Return all rows for the requested pairs. Small requests are pushed down; duplicate requests are ignored."""
    return filter_by_keys(messages, requested_pairs, PAIR_KEYS, "seq")


def exclude_stored(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop messages whose ``seq`` is already stored. Only stored rows in the incoming ``seq`` ranges are read."""
    stored_seqs = (
        stored.where(build_range_filter(messages, "seq")).select("seq").distinct()
    )
    return balanced_join(messages, stored_seqs, ["seq"], "left_anti")


def get_pair_bounds(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the ``first`` and ``last`` message of each pair, ordered by ``time_stamp``, then ``seq``.

    Partial aggregation runs before the shuffle, so high-volume pairs do not cause skew. The modem field is left raw
    so that it only needs decoding once per pair. Supports streaming input.
    """
    message = struct("time_stamp", "seq", "qnwinfo")
    return (
        dated(messages)
        .groupBy(*PAIR_KEYS)
        .agg(F.min(message).alias("first"), F.max(message).alias("last"), *aggregates)
    )


def get_last_arrivals(
    messages: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``last_received`` and the given columns of the most recently received message for each non-null key."""
    return (
        messages.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(
                struct(col("received_at").alias("last_received"), "seq", *columns)
            ).alias("last")
        )
        .select(key, "last.*")
        .drop("seq")
    )


def arrival_date_range(messages: DataFrame) -> Column:
    """Return an array of every day from the earliest to the latest ``received_at``, as a scalar subquery."""
    return messages.agg(
        sequence(
            truncate_to_day(F.min("received_at")), truncate_to_day(F.max("received_at"))
        )
    ).scalar()


def max_received_at(messages: DataFrame) -> Column:
    """Return the table's latest ``received_at`` as a scalar subquery. Jobs use it as the current time."""
    return messages.agg(F.max("received_at")).scalar()
