"""Views of the payload store: decoded messages, and the first and last message of each pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from fleetlens.functions import modem
from fleetlens.operators import messages
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.segments import SegmentStore


def payload_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every message with its modem reply, network code and operator."""
    return messages.to_payloads(
        messages.decode_messages(FleetTables(spark, data_dir).messages)
    )


def normalize_qnwinfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the modem reply from each message's ``qnwinfo`` JSON value."""
    return messages.with_reply(
        messages.without_copies(FleetTables(spark, data_dir).messages, "qnwinfo")
    )


def plmn_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five-digit network code of every message."""
    return messages.without_copies(
        FleetTables(spark, data_dir).messages,
        modem.extract_network_code(col("qnwinfo")).alias("plmn_code"),
    )


def operator_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct network codes in the messages with their operator names."""
    codes = (
        messages.filter_known_network(FleetTables(spark, data_dir).messages)
        .select("plmn_code")
        .distinct()
    )
    return codes.withColumn("operator", modem.lookup_operator_name(col("plmn_code")))


def filter_pair_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs: DataFrame | None = None,
    segments: str = "",
) -> DataFrame:
    """Return all payloads for the given pairs (default: every sensor with its active device).

    If ``segments`` points to the output of ``payload_store_compaction``, only files containing these pairs are read.
    """
    fleet = FleetTables(spark, data_dir)
    pairs = fleet.sensors if pairs is None else pairs
    if segments:
        return SegmentStore(spark, segments).payloads_of(pairs)
    return messages.to_payloads(messages.filter_by_pairs(fleet.messages, pairs))


def _get_boundary_messages(
    fleet: FleetTables, boundary: str, pairs: DataFrame | None, segments: str
) -> DataFrame:
    if segments:
        store = SegmentStore(fleet.spark, segments)
        messages_df = messages.from_payloads(
            store.read() if pairs is None else store.payloads_of(pairs, only=boundary)
        )
    else:
        messages_df = (
            fleet.messages
            if pairs is None
            else messages.filter_by_pairs(fleet.messages, pairs)
        )
    return messages.get_pair_bounds(messages_df).select(*PAIR_KEYS, f"{boundary}.*")


def first_payload(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs: DataFrame | None = None,
    segments: str = "",
) -> DataFrame:
    """Return the earliest message for each given pair (default: every pair in the store)."""
    return _get_boundary_messages(
        FleetTables(spark, data_dir), "first", pairs, segments
    )


def last_payload(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs: DataFrame | None = None,
    segments: str = "",
) -> DataFrame:
    """Return the latest message for each given pair (default: every pair in the store)."""
    return _get_boundary_messages(FleetTables(spark, data_dir), "last", pairs, segments)


def pair_payload_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and first and last message details for every pair in the store, registered or not."""
    messages_df = FleetTables(spark, data_dir).messages
    # Duplicates do not affect the bounds, so only the count shuffles a row per message, and it omits the modem field.
    counts = (
        messages.dated(messages_df)
        .groupBy(*PAIR_KEYS)
        .agg(count_distinct("seq").alias("messages"))
    )
    return (
        messages.get_pair_bounds(messages_df)
        .join(counts, PAIR_KEYS)
        .transform(messages.with_operator, "first.qnwinfo", "first_operator")
        .transform(messages.with_operator, "last.qnwinfo", "last_operator")
        .select(
            *PAIR_KEYS,
            col("first.seq").alias("first_seq"),
            col("first.time_stamp").alias("first_time"),
            "first_operator",
            col("last.seq").alias("last_seq"),
            col("last.time_stamp").alias("last_time"),
            "last_operator",
            "messages",
        )
    )
