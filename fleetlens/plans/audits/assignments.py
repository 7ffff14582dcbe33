"""Audits that reconcile the sensor-device assignments seen in messages with the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from fleetlens.functions.names import folded_name
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join, lookup_join, shuffled_join
from fleetlens.operators.sensors import PAIR_KEYS, names
from fleetlens.operators.spelling import find_fuzzy_matches
from fleetlens.plans.audits.registry import count_rows_by_key
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize


def find_unlisted_pairs(
    messages: DataFrame, pairs: DataFrame, sensors: DataFrame, things: DataFrame
) -> DataFrame:
    """Return the sensor-device pairs that send messages but are not listed, with the first applicable ``cause``."""
    unmatched_messages = lookup_join(
        msg.filter_with_pair_keys(messages), pairs, PAIR_KEYS, "left_anti", "seq"
    )
    known_names = names(sensors).withColumn("is_sensor", lit(True))
    known_things = (
        things.select("prod_name").distinct().withColumn("is_thing", lit(True))
    )
    cause = (
        when(col("is_sensor").isNull(), "unknown_sensor")
        .when(col("is_thing").isNull(), "unknown_thing")
        .otherwise("not_in_history")
    )
    return (
        msg.without_copies(unmatched_messages, *PAIR_KEYS, "received_at")
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .transform(balanced_join, known_names, ["human_name"], "left")
        .transform(balanced_join, known_things, ["prod_name"], "left")
        .select(
            *PAIR_KEYS,
            cause.alias("cause"),
            "messages",
            "first_received",
            "last_received"
        )
    )


def unlisted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensor-device pairs that send messages but are missing from the link history."""
    fleet = FleetTables(spark, data_dir)
    return find_unlisted_pairs(fleet.messages, fleet.pairs, fleet.sensors, fleet.things)


def suggest_names(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each unregistered name in the messages with the closest registered name within two edits, if any.

    The registry grows with the fleet, so it is never broadcast. Instead, the messages are scanned twice: a count by
    name identifies the names missing from the registry, and only those are then looked up.
    """
    normalised_name = folded_name(col("human_name"))
    named_messages = messages.dropna(subset="human_name")
    unregistered = count_rows_by_key(
        ["human_name"], sent=named_messages, records=sensors
    ).where(col("records") == 0)
    unmatched_messages = lookup_join(
        named_messages,
        unregistered.select("human_name"),
        ["human_name"],
        "left_semi",
        "seq",
    )
    unmatched_names = materialize(
        unmatched_messages.groupBy("human_name")
        .agg(count_distinct("seq").alias("messages"))
        .withColumn("probe", normalised_name)
    )
    registered_names = materialize(
        names(sensors)
        .withColumn("entry", normalised_name)
        .groupBy("entry")
        .agg(F.min("human_name").alias("suggestion"))
    )
    best_matches = (
        find_fuzzy_matches(
            unmatched_names.select("probe").distinct(), registered_names.select("entry")
        )
        .transform(shuffled_join, registered_names, ["entry"])
        .groupBy("probe")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    suggestions = shuffled_join(unmatched_names, best_matches, ["probe"], "left")
    return suggestions.select(
        "human_name", "messages", "best.suggestion", "best.distance"
    )


def sensor_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered sensor for each misspelt name in the messages."""
    fleet = FleetTables(spark, data_dir)
    return suggest_names(fleet.messages, fleet.sensors)


def find_stale_assignments(sensors: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the assignments whose registered device differs from the device in the sensor's latest message."""
    latest_messages = msg.get_last_arrivals(
        msg.filter_with_device_id(messages), "human_name", ["prod_name"]
    )
    return (
        sensors.select("human_name", col("prod_name").alias("registered_thing"))
        .transform(
            balanced_join,
            latest_messages.withColumnRenamed("prod_name", "reporting_thing"),
            ["human_name"],
        )
        .where(~col("registered_thing").eqNullSafe(col("reporting_thing")))
        .select("human_name", "registered_thing", "reporting_thing", "last_received")
        .distinct()
    )


def active_thing_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors whose registered device is not the one that last reported for them."""
    fleet = FleetTables(spark, data_dir)
    return find_stale_assignments(fleet.sensors, fleet.messages)
