"""Data quality audits of message payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fleetlens.functions import hardware, modem
from fleetlens.functions.columns import evaluated_once
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join
from fleetlens.plans.fleet import FleetTables


def count_decode_outcomes(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Count messages by hardware version and by the outcome of decoding the ``qnwinfo`` modem field."""
    qnwinfo = col("qnwinfo")
    plmn_code = col("plmn_code")
    reply = col("reply")
    outcome = (
        when(plmn_code.isin(*modem.OPERATOR_NAMES), "named")
        .when(plmn_code.isNotNull(), "unknown_code")
        .when(qnwinfo.isNull() | (btrim(qnwinfo, lit(" \t\r\n")) == "null"), "absent")
        .when(reply.isNull(), "wrong_shape")
        .when(reply.contains(modem.NO_SERVICE), "no_service")
        .otherwise("unreadable")
    )
    return (
        msg.with_operator(messages)
        .withColumn("reply", when(plmn_code.isNull(), modem.extract_reply(qnwinfo)))
        .transform(msg.without_copies, "prod_name", outcome.alias("outcome"))
        .groupBy("prod_name", "outcome")
        .agg(count("*").alias("messages"))
        .transform(
            balanced_join, devices.select("prod_name", "version"), ["prod_name"], "left"
        )
        .groupBy("version", "outcome")
        .agg(F.sum("messages").alias("messages"), count("prod_name").alias("things"))
        .withColumn(
            "share",
            col("messages") / F.sum("messages").over(Window.partitionBy("version")),
        )
    )


def qnwinfo_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hardware version, why messages fail to resolve to a network operator."""
    fleet = FleetTables(spark, data_dir)
    return count_decode_outcomes(fleet.messages, fleet.devices)


def find_unknown_codes(messages: DataFrame) -> DataFrame:
    """Return the PLMN codes with no operator name, including the six-digit codes that the decoder skips."""
    qnwinfo = col("qnwinfo")
    plmn_code = col("plmn_code")
    parsed_code = coalesce(
        modem.extract_network_code(qnwinfo),
        modem.parse_network_code(modem.extract_reply(qnwinfo), digits=6),
    )
    known_countries = (
        modem.extract_country_code(lit(known_code))
        for known_code in modem.OPERATOR_NAMES
    )
    return (
        messages.withColumn("plmn_code", evaluated_once(parsed_code))
        .where(~plmn_code.isin(*modem.OPERATOR_NAMES))
        .transform(msg.without_copies, "plmn_code", "prod_name", "received_at")
        .groupBy("plmn_code")
        .agg(
            count("*").alias("messages"),
            count_distinct("prod_name").alias("things"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn(
            "known_country",
            modem.extract_country_code(plmn_code).isin(*known_countries),
        )
    )


def unknown_plmn_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PLMN codes missing from the operator name lookup table."""
    return find_unknown_codes(FleetTables(spark, data_dir).messages)


def find_capability_conflicts(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per device and capability that is expected but never reported, or reported but not expected."""
    delivered_flags = (
        has_value.alias(name) for name, has_value in msg.delivered().items()
    )
    capability_checks = (
        struct(
            lit(name).alias("capability"),
            expected.alias("expected"),
            col(name).alias("delivered"),
        )
        for name, expected in hardware.get_capabilities(col("version")).items()
    )
    return (
        msg.without_copies(
            msg.filter_with_device_id(messages), "prod_name", *delivered_flags
        )
        .groupBy("prod_name")
        .agg(
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in hardware.CAPABILITIES)
        )
        .join(devices, "prod_name")
        .select("prod_name", "version", "messages", inline(array(*capability_checks)))
        .where(col("expected") != (col("delivered") > 0))
        .withColumn("flag", hardware.to_yes_no(col("expected")))
        .select("prod_name", "capability", "version", "flag", "messages", "delivered")
    )


def capability_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices whose messages contradict the capabilities derived from their serial number."""
    fleet = FleetTables(spark, data_dir)
    return find_capability_conflicts(fleet.messages, fleet.devices)
