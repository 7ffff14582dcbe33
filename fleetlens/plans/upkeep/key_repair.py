"""Repair missing or misspelled message keys by matching the messages to their links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from fleetlens.functions.times import has_plausible_timestamp
from fleetlens.operators import links
from fleetlens.operators import messages as msg
from fleetlens.operators.intervals import with_covering_interval
from fleetlens.operators.joins import balanced_join, lookup_join
from fleetlens.operators.sensors import PAIR_KEYS, names
from fleetlens.plans.audits.assignments import suggest_names
from fleetlens.plans.fleet import FleetTables
from fleetlens.session import run_concurrently
from fleetlens.sources.json_records import rejects_of
from fleetlens.sources.ledger import Quarantine, open_quarantine
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import publish_table

SOURCE = "payloads"


def find_invalid_key_messages(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return deduplicated messages with a null device ID or a missing or unregistered sensor name."""
    flagged = lookup_join(
        messages,
        names(sensors).withColumn("is_known", lit(True)),
        ["human_name"],
        "left",
        "seq",
    )
    invalid_df = flagged.where(col("is_known").isNull() | col("prod_name").isNull())
    return msg.without_copies(invalid_df, *messages.drop("seq").columns)


def match_misspelled_pairs(
    invalid_df: DataFrame, sensors: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Map original keys to the closest registered name, ``sensor``, if it forms a registered pair with the device."""
    suggestions = suggest_names(invalid_df, sensors).select(
        "human_name", col("suggestion").alias("sensor")
    )
    candidates = balanced_join(
        msg.filter_with_pair_keys(invalid_df).select(*PAIR_KEYS).distinct(),
        suggestions,
        ["human_name"],
    )
    return balanced_join(
        candidates,
        pairs.withColumnRenamed("human_name", "sensor"),
        ["sensor", "prod_name"],
    )


def match_by_period(invalid_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Return, per ``seq``, the number of link periods covering the message's timestamp and one of them as ``cover``.

    Periods are matched by device, or by sensor if the device ID is null.
    """
    join_keys = {
        "by_device": col("prod_name").isNotNull(),
        "key": coalesce("prod_name", "human_name"),
    }
    points = (
        invalid_df.where(has_plausible_timestamp())
        .withColumns(join_keys)
        .select("seq", "time_stamp", *join_keys)
    )
    keyed_periods = periods.selectExpr(
        "*", "stack(2, true, prod_name, false, human_name) AS (by_device, key)"
    )
    matches = with_covering_interval(
        points, keyed_periods, list(join_keys), "time_stamp", "link_date", "unlink_date"
    )
    return matches.select("seq", "n_covering", "cover")


def with_repaired_keys(
    messages: DataFrame, sensors: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each invalid-key payload with its ``outcome`` and, if matched, the repaired ``sensor`` and ``prod_name``.

    The outcome is ``respelt`` if the closest registered name and the device form a registered pair. Otherwise it is
    ``by_time`` if the timestamp is plausible and falls within exactly one link of the device (or of the sensor, if the
    device ID is null), ``ambiguous`` if several links match, and ``unplaced`` if none does. Link periods are derived
    from the original messages, never from repaired ones.
    """
    invalid_df, periods = run_concurrently(
        messages.sparkSession,
        lambda: materialize(find_invalid_key_messages(messages, sensors)),
        lambda: materialize(links.get_trusted_periods(pairs, messages)),
    )
    has_name_match = col("sensor").isNotNull()
    n_covering = col("n_covering")
    outcome = (
        when(has_name_match, "respelt")
        .when(n_covering == 1, "by_time")
        .when(n_covering > 1, "ambiguous")
    )
    repair_cols = {
        "outcome": outcome.otherwise("unplaced"),
        "sensor": when(has_name_match, col("sensor")).when(
            n_covering == 1, col("cover.human_name")
        ),
        "prod_name": when(has_name_match, col("id")).when(
            n_covering == 1, col("cover.prod_name")
        ),
    }
    return (
        lookup_join(
            invalid_df,
            match_misspelled_pairs(invalid_df, sensors, pairs),
            PAIR_KEYS,
            "left",
            "seq",
        )
        .join(match_by_period(invalid_df, periods), "seq", "left")
        .transform(msg.to_payloads)
        .select(
            *msg.to_payloads(invalid_df).columns,
            *(value.alias(name) for name, value in repair_cols.items()),
        )
    )


def _update_quarantine(repair_results: DataFrame, quarantine: Quarantine) -> None:
    """Quarantine unrepaired messages and resolve previously quarantined ones that this run repaired."""
    message = struct(*repair_results.drop("outcome", "sensor", "prod_name").columns)
    raw_json = to_json(message, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    is_repaired = col("sensor").isNotNull()
    unrepaired_df = repair_results.where(~is_repaired).withColumns(
        {"raw": raw_json, "reason": col("outcome")}
    )
    quarantine.add(rejects_of(unrepaired_df, SOURCE, "seq", "received_at"))
    repaired_df = repair_results.where(is_repaired).selectExpr(
        "seq AS record_id", "outcome AS resolution"
    )
    quarantine.resolve(
        quarantine.history(SOURCE).drop("resolution").join(repaired_df, "record_id")
    )


def payload_key_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair messages with a missing or unregistered key, publish them as ``repaired_messages``, and quarantine the rest.

    The table keeps all message columns, including the original keys, and adds the repaired keys.
    """
    fleet = FleetTables(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    repair_results = materialize(
        with_repaired_keys(fleet.messages, fleet.sensors, fleet.pairs)
    )
    publish_table(
        repair_results.where(col("sensor").isNotNull()),
        f"{output_dir}/repaired_messages",
    )
    _update_quarantine(repair_results, open_quarantine(spark, output_dir))
    return repair_results.select(
        "seq", "id", "human_name", "outcome", "sensor", "prod_name"
    )
