"""Reprocess quarantined payload lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, is_variant_null, when, year

from fleetlens.functions.columns import evaluated_once
from fleetlens.functions.json_text import quote_numbers, string_value
from fleetlens.functions.loose_times import (
    MISSING,
    UNREADABLE,
    detect_timestamp_format,
    parse_timestamp_with_format,
)
from fleetlens.functions.times import EPOCH_UNITS, truncate_to_day
from fleetlens.operators import messages
from fleetlens.plans.ingest.loads import scan_payloads
from fleetlens.session import get_choice_setting
from fleetlens.sources import payload_export
from fleetlens.sources.json_files import EPOCH_UNIT_SETTING
from fleetlens.sources.json_records import with_json
from fleetlens.sources.ledger import open_loaded_messages, open_quarantine
from fleetlens.sources.scratch import materialize, output_folder

FIRST_YEAR, LAST_YEAR = 1970, 9999

_TIMESTAMP_ONLY_SCHEMA = "STRUCT<time_stamp: VARIANT>"


def reparse_rejects(rejects: DataFrame, epoch_unit: str = "auto") -> DataFrame:
    """Add each quarantined line's parsed fields, its timestamp format (``form``) and, if parseable, its ``time_stamp``.

    A line whose ``resolution`` records a format is parsed with that format again, regardless of the current epoch unit.
    """
    value = col("value.time_stamp")
    text = col("text")
    time_format = col("form")
    parsed_time = col("moment")
    # Parsing rounds long numbers, so parse each line twice: once for the value's type and once for its literal text.
    type_flags = {
        "is_missing": value.isNull() | is_variant_null(value),
        "is_string": string_value(value).isNotNull(),
    }
    typed_df = (
        with_json(rejects.drop("reason"), col("raw"), _TIMESTAMP_ONLY_SCHEMA)
        .withColumns(type_flags)
        .drop("value", "reason")
    )
    text_df = with_json(
        typed_df, quote_numbers(col("raw")), _TIMESTAMP_ONLY_SCHEMA
    ).withColumn("text", string_value(value))
    is_valid_time = year(truncate_to_day(parsed_time)).between(FIRST_YEAR, LAST_YEAR)
    result_cols = {
        "form": when(col("is_missing"), MISSING)
        .when(is_valid_time, time_format)
        .otherwise(UNREADABLE),
        "time_stamp": when(is_valid_time, parsed_time),
    }
    return (
        text_df.withColumn(
            "form",
            coalesce(
                "resolution",
                detect_timestamp_format(text, ~col("is_string"), epoch_unit),
            ),
        )
        .withColumn(
            "moment", evaluated_once(parse_timestamp_with_format(text, time_format))
        )
        .select(
            *rejects.drop("reason", "raw").columns,
            col("raw").alias("line"),
            "is_missing",
            "form",
            "moment"
        )
        .transform(payload_export.check_lines)
        .withColumns(result_cols)
        .drop("is_missing", "moment", "reason", "raw")
        .transform(messages.with_operator)
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover lines quarantined for a bad timestamp: epoch values, UTC offsets, fractional seconds and day-first dates.

    The export is first loaded with ``scan_payloads``, which is idempotent. Recovered lines are appended to
    ``loaded_messages`` before being marked as resolved, so an interruption loses none and a rerun duplicates none.
    The epoch unit (seconds or milliseconds) is inferred from magnitude unless ``spark.fleetlens.epochUnit`` specifies
    it. Returns every line ever quarantined for a bad timestamp.
    """
    output_dir = output_folder(spark, output_dir)
    epoch_unit = get_choice_setting(spark, EPOCH_UNIT_SETTING, ["auto", *EPOCH_UNITS])
    scan_payloads(spark, data_dir, output_dir)
    quarantine = open_quarantine(spark, output_dir)
    bad_time_rejects = quarantine.history(payload_export.SOURCE).where(
        col("reason") == "bad_time"
    )
    lines = materialize(
        reparse_rejects(bad_time_rejects, epoch_unit).withColumn(
            "seq", col("record_id")
        )
    )
    recovered = lines.where(col("time_stamp").isNotNull() & col("resolution").isNull())
    # Fall back to the event time for rejects stored without a received time.
    received_at = coalesce("received_at", "time_stamp")
    open_loaded_messages(spark, output_dir).add(
        recovered.withColumn("received_at", received_at)
    )
    quarantine.resolve(recovered.withColumn("resolution", col("form")))
    return lines.select("seq", "id", "human_name", "form", "time_stamp", "operator")
