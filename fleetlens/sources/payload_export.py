"""Read the payload store's raw JSON lines (the ``payload_lines`` table)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from fleetlens.functions.columns import evaluated_once
from fleetlens.functions.json_text import json_value, number_value, string_value
from fleetlens.functions.times import utc_moment
from fleetlens.sources.json_records import rejects_of, with_json
from fleetlens.sources.scratch import materialize

SOURCE = "payload_lines"

# Map each JSON key to the parser for its expected type.
_LINK_FIELDS = {
    "id": string_value,
    "human_name": string_value,
    "time_stamp": string_value,
    "qnwinfo": json_value,
}
_READINGS = {
    "hauteur": number_value,
    "temperature": number_value,
    "image": string_value,
    "battery": number_value,
}


def check_lines(lines: DataFrame, with_readings: bool = True) -> DataFrame:
    """Parse every ``line`` into typed columns. A rejected line gets a ``reason`` and keeps its text as ``raw``."""
    parsers = _LINK_FIELDS | _READINGS if with_readings else _LINK_FIELDS
    fields = struct(
        *(parse(col(f"value.{name}")).alias(name) for name, parse in parsers.items())
    )
    reason = coalesce(
        "reason",
        when(col("id").isNull() | col("human_name").isNull(), "no_key"),
        when(col("time_stamp").isNull(), "bad_time"),
    )
    return (
        with_json(
            lines,
            col("line"),
            f"STRUCT<{', '.join(f'{name}: VARIANT' for name in parsers)}>",
        )
        .withColumn("fields", evaluated_once(fields))
        .select(
            *lines.drop("line").columns, "fields.*", "reason", col("line").alias("raw")
        )
        .withColumn("time_stamp", utc_moment(col("time_stamp")))
        .withColumn("reason", reason)
        .withColumn("raw", when(col("reason").isNotNull(), col("raw")))
    )


def check_and_materialize_lines(
    lines: DataFrame, with_readings: bool = True
) -> DataFrame:
    """Materialize ``check_lines`` for reuse, partitioned by ``reason`` so each consumer scans only the lines it needs."""
    return materialize(check_lines(lines, with_readings), partition_by=["reason"])


def accepted_lines(checked_df: DataFrame) -> DataFrame:
    """Return the valid lines, including duplicates, in the ``payloads`` table schema."""
    reading_columns = (name for name in _READINGS if name in checked_df.columns)
    return checked_df.where(col("reason").isNull()).select(
        "seq", *_LINK_FIELDS, "received_at", *reading_columns
    )


def rejected_lines(checked_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the invalid lines, including duplicates."""
    return rejects_of(checked_df, SOURCE, "seq", "received_at")
