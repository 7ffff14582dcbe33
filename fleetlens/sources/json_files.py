"""Read input tables from JSON files exported by the registry and the payload store.

``<table>.jsonl`` holds one record per line and is split across tasks. ``<table>.json`` holds multiline documents, each
read by a single task: an array of records or, for ``sensors``, the registry's ``{"data": [...]}`` envelope. A malformed
record fails the job; exports that need a quarantine go through the raw tables instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampNTZType

from fleetlens.functions.json_text import json_value
from fleetlens.functions.times import (
    EPOCH_UNITS,
    epoch_to_timestamp,
    parse_iso_timestamp,
)
from fleetlens.session import get_choice_setting
from fleetlens.sources.schemas import get_input_schema

EPOCH_UNIT_SETTING = "spark.fleetlens.epochUnit"


def read_json_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a JSON file or folder using the table's declared schema."""
    schema = StructType.fromDDL(get_input_schema(spark, table))
    is_multiline = path.endswith(".json")
    reader = spark.read.options(multiLine=is_multiline, mode="FAILFAST")
    if table == "payloads":
        variant_schema = ", ".join(
            f"{name} VARIANT" for name in (*schema.names, "Item")
        )
        return _parse_payloads(reader.schema(variant_schema).json(path), schema)
    if table == "sensors" and is_multiline:
        return (
            reader.schema(f"data ARRAY<{schema.simpleString()}>")
            .json(path)
            .select(inline("data"))
        )
    return reader.schema(schema).json(path)


def _attribute(path: str, data_type: str = "variant") -> Column:
    return try_variant_get("Item", f"$.{path}", data_type)


def _parse_timestamp(name: str, value: Column, unit: str) -> Column:
    """Parse an ISO or epoch timestamp. Invalid non-null values raise, so that links never silently lose their dates."""
    fallback_text = when(
        _attribute(f"{name}.NULL").isNull(), _attribute(name, "string")
    )
    text = coalesce(value.cast("string"), fallback_text)
    parse_error = raise_error(
        concat(lit(f"Cannot read this {name} ({EPOCH_UNIT_SETTING} is {unit}): "), text)
    )
    return when(
        text.isNotNull(),
        coalesce(
            parse_iso_timestamp(text), epoch_to_timestamp(text, unit), parse_error
        ),
    )


def _parse_payloads(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast plain messages, or DynamoDB export items such as ``{"Item": {"id": {"S": "T1"}}}``, to the schema.

    Timestamps are ISO strings, in UTC unless they have an offset, or epoch values in the unit set by
    ``EPOCH_UNIT_SETTING``. A missing ``seq`` defaults to a content hash and a missing ``received_at`` to
    ``time_stamp``.
    """
    raw_columns = {
        field.name: coalesce(
            field.name, _attribute(f"{field.name}.S"), _attribute(f"{field.name}.N")
        )
        for field in schema
    }
    typed_columns = {
        field.name: raw_columns[field.name].try_cast(field.dataType) for field in schema
    }
    unit = get_choice_setting(
        raw_df.sparkSession, EPOCH_UNIT_SETTING, ["auto", *EPOCH_UNITS]
    )
    for name in ("time_stamp", "received_at"):
        data_type = schema[name].dataType
        typed_columns[name] = (
            _parse_timestamp(name, raw_columns[name], unit)
            if data_type == TimestampNTZType()
            else raw_columns[name].cast(data_type)
        )
    qnwinfo_items = _attribute("qnwinfo.L", "ARRAY<STRUCT<S: STRING>>")["S"]
    typed_columns["qnwinfo"] = coalesce(
        json_value(raw_columns["qnwinfo"]), to_json(qnwinfo_items)
    )
    content_hash = xxhash64(
        to_json(
            struct(*schema.names), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
    )
    return raw_df.select(
        *(column.alias(name) for name, column in typed_columns.items())
    ).withColumns(
        {
            "seq": coalesce("seq", content_hash),
            "received_at": coalesce("received_at", "time_stamp"),
        }
    )
