"""Read the registry's raw JSON responses (the ``registry_responses`` table).

Strings and numbers are both read as their literal text, so quoted and unquoted coordinates match. Any other value is
null. A failed response, or one that is not the JSON expected from its endpoint, yields no records.

To load a single list, use ``listed_records`` and ``scan_rejected_responses``, which need no intermediate table. Jobs
that read several lists repeatedly should materialize ``check_responses`` and derive records and rejects from it.
"""

from collections.abc import Mapping
from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from fleetlens.functions.columns import evaluated_once
from fleetlens.functions.json_text import quote_numbers, string_value
from fleetlens.sources.json_records import (
    is_json,
    matches_root_type,
    rejects_of,
    with_json,
)

# Number of records per block when repartitioning a response body across tasks.
BLOCK_RECORDS = 1000

_THING_SCHEMA = """STRUCT<
    id: VARIANT, created_at: VARIANT, updated_at: VARIANT, status: VARIANT,
    current_value: STRUCT<
        reported: STRUCT<SERIAL_NUMBER: VARIANT, COORDINATES_LAT: VARIANT, COORDINATES_LON: VARIANT>>>"""
_THING_FIELDS = {
    "prod_name": "id",
    "serial_number": "current_value.reported.SERIAL_NUMBER",
    "production_date": "created_at",
    "updated_at": "updated_at",
    "latitude": "current_value.reported.COORDINATES_LAT",
    "longitude": "current_value.reported.COORDINATES_LON",
    "status": "status",
}
_SENSOR_SCHEMA = (
    "STRUCT<human_name: VARIANT, thing_active: STRUCT<id: VARIANT>, status: VARIANT>"
)
_SENSOR_FIELDS = {
    "human_name": "human_name",
    "prod_name": "thing_active.id",
    "status": "status",
}


class _BodySpec(NamedTuple):
    """A response body format: its endpoints, the key path to its records, the record schema and the field mapping."""

    endpoints: list[str]
    keys: list[str]
    record: str
    fields: Mapping[str, str]

    def schema(self, record_schema: str) -> str:
        return reduce(
            lambda inner, key: f"STRUCT<{key}: {inner}>",
            reversed(self.keys),
            f"ARRAY<{record_schema}>",
        )

    @property
    def records(self) -> str:
        return ".".join(["value", *self.keys])

    def texts(self, record: Column) -> list[Column]:
        values = {
            name: reduce(getitem, path.split("."), record)
            for name, path in self.fields.items()
        }
        return [string_value(value).alias(name) for name, value in values.items()]


_BODY_SPECS = {
    "things": _BodySpec(["things"], [], _THING_SCHEMA, _THING_FIELDS),
    "sensors": _BodySpec(
        ["sensors", "active_sensors"], ["data"], _SENSOR_SCHEMA, _SENSOR_FIELDS
    ),
    "history": _BodySpec(
        ["sensor"], ["sensor", "all_things"], "STRUCT<id: VARIANT>", {"id": "id"}
    ),
}
_BODY_SPEC_BY_ENDPOINT = {
    endpoint: spec for spec in _BODY_SPECS.values() for endpoint in spec.endpoints
}
_SUCCEEDED = "http_status < 400"


def listed_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return one flattened row per record in an endpoint's accepted responses.

    The registry may return an entire list in one body. The task that reads a body only explodes it; the records are
    then repartitioned in blocks so that casting and writing run in parallel.
    """
    spec = _BODY_SPEC_BY_ENDPOINT[endpoint]
    return (
        responses.where((col("endpoint") == endpoint) & expr(_SUCCEEDED))
        .transform(with_json, quote_numbers(col("body")), spec.schema("VARIANT"))
        .select("response_id", posexplode(spec.records).alias("position", "record"))
        .repartition("response_id", expr(f"position DIV {BLOCK_RECORDS}"))
        .withColumn("record", evaluated_once(col("record").try_cast(spec.record)))
        .where(col("record").isNotNull())
        .select("response_id", "position", *spec.texts(col("record")))
    )


def scan_rejected_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return quarantine rows for an endpoint's failed or invalid responses, without deserializing the bodies."""
    body = col("body")
    data_type = DataType.fromDDL(_BODY_SPEC_BY_ENDPOINT[endpoint].schema("VARIANT"))
    validation_error = when(~is_json(body), "bad_json").when(
        ~matches_root_type(body, data_type), "wrong_shape"
    )
    reason = evaluated_once(
        when(expr(_SUCCEEDED), validation_error).otherwise("failed_request")
    )
    checked_df = responses.where(col("endpoint") == endpoint).select(
        "*", reason.alias("reason"), body.alias("raw")
    )
    return rejected_responses(checked_df)


def _flatten_records(spec: _BodySpec) -> Column:
    """Flatten the body's objects into structs of strings. Other elements become null, preserving array positions."""
    return transform(
        spec.records,
        lambda record: when(record.isNotNull(), struct(*spec.texts(record))),
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Parse the response bodies into the ``things``, ``sensors`` or ``history`` column.

    A rejected response gets a ``reason`` and keeps its body as ``raw``.
    """
    json_text = quote_numbers(when(expr(_SUCCEEDED), col("body")))
    reason = when(expr(_SUCCEEDED), col("reason")).otherwise("failed_request")
    rejection_columns = [
        reason.alias("reason"),
        when(reason.isNotNull(), col("body")).alias("raw"),
    ]
    checked_dfs = [
        responses.where(col("endpoint").isin(spec.endpoints))
        .transform(with_json, json_text, spec.schema(spec.record))
        .select(
            *responses.drop("body").columns,
            *rejection_columns,
            _flatten_records(spec).alias(column),
        )
        for column, spec in _BODY_SPECS.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checked_dfs
    )


def accepted_responses(checked_df: DataFrame, endpoint: str) -> DataFrame:
    return checked_df.where((col("endpoint") == endpoint) & col("reason").isNull())


def rejected_responses(checked_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the failed or invalid responses."""
    return rejects_of(checked_df, "registry_responses", "response_id", "fetched_at")


def _explode_records(
    checked_df: DataFrame, endpoint: str, array_column: str
) -> DataFrame:
    return (
        accepted_responses(checked_df, endpoint)
        .select(
            "response_id", posexplode_outer(array_column).alias("position", "record")
        )
        .where(col("record").isNotNull())
        .select("response_id", "position", "record.*")
    )


def extract_things(checked_df: DataFrame) -> DataFrame:
    """Return one flattened row per device record."""
    return _explode_records(checked_df, "things", "things")


def extract_sensors(checked_df: DataFrame, endpoint: str = "sensors") -> DataFrame:
    """Return one flattened row per sensor record from the full list or the ``active_sensors`` feed."""
    return _explode_records(checked_df, endpoint, "sensors")


def extract_history(checked_df: DataFrame) -> DataFrame:
    """Return one row per device in each sensor's history, from the sensor's latest accepted detail response."""
    return (
        accepted_responses(checked_df.where(col("human_name").isNotNull()), "sensor")
        .groupBy("human_name")
        .agg(
            F.max("response_id").alias("response_id"),
            max_by("history.id", "response_id").alias("ids"),
        )
        .select(
            "human_name",
            posexplode("ids").alias("position", "prod_name"),
            "response_id",
        )
        .where(col("prod_name").isNotNull())
    )
