"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql import SparkSession

from fleetlens.session import get_choice_setting

# The link history and reports only sort and copy timestamps, so they support any type used by the payload store.
TIME_TYPE_SETTING = "spark.fleetlens.timeType"

_THING_SCHEMA = """
    id STRING, created_at STRING, updated_at STRING,
    current_value STRUCT<reported: STRUCT<SERIAL_NUMBER: STRING, COORDINATES_LAT: STRING, COORDINATES_LON: STRING>>,
    status STRING"""

INPUT_SCHEMAS = {
    "things": _THING_SCHEMA,
    "sensors": "human_name STRING, thing_active STRUCT<id: STRING>, status STRING",
    "sensor_details": "human_name STRING, sensor STRUCT<all_things: ARRAY<STRUCT<id: STRING>>>",
    "payloads": """
        seq BIGINT, id STRING, human_name STRING, time_stamp TIMESTAMP_NTZ, qnwinfo STRING, received_at TIMESTAMP_NTZ,
        hauteur DOUBLE, temperature DOUBLE, image STRING, battery DOUBLE""",
    "thing_updates": f"update_id BIGINT, {_THING_SCHEMA}, changed_at TIMESTAMP_NTZ",
    "payload_lines": "seq BIGINT, received_at TIMESTAMP_NTZ, line STRING",
    "registry_responses": """
        response_id BIGINT, endpoint STRING, human_name STRING, fetched_at TIMESTAMP_NTZ, http_status INT,
        body STRING""",
}


def get_input_schema(spark: SparkSession, table: str) -> str:
    """Return the table's DDL schema, using the session's configured type for the payload ``time_stamp`` column."""
    time_type = get_choice_setting(
        spark,
        TIME_TYPE_SETTING,
        ["timestamp_ntz", "timestamp", "string", "bigint", "double"],
    )
    return INPUT_SCHEMAS[table].replace(
        "time_stamp TIMESTAMP_NTZ", f"time_stamp {time_type}"
    )
