"""Build small input tables for tests. All records are synthetic."""

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import INPUT_SCHEMAS

START = datetime(2025, 3, 3)


def at(days: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, which is a Monday."""
    return START + timedelta(days=days, **kwargs)


def reply(plmn: str, access_tech: str = "LTE", band: str = "B3") -> str:
    return f'+QNWINFO: "{access_tech}","{plmn}","{band}",1'


def thing(
    name,
    serial=None,
    *,
    lat=None,
    lon=None,
    status=None,
    created_at=None,
    updated_at=None,
) -> dict:
    lat, lon = (
        f"{value:.8f}" if isinstance(value, float) else value for value in (lat, lon)
    )
    reported = {"SERIAL_NUMBER": serial, "COORDINATES_LAT": lat, "COORDINATES_LON": lon}
    dates = {"created_at": created_at, "updated_at": updated_at}
    return {
        "id": name,
        **dates,
        "current_value": {"reported": reported},
        "status": status,
    }


def update(update_id: int, name, changed_at: datetime, serial=None, **fields) -> dict:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        **thing(name, serial, **fields),
    }


def sensor(name, active_thing_id=None, status="active") -> dict:
    return {
        "human_name": name,
        "thing_active": {"id": active_thing_id},
        "status": status,
    }


def detail(name: str, *thing_ids) -> dict:
    return {
        "human_name": name,
        "sensor": {"all_things": [{"id": thing_id} for thing_id in thing_ids]},
    }


def payload(seq: int, name, device_id, time_stamp, plmn=None, **fields) -> dict:
    """Build a message record. ``received_at`` defaults to ``time_stamp``, or to ``START`` if that is null."""
    qnwinfo = json.dumps(reply(plmn)) if plmn else None
    keys = {"seq": seq, "human_name": name, "id": device_id}
    return {
        **keys,
        "time_stamp": time_stamp,
        "received_at": time_stamp or START,
        "qnwinfo": qnwinfo,
        **fields,
    }


def line_of(message: dict) -> dict:
    """Serialise a message in the payload store's export format."""
    fields = {
        key: value
        for key, value in message.items()
        if key not in ("seq", "received_at")
    }
    fields["time_stamp"] = (
        message["time_stamp"] and f"{message['time_stamp']:%Y-%m-%dT%H:%M:%SZ}"
    )
    text = json.dumps({**fields, "qnwinfo": "@"}).replace(
        '"@"', message["qnwinfo"] or "null"
    )
    return {"seq": message["seq"], "received_at": message["received_at"], "line": text}


def response(response_id: int, endpoint: str, body, name=None, status=200) -> dict:
    """Build a raw registry response record. List and dict bodies are serialised as JSON."""
    text = json.dumps(body) if isinstance(body, (list, dict)) else body
    request = {"response_id": response_id, "endpoint": endpoint, "human_name": name}
    return {**request, "fetched_at": START, "http_status": status, "body": text}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table and return the data directory."""
    for table, rows in tables.items():
        path = data_dir / f"{table}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
        # Write to a hidden file and rename it, so a running streaming query never sees a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), path / "_incomplete")
        (path / "_incomplete").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
