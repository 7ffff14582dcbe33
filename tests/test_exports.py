"""Tests for parsing the raw JSON exports. The malformed inputs are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, repeat

from fleetlens.plans.ingest import loads
from fleetlens.sources import payload_export, registry_export
from fleetlens.sources.json_files import EPOCH_UNIT_SETTING
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.tables import read_input
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.fleets import (
    START,
    at,
    detail,
    response,
    sensor,
    thing,
    write_tables,
)

KEYS = '"id":"T1","human_name":"alpha","time_stamp":"2025-03-03T00:00:00Z"'


def lines(*texts) -> list[dict]:
    return [
        {"seq": seq, "received_at": START, "line": text}
        for seq, text in enumerate(texts)
    ]


def test_numeric_literals_are_preserved_and_unsupported_types_are_null(spark, tmp_path):
    body = r"""[
        {"id": 1E+2, "created_at": true, "updated_at": ["x"], "status": " é \"7\" \\",
         "current_value": {"reported": {"COORDINATES_LAT" : 48.8500, "COORDINATES_LON": -0.0, "SERIAL_NUMBER": {}}}},
        7, null, "{\"id\": \"text, not an object\"}", [{"id": "nested"}],
        {"ID": "wrong case", "note": {"id": "deeper"}, "current_value": "broken", "status": "a", "status": "b"},
        {"id": 123456789012345678901234567890123456789012, "current_value": {"reported": [1]}}
    ]"""
    data_dir = write_tables(tmp_path, registry_responses=[response(1, "things", body)])
    assert_same_rows(
        loads.scan_things(spark, data_dir),
        [
            (1, 0, "1E+2", None, None, None, "48.8500", "-0.0", ' é "7" \\'),
            (1, 5, None, None, None, None, None, None, "b"),
            (
                1,
                6,
                "123456789012345678901234567890123456789012",
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_invalid_body_is_quarantined_without_partial_load(spark, tmp_path):
    invalid_json = [
        *(
            '[{"id":"a"}] x',
            '[{"id":"a"}]]',
            '[{"id":"a"}],1',
            '[{"id":"a"}],1]',
            '[{"id":"a"},]',
            '[{"id":"a"},{"id',
        ),
        *(
            "[{'id':'a'}]",
            '[{"id":NaN}]',
            '[{"id":01}]',
            '[{"id":1.}]',
            '[{"id":-}]',
            '[{1:"a"}]',
            '[{"id":1 2}]',
        ),
        *(
            '[{"id":"a\tb"}]',
            '[{"id":"\\x"}]',
            '[{"id":"a"}/**/]',
            "\ufeff[]",
            "",
            "\n",
            None,
        ),
    ]
    wrong_shape = ["null", "1", '"[]"', ' {"data":[]}']
    responses = [
        response(n, "things", body)
        for n, body in enumerate([*invalid_json, *wrong_shape, "\n[] "])
    ]
    data_dir = write_tables(tmp_path, registry_responses=responses)
    assert loads.scan_things(spark, data_dir, str(tmp_path)).count() == 0
    assert_same_rows(
        open_quarantine(spark, str(tmp_path)).records().select("raw", "reason"),
        [
            *((body, "bad_json") for body in invalid_json),
            *((body, "wrong_shape") for body in wrong_shape),
        ],
    )


def test_large_body_is_fully_parsed(spark, tmp_path):
    records = [
        thing(f"T{n}", '\\"' * (20_000 if n == 0 else 1), lat=n) for n in range(20_000)
    ]
    data_dir = write_tables(
        tmp_path, registry_responses=[response(1, "things", records)]
    )
    loaded_df = loads.scan_things(spark, data_dir).select("position", "latitude")
    assert_same_rows(loaded_df, [(n, str(n)) for n in range(20_000)])


def test_body_over_variant_size_limit_is_fully_parsed_or_rejected(spark, tmp_path):
    body = json.dumps(
        [7, *({**thing(f"T{n}", lat=n), "note": "x" * 2**20} for n in range(130))]
    )
    write_tables(tmp_path, registry_responses=[response(1, "things", body)])
    data_dir = write_tables(
        tmp_path, registry_responses=[response(2, "things", body[:-1])]
    )
    checked_df = registry_export.check_responses(
        read_input(spark, data_dir, "registry_responses")
    ).coalesce(1)
    expected = [(1, None, [None, *map(str, range(130))]), (2, "bad_json", None)]
    assert_same_rows(
        checked_df.select("response_id", "reason", "things.latitude"), expected
    )


@pytest.mark.parametrize(
    "value", ["[" * 1100 + "]" * 1100, "9" * 1100], ids=["deep", "long number"]
)
def test_unknown_field_may_exceed_parser_limits(spark, tmp_path, value):
    templates = [
        ("things", '[{"id":"T1","note":%s}]'),
        ("things", '[{"id":"cut off","note":%s}'),
        ("sensors", '{"note":%s,"data":[{"human_name":"alpha"}]}'),
        ("sensors", '{"note":%s,"data":"no list"}'),
        ("sensors", "%s"),
    ]
    responses = [
        response(n, endpoint, template % value)
        for n, (endpoint, template) in enumerate(templates)
    ]
    payload_lines = lines(
        f'{{"id":7,{KEYS},"note":{value},"battery":3.5}}', f'{{"note":{value}}}'
    )
    data_dir = write_tables(
        tmp_path, registry_responses=responses, payload_lines=payload_lines
    )
    assert collect_rows(loads.scan_things(spark, data_dir).select("prod_name")) == [
        ("T1",)
    ]
    assert collect_rows(loads.scan_sensors(spark, data_dir).select("human_name")) == [
        ("alpha",)
    ]
    assert collect_rows(
        loads.scan_payloads(spark, data_dir).select("id", "time_stamp", "battery")
    ) == [("T1", at(), 3.5)]
    rejects_df = loads.export_rejects(spark, data_dir).select("record_id", "reason")
    assert_same_rows(rejects_df, [(1, "bad_json"), (4, "wrong_shape"), (1, "no_key")])


def test_extracted_field_exceeding_parser_limits_raises(spark):
    line = concat(
        lit(f'{{{KEYS},"image":"'),
        repeat(col("id").cast("string"), 129 << 20),
        lit('"}'),
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="beyond the parser's limits"
    ):
        payload_export.check_lines(spark.range(1).select(line.alias("line"))).select(
            "reason"
        ).collect()


@pytest.mark.parametrize("endpoint", ["things", "sensors", "active_sensors"])
def test_large_body_is_written_by_multiple_tasks(spark, tmp_path, configure, endpoint):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    records = [thing(f"T{n}") | sensor("alpha", f"T{n}") for n in range(12_000)]
    body = records if endpoint == "things" else {"data": records}
    data_dir = write_tables(tmp_path, registry_responses=[response(1, endpoint, body)])
    loaded_df = getattr(loads, f"scan_{endpoint}")(spark, data_dir)
    assert_same_rows(
        loaded_df.select("position", "prod_name"), [(n, f"T{n}") for n in range(12_000)]
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in loaded_df.inputFiles()) <= 4000
    )


def test_reject_scan_matches_full_parse(spark, awkward_fleet):
    responses_df = read_input(spark, awkward_fleet, "registry_responses")
    endpoints = ["things", "sensors", "active_sensors", "sensor"]
    rejects = [
        row
        for endpoint in endpoints
        for row in collect_rows(
            registry_export.scan_rejected_responses(responses_df, endpoint)
        )
    ]
    assert_same_rows(
        rejects,
        registry_export.rejected_responses(
            registry_export.check_responses(responses_df)
        ),
    )


def test_rejects_are_reported_per_export_and_accumulate_in_quarantine(spark, tmp_path):
    exports = [
        response(1, "things", "["),
        response(1, "things", "busy", status=503),
        response(1, "things", []),
    ]
    rejects = [
        [("registry_responses", 1, "bad_json", "[")],
        [("registry_responses", 1, "failed_request", "busy")],
        [],
    ]
    for n, export in enumerate(exports):
        data_dir = write_tables(
            tmp_path / str(n), registry_responses=[export], payload_lines=[]
        )
        assert (
            collect_rows(loads.export_rejects(spark, data_dir, str(tmp_path)))
            == rejects[n]
        )
    assert_same_rows(open_quarantine(spark, str(tmp_path)).records(), sum(rejects, []))


def test_sensor_history_uses_latest_accepted_response(spark, tmp_path):
    responses = [
        response(1, "sensor", detail("alpha", "old"), "alpha"),
        response(2, "sensor", detail("alpha", None, 7.50, True, "T1", "T1"), "alpha"),
        response(3, "sensor", detail("alpha", "failed"), "alpha", status=500),
        response(4, "sensor", detail("bravo", "T2"), "bravo"),
        response(5, "sensor", {"error": "gone"}, "bravo"),
        response(6, "sensor", detail("nameless", "T3")),
    ]
    history_df = loads.scan_sensor_histories(
        spark, write_tables(tmp_path, registry_responses=responses)
    )
    assert_same_rows(
        history_df,
        [("alpha", 1, "7.5", 2), ("alpha", 3, "T1", 2), ("alpha", 4, "T1", 2)],
    )


def test_payload_fields_with_wrong_json_type_are_null(spark, tmp_path):
    texts = [
        f'{{{KEYS},"hauteur":"1.5","temperature":true,"battery":[3],"image":7,"qnwinfo":null}}',
        f'{{{KEYS},"hauteur":15e-1,"temperature":-3,"battery":3.70,"image":"","qnwinfo":{{"a": [1, "\\u00e9"]}}}}',
    ]
    loaded_df = loads.scan_payloads(
        spark, write_tables(tmp_path, payload_lines=lines(*texts))
    ).orderBy("seq")
    invalid_row, valid_row = collect_rows(
        loaded_df.select("hauteur", "temperature", "battery", "image", "qnwinfo")
    )
    assert invalid_row == (None,) * 5
    assert (*valid_row[:4], json.loads(valid_row[4])) == (
        1.5,
        -3.0,
        3.7,
        "",
        {"a": [1, "é"]},
    )


def test_rejected_line_reports_first_failed_check(spark, tmp_path):
    reasons = {
        f"{{{KEYS}}}{{{KEYS}}}": "bad_json",
        f"[{{{KEYS}}}]": "wrong_shape",
        '{"id":7,"human_name":"alpha"}': "no_key",
        f'{{"diag":{{{KEYS}}}}}': "no_key",
        '{"id":"","human_name":"","time_stamp":1740960000}': "bad_time",
    }
    data_dir = write_tables(
        tmp_path,
        payload_lines=lines(*reasons, f" {{{KEYS}}}\r\n") * 2,
        registry_responses=[],
    )
    assert_same_rows(
        loads.export_rejects(spark, data_dir).select("raw", "reason"),
        list(reasons.items()),
    )


@pytest.mark.parametrize(
    "load", [loads.scan_things, loads.scan_payloads, loads.export_rejects]
)
def test_load_is_idempotent(spark, awkward_fleet, tmp_path, load):
    quarantine = open_quarantine(spark, str(tmp_path))
    loaded = collect_rows(load(spark, awkward_fleet, str(tmp_path)))
    rejected = collect_rows(quarantine.records())
    assert_same_rows(load(spark, awkward_fleet, str(tmp_path)), loaded)
    assert_same_rows(quarantine.records(), rejected)


def test_dynamodb_export_items_are_parsed_into_typed_columns(spark, tmp_path):
    item = {
        "id": {"S": "T1"},
        "human_name": {"NULL": True},
        "time_stamp": {"N": "1740960000.5"},
        "qnwinfo": {"L": [{"S": "OK"}, {"N": "1"}]},
        "battery": {"N": "3.70"},
    }
    (tmp_path / "payloads.jsonl").write_text(json.dumps({"Item": item}))
    measured_at = at(seconds=0.5)
    expected = (
        "T1",
        None,
        measured_at,
        '["OK",null]',
        measured_at,
        None,
        None,
        None,
        3.7,
    )
    assert collect_rows(read_input(spark, str(tmp_path), "payloads").drop("seq")) == [
        expected
    ]


def test_sensor_file_without_data_returns_no_rows(spark, tmp_path):
    (tmp_path / "sensors.json").write_text('{"count": 0}')
    assert collect_rows(read_input(spark, str(tmp_path), "sensors")) == []


@pytest.fixture
def read_messages(spark, tmp_path):
    def read(*records: dict):
        (tmp_path / "payloads.jsonl").write_text("\n".join(map(json.dumps, records)))
        return read_input(spark, str(tmp_path), "payloads").collect()

    return read


def test_parses_timestamps_across_epoch_units_and_time_zones(read_messages, configure):
    timestamps = [
        1740960000,
        1740960000000,
        "1740960000000",
        "2025-03-03",
        "2025-03-03 00:00:00",
    ]
    timestamps += [
        "2025-03-03T00:00:00Z",
        "2025-03-03T02:00:00+02:00",
        "2025-03-02T18:30:00.000-0530",
    ]
    assert {
        row.time_stamp
        for row in read_messages(*({"time_stamp": time} for time in timestamps))
    } == {at()}
    assert [
        row.time_stamp for row in read_messages({"time_stamp": None}, {"id": "T1"})
    ] == [None, None]
    configure({EPOCH_UNIT_SETTING: "microseconds"})
    assert read_messages({"time_stamp": 1740960000000001})[0].time_stamp == at(
        microseconds=1
    )


@pytest.mark.parametrize(
    "time", ["03/03/2025 00:00", "2025-02-30T00:00:00Z", "", True, -1, 1e30, [1]]
)
def test_unparseable_timestamp_raises(read_messages, time):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Cannot read this time_stamp"
    ):
        read_messages({"time_stamp": time})


def test_only_duplicate_messages_share_a_seq(read_messages):
    first, duplicate, other = read_messages(
        {"hauteur": 3.5}, {"hauteur": 3.5}, {"battery": 3.5}
    )
    assert first.seq == duplicate.seq != other.seq
