"""Tests for the published reports, using a small fleet with hand-computed expected results."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, date_format

from fleetlens.cli import main
from fleetlens.errors import MissingInputError, MissingSettingError, RegistryError
from fleetlens.functions import modem
from fleetlens.operators import messages
from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.ingest.crawl import fleet_report_from_registry
from fleetlens.plans.ingest.next_run import fleet_report_from_exports
from fleetlens.plans.reporting import link_steps, message_steps, registry_steps, reports
from fleetlens.sources.csv_files import read_csv
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.registry_api import RegistryResponse, path_of
from fleetlens.sources.schemas import TIME_TYPE_SETTING
from fleetlens.sources.tables import QNWINFO_SETTING
from fleetlens.sources.versions import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.fleets import (
    detail,
    create_df,
    line_of,
    payload,
    reply,
    response,
    sensor,
    thing,
    write_tables,
)
from tests.support.registry import stub_registry

THINGS = [
    thing(
        "T1",
        "muvtx_012_fr_1",
        lat="48.85",
        lon="2.35",
        created_at="2023-01-01",
        updated_at="2024-05-01",
    ),
    thing(
        "T2",
        "muvtx_021_fr_2",
        lat="45.76",
        lon="4.84",
        created_at="2023-02-01",
        updated_at="2024-05-02",
    ),
    thing("T3", "muvtx_130_fr_3", created_at="2023-03-01", updated_at="2024-05-03"),
    {"id": "T4", "created_at": "2023-04-01"},
    thing("T5", "other"),
    {"created_at": "2023-06-01"},
]
SENSORS = [
    sensor("alpha", "T2"),
    sensor("bravo", "T3"),
    {"human_name": "charlie"},
    sensor("delta", "T4", "planned"),
    sensor("echo"),
]
DETAILS = [
    detail("alpha", "T1", "T2"),
    detail("bravo", "T1", "T3"),
    detail("charlie", "T3"),
    detail("delta", "T4"),
    {"human_name": "echo", "sensor": {}},
]
PAYLOADS = [
    payload(1, "alpha", "T1", datetime(2024, 1, 1), "20801"),
    payload(2, "alpha", "T1", datetime(2024, 1, 10), "20810"),
    payload(
        3, "alpha", "T2", datetime(2024, 2, 1), qnwinfo=json.dumps([reply("20820")])
    ),
    payload(4, "alpha", "T2", datetime(2024, 2, 20), "20801"),
    payload(5, "charlie", "T3", datetime(2024, 1, 5)),
    payload(6, "charlie", "T3", datetime(2024, 1, 6), "20815"),
    payload(7, "bravo", "T3", datetime(2024, 3, 1), "99999"),
    payload(8, "alpha", "T5", datetime(2024, 4, 1), "20801"),
]

# All timestamps are at midnight; "@" is a placeholder for " 00:00:00".
LINK_DATES = """\
human_name;prod_name;link_date;link_operator;unlink_date
alpha;T1;2024-01-01@;Orange;2024-01-10@
alpha;T2;2024-02-01@;Bouygues Telecom;2024-02-20@
bravo;T1;;;
bravo;T3;2024-03-01@;99999;2024-03-01@
charlie;T3;2024-01-05@;;2024-01-06@
delta;T4;;;
""".replace("@", " 00:00:00").splitlines()
REPORT = """\
prod_name;serial_number;production_date;updated_at;latitude;longitude;version;hauteur;temperature;image;\
human_name;last_link_date;last_link_operator;first_link_date;last_unlink_date
T1;muvtx_012_fr_1;2023-01-01;2024-05-01;48.85;2.35;1.2;Oui;Non;Oui;;;;2024-01-01@;2024-01-10@
T2;muvtx_021_fr_2;2023-02-01;2024-05-02;45.76;4.84;2.1;Oui;Oui;Oui;alpha;2024-02-01@;Bouygues Telecom;\
2024-02-01@;2024-02-20@
T3;muvtx_130_fr_3;2023-03-01;2024-05-03;;;3.0;Oui;Oui;Oui;bravo;2024-03-01@;99999;2024-01-05@;2024-03-01@
T3;muvtx_130_fr_3;2023-03-01;2024-05-03;;;3.0;Oui;Oui;Oui;bravo;2024-01-05@;;2024-01-05@;2024-03-01@
T4;;2023-04-01;;;;;Non;Non;Non;delta;;;;
T5;other;;;;;;Non;Non;Non;;;;;
;;2023-06-01;;;;;Non;Non;Non;charlie;;;;
;;2023-06-01;;;;;Non;Non;Non;echo;;;;
""".replace("@", " 00:00:00").splitlines()


@pytest.fixture(scope="module")
def small_fleet(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("small")
    return write_tables(
        folder,
        things=THINGS,
        sensors=SENSORS,
        sensor_details=DETAILS,
        payloads=PAYLOADS,
    )


def read_published_lines(path: Path) -> list[str]:
    """Read the header and records via the manifest, as an external consumer would. All files must share the header."""
    file_names = (path / "_manifest").read_text().splitlines()
    parts = [
        (path / name).read_text(encoding="utf-8").splitlines() for name in file_names
    ]
    (header,) = {lines[0] for lines in parts}
    return [header, *(line for lines in parts for line in lines[1:])]


def assert_both_outputs(output_dir: Path) -> None:
    assert read_published_lines(output_dir / "link_dates") == LINK_DATES
    header, *records = read_published_lines(output_dir / "things")
    assert (header, sorted(records)) == (REPORT[0], sorted(REPORT[1:]))


def test_report_overwrites_catalog_and_previous_report(spark, small_fleet, tmp_path):
    reports.device_catalog(spark, small_fleet, str(tmp_path))
    assert len(read_published_lines(tmp_path / "things")[0].split(";")) == 10
    for _ in range(2):
        reports.fleet_report(spark, small_fleet, str(tmp_path))
        assert_both_outputs(tmp_path)


def test_raw_exports_produce_same_outputs(spark, tmp_path):
    # The failed response and the truncated line are synthetic.
    data_dir = write_tables(
        tmp_path / "in",
        payloads=PAYLOADS[:4],
        payload_lines=[
            *map(line_of, PAYLOADS[2:]),
            {**line_of(PAYLOADS[0]), "seq": 9, "line": '{"id":'},
        ],
        registry_responses=[
            response(1, "things", THINGS[:2]),
            response(2, "things", THINGS, status=503),
            response(3, "things", THINGS[2:]),
            response(4, "sensors", {"data": SENSORS}),
            *(
                response(10 + n, "sensor", record, record["human_name"])
                for n, record in enumerate(DETAILS)
            ),
        ],
    )
    for _ in range(2):
        fleet_report_from_exports(spark, data_dir, str(tmp_path))
        assert_both_outputs(tmp_path)
    quarantined = open_quarantine(spark, str(tmp_path)).records().drop("raw")
    assert_same_rows(
        quarantined,
        [("registry_responses", 2, "failed_request"), ("payload_lines", 9, "bad_json")],
    )


def as_item(record: dict) -> dict:
    """Convert a message to the DynamoDB export format, without the fields that the source table lacks."""

    def to_attribute(value) -> dict:
        if isinstance(value, list):
            return {"L": list(map(to_attribute, value))}
        return {"NULL": True} if value is None else {"S": value}

    return {"Item": {name: to_attribute(value) for name, value in record.items()}}


@pytest.mark.parametrize("spell", [dict, as_item])
def test_json_files_produce_same_outputs(spark, tmp_path, spell):
    records = [spell(json.loads(line_of(message)["line"])) for message in PAYLOADS]
    (tmp_path / "things.json").write_text(
        json.dumps(THINGS, indent=1).replace('"48.85"', "48.85")
    )
    (tmp_path / "sensors.json").write_text(
        json.dumps({"count": 5, "data": SENSORS}, indent=1)
    )
    (tmp_path / "sensor_details.jsonl").write_text("\n".join(map(json.dumps, DETAILS)))
    (tmp_path / "payloads.jsonl").write_text("\n".join(map(json.dumps, records)))
    reports.fleet_report(spark, str(tmp_path), str(tmp_path))
    assert_both_outputs(tmp_path)


def test_registry_api_produces_same_outputs(spark, tmp_path):
    list_bodies = {"things": THINGS, "sensors": {"data": SENSORS}, "active_sensors": {}}
    responses = {
        **{
            path_of(endpoint, None): RegistryResponse(200, json.dumps(body))
            for endpoint, body in list_bodies.items()
        },
        **{
            path_of("sensor", record["human_name"]): RegistryResponse(
                200, json.dumps(record)
            )
            for record in DETAILS
        },
    }
    data_dir = write_tables(tmp_path / "in", payloads=PAYLOADS)
    failing_responses = responses | {
        path_of("sensor", "bravo"): RegistryResponse(503, "")
    }
    with pytest.raises(RegistryError, match="1 sensors"):
        fleet_report_from_registry(
            spark,
            data_dir,
            str(tmp_path),
            registry=stub_registry(failing_responses),
            reading="first",
        )
    assert not (tmp_path / "things").exists()
    fleet_report_from_registry(
        spark,
        data_dir,
        str(tmp_path),
        registry=stub_registry(responses),
        reading="first",
    )
    assert_both_outputs(tmp_path)


def test_link_history_is_sorted_across_files(spark, configure, sample_fleet, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    links = reports.link_history(spark, sample_fleet, str(tmp_path))
    written = read_csv(spark, str(tmp_path / "link_dates"), links.schema)
    assert_same_rows(written, links)
    rows_by_file = sorted(
        written.select("_metadata.file_name", "human_name").collect(),
        key=lambda row: row.file_name,
    )
    assert rows_by_file[0].file_name != rows_by_file[-1].file_name
    assert [row.human_name for row in rows_by_file] == sorted(
        row.human_name for row in rows_by_file
    )


def test_sort_link_history_returns_sorted_rows(spark, awkward_fleet):
    pairs = [
        row[:2]
        for row in collect_rows(link_steps.sort_link_history(spark, awkward_fleet))
    ]
    assert pairs == sorted(pairs)


def test_missing_input_fails_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", sensors=SENSORS, sensor_details=DETAILS, payloads=PAYLOADS
    )
    with pytest.raises(MissingInputError, match="'things' is missing"):
        reports.fleet_report(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_paths_are_rejected(spark, small_fleet, tmp_path):
    with pytest.raises(MissingSettingError, match="input folder"):
        reports.fleet_report(spark, "", str(tmp_path))
    with pytest.raises(MissingSettingError, match="output folder"):
        reports.fleet_report(spark, small_fleet, "")


def test_filter_sensors_accepts_status_and_fields(spark, small_fleet):
    assert registry_steps.filter_sensors(
        spark, small_fleet, status="all"
    ).count() == len(SENSORS)
    assert collect_rows(
        registry_steps.filter_sensors(
            spark, small_fleet, status="planned", fields=["thing"]
        )
    ) == [("T4",)]
    with pytest.raises(ValueError, match="Choose fields"):
        registry_steps.filter_sensors(spark, small_fleet, fields=["colour"])


def test_lookup_sensor_returns_requested_names(spark, small_fleet):
    names = create_df(
        spark,
        [("alpha",), ("alpha",), ("echo",), ("Alpha",), (None,)],
        "human_name STRING",
    )
    result = registry_steps.lookup_sensor(spark, small_fleet, names=names)
    assert_same_rows(
        result,
        [
            ("alpha", True, 2, "T1,T2"),
            ("echo", True, 0, ""),
            ("Alpha", False, None, None),
        ],
    )


def test_filters_payloads_by_requested_pairs(spark, small_fleet):
    pairs = create_df(
        spark,
        [("alpha", "T1"), ("alpha", "T1"), ("bravo", None)],
        "human_name STRING, prod_name STRING",
    )
    assert_same_rows(
        message_steps.filter_pair_payloads(spark, small_fleet, pairs=pairs).select(
            "seq"
        ),
        [(1,), (2,)],
    )
    assert_same_rows(
        messages.filter_by_pair(
            FleetTables(spark, small_fleet).messages, "alpha", "T1"
        ).select("seq"),
        [(1,), (2,)],
    )


def test_cli_publishes_report(spark, small_fleet, tmp_path):
    assert (
        main(["fleet_report", "--input", small_fleet, "--output", str(tmp_path)]) == 0
    )
    assert_both_outputs(tmp_path)


def test_cli_passes_options_and_writes_result_table(spark, small_fleet, tmp_path):
    options = ["--status", "planned", "--fields", "human_name", "status"]
    assert (
        main(
            [
                "filter_sensors",
                "--input",
                small_fleet,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    assert collect_rows(read_table(spark, str(tmp_path / "filter_sensors"))) == [
        ("delta", "planned")
    ]


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        main(["device_catalog", "--input", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert "'things' is missing" in capsys.readouterr().err


def test_cli_accepts_sensor_names_and_pairs(spark, small_fleet, tmp_path):
    path_args = ["--input", small_fleet, "--output", str(tmp_path)]
    assert (
        main(["lookup_sensor", *path_args, "--sensor", "alpha", "--sensor", "zulu"])
        == 0
    )
    assert main(["filter_pair_payloads", *path_args, "--pair", "alpha", "T1"]) == 0
    result = read_table(spark, str(tmp_path / "lookup_sensor"))
    assert_same_rows(result, [("alpha", True, 2, "T1,T2"), ("zulu", False, None, None)])
    assert_same_rows(
        read_table(spark, str(tmp_path / "filter_pair_payloads")).select("seq"),
        [(1,), (2,)],
    )


@pytest.mark.parametrize(
    "form, stored", [("reply", lambda reply: reply), ("replies", array)]
)
def test_report_supports_alternative_modem_column_formats(
    spark, configure, small_fleet, tmp_path, form, stored
):
    data_dir = write_tables(
        tmp_path / "in", things=THINGS, sensors=SENSORS, sensor_details=DETAILS
    )
    payloads = FleetTables(spark, small_fleet).table("payloads")
    payloads = payloads.withColumn(
        "qnwinfo", stored(modem.extract_reply(col("qnwinfo")))
    )
    payloads.write.parquet(f"{data_dir}/payloads.parquet")
    configure({QNWINFO_SETTING: form})
    reports.fleet_report(spark, data_dir, str(tmp_path))
    assert_both_outputs(tmp_path)


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_string_and_bigint_timestamps_are_ordered_and_preserved(
    spark, configure, small_fleet, tmp_path, kind
):
    data_dir = write_tables(
        tmp_path / "in", things=THINGS, sensors=SENSORS, sensor_details=DETAILS
    )
    compact_date = date_format("time_stamp", "yyyyMMdd").cast(kind)
    payloads = (
        FleetTables(spark, small_fleet)
        .table("payloads")
        .withColumn("time_stamp", compact_date)
    )
    payloads.write.parquet(f"{data_dir}/payloads.parquet")
    configure({TIME_TYPE_SETTING: kind})
    reports.fleet_report(spark, data_dir, str(tmp_path))
    expected = (re.sub(r"-(..)-(..) 00:00:00", r"\1\2", line) for line in REPORT)
    assert sorted(read_published_lines(tmp_path / "things")) == sorted(expected)
