"""Tests for the fleet history jobs: assignments, snapshots, timelines and the report release gate."""

from datetime import date
from pathlib import Path

from fleetlens.plans.incremental.assignments import registry_sync
from fleetlens.plans.incremental.snapshots import fleet_backfill
from fleetlens.plans.ingest.release_gate import report_release_gate
from fleetlens.plans.lifecycle.timeline import sensor_timeline
from fleetlens.plans.reporting.reports import fleet_report
from fleetlens.sources import files
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.versions import Versions, read_table
from tests.support.compare import assert_same_rows, query_definition, collect_rows
from tests.support.fleets import (
    at,
    detail,
    create_df,
    payload,
    response,
    sensor,
    thing,
    update,
    write_tables,
)
from tests.support.stops import stopped_at


def test_assignments_are_closed_marked_unverified_and_reopened(spark, tmp_path):
    initial_tables = {
        "sensors": [sensor("weir", "A"), sensor("mill", "C"), sensor("gone", "D")],
        "sensor_details": [
            detail("weir", "A", "B"),
            detail("mill", "C"),
            detail("gone", "D"),
        ],
    }
    responses_by_day = {
        1: [
            response(
                1, "sensors", {"data": [sensor("weir", "E"), sensor("mill", "C")]}
            ),
            response(2, "sensor", detail("weir", "A", "E"), "weir"),
            response(3, "sensor", "busy", "mill", status=503),
            response(4, "sensor", detail("unlisted", "F"), "unlisted"),
        ],
        2: [
            response(
                1, "sensors", {"data": [sensor("weir", "A"), sensor("mill", "C")]}
            ),
            response(2, "sensor", detail("weir", "A", "E"), "weir"),
            response(3, "sensor", {}, "mill"),
        ],
    }
    for day, responses in responses_by_day.items():
        write_tables(
            tmp_path / str(day),
            **initial_tables,
            registry_responses=[r | {"fetched_at": at(day)} for r in responses],
        )

    def run_sync(day: int) -> dict:
        return {
            row[:3]: row[3:]
            for row in collect_rows(
                registry_sync(spark, str(tmp_path / str(day)), str(tmp_path))
            )
        }

    expected = {
        ("active", "weir", "A"): ("removed", None, at(1)),
        ("active", "weir", "E"): ("added", at(1), None),
        ("active", "mill", "C"): ("confirmed", None, None),
        ("active", "gone", "D"): ("removed", None, at(1)),
        ("history", "weir", "A"): ("confirmed", None, None),
        ("history", "weir", "B"): ("removed", None, at(1)),
        ("history", "weir", "E"): ("added", at(1), None),
        ("history", "mill", "C"): ("unverified", None, None),
        ("history", "gone", "D"): ("removed", None, at(1)),
    }
    assert run_sync(1) == run_sync(1) == expected
    assert collect_rows(
        open_quarantine(spark, str(tmp_path)).records().select("record_id")
    ) == [(3,)]
    expected |= {
        ("active", "weir", "A"): ("added", at(2), None),
        ("active", "weir", "E"): ("removed", at(1), at(2)),
        ("history", "weir", "E"): ("confirmed", at(1), None),
        ("history", "mill", "C"): ("removed", None, at(2)),
    }
    assert run_sync(2) == run_sync(1) == expected


def test_snapshots_are_point_in_time_and_backfill_rebuilds_only_requested_range(
    spark, tmp_path
):
    details = [detail("weir", "A"), detail("mill", "A")]
    registry = {"sensors": [sensor("weir"), sensor("mill")], "sensor_details": details}
    payloads = [
        payload(1, "weir", "A", at(2), "20801", received_at=at(7, microseconds=-1)),
        payload(2, "weir", "A", at(1), "20810", received_at=at(7)),
        payload(3, "mill", "A", at(29)),
    ]
    updates = [
        update(1, "B", at(8), "muvtx_021_", status="In stock"),
        update(2, "B", at(28)),
    ]
    data_dir = write_tables(
        tmp_path / "first", **registry, payloads=payloads, thing_updates=updates
    )
    no_activity = (0, None, None, None, None, None)
    expected = [
        (date(2025, 3, 10), "A", None, None, 1, "weir", at(2), "Orange", at(2), at(2)),
        (date(2025, 3, 17), "A", None, None, 1, "weir", at(1), "SFR", at(1), at(2)),
        (date(2025, 3, 17), "B", "In stock", "2.1", *no_activity),
        (date(2025, 4, 7), "A", None, None, 2, "mill", at(29), None, at(1), at(29)),
        (date(2025, 4, 7), "B", None, None, *no_activity),
    ]
    assert_same_rows(fleet_backfill(spark, data_dir, str(tmp_path)), expected)

    corrected_updates = [update(1, "A", at(14), status="In service")]
    data_dir = write_tables(
        tmp_path / "second",
        **registry,
        payloads=payloads[:1],
        thing_updates=corrected_updates,
    )
    date_range = {"first": date(2025, 3, 12), "last": date(2025, 3, 24)}
    with stopped_at(files, "write_text"):
        fleet_backfill(spark, data_dir, str(tmp_path))
    expected[1:3] = [(date(2025, 3, 24), "A", "In service", *expected[0][3:])]
    assert_same_rows(
        fleet_backfill(spark, data_dir, str(tmp_path), **date_range), expected
    )


def test_timeline_matches_hand_computed_events(spark, tmp_path):
    codes_by_day = {0: None, 1: "20801", 2: "20801", 9: "20810", 10: "20810"}
    data_dir = write_tables(
        tmp_path,
        sensors=[sensor("weir")],
        sensor_details=[detail("weir", "A", "silent")],
        payloads=[
            *(
                payload(day, "weir", "A", at(day), code)
                for day, code in codes_by_day.items()
            ),
            payload(20, "elsewhere", "A", at(9.5), "20815"),
        ],
        thing_updates=[
            update(n, "A", at(day), status=f"from {day}")
            for n, day in enumerate([-1, 2, 10, 11])
        ],
    )
    events = [
        ("linked", at(0), "Orange"),
        ("status", at(2), "from 2"),
        ("silent", at(2), None),
        ("resumed", at(9), None),
        ("network", at(9), "SFR"),
        ("network", at(10), "SFR"),
        ("status", at(10), "from 10"),
        ("last_seen", at(10), None),
    ]
    timeline_df = sensor_timeline(
        spark, data_dir, names=create_df(spark, [("weir",)], "human_name STRING")
    )
    assert_same_rows(
        timeline_df,
        [("weir", "A", position, *event) for position, event in enumerate(events, 1)],
    )


def test_filtered_timeline_matches_subset_of_full_timeline(spark, awkward_fleet):
    all_rows = query_definition(awkward_fleet, "sensor_timeline")
    other_pair = next(row[:2] for row in all_rows if row[0] != "alpha")
    names_df = create_df(
        spark, [("alpha",), ("alpha",), ("unknown",)], "human_name STRING"
    )
    pairs_df = create_df(
        spark,
        [other_pair, ("alpha", "T1"), ("alpha", "nobody")],
        "human_name STRING, prod_name STRING",
    )
    timeline_df = sensor_timeline(spark, awkward_fleet, names=names_df, pairs=pairs_df)
    assert_same_rows(
        timeline_df,
        [row for row in all_rows if row[0] == "alpha" or row[:2] == other_pair],
    )


def test_release_gate_blocks_report_or_publishes_it_atomically(spark, tmp_path):
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path,
        things=[thing(f"T{n}") for n in range(100)],
        sensors=[sensor("weir"), sensor("mill")],
        sensor_details=[detail("weir", "T1", "T2", "T3"), detail("mill", "T4")],
        payloads=[payload(1, "weir", "T1", at())],
        payload_lines=[],
        registry_responses=[
            response(1, "things", [thing(f"T{n}") for n in range(29, 120)]),
            response(
                2, "sensors", {"data": [sensor("weir"), sensor("mill"), sensor("new")]}
            ),
            response(3, "sensor", detail("weir", "T1", "T2", "T3"), "weir"),
            response(4, "sensor", "busy", "mill", status=503),
            response(5, "sensor", {}, "new"),
        ],
    )

    def count_csv_rows(paths) -> int:
        return sum(len(path.read_text().splitlines()) - 1 for path in paths)

    def count_published_rows() -> list[int]:
        folders = (
            Versions(spark, f"{output_dir}/{name}").live()[0].path
            for name in ("things", "link_dates")
        )
        return [count_csv_rows(Path(folder).glob("*.csv")) for folder in folders]

    fleet_report(spark, data_dir, str(output_dir))
    checks = [
        ("unanswered_sensors", 3, 1),
        ("lost_devices", 100, 29),
        ("lost_links", 4, 1),
    ]
    blocked_df = report_release_gate(spark, data_dir, str(output_dir), lost_links=0.25)
    assert_same_rows(
        blocked_df,
        [(*check, check[0] == "lost_links", False, 100, 4) for check in checks],
    )
    assert count_csv_rows(output_dir.glob("things/*-release*/*.csv")) == 91
    findings = [("lost_links", "mill", "T4"), ("unanswered_sensors", "mill", None)]
    findings += [("lost_devices", None, f"T{n}") for n in range(29)]
    assert_same_rows(read_table(spark, f"{output_dir}/release_findings"), findings)

    relaxed_thresholds = {
        "unanswered_sensors": 0.5,
        "lost_devices": 0.29,
        "lost_links": 0.25,
    }
    with stopped_at(files, "write_text", lambda _, path, text: "_releases" in path):
        report_release_gate(spark, data_dir, str(output_dir), **relaxed_thresholds)
    assert count_published_rows() == [100, 4]
    released_df = report_release_gate(
        spark, data_dir, str(output_dir), **relaxed_thresholds
    )
    assert_same_rows(released_df, [(*check, True, True, 91, 3) for check in checks])
    assert (
        count_published_rows() == [91, 3]
        and count_csv_rows(
            map(output_dir.joinpath, (output_dir / "_manifest").read_text().split())
        )
        == 94
    )
