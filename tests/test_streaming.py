"""Test that streaming jobs match their reference results regardless of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from fleetlens.jobs import get_all_jobs
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.ledger import Ledger, open_quarantine
from fleetlens.sources.versions import Versions
from fleetlens.streaming import confirmations, continuity, devices, hourly, reports
from fleetlens.streaming.runner import Pace
from tests.support.awkward import edge_case_tables
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.fleets import (
    at,
    detail,
    create_df,
    payload,
    sensor,
    thing,
    update,
    write_tables,
)
from tests.support.plans import (
    get_physical_plan,
    record_written_plans,
    get_scan_schemas,
)
from tests.support.sweeps import submit_case_checks

STREAMS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
# Sessions accumulate counts, so that job is also crashed after its last write, which a replay must not apply twice.
CRASH_CASES = [*((name, 1) for name in STREAMS), ("stream_link_sessions", 2)]


@pytest.fixture(scope="module")
def writes_left():
    """Per output folder, how many more writes succeed. The job fails right after the last, before its checkpoint."""
    remaining_writes = {}

    def inject_failure(write):
        def write_then_fail(table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            output_dir = table.path.rpartition("/")[0]
            if output_dir in remaining_writes:
                remaining_writes[output_dir] -= 1
                if remaining_writes[output_dir] == 0:
                    raise RuntimeError("stopped by the test")
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Versions, "write", inject_failure(Versions.write))
        patch.setattr(Ledger, "add", inject_failure(Ledger.add))
        yield remaining_writes


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory, writes_left):
    """Stream shuffled fleet data in three micro-batches, crash the job during the second, and check recovery."""
    root = tmp_path_factory.mktemp("streams")
    trigger = Pace(files_per_batch=1)
    tables = edge_case_tables(seed=2)
    stream_tables = {
        table: tables.pop(table)
        for table in ("payloads", "payload_lines", "thing_updates")
    }
    batches = [
        {table: rows[i::3] for table, rows in stream_tables.items()} for i in range(3)
    ]

    def check_recovery(name: str, writes_before_crash: int) -> None:
        case_dir = root / f"{name}-{writes_before_crash}"
        data_dir = write_tables(case_dir, **tables, **batches[0])
        output_dir = str(case_dir / "out")
        run_job = partial(STREAMS[name], spark, data_dir, output_dir, pace=trigger)
        assert_matches_definition(run_job(), name, data_dir)
        write_tables(case_dir, **batches[1])
        write_tables(case_dir, **batches[2])
        writes_left[output_dir] = writes_before_crash
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
        assert_matches_definition(run_job(), name, data_dir)

    yield from submit_case_checks(request, check_recovery)
    assert not spark.streams.active


@pytest.mark.parametrize("case", CRASH_CASES, ids=lambda case: f"{case[0]}-{case[1]}")
def test_recovers_from_mid_batch_crash_with_shuffled_input(interrupted_runs, case):
    interrupted_runs[case].result()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends input rows, runs a job and collects its result."""

    def run_job(job, **tables) -> list[tuple]:
        return collect_rows(
            job(spark, write_tables(tmp_path, **tables), str(tmp_path / "out"))
        )

    return run_job


def test_newer_link_supersedes_previous_link_in_fleet_report(feed):
    registry = {
        "things": [thing("A"), thing("B")],
        "sensors": [sensor("S")],
        "sensor_details": [detail("S", "A", "B")],
    }
    rows = feed(
        reports.stream_fleet_report,
        **registry,
        payloads=[payload(1, "S", "A", at(1), "20801")],
    )
    assert_same_rows(
        [(row[0], *row[11:13]) for row in rows],
        [("A", at(1), "Orange"), ("B", None, None)],
    )
    rows = feed(
        reports.stream_fleet_report, payloads=[payload(2, "S", "B", at(2), "20810")]
    )
    assert_same_rows(
        [(row[0], *row[11:13]) for row in rows],
        [("A", None, None), ("B", at(2), "SFR")],
    )
    assert_same_rows(feed(reports.stream_fleet_report), rows)


def test_link_history_includes_registered_pairs_before_any_file_arrives(feed, tmp_path):
    (tmp_path / "payloads.parquet").mkdir()
    rows = feed(
        reports.stream_link_history,
        sensors=[sensor("S")],
        sensor_details=[detail("S", "A")],
    )
    assert rows == [("S", "A", None, None, None)]


def test_link_history_reflects_registry_changes_across_restarts(
    spark, feed, monkeypatch
):
    def run_with_registry(device_ids: str, **tables) -> list[tuple]:
        pairs_df = create_df(
            spark,
            [("S", device) for device in device_ids],
            "human_name STRING, prod_name STRING",
        )
        monkeypatch.setattr(FleetTables, "pairs", pairs_df)
        return sorted(feed(reports.stream_link_history, **tables))

    messages = [
        payload(1, "S", "A", at(1), "20801"),
        payload(2, "S", "B", at(2), "20810"),
    ]
    assert run_with_registry("A", payloads=messages) == [
        ("S", "A", at(1), "Orange", at(1))
    ]
    assert run_with_registry("BC") == [
        ("S", "B", at(2), "SFR", at(2)),
        ("S", "C", None, None, None),
    ]
    assert run_with_registry("", payloads=[payload(3, "S", "A", at(3))]) == []
    assert run_with_registry("A") == [("S", "A", at(1), "Orange", at(3))]


def test_link_history_batch_reads_only_affected_pairs(spark, feed, monkeypatch):
    registry = {
        "sensors": [sensor("S")],
        "sensor_details": [detail("S", *map(str, range(50)))],
    }
    feed(
        reports.stream_link_history,
        **registry,
        payloads=[payload(n, "S", str(n), at(n)) for n in range(50)],
    )
    read_parquet = DataFrameReader.parquet
    row_counts = []

    def spy_parquet(reader, *paths):
        df = read_parquet(reader, *paths)
        row_counts.extend(
            pq.read_metadata(file).num_rows
            for file in df.inputFiles()
            if spark.streams.active
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    rows = feed(
        reports.stream_link_history,
        payloads=[payload(50, "S", "7", at(50)), payload(51, "T", "7", at(51))],
    )
    assert len(rows) == 50 and sum(row_counts) == 1
    assert [(row[2], row[4]) for row in rows if row[1] == "7"] == [(at(7), at(50))]


def test_late_message_merges_two_sessions(feed):
    messages = [payload(1, "S", "A", at(0)), payload(2, "S", "A", at(6))]
    assert len(feed(continuity.stream_link_sessions, payloads=messages)) == 2
    late_message = payload(3, "S", "A", at(3), received_at=at(40))
    assert feed(
        continuity.stream_link_sessions, payloads=[late_message, *messages]
    ) == [("S", "A", at(0), at(6), 3)]


def test_silence_alert_is_raised_then_closed_then_retracted(feed):
    def send_message(seq: int, device_id, event_time) -> list[tuple]:
        return feed(
            continuity.stream_silence_alerts,
            payloads=[payload(seq, "S", device_id, event_time)],
        )

    assert send_message(1, "A", at(0)) == []
    assert send_message(2, None, at(3, microseconds=1)) == [("A", at(0), at(3), None)]
    assert send_message(3, "A", at(6)) == [("A", at(0), at(3), at(6))]
    assert send_message(4, "A", at(3)) == []


def test_install_confirmation_joins_updates_and_messages_in_either_arrival_order(feed):
    job = confirmations.stream_install_confirmation
    first_update, second_update = (
        update(n, "A", at(6, hours=n), status="In service") for n in (1, 2)
    )
    assert feed(job, thing_updates=[first_update], payloads=[]) == [
        (1, "A", at(6, hours=1), None, None, None, None)
    ]
    assert [
        row[3] for row in feed(job, payloads=[payload(9, "S", "A", at(7, hours=1))])
    ] == [9]
    assert [row[3] for row in feed(job, thing_updates=[second_update])] == [9, 9]
    assert [
        row[3] for row in feed(job, payloads=[payload(8, "S", "A", at(7, hours=1))])
    ] == [8, 8]


def test_invalid_event_times_are_rejected_without_making_other_messages_late(
    spark, feed, tmp_path
):
    event_times = {"ahead": at(900), "undated": None, "late": at(-1, microseconds=-1)}
    invalid = [
        payload(seq, "S", "A", ts, received_at=at())
        for seq, ts in enumerate(event_times.values())
    ]
    assert feed(hourly.stream_operator_hourly, payloads=invalid) == []
    on_time = payload(9, "S", None, at(-1), received_at=at())
    assert feed(hourly.stream_operator_hourly, payloads=[on_time, *invalid]) == [
        (at(-1), None, 1, 0)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "set_aside"))
    assert_same_rows(rejected_df.select("seq", "reason"), list(enumerate(event_times)))


def test_hourly_counts_avoid_redundant_scans_of_new_messages(
    spark, configure, feed, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = record_written_plans(spark, monkeypatch)
    df_class = type(spark.range(0))
    original_first = df_class.first

    def spy_first(df):
        plans.append(get_physical_plan(df))
        return original_first(df)

    monkeypatch.setattr(df_class, "first", spy_first)
    batch_1 = [
        payload(1, "S", "A", at(), "20801"),
        payload(2, None, None, at()),
        payload(9, "S", "A", at(1)),
    ]
    unchanged = [(at(), None, 1, 0), (at(1), None, 1, 1)]
    assert_same_rows(
        feed(hourly.stream_operator_hourly, payloads=batch_1 * 2),
        [(at(), "Orange", 1, 1), *unchanged],
    )
    assert len(get_scan_schemas(plans, "hourly_messages")) == 2

    plans.clear()
    batch_2 = [
        *batch_1,
        payload(3, "S", "A", at(minutes=5), "20801"),
        payload(4, "S", "B", at(), "20801"),
    ]
    assert_same_rows(
        feed(hourly.stream_operator_hourly, payloads=batch_2),
        [(at(), "Orange", 3, 2), *unchanged],
    )
    # Subsequent batches also look up the stored keys and compute the days and hours of their sending devices.
    assert sum(bool(get_scan_schemas([plan], "hourly_messages")) for plan in plans) == 6


@pytest.mark.parametrize(
    "name",
    [
        "stream_install_confirmation",
        "stream_silence_alerts",
        "stream_operator_hourly",
        "stream_link_sessions",
    ],
)
def test_small_batch_does_not_scan_full_history(spark, tmp_path, monkeypatch, name):
    def make_events(days) -> dict:
        return {
            "payloads": [payload(day, "S", "A", at(day)) for day in days],
            "thing_updates": [
                update(day, "A", at(day), status="In service") for day in days
            ],
        }

    output_dir = str(tmp_path / "out")
    files_read = set()
    STREAMS[name](
        spark, write_tables(tmp_path, **make_events(range(0, 200, 10))), output_dir
    )
    read_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths):
        df = read_parquet(reader, *paths)
        files_read.update(
            file
            for file in df.inputFiles()
            if output_dir in file and spark.streams.active
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    assert (
        STREAMS[name](
            spark, write_tables(tmp_path, **make_events([200])), output_dir
        ).count()
        >= 20
    )
    assert 0 < sum(pq.read_metadata(file).num_rows for file in files_read) <= 4


def test_updates_without_id_are_quarantined(spark, feed, tmp_path):
    assert (
        feed(
            devices.stream_catalog_updates,
            thing_updates=[update(1, None, at(), "muvtx_021_")] * 2,
        )
        == []
    )
    (rejected_row,) = open_quarantine(spark, str(tmp_path / "out")).records().collect()
    assert rejected_row[:3] == ("thing_updates", 1, "no_key")
    assert "muvtx_021_" in rejected_row.raw


def test_running_job_picks_up_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, payloads=[payload(1, "S", "A", at(0))])
    output_dir = str(tmp_path / "out")
    versions = Versions(spark, f"{output_dir}/device_state")

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(versions.live()) < count and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            devices.stream_device_state,
            spark,
            data_dir,
            output_dir,
            pace=Pace(every="1 second"),
        )
        wait_for_batches(1)
        write_tables(tmp_path, payloads=[payload(2, "S", "A", at(1))])
        wait_for_batches(2)
        (query,) = spark.streams.active
        query.stop()
        assert collect_rows(job.result().select("last_seq")) == [(2,)]
