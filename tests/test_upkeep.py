"""Test retention, compaction and key repair of the payload store."""

import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from fleetlens.operators.intervals import with_covering_interval
from fleetlens.plans.reporting.message_steps import (
    filter_pair_payloads,
    first_payload,
    last_payload,
)
from fleetlens.plans.upkeep.compaction import payload_store_compaction
from fleetlens.plans.upkeep.key_repair import payload_key_repair
from fleetlens.plans.upkeep.retention import payload_retention
from fleetlens.sources.archive import ArchivedStore
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.schemas import INPUT_SCHEMAS, TIME_TYPE_SETTING
from fleetlens.sources.segments import SegmentStore
from fleetlens.sources.versions import Versions, read_table
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    query_definition,
    collect_rows,
)
from tests.support.fleets import (
    at,
    detail,
    create_df,
    payload,
    read_rows,
    sensor,
    write_tables,
)
from tests.support.stops import stopped_at

PAIRS_SCHEMA = "human_name STRING, prod_name STRING"


def test_retention_keeps_recent_messages_and_first_and_last_per_link(spark, tmp_path):
    cases = [
        (payload(1, "S", "A", at(0)), "first"),
        (payload(2, "S", "A", at(0)), "expired"),
        (payload(3, "S", "A", at(5), received_at=at(10, microseconds=-1)), "expired"),
        (payload(4, "S", "A", at(6), received_at=at(10)), "recent"),
        (payload(5, "S", "A", at(7)), "last"),
        (payload(6, "unlisted", "A", at(1)), "first"),
        (payload(7, None, "A", at(1)), "expired"),
        (payload(8, "S", "B", None), "expired"),
        (payload(9, "S", "B", at(40)), "recent"),
    ]
    data_dir = write_tables(tmp_path, payloads=[message for message, _ in cases] * 2)
    output_dir = tmp_path / "out"
    expected = {message["seq"]: reason for message, reason in cases}

    def run_and_verify() -> None:
        rows = [
            (seq, "archive" if reason == "expired" else "store", reason)
            for seq, reason in expected.items()
        ]
        assert_same_rows(
            payload_retention(spark, data_dir, str(output_dir)).select(
                "seq", "place", "reason"
            ),
            rows,
        )

    run_and_verify()
    written_files = set(output_dir.rglob("*.parquet"))
    run_and_verify()
    assert set(output_dir.rglob("*.parquet")) == written_files
    write_tables(tmp_path, payloads=[payload(10, "S", "A", at(80))])
    expected |= {4: "expired", 5: "expired", 9: "first", 10: "recent"}
    run_and_verify()


@pytest.mark.parametrize(
    "seqs, arrivals, reasons",
    [
        (
            [None, 2, 3, 4],
            [at(0), at(50), at(2), at(3)],
            ["expired", "recent", "expired", "last"],
        ),
        ([None, 2, 3, 4], [None] * 4, ["expired", "expired", "expired", "first"]),
        (
            [1, 2, 3, 4],
            [None, None, at(50), at(3)],
            ["first", "expired", "recent", "last"],
        ),
    ],
)
def test_retention_does_not_drop_messages_with_null_seq_or_received_at(
    spark, tmp_path, seqs, arrivals, reasons
):
    messages = [
        payload(seq, "S", "A", at(day), received_at=arrivals[day])
        for day, seq in enumerate(seqs)
    ]
    result_df = payload_retention(spark, write_tables(tmp_path, payloads=messages * 2))
    assert_same_rows(result_df.select("seq", "reason"), list(zip(seqs, reasons)))


def test_interrupted_archival_preserves_messages_and_link_history(
    spark, awkward_fleet, tmp_path
):
    store = ArchivedStore(spark, str(tmp_path), INPUT_SCHEMAS["payloads"])
    all_rows = query_definition(
        awkward_fleet,
        "payloads_in_store_order",
        "SELECT * EXCLUDE (position) FROM defined",
    )
    with stopped_at(
        Versions, "write", lambda versions, *_, **__: bool(versions.live())
    ):
        payload_retention(spark, awkward_fleet, str(tmp_path), days=10)
    assert_same_rows(store.stored(), all_rows)
    # Even if nothing expires in the next run, it must still remove already archived rows from the store.
    payload_retention(spark, awkward_fleet, str(tmp_path), days=9999)
    assert_same_rows(store.stored().union(store.archived()), all_rows)
    retained_rows = store.stored().toArrow().to_pylist()
    registry = {
        table: read_rows(awkward_fleet, table)
        for table in ("sensors", "sensor_details")
    }
    retained_dir = write_tables(tmp_path / "after", payloads=retained_rows, **registry)
    assert len(retained_rows) < len(all_rows) * 0.7
    assert_same_rows(
        query_definition(retained_dir, "link_history"),
        query_definition(awkward_fleet, "link_history"),
    )


@pytest.mark.parametrize(
    "kind, times", [("bigint", [9, 10, 100]), ("string", ["10", "100", "9"])]
)
def test_retention_sorts_and_preserves_timestamps_in_configured_type(
    spark, configure, tmp_path, kind, times
):
    configure({TIME_TYPE_SETTING: kind})
    schema = f"seq BIGINT, id STRING, human_name STRING, time_stamp {kind}, received_at TIMESTAMP_NTZ"
    rows = [
        *((-n, "A", "S", ts, at()) for n, ts in enumerate(times)),
        (1, None, None, None, at(99)),
    ]
    create_df(spark, rows, schema).write.parquet(f"{tmp_path}/payloads.parquet")
    result_df = payload_retention(spark, str(tmp_path)).select("time_stamp", "reason")
    assert_same_rows(
        result_df, [*zip(times, ["first", "expired", "last"]), (None, "recent")]
    )


@pytest.mark.parametrize("fleet", ["awkward_fleet", "sample_fleet"])
def test_compaction_writes_all_messages_in_order_within_segment_capacity(
    spark, request, fleet
):
    data_dir = request.getfixturevalue(fleet)
    if fleet == "awkward_fleet":
        request.getfixturevalue("as_if_huge")
    compacted_df = payload_store_compaction(spark, data_dir)
    assert_matches_definition(
        compacted_df.drop("segment"), "payloads_in_store_order", data_dir
    )
    segments = [
        segment
        for _, segment in sorted(
            collect_rows(compacted_df.select("position", "segment"))
        )
    ]
    segment_sizes = Counter(segments)
    assert segments == sorted(segments) and list(segment_sizes) == list(
        range(len(segment_sizes))
    )
    assert (
        max(segment_sizes.values()) <= -(-len(segments) // 20)
        and len(segment_sizes) <= 40
    )
    assert sum("/segments/" in file for file in compacted_df.inputFiles()) == len(
        segment_sizes
    )


def test_key_lookup_reads_only_matching_segments(spark, tmp_path):
    hot_key_rows = [
        payload(n, "S", "B", at(n // 2) if n < 20 else None) for n in range(30)
    ]
    others = [
        payload(100 + n, name, device, at(n))
        for n, (name, device) in enumerate(zip("STRST" * 4, "ABBCC" * 4))
    ]
    data_dir = write_tables(tmp_path, payloads=others + hot_key_rows)
    store_dir = f"{tmp_path}/payload_segments"
    payload_store_compaction(spark, data_dir, str(tmp_path), capacity=4)
    store = SegmentStore(spark, store_dir)
    keys_df = create_df(spark, [("S", "B"), ("unknown", "B")], PAIRS_SCHEMA)

    for selector, expected_seqs in {
        None: set(range(30)),
        "first": {0},
        "last": {19},
    }.items():
        result_df = store.payloads_of(keys_df, selector)
        assert sorted(row.seq for row in result_df.collect()) == sorted(expected_seqs)
        assert all(
            expected_seqs & set(pq.read_table(file)["seq"].to_pylist())
            for file in result_df.inputFiles()
        )
    unmatched_df = store.payloads_of(create_df(spark, [("unknown", "B")], PAIRS_SCHEMA))
    assert unmatched_df.collect() == [] and not any(
        "/segments/" in file for file in unmatched_df.inputFiles()
    )
    for job in (filter_pair_payloads, first_payload, last_payload):
        assert_same_rows(
            job(spark, data_dir, pairs=keys_df, segments=store_dir),
            job(spark, data_dir, pairs=keys_df),
        )

    write_tables(tmp_path, payloads=[payload(99, "S", "B", at(99))])
    with stopped_at(SegmentStore, "_write_index"):
        payload_store_compaction(spark, data_dir, str(tmp_path))
    assert (
        store.read().count() == 50
        and store.payloads_of(keys_df, "last").first().seq == 19
    )
    payload_store_compaction(spark, data_dir, str(tmp_path))
    assert (
        store.read().count() == 51
        and store.payloads_of(keys_df, "last").first().seq == 99
    )


def test_covering_interval_matches_brute_force_range_join(spark, as_if_huge):
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["a", "b", None]
    times = [None, *range(300)]
    points = [(n, rng.choice(keys), rng.choice(times)) for n in range(400)]
    starts = [rng.choice(times) for _ in range(120)]
    intervals = [
        (n, rng.choice(keys), start, (start or 0) + rng.randrange(-1, 9))
        for n, start in enumerate(starts)
    ]
    intervals_df = create_df(spark, intervals, "n INT, key STRING, a INT, b INT")
    result_df = with_covering_interval(
        create_df(spark, points, "n INT, key STRING, at INT"),
        intervals_df,
        ["key"],
        "at",
        "a",
        "b",
    )
    expected = []
    for n, key, ts in points:
        candidates = (
            interval
            for interval in intervals
            if None not in (*interval, ts) and interval[1] == key
        )
        covering = [
            (end, interval_id)
            for interval_id, _, start, end in candidates
            if start <= ts <= end
        ]
        expected.append((n, len(covering), *max(covering, default=(None, None))))
    assert_same_rows(
        result_df.select("n", "n_covering", "cover.b", "cover.n"), expected
    )


def test_key_repair_fixes_resolvable_keys_and_quarantines_the_rest(spark, tmp_path):
    link_intervals = {
        ("weir", "A"): (0, 10),
        ("harbour", "A"): (8, 20),
        ("weir", "B"): (10, 30),
    }
    bounds = [(*pair, at(day)) for pair, days in link_intervals.items() for day in days]
    cases = [
        (payload(1, "Weir ", "A", None, battery=3.5), "respelt", "weir", "A"),
        (payload(2, "wier", "C", at(1)), "respelt", "weir", "C"),
        (payload(3, "harbor", "B", at(30)), "by_time", "weir", "B"),
        (payload(4, None, "A", at(0)), "by_time", "weir", "A"),
        (payload(5, "harbour", None, at(9)), "by_time", "harbour", "A"),
        (payload(6, None, "A", at(8)), "ambiguous", None, None),
        (payload(7, "weir", None, at(10)), "ambiguous", None, None),
        (payload(8, None, "A", at(20, microseconds=1)), "unplaced", None, None),
        (payload(9, None, "A", at(1), received_at=at(50)), "unplaced", None, None),
        (payload(10, "wier", None, at(1)), "unplaced", None, None),
        (payload(11, None, None, at(1)), "unplaced", None, None),
        (payload(12, None, "weir", at(1)), "unplaced", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        sensors=[sensor("weir"), sensor("weir"), sensor("harbour")],
        sensor_details=[detail("weir", "A", "B", "C", "A"), detail("harbour", "A")],
        payloads=[
            *(payload(100 + n, *bound) for n, bound in enumerate(bounds)),
            *[msg for msg, *_ in cases] * 2,
        ],
    )
    run = partial(payload_key_repair, spark, data_dir, str(tmp_path))
    quarantine = open_quarantine(spark, str(tmp_path))
    expected = [
        (msg["seq"], msg["id"], msg["human_name"], *outcome) for msg, *outcome in cases
    ]

    def run_and_verify() -> None:
        result_df = run()
        assert_same_rows(result_df, expected)
        repaired_df = read_table(spark, f"{tmp_path}/repaired_messages")
        assert_same_rows(
            repaired_df.select(result_df.columns), [row for row in expected if row[4]]
        )
        assert repaired_df.where("seq = 1").first().battery == 3.5
        expected_quarantined = [
            ("payloads", row[0], row[3]) for row in expected if not row[4]
        ]
        assert_same_rows(quarantine.records().drop("raw"), expected_quarantined)

    run_and_verify()
    write_tables(tmp_path, payloads=[payload(200, "harbour", "A", at(21))])
    expected[7] = (8, "A", None, "by_time", "harbour", "A")
    run_and_verify()
