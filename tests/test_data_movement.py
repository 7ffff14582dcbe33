"""Tests for how much data the jobs shuffle, sort and broadcast. All names and messages are synthetic."""

import re
from hashlib import sha1

import pytest

from fleetlens.operators import joins
from fleetlens.operators.messages import deduplicate_messages
from fleetlens.operators.ordered import hot_key_row_id
from fleetlens.plans.audits.assignments import sensor_name_matches
from fleetlens.plans.lifecycle.timeline import sensor_timeline
from fleetlens.plans.upkeep.compaction import payload_store_compaction
from fleetlens.plans.upkeep.key_repair import payload_key_repair
from fleetlens.plans.upkeep.retention import payload_retention
from fleetlens.sources.scratch import materialize
from tests.support.compare import assert_matches_definition, assert_same_rows
from tests.support.fleets import at, detail, create_df, payload, sensor, write_tables
from tests.support.plans import record_exchanges, record_written_plans, get_scan_schemas

N_MESSAGES, IMAGE = 1000, "x" * 2000
NAMES = [sha1(bytes([n])).hexdigest()[:24] for n in range(20)]


@pytest.fixture
def wide_messages(tmp_path) -> str:
    messages = [
        payload(n, "S", "A", at(n / 10), image=IMAGE) for n in range(N_MESSAGES)
    ]
    return write_tables(tmp_path, payloads=messages + messages[::100])


@pytest.fixture
def misspelt_names(tmp_path) -> str:
    return write_tables(
        tmp_path,
        sensors=[sensor(name) for name in NAMES],
        sensor_details=[detail(name, "A") for name in NAMES],
        payloads=[payload(n, name.upper(), "A", at(n)) for n, name in enumerate(NAMES)],
    )


@pytest.fixture
def two_unregistered_names(tmp_path) -> str:
    sensor_names = [
        *NAMES * (N_MESSAGES // len(NAMES)),
        NAMES[0][1:],
        NAMES[0][1:],
        "stranger",
        None,
    ]
    messages = [
        payload(n, name, "A", at(n / 10)) for n, name in enumerate(sensor_names)
    ]
    return write_tables(
        tmp_path,
        sensors=[sensor(name) for name in (*NAMES, *NAMES, None)],
        payloads=messages * 2,
    )


@pytest.fixture
def uneven_senders(tmp_path, configure) -> str:
    """Write skewed data: low-volume devices, a hot key, a device with many duplicates, and messages with null fields.

    Every message appears at least twice.
    """
    configure(
        {joins.SLICE_ROWS_CONF: "48", "spark.sql.maxMetadataStringLength": "1000"}
    )
    days_by_device = dict.fromkeys(NAMES, [*range(18), 30]) | {
        "busy": [*range(150), 170]
    }
    events = [
        ("S", name, at(day), "20801" if day < 17 else "20810")
        for name in days_by_device
        for day in days_by_device[name]
    ]
    events += [
        (None, NAMES[1], at(3), "20815"),
        ("S", None, at(3), "20815"),
        ("S", NAMES[2], None, "20815"),
    ]
    events += [("S", NAMES[3], at(day), None) for day in (0, 30, 40)]
    messages = [payload(seq, *event) for seq, event in enumerate(events)]
    registry = {
        "sensors": [sensor("S")],
        "sensor_details": [detail("S", *days_by_device)],
        "thing_updates": [],
    }
    return write_tables(
        tmp_path, **registry, payloads=messages * 2 + messages[17:19] * 100
    )


@pytest.mark.parametrize("words", [1, joins.MAX_FILTER_WORDS])
def test_deduplicates_messages_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    rows = [(str(seq), seq) for seq in (None, -(2**63), 2**63 - 1, *range(200))]
    assert_same_rows(
        deduplicate_messages(
            create_df(spark, rows + rows[:20] + rows[:5], "id STRING, seq BIGINT")
        ),
        rows,
    )


def test_timeline_scans_payloads_once(spark, monkeypatch, uneven_senders):
    plans = record_written_plans(spark, monkeypatch)
    assert_matches_definition(
        sensor_timeline(spark, uneven_senders), "sensor_timeline", uneven_senders
    )
    assert len(get_scan_schemas(plans, "payloads.parquet")) == 1


def test_timeline_shuffles_messages_once_per_window(spark, monkeypatch, uneven_senders):
    exchanges = record_exchanges(spark, monkeypatch)
    sensor_timeline(spark, uneven_senders)
    assert (
        sum(kind == "Shuffle" and rows > N_MESSAGES / 2 for kind, _, rows in exchanges)
        == 3
    )


def test_assigns_unique_row_ids_only_to_hot_keys(spark, as_if_huge):
    df = create_df(spark, [("flood",), (None,)] * 9 + [("quiet",)] * 8, "key STRING")
    numbered_df = materialize(df.withColumn("number", hot_key_row_id(df, "key")))
    assert_same_rows(
        numbered_df.dropna(subset="number").distinct().groupBy("key").count(),
        [("flood", 9), (None, 9)],
    )


def test_retention_shuffles_only_expired_messages(
    spark, as_if_huge, monkeypatch, wide_messages
):
    exchanges = record_exchanges(spark, monkeypatch)
    counts_df = payload_retention(spark, wide_messages).groupBy("place").count()
    assert_same_rows(counts_df, [("store", 302), ("archive", 698)])
    assert (
        0
        < sum(size for kind, size, _ in exchanges if kind == "Shuffle")
        < N_MESSAGES * len(IMAGE)
    )


def test_retention_computes_boundaries_once_and_scans_store_once_per_write(
    spark, configure, monkeypatch, wide_messages
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = record_written_plans(spark, monkeypatch)
    payload_retention(spark, wide_messages)
    scan_counts = [len(get_scan_schemas([plan], "payload_store")) for plan in plans]
    assert max(scan_counts) == 1 and sum(scan_counts) == 4
    assert sum("partial_min" in plan for plan in plans) == 1
    *_, expired_plan, retained_plan = (
        plan for plan, count in zip(plans, scan_counts) if count
    )
    assert (
        "LessThan(received_at" in expired_plan
        and "GreaterThanOrEqual(received_at" in retained_plan
    )


def test_key_repair_does_not_broadcast_spelling_variants(
    spark, monkeypatch, misspelt_names
):
    exchanges = record_exchanges(spark, monkeypatch)
    repaired_df = payload_key_repair(spark, misspelt_names).select("outcome", "sensor")
    assert_same_rows(repaired_df, [("respelt", name) for name in NAMES])
    assert max(rows for kind, _, rows in exchanges if kind == "Broadcast") <= len(NAMES)


def test_name_matching_does_not_broadcast_spelling_variants(
    spark, monkeypatch, misspelt_names
):
    exchanges = record_exchanges(spark, monkeypatch)
    assert_same_rows(
        sensor_name_matches(spark, misspelt_names),
        [(name.upper(), 1, name, 0) for name in NAMES],
    )
    assert max(rows for kind, _, rows in exchanges if kind == "Broadcast") <= len(NAMES)


def test_name_matching_broadcasts_only_unregistered_names(
    spark, monkeypatch, two_unregistered_names
):
    exchanges = record_exchanges(spark, monkeypatch)
    matches_df = materialize(sensor_name_matches(spark, two_unregistered_names))
    assert_same_rows(
        matches_df, [(NAMES[0][1:], 2, NAMES[0], 1), ("stranger", 1, None, None)]
    )
    assert [rows for kind, _, rows in exchanges if kind == "Broadcast"] == [2]
    assert max(rows for kind, _, rows in exchanges if kind == "Shuffle") < N_MESSAGES


def test_name_matching_avoids_full_shuffle_with_large_registry(
    spark, configure, monkeypatch, two_unregistered_names
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            joins.BROADCAST_BYTES_CONF: "500",
        }
    )
    exchanges = record_exchanges(spark, monkeypatch)
    matches_df = materialize(sensor_name_matches(spark, two_unregistered_names))
    assert_same_rows(
        matches_df, [(NAMES[0][1:], 2, NAMES[0], 1), ("stranger", 1, None, None)]
    )
    assert max(rows for kind, _, rows in exchanges if kind == "Shuffle") < N_MESSAGES


def test_compaction_sorts_messages_only_within_range_partitions(
    spark, monkeypatch, wide_messages
):
    plans = record_written_plans(spark, monkeypatch)
    compacted_df = payload_store_compaction(spark, wide_messages).select(
        "seq", "position"
    )
    assert_same_rows(compacted_df, [(n, n) for n in range(N_MESSAGES)])
    plan_nodes = " ".join(
        re.findall(
            r"\b(Sort|Exchange|BroadcastHashJoin|FileScan|AdaptiveSparkPlan)\b",
            "\n".join(plans),
        )
    )
    assert "Sort Exchange" in plan_nodes and "Sort FileScan" not in plan_nodes
