"""Tests that merges are idempotent, recover from interruptions and do not reread earlier inputs."""

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.incremental import merges
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    query_definition,
)
from tests.support.fleets import (
    at,
    detail,
    line_of,
    payload,
    read_rows,
    sensor,
    thing,
    update,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "batch"),
    [
        (merges.catalog_upsert, "thing_updates"),
        (merges.link_history_refresh, "payload_lines"),
    ],
)
def test_merge_rerun_is_idempotent_and_reads_only_the_batch(
    spark, awkward_fleet, tmp_path, job, batch
):
    job(spark, awkward_fleet, str(tmp_path))
    batch_only_dir = write_tables(
        tmp_path / "in", **{batch: read_rows(awkward_fleet, batch)}
    )
    assert_matches_definition(
        job(spark, batch_only_dir, str(tmp_path)), job.__name__, awkward_fleet
    )


def test_payload_merge_completes_partial_load(spark, awkward_fleet, tmp_path):
    lines = read_rows(awkward_fleet, "payload_lines")
    partial_dir = write_tables(
        tmp_path / "in",
        payloads=read_rows(awkward_fleet, "payloads"),
        payload_lines=lines[::2],
    )
    merges.payload_merge(spark, partial_dir, str(tmp_path))
    expected = query_definition(
        awkward_fleet,
        "payload_merge",
        "SELECT * EXCLUDE (stored, inserted) FROM defined",
    )
    assert_same_rows(
        merges.payload_merge(spark, awkward_fleet, str(tmp_path)).drop(
            "stored", "inserted"
        ),
        expected,
    )
    assert (
        merges.payload_merge(spark, awkward_fleet, str(tmp_path))
        .agg(F.sum("inserted"))
        .first()[0]
        == 0
    )


def test_payload_merge_detects_stored_message_regardless_of_arrival_time(
    spark, tmp_path
):
    lines = [line_of(payload(seq, "S", "A", at(30))) for seq in (1, 2)]
    data_dir = write_tables(
        tmp_path, payloads=[payload(1, None, None, None)], payload_lines=lines
    )
    daily_counts = merges.payload_merge(spark, data_dir)
    assert_same_rows(
        daily_counts,
        [(at().date(), 1, 0, 1, 0, 1, 1), (at(30).date(), 0, 1, 1, 1, 2, 2)],
    )


def test_catalog_upsert_considers_only_latest_update(spark, tmp_path):
    things = [
        thing("stale", updated_at="5"),
        thing("equal", updated_at="5"),
        thing("blank", "muvtx_021_"),
    ]
    updates = [
        update(1, "stale", at(1), updated_at="9"),
        update(2, "stale", at(2), updated_at="4"),
        update(3, "equal", at(1), updated_at="5"),
        update(4, "blank", at(1), updated_at=""),
        update(5, "new", at(1)),
    ]
    catalog = merges.catalog_upsert(
        spark, write_tables(tmp_path, things=things, thing_updates=updates)
    )
    assert_same_rows(
        catalog.select("prod_name", "version", "action"),
        [
            ("stale", None, "kept"),
            ("equal", None, "kept"),
            ("blank", None, "updated"),
            ("new", None, "inserted"),
        ],
    )


def test_link_date_ties_are_broken_by_seq_across_merges(spark, tmp_path):
    def refresh(folder: str, seq: int, operator_code: str | None, **tables) -> tuple:
        line = line_of(payload(seq, "S", "A", at(), operator_code))
        data_dir = write_tables(tmp_path / folder, payload_lines=[line], **tables)
        (link,) = merges.link_history_refresh(spark, data_dir, str(tmp_path)).collect()
        return link.link_operator, link.change

    base_tables = {"sensors": [sensor("S")], "sensor_details": [detail("S", "A")]}
    assert refresh(
        "a", 3, "20801", payloads=[payload(9, "S", "A", at(), "20801")], **base_tables
    ) == ("Orange", "same")
    assert refresh("b", 5, "20810") == ("Orange", "same")
    assert refresh("c", 1, None) == (None, "changed")


def test_links_absent_from_export_are_unchanged(spark, tmp_path):
    base_tables = {
        "sensors": [sensor("S")],
        "sensor_details": [detail("S", "A", "B")],
        "payloads": [],
    }
    for seq, (exported, absent) in enumerate(["AB", "BA"]):
        data_dir = write_tables(
            tmp_path / exported,
            payload_lines=[line_of(payload(seq, "S", exported, at()))],
            **base_tables
        )
        links = merges.link_history_refresh(spark, data_dir, str(tmp_path))
        assert_same_rows(
            links.select("prod_name", "change"),
            [(exported, "opened"), (absent, "same")],
        )
