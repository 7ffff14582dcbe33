"""Tests for versioned outputs, ledgers, CSV files and the scratch directory."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fleetlens.errors import MissingInputError, MissingSettingError
from fleetlens.sources.csv_files import publish_csv, read_csv, read_raw_records
from fleetlens.sources.ledger import message_ledger
from fleetlens.sources.scratch import materialize, scratch_scope, shared_folder
from fleetlens.sources.versions import KeyedTable, Versions, publish_table, read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.fleets import at, create_df
from tests.support.plans import get_physical_plan

KEYED_SCHEMA = "key STRING, value INT"
MESSAGE_SCHEMA = "seq BIGINT, received_at TIMESTAMP_NTZ, note STRING"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(MissingInputError):
        read_table(spark, path)
    publish_table(spark.range(2), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_table(
            spark.range(100).where(assert_true(col("id") < 99).isNull()), path
        )
    assert_same_rows(read_table(spark, path), [(0,), (1,)])
    publish_table(spark.range(7, 8), path)
    assert collect_rows(read_table(spark, path)) == [(7,)]
    assert Versions(spark, path).superseded()[0].endswith("v00000001")


def test_upserts_replace_all_rows_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], max_change_sets=2)
    assert not table.exists()
    assert collect_rows(table.read()) == []
    expected = {}
    for batch_id, keys in enumerate(["aab", "bbc", "ac", "d", "", "a"]):
        rows = [(key, 10 * batch_id + n) for n, key in enumerate(keys)]
        table.upsert(create_df(spark, rows, KEYED_SCHEMA), batch_id)
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert_same_rows(
            table.read(), [row for key_rows in expected.values() for row in key_rows]
        )
        assert table.last_batch_id() == batch_id


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], max_change_sets=2)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    for value in range(1, 8):
        table.upsert(
            create_df(spark, [("0", value), (str(value), value)], KEYED_SCHEMA)
        )
    assert (
        Versions(spark, str(tmp_path)).live()[0].number == 1
        and table.read().count() == 20_000
    )
    assert_same_rows(
        table.read().where("value > 0"),
        [("0", 7), *((str(value), value) for value in range(1, 8))],
    )


def test_cleanup_removes_only_versions_written_by_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    publish_table(spark.range(1), str(tmp_path))
    versions = Versions(spark, str(tmp_path))
    for _ in range(4):
        versions.write(spark.range(1).write)
    assert sorted(path.name for path in tmp_path.glob("[a-z]*")) == [
        "notes.txt",
        "v00000001",
        "v00000004",
        "v00000005",
    ]


def test_ledger_is_append_only_and_deduplicates_records(spark, tmp_path):
    ledger = message_ledger(spark, str(tmp_path / "ledger"), MESSAGE_SCHEMA)
    assert collect_rows(ledger.records()) == []
    ledger.add(
        create_df(
            spark,
            [(1, at(0), "old"), (1, at(0), "old"), (2, at(7), None)],
            MESSAGE_SCHEMA,
        ),
        "first",
    )
    batch = create_df(spark, [(2, at(7), "new"), (3, at(8), "new")], MESSAGE_SCHEMA)
    ledger.add(batch, "second")
    ledger.add(batch, "third")
    stored = ledger.read().select("seq", "note", "load_id")
    assert_same_rows(
        stored, [(1, "old", "first"), (2, None, "first"), (3, "new", "second")]
    )
    assert {
        Path(file).parent.name for file in ledger.around(batch, "seq").inputFiles()
    } == {f"week={at(7).date()}"}


def test_uncommitted_files_from_killed_load_are_not_published(spark, tmp_path):
    batch = create_df(spark, [(1, at(), "once")], MESSAGE_SCHEMA)
    batch.write.parquet(
        str(
            tmp_path
            / "_temporary"
            / "0"
            / "task_1_0001_m_000000"
            / f"week={at().date()}"
        )
    )
    ledger = message_ledger(spark, str(tmp_path), MESSAGE_SCHEMA)
    ledger.add(batch)
    assert_same_rows(ledger.records(), batch)


def test_csv_uses_minimal_quoting_and_round_trips(spark, tmp_path):
    csv_fields = {
        **{text: text for text in ("#a", " a ", "\t", "a\\b", "é😀", "a\0b", "'", ",")},
        **{text: f'"{text}"' for text in ("a;b", "a\nb", "a\rb", "a\r\n7;b")},
        '"': '""""',
        'a\\"b\n': '"a\\""b\n"',
        "": "",
        None: "",
    }
    df = create_df(spark, [(text, text) for text in csv_fields], "a STRING, b STRING")
    folder = publish_csv(df, str(tmp_path), records_per_file=2)
    assert_same_rows(
        read_raw_records(spark, folder, 2),
        [(f"{field};{field}",) for field in csv_fields.values()],
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), df.schema),
        [(text or None,) * 2 for text in csv_fields],
    )
    parsed = []
    for part in Path(folder).glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as file:
            parsed += [
                (record["a"], record["b"])
                for record in csv.DictReader(file, delimiter=";")
            ]
    assert_same_rows(parsed, [(text or "",) * 2 for text in csv_fields])


def test_reads_raw_records_of_any_length_without_shuffle(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    texts = [f'{n};"é\n' * (n**4) for n in range(1, 30)]
    folder = publish_csv(
        create_df(spark, list(enumerate(texts)), "n INT, text STRING").coalesce(1),
        str(tmp_path),
    )
    records = read_raw_records(spark, folder, 2)
    assert_same_rows(
        records,
        [(f'{n};"' + text.replace('"', '""') + '"',) for n, text in enumerate(texts)],
    )
    assert "Exchange" not in get_physical_plan(records)


def test_csv_timestamps_preserve_fractional_seconds(spark, tmp_path):
    df = create_df(
        spark,
        [(1, at(0)), (2, at(microseconds=1500)), (3, None)],
        "n INT, moment TIMESTAMP_NTZ",
    )
    publish_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
