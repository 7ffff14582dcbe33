"""Tests for the physical plan properties needed at scale: column pruning, predicate pushdown and limited shuffles."""

import re

import pytest

from fleetlens.jobs import get_all_jobs
from fleetlens.operators import messages, report
from fleetlens.operators.joins import MAX_FILTER_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.reporting.message_steps import filter_pair_payloads
from fleetlens.plans.reporting.registry_steps import lookup_sensor
from fleetlens.sources.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.fleets import detail, create_df, payload, write_tables
from tests.support.plans import get_physical_plan, record_written_plans


@pytest.fixture
def plans_of(spark, configure, monkeypatch, tiny_fleet):
    """Provide a function that runs a job and returns the physical plans of its writes and its result."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    written_plans = record_written_plans(spark, monkeypatch)

    def run_job(name: str) -> str:
        result = get_all_jobs()[name](spark, tiny_fleet)
        return "\n".join([*written_plans, get_physical_plan(result)])

    return run_job


def payload_scans(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the payloads table."""
    read_schemas = re.findall(r"payloads\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return [
        {field.partition(":")[0] for field in schema.split(",")}
        for schema in read_schemas
    ]


@pytest.mark.parametrize(
    "name", ["fleet_report", "link_history", "device_summary", "sort_link_history"]
)
def test_reports_scan_payloads_once_with_column_pruning(plans_of, name):
    plan = plans_of(name)
    assert payload_scans(plan) == [{"seq", "id", "human_name", "time_stamp", "qnwinfo"}]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["device_service_time", "device_survival", "replacement_chains"]
)
def test_period_jobs_prune_modem_column(plans_of, name):
    assert payload_scans(plans_of(name)) == [
        {"id", "human_name", "time_stamp", "received_at"}
    ]


@pytest.mark.parametrize(
    "name", ["link_history", "trusted_links", "device_survival", "sensor_availability"]
)
def test_messages_are_aggregated_before_join_or_shuffle(plans_of, name):
    nodes = plans_of(name).splitlines()
    for scan_index in (
        n for n, node in enumerate(nodes) if "payloads.parquet]" in node
    ):
        downstream_nodes = (
            node
            for node in reversed(nodes[:scan_index])
            if re.search("Aggregate|Exchange|Join", node)
        )
        assert "Aggregate" in next(downstream_nodes)


def test_single_pair_filter_is_pushed_down(spark, configure, tiny_fleet):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        messages.filter_by_pair(FleetTables(spark, tiny_fleet).messages, "alpha", "T1")
    )
    assert "EqualTo(human_name,alpha), EqualTo(id,T1)" in plan


def pushed_filters(df, table: str) -> str:
    (filters,) = set(
        re.findall(
            rf"{table}\.parquet\].*PushedFilters: \[(.*)\], ReadSchema",
            get_physical_plan(df),
        )
    )
    return filters


def test_pair_filter_pushes_down_small_key_sets_and_joins_large_ones(
    spark, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    keys = [
        ("a", "T1"),
        ("a", "T2"),
        ("it's", "T1"),
        ("it's", "T2"),
        (None, "T1"),
        ("a", "T1"),
    ]
    data_dir = write_tables(
        tmp_path, payloads=[payload(seq, *pair, None) for seq, pair in enumerate(keys)]
    )

    def run_filter(*pairs: tuple) -> tuple[list[int], str]:
        result = filter_pair_payloads(
            spark,
            data_dir,
            pairs=create_df(spark, pairs, "human_name STRING, prod_name STRING"),
        )
        assert result.columns == FleetTables(spark, data_dir).table("payloads").columns
        return sorted(
            row.seq for row in result.select("seq").collect()
        ), pairs and pushed_filters(result, "payloads")

    seqs, filters = run_filter(("a", "T1"), ("a", "T1"), (None, "T1"))
    assert seqs == [0, 5] and "EqualTo(human_name,a), EqualTo(id,T1)" in filters
    seqs, filters = run_filter(("a", "T1"), ("it's", "T2"))
    assert seqs == [0, 3, 5] and "In(human_name, [a,it's]), In(id, [T1,T2])" in filters
    seqs, filters = run_filter(*(("a", f"T{n}") for n in range(MAX_FILTER_KEYS + 1)))
    assert seqs == [0, 1, 5] and "T1" not in filters
    assert run_filter() == ([], ())


def test_lookup_filters_details_before_outer_join(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    data_dir = write_tables(
        tmp_path, sensor_details=[detail("0", "T1", "T2"), detail("other", "T3")]
    )
    for n_names, predicate in {
        1: "EqualTo(human_name,0)",
        2: "In(human_name, [0,1])",
        MAX_FILTER_KEYS + 1: "",
    }.items():
        names = [(str(n),) for n in range(n_names)]
        result = lookup_sensor(
            spark, data_dir, names=create_df(spark, names, "human_name STRING")
        )
        scan_stage = (
            get_physical_plan(result)
            .partition("sensor_details.parquet")[0]
            .rpartition("Exchange")[2]
        )
        assert (
            predicate in pushed_filters(result, "sensor_details")
            if predicate
            else "LeftSemi" in scan_stage
        )
        assert_same_rows(
            result,
            [
                ("0", True, 2, "T1,T2"),
                *((name, False, None, None) for (name,) in names[1:]),
            ],
        )


def test_report_shuffles_devices_once(spark, configure, tiny_fleet):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fleet = FleetTables(spark, tiny_fleet)
    plan = get_physical_plan(
        report.assemble_report(
            fleet.things, fleet.sensors, materialize(fleet.link_history)
        )
    )
    assert plan.count("SortMergeJoin") == 3 and plan.count("Exchange") <= 6


def test_outlier_seq_does_not_cause_full_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    batch = create_df(spark, [(-(2**63),), (7,), (2**63 - 1,)], "seq BIGINT")
    new_df = messages.exclude_stored(batch, materialize(spark.range(1000).toDF("seq")))
    assert (
        "And(GreaterThanOrEqual(seq,7),LessThanOrEqual(seq,7))"
        in get_physical_plan(new_df)
        and new_df.count() == 2
    )
