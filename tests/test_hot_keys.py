"""Tests that windows and joins return exact results under data skew and distribute hot keys across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlens.operators import ordered
from fleetlens.operators.joins import (
    SLICE_ROWS_CONF,
    balanced_join,
    left_join_many,
    lookup_join,
)
from tests.support.compare import assert_same_rows
from tests.support.fleets import create_df
from tests.support.plans import get_physical_plan

ROWS = 60_000


@pytest.fixture
def lopsided(spark, as_if_huge, configure) -> DataFrame:
    """Return a skewed DataFrame with key 0 in half its rows, and lower the AQE partition size thresholds to 4 KB."""
    configure(
        {
            SLICE_ROWS_CONF: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    ids_df = spark.range(ROWS, numPartitions=16)
    return ids_df.selectExpr(
        "if(id % 2 = 0, 0, id % 400) AS key", "md5(string(id)) AS seq"
    )


def largest_task_share(df: DataFrame) -> float:
    return max(df.rdd.glom().map(len).collect()) / ROWS


def random_rows() -> list[tuple]:
    rng = random.Random(0)
    keys = [None, "hot", "hot", "hot", *"abc"]
    timestamps = [None, 0, 0, 0, *range(9)]
    return [
        (
            rng.choice(keys),
            rng.choice(timestamps),
            seq,
            rng.choice([None, None, *range(-9, 9)]),
        )
        for seq in range(600)
    ]


@pytest.mark.parametrize("slice_rows", [1, 40, 1_000_000])
def test_window_aggregates_match_sequential_scan(spark, configure, slice_rows):
    configure({SLICE_ROWS_CONF: str(slice_rows)})
    rows = random_rows()
    preceding_values, expected = defaultdict(list), []
    for key, timestamp, seq, value in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    ):
        non_null = [number for number in preceding_values[key] if number is not None]
        last = non_null[-1] if non_null else None
        group_size = sum(row[0] == key for row in rows)
        expected.append(
            (
                key,
                timestamp,
                seq,
                value,
                last,
                max(non_null, default=None),
                len(non_null),
                group_size,
            )
        )
        preceding_values[key].append(value)
    value_col = col("value")
    result_df = ordered.over_groups(
        create_df(
            spark,
            rows + rows[:50] + rows[:1] * 300,
            "key STRING, moment INT, seq INT, value INT",
        ),
        ["key"],
        ["moment", "seq"],
        drop_copies=True,
        last=ordered.last_before(value_col),
        greatest=ordered.max_before(value_col),
        known=ordered.count_before(value_col.isNotNull()),
        size=ordered.count_in_group(),
    )
    assert_same_rows(result_df, expected)


def test_last_value_is_forward_filled_across_all_null_slices(spark, as_if_huge):
    df = spark.range(500).selectExpr(
        "0 AS key", "id", "if(id = 3, 'only', NULL) AS value"
    )
    result_df = ordered.over_groups(
        df, ["key"], ["id"], last=ordered.last_before(col("value"))
    )
    assert_same_rows(
        result_df.select("id", "last"),
        [(n, "only" if n > 3 else None) for n in range(500)],
    )


def test_query_planning_handles_tens_of_thousands_of_slice_boundaries(
    spark, as_if_huge
):
    df = spark.range(200_000).selectExpr("id DIV 199000 AS key", "id")
    numbered_df = ordered.over_groups(df, ["key"], ["id"], place=ordered.count_before())
    assert numbered_df.where("place = id % 199000").count() == 200_000


def test_median_flag_marks_lower_median(spark, as_if_huge):
    rows = [
        *random_rows(),
        ("even", 0, 1, 1),
        ("even", 0, 2, 2),
        ("unmeasured", 0, 1, None),
    ]
    values_by_key = defaultdict(list)
    for key, _, _, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    flagged_df = ordered.with_median_flag(
        create_df(spark, rows, "key STRING, m INT, seq INT, v INT"),
        ["key"],
        "v",
        ["seq"],
    )
    medians = [
        (key, statistics.median_low(values)) for key, values in values_by_key.items()
    ]
    assert_same_rows(flagged_df.where("is_median").select("key", "v"), medians)


def test_skewed_group_is_split_across_partitions(lopsided):
    assert (
        largest_task_share(
            ordered.over_groups(
                lopsided, ["key"], ["seq"], place=ordered.count_before()
            )
        )
        < 0.3
    )


def test_join_to_aggregate_uses_skew_join(lopsided):
    joined_df = balanced_join(
        lopsided, lopsided.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == ROWS
    assert "skew=true" in get_physical_plan(joined_df)


def test_left_join_with_skewed_right_side_uses_skew_join(spark, lopsided):
    joined_df = left_join_many(spark.range(-1, 2).toDF("key"), lopsided, ["key"])
    assert len(joined_df.collect()) == 1 + ROWS // 2 + ROWS // 400
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_too_large_to_broadcast_is_salted(spark, configure, lopsided):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    assert (
        largest_task_share(
            lookup_join(lopsided, spark.range(400).toDF("key"), ["key"], "inner", "seq")
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    facts_df = create_df(
        spark, random_rows(), "key STRING, moment INT, seq INT, value INT"
    )
    lookup_df = create_df(
        spark, [("hot", 1), ("a", None), ("unused", 3)], "key STRING, label INT"
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how, "seq"),
        facts_df.join(lookup_df, "key", how),
    )
