"""Skew-tolerant window functions for groups that are too large for one task.

A plain window sends a whole group to one task, and one device can send a third of all messages. Here skewed groups
are range-partitioned into slices. The window runs within each slice, and a one-row partial aggregate per slice carries
the result across slice boundaries. Split points only affect load balancing: the result is exact for any choice of them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.columns import evaluated_once
from fleetlens.operators.joins import (
    SAMPLES_PER_SLICE,
    balanced_join,
    find_hot_keys,
    slice_rows,
)
from fleetlens.sources.scratch import materialize

# Limits how much data is collected and broadcast. Past this limit, slices grow in size rather than in number.
MAX_SPLIT_POINTS = 100_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate, its per-slice partial aggregate, and a function to merge the local and carried-over values."""

    value: Column
    running: Callable[[Column], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    counts_rows: bool = False
    whole_group: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.running(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        running=lambda column: last(column, ignorenulls=True),
        summary=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return WindowMeasure(
        value, running=F.max, summary=lambda column, _: F.max(column), combine=greatest
    )


def count_before(condition: Column | bool = True) -> WindowMeasure:
    """Return a measure that counts the preceding rows matching the condition, or sums it if it is an integer."""
    return WindowMeasure(
        lit(condition).cast("long"),
        running=F.sum,
        summary=lambda column, _: F.sum(column),
        combine=lambda local, carryover: coalesce(local, lit(0))
        + coalesce(carryover, lit(0)),
        counts_rows=True,
    )


def count_in_group(condition: Column | bool = True) -> WindowMeasure:
    """Return a measure that counts the rows matching the condition across the whole group."""
    return WindowMeasure(
        lit(condition).cast("long"),
        running=F.sum,
        summary=lambda column, _: F.sum(column),
        combine=lambda local, carryover: coalesce(carryover, local, lit(0)),
        counts_rows=True,
        whole_group=True,
    )


def hot_key_row_id(rows: DataFrame, key: str) -> Column:
    """Return a unique ID for rows whose key exceeds one slice, and null otherwise. Materialize it before use.

    As the last sort column it breaks ties between duplicates, so they can be split like any other skewed group.
    """
    return when(
        xxhash64(key).isin(find_hot_keys([rows], key)), monotonically_increasing_id()
    )


def over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    drop_copies: bool = False,
    cuts_from: DataFrame | None = None,
    busy: str | None = None,
    rows_per_slice: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ascending ``order``.

    ``order`` must be unique within a group, except for exact duplicates if ``drop_copies`` is set. The input is
    scanned up to three times. If it is expensive to compute, pass a cheap table with similar keys and sort values as
    ``cuts_from``, and the input is computed only once. If it is materialized with a ``hot_key_row_id`` column, pass
    that column's name as ``busy``, and only the rows with a non-null ID are read more than once.
    """
    rows_per_slice = rows_per_slice or slice_rows(rows.sparkSession)
    may_be_skewed = col(busy).isNotNull() if busy else lit(True)
    split_points = _sample_split_points(
        rows.where(may_be_skewed) if cuts_from is None else cuts_from,
        keys,
        order,
        rows_per_slice,
    )
    if cuts_from is not None and split_points.most_per_group:
        rows = materialize(rows)
    distinct_rows = rows.distinct() if drop_copies else rows
    if split_points.most_per_group:
        slice_keys = [*keys, "_slice"]
        summary_input = (
            distinct_rows
            if any(measure.counts_rows for measure in measures.values())
            else rows
        )
        skewed_rows = summary_input.where(may_be_skewed & split_points.may_apply())
        carryover = _compute_carryover(
            split_points.number(skewed_rows, "inner"), keys, order, measures
        )
        local_results = _apply_window_measures(
            split_points.number(distinct_rows, "left"), slice_keys, order, measures
        )
        result = balanced_join(local_results, broadcast(carryover), slice_keys, "left")
    else:
        null_carryover = {f"_carried_{name}": lit(None) for name in measures}
        result = _apply_window_measures(
            distinct_rows, keys, order, measures
        ).withColumns(null_carryover)
    combined_cols = (
        m.combine(col(name), col(f"_carried_{name}")).alias(name)
        for name, m in measures.items()
    )
    return result.select(*rows.columns, *combined_cols)


def with_median_flag(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str],
    busy: str | None = None,
) -> DataFrame:
    """Add ``is_median``, which is true for the one row per group holding the lower median of the non-null values."""
    has_value = col(value_col).isNotNull()
    order = [value_col, *tie_breakers]
    ranked = over_groups(
        rows,
        keys,
        order,
        busy=busy,
        _below=count_before(has_value),
        _all=count_in_group(has_value),
    )
    is_median_rank = col("_below") == floor((col("_all") - 1) / 2)
    return ranked.select(*rows.columns, (has_value & is_median_rank).alias("is_median"))


def _apply_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }
    )


@dataclass(frozen=True)
class _SplitPoints:
    """Slice boundaries of the skewed groups. ``table`` holds each group's keys and its sorted ``_cuts`` array."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    key_hashes: list[int]
    most_per_group: int

    def may_apply(self) -> Column:
        """Return a predicate matching the rows of skewed groups. Unlike a join, it is pushed down to the scan."""
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.key_hashes)})"
        )

    def number(self, rows: DataFrame, how: str) -> DataFrame:
        """Add ``_slice``, the number of the group's split points that precede the row, using binary search."""
        rows = balanced_join(rows, broadcast(self.table), self.keys, how)
        rows = rows.withColumns({"_slice": lit(0), "_place": struct(*self.order)})
        for power in reversed(range(self.most_per_group.bit_length())):
            candidate_slice = col("_slice") + 2**power
            is_after_split = get("_cuts", candidate_slice - 1) < col("_place")
            # Without evaluated_once, Spark would inline each step into the next, tripling the expression size each time.
            rows = rows.withColumn(
                "_slice",
                evaluated_once(
                    when(is_after_split, candidate_slice).otherwise(col("_slice"))
                ),
            )
        return rows.drop("_cuts", "_place")


def _sample_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> _SplitPoints:
    """Choose split points from a sample. Sampling is hash-based, so duplicate rows count as one."""
    spark = rows.sparkSession
    row_hash = xxhash64(*keys, *order)
    samples = sort_array(collect_list(struct(*order)))
    split_points_df = (
        rows.select(*keys, *order)
        .where(row_hash % max(rows_per_slice // SAMPLES_PER_SLICE, 1) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(MAX_SPLIT_POINTS * SAMPLES_PER_SLICE)
        .groupBy(*keys)
        .agg(
            F.filter(
                samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
            ).alias("_cuts")
        )
        .where(size("_cuts") > 0)
        .withColumn("_hash", xxhash64(*keys))
    )
    collected = split_points_df.toArrow()
    table = spark.createDataFrame(collected, split_points_df.schema).drop("_hash")
    return _SplitPoints(
        table,
        keys,
        order,
        collected["_hash"].to_pylist(),
        max(map(len, collected["_cuts"]), default=0),
    )


def _compute_carryover(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute the values carried into each slice from the rest of its group. Returns at most two rows per split point."""
    window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_cols = (
        measure.over(col(name), window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return (
        rows.groupBy(*keys, "_slice")
        .agg(
            *(
                measure.summary(measure.value, struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(*keys, "_slice", *carryover_cols)
    )
