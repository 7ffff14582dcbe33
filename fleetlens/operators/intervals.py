"""Point-in-interval lookups that avoid comparing every point with every interval of the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from fleetlens.operators.ordered import count_before, max_before, over_groups

# At equal timestamps, interval starts sort before points and interval ends after them, so both bounds are inclusive.
_OPENS, _POINT, _CLOSES = range(3)


def with_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Add ``n_covering``, the number of intervals with the same keys that contain each point, and ``cover``.

    ``cover`` is the containing interval that ends last, as a struct, or null if there is none. Nulls never match.
    Both inputs are read several times, so materialize them first.

    Uses a sweep line over the points and interval bounds of each key. The count is the number of intervals opened
    minus the number closed. If it is positive, the opened interval with the latest end contains the point. Cost scales
    with the total row count rather than points times intervals, and hot keys are split into slices.
    """

    def to_events(
        df: DataFrame, event_time_col: str, event_type: int, *extra_cols: Column
    ) -> DataFrame:
        sort_cols = (
            col(event_time_col).alias("_at"),
            lit(event_type).alias("_kind"),
            xxhash64(*df.columns).alias("_tie"),
        )
        return df.select(*keys, *sort_cols, *extra_cols)

    valid_intervals = intervals.dropna(subset=list(keys)).where(col(start) <= col(end))
    interval_struct = struct(
        col(end).alias("end"), struct(*intervals.columns).alias("cover")
    ).alias("_reach")
    events = over_groups(
        to_events(points, time_col, _POINT, struct(*points.columns).alias("_point"))
        .unionByName(
            to_events(
                valid_intervals, start, _OPENS, lit(1).alias("_change"), interval_struct
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            to_events(valid_intervals, end, _CLOSES, lit(-1).alias("_change")),
            allowMissingColumns=True,
        ),
        keys,
        ["_at", "_kind", "_tie"],
        n_covering=count_before(col("_change")),
        _furthest=max_before(col("_reach")),
    )
    covering_interval = when(col("n_covering") > 0, col("_furthest.cover")).alias(
        "cover"
    )
    return events.where(col("_kind") == _POINT).select(
        "_point.*", "n_covering", covering_interval
    )
