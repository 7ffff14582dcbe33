"""Exact nearest-neighbour search on the sphere that tolerates dense clusters.

Targets are aggregated per grid cell, and each query prunes the cells that cannot improve on its best match so far.
Sparse cells are then searched exhaustively, while dense cells are subdivided and pruned again. A depot with a million
devices therefore costs a query a few more refinement levels rather than a million comparisons.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from fleetlens.functions import geo
from fleetlens.operators.joins import balanced_join
from fleetlens.sources.scratch import materialize, materialize_and_count

# Must be a power of two, so that child cells nest exactly in their parents despite floating-point rounding.
REFINEMENT_FACTOR = 4
# Cells with at most this many targets are searched exhaustively rather than refined. Only affects performance.
MAX_SPARSE_CELL_TARGETS = 64
_MIN_CELL_SIDE_M = 0.001
_QUERY_KEYS = ("group", "point")


def explode_nearby_cells(
    points: DataFrame, radius: float, output_col: str
) -> DataFrame:
    """Explode each ``point`` into the grid cells of side ``2 * radius`` that its neighbourhood overlaps (at most eight)."""
    exploded = points
    for axis in geo.AXES:
        low, high = (
            floor((col("point")[axis] + offset) / (2 * radius))
            for offset in (-radius, radius)
        )
        exploded = exploded.withColumn(f"_{axis}", explode(sequence(low, high)))
    return exploded.select(
        *points.columns,
        struct(*(col(f"_{axis}").alias(axis) for axis in geo.AXES)).alias(output_col),
    )


def min_distance_to_cell() -> Column:
    """Return the minimum chord distance from ``point`` to the bounding box defined by ``low`` and ``high``."""
    return geo.distance_to_box(col("point"), col("low"), col("high"))


def _summarise_cells(targets: DataFrame, can_refine: bool) -> DataFrame:
    """Aggregate targets per cell into a bounding box, a density flag and the target with the smallest name."""
    return targets.groupBy("group", "parent", "cell").agg(
        ((count("*") > MAX_SPARSE_CELL_TARGETS) & lit(can_refine)).alias("crowded"),
        F.min("name").alias("name"),
        min_by("target", "name").alias("target"),
        *geo.bounding_box(col("target")),
    )


def _prune_cells(
    probed_cells: DataFrame, target_score: Column, lower_bound: Column
) -> DataFrame:
    """Update each query's ``best`` score and keep the cells whose lower bound beats it (``open``) or equals it."""
    return (
        probed_cells.withColumns(
            {"possible": lower_bound, "best": least("best", target_score)}
        )
        .where(col("possible").isNotNull())
        .withColumn("best", F.min("best").over(Window.partitionBy(*_QUERY_KEYS)))
        .withColumn("open", col("best").isNull() | (col("possible") < col("best")))
        .where(col("open") | (col("possible") == col("best")))
        .select(*_QUERY_KEYS, "cell", "crowded", "open", "best")
    )


def find_best_within_radius(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: float,
    cost: Callable[[Column], Column],
) -> DataFrame:
    """For each distinct query (``group``, ``point``), find the best target in that group within ``radius_m`` metres.

    Targets have ``group``, ``point`` and ``name`` columns. They are ranked by lowest cost, with ties broken by the
    smallest name. ``cost`` must be a non-decreasing function of the distance in metres. The result contains only the
    queries with a match, along with its ``cost`` and ``name``.
    """
    chord_radius = geo.arc_to_chord(radius_m)

    def score(chord: Column) -> Column:
        return when(
            chord <= chord_radius,
            struct(cost(geo.chord_to_arc(chord)).alias("cost"), "name"),
        )

    target_score = score(geo.chord_distance(col("point"), col("target")))
    lower_bound = score(min_distance_to_cell())
    needs_refining = col("open") & col("crowded")
    cell_size = 2 * chord_radius
    probes = explode_nearby_cells(
        queries.select(*_QUERY_KEYS).distinct(), chord_radius, "parent"
    ).withColumn("best", lit(None))
    targets = (
        targets.groupBy("group", col("point").alias("target"))
        .agg(F.min("name").alias("name"))
        .withColumn("parent", geo.to_grid_cell(col("target"), cell_size))
    )
    candidates, pending = [], True
    while pending:
        targets = materialize(
            targets.withColumn("cell", geo.to_grid_cell(col("target"), cell_size))
        )
        probed_cells = balanced_join(
            probes,
            _summarise_cells(targets, cell_size > _MIN_CELL_SIDE_M),
            ["group", "parent"],
        )
        candidate_cells, pending = materialize_and_count(
            _prune_cells(probed_cells, target_score, lower_bound), needs_refining
        )
        sparse_matches = balanced_join(
            candidate_cells.where(col("open") & ~col("crowded")),
            targets,
            ["group", "cell"],
        )
        candidates += [
            candidate_cells.select(*_QUERY_KEYS, "best"),
            sparse_matches.select(*_QUERY_KEYS, target_score.alias("best")),
        ]
        probes = candidate_cells.where(needs_refining).select(
            *_QUERY_KEYS, col("cell").alias("parent"), "best"
        )
        targets = targets.drop("parent").withColumnRenamed("cell", "parent")
        targets = balanced_join(
            targets,
            probes.select("group", "parent").distinct(),
            ["group", "parent"],
            "left_semi",
        )
        cell_size /= REFINEMENT_FACTOR
    return (
        reduce(DataFrame.unionByName, candidates)
        .where(col("best").isNotNull())
        .groupBy(*_QUERY_KEYS)
        .agg(F.min("best").alias("best"))
        .select(*_QUERY_KEYS, "best.*")
    )
