"""Cluster the fleet into compact zones by k-means on the unit sphere.

MLlib's k-means samples its initial centroids per partition and may leave a cluster empty. Teams are assigned to these
zones, so they must be deterministic and non-empty, and the algorithm is implemented here instead. Each iteration is one
aggregation over the distinct positions, and only the centroids are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    atan2,
    coalesce,
    col,
    degrees,
    desc,
    expr,
    floor,
    get,
    hypot,
    lit,
    log,
    pmod,
    xxhash64,
)

from fleetlens.functions import geo
from fleetlens.functions.columns import complex_literal
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize

# Stop when reassigning every device to its nearest centroid would reduce the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002
# Coordinates are summed as integer multiples of this step, about 6 micrometres, so that sums are order-independent.
_QUANTIZATION_STEP = 2.0**-40


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared distances from ``point`` to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(point.{axis} - {coord}D, 2)"
            for axis, coord in zip(geo.AXES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid_index(costs_col: str) -> Column:
    return (array_position(costs_col, array_min(costs_col)) - 1).cast("int")


def _sample_centroid(positions: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Sample a position with probability proportional to its cost (k-means++), or return None if all are centroids."""
    cost = coalesce(array_min(_squared_distances(centroids)), lit(1.0))
    uniform_hash = (pmod(xxhash64("point", lit(len(centroids))), 2**52) + 0.5) / 2**52
    sampling_key = cost * col("count") / -log(uniform_hash)
    sampled_row = (
        positions.select("point", sampling_key.alias("odds"))
        .orderBy(desc("odds"), "point")
        .first()
    )
    return np.array(sampled_row.point) if sampled_row and sampled_row.odds > 0 else None


def _add_missing_centroids(
    positions: DataFrame, centroids: np.ndarray, num_zones: int
) -> np.ndarray:
    while (
        len(centroids) < num_zones
        and (centroid := _sample_centroid(positions, centroids)) is not None
    ):
        centroids = np.vstack([centroids, centroid])
    return centroids


def _run_lloyd_step(
    positions: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Assign each position to its nearest centroid.

    Returns the means of the non-empty zones, the cost of this assignment, and the cost of the assignment given by
    ``prev_centroids``. Both costs are measured against ``centroids``.
    """
    weight = col("count")
    coord_sums = (
        F.sum(
            floor(col("point")[axis] / _QUANTIZATION_STEP + 0.5).cast("decimal(13)")
            * weight
        )
        for axis in geo.AXES
    )
    zone_stats = sorted(
        positions.withColumns(
            {
                "costs": _squared_distances(centroids),
                "previous_costs": _squared_distances(prev_centroids),
            }
        )
        .groupBy(_nearest_centroid_index("costs").alias("zone"))
        .agg(
            array(
                *(
                    total.cast("double") / F.sum(weight) * _QUANTIZATION_STEP
                    for total in coord_sums
                )
            ).alias("mean"),
            F.sum(weight * array_min("costs")).alias("cost"),
            F.sum(
                weight * get("costs", _nearest_centroid_index("previous_costs"))
            ).alias("previous_cost"),
        )
        .collect()
    )
    means = np.array([zone.mean for zone in zone_stats]).reshape(-1, 3)
    return (
        means,
        sum(zone.cost for zone in zone_stats),
        sum(zone.previous_cost for zone in zone_stats),
    )


def _fit_kmeans(positions: DataFrame, num_zones: int) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids that define the zones, and the means of those zones."""
    centroids = prev_centroids = _add_missing_centroids(
        positions, np.empty((0, 3)), num_zones
    )
    while True:
        means, cost, prev_cost = _run_lloyd_step(positions, centroids, prev_centroids)
        if (
            prev_centroids is not centroids
            and prev_cost - cost <= CONVERGENCE_TOLERANCE * prev_cost
        ):
            return prev_centroids, centroids
        if len(means) < len(centroids):
            centroids = prev_centroids = _add_missing_centroids(
                positions, means, len(centroids)
            )
        else:
            centroids, prev_centroids = means, centroids


def assign_zones(devices: DataFrame, num_zones: int) -> DataFrame:
    """Return every located device with its ``zone`` and the latitude and longitude of that zone's mean."""
    if num_zones < 1:
        raise ValueError(f"There must be at least one zone; got {num_zones}.")
    point = geo.to_cartesian(col("latitude"), col("longitude"), radius=1.0)
    points = materialize(
        devices.where(col("latitude").isNotNull()).select(
            "prod_name", point.alias("point")
        )
    )
    centroids, means = _fit_kmeans(
        materialize(points.groupBy("point").count()), num_zones
    )
    x, y, z = (
        get(complex_literal(means.tolist(), "ARRAY<ARRAY<DOUBLE>>"), "zone")[axis]
        for axis in range(3)
    )
    return (
        points.withColumn("costs", _squared_distances(centroids))
        .withColumn("zone", _nearest_centroid_index("costs"))
        .select(
            "prod_name",
            "zone",
            degrees(atan2(z, hypot(x, y))).alias("centre_lat"),
            degrees(atan2(y, x)).alias("centre_lon"),
        )
    )


def service_zones(spark: SparkSession, data_dir: str, *, zones: int = 12) -> DataFrame:
    """Cluster the fleet into compact geographic zones for field teams."""
    return assign_zones(FleetTables(spark, data_dir).devices, zones)
