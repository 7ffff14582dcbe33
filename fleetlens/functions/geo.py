"""Geospatial helpers based on a spherical Earth model.

Spatial operations use Earth-centred Cartesian coordinates in metres, so the poles and the antimeridian need no
special handling. The straight-line (chord) distance increases monotonically with the great-circle (arc) distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double; return null for any other text."""
    return when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), which devices report before their first fix."""
    return (
        (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian(
    latitude: Column, longitude: Column, radius: float = EARTH_RADIUS_M
) -> Column:
    """Convert a latitude and longitude in degrees to an ``x, y, z`` struct."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (radius * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (radius * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (radius * sin(lat_rad)).alias("z"),
    )


def to_grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the cell of a uniform 3D grid that contains the point."""
    return struct(*(floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def chord_distance(a: Column, b: Column) -> Column:
    return sqrt(sum((a[axis] - b[axis]) ** 2 for axis in AXES))


def distance_to_box(point: Column, min_corner: Column, max_corner: Column) -> Column:
    """Return the minimum chord distance from a point to an axis-aligned bounding box."""
    deltas = (
        greatest(
            min_corner[axis] - point[axis], point[axis] - max_corner[axis], lit(0.0)
        )
        for axis in AXES
    )
    return sqrt(sum(delta**2 for delta in deltas))


def bounding_box(point: Column) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        struct(*(agg_func(point[axis]).alias(axis) for axis in AXES)).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def chord_to_arc(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))


def arc_to_chord(arc_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
