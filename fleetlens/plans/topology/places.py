"""Nearest-neighbour search and spatial clustering of devices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from fleetlens.functions import geo
from fleetlens.functions.hardware import IN_STOCK, get_capabilities, is_out_of_order
from fleetlens.operators import graphs, spatial
from fleetlens.operators.devices import get_located_devices
from fleetlens.operators.joins import balanced_join
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize


def find_nearest_spares(
    devices: DataFrame, sensors: DataFrame, metres: float
) -> DataFrame:
    """Match each failed device to the nearest unassigned, in-stock device with at least the same capabilities."""
    # Versions only ever add capabilities, so the capability count determines whether one can replace another.
    capability_count = sum(
        flag.cast("int") for flag in get_capabilities(col("version")).values()
    )
    is_failed = is_out_of_order(col("status"))
    is_in_stock = col("status") == IN_STOCK
    point = when(
        col("latitude").isNotNull(), geo.to_cartesian(col("latitude"), col("longitude"))
    )
    failed_or_spare = materialize(
        devices.where(is_failed | is_in_stock)
        .join(
            sensors.select("prod_name", lit(True).alias("is_assigned")).distinct(),
            "prod_name",
            "left",
        )
        .where(is_failed | col("is_assigned").isNull())
        .select(
            "prod_name", "status", capability_count.alias("group"), point.alias("point")
        )
    )
    failed = failed_or_spare.where(is_failed)
    spares = failed_or_spare.where(is_in_stock & col("point").isNotNull()).select(
        explode(sequence(lit(0), "group")).alias("group"),
        "point",
        col("prod_name").alias("name"),
    )
    nearest = spatial.find_best_within_radius(
        failed.dropna(subset="point"), spares, metres, lambda arc: floor(arc + 0.5)
    )
    return balanced_join(failed, nearest, ["group", "point"], "left").select(
        "prod_name", col("name").alias("spare"), col("cost").alias("distance_m")
    )


def nearest_spare(
    spark: SparkSession, data_dir: str, *, metres: float = 50_000.0
) -> DataFrame:
    """Find the nearest compatible spare for every device that is out of order."""
    fleet = FleetTables(spark, data_dir)
    return find_nearest_spares(fleet.devices, fleet.sensors, metres)


def assign_sites(devices: DataFrame, metres: float) -> DataFrame:
    """Assign each located device to a site using single-linkage clustering with a threshold of ``metres``.

    The grid is fine enough that all devices in a cell are neighbours. The graph therefore connects cells, not devices,
    and a device only needs to find one neighbour in each adjacent cell, regardless of that cell's density.
    """
    chord_radius = geo.arc_to_chord(metres)

    def to_cell_id(point: Column) -> Column:
        cell = geo.to_grid_cell(point, 2 * chord_radius / spatial.REFINEMENT_FACTOR)
        return concat_ws(",", *(cell[axis] for axis in geo.AXES))

    point = col("point")
    located = materialize(
        get_located_devices(devices).select(
            "prod_name", "status", "point", to_cell_id(point).alias("node")
        )
    )
    cells = located.groupBy(
        geo.to_grid_cell(point, 2 * chord_radius).alias("block"),
        col("node").alias("group"),
    ).agg(*geo.bounding_box(point))
    queries = (
        spatial.explode_nearby_cells(
            located.select("point", "node").distinct(), chord_radius, "block"
        )
        .transform(balanced_join, cells, ["block"])
        .where(
            (col("node") < col("group"))
            & (spatial.min_distance_to_cell() <= chord_radius)
        )
    )
    targets = located.select(col("node").alias("group"), "point", lit("").alias("name"))
    neighbours = spatial.find_best_within_radius(
        queries, targets, metres, cost=lambda _: lit(0)
    )
    edges = materialize(
        neighbours.select(
            to_cell_id(point).alias("a"), col("group").alias("b")
        ).distinct()
    )
    located = balanced_join(
        located, graphs.connected_components(edges), ["node"], "left"
    )
    located = located.withColumn("component", coalesce("component", "node"))
    site_stats = located.groupBy("component").agg(
        F.min("prod_name").alias("site"),
        count("*").alias("things"),
        count_if(is_out_of_order(col("status"))).alias("out_of_order"),
    )
    return balanced_join(located, site_stats, ["component"]).select(
        "prod_name", "site", "things", "out_of_order"
    )


def site_clusters(
    spark: SparkSession, data_dir: str, *, metres: float = 200.0
) -> DataFrame:
    """Cluster nearby devices into sites and count failed devices per site, to plan field visits."""
    return assign_sites(FleetTables(spark, data_dir).devices, metres)
