"""Graph analysis of device movement between sensors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    substr,
    when,
)

from fleetlens.functions.hardware import is_out_of_order
from fleetlens.operators import graphs
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.ordered import last_before, over_groups
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize

# Node ID prefixes, which prevent collisions between a sensor and a device with the same name.
_SENSOR, _THING = "s", "t"


def _make_node_id(prefix: str, name_col: str) -> Column:
    return concat(lit(prefix), name_col)


def _name(node_col: str) -> Column:
    return substr(node_col, lit(2))


def _build_edges(pairs: DataFrame) -> DataFrame:
    return materialize(
        pairs.select(
            _make_node_id(_SENSOR, "human_name").alias("a"),
            _make_node_id(_THING, "prod_name").alias("b"),
        )
    )


def find_hardware_pools(pairs: DataFrame) -> DataFrame:
    """Assign every paired sensor and device to a connected component, labelled with its minimum sensor name."""
    is_sensor = col("node").startswith(_SENSOR)
    nodes = graphs.connected_components(_build_edges(pairs)).withColumn(
        "name", _name("node")
    )
    pool_stats = nodes.groupBy("component").agg(
        F.min(when(is_sensor, col("name"))).alias("pool"),
        count_if(is_sensor).alias("sensors"),
        count_if(~is_sensor).alias("things"),
    )
    node_type = when(is_sensor, "sensor").otherwise("thing")
    return balanced_join(nodes, pool_stats, ["component"]).select(
        node_type.alias("kind"), "name", "pool", "sensors", "things"
    )


def hardware_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors and devices into pools connected by shared hardware."""
    return find_hardware_pools(FleetTables(spark, data_dir).pairs)


def compute_failure_exposure(pairs: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each device's distance in hops from the nearest failed device.

    The search traverses the bipartite sensor-device graph, two edges per hop, which avoids a self-join on sensor.
    """
    failed_nodes = devices.where(is_out_of_order(col("status"))).select(
        _make_node_id(_THING, "prod_name").alias("node")
    )
    return (
        graphs.find_nearest_sources(_build_edges(pairs), materialize(failed_nodes))
        .where(col("node").startswith(_THING))
        .select(
            _name("node").alias("prod_name"),
            (col("steps") / 2).cast("int").alias("hops"),
            _name("source").alias("source"),
        )
    )


def trace_fault_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices connected to failed ones through shared sensors, with their hop counts, to scope an inspection."""
    fleet = FleetTables(spark, data_dir)
    return compute_failure_exposure(fleet.pairs, fleet.devices)


def build_replacement_chains(periods: DataFrame) -> DataFrame:
    """Return every link with its position in a replacement chain.

    A link replaces the previous link on its sensor. Its successor in the chain is the replaced device's next link,
    provided that link starts later.
    """
    link = struct(*PAIR_KEYS)

    def with_previous_link(
        partition_col: str, tie_breaker: str, link_alias: str
    ) -> DataFrame:
        lagged = over_groups(
            periods,
            [partition_col],
            ["link_date", tie_breaker],
            displaced=last_before(link),
        )
        return lagged.select(
            "displaced",
            link.alias(link_alias),
            col("link_date").alias(f"{link_alias}_date"),
        ).dropna()

    successors = (
        with_previous_link("human_name", "prod_name", "predecessor")
        .join(with_previous_link("prod_name", "human_name", "node"), "displaced")
        .where(col("node_date") > col("predecessor_date"))
        .transform(graphs.chain_heads)
    )
    chain_lengths = successors.groupBy("head").agg(
        (F.max("step") + 1).alias("chain_length")
    )
    return (
        periods.select(link.alias("node"))
        .transform(balanced_join, successors, ["node"], "left")
        .withColumn("head", coalesce("head", "node"))
        .transform(balanced_join, chain_lengths, ["head"], "left")
        .fillna({"step": 0, "chain_length": 1})
        .select(
            "node.*",
            col("head.human_name").alias("head_sensor"),
            col("head.prod_name").alias("head_thing"),
            "step",
            "chain_length",
        )
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains in which one device replaces another, which then replaces a third on a different sensor."""
    return build_replacement_chains(materialize(FleetTables(spark, data_dir).periods))
