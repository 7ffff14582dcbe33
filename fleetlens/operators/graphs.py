"""Graph algorithms over edge tables. Nodes are non-null strings; an undirected edge is a row of ``a`` and ``b``.

Every iteration is materialized, so plans stay flat and a lost executor repeats at most one step.
"""

import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from fleetlens.operators.joins import balanced_join, slice_rows
from fleetlens.sources.scratch import materialize, materialize_and_count

# Ship the task helpers with the job, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse)))


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into ones of up to ``size`` rows."""
    for batch in batches:
        gathered = pa.Table.from_batches(
            [batch, *islice(batches, max(size // len(batch) - 1, 0))]
        )
        yield from gathered.combine_chunks().to_batches(size)


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Name for each node the one with the lowest ticket that a block's own edges connect it to."""
    for edges in _rebatch(batches, size):
        encoded = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        ends = encoded.indices.to_numpy()
        tickets = np.empty(len(encoded.dictionary), np.int64)
        tickets[ends] = np.concatenate([edges["ticket_a"], edges["ticket_b"]])
        by_ticket = np.argsort(tickets)
        a, b = np.argsort(by_ticket)[ends].reshape(2, -1)
        leader = np.arange(len(tickets))
        while (leader[a] != leader[b]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[a], leader[b]),
                np.minimum(leader[a], leader[b]),
            )
            while (leader[leader] != leader).any():
                leader = leader[leader]
        nodes = encoded.dictionary.take(by_ticket)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(leader),
                "ticket": tickets[by_ticket[leader]],
            }
        )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column by their component, where they have one."""
    joined = balanced_join(
        rows,
        labels.select("node", "component").toDF(column, "_label"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every ``node`` of an edge with its ``component``, which is named after an arbitrary member.

    Randomised contraction: tasks find what their own blocks of edges connect, each node joins the best leader
    proposed for it, and the edges between different leaders are the next, smaller graph. The number of iterations is
    logarithmic even for long chains, and the edges of a hub are spread over tasks.
    """
    block_edges = slice_rows(edges.sparkSession)
    contractions = []
    for seed in count():
        leaders = materialize(
            _symmetrize_edges(edges)
            .hint("rebalance", "a")
            .sortWithinPartitions("a")
            .withColumns({f"ticket_{end}": xxhash64(end, lit(seed)) for end in "ab"})
            .mapInArrow(
                partial(_find_local_representatives, size=block_edges),
                "node STRING, leader STRING, ticket BIGINT",
            )
            .groupBy("node")
            .agg(min_by("leader", "ticket").alias("component"))
        )
        contractions.append(leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
        edges, remaining = materialize_and_count(
            contracted.where(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        if not remaining:
            break
    components = reduce(
        lambda later, earlier: _relabel(earlier, "component", later),
        reversed(contractions),
    )
    return materialize(components) if len(contractions) > 1 else components


def _bfs_in_block(arcs: pd.DataFrame) -> pd.DataFrame:
    """Breadth-first search in a block of whole components. Starting from sorted sources settles ties by name."""
    neighbours: dict[str, list[str]] = {}
    for a, b in zip(arcs["a"], arcs["b"]):
        neighbours.setdefault(a, []).append(b)
    seen = set(arcs.loc[arcs["is_source"], "a"])
    reached = [(source, 0, source) for source in sorted(seen)]
    for node, steps, source in reached:
        new = set(neighbours[node]) - seen
        seen |= new
        reached.extend((neighbour, steps + 1, source) for neighbour in new)
    return pd.DataFrame(
        [row for row in reached if row[1]], columns=["node", "steps", "source"]
    )


def _bfs_with_joins(arcs: DataFrame, frontier: DataFrame) -> Iterator[DataFrame]:
    """Breadth-first search with one job per level. In an undirected graph only the last two levels can recur."""
    behind = frontier
    for steps in count(1):
        reached = (
            balanced_join(
                arcs, frontier.select(col("node").alias("a"), "source"), ["a"]
            )
            .groupBy(col("b").alias("node"))
            .agg(lit(steps).alias("steps"), F.min("source").alias("source"))
            .join(frontier.union(behind), "node", "left_anti")
        )
        behind, (frontier, size) = frontier, materialize_and_count(reached)
        if not size:
            return
        yield frontier


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Every ``node`` that a source reaches, the fewest ``steps``, and the smallest ``source`` at that distance.

    ``sources`` holds distinct nodes. Components that fit in a block are searched in one pass, however deep they
    are. Larger ones are searched level by level across the cluster.
    """
    block_edges = slice_rows(edges.sparkSession)
    components = connected_components(edges)
    arcs = balanced_join(
        _symmetrize_edges(edges), components.withColumnRenamed("node", "a"), ["a"]
    )
    arcs = balanced_join(
        arcs,
        sources.select(col("node").alias("a"), lit(True).alias("is_source")),
        ["a"],
        "left",
    )
    arcs = arcs.fillna({"is_source": False})
    searched = (
        arcs.groupBy("component")
        .agg(
            (F.count("*") > block_edges).alias("is_large"),
            F.max("is_source").alias("has_source"),
        )
        .where("has_source")
    )
    arcs = materialize(balanced_join(arcs, searched, ["component"]))
    sizes = dict(arcs.groupBy("is_large").count().collect())
    blocks = max(
        sizes.get(False, 0) // block_edges,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    start = sources.select("node", lit(0).alias("steps"), col("node").alias("source"))
    in_small = (
        arcs.where(~col("is_large"))
        .select(
            "a", "b", "is_source", pmod(xxhash64("component"), blocks).alias("block")
        )
        .groupBy("block")
        .applyInPandas(_bfs_in_block, "node STRING, steps INT, source STRING")
    )
    in_large = _bfs_with_joins(arcs.where("is_large"), start) if sizes.get(True) else []
    return reduce(DataFrame.union, [start, in_small, *in_large])


def chain_heads(followers: DataFrame) -> DataFrame:
    """From each ``node`` and its ``predecessor``, find the ``head`` of its chain and its ``step`` along the chain.

    Pointer jumping: every iteration doubles how far back a node sees, so chains of any length need only a few.
    """
    pointers, moved = materialize_and_count(
        followers.select("node", col("predecessor").alias("head"), lit(1).alias("step"))
    )
    settled = []
    while moved:
        onward = reduce(DataFrame.union, settled, pointers).toDF(
            "head", "next_head", "next_step"
        )
        jumped, moved = materialize_and_count(
            balanced_join(pointers, onward, ["head"], "left"),
            col("next_head").isNotNull(),
        )
        settled.append(
            jumped.where(col("next_head").isNull()).select("node", "head", "step")
        )
        pointers = jumped.where(col("next_head").isNotNull()).select(
            "node",
            col("next_head").alias("head"),
            (col("step") + col("next_step")).alias("step"),
        )
    return reduce(DataFrame.union, settled, pointers)
