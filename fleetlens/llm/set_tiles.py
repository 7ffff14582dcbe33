"""Generate and verify the pairs of a posting list in *tiles*, so that long lists cannot overload a single task.

Each list is partitioned twice: all members into ``members_tiles`` partitions, and the members outside its main group
(*outsiders*) into ``outsiders_tiles`` partitions. A tile combines one partition of each. A set's shingles are shuffled
once to each tile that needs them, regardless of how many of its pairs are verified there.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetlens.llm.batches import lengths_to_offsets
from fleetlens.llm.corpus import get_shuffle_partitions
from fleetlens.operators.joins import balanced_join

_OVERLAP_COLUMNS = ["a", "b", "in_both", "in_either"]
_SETS_PER_BATCH = 256


def _repartition_tiles(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that Spark does not coalesce tiles, which are small but compute-heavy."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def generate_tiled_pairs(
    postings: DataFrame, fields: list[str], condition: Column, width: int | None = None
) -> DataFrame:
    """Return the distinct member-outsider pairs ``a`` and ``b`` that satisfy ``condition``, each with one ``tile``.

    The condition can reference the member's columns and the outsider's ``fields``, prefixed with ``other_``. If
    ``width`` is given, each member is compared with at most that many outsider partitions.
    """

    def assign_tiles(df: DataFrame, side: str) -> DataFrame:
        shifts = sequence(lit(0), least("outsiders_tiles", lit(width)) - 1)
        tile_index = pmod(xxhash64("node", "signature"), col(f"{side}_tiles"))
        return df.withColumn(f"{side}_tile", tile_index).withColumn(
            "shift", explode(shifts)
        )

    keys = ["signature", "members_tile", "outsiders_tile"]
    members = assign_tiles(postings, "members").withColumn(
        "outsiders_tile", expr("(members_tile + shift) % outsiders_tiles")
    )
    member_tiles = expr(
        "sequence(pmod(outsiders_tile - shift, outsiders_tiles), members_tiles - 1, outsiders_tiles)"
    )
    outsiders = assign_tiles(postings.where("group != main"), "outsiders").withColumn(
        "members_tile", explode(member_tiles)
    )
    outsiders = outsiders.select(
        *keys, *(col(name).alias(f"other_{name}") for name in fields)
    )
    # Tile ids sort by posting list, so taking the minimum concentrates a set's pairs in its first few lists.
    tile_id = expr("signature ^ (members_tile * outsiders_tiles + outsiders_tile)")
    return (
        _repartition_tiles(members, *keys)
        .join(_repartition_tiles(outsiders, *keys).hint("merge"), keys)
        .where(expr("group = main OR node < other_node") & condition)
        .groupBy(
            least("node", "other_node").alias("a"),
            greatest("node", "other_node").alias("b"),
        )
        .agg(F.min(tile_id).alias("tile"))
    )


def group_sets_by_tile(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets referenced in each ``tile``, with ``partners`` listing ``b`` for pairs where the set is ``a``."""
    endpoints = expr("stack(2, a, b, b, NULL) AS (node, partner)")
    adjacency = (
        pairs.select("tile", endpoints)
        .groupBy("tile", "node")
        .agg(collect_list("partner").alias("partners"))
    )
    return balanced_join(adjacency, sets.select("node", "size", "shingles"), ["node"])


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        list_array.flatten().to_numpy(),
        lengths_to_offsets(list_array.value_lengths().to_numpy())[1:-1],
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        scalar_cols = (batch[name].to_pylist() for name in ("tile", "node", "size"))
        yield from zip(
            *scalar_cols,
            _to_numpy_arrays(batch["shingles"]),
            _to_numpy_arrays(batch["partners"]),
        )


def _compute_tile_overlaps(rows: Iterable[tuple]) -> Iterator[np.ndarray]:
    """Yield intersection and union sizes for one tile's pairs, using a mask over its dictionary-encoded shingles."""
    _, nodes, sizes, shingles, partners = zip(*rows)
    nodes = np.array(nodes)
    sizes = np.array(sizes)
    lengths = np.fromiter(map(len, shingles), np.int64)
    encoded = pa.array(np.concatenate(shingles)).dictionary_encode()
    codes = np.split(
        encoded.indices.to_numpy().astype(np.intp), lengths_to_offsets(lengths)[1:-1]
    )
    mask = np.zeros(len(encoded.dictionary), bool)
    for i, neighbors in enumerate(partners):
        if len(neighbors):
            indices = np.searchsorted(nodes, neighbors)
            mask[codes[i]] = True
            overlap = np.array(
                [np.count_nonzero(mask.take(codes[j])) for j in indices.tolist()]
            )
            mask[codes[i]] = False
            yield np.stack(
                [
                    np.full(len(neighbors), nodes[i]),
                    neighbors,
                    overlap,
                    sizes[i] + sizes[indices] - overlap,
                ]
            )


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    results = (
        result
        for _, rows in groupby(_iter_rows(batches), itemgetter(0))
        for result in _compute_tile_overlaps(rows)
    )
    while chunk := list(islice(results, _SETS_PER_BATCH)):
        yield pa.record_batch(list(np.concatenate(chunk, axis=1)), _OVERLAP_COLUMNS)


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return intersection (``in_both``) and union (``in_either``) sizes for the pairs from ``generate_tiled_pairs``."""
    tiles = _repartition_tiles(
        group_sets_by_tile(pairs, sets), "tile"
    ).sortWithinPartitions("tile", "node")
    return tiles.mapInArrow(
        _compute_overlaps, ", ".join(f"{name} BIGINT" for name in _OVERLAP_COLUMNS)
    )
