"""Exact Jaccard self-join of the sets from ``shingle_sets``, using the size-aware algorithm.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018), applied to the prefix
filter of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Two similar sets share at least
one of their rarest shingles, or two if the prefixes are extended by one. *Small* sets enumerate these two-element
subsets, which are few and selective even when every individual shingle is common. *Large* sets would produce too many
subsets, so they scan an inverted index of single shingles instead. Either kind of key is called a *signature*, and the
sets that share it form its *posting list*.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.columns import evaluated_once
from fleetlens.llm.set_tiles import overlaps, generate_tiled_pairs
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import balanced_join
from fleetlens.sources.scratch import materialize

# Maximum set size considered for subset enumeration. Bounds the cost table collected to the driver.
MAX_SMALL_SIZE = 1024
# Estimated cost of one posting list entry, in comparisons within a list. Adding an entry takes several shuffles.
ENTRY_COST = 64
# Target number of sets on each side of a tile, reduced if they would exceed the target number of shingles.
TILE_SETS, TILE_SHINGLES = 1024, 1 << 19
# Switch to the tiled search once at most this many pairs remain per entry.
PAIRS_PER_ENTRY = 16
# Each round of the tiled search covers this many times more tiles of the long posting lists than the previous one.
WIDENING_FACTOR = 4
# Number of 64-bit words in each set's parity bitmap, which the tiled search uses to prune most pairs within a tile.
PARITY_WORDS = 8

_ENTRY_COLUMNS = ["signature", "node", "size", "reach"]
_MEMBER_COLUMNS = ["node", "size", "reach", "group"]


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Jaccard self-join of ``sets``, which must be materialized with non-null ``node``, ``size`` and ``shingles``."""

    sets: DataFrame
    threshold: Fraction

    def _share_of(self, size: str) -> str:
        """Return SQL for the minimum overlap, and thus minimum size, of any match for a set of the given size."""
        num, den = self.threshold.as_integer_ratio()
        return f"(({size}) * {num} + {den - 1}) DIV {den}"

    def _prefix_length(self, extra: int = 0) -> Column:
        return expr(
            f"int(least(size(shingles) - {self._share_of('size')} + {1 + extra}, size(shingles)))"
        )

    def _lowest_signature(self, is_subset: bool) -> Column:
        """Return the min-hash ``signature`` of the given kind and the number of ``entries`` it represents."""
        length = self._prefix_length(int(is_subset))
        min_hashes = F.slice(
            sort_array(F.slice("shingles", 1, length)), 1, 1 + is_subset
        )
        entries = length * (length - 1) / 2 if is_subset else length.cast("double")
        fields = {
            "is_subset": lit(is_subset),
            "signature": xxhash64(min_hashes),
            "entries": entries,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def cheapest_boundary(self) -> int:
        """Return the small-set size cutoff that minimizes the total cost of subset enumeration and index scans.

        Each entry costs ``ENTRY_COST`` plus the length of its posting list. Lengths are estimated without building the
        lists: as in MinHash, two sets have the same minimum signature about as often as they share a signature. Subsets
        are therefore chosen where they split long lists, but not for near duplicates, which share their subsets too.
        """
        list_length = F.sum("sets").over(Window.partitionBy("is_subset", "signature"))
        costs = (
            self.sets.where(col("size") <= MAX_SMALL_SIZE)
            .select(
                "size",
                inline(
                    array(self._lowest_signature(True), self._lowest_signature(False))
                ),
            )
            .groupBy("is_subset", "signature", "size")
            .agg(F.count("*").alias("sets"), F.sum("entries").alias("entries"))
            .withColumn("cost", col("entries") * (ENTRY_COST + list_length))
            .groupBy("size")
            .agg(
                expr("sum(cost) FILTER (WHERE is_subset)"),
                expr("sum(cost) FILTER (WHERE NOT is_subset)"),
            )
            .collect()
        )

        def estimate_cost(boundary: int) -> float:
            # Small sets that could match a large set also go into the inverted index.
            min_indexed = float(self.threshold * (boundary + 1))
            return sum(
                subsets * (size <= boundary) + scans * (size >= min_indexed)
                for size, subsets, scans in costs
            )

        return min(range(MAX_SMALL_SIZE + 1), key=estimate_cost)

    def entries(self, boundary: int) -> DataFrame:
        """Return one row per ``signature`` and ``node``, with the set's ``size`` and ``reach``.

        If a signature is the first one a pair has in common, the rarer shingles before it are not shared. ``reach`` is
        the maximum size of a set with which the remaining shingles can still meet the threshold (positional filter).
        """
        num, den = self.threshold.as_integer_ratio()

        def build_entries(
            rows: DataFrame, signature: Column, max_overlap: str
        ) -> DataFrame:
            max_match_size = expr(
                f"bigint({max_overlap}) * {num + den} DIV {num} - size"
            )
            return rows.select(
                signature.alias("signature"),
                "node",
                "size",
                max_match_size.alias("reach"),
            )

        def explode_prefixes(rows: DataFrame, extra: int) -> DataFrame:
            prefix = F.slice("shingles", 1, self._prefix_length(extra))
            rows = rows.select(
                "node",
                "size",
                F.size("shingles").alias("n_shared"),
                prefix.alias("prefix"),
            )
            return rows.select("*", posexplode("prefix").alias("place", "shingle"))

        large_sets = self.sets.where(
            f"size >= {self._share_of(f'{boundary + 1}L')} OR {self._share_of('size')} < 2"
        )
        subsets = explode_prefixes(
            self.sets.where(col("size") <= boundary), 1
        ).withColumn("earlier", explode(F.slice("prefix", 1, "place")))
        return build_entries(
            explode_prefixes(large_sets, 0), col("shingle"), "n_shared - place"
        ).union(
            build_entries(
                subsets, xxhash64("earlier", "shingle"), "n_shared - place + 1"
            )
        )

    def _similar(self, overlap_counts: DataFrame) -> DataFrame:
        num, den = self.threshold.as_integer_ratio()
        similar = overlap_counts.where(f"in_both * {den} >= in_either * {num}")
        return similar.selectExpr("a", "b", "in_both / in_either AS similarity")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs ``a`` and ``b`` that meet the threshold, with their ``similarity``.

        The shingles of ``a`` are shuffled once per pair, so use this when each ``a`` appears only once.
        """
        for side in "ab":
            sets = self.sets.select("node", "size", "shingles").toDF(
                side, f"size_{side}", f"shingles_{side}"
            )
            pairs = balanced_join(pairs, sets, [side])
        overlap = F.size(array_intersect("shingles_a", "shingles_b")).cast("long")
        pairs = pairs.withColumn("in_both", evaluated_once(overlap))
        return self._similar(
            pairs.withColumn("in_either", expr("size_a + size_b - in_both"))
        )

    def verified_in_tiles(self, candidates: DataFrame) -> DataFrame:
        """Like ``verified``, but for the output of ``candidates``, where a set may appear in any number of pairs."""
        return self._similar(overlaps(candidates, self.sets))

    def candidates(self, postings: DataFrame, width: int | None = None) -> DataFrame:
        """Return the cross-group pairs from ``generate_tiled_pairs`` that pass all exact pruning bounds.

        Texts generated from the same template share every posting list, so a bitmap filter is applied as well. Each
        shingle flips one bit of its set's ``parity`` bitmap, and the Hamming distance between two bitmaps is a lower
        bound on the number of shingles in which the sets differ (Sandes et al., "Bitmap filter", 2020).
        """
        shingle_hash = xxhash64("shingle")
        parity_cols = [f"parity_{n}" for n in range(PARITY_WORDS)]
        word_index = pmod(shingle_hash, lit(PARITY_WORDS))
        bit = call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(shingle_hash, 58).cast("int"),
        )
        parities = (
            self.sets.join(postings.select("node").distinct(), "node", "left_semi")
            .selectExpr(
                "node", "size - size(shingles) AS n_own", "explode(shingles) AS shingle"
            )
            .groupBy("node", "n_own")
            .agg(
                *(
                    bit_xor(when(word_index == n, bit).otherwise(0)).alias(c)
                    for n, c in enumerate(parity_cols)
                )
            )
        )
        num, den = self.threshold.as_integer_ratio()
        min_distance = " + ".join(
            [
                "n_own + other_n_own",
                *(f"bit_count({c} ^ other_{c})" for c in parity_cols),
            ]
        )
        bitmap_filter = expr(
            f"({min_distance}) * {den + num} <= (size + other_size) * {den - num}"
        )
        postings = materialize(balanced_join(postings, parities, ["node"]))
        return generate_tiled_pairs(
            postings,
            [*_MEMBER_COLUMNS, "n_own", *parity_cols],
            _is_candidate_pair("other_") & bitmap_filter,
            width,
        )

    def links(self, boundary: int) -> DataFrame:
        """Return every similar pair exactly once."""
        postings = _get_active_posting_lists(
            self.entries(boundary).withColumn("group", col("node"))
        )
        return self.verified_in_tiles(self.candidates(postings))

    def groups(self, boundary: int) -> DataFrame:
        """Return each matched ``node`` with its connected component as ``group``, without enumerating all edges.

        A thousand near duplicates have half a million edges, but a thousand are enough to connect them. Each set is
        therefore first compared with a single center from its posting lists, for as long as that prunes enough pairs.
        Long lists are then searched in rounds that cover more and more tiles, which merges clusters that have no
        center. Only pairs from different groups are compared, and the final pass covers all remaining pairs.
        """
        postings = _get_active_posting_lists(
            self.entries(boundary).withColumn("group", col("node"))
        )
        edges, prev_pairs, width = None, float("inf"), 0
        for iteration in count():
            if width:
                new_edges = materialize(
                    self.verified_in_tiles(self.candidates(postings, width))
                )
            else:
                new_edges = materialize(
                    self.verified(_generate_star_pairs(postings, iteration))
                )
            edges = edges.union(new_edges) if iteration else new_edges
            groups = _compute_components(edges)
            postings = _get_active_posting_lists(
                with_group(
                    postings.where(col("outsiders_tiles") > width).select(
                        *_ENTRY_COLUMNS
                    ),
                    groups,
                )
            )
            stats = postings.agg(
                F.count("*"),
                F.sum(col("outsiders").cast("double")),
                F.max("outsiders_tiles"),
            )
            n_entries, remaining_pairs, max_width = stats.first()
            if not n_entries:
                return groups
            if (
                width
                or remaining_pairs <= PAIRS_PER_ENTRY * n_entries
                or remaining_pairs > 0.9 * prev_pairs
            ):
                width = max(width * WIDENING_FACTOR, 1)
                if width * WIDENING_FACTOR >= max_width:
                    break
            prev_pairs = remaining_pairs
        new_edges = materialize(self.verified_in_tiles(self.candidates(postings)))
        return (
            groups
            if new_edges.isEmpty()
            else _compute_components(edges.union(new_edges))
        )


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each row's ``node``. A node with no edges forms its own group."""
    return balanced_join(rows, groups, ["node"], "left").withColumn(
        "group", coalesce("group", "node")
    )


def _get_active_posting_lists(entries: DataFrame) -> DataFrame:
    """Materialize the entries that could still match a different ``group`` in their posting list.

    Each entry is annotated with its list's largest group (``main``), the number of members outside that group
    (``outsiders``), and the number of tiles on each side. Sets whose ``reach`` is below the smallest size in a list are
    dropped before counting. Lists with identical members, such as those of a shared passage, are deduplicated under a
    new signature.
    """
    bounds = entries.groupBy("signature").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    viable = materialize(
        balanced_join(entries, bounds.where("is_mixed"), ["signature"])
        .where("reach >= least_size AND size <= most_reach")
        .select(*_ENTRY_COLUMNS, "group")
    )
    load = expr(f"least(greatest(size, {TILE_SHINGLES // TILE_SETS}), {TILE_SHINGLES})")
    list_stats = (
        viable.groupBy("signature", "group")
        .agg(
            F.count("*").alias("n"),
            F.sum(load).alias("load"),
            bit_xor(xxhash64("node")).alias("roll"),
        )
        .groupBy("signature")
        .agg(
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.max(struct("n", "group", "load")).alias("main"),
            F.sum("load").alias("load"),
            bit_xor("roll").alias("roll"),
        )
        .where("outsiders > 0")
    )
    summary = {
        "signature": col("roll"),
        "main": col("main.group"),
        "members_tiles": ceil(col("load") / TILE_SHINGLES),
        "outsiders_tiles": ceil((col("load") - col("main.load")) / TILE_SHINGLES),
    }
    postings = balanced_join(viable, list_stats, ["signature"]).withColumns(summary)
    return materialize(
        postings.groupBy(*summary, "outsiders", "node", "size", "group").agg(
            F.max("reach").alias("reach")
        )
    )


def _is_candidate_pair(prefix: str) -> Column:
    """Check that an entry and the one in the ``prefix`` columns are in different groups and have compatible sizes."""
    return expr(
        f"group != {prefix}group AND size <= {prefix}reach AND {prefix}size <= reach"
    )


def _generate_star_pairs(postings: DataFrame, seed: int) -> DataFrame:
    """Pair each set with the most frequent center among its posting lists.

    A list's center is the member outside its main group that has the fewest shingles rarer than the signature.
    """
    score = struct(col("reach") / col("size"), xxhash64("node", lit(seed)))
    centers = (
        postings.where("group != main")
        .groupBy("signature")
        .agg(max_by(struct(*_MEMBER_COLUMNS), score).alias("centre"))
    )
    return (
        balanced_join(postings, centers, ["signature"])
        .where(_is_candidate_pair("centre."))
        .groupBy(col("node").alias("a"))
        .agg(mode("centre.node", deterministic=True).alias("b"))
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("string(a) AS a", "string(b) AS b")
    )
    return components.selectExpr("bigint(node) AS node", "bigint(component) AS group")
