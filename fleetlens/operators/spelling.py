"""Find all pairs of strings within a Levenshtein distance of two, using blocking to avoid a cross join.

If a string is split into eight segments, two edits leave at least six intact. Each string is therefore hashed into 28
buckets, one per pair of omitted segments, and only strings that share a bucket are compared. Names with a common
pattern still skew some buckets; there the two omitted segments are split recursively until the bucket is small. No
step loses a match, and the work per string is linear in its length.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from fleetlens.operators.joins import shuffled_join
from fleetlens.sources.scratch import materialize, materialize_and_count

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 8
_OMITTED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
# Possible length changes of the two omitted segments in the misspelt string.
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDIT_DISTANCE
]


def _explode_literal_pairs(pairs: list[tuple[int, int]], *column_names: str) -> Column:
    return inline(expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})")).alias(
        *column_names
    )


def _refine_buckets(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash the ``rest`` of each string into finer buckets. The two omitted segments become the new ``rest``."""
    base_length = length("rest") - col("first_growth") - col("second_growth")

    def segment_offset(segment_index: Column) -> Column:
        return floor(segment_index * base_length.cast("long") / _NUM_SEGMENTS).cast(
            "int"
        )

    def slice_rest(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    first_start = segment_offset(col("first"))
    first_end = segment_offset(col("first") + 1) + col("first_growth")
    second_start = segment_offset(col("second")) + col("first_growth")
    second_end = (
        segment_offset(col("second") + 1) + col("first_growth") + col("second_growth")
    )
    key_parts = (
        slice_rest(lit(0), first_start),
        slice_rest(first_end, second_start),
        slice_rest(second_end, length("rest")),
    )
    return (
        # This step is CPU-heavy even for small inputs, so repartition across all cores regardless of data size.
        texts.repartition(
            texts.sparkSession.sparkContext.defaultParallelism, "text", "bucket"
        )
        .select(
            "text",
            "bucket",
            "rest",
            _explode_literal_pairs(length_deltas, "first_growth", "second_growth"),
        )
        .select("*", _explode_literal_pairs(_OMITTED_SEGMENT_PAIRS, "first", "second"))
        .where(
            (base_length >= 0)
            & (first_start <= first_end)
            & (second_start <= second_end)
        )
        .select(
            "text",
            xxhash64("bucket", base_length, *key_parts).alias("bucket"),
            concat(
                slice_rest(first_start, first_end), slice_rest(second_start, second_end)
            ).alias("rest"),
        )
    )


def _join_buckets(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``bucket`` with a shuffle join, never a broadcast join.

    Each string explodes into up to 364 buckets. The planner estimates the size of these rows from the source strings
    or from their highly compressed files, so a broadcast would be hundreds of times larger than estimated.
    """
    return shuffled_join(left, right, ["bucket"], how)


def find_fuzzy_matches(
    probes: DataFrame, entries: DataFrame, bucket_size: int = 256
) -> DataFrame:
    """Return each ``probe`` and ``entry`` pair with an edit ``distance`` of at most two. May contain duplicates.

    Both inputs must have a single column of distinct strings. ``bucket_size`` only affects performance.
    """
    initial_cols = {"bucket": lit(0), "rest": col("text")}
    probes = probes.toDF("text").withColumns(initial_cols)
    entries = entries.toDF("text").withColumns(initial_cols)
    # Once at most two characters are omitted, a bucket contains only near matches and cannot be split further.
    is_oversized = (count("*") > bucket_size) & (
        F.max(length("rest")) > MAX_EDIT_DISTANCE
    )
    candidates, pending = [], True
    while pending:
        probes = _refine_buckets(probes, _LENGTH_DELTAS)
        matched_entries = _join_buckets(
            _refine_buckets(entries, [(0, 0)]),
            probes.select("bucket").distinct(),
            "left_semi",
        )
        entries = materialize(matched_entries.distinct())
        buckets = entries.groupBy("bucket").agg(is_oversized.alias("crowded"))
        matched_probes = _join_buckets(probes, buckets).distinct()
        probes, pending = materialize_and_count(matched_probes, col("crowded"))
        ready_probes = probes.where(~col("crowded")).select(
            "bucket", col("text").alias("probe")
        )
        candidates.append(
            _join_buckets(
                ready_probes, entries.select("bucket", col("text").alias("entry"))
            )
        )
        probes = probes.where("crowded")
        entries = _join_buckets(entries, buckets.where("crowded"), "left_semi")
    return (
        reduce(DataFrame.union, candidates)
        .select(
            "probe",
            "entry",
            levenshtein("probe", "entry", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .where(col("distance") >= 0)
    )
