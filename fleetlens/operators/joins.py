"""Equi-joins that handle data skew, where one join key holds a large share of the rows."""

from collections.abc import Sequence
from functools import partial, reduce
from heapq import nlargest
from itertools import chain, pairwise
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from fleetlens.sources.scratch import materialize

BROADCAST_BYTES_CONF = "spark.fleetlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SLICE_ROWS_CONF = "spark.fleetlens.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# Limits on the number of hot keys broadcast, and on how many times a hot key's lookup row is replicated.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
SAMPLES_PER_SLICE = 8
# Limits on the rows that ``build_range_filter`` collects, and on the number of ranges in its predicate.
RANGE_BLOCKS, MAX_RANGES = 4096, 32
# Requests of up to this many keys are collected to the driver and pushed down as a scan filter.
MAX_FILTER_KEYS = 256
# Maximum size of the Bloom filter that ``split_by_key`` broadcasts, in 64-bit words.
MAX_FILTER_WORDS = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def slice_rows(spark: SparkSession) -> int:
    """Return the approximate number of rows of a single key that one task should process."""
    return int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def build_range_filter(rows: DataFrame, number: str) -> Column:
    """Build a pushdown predicate for another table that covers every value of the integer column ``number``.

    The widest gaps between values are excluded, so a few outliers do not force a scan of everything in between.
    """
    min_value, max_value, count = rows.agg(
        F.min(number), F.max(number), F.count(number)
    ).first()
    if not count:
        return lit(False)
    ranges = [(min_value, max_value)]
    if max_value - min_value > 2 * count:
        bucket = expr(f"{number} DIV {(max_value - min_value) // RANGE_BLOCKS + 1}")
        bucket_bounds = (
            rows.dropna(subset=number).groupBy(bucket).agg(F.min(number), F.max(number))
        )
        ranges = sorted(row[1:] for row in bucket_bounds.collect())
    gaps = ((previous[1], current[0]) for previous, current in pairwise(ranges))
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [min_value, *chain.from_iterable(sorted(widest_gaps)), max_value]
    return expr(
        " OR ".join(
            f"{number} BETWEEN {low}L AND {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that lets adaptive query execution (AQE) always split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step reuses the join's
    partitioning. That rules out the most common case: joining to an aggregate on the same key. Adding the hash of the
    keys to the join condition forces dedicated shuffles. A side that turns out to be small is still broadcast.

    Inner joins can be split on either side. Left joins are split only on the left, so pass one right row per key.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return (
        left.withColumn("_left_hash", xxhash64(*keys))
        .join(
            right.withColumn("_right_hash", xxhash64(*keys)).withColumnsRenamed(
                right_aliases
            ),
            [col("_left_hash") == col("_right_hash"), *key_conditions],
            how,
        )
        .drop("_left_hash", "_right_hash", *right_aliases.values())
    )


def shuffled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``balanced_join`` as a sort-merge join, so neither side is broadcast regardless of its estimated size."""
    return balanced_join(left, right.hint("merge"), keys, how)


def left_join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe left join whose right side may have any number of rows per key.

    Spark cannot split a skewed right side in a left outer join, so matched and unmatched rows are computed separately.
    """
    unmatched = balanced_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return balanced_join(left, right, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def find_hot_keys(tables: Sequence[DataFrame], key: str) -> list[int]:
    """Return the hashes of the keys for which joining the tables would produce more than ``slice_rows`` rows."""
    key_hashes = (
        table.select(xxhash64(key).alias("hash"), lit(i).alias("table"))
        for i, table in enumerate(tables)
    )
    joined_row_count = prod(
        greatest(count_if(col("table") == i), lit(1.0)) for i in range(len(tables))
    )
    key_counts = (
        reduce(DataFrame.union, key_hashes)
        .groupBy("hash")
        .agg(joined_row_count.alias("rows"))
    )
    hot_keys = (
        key_counts.where(col("rows") > slice_rows(key_counts.sparkSession))
        .orderBy(desc("rows"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.hash for row in hot_keys.collect()]


def left_join_all(
    left: DataFrame,
    right_tables: Sequence[DataFrame],
    key: str,
    hot_key_hashes: Sequence[int],
) -> DataFrame:
    """Left-join several tables on one key, using null-safe equality.

    Regular keys are partitioned once for all the joins. Only the keys in ``hot_key_hashes`` (see ``find_hot_keys``)
    use the more expensive skew-tolerant join.
    """

    def left_join(df: DataFrame, right: DataFrame) -> DataFrame:
        condition = col(key).eqNullSafe(col("_key"))
        return df.join(right.withColumnRenamed(key, "_key"), condition, "left").drop(
            "_key"
        )

    if not hot_key_hashes:
        return reduce(left_join, right_tables, left)
    is_hot = expr(
        f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    )
    regular_df = reduce(
        left_join, (table.where(~is_hot) for table in (left, *right_tables))
    )
    skewed_df = reduce(
        partial(left_join_many, keys=[key]),
        (table.where(is_hot) for table in (left, *right_tables)),
    )
    return regular_df.unionByName(skewed_df)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join unaggregated facts to a lookup table with one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise hot keys are detected by sampling and
    salted: their fact rows are distributed by the ``spread_by`` column, and their lookup row is replicated per salt.
    """
    spark = facts.sparkSession
    row_bytes = octet_length(to_json(struct(*lookup.columns))) + _ROW_OVERHEAD_BYTES
    lookup = materialize(lookup)
    (lookup_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    if (lookup_bytes or 0) <= int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    ):
        return balanced_join(facts, broadcast(lookup), keys, how)

    hot_keys = materialize(
        facts.select(*keys)
        .sample(min(SAMPLES_PER_SLICE / slice_rows(spark), 1.0), seed=0)
        .groupBy(*keys)
        .agg(
            least(ceil(F.count("*") / SAMPLES_PER_SLICE), lit(MAX_SALTS)).alias(
                "_salts"
            )
        )
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    facts, lookup = (
        balanced_join(df, broadcast(hot_keys), keys, "left") for df in (facts, lookup)
    )
    num_salts = coalesce("_salts", lit(1))
    facts = facts.withColumn("_salt", pmod(xxhash64(spread_by), num_salts)).drop(
        "_salts"
    )
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).drop(
        "_salts"
    )
    return balanced_join(facts, lookup, [*keys, "_salt"], how).drop("_salt")


def split_by_key(
    rows: DataFrame, listed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``listed`` and those whose key definitely is not. Null matches null.

    Neither output is shuffled, so an exact operation on a few keys only needs to shuffle the first. The split uses a
    Bloom filter of bounded size: a very long key list causes more false positives, but never false negatives.
    Each output rescans the input.
    """
    word_index = pmod(xxhash64(key), lit(MAX_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = materialize(
        listed.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(might_contain).select(rows.columns), probed.where(
        ~might_contain
    ).select(rows.columns)


def filter_by_keys(
    df: DataFrame, requested_keys: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows whose keys are in ``requested_keys``. Nulls never match, and duplicate requests are ignored.

    A small key set is pushed down to the scan, which then skips every row group and page that its statistics or
    dictionaries rule out. A larger key set uses ``lookup_join``, which is passed ``spread_by``.
    """
    requested_keys = requested_keys.select(*keys).dropna().distinct()
    collected_keys = requested_keys.limit(MAX_FILTER_KEYS + 1).toArrow()
    if len(collected_keys) > MAX_FILTER_KEYS:
        non_null_df = reduce(
            DataFrame.where, (col(key).isNotNull() for key in keys), df
        )
        return lookup_join(non_null_df, requested_keys, keys, "left_semi", spread_by)
    values_by_key = {
        key: sorted(collected_keys[key].unique().to_pylist()) for key in keys
    }
    filtered_df = reduce(
        DataFrame.where,
        (col(key).isin(values) for key, values in values_by_key.items()),
        df,
    )
    if prod(map(len, values_by_key.values())) == len(collected_keys):
        return filtered_df
    # The per-column filters also match key combinations that were not requested, so semi-join on the exact keys.
    exact_keys = broadcast(df.sparkSession.createDataFrame(collected_keys))
    return filtered_df.join(exact_keys, list(keys), "left_semi").select(df.columns)
