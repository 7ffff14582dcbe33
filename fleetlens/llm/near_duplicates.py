"""Find and remove near-duplicate documents by the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains its distinct sequences of
``shingle_words`` consecutive words, or the whole word sequence if it is shorter. Two documents *match* if the Jaccard
similarity of their sets is at least ``threshold``. The search is exact, apart from 64-bit shingle hash collisions.

Null, empty and blank texts have an empty shingle set and never match anything, including each other.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    min_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from fleetlens.llm.corpus import (
    filter_by_keys,
    select_id_and_text,
    text_key,
    wrap_input_row,
)
from fleetlens.llm.set_join import SetSimilarityJoin, with_group
from fleetlens.llm.shingle_sets import build_ordered_shingle_sets
from fleetlens.operators.joins import balanced_join
from fleetlens.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def _prepare_set_join(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, SetSimilarityJoin]:
    """Return each row's ``doc_id``, ``text_key``, ``node`` and ``size``, and a similarity join over distinct texts."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "Expected a threshold above 0 and up to 1, and shingles of one word or more."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts_df = select_id_and_text(docs)
    doc_keys = materialize(
        texts_df.select(
            "doc_id", text_key().alias("text_key"), octet_length("text").alias("bytes")
        )
    )
    total_bytes = doc_keys.agg(F.sum(col("bytes") + 64)).first()[0] or 0
    shingle_sets = materialize(
        build_ordered_shingle_sets(
            texts_df, total_bytes, shingle_words, exact_threshold
        ).drop("frequencies")
    )
    doc_keys = balanced_join(
        doc_keys.drop("bytes"),
        shingle_sets.select("text_key", "node", "size"),
        ["text_key"],
    )
    return doc_keys, SetSimilarityJoin(
        shingle_sets.where("shingles IS NOT NULL"), exact_threshold
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, threshold: float, size_cutoff: int | None
) -> DataFrame:
    doc_keys, set_join = _prepare_set_join(docs, shingle_words, threshold)
    groups_df = set_join.groups(
        set_join.cheapest_boundary() if size_cutoff is None else size_cutoff
    )
    return materialize(with_group(doc_keys, groups_df))


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    size_cutoff: int | None = None,
) -> DataFrame:
    """Group matching documents into connected components, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the component, or the document's own id if it has no matches. Returns one
    row per input row. Rows with the same id are connected only if their texts match. Rows with a null id are matched
    as usual but do not determine the component id. ``size_cutoff`` overrides the maximum size of a set that is treated
    as small; it affects performance only, never the result.
    """
    grouped_df = _assign_groups(docs, shingle_words, threshold, size_cutoff)
    min_ids = grouped_df.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    component_id = when(col("size") > 0, col("smallest")).otherwise(col("doc_id"))
    return balanced_join(grouped_df, min_ids, ["group"]).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    size_cutoff: int | None = None,
) -> DataFrame:
    """Return each matching pair of distinct texts once, as ``doc_a``, ``doc_b`` and ``similarity``.

    Each text is identified by the smallest id among its exact duplicates. The output is quadratic in the size of a
    near-duplicate group, so prefer ``find_similar_groups`` unless the pairs themselves are needed.
    """
    doc_keys, set_join = _prepare_set_join(docs, shingle_words, threshold)
    pairs_df = set_join.links(
        set_join.cheapest_boundary() if size_cutoff is None else size_cutoff
    )
    for side in "ab":
        pairs_df = balanced_join(
            pairs_df,
            doc_keys.groupBy("node").agg(F.min("doc_id")).toDF(side, f"doc_{side}"),
            [side],
        )
    sorted_ids = sort_array(array("doc_a", "doc_b"))
    return pairs_df.select(
        sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_similar_groups`` group, choosing the smallest id (nulls last)."""
    grouped_df = _assign_groups(docs, shingle_words, threshold, None).where("size > 0")
    key_cols = ["doc_id", "text_key"]
    canonical_key = min_by(struct(*key_cols), struct(isnull("doc_id"), *key_cols))
    group_stats = grouped_df.groupBy("group").agg(
        canonical_key.alias("first"), count("*").alias("rows")
    )
    duplicate_keys = materialize(
        balanced_join(grouped_df, group_stats.where("rows > 1"), ["group"])
        .groupBy(*key_cols, (struct(*key_cols) == col("first")).alias("is_first"))
        .count()
        .where("NOT is_first OR count > 1")
    )
    unique_df = filter_by_keys(docs, duplicate_keys.select(*key_cols), "left_anti")
    tied_keys = duplicate_keys.where("is_first").select(*key_cols)
    if tied_keys.isEmpty():
        return unique_df
    tied_rows = wrap_input_row(filter_by_keys(docs, tied_keys, "left_semi")).groupBy(
        "doc_id", text_key()
    )
    return unique_df.union(
        tied_rows.agg(min_by("row", col("row").cast("string")).alias("row")).select(
            "row.*"
        )
    )
