"""Detect exact and lightly edited copies of benchmark items in documents, using only built-in SQL functions.

Sliding windows sized to the items are taken over every document and reduced to SimHash fingerprints. A multi-index of
the items' fingerprints returns every window within a Hamming radius, and these candidates are verified by weighted
word shingle overlap. Documents are scanned in place and only candidates are shuffled, unless the benchmark index is
too large to broadcast. A *passage* is the tokenized text of an item; duplicate items share one passage.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlens.functions.columns import complex_literal, evaluated_once
from fleetlens.llm.corpus import (
    filter_by_keys,
    select_id_and_text,
    text_key,
    to_valid_utf8,
)
from fleetlens.llm.simhash import WIDTHS, MultiIndex, with_fingerprints
from fleetlens.operators.joins import balanced_join, lookup_join
from fleetlens.sources.scratch import materialize

# Number of words between the starts of consecutive document windows, independent of the benchmark.
STRIDE = 4
# Shorter items have too few words to fingerprint and are matched exactly instead.
MIN_FINGERPRINTED_WORDS = WIDTHS[0] + STRIDE
SHORT_WORD_BYTES = 4
# The weight of a shingle that occurs in at most one item.
FULL_WEIGHT = 720_720
# Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"

_CANDIDATE_COLUMNS = ["doc_id", "text_key", "passage", "first_word", "stretch"]


def _split_words(text: Column) -> Column:
    spaced = regexp_replace(
        text, rf"[\u0E00-\x{{323AF}}&&[{UNSPACED_SCRIPT_RANGES}]]\p{{M}}*+", " $0 "
    )
    return array_remove(split(lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), "")


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    words = evaluated_once(_split_words(col("text")))
    return select_id_and_text(docs).select(
        "doc_id", text_key().alias("text_key"), words.alias("words")
    )


def _build_shingles(words: Column, size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return array_distinct(
        transform(starts, lambda start: concat_ws(" ", F.slice(words, start, size)))
    )


def _features(words: Column) -> Column:
    """Hash each word. Short words are hashed with the next word, or "the" and "of" would make all windows similar."""

    def hash_word(word: Column, index: Column) -> Column:
        return xxhash64(
            word, when(octet_length(word) <= SHORT_WORD_BYTES, get(words, index + 1))
        )

    return transform(words, hash_word)


def _with_window_fingerprints(
    rows: DataFrame, widths: list[int], starts: Column
) -> DataFrame:
    """Add the ``start``, ``width`` and ``fingerprint`` of the windows over ``words`` at each start offset."""
    hashes = concat(_features(col("words")), array_repeat(lit(0), max(widths)))
    rows = rows.withColumn("hashes", evaluated_once(hashes)).withColumn(
        "start", explode(starts)
    )
    windows = with_fingerprints(
        rows, F.slice("hashes", col("start") + 1, max(widths)), widths
    )
    return windows.where(col("start") + col("width") < F.size("words"))


def _build_passage_index(passages: DataFrame) -> DataFrame:
    """Return the windows that index each passage, with their ``width``, fingerprint (``entry``) and offset (``lead``).

    Windows use the largest width that leaves ``STRIDE`` words to spare, and start at ``STRIDE`` consecutive offsets.
    Wherever a document quotes the passage, one of them therefore starts on a multiple of the stride. A passage longer
    than the widest window gets one such group of windows per window width, and another at its end.
    """
    length = F.size("words")
    window_width = least(
        length - STRIDE - (length - MIN_FINGERPRINTED_WORDS) % WIDTHS.step,
        lit(WIDTHS[-1]),
    )
    n_starts = length - window_width
    all_starts = sequence(lit(0), n_starts - 1)
    starts = F.filter(
        all_starts,
        lambda start: (start % WIDTHS[-1] < STRIDE) | (start >= n_starts - STRIDE),
    )
    widths = sorted(passages.agg(collect_set(window_width)).first()[0])
    windows = _with_window_fingerprints(passages, widths, starts).where(
        col("width") == window_width
    )
    return windows.selectExpr(
        "passage",
        "size(words) AS length",
        "start AS lead",
        "width",
        "fingerprint AS entry",
    )


def _with_aligned_words(rows: DataFrame) -> DataFrame:
    """Add the slice of ``words`` (``stretch``) covered by a passage of ``length`` words at offset ``aligned``."""
    rows = rows.withColumn("first_word", greatest("aligned", lit(0)))
    return rows.withColumn(
        "stretch", expr("slice(words, first_word + 1, aligned + length - first_word)")
    )


def _find_fuzzy_matches(docs: DataFrame, passages: DataFrame, radius: int) -> DataFrame:
    """Find document spans, aligned to a whole passage, with a window within ``radius`` bits of one of the passage's."""
    entries = materialize(_build_passage_index(passages))
    counts_by_width = dict(entries.groupBy("width").count().collect())
    index = MultiIndex.cheapest(
        radius, sum(counts_by_width.values()), len(counts_by_width)
    )
    widths = sorted(counts_by_width)
    starts = sequence(
        lit(0), greatest(F.size("words") - widths[0], lit(0)), lit(STRIDE)
    )
    windows = _with_window_fingerprints(_tokenize_docs(docs), widths, starts)
    aligned = (col("start") - col("lead")).alias("aligned")
    if index.is_broadcast:
        return _with_aligned_words(index.search(windows, entries).select("*", aligned))
    # Shuffle the windows without their words, then join the words back for the matched documents only.
    matches = materialize(
        index.search(
            windows.select("doc_id", "text_key", "start", "width", "fingerprint"),
            entries,
        )
        .groupBy("doc_id", "text_key", "passage", "length", aligned)
        .agg(F.min("distance").alias("distance"))
    )
    matched_docs = filter_by_keys(
        docs, matches.select("text_key").distinct(), "left_semi"
    )
    return _with_aligned_words(
        balanced_join(_tokenize_docs(matched_docs), matches, ["doc_id", "text_key"])
    )


def _find_exact_matches(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Find document spans that exactly match one of the short passages."""
    lengths = sorted(passages.agg(collect_set(F.size("words"))).first()[0])
    spans = (
        _tokenize_docs(docs)
        .select("*", posexplode("words").alias("aligned", "word"))
        .withColumn("length", explode(complex_literal(lengths, "ARRAY<INT>")))
        .transform(_with_aligned_words)
        .withColumns({"passage": xxhash64("stretch"), "distance": lit(0)})
        .select(*_CANDIDATE_COLUMNS, "distance")
    )
    return lookup_join(
        spans, passages.select("passage"), ["passage"], "left_semi", "text_key"
    )


def _find_candidates(docs: DataFrame, passages: DataFrame, radius: int) -> DataFrame:
    is_short = F.size("words") < MIN_FINGERPRINTED_WORDS
    n_short, n_long = passages.agg(count_if(is_short), count_if(~is_short)).first()
    match_dfs = (
        [_find_fuzzy_matches(docs, passages.where(~is_short), radius)] if n_long else []
    )
    if n_short or not match_dfs:
        match_dfs.append(_find_exact_matches(docs, passages.where(is_short)))
    matches = reduce(
        DataFrame.union,
        (df.select(*_CANDIDATE_COLUMNS, "distance") for df in match_dfs),
    )
    return matches.groupBy(*_CANDIDATE_COLUMNS).agg(F.min("distance").alias("distance"))


def _with_similarity(
    candidates: DataFrame, passages: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the weighted Jaccard ``similarity``. Weights are integers, so summation order does not affect the result."""
    shingles = passages.select(
        "passage",
        explode(_build_shingles(col("words"), shingle_words)).alias("shingle"),
    )
    weights = shingles.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / count("*")).alias("weight")
    )
    # Group each passage's shingles into one set per weight, so that a comparison is linear in the passage length.
    weighted_passages = (
        balanced_join(shingles, weights, ["shingle"])
        .groupBy("passage", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("passage")
        .agg(
            collect_list(struct("weight", "shingles")).alias("sets"),
            F.sum(col("weight") * F.size("shingles")).alias("passage_weight"),
        )
    )
    overlaps_sql = "transform(sets, one -> struct(one.weight AS weight, size(array_intersect(own, one.shingles)) AS n))"
    intersection_weight = expr(
        "aggregate(overlaps, 0L, (total, one) -> total + one.weight * one.n)"
    )
    n_unmatched = expr(
        "aggregate(overlaps, bigint(size(own)), (rest, one) -> rest - one.n)"
    )
    return (
        balanced_join(candidates, weighted_passages, ["passage"])
        .withColumn(
            "own", evaluated_once(_build_shingles(col("stretch"), shingle_words))
        )
        .withColumn("overlaps", evaluated_once(expr(overlaps_sql)))
        .withColumn(
            "similarity",
            intersection_weight / (col("passage_weight") + n_unmatched * FULL_WEIGHT),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    shingle_words: int = 3,
    radius: int = 11,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) it quotes. Clean documents are omitted.

    Each row has ``doc_id``, ``item_id`` and the document's ``text_key``, and describes the best match (the earliest
    on ties): its ``similarity``, zero-based ``first_word``, ``n_words`` and Hamming ``distance``.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces, so matching
    ignores case, spacing and punctuation. A verbatim quote of an item of any length is always found. An edited quote
    is found if the item has at least ``MIN_FINGERPRINTED_WORDS`` words, one of its windows is within ``radius`` bits,
    and its similarity to the whole item is at least ``min_similarity``. A shingle's weight is divided among the
    distinct items that contain it, which down-weights template boilerplate.

    Items that are null or contain no words match nothing. Exclude trivial items such as "Yes", which match every
    occurrence of that word. Null and empty documents are clean. Ids may be null, and rows with the same id and text
    are reported once.
    """
    tokenized_items = benchmark.select(
        "item_id", evaluated_once(_split_words(to_valid_utf8())).alias("words")
    )
    items = materialize(
        tokenized_items.where(F.size("words") > 0)
        .distinct()
        .withColumn("passage", xxhash64("words"))
    )
    passages = materialize(items.select("passage", "words").distinct())
    scored_candidates = _with_similarity(
        _find_candidates(docs, passages, radius), passages, shingle_words
    )
    matches = scored_candidates.where(col("similarity") >= min_similarity).withColumn(
        "n_words", F.size("stretch")
    )
    detail_columns = ["first_word", "n_words", "distance"]
    return (
        balanced_join(matches, items.select("passage", "item_id"), ["passage"])
        .groupBy("doc_id", "item_id", "text_key")
        .agg(
            min_by(
                struct("similarity", *detail_columns),
                struct(-col("similarity"), *detail_columns),
            ).alias("best")
        )
        .select("doc_id", "item_id", "best.*", "text_key")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags with the same options."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options).select("text_key").distinct()
    )
    return filter_by_keys(docs, contaminated_keys, "left_anti")
