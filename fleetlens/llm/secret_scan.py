"""Detect credentials in documents and estimate how hard each one is to guess."""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetlens.llm.batches import iter_batch_slices
from fleetlens.llm.corpus import select_id_and_text, sum_weights_by_term, text_key
from fleetlens.llm.guess_cost import (
    MIN_SEGMENT_LENGTH,
    find_min_cost_segmentation,
    get_spelling_variants,
    total_bits,
)
from fleetlens.llm.spans import Detector, detect
from fleetlens.operators.joins import balanced_join
from fleetlens.sources.scratch import materialize

# Secret formats that are reported regardless of context.
FORMAT_DETECTORS = (
    Detector(
        "assign",
        hint="(?i)passw|secret|token|api_?key",
        pattern=r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        accept=lambda match: len(match[2]) >= 8,
    ),
    Detector("access", hint="AKIA", pattern="AKIA[A-Z0-9]{12,}"),
    Detector("hex", hint="[0-9a-f]{32}", pattern="[0-9a-f]{32,}"),
)

# Contexts in which a credential is expected. Variable references such as $TOKEN or <password> are excluded.
_SECRET_NAME_PATTERN = "pass(?:word|wd|phrase|code|wort)|pwd|secret|token|(?:api|access|private|secret)[_-]?key|mot de passe"
_SECRET_VALUE_PATTERN = r"""["']?(?P<value>(?![$%<{\[(])[^\s"',;]{3,}[^\s"',;.)])"""
CONTEXT_DETECTORS = (
    Detector(
        "setting",
        f"(?i){_SECRET_NAME_PATTERN}",
        rf"""(?i)(?:{_SECRET_NAME_PATTERN})["']? *(?:=>|:=|[:=]) *{_SECRET_VALUE_PATTERN}""",
    ),
    Detector(
        "sentence",
        "(?i)pass",
        rf"(?i)\bpass(?:word|phrase|code) (?:is|was):? {_SECRET_VALUE_PATTERN}",
    ),
    Detector(
        "option",
        "--",
        rf"(?i)--(?:{_SECRET_NAME_PATTERN}) +(?!-){_SECRET_VALUE_PATTERN}",
    ),
    Detector(
        "header",
        "(?i)authorization",
        rf"""(?i)authorization["']?: *["']?(?:bearer|basic) +{_SECRET_VALUE_PATTERN}""",
    ),
    Detector("url", "://.*@", r"://[^\s:/@]+:(?P<value>(?![$%<{])[^\s/@]+)@"),
)

# A single dictionary word is treated as prose ("password: required"), and a single repeat as a mask ("********").
_PLACEHOLDER_SEGMENTATIONS = ("word", "brute_force+repeat")


def _estimate_strength(value: str, word_ranks: Mapping[str, int]) -> tuple[float, str]:
    segments = find_min_cost_segmentation(value, word_ranks)
    return total_bits(segments), "+".join(segment.kind for segment in segments)


def _is_not_placeholder(match: re.Match) -> bool:
    return not match["value"].isalpha() and len(set(match["value"])) > 1


# Detectors that need no dictionary to rule out prose: known formats, and context values that cannot be a word.
HIGH_CONFIDENCE_DETECTORS = (
    *(replace(detector, kind="secret") for detector in FORMAT_DETECTORS),
    *(
        replace(detector, kind="secret", accept=_is_not_placeholder)
        for detector in CONTEXT_DETECTORS
    ),
)

_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SCAN_SCHEMA = """
    doc_id BIGINT, shapes ARRAY<STRUCT<name STRING, start BIGINT, end BIGINT>>,
    values ARRAY<STRUCT<name STRING, start BIGINT, end BIGINT>>"""
_SPAN_FIELDS = ("kind", "start", "end", "guess_bits", "parts")
_PROBES_PER_BATCH = 100_000


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield format matches (``shapes``, named by kind) and distinct context matches (``values``, named by text)."""
    for batch in iter_batch_slices(batches):
        format_matches = [[] for _ in range(len(batch))]
        context_matches = [set() for _ in range(len(batch))]
        for row, kind, match in detect(batch["text"], FORMAT_DETECTORS):
            format_matches[row].append((kind, *match.span()))
        for row, _, match in detect(batch["text"], CONTEXT_DETECTORS):
            context_matches[row].add((match["value"], *match.span("value")))
        columns = {
            "shapes": pa.array(format_matches, _MATCHES_ARROW_TYPE),
            "values": pa.array(map(sorted, context_matches), _MATCHES_ARROW_TYPE),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def compute_word_ranks(docs: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Return each ``word`` found in at least two documents, with its ``rank`` by document frequency.

    The rank is the number of words that are at least as frequent, which is the order in which an attacker who knows
    the corpus would try them. Each ``text`` in ``without`` subtracts one from the document frequency of its words.
    """
    texts = select_id_and_text(docs).select("text", lit(1).alias("weight"))
    texts = texts if without is None else texts.union(without.select("text", lit(-1)))
    is_word = col("term").rlike(rf"^\p{{L}}{{{MIN_SEGMENT_LENGTH},}}+$") & (
        col("docs_with") > 1
    )
    words = materialize(
        sum_weights_by_term(texts, docs_with=col("weight")).where(is_word)
    )
    # Safe to collect: distinct frequencies sum to at most the corpus size, so there are only O(sqrt(size)) of them.
    histogram = sorted(words.groupBy("docs_with").count().collect(), reverse=True)
    ranks = zip((row[0] for row in histogram), accumulate(row[1] for row in histogram))
    rank_lookup = docs.sparkSession.createDataFrame(
        list(ranks), "docs_with DOUBLE, rank BIGINT"
    ).coalesce(1)
    return words.join(broadcast(rank_lookup), "docs_with").selectExpr(
        "term AS word", "rank"
    )


def _generate_probe_keys(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield a (length, checksum) join key for each alphabetic substring of a value whose length is in ``lengths``."""
    probes = (
        (key, length, checksum)
        for batch in batches
        for key, value in zip(
            batch["value_key"].to_pylist(), batch["value"].to_pylist()
        )
        for letters in {
            run
            for variant in get_spelling_variants(value)
            for run in re.findall(r"[^\W\d_]+", variant)
        }
        for length in lengths
        for checksum in {
            zlib.crc32(letters[i : i + length].encode())
            for i in range(len(letters) - length + 1)
        }
    )
    while rows := list(islice(probes, _PROBES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["value_key", "length", "checksum"]
        )


def _score_values(values: DataFrame, word_ranks: DataFrame) -> DataFrame:
    """Compute ``guess_bits`` and ``parts`` per distinct ``value``, joining each to only the words it contains."""

    @arrow_udf("STRUCT<guess_bits DOUBLE, parts STRING>")
    def score(texts: pa.Array, word_lists: pa.Array) -> pa.Array:
        ranks = (
            {entry["word"]: entry["rank"] for entry in entries.as_py() or ()}
            for entries in word_lists
        )
        scores = map(_estimate_strength, texts.to_pylist(), ranks)
        return pa.array(
            scores, pa.struct({"guess_bits": pa.float64(), "parts": pa.string()})
        )

    values = materialize(values.distinct().withColumn("value_key", text_key("value")))
    words = word_ranks.withColumns(
        {"length": F.length("word").cast("long"), "checksum": crc32("word")}
    )
    generate_probes = partial(
        _generate_probe_keys, lengths=words.agg(collect_set("length")).first()[0]
    )
    # Avoid broadcasting the dictionary: it grows with the corpus and is much larger in memory than on disk.
    matched_words = (
        values.mapInArrow(
            generate_probes, "value_key BINARY, length BIGINT, checksum BIGINT"
        )
        .transform(balanced_join, words.hint("merge"), ["length", "checksum"])
        .groupBy("value_key")
        .agg(collect_set(struct("word", "rank")).alias("words"))
    )
    return values.join(matched_words, "value_key", "left").select(
        "value", inline(array(score("value", "words")))
    )


def _sortable_span(tiebreaker: Column, *fields: Column) -> Column:
    """Build a ``span`` from the given fields, wrapped in a struct that sorts by start and then by ``tiebreaker``."""
    span = struct(*(value.alias(name) for name, value in zip(_SPAN_FIELDS, fields)))
    return struct(
        span["start"].alias("start"),
        tiebreaker.cast("long").alias("turn"),
        span.alias("span"),
    )


def find_secrets(
    docs: DataFrame,
    word_ranks: DataFrame | Mapping[str, int] | None = None,
    strong_bits: float = 40,
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` of its secrets, ordered by start offset.

    The kinds ``assign``, ``access`` and ``hex`` are full matches of ``FORMAT_DETECTORS``. In addition, each value found
    by ``CONTEXT_DETECTORS`` is scored by its minimum-cost segmentation. Values of at least ``strong_bits`` are labelled
    ``credential``, and weaker ones ``guessable`` unless they are placeholders. These spans include ``guess_bits`` and
    ``parts``, e.g. ``word+date``. Spans may overlap; for equal starts, format matches come first, then shorter spans.

    ``word_ranks`` is the attacker's dictionary and may be any size. It defaults to ``compute_word_ranks`` with the
    detected values excluded, so that a widely copied secret does not become a dictionary word. There is no length limit
    on values, words or repeated units. Each input row produces one output row, even if its id is null or duplicated.
    A null or empty text has no spans.
    """
    scanned = select_id_and_text(docs).mapInArrow(_scan_batches, _SCAN_SCHEMA)
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    if word_ranks is None:
        secrets = scanned.where(size("values") > 0).select(
            array_join("values.name", " ").alias("text")
        )
        word_ranks = compute_word_ranks(docs, without=secrets)
    elif isinstance(word_ranks, Mapping):
        word_ranks = docs.sparkSession.createDataFrame(
            list(word_ranks.items()), "word STRING, rank BIGINT"
        )
    values = scanned.select("row", inline("values").alias("value", "start", "end"))
    start, end, bits, parts = map(col, ["start", "end", "guess_bits", "parts"])
    kind = when(bits >= strong_bits, "credential").when(
        ~parts.isin(*_PLACEHOLDER_SEGMENTATIONS), "guessable"
    )
    scored = (
        balanced_join(
            values, _score_values(values.select("value"), word_ranks), ["value"]
        )
        .where(kind.isNotNull())
        .groupBy("row")
        .agg(
            collect_list(_sortable_span(end, kind, start, end, bits, parts)).alias(
                "rated"
            )
        )
    )
    n_format_matches = size("shapes")
    null_scores = (lit(None).cast("double"), lit(None).cast("string"))
    format_spans = transform(
        "shapes",
        lambda s, i: _sortable_span(
            i - n_format_matches, s["name"], s["start"], s["end"], *null_scores
        ),
    )
    spans = sort_array(concat(format_spans, coalesce("rated", array())))["span"]
    return scanned.join(scored, "row", "left").select("doc_id", spans.alias("spans"))
