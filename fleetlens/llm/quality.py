"""Rule-based quality filtering: compute metrics once, then apply any policy without rereading the text.

The metrics table holds each document's metrics and one failure bit per rule. A policy is a pair of bitmasks, so
applying a new policy or running a rule ablation only scans a few integer columns. Uses built-in SQL functions only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlens.functions.columns import evaluated_once
from fleetlens.llm.corpus import select_id_and_text

# Failure condition for each rule. Append only: a rule's position is its bit index, which stored metrics depend on.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "words_without_letters": "100 * n_letterless_words > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "broken_characters": "100 * n_broken_chars > word_chars",
}


def mask_of(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Filter policy that keeps documents failing no ``veto`` rules and at most ``tolerated`` ``warning`` rules."""

    version: int
    veto: int
    warning: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_warnings = bit_count(failed_bits.bitwiseAND(self.warning))
        return (failed_bits.bitwiseAND(self.veto) == 0) & (n_warnings <= self.tolerated)


BASE_POLICY = QualityPolicy(1, veto=mask_of("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    veto=BASE_POLICY.veto
    | mask_of("symbols", "words_without_letters", "capitals", "broken_characters"),
    warning=mask_of(
        "short_words",
        "long_words",
        "repeated_lines",
        "bullet_lines",
        "ellipsis_lines",
        "unfinished_lines",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_PHRASE_WORDS = 3


def _count_characters(char_class: str) -> Column:
    return length("text") - length(regexp_replace("text", f"[{char_class}]+", ""))


def _count_matching(array_col: str, pattern: str) -> Column:
    return size(F.filter(array_col, lambda item: item.rlike(pattern)))


def _phrase_at(start: Column) -> list[Column]:
    return [col("words")[start + offset] for offset in range(_PHRASE_WORDS)]


def _filter_duplicate_keys(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return key(element).isin(
            key(get(sorted_col, index - 1)), key(get(sorted_col, index + 1))
        )

    return F.filter(sorted_col, is_duplicate)


def _with_repeated_positions(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: the indices of the ``words`` that belong to a phrase occurring more than once.

    Sorting makes equal phrases adjacent. Integers sort much faster than strings, so each phrase's hash and start index
    are first packed into a long and sorted. Only phrases with a duplicate hash are then sorted as strings.
    """

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_phrase_at(start)), 32).bitwiseOR(start)

    def unpack_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *_phrase_at(start)).alias("phrase"), start.alias("start")
        )

    first_words = F.slice(
        "words", 1, greatest(size("words") - _PHRASE_WORDS + 1, lit(0))
    )
    candidates = transform(
        _filter_duplicate_keys("hashed", lambda packed: shiftright(packed, 32)),
        unpack_phrase,
    )
    starts = _filter_duplicate_keys("suspects", lambda candidate: candidate["phrase"])[
        "start"
    ]
    positions = flatten(
        transform(starts, lambda start: sequence(start, start + _PHRASE_WORDS - 1))
    )
    return (
        rows.withColumn(
            "hashed", evaluated_once(transform(first_words, pack_hash_and_start))
        )
        .withColumn("hashed", evaluated_once(sort_array("hashed")))
        .withColumn("suspects", evaluated_once(sort_array(candidates)))
        .withColumn("repeats", array_distinct(positions))
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and ``failed_bits``, in a single scan with no shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words in any three-word phrase that occurs more than once in the text.

    Each input row produces one output row, even if its id is null or duplicated. A null or empty text has all-zero
    metrics and fails only ``too_few_words``. A metric exactly at a rule's threshold passes.
    """
    tokenized = (
        select_id_and_text(docs)
        .withColumn(
            "words",
            evaluated_once(array_remove(split("text", f"[{_WHITESPACE_CHARS}]+"), "")),
        )
        .transform(_with_repeated_positions)
        .withColumn(
            "lines",
            evaluated_once(
                F.filter(
                    split("text", "\n"),
                    lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]"),
                )
            ),
        )
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeats"),
        "n_lines": size("lines"),
        "n_letterless_words": size("words") - _count_matching("words", r"\p{L}"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_bullet_lines": _count_matching("lines", r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": _count_matching(
            "lines", r"(?s)^.*\S(?=\s*+$)(?<=\.\.\.|…)"
        ),
        "n_finished_lines": _count_matching(
            "lines", r"""(?s)^.*\S(?=\s*+$)(?<=[.!?"'”»。])"""
        ),
        "n_broken_chars": _count_characters(r"\x00-\x08\x0E-\x1F\uFFFD"),
    }
    bits = (
        when(F.expr(condition), mask_of(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    metrics = tokenized.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    return metrics.withColumn(
        "failed_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def decode_rule_names(bits: Column) -> Column:
    """Return the names of the rules whose bits are set."""
    return array_compact(
        array(*(when(bits.bitwiseAND(mask_of(rule)) != 0, rule) for rule in RULES))
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def run_rule_ablation(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of disabling each rule under each policy. Rules that no document fails are omitted.

    ``docs_regained`` and ``words_regained`` count what would be kept without the rule. ``always_with`` lists the other
    rules failed by all of its failing documents, which make it redundant. ``ever_with`` lists those failed by any.
    """
    mask_counts = metrics.groupBy("failed_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(rule).alias("rule"), lit(mask_of(rule)).alias("bit"))
            for rule in RULES
        )
    )
    failed_bits = col("failed_bits")
    other_bits = col("failed_bits").bitwiseXOR(col("bit"))
    outcomes = (
        struct(
            lit(p.version).alias("policy_version"),
            (p.keeps(other_bits) & ~p.keeps(failed_bits)).alias("is_regained"),
        )
        for p in policies
    )
    return (
        mask_counts.select("*", inline(rules))
        .where(failed_bits.bitwiseAND(col("bit")) != 0)
        .select("*", inline(array(*outcomes)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum("docs").alias("docs_failing"),
            F.sum(when(col("is_regained"), col("docs")).otherwise(0)).alias(
                "docs_regained"
            ),
            F.sum(when(col("is_regained"), col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            decode_rule_names(bit_and(other_bits)).alias("always_with"),
            decode_rule_names(bit_or(other_bits)).alias("ever_with"),
        )
    )
