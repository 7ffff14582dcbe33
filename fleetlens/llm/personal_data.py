"""Redact personally identifiable information (PII) and the terms that could be used to infer it.

Follows Sánchez and Batet, "C-sanitized: A privacy model for document redaction and sanitization" (2016). An entity
``c`` has information content ``-log p(c)``, of which a term ``t`` discloses ``log p(c|t) / p(c)``, with probabilities
estimated over all documents. Masking an address is not enough if its owner's rare name remains next to it.
Few identifiers recur, so their *groups* are protected too: the email domain, subnet, card issuer or dialling prefix.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    log,
    md5,
    size,
    struct,
    unhex,
    xxhash64,
)

from fleetlens.functions.columns import evaluated_once
from fleetlens.llm.batches import to_list_array, lengths_to_offsets, iter_batch_slices
from fleetlens.llm.corpus import (
    select_id_and_text,
    text_key,
    to_valid_utf8,
    wrap_input_row,
)
from fleetlens.llm.disclosure import find_revealing_terms
from fleetlens.llm.spans import Detector, detect, get_match_span
from fleetlens.llm.words import Words, folded, extract_terms
from fleetlens.operators.joins import balanced_join
from fleetlens.sources.scratch import materialize

REMOVED = "[REMOVED]"
STEM_LENGTH = 3
# Number of leading digits that identify a card's issuer, or a phone number's country and area.
ENTITY_PREFIX_DIGITS = {"card": 6, "phone": 4}
# Texts with more entity classes than this are treated as hubs by ``disclosure``, which also groups their terms.
HUB_CLASSES = 32

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, replacement STRING>>"
)


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The first two patterns skip non-matching runs of characters, since retrying at every offset would take quadratic time.
PII_DETECTORS = (
    Detector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda match: bool(match[1]),
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        _is_ip_address,
    ),
    Detector(
        "card", "[0-9](?:[ -]?[0-9]){15}", "[0-9](?:[ -]?[0-9])+", _is_card_number
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for what to redact and how aggressively.

    Args:
        max_disclosure: Fraction of an entity's information content at or above which a term counts as revealing.
        min_texts: Minimum number of distinct texts in which a term must co-occur with an entity. A single
            co-occurrence is not evidence: it would flag every rare word near an address.
        smoothing: Number of average pseudo-documents added to each term's count, to stabilise low-count estimates.
        protected: Names and phrases to protect in addition to ``PII_DETECTORS``, matched case-insensitively.
        broader: Mapping from lowercase terms to more general words. Other terms generalise to a prefix plus ``*``.
        masked: Detectors for content that should be masked even though it is not PII, such as secrets.
    """

    max_disclosure: float = 0.8
    min_texts: int = 2
    smoothing: float = 1.0
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    masked: Sequence[Detector] = ()

    def detectors(self) -> tuple[Detector, ...]:
        if not self.protected:
            return PII_DETECTORS
        phrases = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        return (
            *PII_DETECTORS,
            Detector("protected", f"(?i){phrases}", rf"(?i)(?<!\w)(?:{phrases})(?!\w)"),
        )

    def generalise(self, terms: pa.Array) -> pa.Array:
        stems = pc.utf8_replace_slice(terms, STEM_LENGTH, 2**31, "*")
        specific, general = (
            pa.array(list(words), terms.type)
            for words in (self.broader, self.broader.values())
        )
        return pc.coalesce(general.take(pc.index_in(terms, specific)), stems)


def _terms_and_generalisations(texts: pa.Array, policy: RedactionPolicy) -> Words:
    """Return each text's distinct terms and their generalisations, so that both are scored with the same counts."""
    terms = extract_terms(texts).distinct()
    combined = pa.concat_arrays(
        [terms.vocabulary, policy.generalise(terms.vocabulary)]
    ).dictionary_encode()
    codes = combined.indices.to_numpy().reshape(2, -1)[:, terms.codes].ravel()
    return replace(
        terms, vocabulary=combined.dictionary, codes=codes, rows=np.tile(terms.rows, 2)
    ).distinct()


def _count_terms(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        terms = _terms_and_generalisations(batch["text"], policy)
        counts = np.bincount(terms.codes, minlength=len(terms.vocabulary))
        yield pa.record_batch({"term": terms.vocabulary, "term_docs": counts})


def _extract_terms(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with a ``terms`` array column."""
    for batch in iter_batch_slices(batches):
        terms = _terms_and_generalisations(batch["text"], policy)
        term_lists = to_list_array(
            terms.vocabulary.take(terms.codes), lengths_to_offsets(terms.per_text())
        )
        yield batch.drop_columns("text").append_column("terms", term_lists)


def _entity_and_group_keys(kind: str, match: re.Match) -> list[str]:
    entity = (
        _extract_digits(match) if kind in ENTITY_PREFIX_DIGITS else match[0].lower()
    )
    groups = {"email": entity.rpartition("@")[2], "ip": entity.rpartition(".")[0]}
    return [
        f"{kind}:{entity}",
        f"{kind}:{groups.get(kind, entity[: ENTITY_PREFIX_DIGITS.get(kind)])}",
    ]


def _extract_entities(text: Column, policy: RedactionPolicy) -> Column:
    """Return a text's distinct, normalised entity and group keys, or null if it has nothing to redact."""

    @arrow_udf("ARRAY<STRING>")
    def extract_keys(texts: pa.Array) -> pa.Array:
        keys = {row: set() for row, _, _ in detect(texts, policy.masked)}
        for row, kind, match in detect(texts, policy.detectors()):
            keys.setdefault(row, set()).update(_entity_and_group_keys(kind, match))
        return pa.array(
            (sorted(keys[i]) if i in keys else None for i in range(len(texts))),
            pa.list_(pa.string()),
        )

    return extract_keys(text)


def build_entity_classes(
    flagged_docs: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return, per ``text_key``, its ``copies`` and the ``classes`` of its recurring entities with ``entity_docs``.

    Entities that occur in exactly the same texts are revealed by the same terms, so they form one equivalence class.
    Versions of a list with thousands of addresses therefore pair each term with a few classes, not with every address.
    """
    mentions = (
        flagged_docs.select("text_key", explode("entities").alias("entity"))
        .groupBy("text_key", unhex(md5("entity")).alias("entity"))
        .agg(count("*").alias("copies"))
    )
    entity_class = struct(
        bit_xor(xxhash64("text_key")).alias("class"),
        F.sum("copies").alias("entity_docs"),
    )
    recurring = (
        mentions.groupBy("entity")
        .agg(entity_class.alias("class"), count("*").alias("texts"))
        .where((col("texts") >= policy.min_texts) & (col("class.entity_docs") < n_docs))
    )
    mentions_with_class = balanced_join(mentions, recurring, ["entity"])
    return mentions_with_class.groupBy("text_key", "copies").agg(
        collect_set("class").alias("classes")
    )


def _collect_revealing_terms(
    docs: DataFrame, flagged_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``revealing`` terms and generalisations for each ``text_key``.

    Terms are counted over all documents. Term-entity co-occurrences are aggregated on the fly and never materialized.
    """
    n_docs = docs.count()
    texts = flagged_docs.select(
        "text_key", to_valid_utf8("row.text").alias("text")
    ).distinct()
    texts = materialize(
        texts.join(build_entity_classes(flagged_docs, n_docs, policy), "text_key")
    )
    schema = f"{texts.drop('text').schema.toDDL()}, terms ARRAY<STRING>"
    is_hub = size("classes") > HUB_CLASSES
    non_hubs, hubs = (
        texts.where(cond).mapInArrow(partial(_extract_terms, policy=policy), schema)
        for cond in (~is_hub, is_hub)
    )
    if texts.where(is_hub).isEmpty():
        hubs = None
    term_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(
            partial(_count_terms, policy=policy), "term STRING, term_docs BIGINT"
        )
        .groupBy("term")
        .agg(F.sum("term_docs").alias("term_docs"))
        .where(col("term_docs") >= policy.min_texts)
    )
    prior = col("entity_docs") / n_docs
    posterior = (col("shared_docs") + policy.smoothing * prior) / (
        col("term_docs") + policy.smoothing
    )
    is_revealing = log(posterior / prior) >= -policy.max_disclosure * log(prior)
    revealing_terms = find_revealing_terms(
        non_hubs, hubs, term_counts, is_revealing, policy.min_texts
    )
    return revealing_terms.groupBy("text_key").agg(
        collect_set("term").alias("revealing")
    )


def _find_term_spans(
    text: pa.Array, revealing: set[str], policy: RedactionPolicy
) -> Iterator[tuple]:
    """Yield a span for each revealing term in one text. A term is removed if its generalisation is also revealing."""
    general = dict(
        zip(revealing, policy.generalise(pa.array(list(revealing))).to_pylist())
    )
    for term in re.finditer("[^ ]+", folded(text)[0].as_py()):
        if term[0] in revealing:
            is_safe = (
                general[term[0]] not in revealing and general[term[0]] != f"{term[0]}*"
            )
            yield (
                ("generalised", *term.span(), general[term[0]])
                if is_safe
                else ("removed", *term.span(), REMOVED)
            )


def _replace_spans(text: str, spans: list[tuple]) -> str:
    """Apply the span replacements to a text. Overlapping spans merge into the earliest, or the longest on a tie."""
    pieces, cursor = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            pieces += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def _drop_covered_terms(
    entity_spans: list[tuple], terms: Iterator[tuple], text_length: int
) -> list[tuple]:
    is_covered = np.zeros(text_length, bool)
    for _, start, end, _ in entity_spans:
        is_covered[start:end] = True
    return [term for term in terms if not is_covered[term[1] : term[2]].all()]


def _redact_text(text: Column, revealing: Column, policy: RedactionPolicy) -> Column:
    @arrow_udf(f"STRUCT<text STRING, spans {_SPANS_SCHEMA}>")
    def redact(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        redacted_texts = []
        for row, kind, match in detect(texts, (*policy.detectors(), *policy.masked)):
            spans[row].append((kind, *get_match_span(match), f"[{kind.upper()}]"))
        for row, row_spans in enumerate(spans):
            original = texts[row].as_py()
            if terms := term_lists[row].as_py():
                row_spans += _drop_covered_terms(
                    row_spans,
                    _find_term_spans(texts[row : row + 1], set(terms), policy),
                    len(original),
                )
            redacted_texts.append(_replace_spans(original, row_spans))
        fields = [
            pa.array(redacted_texts, pa.string()),
            pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "spans"])

    return redact(text, revealing)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII, returning ``doc_id``, the sanitised ``text``, the replaced ``spans`` and the input ``row`` struct.

    Entities are replaced by their kind, e.g. ``[EMAIL]``. In documents that mention an entity, terms that reveal it or
    its group are ``generalised`` or ``removed``; the threshold is inclusive. Span offsets refer to the original text,
    which is searched in full. Entity spans are listed first, ordered by kind.

    Documents without entities, including null and empty texts, are returned unchanged with no spans and are never
    shuffled. Each input row produces one output row, even if its id is null or duplicated. Duplicate texts count
    towards the probabilities, but only once towards ``min_texts``. An entity that occurs in every document carries no
    information to reveal.
    """
    rows = wrap_input_row(docs).withColumn(
        "entities", evaluated_once(_extract_entities(col("text"), policy))
    )
    is_clean = col("entities").isNull()
    flagged_docs = materialize(
        rows.where(~is_clean).select("row", text_key().alias("text_key"), "entities")
    )
    redacted_docs = (
        balanced_join(
            flagged_docs.drop("entities"),
            _collect_revealing_terms(docs, flagged_docs, policy),
            ["text_key"],
            "left",
        )
        .select(
            "row",
            _redact_text(to_valid_utf8("row.text"), col("revealing"), policy).alias(
                "result"
            ),
        )
        .select(
            col("row.doc_id").cast("long").alias("doc_id"),
            "result.text",
            "result.spans",
            "row",
        )
    )
    clean_docs = rows.where(is_clean).select(
        "doc_id", "row.text", array().cast(_SPANS_SCHEMA), "row"
    )
    return redacted_docs.union(clean_docs)
