"""Find the terms in each text that reveal one of its entities, without cross joining all terms and entities.

A text has a ``text_key``, its number of ``copies``, its distinct ``terms``, and the ``classes`` of its entities. In an
ordinary text, every term is paired with every class. A *hub*, such as a directory, has too many of both for that.
Entities that occur in the same set of hubs are therefore grouped into a *hub class*, as are terms, and only hub classes
are paired. The co-occurrence count of a term and an entity is that of their hub classes in hubs, plus their own in
ordinary texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    inline,
    xxhash64,
    zeroifnull,
)

from fleetlens.operators.joins import balanced_join, lookup_join
from fleetlens.sources.scratch import materialize

_HUB_CLASS_COLUMNS = ["entity_hubs", "term_hubs"]


def _aggregate_cooccurrences(cooccurrences: DataFrame, *keys: str) -> DataFrame:
    return cooccurrences.groupBy(*keys).agg(
        F.sum("copies").alias("shared_docs"), count("*").alias("texts")
    )


def _with_hub_class(df: DataFrame, key_column: str, output_column: str) -> DataFrame:
    hub_classes = df.groupBy(key_column).agg(
        bit_xor(xxhash64("text_key")).alias(output_column)
    )
    return materialize(balanced_join(df, hub_classes, [key_column]))


@dataclass(frozen=True)
class Hubs:
    """Materialized rows per hub and entity class, and per hub and term. Each has a hash of its set of hubs."""

    entities: DataFrame
    terms: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, term_counts: DataFrame) -> "Hubs":
        entities = texts.select("text_key", "copies", inline("classes"))
        terms = balanced_join(
            texts.select("text_key", explode("terms").alias("term")),
            term_counts,
            ["term"],
        )
        return cls(
            _with_hub_class(entities, "class", "entity_hubs"),
            _with_hub_class(terms, "term", "term_hubs"),
        )

    def meetings(self, by_frequency: bool) -> DataFrame:
        """Return the hub classes that co-occur in each hub, further split by document frequency if ``by_frequency``."""
        drop_columns = (
            ["class", "term"]
            if by_frequency
            else ["class", "term", "entity_docs", "term_docs"]
        )
        entities, terms = (
            df.drop(*drop_columns).distinct() for df in (self.entities, self.terms)
        )
        return balanced_join(terms, entities, ["text_key"])

    def added_to(self, pairs: DataFrame, min_texts: int) -> DataFrame:
        """Add the co-occurrence counts from hubs to the pair totals from ordinary texts."""
        hub_totals = _aggregate_cooccurrences(
            self.meetings(by_frequency=False), *_HUB_CLASS_COLUMNS
        ).toDF(*_HUB_CLASS_COLUMNS, "hub_docs", "hubs")
        return (
            balanced_join(
                pairs,
                self.entities.select("class", "entity_hubs").distinct(),
                ["class"],
                "left",
            )
            .where((col("texts") >= min_texts) | col("entity_hubs").isNotNull())
            .transform(
                balanced_join,
                self.terms.select("term", "term_hubs").distinct(),
                ["term"],
                "left",
            )
            .transform(balanced_join, hub_totals, _HUB_CLASS_COLUMNS, "left")
            .withColumn("shared_docs", col("shared_docs") + zeroifnull("hub_docs"))
            .withColumn("texts", col("texts") + zeroifnull("hubs"))
        )

    def terms_of_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return ``text_key`` and ``term`` for each hub containing both members of a pair from ``added_to``."""
        terms = pairs.select(*_HUB_CLASS_COLUMNS, "term").dropna().distinct()
        return balanced_join(
            terms, self.meetings(by_frequency=False), _HUB_CLASS_COLUMNS
        ).select("text_key", "term")

    def terms_revealing_alone(self, condition: Column) -> DataFrame:
        """Return ``text_key`` and ``term`` where hub counts alone meet ``condition``. Higher counts still meet it."""
        cooccurrences = self.meetings(by_frequency=True)
        keys = [*_HUB_CLASS_COLUMNS, "entity_docs", "term_docs"]
        revealing_pairs = balanced_join(
            cooccurrences,
            _aggregate_cooccurrences(cooccurrences, *keys).where(condition),
            keys,
            "left_semi",
        )
        term_classes = revealing_pairs.select(
            "text_key", "term_hubs", "term_docs"
        ).distinct()
        return balanced_join(
            self.terms, term_classes, term_classes.columns, "left_semi"
        ).select("text_key", "term")


def find_revealing_terms(
    ordinary_texts: DataFrame,
    hub_texts: DataFrame | None,
    term_counts: DataFrame,
    disclosure_condition: Column,
    min_texts: int,
) -> DataFrame:
    """Return ``text_key`` and ``term`` for each term that reveals an entity in that text. Rows may be duplicated.

    The term and entity must co-occur in at least ``min_texts`` texts and satisfy ``disclosure_condition``, which may
    reference ``shared_docs``, ``entity_docs`` and ``term_docs`` and must stay true as ``shared_docs`` increases.
    Which texts are treated as hubs affects performance only, not the result.
    """
    cooccurrences = ordinary_texts.select(
        "text_key", "copies", "terms", inline("classes")
    )
    cooccurrences = cooccurrences.withColumn("term", explode("terms")).drop("terms")
    pairs = _aggregate_cooccurrences(cooccurrences, "class", "entity_docs", "term")
    has_min_support = col("texts") >= min_texts

    def filter_revealing_pairs(totals: DataFrame, counts: DataFrame) -> DataFrame:
        return balanced_join(totals.where(has_min_support), counts, ["term"]).where(
            disclosure_condition
        )

    def find_in_ordinary_texts(revealing_pairs: DataFrame) -> DataFrame:
        keys = ["class", "term"]
        return lookup_join(
            cooccurrences, revealing_pairs.select(keys), keys, "left_semi", "text_key"
        ).select("text_key", "term")

    if hub_texts is None:
        return find_in_ordinary_texts(filter_revealing_pairs(pairs, term_counts))
    term_counts = materialize(term_counts)
    hubs = Hubs.of(hub_texts, term_counts)
    revealing_pairs = materialize(
        filter_revealing_pairs(hubs.added_to(pairs, min_texts), term_counts)
    )
    hub_terms = hubs.terms_of_pairs(revealing_pairs).union(
        hubs.terms_revealing_alone(has_min_support & disclosure_condition)
    )
    return find_in_ordinary_texts(revealing_pairs).union(hub_terms)
