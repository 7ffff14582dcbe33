"""Tests for disclosure risk detection. All names and addresses are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr, size

from fleetlens.llm import personal_data
from fleetlens.llm.disclosure import Hubs, find_revealing_terms
from tests.llm.corpora import documents, documents_from_texts, random_text

TEXTS_SCHEMA = "text_key INT, copies BIGINT, classes ARRAY<STRUCT<class BIGINT, entity_docs BIGINT>>, terms ARRAY<STRING>"


@pytest.mark.parametrize("hub_classes, min_texts", [(0, 2), (3, 2), (3, 3)])
def test_matches_brute_force_for_any_hub_threshold(spark, hub_classes, min_texts):
    rng = random.Random(0)
    vocabulary = [f"t{n}" for n in range(60)]
    keys = range(40)
    copies = [rng.randint(1, 3) for _ in keys]
    entities = [rng.sample(range(20), rng.randint(1, 6)) for _ in keys]
    terms = [rng.sample(vocabulary, 10) for _ in keys]

    def doc_frequency(item, items_by_text: list[list]) -> int:
        return sum(copies[key] for key in keys if item in items_by_text[key])

    def reveals_entity(term: str, entity: int) -> bool:
        shared_copies = [
            copies[key]
            for key in keys
            if term in terms[key] and entity in entities[key]
        ]
        return len(shared_copies) >= min_texts and 5 * sum(
            shared_copies
        ) >= doc_frequency(term, terms) + doc_frequency(entity, entities)

    rows = [
        (
            key,
            copies[key],
            [(e, doc_frequency(e, entities)) for e in entities[key]],
            terms[key],
        )
        for key in keys
    ]
    texts = documents(spark, rows, TEXTS_SCHEMA)
    is_hub = size("classes") > hub_classes
    term_counts = documents(
        spark,
        {term: doc_frequency(term, terms) for term in vocabulary},
        "term STRING, term_docs BIGINT",
    )
    is_disclosure = expr("5 * shared_docs >= term_docs + entity_docs")
    actual = find_revealing_terms(
        texts.where(~is_hub), texts.where(is_hub), term_counts, is_disclosure, min_texts
    )
    all_pairs = {(key, term) for key in keys for term in terms[key]}
    expected = {
        (key, term)
        for key, term in all_pairs
        if any(reveals_entity(term, entity) for entity in entities[key])
    }
    assert set() < set(map(tuple, actual.collect())) == expected < all_pairs


def test_directories_with_individually_recurring_addresses_yield_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_meetings = Hubs.meetings

    def meetings_spy(hubs: Hubs, by_frequency: bool):
        candidate_counts.append(original_meetings(hubs, by_frequency).count())
        return original_meetings(hubs, by_frequency)

    monkeypatch.setattr(Hubs, "meetings", meetings_spy)
    entries = [f"name{n} box{n}@host{n}.example" for n in range(600)]
    directories = [f"the {' '.join(entries[n:])}" for n in range(3)]
    single_entry_texts = [f"the {entry}" for entry in entries]
    background = [f"the example {random_text(seed, 5)}" for seed in range(600)]
    rows = (
        personal_data.sanitise(
            documents_from_texts(spark, directories + single_entry_texts + background)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows[:3]] == [
        "the" + " nam* [EMAIL]" * (600 - n) for n in range(3)
    ]
    assert [row.text for row in rows[3:]] == ["the nam* [EMAIL]"] * 600 + background
    assert 0 < max(candidate_counts) < len(entries)
