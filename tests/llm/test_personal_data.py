"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import math
import random
import re

from fleetlens.llm import queries
from fleetlens.llm.personal_data import RedactionPolicy, build_entity_classes, sanitise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    documents_from_texts,
    random_text,
)

BACKGROUND = [f"{random_text(seed, 12)} wrote to the doctor" for seed in range(200)]


def sanitise_texts(
    spark, texts: list[str], policy: RedactionPolicy = RedactionPolicy()
) -> list[str]:
    return [
        row.text
        for row in sanitise(documents_from_texts(spark, texts), policy)
        .orderBy("doc_id")
        .collect()
    ]


def test_identifying_terms_are_generalised_or_removed(spark):
    identifying_texts = [
        f"😀 Zyxwick of Docklow wrote, {n} times, to Z@mail.example" for n in range(3)
    ]
    other_texts = [
        "Quillfeather wrote once to q@mail.example",
        "Zyxwick is a lovely word",
    ]
    result = sanitise_texts(spark, identifying_texts + other_texts + BACKGROUND)
    assert result[0] == "😀 [REMOVED] [REMOVED] doc* wrote, 0 [REMOVED], to [EMAIL]"
    assert result[3:] == [
        "Quillfeather wrote once to [EMAIL]",
        "Zyxwick is a lovely word",
        *BACKGROUND,
    ]


def test_term_cooccurring_twice_with_address_or_domain_is_redacted(spark):
    texts = [
        "Zyxwick wrote z@a.example",
        "to Zyxwick z@a.example",
        "Quill wrote p@b.example",
        "to Quill q@b.example",
    ]
    assert (
        sanitise_texts(spark, texts + BACKGROUND)
        == ["[REMOVED] wrote [EMAIL]", "to [REMOVED] [EMAIL]"] * 2 + BACKGROUND
    )


def test_large_address_list_collapses_to_few_entity_classes(spark):
    addresses = [f"email:{n}@mail.example" for n in range(2000)]
    rows = [(bytes([n]), addresses[:n] + addresses[n + 1 :]) for n in range(3)]
    classes_df = build_entity_classes(
        documents(spark, rows, "text_key BINARY, entities ARRAY<STRING>"),
        100,
        RedactionPolicy(),
    )
    assert [len(row.classes) for row in classes_df.collect()] == [3, 3, 3]


def test_duplicate_texts_do_not_inflate_cooccurrence_counts(spark):
    assert (
        sanitise_texts(spark, ["Zyxwick: z@mail.example"] * 5 + BACKGROUND)[0]
        == "Zyxwick: [EMAIL]"
    )


def test_policy_applies_protected_phrases_and_broader_terms(spark):
    texts = [f"{random_text(seed, 1)} Grey Pox Zolamycin" for seed in range(3)]
    policy = RedactionPolicy(protected=["grey pox"], broader={"zolamycin": "doctor"})
    assert (
        sanitise_texts(spark, texts + BACKGROUND, policy)[0]
        == f"{random_text(0, 1)} [PROTECTED] doctor"
    )


def test_disclosure_matches_reference_counts(spark):
    rng = random.Random(0)
    owners = [rng.choice([None] * 12 + [0, 1, 2, 3]) for _ in range(400)]
    correlated_ids = [
        rng.randrange(40) if owner is None else owner * rng.randint(1, 2)
        for owner in owners
    ]
    terms = [
        {f"t{rng.randrange(60)}", f"t{100 + term_id}"} for term_id in correlated_ids
    ]
    addresses = [
        "" if owner is None else f"10.0.{owner // 2}.{owner}" for owner in owners
    ]
    texts = [
        " ".join([f"n{n}", *terms[n], address]) for n, address in enumerate(addresses)
    ]

    def discloses_entity(term: str, entity: set[int]) -> bool:
        term_owners = [
            doc_owner
            for doc_owner, doc_terms in zip(owners, terms)
            if term in doc_terms
        ]
        prior = sum(map(owners.count, entity)) / len(owners)
        joint_count = sum(map(term_owners.count, entity))
        return joint_count >= 2 and math.log(
            (joint_count + prior) / (len(term_owners) + 1) / prior
        ) >= -0.75 * math.log(prior)

    def discloses_ip_or_subnet(term: str, owner: int) -> bool:
        return discloses_entity(term, {owner}) or discloses_entity(
            term, {owner, owner ^ 1}
        )

    rows = sanitise(
        documents_from_texts(spark, texts), RedactionPolicy(max_disclosure=0.75)
    ).collect()
    redacted = {
        (row.doc_id, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.spans
        if s.kind != "ip"
    }
    candidates = {
        (n, term)
        for n, owner in enumerate(owners)
        if owner is not None
        for term in terms[n]
    }
    assert (
        set()
        < redacted
        == {
            (n, term)
            for n, term in candidates
            if discloses_ip_or_subnet(term, owners[n])
        }
        < candidates
    )


def reference_spans(text: str) -> list[str]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        ]
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(value)[::-2] + doubled) % 10 == 0
        )

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", "[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, m)
        for kind, pattern, is_valid in patterns
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in matches]


def test_query_matches_regex_reference(spark, sample_table, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "25.",
        "0255.",
        "256.",
        "4242",
        "4242 ",
        "+1",
        "-",
        " ",
        "(",
        "é😀",
        "7",
    ]
    texts = [row.text for row in sample_table("documents").collect()]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)] + [None]
    documents_from_texts(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id] or "")
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.startswith(",".join(spans))


def test_merges_overlapping_spans_and_handles_long_character_runs(spark):
    long_runs = "a" * 300_000 + " @ " + "1" * 300_000 + ".1.1 "
    rows = [
        (None, "at 10.0.0.1@mail.example."),
        (7, long_runs + "10.0.0.2"),
        (7, long_runs + "10.0.0.2"),
    ]
    expected = [(None, "at [EMAIL]."), (7, long_runs + "[IP]"), (7, long_runs + "[IP]")]
    assert sorted_rows(
        sanitise(documents(spark, rows)).select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    result = sanitise(odd_docs).collect()
    assert sorted_rows(row[:3] for row in result) == sorted_rows(
        (*row, []) for row in EDGE_CASE_ROWS
    )
    assert sorted_rows(row.row for row in result) == sorted_rows(odd_docs.collect())
    assert sanitise(no_docs).collect() == []
