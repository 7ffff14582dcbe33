import random

import pytest
from pyspark.sql.functions import col

from fleetlens.llm import queries, simhash
from fleetlens.llm.decontamination import decontaminate, find_contamination
from fleetlens.llm.simhash import WIDTHS, MultiIndex, with_fingerprints
from tests.llm.corpora import (
    documents,
    sorted_rows,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng = random.Random(0)
    rows = [
        ([to_signed_int64(rng.getrandbits(64)) for _ in range(63)],) for _ in range(20)
    ] + [([-1] * 63,)]
    actual = with_fingerprints(
        spark.createDataFrame(rows, "hashes ARRAY<BIGINT>"), col("hashes"), WIDTHS
    ).collect()
    assert len(actual) == len(rows) * len(WIDTHS)
    for hashes, width, fingerprint in actual:
        votes = [sum(value >> bit & 1 for value in hashes[:width]) for bit in range(64)]
        assert fingerprint == to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * votes[bit] > width)
        )


@pytest.mark.parametrize(
    "index",
    [
        MultiIndex(),
        MultiIndex(3, 4),
        MultiIndex(11, 4, probes_vary=True),
        MultiIndex(7, 4, is_broadcast=False),
    ],
)
def test_search_returns_exactly_the_fingerprints_within_hamming_radius(spark, index):
    rng = random.Random(0)
    evenly_spaced_mask = sum(1 << 64 * n // index.radius for n in range(index.radius))
    flip_masks = [
        evenly_spaced_mask,
        *(
            sum(1 << bit for bit in rng.sample(range(64), index.radius + n // 3000))
            for n in range(3100)
        ),
    ]
    cases = [
        (n, to_signed_int64(rng.getrandbits(64)), to_signed_int64(mask), 7)
        for n, mask in enumerate(flip_masks)
    ]
    df = documents(spark, cases, "n INT, entry BIGINT, flip BIGINT, width INT")
    matches = index.search(
        df.selectExpr("n", "width", "entry ^ flip AS fingerprint"),
        df.select("width", "entry"),
    )
    assert {row.n for row in matches.select("n").distinct().collect()} == set(
        range(3001)
    )


def test_index_fits_broadcast_limit_or_falls_back_to_shuffle_join():
    for n_entries in (1000, 100_000, 600_000):
        index = MultiIndex.cheapest(11, n_entries, 16)
        assert (
            index.is_broadcast
            and index.size_in_bytes(n_entries, 16) <= simhash.MAX_BROADCAST_BYTES
        )
    assert MultiIndex.cheapest(11, 10**8, 16) == MultiIndex(11, 4, is_broadcast=False)


@pytest.mark.parametrize("broadcast_bytes", [simhash.MAX_BROADCAST_BYTES, 0])
def test_finds_quotes_of_any_length_at_any_offset(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = {
        length: f"item{length} {random_text(length, length - 1)}"
        for length in [*range(1, 70), 200, 5000]
    }
    docs = {
        10 * length
        + offset: f"{random_text(1000 + length, offset)} {text} {random_text(2000, offset % 2)}"
        for length, text in items.items()
        for offset in range(5)
    }
    matches = find_contamination(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    )
    assert sorted(row[:4] for row in matches.collect()) == [
        (doc_id, doc_id // 10, 1.0, doc_id % 10) for doc_id in docs
    ]


def test_finds_quotes_in_unspaced_scripts_and_breaks_ties_by_earliest_offset(spark):
    items = ["法国的首都是哪座城市，它有多少居民？", "首都", "ภาษาไทยง่ายนิดเดียว"]
    docs = documents_from_texts(
        spark,
        [f"老师问{items[0]}学生又问{items[0]}", f"ผมว่า{items[2]}นะ", "首先都要学习"],
    )
    matches = find_contamination(
        docs, documents(spark, dict(enumerate(items)), ITEM_SCHEMA)
    )
    assert sorted(row[:4] for row in matches.collect()) == [
        (0, 0, 1.0, 3),
        (0, 1, 1.0, 6),
        (1, 2, 1.0, 4),
    ]


def test_recall_against_exact_sliding_window_jaccard(spark):
    rng = random.Random(0)
    items = [random_text(n, 20 + 3 * n).split() for n in range(40)]
    texts = []
    for n, words in enumerate(items * 4):
        edited = [*words]
        for position in rng.sample(range(len(words)), 1 + n // len(items)):
            edited[position : position + 1] = rng.choice(
                [["changed"], [], [words[position], "inserted"]]
            )
        texts.append(
            " ".join(
                [random_text(100 + n, n % 9), *edited, random_text(300 + n, 5)]
            ).split()
        )

    def trigram_jaccard(words: list[str], item: list[str]) -> float:
        left, right = (
            set(zip(tokens, tokens[1:], tokens[2:])) for tokens in (words, item)
        )
        return len(left & right) / len(left | right)

    source_pairs = [(n, text, items[n % len(items)]) for n, text in enumerate(texts)]
    max_similarity = {
        n: max(
            trigram_jaccard(text[start : start + len(item)], item)
            for start in range(len(text))
        )
        for n, text, item in source_pairs
    }
    docs = documents_from_texts(spark, list(map(" ".join, texts)))
    benchmark = documents(spark, dict(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    matches = find_contamination(docs, benchmark).collect()
    assert len(matches) >= 0.9 * sum(value >= 0.5 for value in max_similarity.values())
    for row in matches:
        matched_words = texts[row.doc_id][row.first_word : row.first_word + row.n_words]
        assert row.similarity == pytest.approx(
            trigram_jaccard(matched_words, items[row.item_id]), abs=0.01
        )
    with_short_items = benchmark.union(
        documents(spark, {-1: "not quoted", -2: "nor is this one"}, ITEM_SCHEMA)
    )
    assert sorted_rows(
        find_contamination(docs, with_short_items).collect()
    ) == sorted_rows(matches)


def test_matches_edited_quotes_but_not_truncated_or_reversed_ones(spark):
    item = random_text(1, 40)
    words = item.split()
    quotes = [
        "“" + ",\n".join(words).upper() + "”",
        " ".join([*words[:20], "changed", *words[21:]]),
        " ".join([*words[:30], "inserted", *words[30:]]),
        " ".join(words[:12]),
        " ".join(reversed(words)),
        "one two three four",
        "one two three",
    ]
    docs = documents_from_texts(
        spark,
        [f"{random_text(5, 50)} {quote} {random_text(6, 50)}" for quote in quotes],
    )
    items = documents(
        spark, {0: item, 1: "One, two, three, four", 2: "one two three"}, ITEM_SCHEMA
    )
    matches = find_contamination(docs, items)
    similarity = {row.doc_id: row.similarity for row in matches.collect()}
    assert set(similarity) == {0, 1, 2, 5, 6}
    assert (similarity[0], similarity[1]) == (1, 35 / 41)
    assert "Python" not in matches._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_shared_words", [48, 150])
def test_shared_boilerplate_is_downweighted(spark, n_shared_words):
    template = random_text(0, n_shared_words)
    items = documents(
        spark,
        {n: f"{template} {random_text(n, 12)}" for n in range(1, 60)},
        ITEM_SCHEMA,
    )
    docs = documents_from_texts(
        spark,
        [
            f"{template} {random_text(7, 12)}",
            f"{template} {random_text(99, 12)}",
            template,
        ],
    )
    assert [row[:2] for row in find_contamination(docs, items).collect()] == [(0, 7)]


def test_query_finds_all_verbatim_quotes_in_sample_data(
    spark, sample_fleet, sample_table
):
    docs = sample_table("documents").collect()
    items = sample_table("benchmark").collect()
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        verbatim
        and {
            row[:2] for row in queries.benchmark_matches(spark, sample_fleet).collect()
        }
        == verbatim
    )


def test_handles_edge_case_rows(spark, odd_docs):
    long_doc_suffix = " ".join(random_text(4, 120_000).split()[-20:])
    items = [
        (None, long_doc_suffix),
        (1, None),
        (2, ""),
        (3, random_text(2, 20)),
        (3, random_text(2, 20)),
    ]
    clean_df = decontaminate(
        odd_docs, with_conflicting_columns(documents(spark, items, ITEM_SCHEMA))
    )
    expected = [
        row
        for row in odd_docs.collect()
        if row.text not in (random_text(2, 60), random_text(4, 120_000))
    ]
    assert clean_df.columns == odd_docs.columns and sorted_rows(
        clean_df.collect()
    ) == sorted_rows(expected)


def test_handles_empty_tables(spark, no_docs):
    assert (
        find_contamination(
            no_docs, documents(spark, {0: random_text(0, 9)}, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents_from_texts(spark, [random_text(0, 99)]),
            documents(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )
