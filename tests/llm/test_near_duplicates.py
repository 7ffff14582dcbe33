import random
from fractions import Fraction
from itertools import combinations

import pytest

from fleetlens.llm import queries, set_join
from fleetlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from fleetlens.llm.set_join import SetSimilarityJoin
from fleetlens.llm.set_tiles import group_sets_by_tile
from fleetlens.llm.shingle_sets import build_ordered_shingle_sets
from fleetlens.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    templated_texts,
    sorted_rows,
    documents_from_texts,
    random_text,
)
from tests.support.plans import get_physical_plan


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_links(
    texts: list[str], size: int, threshold_pct: int
) -> list[tuple[int, int]]:
    shingle_sets = enumerate(shingles(text, size) for text in texts)
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        (a, b)
        for a, b, overlap, size_sum in overlaps
        if overlap and 100 * overlap >= threshold_pct * (size_sum - overlap)
    ]


def brute_force_groups(texts: list[str], size: int, threshold_pct: int) -> list[tuple]:
    component_ids = list(range(len(texts)))
    for a, b in brute_force_links(texts, size, threshold_pct):
        merged_ids = {component_ids[a], component_ids[b]}
        component_ids = [
            min(merged_ids) if component_id in merged_ids else component_id
            for component_id in component_ids
        ]
    return [
        (n, len(shingles(text, size)), component_ids[n]) for n, text in enumerate(texts)
    ]


def near_duplicate_texts() -> list[str]:
    """Generate clusters of varying-length texts by successive random edits, with a small vocabulary so shingles recur."""
    rng, texts = random.Random(0), []
    for length in [1, 2, 3, 5, 8, 13, 21, 34, 55] * 3:
        cluster = [rng.choices("abcdefghij", k=length)]
        for _ in range(15):
            words = list(rng.choice(cluster))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "abcdefghij", k=rng.randint(0, 2)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(dict.fromkeys(texts))


@pytest.mark.parametrize(
    "percent, boundary", [(85, None), (80, 0), (75, 12), (50, 1000)]
)
def test_pairs_and_groups_match_brute_force_for_any_boundary(
    spark, monkeypatch, percent, boundary
):
    monkeypatch.setattr(set_join, "TILE_SETS", 8)
    texts = near_duplicate_texts()
    args = documents_from_texts(spark, texts), 2, percent / 100, boundary
    assert sorted(
        row[:2] for row in find_similar_pairs(*args).collect()
    ) == brute_force_links(texts, 2, percent)
    assert sorted(find_similar_groups(*args).collect()) == brute_force_groups(
        texts, 2, percent
    )


def test_cheapest_boundary_depends_on_posting_list_lengths(spark):
    def compute_boundary(
        n_sets: int, size: int, first_expr: str, second_expr: str
    ) -> int:
        shingles_expr = f"array({first_expr}, 100000 + {second_expr}) || sequence(200003L, 200000 + {size}) AS shingles"
        sets_df = spark.range(n_sets).selectExpr(
            "id AS node", f"{size}L AS size", shingles_expr
        )
        return SetSimilarityJoin(sets_df, Fraction(4, 5)).cheapest_boundary()

    short_lists = ("id DIV 2", "id DIV 2")
    near_duplicates = ("0", "0")
    split_by_subsets = ("id % 10", "id DIV 10")
    assert (
        compute_boundary(20_000, 10, *short_lists)
        == compute_boundary(20_000, 10, *near_duplicates)
        == 0
    )
    assert [compute_boundary(2000, size, *split_by_subsets) for size in (10, 100)] == [
        12,
        0,
    ]
    assert [
        compute_boundary(20_000, size, *split_by_subsets) for size in (100, 400)
    ] == [125, 0]


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    comparison_counts = []

    def count_comparisons(verify):
        def wrapper(join: SetSimilarityJoin, pairs_df):
            comparison_counts.append(pairs_df.count())
            return verify(join, pairs_df)

        return wrapper

    for method_name in ("verified", "verified_in_tiles"):
        monkeypatch.setattr(
            SetSimilarityJoin,
            method_name,
            count_comparisons(getattr(SetSimilarityJoin, method_name)),
        )
    words = random_text(0, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]
    shared_passage_texts = [
        f"{random_text(1, 60)} {random_text(n, 12)}" for n in range(2, 502)
    ]
    groups = (
        find_similar_groups(
            documents_from_texts(spark, near_duplicates + shared_passage_texts)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [0] * 1500 + list(range(1500, 2000))
    assert sum(comparison_counts) < 2 * len(groups)


def test_query_matches_brute_force(spark, sample_fleet, sample_table):
    texts = [row.text for row in sample_table("documents").orderBy("doc_id").collect()]
    assert sorted(
        queries.similarity_components(spark, sample_fleet).collect()
    ) == brute_force_groups(texts, 4, 85)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(0, 100)
    rows = [
        (None, text),
        (9, text),
        (4, text.upper() + " more"),
        (None, "é"),
        (None, "É"),
    ]
    assert sorted_rows(
        drop_near_duplicates(documents(spark, rows * 2)).collect()
    ) == sorted_rows(rows[2:])


def test_edge_case_rows(odd_docs, as_if_huge):
    rows = odd_docs.collect()
    expected = [(row.doc_id, len(shingles(row.text, 5)), row.doc_id) for row in rows]
    assert sorted_rows(find_similar_groups(odd_docs).collect()) == sorted_rows(expected)
    assert sorted_rows(drop_near_duplicates(odd_docs).collect()) == sorted_rows(
        set(rows)
    )


def test_empty_input(no_docs):
    assert (
        find_similar_groups(no_docs).collect()
        == find_similar_pairs(no_docs).collect()
        == []
    )


def build_join_and_lists(spark, texts: list[str]) -> tuple:
    threshold = Fraction(85, 100)
    join = SetSimilarityJoin(
        materialize(
            build_ordered_shingle_sets(
                documents_from_texts(spark, texts), 0, 4, threshold
            )
        ),
        threshold,
    )
    return join, set_join._get_active_posting_lists(
        join.entries(0).selectExpr("*", "node AS group")
    )


def test_templated_texts_yield_few_candidates_without_false_negatives(spark):
    texts = templated_texts(400, 24)
    (join, postings_df), expected_pairs = build_join_and_lists(
        spark, texts
    ), brute_force_links(texts, 4, 85)
    candidates_df = materialize(join.candidates(postings_df))
    assert (
        0 < len(expected_pairs) == join.verified_in_tiles(candidates_df).count()
        and candidates_df.count() < 0.02 * 400 * 399 / 2
    )


def test_large_sets_are_shuffled_once_per_tile_and_tile_size_is_bounded(
    spark, monkeypatch
):
    monkeypatch.setattr(set_join, "TILE_SHINGLES", 100_000)
    join, postings_df = build_join_and_lists(spark, templated_texts(200, 240))
    candidates_df = materialize(join.candidates(postings_df))
    tiles = (
        group_sets_by_tile(candidates_df, join.sets)
        .groupBy("tile")
        .agg({"*": "count", "size": "sum"})
        .collect()
    )
    assert sum(tile["count(1)"] for tile in tiles) < candidates_df.count() / 2
    assert max(tile["sum(size)"] for tile in tiles) < 3 * 100_000


def test_shared_passage_posting_lists_are_deduplicated_and_tiles_are_not_broadcast(
    spark,
):
    join, postings_df = build_join_and_lists(
        spark, [f"{random_text(0, 500)} ending{n}" for n in range(20)]
    )
    plan = get_physical_plan(join.candidates(postings_df))
    assert postings_df.count() == 20
    assert "REPARTITION_BY_NUM" in plan and "Broadcast" not in plan


def test_cluster_without_hub_is_searched_in_rounds_without_false_negatives(
    spark, monkeypatch
):
    searches = []
    original_candidates = SetSimilarityJoin.candidates

    def spy_candidates(join: SetSimilarityJoin, lists, width=None):
        searches.append((width, lists.groupBy().sum("outsiders").first()[0]))
        return original_candidates(join, lists, width)

    monkeypatch.setattr(SetSimilarityJoin, "candidates", spy_candidates)
    monkeypatch.setattr(set_join, "TILE_SETS", 32)
    texts = templated_texts(900, 19)
    assert sorted(
        find_similar_groups(documents_from_texts(spark, texts), 4, 0.82).collect()
    ) == brute_force_groups(texts, 4, 82)
    (first_width, first_pair_count), (last_width, last_pair_count) = (
        searches[0],
        searches[-1],
    )
    assert (first_width, last_width) == (
        1,
        None,
    ) and last_pair_count < first_pair_count / 10
