import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import packing, queries
from fleetlens.llm.packing_plan import (
    best_fit_decreasing,
    build_linear_groups,
    plan_packing,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sorted_rows, with_conflicting_columns


def n_sequences(layouts) -> int:
    return sum(layout.count for layout in layouts)


def count_filled_sequences(rows, capacity: int) -> int:
    """Return the number of packed sequences, asserting that none has gaps or exceeds the capacity."""
    rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(chunks) for _, chunks in groupby(rows, lambda row: row.sequence_id)
    ]
    for sequence_id, chunks in enumerate(sequences):
        *starts, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert (
            [chunk.offset for chunk in chunks] == starts
            and end <= capacity
            and chunks[0].sequence_id == sequence_id
        )
    return len(sequences)


def expected_pieces(rows, encode, capacity: int) -> list[tuple]:
    encoded = ((doc_id, np.array([*encode(text), 1], "<u4")) for doc_id, text in rows)
    chunks = (
        (doc_id, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    return [
        (doc_id, start // capacity, start, len(ids), ids.tobytes())
        for doc_id, start, ids in chunks
    ]


def test_linear_groups_have_equal_item_counts():
    groups = build_linear_groups({9: 1, 8: 4, 7: 2, 5: 1}, 3)
    assert {size: list(group) for size, group in groups.items()} == {
        9: [[9, 1], [8, 2]],
        8: [[8, 2], [7, 1]],
        7: [[7, 1], [5, 1]],
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 10**12)),
    st.floats(0.1, 0.4),
    st.integers(1, 40),
)
def test_plan_packs_every_item_exactly_once(histogram, large_share, n_groups):
    packed_counts = Counter()
    for layout in plan_packing(histogram, 100, large_share, n_groups):
        assert layout.count > 0
        assert (
            sum(length * copies for length, copies in layout.contents)
            == 100 - layout.free
            <= 100
        )
        for length, copies in layout.contents:
            packed_counts[length] += copies * layout.count
    assert packed_counts == histogram


def brute_force_min_sequences(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by trying each item in every existing sequence and in a new one."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(
        brute_force_min_sequences(rest, capacity, placement) for placement in placements
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(5, 70), max_size=9))
def test_plan_is_within_one_sequence_of_brute_force_optimum(lengths):
    assert (
        0
        <= n_sequences(plan_packing(Counter(lengths), 100, 0.2, 50))
        - brute_force_min_sequences(lengths, 100)
        <= 1
    )


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert n_sequences(best_fit_decreasing([], histogram, 100)) == 1100
    assert n_sequences(plan_packing(histogram, 100, 0.2, 50)) == 900


def test_pack_handles_skewed_chunk_lengths(spark, as_if_huge):
    columns = [
        "id % 5 AS doc_id",
        "0 AS piece",
        "if(id < 2000, 30, 40) AS length",
        "0 AS offset",
    ]
    chunks_df = spark.range(3000).selectExpr(*columns)
    rows = packing.pack(
        with_conflicting_columns(chunks_df), capacity=100, large_share=0.25
    ).collect()
    assert len(rows) == 3000 and count_filled_sequences(rows, 100) <= 1005


def test_pack_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack(
            spark.range(12).selectExpr("id AS doc_id", "0 AS piece", "id AS length"),
            capacity=10,
        )


def test_edge_case_rows(odd_docs, no_docs, encode):
    packed_df = packing.pack(packing.chunk_documents(odd_docs, 1, 128), 128)
    rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        expected_pieces(EDGE_CASE_ROWS, encode, 128)
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_filled_sequences(rows, 128)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert packing.pack(packing.chunk_documents(no_docs, 1)).collect() == []


def test_query_packs_sample_within_one_percent_of_lower_bound(
    spark, sample_fleet, sample_table, encode
):
    rows = queries.packed_pieces(spark, sample_fleet).collect()
    chunks = expected_pieces(
        sample_table("documents").select("doc_id", "text").collect(), encode, 4096
    )
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert (
        count_filled_sequences(rows, 4096)
        <= 1.01 * sum(row.length for row in rows) / 4096
    )
