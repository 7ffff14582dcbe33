"""Tests for fuzzy name matching against brute-force results. The misspellings are synthetic."""

import random
import unicodedata

import pytest

from fleetlens.operators.spelling import find_fuzzy_matches
from fleetlens.plans.audits.assignments import sensor_name_matches
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.fleets import create_df

LETTERS = "abéè😀"


def brute_force_close_pairs(probes, entries) -> list[tuple]:
    candidates = ((a, b) for a in probes for b in entries if abs(len(a) - len(b)) <= 2)
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    ]


@pytest.mark.parametrize("bucket_size", [2, 256])
def test_fuzzy_matching_finds_all_matches(spark, bucket_size):
    rng = random.Random(0)

    def misspell(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *LETTERS])
                + text[position + rng.randrange(2) :]
            )
        return text

    words = [
        "".join(rng.choices(LETTERS, k=length))
        for length in range(20)
        for _ in range(4)
    ]
    entries = {*words, *(f"one-long-common-prefix-{word[:4]}" for word in words)}
    probes = {misspell(entry) for entry in sorted(entries)}
    dfs = (
        create_df(spark, [(text,) for text in texts], "name STRING")
        for texts in (probes, entries)
    )
    assert_same_rows(
        find_fuzzy_matches(*dfs, bucket_size).distinct(),
        brute_force_close_pairs(probes, entries),
    )


@pytest.mark.parametrize("fleet", ["awkward_fleet", "sample_fleet"])
def test_name_suggestions_match_brute_force(spark, request, fleet):
    def normalize(name: str) -> str:
        return unicodedata.normalize("NFC", name).lower().replace("_", "-").strip(" ")

    data_dir = request.getfixturevalue(fleet)
    with connect_duckdb(data_dir) as conn:
        registered = conn.execute(
            "SELECT human_name FROM sensors WHERE human_name IS NOT NULL"
        ).fetchall()
        unregistered = conn.execute(
            "SELECT human_name, count(DISTINCT seq) FROM payloads ANTI JOIN sensors USING (human_name)"
            " WHERE human_name IS NOT NULL GROUP BY human_name"
        ).fetchall()
    expected = []
    for name, message_count in unregistered:
        matches = [
            (match[2], candidate)
            for (candidate,) in registered
            for match in brute_force_close_pairs(
                [normalize(name)], [normalize(candidate)]
            )
        ]
        distance, suggestion = min(matches, default=(None, None))
        expected.append((name, message_count, suggestion, distance))
    assert expected
    assert_same_rows(sensor_name_matches(spark, data_dir), expected)
