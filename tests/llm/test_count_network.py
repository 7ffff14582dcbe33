import hashlib
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetlens.llm import count_network, shingle_sets
from fleetlens.llm.batches import count_unique
from fleetlens.llm.count_network import (
    MAX_FAN_OUT,
    MAX_NODES_PER_TASK,
    CountNetwork,
    Tally,
)
from fleetlens.llm.near_duplicates import find_similar_groups
from fleetlens.llm.shingle_sets import BLOCK_BYTES, build_ordered_shingle_sets
from tests.llm.corpora import documents_from_texts
from tests.llm.test_near_duplicates import (
    brute_force_groups,
    near_duplicate_texts,
    shingles,
)


@pytest.mark.parametrize("max_fan_out, hops", [(256, 1), (6, 2), (3, 3)])
def test_shingle_counts_are_exact_for_any_hop_count(
    spark, monkeypatch, max_fan_out, hops
):
    monkeypatch.setattr(count_network, "MAX_FAN_OUT", max_fan_out)
    network = CountNetwork.with_at_least(27, 4)
    monkeypatch.setattr(CountNetwork, "with_at_least", lambda *_: network)
    texts = [*near_duplicate_texts(), "words of its own", " "]
    totals = Counter(shingle for text in texts for shingle in shingles(text, 3))
    shared_counts = {
        text: sorted(
            totals[shingle] for shingle in shingles(text, 3) if totals[shingle] > 1
        )
        for text in texts
    }

    sets_df = build_ordered_shingle_sets(
        documents_from_texts(spark, texts * 2), 0, 3, Fraction(1, 1000)
    )
    actual = sorted(
        (bytes(row.text_key), row.frequencies or []) for row in sets_df.collect()
    )
    assert actual == sorted(
        (hashlib.md5(text.encode()).digest(), counts)
        for text, counts in shared_counts.items()
    )

    # Expect one shuffle for the texts, plus two per hop for the counts (one in each direction).
    plan = (
        sets_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        len(re.findall(r"- Exchange shufflepartitionidpassthrough", plan))
        == 1 + 2 * hops
    )
    assert "hashpartitioning" not in plan


def test_groups_match_brute_force_with_multiple_hops(spark, monkeypatch):
    monkeypatch.setattr(count_network, "MAX_FAN_OUT", 8)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 1000)
    texts = [*near_duplicate_texts(), None]
    assert sorted(
        find_similar_groups(documents_from_texts(spark, texts), 2, 0.8).collect()
    ) == brute_force_groups(texts, 2, 80)


@pytest.mark.parametrize("gigabytes, hops", [(1, 1), (50, 2), (1000, 3), (100_000, 3)])
def test_block_fan_out_is_bounded_for_any_corpus_size(gigabytes, hops):
    n_blocks = gigabytes * 10**9 // BLOCK_BYTES
    network = CountNetwork.with_at_least(n_blocks, 200)
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    messages = network.pack(
        Tally(*count_unique(network.addresses(hashes))),
        network.n_stations - 1,
        network.top,
    )
    target_nodes = set(messages["station"].to_pylist())
    assert network.hops == hops and n_blocks <= network.n_stations < 1.1 * n_blocks
    assert len(messages) == len(target_nodes) == network.fan_out <= MAX_FAN_OUT
    assert 0 <= min(target_nodes) and max(target_nodes) < network.n_stations


def test_nodes_per_partition_are_balanced_and_bounded(spark):
    network = CountNetwork.with_at_least(10 * MAX_NODES_PER_TASK, 2)
    partitioned_df = network.deliver(spark.range(network.n_stations).toDF("station"))
    partition_sizes = Counter(
        row[0] for row in partitioned_df.select(spark_partition_id()).collect()
    )
    assert list(partition_sizes.values()) == [MAX_NODES_PER_TASK] * 10
