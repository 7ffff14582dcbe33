"""Tests that compare the graph algorithms with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from fleetlens.operators import graphs
from fleetlens.operators.joins import DEFAULT_SLICE_ROWS, SLICE_ROWS_CONF
from fleetlens.plans.topology import circulation
from tests.support.brute_force import find_components, nearest_sources_of
from tests.support.compare import assert_same_rows, query_definition
from tests.support.fleets import create_df

EDGES_SCHEMA = "a STRING, b STRING"


def chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{n:04d}" for n in range(length)))


def edge_case_graph() -> list[tuple[str, str]]:
    """Return edges covering a hub, a sparse random graph, a self-loop, a duplicate edge and unusual node names."""
    rng = random.Random(0)
    sparse = [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)]
    special = [
        ("loop", "loop"),
        ("", "😀"),
        ("😀", ""),
        ("😀", "\uffff"),
        ("nul\0a", "None"),
        ("nul\0b", "nan"),
    ]
    return [*(("hub", f"spoke{n}") for n in range(150)), *sparse, *special]


@pytest.mark.parametrize("block_edges", [64, DEFAULT_SLICE_ROWS])
def test_connected_components(spark, configure, block_edges):
    configure({SLICE_ROWS_CONF: str(block_edges)})
    edges = chain_edges("c", 500) + edge_case_graph()
    nodes_by_component = defaultdict(list)
    for node, component in graphs.connected_components(
        create_df(spark, edges, EDGES_SCHEMA)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_components(edges))
    )


@pytest.mark.parametrize(
    ("block_edges", "depth"), [(100, 40), (DEFAULT_SLICE_ROWS, 3000)]
)
def test_nearest_sources(spark, configure, block_edges, depth):
    configure({SLICE_ROWS_CONF: str(block_edges)})
    edges = [
        *chain_edges("c", depth),
        *edge_case_graph(),
        *chain_edges("spoke", 4),
        ("spoke0000", "spoke5"),
        ("spoke5", "spoke6"),
    ]
    sources = [
        "c0000",
        "c0010",
        "spoke9",
        "spoke10",
        "r1",
        "r2",
        "r3",
        "\uffff",
        "",
        "alone",
    ]
    sources_df = create_df(spark, [(node,) for node in sources], "node STRING")
    result_df = graphs.find_nearest_sources(
        create_df(spark, edges, EDGES_SCHEMA), sources_df
    )
    assert_same_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in nearest_sources_of(edges, sources).items()
        ],
    )


def test_chain_heads(spark):
    lengths = {"a": 2, "b": 3, "c": 70}
    edges = [
        edge for prefix, size in lengths.items() for edge in chain_edges(prefix, size)
    ]
    expected = [
        (f"{prefix}{n:04d}", f"{prefix}0000", n)
        for prefix, size in lengths.items()
        for n in range(1, size)
    ]
    assert_same_rows(
        graphs.chain_heads(create_df(spark, edges, "predecessor STRING, node STRING")),
        expected,
    )


@pytest.fixture(params=["awkward_fleet", "sample_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_edges(data_dir: str) -> list[tuple]:
    return [
        (("sensor", name), ("thing", device))
        for name, device in query_definition(data_dir, "sensor_thing_pairs")
    ]


def test_hardware_pools(spark, data_dir):
    expected = []
    for pool in find_components(pair_edges(data_dir)):
        sensor_names = [name for kind, name in pool if kind == "sensor"]
        expected += [
            (*node, min(sensor_names), len(sensor_names), len(pool) - len(sensor_names))
            for node in pool
        ]
    assert_same_rows(circulation.hardware_pools(spark, data_dir), expected)


def test_fault_exposure(spark, data_dir):
    faulty_query = (
        "SELECT 'thing', prod_name FROM defined WHERE status = 'Out of order'"
    )
    nearest = nearest_sources_of(
        pair_edges(data_dir),
        query_definition(data_dir, "current_devices", faulty_query),
    )
    expected = [
        (name, hops // 2, source)
        for (kind, name), (hops, (_, source)) in nearest.items()
        if kind == "thing"
    ]
    assert_same_rows(circulation.trace_fault_exposure(spark, data_dir), expected)
