"""Tests for the spatial jobs against brute-force results, covering dense clusters, the poles and the antimeridian."""

import random
from itertools import combinations_with_replacement

import pytest

from fleetlens.plans.topology import places
from tests.support.brute_force import find_components, haversine_metres
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    query_definition,
)
from tests.support.fleets import sensor, thing, write_tables

DEGREES_PER_METRE = 1 / 111_194.93


@pytest.fixture(scope="module")
def crowded_fleet(spark, tmp_path_factory) -> str:
    rng = random.Random(0)

    def make_cluster(
        size: int, lat: float, lon: float, metres: float
    ) -> list[tuple[float, float]]:
        offsets = (
            (
                rng.uniform(-metres, metres) * DEGREES_PER_METRE,
                rng.uniform(-metres, metres) * DEGREES_PER_METRE,
            )
            for _ in range(size)
        )
        return [
            (lat + lat_offset, (lon + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    positions = [
        *make_cluster(500, 45.0, 3.0, 3),
        *make_cluster(200, 45.0 + 205.9 * DEGREES_PER_METRE, 3.0, 3),
        *make_cluster(200, 45.0 - 206.1 * DEGREES_PER_METRE, 3.0, 3),
        *make_cluster(100, 45.1, 3.0, 0),
        *make_cluster(150, 45.0, 3.0, 70_000),
        *make_cluster(80, 0.1, 180.0, 900),
        *(
            (90 - rng.uniform(0, 700) * DEGREES_PER_METRE, rng.uniform(-180, 180))
            for _ in range(40)
        ),
        *(
            (
                10 + n * 199.9 * DEGREES_PER_METRE + (n > 30) * 0.2 * DEGREES_PER_METRE,
                10.0,
            )
            for n in range(60)
        ),
    ]
    serials = [None, "muvtx_012_", "muvtx_021_"]
    statuses = ["In stock", "In stock", "In stock", "Out of order", None]
    things = [
        thing(
            f"T{n}", rng.choice(serials), lat=lat, lon=lon, status=rng.choice(statuses)
        )
        for n, (lat, lon) in enumerate(rng.sample(positions, len(positions)))
    ]
    sensors = [sensor(f"S{n}", f"T{n}") for n in range(100)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), things=things, sensors=sensors
    )


def test_nearest_spare_matches_definition_in_dense_clusters(spark, crowded_fleet):
    assert_matches_definition(
        places.nearest_spare(spark, crowded_fleet), "nearest_spare", crowded_fleet
    )


def test_nearest_spare_ties_on_rounded_distance_and_respects_max_distance(
    spark, tmp_path
):
    def thing_on_meridian(
        name: str, lon: float, metres: float, status: str = "In stock"
    ) -> dict:
        return thing(name, lat=10 + metres * DEGREES_PER_METRE, lon=lon, status=status)

    things = [
        *(
            thing_on_meridian(f"broken{lon}", float(lon), 0, "Out of order")
            for lon in (10, 20, 30)
        ),
        *(
            thing_on_meridian(name, 10.0, metres)
            for name, metres in {"c": 99.6, "b": -100.4, "a": 100.6}.items()
        ),
        thing_on_meridian("inside", 20.0, 49_999.9),
        thing_on_meridian("outside", 30.0, 50_000.6),
    ]
    result = places.nearest_spare(
        spark, write_tables(tmp_path, things=things, sensors=[])
    )
    assert_same_rows(
        result,
        [
            ("broken10", "b", 100),
            ("broken20", "inside", 50_000),
            ("broken30", None, None),
        ],
    )


@pytest.mark.parametrize("fleet", ["crowded_fleet", "awkward_fleet", "sample_fleet"])
def test_site_clusters_match_brute_force(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    query = "SELECT prod_name, status, latitude, longitude FROM defined WHERE latitude IS NOT NULL"
    devices = query_definition(data_dir, "current_devices", query)
    edges = [
        (a, b)
        for a, b in combinations_with_replacement(devices, 2)
        if haversine_metres(a[2:], b[2:]) <= 200
    ]
    expected = []
    for site in find_components(edges):
        names = [device[0] for device in site]
        site_summary = (
            min(names),
            len(site),
            sum(device[1] == "Out of order" for device in site),
        )
        expected += [(name, *site_summary) for name in names]
    assert_same_rows(places.site_clusters(spark, data_dir), expected)
