"""Check that the sketches stay within their error bounds, even with more devices than they can track exactly."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from fleetlens.plans.network import estimates
from tests.support.compare import connect_duckdb, query_definition
from tests.support.fleets import at, payload, write_tables


@pytest.fixture(scope="module")
def wide_fleet(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    senders = [
        *["flood"] * 20_000,
        *["above"] * 750,
        *["below"] * 250,
        *(f"T{n}" for n in range(40_000)),
    ]
    arrivals = [at(rng.uniform(0, 9)) for _ in senders]
    payloads = [
        payload(
            seq,
            "S",
            sender,
            arrival - timedelta(seconds=rng.lognormvariate(3, 2)),
            "20801",
            received_at=arrival,
        )
        for seq, (sender, arrival) in enumerate(
            zip(rng.sample(senders, len(senders)), arrivals)
        )
    ]
    output_dir = tmp_path_factory.mktemp("wide")
    for part in range(4):
        write_tables(output_dir, payloads=payloads[part::4])
    return str(output_dir)


@pytest.fixture(params=["wide_fleet", "awkward_fleet", "sample_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_devices(spark, data_dir):
    query = "SELECT operator, received_at::DATE, id FROM defined WHERE operator IS NOT NULL AND id IS NOT NULL"
    active_devices = defaultdict(set)
    for operator, day, device in query_definition(data_dir, "decoded_messages", query):
        active_devices[operator, day].add(device)
    rows = estimates.approx_active_devices(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(active_devices)
    for operator, day, *counts in rows:
        for window_days, estimate in zip((1, 7, 30), counts, strict=True):
            exact_count = len(
                set().union(
                    *(
                        active_devices.get((operator, day - timedelta(lag)), ())
                        for lag in range(window_days)
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_delay_quantiles(spark, data_dir):
    query = """
        SELECT operator, date_trunc('week', received_at)::DATE,
               list_sort(list(date_diff('microsecond', time_stamp, received_at) / 1e6))
        FROM defined WHERE is_trusted GROUP BY ALL"""
    delays = {
        row[:2]: row[2] for row in query_definition(data_dir, "decoded_messages", query)
    }
    rows = estimates.approx_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.messages for row in rows} == {
        group: len(values) for group, values in delays.items()
    }
    for operator, week, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert (
                delays[operator, week][min_rank - 1] - 0.001
                <= estimate
                <= delays[operator, week][max_rank - 1] + 0.001
            )


def test_heavy_senders(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact_counts = connection.execute(
            "SELECT date_trunc('week', received_at)::DATE AS week, id, count(*), sum(count(*)) OVER (PARTITION BY week)"
            " FROM payloads WHERE id IS NOT NULL GROUP BY week, id"
        ).fetchall()
    heavy_hitters = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_senders(spark, data_dir).collect()
    }
    assert heavy_hitters
    for week, device, message_count, total in exact_counts:
        if (week, device) in heavy_hitters:
            assert message_count >= 0.005 * total
            assert heavy_hitters.pop((week, device)) == (
                pytest.approx(message_count, abs=0.005 * total),
                total,
            )
        else:
            assert message_count < 0.01 * total
    assert not heavy_hitters
