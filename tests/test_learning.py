"""Tests for the ML models: holdout accuracy, data leakage and detection of injected anomalies."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, when

from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.learning import failures, imputation, moves, traffic, zones
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    query_definition,
    collect_rows,
)
from tests.support.fleets import (
    at,
    detail,
    create_df,
    payload,
    sensor,
    thing,
    write_tables,
)

CUTOFF = datetime(2025, 4, 1)


@pytest.fixture(params=["awkward_fleet", "sample_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_every_reporting_device_gets_a_risk_score(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        expected = conn.execute(
            """SELECT DISTINCT id, EXISTS (SELECT 1 FROM thing_updates u WHERE u.id = p.id AND status = 'Out of order'
                                           AND changed_at >= '2025-04-01' AND changed_at < '2025-05-01')
               FROM payloads p WHERE id IS NOT NULL AND received_at >= '2025-03-25' AND received_at < '2025-04-01'"""
        ).fetchall()
    rows = failures.failure_prediction(spark, data_dir).collect()
    assert_same_rows([(row.prod_name, row.failed) for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_score_predicts_failures_without_post_cutoff_leakage(spark, sample_fleet):
    fleet = FleetTables(spark, sample_fleet)
    cutoff = lit(str(CUTOFF)).cast("timestamp_ntz")
    rows = failures.failure_prediction(spark, sample_fleet).collect()
    failed_risks, healthy_risks = (
        np.array([row.risk for row in rows if row.failed == outcome])
        for outcome in (True, False)
    )
    assert (failed_risks[:, None] > healthy_risks).mean() >= 0.75
    assert 0.5 <= sum(row.risk for row in rows) / len(failed_risks) <= 2
    pre_cutoff_df = fleet.messages.where(col("received_at") < cutoff).repartition(3)
    risks_df = failures.predict_failure_risks(
        pre_cutoff_df, fleet.updates.where(col("changed_at") < cutoff), CUTOFF.date()
    )
    assert dict(risks_df.select("prod_name", "risk").collect()) == pytest.approx(
        {r[0]: r.risk for r in rows}, abs=1e-5
    )


def version_labels(data_dir: str) -> list[tuple]:
    query = """
        SELECT prod_name, if(version IS NULL, 'unknown', if(day(production_day) % 5 = 0, 'test', 'training')), version
        FROM defined SEMI JOIN payloads ON id = prod_name"""
    return query_definition(data_dir, "current_devices", query)


def operator_labels(data_dir: str) -> list[tuple]:
    operators_query = "SELECT id, operator FROM defined WHERE operator IS NOT NULL GROUP BY ALL ORDER BY count(*), operator DESC"
    top_operators = dict(
        query_definition(data_dir, "decoded_messages", operators_query)
    )
    located_query = "SELECT prod_name, day(production_day) % 5 = 0 FROM defined WHERE latitude IS NOT NULL"
    return [
        (
            name,
            (
                ("test" if is_holdout else "training")
                if name in top_operators
                else "unknown"
            ),
            top_operators.get(name),
        )
        for name, is_holdout in query_definition(
            data_dir, "current_devices", located_query
        )
    ]


@pytest.mark.parametrize(
    ("job", "labels_of", "margin"),
    [
        (imputation.version_imputation, version_labels, 0.15),
        (imputation.operator_from_position, operator_labels, 0.25),
    ],
)
def test_imputation_beats_majority_class_baseline(
    spark, data_dir, job, labels_of, margin
):
    labels = labels_of(data_dir)
    rows = collect_rows(job(spark, data_dir))
    training_counts = Counter(label for _, role, label in labels if role == "training")
    assert_same_rows(
        [row[:3] for row in rows], [row for row in labels if row[1] != "training"]
    )
    assert {predicted for *_, predicted in rows} <= training_counts.keys()
    holdout = [
        (label, predicted) for _, role, label, predicted in rows if role == "test"
    ]
    if len(holdout) >= 50:
        ((majority_label, _),) = training_counts.most_common(1)
        assert (
            np.mean(
                [
                    (label == predicted) - (label == majority_label)
                    for label, predicted in holdout
                ]
            )
            >= margin
        )


def test_holdout_labels_do_not_leak_into_models(spark, sample_fleet):
    fleet = FleetTables(spark, sample_fleet)
    is_holdout = dayofmonth("production_day") % 5 == 0
    corrupted_version = when(is_holdout & col("version").isNotNull(), "9.9").otherwise(
        col("version")
    )
    assert_same_rows(
        imputation.predict_versions(
            fleet.devices.withColumn("version", corrupted_version), fleet.messages
        ).drop("version"),
        imputation.predict_versions(fleet.devices, fleet.messages).drop("version"),
    )
    non_holdout_df = fleet.messages.join(
        fleet.devices.where(is_holdout), "prod_name", "left_anti"
    )
    assert_same_rows(
        imputation.predict_operators(fleet.devices, non_holdout_df).drop(
            "role", "operator"
        ),
        imputation.predict_operators(fleet.devices, fleet.messages).drop(
            "role", "operator"
        ),
    )


@pytest.mark.parametrize("teachers", [0, 1])
def test_imputation_with_zero_or_one_training_device(spark, tmp_path, teachers):
    things = [
        thing("pupil", lat=-40.0, lon=170.0),
        *[thing("teacher", "muvtx_021_", lat=45.0, lon=3.0)] * teachers,
    ]
    payloads = [
        payload(1, "S", "pupil", at()),
        payload(2, "S", "teacher", at(), "20810"),
    ]
    data_dir = write_tables(tmp_path, things=things, payloads=payloads)
    for job, label in (
        (imputation.version_imputation, "2.1"),
        (imputation.operator_from_position, "SFR"),
    ):
        assert collect_rows(job(spark, data_dir)) == [
            ("pupil", "unknown", None, label if teachers else None)
        ]


def unit_vectors(lat_lon_degrees) -> np.ndarray:
    lat, lon = np.radians(np.array(lat_lon_degrees, dtype=float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_zone_clustering_converges_and_is_deterministic(spark, configure, data_dir):
    query = "SELECT prod_name, [latitude, longitude] FROM defined WHERE latitude IS NOT NULL"
    positions = dict(query_definition(data_dir, "current_devices", query))
    rows = collect_rows(zones.service_zones(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(positions)
    points = unit_vectors([positions[row[0]] for row in rows])
    labels = np.array([row[1] for row in rows])
    assert set(labels) == set(range(min(12, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == zone].mean(axis=0) for zone in sorted(set(labels))]
    )
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    assert unit_vectors([row[2:] for row in rows]) == pytest.approx(
        unit_centroids[labels], abs=1e-9
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances.min(axis=1).sum()
        >= 0.99 * squared_distances[np.arange(len(rows)), labels].sum()
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(collect_rows(zones.service_zones(spark, data_dir))) == sorted(rows)


def test_zone_can_span_the_antimeridian(spark):
    rows = [
        ("east", 10.0, 179.9),
        ("west", 10.0, -179.9),
        ("far", 10.0, 20.0),
        ("lost", None, None),
    ]
    devices_df = create_df(
        spark, rows, "prod_name STRING, latitude DOUBLE, longitude DOUBLE"
    )
    assignments = {
        row.prod_name: row for row in zones.assign_zones(devices_df, 2).collect()
    }
    assert (
        assignments["east"].zone == assignments["west"].zone != assignments["far"].zone
    )
    assert abs(assignments["east"].centre_lon) == pytest.approx(180)


def test_forecast_is_comparable_to_naive_baseline_without_holdout_leakage(
    spark, data_dir
):
    query = """
        SELECT operator, today, today - received_at::DATE, count(*)
        FROM (SELECT *, max(received_at::DATE) OVER () AS today FROM defined)
        WHERE operator IS NOT NULL GROUP BY ALL"""
    daily_rows = query_definition(data_dir, "decoded_messages", query)
    today = daily_rows[0][1]
    counts = Counter({(operator, age): count for operator, _, age, count in daily_rows})
    operators = {operator for operator, age in counts if age >= 14}
    rows = traffic.traffic_forecast(spark, data_dir).collect()
    expected = [
        (operator, today - timedelta(age), counts[operator, age])
        for operator in operators
        for age in range(14)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)
    last_week_means = {
        operator: sum(counts[operator, age] for age in range(14, 21)) / 7
        for operator in operators
    }
    naive_error = sum(abs(last_week_means[row.operator] - row.messages) for row in rows)
    assert sum(abs(row.forecast - row.messages) for row in rows) <= 1.5 * naive_error
    is_training = col("received_at").cast("date") <= today - timedelta(14)
    masked_df = FleetTables(spark, data_dir).messages.withColumn(
        "qnwinfo", when(is_training, col("qnwinfo"))
    )
    assert_same_rows(
        traffic.forecast_messages(masked_df, 14),
        [(*row[:2], 0, row.forecast) for row in rows],
    )


@pytest.fixture(scope="module")
def planted_fleet(spark, tmp_path_factory) -> str:
    """Write a fleet with tidal and weather variation, including devices named after their injected anomaly.

    Level shifts, spikes and SIM changes start on day 40.
    """
    rng = random.Random(0)
    names = [
        *(f"plain{n}" for n in range(40)),
        "chatty",
        "delayed",
        "flapping",
        "new_sim",
        "spiked",
        "moved",
        "sunk",
    ]
    payloads = []
    for name in names:
        level = rng.uniform(1, 3)
        phase = rng.uniform(0, 6)
        for day in np.arange(0, 80, 0.05 if name == "chatty" else 0.5):
            anomaly = name if day >= 40 else None
            height = level * (1 + 0.3 * math.sin(day / 4 + phase)) * rng.gauss(1, 0.01)
            height *= {"moved": 2, "sunk": 0.3}.get(anomaly, 1)
            is_roaming = anomaly in ("moved", "new_sim") or (
                name == "flapping" and rng.random() < 0.5
            )
            readings = {
                "received_at": at(
                    day, seconds=rng.uniform(1, 9) * (5000 if name == "delayed" else 1)
                ),
                "hauteur": 65.535 if anomaly == "spiked" and day < 42 else height,
                "temperature": day / 8 + rng.gauss(0, 1.5) + 6 * (anomaly == "moved"),
                "battery": 4.2 - day / 500,
            }
            payloads.append(
                payload(
                    len(payloads),
                    name,
                    name,
                    at(day),
                    "20810" if is_roaming else "20801",
                    **readings,
                )
            )
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        things=[thing(name, "muvtx_021_") for name in names],
        sensors=[sensor(name, name) for name in names],
        sensor_details=[detail(name, name) for name in names],
        payloads=payloads,
    )


def test_only_injected_moves_are_flagged(spark, planted_fleet):
    suspected_df = (
        moves.undeclared_moves(spark, planted_fleet)
        .where("suspected")
        .select("prod_name", "shift_day")
    )
    assert_same_rows(suspected_df, [("moved", at(40).date()), ("sunk", at(40).date())])


def test_move_detection_has_low_false_positive_rate(spark, data_dir):
    rows = moves.undeclared_moves(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], FleetTables(spark, data_dir).pairs)
    scored_rows = [row for row in rows if row.status != "too_little_history"]
    assert scored_rows and all(0 <= row.score < math.inf for row in scored_rows)
    assert sum(row.suspected for row in rows) <= max(1, 0.01 * len(scored_rows))


@pytest.fixture(scope="module", params=[6, 24, 48], ids="every {} hours".format)
def calm_fleet(request, spark, tmp_path_factory) -> str:
    """Write 80 days of stable water levels at a fixed reporting interval, with devices named after their anomaly."""
    rng, payloads = random.Random(0), []
    anomalous_names = [
        "flapping",
        "garbled_once",
        "moved_in_silence",
        "moved_lately",
        "exported",
        "new_sim",
        "newcomer",
    ]
    names = [*(f"plain{n}" for n in range(30)), *anomalous_names]
    for name in names:
        for index, day in enumerate(np.arange(0, 80, request.param / 24)):
            if (name == "moved_in_silence" and 33 <= day < 40) or (
                name == "newcomer" and day < 76
            ):
                continue
            is_moved = day >= {"moved_in_silence": 40, "moved_lately": 72}.get(
                name, math.inf
            )
            code = (
                {"exported": "26201", "new_sim": "20810"}.get(name)
                if day >= 40
                else None
            )
            code = "20810" if name == "flapping" and index % 2 else code or "20801"
            temperature = (
                math.inf if name == "garbled_once" and index == 9 else rng.gauss(10, 1)
            )
            readings = {
                "hauteur": (1 + is_moved) * rng.gauss(2, 0.02),
                "temperature": temperature,
            }
            payloads.append(
                payload(len(payloads), name, name, at(day), code, **readings)
            )
    return write_tables(
        tmp_path_factory.mktemp("calm"),
        things=[thing(name, "muvtx_021_") for name in names],
        sensors=[sensor(name, name) for name in names],
        sensor_details=[detail(name, name) for name in names],
        payloads=payloads,
    )


def test_detects_moves_after_reporting_gap_near_series_end_and_across_countries(
    spark, calm_fleet
):
    non_steady_df = moves.undeclared_moves(spark, calm_fleet).where(
        "status != 'steady'"
    )
    expected = [
        ("moved_in_silence", "suspected", at(40).date()),
        ("moved_lately", "suspected", at(72).date()),
        ("exported", "suspected", at(40).date()),
        ("newcomer", "too_little_history", None),
    ]
    assert_same_rows(non_steady_df.select("prod_name", "status", "shift_day"), expected)
