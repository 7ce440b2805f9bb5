"""Test neighbour searches against a brute-force pairwise comparison."""

import numpy as np
import pytest

from sensorlake.operators.neighbours import (
    TILE_KEY,
    nearest_stations,
    neighbourhood_tiles,
    valid_station_positions,
)
from sensorlake.operators.spatial import neighbour_check, neighbour_correlation
from tests.builders import time_at, model, reading, table
from tests.comparison import assert_rows, collect_rows


def generate_scattered_stations():
    """Generate stations worldwide, in kilometre- and metre-scale clusters, near the antimeridian and at a pole."""
    rng = np.random.default_rng(2)
    coords = np.vstack(
        [
            rng.uniform([-90, -180], [90, 180], (150, 2)),
            rng.normal([5, -75], 0.3, (150, 2)),
            rng.normal([5, -75], 1e-5, (150, 2)),
            np.column_stack(
                [
                    rng.normal(0, 0.1, 30),
                    rng.choice([-1, 1], 30) * rng.uniform(179.9, 180, 30),
                ]
            ),
            np.column_stack([np.full(60, 90), np.arange(60)]),
        ]
    )
    return [
        (f"{index * 37 % 1000:03d}", "x", 1, lat, lon)
        for index, (lat, lon) in enumerate(coords.tolist())
    ]


def pairwise_distances(stations):
    lat, lon = np.radians([station[3:] for station in stations]).T
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    distances = (
        2 * 6371 * np.arcsin(np.sqrt(np.sin((lat - lat[:, None]) / 2) ** 2 + lon_term))
    )
    codes = [station[0] for station in stations]
    return {
        a: {b: km for b, km in zip(codes, row) if a != b}
        for a, row in zip(codes, distances.tolist())
    }


@pytest.mark.parametrize("size", [1, 3, 540])
def test_nearest_stations_match_brute_force(spark, any_scale, size):
    stations = generate_scattered_stations()[:size]
    expected = {
        (code, rank, neighbour): distances[neighbour]
        for code, distances in pairwise_distances(stations).items()
        for rank, neighbour in enumerate(
            sorted(distances, key=lambda other: (round(distances[other], 6), other))[
                :3
            ],
            1,
        )
    }
    actual = collect_rows(nearest_stations(table(spark, "estaciones", stations)))
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("radius_km", [0.001, 30, 3_000])
def test_radius_search_matches_brute_force(spark, at_scale, radius_km):
    stations = generate_scattered_stations()
    expected = [
        (a, b)
        for a, distances in pairwise_distances(stations).items()
        for b, km in distances.items()
        if km <= radius_km
    ]
    network = model(
        spark,
        [reading(time_at(), 1, station[0]) for station in stations],
        estaciones=stations,
    )
    actual = collect_rows(
        neighbour_correlation(network, radius_km, min_days=1, block=40).select(
            "estacion_a", "estacion_b"
        )
    )
    assert sorted(actual + [pair[::-1] for pair in actual]) == sorted(expected)


def test_dense_cluster_is_split_into_small_tiles(spark):
    tiles_df = neighbourhood_tiles(
        valid_station_positions(
            table(spark, "estaciones", generate_scattered_stations())
        ),
        30,
        10,
        10,
    )
    assert (
        max(row["count"] for row in tiles_df.groupBy(*TILE_KEY).count().collect()) < 45
    )


def test_neighbour_check_and_correlation_match_hand_computed_values(spark):
    means = {
        "A": [10, 20],
        "B": [10, 12],
        "C": [13, 9],
        "D": [8, 8],
        "E": [5],
        "FAR": [0, 50],
    }
    stations = [
        (code, "x", 1, 5 + (code == "FAR"), -75 + index / 100)
        for index, code in enumerate(means)
    ]
    rows = [
        reading(time_at(day), value, code)
        for code, values in means.items()
        for day, value in enumerate(values)
    ]
    network = model(spark, rows, estaciones=stations)
    checked_df = (
        neighbour_check(network, block=2)
        .filter("estacion_id IN ('A', 'E', 'FAR')")
        .drop("dia")
    )
    assert_rows(
        checked_df,
        [
            ("A", -5, 4, 0, -5, True),
            ("A", 5, 3, 0, 5, True),
            ("E", 0, 4, -0.5, 0.5, False),
        ],
    )
    pairs_df = (
        neighbour_correlation(network, min_days=2, block=2)
        .filter("estacion_a = 'A'")
        .drop("distancia_km")
    )
    assert_rows(
        pairs_df, [("A", "B", 2, 1, 4), ("A", "C", 2, -1, 4), ("A", "D", 2, None, 7)]
    )
