"""Test timezone lookup, nearest stations and site groups against brute-force results."""

import itertools
import math
import random

import pytest
from aeroclime.operators.components import connected_components
from aeroclime.operators.sites import assign_site_groups
from aeroclime.operators.zones import compute_offset_periods, with_timezone
from tests.builders import make_box, make_dataframe, make_ring, make_station
from tests.comparing import rows

CENTRES = [(47.0, 8.0), (89.95, 10.0), (-20.0, 179.98)]


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_points(rng, count, stddevs):
    def jitter_point(lat, lon, stddev):
        return (
            90 - abs(90 - lat - rng.gauss(0, stddev)),
            (lon + rng.gauss(0, stddev) + 180) % 360 - 180,
        )

    return [
        jitter_point(*rng.choice(CENTRES), rng.choice(stddevs)) for _ in range(count)
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def test_timezone_lookup_handles_boundaries_holes_concavities_and_malformed_rings(
    spark,
):
    shapes = [
        ("West", [make_box(0, 0, 10, 10), make_box(2, 2, 4, 4)]),
        ("East", [make_ring((10, 0), (20, 0), (20, 10), (15, 3), (10, 10))]),
        ("North", [make_box(0, 10, 10, 20), [], None]),
        ("Annex", [make_box(8, 8, 9, 9)]),
        ("Open", [make_ring((30, 30), (40, 30), (40, 40), (None, 40))]),
    ]
    polygons = [
        {"polygon_id": index, "tz_name": name, "rings": rings}
        for index, (name, rings) in enumerate(shapes)
    ]
    expected_zones = {
        (1, 1): "West",
        (3, 3): None,
        (4, 3): "West",
        (10, 1): "East",
        (5, 10): "North",
        (15, 3.1): None,
        (15, 3): "East",
        (15, 2.9): "East",
        (20, 1): None,
        (8.5, 8.5): "Annex",
        (-100, 35): "Open",
        (None, 1): None,
        (1, math.nan): None,
        (math.nan, 1): None,
    }
    stations_df = make_dataframe(
        spark,
        "station_catalog",
        [
            make_station(n, None, lat, lon)
            for n, (lon, lat) in enumerate(expected_zones)
        ],
    )
    result_df = with_timezone(
        stations_df, make_dataframe(spark, "zone_polygons", polygons)
    )
    assert [zone for _, zone in rows(result_df, "station_order", "timezone")] == list(
        expected_zones.values()
    )


def test_offset_periods_start_at_exact_transition_minute(spark):
    zones_df = spark.createDataFrame(
        [("America/St_Johns",), ("nowhere",)], "tz_name string"
    )
    assert rows(
        compute_offset_periods(zones_df, [2005]),
        "string(utc_start)",
        "utc_offset_h",
        "is_dst",
    ) == [
        ("2005-01-01 00:00:00", -3.5, False),
        ("2005-04-03 03:31:00", -2.5, True),
        ("2005-10-30 02:31:00", -3.5, False),
    ]


@pytest.mark.parametrize("capacity", [2, 1000])
def test_site_groups_include_transitively_connected_stations(spark, capacity):
    rng = random.Random(5)
    points = generate_points(rng, 400, [0.001, 0.1, 0.25])
    points += [(10 + 0.0449 * step, 20.0) for step in range(30)] + [
        (30 + 0.0450 * step, 20.0) for step in range(5)
    ]
    rng.shuffle(points)
    icao_codes = [
        rng.choice([None] * 40 + [""] * 40 + ["KAAA", "kaaa"]) for _ in points
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(points)), 2)
        if (icao_codes[a] and icao_codes[a] == icao_codes[b])
        or haversine_km(points[a], points[b]) <= 5
    ]
    site_by_station = label_connected_components(range(len(points)), edges)
    catalog_df = make_dataframe(
        spark,
        "station_catalog",
        [make_station(n, icao_codes[n], *point) for n, point in enumerate(points)],
    )
    actual = rows(assign_site_groups(catalog_df, capacity=capacity))
    assert actual == [
        (station_id, site_id, list(site_by_station.values()).count(site_id))
        for station_id, site_id in site_by_station.items()
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(500), 500)
    edges = [
        *itertools.pairwise(chain),
        *((999, spoke) for spoke in range(500, 700)),
        (1000, 1000),
    ]
    edges += [(rng.randrange(700, 990), rng.randrange(700, 990)) for _ in range(150)]
    expected = [
        (node, component_id)
        for node, component_id in label_connected_components(range(1001), edges).items()
        if node != component_id
    ]
    assert (
        rows(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")))
        == expected
    )
