"""Verify the distance bounds of round-trip routes by brute force."""

import math
import random
from itertools import combinations, groupby, pairwise

import pytest

from larder.operators.reshape import create_small_df
from larder.operators.tours import plan_round_trips
from larder.plans.network import delivery_routes
from larder.plans.suppliers_sql import NEAREST_SUPPLIER
from tests.brute_force import great_circle_km
from tests.support import assert_rows, query, collect_rows

POINT_TYPE = "struct<lon: double, lat: double>"
KM_PER_DEGREE = math.radians(6371.0088)


def spanning_tree_km(points: list[tuple]) -> float:
    distances, total_km = {
        point: great_circle_km(points[0], point) for point in points
    }, 0.0
    while distances:
        nearest = min(distances, key=distances.get)
        total_km += distances.pop(nearest)
        distances = {
            point: min(distance, great_circle_km(nearest, point))
            for point, distance in distances.items()
        }
    return total_km


def test_trips_are_within_mst_bound_2_optimal_and_independent_of_row_order(spark):
    rng = random.Random(0)
    trips = {
        "scattered": [(rng.uniform(-90, -85), rng.uniform(38, 43)) for _ in range(300)],
        "grid": [(float(lon), float(lat)) for lon in range(9) for lat in range(9)],
        "date line": [
            (rng.choice([-1, 1]) * rng.uniform(178, 180), rng.uniform(50, 53))
            for _ in range(40)
        ],
        "globe": [(0.0, 90.0), (0.0, -90.0), (0.0, 0.0), (180.0, 0.0), (-180.0, 0.0)],
        "at the depot": [(1.0, 2.0)],
    }
    rows = [
        (name, points[0], point) for name, points in trips.items() for point in points
    ]
    schema = f"trip string, depot {POINT_TYPE}, point {POINT_TYPE}"
    planned_stops = (
        plan_round_trips(create_small_df(spark, schema, rows), "trip")
        .orderBy("trip", "position")
        .collect()
    )
    assert_rows(
        plan_round_trips(create_small_df(spark, schema, rows[::-1]), "trip"),
        planned_stops,
    )

    for name, stops in groupby(planned_stops, lambda stop: stop.trip):
        stops, points = list(stops), trips.pop(name)
        assert [stop.position for stop in stops] == list(range(1, len(points) + 1))
        path = [points[0], *[tuple(stop.point) for stop in stops], points[0]]
        legs_km = [great_circle_km(*leg) for leg in pairwise(path)]
        assert sorted(path[1:-1]) == sorted(points)
        assert [stop.leg_km for stop in stops] == pytest.approx(legs_km[:-1], abs=1e-6)
        assert [stop.trip_km for stop in stops] == pytest.approx(
            [sum(legs_km)] * len(stops), abs=1e-6
        )
        assert sum(legs_km) <= 2 * spanning_tree_km(points) + 1e-6
        for i, j in combinations(range(len(legs_km)), 2):
            swapped_km = great_circle_km(path[i], path[j]) + great_circle_km(
                path[i + 1], path[j + 1]
            )
            assert legs_km[i] + legs_km[j] - swapped_km < 1e-5
    assert not trips


def test_delivery_routes_match_hand_computed_example_on_equator(spark, tables):
    city_longitudes = {
        "DEPOT": 0.0,
        " DEPOT": 1.0,
        "EAST": 2.0,
        "WEST": -2.0,
        "FAR": 3.0,
        "OTHER": 50.0,
    }
    addresses = [
        (1, "East"),
        (1, "West"),
        (2, "West"),
        (2, "West"),
        (3, "Far"),
        (3, "East"),
        (4, "Other"),
        (5, "Lost"),
    ]
    data_dir = tables(
        us_cities=[
            *[(name, "OR", 0.0, lon, None) for name, lon in city_longitudes.items()],
            ("LOST", "OR", None, 1.0, None),
        ],
        supplier_info=[
            (1, "a", "Depot", "OR"),
            (2, "b", "Other", "OR"),
            (3, "idle", "Other", "OR"),
        ],
        customer_data=[(customer_id, None, None, None) for customer_id in range(1, 6)],
        customer_address=[
            (customer_id, city, "OR") for customer_id, city in [*addresses, (9, "Far")]
        ],
    )
    # Customer 1 has two addresses equidistant from the depot; the tie resolves to the western one.
    expected = [
        (1, 0.0, -2.0, 2, 8 * KM_PER_DEGREE),
        (1, 0.0, 2.0, 1, 8 * KM_PER_DEGREE),
        (2, 0.0, 50.0, 1, 0.0),
    ]
    assert_rows(delivery_routes(spark, data_dir).drop("position", "leg_km"), expected)
    assert delivery_routes(spark, tables()).isEmpty()


def test_each_assigned_customer_is_counted_at_one_stop(spark, awkward_dir):
    expected_sql = f"SELECT supplier_id, count(*) FROM ({NEAREST_SUPPLIER}) WHERE distance_km IS NOT NULL GROUP BY ALL"
    counts_df = (
        delivery_routes(spark, awkward_dir).groupBy("supplier_id").sum("customer_count")
    )
    assert_rows(collect_rows(counts_df), query(awkward_dir, expected_sql))
