"""Compare the planning and graph jobs with brute-force results on the edge-case tables."""

import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from larder.plans import network, recipes
from larder.plans.geocoding_sql import CITY_DEDUP, ELIGIBLE_CUSTOMERS
from larder.plans.preferences_sql import TAGS_ON_RECIPES
from larder.plans.sessions_sql import TIMELINE
from larder.plans.suppliers_sql import NEAREST_SUPPLIER, SUPPLIER_POINTS
from tests import brute_force
from tests.support import assert_rows, query, collect_rows, query_sets_by_key


def query_owner_points(data_dir, owner_columns, sql):
    """Return distinct (owner key, (lon, lat)) pairs with non-null keys and finite coordinates."""
    rows = query(
        data_dir,
        f"SELECT DISTINCT {owner_columns}, long, lat FROM ({sql}) WHERE isfinite(lat + long)",
    )
    return [
        (row[0] if len(row) == 3 else row[:-2], row[-2:])
        for row in rows
        if None not in row
    ]


def test_delivery_zones(spark, awkward_dir):
    points = query_owner_points(awkward_dir, "state, city", ELIGIBLE_CUSTOMERS)
    edges = [
        pair
        for pair, km in brute_force.min_distances(points, points).items()
        if km <= 15
    ]
    zone_by_city = brute_force.components(edges)
    customers_by_zone = defaultdict(set)
    for (state, city, customer_id), _ in query_owner_points(
        awkward_dir, "state, city, customer_id", ELIGIBLE_CUSTOMERS
    ):
        customers_by_zone[zone_by_city[state, city]].add(customer_id)
    city_counts = Counter(zone_by_city.values())
    assert max(city_counts.values()) > 2 and zone_by_city["AK", "Westedge"] == (
        "AK",
        "Eastedge",
    )
    expected = [
        (*city_key[::-1], *zone[::-1], city_counts[zone], len(customers_by_zone[zone]))
        for city_key, zone in zone_by_city.items()
    ]
    assert_rows(network.delivery_zones(spark, awkward_dir), expected)


@pytest.mark.parametrize("radius_km", [100, 3000])
def test_new_supplier_sites(spark, awkward_dir, radius_km):
    customer_points = query_owner_points(awkward_dir, "customer_id", ELIGIBLE_CUSTOMERS)

    def compute_coverage(sites):
        customers_by_site = defaultdict(set)
        for (customer_id, site), km in brute_force.min_distances(
            customer_points, sites
        ).items():
            if km <= radius_km:
                customers_by_site[site].add(customer_id)
        return customers_by_site

    existing_coverage = compute_coverage(
        query_owner_points(awkward_dir, "supplier_id", SUPPLIER_POINTS)
    )
    uncovered = {customer_id for customer_id, _ in customer_points}.difference(
        *existing_coverage.values()
    )
    candidates = compute_coverage(
        query_owner_points(awkward_dir, "state, city", CITY_DEDUP)
    )
    expected = []
    while uncovered and len(expected) < 10:
        state, city = min(
            candidates,
            key=lambda city_key: (-len(candidates[city_key] & uncovered), city_key),
        )
        newly_covered = candidates[state, city] & uncovered
        uncovered -= newly_covered
        expected.append(
            (len(expected) + 1, city, state, len(newly_covered), len(uncovered))
        )
    assert_rows(
        network.new_supplier_sites(spark, awkward_dir, radius_km=radius_km), expected
    )


def test_capacity_supplier_assignment(spark, awkward_dir):
    customer_points = query_owner_points(awkward_dir, "customer_id", ELIGIBLE_CUSTOMERS)
    sites = query_owner_points(awkward_dir, "supplier_id", SUPPLIER_POINTS)
    capacity = -(-2 * len(dict(customer_points)) // len(dict(sites)))
    expected = brute_force.greedy_assignment(
        brute_force.min_distances(customer_points, sites), capacity
    )
    assert_rows(network.capacity_supplier_assignment(spark, awkward_dir), expected)


def test_territory_best_sites(spark, awkward_dir):
    customer_points = query_owner_points(awkward_dir, "customer_id", ELIGIBLE_CUSTOMERS)
    southernmost = dict(
        sorted(customer_points, key=lambda entry: entry[1][::-1], reverse=True)
    )
    territories = defaultdict(list)
    assignments_sql = f"SELECT customer_id, supplier_id FROM ({NEAREST_SUPPLIER}) WHERE distance_km IS NOT NULL"
    for customer_id, supplier_id in query(awkward_dir, assignments_sql):
        territories[supplier_id].append(southernmost[customer_id])

    actual = network.territory_best_sites(spark, awkward_dir).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(key, len(points)) for key, points in territories.items()],
    )
    for row in actual:
        points = territories[row.supplier_id]
        mean_distances = [
            statistics.mean(
                brute_force.great_circle_km(candidate, point) for point in points
            )
            for candidate in [(row.best_long, row.best_lat), *points]
        ]
        assert row.mean_km == pytest.approx(mean_distances[0], abs=1e-6)
        assert row.mean_km <= 1.002 * min(mean_distances) + 0.005


def test_recipe_view_rank(spark, awkward_dir):
    views = query(
        awkward_dir,
        f"""SELECT session_id, recipe_id FROM ({TIMELINE}) JOIN recipe USING (recipe_id)
            WHERE event_type = 'view_recipe' ORDER BY session_id, step""",
    )
    weights = Counter(
        (a[1], b[1]) for a, b in pairwise(views) if a[0] == b[0] and a[1] != b[1]
    )
    nodes = [row[0] for row in query(awkward_dir, "SELECT recipe_id FROM recipe")]
    assert_rows(
        recipes.recipe_view_rank(spark, awkward_dir),
        brute_force.page_rank(nodes, weights, 20).items(),
    )


def test_similar_recipes(spark, medium_dir):
    tags = query_sets_by_key(medium_dir, TAGS_ON_RECIPES)

    def jaccard(a, b):
        return len(tags[a] & tags[b]) / len(tags[a] | tags[b])

    actual = collect_rows(recipes.similar_recipes(spark, medium_dir))
    expected_ids = [
        a for a in tags if any(a != b and jaccard(a, b) >= 0.8 for b in tags)
    ]
    assert sorted(row[0] for row in actual) == sorted(expected_ids)
    assert all(a != b and score == jaccard(a, b) >= 0.8 for a, b, score in actual)
