"""Compare the generic operators with brute-force results on random data with hot keys and ties."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, permutations
from math import comb
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, spark_partition_id

from larder.operators import allocation, cooccurrence, lookups, similar_sets, subsets
from larder.operators.allocation import assign_with_capacity
from larder.operators.cooccurrence import MAX_GIANTS, top_cooccurring_items
from larder.operators.extent import compute_geometric_medians, compute_max_spread
from larder.operators.graph import connected_components, page_rank
from larder.operators.lookups import lookup_join
from larder.operators.ranking import exact_median, with_running_total
from larder.operators.similar_sets import (
    find_most_similar_exact,
    find_similar_sets,
    sorted_neighbours,
)
from larder.operators.spatial import nearest_sites, sites_within
from larder.operators.spelling import find_fuzzy_matches
from larder.operators.summaries import distinct_sample, frequent_values
from larder.operators.tag_sets import greedy_cover
from larder.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import great_circle_km, rounded_km
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    executed_plan,
    collect_rows,
    settings,
)

POINT_TYPE = "struct<lon: double, lat: double>"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


def spy(module, name):
    """Return a context manager that wraps a module-level function and records its calls."""
    return mock.patch.object(module, name, wraps=getattr(module, name))


def scattered_points(rng, count):
    """Generate random points across the globe, in a dense cluster, near a pole and along the antimeridian."""
    samplers = [
        lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
        lambda: (rng.gauss(-87, 0.002), rng.gauss(41, 0.002)),
        lambda: (rng.uniform(-180, 180), rng.uniform(89, 90)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(179, 180), rng.uniform(50, 52)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, frame, rng, how):
    df = frame(
        [(rng.choice(["hot", "hot", "a", "b", "lost", None]), n) for n in range(300)],
        "k string, n int",
    )
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("a", 3), ("b", None), ("spare", 4), (None, 5)],
        "k string, v int",
    )
    with settings(spark, NO_BROADCAST):
        assert_rows(
            lookup_join(df, lookup_df, "k", how),
            collect_rows(df.join(lookup_df, "k", how)),
        )


@pytest.mark.parametrize(
    "columns", [["id", "k"], ["k"]], ids=["different rows", "exact copies"]
)
def test_salting_distributes_hot_key_across_partitions(spark, columns):
    df = (
        spark.range(4000, numPartitions=64)
        .withColumn("k", least(col("id"), lit(1)))
        .select(columns)
    )
    lookup_df = spark.range(3).toDF("k")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}):
        partition_counts = (
            lookup_join(df, lookup_df, "k")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 1200


def test_chained_salted_lookups_compute_their_input_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(500).mapInArrow(count_rows, "id long")
    with settings(spark, NO_BROADCAST):
        assert (
            lookup_join(
                lookup_join(df, spark.range(400), "id"), spark.range(300), "id"
            ).count()
            == 300
        )
    assert rows_computed.value == 500


def test_small_lookup_is_broadcast_without_shuffle(spark):
    joined_df = lookup_join(spark.range(1000), spark.range(3), "id")
    assert len(joined_df.collect()) == 3
    assert "BroadcastHashJoin" in executed_plan(
        joined_df
    ) and "hashpartitioning" not in executed_plan(joined_df)


def test_running_total(frame, rng):
    rows = [
        (rng.choice(["a", "a", "b", None]), step, rng.randrange(-3, 9))
        for step in range(200)
    ]
    expected = []
    for key in ("a", "b", None):
        group = [row for row in rows if row[0] == key]
        totals = list(accumulate(row[2] for row in group))
        expected += [
            (key, row[1], total, totals[-1]) for row, total in zip(group, totals)
        ]
    bucket = floor(col("step") / 7)
    result_df = with_running_total(
        frame(rows, "k string, step int, n int"), ["k"], bucket, ["step"], col("n")
    )
    assert_rows(result_df.select("k", "step", "running_total", "group_total"), expected)


def test_exact_median(frame, rng):
    groups = {
        size: [rng.randrange(-20, 40) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 101, 500)
    }
    df = frame(
        [(key, value) for key, values in groups.items() for value in values],
        "k int, v long",
    )
    assert_rows(
        exact_median(df, ["k"], "v", 8),
        [(k, float(statistics.median(v))) for k, v in groups.items()],
    )


@pytest.mark.parametrize("k, site_count", [(1, 60), (4, 60), (3, 2)])
def test_nearest_sites(frame, rng, k, site_count):
    points = [(rng.randrange(150), point) for point in scattered_points(rng, 250)]
    sites = [(rng.randrange(45), point) for point in scattered_points(rng, site_count)]
    sites += [(100 + i, sites[0][1]) for i in range(site_count // 10)]
    distances = brute_force.min_distances(points, sites)
    expected = []
    for home_id in {home_id for home_id, _ in points}:
        ranked = sorted(
            (km, site) for (key, site), km in distances.items() if key == home_id
        )
        expected += [
            (home_id, site, km, rank) for rank, (km, site) in enumerate(ranked[:k], 1)
        ]
    result_df = nearest_sites(
        frame(points, f"home int, point {POINT_TYPE}"),
        ["home"],
        frame(sites, f"site int, site_point {POINT_TYPE}"),
        "site",
        k,
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("radius_km", [0.2, 100, 9000])
def test_sites_within(frame, rng, radius_km):
    points = list(enumerate(scattered_points(rng, 150)))
    sites = list(enumerate(scattered_points(rng, 80)))
    expected = [
        (*pair, km)
        for pair, km in brute_force.min_distances(points, sites).items()
        if km <= radius_km
    ]
    result_df = sites_within(
        frame(points, f"p int, point {POINT_TYPE}"),
        frame(sites, f"s int, site_point {POINT_TYPE}"),
        radius_km,
    )
    assert_rows(result_df.select("p", "s", "distance_km"), expected)


def test_compute_max_spread(frame, rng):
    groups = {size: scattered_points(rng, size) for size in (1, 2, 3, 40)}
    groups[200] = [(rng.uniform(-100, -90), rng.uniform(30, 40)) for _ in range(200)]
    df = frame(
        [(key, point) for key, points in groups.items() for point in points * 2],
        f"k int, point {POINT_TYPE}",
    )
    expected = [
        (k, k, max(rounded_km(a, b) for a in group for b in group))
        for k, group in groups.items()
        if k > 1
    ]
    assert_rows(compute_max_spread(df, ["k"]), expected)


def test_geometric_medians_minimize_mean_distance(frame, rng):
    groups = {size: scattered_points(rng, size) for size in (1, 2, 3, 5, 30)}
    groups[4] = [(179.0, 0.0), (-179.0, 0.0), (180.0, 1.0), (180.0, -1.0)]
    groups[6] = [(10.0, 10.0)] * 4 + [(11.0, 10.0), (10.0, 11.0)]
    df = frame(
        [(key, point) for key, points in groups.items() for point in points],
        f"k int, point {POINT_TYPE}",
    )
    actual = compute_geometric_medians(df, "k").collect()
    assert {row.k: row.weight for row in actual} == {key: key for key in groups}
    grid = [(lon, lat) for lon in range(-180, 180, 6) for lat in range(-90, 91, 6)]
    for row in actual:
        mean_distances = [
            statistics.mean(
                great_circle_km(candidate, point) for point in groups[row.k]
            )
            for candidate in [(row.best_long, row.best_lat), *groups[row.k], *grid]
        ]
        assert row.mean_km == pytest.approx(mean_distances[0], abs=1e-6)
        assert row.mean_km <= 1.002 * min(mean_distances) + 0.005


@pytest.mark.parametrize("rows_per_task", [1000, 15])
def test_capacity_assignment_matches_greedy_reference(frame, rng, rows_per_task):
    cities = [(rng.uniform(-90, -80), rng.uniform(35, 45)) for _ in range(12)]
    points_by_customer = {
        key: [cities[0]] if rng.random() < 0.7 else sorted(rng.sample(cities, 2))
        for key in range(44)
    }
    sites = [(key, rng.choice(cities)) for key in range(11)] + [(3, cities[5])]
    points = [
        (key, point)
        for key, locations in points_by_customer.items()
        for point in locations
    ]
    result_df = assign_with_capacity(
        frame(
            list(points_by_customer.items()),
            f"customer_id long, points array<{POINT_TYPE}>",
        ),
        frame(sites, f"supplier_id long, site_point {POINT_TYPE}"),
        capacity=4,
        rows_per_task=rows_per_task,
    )
    assert_rows(
        result_df,
        brute_force.greedy_assignment(brute_force.min_distances(points, sites), 4),
    )


def test_capacity_assignment_shrinks_pending_customers_on_skewed_input(frame, rng):
    cities = [(rng.uniform(-90, -80), rng.uniform(35, 45)) for _ in range(200)]
    points = [
        (key, rng.choice(cities) if key % 3 else cities[0]) for key in range(1800)
    ]
    sites = list(enumerate(cities[1:61]))
    pending_counts = []

    def record_pending_count(pending_df, *args, original_apply=allocation._apply):
        pending_counts.append(pending_df.count())
        return original_apply(pending_df, *args)

    customers_df = frame(
        [(key, [point]) for key, point in points],
        f"customer_id long, points array<{POINT_TYPE}>",
    )
    with mock.patch.object(
        allocation, "_apply", record_pending_count
    ), mock.patch.object(allocation, "LIST_GROWTH", 4):
        result_df = assign_with_capacity(
            customers_df,
            frame(sites, f"supplier_id long, site_point {POINT_TYPE}"),
            60,
            100,
        )
    assert_rows(
        result_df,
        brute_force.greedy_assignment(brute_force.min_distances(points, sites), 60),
    )
    assert (
        pending_counts[0] == 1800
        and pending_counts[1] < 800
        and all(curr <= prev for prev, curr in pairwise(pending_counts))
    )


def test_capacity_assignment_raises_on_insufficient_capacity(frame):
    customers_df = frame(
        [(key, [(0.0, 0.0)]) for key in range(3)],
        f"customer_id long, points array<{POINT_TYPE}>",
    )
    with pytest.raises(ValueError, match="room"):
        assign_with_capacity(
            customers_df,
            frame([(1, (0.0, 0.0))], f"supplier_id long, site_point {POINT_TYPE}"),
            2,
        )


def test_connected_components(frame, rng):
    shuffled = rng.sample(range(300), 300)
    edges = list(zip(shuffled, shuffled[1:])) + [
        (node, node + 1) for node in range(1000, 1100)
    ]
    edges += [(2500, node) for node in range(2000, 2200)] + [
        (3000, 3000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(170)
    ]
    expected = [
        (node, component_id)
        for node, component_id in brute_force.components(edges).items()
        if node != component_id
    ]
    assert_rows(connected_components(frame(edges, "a long, b long")), expected)


@pytest.mark.parametrize("edge_count", [0, 60])
def test_page_rank(frame, rng, edge_count):
    nodes = [f"n{i}" for i in range(25)]
    weights = Counter(
        (rng.choice(nodes[:15]), rng.choice(nodes[5:20])) for _ in range(edge_count)
    )
    edges_df = frame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source string, target string, weight long",
    )
    scores_df = page_rank(
        frame([(node,) for node in nodes], "node string"), edges_df, 7, 0.85
    )
    assert_rows(scores_df, brute_force.page_rank(nodes, weights, 7).items())


def test_page_rank_salts_edges_once_across_iterations(spark, frame):
    nodes = list("abc")
    weights = Counter({("a", "b"): 2, ("a", "c"): 1, ("b", "a"): 1})
    edges_df = frame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source string, target string, weight long",
    )
    with settings(spark, NO_BROADCAST), spy(lookups, "_salt") as salt_spy:
        scores_df = page_rank(
            frame([(node,) for node in nodes], "node string"), edges_df, 6, 0.85
        )
        assert_rows(scores_df, brute_force.page_rank(nodes, weights, 6).items())
    assert sum("share" in call.args[0].columns for call in salt_spy.call_args_list) == 1


@pytest.mark.parametrize("large_groups", [0, 3, MAX_GIANTS + 10])
def test_top_cooccurring_items(frame, rng, large_groups):
    groups = [rng.sample(range(60), rng.randrange(1, 6)) for _ in range(40)]
    groups += [
        rng.sample(range(70), rng.choice([7, 8, 9, 20, 65]))
        for _ in range(large_groups)
    ]
    pair_counts = defaultdict(Counter)
    for group in groups:
        for item, other_item in permutations(group, 2):
            pair_counts[item][other_item] += 1
    expected = [
        (item, rank, other_item, counts[other_item])
        for item, counts in pair_counts.items()
        for rank, other_item in enumerate(
            sorted(counts, key=lambda x: (-counts[x], x))[:5], 1
        )
    ]
    members_df = frame(
        [(key, item) for key, group in enumerate(groups) for item in group],
        "group int, item int",
    )
    assert_rows(top_cooccurring_items(members_df, 5, tile_items=6), expected)


def test_top_cooccurring_items_avoids_pair_explosion_in_huge_groups(spark):
    members_df = spark.range(200_000).selectExpr("id % 2 AS group", "id div 2 AS item")
    result_df = top_cooccurring_items(members_df, 2).filter(col("item").isin(0, 99_999))
    assert_rows(
        result_df, [(0, 1, 1, 2), (0, 2, 2, 2), (99_999, 1, 0, 2), (99_999, 2, 1, 2)]
    )


@pytest.mark.parametrize("count", [30, 70])
def test_overlapping_large_groups_do_not_exceed_naive_pair_count(frame, rng, count):
    groups = [rng.sample(range(400), 80) for _ in range(count)]
    members = [
        (key, item)
        for key, group in enumerate([range(20_000), *groups])
        for item in group
    ]
    with spy(cooccurrence, "_count_pairs") as count_pairs_spy:
        result_df = top_cooccurring_items(
            frame(members, "group int, item int"), 1, tile_items=32
        )
    pairs_per_call = [
        cooccurrence._count_pairs(*call.args).agg(F.sum("shared")).first()[0]
        for call in count_pairs_spy.mock_calls
    ]
    assert sum(filter(None, pairs_per_call)) // 2 <= count * comb(80, 2)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    worst_first = sorted(pair_counts, key=lambda pair: (pair_counts[pair], -pair[1]))
    expected = {
        item: (item, 1, other_item, pair_counts[item, other_item] + 1)
        for item, other_item in worst_first
    }
    assert_rows(result_df.filter(col("item").isin(list(expected))), expected.values())


def test_count_subsets_avoids_partition_skew_from_hot_item(frame, rng):
    baskets = [
        sorted({*rng.sample("bcdefghijklm", 4), *["a"] * (i % 10)}) for i in range(3000)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 6)
        for subset in combinations(basket, size)
    )
    partition_fractions = []

    def record_partition_fractions(df):
        sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
        partition_fractions.extend(
            size / sum(sizes) for size in sizes if sum(sizes) > 200
        )
        return materialize(df)

    with mock.patch.object(subsets, "materialize", record_partition_fractions):
        result_df = subsets.count_subsets(
            frame(zip(baskets), "tags array<string>"),
            lambda df: df.filter("holders >= 50"),
        )
    assert_rows(
        result_df,
        [(list(subset), count) for subset, count in counts.items() if count >= 50],
    )
    assert max(partition_fractions) < 0.25


@pytest.mark.parametrize("shortlist", [2, 1000])
def test_greedy_cover(frame, rng, shortlist):
    demand = {f"t{i}": rng.randint(1, 4) for i in range(20)} | {"unserved": 9}
    items = [
        (key, rng.choices([*list(demand)[:-1], None, "unwanted"], k=3))
        for key in range(80)
    ]
    uncovered, expected = dict(demand), []
    while (
        best := min(
            (-sum(uncovered.get(tag, 0) for tag in set(tags)), key)
            for key, tags in items
        )
    )[0]:
        expected.append((best[1], -best[0]))
        uncovered = {
            tag: count
            for tag, count in uncovered.items()
            if tag not in items[best[1]][1]
        }
    assert (
        greedy_cover(
            frame([*items, (99, None)], "id int, tags array<string>"), demand, shortlist
        )
        == expected
    )


def test_candidate_pairs_are_bounded_for_many_large_sets_just_below_threshold(
    frame, rng
):
    vocabulary = [f"t{i:03}" for i in range(272)]
    base_sets = [
        sorted(rng.sample(vocabulary[:90], 82) + rng.sample(vocabulary[90:], 8))
        for _ in range(4000)
    ]
    near_duplicates = [
        sorted(rng.sample(tags, 86) + [f"own{key}"])
        for key, tags in enumerate(base_sets[:200])
    ]
    items_df = frame(
        list(enumerate(base_sets + near_duplicates)), "id int, tags array<string>"
    )
    assert sorted_neighbours(items_df, 32).count() <= 32 * 4200
    assert (
        find_similar_sets(items_df, 0.8).filter("id < 200 OR id >= 4000").count() == 400
    )


def test_find_similar_sets_iterates_until_recall_target_is_met(frame, rng):
    originals = [
        [f"t{tag}" for tag in rng.sample(range(5000), 10)] for _ in range(3000)
    ]
    tag_sets = [sorted(tags[:size]) for tags in originals for size in (10, 8)]
    with spy(similar_sets, "sorted_neighbours") as neighbours_spy:
        result_df = find_similar_sets(
            frame(list(enumerate(tag_sets)), "id int, tags array<string>"),
            0.8,
            1,
            audit_size=100,
        )
    rows = collect_rows(result_df)
    assert neighbours_spy.call_count > 1 and len({row[0] for row in rows}) == len(
        rows
    ) >= 0.95 * len(tag_sets)
    assert all(match_id == key ^ 1 and score == 0.8 for key, match_id, score in rows)


def test_similar_set_search_matches_brute_force(frame, rng):
    vocabulary = [f"t{i}" for i in range(200)]
    tag_sets = [set(), set()]
    for size in [1, 3, 4, 5, 8, 9, 10, 12, 15, 16, 18, 19, 20, 22, 40, 90] * 3:
        original = set(rng.sample(vocabulary, size))
        tag_sets.append(original)
        for _ in range(rng.randrange(3)):
            shared_tags = rng.sample(
                sorted(original), size - rng.randrange(size // 5 + 1)
            )
            tag_sets.append(
                {*shared_tags, *rng.sample(vocabulary, rng.randrange(size // 7 + 2))}
            )

    def jaccard(a, b):
        return len(tag_sets[a] & tag_sets[b]) / max(len(tag_sets[a] | tag_sets[b]), 1)

    items_df = frame(
        [(key, sorted(tags)) for key, tags in enumerate(tag_sets)],
        "id int, tags array<string>",
    )
    actual = collect_rows(find_similar_sets(items_df, 0.8))
    expected_ids = {
        a for a, b in permutations(range(len(tag_sets)), 2) if jaccard(a, b) >= 0.8
    }
    assert sorted(row[0] for row in actual) == sorted(expected_ids)
    assert all(a != b and score == jaccard(a, b) >= 0.8 for a, b, score in actual)

    best_matches = {
        a: min(set(range(len(tag_sets))) - {a}, key=lambda b: (-jaccard(a, b), b))
        for a in expected_ids
    }
    tagged_df = items_df.filter("size(tags) > 0")
    assert_rows(
        find_most_similar_exact(tagged_df, tagged_df, Fraction(4, 5)),
        [(a, b, jaccard(a, b)) for a, b in best_matches.items()],
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_find_fuzzy_matches(frame, rng, max_edits):
    def generate_names(count):
        return {
            (rng.choice("XY"), "".join(rng.choices("abé🍲", k=rng.randrange(1, 9))))
            for _ in range(count)
        }

    input_names = generate_names(120)
    reference_names = generate_names(150)
    pairs = [
        (s, a, b, brute_force.edit_distance(a, b))
        for s, a in input_names
        for other, b in reference_names
        if s == other
    ]
    result_df = find_fuzzy_matches(
        frame(list(input_names), "s string, a string"),
        frame(list(reference_names), "s string, b string"),
        "a",
        "b",
        ["s"],
        max_edits,
    )
    assert_rows(
        result_df.select("s", "a", "b", "edit_distance").distinct(),
        [p for p in pairs if p[3] <= max_edits],
    )


def test_distinct_sample_is_independent_of_partitioning(spark, frame):
    df = frame(
        [(None,), ("",)] * 5 + [(f"v{i % 300}",) for i in range(900)], "v string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        sample = collect_rows(distinct_sample(df, "v", 20))
        assert len(set(sample)) == 20
        assert_rows(distinct_sample(df.repartition(3), "v", 20), sample)
        assert_rows(distinct_sample(df, "v", 1000), set(collect_rows(df)))


def test_frequent_values_stay_within_error_bound(spark, frame, rng):
    values = [f"v{int(rng.paretovariate(0.4))}" for _ in range(8000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        df = frame(
            [(value,) for value in [*values, *[None] * 4000]], "v string"
        ).coalesce(2)
        estimates = dict(collect_rows(frequent_values(df, "v", 0.04)))
    counts = Counter(values)
    assert {value for value, count in counts.items() if count >= 320} <= set(estimates)
    assert all(
        240 <= estimate <= counts[value] <= estimate + 80
        for value, estimate in estimates.items()
    )
