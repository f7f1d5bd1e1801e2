"""Tests for the ML jobs: accuracy on held-out data, and output shape on edge-case rows."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from larder.models import (
    conversion,
    embeddings,
    forecast,
    outliers,
    segments,
    suggestions,
    tagging,
)
from larder.plans.preferences_sql import ACTIVE_TAGS, TAGS_ON_RECIPES
from larder.plans.recipes_sql import VIEWED_RECIPES
from larder.plans.sessions_sql import DAILY_SESSION_REPORT, TIMELINE_FILTER, SEARCHES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query,
    collect_rows,
    query_sets_by_key,
)

KNOWN_CUSTOMER_TAGS = f"SELECT customer_id, tag FROM ({ACTIVE_TAGS}) JOIN customer_data USING (customer_id)"


def hold_out_items(item_sets: dict) -> dict:
    """Remove one random item in place from about 20% of the multi-item sets, and return those items by key."""
    rng = random.Random(3)
    held_out = {
        key: rng.choice(sorted(items))
        for key, items in item_sets.items()
        if len(items) > 1 and rng.random() < 0.2
    }
    for key, item in held_out.items():
        item_sets[key].remove(item)
    return held_out


def collect_ranked_lists(df) -> dict:
    """Collect the ranked items per key, asserting consecutive ranks and finite, non-increasing scores."""
    rows_by_key = defaultdict(list)
    for key, *row in sorted(collect_rows(df)):
        rows_by_key[key].append(row)
    for ranked in rows_by_key.values():
        ranks, items, scores = zip(*ranked)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {key: [row[1] for row in ranked] for key, ranked in rows_by_key.items()}


def assert_valid_suggestions(
    df, item_sets: dict, n: int, held_out: dict | None = None
) -> None:
    suggested = collect_ranked_lists(df)
    popularity = Counter(item for items in item_sets.values() for item in sorted(items))
    assert set(suggested) <= set(item_sets)
    for key, items in item_sets.items():
        suggested_items = suggested.get(key, [])
        assert len(suggested_items) == min(n, len(popularity) - len(items))
        assert all(item in popularity and item not in items for item in suggested_items)
    if held_out:
        popular_items = [item for item, _ in popularity.most_common()]
        baseline_hits = sum(
            item in [x for x in popular_items if x not in item_sets[key]][:n]
            for key, item in held_out.items()
        )
        assert (
            sum(item in suggested[key] for key, item in held_out.items())
            >= 1.5 * baseline_hits
        )


def build_view_log(views_by_session: dict) -> list[tuple]:
    return [
        (
            None,
            session_id,
            None,
            json.dumps({"event": "view_recipe", "recipe_id": recipe_id}),
        )
        for session_id, recipe_ids in views_by_session.items()
        for recipe_id in recipe_ids
    ]


def test_tag_suggestions_recover_held_out_tags(spark, medium_dir, tables):
    tag_sets = query_sets_by_key(medium_dir, KNOWN_CUSTOMER_TAGS)
    held_out = hold_out_items(tag_sets)
    tag_ids = {
        tag: tag_id
        for tag_id, tag in enumerate(sorted(set().union(*tag_sets.values())))
    }
    data_dir = tables(
        customer_data=[(key, None, None, None) for key in tag_sets],
        recipe_tags=[(tag_id, tag) for tag, tag_id in tag_ids.items()],
        customer_survey=[
            (key, tag_ids[tag], True) for key, tags in tag_sets.items() for tag in tags
        ],
    )
    assert_valid_suggestions(
        suggestions.preference_suggestions(spark, data_dir), tag_sets, 3, held_out
    )


def test_recipe_suggestions_recover_held_out_views(spark, medium_dir, tables):
    views_by_session = query_sets_by_key(medium_dir, VIEWED_RECIPES)
    held_out = hold_out_items(views_by_session)
    data_dir = tables(
        recipe=query(medium_dir, "SELECT * FROM recipe"),
        website_activity=build_view_log(views_by_session),
    )
    assert_valid_suggestions(
        suggestions.session_recipe_suggestions(spark, data_dir),
        views_by_session,
        5,
        held_out,
    )


def test_every_view_contributes_to_mixture_weights(spark):
    # Only the first three groups contain the single seed item. The fourth overlaps with them; the last is disjoint.
    views = [
        (group, item)
        for group, items in enumerate(["s", "sa", "sb", "bc", "xy"])
        for item in items
    ]
    members_df = spark.createDataFrame(views, "group int, item string")
    sizes_df = members_df.groupBy("group").count()
    popularity_df = members_df.groupBy("item").count()
    weights_df = suggestions.fit_mixture_model(
        members_df,
        sizes_df.toDF("group", "size"),
        popularity_df.toDF("item", "holders"),
        1,
    )
    assert_rows(weights_df.select("item", "weight"), collect_rows(popularity_df))


def test_suggestions_fill_top_n_up_to_available_items(spark, awkward_dir, tables):
    tag_sets = query_sets_by_key(awkward_dir, KNOWN_CUSTOMER_TAGS)
    assert_valid_suggestions(
        suggestions.preference_suggestions(spark, awkward_dir), tag_sets, 3
    )

    recipe_ids = [f"r{i}" for i in range(5000)]
    views_by_session = {
        "kiosk": set(recipe_ids[3:]),
        "a": {"r0"},
        "b": {"r1"},
        "c": {"r1", "r7"},
    }
    data_dir = tables(
        recipe=[(key, None, None) for key in recipe_ids],
        website_activity=build_view_log(views_by_session),
    )
    assert_valid_suggestions(
        suggestions.session_recipe_suggestions(spark, data_dir), views_by_session, 5
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_taste_segments(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tag_sets = query_sets_by_key(data_dir, KNOWN_CUSTOMER_TAGS)
    customers, counts, labels, distances = zip(
        *sorted(collect_rows(segments.customer_taste_segments(spark, data_dir)))
    )
    assert list(zip(customers, counts)) == [
        (key, len(tags)) for key, tags in tag_sets.items()
    ]
    assert set(labels) <= set(range(8))

    vocabulary = sorted(set().union(*tag_sets.values()))
    vectors = np.array(
        [
            [(tag in tags) / len(tags) ** 0.5 for tag in vocabulary]
            for tags in tag_sets.values()
        ]
    )
    centroid_distances = {
        label: ((vectors - vectors[np.equal(labels, label)].mean(0)) ** 2).sum(1)
        for label in set(labels)
    }
    assert distances == pytest.approx(
        [centroid_distances[label][row] for row, label in enumerate(labels)], abs=1e-9
    )
    assert (
        np.mean(
            np.min(list(centroid_distances.values()), axis=0)
            >= np.array(distances) - 1e-9
        )
        >= 0.95
    )
    assert sum(distances) <= 0.96 * ((vectors - vectors.mean(0)) ** 2).sum()


def test_customers_with_identical_tags_share_a_segment(spark, tables):
    data_dir = tables(
        customer_data=[(1, None, None, None), (2, None, None, None)],
        recipe_tags=[(1, "fig")],
        customer_survey=[(1, 1, True), (2, 1, True)],
    )
    assert_rows(
        segments.customer_taste_segments(spark, data_dir),
        [(1, 1, 0, 0.0), (2, 1, 0, 0.0)],
    )


def test_tag_prediction_recovers_held_out_tags(spark, medium_dir, tables):
    rng = random.Random(3)
    tags = query_sets_by_key(medium_dir, TAGS_ON_RECIPES)
    recipes = query(medium_dir, "SELECT * FROM recipe ORDER BY recipe_id")
    held_out = {
        key
        for key, name, _ in recipes
        if name is not None and key in tags and rng.random() < 0.2
    }
    recipes = [
        (key, name, [] if key in held_out else tag_list)
        for key, name, tag_list in recipes
    ]
    recipes += [
        ("shout", "  KALE STEW ", None),
        ("plain", "kale stew", None),
        ("blank", "", None),
    ]
    result_df = tagging.recipe_tag_prediction(spark, tables(recipe=recipes))
    predicted = collect_ranked_lists(result_df)
    assert {key: len(tag_list) for key, tag_list in predicted.items()} == {
        r[0]: 3 for r in recipes if r[1] is not None
    }
    assert (
        predicted["shout"] == predicted["plain"]
        and result_df.filter("score < 0 OR score > 1").isEmpty()
    )

    train_tag_counts = Counter(
        tag for key in tags.keys() - held_out for tag in tags[key]
    )
    popular_tags = {tag for tag, _ in train_tag_counts.most_common(3)}
    hits = sum(len(tags[key].intersection(predicted[key])) for key in held_out)
    assert hits >= 1.5 * sum(len(tags[key] & popular_tags) for key in held_out)


def split_searches(data_dir):
    ((max_date,),) = query(
        data_dir,
        f"SELECT max(event_timestamp)::DATE FROM website_activity WHERE {TIMELINE_FILTER}",
    )
    searches = query(
        data_dir,
        f"SELECT session_id, event_id, event_timestamp, converted FROM ({SEARCHES})",
    )
    test_rows = [row for row in searches if (max_date - row[2].date()).days < 14]
    return [row for row in searches if (max_date - row[2].date()).days >= 14], test_rows


def test_conversion_model_beats_base_rate_without_label_leakage(
    spark, medium_dir, tables
):
    train_rows, test_rows = split_searches(medium_dir)
    predictions = collect_rows(conversion.search_conversion_model(spark, medium_dir))
    assert_rows([row[:4] for row in predictions], test_rows)
    base_rate = np.mean([row[3] for row in train_rows])
    assert sum((row[4] - row[3]) ** 2 for row in predictions) <= 0.98 * sum(
        (base_rate - row[3]) ** 2 for row in predictions
    )

    cutoff = min(row[2] for row in test_rows) + timedelta(days=2)
    events = query(medium_dir, "SELECT * FROM website_activity")
    events = [
        row
        for row in events
        if not (row[2] and row[2] > cutoff and '"event":"view_recipe"' in str(row[3]))
    ]
    masked_predictions = collect_rows(
        conversion.search_conversion_model(spark, tables(website_activity=events))
    )
    assert {row[:3]: row[4] for row in masked_predictions} == pytest.approx(
        {row[:3]: row[4] for row in predictions}, abs=1e-4
    )


def test_conversion_model_handles_edge_cases_and_empty_training_set(
    spark, awkward_dir, tables
):
    predictions = collect_rows(conversion.search_conversion_model(spark, awkward_dir))
    assert_rows([row[:4] for row in predictions], split_searches(awkward_dir)[1])
    assert all(0 <= row[4] <= 1 for row in predictions)
    single_search_dir = tables(
        website_activity=[(1, "s", datetime(2024, 1, 1), '{"event":"search"}')]
    )
    assert_rows(
        conversion.search_conversion_model(spark, single_search_dir),
        [("s", 1, datetime(2024, 1, 1), False, 0.5)],
    )


def test_forecast_beats_mean_baseline(spark, medium_dir):
    sql = f"""SELECT date_trunc('hour', min(event_timestamp)) FROM website_activity
              WHERE {TIMELINE_FILTER} GROUP BY session_id"""
    hourly_starts = Counter(row[0] for row in query(medium_dir, sql))
    test_hours = [
        max(hourly_starts).replace(hour=0) + timedelta(days=-6, hours=hour)
        for hour in range(168)
    ]
    predictions = sorted(
        collect_rows(forecast.hourly_session_forecast(spark, medium_dir))
    )
    assert [row[:2] for row in predictions] == [
        (hour, hourly_starts[hour]) for hour in test_hours
    ]
    baseline = sum(n for hour, n in hourly_starts.items() if hour < test_hours[0]) / (
        (test_hours[0] - min(hourly_starts)) / timedelta(hours=1)
    )
    assert sum(abs(row[2] - row[1]) for row in predictions) <= 0.85 * sum(
        abs(baseline - row[1]) for row in predictions
    )


@pytest.mark.parametrize("earlier_days", [0, 3, 21])
def test_forecast_trains_only_on_earlier_weeks(spark, tables, earlier_days):
    noon = datetime(2024, 3, 11, 12)
    events = [
        (1, f"old {day}", noon - timedelta(days=day), None)
        for day in range(1, earlier_days + 1)
    ]
    events += [
        (1, f"new {i}", noon + timedelta(days=6, hours=3), None) for i in range(50)
    ]
    predictions = collect_rows(
        forecast.hourly_session_forecast(spark, tables(website_activity=events))
    )
    assert len(predictions) == 168 and sum(row[1] for row in predictions) == 50
    assert [row[2] for row in predictions] == pytest.approx(
        [float(earlier_days > 0 and row[0].hour == 12) for row in predictions]
    )


def test_embeddings_rank_related_recipes_above_random_pairs(spark, medium_dir, tables):
    rng = random.Random(3)
    tags = query_sets_by_key(medium_dir, TAGS_ON_RECIPES)
    views = query_sets_by_key(medium_dir, VIEWED_RECIPES)
    held_out = [
        sorted(views.pop(key))
        for key in list(views)
        if len(views[key]) > 1 and rng.random() < 0.2
    ]
    recipes = [
        *query(medium_dir, "SELECT * FROM recipe"),
        ("lonely", None, ["only mine", None]),
    ]
    data_dir = tables(recipe=recipes, website_activity=build_view_log(views))
    vectors = {
        key: np.array(vector)
        for key, vector in collect_rows(embeddings.recipe_embeddings(spark, data_dir))
    }
    assert len(vectors) == len(recipes) and not vectors["lonely"].any()
    assert [np.linalg.norm(vectors[key]) for key in tags] == pytest.approx(
        [1] * len(tags)
    )

    def estimate_auc(positive_pairs):
        ids = sorted(tags)
        return np.mean(
            [
                vectors[a] @ vectors[b] > vectors[a] @ vectors[rng.choice(ids)]
                for a, b in positive_pairs * 5
            ]
        )

    similar_pairs = [
        (a, b)
        for a in tags
        for b in tags
        if a < b and len(tags[a] & tags[b]) >= 0.7 * len(tags[a] | tags[b])
    ]
    assert estimate_auc(similar_pairs) > 0.95
    assert estimate_auc([rng.sample(viewed, 2) for viewed in held_out]) > 0.65


def test_crawlers_and_kiosks_are_flagged_and_excluded_from_report(spark, tables):
    rng = random.Random(3)
    start = datetime(2024, 3, 1)
    view_payload = '{"event":"view_recipe","recipe_id":"r1"}'

    def build_session(session_id, gaps):
        session_start = start + timedelta(hours=rng.uniform(0, 48))
        return [
            (n, session_id, session_start + timedelta(seconds=offset), view_payload)
            for n, offset in enumerate(np.cumsum(gaps))
        ]

    human_events = [(1, "timeless", None, None)]
    for i in range(300):
        human_events += build_session(
            f"person {i}",
            [rng.expovariate(1 / 40) for _ in range(rng.randrange(1, 20))],
        )
    automated_events = (
        build_session("crawler", [0.3] * 90)
        + build_session("kiosk", [3000.0] * 60)
        + build_session(None, [1.0] * 5)
    )
    recipes = [("r1", "one", [])]
    data_dir = tables(website_activity=human_events + automated_events, recipe=recipes)

    scored = outliers.unusual_sessions(spark, data_dir).collect()
    assert len(scored) == 303
    reasons = {row.session_id: row.reason for row in scored if row.is_unusual}
    assert reasons == {"crawler": "fast_pace", "kiosk": "always_on"}
    human_only_dir = tables(website_activity=human_events, recipe=recipes)
    assert_matches_sql(
        outliers.daily_human_session_report(spark, data_dir),
        human_only_dir,
        DAILY_SESSION_REPORT,
    )
