"""Tests for event sequence jobs on a skewed synthetic log: a third of the rows share one session and timestamp."""

import json
import random
from datetime import datetime, timedelta
from functools import partial
from itertools import product

import pytest

from larder.operators.events import SAVE, SEARCH, VIEW, filter_orderable_events, is_type
from larder.operators.reshape import create_small_df
from larder.operators.sequences import Bursts, first_view_after, funnel_progress
from larder.plans.event_log import clean_events, read_bursts
from larder.streaming.events_sql import SEARCH_OUTCOMES
from tests.support import assert_matches_sql, assert_rows, write_tables
from tests.test_statements import check

REPEATED_TIMESTAMP = datetime(2024, 3, 10, 2, 32)


@pytest.fixture(scope="module")
def burst_dir(spark, tmp_path_factory):
    rng, log = random.Random(2), []
    for i in range(9000):
        event_type = rng.choice(["search", "search", "view_recipe", "save_recipe"])
        payload = json.dumps(
            {
                "event": event_type,
                "recipe_id": rng.choice("abc"),
                "search_term": rng.choice("xyz"),
            }
        )
        random_key = rng.choice(
            ["kiosk", *map(str, range(30))]
        ), REPEATED_TIMESTAMP + timedelta(seconds=rng.randint(-4000, 4000))
        log.append(
            (
                i if i % 100 else None,
                *(random_key if i % 3 else ("kiosk", REPEATED_TIMESTAMP)),
                payload,
            )
        )
    recipes = [(recipe_id, None, None) for recipe_id in "abc"]
    return write_tables(
        tmp_path_factory.mktemp("burst"), {"website_activity": log, "recipe": recipes}
    )


def test_no_slice_exceeds_five_percent_of_events(spark, burst_dir):
    sliced = read_bursts(spark, burst_dir).slice(clean_events(spark, burst_dir))
    assert (
        sliced.groupBy("session_id", "_slice").count().filter("count > 450").isEmpty()
    )


def test_results_are_independent_of_slice_boundaries(spark, burst_dir, check_together):
    job_names = [
        "event_transitions",
        "search_term_conversion",
        "recipe_engagement",
        "searches_before_view",
        "session_funnel",
    ]
    check_together({name: partial(check, spark, burst_dir, name) for name in job_names})


def test_searches_in_burst_match_first_subsequent_view(spark, burst_dir):
    events = filter_orderable_events(clean_events(spark, burst_dir))
    searches = events.filter(is_type(SEARCH)).selectExpr(
        "session_id", "event_id", "event_timestamp AS searched_at"
    )
    views = events.filter(is_type(VIEW)).withColumnRenamed(
        "event_timestamp", "viewed_at"
    )
    assert_matches_sql(
        first_view_after(searches.distinct(), views, 300), burst_dir, SEARCH_OUTCOMES
    )


def test_timestamp_ties_do_not_advance_funnel_when_every_event_is_a_slice_boundary(
    spark,
):
    events, boundaries, expected = [], [], []
    for offsets in product(range(3), repeat=4):
        search, *views, save = times = [
            REPEATED_TIMESTAMP + timedelta(microseconds=offset) for offset in offsets
        ]
        events += [
            (str(offsets), *event)
            for event in zip(times, range(4), (SEARCH, VIEW, VIEW, SAVE))
        ]
        boundaries.append(
            (
                str(offsets),
                [
                    {"at": ts, "id": event_id}
                    for ts, event_id in sorted(zip(times, range(4)))
                ],
            )
        )
        later_views = [view for view in views if view > search]
        expected.append(
            (
                str(offsets),
                min(times),
                True,
                bool(later_views),
                any(view < save for view in later_views),
            )
        )
    schema = "session_id string, event_timestamp timestamp_ntz, event_id long, event_type string"
    log = create_small_df(spark, schema, events)
    bounds_df = create_small_df(
        spark,
        "session_id string, cuts array<struct<at: timestamp_ntz, id: long>>",
        boundaries,
    )
    bursts = Bursts(
        Bursts(None)
        .slice(log)
        .select("session_id", "_slice")
        .distinct()
        .join(bounds_df, "session_id")
    )
    assert (
        bursts.slice(log)
        .filter("session_id = '(0, 1, 1, 2)'")
        .select("_slice")
        .distinct()
        .count()
        == 4
    )
    assert_rows(funnel_progress(log, bursts), expected)
