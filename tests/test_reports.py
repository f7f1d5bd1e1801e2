"""Test the main reports against small, hand-computed examples. All customer data is synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from larder.operators.delivery import TERRITORY_DIR_SETTING
from larder.plans import campaign, event_log, geocoding, orders, sessions, suppliers
from tests.support import assert_rows, collect_rows, settings

ANN = (1, "Ann", "Lee", "ann@example.test")
BOB = (2, "Bob", None, None)


def place(city, state, lat, lon):
    return city, state, lat, lon, {"lon": lon, "lat": lat}


def event(event_type, recipe_id=None, **extra_fields):
    return json.dumps({"event": event_type, "recipe_id": recipe_id, **extra_fields})


def test_city_dedup_ignores_case_but_not_whitespace(spark, tables):
    data_dir = tables(
        us_cities=[
            place("SALEM", "OR", 45.0, 1.0),
            place("salem", "or", 44.9, 2.0),
            place(" SALEM", "OR", 46.0, 3.0),
        ],
        supplier_info=[
            (1, "a", "Salem", "OR"),
            (2, "b", "salem", "OR"),
            (3, "c", " Salem", "OR"),
        ],
    )
    assert_rows(
        geocoding.city_dedup(spark, data_dir),
        [("Salem", "OR", 44.9, 2.0), ("Salem", "OR", 46.0, 3.0)],
    )
    assert [
        row.supplier_id for row in geocoding.supplier_geocode(spark, data_dir).collect()
    ] == [1, 1]


def test_suppliers_are_ranked_by_rounded_distance(spark, tables):
    degrees_per_km = 1 / 111.19508
    data_dir = tables(
        customer_data=[ANN, BOB],
        customer_address=[(1, " home", "or"), (2, "Lost", "OR")],
        us_cities=[
            place("HOME", "OR", 0.0, 0.0),
            place("LOST", "OR", None, None),
            place("NORTH", "OR", 10.004 * degrees_per_km, 0.0),
            place("SOUTH", "OR", -10.001 * degrees_per_km, 0.0),
        ],
        supplier_info=[
            (0, "unplaced", "Lost", "OR"),
            (1, "farther", "North", "OR"),
            (2, "nearer", "South", "OR"),
        ],
    )
    expected = [(*ANN, 1, "farther", 10.0), (*BOB, 0, "unplaced", None)]
    assert_rows(suppliers.nearest_supplier(spark, data_dir), expected, ordered=True)


def test_cached_territories_are_reused_until_supplier_location_changes(
    spark, tables, tmp_path
):
    base_tables = {
        "customer_data": [ANN],
        "customer_address": [(1, "Home", "OR")],
        "us_cities": [place("HOME", "OR", 0.0, 0.0), place("AWAY", "OR", 1.0, 0.0)],
    }
    with settings(spark, {TERRITORY_DIR_SETTING: tmp_path / "territories"}):
        for city, distance_km in [("Home", 0.0), ("Home", 0.0), ("Away", 111.2)]:
            data_dir = tables(**base_tables, supplier_info=[(1, "mill", city, "OR")])
            assert_rows(
                suppliers.nearest_supplier(spark, data_dir),
                [(*ANN, 1, "mill", distance_km)],
            )
    assert len(list(tmp_path.glob("territories/*/*-whole-*"))) == 2


def test_nearest_supplier_is_empty_when_no_supplier_city_matches(spark, tables):
    data_dir = tables(
        customer_data=[ANN],
        customer_address=[(1, "Home", "OR")],
        us_cities=[place("HOME", "OR", 0.0, 0.0)],
        supplier_info=[(1, "misspelt", "home", "OR")],
    )
    assert suppliers.nearest_supplier(spark, data_dir).isEmpty()


def test_duplicate_city_repeats_preferences_and_recipe_matches_first_preference_only(
    spark, tables
):
    data_dir = tables(
        customer_data=[ANN, BOB, (3, "No", "Answers", None)],
        customer_address=[(1, "Twin", "OR"), (2, "Solo", "OR"), (3, "Solo", "OR")],
        us_cities=[
            place("TWIN", "OR", 1.0, 1.0),
            place(" TWIN", "OR", 2.0, 2.0),
            place("SOLO", "OR", 3.0, 3.0),
        ],
        recipe_tags=[(1, " a"), (2, "b"), (3, "c")],
        customer_survey=[(1, 3, True), (1, 2, False), (2, 1, None), (2, 2, True)],
        recipe=[("r1", " miso-glazed YAM ", ['" b"'])],
    )
    expected = [(*ANN, "b", "b", "c", "Miso-Glazed Yam"), (*BOB, "a", "b", None, None)]
    assert_rows(campaign.recipe_recommendation(spark, data_dir), expected, ordered=True)


def test_distance_report_requires_exact_case_active_survey_response_and_both_anchors(
    spark, tables
):
    base_tables = {
        "customer_data": [ANN, BOB],
        "customer_address": [
            (1, "Oakland ", "CA"),
            (1, "oakland", "CA"),
            (1, "Concord", "KY"),
            (2, "Oakland", "CA"),
        ],
        "customer_survey": [(1, 1, True), (1, 1, True), (2, 1, False)],
    }
    cities = [
        place("OAKLAND", "CA", 41.88, -87.63),
        place("CHICAGO", "IL", 41.88, -87.63),
    ]
    data_dir = tables(
        **base_tables, us_cities=[*cities, place("GARY", "IN", 41.59, -87.35)]
    )
    expected = [
        ("Ann Lee", "Oakland ", "CA", 1, 2, 0, 25),
        ("Ann Lee", "Concord", "KY", 1, 2, None, None),
    ]
    assert_rows(geocoding.customer_anchor_distances(spark, data_dir), expected)
    assert geocoding.customer_anchor_distances(
        spark, tables(**base_tables, us_cities=cities)
    ).isEmpty()


def test_event_dedup_ignores_extra_payload_fields(spark, tables):
    noon = datetime(2024, 1, 1, 12)
    later = datetime(2024, 1, 1, 13)
    log_rows = [
        (1, "s", noon, event("search")),
        (1, "s", noon, event("search", retry=1)),
        (1, "s", later, event("search")),
    ]
    expected = [(1, "s", noon, None, "search"), (1, "s", later, None, "search")]
    assert_rows(
        event_log.clean_events(spark, tables(website_activity=log_rows), strict=True),
        expected,
    )


def test_daily_session_report(spark, tables):
    def make_session_rows(session_id, start, duration_seconds, searches, views):
        payloads = [event("search")] * searches + [event("view_recipe", "r2")] * views
        last_event = (
            99,
            session_id,
            start + timedelta(seconds=duration_seconds),
            event("pageview"),
        )
        return [
            (event_id, session_id, start, payload)
            for event_id, payload in enumerate(payloads)
        ] + [last_event]

    jan_1 = datetime(2024, 1, 1, 23, 59)
    jan_3 = datetime(2024, 1, 3)
    jan_5 = datetime(2024, 1, 5)
    log_rows = [
        *make_session_rows("a", jan_1, 120, searches=5, views=2),
        *make_session_rows("b", jan_1, 1, searches=1, views=3),
        *make_session_rows("c", jan_1, 0, searches=4, views=0),
        *make_session_rows(None, jan_1, 1, searches=1, views=0),
        *make_session_rows("no recipe", jan_3, 5, searches=1, views=0),
        (1, "tie", jan_5, event("view_recipe", "r2")),
        (2, "tie", jan_5, event("save_recipe", "r10")),
    ]
    data_dir = tables(
        website_activity=log_rows, recipe=[("r2", "two", []), ("r10", "ten", [])]
    )
    expected = [
        (date(2024, 1, 5), 1, 0, 0.0, "ten"),
        (date(2024, 1, 1), 3, 31, 1.5, "two"),
    ]
    assert_rows(sessions.daily_session_report(spark, data_dir), expected, ordered=True)


@pytest.mark.parametrize("job", [event_log.clean_events, sessions.daily_session_report])
def test_strict_mode_fails_on_invalid_json(spark, tables, job):
    # The second payload is intentionally truncated.
    log_rows = [
        (1, "s", datetime(2024, 1, 1), event("view_recipe", "r1")),
        (2, None, None, '{"event":'),
    ]
    with pytest.raises(PySparkException, match="Invalid JSON payload"):
        job(
            spark,
            tables(website_activity=log_rows, recipe=[("r1", "one", [])]),
            strict=True,
        ).collect()


def test_top_urgent_parts_uses_top_three_line_items_by_price(spark, tables):
    order_dates = {
        5: datetime(1995, 5, 5),
        7: datetime(1995, 1, 1),
        9: datetime(1999, 9, 9),
    }
    data_dir = tables(
        customer=[(1, "AUTOMOBILE"), (2, "AUTOMOBILE")],
        orders=[(key, 1, day, 0.0, "1-URGENT") for key, day in order_dates.items()]
        + [(1, 2, order_dates[5], 0.0, "1-URGENT")],
        lineitem=[
            (7, 1, 1.0, 40.0),
            (7, 2, 2.0, 30.0),
            (9, 4, 4.0, 20.0),
            (5, 3, 3.0, 20.0),
        ]
        + [(1, 1, 1.0, 1.0)] * 2,
    )
    expected = [
        (1, date(1995, 5, 5), "7, 7, 5", 90.0, 1, 1.0, 40.0, 2, 2.0, 30.0, 3, 3.0, 20.0)
    ]
    assert_rows(orders.top_urgent_parts(spark, data_dir), expected)


def test_top_urgent_parts_keeps_lowest_100_customer_keys_when_dates_tie(spark, tables):
    keys = range(101)
    data_dir = tables(
        customer=[(key, "AUTOMOBILE") for key in keys],
        orders=[(key, key, datetime(1995, 1, 1), 0.0, "1-URGENT") for key in keys],
        lineitem=[(key, 1, 1.0, 1.0) for key in keys] * 3,
    )
    assert [
        row[0] for row in collect_rows(orders.top_urgent_parts(spark, data_dir))
    ] == list(range(100))
