"""Test each job against hand-calculated expected results for a small synthetic dataset.

All cities lie on the equator, so the distance between two is the difference of their positions in kilometres.
"""

import json
from datetime import date, datetime, timedelta
from functools import partial

from larder.cli import find_jobs
from tests.support import assert_rows

JOBS = find_jobs()
DEGREES_PER_KM = 1 / 111.19508
MONDAY = date(2024, 3, 4)
NEXT_MONDAY = date(2024, 3, 11)
WEEK = 7 * 24 * 60
SEARCH = "search"
VIEW = "view_recipe"
SAVE = "save_recipe"
URGENT, CARS = "1-URGENT", "AUTOMOBILE"


def town(name, km, state="OR"):
    return (
        name,
        state,
        0.0,
        km * DEGREES_PER_KM,
        {"lon": km * DEGREES_PER_KM, "lat": 0.0},
    )


def at(minutes):
    return datetime(2024, 3, 4) + timedelta(minutes=minutes)


def make_event_row(event_id, session_id, minutes, event_type, value, **extra_fields):
    payload = {
        "event": event_type,
        "search_term" if event_type == SEARCH else "recipe_id": value,
        **extra_fields,
    }
    return event_id, session_id, at(minutes), json.dumps(payload)


PEOPLE = {key: (key, f"Name{key}", None, "n/a") for key in range(1, 10)} | {
    1: (1, "Ann", "Lee", "ann@example.test"),
    5: (5, None, None, " ANN@example.test "),
    7: (7, "ann ", "LEE", None),
}
INPUT_TABLES = {
    "us_cities": [
        *[town("ALDER", 0), town("BIRCH", 50), town("CEDAR", 100), town("DOVE", 350)],
        *[town("TWIN", 10), town("TWIN", 90), ("LOST", "OR", None, None, None)],
        *[town("CHICAGO", 0, "IL"), town("GARY", 16.09, "IN")],
    ],
    "supplier_info": [
        *[(1, "a", "Alder", "OR"), (2, "b", "Cedar", "OR"), (3, "c", "Cedar", "OR")],
        *[(4, "d", "dove", "OR"), (5, None, None, None)],
    ],
    "customer_data": list(PEOPLE.values()),
    "customer_address": [
        *[
            (1, " birch", "or"),
            (1, " birch", "or"),
            (2, "Twin", "OR"),
            (3, "Dove", "OR"),
            (4, "Lost", "OR"),
        ],
        *[
            (6, None, "OR"),
            (7, "Birch", "OR "),
            (8, "Birch", "WA"),
            (9, "Alver", "OR"),
            (None, "Cdear", "OR"),
        ],
    ],
    "recipe_tags": [
        (1, " fig"),
        (2, "fig"),
        (3, "Kale"),
        (4, "leek"),
        (5, None),
        (6, " "),
    ],
    "customer_survey": [
        *[
            (1, 1, True),
            (1, 2, True),
            (1, 3, True),
            (1, 5, True),
            (2, 2, True),
            (2, 4, True),
            (2, 3, False),
        ],
        *[(3, 6, True), (3, 4, None), (4, 3, True), (5, 99, True), (None, 2, True)],
    ],
    "recipe": [
        ("10", "Fig stir-fry", ['" fig"', "leek", "leek"]),
        ("2", "Fig pie", ["fig", None, '""']),
        ("3", None, ["yam"]),
        ("4", "Water", None),
    ],
    "website_activity": [
        *[make_event_row(1, "a", 0, SEARCH, " Fig ")] * 2,
        make_event_row(1, "a", 0, SEARCH, " Fig ", retry=1),
        make_event_row(2, "a", 0, VIEW, "2"),
        make_event_row(3, "a", 1, SEARCH, "fig pie"),
        make_event_row(4, "a", 2, SEARCH, "kale"),
        make_event_row(5, "a", 3, VIEW, "10"),
        make_event_row(6, "a", 33, SAVE, "10"),
        make_event_row(7, "b", 33, SEARCH, "FIG"),
        make_event_row(1, "b", WEEK, VIEW, "2"),
        make_event_row(8, None, 10, VIEW, "2"),
        # Intentionally truncated JSON payload.
        (None, "c", None, '{"event":'),
    ],
    "customer": [(1, CARS), (2, CARS), (3, None)],
    "orders": [
        (1, 1, datetime(1995, 1, 31, 23, 59), 1.005, URGENT),
        (2, 1, datetime(1995, 3, 1), 10.0, URGENT),
        (3, 2, None, 5.0, URGENT),
        (4, 3, datetime(1995, 2, 1), 1e30, URGENT),
        (5, None, datetime(1995, 9, 9), 80.0, URGENT),
        (6, 2, datetime(1995, 1, 1), 30.0, "1-urgent"),
    ],
    "lineitem": [
        *[
            (1, 7, 1.0, 20.0),
            (1, 6, 1.0, 0.5),
            (2, 8, 2.0, 20.0),
            (2, 7, None, 1.005),
            (2, 9, 1.0, None),
        ],
        *[
            (3, 7, 1.0, 4.0),
            (3, 7, 1.0, 1e30),
            (4, 7, 1.0, 6.0),
            (9, 7, 1.0, 1.0),
            (9, 7, 1.0, 1.0),
        ],
    ],
    "part": [(7, "bolt")],
}
JANUARY = date(1995, 1, 1)
FEBRUARY = date(1995, 2, 1)
MARCH = date(1995, 3, 1)
END_OF_JANUARY = date(1995, 1, 31)

EXPECTED_DELIVERY = {
    "customer_profiles": [
        (*PEOPLE[customer_id], *address)
        for customer_id, *address in [
            *[
                (1, "Birch", "OR"),
                (1, "Birch", "OR"),
                (2, "Twin", "OR"),
                (3, "Dove", "OR"),
                (4, "Lost", "OR"),
            ],
            *[
                (6, None, "OR"),
                (7, "Birch", "OR "),
                (8, "Birch", "WA"),
                (9, "Alver", "OR"),
            ],
        ]
    ],
    "eligible_customers": [
        *[(*PEOPLE[1], *town("Birch", 50)[:4])] * 2,
        (*PEOPLE[2], *town("Twin", 10)[:4]),
        (*PEOPLE[3], *town("Dove", 350)[:4]),
        (*PEOPLE[4], "Lost", "OR", None, None),
    ],
    "ineligible_customers": [
        *[(5, 0, "no_address"), (6, 1, "incomplete"), (7, 1, "formatting")],
        *[(8, 1, "wrong_state"), (9, 1, "unknown_city")],
    ],
    "place_territories": [
        *[
            ("Alder", "OR", 1, 0.0),
            ("Birch", "OR", 1, 50.0),
            ("Cedar", "OR", 2, 0.0),
            ("Dove", "OR", 2, 250.0),
        ],
        *[
            ("Twin", "OR", 1, 10.0),
            ("Lost", "OR", None, None),
            ("Chicago", "IL", 1, 0.0),
            ("Gary", "IN", 1, 16.09),
        ],
    ],
    "anchor_distances": [
        *[
            (1, " birch", "or", 31, 21),
            (1, " birch", "or", 31, 21),
            (7, "Birch", "OR ", 31, 21),
        ],
        *[
            (2, "Twin", "OR", 6, 4),
            (2, "Twin", "OR", 56, 46),
            (3, "Dove", "OR", 218, 208),
        ],
        *[
            (*address, None, None)
            for address in INPUT_TABLES["customer_address"]
            if address[0] in (4, 6, 8, 9, None)
        ],
    ],
    "ambiguous_places": [("TWIN", "OR", 2, 80.0, 1)],
    "city_spelling_repair": [
        ("BIRCH", "WA", 1, None, None),
        ("ALVER", "OR", 1, "ALDER", 1),
        ("CDEAR", "OR", 1, "CEDAR", 2),
    ],
    "nearest_supplier_all_places": [
        (1, 1, 50.0),
        (2, 1, 10.0),
        (3, 4, 0.0),
        (7, 1, 50.0),
    ],
    "backup_suppliers": [
        *[(1, 1, 1, 50.0), (1, 2, 2, 50.0), (1, 3, 3, 50.0)],
        *[(2, 1, 1, 10.0), (2, 2, 2, 90.0), (2, 3, 3, 90.0)],
        *[(3, 1, 2, 250.0), (3, 2, 3, 250.0), (3, 3, 1, 350.0)],
    ],
    "supplier_workload": [
        (1, "a", 3, 30.0, 30.0, 50.0),
        (2, "b", 1, 250.0, 250.0, 250.0),
        *[
            (*idle_supplier, 0, None, None, None)
            for idle_supplier in [(3, "c"), (4, "d"), (5, None)]
        ],
    ],
    "supplier_outage_impact": [(1, 2, 2, 40.0, 80.0), (2, 3, 1, 0.0, 0.0)],
    "supplier_radius_reach": [
        *[(1, 50, 2, 1), (1, 100, 2, 0), (1, 250, 2, 0)],
        *[
            (supplier_id, *coverage, 0)
            for supplier_id in (2, 3)
            for coverage in [(50, 1), (100, 2), (250, 3)]
        ],
    ],
    "state_coverage": [
        ("OR", 7, 4, 4 / 7, 310 / 3),
        ("WA", 1, 0, 0.0, None),
        (None, 1, 0, 0.0, None),
    ],
    "supplier_tag_demand": [
        (1, 1, "Kale", 2, 2 / 3),
        (1, 2, "fig", 2, 2 / 3),
        (1, 3, "leek", 1, 1 / 3),
    ],
    "stream_supplier_assignment": [
        (1, 1, 50.0),
        (2, 1, 10.0),
        (3, 2, 250.0),
        (4, 1, None),
    ],
}

EXPECTED_PREFERENCES = {
    "ranked_preferences": [
        *[
            (1, 1, "Kale"),
            (1, 2, "fig"),
            (1, 3, "fig"),
            (2, 1, "Kale"),
            (2, 2, "fig"),
            (2, 3, "leek"),
        ],
        *[(3, 1, ""), (3, 2, "leek"), (4, 1, "Kale")],
    ],
    "recipe_tag_index": [
        *[("10", "Fig stir-fry", tag) for tag in ("fig", "leek", "leek")],
        *[("2", "Fig pie", tag) for tag in ("fig", None, "")],
        ("3", None, "yam"),
    ],
    "active_preference_count": [(1, 4), (2, 2), (3, 1), (4, 1), (5, 1), (None, 1)],
    "popular_recipe_recommendation": [
        (1, "2", "fig", 3),
        (2, "2", "fig", 3),
        (4, None, None, None),
    ],
    "best_matching_recipes": [
        (1, 1, "10", 1),
        (1, 2, "2", 1),
        (2, 1, "10", 2),
        (2, 2, "2", 1),
    ],
    "tag_supply_demand": [
        ("Kale", 2, 0, None),
        ("fig", 2, 2, 1.0),
        ("leek", 1, 1, 1.0),
        ("yam", 0, 1, 0.0),
    ],
    "tag_affinity": [
        ("Kale", "fig", 1, 3 / 4, 1 / 3),
        ("fig", "leek", 1, 3 / 2, 1 / 2),
    ],
    "duplicate_customer_groups": [
        (key, 1, 3) if key in (1, 5, 7) else (key, key, 1) for key in PEOPLE
    ],
    "campaign_menu": [(1, "2", "Fig pie", 1, 3)],
}

EXPECTED_SESSIONS = {
    "session_metrics": [
        ("a", at(0), at(33), 1980, 2),
        ("b", at(33), at(WEEK), 602_820, 1),
        (None, at(10), at(10), 0, 0),
        ("c", None, None, None, None),
    ],
    "daily_top_recipe": [(MONDAY, "10", 2), (NEXT_MONDAY, "2", 1)],
    "daily_rollup": [(MONDAY, 2, 201_600, 1.0, "Fig stir-fry")],
    "searches_before_view": [(MONDAY, 2, 0, 1.5, 2), (NEXT_MONDAY, 1, 0, 1.0, 1)],
    "session_visits": [
        *[("a", at(0), at(3), 5, 2), ("a", at(33), at(33), 1, 0)],
        *[("b", at(33), at(33), 1, 0), ("b", at(WEEK), at(WEEK), 1, 1)],
    ],
    "concurrent_sessions": [(at(0), 2, 2)],
    "session_funnel": [(MONDAY, 2, 2, 2, 1)],
    "event_transitions": [
        *[(SEARCH, VIEW, 3, 0.75, 200_960.0), (SEARCH, SEARCH, 1, 0.25, 60.0)],
        *[(VIEW, SEARCH, 1, 0.5, 60.0), (VIEW, SAVE, 1, 0.5, 1800.0)],
    ],
    "search_term_conversion": [
        ("fig", 2, 2, 2, 1.0),
        ("fig pie", 1, 1, 0, 0.0),
        ("kale", 1, 1, 1, 1.0),
    ],
    "search_catalog_coverage": [
        ("fig", 2, 2, 0),
        ("fig pie", 1, 1, 0),
        ("kale", 1, 0, 1),
    ],
    "recipe_engagement": [
        ("2", 2, 2, 0, 60.0),
        ("10", 1, 1, 1, None),
        ("3", 0, 0, 0, None),
        ("4", 0, 0, 0, None),
    ],
    "recipe_coviews": [("10", 1, "2", 1), ("2", 1, "10", 1)],
    "trending_recipes": [(MONDAY, 1, "2", 2, 0), (MONDAY, 2, "10", 1, 0)],
    "weekly_tag_views": [
        (MONDAY, "fig", 3, 1, 1.0),
        (MONDAY, "leek", 1, 1, 1 / 3),
        (NEXT_MONDAY, "fig", 1, 1, 1.0),
    ],
    "stream_recipe_view_windows": [
        (at(start + offset_minutes), *row)
        for start, *row in [
            (0, 1, "2", "Fig pie", 2),
            (0, 2, "10", "Fig stir-fry", 1),
            (WEEK, 1, "2", "Fig pie", 1),
        ]
        for offset_minutes in (-45, -30, -15, 0)
    ],
}

EXPECTED_AUDITS = {
    "event_payload_sample": {row[3:] for row in INPUT_TABLES["website_activity"]},
    "payload_key_profile": [
        *[
            (SEARCH, key, "string", 6, at(0), at(33))
            for key in ("event", "search_term")
        ],
        (SEARCH, "retry", "number", 1, at(0), at(0)),
        *[(VIEW, key, "string", 4, at(0), at(WEEK)) for key in ("event", "recipe_id")],
        *[(SAVE, key, "string", 1, at(33), at(33)) for key in ("event", "recipe_id")],
    ],
    "duplicate_event_audit": [
        (MONDAY, 10, 1, 1, 8, 1),
        (NEXT_MONDAY, 1, 0, 0, 1, 1),
        (None, 1, 0, 0, 1, 0),
    ],
    "broken_reference_audit": [
        ("customer_address.customer_id", 10, 1, 0, 0),
        ("customer_survey.customer_id", 12, 1, 0, 0),
        ("customer_survey.tag_id", 12, 0, 1, 1),
        ("website_activity.recipe_id", 12, 7, 0, 0),
        ("orders.o_custkey", 6, 1, 0, 0),
        ("lineitem.l_orderkey", 10, 0, 2, 1),
    ],
    "event_log_load": [
        *[(MONDAY, "loaded", 9, 7), (MONDAY, "no_session", 1, 1)],
        *[(NEXT_MONDAY, "loaded", 1, 1), (None, "no_timestamp", 1, 1)],
    ],
    "activity_drift": [
        (MONDAY, 8, 4, 4, None, None, None),
        (NEXT_MONDAY, 1, 1, 0, 0.75, VIEW, "2"),
    ],
}

EXPECTED_ORDERS = {
    "segment_orders": [
        (1, 1, END_OF_JANUARY, 1.005),
        (2, 1, MARCH, 10.0),
        (3, 2, None, 5.0),
    ],
    "top_line_items": [
        *[
            (1, 1, 2, 9, 1.0, None, MARCH),
            (1, 2, 1, 7, 1.0, 20.0, END_OF_JANUARY),
            (1, 3, 2, 8, 2.0, 20.0, MARCH),
        ],
        *[(2, 1, 3, 7, 1.0, 1e30, None), (2, 2, 3, 7, 1.0, 4.0, None)],
    ],
    "order_summary": [(1, MARCH, "2, 1, 2", 40.0), (2, None, "3, 3", 4.0)],
    "ranks_to_columns": [(1, 9, 1.0, None, 7, 1.0, 20.0, 8, 2.0, 20.0)],
    "top_parts_by_spend": [
        *[
            (1, 1, 7, "bolt", 21.01, 1.0, 2),
            (1, 2, 8, None, 20.0, 2.0, 1),
            (1, 3, 6, None, 0.5, 1.0, 1),
        ],
        (2, 1, 7, "bolt", 4.0, 2.0, 1),
    ],
    "segment_priority_spend": [
        (CARS, URGENT, 2, 45.51, 45.01, 45.01 / 45.51),
        (None, URGENT, 1, 6.0, 6.0, 1.0),
    ],
    "above_average_spenders": [(2, 35.0)],
    "integer_order_totals": [(1, 1), (2, 10), (3, 5), (4, None), (5, 80), (6, 30)],
    "order_cohort_retention": [
        (CARS, JANUARY, 0, 2, 2, 1.0, 31.01, 15.505),
        (CARS, JANUARY, 1, 2, 0, 0.0, 0.0, 15.505),
        (CARS, JANUARY, 2, 2, 1, 0.5, 10.0, 20.505),
        (None, FEBRUARY, 0, 1, 1, 1.0, 0.0, 0.0),
        (None, FEBRUARY, 1, 1, 0, 0.0, 0.0, 0.0),
    ],
    "customer_value_scores": [
        (1, CARS, MARCH, 2, 11.01, 4, 4, 2),
        (2, CARS, JANUARY, 1, 30.0, 1, 1, 4),
        (3, None, FEBRUARY, 1, 0.0, 2, 1, 1),
    ],
}


def test_jobs_return_expected_rows(spark, tables, check_together):
    data = tables(**INPUT_TABLES)

    def assert_job_output(name, expected_rows):
        assert_rows(JOBS[name](spark, data), expected_rows)

    expected = (
        EXPECTED_DELIVERY
        | EXPECTED_PREFERENCES
        | EXPECTED_SESSIONS
        | EXPECTED_AUDITS
        | EXPECTED_ORDERS
    )
    check_together(
        {
            name: partial(assert_job_output, name, rows)
            for name, rows in expected.items()
        }
    )


def test_frequent_tag_sets_require_at_least_ten_customers(spark, tables):
    survey_rows = [
        (key, tag_id, True)
        for tag_id, count in [(1, 11), (2, 10), (3, 9)]
        for key in [*range(count), None]
    ]
    data = tables(
        recipe_tags=[(1, "fig"), (2, "Kale"), (3, "leek")],
        customer_survey=survey_rows * 2,
    )
    assert_rows(
        JOBS["frequent_tag_sets"](spark, data),
        [("fig", 1, 11), ("Kale", 1, 10), ("Kale|fig", 2, 10)],
    )


def test_intermediate_address_does_not_reduce_span_across_antimeridian(spark, tables):
    antimeridian_km = 180 / DEGREES_PER_KM
    data = tables(
        us_cities=[
            town("A", antimeridian_km - 500),
            town("B", antimeridian_km - 5),
            town("C", 5 - antimeridian_km),
        ],
        customer_address=[
            (key, name, "OR")
            for key, names in [(1, "ABC"), (2, "AA"), (None, "AC")]
            for name in names
        ],
    )
    assert_rows(JOBS["customer_address_spans"](spark, data), [(1, 505.0), (2, 0.0)])
