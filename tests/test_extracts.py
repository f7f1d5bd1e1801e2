"""Tests for the single-purpose extracts and other small jobs, using a tiny synthetic dataset and hand-computed results.

Each table includes a null and a tie or boundary value. Towns lie along the equator at the given offsets in kilometres.
"""

from datetime import date, datetime, timedelta
from functools import partial

from tests.support import assert_rows
from tests.test_worked_examples import DEGREES_PER_KM, JOBS, town

DAY = 86_400
FIRST = date(2024, 3, 9)
SECOND = date(2024, 3, 10)
THIRD = date(2024, 3, 11)
URGENT, HIGH = "1-URGENT", "2-HIGH"


def at(seconds: float) -> datetime:
    return datetime(2024, 3, 9) + timedelta(seconds=seconds)


def lon(km: float) -> float:
    return km * DEGREES_PER_KM


ANN = (1, "Ann ", "Lee", " B@X.test")
LOWER = (2, "ann", "Lee", "É@x.test")
NAMELESS = (3, None, "Lee", None)
TWIN = (4, "Ann ", None, " B@X.test")
PADDED = (1, " winston-SALEM  ", "nc")
SALEM = (1, "Winston-Salem", "NC")
CONCORD = (2, "Concord", "KY")
TEXAN = (3, " Concord", "TX")
SMALL = (4, "concord", "KY")
LOST = (None, "Lost", "KY")
BLANK = (4, None, None)
ADDRESSES = [PADDED, SALEM, CONCORD, CONCORD, TEXAN, SMALL, LOST, BLANK]
ANSWERS = [
    (1, 1, True),
    (1, 2, True),
    (1, 3, False),
    (1, 4, True),
    (2, 2, None),
    (2, 2, None),
    (3, 4, False),
]
ANSWERS += [(4, 1, True), (None, 3, True), (4, 99, True)]
SEARCH = '{"event":"search","search_term":" Fig "}'
NO_RECIPE = '{"event":"view_recipe","recipe_id":null}'
VIEW_1 = '{"event":"view_recipe","recipe_id":"1"}'
VIEW_2 = '{"event":"view_recipe","recipe_id":2}'
# The last payload is intentionally truncated.
SAVE_9 = '{"event":"save_recipe","recipe_id":"9"}'
LIST = "[1]"
BROKEN = '{"event":'
LOG = [
    *[(1, "a", at(0.9), SEARCH)] * 2,
    (2, "a", at(1.1), VIEW_1),
    (3, "b", at(DAY - 0.000001), VIEW_2),
    (4, "b", at(DAY + 1), SAVE_9),
    (5, None, at(10), NO_RECIPE),
    (None, "c", None, LIST),
    (6, "d", at(2 * DAY), BROKEN),
]
INPUT_TABLES = {
    "customer_data": [ANN, LOWER, NAMELESS, TWIN],
    "customer_address": ADDRESSES,
    "us_cities": [
        *[
            town("WINSTON-SALEM", 10, "NC"),
            town("WINSTON-SALEM", 90, "NC"),
            town("CONCORD", 50, "KY"),
        ],
        *[
            ("LOST", "KY", None, None, None),
            town("CHICAGO", 0, "IL"),
            town("GARY", 100, "IN"),
        ],
    ],
    "supplier_info": [
        *[(2, "b", "Chicago", "IL"), (1, "a", "Gary", "IN"), (3, "c", "LostKY", "")],
        *[(4, "d", "concord", "KY"), (5, None, None, "KY"), (6, "f", "Concord", "TX")],
    ],
    "recipe_tags": [(1, " fig"), (2, "fig"), (3, "Kale"), (4, None)],
    "customer_survey": ANSWERS,
    "recipe": [
        *[("1", " fig-PIE ", ['"fig"', None]), ("2", "fig tart\t", ["fig", 'a"b'])],
        *[("3", None, ["yam"]), ("4", "water", None), ("5", "air", [])],
    ],
    "website_activity": LOG,
    "customer": [(1, "AUTOMOBILE"), (2, "automobile"), (3, None), (4, "AUTOMOBILE")],
    "orders": [
        *[
            (1, 1, at(0), 2.5, URGENT),
            (2, 1, at(0), 2.5, URGENT),
            (3, 1, at(DAY - 1), 9.0, HIGH),
        ],
        *[
            (4, 1, None, None, HIGH),
            (5, None, at(DAY), 1.0, None),
            (6, 4, at(DAY), 7.0, URGENT),
        ],
    ],
    "lineitem": [
        (1, 7, 2.0, 2.01),
        (2, 7, 1.0, 1.005),
        (2, 8, 0.0, 2.5),
        (6, 8, 3.0, -2.5),
        (9, None, None, None),
    ],
}
ORDERS_NEWEST_FIRST = [
    (4, 1, None),
    (5, None, at(DAY)),
    (6, 4, at(DAY)),
    (3, 1, at(DAY - 1)),
]
ORDERS_NEWEST_FIRST += [(1, 1, at(0)), (2, 1, at(0))]


def append_columns(rows: list[tuple], *columns: list) -> list[tuple]:
    """Append the corresponding value from each column to each row."""
    return [(*row, *values) for row, *values in zip(rows, *columns, strict=True)]


CITIES = [address[:2] for address in ADDRESSES]
ITEMS = [item[:2] for item in INPUT_TABLES["lineitem"]]
EVENT_IDS = [row[:1] for row in LOG]
ELEMENTS = [("1", '"fig"'), ("1", None), ("2", "fig"), ("2", 'a"b'), ("3", "yam")]

EXPECTED_SELECTIONS = {
    "typed_addresses": ADDRESSES,
    "mailing_list": [
        (1, "Ann", "B@X.test"),
        (2, "ann", "É@x.test"),
        (3, None, None),
        (4, "Ann", "B@X.test"),
    ],
    "answer_sheet": ANSWERS,
    "segment_customers": [(1, "AUTOMOBILE"), (4, "AUTOMOBILE")],
    "active_answers": [
        (1, 1, True),
        (1, 2, True),
        (1, 4, True),
        (4, 1, True),
        (None, 3, True),
        (4, 99, True),
    ],
    "addresses_in_cities": [CONCORD, CONCORD, TEXAN],
    "addresses_in_report_towns": [CONCORD, CONCORD],
    "recipe_events": [
        (2, "a", at(1.1), "1", "view_recipe"),
        (3, "b", at(DAY - 0.000001), "2", "view_recipe"),
        (4, "b", at(DAY + 1), "9", "save_recipe"),
    ],
    "small_line_items": INPUT_TABLES["lineitem"][:4],
}

EXPECTED_JOINS = {
    "answers_with_tag_text": append_columns(
        ANSWERS[:-1], [" fig", "fig", "Kale", None, "fig", "fig", None, " fig", "Kale"]
    ),
    "answers_by_email": [
        *[(1, " B@X.test", *tag) for tag in INPUT_TABLES["recipe_tags"]],
        *[
            (2, "É@x.test", 2, "fig"),
            (2, "É@x.test", 2, "fig"),
            (3, None, 4, None),
            (4, " B@X.test", 1, " fig"),
        ],
    ],
    "dated_line_items": [
        (1, 7, 1, 1, FIRST),
        (2, 7, 2, 1, FIRST),
        (2, 8, 2, 1, FIRST),
        (6, 8, 6, 4, SECOND),
    ],
    "geocoded_addresses": [
        *[(1, "Winston-Salem", "NC", 0.0, lon(10))] * 2,
        *[(customer_id, "Concord", "KY", 0.0, lon(50)) for customer_id in (2, 2, 4)],
        (None, "Lost", "KY", None, None),
    ],
    "addresses_in_supplier_towns": [(3, 1)],
    "first_preference_by_email": [
        (1, ANN[3], "Kale"),
        (2, LOWER[3], "fig"),
        (3, None, None),
        (4, ANN[3], "fig"),
    ],
    "customers_with_preference_count": [
        (1, ANN[3], 3),
        (2, LOWER[3], None),
        (3, None, None),
        (4, ANN[3], 2),
    ],
    "address_locations": [
        *[(*address, lon(km), 0.0) for address in (PADDED, SALEM) for km in (10, 90)],
        *[(*address, lon(50), 0.0) for address in (CONCORD, CONCORD, SMALL)],
        *[(*address, None, None) for address in (TEXAN, LOST, BLANK)],
    ],
    "town_anchor_distances": [
        *[("Winston-Salem", "NC", 2, 6, 56), ("Concord", "KY", 3, 31, 31)],
        ("Lost", "KY", 1, None, None),
    ],
    "sessions_with_top_recipe": [("a", FIRST, "1"), ("b", FIRST, "1")],
    "orders_of_segment": [
        (1, 1, URGENT),
        (2, 1, URGENT),
        (3, 1, HIGH),
        (4, 1, HIGH),
        (6, 4, URGENT),
    ],
    "top_three_prices": [(1, 2.5, 2.01, 1.005)],
}

EXPECTED_AGGREGATES = {
    "orders_by_day_and_priority": [
        *[(FIRST, URGENT, 2, 2.5), (FIRST, HIGH, 1, 9.0), (None, HIGH, 1, None)],
        *[(SECOND, None, 1, 1.0), (SECOND, URGENT, 1, 7.0)],
    ],
    "distinct_answers": set(ANSWERS),
    "distinct_payloads": [
        (payload,)
        for payload in (SEARCH, NO_RECIPE, VIEW_1, VIEW_2, SAVE_9, LIST, BROKEN)
    ],
    "answers_per_tag": [(1, 2), (2, 3), (3, 2), (4, 2), (99, 1)],
    "daily_rows_with_session": [(FIRST, 4), (SECOND, 1), (THIRD, 1), (None, 1)],
    "daily_action_counts": [
        (FIRST, 1, 3, 0),
        (SECOND, 0, 0, 1),
        (THIRD, 0, 0, 0),
        (None, 0, 0, 0),
    ],
    "daily_saves_per_view": [(FIRST, 0.0), (SECOND, None), (THIRD, None), (None, None)],
    "session_starts": [("a", at(0.9)), ("b", at(DAY - 0.000001)), ("d", at(2 * DAY))],
    "latest_orders": [(1, FIRST, HIGH), (None, SECOND, None), (4, SECOND, URGENT)],
    "order_totals": [(1, 2.01), (2, 3.51), (6, -2.5), (9, None)],
    "daily_session_means": [
        (FIRST, 1.0, 1 / 3),
        (THIRD, 0.0, None),
        (None, None, None),
    ],
    "example_recipe_per_tag": [
        ("fig", " fig-PIE "),
        (None, " fig-PIE "),
        ("ab", "fig tart\t"),
    ],
    "preference_lines": [(1, "Kale, fig, fig"), (2, "fig, fig"), (3, None), (4, "fig")],
    "largest_order_by_priority": [
        (1, 2.5, 9.0, None),
        (None, None, None, None),
        (4, 7.0, None, None),
    ],
}

EXPECTED_RANKINGS = {
    "numbered_orders": [
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 3),
        (1, 4, 4),
        (None, 5, 1),
        (4, 6, 1),
    ],
    "largest_orders_per_customer": [
        (1, 4, None, 1),
        (1, 3, 9.0, 2),
        (1, 1, 2.5, 3),
        (None, 5, 1.0, 1),
        (4, 6, 7.0, 1),
    ],
    "one_spelling_per_town": [PADDED, CONCORD, TEXAN, SMALL, LOST, BLANK],
    "best_price_per_part": [(7, 1, 1.005), (8, 6, -2.5 / 3), (None, 9, None)],
    "usual_priority": [(1, URGENT, 2), (None, None, 1), (4, URGENT, 1)],
    "log_preview": LOG,
}

EXPECTED_SORTED_ROWS = {
    "customers_by_email": [ANN, TWIN, LOWER, NAMELESS],
    "customers_by_name": [ANN, LOWER, NAMELESS, TWIN],
    "orders_newest_first": ORDERS_NEWEST_FIRST,
}

EXPECTED_DERIVED_COLUMNS = {
    "title_case_cities": append_columns(
        CITIES,
        [
            " Winston-Salem  ",
            "Winston-Salem",
            "Concord",
            "Concord",
            " Concord",
            "Concord",
            "Lost",
            None,
        ],
    ),
    "upper_case_states": append_columns(
        [row[::2] for row in ADDRESSES],
        ["NC", "NC", "KY", "KY", "TX", "KY", "KY", None],
    ),
    "lower_case_emails": [
        (1, " b@x.test"),
        (2, "é@x.test"),
        (3, None),
        (4, " b@x.test"),
    ],
    "trimmed_recipe_names": [
        ("1", "fig-PIE"),
        ("2", "fig tart\t"),
        ("3", None),
        ("4", "water"),
        ("5", "air"),
    ],
    "city_padding": append_columns(
        CITIES, [1, 0, 0, 0, 1, 0, 0, None], [2, 0, 0, 0, 0, 0, 0, None]
    ),
    "full_names": [(1, "Ann  Lee"), (2, "ann Lee"), (3, None), (4, None)],
    "raw_recipe_tags": ELEMENTS,
    "unwrapped_recipe_tags": append_columns(
        ELEMENTS, ["fig", None, "fig", 'a"b', "yam"]
    ),
    "unquoted_recipe_tags": append_columns(ELEMENTS, ["fig", None, "fig", "ab", "yam"]),
    "unit_prices": append_columns(ITEMS, [1.005, 1.005, None, -2.5 / 3, None]),
    "unit_prices_to_the_cent": append_columns(ITEMS, [1.01, 1.01, None, -0.83, None]),
    "whole_prices": append_columns(ITEMS, [2.0, 1.0, 3.0, -3.0, None]),
    "log_row_days": append_columns(
        [row[::2] for row in LOG],
        [FIRST, FIRST, FIRST, FIRST, SECOND, FIRST, None, THIRD],
    ),
    "session_lengths": [("a", 1), ("b", 2), ("d", 0)],
    "payload_types": append_columns(EVENT_IDS, [*["object"] * 6, "array", None]),
    "typed_search_terms": append_columns(EVENT_IDS, [" Fig ", " Fig ", *[None] * 6]),
    "address_points": [
        *[(1, lon(10), 0.0)] * 2,
        *[(customer_id, lon(50), 0.0) for customer_id in (2, 2, 4)],
        (None, None, None),
    ],
}

EXPECTED_SMALL_JOB_ROWS = {
    # Concord lies halfway between the two suppliers.
    "nearest_supplier_per_address": [
        (1, "Winston-Salem", "NC", 2, 10.0),
        *[(customer_id, "Concord", "KY", 1, 50.0) for customer_id in (2, 4)],
    ],
    "preference_columns": [
        *[(1, "Kale", "fig", "fig"), (2, "fig", "fig", None)],
        *[(3, None, None, None), (4, "fig", None, None)],
    ],
    "recipe_for_top_tag": [(2, "fig", "Fig-Pie"), (4, "fig", "Fig-Pie")],
    "recipe_per_tag": [("fig", "Fig-Pie"), (None, "Fig-Pie"), ("ab", "Fig Tart\t")],
    # Accounts 1 and 4 share an email. The campaign duplicates a customer's tags for each of their addresses.
    "campaign_per_person": [
        (*ANN, "Kale", "Kale", "fig", None, 1, 2),
        (*LOWER, "fig", "fig", "fig", "Fig-Pie", 2, 1),
    ],
    "daily_session_sums": [
        (FIRST, 3, 2, 3, 3, 1, "1", 1),
        (THIRD, 1, 1, 0, 0, 0, None, None),
    ],
    "daily_report_gaps": [
        (SECOND, "no_session_start", 0, "9"),
        (THIRD, "no_recipe_event", 1, None),
    ],
    "unmatched_suppliers": [
        *[(4, "CONCORD", "KY", "formatting", 3), (5, None, "KY", "incomplete", 0)],
        (6, "CONCORD", "TX", "unknown_town", 1),
    ],
}


def test_jobs_return_expected_rows(spark, tables, check_together):
    data_dir = tables(**INPUT_TABLES)

    def assert_job_output(job_name, expected_rows):
        assert_rows(
            JOBS[job_name](spark, data_dir),
            expected_rows,
            ordered=job_name in EXPECTED_SORTED_ROWS,
        )

    expected = (
        EXPECTED_SELECTIONS
        | EXPECTED_JOINS
        | EXPECTED_AGGREGATES
        | EXPECTED_RANKINGS
        | EXPECTED_SORTED_ROWS
        | EXPECTED_DERIVED_COLUMNS
        | EXPECTED_SMALL_JOB_ROWS
    )
    check_together(
        {
            job_name: partial(assert_job_output, job_name, rows)
            for job_name, rows in expected.items()
        }
    )


def test_jobs_respect_row_limits_and_thresholds(spark, tables):
    data_dir = tables(**INPUT_TABLES)
    assert_rows(
        JOBS["newest_orders"](spark, data_dir, n=2),
        ORDERS_NEWEST_FIRST[:2],
        ordered=True,
    )
    assert_rows(
        JOBS["small_line_items"](spark, data_dir, max_quantity=2),
        INPUT_TABLES["lineitem"][:3],
    )
    assert JOBS["log_preview"](spark, data_dir, n=3).count() == 3
    boundary_rows = [
        (customer_id, supplier_id, 50.0)
        for customer_id in (2, 4)
        for supplier_id in (1, 2)
    ]
    assert_rows(
        JOBS["suppliers_in_range"](spark, data_dir, radius_km=50),
        [(1, 2, 10.0), *boundary_rows],
    )
