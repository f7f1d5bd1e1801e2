"""Test per-group row numbering on skewed synthetic orders, a third of which share one customer and date."""

import random
from datetime import datetime
from itertools import groupby

import pytest

from larder.operators.ranking import with_range_number, with_row_number
from larder.operators.reshape import create_small_df
from larder.plans.extracts.rankings import numbered_orders
from larder.sources.tables import SCHEMAS
from tests.support import assert_rows

BUSY_DAY = datetime(1995, 3, 15)


@pytest.fixture(scope="module")
def orders() -> list[tuple]:
    rng, rows = random.Random(4), []
    for i, order_key in enumerate(rng.sample(range(-(2**61), 2**61), 6000)):
        customer_and_date = rng.choice([None, *range(40)]), rng.choice(
            [None, BUSY_DAY, datetime(1995, 3, rng.randint(1, 31), 2)]
        )
        rows.append(
            (order_key, *(customer_and_date if i % 3 else (7, BUSY_DAY)), None, None)
        )
    return rows


def test_order_numbers_match_in_memory_sort(spark, tables, orders):
    sorted_orders = sorted(
        orders, key=lambda order: (str(order[1]), order[2] or datetime.max, order[0])
    )
    by_customer = groupby(sorted_orders, lambda order: order[1])
    expected = [
        (customer, order[0], n)
        for customer, group in by_customer
        for n, order in enumerate(group, 1)
    ]
    assert_rows(numbered_orders(spark, tables(orders=orders)), expected)


def test_no_range_exceeds_ten_percent_of_rows(spark, orders):
    orders_df = create_small_df(spark, SCHEMAS["orders"], orders)
    ranged_df = with_range_number(
        orders_df, ["o_custkey", "o_orderdate", "o_orderkey"], "range"
    )
    assert ranged_df.groupBy("range").count().filter("count > 600").isEmpty()


def test_with_row_number_handles_duplicates_and_empty_input(spark):
    df = create_small_df(
        spark, "k string, n int", [("a", 2), ("a", None), ("a", 2), (None, 1)]
    )
    assert_rows(
        with_row_number(df, ["k"], ["n"]),
        [("a", None, 1), ("a", 2, 2), ("a", 2, 3), (None, 1, 1)],
    )
    assert with_row_number(df.limit(0), ["k"], ["n"]).isEmpty()
