"""Filter orders and rank their line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_first, expr

from larder.functions.clock import to_calendar_date
from larder.functions.numbers import to_money_decimal
from larder.operators.ranking import top_per_group
from larder.operators.reshape import pivot_by_rank

# Default market segment and order priority for the order reports.
SEGMENT = "AUTOMOBILE"
PRIORITY = "1-URGENT"

PART_COLUMNS = {
    "l_partkey": "part_{}_key",
    "l_quantity": "part_{}_quantity",
    "l_extendedprice": "part_{}_total_spent",
}


def orders_in_segment(
    customers: DataFrame,
    orders: DataFrame,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
) -> DataFrame:
    """Return orders with the given priority placed by customers in the given market segment."""
    segment_customers = customers.filter(col("c_mktsegment") == segment)
    return (
        orders.filter(col("o_orderpriority") == priority)
        .join(segment_customers, col("o_custkey") == col("c_custkey"), "left_semi")
        .select(
            "o_orderkey",
            "o_custkey",
            to_calendar_date("o_orderdate").alias("o_orderdate"),
            "o_totalprice",
        )
    )


def join_line_items(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join line items to the given orders on the order key."""
    return line_items.join(orders, col("l_orderkey") == col("o_orderkey"))


def top_items_by_price(
    line_items: DataFrame, orders: DataFrame, n: int = 3
) -> DataFrame:
    """Return each customer's top ``n`` line items by price, with their ``price_rank``. Null prices rank first."""
    tiebreakers = [
        asc_nulls_last(column) for column in ("l_orderkey", "l_partkey", "l_quantity")
    ]
    order_by = [desc_nulls_first("l_extendedprice"), *tiebreakers]
    ranked = top_per_group(
        join_line_items(line_items, orders), ["o_custkey"], order_by, n, "price_rank"
    )
    return ranked.select(
        "o_custkey",
        "price_rank",
        "l_orderkey",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "o_orderdate",
    )


def item_summary() -> list[Column]:
    """Return aggregates for a customer's ranked items: latest order date, order numbers by rank, and total spend."""
    return [
        F.max("o_orderdate").alias("last_order_date"),
        expr(
            "listagg(string(l_orderkey), ', ') WITHIN GROUP (ORDER BY price_rank)"
        ).alias("order_numbers"),
        F.sum(to_money_decimal("l_extendedprice")).cast("double").alias("total_spent"),
    ]


def pivot_ranked_items(
    ranked_items: DataFrame, n: int = 3, *aggregates: Column
) -> DataFrame:
    """Pivot items to one row per customer with all ``n`` ranks. Any extra ``aggregates`` precede the item columns."""
    return (
        ranked_items.groupBy("o_custkey")
        .agg(
            *aggregates,
            *pivot_by_rank("price_rank", PART_COLUMNS, n),
            count("*").alias("_items")
        )
        .filter(col("_items") >= n)
        .drop("_items")
    )
