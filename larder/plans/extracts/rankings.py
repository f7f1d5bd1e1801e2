"""Extracts that rank, sort or limit rows. Nulls sort as the largest value, and every ordering has a tie-breaker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    desc_nulls_first,
    isnull,
    try_divide,
)

from larder.operators.places import TOWN, standardize_town
from larder.operators.ranking import first_per_group, top_per_group, with_row_number
from larder.sources.tables import read_table


def numbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically."""
    orders = read_table(spark, data_dir, "orders")
    sort_keys = [isnull("o_orderdate"), "o_orderdate", "o_orderkey"]
    return with_row_number(orders, ["o_custkey"], sort_keys, "order_number").select(
        "o_custkey", "o_orderkey", "order_number"
    )


def largest_orders_per_customer(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each customer's top ``n`` orders by total price."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_custkey", "o_orderkey", "o_totalprice"
    )
    return top_per_group(
        orders, ["o_custkey"], [desc_nulls_first("o_totalprice"), "o_orderkey"], n
    )


def one_spelling_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate addresses by customer and standardized town, keeping one raw spelling."""
    addresses = read_table(spark, data_dir, "customer_address")
    standardized = addresses.select(
        "*", *standardize_town("customer_city", "customer_state")
    )
    return first_per_group(
        standardized, ["customer_id", *TOWN], ["customer_city", "customer_state"]
    ).drop(*TOWN)


def best_price_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the lowest unit price for each part."""
    unit_price = try_divide("l_extendedprice", "l_quantity").alias("unit_price")
    prices = read_table(spark, data_dir, "lineitem").select(
        "l_partkey", "l_orderkey", unit_price
    )
    return first_per_group(
        prices, ["l_partkey"], [asc_nulls_last("unit_price"), "l_orderkey"]
    )


def usual_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent order priority."""
    grouped = read_table(spark, data_dir, "orders").groupBy(
        "o_custkey", "o_orderpriority"
    )
    counts = grouped.agg(count("*").alias("order_count"))
    return first_per_group(
        counts, ["o_custkey"], [desc("order_count"), asc_nulls_last("o_orderpriority")]
    )


def customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort customers by email."""
    return read_table(spark, data_dir, "customer_data").orderBy(
        asc_nulls_last("email"), "customer_id"
    )


def customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort customers by last name, then first name."""
    sort_keys = [asc_nulls_last("last_name"), asc_nulls_last("first_name")]
    return read_table(spark, data_dir, "customer_data").orderBy(
        *sort_keys, "customer_id"
    )


def orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by order date, descending."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderdate"
    )
    return orders.orderBy(desc_nulls_first("o_orderdate"), "o_orderkey")


def newest_orders(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` latest orders. Each task keeps only its own top ``n``, which avoids a global sort."""
    return orders_newest_first(spark, data_dir).limit(n)


def log_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return ``n`` arbitrary log rows as a preview."""
    return read_table(spark, data_dir, "website_activity").limit(n)
