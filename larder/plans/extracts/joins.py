"""Extracts that join tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, upper

from larder.functions.clock import to_calendar_date
from larder.functions.geo import make_point
from larder.operators.events import session_spans
from larder.operators.lookups import lookup_join
from larder.operators.orders import join_line_items
from larder.operators.places import (
    address_towns,
    geocode,
    with_anchor_distances,
    with_stored_location,
)
from larder.plans.extracts.selections import segment_customers
from larder.plans.geocoding import city_dedup, supplier_geocode
from larder.plans.orders import top_line_items
from larder.plans.preferences import active_preference_count, ranked_preferences
from larder.plans.sessions import daily_top_recipe
from larder.sources.scratch import materialize
from larder.sources.tables import read_table


def answers_with_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join survey answers to tags, returning all answer columns and the tag text."""
    answers = read_table(spark, data_dir, "customer_survey").alias("answer")
    tags = read_table(spark, data_dir, "recipe_tags").alias("tag")
    return answers.join(tags, col("answer.tag_id") == col("tag.tag_id")).select(
        "answer.*", "tag_property"
    )


def answers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join survey answers to customers and tags to add the email and tag text."""
    return (
        read_table(spark, data_dir, "customer_survey")
        .join(read_table(spark, data_dir, "customer_data"), "customer_id")
        .join(read_table(spark, data_dir, "recipe_tags"), "tag_id")
        .select("customer_id", "email", "tag_id", "tag_property")
    )


def dated_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items to orders to add the customer key and order date."""
    items = join_line_items(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders")
    )
    return items.select(
        "l_orderkey",
        "l_partkey",
        "o_orderkey",
        "o_custkey",
        to_calendar_date("o_orderdate").alias("ordered_on"),
    )


def geocoded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the addresses that match the city lookup table, including those with no matching customer."""
    return geocode(
        address_towns(read_table(spark, data_dir, "customer_address")),
        city_dedup(spark, data_dir),
    )


def addresses_in_supplier_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses in each geocoded supplier's town, matching even if the state is appended to the city."""
    suppliers = supplier_geocode(spark, data_dir).select(
        "supplier_id", upper(concat("supplier_city", "supplier_state")).alias("town")
    )
    towns = address_towns(read_table(spark, data_dir, "customer_address"))
    counts = towns.groupBy(upper(concat("city", "state")).alias("town")).agg(
        count("*").alias("address_count")
    )
    return (
        suppliers.distinct().join(counts, "town").select("supplier_id", "address_count")
    )


def first_preference_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and alphabetically first tag of each customer who answered the survey."""
    customers = read_table(spark, data_dir, "customer_data").withColumnRenamed(
        "customer_id", "account"
    )
    join_condition = (col("account") == col("customer_id")) & (col("rank_tag") == 1)
    return customers.join(ranked_preferences(spark, data_dir), join_condition).select(
        "customer_id", "email", "tag_customer"
    )


def customers_with_preference_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their count of active survey answers; null if they have none."""
    customers = read_table(spark, data_dir, "customer_data").select(
        "customer_id", "email"
    )
    return customers.join(
        active_preference_count(spark, data_dir), "customer_id", "left"
    )


def address_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each address to every stored location of its town, ignoring case and padding; null if unmatched."""
    addresses = read_table(spark, data_dir, "customer_address")
    joined = with_stored_location(addresses, read_table(spark, data_dir, "us_cities"))
    return joined.select(*addresses.columns, "geo_location.lon", "geo_location.lat")


def town_anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses at each geocoded point and add its distances in miles to Chicago and Gary."""
    addresses = geocoded_addresses(spark, data_dir).withColumn(
        "geo_location", make_point("long", "lat")
    )
    points = addresses.groupBy("city", "state", "geo_location").agg(
        count("*").alias("address_count")
    )
    return with_anchor_distances(points, read_table(spark, data_dir, "us_cities"))


def sessions_with_top_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to the top recipe of its start date, if that date has one."""
    spans = session_spans(read_table(spark, data_dir, "website_activity"))
    start_dates = spans.select(
        "session_id", to_calendar_date("started_at").alias("event_day")
    )
    return lookup_join(
        start_dates, daily_top_recipe(spark, data_dir), "event_day"
    ).select(*start_dates.columns, "recipe_id")


def orders_of_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders from customers in the automobile segment, regardless of priority."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderpriority"
    )
    return orders.join(
        segment_customers(spark, data_dir),
        col("o_custkey") == col("c_custkey"),
        "left_semi",
    )


def top_three_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top three urgent line item prices into columns for each automobile customer with at least three."""
    ranked = materialize(
        top_line_items(spark, data_dir).select(
            "o_custkey", "price_rank", "l_extendedprice"
        )
    )
    prices_by_rank = [
        ranked.filter(col("price_rank") == rank).select(
            "o_custkey", col("l_extendedprice").alias(f"price_{rank}")
        )
        for rank in (1, 2, 3)
    ]
    return reduce(lambda left, right: left.join(right, "o_custkey"), prices_by_rank)
