"""Extracts that clean or derive a column for every row of a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    ltrim,
    rtrim,
    trim,
    try_divide,
    upper,
    zeroifnull,
)

from larder.functions.clock import to_calendar_date, whole_seconds_between
from larder.functions.geo import make_point
from larder.functions.numbers import round_to_long
from larder.functions.payload import get_field_as_string, json_type
from larder.functions.text import remove_quotes, strip_quotes, title_case
from larder.operators.events import parse_log, session_spans
from larder.operators.extent import compute_max_spread
from larder.operators.places import with_valid_point
from larder.plans.event_log import read_log
from larder.plans.extracts.joins import geocoded_addresses
from larder.sources.scratch import materialize
from larder.sources.tables import read_table


def title_case_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each address's city to title case."""
    addresses = read_table(spark, data_dir, "customer_address")
    return addresses.select(
        "customer_id", "customer_city", title_case("customer_city").alias("city")
    )


def upper_case_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each address's state to uppercase."""
    addresses = read_table(spark, data_dir, "customer_address")
    return addresses.select(
        "customer_id", "customer_state", upper("customer_state").alias("state")
    )


def lower_case_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each customer's email to lowercase."""
    return read_table(spark, data_dir, "customer_data").select(
        "customer_id", lower("email").alias("email")
    )


def trimmed_recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each recipe name."""
    return read_table(spark, data_dir, "recipe").select(
        "recipe_id", trim("recipe_name").alias("recipe_name")
    )


def city_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leading and trailing spaces in each raw city value."""
    city = col("customer_city")
    return read_table(spark, data_dir, "customer_address").select(
        "customer_id",
        city,
        (length(city) - length(ltrim(city))).alias("leading_spaces"),
        (length(city) - length(rtrim(city))).alias("trailing_spaces"),
    )


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's first and last name; null if either is null."""
    full_name = concat("first_name", lit(" "), "last_name").alias("customer_name")
    return read_table(spark, data_dir, "customer_data").select("customer_id", full_name)


def raw_recipe_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recipe's tag list into one row per raw element."""
    return read_table(spark, data_dir, "recipe").select(
        "recipe_id", explode("tag_list").alias("element")
    )


def unwrapped_recipe_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the surrounding double quotes from each tag list element."""
    return raw_recipe_tags(spark, data_dir).withColumn("tag", strip_quotes("element"))


def unquoted_recipe_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all double quotes from each tag list element."""
    return raw_recipe_tags(spark, data_dir).withColumn("tag", remove_quotes("element"))


def _select_line_item_column(
    spark: SparkSession, data_dir: str, column: Column
) -> DataFrame:
    return read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey", column
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line item's unit price; null if the quantity is 0."""
    return _select_line_item_column(
        spark, data_dir, try_divide("l_extendedprice", "l_quantity").alias("unit_price")
    )


def unit_prices_to_the_cent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line item's unit price, rounded half up to two decimal places."""
    return unit_prices(spark, data_dir).withColumn(
        "unit_price", F.round("unit_price", 2)
    )


def whole_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line item's price to a whole number, with halves rounded away from zero."""
    return _select_line_item_column(
        spark, data_dir, F.round("l_extendedprice").alias("whole_price")
    )


def integer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each order's total to the nearest integer; null if it is not finite or overflows a 64-bit long."""
    total = round_to_long("o_totalprice").alias("whole_total")
    return read_table(spark, data_dir, "orders").select("o_orderkey", total)


def log_row_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar date of each log row."""
    log = read_table(spark, data_dir, "website_activity")
    return log.select(
        "event_id",
        "event_timestamp",
        to_calendar_date("event_timestamp").alias("event_day"),
    )


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration in seconds, with start and end times truncated to whole seconds."""
    spans = session_spans(read_table(spark, data_dir, "website_activity"))
    return spans.select(
        "session_id",
        whole_seconds_between("started_at", "ended_at").alias("length_seconds"),
    )


def payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each log row's payload; null if it cannot be parsed."""
    return parse_log(read_log(spark, data_dir)).select(
        "event_id", json_type("payload").alias("json_type")
    )


def typed_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw search term from each log row; null if there is none."""
    term = get_field_as_string("payload", "event_details", "search_term").alias(
        "search_term"
    )
    return parse_log(read_log(spark, data_dir)).select("event_id", term)


def address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longitude and latitude of each geocoded address, in that order."""
    points = geocoded_addresses(spark, data_dir).select(
        "customer_id", make_point("long", "lat").alias("point")
    )
    return points.select("customer_id", "point.*")


def customer_address_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum pairwise distance in km between each customer's addresses; 0 if all share one point."""
    points = with_valid_point(geocoded_addresses(spark, data_dir)).filter(
        col("customer_id").isNotNull()
    )
    points = materialize(points.select("customer_id", "point").distinct())
    max_distances = (
        points.select("customer_id")
        .distinct()
        .join(compute_max_spread(points, ["customer_id"]), "customer_id", "left")
    )
    return max_distances.select("customer_id", zeroifnull("spread_km").alias("span_km"))
