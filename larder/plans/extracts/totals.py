"""Extracts that aggregate or deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from larder.functions.clock import to_calendar_date
from larder.functions.numbers import to_money_decimal
from larder.operators.events import SAVE, SEARCH, VIEW, is_type, session_spans
from larder.operators.tags import first_recipe_names
from larder.plans.event_log import clean_events
from larder.plans.preferences import ranked_preferences
from larder.plans.sessions import session_metrics
from larder.sources.tables import read_table

PRIORITIES = {"1-URGENT": "urgent", "2-HIGH": "high", "3-MEDIUM": "medium"}


def orders_by_day_and_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and maximum order total by day and priority."""
    orders = read_table(spark, data_dir, "orders")
    return orders.groupBy(
        to_calendar_date("o_orderdate").alias("ordered_on"), "o_orderpriority"
    ).agg(count("*").alias("order_count"), F.max("o_totalprice").alias("highest_total"))


def distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the survey answers."""
    return read_table(spark, data_dir, "customer_survey").dropDuplicates()


def distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw payloads in the log."""
    return (
        read_table(spark, data_dir, "website_activity")
        .select("event_details")
        .distinct()
    )


def answers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey answers per tag ID."""
    return (
        read_table(spark, data_dir, "customer_survey")
        .groupBy("tag_id")
        .agg(count("*").alias("answer_count"))
    )


def daily_rows_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows with a non-null session ID per day."""
    by_day = read_table(spark, data_dir, "website_activity").groupBy(
        to_calendar_date("event_timestamp").alias("event_day")
    )
    return by_day.agg(count("session_id").alias("rows_with_session"))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, recipe views and saves per day."""
    by_day = clean_events(spark, data_dir).groupBy(
        to_calendar_date("event_timestamp").alias("event_day")
    )
    actions = {"searches": SEARCH, "views": VIEW, "saves": SAVE}
    return by_day.agg(
        *[
            count_if(is_type(event_type)).alias(name)
            for name, event_type in actions.items()
        ]
    )


def daily_saves_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratio of saves to recipe views; null for days with no views."""
    save_rate = when(col("views") > 0, col("saves") / col("views"))
    return daily_action_counts(spark, data_dir).select(
        "event_day", save_rate.alias("saves_per_view")
    )


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp of each session."""
    return session_spans(read_table(spark, data_dir, "website_activity")).select(
        "session_id", "started_at"
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order date and the lowest priority across their orders."""
    by_customer = read_table(spark, data_dir, "orders").groupBy("o_custkey")
    return by_customer.agg(
        F.max(to_calendar_date("o_orderdate")).alias("last_order_date"),
        F.max("o_orderpriority").alias("lowest_priority"),
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each order's line item prices using exact decimal arithmetic."""
    by_order = read_table(spark, data_dir, "lineitem", exact_money=True).groupBy(
        "l_orderkey"
    )
    return by_order.agg(
        F.sum(to_money_decimal("l_extendedprice")).cast("double").alias("total_price")
    )


def daily_session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean session duration and search-to-view ratio by session start date."""
    by_day = session_metrics(spark, data_dir).groupBy(
        to_calendar_date("min_event_timestamp").alias("event_day")
    )
    return by_day.agg(
        avg("length_seconds").alias("mean_seconds"),
        avg("searches_per_recipe_view").alias("mean_ratio"),
    )


def example_recipe_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one example recipe name per tag. The minimum is used only to keep the result deterministic."""
    return first_recipe_names(read_table(spark, data_dir, "recipe"))


def preference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's first three tags into a comma-separated string."""
    concatenated_tags = expr(
        "listagg(tag_customer, ', ') WITHIN GROUP (ORDER BY rank_tag)"
    )
    return (
        ranked_preferences(spark, data_dir)
        .groupBy("customer_id")
        .agg(concatenated_tags.alias("preferences"))
    )


def largest_order_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's maximum order total into one column for each of the three highest priorities."""
    by_priority = (
        read_table(spark, data_dir, "orders")
        .groupBy("o_custkey")
        .pivot("o_orderpriority", list(PRIORITIES))
    )
    return by_priority.agg(F.max("o_totalprice")).withColumnsRenamed(PRIORITIES)
