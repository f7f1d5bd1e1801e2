"""Extracts that filter rows and select columns from a single table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, trim

from larder.functions.numbers import to_money_decimal
from larder.operators.orders import SEGMENT
from larder.operators.places import REPORT_TOWNS, is_in_towns
from larder.plans.event_log import clean_events
from larder.plans.orders import segment_orders
from larder.sources.scratch import create_scratch_folder
from larder.sources.stored import SnapshotTable
from larder.sources.tables import read_table


def typed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer addresses."""
    return read_table(spark, data_dir, "customer_address")


def above_average_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total spend is above average. Orders with a null customer key are excluded."""
    orders = read_table(spark, data_dir, "orders", exact_money=True).filter(
        col("o_custkey").isNotNull()
    )
    spend = orders.groupBy("o_custkey").agg(
        F.sum(to_money_decimal("o_totalprice")).alias("sum")
    )
    avg_spend = spend.agg(avg("sum")).scalar()
    return spend.filter(col("sum") > avg_spend).select(
        "o_custkey", col("sum").cast("double").alias("total_spent")
    )


def store_segment_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the automobile segment's urgent orders to a snapshot table and read it back."""
    path = f"{output_dir or create_scratch_folder(spark)}/segment_orders"
    return SnapshotTable.store(segment_orders(spark, data_dir), path)


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mailing list of each account's trimmed first name and email."""
    return read_table(spark, data_dir, "customer_data").select(
        col("customer_id").alias("account"),
        trim("first_name").alias("greeting_name"),
        trim("email").alias("recipient"),
    )


def answer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all survey answers with the column names used by the help desk."""
    return read_table(spark, data_dir, "customer_survey").toDF(
        "account", "chosen_tag", "still_holds"
    )


def segment_customers(
    spark: SparkSession, data_dir: str, segment: str = SEGMENT
) -> DataFrame:
    """Return the customers in the given market segment."""
    return read_table(spark, data_dir, "customer").filter(
        col("c_mktsegment") == segment
    )


def active_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active survey answers. Rows with a null ``is_active`` are excluded."""
    return read_table(spark, data_dir, "customer_survey").filter(col("is_active"))


def addresses_in_cities(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = REPORT_TOWNS["KY"]
) -> DataFrame:
    """Return the addresses whose trimmed city is in ``cities``, regardless of state."""
    return typed_addresses(spark, data_dir).filter(trim("customer_city").isin(*cities))


def addresses_in_report_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses in the distance report's towns, including those with no matching customer."""
    return typed_addresses(spark, data_dir).filter(is_in_towns(REPORT_TOWNS))


def recipe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with a non-null recipe ID."""
    return clean_events(spark, data_dir).filter(col("recipe_id").isNotNull())


def small_line_items(
    spark: SparkSession, data_dir: str, max_quantity: float = 3
) -> DataFrame:
    """Return the line items with a quantity of at most ``max_quantity``."""
    return read_table(spark, data_dir, "lineitem").filter(
        col("l_quantity") <= max_quantity
    )
