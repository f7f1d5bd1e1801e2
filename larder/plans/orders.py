"""Reports on customer order spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    flatten,
    get,
    sort_array,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from larder.functions.numbers import (
    is_finite,
    to_money_decimal,
    cast_decimals_to_double,
)
from larder.operators.orders import (
    PRIORITY,
    SEGMENT,
    item_summary,
    join_line_items,
    pivot_ranked_items,
    orders_in_segment,
    top_items_by_price,
)
from larder.operators.ranking import top_per_group
from larder.sources.tables import read_table


def segment_orders(
    spark: SparkSession, data_dir: str, segment: str = SEGMENT, priority: str = PRIORITY
) -> DataFrame:
    """Return the orders for the given market segment and priority."""
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    return orders_in_segment(customers, orders, segment, priority)


def _exact_top_items(
    spark: SparkSession, data_dir: str, segment: str, priority: str, n: int
) -> DataFrame:
    orders = segment_orders(spark, data_dir, segment, priority)
    return top_items_by_price(
        read_table(spark, data_dir, "lineitem", exact_money=True), orders, n
    )


def top_line_items(
    spark: SparkSession,
    data_dir: str,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
    n: int = 3,
) -> DataFrame:
    """Return each customer's top ``n`` line items by price for the given segment and priority, one per row."""
    return cast_decimals_to_double(
        _exact_top_items(spark, data_dir, segment, priority, n)
    )


def order_summary(
    spark: SparkSession,
    data_dir: str,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
    n: int = 3,
) -> DataFrame:
    """Return the latest order date, order numbers and total spend of each customer's top ``n`` line items by price."""
    return (
        _exact_top_items(spark, data_dir, segment, priority, n)
        .groupBy("o_custkey")
        .agg(*item_summary())
    )


def ranks_to_columns(
    spark: SparkSession,
    data_dir: str,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
    n: int = 3,
) -> DataFrame:
    """Pivot each customer's top ``n`` line items by price into columns, dropping customers with fewer than ``n``."""
    return pivot_ranked_items(top_line_items(spark, data_dir, segment, priority, n), n)


def top_urgent_parts(
    spark: SparkSession,
    data_dir: str,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
    n: int = 3,
    customers: int = 100,
) -> DataFrame:
    """Pivot and summarize each customer's top ``n`` line items by price.

    The result is sorted by the latest order date among those items, newest first, and limited to ``customers`` rows.
    """
    ranked_items = _exact_top_items(spark, data_dir, segment, priority, n)
    report = cast_decimals_to_double(
        pivot_ranked_items(ranked_items, n, *item_summary())
    )
    return report.orderBy(desc_nulls_first("last_order_date"), "o_custkey").limit(
        customers
    )


def top_parts_by_spend(
    spark: SparkSession,
    data_dir: str,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
    n: int = 3,
) -> DataFrame:
    """Return each customer's top ``n`` parts by total spend, summed across repeat purchases."""
    valid_items = read_table(spark, data_dir, "lineitem", exact_money=True).filter(
        col("l_partkey").isNotNull() & is_finite("l_extendedprice")
    )
    part_spend = (
        join_line_items(valid_items, segment_orders(spark, data_dir, segment, priority))
        .groupBy("o_custkey", "l_partkey")
        .agg(
            F.sum(to_money_decimal("l_extendedprice")).alias("spent"),
            F.sum("l_quantity").alias("quantity"),
            # Counting the join key directly would reuse the join's partitioning and stop Spark splitting skewed orders.
            count_distinct(bitwise_not("l_orderkey")).alias("order_count"),
        )
    )
    return (
        top_per_group(part_spend, ["o_custkey"], [desc("spent"), "l_partkey"], n)
        .join(
            read_table(spark, data_dir, "part"),
            col("l_partkey") == col("p_partkey"),
            "left",
        )
        .withColumn("total_spent", col("spent").cast("double"))
        .select(
            "o_custkey",
            "position",
            "l_partkey",
            "p_name",
            "total_spent",
            "quantity",
            "order_count",
        )
    )


def segment_priority_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend by segment and priority, and the share from each customer's top three line items by price.

    Line items are scanned once and pre-aggregated per order before the join to orders. To handle skew, the partial
    aggregations also group by input partition ID, so no group exceeds one partition even for a large order or customer.
    """

    def aggregate_spend(df: DataFrame, *keys: str) -> DataFrame:
        top_three = F.slice(sort_array(flatten(collect_list("top")), asc=False), 1, 3)
        return df.groupBy(*keys).agg(
            F.sum("spent").alias("spent"), top_three.alias("top")
        )

    line_items = read_table(spark, data_dir, "lineitem", exact_money=True)
    items = line_items.select(
        "l_orderkey", to_money_decimal("l_extendedprice").alias("spent")
    )
    valid_items = items.dropna().withColumns(
        {"top": array("spent"), "split": spark_partition_id()}
    )
    joined = join_line_items(
        aggregate_spend(valid_items, "l_orderkey", "split"),
        read_table(spark, data_dir, "orders"),
    )
    group_keys = ["o_custkey", "o_orderpriority"]
    return (
        aggregate_spend(aggregate_spend(joined, *group_keys, "split"), *group_keys)
        .withColumn("top", sum(zeroifnull(get("top", i)) for i in range(3)))
        .join(
            read_table(spark, data_dir, "customer"),
            col("o_custkey") == col("c_custkey"),
        )
        .groupBy("c_mktsegment", "o_orderpriority")
        .agg(
            count("spent").alias("customer_count"),
            F.sum("spent").cast("double").alias("total_spent"),
            F.sum("top").cast("double").alias("top_three_spent"),
        )
        .withColumn("top_three_share", try_divide("top_three_spent", "total_spent"))
    )
