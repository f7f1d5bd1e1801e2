"""Customer loyalty reports: cohort retention and recency, frequency and monetary (RFM) scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    month,
    sequence,
    trunc,
    unix_date,
    when,
    year,
    zeroifnull,
)

from larder.functions.clock import to_calendar_date
from larder.functions.numbers import to_money_decimal, integer_divide
from larder.operators.ranking import with_running_total
from larder.sources.scratch import materialize
from larder.sources.tables import read_table

# Each log-scale band spans a relative range of about 1/256 and is ranked in a single task.
_BANDS_PER_LOG_UNIT = 256


def _read_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders", exact_money=True).dropna(
        subset=["o_custkey", "o_orderdate"]
    )
    order_total = zeroifnull(to_money_decimal("o_totalprice"))
    return orders.select(
        "o_custkey",
        to_calendar_date("o_orderdate").alias("day"),
        order_total.alias("spent"),
    )


def _read_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_custkey", "o_custkey"
    )


def order_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by market segment and first order month.

    Orders are pre-aggregated by customer and month, so later window partitions and join groups are bounded by the
    number of months.
    """
    cohort_keys = ["c_mktsegment", "cohort_month"]
    monthly_activity = materialize(
        _read_dated_orders(spark, data_dir)
        .groupBy("o_custkey", trunc("day", "month").alias("month"))
        .agg(F.sum("spent").alias("spent"))
        .join(_read_customer_segments(spark, data_dir), "o_custkey")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("o_custkey"))
        )
        .groupBy(*cohort_keys, "month")
        .agg(count("*").alias("customers"), F.sum("spent").alias("spent"))
    )
    month_spine = (
        monthly_activity.filter("month = cohort_month")
        .select(
            *cohort_keys, monthly_activity.agg(F.max("month")).scalar().alias("last")
        )
        .select(
            *cohort_keys,
            explode(sequence(lit(0), _months_since("last"))).alias("months_since"),
        )
    )
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("months_since")
    cohort_size = first("customers").over(cohort_window)
    return (
        monthly_activity.withColumn("months_since", _months_since("month"))
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*cohort_keys, "months_since")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in ("customers", "spent")])
        .select(
            *cohort_keys,
            "months_since",
            cohort_size.alias("cohort_size"),
            col("customers").alias("active_customers"),
            (col("customers") / cohort_size).alias("retention"),
            col("spent").cast("double").alias("month_spent"),
            (F.sum("spent").over(cohort_window).cast("double") / cohort_size).alias(
                "spent_per_customer"
            ),
        )
    )


def _months_since(month_col: str) -> Column:
    return (
        12 * (year(month_col) - year("cohort_month"))
        + month(month_col)
        - month("cohort_month")
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, num_quantiles: int = 5
) -> DataFrame:
    """Score each customer with orders from 1 to ``num_quantiles`` on recency, frequency and spend.

    Each score is based on the fraction of customers with a strictly lower value. To avoid a global sort, exact score
    thresholds are computed from the count of each distinct value, and only the thresholds are collected to the driver.
    """
    customers = materialize(
        _read_dated_orders(spark, data_dir)
        .groupBy("o_custkey")
        .agg(
            F.max("day").alias("last_order_date"),
            count("*").alias("order_count"),
            F.sum("spent").alias("spent"),
        )
        .join(_read_customer_segments(spark, data_dir), "o_custkey")
    )
    metrics = {
        "recency_score": unix_date("last_order_date"),
        "frequency_score": col("order_count"),
        "spend_score": col("spent"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "name", "value"
    )
    value_counts = metric_values.groupBy("name", "value").count()
    band = floor(asinh("value") * _BANDS_PER_LOG_UNIT)
    quantile = integer_divide(
        num_quantiles * (col("running_total") - col("count")), col("group_total")
    ).alias("step")
    cumulative_counts = with_running_total(
        value_counts, ["name"], band, ["value"], col("count")
    )
    thresholds = (
        cumulative_counts.groupBy("name", quantile)
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            when(metrics[name] >= row.least, row.step + 1)
            for row in thresholds
            if row.name == name
        ]
        return array_max(array(lit(1), *candidate_scores)).alias(name)

    columns = ["o_custkey", "c_mktsegment", "last_order_date", "order_count"]
    return customers.select(
        *columns,
        col("spent").cast("double").alias("total_spent"),
        *map(compute_score, metrics),
    )
