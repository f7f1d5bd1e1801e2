"""Bucket orders and line items for repeated joins, and aggregate their charges with exact decimal arithmetic."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from larder.functions.clock import to_calendar_date
from larder.operators.reshape import create_small_df, union_by_name
from larder.session import run_concurrently, get_shuffle_partition_count
from larder.sources.bucketed import MAX_BUCKETS, BucketedTable
from larder.sources.catalog import TRIAL_DATABASE, default_database
from larder.sources.scratch import create_scratch_folder
from larder.sources.tables import read_raw_table

EXACT_TYPES = {
    "l_extendedprice": "decimal(20,2)",
    "l_discount": "decimal(4,2)",
    "l_tax": "decimal(4,2)",
}
ORDERS_TABLE = "orders_by_key"
ITEMS_TABLE = "lineitem_by_order"
ROLLUP_COLUMNS = ["o_orderpriority", "order_year", "order_month"]
CENT = Decimal("0.01")


def order_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket orders and line items by order key, and return exact charge totals by priority, year and month.

    Writes the ``orders_by_key`` and ``lineitem_by_order`` tables under ``output_dir``. A rerun repoints the tables
    to new files. ``buckets`` defaults to the shuffle partition count, capped at ``MAX_BUCKETS``.
    """
    orders, items = write_bucketed_order_tables(
        read_raw_table(spark, data_dir, "orders"),
        read_raw_table(spark, data_dir, "lineitem"),
        database or default_database(output_dir),
        output_dir or create_scratch_folder(spark),
        buckets or min(get_shuffle_partition_count(spark), MAX_BUCKETS),
    )
    return ledger_totals(items.join(orders))


def order_reconciliation(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Reconcile order totals against line item charges, and flag orphaned line items and orders with no items.

    ``database`` holds the two bucketed tables written by ``order_ledger``, which are compared without a shuffle. If
    omitted, the tables are first written to this job's own trial database, so existing ledgers are unaffected.
    """
    if database is None:
        database = f"{TRIAL_DATABASE}_reconciliation"
        order_ledger(spark, data_dir, database=database)
    return reconcile(
        *[
            BucketedTable.open(spark, f"{database}.{name}")
            for name in (ORDERS_TABLE, ITEMS_TABLE)
        ]
    )


def reconcile(orders: BucketedTable, items: BucketedTable) -> DataFrame:
    """Return one row per order key in either table, with its exact amounts and the first matching ``status``.

    In order of precedence: ``no_order``, ``no_lines``, ``unpriced`` (the total or any line charge is null),
    ``balanced`` (within a rounding tolerance of one cent per line), then ``overstated`` or ``understated``.
    """
    agg_exprs = [
        count("*").alias("lines"),
        count(_charge()).alias("charges"),
        F.sum(_charge()).alias("charged"),
    ]
    stated_total = (
        col("o_totalprice").cast("string").try_cast(EXACT_TYPES["l_extendedprice"])
    )
    line_count = col("lines")
    difference = stated_total - col("charged")
    status = (
        when(col("o_orderkey").isNull(), "no_order")
        .when(line_count.isNull(), "no_lines")
        .when(stated_total.isNull() | (col("charges") < line_count), "unpriced")
        .when(F.abs(difference) <= line_count * CENT, "balanced")
        .when(difference > 0, "overstated")
        .otherwise("understated")
    )
    return items.totals_beside(orders, agg_exprs).select(
        coalesce("o_orderkey", "l_orderkey").alias("order_key"),
        "o_custkey",
        zeroifnull(line_count).alias("line_count"),
        stated_total.alias("stated"),
        "charged",
        difference.alias("difference"),
        status.alias("status"),
    )


def write_bucketed_order_tables(
    orders: DataFrame, items: DataFrame, database: str, output_dir: str, buckets: int
) -> list[BucketedTable]:
    """Write all rows and columns of orders and line items as two bucketed tables that join without a shuffle.

    Line item prices and rates are cast to decimal via string and rounded half up, so 1.005 becomes 1.01. Non-finite
    or overflowing values become null. Decimal inputs are never converted to floating point.
    """
    casts = {
        name: col(name).cast("string").try_cast(dtype)
        for name, dtype in EXACT_TYPES.items()
    }

    def write_table(
        df: DataFrame, name: str, bucket_key: str, unique: bool
    ) -> BucketedTable:
        # Cast the bucket key to long because integers of different widths hash differently.
        widened = df.withColumn(bucket_key, col(bucket_key).cast("long"))
        return BucketedTable.store(
            widened, database, name, output_dir, bucket_key, buckets, unique
        )

    tables = [
        (orders, ORDERS_TABLE, "o_orderkey", True),
        (items.withColumns(casts), ITEMS_TABLE, "l_orderkey", False),
    ]
    return run_concurrently(
        orders.sparkSession, [partial(write_table, *table) for table in tables]
    )


def ledger_totals(items: DataFrame) -> DataFrame:
    """Roll up counts and exact sums at four levels, given line items already joined to their orders.

    ``level`` 3 groups by priority, year and month, 2 by priority and year, 1 by priority, and 0 is the grand total,
    which is returned even for empty input. A line with a null price or rate has a null charge and counts as uncharged.
    """
    day = to_calendar_date("o_orderdate")
    monthly = items.groupBy(
        ROLLUP_COLUMNS[0],
        year(day).alias(ROLLUP_COLUMNS[1]),
        month(day).alias(ROLLUP_COLUMNS[2]),
    ).agg(
        count("*").alias("line_count"),
        count_if(_charge().isNull()).alias("uncharged_lines"),
        F.sum("l_extendedprice").alias("gross"),
        F.sum(_charge()).alias("charged"),
    )
    # Roll up the monthly aggregates. Rolling up the line items directly would expand each into four rows.
    dtypes = {
        "line_count": "long",
        "uncharged_lines": "long",
        "gross": "decimal(38,2)",
        "charged": "decimal(38,6)",
    }
    sums = [
        coalesce(F.sum(name), lit(0).cast(dtype)).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    level = (len(ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("level")
    grand_total = create_small_df(items.sparkSession, "level int", [(0,)])
    return (
        union_by_name([monthly.rollup(*ROLLUP_COLUMNS).agg(level, *sums), grand_total])
        .groupBy("level", *ROLLUP_COLUMNS)
        .agg(*sums)
    )


def _charge() -> Column:
    """Return the price after discount and tax. Its precision is at most 32, so Spark rounds neither it nor its sums."""
    one = lit(1).cast("decimal(1,0)")
    return col("l_extendedprice") * (one - col("l_discount")) * (one + col("l_tax"))
