"""Tests for bucketed tables, the order ledger, and prices that exceed floating-point precision."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from larder.cli import find_jobs
from larder.operators.reshape import create_small_df
from larder.plans.ledger import (
    ITEMS_TABLE,
    ORDERS_TABLE,
    order_ledger,
    order_reconciliation,
)
from larder.plans.ledger_sql import ORDER_LEDGER, ORDER_RECONCILIATION
from larder.sources.bucketed import BucketedTable
from tests.support import (
    NO_BROADCAST,
    Stopped,
    assert_matches_sql,
    assert_rows,
    final_plan,
    query,
    collect_rows,
    settings,
    fail_before_publish,
)

URGENT = "1-URGENT"


def test_order_ledger_returns_expected_rollup(spark, tables):
    orders = [
        (1, 1, datetime(1995, 1, 31, 23, 59), 0.0, URGENT),
        (2, 1, datetime(1995, 2, 1), 0.0, URGENT),
        (3, 1, None, 0.0, None),
        (4, 1, datetime(1996, 1, 1), 0.0, "without lines"),
    ]
    line_items = [
        *[(1, 1, 1.0, 1.005, 0.105, 0.07)] * 2,
        (2, 1, 1.0, 10.0, None, 0.0),
        (2, 1, 1.0, 20.0, 0.0, 100.0),
        (3, 1, 1.0, float("nan"), 0.0, 0.0),
        (3, 1, 1.0, 1e18, 0.0, 0.0),
        (9, 1, 1.0, 5.0, 0.0, 0.0),
    ]
    # Two line items at 1.01 * 0.89 * 1.07 each.
    charged = Decimal("1.923646")
    expected = [
        (3, URGENT, 1995, 1, 2, 0, Decimal("2.02"), charged),
        (3, URGENT, 1995, 2, 2, 2, 30, 0),
        (2, URGENT, 1995, None, 4, 2, Decimal("32.02"), charged),
        (1, URGENT, None, None, 4, 2, Decimal("32.02"), charged),
        *[(level, None, None, None, 2, 2, 0, 0) for level in (1, 2, 3)],
        (0, None, None, None, 6, 4, Decimal("32.02"), charged),
    ]
    assert_rows(
        order_ledger(spark, tables(orders=orders, lineitem=line_items)), expected
    )
    assert_rows(order_ledger(spark, tables()), [(0, None, None, None, 0, 0, 0, 0)])


def test_large_decimal_prices_keep_precision_until_final_cast(spark, tables):
    data_dir = tables(
        customer=[(1, "AUTOMOBILE")], orders=[(1, 1, datetime(1995, 1, 1), 0.0, URGENT)]
    )
    # As doubles, the first two prices would be equal and all three would sum to 0.
    prices = [
        Decimal("400000000000000000.01"),
        Decimal("400000000000000000.02"),
        Decimal("-799999999999999999.99"),
    ]
    schema = "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice decimal(20,2), l_discount double"
    line_items_df = create_small_df(
        spark, schema, [(1, 7, float(n), price, 0.01) for n, price in enumerate(prices)]
    )
    pq.write_table(
        line_items_df.withColumn("l_tax", lit(0.03)).toArrow(),
        f"{data_dir}/lineitem.parquet",
    )

    grand_total = order_ledger(spark, data_dir).filter("level = 0").first()
    assert (grand_total.gross, grand_total.charged) == (
        Decimal("0.04"),
        Decimal("0.040788"),
    )
    assert_rows(
        spark.table(f"larder_trial.{ITEMS_TABLE}").select("l_extendedprice"),
        [(price,) for price in prices],
    )
    jobs = find_jobs()
    assert collect_rows(jobs["order_totals"](spark, data_dir)) == [(1, 0.04)]
    for job_name in (
        "order_summary",
        "top_urgent_parts",
        "top_parts_by_spend",
        "segment_priority_spend",
    ):
        assert jobs[job_name](spark, data_dir).first().total_spent == 0.04
    assert_rows(
        jobs["top_line_items"](spark, data_dir).select("price_rank", "l_quantity"),
        [(1, 1.0), (2, 0.0), (3, 2.0)],
    )


def test_bucketed_catalog_tables_join_without_shuffle_or_sort(
    spark, small_dir, tmp_path
):
    order_ledger(spark, small_dir, str(tmp_path), "book", buckets=5)
    sql_template = "SELECT l_orderkey, l_linenumber, o_custkey FROM {} JOIN {} ON l_orderkey = o_orderkey"
    with settings(spark, NO_BROADCAST):
        joined_df = spark.sql(
            sql_template.format(f"book.{ITEMS_TABLE}", f"book.{ORDERS_TABLE}")
        )
        plan = final_plan(joined_df)
        assert (
            "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
        )
        assert_rows(
            joined_df, query(small_dir, sql_template.format("lineitem", "orders"))
        )
        reconciled_df = order_reconciliation(spark, "not read", "book")
        assert "Exchange" not in final_plan(reconciled_df)
        assert_matches_sql(reconciled_df, small_dir, ORDER_RECONCILIATION)


def test_reconciliation_statuses_and_tolerance_boundaries(spark, tables):
    order_totals = {
        1: 19.82,
        2: 19.83,
        3: 19.78,
        4: 19.77,
        5: float("nan"),
        6: 19.8,
        7: 1.0,
    }
    # Two line items at 10 * 0.9 * 1.1 each.
    line_items = [(key, 1, 1.0, 10.0, 0.1, 0.1) for key in (1, 2, 3, 4, 5, 6, 8)] * 2
    charged = Decimal("19.8")
    orders = [(key, 50, None, total, None) for key, total in order_totals.items()]
    expected = [
        (1, 50, 2, Decimal("19.82"), charged, Decimal("0.02"), "balanced"),
        (2, 50, 2, Decimal("19.83"), charged, Decimal("0.03"), "overstated"),
        (3, 50, 2, Decimal("19.78"), charged, Decimal("-0.02"), "balanced"),
        (4, 50, 2, Decimal("19.77"), charged, Decimal("-0.03"), "understated"),
        (5, 50, 2, None, charged, None, "unpriced"),
        (6, 50, 3, charged, charged, 0, "unpriced"),
        (7, 50, 0, 1, None, None, "no_lines"),
        (8, None, 2, None, charged, None, "no_order"),
    ]
    data_dir = tables(
        orders=orders, lineitem=[*line_items, (6, 1, 1.0, None, 0.0, 0.0)]
    )
    assert_rows(order_reconciliation(spark, data_dir), expected)


def test_reruns_replace_tables_after_failure_or_bucket_count_change(
    spark, awkward_dir, tmp_path
):
    with fail_before_publish(ITEMS_TABLE), pytest.raises(Stopped):
        order_ledger(spark, awkward_dir, str(tmp_path), "reruns", buckets=3)
    for num_buckets in (3, 3, 4):
        ledger_df = order_ledger(
            spark, awkward_dir, str(tmp_path), "reruns", num_buckets
        )
        assert_matches_sql(ledger_df, awkward_dir, ORDER_LEDGER)
        items_table = BucketedTable.open(spark, f"reruns.{ITEMS_TABLE}")
        assert (
            items_table.rows.count(),
            items_table.buckets,
            len(items_table.rows.inputFiles()),
        ) == (900, num_buckets, num_buckets)
    assert {row.tableName for row in spark.sql("SHOW TABLES IN reruns").collect()} == {
        ITEMS_TABLE,
        ORDERS_TABLE,
    }
    assert (
        len(list(tmp_path.glob(f"{ITEMS_TABLE}/*-whole-*/*.parquet"))) == 3 + 3 + 3 + 4
    )


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.sql(
        "CREATE DATABASE managed LOCATION {folder}", folder=str(tmp_path / "theirs")
    )
    spark.range(3).write.saveAsTable("managed.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        BucketedTable.store(
            spark.range(1), "managed", "numbers", str(tmp_path / "ours"), "id", 2
        )
    assert spark.table("managed.numbers").count() == 3


def test_hot_key_is_written_and_joined_across_multiple_tasks(spark, tmp_path):
    skewed_key = when(col("id") % 3 == 0, 7).when(col("id") > 5, col("id") % 1000)
    child_df = spark.range(330_000, numPartitions=6).select(
        "id", skewed_key.alias("child")
    )
    parent_table = BucketedTable.store(
        spark.range(900).toDF("parent"),
        "skew",
        "parents",
        str(tmp_path),
        "parent",
        8,
        True,
    )
    child_table = BucketedTable.store(
        child_df, "skew", "children", str(tmp_path), "child", 8
    )
    assert child_table.hot_keys == [7]
    files_per_bucket = Counter(
        re.search(r"_(\d{5})\.", file)[1] for file in child_table.rows.inputFiles()
    )
    assert sorted(files_per_bucket.values()) == [1] * 7 + [7]

    with settings(spark, NO_BROADCAST):
        rows_per_partition = collect_rows(
            child_table.join(parent_table).groupBy(spark_partition_id()).count()
        )
        assert max(count for _, count in rows_per_partition) < 50_000
        for how in ("inner", "left"):
            agg_exprs = [F.count("*"), F.sum("id"), F.sum("parent")]
            expected_df = child_df.join(
                parent_table.rows, col("child") == col("parent"), how
            )
            assert_rows(
                child_table.join(parent_table, how).agg(*agg_exprs),
                collect_rows(expected_df.agg(*agg_exprs)),
            )


def test_hot_and_null_keys_are_aggregated_across_multiple_tasks(spark, tmp_path):
    skewed_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    child_df = spark.range(330_000, numPartitions=6).select(
        "id", skewed_key.alias("child")
    )
    parent_df = spark.range(-5, 900)
    parent_table = BucketedTable.store(
        parent_df.toDF("parent"), "nulls", "parents", str(tmp_path), "parent", 8, True
    )
    child_table = BucketedTable.store(
        child_df, "nulls", "children", str(tmp_path), "child", 8
    )
    assert child_table.hot_keys == [7, None]

    agg_exprs = [F.count("*"), F.sum("id")]
    expected_df = parent_table.rows.join(
        child_df.groupBy("child").agg(*agg_exprs), col("parent") == col("child"), "full"
    )
    with settings(spark, NO_BROADCAST):
        assert_rows(
            child_table.totals_beside(parent_table, agg_exprs),
            collect_rows(expected_df),
        )
        rows_per_partition = dict(
            collect_rows(
                child_table.join(parent_table, "left")
                .groupBy(spark_partition_id())
                .count()
            )
        ).values()
    assert sum(rows_per_partition) == 330_000 and max(rows_per_partition) < 80_000
