"""Skew-resistant ranks, running totals and medians that do not need an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from larder.functions.numbers import as_column, seeded_uniform, integer_divide
from larder.session import get_shuffle_partition_count

Columns = Sequence[Column | str]
# Rows are numbered in ranges with sampled boundaries: this many per task, capped because every task receives them all.
RANGES_PER_TASK = 16
MAX_RANGES = 1 << 16


def top_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits every input partition to ``n`` rows per group before the shuffle, so skewed groups are
    safe. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Columns,
    amount: Column,
) -> DataFrame:
    """Add ``running_total``, the sum of ``amount`` up to and including each row, and ``group_total``.

    ``bucket`` splits each group into ranges that are summed in parallel. Rows are ordered by bucket, then by
    ``order_by``, and only the bucket subtotals are combined across a group. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_band", struct(*keys, bucket.alias("_number")))
    group_window = Window.partitionBy(*[col("_band")[key] for key in keys])
    offsets = (
        bucketed.groupBy("_band")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            "_band",
            (
                F.sum("_subtotal").over(group_window.orderBy("_band"))
                - col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy("_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, "_band")
        .withColumn(
            "running_total", col("_offset") + F.sum(amount).over(running_window)
        )
        .drop("_band", "_offset")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Columns, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number per group, ascending by ``order_by`` with nulls first. Null is a valid group key.

    Regardless of group size or skew, only rows that tie on every ``order_by`` column have to share a task.
    """
    ranged = with_range_number(df, [*keys, *order_by], "_range")
    numbered = with_running_total(ranged, keys, col("_range"), order_by, lit(1))
    return numbered.withColumn(output_col, col("running_total")).drop(
        "_range", "running_total", "group_total"
    )


def with_range_number(df: DataFrame, order_by: Columns, output_col: str) -> DataFrame:
    """Split rows into many small ranges and add a range index that is non-decreasing in ``order_by``.

    Range boundaries are sampled from the whole table, which costs a count and a scan of the ordering columns.
    """
    spark = df.sparkSession
    sort_key = struct(
        *[
            as_column(column).alias(f"by_{index}")
            for index, column in enumerate(order_by)
        ]
    )
    sample_size = min(
        RANGES_PER_TASK * get_shuffle_partition_count(spark), MAX_RANGES // 2
    )
    sampled = df.filter(seeded_uniform(0, sort_key) * df.count() < sample_size).select(
        sort_key.alias("cut")
    )
    bounds_df = (
        sampled.distinct()
        .limit(MAX_RANGES)
        .agg(sort_array(collect_list("cut")).alias("cuts"))
    )
    bounds = bounds_df.toArrow()
    ranged = df.withColumns(
        {
            "_cuts": spark.createDataFrame(bounds, bounds_df.schema).scalar(),
            output_col: lit(0),
        }
    )
    # Unroll the binary search so that it is compiled into the same codegen stage as the scan.
    for bit in reversed(range(len(bounds["cuts"][0]).bit_length())):
        probe = col(output_col) + (1 << bit)
        ranged = ranged.withColumn(
            output_col,
            when(get("_cuts", probe - 1) <= sort_key, probe).otherwise(col(output_col)),
        )
    return ranged.drop("_cuts")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute each group's ``median`` of a non-null integer column, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all of a group's distinct values in memory. Here a task sorts at most
    ``bucket_width`` of them.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    bucket = integer_divide(col(value_col), bucket_width)
    cumulative_counts = with_running_total(
        counts, keys, bucket, [value_col], col("_copies")
    )
    running_total = col("running_total")
    group_total = col("group_total")
    is_middle_value = (2 * running_total >= group_total) & (
        2 * (running_total - col("_copies")) <= group_total
    )
    return (
        cumulative_counts.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
