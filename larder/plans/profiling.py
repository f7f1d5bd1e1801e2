"""Data quality checks and approximate profiling of the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from larder.functions.clock import to_calendar_date, whole_seconds_between
from larder.functions.numbers import hll_sketch
from larder.functions.payload import may_contain_any
from larder.functions.text import upper_trimmed
from larder.operators.events import parse_log, session_spans
from larder.operators.reshape import create_small_df, union_by_name
from larder.operators.summaries import frequent_values
from larder.plans.event_log import read_log
from larder.sources.tables import read_table

# (child table, foreign key column, parent table). Each key references the parent table's first column.
FOREIGN_KEYS = (
    ("customer_address", "customer_id", "customer_data"),
    ("customer_survey", "customer_id", "customer_data"),
    ("customer_survey", "tag_id", "recipe_tags"),
    ("website_activity", "recipe_id", "recipe"),
    ("orders", "o_custkey", "customer"),
    ("lineitem", "l_orderkey", "orders"),
)
SHOP_TABLES = (
    "customer_data",
    "customer_address",
    "customer_survey",
    "us_cities",
    "supplier_info",
    "recipe_tags",
    "recipe",
    "website_activity",
)
SKETCH_MERGE_GROUPS = 512


def _log_with_recipe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log row with its ``recipe_id``, parsing only payloads that may contain one."""
    candidate_payload = when(
        may_contain_any("event_details", ["recipe_id"]), col("event_details")
    )
    parsed = parse_log(
        read_log(spark, data_dir).withColumn("event_details", candidate_payload)
    )
    return parsed.select("session_id", "event_timestamp", "recipe_id")


def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows with null or orphaned keys, which an inner join would silently drop."""

    def audit_foreign_key(table: str, column: str, parent_table: str) -> DataFrame:
        is_log = table == "website_activity"
        child_rows = (
            _log_with_recipe_ids(spark, data_dir)
            if is_log
            else read_table(spark, data_dir, table)
        )
        parent_rows = read_table(spark, data_dir, parent_table)
        parent_rows = parent_rows.select(
            col(parent_rows.columns[0]).alias("key"), lit(True).alias("known")
        )
        is_orphan = col("key").isNotNull() & col("known").isNull()
        counts = (
            child_rows.groupBy(col(column).alias("key"))
            .count()
            .join(parent_rows, "key", "left")
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(when(col("key").isNull(), col("count"))).alias("null_rows"),
                F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
                count_if(is_orphan).alias("orphan_keys"),
            )
        )
        return counts.select(lit(f"{table}.{column}").alias("relation"), "*")

    return union_by_name(
        audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS
    ).fillna(0)


def _sketch_merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS)).alias("merge_group")


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def _column_summary(field: StructField) -> Column:
    value = col(field.name)
    is_string = isinstance(field.dataType, StringType)
    is_padded = value.startswith(" ") | value.endswith(" ") if is_string else lit(False)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_if(is_padded).alias("padded_count"),
        hll_sketch(value).alias("distinct_values"),
        hll_sketch(upper_trimmed(value) if is_string else value).alias(
            "distinct_normalized"
        ),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, space padding and approximate cardinality of string and integer columns in one pass per table."""
    summaries, columns = [], []
    for name in SHOP_TABLES:
        table = read_table(spark, data_dir, name)
        fields = [
            field
            for field in table.schema
            if isinstance(field.dataType, (StringType, IntegralType))
        ]
        partial_agg = table.groupBy(_sketch_merge_group()).agg(
            array(*map(_column_summary, fields)).alias("columns")
        )
        summaries.append(
            partial_agg.select(lit(name).alias("table_name"), inline("columns"))
        )
        columns += [(name, field.name) for field in fields]
    # Add a placeholder row per column so that columns of empty tables are still reported.
    return (
        union_by_name(
            [
                *summaries,
                create_small_df(
                    spark, "table_name string, column_name string", columns
                ),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "null_count", "padded_count")
            ],
            *[
                _estimate_distinct_count(name).alias(name)
                for name in ("distinct_values", "distinct_normalized")
            ],
        )
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct sessions and recipes, plus rolling 7-day distinct sessions.

    Daily HLL sketches are built in one pass over the log, then merged for each 7-day window.
    """
    is_same_day = col("age") == 0
    return (
        _log_with_recipe_ids(spark, data_dir)
        .filter(col("event_timestamp").isNotNull())
        .groupBy(
            to_calendar_date("event_timestamp").alias("day"), _sketch_merge_group()
        )
        .agg(
            hll_sketch("session_id").alias("session_ids"),
            hll_sketch("recipe_id").alias("recipe_ids"),
        )
        .withColumn("age", explode(lit(list(range(7)))))
        .groupBy(date_add("day", "age").alias("event_day"))
        .agg(
            _estimate_distinct_count(when(is_same_day, col("session_ids"))).alias(
                "sessions"
            ),
            _estimate_distinct_count("session_ids").alias("sessions_7d"),
            _estimate_distinct_count(when(is_same_day, col("recipe_ids"))).alias(
                "recipes"
            ),
            bool_or(is_same_day).alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def approx_session_length_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily p50, p90 and p99 session durations, which are robust to a few extremely long sessions."""
    duration = whole_seconds_between("started_at", "ended_at")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        duration, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        session_spans(read_table(spark, data_dir, "website_activity"))
        .groupBy(to_calendar_date("started_at").alias("event_day"))
        .agg(
            count("*").alias("sessions"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_frequent_payloads(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find frequent payloads (heavy hitters) that make up at least ``min_share`` of the log."""
    return frequent_values(
        read_table(spark, data_dir, "website_activity"), "event_details", min_share
    )
