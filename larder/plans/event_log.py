"""Jobs that clean, sample and profile the raw event log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    explode_outer,
    isnull,
    lit,
    sequence,
    struct,
    try_divide,
    try_variant_get,
    when,
)

from larder.functions.clock import to_calendar_date
from larder.functions.numbers import seeded_uniform
from larder.functions.payload import json_type
from larder.operators.events import EVENT_COLUMNS, distinct_events, parse_log
from larder.operators.flatten import flatten_json
from larder.operators.lookups import lookup_join
from larder.operators.reshape import ensure_min_partitions
from larder.operators.sequences import Bursts
from larder.operators.summaries import distinct_sample
from larder.sources.scratch import materialize
from larder.sources.tables import read_table


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log with enough partitions to parse payloads on all cores."""
    log = read_table(spark, data_dir, "website_activity")
    return ensure_min_partitions(log, "event_id", "session_id", "event_timestamp")


def read_bursts(spark: SparkSession, data_dir: str) -> Bursts:
    """Compute the split points for event bursts in the log, without reading payloads."""
    return Bursts.of(read_table(spark, data_dir, "website_activity"))


def clean_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return deduplicated events with their type and recipe ID. With ``strict``, invalid JSON fails the job."""
    return distinct_events(read_log(spark, data_dir), strict)


def event_payload_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Sample up to ``n`` distinct raw payloads from across the log for exploration."""
    return distinct_sample(
        read_table(spark, data_dir, "website_activity"), "event_details", n
    )


def session_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return all rows for a deterministic sample of sessions. Inclusion depends only on the session ID and seed."""
    is_sampled = col("session_id").isNotNull() & (
        seeded_uniform(seed, "session_id") < fraction
    )
    return read_table(spark, data_dir, "website_activity").filter(is_sampled)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload keys by event type and JSON type: row count, first seen and last seen."""
    fields = explode_outer(try_variant_get("payload", "$", "map<string, variant>"))
    return (
        parse_log(read_log(spark, data_dir))
        .select("event_type", "event_timestamp", fields.alias("payload_key", "value"))
        .filter(col("payload_key").isNotNull())
        .groupBy("event_type", "payload_key", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("row_count"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def payload_flatten(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Recursively flatten payloads to one row per object field or array element, with its path, JSON type and value.

    Null, scalar and invalid payloads produce no rows. With ``strict``, invalid payloads fail the job.
    """
    nodes = flatten_json(read_log(spark, data_dir), "event_details", strict)
    return nodes.withColumnsRenamed({"key": "payload_key", "index": "element_index"})


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the log rows dropped by deduplication and the retained events that share an event ID."""
    log = read_log(spark, data_dir)
    distinct_rows = log.groupBy(*log.columns).agg(count("*").alias("raw_rows"))
    events = (
        parse_log(distinct_rows)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.sum("raw_rows").alias("raw_rows"), count("*").alias("distinct_rows"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("raw_rows", "distinct_rows")]
    # Pre-aggregate to one row per ID and day, so window partitions stay small even if event_id is heavily skewed.
    daily_id_counts = events.groupBy(
        "event_id", to_calendar_date("event_timestamp").alias("event_day")
    ).agg(*sum_exprs, count("*").alias("events"))
    is_reused = col("event_id").isNotNull() & (
        F.sum("events").over(Window.partitionBy("event_id")) > 1
    )
    return (
        daily_id_counts.withColumn(
            "reused", when(is_reused, col("events")).otherwise(0)
        )
        .groupBy("event_day")
        .agg(
            *sum_exprs,
            F.sum("events").alias("event_count"),
            F.sum("reused").alias("reused_id_events")
        )
        .select(
            "event_day",
            "raw_rows",
            (col("raw_rows") - col("distinct_rows")).alias("exact_repeats"),
            (col("distinct_rows") - col("event_count")).alias("payload_variants"),
            "event_count",
            "reused_id_events",
        )
    )


def activity_drift(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Compute daily drift in the (event type, recipe) distribution and find the pair whose share changed most.

    Drift is the total variation distance (0 to 1) from the previous ``lookback_days`` days, or null if they are empty.
    """
    activity_keys = ["event_type", "recipe_id"]
    events = clean_events(spark, data_dir).filter(col("event_timestamp").isNotNull())
    is_current_day = col("age") == 0
    counts = materialize(
        events.groupBy(to_calendar_date("event_timestamp").alias("day"), *activity_keys)
        .count()
        .withColumn(
            "is_first",
            col("day") == F.min("day").over(Window.partitionBy(*activity_keys)),
        )
        .withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("day", "age").alias("event_day"), *activity_keys)
        .agg(
            F.sum(when(is_current_day, col("count")).otherwise(0)).alias("today"),
            F.sum(when(is_current_day, 0).otherwise(col("count"))).alias("before"),
            bool_or(is_current_day & col("is_first")).alias("is_new"),
        )
    )
    totals = counts.groupBy("event_day").agg(
        F.sum("today").alias("event_count"), F.sum("before").alias("baseline")
    )
    # Compare shares over a common denominator, so equal changes tie exactly without floating-point error.
    day_total, baseline_total = (
        col(name).cast("decimal(18,0)") for name in ("event_count", "baseline")
    )
    scaled_delta = F.abs(col("today") * baseline_total - col("before") * day_total)
    tie_breakers = [
        expr for name in activity_keys for expr in (isnull(name), col(name))
    ]
    top_mover = F.min(when(col("baseline") > 0, struct(-scaled_delta, *tie_breakers)))
    return (
        lookup_join(counts, totals.filter("event_count > 0"), "event_day")
        .groupBy("event_day", "event_count")
        .agg(
            count_if(col("today") > 0).alias("activity_count"),
            count_if("is_new").alias("new_activities"),
            try_divide(
                F.sum(scaled_delta).cast("double"),
                2 * F.max(day_total * baseline_total),
            ).alias("drift"),
            top_mover["event_type"].alias("mover_type"),
            top_mover["recipe_id"].alias("mover_recipe_id"),
        )
    )
