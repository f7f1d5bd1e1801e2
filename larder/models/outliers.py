"""Detect outlier sessions, such as those from crawlers and shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from larder.functions.clock import MINUTE, time_bucket_index
from larder.functions.numbers import integer_divide
from larder.operators.events import daily_report, summarize_days
from larder.operators.lookups import lookup_join
from larder.plans.event_log import clean_events
from larder.sources.scratch import materialize, scratch_scope
from larder.sources.tables import read_table

# Maps each session metric to the reason reported when it has the highest z-score.
REASON_BY_METRIC = {
    "event_count": "many_events",
    "peak_per_minute": "fast_pace",
    "active_hours": "always_on",
}
OUTLIER_SCORE_THRESHOLD = 3.5
# Lower bound on the log-scale spread, for metrics that are nearly constant across sessions.
MIN_SPREAD = 0.35
# Z-score of the 90th percentile of a normal distribution.
_DECILE_Z_SCORE = 1.2816


def score_sessions(
    events_df: DataFrame, threshold: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Return the metrics, ``score``, ``is_unusual`` flag and, if flagged, ``reason`` for each non-null session id.

    The score is the highest robust z-score among the log-transformed metrics, floored at zero. The centre and
    spread are estimated from quantiles, so even extreme outliers cannot distort them.
    """
    sessions_df = materialize(
        _compute_session_features(events_df.filter(col("session_id").isNotNull()))
    )
    quantile_exprs = [
        percentile_approx(log1p(metric), [0.5, 0.9], accuracy=1000).alias(metric)
        for metric in REASON_BY_METRIC
    ]
    quantiles = sessions_df.agg(*quantile_exprs).first()
    z_scores = []
    for metric, reason in REASON_BY_METRIC.items():
        median, p90 = quantiles[metric] or (0.0, 0.0)
        spread = max((p90 - median) / _DECILE_Z_SCORE, MIN_SPREAD)
        z_scores.append(
            struct(
                ((log1p(metric) - median) / spread).alias("score"),
                lit(reason).alias("reason"),
            )
        )
    max_z_score = greatest(*z_scores)
    is_unusual = max_z_score["score"] >= threshold
    return sessions_df.select(
        "*",
        greatest(max_z_score["score"], lit(0.0)).alias("score"),
        is_unusual.alias("is_unusual"),
        when(is_unusual, max_z_score["reason"]).alias("reason"),
    )


def _compute_session_features(events_df: DataFrame) -> DataFrame:
    return (
        events_df.groupBy(
            "session_id", time_bucket_index("event_timestamp", MINUTE).alias("minute")
        )
        .agg(count("*").alias("events"), count("event_timestamp").alias("timed_events"))
        .groupBy("session_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("timed_events").alias("peak_per_minute"),
            count_distinct(integer_divide(col("minute"), 60)).alias("active_hours"),
        )
    )


def unusual_sessions(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Compute an outlier score for every session from its event count, peak event rate and active hours."""
    return score_sessions(clean_events(spark, data_dir), threshold)


def daily_human_session_report(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Build the daily session report, excluding outlier sessions and events with a null session id."""
    with scratch_scope() as keep:
        events_df = materialize(
            clean_events(spark, data_dir).filter(col("session_id").isNotNull())
        )
        outliers_df = (
            score_sessions(events_df, threshold)
            .filter("is_unusual")
            .select("session_id")
        )
        totals_df = keep(
            materialize(
                summarize_days(
                    lookup_join(events_df, outliers_df, "session_id", "left_anti")
                )
            )
        )
    return daily_report(totals_df, read_table(spark, data_dir, "recipe")).orderBy(
        desc("event_day")
    )
