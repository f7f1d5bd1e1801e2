"""Forecast the number of sessions starting in each hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

from larder.functions.clock import HOUR, time_bucket_index, time_bucket_start
from larder.operators.events import session_spans
from larder.operators.reshape import create_small_df
from larder.sources.scratch import materialize
from larder.sources.tables import read_table

HOURS_PER_WEEK = 168
# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.9
# Shrinkage priors: roughly how many sessions a weekday or hour of the week needs to deviate from the baseline rate.
WEEKDAY_PRIOR_STRENGTH = 50
HOUR_PRIOR_STRENGTH = 500


def hourly_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly session starts for the last week, fitting on the preceding weeks.

    The forecast is the recency-weighted rate for the hour of the day, adjusted for the weekday and then for the
    hour of the week. Each adjustment factor shrinks towards 1 when data is sparse. Hours without sessions count
    as zero.
    """
    sessions_df = session_spans(read_table(spark, data_dir, "website_activity"))
    hourly_counts_df = materialize(
        sessions_df.groupBy(time_bucket_index("started_at", HOUR).alias("hour")).count()
    )
    first_hour, last_hour = hourly_counts_df.agg(F.min("hour"), F.max("hour")).first()
    if last_hour is None:
        return create_small_df(
            spark,
            "hour_start timestamp_ntz, actual_sessions bigint, forecast_sessions double",
        )
    week_start = (last_hour // 24 - 6) * 24

    offset = col("hour") - week_start
    weeks_back = -floor(offset / HOURS_PER_WEEK)
    slot_counts_df = hourly_counts_df.groupBy(
        pmod(offset, lit(HOURS_PER_WEEK)).alias("slot")
    ).agg(
        F.sum(when(weeks_back == 0, col("count"))).alias("actual_sessions"),
        F.sum(
            when(weeks_back > 0, col("count") * F.pow(WEEKLY_DECAY, weeks_back - 1))
        ).alias("seen"),
    )
    history_weeks = greatest(
        floor((week_start + col("slot") - first_hour) / HOURS_PER_WEEK), lit(0)
    )
    hour_window = Window.partitionBy(col("slot") % 24)
    day_window = Window.partitionBy(floor(col("slot") / 24))
    observed = col("seen")
    expected = col("rate") * col("weeks")

    def adjust_rate(
        observed_count: Column, expected_count: Column, prior_strength: int
    ) -> Column:
        return (
            col("rate")
            * (observed_count + prior_strength)
            / (expected_count + prior_strength)
        )

    return (
        spark.range(HOURS_PER_WEEK)
        .toDF("slot")
        .join(slot_counts_df, "slot", "left")
        .fillna(0)
        .withColumn(
            "weeks", (1 - F.pow(WEEKLY_DECAY, history_weeks)) / (1 - WEEKLY_DECAY)
        )
        .withColumn(
            "rate",
            try_divide(
                F.sum(observed).over(hour_window), F.sum("weeks").over(hour_window)
            ),
        )
        .withColumn(
            "rate",
            adjust_rate(
                F.sum(observed).over(day_window),
                F.sum(expected).over(day_window),
                WEEKDAY_PRIOR_STRENGTH,
            ),
        )
        .select(
            time_bucket_start(week_start + col("slot"), HOUR).alias("hour_start"),
            "actual_sessions",
            coalesce(
                adjust_rate(observed, expected, HOUR_PRIOR_STRENGTH), lit(0.0)
            ).alias("forecast_sessions"),
        )
    )
