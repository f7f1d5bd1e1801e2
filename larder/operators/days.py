"""Joins that trigger dynamic partition pruning on tables partitioned by day.

Spark prunes partitions by join key at runtime only if the other side is broadcast and has a filter that looks
selective. A computed or large DataFrame rarely qualifies, but a list of its distinct days always can.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from larder.functions.clock import to_calendar_date
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.sources.scratch import materialize


def filter_by_days(
    df: DataFrame, days: DataFrame, day_col: str = "event_day"
) -> DataFrame:
    """Filter a table partitioned by ``day_col`` to the dates in the single-column DataFrame ``days``.

    ``days`` may contain duplicates. Nulls never match.
    """
    # The SQL date range bounds the broadcast to 3.7 million values and provides the filter that pruning requires.
    in_date_range = col(day_col).between(
        expr("DATE '0001-01-01'"), expr("DATE '9999-12-31'")
    )
    # Materialize first so that the optimizer cannot eliminate the filter.
    distinct_days = materialize(days.toDF(day_col).distinct()).filter(in_date_range)
    return df.join(broadcast(distinct_days), day_col, "left_semi").select(*df.columns)


def join_on_day(
    df: DataFrame, other: DataFrame, time_col: Column | str, day_col: str = "event_day"
) -> DataFrame:
    """Inner join a table partitioned by ``day_col`` to ``other`` on the day of its date or timestamp ``time_col``.

    Only matching partitions are read, even if ``other`` is too large to broadcast. Skewed days are split across tasks.
    """
    lookup = materialize_lookup(other.withColumn(day_col, to_calendar_date(time_col)))
    return lookup_join(
        filter_by_days(df, lookup.rows.select(day_col), day_col), lookup, day_col
    )
