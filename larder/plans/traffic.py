"""Traffic analysis for selected days of the stored event log, without scanning the other days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, desc

from larder.functions.clock import HOUR, floor_time, truncate_to_week
from larder.operators.days import join_on_day
from larder.operators.events import SEARCH, VIEW, is_type
from larder.operators.ranking import first_per_group
from larder.plans.publishing import LoadedLog, event_log_load
from larder.sources.scratch import create_scratch_folder


def peak_day_hours(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return hourly event, session, search and view counts for each week's busiest day, for capacity planning.

    ``log_dir`` is the output directory of ``event_log_load``. If omitted, the log is first loaded into a scratch
    directory.
    """
    if log_dir is None:
        log_dir = create_scratch_folder(spark)
        event_log_load(spark, data_dir, log_dir)
    loaded_log = LoadedLog(spark, log_dir)
    return aggregate_peak_day_hours(
        loaded_log.events.read(), get_weekly_peak_days(loaded_log.account.read())
    )


def get_weekly_peak_days(load_audit: DataFrame) -> DataFrame:
    """Return each week's ``peak_day`` and ``day_events`` from the load audit table. Ties go to the earlier day."""
    daily_counts = load_audit.filter("status = 'loaded'").select(
        truncate_to_week("event_day"), "event_day", "stored_rows"
    )
    candidate_days = daily_counts.toDF("week_start", "peak_day", "day_events")
    return first_per_group(
        candidate_days, ["week_start"], [desc("day_events"), "peak_day"]
    )


def aggregate_peak_day_hours(events: DataFrame, peak_days: DataFrame) -> DataFrame:
    """Aggregate peak-day events by hour, with each hour's share of the daily total. Empty hours are omitted."""
    return (
        join_on_day(events, peak_days, "peak_day")
        .groupBy(
            "week_start",
            "peak_day",
            floor_time("event_timestamp", HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("session_id").alias("sessions"),
            count_if(is_type(SEARCH)).alias("searches"),
            count_if(is_type(VIEW)).alias("views"),
            (count("*") / F.max("day_events")).alias("day_share"),
        )
    )
