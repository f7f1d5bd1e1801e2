"""Session analytics jobs: session metrics, visits, searches, funnels and event transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, when

from larder.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    to_calendar_date,
    floor_time,
    from_micros,
    micros_between,
    time_bucket_index,
    to_micros,
)
from larder.functions.payload import may_contain_any
from larder.operators.events import (
    ERROR,
    SEARCH,
    VIEW,
    daily_recipe_counts,
    daily_report,
    daily_top_recipes,
    distinct_events,
    events_with_terms,
    filter_orderable_events,
    measure_sessions,
    parse_log,
    filter_by_event_type,
    session_spans,
    session_totals,
    summarize_days,
)
from larder.operators.intervals import longest_overlaps
from larder.operators.patterns import Step, find_matches
from larder.operators.sequences import (
    SLICE_SECONDS,
    VISIT_GAP_SECONDS,
    funnel_progress,
    merge_visits,
    count_searches_before_views,
    visit_fragments,
    with_next_event,
)
from larder.plans.event_log import clean_events, read_bursts, read_log
from larder.sources.tables import read_table

FAILED_SEARCH_PATTERN = (Step("searches", SEARCH), Step("errors", ERROR))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, end time, duration and searches per recipe view."""
    return measure_sessions(session_totals(clean_events(spark, data_dir)))


def daily_top_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe with the most events on each day, along with its event count."""
    log_df = read_log(spark, data_dir).filter(
        may_contain_any("event_details", ["recipe_id"])
    )
    return daily_top_recipes(daily_recipe_counts(distinct_events(log_df)))


def daily_session_sums(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the daily report's additive totals for each day with a session, for weekly or monthly rollups."""
    return summarize_days(clean_events(spark, data_dir, strict)).filter(
        col("sessions") > 0
    )


def daily_rollup(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Average session metrics by start date and join the name of each day's top recipe. The result is unsorted."""
    return daily_report(
        daily_session_sums(spark, data_dir, strict),
        read_table(spark, data_dir, "recipe"),
    )


def daily_session_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each day's session count, mean duration, searches per recipe view and top recipe, newest first.

    With ``strict``, invalid JSON in the log fails the job.
    """
    return daily_rollup(spark, data_dir, strict).orderBy(desc("event_day"))


def daily_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days that have events but are missing from the daily report, with the reason and session count."""
    known_recipes = read_table(spark, data_dir, "recipe").select(
        "recipe_id", lit(True).alias("is_known")
    )
    reason = (
        when(col("sessions") == 0, "no_session_start")
        .when(col("recipe_id").isNull(), "no_recipe_event")
        .when(col("is_known").isNull(), "unknown_top_recipe")
    )
    daily_summary = summarize_days(clean_events(spark, data_dir))
    return (
        daily_summary.join(known_recipes, "recipe_id", "left")
        .select(
            "event_day",
            reason.alias("reason"),
            col("named_sessions").alias("lost_sessions"),
            "recipe_id",
        )
        .filter(col("reason").isNotNull())
    )


def searches_before_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the number of searches between consecutive recipe views."""
    events = filter_by_event_type(
        filter_orderable_events(read_log(spark, data_dir)), SEARCH, VIEW
    ).distinct()
    return (
        count_searches_before_views(events, read_bursts(spark, data_dir))
        .groupBy("event_day")
        .agg(
            F.sum("views").alias("views"),
            F.sum("direct_views").alias("direct_views"),
            (F.sum("searches") / F.sum("views")).alias("mean_searches"),
            F.max("max_searches").alias("max_searches"),
        )
    )


def session_visits(
    spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Split sessions into visits at inactivity gaps of at least ``gap_seconds`` (30 minutes by default).

    This keeps idle and shared sessions from distorting the metrics.
    """
    events = filter_orderable_events(clean_events(spark, data_dir))
    return merge_visits(visit_fragments(events, gap_seconds), gap_seconds)


def visit_overlaps(
    spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return each visit's overlap count and the visit it overlaps longest, to detect duplicate visitor tracking.

    Ties are broken by the other visit's shortest duration, then earliest start, then lowest session ID.
    """
    visits = session_visits(spark, data_dir, gap_seconds)
    intervals = visits.select(
        "session_id", to_micros("visit_start"), to_micros("visit_end")
    )
    return longest_overlaps(intervals.toDF("name", "start", "end")).select(
        col("name").alias("session_id"),
        from_micros("start").alias("visit_start"),
        from_micros("end").alias("visit_end"),
        col("overlapping").alias("overlapping_visits"),
        col("other_name").alias("other_session_id"),
        from_micros("other_start").alias("other_visit_start"),
        col("overlap").alias("overlap_microseconds"),
    )


def session_pattern_matches(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[Sequence] = FAILED_SEARCH_PATTERN,
    not_before: Sequence[str] = (VIEW,),
) -> DataFrame:
    """Find all matches of an event pattern in each session.

    The default pattern is searches followed by errors, with no recipe view immediately afterwards. Each step
    specifies a count column name, an event type and optional minimum and maximum event counts. Event types that
    appear in neither ``steps`` nor ``not_before`` are ignored.
    """
    steps = [Step(*step) for step in steps]
    event_types = sorted({*[step.event_type for step in steps], *not_before})
    events = filter_by_event_type(
        filter_orderable_events(read_log(spark, data_dir)), *event_types
    ).distinct()
    matches = find_matches(events, read_bursts(spark, data_dir), steps, not_before)
    return matches.withColumn(
        "searched_again", col("next_type").eqNullSafe(SEARCH)
    ).drop("next_type")


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly session starts and peak concurrent sessions, for capacity planning.

    Session starts and ends are summed in parallel within time buckets. The global running total then needs only
    each bucket's net change and peak increase.
    """
    spans = session_spans(read_table(spark, data_dir, "website_activity"))
    # Starts are counted before ends at the same timestamp, so session intervals include both endpoints.
    boundary_counts = (
        spans.selectExpr(
            "stack(2, started_at, 1, 0, ended_at, 0, 1) AS (at, opened, closed)"
        )
        .groupBy("at")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("slice", time_bucket_index("at", SLICE_SECONDS))
    )
    net_change = col("opened") - col("closed")
    running_increase = F.sum(net_change).over(
        Window.partitionBy("slice").orderBy("at")
    ) + col("closed")
    bucket_totals = (
        boundary_counts.withColumn("rise", when(col("opened") > 0, running_increase))
        .groupBy("slice")
        .agg(
            floor_time(F.min("at"), HOUR).alias("hour_start"),
            F.sum("opened").alias("opened"),
            F.sum(net_change).alias("change"),
            F.max("rise").alias("rise"),
        )
    )
    open_at_bucket_start = F.sum("change").over(Window.orderBy("slice")) - col("change")
    return (
        bucket_totals.withColumn("peak", open_at_bucket_start + col("rise"))
        .filter(col("opened") > 0)
        .groupBy("hour_start")
        .agg(
            F.sum("opened").alias("sessions_started"), F.max("peak").alias("peak_open")
        )
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach each funnel step: search, recipe view and recipe save."""
    sessions = funnel_progress(
        parse_log(filter_orderable_events(read_log(spark, data_dir))),
        read_bursts(spark, data_dir),
    )
    step_counts = [
        count_if(step).alias(step) for step in ("searched", "viewed", "saved")
    ]
    return sessions.groupBy(to_calendar_date("started_at").alias("event_day")).agg(
        count("*").alias("sessions"), *step_counts
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and mean elapsed time of each transition from one event type to the next."""
    timeline = filter_orderable_events(clean_events(spark, data_dir))
    events = with_next_event(
        timeline, read_bursts(spark, data_dir), "event_type", "event_timestamp"
    )
    total_micros = F.sum(
        micros_between("event_timestamp", "next.event_timestamp").cast("decimal(28,0)")
    )
    transition_totals = (
        events.filter(col("next").isNotNull())
        .groupBy(
            col("event_type").alias("from_type"),
            col("next.event_type").alias("to_type"),
        )
        .agg(
            count("*").alias("transitions"), total_micros.cast("double").alias("micros")
        )
    )
    transitions = col("transitions")
    return transition_totals.select(
        "from_type",
        "to_type",
        transitions,
        (transitions / F.sum(transitions).over(Window.partitionBy("from_type"))).alias(
            "share"
        ),
        (col("micros") / transitions / MICROS_PER_SECOND).alias("mean_seconds"),
    )


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search counts and conversion rates per term. A search converts if the next event is a recipe view."""
    timeline = events_with_terms(filter_orderable_events(read_log(spark, data_dir)))
    events = with_next_event(timeline, read_bursts(spark, data_dir), "event_type")
    return (
        events.filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            count_if(col("next.event_type") == VIEW).alias("conversions"),
        )
        .withColumn("conversion_rate", col("conversions") / col("searches"))
    )
