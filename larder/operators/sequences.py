"""Event sequence analysis within sessions.

A shared device can skew a large part of the log into one session, so no step here sorts an entire session.
Sessions are split into time slices that are processed in parallel, and only per-slice summaries are combined
across a session. A burst, such as from a stuck clock, is split further into ranges of the event order.
The number of summaries depends on the time span and the cluster size, not on event volume.

Input events must have a session and a timestamp.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    greatest,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from larder.functions.clock import MINUTE, to_calendar_date, time_bucket_index, seconds
from larder.functions.numbers import seeded_uniform
from larder.operators.events import SAVE, SEARCH, VIEW, filter_orderable_events, is_type
from larder.operators.ranking import with_range_number
from larder.operators.reshape import union_by_name
from larder.session import get_shuffle_partition_count

# Slices divide a day evenly, so none spans midnight.
SLICE_SECONDS = 5 * MINUTE
# An inactivity gap of at least this length ends a visit.
VISIT_GAP_SECONDS = 30 * MINUTE
# Burst split points are sampled from the whole log: this many per task, capped to limit the broadcast size.
CUTS_PER_TASK = 16
MAX_CUTS = (1 << 16) - 1

_SLICE_KEYS = ["session_id", "_slice"]
_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1


class Bursts(NamedTuple):
    """Split points for each skewed ``session_id`` and ``_slice`` in a log. ``cuts`` is None if there are none."""

    cuts: DataFrame | None

    @classmethod
    def of(cls, log: DataFrame) -> "Bursts":
        """Detect bursts by sampling log rows or events on session, timestamp and ID. Splits never affect results."""
        sample_size = min(
            CUTS_PER_TASK * get_shuffle_partition_count(log.sparkSession), MAX_CUTS // 2
        )
        is_sampled = (
            seeded_uniform(0, "session_id", "event_timestamp", "event_id") * log.count()
            < sample_size
        )
        sampled = _with_time_slice(
            filter_orderable_events(log).filter(is_sampled)
        ).select(*_SLICE_KEYS, _order_key().alias("cut"))
        by_slice = sampled.distinct().limit(MAX_CUTS).groupBy(*_SLICE_KEYS)
        bursts = by_slice.agg(sort_array(collect_list("cut")).alias("cuts")).filter(
            size("cuts") > 2
        )
        arrow_table = bursts.toArrow()
        return cls(
            log.sparkSession.createDataFrame(arrow_table, bursts.schema)
            if len(arrow_table)
            else None
        )

    def slice(self, events: DataFrame) -> DataFrame:
        """Add a ``_slice`` index that is non-decreasing in event order within each session."""
        if self.cuts is None:
            return _with_time_slice(events)

        def bisect(index: Column, step: Column) -> Column:
            return when(
                get("cuts", index + step - 1) <= _order_key(), index + step
            ).otherwise(index)

        steps = lit([1 << bit for bit in reversed(range(MAX_CUTS.bit_length()))])
        range_index = when(col("cuts").isNull(), 0).otherwise(
            aggregate(steps, lit(0), bisect)
        )
        joined = _with_time_slice(events).join(
            broadcast(self.cuts), _SLICE_KEYS, "left"
        )
        return joined.select(
            *events.columns,
            (col("_slice") * (MAX_CUTS + 1) + range_index).alias("_slice")
        )


def _order_key() -> Column:
    return struct(
        col("event_timestamp").alias("at"),
        coalesce("event_id", lit(_LAST_ID)).alias("id"),
    )


def _with_time_slice(
    events: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    return events.withColumn(
        "_slice", time_bucket_index("event_timestamp", slice_seconds)
    )


def event_order(events: DataFrame) -> list[Column]:
    """Return the sort expressions for a session's events, using whichever ordering columns are present."""
    columns = ("event_timestamp", "event_id", "event_type", "recipe_id")
    return [asc_nulls_last(column) for column in columns if column in events.columns]


def with_next_event(events: DataFrame, bursts: Bursts, *columns: str) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the session's next event, or null for the last event.

    Events must be deduplicated. Only a slice's last event needs a cross-slice lookup, to the next slice's first event.
    """
    order_by = event_order(events)
    next_event = lead(struct(*columns))
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by)
    flagged = (
        bursts.slice(events)
        .withColumns(
            {
                "next": next_event.over(slice_window),
                "_opens": row_number().over(slice_window) == 1,
            }
        )
        .withColumn("_closes", col("next").isNull())
    )
    slice_ends = (
        flagged.filter(col("_opens") | col("_closes"))
        .withColumn(
            "next", next_event.over(Window.partitionBy("session_id").orderBy(*order_by))
        )
        .filter("_closes")
    )
    return (
        flagged.filter(~col("_closes"))
        .unionByName(slice_ends)
        .drop("_slice", "_opens", "_closes")
    )


def count_searches_before_views(events: DataFrame, bursts: Bursts) -> DataFrame:
    """For each view, count the searches since the session's previous view.

    Returns partial aggregates: ``event_day``, ``views``, ``direct_views`` (views with zero searches),
    ``searches`` and ``max_searches``. Events must be deduplicated.
    """
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*event_order(events))
    # "note" is the running search count at each view; "effort" is its increase since the previous view.
    count_at_view = when(is_type(VIEW), count_if(is_type(SEARCH)).over(slice_window))
    count_at_previous_view = F.max("note").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = (
        bursts.slice(events)
        .withColumn("note", count_at_view)
        .withColumn("effort", col("note") - count_at_previous_view)
        .groupBy(*_SLICE_KEYS)
        .agg(
            to_calendar_date(F.min("event_timestamp")).alias("event_day"),
            count_if(is_type(SEARCH)).alias("all_searches"),
            count("note").alias("views"),
            F.min("note").alias("first_note"),
            F.max("note").alias("last_note"),
            count_if(col("effort") == 0).alias("later_direct_views"),
            F.max("effort").alias("later_max"),
        )
    )
    # Only a slice's first view depends on earlier slices.
    preceding_window = (
        Window.partitionBy("session_id")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    attributed_searches = coalesce(
        F.max(col("offset") + col("last_note")).over(preceding_window), lit(0)
    )
    first_view_searches = col("first_effort")
    return (
        slices.withColumn(
            "offset", coalesce(F.sum("all_searches").over(preceding_window), lit(0))
        )
        .withColumn(
            "first_effort", col("offset") + col("first_note") - attributed_searches
        )
        .filter(col("views") > 0)
        .select(
            "event_day",
            "views",
            (col("later_direct_views") + (first_view_searches == 0).cast("long")).alias(
                "direct_views"
            ),
            (first_view_searches + col("last_note") - col("first_note")).alias(
                "searches"
            ),
            greatest(first_view_searches, "later_max").alias("max_searches"),
        )
    )


def funnel_progress(events: DataFrame, bursts: Bursts) -> DataFrame:
    """Return each session's start time and flags for the ordered funnel steps ``searched``, ``viewed``, ``saved``."""
    ts = col("event_timestamp")
    funnel_step = when(col("event_type").isin(SEARCH, VIEW, SAVE), col("event_type"))
    # Deduplicating without IDs leaves at most four rows per session and timestamp, which always share a slice.
    actions = events.select(
        "session_id", ts, funnel_step.alias("event_type")
    ).distinct()
    slices = (
        bursts.slice(actions.withColumn("event_id", lit(_LAST_ID)))
        .withColumn(
            "slice_search",
            F.min(when(is_type(SEARCH), ts)).over(Window.partitionBy(*_SLICE_KEYS)),
        )
        .groupBy(*_SLICE_KEYS, "slice_search")
        .agg(
            F.min(ts).alias("started_at"),
            F.min(when(is_type(VIEW), ts)).alias("first_view"),
            F.min(when(is_type(VIEW) & (ts > col("slice_search")), ts)).alias(
                "view_after_search"
            ),
            F.max(when(is_type(SAVE), ts)).alias("last_save"),
        )
        .withColumn(
            "first_search", F.min("slice_search").over(Window.partitionBy("session_id"))
        )
    )
    follows_search = col("first_view") > col("first_search")
    viewed_at = F.min(
        when(follows_search, col("first_view")).otherwise(col("view_after_search"))
    )
    return slices.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"),
        F.min("first_search").isNotNull().alias("searched"),
        viewed_at.isNotNull().alias("viewed"),
        coalesce(F.max("last_save") > viewed_at, lit(False)).alias("saved"),
    )


def visit_fragments(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate deduplicated events into slices of ``gap_seconds``, which are too short to span two visits."""
    return (
        _with_time_slice(events, gap_seconds)
        .groupBy(*_SLICE_KEYS)
        .agg(
            F.min("event_timestamp").alias("visit_start"),
            F.max("event_timestamp").alias("visit_end"),
            count("*").alias("event_count"),
            count_if(is_type(VIEW)).alias("recipe_views"),
        )
        .drop("_slice")
    )


def merge_visits(
    fragments: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Merge a session's fragments, or complete visits, that overlap or are less than ``gap_seconds`` apart."""
    return sum_visits(number_visits(fragments, gap_seconds))


def number_visits(
    fragments: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Add ``visit``, a per-session index shared by all fragments of the same visit."""
    session_window = Window.partitionBy("session_id").orderBy("visit_start")
    latest_end = F.max("visit_end").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "_after_gap", col("visit_start") - latest_end >= seconds(gap_seconds)
    )
    return flagged.withColumn(
        "visit", count_if("_after_gap").over(session_window)
    ).drop("_after_gap")


def sum_visits(numbered_fragments: DataFrame) -> DataFrame:
    """Aggregate numbered fragments into one row per visit."""
    visits = numbered_fragments.groupBy("session_id", "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("recipe_views").alias("recipe_views"),
    )
    return visits.drop("visit")


def first_view_after(
    searches: DataFrame, views: DataFrame, within_seconds: int
) -> DataFrame:
    """Match each search to its session's first view that is strictly later, by at most ``within_seconds``.

    Searches have ``session_id``, ``event_id`` and ``searched_at``; views have ``session_id``, ``viewed_at``
    and ``recipe_id``. This as-of join avoids pairing a search with every view in range. The inputs are unioned and
    sorted within sampled ranges, and each range also receives the first view from later ranges. Each row is shuffled
    once, but the inputs are scanned several times and should be materialized.
    """
    view_events = views.select(
        "session_id",
        lit(_FIRST_ID).alias("event_id"),
        struct("viewed_at", "recipe_id").alias("view"),
    )
    combined = union_by_name(
        [searches.select("session_id", "event_id", "searched_at"), view_events]
    )
    # Views sort first within a timestamp, so no search with the same timestamp lands in an earlier range. Exact
    # duplicates of a search are salted with their input partition ID.
    salt = when(col("view").isNull(), spark_partition_id())
    events = combined.withColumns(
        {"event_timestamp": coalesce("searched_at", "view.viewed_at"), "_copy": salt}
    )
    order_by = [
        "session_id",
        "event_timestamp",
        coalesce("event_id", lit(_LAST_ID)),
        "_copy",
    ]
    timeline = with_range_number(events, order_by, "_range").drop(
        "event_timestamp", "_copy"
    )

    # This unpartitioned window only holds one row per range.
    later_ranges_window = Window.orderBy(desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_view = F.min(when(col("view").isNotNull(), struct("session_id", "view")))
    next_views = (
        timeline.groupBy("_range")
        .agg(F.min(first_view).over(later_ranges_window).alias("next"))
        .select("_range", "next.*")
    )
    # In descending time order, a search sorts before views with the same timestamp, so its frame excludes them.
    later_rows_window = (
        Window.partitionBy("session_id", "_range")
        .orderBy(
            coalesce("searched_at", "view.viewed_at").desc(), col("view").isNotNull()
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = col("first.viewed_at") - col("searched_at") <= seconds(
        within_seconds
    )
    return (
        union_by_name([timeline, next_views])
        .withColumn("first", F.min("view").over(later_rows_window))
        .filter(col("searched_at").isNotNull())
        .withColumn("outcome", when(is_within_tolerance, col("first")))
        .select(
            "session_id",
            "event_id",
            "searched_at",
            "outcome.recipe_id",
            "outcome.viewed_at",
        )
    )
