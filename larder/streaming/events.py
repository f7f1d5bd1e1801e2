"""Streaming jobs that maintain tables of events, sessions, visits, search outcomes and top recipes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.clock import (
    HOUR,
    MINUTE,
    to_calendar_date,
    time_bucket_index,
    time_bucket_start,
    seconds,
)
from larder.operators.events import (
    EVENT_SCHEMA,
    SEARCH,
    VIEW,
    distinct_events,
    filter_orderable_events,
    is_type,
    measure_sessions,
    recipe_views,
    filter_by_event_type,
    session_totals,
)
from larder.operators.ranking import top_per_group
from larder.operators.reshape import union_by_name
from larder.operators.sequences import (
    VISIT_GAP_SECONDS,
    first_view_after,
    number_visits,
    sum_visits,
    visit_fragments,
)
from larder.sources.scratch import materialize
from larder.sources.stored import KeyedTable
from larder.sources.tables import read_table
from larder.streaming.job import StreamMergeJob, StreamJob


class StreamingEvents(StreamJob):
    """Append parsed, deduplicated events to a Parquet table."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            distinct_events(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.job_dir}/events")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(f"{self.job_dir}/events")


class StreamingSessionMetrics(StreamMergeJob):
    """Maintain each session's start time, end time and searches per recipe view."""

    SCHEMA = (
        "session_id string, min_event_timestamp timestamp_ntz, max_event_timestamp timestamp_ntz, "
        "length_seconds bigint, searches_per_recipe_view bigint"
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        self.sessions = KeyedTable(
            spark, f"{self.job_dir}/sessions", self.SCHEMA, ["session_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return measure_sessions(session_totals(distinct_events(stream)))

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.sessions.merge(version, batch)

    def read(self) -> DataFrame:
        return self.sessions.read()


class StreamingVisits(StreamMergeJob):
    """Sessionize events into visits, extending or merging visits as late events fill inactivity gaps.

    A batch reads only the stored visits that its earliest event could still extend, and writes only those it changes.
    """

    SCHEMA = (
        "session_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint, "
        "recipe_views bigint"
    )

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        # Spark can skip Parquet files by a date, but not by a timestamp without a time zone.
        schema = f"{self.SCHEMA}, end_day date"
        key_columns = ["session_id", "visit_start"]
        self.visits = KeyedTable(
            spark, f"{self.job_dir}/visits", schema, key_columns, "end_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return distinct_events(filter_orderable_events(stream))

    def absorb(self, batch: DataFrame, version: int) -> None:
        existing = self.within_reach(batch, version - 1)
        fragments = number_visits(
            union_by_name(
                [existing, visit_fragments(batch).withColumn("is_new", lit(True))]
            )
        )
        is_changed = F.max("is_new").over(Window.partitionBy("session_id", "visit"))
        changed_fragments = materialize(
            fragments.withColumn("is_changed", is_changed).filter("is_changed")
        )
        updated = sum_visits(changed_fragments).withColumn(
            "end_day", to_calendar_date("visit_end")
        )
        self.visits.merge(
            version, updated, deletes=changed_fragments.filter(col("is_new").isNull())
        )

    def within_reach(self, events: DataFrame, version: int) -> DataFrame:
        """Return the stored visits for these events' sessions, skipping those that ended too early to be extended."""
        earliest_end = to_calendar_date(
            col("event_timestamp") - seconds(VISIT_GAP_SECONDS)
        ).alias("end_day")
        return self.visits.read(version, events.select("session_id", earliest_end))

    def read(self) -> DataFrame:
        return self.visits.read().drop("end_day")


class StreamingSearchOutcomes(StreamMergeJob):
    """Match each search to the first recipe viewed in the same session within five minutes.

    Searches and views are keyed by session and five-minute time bucket (``slot``). A search's outcome is in the same
    bucket or the next, so a batch reprocesses only the buckets around its events, even in an unbounded session.
    """

    WITHIN_SECONDS = 5 * MINUTE
    SLOT = ["session_id", "slot"]
    SEARCH_KEY = [*SLOT, "event_id", "searched_at"]
    VIEW_KEY = [*SLOT, "recipe_id", "viewed_at"]
    VIEW_SCHEMA = (
        "session_id string, slot bigint, recipe_id string, viewed_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        schema = f"{self.VIEW_SCHEMA}, event_id bigint, searched_at timestamp_ntz"
        self.outcomes = KeyedTable(
            spark, f"{self.job_dir}/outcomes", schema, self.SEARCH_KEY, "slot"
        )
        self.views = KeyedTable(
            spark, f"{self.job_dir}/views", self.VIEW_SCHEMA, self.VIEW_KEY, "slot"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_by_event_type(filter_orderable_events(stream), SEARCH, VIEW)
        return events.withColumn(
            "slot", time_bucket_index("event_timestamp", self.WITHIN_SECONDS)
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        event_time = col("event_timestamp")
        views = (
            batch.filter(is_type(VIEW))
            .select(*self.SLOT, "recipe_id", event_time.alias("viewed_at"))
            .dropna()
        )
        searches = batch.filter(is_type(SEARCH)).select(
            *self.SLOT, "event_id", event_time.alias("searched_at")
        )
        # Duplicate events produce identical rows with the same key, which the tables deduplicate on read.
        self.views.merge(version, views)

        affected_outcomes = materialize(
            self.outcomes.find(version - 1, self._slots(views, -1, 0))
        )
        candidate_views = materialize(
            self.views.find(version - 1, self._slots(searches, 0, 1))
        )
        # Among the stored views, the only candidate for a stored search is its current match.
        matched_views = affected_outcomes.select(*self.VIEW_KEY).dropna()
        searches = union_by_name([searches, affected_outcomes.select(*self.SEARCH_KEY)])
        views = union_by_name([views, candidate_views, matched_views])
        updated = first_view_after(searches, views, self.WITHIN_SECONDS)
        self.outcomes.merge(
            version,
            updated.withColumn(
                "slot", time_bucket_index("searched_at", self.WITHIN_SECONDS)
            ),
        )

    def read(self) -> DataFrame:
        return self.outcomes.read().select(
            "session_id", "event_id", "searched_at", "recipe_id", "viewed_at"
        )

    @staticmethod
    def _slots(events: DataFrame, *offsets: int) -> DataFrame:
        nearby_slots = explode(array(*[col("slot") + offset for offset in offsets]))
        return events.select("session_id", nearby_slots.alias("slot"))


class StreamingTopRecipes(StreamMergeJob):
    """Maintain the ``n`` most viewed recipes per one-hour window, sliding every 15 minutes.

    View counts only increase, so only a window's previous top recipes and those with updated counts need ranking.
    """

    WINDOW_SECONDS = HOUR
    STEP_SECONDS = 15 * MINUTE
    SCHEMA = "window_start timestamp_ntz, position int, recipe_id string, recipe_name string, views bigint"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        recipes: DataFrame,
        job_dir: str | None = None,
        n: int = 3,
    ):
        super().__init__(spark, job_dir)
        self.names = recipes.select("recipe_id", "recipe_name")
        self.n = n
        key_columns = ["window_start", "position"]
        self.leaders = KeyedTable(
            spark, f"{self.job_dir}/leaders", self.SCHEMA, key_columns, "window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        last_window_index = time_bucket_index("event_timestamp", self.STEP_SECONDS)
        window_indices = sequence(
            last_window_index - (self.WINDOW_SECONDS // self.STEP_SECONDS - 1),
            last_window_index,
        )
        return (
            recipe_views(stream.filter(col("event_timestamp").isNotNull()))
            .withColumn("step", explode(window_indices))
            .groupBy("step", "recipe_id")
            .agg(count("*").alias("views"))
            .select(
                time_bucket_start(col("step"), self.STEP_SECONDS).alias("window_start"),
                "recipe_id",
                "views",
            )
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        existing = self.leaders.read(version - 1, batch.select("window_start"))
        candidates = (
            union_by_name([existing, batch])
            .groupBy("window_start", "recipe_id")
            .agg(F.max("views").alias("views"))
        )
        top_recipes = top_per_group(
            candidates, ["window_start"], [desc("views"), "recipe_id"], self.n
        )
        self.leaders.merge(version, top_recipes.join(self.names, "recipe_id", "left"))

    def read(self) -> DataFrame:
        return self.leaders.read()


def stream_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream into a table of parsed, deduplicated events."""
    return StreamingEvents(spark, output_dir).replay(data_dir)


def stream_session_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream, updating each session's start time, end time and search ratio."""
    return StreamingSessionMetrics(spark, output_dir).replay(data_dir)


def stream_session_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream, building visits and merging them when a late event fills the gap between them."""
    return StreamingVisits(spark, output_dir).replay(data_dir)


def stream_search_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream, matching each search to the first recipe viewed within five minutes."""
    return StreamingSearchOutcomes(spark, output_dir).replay(data_dir)


def stream_recipe_view_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream, maintaining the three most viewed recipes per one-hour sliding window."""
    return StreamingTopRecipes(
        spark, read_table(spark, data_dir, "recipe"), output_dir
    ).replay(data_dir)
