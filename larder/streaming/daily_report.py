"""Incrementally update the daily session report from a stream or batch loads, handling late and duplicate events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_from_unix_date,
    lit,
    unix_date,
    xxhash64,
)

from larder.functions.clock import to_calendar_date
from larder.operators.events import (
    DAY_SUMS,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    combine_session_totals,
    daily_recipe_counts,
    daily_report,
    day_totals,
    distinct_events,
    parse_log,
    session_contributions,
    session_totals,
)
from larder.operators.lookups import broadcast_if_small
from larder.operators.reshape import union_by_name, ensure_min_partitions
from larder.session import run_concurrently
from larder.sources.deliveries import DEFAULT_DELIVERY_COUNT, split_into_deliveries
from larder.sources.scratch import materialize, create_scratch_folder, scratch_scope
from larder.sources.stored import AppendTable, KeyedTable
from larder.sources.tables import read_table
from larder.streaming.job import StreamMergeJob

SESSION_SCHEMA = (
    "session_id string, min_event_timestamp timestamp_ntz, max_event_timestamp timestamp_ntz, "
    "searches bigint, views bigint"
)
COUNT_SCHEMA = "event_day date, recipe_id string, total_views bigint"
DAY_SCHEMA = ", ".join([COUNT_SCHEMA, *(f"{name} bigint" for name in DAY_SUMS)])
REPORT_SCHEMA = (
    "event_day date, total_sessions bigint, average_session_length bigint, "
    "avg_search_per_recipe_per_day double, days_top_recipe string"
)


class DailyReportTables:
    """The report table and its intermediate aggregates: per session, per day and recipe, and per day."""

    def __init__(self, spark: SparkSession, recipes: DataFrame, folder: str):
        self.spark = spark
        self.recipes = recipes
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", SESSION_SCHEMA, ["session_id"]
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            COUNT_SCHEMA,
            ["event_day", "recipe_id"],
            "event_day",
        )
        self.days = KeyedTable(spark, f"{folder}/days", DAY_SCHEMA, ["event_day"])
        self.report = KeyedTable(
            spark, f"{folder}/report", REPORT_SCHEMA, ["event_day"]
        )

    def absorb(self, new_events: DataFrame, version: int) -> None:
        """Merge new, already deduplicated events. Only the affected sessions and days are written."""
        with scratch_scope():
            old_sessions = materialize(
                self.sessions.read(version - 1, new_events.select("session_id"))
            )
            new_sessions = combine_session_totals(
                old_sessions, session_totals(new_events)
            )
            update_sessions = partial(self.sessions.merge, version, new_sessions)
            run_concurrently(
                self.spark,
                [update_sessions, partial(self._update_counts, new_events, version)],
            )
            self._update_days(old_sessions, version)
        changed_days = self.days.upserted(version)
        self.report.merge(
            version, daily_report(changed_days, self.recipes), deletes=changed_days
        )

    def _update_counts(self, new_events: DataFrame, version: int) -> None:
        deltas = daily_recipe_counts(new_events)
        existing = self.counts.read(version - 1, deltas.select(*self.counts.key))
        updated = (
            union_by_name([existing, deltas])
            .groupBy(*self.counts.key)
            .agg(F.sum("total_views").alias("total_views"))
        )
        self.counts.merge(version, updated)

    def _update_days(self, old_sessions: DataFrame, version: int) -> None:
        """Retract each changed session's old contribution to the daily totals and add its new one.

        View counts only increase, so a day's top recipe is either the previous one or one whose count just changed.
        """
        new_sessions = self.sessions.upserted(version)
        deltas = union_by_name(
            [
                new_sessions.withColumns(session_contributions(1)),
                old_sessions.withColumns(session_contributions(-1)),
            ]
        )
        changes = union_by_name(
            [
                deltas.withColumn("event_day", to_calendar_date("min_event_timestamp")),
                self.counts.upserted(version),
            ]
        )
        existing = self.days.read(version - 1)
        updated = day_totals(union_by_name([existing, changes]))
        self.days.merge(version, updated.select(*existing.columns).subtract(existing))


class StreamingDailyReport(StreamMergeJob):
    """Maintain the daily session report from a stream, with stateful event deduplication."""

    def __init__(
        self, spark: SparkSession, recipes: DataFrame, job_dir: str | None = None
    ):
        super().__init__(spark, job_dir)
        self.tables = DailyReportTables(spark, recipes, self.job_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return distinct_events(stream)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.tables.absorb(batch, version)

    def read(self) -> DataFrame:
        return self.tables.report.read()


class DailyReportRefresh:
    """Maintain the daily session report from scheduled deliveries of log rows, which may arrive in any order.

    New events are persisted first and the report is derived from them. Applying a delivery is therefore
    idempotent, and an interrupted refresh is completed by the next one, even if that has a different delivery.
    """

    def __init__(self, spark: SparkSession, recipes: DataFrame, folder: str):
        self.events = AppendTable(
            spark, f"{folder}/events", f"{EVENT_SCHEMA}, event_day date"
        )
        self.tables = DailyReportTables(spark, recipes, folder)

    def apply(self, delivery: DataFrame) -> None:
        """Merge one delivery of raw log rows."""
        self.events.append(self.events.latest_version() + 1, self._unseen(delivery))
        for version in range(
            self.tables.report.latest_version() + 1, self.events.latest_version() + 1
        ):
            self.tables.absorb(self.events.batch(version), version)

    def read(self) -> DataFrame:
        """Return the stored report."""
        return self.tables.report.read()

    def _unseen(self, delivery: DataFrame) -> DataFrame:
        """Return the delivery's distinct events that are not yet stored. Files span few days, so other days are pruned.

        A row with a unique hash of event ID, session ID and timestamp is new. Only the rest are compared in full.
        """
        event_day = to_calendar_date("event_timestamp")
        epoch_days = delivery.agg(collect_set(unix_date(event_day))).first()[0]
        days = [date_from_unix_date(lit(epoch_day)) for epoch_day in epoch_days]
        existing = self.events.read().filter(
            col("event_day").isin(days) | col("event_day").isNull()
        )
        key_columns = ["event_id", "session_id", "event_timestamp"]
        digest = xxhash64(*key_columns)
        digest_counts = (
            union_by_name(
                df.select(digest.alias("_digest")) for df in (delivery, existing)
            )
            .groupBy("_digest")
            .count()
        )
        duplicate_digests = broadcast_if_small(
            digest_counts.filter(col("count") > 1).select("_digest")
        )
        join_condition = digest == col("_digest")

        incoming = ensure_min_partitions(delivery, *key_columns)
        unique_events, possible_duplicates = (
            parse_log(incoming.join(duplicate_digests, join_condition, how))
            for how in ("left_anti", "left_semi")
        )
        stored_matches = existing.join(
            duplicate_digests, join_condition, "left_semi"
        ).select(*EVENT_COLUMNS, lit(True).alias("is_stored"))
        grouped = union_by_name(
            [possible_duplicates.select(*EVENT_COLUMNS), stored_matches]
        ).groupBy(*EVENT_COLUMNS)
        unmatched_events = grouped.agg(count("is_stored").alias("stored")).filter(
            col("stored") == 0
        )
        new_events = union_by_name(
            df.select(*EVENT_COLUMNS) for df in (unique_events, unmatched_events)
        )
        return new_events.withColumn("event_day", event_day).hint(
            "rebalance", "event_day"
        )


def stream_daily_session_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream, updating the daily session report after each micro-batch."""
    return StreamingDailyReport(
        spark, read_table(spark, data_dir, "recipe"), output_dir
    ).replay(data_dir)


def daily_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Merge the log into the stored daily session report one delivery at a time, and return the report."""
    refresh = DailyReportRefresh(
        spark,
        read_table(spark, data_dir, "recipe"),
        output_dir or create_scratch_folder(spark),
    )
    with scratch_scope():
        for delivery in split_into_deliveries(
            spark, data_dir, "website_activity", num_deliveries
        ):
            refresh.apply(delivery)
    return refresh.read()
