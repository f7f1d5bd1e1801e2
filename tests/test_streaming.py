"""Test that streaming and incremental refresh jobs match the batch SQL despite failures, duplicates and late data."""

import os
import random
from datetime import date, datetime, timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from larder.operators.events import distinct_events
from larder.operators.reshape import create_small_df
from larder.operators.sequences import visit_fragments
from larder.plans.event_log_sql import CLEAN_EVENTS
from larder.plans.sessions_sql import (
    DAILY_SESSION_REPORT,
    SESSION_METRICS,
    SESSION_VISITS,
)
from larder.sources.deliveries import split_into_deliveries, read_stream
from larder.sources.tables import SCHEMAS, read_table
from larder.streaming import assignments, daily_report, events
from larder.streaming.assignments_sql import SUPPLIER_ASSIGNMENT
from larder.streaming.events_sql import RECIPE_VIEW_WINDOWS, SEARCH_OUTCOMES
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    count_scanned_rows,
    measure_shuffle_write,
    fail_before_publish,
    write_rows,
)

MIDNIGHT = datetime(2024, 3, 10)
SEARCH = '{"event":"search"}'


def view(recipe_id: str) -> str:
    return f'{{"event":"view_recipe","recipe_id":"{recipe_id}"}}'


def at(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that writes log rows to the input directory, restarts the job and returns its output."""
    input_dir = tmp_path / "inbox"

    def write_and_process(job, *rows):
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            "website_activity",
            rows,
        )
        job.start(
            read_stream(spark, str(input_dir), "website_activity")
        ).awaitTermination()
        return job.read()

    return write_and_process


def test_streams_resume_after_failure_in_second_batch(
    spark, awkward_dir, tmp_path, check_together
):
    # Keys are "<job directory>/<table where the failure is injected>".
    jobs = {
        "metrics/sessions": (events.stream_session_metrics, SESSION_METRICS),
        "visits/visits": (events.stream_session_visits, SESSION_VISITS),
        "searches/outcomes": (events.stream_search_outcomes, SEARCH_OUTCOMES),
        "windows/leaders": (events.stream_recipe_view_windows, RECIPE_VIEW_WINDOWS),
        "report/days": (daily_report.stream_daily_session_report, DAILY_SESSION_REPORT),
        "suppliers/assignments": (
            assignments.stream_supplier_assignment,
            SUPPLIER_ASSIGNMENT,
        ),
    }

    def run_job(table):
        return jobs[table][0](spark, awkward_dir, str((tmp_path / table).parent))

    def assert_fails(table):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job(table)

    def assert_resumes(table):
        assert_matches_sql(run_job(table), awkward_dir, jobs[table][1])

    with fail_before_publish(*jobs, version=1):
        check_together(
            {f"{table} stops": partial(assert_fails, table) for table in jobs}
        )
    check_together(
        {f"{table} resumes": partial(assert_resumes, table) for table in jobs}
    )


def test_stream_clean_events_matches_batch_sql(spark, awkward_dir):
    assert_matches_sql(
        events.stream_clean_events(spark, awkward_dir), awkward_dir, CLEAN_EVENTS
    )


def test_events_are_deduplicated_across_restarts(spark, send):
    job = events.StreamingEvents(spark)
    send(
        job,
        (1, "s", at(0), SEARCH),
        (None, None, None, None),
        (2, "s", at(99_999), SEARCH),
    )
    stored_df = send(
        job,
        (1, "s", at(0), '{"retry":1,"event":"search"}'),
        (None, None, None, ""),
        (1, "s", at(1), SEARCH),
    )
    searches = [(1, "s", at(0)), (1, "s", at(1)), (2, "s", at(99_999))]
    assert_rows(
        stored_df, [(None,) * 5, *[(*search, None, "search") for search in searches]]
    )


def test_late_event_merges_two_visits(spark, send):
    job = events.StreamingVisits(spark)
    separate_df = send(job, (1, "s", at(10), SEARCH), (2, "s", at(60), view("r")))
    assert_rows(separate_df, [("s", at(10), at(10), 1, 0), ("s", at(60), at(60), 1, 1)])
    merged_df = send(
        job,
        (3, "s", at(35), SEARCH),
        (4, "s", at(0), SEARCH),
        (2, "s", at(60), view("r")),
    )
    assert_rows(merged_df, [("s", at(0), at(60), 4, 1)])


def test_late_view_updates_search_outcome(spark, send):
    job = events.StreamingSearchOutcomes(spark)
    send(job, (1, "s", at(9), view("last")), (2, "s", at(4), view("same instant")))
    assert_rows(send(job, (3, "s", at(4), SEARCH)), [("s", 3, at(4), "last", at(9))])
    assert_rows(
        send(job, (4, "s", at(6), view("b")), (5, "s", at(6), view("a"))),
        [("s", 3, at(4), "a", at(6))],
    )


def test_late_events_reassign_session_dates_and_delete_report_days(
    spark, tables, tmp_path
):
    recipes_df = read_table(spark, tables(recipe=[("r", "stew", [])]), "recipe")
    refresh = daily_report.DailyReportRefresh(
        spark, recipes_df, str(tmp_path / "state")
    )

    def apply_batch(*rows):
        refresh.apply(spark.createDataFrame(list(rows), SCHEMAS["website_activity"]))
        return refresh.read()

    today = date(2024, 3, 10)
    yesterday = date(2024, 3, 9)
    assert_rows(
        apply_batch((1, "a", at(1), view("r")), (2, "b", at(2), SEARCH)),
        [(today, 2, 0, 0.0, "stew")],
    )
    expected = [(yesterday, 1, 120, 0.0, "stew"), (today, 1, 0, None, "stew")]
    assert_rows(
        apply_batch((3, "a", at(-1), view("r")), (1, "a", at(1), view("r"))), expected
    )
    assert_rows(apply_batch((4, "b", at(3), view("gone"))), expected[:1])


def test_interrupted_refresh_is_completed_by_any_later_batch(
    spark, awkward_dir, tmp_path
):
    state_dir = str(tmp_path / "state")
    last_batch_df = split_into_deliveries(spark, awkward_dir, "website_activity", 4)[-1]
    with fail_before_publish("days"), pytest.raises(Stopped):
        daily_report.DailyReportRefresh(
            spark, read_table(spark, awkward_dir, "recipe"), state_dir
        ).apply(last_batch_df)
    assert_matches_sql(
        daily_report.daily_report_refresh(spark, awkward_dir, state_dir),
        awkward_dir,
        DAILY_SESSION_REPORT,
    )


def test_rerun_ingests_new_files_regardless_of_initial_file_count(
    spark, tmp_path, check_together
):
    def assert_ingests_new_files(num_files):
        data_dir = tmp_path / f"from-{num_files}"
        expected = []
        for file_ids in (range(num_files), [num_files], []):
            for file_id in file_ids:
                rows = [(file_id, "s", at(minute), None) for minute in range(3)]
                path = data_dir / f"website_activity.parquet/{file_id}.parquet"
                write_rows(path, "website_activity", rows)
                backdated_mtime = path.stat().st_mtime - file_id * 30 * 86_400
                os.utime(path, (backdated_mtime, backdated_mtime))
                expected += [(*row, None) for row in rows]
            assert_rows(
                events.stream_clean_events(spark, str(data_dir), str(data_dir / "job")),
                expected,
            )

    check_together(
        {
            f"{num_files} files": partial(assert_ingests_new_files, num_files)
            for num_files in (1, 2, 3)
        }
    )


def test_single_file_is_replayed_in_multiple_batches(spark, tables):
    job = events.StreamingSessionMetrics(spark)
    data_dir = tables(
        website_activity=[(1, "s", at(minute), None) for minute in range(100)]
    )
    assert_rows(job.replay(data_dir), [("s", at(0), at(99), 5940, None)])
    assert job.sessions.latest_version() >= 2


def test_new_event_in_long_running_session_rewrites_only_affected_visit(spark, send):
    job = events.StreamingVisits(spark)
    send(job, *[(hour, "kiosk", at(60 * hour), SEARCH) for hour in range(500)])
    assert send(job, (999, "kiosk", at(601), SEARCH)).count() == 500
    changes_df = spark.read.parquet(f"{job.visits.path}/{1:012d}-*").select(
        "visit_start", "event_count", "_deleted"
    )
    assert_rows(changes_df, [(at(600), 2, False), (at(600), None, True)])


def test_visits_scanned_per_batch_do_not_grow_with_history(spark):
    job = events.StreamingVisits(spark)
    scanned_counts = []
    for day in range(10):
        log_rows = [(1, f"s{i}", at(1440 * day + 720 + i), None) for i in range(100)]
        batch_df = distinct_events(
            create_small_df(spark, SCHEMAS["website_activity"], log_rows)
        )
        job.visits.merge(
            day, visit_fragments(batch_df).selectExpr("*", "date(visit_end) AS end_day")
        )
        if day in (0, 9):
            scanned_counts.append(count_scanned_rows(job.within_reach(batch_df, day)))
    assert scanned_counts == [100, 100]


def test_refresh_reads_stored_sessions_once_per_batch(spark, awkward_dir, tmp_path):
    refresh = daily_report.DailyReportRefresh(
        spark, read_table(spark, awkward_dir, "recipe"), str(tmp_path)
    )
    with mock.patch.object(
        refresh.tables.sessions, "read", wraps=refresh.tables.sessions.read
    ) as read_spy:
        refresh.apply(read_table(spark, awkward_dir, "website_activity"))
    assert read_spy.call_count == 1


def test_refresh_shuffles_new_events_only_once(spark, tables, tmp_path):
    refresh = daily_report.DailyReportRefresh(
        spark, read_table(spark, tables(), "recipe"), str(tmp_path / "state")
    )
    log_rows = [
        (i, random.Random(i).randbytes(250).hex(), at(i), SEARCH) for i in range(4000)
    ]
    same_id_row = (*log_rows[0][:3], view("r"))
    null_row = (None,) * 4

    def measure_batch_shuffle(batch_name, rows) -> int:
        num_files = spark.sparkContext.defaultParallelism
        for i in range(num_files):
            write_rows(
                tmp_path / batch_name / f"{i}.parquet",
                "website_activity",
                rows[i::num_files],
            )
        with mock.patch.object(refresh.tables, "absorb"):
            return measure_shuffle_write(
                spark,
                lambda: refresh.apply(spark.read.parquet(str(tmp_path / batch_name))),
            )

    measure_batch_shuffle("first", [*log_rows[:2000], null_row])
    shuffle_bytes = measure_batch_shuffle(
        "second", [*log_rows[1990:], *log_rows[-10:], same_id_row, null_row]
    )
    expected = [
        (*same_id_row[:3], "r", "view_recipe"),
        *[(*row[:3], None, "search") for row in log_rows[2000:]],
    ]
    assert_rows(refresh.events.batch(1).drop("event_day"), expected)
    assert shuffle_bytes < 1.6 * 2000 * 500
