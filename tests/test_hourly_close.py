"""Tests for hourly window finalization, late data handling, state eviction and recovery after restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, length, lit

from larder.sources.deliveries import read_stream, replay_in_order
from larder.streaming.hourly import HourlyCountFinalizer
from larder.streaming.hourly_sql import STREAM_HOURLY_CLOSE
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query,
    collect_rows,
    measure_shuffle_write,
    write_rows,
)

SEARCH = '{"event":"search"}'
RETRIED = '{"retry":1, "event":"search"}'
LARGE_ID = 2**62 + 1


def at(hours: float) -> datetime:
    # On this date, 02:00-03:00 is a daylight saving time gap in New York.
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def test_closed_windows_are_final_and_their_state_is_evicted(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = HourlyCountFinalizer(spark, str(tmp_path / "job"), shards=3)

    def process_batch(*rows) -> int:
        """Write one batch, restart the job to process it, and return the number of events in the state store."""
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            "website_activity",
            rows,
        )
        restarted_job = HourlyCountFinalizer(spark, job.job_dir, shards=5)
        restarted_job.start(
            read_stream(spark, str(input_dir), "website_activity")
        ).awaitTermination()
        state_df = spark.read.format("statestore").load(f"{job.job_dir}/checkpoint")
        return (
            state_df.agg(F.sum(length("value.groupState.seen"))).first()[0] or 0
        ) // 32

    # The second payload is synthetic and intentionally invalid.
    first_row = (LARGE_ID, "s", at(2.5), SEARCH)
    null_timestamp_row = (None, None, None, "not JSON")
    assert (
        process_batch(
            first_row,
            first_row,
            (2, "s", at(5) - timedelta(microseconds=1), None),
            null_timestamp_row,
        )
        == 2
    )
    assert job.closed_hours().isEmpty()

    # The batch that closes a window can still add rows to it.
    assert (
        process_batch(
            (3, "s", at(5), None),
            (LARGE_ID, "s", at(2.5), RETRIED),
            (None, "s", at(2), SEARCH),
        )
        == 2
    )
    assert_rows(job.closed_hours(), [(at(2), 4, 2)])

    late_rows = [
        (LARGE_ID, "s", at(2.5), RETRIED),
        *[(4, "", at(2.9), SEARCH)] * 2,
        (5, "s", datetime(1, 1, 2), None),
    ]
    assert process_batch(*late_rows, null_timestamp_row, (6, "s", at(3), SEARCH)) == 3
    assert_rows(job.closed_hours(), [(at(2), 4, 2)])
    assert_rows(job.late_rows(), [*late_rows, null_timestamp_row, null_timestamp_row])

    job.finish(read_stream(spark, str(input_dir), "website_activity"))
    assert process_batch((7, "s", at(99), SEARCH)) == 0
    expected = [
        (at(2), 7, 3, 2, 1, 3),
        *[(at(hour), 1, 0, 1, 0, 1) for hour in (3, 4, 5)],
        *[
            (window_start, 1, 1, 0, 1, 1)
            for window_start in (datetime(1, 1, 2), at(99))
        ],
        (None, 2, 2, 0, 1, 1),
    ]
    assert_rows(job.read(), expected)
    assert_rows(
        job.events().select("event_id"), [(LARGE_ID,), (None,), (2,), (3,), (6,)]
    )


def test_replay_resumes_in_row_order_after_failure(spark, small_dir, tmp_path):
    job = HourlyCountFinalizer(spark, str(tmp_path), shards=4)
    stream_df = replay_in_order(
        spark, small_dir, "website_activity", f"{tmp_path}/replay", 16
    )
    fail_at_cutoff = assert_true(
        coalesce(col("event_timestamp") < lit("2024-03-05"), lit(True))
    ).isNull()
    with pytest.raises(StreamingQueryException):
        job.start(stream_df.filter(fail_at_cutoff)).awaitTermination()
    closed_before_failure = collect_rows(job.closed_hours())

    assert_matches_sql(job.replay(small_dir), small_dir, STREAM_HOURLY_CLOSE)
    assert closed_before_failure and set(closed_before_failure) < set(
        collect_rows(job.closed_hours())
    )
    assert (
        set()
        < set(collect_rows(job.late_rows()))
        < set(query(small_dir, "SELECT * FROM website_activity"))
    )


def test_files_added_after_replay_finishes_are_treated_as_late(spark, tmp_path):
    job = HourlyCountFinalizer(spark, str(tmp_path / "job"), shards=2)
    table_dir = tmp_path / "website_activity.parquet"
    write_rows(table_dir / "b.parquet", "website_activity", [(1, "s", at(0), SEARCH)])
    write_rows(table_dir / "a.parquet", "website_activity", [(2, "s", at(9), SEARCH)])
    assert_rows(
        job.replay(str(tmp_path)), [(at(0), 1, 1, 0, 1, 1), (at(9), 1, 0, 1, 0, 1)]
    )
    write_rows(table_dir / "0.parquet", "website_activity", [(2, "s", at(9), RETRIED)])
    assert_rows(
        job.replay(str(tmp_path)), [(at(0), 1, 1, 0, 1, 1), (at(9), 2, 1, 1, 0, 1)]
    )


def test_rows_are_packed_into_one_shuffle_record_per_shard(spark, tmp_path):
    job = HourlyCountFinalizer(spark, str(tmp_path / "job"), shards=3)
    input_dir = tmp_path / "inbox"
    events = [(i % 4000, "s", at(0), SEARCH) for i in range(5000)]
    write_rows(
        input_dir / "0.parquet", "website_activity", [*events, (1, "s", at(3), SEARCH)]
    )
    stream_df = read_stream(spark, str(input_dir), "website_activity")
    assert (
        measure_shuffle_write(
            spark, lambda: job.start(stream_df).awaitTermination(), "Records"
        )
        == job.shards
    )
    assert_rows(job.closed_hours(), [(at(0), 5000, 4000)])
    assert (
        spark.read.format("state-metadata")
        .load(f"{job.job_dir}/checkpoint")
        .first()
        .numPartitions
        == 1
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
