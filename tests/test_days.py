"""Tests that joins to the stored event log read only the day partitions they need."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from larder.operators.days import join_on_day, filter_by_days
from larder.operators.reshape import create_small_df
from larder.plans.publishing import LoadedLog, event_log_load
from larder.plans.traffic import peak_day_hours
from tests.support import NO_BROADCAST, assert_rows, final_plan, settings, write_tables

SEARCH = '{"event":"search"}'
VIEW = '{"event":"view_recipe"}'
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
NEXT_MONDAY = date(2024, 3, 11)
LOG = [
    *[(1, "a", datetime(2024, 3, 4, 9), SEARCH)] * 5,
    (2, "a", datetime(2024, 3, 5, 0), SEARCH),
    (3, "a", datetime(2024, 3, 5, 0, 59, 59, 999_999), VIEW),
    (4, "b", datetime(2024, 3, 5, 23, 59), VIEW),
    (5, None, datetime(2024, 3, 5, 12), VIEW),
    *[(event_id, "c", datetime(2024, 3, 10, 2, 30), SEARCH) for event_id in (6, 7, 8)],
    (9, "c", datetime(2024, 3, 11), VIEW),
    (10, "c", None, VIEW),
]


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory) -> str:
    """Load the event log and corrupt the March 4 and March 10 partitions, so that any scan of them fails."""
    output_dir = str(tmp_path_factory.mktemp("log"))
    event_log_load(
        spark,
        write_tables(tmp_path_factory.mktemp("raw"), {"website_activity": LOG}),
        output_dir,
    )
    events = LoadedLog(spark, output_dir).events
    for day in ("04", "10"):
        for file in Path(events.location()).glob(f"event_day=2024-03-{day}/*.parquet"):
            file.write_bytes(b"damaged")
    with pytest.raises(Py4JJavaError):
        events.read().collect()
    return output_dir


def test_peak_days_use_load_summary_and_dynamic_partition_pruning(
    spark, empty_dir, log_dir
):
    hourly_df = peak_day_hours(spark, empty_dir, log_dir)
    # Tuesday ties with Sunday at three events. Monday's five rows deduplicate to one event.
    expected = [
        (MONDAY, TUESDAY, datetime(2024, 3, 5, 0), 2, 1, 1, 1, 2 / 3),
        (MONDAY, TUESDAY, datetime(2024, 3, 5, 23), 1, 1, 0, 1, 1 / 3),
        (NEXT_MONDAY, NEXT_MONDAY, datetime(2024, 3, 11), 1, 1, 0, 1, 1.0),
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert_rows(hourly_df, expected)
        assert "dynamicpruningexpression(event_day" in final_plan(hourly_df)


def test_join_on_day_prunes_partitions_without_broadcast(spark, log_dir):
    day_end = datetime(2024, 3, 5, 23, 59, 59)
    calls = [
        ("x", datetime(2024, 3, 5)),
        ("y", day_end),
        ("y", day_end),
        ("none", datetime(2024, 3, 6)),
        ("null", None),
    ]
    with settings(spark, NO_BROADCAST):
        calls_df = create_small_df(
            spark, "caller string, called_at timestamp_ntz", calls
        )
        joined_df = join_on_day(
            LoadedLog(spark, log_dir).events.read(), calls_df, "called_at"
        )
        assert_rows(
            joined_df.select("event_id", "caller"),
            [(event, name) for event in (2, 3, 4) for name in "xyy"],
        )


def test_filter_by_days_handles_duplicate_and_empty_days(spark, log_dir):
    events = LoadedLog(spark, log_dir).events.read()
    days = create_small_df(spark, "day date", [(NEXT_MONDAY,), (NEXT_MONDAY,), (None,)])
    assert_rows(
        filter_by_days(events, days),
        [(9, "c", datetime(2024, 3, 11), None, "view_recipe", NEXT_MONDAY)],
    )
    assert filter_by_days(events, days.limit(0)).isEmpty()
