"""Tests for interval overlaps against a brute-force pairwise comparison."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from larder.operators.intervals import longest_overlaps
from larder.operators.reshape import create_small_df
from larder.plans.sessions import visit_overlaps
from tests.support import NO_BROADCAST, assert_rows, settings

SCHEMA = "name string, start bigint, end bigint"


def brute_force_overlaps(intervals: list[tuple]) -> list[tuple]:
    rows = []
    for name, start, end in intervals:
        overlapping = [
            other
            for other in intervals
            if other[1] <= end and other[2] >= start and other != (name, start, end)
        ]
        ranked = sorted(
            (max(start, lo) - min(end, hi), hi - lo, lo, other_name)
            for other_name, lo, hi in overlapping
        )
        longest_overlap = (
            (-ranked[0][0], ranked[0][3], ranked[0][2])
            if overlapping
            else (None, None, None)
        )
        rows.append((name, start, end, len(overlapping), *longest_overlap))
    return rows


@pytest.mark.parametrize("bin_rows", [10_000, 45])
def test_overlaps_match_brute_force_regardless_of_bin_size(spark, bin_rows):
    rng, spans = random.Random(bin_rows), []
    # Cover dense intervals with ties, sparse, mixed-length, nested and staggered intervals, and shared endpoints.
    spans += [
        (start, start + rng.randrange(6)) for start in rng.choices(range(-40, 0), k=250)
    ]
    spans += [
        (start, start + rng.randrange(9))
        for start in rng.choices(range(100, 1_000), k=150)
    ]
    spans += [
        (start, start + int(2 ** rng.uniform(0, 14)))
        for start in rng.choices(range(2_000, 40_000), k=350)
    ]
    spans += [(100_000 - n, 100_000 + n) for n in range(40)] + [
        (110_000 + n, 110_030 + n) for n in range(60)
    ]
    spans += [(120_000, 120_000 + n) for n in range(60)] + [
        (130_000 - n, 130_000) for n in range(60)
    ]
    spans += (
        [(140_000, 140_000)] * 50
        + [(150_000, 151_000)]
        + [(150_100 + 9 * n, 150_105 + 9 * n) for n in range(80)]
    )
    intervals = [
        (f"{rng.choice('aZｚ🍲')}{index}", *span) for index, span in enumerate(spans)
    ]
    with settings(spark, NO_BROADCAST):
        assert_rows(
            longest_overlaps(create_small_df(spark, SCHEMA, intervals), bin_rows),
            brute_force_overlaps(intervals),
        )


def test_counts_billions_of_overlaps_without_materializing_pairs(spark):
    num_intervals = 200_000
    nested_df = (
        spark.range(num_intervals)
        .select(col("id").cast("string"), -col("id"), "id")
        .toDF("name", "start", "end")
    )
    expected_other_name = (
        when(col("end") < num_intervals - 1, col("end") + 1)
        .otherwise(num_intervals - 2)
        .cast("string")
    )
    matches_expected = (col("overlapping") == num_intervals - 1) & (
        col("other_name") == expected_other_name
    )
    assert (
        longest_overlaps(nested_df, 30_000).filter(matches_expected).count()
        == num_intervals
    )


def test_visit_overlaps_returns_expected_rows(spark, tables):
    def at(minutes: float) -> datetime:
        return datetime(2024, 3, 9, 23, 50) + timedelta(minutes=minutes)

    minutes_by_session = {
        "a": [0, 20, 100],
        "b": [5, 25],
        "c": [5, 25],
        "d": [25],
        "e": [25.001],
        None: [0, 30],
    }
    data_dir = tables(
        website_activity=[
            (1, session_id, at(minute), None)
            for session_id, minutes in minutes_by_session.items()
            for minute in minutes
        ]
        * 2
    )
    expected = [
        ("a", at(0), at(20), 2, "b", at(5), 900_000_000),
        ("b", at(5), at(25), 3, "c", at(5), 1_200_000_000),
        ("c", at(5), at(25), 3, "b", at(5), 1_200_000_000),
        ("d", at(25), at(25), 2, "b", at(5), 0),
        ("e", at(25.001), at(25.001), 0, None, None, None),
        ("a", at(100), at(100), 0, None, None, None),
    ]
    assert_rows(visit_overlaps(spark, data_dir), expected)
    assert visit_overlaps(spark, tables()).isEmpty()
