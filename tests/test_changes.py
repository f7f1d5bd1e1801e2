"""Tests for diffs between table versions, checked against in-memory row counts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from larder.operators.changes import apply_changes, rows_in_changed_ranges, diff_tables
from larder.operators.reshape import create_small_df
from larder.plans.cleanup import address_cleanup_changes, published_changes
from larder.sources.stored import SnapshotTable
from tests.support import (
    NO_BROADCAST,
    Stopped,
    assert_rows,
    settings,
    fail_before_publish,
)

SCHEMA = "key int, sign string, row string"
NAN = float("nan")


@pytest.mark.parametrize("ranges", [1, 64])
def test_diff_matches_multiset_difference_and_reconstructs_new_version(spark, ranges):
    rng = random.Random(ranges)

    def generate_rows(count: int, keys: range) -> list[tuple]:
        return [
            (rng.choice([None, 0, *keys]), *rng.choices([None, "", "x"], k=2))
            for _ in range(count)
        ]

    old_rows = generate_rows(600, range(200))
    new_rows = (
        old_rows[60:]
        + generate_rows(50, range(150, 260))
        + old_rows[-5:]
        + [(0, "many", None)] * 20_001
    )
    before = Counter(old_rows)
    after = Counter(new_rows)

    def classify(key) -> str:
        in_old, in_new = (
            any(row[0] == key for row in counts) for counts in (before, after)
        )
        return "changed" if in_old and in_new else "added" if in_new else "removed"

    expected = [
        (*row, classify(row[0]), before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]
    assert {row[3] for row in expected} == {"added", "removed", "changed"}
    with settings(spark, NO_BROADCAST):
        old_df = create_small_df(spark, SCHEMA, old_rows)
        new_df = create_small_df(spark, SCHEMA, new_rows)
        changes = diff_tables(
            old_df, new_df.select("row", "sign", "key"), ["key"], ranges
        )
        assert_rows(changes, expected)
        assert_rows(apply_changes(old_df, changes), new_rows)


def test_diff_detects_null_position_but_treats_nans_and_signed_zeros_as_equal(spark):
    schema = "id int, a double, b double, tags array<string>"
    old_rows = [
        (1, None, 1.0, None),
        (2, NAN, 0.0, None),
        (3, None, None, ["x", None]),
        (4, None, None, []),
    ]
    new_rows = [
        (1, 1.0, None, None),
        (2, NAN, -0.0, None),
        (3, None, None, [None, "x"]),
        (4, None, None, None),
    ]
    changes = diff_tables(
        create_small_df(spark, schema, old_rows),
        create_small_df(spark, schema, new_rows),
        ["id"],
    )
    assert_rows(
        changes.select("id", "change"),
        [(1, "changed"), (3, "changed"), (4, "changed")] * 2,
    )


def test_only_rows_in_changed_ranges_are_compared(spark):
    old_df = spark.range(100_000).withColumn("value", col("id"))
    new_df = old_df.withColumn("value", when(col("id") != 77, col("id")))
    assert 0 < rows_in_changed_ranges(old_df, new_df, ["id"], 4096).count() < 120
    assert rows_in_changed_ranges(old_df, old_df.repartition(3), ["id"], 4096).isEmpty()


def test_changes_between_published_versions(spark, tmp_path):
    report = SnapshotTable(spark, str(tmp_path))
    report.replace(create_small_df(spark, SCHEMA, [(1, "a", None)] * 2))
    assert_rows(published_changes(report, ["key"]), [(1, "a", None, "added", 0, 2)])
    for rows in ([(1, "a", None), (2, "b", None)], [(2, "b", None)]):
        report.replace(create_small_df(spark, SCHEMA, rows))
    assert_rows(published_changes(report, ["key"]), [(1, "a", None, "removed", 1, 0)])
    changes_since_v0 = [(1, "a", None, "removed", 2, 0), (2, "b", None, "added", 0, 1)]
    assert_rows(published_changes(report, ["key"], since=0), changes_since_v0)


def test_address_cleanup_recovers_after_interrupted_run(spark, tables, tmp_path):
    cities = [
        ("ALDER", "OR", 1.0, 1.0),
        (" ALDER", "OR", 2.0, 2.0),
        ("BIRCH", "OR", 3.0, 3.0),
    ]
    cities += [("LOST", "OR", NAN, None)]
    addresses = [
        (1, "alder", "OR"),
        *[(2, "Brich", "OR")] * 2,
        (3, "Birch", "OR"),
        (3, "Birch", "or "),
    ]
    data_dir = tables(
        customer_data=[(customer_id, None, None, None) for customer_id in range(1, 6)],
        customer_address=[
            *addresses,
            (4, "Lost", "OR"),
            (5, "Birch", "OR"),
            (5, None, None),
            (9, "Brich", "OR"),
        ],
        us_cities=[(*city, None) for city in cities],
    )
    expected = [
        (1, "Alder", "OR", 2.0, 2.0, "changed", 1, 0),
        (2, "Birch", "OR", 3.0, 3.0, "added", 0, 2),
        (3, "Birch", "OR", 3.0, 3.0, "changed", 1, 2),
        (4, "Lost", "OR", NAN, None, "removed", 1, 0),
    ]
    with fail_before_publish("eligible_after"), pytest.raises(Stopped):
        address_cleanup_changes(spark, data_dir, f"{tmp_path}/out")
    assert_rows(address_cleanup_changes(spark, data_dir, f"{tmp_path}/out"), expected)
    row_counts = {
        "customer_address": 9,
        "us_cities": 3,
        "eligible_before": 5,
        "eligible_after": 6,
        "changes": 4,
    }
    assert {
        name: SnapshotTable(spark, f"{tmp_path}/out/{name}").read().count()
        for name in row_counts
    } == row_counts
