"""Test stored tables and publishing jobs: reruns, failure recovery and lossless round trips."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from larder.cli import main
from larder.plans import publishing
from larder.plans.campaign_sql import RECIPE_RECOMMENDATION
from larder.plans.extracts.selections import store_segment_orders
from larder.plans.orders_sql import SEGMENT_ORDERS
from larder.plans.publishing_sql import EVENT_LOG_LOAD, PUBLISH_REPORTS
from larder.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from larder.sources.stored import CsvTable, KeyedTable, SnapshotTable
from larder.sources.tables import SCHEMAS, InputSchemaError
from tests.awkward import NAMES
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    query,
    collect_rows,
    fail_before_publish,
)


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(spark.range(0))
    assert table.read().isEmpty()


def test_uncommitted_directory_is_superseded_after_retry(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "numbers"))
    with fail_before_publish("numbers"), pytest.raises(Stopped):
        table.replace(spark.range(3))
    (uncommitted_dir,) = (tmp_path / "numbers").iterdir()
    assert table.superseded() == []
    table.replace(spark.range(3))
    assert table.superseded() == [str(uncommitted_dir)]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic strings that cover CSV edge cases.
    texts = [
        *NAMES,
        "\r",
        "\n",
        "a\rb",
        '""',
        '\\"',
        "ends in \\",
        "\ufeffmark",
        "nul\x00l",
        "x" * 100_000,
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate(texts)]
    table = CsvTable(spark, str(tmp_path), "id bigint, a string, b string")
    table.replace(spark.createDataFrame(rows, table.schema))
    assert_rows(table.read(), rows)

    stdlib_rows = []
    for path in Path(table.location()).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            stdlib_rows += [
                (int(row["id"]), row["a"], row["b"]) for row in csv.DictReader(csv_file)
            ]
    assert_rows(stdlib_rows, [(row_id, a or "", b or "") for row_id, a, b in rows])


def test_keyed_table_merges_idempotently_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], compact_after=2)

    def make_df(*rows):
        return spark.createDataFrame(list(rows), table.schema)

    assert table.read().isEmpty()
    table.merge(0, make_df(("a", 1), ("b", 1), (None, 1)))
    table.merge(1, make_df(("a", 2), (None, 2)), deletes=make_df(("a", 0), ("b", 0)))
    table.merge(1, make_df(("replayed", 9)))
    with pytest.raises(ValueError, match="at version 1"):
        table.merge(0, make_df(("from a lost checkpoint", 9)))
    assert_rows(table.read(), [("a", 2), (None, 2)])
    assert_rows(
        table.read(0, matching=make_df(("b", 0), (None, 0)).select("k")),
        [("b", 1), (None, 1)],
    )

    table.merge(2, make_df(("b", 3)))
    assert_rows(table.upserted(2), [("b", 3)])
    assert table.superseded() == []
    table.merge(3, make_df(), deletes=make_df((None, 0)))
    assert_rows(table.read(), [("a", 2), ("b", 3)])
    assert len(table.superseded()) == 2
    assert not any(
        folder in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )


def test_keyed_table_lookup_matches_recent_and_null_time_keys(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "day int, v int", ["day"], time_key="day", compact_after=1
    )
    for version in range(2):
        table.merge(
            version,
            spark.createDataFrame(
                [(day, version) for day in (1, 2 + version, None)], table.schema
            ),
        )
    keys_df = spark.createDataFrame([(2,), (3,), (None,)], "day int")
    assert_rows(table.read(matching=keys_df), [(2, 0), (3, 1), (None, 1)])
    assert_rows(table.read(matching=keys_df.filter("day IS NULL")), [(None, 1)])


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], compact_after=1)
    for version, num_rows in enumerate([100_000, 1, 1, 1]):
        table.merge(version, spark.range(num_rows))
    assert (
        len(list(tmp_path.glob("*-whole-*"))) == 1 and table.read().count() == 100_000
    )


def test_scratch_scope_releases_all_but_retained_tables(spark):
    def files_exist(*files):
        return [Path(file.removeprefix("file://")).exists() for file in files]

    with scratch_scope():
        with scratch_scope() as retain:
            temp_df = materialize(spark.range(1))
            retained_df = retain(materialize(spark.range(1)))
            files = [temp_df.inputFiles()[0], retained_df.inputFiles()[0]]
        assert files_exist(*files) == [False, True]
    assert files_exist(*files) == [False, False]


def test_scratch_tables_persist_in_shared_folder_until_released(spark, small_dir):
    scratch_df = materialize(spark.range(5))
    file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
    assert (
        file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        and file.exists()
    )
    release(scratch_df)
    assert not file.exists()

    external_df = spark.read.parquet(f"{small_dir}/part.parquet")
    release(external_df)
    assert not external_df.isEmpty()


@pytest.mark.parametrize(
    "columns", [{"c_custkey": [1]}, {"c_custkey": ["1"], "c_mktsegment": ["x"]}]
)
def test_invalid_input_schema_prevents_publishing(spark, tables, tmp_path, columns):
    data_dir = tables()
    pq.write_table(pa.table(columns), f"{data_dir}/customer.parquet")
    with pytest.raises(InputSchemaError, match="customer.c_"):
        publishing.publish_reports(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rerun_completes_and_overwrites_reports(
    spark, awkward_dir, empty_dir, tmp_path
):
    with fail_before_publish("daily_session_report"), pytest.raises(Stopped):
        publishing.publish_reports(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        publishing.publish_reports(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        PUBLISH_REPORTS,
    )
    row_counts_df = publishing.publish_reports(spark, empty_dir, str(tmp_path))
    assert_rows(row_counts_df, [(report.__name__, 0) for report in publishing.REPORTS])


def test_campaign_export_splits_all_rows_into_sendable_and_unsendable(
    spark, awkward_dir, small_dir, tmp_path
):
    publishing.campaign_export(spark, small_dir, str(tmp_path))
    sendable_df = publishing.campaign_export(spark, awkward_dir, str(tmp_path))
    unsendable_df = CsvTable(
        spark, f"{tmp_path}/unsendable", sendable_df.schema.toDDL()
    ).read()
    assert_matches_sql(
        sendable_df.union(unsendable_df), awkward_dir, RECIPE_RECOMMENDATION
    )

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    for section, expected_df in {
        "sendable": sendable_df,
        "unsendable": unsendable_df,
    }.items():
        customer_ids = []
        for relative_path in manifest[section]:
            with (tmp_path / relative_path).open(
                encoding="utf-8", newline=""
            ) as csv_file:
                customer_ids += [
                    (int(row["customer_id"]),) for row in csv.DictReader(csv_file)
                ]
        assert_rows(expected_df.select("customer_id"), customer_ids)


def test_event_log_load_resumes_and_quarantines_rows_unchanged(
    spark, awkward_dir, tmp_path
):
    with fail_before_publish("quarantine"), pytest.raises(Stopped):
        publishing.event_log_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        publishing.event_log_load(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        EVENT_LOG_LOAD,
    )
    quarantine = SnapshotTable(
        spark, f"{tmp_path}/quarantine", SCHEMAS["website_activity"]
    )
    assert set(collect_rows(quarantine.read())) < set(
        query(awkward_dir, "SELECT * FROM website_activity")
    )
    assert Path(
        SnapshotTable(spark, f"{tmp_path}/events").location(), "event_day=2024-03-10"
    ).is_dir()


def test_stored_orders_read_back_unchanged(spark, awkward_dir):
    assert_matches_sql(
        store_segment_orders(spark, awkward_dir), awkward_dir, SEGMENT_ORDERS
    )


def test_cli_writes_job_output(spark, small_dir, tmp_path, capsys):
    main(
        [
            "run",
            "top_urgent_parts",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--set",
            "customers=5",
        ]
    )
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 5
    main(["list"])
    assert "nearest_supplier " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "top_urgent_parts", "--input", small_dir, "--set", "colour=red"])
