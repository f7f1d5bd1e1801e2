"""Test catalog tables as sources and sinks, and order tables that use the standard column types."""

import pytest
from pyspark.sql.functions import lit

from larder.plans.orders import segment_priority_spend, top_urgent_parts
from larder.plans.warehouse import STANDARD_TYPES, warehouse_migration
from larder.plans.warehouse_sql import CONTROL_TOTALS
from larder.sources.catalog import write_external_table
from larder.sources.tables import (
    InputSchemaError,
    validate_table_schemas,
    read_raw_table,
    read_table,
)
from larder.streaming.events import stream_clean_events
from tests.support import assert_matches_sql, assert_rows, collect_rows


def test_views_with_decimal_prices_and_dates_produce_same_report(spark, small_dir):
    session = spark.newSession()
    table_names = ["customer", "orders", "lineitem"]
    for name in table_names:
        raw_df = read_raw_table(session, small_dir, name)
        cast_cols = {
            column: raw_df[column].cast(dtype)
            for column, dtype in STANDARD_TYPES.items()
            if column in raw_df.columns
        }
        raw_df.withColumns(cast_cols).createTempView(name)
    validate_table_schemas(session, "catalog:", table_names)
    actual_df = top_urgent_parts(session, "catalog:")
    expected_df = top_urgent_parts(spark, small_dir)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, collect_rows(expected_df), ordered=True)
    with pytest.raises(InputSchemaError, match="recipe cannot be read"):
        validate_table_schemas(session, "catalog:", ["recipe"])


def test_files_with_decimal_prices_dates_and_int_keys_produce_same_reports(
    spark, small_dir, tmp_path
):
    table_names = ["customer", "orders", "lineitem"]
    column_types = STANDARD_TYPES | {"c_custkey": "int", "o_custkey": "int"}
    for name in table_names:
        raw_df = read_raw_table(spark, small_dir, name)
        cast_cols = [
            raw_df[column].cast(column_types.get(column, dtype)).alias(column.upper())
            for column, dtype in raw_df.dtypes
        ]
        raw_df.select(cast_cols).write.parquet(f"{tmp_path}/{name}.parquet")
    validate_table_schemas(spark, str(tmp_path), table_names)
    for report in (top_urgent_parts, segment_priority_spend):
        actual_df = report(spark, str(tmp_path))
        expected_df = report(spark, small_dir)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, collect_rows(expected_df))


def test_migration_rerun_overwrites_previous_output(spark, small_dir, tables, tmp_path):
    prices = [1.005, 9_999_999_999.99, 1e10, float("nan"), None]
    edge_case_dir = tables(lineitem=[(1, 1, float("inf"), price) for price in prices])
    first_totals_df = warehouse_migration(
        spark, edge_case_dir, str(tmp_path / "out"), "shop"
    )
    assert_rows(
        first_totals_df.filter("row_count > 0"),
        [("lineitem", 5, 7, 1_000_000_000_100, None)],
    )

    assert_matches_sql(
        warehouse_migration(spark, small_dir, str(tmp_path / "out"), "shop"),
        small_dir,
        CONTROL_TOTALS,
    )
    assert {("o_totalprice", "decimal(12,2)"), ("o_orderdate", "date")} <= set(
        spark.table("shop.orders").dtypes
    )
    assert_rows(
        spark.table("shop.top_urgent_parts"),
        collect_rows(top_urgent_parts(spark, small_dir)),
    )


def test_catalog_table_supports_schema_changes_and_streaming_reads(
    spark, tables, tmp_path
):
    log_df = read_table(
        spark,
        tables(website_activity=[(1, "s", None, '{"event":"search"}')]),
        "website_activity",
    )
    for df in (log_df.limit(0), log_df.withColumn("note", lit("extra"))):
        write_external_table(df, "site", "website_activity", str(tmp_path / "out"))
    assert_rows(
        stream_clean_events(spark, "catalog:site"), [(1, "s", None, None, "search")]
    )
