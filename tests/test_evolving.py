"""Tests for schema evolution when loading deliveries whose files have different columns and types."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.plans.loading import line_item_load
from larder.sources.evolving import EvolvingTable
from larder.sources.files import parquet_layout
from tests.support import Stopped, assert_rows, executed_plan, fail_before_publish

ITEM = {
    "l_orderkey": [1, 1],
    "l_partkey": [7, None],
    "l_quantity": [1.0, None],
    "l_extendedprice": [2.5, 2.5],
}


def write_delivery_file(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {name: values for name, values in columns.items() if values is not None}
        ),
        path,
    )


def test_read_merges_added_and_widened_columns(spark, tmp_path):
    day = date(2024, 3, 10)
    narrow = pa.array([Decimal("1.25")], pa.decimal128(6, 2))
    wide = pa.array([Decimal("123456789012345678.9")], pa.decimal128(20, 1))
    write_delivery_file(
        tmp_path / "a/0.parquet",
        id=pa.array([1], pa.int16()),
        price=narrow,
        at=[day],
        box=[{"w": 1}],
    )
    write_delivery_file(
        tmp_path / "a/deeper/1.parquet", note=["added"], ID=pa.array([2], pa.int32())
    )
    write_delivery_file(
        tmp_path / "b/0.parquet",
        id=[2**62 + 1],
        price=wide,
        at=[datetime(2024, 3, 10, 2, 30)],
        box=[{"h": 0.5}],
    )
    write_delivery_file(tmp_path / "b/_temporary/0.parquet", id=["unfinished"])
    table = EvolvingTable(spark, f"{tmp_path}/out", "id bigint")
    table.load({1: f"{tmp_path}/a", 2: f"{tmp_path}/b"})

    df = table.read().select("delivery", "id", "price", "at", "box", "note")
    expected_types = [
        "int",
        "bigint",
        "decimal(21,2)",
        "timestamp_ntz",
        "struct<w:bigint,h:double>",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    expected = [
        (1, 1, Decimal("1.25"), datetime(2024, 3, 10), (1, None), None),
        (1, 2, None, None, None, "added"),
        (
            2,
            2**62 + 1,
            Decimal("123456789012345678.90"),
            datetime(2024, 3, 10, 2, 30),
            (None, 0.5),
            None,
        ),
    ]
    assert_rows(df, expected)


def test_delivery_with_invalid_file_is_quarantined_until_fixed(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    write_delivery_file(
        inbox / "1/0.parquet",
        **ITEM,
        l_linenumber=pa.array([1, 2], pa.int32()),
        l_tax=[0.1, None],
    )
    write_delivery_file(inbox / "2/0.parquet", **ITEM, only_here=[1, 2])
    write_delivery_file(inbox / "2/1.parquet", **ITEM | {"l_extendedprice": None})
    write_delivery_file(inbox / "3/0.parquet", **ITEM | {"l_quantity": ["1.0", "two"]})
    write_delivery_file(inbox / "4/0.parquet", **ITEM, l_tax=["low", "high"])
    write_delivery_file(inbox / "5/0.parquet", **ITEM, Delivery=[8, 9])
    write_delivery_file(
        inbox / "10/0.parquet",
        **ITEM,
        l_linenumber=[2**40, None],
        ship_year=[1995, 1996],
        only_here=["a", "b"],
    )
    (inbox / "11").mkdir()
    expected = {
        1: (1, "loaded", None, 2, 2, 1, 0, 3),
        2: (2, "missing_column", "l_extendedprice", 4, 0, 0, 0, 0),
        3: (3, "wrong_type", "l_quantity", 2, 0, 0, 0, 0),
        4: (4, "wrong_type", "l_tax", 2, 0, 0, 0, 0),
        5: (5, "reserved_column", "delivery", 2, 0, 0, 0, 0),
        10: (10, "loaded", None, 2, 2, 0, 2, 2**40),
        11: (11, "loaded", None, 0, 0, 0, 0, 0),
    }
    with fail_before_publish("ledger"), pytest.raises(Stopped):
        line_item_load(spark, str(inbox), output_dir)
    assert_rows(line_item_load(spark, str(inbox), output_dir), expected.values())

    table = EvolvingTable(spark, output_dir, "l_orderkey bigint")
    entries = table.entries()
    reason = json.loads(Path(entries[2].location, "_reason.json").read_text())
    assert reason["problem_file"].endswith("inbox/2/1.parquet")
    assert_rows(
        spark.read.parquet(f"{entries[3].location}/layout-0"),
        [(1, 7, "1.0", 2.5), (1, None, "two", 2.5)],
    )

    write_delivery_file(inbox / "3/0.parquet", **ITEM)
    expected_after_fix = expected | {3: (3, "loaded", None, 2, 2, 0, 0, 0)}
    assert_rows(
        line_item_load(spark, str(inbox), output_dir), expected_after_fix.values()
    )
    assert [
        number
        for number, entry in table.entries().items()
        if "/quarantine/" in str(entry.location)
    ] == [2, 4, 5]


def test_empty_load_creates_empty_table_with_required_columns(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path), "id bigint")
    table.load({})
    assert table.read().columns == ["id", "delivery"] and table.ledger.read().isEmpty()


def test_incremental_load_reads_only_new_files_without_rewriting_existing_data(
    spark, tmp_path
):
    deliveries = {number: f"{tmp_path}/{number}" for number in (1, 2, 3, 4)}
    write_delivery_file(
        tmp_path / "1/0.parquet", id=pa.array([1], pa.int32()), size=[3]
    )
    write_delivery_file(
        tmp_path / "2/0.parquet", id=pa.array([2, 2], pa.int32()), size=[4, None]
    )
    write_delivery_file(tmp_path / "3/0.parquet", id=[2**40], note=["added"])
    write_delivery_file(tmp_path / "4/0.parquet", id=[4], size=["large"])
    table = EvolvingTable(spark, f"{tmp_path}/out", "id bigint")
    assert table.load({1: deliveries[1], 2: deliveries[2]}) == [1, 2]
    before = table.entries()

    with mock.patch(
        "larder.sources.evolving.parquet_layout", wraps=parquet_layout
    ) as layout_spy:
        assert table.load(deliveries) == [3, 4]
        assert table.load(deliveries | {1: f"{tmp_path}/cleared"}) == []
    assert layout_spy.call_count == 2 and table.ledger.latest_version() == 1
    after = table.entries()
    assert [after[1], after[2]] == [before[1], before[2]] and after[4][1:3] == (
        "wrong_type",
        "size",
    )

    df = table.read()
    initial_rows = [(1, 3, 1), (2, 4, 2), (2, None, 2)]
    assert executed_plan(df).count("FileScan") == 2
    assert_rows(
        df, [*[(*row, None) for row in initial_rows], (2**40, None, 3, "added")]
    )
    assert_rows(table.read(version=0), initial_rows)


def test_replacing_delivery_is_atomic_and_drops_its_type_constraints(spark, tmp_path):
    deliveries = {number: f"{tmp_path}/{number}" for number in (1, 2)}
    write_delivery_file(tmp_path / "1/0.parquet", id=[1], size=["three"])
    write_delivery_file(tmp_path / "2/0.parquet", id=[2], size=[4])
    table = EvolvingTable(spark, f"{tmp_path}/out", "id bigint")
    table.load(deliveries)

    write_delivery_file(tmp_path / "1/0.parquet", id=[1], size=[3])
    with fail_before_publish("ledger", version=1), pytest.raises(Stopped):
        table.load(deliveries)
    assert_rows(table.read(), [(1, "three", 1)])
    assert table.load(deliveries) == [1, 2]
    assert_rows(table.read(), [(1, 3, 1), (2, 4, 2)])
