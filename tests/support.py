"""Helpers for writing small tables and comparing results."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.operators.lookups import BROADCAST_BYTES_SETTING
from larder.sources.files import create_marker
from larder.sources.tables import SCHEMAS

NO_BROADCAST = {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
# Optional trailing columns that only some jobs read. Test rows may omit them.
EXTRA_COLUMNS = {
    "lineitem": ", l_discount double, l_tax double, l_linenumber int, l_shipdate timestamp_ntz"
}


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file. Values must follow the column order of the table's schema."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS[table] + EXTRA_COLUMNS.get(table, ""))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        dict(zip(schema.names, row, strict=table not in EXTRA_COLUMNS)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def query_sets_by_key(data_dir, sql) -> dict:
    """Run a query that selects (key, value) pairs and return the set of values for each key."""
    sets_by_key = defaultdict(set)
    for key, value in sorted(query(data_dir, sql)):
        sets_by_key[key].add(value)
    return dict(sets_by_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(None if isinstance(value, float) else value) for value in row]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
):
    """Assert that rows match as multisets, or as lists if ``ordered``. Floats are compared with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(
            zip(relation.columns, types)
        ), f"{df.dtypes}: {relation.columns} {types}"
        assert_rows(df, relation.fetchall(), ordered)


def executed_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan. After a ``collect``, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return executed_plan(df)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows read by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    """Run an action and count the Spark jobs it triggers."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def measure_shuffle_write(
    spark, action: Callable[[], object], unit: str = "Bytes"
) -> int:
    """Measure an action's shuffle write in ``Bytes`` or ``Records``. Requires an otherwise idle local session."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter(f"shuffle{unit}Written")
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


@contextmanager
def settings(spark, values: Mapping[str, object]):
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_publish(*tables: str, version: int = 0):
    """Return a context manager that fails a job after it writes the given table version but before it publishes it."""

    def create_marker_or_fail(spark, location: str) -> None:
        if any(f"/{table}/_published/{version:012d}" in location for table in tables):
            raise Stopped(location)
        create_marker(spark, location)

    return mock.patch("larder.sources.stored.create_marker", create_marker_or_fail)
