"""Moving the raw files into named tables with standard types, and running the main reports from those names."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from larder.operators.reshape import create_small_df
from larder.plans.publishing import REPORT_INPUTS, REPORTS
from larder.session import run_concurrently
from larder.sources.catalog import default_database, write_external_table
from larder.sources.scratch import create_scratch_folder
from larder.sources.tables import CATALOG_PREFIX, validate_table_schemas, read_raw_table

# The TPC-H standard's types for the columns that the raw files hold as doubles and timestamps.
STANDARD_TYPES = {
    **dict.fromkeys(
        ("c_acctbal", "o_totalprice", "l_quantity", "l_extendedprice"), "decimal(12,2)"
    ),
    **dict.fromkeys(("l_discount", "l_tax"), "decimal(12,2)"),
    **dict.fromkeys(("o_orderdate", "l_shipdate"), "date"),
}
# The columns that give a table its control totals. No table has more than one of each kind.
AMOUNT_COLUMNS = {"c_acctbal", "o_totalprice", "l_extendedprice", "total_spent"}
DATE_COLUMNS = {"o_orderdate", "l_shipdate", "event_day", "last_order_date"}
TOTALS_SCHEMA = "table_name string, row_count bigint, nulled_values bigint, amount_cents bigint, last_date date"


def warehouse_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store the report inputs and the six main reports as tables of a database, and return control totals.

    Amounts become decimals, rounded half up; those that are not finite or do not fit become null and are counted.
    The tables' files go under ``output_dir``, and a rerun points the names at new ones. Without ``output_dir`` it
    is a trial run, into a scratch folder and by default the database ``larder_trial``.
    """
    validate_table_schemas(spark, data_dir, REPORT_INPUTS)
    folder = output_dir or create_scratch_folder(spark)
    database = database or default_database(output_dir)

    def store(name: str, rows: DataFrame, nulled_values: int = 0) -> tuple:
        stored = write_external_table(rows, database, name, folder)
        amount, day = (
            _first_matching_column(stored, names)
            for names in (AMOUNT_COLUMNS, DATE_COLUMNS)
        )
        cents = (100 * F.sum(amount.cast("decimal(18,2)"))).cast("long")
        row_count, *totals = stored.agg(
            count("*"), cents, F.max(day.cast("date"))
        ).first()
        return name, row_count, nulled_values, *totals

    def migrate(name: str) -> tuple:
        raw = read_raw_table(spark, data_dir, name)
        typed = {
            column: raw[column].try_cast(kind)
            for column, kind in STANDARD_TYPES.items()
            if column in raw.columns
        }
        lost = [count(column) - count(converted) for column, converted in typed.items()]
        return store(
            name, raw.withColumns(typed), sum(raw.agg(*lost).first()) if lost else 0
        )

    def report(job) -> tuple:
        return store(job.__name__, job(spark, CATALOG_PREFIX + database))

    totals = run_concurrently(spark, [partial(migrate, name) for name in REPORT_INPUTS])
    totals += run_concurrently(spark, [partial(report, job) for job in REPORTS])
    return create_small_df(spark, TOTALS_SCHEMA, totals)


def _first_matching_column(table: DataFrame, names: set[str]) -> Column:
    return next((table[name] for name in table.columns if name in names), lit(None))
