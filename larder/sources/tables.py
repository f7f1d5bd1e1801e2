"""Declared schemas, readers and schema validation for the input tables.

A table called ``name`` is the Parquet file or directory ``<data_dir>/<name>.parquet``. If ``data_dir`` is
``catalog:shop``, it is the catalog table ``shop.name`` instead, and if ``catalog:``, the table or view ``name``.

Only the first columns of ``customer_data``, ``supplier_info``, ``recipe_tags``, ``recipe``, ``customer``,
``orders`` and ``part`` are assumed unique and non-null. Other columns are nullable; other tables may have duplicates.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import try_variant_get
from pyspark.sql.types import StructField, StructType

from larder.functions.payload import parse_payload
from larder.sources.files import iter_data_files, parquet_layout

SCHEMAS = {
    "customer_data": "customer_id bigint, first_name string, last_name string, email string",
    "customer_address": "customer_id bigint, customer_city string, customer_state string",
    "customer_survey": "customer_id bigint, tag_id bigint, is_active boolean",
    "us_cities": (
        "city_name string, state_abbr string, lat double, long double, "
        "geo_location struct<lon: double, lat: double>"
    ),
    "supplier_info": "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string",
    "recipe_tags": "tag_id bigint, tag_property string",
    "recipe": "recipe_id string, recipe_name string, tag_list array<string>",
    "website_activity": (
        "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string"
    ),
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double, "
        "o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "part": "p_partkey bigint, p_name string",
}
CATALOG_PREFIX = "catalog:"
# By default, a file stream silently skips new files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Alternative types accepted for catalog tables and the order files, matching the TPC-H standard.
_COMPATIBLE_TYPES = {"double": "decimal", "timestamp_ntz": "date", "bigint": "int"}
_ORDER_TABLES = ("customer", "orders", "lineitem", "part")
# An array column may also be stored as a JSON array.
_LIST = "array<string>"
_JSON_FORMS = ("string", "variant")
_MONEY_COLUMNS = ("o_totalprice", "l_extendedprice")


class InputSchemaError(ValueError):
    """An input table is missing, lacks a declared column or stores it as an incompatible type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, without selecting or casting columns."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(_qualified_table_name(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, exact_money: bool = False
) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job for most files.

    With ``exact_money``, prices stored as decimals stay decimals. An array column stored as JSON is parsed,
    and is null unless it is a valid array.
    """
    if data_dir.startswith(CATALOG_PREFIX) or _needs_cast(spark, data_dir, name):
        return _cast_to_declared_schema(
            read_raw_table(spark, data_dir, name), name, exact_money
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return a stream over the table's existing and future files."""
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if data_dir.startswith(CATALOG_PREFIX):
        return _cast_to_declared_schema(
            reader.table(_qualified_table_name(data_dir, name)), name
        )
    # A file stream accepts a single file only if its path is a glob pattern.
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{{{name}}}"))


def validate_table_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Compare stored schemas with the declared ones, and raise one error that lists every mismatch.

    Reading with a declared schema fills a missing column with nulls, so jobs that publish call this first.
    """
    mismatches = [
        mismatch
        for name in table_names
        for mismatch in _find_schema_mismatches(spark, data_dir, name)
    ]
    if mismatches:
        raise InputSchemaError("; ".join(mismatches))


def _needs_cast(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check one Parquet footer for decimals or JSON, which need a cast. The reader widens integers and dates itself."""
    if name not in ("orders", "lineitem", "recipe"):
        return False
    first_file = next(iter_data_files(spark, table_path(data_dir, name)), None)
    if first_file is None:
        return True
    parquet_schema = parquet_layout(spark, first_file).lower()
    return (
        "tag_list (list)" not in parquet_schema
        if name == "recipe"
        else "decimal" in parquet_schema
    )


def _find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    try:
        stored_schema = read_raw_table(spark, data_dir, name).schema
    except AnalysisException as error:
        return [f"{name} cannot be read ({error.getCondition()})"]
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    compatible_types = (
        _COMPATIBLE_TYPES
        if data_dir.startswith(CATALOG_PREFIX) or name in _ORDER_TABLES
        else {}
    )
    return [
        f"{name}.{column} must be {data_type} but is {stored_types.get(column, 'missing')}"
        for column, data_type in declared_types.items()
        if stored_types.get(column) != data_type
        and stored_types.get(column, "").split("(")[0]
        != compatible_types.get(data_type)
        and not (data_type == _LIST and stored_types.get(column) in _JSON_FORMS)
    ]


def _qualified_table_name(data_dir: str, name: str) -> str:
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}".lstrip(".")


def _cast_to_declared_schema(
    df: DataFrame, name: str, exact_money: bool = False
) -> DataFrame:
    stored_types = {column.lower(): data_type for column, data_type in df.dtypes}

    def cast_column(field: StructField) -> Column:
        column = df[field.name]
        stored_type = stored_types[field.name]
        if (
            exact_money
            and field.name in _MONEY_COLUMNS
            and stored_type.startswith("decimal")
        ):
            return column
        if field.dataType.simpleString() == _LIST and stored_type in _JSON_FORMS:
            return try_variant_get(
                parse_payload(column) if stored_type == "string" else column, "$", _LIST
            )
        return column.cast(field.dataType)

    return df.select(
        [
            cast_column(field).alias(field.name)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )
