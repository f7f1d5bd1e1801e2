"""Address and place cleanup, with a diff of its effect on the geocoded customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from larder.functions.numbers import is_finite
from larder.functions.text import upper_trimmed
from larder.operators.changes import diff_tables
from larder.operators.lookups import lookup_join
from larder.operators.places import (
    TOWN,
    attach_addresses,
    distinct_places,
    normalize_town,
    geocode,
)
from larder.plans.geocoding import city_spelling_repair, eligible_customers
from larder.sources.scratch import create_scratch_folder, scratch_scope
from larder.sources.stored import SnapshotTable
from larder.sources.tables import validate_table_schemas, read_table

RESIDENCE_COLUMNS = ["customer_id", *TOWN]


def address_cleanup_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean addresses and places, re-geocode the customers, and return the added, removed and changed rows.

    Overwrites these tables under ``output_dir``: the cleaned ``customer_address`` and ``us_cities``, the geocoded
    customers in ``eligible_before`` and ``eligible_after``, and their diff in ``changes``, which is returned.
    """
    validate_table_schemas(
        spark, data_dir, ["customer_data", "customer_address", "us_cities"]
    )
    output_dir = output_dir or create_scratch_folder(spark)

    def write_snapshot(table_name: str, df: DataFrame) -> DataFrame:
        return SnapshotTable.store(df, f"{output_dir}/{table_name}")

    with scratch_scope():
        raw_addresses = read_table(spark, data_dir, "customer_address")
        corrections = city_spelling_repair(spark, data_dir)
        addresses = write_snapshot(
            "customer_address", clean_addresses(raw_addresses, corrections)
        )
        places = write_snapshot(
            "us_cities", clean_places(read_table(spark, data_dir, "us_cities"))
        )
        profiles = attach_addresses(
            read_table(spark, data_dir, "customer_data"), addresses
        )
        before = write_snapshot("eligible_before", eligible_customers(spark, data_dir))
        after = write_snapshot(
            "eligible_after", geocode(profiles, distinct_places(places))
        )
        diff_columns = [*RESIDENCE_COLUMNS, "lat", "long"]
        return write_snapshot(
            "changes",
            diff_tables(
                before.select(diff_columns),
                after.select(diff_columns),
                RESIDENCE_COLUMNS,
            ),
        )


def clean_addresses(addresses: DataFrame, corrections: DataFrame) -> DataFrame:
    """Trim and uppercase every address, replacing the city with ``suggested_city`` where one exists."""
    normalized = addresses.select(
        "customer_id", *normalize_town("customer_city", "customer_state")
    )
    joined = lookup_join(
        normalized, corrections.select(*TOWN, "suggested_city").dropna(), TOWN, "left"
    )
    city = coalesce("suggested_city", "city").alias("customer_city")
    return joined.select("customer_id", city, col("state").alias("customer_state"))


def clean_places(places: DataFrame) -> DataFrame:
    """Filter to places with finite coordinates, and trim and uppercase their city and state."""
    normalized_columns = {
        name: upper_trimmed(name) for name in ("city_name", "state_abbr")
    }
    return places.filter(is_finite("lat") & is_finite("long")).withColumns(
        normalized_columns
    )


def published_changes(
    table: SnapshotTable, key_columns: Sequence[str], since: int | None = None
) -> DataFrame:
    """Diff the latest version of a published table against version ``since`` (default: the previous version).

    If the table has only one version, all rows are reported as added by default.
    """
    since = table.latest_version() - 1 if since is None else since
    current = table.read()
    return diff_tables(
        table.read(since) if since >= 0 else current.limit(0), current, key_columns
    )
