"""Geocoding of user-entered addresses against the places reference table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    lit,
    trim,
    upper,
)

from larder.functions.geo import distance_miles, has_finite_coordinates, make_point
from larder.functions.text import title_case, upper_trimmed
from larder.operators.lookups import Lookup, lookup_join
from larder.operators.ranking import first_per_group

TOWN = ["city", "state"]

# Towns covered by the distance report, by state, and the two reference cities that distances are measured from.
REPORT_TOWNS = {
    "KY": ("Concord", "Georgetown", "Ashland"),
    "CA": ("Oakland", "Pleasant Hill"),
    "TX": ("Arlington", "Brownsville"),
}
ANCHORS = {"chicago": ("CHICAGO", "IL"), "gary": ("GARY", "IN")}


def standardize_town(city_col: str, state_col: str) -> list[Column]:
    """Return the geocoding join keys: a trimmed, title-cased ``city`` and an uppercased but untrimmed ``state``."""
    return [title_case(trim(city_col)).alias("city"), upper(state_col).alias("state")]


def normalize_town(city_col: str, state_col: str) -> list[Column]:
    """Return ``city`` and ``state``, both trimmed and uppercased."""
    return [
        upper_trimmed(city_col).alias("city"),
        upper_trimmed(state_col).alias("state"),
    ]


def is_complete_town() -> Column:
    """Check that neither ``city`` nor ``state`` is null or empty."""
    return (col("city") != "") & (col("state") != "")


def address_towns(addresses: DataFrame) -> DataFrame:
    """Select ``customer_id`` and the standardized ``city`` and ``state`` of each address."""
    return addresses.select(
        "customer_id", *standardize_town("customer_city", "customer_state")
    )


def attach_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per address of a known customer, with standardized ``city`` and ``state``."""
    return customers.join(address_towns(addresses), "customer_id")


def distinct_places(reference_places: DataFrame) -> DataFrame:
    """Deduplicate places by city and state, keeping the southernmost point, then the westernmost.

    Names are compared before trimming, so a whitespace-padded duplicate remains as a second point for the same town.
    """
    standardized = reference_places.select(
        title_case("city_name").alias("city"),
        upper("state_abbr").alias("state"),
        "lat",
        "long",
    )
    deduplicated = first_per_group(
        standardized, TOWN, [asc_nulls_last("lat"), asc_nulls_last("long")]
    )
    return deduplicated.withColumn("city", trim("city"))


def geocode(df: DataFrame, places: DataFrame | Lookup) -> DataFrame:
    """Join on city and state to add ``lat`` and ``long``, one row per matching place. Unmatched rows are dropped."""
    return lookup_join(df, places, TOWN).select(*df.columns, "lat", "long")


def geocode_suppliers(suppliers: DataFrame, places: DataFrame) -> DataFrame:
    """Add coordinates to suppliers with an inner join on their raw, concatenated city and state."""
    join_condition = concat("supplier_city", "supplier_state") == concat(
        "city", "state"
    )
    city, state = standardize_town("supplier_city", "supplier_state")
    return suppliers.join(places, join_condition).select(
        "supplier_id",
        "supplier_name",
        city.alias("supplier_city"),
        state.alias("supplier_state"),
        col("lat").alias("supplier_lat"),
        col("long").alias("supplier_long"),
    )


def with_valid_point(
    df: DataFrame,
    lon_col: str = "long",
    lat_col: str = "lat",
    output_col: str = "point",
) -> DataFrame:
    """Replace the coordinate columns with a point column, keeping only rows with finite coordinates."""
    return (
        df.withColumn(output_col, make_point(lon_col, lat_col))
        .filter(has_finite_coordinates(output_col))
        .drop(lon_col, lat_col)
    )


def is_in_towns(towns: Mapping[str, Sequence[str]]) -> Column:
    """Check whether an address's exact state and trimmed city are in ``towns``. Matching is case-sensitive."""
    state = col("customer_state")
    city = trim("customer_city")
    conditions = [
        (state == state_code) & city.isin(*cities)
        for state_code, cities in towns.items()
    ]
    # The state-only filter is logically redundant, but it enables Parquet predicate pushdown.
    return state.isin(list(towns)) & reduce(or_, conditions, lit(False))


def customers_in_towns(
    customers: DataFrame,
    addresses: DataFrame,
    towns: Mapping[str, Sequence[str]] = REPORT_TOWNS,
) -> DataFrame:
    """Return the raw addresses in the given towns, with the customer's full name."""
    filtered_addresses = addresses.filter(is_in_towns(towns))
    return filtered_addresses.join(customers, "customer_id").select(
        concat("first_name", lit(" "), "last_name").alias("customer_name"),
        "customer_city",
        "customer_state",
        "customer_id",
    )


def with_stored_location(
    addresses: DataFrame, reference_places: DataFrame
) -> DataFrame:
    """Left join addresses to places to add ``geo_location``, with one row per match and null if unmatched.

    The join key is the concatenated state and city, ignoring case and padding.
    """

    def build_join_key(city_col: str, state_col: str) -> Column:
        return concat(upper_trimmed(state_col), upper_trimmed(city_col)).alias(
            "_spelling"
        )

    locations = reference_places.select(
        build_join_key("city_name", "state_abbr"), "geo_location"
    )
    keyed_addresses = addresses.select(
        "*", build_join_key("customer_city", "customer_state")
    )
    return keyed_addresses.join(locations, "_spelling", "left").drop("_spelling")


def with_anchor_distances(
    df: DataFrame,
    reference_places: DataFrame,
    anchors: Mapping[str, tuple[str, str]] = ANCHORS,
) -> DataFrame:
    """Replace ``geo_location`` with an ``<anchor>_distance_miles`` column for each anchor city.

    Anchors are not deduplicated: one that matches two places doubles the rows, and a missing one empties the result.
    """
    for name, (city, state) in anchors.items():
        anchor_places = reference_places.filter(
            (col("city_name") == city) & (col("state_abbr") == state)
        )
        points = anchor_places.agg(
            collect_list(make_point("geo_location.lon", "geo_location.lat"))
        ).scalar()
        df = (
            df.withColumn("_anchors", points)
            .withColumn("_anchor", explode("_anchors"))
            .withColumn(
                f"{name}_distance_miles", distance_miles("geo_location", "_anchor")
            )
            .drop("_anchors", "_anchor")
        )
    return df.drop("geo_location")
