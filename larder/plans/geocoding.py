"""Geocode customers and suppliers, and diagnose unmatched or ambiguous addresses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from larder.operators.extent import compute_max_spread
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.places import (
    ANCHORS,
    REPORT_TOWNS,
    TOWN,
    attach_addresses,
    customers_in_towns,
    distinct_places,
    normalize_town,
    geocode,
    geocode_suppliers,
    is_complete_town,
    with_valid_point,
    standardize_town,
    with_anchor_distances,
    with_stored_location,
)
from larder.operators.ranking import first_per_group
from larder.operators.spelling import find_fuzzy_matches
from larder.plans.preferences import active_preference_count
from larder.sources.scratch import materialize
from larder.sources.tables import read_table


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer address, with the city and state standardized."""
    profiles = attach_addresses(
        read_table(spark, data_dir, "customer_data"),
        read_table(spark, data_dir, "customer_address"),
    )
    return profiles.withColumnsRenamed(
        {"city": "customer_city", "state": "customer_state"}
    )


def city_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geocoding lookup table by deduplicating ``us_cities`` to one point per city and state."""
    return distinct_places(read_table(spark, data_dir, "us_cities"))


def supplier_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers that match the city lookup table, with their coordinates."""
    return geocode_suppliers(
        read_table(spark, data_dir, "supplier_info"), city_dedup(spark, data_dir)
    )


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers eligible to order, with one row per address and matching city in the lookup table."""
    profiles = attach_addresses(
        read_table(spark, data_dir, "customer_data"),
        read_table(spark, data_dir, "customer_address"),
    )
    return geocode(profiles, city_dedup(spark, data_dir))


def customers_in_cities(
    spark: SparkSession,
    data_dir: str,
    towns: Mapping[str, Sequence[str]] = REPORT_TOWNS,
) -> DataFrame:
    """Return the full name and raw address of each customer in the given towns."""
    return customers_in_towns(
        read_table(spark, data_dir, "customer_data"),
        read_table(spark, data_dir, "customer_address"),
        towns,
    )


def anchor_distances(
    spark: SparkSession, data_dir: str, anchors: Mapping[str, tuple[str, str]] = ANCHORS
) -> DataFrame:
    """Compute the distance in whole miles from each address to each anchor city (Chicago and Gary by default)."""
    cities = read_table(spark, data_dir, "us_cities")
    addresses = with_stored_location(
        read_table(spark, data_dir, "customer_address"), cities
    )
    return with_anchor_distances(addresses, cities, anchors)


def customer_anchor_distances(
    spark: SparkSession,
    data_dir: str,
    towns: Mapping[str, Sequence[str]] = REPORT_TOWNS,
    anchors: Mapping[str, tuple[str, str]] = ANCHORS,
) -> DataFrame:
    """Return preference counts and miles to each anchor city for customers in ``towns`` with active preferences."""
    cities = read_table(spark, data_dir, "us_cities")
    customers = customers_in_cities(spark, data_dir, towns)
    customer_ids = customers.select("customer_id").distinct()
    pref_counts = active_preference_count(spark, data_dir).join(
        customer_ids, "customer_id", "left_semi"
    )
    with_counts = lookup_join(customers, pref_counts, "customer_id").select(
        *customers.columns, "food_pref_count"
    )
    return with_anchor_distances(
        with_stored_location(with_counts, cities), cities, anchors
    )


def ineligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that fail geocoding, with their address count and the most likely reason."""
    cities = read_table(spark, data_dir, "us_cities")
    exact_match_lookup = (
        distinct_places(cities)
        .dropna(subset=TOWN)
        .select(struct(*TOWN).alias("standard"), lit(True).alias("exact"))
    )
    states_by_city = (
        cities.select(*normalize_town("city_name", "state_abbr"))
        .groupBy("city")
        .agg(collect_set("state").alias("listed_states"))
    )
    addresses = read_table(spark, data_dir, "customer_address").select(
        "customer_id",
        struct(*standardize_town("customer_city", "customer_state")).alias("standard"),
        *normalize_town("customer_city", "customer_state"),
    )
    addresses = lookup_join(
        addresses, exact_match_lookup.distinct(), "standard", "left"
    )
    match_summary = (
        lookup_join(addresses, states_by_city, "city", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("address_count"),
            bool_or("exact").alias("eligible"),
            bool_or(is_complete_town()).alias("complete"),
            bool_or(
                is_complete_town() & array_contains("listed_states", col("state"))
            ).alias("town_known"),
            bool_or(is_complete_town() & col("listed_states").isNotNull()).alias(
                "city_known"
            ),
        )
    )
    reason = (
        when(col("address_count").isNull(), "no_address")
        .when(col("town_known"), "formatting")
        .when(col("city_known"), "wrong_state")
        .when(col("complete"), "unknown_city")
        .otherwise("incomplete")
    )
    return (
        read_table(spark, data_dir, "customer_data")
        .join(match_summary, "customer_id", "left")
        .filter(col("eligible").isNull())
        .select(
            "customer_id",
            zeroifnull("address_count").alias("address_count"),
            reason.alias("reason"),
        )
    )


def _addresses_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses_by_town = read_table(spark, data_dir, "customer_address").groupBy(
        *normalize_town("customer_city", "customer_state")
    )
    return addresses_by_town.agg(count("*").alias("address_count"))


def unmatched_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers that fail geocoding, with the reason and the customer address count for their town."""
    known_towns = (
        read_table(spark, data_dir, "us_cities")
        .select(*normalize_town("city_name", "state_abbr"))
        .distinct()
    )
    reason = when(
        is_complete_town(), coalesce("if_listed", lit("unknown_town"))
    ).otherwise("incomplete")
    return (
        read_table(spark, data_dir, "supplier_info")
        .join(supplier_geocode(spark, data_dir), "supplier_id", "left_anti")
        .select("supplier_id", *normalize_town("supplier_city", "supplier_state"))
        .join(known_towns.withColumn("if_listed", lit("formatting")), TOWN, "left")
        .join(_addresses_per_town(spark, data_dir), TOWN, "left")
        .select(
            "supplier_id",
            *TOWN,
            reason.alias("reason"),
            zeroifnull("address_count").alias("address_count"),
        )
    )


def ambiguous_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return towns with multiple points, the maximum distance between those points and the affected address count."""
    cities = read_table(spark, data_dir, "us_cities")
    points = with_valid_point(
        cities.select(*normalize_town("city_name", "state_abbr"), "lat", "long")
    )
    towns = compute_max_spread(points.dropna(subset=TOWN), TOWN)
    return towns.join(_addresses_per_town(spark, data_dir), TOWN, "left").fillna(
        {"address_count": 0}
    )


def city_spelling_repair(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known name in the same state for each unmatched town, if one is within ``max_edits``."""
    known_towns = read_table(spark, data_dir, "us_cities").select(
        *normalize_town("city_name", "state_abbr")
    )
    known_towns = materialize_lookup(known_towns.filter(is_complete_town()).distinct())
    customer_towns = _addresses_per_town(spark, data_dir).filter(is_complete_town())
    unmatched = materialize(lookup_join(customer_towns, known_towns, TOWN, "left_anti"))

    names = known_towns.rows.withColumnRenamed("city", "suggested_city")
    candidates = find_fuzzy_matches(
        unmatched.select(*TOWN), names, "city", "suggested_city", ["state"], max_edits
    )
    return unmatched.join(
        first_per_group(candidates, TOWN, ["edit_distance", "suggested_city"]),
        TOWN,
        "left",
    )
