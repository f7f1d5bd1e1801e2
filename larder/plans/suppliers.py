"""Jobs that assign customers to suppliers and report the resulting metrics by supplier and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    median,
    nth_value,
    when,
)

from larder.functions.text import empty_to_null, upper_trimmed
from larder.operators.delivery import (
    DeliveryMap,
    suppliers_by_customer,
    suppliers_by_town,
)
from larder.operators.lookups import lookup_join
from larder.operators.places import (
    TOWN,
    address_towns,
    normalize_town,
    with_valid_point,
)
from larder.operators.ranking import top_per_group
from larder.operators.spatial import sites_within
from larder.operators.tags import active_tag_sets
from larder.sources.scratch import materialize
from larder.sources.tables import read_table


def read_delivery_map(spark: SparkSession, data_dir: str) -> DeliveryMap:
    """Read the four input tables shared by all delivery jobs into a ``DeliveryMap``."""
    table_names = ("customer_data", "customer_address", "us_cities", "supplier_info")
    return DeliveryMap(*[read_table(spark, data_dir, name) for name in table_names])


def nearest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible customer's nearest supplier and its distance in km, sorted by customer name."""
    delivery = read_delivery_map(spark, data_dir)
    return (
        delivery.assignments()
        .join(delivery.suppliers, "supplier_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "supplier_id",
            "supplier_name",
            "distance_km",
        )
        .orderBy(
            asc_nulls_last("last_name"), asc_nulls_last("first_name"), "customer_id"
        )
    )


def place_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every town in the reference table to its nearest supplier, as a lookup for assigning new customers."""
    return read_delivery_map(spark, data_dir).territories()


def nearest_supplier_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest supplier for each customer ID and address town, to support delivery to any address."""
    delivery = read_delivery_map(spark, data_dir)
    towns = address_towns(delivery.addresses).distinct()
    nearest = lookup_join(
        towns, suppliers_by_town(delivery.town_points, delivery.sites), TOWN
    )
    return nearest.select(*towns.columns, "supplier_id", "distance_km")


def nearest_supplier_all_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest suppliers using all reference coordinates per town, ignoring case and surrounding spaces."""
    delivery = read_delivery_map(spark, data_dir)
    reference_towns = delivery.listed.select(
        *normalize_town("city_name", "state_abbr"), "lat", "long"
    )
    town_points = with_valid_point(reference_towns.dropna(subset=TOWN))
    sites = materialize(
        delivery.suppliers.select(
            "supplier_id", *normalize_town("supplier_city", "supplier_state")
        )
        .join(town_points, TOWN)
        .select("supplier_id", col("point").alias("site_point"))
    )
    towns = delivery.addresses.select(
        "customer_id", *normalize_town("customer_city", "customer_state")
    )
    nearest = suppliers_by_customer(
        delivery.customers, towns, suppliers_by_town(town_points, sites)
    )
    return nearest.select("customer_id", "supplier_id", "distance_km")


def backup_suppliers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each customer's ``n`` nearest suppliers, so that orders can be rerouted."""
    return read_delivery_map(spark, data_dir).choices(n)


def suppliers_in_range(
    spark: SparkSession, data_dir: str, radius_km: float = 250
) -> DataFrame:
    """Return all customer-supplier pairs within ``radius_km``, along with their distance."""
    delivery = read_delivery_map(spark, data_dir)
    sites_in_range = sites_within(
        delivery.town_points, delivery.sites, radius_km
    ).select("point", "supplier_id", "distance_km")
    points = delivery.customer_points.select(
        "customer_id", explode("points").alias("point")
    )
    pairs = lookup_join(points, sites_in_range, "point").groupBy(
        "customer_id", "supplier_id"
    )
    return pairs.agg(F.min("distance_km").alias("distance_km"))


def supplier_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's customer count and mean, median and maximum delivery distance."""
    delivery = read_delivery_map(spark, data_dir)
    # The median's state is bounded: one count per distinct distance, and at most one distance per reference town.
    workload = (
        delivery.assignments()
        .groupBy("supplier_id")
        .agg(
            count("*").alias("customer_count"),
            avg("distance_km").alias("mean_km"),
            median("distance_km").alias("median_km"),
            F.max("distance_km").alias("max_km"),
        )
    )
    suppliers = delivery.suppliers.select("supplier_id", "supplier_name")
    return suppliers.join(workload, "supplier_id", "left").fillna({"customer_count": 0})


def supplier_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fallback suppliers, reassigned customer counts and extra distance for each single-supplier outage."""
    is_primary = col("choice") == 1
    is_fallback = col("choice") == 2
    distance = col("distance_km")
    return (
        read_delivery_map(spark, data_dir)
        .choices(2)
        .groupBy("customer_id")
        .agg(
            F.max(when(is_primary, col("supplier_id"))).alias("supplier_id"),
            F.max(when(is_fallback, col("supplier_id"))).alias("fallback_supplier_id"),
            (F.max(when(is_fallback, distance)) - F.min(distance)).alias("extra_km"),
        )
        .groupBy("supplier_id", "fallback_supplier_id")
        .agg(
            count("*").alias("customer_count"),
            avg("extra_km").alias("mean_extra_km"),
            F.max("extra_km").alias("max_extra_km"),
        )
    )


def supplier_radius_reach(
    spark: SparkSession, data_dir: str, radii_km: Sequence[int] = (50, 100, 250)
) -> DataFrame:
    """Count the customers within each radius of each supplier, and those with no other supplier in that radius."""
    delivery = read_delivery_map(spark, data_dir)
    exploded_radii = explode(lit(list(radii_km))).alias("radius_km")
    sites_in_range = sites_within(
        delivery.homes.select("point").distinct(), delivery.sites, max(radii_km)
    )
    distance_window = (
        Window.partitionBy("home")
        .orderBy("distance_km")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_multiple_suppliers = col("second_nearest_km") <= col("radius_km")
    customer_counts = (
        lookup_join(delivery.homes, sites_in_range.drop("site_point"), "point")
        .groupBy("home", "customers", "supplier_id")
        .agg(F.min("distance_km").alias("distance_km"))
        .withColumn(
            "second_nearest_km", nth_value("distance_km", 2).over(distance_window)
        )
        .select("*", exploded_radii)
        .filter(col("distance_km") <= col("radius_km"))
        .groupBy("supplier_id", "radius_km")
        .agg(
            F.sum("customers").alias("customer_count"),
            F.sum(when(has_multiple_suppliers, 0).otherwise(col("customers"))).alias(
                "sole_customer_count"
            ),
        )
    )
    supplier_radii = (
        delivery.sites.select("supplier_id")
        .distinct()
        .select("supplier_id", exploded_radii)
    )
    return supplier_radii.join(
        customer_counts, ["supplier_id", "radius_km"], "left"
    ).fillna(0)


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers eligible to order and their mean supplier distance, by state."""
    delivery = read_delivery_map(spark, data_dir)
    customer_states = delivery.addresses.select(
        "customer_id", empty_to_null(upper_trimmed("customer_state")).alias("state")
    ).distinct()
    return (
        delivery.customers.select("customer_id")
        .join(customer_states, "customer_id", "left")
        .join(delivery.assignments(), "customer_id", "left")
        .groupBy("state")
        .agg(
            count("*").alias("customer_count"),
            count("supplier_id").alias("served_count"),
            (count("supplier_id") / count("*")).alias("served_share"),
            avg("distance_km").alias("mean_km"),
        )
    )


def supplier_tag_demand(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` preference tags among each supplier's customers, for inventory planning."""
    customer_tags = active_tag_sets(
        read_table(spark, data_dir, "customer_survey"),
        read_table(spark, data_dir, "recipe_tags"),
    )
    # Append a null tag for each customer so that the same aggregation also computes the supplier's total.
    tags_with_sentinel = array_append(
        coalesce("tags", array()), lit(None).cast("string")
    )
    tag_counts = (
        read_delivery_map(spark, data_dir)
        .assignments()
        .join(customer_tags, "customer_id", "left")
        .select("supplier_id", explode(tags_with_sentinel).alias("tag"))
        .groupBy("supplier_id", "tag")
        .agg(count("*").alias("customer_count"))
        .withColumn(
            "served", F.max("customer_count").over(Window.partitionBy("supplier_id"))
        )
        .filter(col("tag").isNotNull())
    )
    share = (col("customer_count") / col("served")).alias("share")
    top_tags = top_per_group(
        tag_counts, ["supplier_id"], [desc("customer_count"), "tag"], n
    )
    return top_tags.select("supplier_id", "position", "tag", "customer_count", share)
