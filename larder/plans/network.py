"""Delivery network planning: zoning, site selection, relocation, capacity-constrained assignment and routing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    transform,
)

from larder.functions.geo import distance_km
from larder.operators.allocation import assign_with_capacity
from larder.operators.extent import compute_geometric_medians
from larder.operators.graph import connected_components
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.places import TOWN, address_towns
from larder.operators.reshape import create_small_df
from larder.operators.spatial import linked_patches, patch_id, sites_within
from larder.operators.tours import plan_round_trips
from larder.plans.suppliers import read_delivery_map
from larder.sources.scratch import materialize

PICK_SCHEMA = "pick int, city string, state string, customers_gained bigint, customers_left bigint"


def delivery_zones(spark: SparkSession, data_dir: str, hop_km: float = 15) -> DataFrame:
    """Cluster towns with customers into zones: connected components linked by hops of at most ``hop_km``."""
    delivery = read_delivery_map(spark, data_dir)
    customer_towns = materialize(
        address_towns(delivery.addresses)
        .distinct()
        .join(delivery.customers, "customer_id", "left_semi")
    )
    # Use each town's minimum patch ID as its graph node, and link all of the town's points to that node.
    points = materialize(
        delivery.town_points.join(
            customer_towns.select(*TOWN).distinct(), TOWN, "left_semi"
        )
        .withColumn("patch", patch_id("point", hop_km))
        .withColumn("node", F.min("patch").over(Window.partitionBy(*TOWN)))
    )
    components = connected_components(
        linked_patches(points, hop_km).union(points.select("patch", "node"))
    )
    town_zones = materialize_lookup(
        points.select(*TOWN, "node")
        .distinct()
        .join(components, "node", "left")
        .select(*TOWN, coalesce("component", "node").alias("zone"))
    )
    zones = town_zones.rows.groupBy("zone").agg(
        F.min(struct("state", "city")).alias("first"), count("*").alias("zone_towns")
    )
    customer_counts = (
        lookup_join(customer_towns, town_zones, TOWN)
        .groupBy("zone")
        .agg(count_distinct("customer_id").alias("zone_customers"))
    )
    return town_zones.rows.join(zones.join(customer_counts, "zone"), "zone").select(
        *TOWN,
        col("first.city").alias("zone_city"),
        col("first.state").alias("zone_state"),
        "zone_towns",
        "zone_customers",
    )


def new_supplier_sites(
    spark: SparkSession, data_dir: str, max_sites: int = 10, radius_km: float = 100
) -> DataFrame:
    """Greedily select up to ``max_sites`` towns covering the most customers with no supplier within ``radius_km``.

    The town-to-home coverage table is materialized once. Each iteration aggregates it and collects a single row.
    """
    delivery = read_delivery_map(spark, data_dir)
    homes = delivery.homes
    covered_points = sites_within(
        homes.select("point").distinct(), delivery.sites, radius_km
    ).select("point")
    covered = lookup_join(homes, covered_points.distinct(), "point", "left_semi")
    uncovered = materialize(homes.join(covered, "home", "left_anti"))

    candidates = delivery.town_points.withColumnRenamed("point", "site_point")
    nearby_sites = sites_within(
        uncovered.select("point").distinct(), candidates, radius_km
    ).select("point", *TOWN)
    coverage = materialize(
        lookup_join(uncovered, nearby_sites, "point").drop("point").distinct()
    )

    uncovered_count = (
        uncovered.select("home", "customers")
        .distinct()
        .agg(F.sum("customers"))
        .first()[0]
    )
    selected_sites, is_selected = [], lit(False)
    for rank in range(1, max_sites + 1):
        remaining_coverage = coverage.join(
            coverage.filter(is_selected).select("home"), "home", "left_anti"
        )
        marginal_gains = remaining_coverage.groupBy(*TOWN).agg(
            F.sum("customers").alias("gain")
        )
        best_site = marginal_gains.orderBy(desc("gain"), "state", "city").first()
        if best_site is None:
            break
        uncovered_count -= best_site.gain
        selected_sites.append(
            (rank, best_site.city, best_site.state, best_site.gain, uncovered_count)
        )
        is_selected |= (col("city") == best_site.city) & (
            col("state") == best_site.state
        )
    return create_small_df(spark, PICK_SCHEMA, selected_sites)


def capacity_supplier_assignment(
    spark: SparkSession, data_dir: str, capacity_factor: int = 2
) -> DataFrame:
    """Assign customers to suppliers, nearest pairs first, subject to a capacity limit.

    Each supplier's capacity is ``capacity_factor`` times the mean number of customers per supplier, rounded up.
    """
    delivery = read_delivery_map(spark, data_dir)
    supplier_count = delivery.sites.select("supplier_id").distinct().count()
    if supplier_count == 0:
        return create_small_df(
            spark, "customer_id bigint, supplier_id bigint, distance_km double"
        )
    customers = materialize(delivery.customer_points)
    capacity = -(-capacity_factor * customers.count() // supplier_count)
    return assign_with_capacity(customers, delivery.sites, capacity)


def territory_best_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location that minimizes the mean distance to each supplier's current customers (geometric median)."""
    delivery = read_delivery_map(spark, data_dir)
    assignments = delivery.assignments().filter(col("distance_km").isNotNull())
    southernmost_point = expr(
        "array_min(transform(points, point -> struct(point.lat AS lat, point.lon AS lon)))"
    )
    points = assignments.join(delivery.customer_points, "customer_id").withColumn(
        "point", southernmost_point
    )
    return compute_geometric_medians(points, "supplier_id").withColumnRenamed(
        "weight", "customer_count"
    )


def delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a short round trip from each supplier's depot through the locations of all its assigned customers.

    The depot is the supplier's southernmost point, and each customer is served at their point nearest to it. Customers
    are aggregated into stops before routing, so routing cost does not depend on the number of customers per stop.
    """
    delivery = read_delivery_map(spark, data_dir)

    def to_lat_lon(point: Column) -> Column:
        return struct(point["lat"].alias("lat"), point["lon"].alias("lon"))

    def to_distance_sort_key(point: Column) -> Column:
        return struct(distance_km("depot", point), to_lat_lon(point).alias("point"))

    depots = delivery.sites.groupBy("supplier_id").agg(
        F.min(to_lat_lon(col("site_point"))).alias("depot")
    )
    assignments = (
        delivery.assignments()
        .filter(col("distance_km").isNotNull())
        .select("customer_id", "supplier_id")
    )
    stops = (
        lookup_join(
            assignments.join(delivery.customer_points, "customer_id"),
            depots,
            "supplier_id",
        )
        .withColumn(
            "point", array_min(transform("points", to_distance_sort_key))["point"]
        )
        .groupBy("supplier_id", "depot", "point")
        .agg(count("*").alias("customer_count"))
    )
    trips = plan_round_trips(stops, "supplier_id")
    coordinate_columns = ["point.lat", col("point.lon").alias("long")]
    return trips.select(
        "supplier_id",
        *coordinate_columns,
        "customer_count",
        "position",
        "leg_km",
        "trip_km",
    )
