"""Distances between customers and suppliers.

Customers are geocoded to their towns' coordinates. Distances are therefore computed once per listed place, and each
customer needs only a lookup, regardless of how many share the town.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from larder.operators.lookups import Lookup, lookup_join, materialize_lookup
from larder.operators.places import (
    TOWN,
    address_towns,
    distinct_places,
    geocode,
    geocode_suppliers,
    with_valid_point,
)
from larder.operators.spatial import closest_per_group, nearest_sites
from larder.sources.scratch import materialize
from larder.sources.stored import SnapshotTable

TERRITORY_DIR_SETTING = "spark.larder.territoryDir"


def suppliers_by_town(
    town_points: DataFrame, sites: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` nearest suppliers per town, measured from any of its points."""
    return nearest_sites(town_points, TOWN, sites, "supplier_id", k)


def suppliers_by_customer(
    customers: DataFrame,
    towns: DataFrame,
    town_suppliers: DataFrame | Lookup,
    k: int = 1,
) -> DataFrame:
    """Return each known customer's ``k`` nearest suppliers across all their ``towns``, with the customer columns."""
    candidates = lookup_join(towns, town_suppliers, TOWN)
    return closest_per_group(candidates, ["customer_id"], "supplier_id", k).join(
        customers, "customer_id"
    )


class DeliveryMap:
    """Geocoded places, suppliers and customers for one job, computed lazily and cached."""

    def __init__(
        self,
        customers: DataFrame,
        addresses: DataFrame,
        listed_places: DataFrame,
        suppliers: DataFrame,
    ):
        self.customers = customers
        self.addresses = addresses
        self.listed = listed_places
        self.suppliers = suppliers

    @cached_property
    def places(self) -> Lookup:
        """Towns with a non-null name and state, deduplicated to one row per town and point."""
        return materialize_lookup(
            distinct_places(self.listed.dropna(subset=["city_name", "state_abbr"]))
        )

    @cached_property
    def geocoded_suppliers(self) -> DataFrame:
        """Suppliers that match a listed town, including towns without coordinates."""
        return materialize(geocode_suppliers(self.suppliers, self.places.rows))

    @property
    def town_points(self) -> DataFrame:
        """``city``, ``state`` and ``point`` of the places with coordinates."""
        return with_valid_point(self.places.rows)

    @property
    def sites(self) -> DataFrame:
        """``supplier_id`` and ``site_point`` of the suppliers with coordinates."""
        sites = with_valid_point(
            self.geocoded_suppliers, "supplier_long", "supplier_lat", "site_point"
        )
        return sites.select("supplier_id", "site_point")

    @property
    def customer_points(self) -> DataFrame:
        """Known customers with coordinates, each with a sorted array of distinct ``points``."""
        points = with_valid_point(geocode(address_towns(self.addresses), self.places))
        points_by_customer = points.groupBy("customer_id").agg(
            sort_array(collect_set("point")).alias("points")
        )
        return points_by_customer.join(self.customers, "customer_id", "left_semi")

    @cached_property
    def homes(self) -> DataFrame:
        """Customers grouped into a ``home`` by identical points: one row per ``point``, with a ``customers`` count."""
        homes = self.customer_points.groupBy("points").agg(
            F.min("customer_id").alias("home"), count("*").alias("customers")
        )
        return materialize(
            homes.select("home", "customers", explode("points").alias("point"))
        )

    def territories(self) -> DataFrame:
        """Return every town with its nearest supplier and distance; both are null if no distance can be computed."""
        nearest = suppliers_by_town(self.town_points, self.sites).drop("choice")
        return self.places.rows.select(*TOWN).distinct().join(nearest, TOWN, "left")

    def served_towns(self) -> DataFrame:
        """Return ``territories``, falling back to the lowest supplier id for towns with no computable distance.

        If ``spark.larder.territoryDir`` is set, the table is cached there, keyed by a fingerprint of the places and
        suppliers, and reused across jobs until either input changes.
        """
        spark = self.listed.sparkSession
        cache_dir = spark.conf.get(TERRITORY_DIR_SETTING, None)
        if not cache_dir:
            return self._measure_served_towns()
        digest = xxhash64(to_json(struct("*"))).cast("decimal(20,0)").alias("digest")
        fingerprint = (
            self.listed.select(digest)
            .union(self.suppliers.select(digest))
            .agg(F.sum("digest"))
            .first()[0]
        )
        table = SnapshotTable(spark, f"{cache_dir}/{fingerprint}")
        if table.latest_version() < 0:
            table.replace(self._measure_served_towns())
        return table.read()

    def _measure_served_towns(self) -> DataFrame:
        default_supplier_id = self.geocoded_suppliers.agg(F.min("supplier_id")).scalar()
        town_suppliers = self.territories().withColumn(
            "supplier_id", coalesce("supplier_id", default_supplier_id)
        )
        return town_suppliers.filter(col("supplier_id").isNotNull())

    def assignments(self) -> DataFrame:
        """Return every customer in a listed town with their nearest supplier and a nullable distance."""
        towns = address_towns(self.addresses)
        return suppliers_by_customer(self.customers, towns, self.served_towns()).drop(
            "choice"
        )

    def choices(self, k: int) -> DataFrame:
        """Return the ``k`` nearest suppliers for every customer with coordinates."""
        town_suppliers = suppliers_by_town(self.town_points, self.sites, k)
        choices = suppliers_by_customer(
            self.customers, address_towns(self.addresses), town_suppliers, k
        )
        return choices.select("customer_id", "choice", "supplier_id", "distance_km")
