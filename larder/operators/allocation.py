"""Capacity-constrained assignment of customers to suppliers.

The applications table is append-only. Each supplier has a cutoff, the distance and id of the last applicant within
its capacity, and an application stays active while it is within that cutoff. Each iteration therefore reassigns only
newly rejected customers, and new cutoffs are derived from counts. Preference lists of nearby suppliers are stored
per ``home``, a set of points shared by customers. There are few suppliers, and only their loads and cutoffs are
collected to the driver.
"""

import json
from collections import Counter
from itertools import count

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from larder.operators.lookups import Lookup, lookup_join, materialize_lookup
from larder.operators.reshape import create_small_df
from larder.operators.spatial import nearest_sites
from larder.sources.scratch import materialize, create_scratch_folder, scratch_scope
from larder.sources.stored import AppendTable

# Equidistant applicants are counted per id range. Only the range that contains a cutoff is sorted.
ID_RANGE_ROWS = 1_000_000
MAX_ID_RANGES = 2000
MAX_SUPPLIERS = 100_000
# Initial preference list length, and the factor by which it grows when a customer exhausts their list.
LIST_GROWTH = 16

APPLICANT = ["customer_id", "home", "id_range"]
APPLICATION_SCHEMA = (
    "customer_id bigint, home bigint, id_range double, supplier int, distance_km double"
)
_ADMITS_ALL = {"distance_km": 1e9, "customer_id": 0}


def assign_with_capacity(
    customers: DataFrame,
    sites: DataFrame,
    capacity: int,
    rows_per_task: int = ID_RANGE_ROWS,
) -> DataFrame:
    """Assign each customer (``customer_id``, ``points``) to a supplier (``supplier_id``, ``site_point``).

    Equivalent to sorting all pairs by distance, customer and supplier, then greedily accepting each pair whose
    customer is unassigned and whose supplier has capacity. Because both sides rank by the same distance, this is the
    unique stable matching. Deferred acceptance computes it in parallel: each customer applies to the nearest
    supplier that would accept them, suppliers retain their nearest applicants, and rejected customers reapply.

    Both inputs are read several times.
    """
    spark = customers.sparkSession
    supplier_ids = sorted(
        row[0] for row in sites.select("supplier_id").distinct().take(MAX_SUPPLIERS + 1)
    )
    if len(supplier_ids) > MAX_SUPPLIERS:
        raise ValueError(f"There are more than {MAX_SUPPLIERS} suppliers")
    customer_count = customers.count()
    if customer_count > capacity * len(supplier_ids):
        raise ValueError("The suppliers do not have room for all customers")
    if customer_count == 0:
        return create_small_df(
            spark, "customer_id bigint, supplier_id bigint, distance_km double"
        )
    supplier_index = broadcast(
        create_small_df(
            spark, "supplier int, supplier_id bigint", enumerate(supplier_ids)
        )
    )

    with scratch_scope() as keep:
        homes = materialize_lookup(
            customers.groupBy("points").agg(F.min("customer_id").alias("home"))
        )
        num_ranges = min(customer_count // rows_per_task + 2, MAX_ID_RANGES)
        applicants = _with_id_range(lookup_join(customers, homes, "points"), num_ranges)
        accepted = _run_deferred_acceptance(
            applicants,
            homes.rows,
            sites.join(supplier_index, "supplier_id"),
            supplier_ids,
            capacity,
        )
        return keep(
            materialize(
                accepted.join(supplier_index, "supplier").select(
                    "customer_id", "supplier_id", "distance_km"
                )
            )
        )


def _run_deferred_acceptance(
    waiting: DataFrame,
    homes: DataFrame,
    sites: DataFrame,
    supplier_ids: list[int],
    capacity: int,
) -> DataFrame:
    applications = AppendTable(
        waiting.sparkSession,
        create_scratch_folder(waiting.sparkSession),
        APPLICATION_SCHEMA,
    )
    cutoffs = [_ADMITS_ALL] * len(supplier_ids)
    loads = Counter()
    length = LIST_GROWTH
    lists = materialize_lookup(_build_preference_lists(homes, sites, length))
    for batch_id in count():
        applications.append(batch_id, _apply(waiting.select(APPLICANT), lists, cutoffs))
        loads.update(
            dict(applications.batch(batch_id).groupBy("supplier").count().collect())
        )
        active_applications = applications.read().filter(_is_within_cutoff(cutoffs))
        exhausted_count = loads.pop(None, 0)
        overloaded_suppliers = [
            supplier for supplier, load in loads.items() if load > capacity
        ]
        if not overloaded_suppliers and not exhausted_count:
            return active_applications

        waiting = applications.batch(batch_id).filter(col("supplier").isNull())
        if overloaded_suppliers:
            competing_applications = active_applications.filter(
                col("supplier").isin(overloaded_suppliers)
            )
            for supplier, distance_km, customer_id in _get_capacity_cutoffs(
                competing_applications, capacity
            ).collect():
                cutoffs[supplier], loads[supplier] = {
                    "distance_km": distance_km,
                    "customer_id": customer_id,
                }, capacity
            waiting = waiting.union(
                competing_applications.filter(~_is_within_cutoff(cutoffs))
            )
        if exhausted_count:
            length = min(length * LIST_GROWTH, len(supplier_ids))
            rejected_homes = (
                applications.read()
                .filter(~_is_within_cutoff(cutoffs))
                .select("home")
                .distinct()
            )
            extended_lists = _build_preference_lists(
                homes.join(rejected_homes, "home", "left_semi"), sites, length
            )
            lists = materialize_lookup(
                lists.rows.join(rejected_homes, "home", "left_anti").union(
                    extended_lists
                )
            )


def _build_preference_lists(
    homes: DataFrame, sites: DataFrame, length: int
) -> DataFrame:
    points = homes.select("home", explode("points").alias("point"))
    options = sort_array(collect_list(struct("distance_km", "supplier"))).alias(
        "options"
    )
    return (
        nearest_sites(points, ["home"], sites, "supplier", length)
        .groupBy("home")
        .agg(options)
    )


def _with_id_range(customers: DataFrame, num_ranges: int) -> DataFrame:
    """Add ``id_range``, the approximate quantile bucket of the customer id."""
    discretizer = QuantileDiscretizer(
        inputCol="customer_id",
        outputCol="id_range",
        numBuckets=num_ranges,
        relativeError=0.25 / num_ranges,
    )
    return discretizer.fit(customers).transform(customers).withMetadata("id_range", {})


def _is_within_cutoff(cutoffs: list[dict], option: Column | None = None) -> Column:
    """Check whether the row's application, or ``option`` if given, is within its supplier's cutoff."""
    option = struct("distance_km", "supplier") if option is None else option
    cutoff_array = from_json(
        lit(json.dumps(cutoffs)),
        "array<struct<distance_km: double, customer_id: bigint>>",
    )
    sort_key = struct(option["distance_km"].alias("distance_km"), "customer_id")
    return sort_key <= get(cutoff_array, option["supplier"])


def _apply(waiting: DataFrame, lists: Lookup, cutoffs: list[dict]) -> DataFrame:
    """Build each customer's application to the first eligible supplier on their list; null if there is none."""
    first_eligible = get(
        F.filter("options", lambda option: _is_within_cutoff(cutoffs, option)), 0
    )
    applications = lookup_join(waiting, lists, "home").select(
        *APPLICANT, inline(array(first_eligible))
    )
    # Sorted files enable data skipping when later iterations filter by supplier.
    return applications.sortWithinPartitions("supplier")


def _get_capacity_cutoffs(applications: DataFrame, capacity: int) -> DataFrame:
    """Return each supplier's application at rank ``capacity``, ordered by distance and customer id."""
    bucket_cols = ["supplier", "distance_km", "id_range"]
    offset = F.sum("count").over(
        Window.partitionBy("supplier").orderBy(*bucket_cols)
    ) - col("count")
    cutoff_buckets = (
        applications.groupBy(*bucket_cols)
        .count()
        .withColumn("room", capacity - offset)
        .filter("room BETWEEN 1 AND count")
    )
    return (
        applications.join(broadcast(cutoff_buckets), bucket_cols)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("supplier").orderBy("customer_id")),
        )
        .filter("place = room")
        .select("supplier", "distance_km", "customer_id")
    )
