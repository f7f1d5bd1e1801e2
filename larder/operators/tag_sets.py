"""Tag set matching with subsets as join keys, since joining on single tags is close to a cross join.

A tag set is a sorted ``tags`` array without duplicates.
"""

import json
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    desc,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    posexplode_outer,
    sort_array,
)

from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.ranking import top_per_group
from larder.operators.reshape import repartition_for_fan_out, union_by_name
from larder.sources.scratch import materialize, release


def best_overlaps(
    queries: DataFrame, items: DataFrame, item_id: str, max_tags: int, k: int
) -> DataFrame:
    """Return the top ``k`` items by tag overlap for each distinct ``wish``, a query of at most ``max_tags`` tags.

    Ties are broken by lowest id. Output columns are ``wish``, ``position``, the item id and ``matched_count``.

    A top item is always among the first ``k`` items that contain its matched tags, so only ``k`` items are kept
    per tag set and per query subset. Subsets are extended one tag at a time, as long as some query contains them.
    """
    combos = [
        combo
        for size in range(1, max_tags + 1)
        for combo in combinations(range(max_tags), size)
    ]
    subsets = array(
        *[
            array_compact(array(*[get("wish", index) for index in combo]))
            for combo in combos
        ]
    )
    query_subsets = repartition_for_fan_out(queries, "wish").select(
        "wish", explode(array_distinct(subsets)).alias("subset")
    )
    lookup = materialize_lookup(query_subsets.select("subset").distinct())

    candidates = repartition_for_fan_out(
        top_per_group(items.select(item_id, "tags"), ["tags"], [item_id], k), item_id
    )
    level = candidates.select(
        item_id,
        array().cast("array<string>").alias("subset"),
        col("tags").alias("rest"),
    )
    levels = []
    for _ in range(max_tags):
        exploded = level.select(
            "*", posexplode_outer("rest").alias("index", "tag")
        ).dropna(subset="tag")
        level = lookup_join(
            exploded.withColumn("subset", array_append("subset", col("tag"))),
            lookup,
            "subset",
        )
        level = level.select(
            item_id,
            "subset",
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
        levels.append(level.drop("rest"))
    top_items = top_per_group(union_by_name(levels), ["subset"], [item_id], k).drop(
        "position"
    )

    matches = (
        lookup_join(query_subsets, top_items, "subset")
        .groupBy("wish", item_id)
        .agg(F.max(F.size("subset")).alias("matched_count"))
    )
    return top_per_group(matches, ["wish"], [desc("matched_count"), item_id], k)


def greedy_cover(
    items: DataFrame, demand: Mapping[str, int], batch_size: int = 1000
) -> list[tuple[object, int]]:
    """Run greedy set cover and return the ``id`` and gain of each item in selection order.

    An item's gain is the total ``demand`` of its uncovered ``tags``, and ties are broken by lowest id. Each pass
    scores all items and collects the top ``batch_size`` to the driver. Gains never increase, so items are selected
    from that batch until none ranks at or above the original gain and id of its last row.
    """
    items, selected = items.select("id", "tags"), []
    while demand:
        demand_map = from_json(lit(json.dumps(demand)), "map<string, bigint>")
        uncovered = items.withColumn(
            "tags", sort_array(array_intersect("tags", map_keys(demand_map)))
        )
        previous = items
        items = materialize(uncovered.groupBy("tags").agg(F.min("id").alias("id")))
        release(previous)
        loss = aggregate(
            "tags", lit(0).cast("long"), lambda acc, tag: acc - demand_map[tag]
        ).alias("loss")
        batch = (
            items.filter(F.size("tags") > 0)
            .select(loss, "id", "tags")
            .orderBy("loss", "id")
            .take(batch_size)
        )
        if not batch:
            break
        while True:
            loss, item_id, tags = min(
                (-sum(demand.get(tag, 0) for tag in row.tags), row.id, row.tags)
                for row in batch
            )
            if (loss, item_id) > batch[-1][:2]:
                break
            selected.append((item_id, -loss))
            demand = {tag: count for tag, count in demand.items() if tag not in tags}
    release(items)
    return selected
