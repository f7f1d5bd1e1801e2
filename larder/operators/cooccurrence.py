"""Item co-occurrence within groups, such as recipes in sessions, for heavily skewed group sizes.

The input must contain distinct, non-null (``group``, ``item``) pairs. Results are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from larder.operators.lookups import Lookup, lookup_join, materialize_lookup
from larder.operators.ranking import top_per_group
from larder.operators.reshape import repartition_for_fan_out, union_by_name
from larder.sources.scratch import materialize

# Approximate maximum number of items on each side of a tile, which bounds a task's work on one group.
TILE_ITEMS = 256
# Each skewed group uses one bit of a 64-bit mask. Any remaining large groups are counted in tiles.
MAX_GIANTS = 63


def top_cooccurring_items(
    members: DataFrame, k: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the top ``k`` co-occurring items (``partner``) per ``item``, by number of ``shared`` groups.

    Ties are broken by ascending partner, and ``position`` is 1-based. ``members`` is read several times.

    Each item gets a bitmask of the skewed groups it belongs to, so intersecting two masks counts their shared skewed
    groups. A top partner either shares a regular group with the item or ranks at the top on skewed groups alone.
    In the latter case, a few items represent all items with the same mask. Skewed groups therefore never generate
    more pairs than a naive self-join, and generate very few unless there are many distinct masks. The largest
    group is never self-joined.
    """
    sizes = members.groupBy("group").agg(count("*").alias("size"))
    large_groups = materialize_lookup(sizes.filter(col("size") > tile_items))
    if large_groups.rows.isEmpty():
        group_items = (
            repartition_for_fan_out(members, "group")
            .groupBy("group")
            .agg(collect_list("item").alias("items"))
        )
        pair_counts = _count_pairs(group_items.withColumn("partners", col("items")))
    else:
        pair_counts = _count_pairs_with_skewed_groups(
            members, large_groups, k, tile_items
        )
    ranked = top_per_group(pair_counts, ["item"], [desc("shared"), "partner"], k)
    return ranked.select("item", "position", "partner", "shared")


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count each unordered pair of a tile's ``items`` and ``partners`` once, then emit it in both directions."""
    counts = (
        tiles.select(explode("items").alias("a"), "partners")
        .select("a", explode("partners").alias("b"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )
    directions = [
        struct(col(x).alias("item"), col(y).alias("partner")) for x, y in ("ab", "ba")
    ]
    return counts.select(inline(array(*directions)), "shared")


def _build_tiles(members: DataFrame, group_sizes: Lookup, tile_items: int) -> DataFrame:
    """Split each group into blocks and self-join them, distributing a large group's tiles across tasks."""
    blocks = (
        lookup_join(members, group_sizes, "group", "left")
        .withColumn("blocks", coalesce(ceil(col("size") / tile_items), lit(1)))
        .groupBy(
            "group", "blocks", pmod(xxhash64("item"), col("blocks")).alias("block")
        )
        .agg(collect_list("item").alias("items"))
        .select("group", "block", explode(sequence(lit(0), col("blocks") - 1)), "items")
    )
    left = blocks.toDF("group", "i", "j", "items")
    right = blocks.toDF("group", "j", "i", "partners")
    return repartition_for_fan_out(left, "group", "i", "j").join(
        right.hint("merge"), ["group", "i", "j"]
    )


def _count_pairs_with_skewed_groups(
    members: DataFrame, large_groups: Lookup, k: int, tile_items: int
) -> DataFrame:
    """Return exact counts for a set of candidate pairs that includes each item's top ``k``."""
    size_order = [desc("size"), asc("group")]
    skewed = broadcast(
        large_groups.rows.orderBy(*size_order)
        .limit(MAX_GIANTS)
        .select(
            "group", (row_number().over(Window.orderBy(*size_order)) - 1).alias("bit")
        )
    )
    masks = materialize_lookup(
        members.join(skewed, "group")
        .groupBy("item")
        .agg(expr("bit_or(1L << bit) AS mask"))
    )
    partner_masks = Lookup(masks.rows.toDF("partner", "partner_mask"), masks.size_bytes)

    regular_pairs = _count_pairs(
        _build_tiles(
            members.join(skewed, "group", "left_anti"), large_groups, tile_items
        )
    )
    pairs_with_masks = lookup_join(
        lookup_join(regular_pairs, masks, "item", "left"),
        partner_masks,
        "partner",
        "left",
    )
    skewed_count = coalesce(expr("bit_count(mask & partner_mask)"), lit(0))
    total_counts = pairs_with_masks.select(
        "item", "partner", (col("shared") + skewed_count).alias("shared")
    )

    skewed_pairs = _top_pairs_in_skewed_groups(masks, k, tile_items)
    return (
        union_by_name([total_counts, skewed_pairs])
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def _top_pairs_in_skewed_groups(masks: Lookup, k: int, tile_items: int) -> DataFrame:
    """Return candidate pairs that include each item's top ``k`` based on skewed groups alone.

    Counts are lower bounds, and are exact for those top pairs. Only the first ``k + 1`` items per mask are paired;
    later items reuse the partners of the last representative. Bit 0 is the largest group. Its items that share no
    other group rank by id, so only its first ``k + 1`` items are needed.
    """
    representatives = materialize(top_per_group(masks.rows, ["mask"], ["item"], k + 1))
    other_group_bits = explode(
        expr(f"filter(sequence(1, {MAX_GIANTS - 1}), bit -> getbit(mask, bit) = 1)")
    )
    flagged_item = struct("item", getbit("mask", lit(0)).alias("in_largest"))
    members = representatives.select(
        other_group_bits.alias("group"), flagged_item.alias("item")
    )
    sizes = materialize_lookup(members.groupBy("group").agg(count("*").alias("size")))
    pair_counts = _count_pairs(_build_tiles(members, sizes, tile_items)).selectExpr(
        "item.item AS stand_in",
        "partner.item AS partner",
        "shared + item.in_largest * partner.in_largest AS shared",
    )
    top_pairs = top_per_group(
        pair_counts, ["stand_in"], [desc("shared"), "partner"], k
    ).drop("position")

    last_reps = Lookup(
        representatives.groupBy("mask").agg(F.max("item").alias("last")),
        masks.size_bytes,
    )
    item_to_rep = lookup_join(masks.rows, last_reps, "mask").select(
        "item", least("item", "last").alias("stand_in")
    )
    largest_group = masks.rows.filter("getbit(mask, 0) = 1").select("item")
    first_items = (
        largest_group.orderBy("item").limit(k + 1).agg(collect_list("item")).scalar()
    )
    largest_group_pairs = largest_group.withColumn("partner", first_items).withColumn(
        "partner", explode("partner")
    )
    other_pairs = lookup_join(item_to_rep, top_pairs, "stand_in").drop("stand_in")
    return union_by_name(
        [
            other_pairs,
            largest_group_pairs.filter("item != partner").withColumn("shared", lit(1)),
        ]
    )
