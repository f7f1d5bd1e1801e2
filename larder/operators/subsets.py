"""Support counting over baskets, either by level-wise itemset mining or for a given list of subsets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.operators.lookups import Lookup, lookup_join, materialize_lookup
from larder.operators.reshape import repartition_for_fan_out, union_by_name
from larder.sources.scratch import materialize, release, scratch_scope


def count_subsets(
    baskets: DataFrame, prune: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``subset`` retained by ``prune``, with its support count in ``holders``.

    ``baskets`` has one column of sorted string sets. ``prune`` filters the counts and must retain every prefix of a
    subset it retains, because only retained subsets are extended. Identical baskets and basket suffixes are merged
    into weighted rows. Rows are partitioned by their full content and counts are partially aggregated before the
    shuffle, so frequent elements do not cause skew.
    """
    level = baskets.toDF("rest").withColumns(
        {"subset": array().cast("array<string>"), "holders": lit(1)}
    )
    results, previous = [], level
    with scratch_scope() as keep:
        while True:
            extendable = level.filter(size("rest") > 0).groupBy("subset", "rest")
            weighted = extendable.agg(F.sum("holders").alias("holders"))
            weighted = materialize(
                repartition_for_fan_out(weighted, xxhash64("subset", "rest"))
            )
            release(previous)
            candidates = weighted.select(
                "*", posexplode("rest").alias("index", "element")
            ).select(
                array_append("subset", col("element")).alias("subset"),
                F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
                "holders",
            )
            retained = materialize_lookup(
                prune(
                    candidates.groupBy("subset").agg(F.sum("holders").alias("holders"))
                )
            )
            results.append(keep(retained.rows))
            if retained.rows.isEmpty():
                return union_by_name(results)
            level, previous = (
                lookup_join(candidates, retained, "subset", "left_semi"),
                weighted,
            )


def count_supersets(queries: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain the ``subset`` of each distinct ``id``.

    ``baskets`` has one column of string sets. Returns the support count in ``holders`` and the number of elements found
    in no basket in ``unknown``. Empty subsets are omitted. Each subset is checked only against the distinct baskets
    that contain its two least frequent elements, so the number of passes does not depend on subset size.
    """
    weighted = materialize(
        baskets.toDF("basket").groupBy("basket").agg(count("*").alias("holders"))
    )
    exploded = weighted.withColumn("element", explode("basket"))
    support = exploded.groupBy("element").agg(F.sum("holders").alias("holders"))
    elements = lookup_join(
        queries.select("id", explode("subset").alias("element")),
        support,
        "element",
        "left",
    )
    rarest_first = sort_array(collect_list(struct("holders", "element")))
    subsets = materialize(
        elements.groupBy("id").agg(
            rarest_first["element"].alias("subset"),
            rarest_first[0]["holders"].alias("holders"),
            count_if(isnull("holders")).alias("unknown"),
        )
    )
    first = get("subset", 0).alias("element")
    second = get("subset", 1).alias("second")
    index = materialize_lookup(
        subsets.filter("unknown = 0 AND size(subset) > 1").select(
            "id", "subset", first, second
        )
    )
    rarest_elements = Lookup(index.rows.select("element").distinct(), index.size_bytes)
    pairs = lookup_join(exploded, rarest_elements, "element", "left_semi").withColumn(
        "second", explode("basket")
    )
    matches = lookup_join(pairs, index, ["element", "second"]).filter(
        size(array_except("subset", "basket")) == 0
    )
    base_counts = subsets.select(
        "id", when(size("subset") == 1, col("holders")).alias("holders"), "unknown"
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("holders", "unknown")]
    return (
        union_by_name([base_counts, matches.select("id", "holders")])
        .groupBy("id")
        .agg(*totals)
    )
