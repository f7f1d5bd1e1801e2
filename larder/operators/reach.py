"""Distinct session counts per tag, without exploding to one row per session and tag.

Tags are dictionary-encoded by descending frequency, and a tag set is stored as one bitmask per non-empty block of 256
IDs. A session's masks are partially aggregated before the shuffle, so neither a hot session nor many tags cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, expr, posexplode

from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.ranking import with_row_number
from larder.sources.scratch import materialize

_WORD_BITS = 64
_WORDS = [f"word{index}" for index in range(4)]
_BLOCK_BITS = _WORD_BITS * len(_WORDS)


def sessions_by_tag(views: DataFrame, recipes: DataFrame, period_col: str) -> DataFrame:
    """Count distinct ``sessions`` by ``period_col`` and ``tag``, omitting zero counts.

    ``views`` needs the period column, ``recipe_id`` and ``session_id``; null sessions are ignored. ``recipes`` needs
    ``recipe_id`` and ``tags``, and is scanned twice.
    """
    recipe_tags = recipes.select("recipe_id", explode("tags").alias("tag"))
    ranked = with_row_number(
        materialize(recipe_tags.groupBy("tag").count()),
        [],
        [-col("count"), "tag"],
        "number",
    )
    tag_ids = materialize_lookup(ranked.drop("count"))

    word = f"number % {_BLOCK_BITS} div {_WORD_BITS}"
    bit = f"shiftleft(1L, int(number % {_WORD_BITS}))"
    recipe_masks = materialize(
        lookup_join(recipe_tags, tag_ids, "tag")
        .groupBy("recipe_id", expr(f"number div {_BLOCK_BITS}").alias("block"))
        .agg(
            *[
                expr(f"bit_or(if({word} = {index}, {bit}, 0))").alias(name)
                for index, name in enumerate(_WORDS)
            ]
        )
    )
    session_masks = (
        views.dropna(subset="session_id")
        .join(recipe_masks, "recipe_id")
        .groupBy(period_col, "session_id", "block")
        .agg(*[bit_or(name).alias(name) for name in _WORDS])
    )
    counts = (
        session_masks.select(
            period_col, "block", posexplode(array(*_WORDS)).alias("word", "mask")
        )
        .filter(col("mask") != 0)
        .groupBy(
            period_col,
            (col("block") * _BLOCK_BITS + col("word") * _WORD_BITS).alias("first"),
        )
        .agg(
            array(
                *[
                    expr(f"sum(getbit(mask, {bit_index}))")
                    for bit_index in range(_WORD_BITS)
                ]
            ).alias("counts")
        )
        .select(period_col, "first", posexplode("counts").alias("place", "sessions"))
        .filter(col("sessions") > 0)
        .withColumn("number", col("first") + col("place"))
    )
    return lookup_join(counts, tag_ids, "number").select(period_col, "tag", "sessions")
