"""Tag prediction from recipe names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    asc_nulls_first,
    col,
    desc,
    explode_outer,
    lit,
    size,
)

from larder.functions.text import words
from larder.operators.lookups import lookup_join
from larder.operators.ranking import top_per_group
from larder.operators.reshape import ensure_min_partitions
from larder.operators.tags import with_tag_set
from larder.sources.tables import read_table

# Pseudo-count added to each token's frequency to down-weight rare words.
SHRINKAGE = 3


def _explode_name_tokens() -> Column:
    """Explode the recipe name into words, plus an empty token shared by all names that acts as the tag prior."""
    return explode_outer(array_union(words("recipe_name"), lit([""]))).alias("cue")


def fit_token_tag_scores(recipes: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` tags per token (``cue``) in tagged recipes' names, with their probability as ``score``."""
    # Also count each recipe under a null tag. This gives the token's total count, which always ranks first.
    counts = (
        with_tag_set(recipes)
        .filter(col("recipe_name").isNotNull() & (size("tags") > 0))
        .select(
            _explode_name_tokens(),
            array_append("tags", lit(None).cast("string")).alias("tags"),
        )
        .select("cue", explode_outer("tags").alias("tag"))
        .groupBy("cue", "tag")
        .count()
    )
    score = col("count") / (F.max("count").over(Window.partitionBy("cue")) + SHRINKAGE)
    top_tags = top_per_group(
        counts, ["cue"], [desc("count"), asc_nulls_first("tag")], n + 1
    )
    return top_tags.select("cue", "tag", score.alias("score")).dropna(subset="tag")


def predict_tags(recipes: DataFrame, token_scores: DataFrame, n: int) -> DataFrame:
    """Predict the top ``n`` tags per named recipe, using each tag's maximum score over the name's tokens."""
    tokens = recipes.filter(col("recipe_name").isNotNull()).select(
        "recipe_id", _explode_name_tokens()
    )
    scores = (
        lookup_join(tokens, token_scores, "cue")
        .groupBy("recipe_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    top_tags = top_per_group(scores, ["recipe_id"], [desc("score"), "tag"], n)
    return top_tags.select("recipe_id", "position", "tag", "score")


def recipe_tag_prediction(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Predict ``n`` tags for every named recipe, so that untagged recipes can be recommended too."""
    recipes = ensure_min_partitions(read_table(spark, data_dir, "recipe"), "recipe_id")
    return predict_tags(recipes, fit_token_tag_scores(recipes, n), n)
