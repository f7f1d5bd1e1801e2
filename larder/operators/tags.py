"""Transformations for customer survey tags and recipe tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    sort_array,
    transform,
    trim,
)

from larder.functions.text import remove_quotes
from larder.operators.ranking import top_per_group
from larder.operators.reshape import pivot_by_rank


def clean_tag(raw_tag: Column | str) -> Column:
    """Remove double quotes and surrounding spaces from a recipe tag."""
    return trim(remove_quotes(raw_tag))


def tag_index(recipes: DataFrame) -> DataFrame:
    """Explode each recipe's tag list into one row per cleaned tag, keeping duplicate, null and empty tags."""
    exploded = recipes.select(
        "recipe_id", "recipe_name", explode("tag_list").alias("tag")
    )
    return exploded.withColumn("tag", clean_tag("tag"))


def with_tag_set(recipes: DataFrame) -> DataFrame:
    """Replace ``tag_list`` with ``tags``: cleaned, deduplicated and sorted, without null or empty tags."""
    tags = array_except(
        transform("tag_list", lambda raw_tag: clean_tag(raw_tag)), lit(["", None])
    )
    return recipes.withColumn("tags", sort_array(coalesce(tags, array()))).drop(
        "tag_list"
    )


def tagged_recipes(recipes: DataFrame) -> DataFrame:
    """Explode each recipe's tag set into one row per ``tag``."""
    # With a plain explode, Catalyst adds a filter on the array's size, which would clean every list twice.
    return (
        with_tag_set(recipes)
        .withColumn("tag", explode_outer("tags"))
        .drop("tags")
        .dropna(subset="tag")
    )


def answered_tags(answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the ``customer_id`` and trimmed ``tag`` of every answer with a known tag, including inactive answers."""
    return answers.join(tags, "tag_id").select(
        "customer_id", trim("tag_property").alias("tag")
    )


def first_answers(answers: DataFrame, tags: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's first ``n`` answers ordered by tag text, as ``rank_tag`` and ``tag_customer``.

    Duplicate and inactive answers are included, and null tags sort last.
    """
    customer_tags = answered_tags(answers, tags).withColumnRenamed(
        "tag", "tag_customer"
    )
    ranked = top_per_group(
        customer_tags, ["customer_id"], [asc_nulls_last("tag_customer")], n, "rank_tag"
    )
    return ranked.select("customer_id", "rank_tag", "tag_customer")


def pivot_ranked_answers(ranked_answers: DataFrame, n: int = 3) -> DataFrame:
    """Pivot ranked answers to one row per customer, with columns ``preference1`` to ``preference<n>``."""
    columns = pivot_by_rank("rank_tag", {"tag_customer": "preference{}"}, n)
    return ranked_answers.groupBy("customer_id").agg(*columns)


def active_tag_sets(answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Collect each customer's distinct, non-empty active tags into the sorted array ``tags``.

    Sets are partially aggregated before the shuffle, and the tag catalogue bounds their size regardless of
    the number of answers.
    """
    active_answers = answers.filter(col("is_active") & col("customer_id").isNotNull())
    non_empty_tags = answered_tags(active_answers, tags).filter(col("tag") != "")
    return non_empty_tags.groupBy("customer_id").agg(
        sort_array(collect_set("tag")).alias("tags")
    )


def first_recipe_names(recipes: DataFrame) -> DataFrame:
    """Return the minimum non-null ``recipe_name`` for each ``tag``."""
    recipe_tags = tag_index(recipes.filter(col("recipe_name").isNotNull()))
    return recipe_tags.groupBy("tag").agg(F.min("recipe_name").alias("recipe_name"))
