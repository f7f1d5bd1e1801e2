"""Customer survey preferences and their coverage by the recipe catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    trim,
    try_divide,
)

from larder.functions.text import title_case
from larder.operators.lookups import lookup_join
from larder.operators.subsets import count_subsets
from larder.operators.tag_sets import best_overlaps
from larder.operators.tags import (
    active_tag_sets,
    pivot_ranked_answers,
    first_answers,
    first_recipe_names,
    tag_index,
    tagged_recipes,
    with_tag_set,
)
from larder.sources.scratch import materialize, release
from larder.sources.tables import read_table


def read_tag_sets(
    spark: SparkSession, data_dir: str, known_only: bool = False
) -> DataFrame:
    """Return each survey respondent's distinct active tags as a sorted array."""
    answers = read_table(spark, data_dir, "customer_survey")
    tags = read_table(spark, data_dir, "recipe_tags")
    tag_sets = active_tag_sets(answers, tags)
    if known_only:
        return tag_sets.join(
            read_table(spark, data_dir, "customer_data"), "customer_id", "left_semi"
        )
    return tag_sets


def ranked_preferences(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` survey answers per customer in ``customer_data``, ranked alphabetically by tag."""
    answers = read_table(spark, data_dir, "customer_survey")
    tags = read_table(spark, data_dir, "recipe_tags")
    customers = read_table(spark, data_dir, "customer_data")
    return first_answers(answers, tags, n).join(customers, "customer_id", "left_semi")


def preference_columns(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Pivot each known customer's first ``n`` survey answers into columns."""
    return pivot_ranked_answers(ranked_preferences(spark, data_dir, n), n)


def recipe_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode and clean each recipe's tag list to build a tag-to-recipe index."""
    return tag_index(read_table(spark, data_dir, "recipe"))


def recipe_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one suggested recipe per tag, with its name trimmed and title-cased for use in emails."""
    recipe_names = first_recipe_names(read_table(spark, data_dir, "recipe"))
    return recipe_names.select(
        "tag", title_case(trim("recipe_name")).alias("suggested_recipe")
    )


def recipe_for_top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a recipe for each known customer's top-ranked tag, dropping customers with no match."""
    top_tags = ranked_preferences(spark, data_dir, 1).select(
        "customer_id", col("tag_customer").alias("tag")
    )
    matched = lookup_join(top_tags, recipe_per_tag(spark, data_dir), "tag")
    return matched.select("customer_id", "tag", "suggested_recipe")


def active_preference_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active survey answers per customer ID."""
    active_answers = read_table(spark, data_dir, "customer_survey").filter(
        col("is_active") == lit(True)
    )
    return active_answers.groupBy("customer_id").agg(
        count("*").alias("food_pref_count")
    )


def best_matching_recipes(
    spark: SparkSession, data_dir: str, max_tags: int = 3, n: int = 3
) -> DataFrame:
    """Return each known customer's top ``n`` recipes by overlap with their first ``max_tags`` active tags."""
    preferred_tags = F.slice("tags", 1, max_tags).alias("wish")
    preferences = materialize(
        read_tag_sets(spark, data_dir, known_only=True).select(
            "customer_id", preferred_tags
        )
    )
    recipes = with_tag_set(read_table(spark, data_dir, "recipe"))
    top_matches = best_overlaps(
        preferences.select("wish").distinct(), recipes, "recipe_id", max_tags, n
    )
    return lookup_join(preferences, top_matches, "wish").select(
        "customer_id", "position", "recipe_id", "matched_count"
    )


def tag_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer and recipe counts per tag to find gaps in the recipe catalog."""
    customer_tags = read_tag_sets(spark, data_dir).select(explode("tags").alias("tag"))
    recipe_tags = tagged_recipes(read_table(spark, data_dir, "recipe"))
    demand = customer_tags.groupBy("tag").agg(count("*").alias("customer_count"))
    supply = recipe_tags.groupBy("tag").agg(count("*").alias("recipe_count"))
    counts = demand.join(supply, "tag", "full").fillna(0)
    return counts.withColumn(
        "customers_per_recipe", try_divide("customer_count", "recipe_count")
    )


def tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and Jaccard similarity for each pair of co-occurring preference tags.

    Pairs are generated per tag set and partially aggregated before the shuffle, so the tag catalog size bounds
    both the work per set and the shuffle size. Self-pairs provide each tag's customer count.
    """
    tag_sets = materialize(
        read_tag_sets(spark, data_dir)
        .groupBy("tags")
        .agg(count("*").alias("customers"))
    )
    total_customers = tag_sets.agg(F.sum("customers")).scalar()
    pairs = (
        tag_sets.select("*", posexplode("tags").alias("index", "tag_a"))
        .withColumn("tag_b", explode(F.slice("tags", col("index") + 1, size("tags"))))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("customers").alias("both_count"))
    )
    n_both = col("both_count").cast("double")
    n_a = col("a").cast("double")
    n_b = col("b")
    return (
        pairs.withColumns(
            {
                side: F.max("both_count").over(Window.partitionBy(f"tag_{side}"))
                for side in "ab"
            }
        )
        .filter(col("tag_a") < col("tag_b"))
        .withColumns(
            {
                "lift": n_both * total_customers / (n_a * n_b),
                "jaccard": n_both / (n_a + n_b - n_both),
            }
        )
        .drop("a", "b")
    )


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, one_in: int = 500, min_customers: int = 10
) -> DataFrame:
    """Find frequent itemsets of preference tags as candidates for themed boxes.

    Minimum support is ``1 / one_in`` of the customers with a tag set, or ``min_customers`` if that is larger.
    """
    tag_sets = materialize(read_tag_sets(spark, data_dir).select("tags"))
    min_support = max(-(-tag_sets.count() // one_in), min_customers)
    frequent_itemsets = count_subsets(
        tag_sets, lambda counts: counts.filter(col("holders") >= min_support)
    )
    release(tag_sets)
    return frequent_itemsets.select(
        array_join("subset", "|").alias("tag_set"),
        size("subset").alias("set_size"),
        col("holders").alias("customer_count"),
    )
