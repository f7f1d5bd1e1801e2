"""Email campaign jobs: audience selection, recipe recommendations and control group assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    floor,
    get,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from larder.functions.numbers import rounded_ratio, seeded_uniform, integer_divide
from larder.functions.text import empty_to_null
from larder.operators.events import recipe_views
from larder.operators.graph import connected_components, edges_by_shared_key
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.places import address_towns, geocode
from larder.operators.ranking import first_per_group, with_running_total
from larder.operators.reshape import create_small_df
from larder.operators.tag_sets import greedy_cover
from larder.operators.tags import clean_tag, first_answers, tagged_recipes
from larder.plans.event_log import read_log
from larder.plans.geocoding import city_dedup
from larder.plans.preferences import read_tag_sets, recipe_per_tag
from larder.session import run_concurrently
from larder.sources.scratch import materialize
from larder.sources.tables import read_table

# Number of range buckets used to rank each stratum's random values in parallel.
DRAW_BANDS = 4096
MENU_SCHEMA = "pick int, recipe_id string, recipe_name string, customers_gained bigint, customers_left bigint"


def _count_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the address-to-place ``matches`` for each customer id in a known town."""
    towns = address_towns(read_table(spark, data_dir, "customer_address"))
    return (
        geocode(towns, city_dedup(spark, data_dir))
        .groupBy("customer_id")
        .agg(count("*").alias("matches"))
    )


def _build_audience(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Return eligible customers who answered the survey, with ``preference1`` to ``preference<n>``.

    A customer's answers count once per address-to-place match. This fan-out is never materialized:
    with ``m`` matches, entry ``i`` of the expanded list is entry ``i // m`` of the original list.
    """
    answers = read_table(spark, data_dir, "customer_survey")
    tags = read_table(spark, data_dir, "recipe_tags")
    ranked = sort_array(collect_list(struct("rank_tag", "tag_customer")))
    customer_tags = (
        first_answers(answers, tags, n)
        .groupBy("customer_id")
        .agg(ranked["tag_customer"].alias("tags"))
    )
    customers = read_table(spark, data_dir, "customer_data")
    preferences = [
        get("tags", integer_divide(lit(index), col("matches")).cast("int")).alias(
            f"preference{index + 1}"
        )
        for index in range(n)
    ]
    audience = customer_tags.join(
        _count_place_matches(spark, data_dir), "customer_id"
    ).join(customers, "customer_id")
    return audience.select(*customers.columns, *preferences)


def recipe_recommendation(
    spark: SparkSession, data_dir: str, n: int = 3, by_email: bool = True
) -> DataFrame:
    """Build the campaign table: each eligible customer's first ``n`` preferences and a recipe for the first one."""
    per_tag = recipe_per_tag(spark, data_dir).withColumnRenamed("tag", "preference1")
    audience, suggestions = run_concurrently(
        spark,
        [
            lambda: _build_audience(spark, data_dir, n),
            lambda: materialize_lookup(per_tag),
        ],
    )
    campaign = lookup_join(audience, suggestions, "preference1", "left")
    campaign = campaign.select(*audience.columns, "suggested_recipe")
    return (
        campaign.orderBy(asc_nulls_last("email"), "customer_id")
        if by_email
        else campaign
    )


def popular_recipe_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each eligible customer the most viewed recipe that matches any of their active tags.

    That recipe must be the most viewed for at least one tag, so the join needs only one recipe per tag.
    """
    views = (
        recipe_views(read_log(spark, data_dir))
        .groupBy("recipe_id")
        .agg(count("*").alias("views"))
    )
    recipes = (
        read_table(spark, data_dir, "recipe")
        .join(views, "recipe_id", "left")
        .fillna({"views": 0})
    )
    by_popularity = [desc_nulls_last("views"), "recipe_id"]
    top_recipes = first_per_group(
        tagged_recipes(recipes).drop("recipe_name"), ["tag"], by_popularity
    )

    customer_tags = (
        read_tag_sets(spark, data_dir, known_only=True)
        .join(_count_place_matches(spark, data_dir), "customer_id", "left_semi")
        .select("customer_id", explode("tags").alias("tag"))
    )
    best = first_per_group(
        lookup_join(customer_tags, top_recipes, "tag", "left"),
        ["customer_id"],
        [*by_popularity, "tag"],
    )
    matched_tag = when(col("recipe_id").isNotNull(), col("tag")).alias("matched_tag")
    return best.select("customer_id", "recipe_id", matched_tag, "views")


def campaign_control_group(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly split the campaign audience into send and control arms, stratified by first preference.

    The control arm gets exactly ``1 / one_in`` of each stratum, rounded to a whole number of customers.
    """
    audience = materialize(
        _build_audience(spark, data_dir, 1).select("customer_id", "preference1")
    )
    randomized = audience.withColumn("draw", seeded_uniform(seed, "customer_id"))
    bucket = floor(col("draw") * DRAW_BANDS)
    ranked = with_running_total(
        randomized, ["preference1"], bucket, ["draw", "customer_id"], lit(1)
    )
    is_control = col("running_total") <= rounded_ratio(col("group_total"), lit(one_in))
    return ranked.select(
        *audience.columns, when(is_control, "control").otherwise("send").alias("arm")
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every account to a group of accounts that belong to the same person.

    Accounts are linked by matching email, or by matching name and town. Links are transitive.
    """

    def normalize(column: str) -> Column:
        return empty_to_null(lower(trim(column))).alias(column)

    accounts = read_table(spark, data_dir, "customer_data")
    addresses = read_table(spark, data_dir, "customer_address")
    towns = addresses.select(
        "customer_id", normalize("customer_city"), normalize("customer_state")
    ).distinct()
    by_name_and_town = (
        accounts.select("customer_id", normalize("first_name"), normalize("last_name"))
        .join(towns, "customer_id")
        .dropna()
        .select(
            "customer_id",
            array("first_name", "last_name", "customer_city", "customer_state"),
        )
    )
    by_email = accounts.filter(col("email").contains("@")).select(
        "customer_id", array(normalize("email"))
    )
    match_keys = materialize(
        by_name_and_town.union(by_email).toDF("customer_id", "identity")
    )

    edges = edges_by_shared_key(match_keys, "customer_id", "identity")
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    account_groups = accounts.join(components, "customer_id", "left").select(
        "customer_id", coalesce("group_id", "customer_id").alias("group_id")
    )
    with_sizes = lookup_join(account_groups, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("customer_id", "group_id", "group_size")


def campaign_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the campaign to one row per person, keeping the lowest customer id whose email contains ``@``."""
    recipients = recipe_recommendation(spark, data_dir, by_email=False).filter(
        col("email").contains("@")
    )
    with_groups = recipients.join(
        duplicate_customer_groups(spark, data_dir), "customer_id"
    )
    return first_per_group(with_groups, ["group_id"], ["customer_id"])


def campaign_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short menu that covers every first preference with a matching recipe, ordered by customers gained.

    Only the customer count per tag is collected to the driver, so its size is bounded by the tag catalogue.
    """
    demand = dict(
        _build_audience(spark, data_dir, 1).groupBy("preference1").count().collect()
    )
    uncovered_count = sum(demand.values())
    demand.pop(None, None)
    named = read_table(spark, data_dir, "recipe").dropna(subset="recipe_name")
    recipes = named.select(
        struct("recipe_id", "recipe_name"),
        transform("tag_list", lambda tag: clean_tag(tag)),
    )
    menu = []
    for rank, (recipe, gain) in enumerate(
        greedy_cover(recipes.toDF("id", "tags"), demand), 1
    ):
        uncovered_count -= gain
        menu.append((rank, *recipe, gain, uncovered_count))
    return create_small_df(spark, MENU_SCHEMA, menu)
