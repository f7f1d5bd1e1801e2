"""Recipe engagement, similarity and search coverage reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    try_variant_get,
    unhex,
    when,
    zeroifnull,
)

from larder.functions.clock import (
    MICROS_PER_SECOND,
    to_calendar_date,
    micros_between,
    truncate_to_week,
)
from larder.functions.payload import may_contain_any
from larder.operators.cooccurrence import top_cooccurring_items
from larder.operators.events import (
    EVENT_COLUMNS,
    SAVE,
    SEARCH,
    VIEW,
    events_with_terms,
    filter_orderable_events,
    is_type,
    parse_log,
    recipe_views,
    viewed_recipes,
)
from larder.operators.flatten import flatten_json
from larder.operators.graph import page_rank
from larder.operators.ranking import exact_median, top_per_group
from larder.operators.reach import sessions_by_tag
from larder.operators.reshape import repartition_for_fan_out
from larder.operators.sequences import VISIT_GAP_SECONDS, with_next_event
from larder.operators.similar_sets import find_similar_sets
from larder.operators.subsets import count_supersets
from larder.operators.tags import clean_tag, tagged_recipes, with_tag_set
from larder.plans.event_log import clean_events, read_bursts, read_log
from larder.sources.scratch import materialize
from larder.sources.tables import read_table


def recipe_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, distinct viewing sessions, saves and median dwell time per recipe."""
    gap_micros = micros_between("event_timestamp", "next.event_timestamp")
    dwell_micros = when(
        is_type(VIEW) & (gap_micros < VISIT_GAP_SECONDS * MICROS_PER_SECOND), gap_micros
    )
    interactions = materialize(
        with_next_event(
            filter_orderable_events(clean_events(spark, data_dir)),
            read_bursts(spark, data_dir),
            "event_timestamp",
        )
        .filter(col("event_type").isin(VIEW, SAVE) & col("recipe_id").isNotNull())
        .select(
            "recipe_id",
            when(is_type(VIEW), col("session_id")).alias("viewer"),
            dwell_micros.alias("dwell"),
        )
    )
    counts = interactions.groupBy("recipe_id").agg(
        count("viewer").alias("views"),
        count_distinct("viewer").alias("sessions"),
        count_if(col("viewer").isNull()).alias("saves"),
    )
    medians = exact_median(
        interactions.dropna(subset="dwell"),
        ["recipe_id"],
        "dwell",
        5 * MICROS_PER_SECOND,
    )
    return (
        read_table(spark, data_dir, "recipe")
        .join(counts, "recipe_id", "left")
        .fillna(0)
        .join(medians, "recipe_id", "left")
        .select(
            *counts.columns,
            (col("median") / MICROS_PER_SECOND).alias("median_dwell_seconds")
        )
    )


def recipe_coviews(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each recipe, return the ``n`` other recipes most often viewed in the same session."""
    session_recipes = viewed_recipes(
        read_log(spark, data_dir), read_table(spark, data_dir, "recipe")
    )
    coviews = top_cooccurring_items(
        materialize(session_recipes.toDF("group", "item")), n
    )
    return coviews.toDF("recipe_id", "position", "other_recipe_id", "shared_sessions")


def trending_recipes(
    spark: SparkSession, data_dir: str, window_days: int = 7, n: int = 10
) -> DataFrame:
    """Return each day's top ``n`` recipes by increase in views, trailing ``window_days`` vs. the previous window."""
    views = recipe_views(
        read_log(spark, data_dir).filter(col("event_timestamp").isNotNull())
    )
    daily_views = materialize(
        views.groupBy(
            to_calendar_date("event_timestamp").alias("viewed_on"), "recipe_id"
        ).count()
    )
    is_recent = col("age") < window_days
    trending = (
        repartition_for_fan_out(daily_views, "recipe_id")
        .withColumn("age", explode(lit(list(range(2 * window_days)))))
        .withColumn("event_day", date_add("viewed_on", "age"))
        .join(
            daily_views.select(col("viewed_on").alias("event_day")).distinct(),
            "event_day",
            "left_semi",
        )
        .groupBy("event_day", "recipe_id")
        .agg(
            F.sum(when(is_recent, col("count")).otherwise(0)).alias("recent_views"),
            F.sum(when(is_recent, 0).otherwise(col("count"))).alias("earlier_views"),
        )
        .withColumn("rise", col("recent_views") - col("earlier_views"))
        .filter(col("rise") > 0)
    )
    top_recipes = top_per_group(trending, ["event_day"], [desc("rise"), "recipe_id"], n)
    return top_recipes.select(
        "event_day", "position", "recipe_id", "recent_views", "earlier_views"
    )


def weekly_tag_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recipe views, distinct viewing sessions and share of weekly views per week and tag."""
    views = recipe_views(
        read_log(spark, data_dir).filter(col("event_timestamp").isNotNull())
    )
    views = materialize(
        views.select(
            truncate_to_week("event_timestamp").alias("week_start"),
            "session_id",
            "recipe_id",
        )
    )
    recipes = materialize(
        with_tag_set(read_table(spark, data_dir, "recipe")).select("recipe_id", "tags")
    )
    return (
        views.groupBy("week_start", "recipe_id")
        .count()
        .join(recipes, "recipe_id")
        # Append a null tag to every recipe so the same aggregation also produces the weekly total.
        .withColumn(
            "tag", explode_outer(array_append("tags", lit(None).cast("string")))
        )
        .groupBy("week_start", "tag")
        .agg(F.sum("count").alias("views"))
        .withColumn(
            "view_share",
            col("views") / F.max("views").over(Window.partitionBy("week_start")),
        )
        .filter(col("tag").isNotNull())
        .join(
            sessions_by_tag(views, recipes, "week_start"), ["week_start", "tag"], "left"
        )
        .select(
            "week_start",
            "tag",
            "views",
            zeroifnull("sessions").alias("sessions"),
            "view_share",
        )
    )


def recipe_view_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each recipe's PageRank on the weighted graph of transitions between consecutive recipe views."""
    recipes = read_table(spark, data_dir, "recipe")
    views = recipe_views(filter_orderable_events(read_log(spark, data_dir))).join(
        recipes, "recipe_id", "left_semi"
    )
    edges = (
        with_next_event(views, read_bursts(spark, data_dir), "recipe_id")
        .filter(col("recipe_id") != col("next.recipe_id"))
        .groupBy(
            col("recipe_id").alias("source"), col("next.recipe_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    nodes = recipes.select(col("recipe_id").alias("node"))
    return page_rank(nodes, edges, iterations, damping).toDF("recipe_id", "score")


def similar_recipes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, num_orderings: int = 32
) -> DataFrame:
    """Find a substitute for each recipe, if any, with a tag-set Jaccard similarity of at least ``threshold``."""
    recipes = with_tag_set(read_table(spark, data_dir, "recipe")).withColumnRenamed(
        "recipe_id", "id"
    )
    return find_similar_sets(recipes, threshold, num_orderings).toDF(
        "recipe_id", "similar_recipe_id", "similarity"
    )


def search_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, count recipes with all its words in their name or tags, and words found in no recipe."""
    log = filter_orderable_events(read_log(spark, data_dir)).filter(
        may_contain_any("event_details", ["search_term"])
    )
    searches = (
        events_with_terms(log)
        .dropna(subset="term")
        .groupBy("term")
        .agg(count("*").alias("searches"))
    )
    # Use a hash as a surrogate key to avoid copying the full term once per word.
    terms = materialize(searches).withColumn("id", unhex(sha2("term", 256)))
    recipes = read_table(spark, data_dir, "recipe").select(
        _distinct_words(concat_ws(" ", "recipe_name", "tag_list"))
    )
    counts = count_supersets(
        terms.select("id", _distinct_words(col("term")).alias("subset")), recipes
    )
    return (
        terms.join(counts.toDF("id", "matching_recipes", "unknown_words"), "id", "left")
        .drop("id")
        .fillna(0)
    )


def search_filter_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, sessions and matching recipes for each tag in the search events' ``filters`` arrays.

    Only string elements are used, normalized like recipe tags. Duplicate events and repeated tags are
    deduplicated, so each search counts once per tag.
    """
    log = parse_log(
        read_log(spark, data_dir).filter(may_contain_any("event_details", ["filters"]))
    )
    filters = try_variant_get("payload", "$.filters", "variant").alias("filters")
    elements = flatten_json(
        log.filter(is_type(SEARCH)).select(*EVENT_COLUMNS, filters),
        "filters",
        recursive=False,
    )
    demand = (
        elements.filter("index IS NOT NULL AND json_type = 'string'")
        .select(*EVENT_COLUMNS, clean_tag("value").alias("tag"))
        .filter(col("tag") != "")
        .distinct()
        .groupBy("tag")
        .agg(
            count("*").alias("searches"), count_distinct("session_id").alias("sessions")
        )
    )
    supply = (
        tagged_recipes(read_table(spark, data_dir, "recipe"))
        .groupBy("tag")
        .agg(count("*").alias("recipes"))
    )
    return demand.join(supply, "tag", "left").fillna({"recipes": 0})


def _distinct_words(text: Column) -> Column:
    """Tokenize lowercased text into a sorted array of distinct words (runs of Unicode letters, marks and numbers)."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    )
