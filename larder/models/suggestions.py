"""Tag and item recommendations based on a customer's or session's existing interactions."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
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
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.operators.events import viewed_recipes
from larder.operators.lookups import lookup_join
from larder.operators.ranking import first_per_group, top_per_group, with_running_total
from larder.operators.reshape import repartition_for_fan_out, union_by_name
from larder.plans.event_log import read_log
from larder.plans.preferences import read_tag_sets
from larder.session import get_shuffle_partition_count
from larder.sources.scratch import materialize, release
from larder.sources.tables import read_table

# The tag co-occurrence matrix is held in memory, so exceeding this limit raises an error.
MAX_TAGS = 2_000
# Pseudo-count added to each tag's frequency to damp spurious co-occurrences of rare tags.
SHRINKAGE = 20
# Maximum contribution of popularity to a score. It breaks ties and backfills short recommendation lists.
POPULARITY_WEIGHT = 1e-6
# Weight of the popularity prior relative to a component's learned weights, so no item has zero probability.
SMOOTHING = 0.3
_EVERYONE = 0
# Groups whose recommendations fall within this many top ranks are processed as a single row. Up to rank 1000, one
# rank step within a component outweighs the entire popularity contribution.
_SHORT_LIST = 512
_PAIRS_PER_TASK = 1 << 18
_ITEMS_PER_PART = 4096
_EVIDENCE_UNITS = 100_000
_RANKS_PER_TASK = 4096
_RANK_BANDS = 256
# Sum as decimals so that ranks do not depend on aggregation order.
_EXACT = "decimal(28,18)"


def suggest_tags(tag_sets: DataFrame, n: int) -> DataFrame:
    """Recommend ``n`` tags per ``customer_id`` that are not in their ``tags``, with ``position`` and ``score``.

    A candidate is scored by summing its conditional probability given each of the customer's existing tags.
    """
    tag_sets = materialize(tag_sets)
    pairs = tag_sets.select(explode("tags").alias("tag"), "tags").withColumn(
        "partner", explode("tags")
    )
    counts = (
        pairs.groupBy("tag", "partner")
        .count()
        .limit(MAX_TAGS**2 + 1)
        .toArrow()
        .to_pandas()
    )
    tag_index = pd.Index(sorted(set(counts["tag"])), dtype=object)
    if len(tag_index) > MAX_TAGS or len(counts) > MAX_TAGS**2:
        raise ValueError(f"There are more than {MAX_TAGS} active tags")
    cooccurrence = np.zeros((len(tag_index), len(tag_index)))
    cooccurrence[
        tag_index.get_indexer(counts["tag"]), tag_index.get_indexer(counts["partner"])
    ] = counts["count"]
    support = cooccurrence.diagonal()
    confidence = cooccurrence / (support[:, None] + SHRINKAGE)
    popularity = POPULARITY_WEIGHT * support / support.sum()

    def recommend_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for customer_id, tags in zip(batch["customer_id"], batch["tags"]):
                existing_indices = tag_index.searchsorted(tags)
                scores = confidence[existing_indices].sum(axis=0) + popularity
                scores[existing_indices] = -1
                top_indices = np.argsort(-scores, kind="stable")[
                    : min(n, len(tag_index) - len(existing_indices))
                ]
                rows += [
                    (customer_id, rank, tag_index[idx], scores[idx])
                    for rank, idx in enumerate(top_indices, 1)
                ]
            if rows:
                yield pd.DataFrame(rows)

    schema = "customer_id long, position int, tag string, score double"
    return repartition_for_fan_out(tag_sets, "customer_id").mapInPandas(
        recommend_batches, schema
    )


def suggest_items(members: DataFrame, n: int, tastes: int) -> DataFrame:
    """Recommend ``n`` unseen items per ``group``, with ``position`` and ``score``.

    The model is a mixture of ``tastes`` components, each a distribution over all items. Each component is seeded
    with one of the most popular items and the groups that contain it. The remaining groups are assigned to their
    most likely component, and the components are re-estimated from all groups. Each group is then recommended the
    top items of the component that maximizes the likelihood of its items. No item pairs are generated, so the cost
    is linear in the input size. Input (``group``, ``item``) pairs must be distinct.
    """
    # Replace names with surrogate keys, as names would dominate every shuffle. Item keys preserve the sort order.
    named_pairs = materialize(
        members.select(col("group").alias("group_name"), col("item").alias("item_name"))
    )
    row_id = monotonically_increasing_id()
    sizes = materialize(
        named_pairs.groupBy("group_name")
        .agg(count("*").alias("size"))
        .withColumn("group", row_id)
    )
    item_counts = named_pairs.groupBy("item_name").agg(count("*").alias("holders"))
    popularity = materialize(
        item_counts.orderBy("item_name").withColumn("item", row_id)
    )
    members = materialize(
        named_pairs.join(sizes, "group_name")
        .join(popularity, "item_name")
        .select("group", "item")
    )
    release(named_pairs)

    weights = fit_mixture_model(members, sizes, popularity, tastes, "item_name")
    assignments = materialize(
        _assign_components(members, sizes, popularity, weights, tastes)
    )
    max_rank = (sizes.agg(F.max("size")).first()[0] or 0) + n
    ranked = materialize(_rank_top_items(weights, popularity, max_rank))
    is_small = col("size") + n <= _SHORT_LIST
    recs = _recommend_from_shortlists(
        members,
        assignments.where(is_small).join(sizes.drop("size"), "group"),
        ranked,
        n,
        tastes,
    )
    if max_rank > _SHORT_LIST:
        large_group_recs = _recommend_by_votes(
            members, assignments.where(~is_small), ranked, n
        )
        recs = recs.union(
            large_group_recs.join(sizes, "group")
            .join(popularity, "item")
            .select(*recs.columns)
        )
    return recs.toDF("group", "position", "item", "score")


def fit_mixture_model(
    members: DataFrame,
    sizes: DataFrame,
    popularity: DataFrame,
    tastes: int,
    name: str = "item",
) -> DataFrame:
    """Estimate the ``weight`` of each ``item`` per component (``taste``). Each group-item pair adds 1 in total.

    A group that shares no item with any initial component is assigned by hashing its most popular item, using the
    column of ``popularity`` given by ``name``.
    """
    popularity_order = [desc("holders"), asc("item")]
    component_id = row_number().over(Window.orderBy(*popularity_order)).alias("taste")
    seeds = broadcast(
        popularity.orderBy(*popularity_order).limit(tastes).select("item", component_id)
    )
    seeded = materialize(
        members.join(seeds, "item")
        .groupBy("group")
        .agg(collect_list("taste").alias("tastes"))
    )
    initial_weights = materialize(_compute_component_weights(members, seeded))

    unseeded = materialize(members.join(seeded, "group", "left_anti"))
    fallback_component = (pmod(F.hash(name), lit(tastes)) + 1).alias("by_hash")
    most_popular_item = F.min(struct(-col("holders"), "item", "by_hash"))
    unseeded_assignments = (
        unseeded.join(popularity.select("item", "holders", fallback_component), "item")
        .groupBy("group")
        .agg(most_popular_item["by_hash"].alias("by_hash"))
        .join(
            _assign_components(unseeded, sizes, popularity, initial_weights, tastes),
            "group",
            "left",
        )
        .select("group", array(coalesce("taste", "by_hash")).alias("tastes"))
    )
    return materialize(
        _compute_component_weights(
            members, union_by_name([seeded, unseeded_assignments])
        )
    )


def _compute_component_weights(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the ``weight`` per ``item`` and ``taste``, splitting each group evenly across its ``tastes``."""
    return (
        lookup_join(members, assignments, "group")
        .select(
            "item",
            explode("tastes").alias("taste"),
            (1 / F.size("tastes")).cast(_EXACT).alias("share"),
        )
        .groupBy("item", "taste")
        .agg(F.sum("share").cast("double").alias("weight"))
    )


def _assign_components(
    members: DataFrame,
    sizes: DataFrame,
    popularity: DataFrame,
    weights: DataFrame,
    tastes: int,
) -> DataFrame:
    """Return the naive Bayes component (``taste``) and the ``size`` of each group with an item in any component.

    An item's evidence for all components is packed into one row, and a task that sees a complete group emits only
    its best component. Large groups are split into parts and aggregated in two stages.
    """
    smoothing = SMOOTHING / tastes
    evidence = (
        log1p(col("weight") / (smoothing * col("holders"))).cast("decimal(8,5)")
        * _EVIDENCE_UNITS
    )
    pair_count = sizes.agg(F.sum("size")).first()[0] or 0
    masses = weights.groupBy("taste").agg(
        F.round(log(F.sum("weight") + smoothing * pair_count), 5)
    )
    log_masses = np.zeros(tastes + 1)
    for component_id, log_mass in masses.collect():
        log_masses[component_id] = log_mass
    item_evidence = materialize(
        weights.join(popularity, "item")
        .groupBy("item")
        .agg(
            sort_array(
                collect_list(struct("taste", evidence.cast("int").alias("evidence")))
            ).alias("signs")
        )
        .select("item", "signs.taste", "signs.evidence")
    )

    def aggregate_evidence(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_codes = (
                batch["group"].dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            _, first_indices, row_counts = np.unique(
                group_codes, return_index=True, return_counts=True
            )
            size = batch["size"].to_numpy()[first_indices]
            shape = (len(first_indices), tastes + 1)
            repeated_codes = np.repeat(
                group_codes, batch["taste"].value_lengths().fill_null(0).to_numpy()
            )
            flat_indices = (
                repeated_codes * shape[1] + batch["taste"].flatten().to_numpy()
            )
            totals = np.bincount(
                flat_indices, batch["evidence"].flatten().to_numpy(), np.prod(shape)
            ).reshape(shape)
            has_evidence = (
                np.bincount(flat_indices, minlength=np.prod(shape)).reshape(shape) > 0
            )
            scores = np.where(
                has_evidence,
                totals / _EVIDENCE_UNITS - size[:, None] * log_masses,
                -np.inf,
            )
            is_candidate = (row_counts < size)[:, None] | (
                scores == scores.max(axis=1, keepdims=True)
            )
            rows, cols = np.nonzero(has_evidence & is_candidate)
            group_columns = {
                name: batch[name].take(first_indices[rows])
                for name in ("group", "size")
            }
            sums = {
                "taste": cols.astype(np.int32),
                "log_mass": log_masses[cols],
                "evidence": totals[rows, cols] * 1.0,
            }
            yield pa.record_batch(group_columns | sums)

    num_partitions = max(
        get_shuffle_partition_count(members.sparkSession), pair_count // _PAIRS_PER_TASK
    )
    salt = pmod(xxhash64("item"), ceil(col("size") / _ITEMS_PER_PART))
    schema = f"group {dict(members.dtypes)['group']}, size long, taste int, log_mass double, evidence double"
    scored = (
        members.join(sizes.select("group", "size"), "group")
        .join(item_evidence, "item", "left")
        .select("group", "size", "taste", "evidence", salt.alias("part"))
        .repartition(num_partitions, "group", "part")
        .sortWithinPartitions("group")
        .mapInArrow(aggregate_evidence, schema)
        .groupBy("group", "size", "taste", "log_mass")
        .agg(F.sum("evidence").alias("evidence"))
    )
    likelihood_order = [
        expr(f"evidence / {_EVIDENCE_UNITS} - size * log_mass").desc(),
        "taste",
    ]
    return first_per_group(scored, ["group"], likelihood_order).select(
        "group", "size", "taste"
    )


def _rank_top_items(
    weights: DataFrame, popularity: DataFrame, max_rank: int
) -> DataFrame:
    """Return the ``rank``, ``vote`` and name of the top ``max_rank`` items, per component and overall."""
    items = popularity.select(
        "item", "holders", pmod(xxhash64("item_name"), lit(_RANK_BANDS)).alias("lot")
    )
    overall = items.withColumnRenamed("holders", "weight").withColumn(
        "taste", lit(_EVERYONE)
    )
    rankings = union_by_name([weights.join(items.drop("holders"), "item"), overall])
    vote_weight = when(col("taste") == _EVERYONE, POPULARITY_WEIGHT).otherwise(1.0)
    return (
        with_running_total(
            rankings, ["taste"], struct(-col("weight"), "lot"), ["item"], lit(1)
        )
        .withColumnRenamed("running_total", "rank")
        .where(col("rank") <= max_rank)
        .join(popularity, "item")
        .select(
            "taste",
            "item",
            "item_name",
            "rank",
            (vote_weight / col("rank")).cast(_EXACT).alias("vote"),
        )
    )


def _recommend_from_shortlists(
    members: DataFrame, assignments: DataFrame, ranked: DataFrame, n: int, tastes: int
) -> DataFrame:
    """Recommend the top ``n`` unseen items of each small group's component, backfilled with popular items."""
    top_items = ranked.where(col("rank") <= _SHORT_LIST)
    is_overall = col("taste") == _EVERYONE
    overall = top_items.where(is_overall).withColumnsRenamed(
        {"rank": "overall_rank", "vote": "overall_vote"}
    )
    overall_per_component = overall.withColumn(
        "taste", explode(sequence(lit(1), lit(tastes)))
    )
    candidates = materialize(
        top_items.where(~is_overall)
        .join(overall_per_component, ["taste", "item", "item_name"], "full")
        .withColumn("place", coalesce("rank", col("overall_rank") + _SHORT_LIST))
        .withColumn(
            "both_votes",
            (zeroifnull("vote") + zeroifnull("overall_vote")).cast("double"),
        )
        .withColumn("vote", col("vote").cast("double"))
    )
    shortlists = candidates.groupBy("taste").agg(
        sort_array(collect_list(struct("place", "item")))["item"].alias("items")
    )
    seen = (
        members.join(assignments, "group")
        .groupBy(*assignments.columns)
        .agg(collect_list("item").alias("held"))
    )
    max_rank = col("size").cast("int") + n
    unseen = F.slice(array_except(F.slice("items", 1, max_rank), "held"), 1, n)
    score = when(col("overall_rank") <= max_rank, col("both_votes")).otherwise(
        col("vote")
    )
    return (
        seen.join(broadcast(shortlists), "taste")
        .select(
            "group_name", "size", "taste", posexplode(unseen).alias("index", "item")
        )
        .join(broadcast(candidates), ["taste", "item"])
        .select(
            "group_name",
            (col("index") + 1).alias("position"),
            "item_name",
            score.alias("score"),
        )
    )


def _recommend_by_votes(
    members: DataFrame, assignments: DataFrame, ranked: DataFrame, n: int
) -> DataFrame:
    """Recommend the top ``n`` unseen items by combined component and popularity votes, for groups of any size."""
    group_components = union_by_name(
        [assignments, assignments.withColumn("taste", lit(_EVERYONE))]
    )
    seen = members.join(assignments, "group", "left_semi").withColumn("held", lit(True))
    scores = (
        union_by_name(
            [_get_candidate_votes(group_components, ranked.drop("item_name"), n), seen]
        )
        .groupBy("group", "item")
        .agg(F.sum("vote").alias("score"), count("held").alias("held"))
        .where(col("held") == 0)
    )
    recs = top_per_group(scores, ["group"], [desc("score"), "item"], n)
    return recs.select("group", "position", "item", col("score").cast("double"))


def _get_candidate_votes(
    group_components: DataFrame, ranked: DataFrame, n: int
) -> DataFrame:
    """Return votes for each component's top ``size + n`` items, which include the group's top ``n`` unseen items."""
    max_rank = col("size") + n
    chunks = group_components.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_TASK)))
    )
    rank = explode(
        sequence("first", least(max_rank, col("first") + _RANKS_PER_TASK - 1))
    )
    candidate_ranks = repartition_for_fan_out(chunks, "group", "first").select(
        "group", "taste", rank.alias("rank")
    )
    return lookup_join(candidate_ranks, ranked, ["taste", "rank"]).select(
        "group", "item", "vote"
    )


def preference_suggestions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Recommend ``n`` additional tags per customer, based on all customers' preferences."""
    return suggest_tags(read_tag_sets(spark, data_dir, known_only=True), n)


def session_recipe_suggestions(
    spark: SparkSession, data_dir: str, n: int = 5, tastes: int = 64
) -> DataFrame:
    """Recommend ``n`` unseen recipes per session from the mixture component that best fits its views."""
    viewed = viewed_recipes(
        read_log(spark, data_dir), read_table(spark, data_dir, "recipe")
    )
    return suggest_items(viewed.toDF("group", "item"), n, tastes).toDF(
        "session_id", "position", "recipe_id", "score"
    )
