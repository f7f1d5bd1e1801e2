"""Recipe embeddings, in which recipes are similar if they share tags or are viewed in the same sessions."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    posexplode,
    sqrt,
    struct,
)

from larder.operators.events import viewed_recipes
from larder.operators.reshape import repartition_for_fan_out, union_by_name
from larder.operators.tags import tagged_recipes
from larder.plans.event_log import read_log
from larder.session import configure_worker_imports
from larder.sources.scratch import materialize, release
from larder.sources.tables import read_table

# Smoothing added to every degree, so that a small isolated group of recipes does not dominate a dimension.
DEGREE_PRIOR = 5
# A hub is a context with more items than this. The threshold rises with the edge count to keep hubs below MAX_HUBS.
HUB_ITEMS = 256
MAX_HUBS = 1 << 16
LINKS_PER_BLOCK = 1 << 20
_VECTORS_PER_BATCH = 1 << 14


def recipe_embeddings(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 32,
    iterations: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length embedding for each recipe, for similarity search by dot product.

    A recipe that shares neither a tag nor a session with another gets the zero vector.
    """
    recipes_df = read_table(spark, data_dir, "recipe")
    tags_df = tagged_recipes(recipes_df).select("recipe_id", lit("tag"), "tag")
    sessions_df = viewed_recipes(read_log(spark, data_dir), recipes_df).select(
        "recipe_id", lit("session"), "session_id"
    )
    edges_df = union_by_name(
        df.toDF("item", "kind", "context") for df in (tags_df, sessions_df)
    )
    embeddings_df = embed_items(edges_df, dimensions, iterations, seed).toDF(
        "recipe_id", "embedding"
    )
    embedding = coalesce("embedding", array_repeat(lit(0.0), dimensions)).alias(
        "embedding"
    )
    return recipes_df.join(embeddings_df, "recipe_id", "left").select(
        "recipe_id", embedding
    )


def embed_items(
    edges_df: DataFrame, dimensions: int, iterations: int, seed: int
) -> DataFrame:
    """Compute unit-length embeddings from distinct edges between an ``item`` and a ``context`` of a given ``kind``.

    The embeddings approximately span the leading singular vectors of the degree-normalised item-context matrix.
    They are computed by randomised subspace iteration: context vectors are initialised randomly, then item and
    context vectors are alternately updated as weighted sums of each other.

    To avoid shuffling one vector per edge, hub vectors are aggregated from partial sums and broadcast. The remaining
    contexts are hash-partitioned into blocks, and an item's vector is shuffled once to and once from each block that
    references it.
    """
    spark = edges_df.sparkSession
    configure_worker_imports(spark)
    weighted_df, item_names_df = _normalize(edges_df)
    hub_edges_df, non_hub_edges_df = (
        weighted_df.where(condition).drop("is_hub")
        for condition in ("is_hub", "NOT is_hub")
    )
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(non_hub_edges_df.count() / LINKS_PER_BLOCK),
    )
    block_edges_df = non_hub_edges_df.withColumn(
        "block", pmod("context", lit(num_blocks)).cast("int")
    )
    routing_df = materialize(block_edges_df.select("item", "block").distinct())

    axis_cols = [f"axis{index}" for index in range(dimensions)]
    weighted_sums = [expr(f"sum(weight * {axis})") for axis in axis_cols]
    random_init_exprs = [
        f"xxhash64(context, {int(seed)}, '{axis}') / 9e18 AS {axis}"
        for axis in axis_cols
    ]
    unpack_exprs = [
        f"coalesce(vector[{index}], hub[{index}]) AS {axis}"
        for index, axis in enumerate(axis_cols)
    ]

    items_df = (
        weighted_df.hint("rebalance", "item")
        .selectExpr("*", *random_init_exprs)
        .groupBy("item")
        .agg(*weighted_sums)
        .toDF("item", *axis_cols)
    )
    for iteration in range(iterations):
        # Both consumers of items_df reuse its shuffle, but the plan doubles each iteration, so truncate the lineage.
        if iteration and iteration % 2 == 0:
            items_df = materialize(items_df)
        hubs_df = (
            items_df.join(hub_edges_df, "item")
            .groupBy("context")
            .agg(array(*weighted_sums).alias("hub"))
        )
        routed_df = items_df.join(routing_df, "item").select(
            "item", "block", array(*axis_cols).alias("vector")
        )
        partitioned_df = union_by_name([block_edges_df, routed_df]).repartitionById(
            num_blocks, "block"
        )
        partial_sums_df = partitioned_df.mapInArrow(
            _propagate_through_contexts, "item long, vector array<double>"
        )
        contributions_df = repartition_for_fan_out(
            union_by_name(
                [hub_edges_df, partial_sums_df.withColumn("weight", lit(1.0))]
            ),
            "item",
        )
        with_hubs_df = contributions_df.join(
            broadcast(hubs_df), "context", "left"
        ).selectExpr("item", "weight", *unpack_exprs)
        items_df = (
            with_hubs_df.groupBy("item").agg(*weighted_sums).toDF("item", *axis_cols)
        )
    return _whiten(
        materialize(
            items_df.join(item_names_df, "item").select(
                col("name").alias("item"), *axis_cols
            )
        ),
        axis_cols,
    )


def _normalize(edges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise edge weights by the per-kind degrees of both endpoints, and drop single-item contexts.

    Return the weighted edges, with items replaced by surrogate ids, and a table mapping each id to its ``name``.
    """
    edges_df = materialize(
        edges_df.selectExpr(
            "item AS name", "kind", "xxhash64(kind, context) AS context"
        )
    )
    context_degrees_df = materialize(
        edges_df.groupBy("context")
        .agg(count("*").alias("items"))
        .where(col("items") > 1)
    )
    item_names_df = materialize(
        edges_df.groupBy("name", "kind")
        .count()
        .groupBy("name")
        .agg(map_from_entries(collect_list(struct("kind", "count"))).alias("degrees"))
        .withColumn("item", monotonically_increasing_id())
    )
    with_ids_df = edges_df.join(item_names_df, "name").selectExpr(
        "item", "context", "degrees[kind] AS contexts"
    )
    weight = (
        1 / sqrt(col("items") + DEGREE_PRIOR) / sqrt(col("contexts") + DEGREE_PRIOR)
    )
    is_hub = col("items") > max(HUB_ITEMS, edges_df.count() // MAX_HUBS)
    with_degrees_df = with_ids_df.join(context_degrees_df, "context")
    weighted_df = materialize(
        with_degrees_df.select(
            "item", "context", weight.alias("weight"), is_hub.alias("is_hub")
        )
    )
    release(edges_df)
    release(context_degrees_df)
    return weighted_df, item_names_df


def _propagate_through_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one block's contribution to each item's next vector from its edges and the current item vectors."""
    edges, item_ids, vectors = [], [], []
    for batch in batches:
        edges.append(batch.select(["item", "context", "weight"]).drop_null())
        vector_rows = batch.select(["item", "vector"]).drop_null()
        if len(vector_rows):
            item_ids.append(vector_rows["item"].to_numpy().copy())
            vectors.append(
                vector_rows["vector"]
                .flatten()
                .to_numpy()
                .reshape(len(vector_rows), -1)
                .T.copy()
            )
    if not item_ids:
        return
    edges = pa.concat_batches(edges)
    item_ids = np.concatenate(item_ids)
    vectors = np.hstack(vectors)
    item_idx = pd.Index(item_ids).get_indexer(edges["item"].to_numpy())
    weights = edges["weight"].to_numpy()
    context_idx, _ = pd.factorize(edges["context"].to_numpy())
    for axis in vectors:
        axis[:] = np.bincount(
            item_idx,
            weights * np.bincount(context_idx, weights * axis[item_idx])[context_idx],
        )
    for start in range(0, len(item_ids), _VECTORS_PER_BATCH):
        batch_slice = slice(start, start + _VECTORS_PER_BATCH)
        values = vectors[:, batch_slice].T.ravel()
        bounds = np.arange(0, len(values) + 1, len(vectors), dtype=np.int32)
        yield pa.record_batch(
            {
                "item": item_ids[batch_slice],
                "vector": pa.ListArray.from_arrays(bounds, values),
            }
        )


def _whiten(items_df: DataFrame, axis_cols: list[str]) -> DataFrame:
    """Orthonormalise the axes so that the leading components do not dominate, then L2-normalise each vector."""
    gram_df = (
        items_df.select("*", posexplode(array(*axis_cols)).alias("index", "value"))
        .groupBy("index")
        .agg(*[expr(f"sum(value * {axis})") for axis in axis_cols])
    )
    gram = np.zeros((len(axis_cols), len(axis_cols)))
    for index, *row in gram_df.collect():
        gram[index] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_cutoff = eigenvalues > 1e-12 * eigenvalues.max()
    projection = (
        eigenvectors[:, above_cutoff]
        / np.sqrt(eigenvalues[above_cutoff])
        @ eigenvectors[:, above_cutoff].T
    )

    @pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        projected = np.array(vectors.tolist()).reshape(-1, len(projection)) @ projection
        norms = np.linalg.norm(projected, axis=1, keepdims=True)
        return pd.Series(list(projected / np.where(norms > 0, norms, 1)))

    return items_df.select("item", project(array(*axis_cols)).alias("embedding"))
