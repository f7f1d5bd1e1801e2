"""Segment customers by their tag preferences."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, size

from larder.operators.lookups import lookup_join
from larder.operators.reshape import repartition_for_fan_out
from larder.plans.preferences import read_tag_sets
from larder.sources.scratch import materialize


def customer_taste_segments(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster customers by their active tags and compute each one's squared distance to the segment centroid.

    Each customer is represented as an L2-normalised tag vector. K-means is fitted on the distinct tag sets,
    weighted by customer count.
    """
    customers_df = materialize(read_tag_sets(spark, data_dir, known_only=True))
    tag_sets_df = materialize(
        repartition_for_fan_out(
            customers_df.groupBy("tags").agg(count("*").alias("weight")), "tags"
        )
    )
    clustered_df = _with_centroid_distance(
        materialize(_assign_clusters(tag_sets_df, segments, seed))
    )
    return lookup_join(customers_df, clustered_df, "tags").select(
        "customer_id", size("tags").alias("tag_count"), "segment", "squared_distance"
    )


def _assign_clusters(tag_sets_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if tag_sets_df.isEmpty():
        return tag_sets_df.withColumn("segment", lit(0))
    stages = [
        CountVectorizer(inputCol="tags", outputCol="chosen"),
        Normalizer(inputCol="chosen", outputCol="features"),
        KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            predictionCol="segment",
            maxIter=100,
            tol=1e-3,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(tag_sets_df)
        .transform(tag_sets_df)
        .select("tags", "weight", "segment")
    )


def _with_centroid_distance(tag_sets_df: DataFrame) -> DataFrame:
    """Compute each tag set's squared distance to its segment centroid.

    Centroids are recomputed from the final assignments, as the fitted centres differ slightly from the true means.
    """
    entries_df = tag_sets_df.select(
        "*", explode("tags").alias("tag"), F.pow(size("tags"), -0.5).alias("entry")
    )
    segment_sizes_df = tag_sets_df.groupBy("segment").agg(
        F.sum("weight").alias("customers")
    )
    centroids_df = (
        entries_df.groupBy("segment", "tag")
        .agg(F.sum(col("weight") * col("entry")).alias("total"))
        .join(segment_sizes_df, "segment")
        .select("segment", "tag", (col("total") / col("customers")).alias("mean"))
        .withColumn(
            "mean_square", F.sum(F.pow("mean", 2)).over(Window.partitionBy("segment"))
        )
    )
    squared_distance = 1 - 2 * F.sum(col("entry") * col("mean")) + F.max("mean_square")
    return (
        lookup_join(entries_df, centroids_df, ["segment", "tag"])
        .groupBy("tags", "segment")
        .agg(greatest(squared_distance, lit(0.0)).alias("squared_distance"))
    )
