"""Helpers for creating, reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.session import get_shuffle_partition_count


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so the data is embedded in the query plan and needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def pivot_by_rank(rank_col: str, measures: Mapping[str, str], n: int) -> list[Column]:
    """Build aggregate expressions that pivot ranks 1 to ``n`` into columns, avoiding ``n`` self-joins.

    ``measures`` maps each column to a template for its output names, such as ``part_{}_key``.
    """
    return [
        F.max(when(col(rank_col) == rank, col(measure))).alias(template.format(rank))
        for rank in range(1, n + 1)
        for measure, template in measures.items()
    ]


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if ``df`` has fewer partitions than the cluster has cores.

    Streaming DataFrames and those with enough partitions are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count before a step that multiplies rows.

    Adaptive query execution sizes tasks by their input, and would give such a step too few partitions.
    """
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *keys)
