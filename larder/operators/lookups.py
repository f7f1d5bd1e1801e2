"""Skew-aware joins between a large DataFrame and a computed lookup table.

A plain join is enough for two stored tables: Spark knows their sizes and splits skewed partitions at runtime.
It can do neither for the output of an aggregation or window, which is the case this module handles.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from larder.session import get_shuffle_partition_count
from larder.sources.scratch import is_materialized, materialize, get_materialized_bytes

BROADCAST_BYTES_SETTING = "spark.larder.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Hot keys are split into shards of rows, this many per task, so that hashing balances the load across tasks.
SHARES_PER_TASK = 16
# Keys are counted in hash buckets, this many per shard. Salting then replicates about an eighth of the lookup.
BUCKETS_PER_SHARE = 8


class Lookup(NamedTuple):
    """A lookup table with an upper bound on its uncompressed data size."""

    rows: DataFrame
    size_bytes: int


def materialize_lookup(rows: DataFrame) -> Lookup:
    """Materialize a lookup table and record its size."""
    materialized = materialize(rows, packed=False)
    return Lookup(materialized, get_materialized_bytes(materialized))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for plain joins with stored tables, adding a broadcast hint if it is small enough."""
    lookup = materialize_lookup(rows)
    return (
        broadcast(lookup.rows)
        if _may_broadcast(rows.sparkSession, lookup.size_bytes)
        else lookup.rows
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, left semi or left anti join on keys with the same names on both sides.

    The lookup is materialized unless its size is already known. A small lookup is broadcast to avoid shuffling
    ``rows``. Otherwise, ``rows`` is materialized to avoid recomputation, and its hot keys are detected and salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(lookup, Lookup):
        lookup = materialize_lookup(lookup)
    if _may_broadcast(rows.sparkSession, lookup.size_bytes):
        return rows.join(broadcast(lookup.rows), keys, how)
    salted_rows, replicate_lookup = _salt(rows, keys)
    return salted_rows.join(replicate_lookup(lookup.rows), [*keys, "_salt"], how).drop(
        "_salt"
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str, size_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to successive lookups of at most ``size_bytes`` each.

    ``rows`` is salted and partitioned at most once. After that, only the lookups are shuffled or broadcast.
    """
    if _may_broadcast(rows.sparkSession, size_bytes):
        yield lambda lookup: rows.join(broadcast(lookup), key)
        return
    salted_rows, replicate_lookup = _salt(rows, [key])
    keys = [key, "_salt"]
    cached = (
        salted_rows.repartition(get_shuffle_partition_count(rows.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        cached.count()
        yield lambda lookup: cached.join(replicate_lookup(lookup), keys).drop("_salt")
    finally:
        cached.unpersist()


def _may_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _salt(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``rows`` with a ``_salt`` column, and a function that replicates lookup rows for each salt of their key.

    Each hash bucket of keys gets one salt value per shard of rows it contains.
    """
    rows = rows if is_materialized(rows) else materialize(rows)
    shard_count = SHARES_PER_TASK * get_shuffle_partition_count(rows.sparkSession)
    key_hash = xxhash64(
        *[col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys]
    )
    bucket = pmod(key_hash, lit(BUCKETS_PER_SHARE * shard_count)).alias("_bucket")
    bucket_counts = rows.groupBy(bucket).count()
    required_salts = ceil(
        col("count") / bucket_counts.agg(F.sum("count")).scalar() * shard_count
    ).alias("_salts")
    # Fewer than shard_count buckets can be larger than one shard, which bounds the broadcast size.
    hot_buckets = broadcast(
        materialize(
            bucket_counts.select("_bucket", required_salts).filter(col("_salts") > 1)
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.select("*", bucket).join(hot_buckets, "_bucket", "left")
        return bucketed.withColumn("_salt", salt).drop("_bucket", "_salts")

    # Hash the row's content, plus its input partition ID to spread exact duplicates. Unlike a random salt, this
    # is stable across task retries.
    salt_count = coalesce(col("_salts"), lit(1))
    salted_rows = add_salt(
        rows, pmod(xxhash64(*rows.columns, spark_partition_id()), salt_count)
    )
    return salted_rows, lambda lookup: add_salt(
        lookup, explode(sequence(lit(0), salt_count - 1))
    )
