"""Catalog tables that are bucketed and sorted by a key, so joins and aggregations on that key need no shuffle.

Each bucket is read by a single task, so a heavily skewed key would cause a straggler in every join. Hot keys,
including null, are detected at write time. Their rows are spread across separate files, which ``join`` and
``totals_beside`` read in parallel.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from larder.sources.catalog import prepare_external_table
from larder.sources.stored import SnapshotTable

# Spark's own limit.
MAX_BUCKETS = 100_000
# Keys with fewer rows than this do not justify separate skew handling.
MIN_HOT_KEY_ROWS = 100_000
_HOT_KEYS_PROPERTY = "larder.hot_keys"


@dataclass(frozen=True)
class BucketedTable:
    """A catalog table bucketed by an integer ``key``. It has fewer ``hot_keys`` than ``buckets``."""

    rows: DataFrame
    key: str
    buckets: int
    hot_keys: list[int | None]
    location: str

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> "BucketedTable":
        """Load a bucketed table from the catalog by name."""
        metadata = _describe_table(spark, name)
        if len(metadata.get("bucket_columns", [])) != 1:
            raise ValueError(f"{name} is not bucketed by one column")
        hot_keys = json.loads(
            metadata.get("table_properties", {}).get(_HOT_KEYS_PROPERTY, "[]")
        )
        return cls(
            spark.table(name),
            metadata["bucket_columns"][0],
            metadata["num_buckets"],
            hot_keys,
            metadata["location"],
        )

    @classmethod
    def store(
        cls,
        df: DataFrame,
        database: str,
        name: str,
        folder: str,
        key: str,
        num_buckets: int,
        unique: bool = False,
    ) -> "BucketedTable":
        """Write ``df`` as a new version under ``folder`` and register it as the external table ``database.name``.

        No files are deleted, and the swap is atomic if the table layout is unchanged. Set ``unique`` to skip
        hot key detection when the key is known to be unique.
        """
        spark = df.sparkSession
        full_name = f"{database}.{name}"
        snapshot = SnapshotTable(
            spark, f"{prepare_external_table(spark, database, name, folder)}/{name}"
        )
        hot_keys = [] if unique else _find_hot_keys(df, key, num_buckets)
        # Repartitioning and bucketing use the same hash, so each task writes one file. Hot key rows are not shuffled.
        partitioned_df = df.filter(~_null_safe_isin(key, hot_keys)).repartition(
            num_buckets, key
        )
        if hot_keys:
            partitioned_df = partitioned_df.union(
                df.filter(_null_safe_isin(key, hot_keys))
            )

        # Spark only supports bucketed writes to tables, so use a staging table until the new version is complete.
        staging_table = f"{full_name}_{uuid.uuid4().hex}"
        writer = (
            partitioned_df.write.format("parquet")
            .bucketBy(num_buckets, key)
            .sortBy(key)
        )
        try:
            snapshot.replace_by(
                lambda location: writer.saveAsTable(staging_table, path=location)
            )
            if spark.catalog.tableExists(full_name) and _get_table_layout(
                spark, full_name
            ) == _get_table_layout(spark, staging_table):
                spark.sql(
                    f"ALTER TABLE {full_name} SET LOCATION {{location}}",
                    location=snapshot.location(),
                )
            else:
                spark.sql(f"DROP TABLE IF EXISTS {full_name}")
                spark.sql(f"ALTER TABLE {staging_table} RENAME TO {full_name}")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        hot_keys_json = json.dumps(hot_keys)
        spark.sql(
            f"ALTER TABLE {full_name} SET TBLPROPERTIES ('{_HOT_KEYS_PROPERTY}' = {{keys}})",
            keys=hot_keys_json,
        )
        return cls.open(spark, full_name)

    def join(self, parents: "BucketedTable", how: str = "inner") -> DataFrame:
        """Inner or left join to a table with a unique key. No shuffle is needed if both have the same bucketing."""
        join_condition = self.rows[self.key] == parents.rows[parents.key]
        joined_df = self.rows.filter(~_null_safe_isin(self.key, self.hot_keys)).join(
            parents.rows.hint("merge"), join_condition, how
        )
        if not self.hot_keys:
            return joined_df
        # Each hot key has at most one parent row, so these are small enough to broadcast.
        non_null_hot_keys = [key for key in self.hot_keys if key is not None]
        hot_parents_df = broadcast(
            parents.rows.filter(_null_safe_isin(parents.key, non_null_hot_keys))
        )
        hot_df = self._hot_rows()
        return joined_df.union(
            hot_df.join(
                hot_parents_df, hot_df[self.key] == hot_parents_df[parents.key], how
            )
        )

    def totals_beside(
        self, parents: "BucketedTable", aggregations: Sequence[Column]
    ) -> DataFrame:
        """Aggregate by key and full outer join the result to a table with a unique key. Null keys never match.

        If both have the same bucketing, only the hot keys' partial aggregates and parent rows are shuffled.
        """

        def aggregate_and_join(parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
            agg_df = child_df.groupBy(self.key).agg(*aggregations)
            return parent_df.join(
                agg_df.hint("merge"), parent_df[parents.key] == agg_df[self.key], "full"
            )

        has_hot_key = _null_safe_isin(parents.key, self.hot_keys)
        non_hot_df = aggregate_and_join(
            parents.rows.filter(~has_hot_key),
            self.rows.filter(~_null_safe_isin(self.key, self.hot_keys)),
        )
        return (
            non_hot_df.union(
                aggregate_and_join(parents.rows.filter(has_hot_key), self._hot_rows())
            )
            if self.hot_keys
            else non_hot_df
        )

    def _hot_rows(self) -> DataFrame:
        """Read hot key rows as plain Parquet, bypassing bucketing so that one key can be split across tasks."""
        unbucketed_df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            self.location
        )
        return unbucketed_df.filter(_null_safe_isin(self.key, self.hot_keys))


def _find_hot_keys(df: DataFrame, key: str, num_buckets: int) -> list[int | None]:
    """Return the keys with more rows than an average bucket. There are always fewer such keys than buckets."""
    threshold = max(df.count() // num_buckets, MIN_HOT_KEY_ROWS)
    hot_keys_df = (
        df.groupBy(col(key).alias("key")).count().filter(col("count") > threshold)
    )
    return sorted((row.key for row in hot_keys_df.collect()), key=str)


def _null_safe_isin(key: str, values: list[int | None]) -> Column:
    non_null_values = [value for value in values if value is not None]
    is_match = (
        col(key).isNotNull() & col(key).isin(non_null_values)
        if non_null_values
        else lit(False)
    )
    return is_match | col(key).isNull() if None in values else is_match


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _get_table_layout(spark: SparkSession, name: str) -> list:
    metadata = _describe_table(spark, name)
    return [
        metadata.get(field)
        for field in (
            "columns",
            "provider",
            "num_buckets",
            "bucket_columns",
            "sort_columns",
        )
    ]
