"""Sketches for string columns whose distinct values are too numerous and too long to shuffle.

Each task reduces its partition to a bounded-size sketch in Arrow, and Spark merges the sketches.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5

from larder.sources.scratch import materialize


def distinct_sample(df: DataFrame, column: str, n: int) -> DataFrame:
    """Deterministically sample the ``n`` distinct values with the smallest MD5 digests. Null counts as a value."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if sample and sample[0].num_rows == n:
                table = table.filter(
                    pc.less(table["digest"], pc.max(sample[0]["digest"]))
                )
            merged = pa.concat_tables([*sample, table], promote_options="default")
            sample = [
                merged.group_by(merged.column_names)
                .aggregate([])
                .sort_by("digest")
                .slice(0, n)
            ]
        for table in sample:
            yield from table.to_batches()

    hashed = df.select(column, coalesce(md5(column), lit("")).alias("digest"))
    candidates = hashed.mapInArrow(sample_partition, f"{column} string, digest string")
    return candidates.distinct().orderBy("digest").limit(n).select(column)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values found in at least a ``min_support`` fraction of non-null rows, with ``estimated_rows``.

    Estimates never overcount, and undercount by at most ``min_support / 4`` of the rows. No frequent value is
    missed, and none below ``0.75 * min_support`` is reported. Uses the Misra-Gries heavy hitters algorithm:
    whenever a task has too many counters, it decrements all of them equally until enough reach zero.
    """
    max_counters = math.ceil(4 / min_support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("value", pa.string()), ("rows", pa.int64())])
        sketch, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            counts = pa.table(pc.value_counts(batch[0]).flatten(), schema=schema)
            merged = (
                pa.concat_tables([sketch, counts])
                .group_by("value")
                .aggregate([("rows", "sum")])
            )
            merged = merged.sort_by([("rows_sum", "descending")])
            decrement = (
                merged["rows_sum"][max_counters]
                if merged.num_rows > max_counters
                else 0
            )
            decremented = pa.table(
                [merged["value"], pc.subtract(merged["rows_sum"], decrement)],
                schema=schema,
            )
            sketch = decremented.filter(pc.greater(decremented["rows"], 0))
        yield from sketch.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    # A sentinel row with a null value carries the total row count.
    sketches = (
        df.select(column)
        .dropna()
        .mapInArrow(summarize_partition, "value string, rows bigint")
    )
    merged = materialize(sketches.groupBy("value").agg(F.sum("rows").alias("rows")))
    total_rows = merged.filter(col("value").isNull()).select("rows").scalar()
    frequent = merged.dropna().filter(col("rows") >= 0.75 * min_support * total_rows)
    return frequent.toDF(column, "estimated_rows")
