"""Read an input table incrementally, as a file stream or as scheduled deliveries."""

import math
import time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from larder.functions.numbers import integer_divide
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.sources.files import iter_data_files, set_modification_time, size_bytes
from larder.sources.scratch import materialize, scratch_scope
from larder.sources.stored import AppendTable
from larder.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    SCHEMAS,
    read_table_stream,
    read_table,
)

DEFAULT_DELIVERY_COUNT = 3
LEAST_FILE_ROWS, MAX_FILE_ROWS = 5_000, 4_000_000
MAX_BATCH_BYTES_PER_CORE = 512 << 20


def read_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the named table's Parquet files as they arrive in ``folder``. Each micro-batch has at least one file."""
    max_bytes = MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS,
        maxBytesPerTrigger=min(batch_bytes or max_bytes, max_bytes),
    )
    return reader.schema(SCHEMAS[name]).parquet(folder)


def replay_stream(
    spark: SparkSession, data_dir: str, name: str, replay_dir: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, or more if they would be too large.

    A separate stream first splits the table into small files under ``replay_dir`` and checkpoints the processed
    source files. Each call picks up newly arrived files, so a resumed job misses no data.
    """
    num_files = num_batches * spark.sparkContext.defaultParallelism
    rows_per_file = min(
        read_table(spark, data_dir, name).count() // num_files + 1, MAX_FILE_ROWS
    )
    files_dir = f"{replay_dir}/files"
    writer = read_table_stream(spark, data_dir, name).writeStream.trigger(
        availableNow=True
    )
    options = {
        "checkpointLocation": f"{replay_dir}/checkpoint",
        "maxRecordsPerFile": rows_per_file,
    }
    writer.start(files_dir, "parquet", **options).awaitTermination()
    data_bytes = size_bytes(spark, files_dir) - size_bytes(
        spark, f"{files_dir}/_spark_metadata"
    )
    # Allow half a batch of headroom to avoid a small trailing batch.
    return read_stream(spark, files_dir, name, int(data_bytes / (num_batches - 0.5)))


def replay_in_order(
    spark: SparkSession, data_dir: str, name: str, replay_dir: str, num_batches: int
) -> DataFrame:
    """Like ``replay_stream``, but preserve arrival order. The table must be file-based.

    Batches are equal-sized, contiguous row ranges, ordered by file path and then by row index. This costs one
    shuffle. Rows from files added since the last call are appended after the existing rows.
    """
    source_cols = [
        col("_metadata.file_path").alias("_source"),
        col("_metadata.row_index").alias("_row"),
    ]
    source_df = read_table(spark, data_dir, name).select("*", *source_cols)
    files_per_batch = min(
        max(source_df.count() // num_batches // LEAST_FILE_ROWS, 1),
        spark.sparkContext.defaultParallelism,
    )
    replay_table = AppendTable(spark, replay_dir, "_source string")
    with scratch_scope():
        # The unpartitioned window is safe because it has only one row per file.
        row_offset = F.sum("count").over(Window.orderBy("_source")) - col("count")
        new_files_df = (
            source_df.groupBy("_source")
            .count()
            .join(replay_table.read().distinct(), "_source", "left_anti")
        )
        offset_lookup = materialize_lookup(
            new_files_df.withColumn("_before", row_offset)
        )
        num_new_rows = offset_lookup.rows.agg(F.sum("count")).first()[0] or 0
        if num_new_rows or not replay_table.locations():
            num_files = files_per_batch * max(
                num_batches, math.ceil(num_new_rows / files_per_batch / MAX_FILE_ROWS)
            )
            partition_id = integer_divide(
                (col("_before") + col("_row")) * num_files, max(num_new_rows, 1)
            ).cast("int")
            partitioned_df = lookup_join(
                source_df, offset_lookup, "_source"
            ).repartitionById(num_files, partition_id)
            replay_table.append(
                replay_table.latest_version() + 1,
                partitioned_df.drop("_row", "_before", "count"),
            )

    def parse_partition_id(file: str) -> int:
        return int(file.rpartition("/")[2].split("-")[1])

    ordered_files = [
        file
        for folder in replay_table.locations()
        for file in sorted(iter_data_files(spark, folder), key=parse_partition_id)
    ]
    for mtime_seconds, file in enumerate(
        ordered_files, int(time.time()) - len(ordered_files)
    ):
        set_modification_time(spark, file, 1000 * mtime_seconds)
    published_dirs = ",".join(
        folder.rpartition("/")[2] for folder in replay_table.locations()
    )
    reader = spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(SCHEMAS[name]).parquet(f"{replay_dir}/{{{published_dirs}}}")


def split_into_deliveries(
    spark: SparkSession, data_dir: str, name: str, count: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split the table into ``count`` consecutive deliveries of roughly equal size."""
    source_df = read_table(spark, data_dir, name)
    indexed_df = materialize(
        source_df.withColumn("_arrival", monotonically_increasing_id())
    )
    split_points = indexed_df.approxQuantile(
        "_arrival", [i / count for i in range(1, count)], 0.01
    ) or [0] * (count - 1)
    bounds = [-1, *map(int, split_points), 2**63 - 1]
    return [
        indexed_df.filter(col("_arrival").between(low + 1, high)).drop("_arrival")
        for low, high in pairwise(bounds)
    ]
