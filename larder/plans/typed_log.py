"""Shred the event log's common JSON payload fields into typed columns for repeated analytical queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    posexplode,
    size,
    when,
)

from larder.operators.reshape import create_small_df
from larder.operators.shredding import OTHER_NODES, infer_common_fields, shred_json
from larder.plans.event_log import read_log
from larder.sources.scratch import create_scratch_folder
from larder.sources.stored import SnapshotTable

_FIELD_SCHEMA = "column_name string, path string, json_type string, data_type string"


def payload_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_in: int = 1000,
    max_fields: int = 200,
) -> DataFrame:
    """Write the log with a typed column for each common payload field, and return the column metadata.

    The ``log`` table retains every row. Rare fields, arrays and values with a mismatched type go to ``other_nodes``.
    ``event_details`` is retained only for payloads with no object members or array elements, such as invalid JSON.
    The returned ``columns`` table counts the values at each path that were and were not stored in the typed column.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    log_df = read_log(spark, data_dir)
    fields = infer_common_fields(log_df, "event_details", one_in, max_fields)
    typed_paths = array_compact(
        array(*[when(col(field.name).isNotNull(), field.path) for field in fields])
    )
    unshredded_payload = when(
        size(typed_paths) + size(OTHER_NODES) == 0, col("event_details")
    )
    shredded_df = shred_json(log_df, "event_details", fields).withColumn(
        "event_details", unshredded_payload
    )
    stored_df = SnapshotTable.store(shredded_df, f"{output_dir}/log")

    paths = stored_df.select(
        size(typed_paths).alias("held"),
        posexplode(concat(typed_paths, f"{OTHER_NODES}.path")),
    )
    is_typed = col("pos") < col("held")
    path_counts = (
        paths.filter(col("col").isin([field.path for field in fields]))
        .groupBy(col("col").alias("path"))
        .agg(
            count_if(is_typed).alias("stored_values"),
            count_if(~is_typed).alias("other_values"),
        )
    )
    return SnapshotTable.store(
        create_small_df(spark, _FIELD_SCHEMA, fields).join(path_counts, "path"),
        f"{output_dir}/columns",
    )
