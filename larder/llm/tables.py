"""Text corpus table schemas, table loading and tokenizer path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession

from larder.operators.reshape import ensure_min_partitions
from larder.sources.tables import read_raw_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet or named table with its stored types. ``spread`` repartitions a small table across all cores."""
    df = read_raw_table(spark, data_dir, name)
    return ensure_min_partitions(df, SCHEMAS[name].split()[0]) if spread else df


def tokenizer_path(name: str) -> str:
    """Resolve ``name`` against the ``TOKENIZER_DIR`` environment variable, unless it is an absolute path."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
