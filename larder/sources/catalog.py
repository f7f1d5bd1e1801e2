"""Register stored tables in the session catalog."""

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from larder.sources.stored import SnapshotTable

DATABASE = "larder"
TRIAL_DATABASE = "larder_trial"


def default_database(output_dir: str | None) -> str:
    """Return the database for a run. Trial runs share a separate one, so they never replace permanent tables."""
    return DATABASE if output_dir else TRIAL_DATABASE


def prepare_external_table(
    spark: SparkSession, database: str, name: str, folder: str
) -> str:
    """Ensure ``database.name`` can be registered as an external table, and return ``folder`` as an absolute path.

    Raises ``ValueError`` if a managed table has that name, since replacing it would delete its data.
    """
    # The catalog would resolve a relative path against its own location rather than the working directory.
    folder = folder if urlparse(folder).scheme else os.path.abspath(folder)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{folder}}", folder=folder
    )
    full_name = f"{database}.{name}"
    if (
        spark.catalog.tableExists(full_name)
        and spark.catalog.getTable(full_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{full_name} exists and is not an external table")
    return folder


def write_external_table(
    df: DataFrame, database: str, name: str, folder: str
) -> DataFrame:
    """Write ``df`` under ``folder``, register it as the external table ``database.name`` and return that table.

    An existing table is pointed at the new location. No files are deleted.
    """
    spark = df.sparkSession
    full_name = f"{database}.{name}"
    folder = prepare_external_table(spark, database, name, folder)
    schema = df.schema.toNullable()
    snapshot = SnapshotTable(spark, f"{folder}/{name}")
    snapshot.replace(df)
    if (
        spark.catalog.tableExists(full_name)
        and spark.table(full_name).dtypes == df.dtypes
    ):
        spark.sql(
            f"ALTER TABLE {full_name} SET LOCATION {{location}}",
            location=snapshot.location(),
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        spark.catalog.createTable(full_name, snapshot.location(), "parquet", schema)
    return spark.table(full_name)
