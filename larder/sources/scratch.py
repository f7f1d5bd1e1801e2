"""Materialize intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from larder.session import default_settings, is_local_mode
from larder.sources.files import TemporaryFolder

_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, deleted when its ``scratch_scope`` or the application exits."""
    return _create_temp_folder(spark).location


def materialize(
    df: DataFrame, spark: SparkSession | None = None, packed: bool = True
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, using ``spark`` if given.

    ``packed=False`` disables compression and dictionary encoding, so ``get_materialized_bytes`` gives the raw size.
    """
    spark = spark or df.sparkSession
    folder = _create_temp_folder(spark)
    df.write.options(**({} if packed else _UNCOMPRESSED_PARQUET_OPTIONS)).parquet(
        f"{folder.location}/rows"
    )
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.location}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` was produced by ``materialize``."""
    return df in _materialized_folders


def get_materialized_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a DataFrame produced by ``materialize``."""
    return _materialized_folders[df].size_bytes()


def release(df: DataFrame) -> None:
    """Delete the scratch files of a DataFrame produced by ``materialize``. No-op for other DataFrames."""
    if df in _materialized_folders:
        _materialized_folders.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch data this thread created in the block, except DataFrames passed to ``keep``."""
    scope_folders = []
    outer_folders = _scoped_folders.get([])

    def keep(df: DataFrame) -> DataFrame:
        scope_folders.remove(_materialized_folders[df])
        outer_folders.append(_materialized_folders[df])
        return df

    token = _scoped_folders.set(scope_folders)
    try:
        yield keep
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as each query ends, rather than at garbage collection.

    For a chain of ``materialize`` calls, disk usage then peaks at the largest step rather than the sum of all steps.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder
