"""SparkSession setup with recommended settings, plus helpers for temporary configuration and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more compiled stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let joins of bucketed tables use the files' sort order instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("larder").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure_worker_imports(spark: SparkSession) -> None:
    """Let local Python workers import Larder from any working directory. On a cluster, use ``--py-files``."""
    if is_local_mode(spark):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not resize."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return default_parallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), default_parallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that the user has already set."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the number of shuffle partitions to ``count``, overriding any user setting."""
    with default_settings(spark, {SHUFFLE_PARTITIONS: str(count)}):
        previous_count = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(count))
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, previous_count)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], max_workers: int = 32
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
