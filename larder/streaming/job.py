"""Base classes for streaming jobs: query startup, exactly-once batch processing and table replay."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partition_count,
)
from larder.sources.deliveries import DEFAULT_DELIVERY_COUNT, replay_stream
from larder.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Use RocksDB to keep unbounded state off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that consumes one input table. Without ``job_dir``, it writes to a scratch directory."""

    source_table = "website_activity"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        self.spark = spark
        self.job_dir = job_dir or create_scratch_folder(spark)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint. By default it stops after processing all available input."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.job_dir}/checkpoint"
        )
        with default_settings(
            self.spark,
            {
                **STATE_SETTINGS,
                SHUFFLE_PARTITIONS: str(get_shuffle_partition_count(self.spark)),
            },
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def replay(self, data_dir: str, batches: int = DEFAULT_DELIVERY_COUNT) -> DataFrame:
        """Backfill by streaming the stored input table through the job in several batches, and return the result.

        Calling this again resumes the same backfill and picks up any files added to the table since.
        """
        stream = replay_stream(
            self.spark, data_dir, self.source_table, f"{self.job_dir}/replay", batches
        )
        self.start(stream).awaitTermination()
        return self.read()


class StreamMergeJob(StreamJob):
    """A streaming job that upserts each micro-batch into keyed tables.

    Tables are versioned by batch ID and each batch reads the previous version. Retries are therefore
    idempotent: a batch rerun after a restart sees the same snapshot and writes only what is still missing.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Merge one prepared batch into the stored tables. Scratch tables created here are cleaned up afterwards."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run to completion exactly once, however often it is read.
        with scratch_scope():
            self.absorb(materialize(batch, self.spark), batch_id)
