"""Finalize hourly event counts with bounded state, without dropping late rows.

Spark's stateful operators silently drop rows behind the watermark. Here the watermark is driven by marker rows holding
the latest timestamps, and the data rows carry no event time, so they all reach the operator that classifies them as on
time or late. They pass through it as serialized Arrow batches of one shard's rows (the ``parcel`` column), because it
costs far more per row than per byte. All three outputs share one file sink, so each micro-batch commits atomically and
no Python callback runs on the driver.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    substring,
    timestamp_seconds,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from larder.functions.clock import (
    HOUR,
    floor_time,
    time_bucket_index,
    time_bucket_start,
)
from larder.operators.events import EVENT_COLUMNS, EVENT_SCHEMA, parse_log
from larder.operators.reshape import union_by_name
from larder.session import configure_worker_imports, shuffle_partitions
from larder.sources.deliveries import replay_in_order
from larder.sources.files import create_marker, list_names
from larder.sources.tables import SCHEMAS
from larder.streaming.job import StreamJob

GRACE_SECONDS = 2 * HOUR
DEFAULT_BATCH_COUNT = 16
SHARDS_PER_TASK = 4

EVENTS = "events"
HOURS = "hours"
LATE_ROWS = "late_rows"
_ROW_SCHEMA = f"{EVENT_SCHEMA}, event_details string"
_COUNT_SCHEMA = "on_time_rows bigint, on_time_events bigint"
# Deduplication state kept for each event while its hour is open.
_SEEN_EVENT_DTYPE = np.dtype([("digest", "S16"), ("hour", "<i8"), ("copies", "<i8")])
# Sentinel for a null timestamp. Hours are indexed from year 1, so this one is closed before any stream begins.
_NO_HOUR = -1
_MAX_TIMESTAMP_SECONDS = 1 << 42
_HOUR_MS = 1000 * HOUR
# Approximate amount of input that a task buffers before serializing it by shard.
_BUFFER_BYTES = 32 << 20


class HourlyCountFinalizer(StreamJob):
    """Write immutable hourly event counts, along with the late rows excluded from them.

    An hour closes after the first batch with a timestamp ``grace_seconds`` or more past its end. A row is late if its
    hour closed before its batch, or if it has no timestamp. State is 32 bytes per event in an open hour.

    Events are hash-partitioned into ``shards`` to avoid skew from a busy hour or session. The shard count is fixed on
    the job's first run. It determines the number of state stores, overriding the session's shuffle partitions: each
    store adds overhead to every batch, and state does not grow with the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str | None = None,
        grace_seconds: int = GRACE_SECONDS,
        shards: int | None = None,
    ):
        super().__init__(spark, job_dir)
        self.grace_seconds = grace_seconds
        if not list_names(spark, f"{self.job_dir}/shards"):
            self._send_end_markers(0)
            shards = shards or SHARDS_PER_TASK * spark.sparkContext.defaultParallelism
            create_marker(spark, f"{self.job_dir}/shards/{shards}")
        self.shards = int(list_names(spark, f"{self.job_dir}/shards")[0])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        configure_worker_imports(self.spark)
        string_columns = [col(name).cast("string") for name in EVENT_COLUMNS]
        rows = parse_log(stream).select(
            pmod(xxhash64(*EVENT_COLUMNS), lit(self.shards)).alias("shard"),
            time_bucket_index("event_timestamp", 1).alias("second"),
            coalesce(time_bucket_index("event_timestamp", HOUR), lit(_NO_HOUR)).alias(
                "hour"
            ),
            unhex(substring(sha2(to_json(array(*string_columns)), 256), 1, 32)).alias(
                "digest"
            ),
            *StructType.fromDDL(_ROW_SCHEMA).names,
        )
        output_schema = StructType.fromDDL(
            f"table string, hour bigint, {_COUNT_SCHEMA}, {_ROW_SCHEMA}"
        )
        input_arrow_schema = to_arrow_schema(rows.drop("shard", "second").schema)
        output_arrow_schema = to_arrow_schema(output_schema)

        serialized = rows.mapInArrow(
            partial(_serialize_by_shard, input_arrow_schema),
            "shard bigint, parcel binary, second bigint",
        )
        serialized = serialized.select(
            "shard", "parcel", timestamp_seconds("second").alias("clock")
        )
        end_markers = self.spark.readStream.schema("clock timestamp").parquet(
            f"{self.job_dir}/end"
        )
        watermarked = (
            union_by_name([serialized, end_markers])
            .withWatermark("clock", f"{self.grace_seconds} seconds")
            .where("clock IS NULL")
        )

        def process_group(
            _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            input_batches = (
                _unpack(input_arrow_schema, frame["parcel"]) for frame in frames
            )
            for outputs in _process_shard(input_batches, state):
                yield pd.DataFrame(
                    {
                        "parcel": [
                            _serialize_output_rows(output_arrow_schema, name, batch)
                            for name, batch in outputs.items()
                        ]
                    }
                )

        def deserialize_output(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _unpack(output_arrow_schema, batch["parcel"].to_pylist())
                for batch in batches
            )

        classified = watermarked.groupBy("shard").applyInPandasWithState(
            process_group,
            "parcel binary",
            "seen binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        sink = (
            classified.mapInArrow(deserialize_output, output_schema)
            .writeStream.format("parquet")
            .partitionBy("table")
        )
        return sink.option("path", f"{self.job_dir}/tables")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        with shuffle_partitions(self.spark, math.ceil(self.shards / SHARDS_PER_TASK)):
            return super().start(stream, **trigger)

    def finish(self, stream: DataFrame) -> None:
        """Process all available input, then close all hours. Any row that arrives afterwards is late."""
        self.start(stream).awaitTermination()
        self._send_end_markers(1)
        self.start(stream).awaitTermination()

    def replay(self, data_dir: str, batches: int = DEFAULT_BATCH_COUNT) -> DataFrame:
        """Replay the log in row order, close all hours and reconcile them. A rerun resumes from the checkpoint."""
        self.finish(
            replay_in_order(
                self.spark,
                data_dir,
                self.source_table,
                f"{self.job_dir}/replay",
                batches,
            )
        )
        return self.read()

    def events(self) -> DataFrame:
        """Return the distinct events that had at least one on-time row."""
        return self._table(EVENTS).select(*EVENT_COLUMNS)

    def closed_hours(self) -> DataFrame:
        """Return on-time row and event counts per non-empty closed hour. All shards close an hour in the same batch."""
        by_hour = self._table(HOURS).groupBy(
            time_bucket_start(col("hour"), HOUR).alias("hour_start")
        )
        return by_hour.agg(
            *[F.sum(name).alias(name) for name in ("on_time_rows", "on_time_events")]
        )

    def late_rows(self) -> DataFrame:
        """Return the raw late rows, including duplicates."""
        return self._table(LATE_ROWS).select(
            *StructType.fromDDL(SCHEMAS[self.source_table]).names
        )

    def recovered_events(self) -> DataFrame:
        """Return the distinct events that appear only in late rows."""
        late = self._table(LATE_ROWS).select(*EVENT_COLUMNS).distinct()
        on_time = self.events()
        return late.join(
            on_time,
            [late[name].eqNullSafe(on_time[name]) for name in EVENT_COLUMNS],
            "left_anti",
        )

    def read(self) -> DataFrame:
        """Return the closed hourly counts reconciled with the late rows. Null timestamps form one group."""
        hour_start = floor_time("event_timestamp", HOUR).alias("hour_start")
        late_counts = (
            self.late_rows().groupBy(hour_start).agg(F.count("*").alias("late_rows"))
        )
        recovered_counts = (
            self.recovered_events()
            .groupBy(hour_start)
            .agg(F.count("*").alias("recovered_events"))
        )

        def sum_columns(*names: str) -> Column:
            return sum(zeroifnull(F.sum(name)) for name in names)

        return (
            union_by_name([self.closed_hours(), late_counts, recovered_counts])
            .groupBy("hour_start")
            .agg(
                sum_columns("on_time_rows", "late_rows").alias("raw_rows"),
                *[
                    sum_columns(name).alias(name)
                    for name in ("late_rows", "on_time_events", "recovered_events")
                ],
                sum_columns("on_time_events", "recovered_events").alias("event_count"),
            )
        )

    def _table(self, name: str) -> DataFrame:
        schema = f"hour bigint, {_COUNT_SCHEMA}, {_ROW_SCHEMA}, table string"
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.job_dir}/tables")
            .where(col("table") == name)
        )

    def _send_end_markers(self, count: int) -> None:
        markers = self.spark.range(count, numPartitions=1).select(
            timestamp_seconds(lit(_MAX_TIMESTAMP_SECONDS))
        )
        markers.toDF("clock").write.mode("append").parquet(f"{self.job_dir}/end")


def _serialize_by_shard(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each buffer of rows into one payload per ``shard``, plus a marker row with the latest ``second``."""
    for batch in _coalesce_batches(batches):
        batch = batch.take(pc.sort_indices(batch["shard"]))
        shards, offsets, counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        projected = batch.select(schema.names).cast(schema)
        payloads = [
            projected.slice(offset, count).serialize().to_pybytes()
            for offset, count in zip(offsets, counts)
        ]
        marker_seconds = pa.array(
            [None] * len(shards) + [pc.max(batch["second"]).as_py()], pa.int64()
        )
        yield pa.record_batch(
            {
                "shard": [*shards.tolist(), None],
                "parcel": [*payloads, None],
                "second": marker_seconds,
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= _BUFFER_BYTES:
            combined = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def _unpack(schema: pa.Schema, payloads: Iterable[bytes]) -> pa.RecordBatch:
    return pa.concat_batches(
        [
            pa.ipc.read_record_batch(pa.py_buffer(payload), schema)
            for payload in payloads
        ]
    )


def _serialize_output_rows(
    schema: pa.Schema, table_name: str, batch: pa.RecordBatch
) -> bytes:
    """Serialize a batch tagged with its output table name, filling missing columns with nulls."""
    arrays = dict(
        zip(batch.column_names, batch.columns), table=pa.repeat(table_name, len(batch))
    )
    columns = [
        arrays[field.name] if field.name in arrays else pa.nulls(len(batch), field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema).serialize().to_pybytes()


def _process_shard(
    batches: Iterator[pa.RecordBatch], state: GroupState
) -> Iterator[dict[str, pa.RecordBatch]]:
    """Close the hours behind the watermark, then emit late rows and deduplicated on-time events."""
    first_open_hour = state.getCurrentWatermarkMs() // _HOUR_MS
    seen = (
        np.frombuffer(state.get[0], _SEEN_EVENT_DTYPE)
        if state.exists
        else np.empty(0, _SEEN_EVENT_DTYPE)
    )
    expired = seen[seen["hour"] < first_open_hour]
    seen = seen[seen["hour"] >= first_open_hour]
    if len(expired):
        hours, hour_indices, event_counts = np.unique(
            expired["hour"], return_inverse=True, return_counts=True
        )
        row_counts = np.bincount(hour_indices, expired["copies"]).astype(np.int64)
        yield {
            HOURS: pa.record_batch(
                {
                    "hour": hours,
                    "on_time_rows": row_counts,
                    "on_time_events": event_counts,
                }
            )
        }

    for batch in () if state.hasTimedOut else batches:
        is_late = batch["hour"].to_numpy() < first_open_hour
        on_time = batch.drop_columns("event_details").filter(~is_late)
        seen, is_first = _update_seen_events(seen, on_time)
        yield {EVENTS: on_time.filter(is_first), LATE_ROWS: batch.filter(is_late)}

    if len(seen):
        state.update((seen.tobytes(),))
        state.setTimeoutTimestamp((int(seen["hour"].min()) + 1) * _HOUR_MS - 1)
    elif state.exists:
        state.remove()


def _update_seen_events(
    seen: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Merge row counts into ``seen`` (sorted by digest) and return it with a mask of each new event's first row."""
    digests = (
        batch["digest"]
        .to_numpy(zero_copy_only=False)
        .astype(_SEEN_EVENT_DTYPE["digest"])
    )
    digests, first_indices, row_counts = np.unique(
        digests, return_index=True, return_counts=True
    )
    positions = np.searchsorted(seen["digest"], digests)
    is_new = np.searchsorted(seen["digest"], digests, "right") == positions
    seen["copies"][positions[~is_new]] += row_counts[~is_new]
    incoming = np.rec.fromarrays(
        [digests, batch["hour"].to_numpy()[first_indices], row_counts],
        dtype=_SEEN_EVENT_DTYPE,
    )
    return np.insert(seen, positions[is_new], incoming[is_new]), np.isin(
        np.arange(len(batch)), first_indices[is_new]
    )


def stream_hourly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the log as a stream, finalize the hourly counts and reconcile them with the late rows."""
    return HourlyCountFinalizer(spark, output_dir).replay(data_dir, batches)
