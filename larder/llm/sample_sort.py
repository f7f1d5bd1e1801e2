"""Range-partition fixed-width records into buckets that fit in task memory, using sampled splitters.

Records are shuffled in chunks: a task packs the records it has buffered for a bucket into a compressed row. With
one row per record, Spark's overhead would be several times the size of the record itself.

At most ``max_ranges`` splitters are broadcast. If the resulting ranges are too large, each is partitioned again
using splitters from its own portion of the sample, which is shuffled along with the records.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, pmod

from larder.llm.arrays import run_bounds
from larder.llm.batches import Columns, map_batches
from larder.llm.fitting import bounded_sample
from larder.operators.reshape import union_by_name
from larder.session import get_shuffle_partition_count

# Target number of sampled records per bucket. Splitters are chosen from a smaller subsample, since its records are
# drawn individually whereas the main sample is drawn in clusters.
SAMPLE_PER_BUCKET = 256
_SAMPLES_PER_RANGE = 48
_BUCKETS_PER_TASK = 4
_BUFFER_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 20
_CHUNK_SCHEMA = "bucket long, is_sample boolean, content binary"

Records = Iterator[np.ndarray]


@dataclass(frozen=True)
class SampleSort:
    """Range-partitions records of ``dtype`` by ``sort_keys``, which must return unique fixed-width byte strings."""

    dtype: np.dtype
    sort_keys: Callable[[np.ndarray], np.ndarray]
    bucket_records: int
    max_ranges: int = 4096

    @property
    def sample_rate(self) -> float:
        """The fraction of record keys to include in the sample."""
        return min(SAMPLE_PER_BUCKET / self.bucket_records, 1.0)

    def map_buckets(
        self,
        df: DataFrame,
        make_records: Callable[[Iterator[pa.RecordBatch]], Records],
        sample: DataFrame,
        schema: str,
        process_bucket: Callable[[Records], Iterable[Columns]],
    ) -> DataFrame:
        """Convert ``df`` to records and apply ``process_bucket`` to each key range.

        ``sample`` must have a ``key`` column. A record's bucket depends only on its key, so partitioning is
        deterministic across task retries.
        """
        sample_size = sample.count()
        n_buckets = math.ceil(sample_size / self.sample_rate / self.bucket_records)
        n_partitions = max(
            get_shuffle_partition_count(df.sparkSession),
            math.ceil(n_buckets / _BUCKETS_PER_TASK),
        )
        n_ranges = min(max(n_buckets, n_partitions), self.max_ranges)
        sample_keys = bounded_sample(
            sample, n_ranges * _SAMPLES_PER_RANGE, "key", total=sample_size
        ).toArrow()["key"]
        splitters = df.sparkSession.sparkContext.broadcast(
            self._splitters(sample_keys.to_pylist(), n_ranges)
        )

        chunks = map_batches(
            df,
            _CHUNK_SCHEMA,
            lambda batches: self._deal(make_records(batches), splitters.value),
        )
        if n_buckets > n_ranges:
            bucketed_sample = map_batches(
                sample,
                _CHUNK_SCHEMA,
                lambda batches: self._deal_sample(batches, splitters.value),
            )
            chunks = map_batches(
                _repartition_by_bucket(
                    union_by_name([chunks, bucketed_sample]), n_ranges
                ),
                _CHUNK_SCHEMA,
                self._deal_again,
            )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, bucket_rows in groupby(_rows(batches), itemgetter(0)):
                yield from process_bucket(
                    self._unpack(content) for _, _, content in bucket_rows
                )

        return map_batches(
            _repartition_by_bucket(chunks, n_partitions), schema, process_partition
        )

    def _as_keys(self, keys: list[bytes]) -> np.ndarray:
        return np.array(keys, self.sort_keys(np.empty(0, self.dtype)).dtype)

    def _splitters(self, keys: list[bytes], n_ranges: int) -> np.ndarray:
        sorted_keys = np.sort(self._as_keys(keys))
        return (
            np.unique(sorted_keys[np.arange(1, n_ranges) * len(keys) // n_ranges])
            if keys
            else sorted_keys
        )

    def _deal(
        self,
        records: Records,
        splitters: np.ndarray,
        first_bucket: int = 0,
        stride: int = 1,
    ) -> Iterator[Columns]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for buffer in buffer_records(records, _BUFFER_BYTES // self.dtype.itemsize):
            bucket_ids = np.searchsorted(splitters, self.sort_keys(buffer), "right")
            order = np.argsort(bucket_ids, kind="stable")
            chunk_bounds = run_bounds(
                bucket_ids[order],
                np.arange(len(order)) * self.dtype.itemsize // _CHUNK_BYTES,
            )
            contents = [
                compress(buffer.take(order[start:stop]).view(np.uint8))
                for start, stop in pairwise(chunk_bounds)
            ]
            yield [
                first_bucket + stride * bucket_ids[order[chunk_bounds[:-1]]],
                np.zeros(len(contents), bool),
                contents,
            ]

    def _deal_sample(
        self, batches: Iterator[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[Columns]:
        for batch in batches:
            bucket_ids = np.searchsorted(
                splitters, self._as_keys(batch["key"].to_pylist()), "right"
            )
            yield [bucket_ids, np.ones(len(bucket_ids), bool), batch["key"]]

    def _deal_again(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for range_id, range_rows in groupby(_rows(batches), itemgetter(0)):
            keys = []
            for is_sample, group in groupby(range_rows, itemgetter(1)):
                contents = (content for _, _, content in group)
                if is_sample:
                    keys = list(contents)
                else:
                    splitters = self._splitters(
                        keys,
                        math.ceil(len(keys) / self.sample_rate / self.bucket_records),
                    )
                    yield from self._deal(
                        map(self._unpack, contents),
                        splitters,
                        range_id,
                        self.max_ranges,
                    )

    def _unpack(self, content: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(content), self.dtype)


def buffer_records(records: Records, min_size: int) -> Records:
    """Rebatch records into non-empty arrays of at least ``min_size`` records. The last array may be smaller."""
    pending, count = [], 0
    for array in records:
        pending.append(array)
        count += len(array)
        if count >= max(min_size, 1):
            buffer = concat_records(pending)
            pending = []
            count = 0
            yield buffer
    if count:
        yield concat_records(pending)


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which NumPy copies much faster than structured fields."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _repartition_by_bucket(chunks: DataFrame, n_partitions: int) -> DataFrame:
    """Assign buckets to partitions round-robin, since hash partitioning would heavily skew the load."""
    partitioned = chunks.repartitionById(
        n_partitions, pmod("bucket", lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("bucket", desc("is_sample"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, bytes]]:
    for batch in batches:
        contents = (content.as_py() for content in batch["content"])
        yield from zip(
            batch["bucket"].to_pylist(), batch["is_sample"].to_pylist(), contents
        )
