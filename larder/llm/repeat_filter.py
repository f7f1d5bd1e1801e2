"""A bitmap filter for hashes that occur more than once in a DataFrame, built by shuffling four bytes per hash.

There are no false negatives. False positives are possible, and their rate rises once the bitmap reaches its size limit.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.arrays import to_binary_array, flatten_bytes, run_bounds
from larder.llm.batches import Columns, map_batches
from larder.llm.sample_sort import buffer_records

MAX_FILTER_BYTES = 64 << 20
_BITS_PER_HASH = 2
_HASHES_PER_TASK = 1 << 22
_BUFFER_HASHES = 1 << 20


class RepeatFilter(NamedTuple):
    """A bitmap of duplicate hashes, with one row of ``bits`` per hash partition."""

    bits: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        make_hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        expected_count: int,
    ) -> "RepeatFilter":
        """Build a filter over the 64-bit hashes that ``make_hashes`` computes from ``df``.

        ``expected_count``, the estimated number of hashes, only determines the partition count and bitmap size.
        """
        n_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(expected_count / _HASHES_PER_TASK),
        )
        bytes_per_partition = (
            min(expected_count * _BITS_PER_HASH // 8, MAX_FILTER_BYTES) // n_partitions
            + 1
        )

        def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for buffer in buffer_records(make_hashes(batches), _BUFFER_HASHES):
                hashes = np.sort(buffer % (n_partitions << 32))
                # Two copies are enough to detect a duplicate. Drop the rest so frequent hashes do not cause skew.
                hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
                bounds = run_bounds(hashes >> 32)
                yield [
                    (hashes[bounds[:-1]] >> 32).astype(np.int32),
                    to_binary_array(hashes.astype(np.uint32), bounds),
                ]

        def build_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partition_batches = list(batches)
            if partition_batches:
                hashes = np.sort(
                    np.concatenate(
                        [
                            flatten_bytes(batch["hashes"])[0]
                            for batch in partition_batches
                        ]
                    ).view(np.uint32)
                )
                flags = np.zeros(8 * bytes_per_partition, bool)
                flags[hashes[1:][hashes[1:] == hashes[:-1]] % len(flags)] = True
                yield [
                    partition_batches[0]["part"][:1],
                    [np.packbits(flags, bitorder="little").tobytes()],
                ]

        partitioned_hashes = map_batches(
            df, "part int, hashes binary", partition_hashes
        ).repartitionById(n_partitions, "part")
        bits = np.zeros((n_partitions, bytes_per_partition), np.uint8)
        for partition_id, bitmap in map_batches(
            partitioned_hashes, "part int, marks binary", build_bitmap
        ).collect():
            bits[partition_id] = np.frombuffer(bitmap, np.uint8)
        return cls(bits)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is true for every duplicate hash and may include false positives."""
        n_partitions, bytes_per_partition = self.bits.shape
        bit_indices = hashes.astype(np.uint32) % (8 * bytes_per_partition)
        return (
            self.bits[(hashes >> 32) % n_partitions, bit_indices >> 3]
            >> (bit_indices & 7)
            & 1
        ).astype(bool)
