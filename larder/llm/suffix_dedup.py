"""Deduplicate exact byte substrings across a corpus using a distributed suffix sort.

1. Hash the bytes around each anchor (see ``suffix_records``) to filter out suffixes that cannot be part of a repeat.
2. Choose splitters from the remaining suffixes in a sample of the text.
3. Range-partition all remaining suffixes into buckets by their leading bytes.
4. Sort each bucket with multikey quicksort and find duplicate windows from the common prefixes of adjacent suffixes.
5. Compare the earliest window of each run that reaches a bucket boundary with those across the boundary, since a
   run of equal suffixes may continue in the next bucket.

Matches require byte equality, so the result is exact and independent of the hashes and the sample. Splitters also
separate equal suffixes: a heavily duplicated passage spans many buckets, each of which sends only one copy to step 5.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
)

from larder.functions.numbers import seeded_uniform
from larder.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_lengths,
    lengths_to_segment_ids,
    segment_sums,
)
from larder.llm.batches import (
    Columns,
    map_batches,
    split_batches,
    temp_column_name,
    with_computed_columns,
)
from larder.llm.multikey import WORD_BYTES
from larder.llm.repeat_filter import RepeatFilter
from larder.llm.sample_sort import Records, SampleSort, buffer_records, concat_records
from larder.llm.suffix_records import Spans, SuffixRecords
from larder.sources.scratch import materialize, eager_shuffle_cleanup, release

MAX_WINDOW_BYTES = 4096
# Text is sampled in contiguous chunks of this many windows.
_WINDOWS_PER_CHUNK = 512
# Partition each text's spans into bands of 2^20 bytes so that multiple tasks can merge them.
_BAND_BITS = 20
_SPAN_SCHEMA = "doc long, variant long, start long, stop long"
_REMOVED_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def remove_repeated_bytes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_bytes: int = 100,
    **partition_options: int,
) -> DataFrame:
    """Remove every byte covered by a window of ``window_bytes`` bytes that also occurs earlier in the input.

    Occurrences are ordered by integer ``key``, then by position within a text. Windows may overlap, never cross
    texts, and are matched against the original input. Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans``,
    ``kept_bytes`` (all remaining bytes) and ``kept_text``, which also drops any partially removed UTF-8 character.

    Null text is treated as empty, and texts are never truncated. Rows with a null key are excluded from matching.
    Duplicate rows count as one text and get the same result; different texts with the same key are ordered by CRC-32.
    Existing columns are preserved unless they share a name with an output column. Empty input returns an empty
    DataFrame. ``partition_options`` are forwarded to ``find_repeated_spans``.
    """
    content = coalesce(col(text).cast("binary"), lit(b""))
    join_keys = [col(key).cast("long"), crc32(content)]
    texts = (
        docs.select(*join_keys, content)
        .toDF("doc", "variant", "text")
        .filter("doc IS NOT NULL")
    )
    spans = find_repeated_spans(texts, window_bytes, **partition_options)

    doc_col = temp_column_name()
    variant_col = temp_column_name()
    spans_col = temp_column_name()
    spans_by_text = (
        spans.groupBy("doc", "variant")
        .agg(collect_list(struct("start", "stop")))
        .toDF(doc_col, variant_col, spans_col)
    )
    joined = docs.join(
        spans_by_text,
        [join_keys[0] == col(doc_col), join_keys[1] == col(variant_col)],
        "left",
    )
    schema = f"n_bytes long, n_removed long, removed_spans {_REMOVED_SPANS_TYPE}, kept_bytes binary, kept_text string"
    return with_computed_columns(joined, schema, _cut, content, col(spans_col)).drop(
        doc_col, variant_col, spans_col
    )


def find_repeated_spans(
    texts: DataFrame,
    window_bytes: int,
    bucket_bytes: int = 32 << 20,
    max_ranges: int = 4096,
) -> DataFrame:
    """Return ``start``/``stop`` spans covering the repeats in each ``doc``, ``variant`` and binary ``text`` row.

    Each task sorts about ``bucket_bytes`` of records at a time, and fewer than ``max_ranges`` splitters are broadcast.
    Neither setting affects the result. A ``RepeatFilter`` of bounded size is also broadcast.
    """
    if not WORD_BYTES <= window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"window_bytes must lie between {WORD_BYTES} and {MAX_WINDOW_BYTES}"
        )
    suffixes = SuffixRecords(window_bytes)
    bucket_records = max(bucket_bytes // suffixes.dtype.itemsize, 1)
    sorter = SampleSort(suffixes.dtype, suffixes.sort_keys, bucket_records, max_ranges)
    process_bucket = partial(_find_bucket_duplicates, suffixes, 2 * bucket_records)

    with eager_shuffle_cleanup(texts.sparkSession):
        sampled_chunks = materialize(
            _sample_text_chunks(texts, window_bytes, sorter.sample_rate)
        )
        estimated_windows = (
            (sampled_chunks.count() + 1) * _WINDOWS_PER_CHUNK / sorter.sample_rate
        )
        # Every max_offset + 2 windows produce about two records, which need three half-window hashes.
        estimated_hashes = int(3 * estimated_windows / (suffixes.max_offset + 2))
        repeat_filter = RepeatFilter.of(
            texts.select("text"),
            partial(_iter_half_window_hashes, suffixes),
            estimated_hashes,
        )
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(repeat_filter)
        make_records = partial(_iter_suffix_records, suffixes, broadcast_filter)

        def iter_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for records in make_records(batches):
                yield [
                    to_binary_array(
                        suffixes.sort_keys(records), np.arange(len(records) + 1)
                    )
                ]

        sample = materialize(map_batches(sampled_chunks, "key binary", iter_sort_keys))
        full_texts = texts.withColumn("start", lit(0))
        bucket_results = materialize(
            sorter.map_buckets(
                full_texts,
                make_records,
                sample,
                f"{_SPAN_SCHEMA}, window binary",
                process_bucket,
            )
        )
        broadcast_filter.destroy()
        release(sampled_chunks)
        release(sample)
        bucket_duplicates = bucket_results.filter("window IS NULL").drop("window")
        duplicates = bucket_duplicates.unionByName(
            _find_cross_bucket_duplicates(bucket_results.filter("window IS NOT NULL"))
        )
        sorted_spans = duplicates.repartition(
            "doc", shiftright("start", _BAND_BITS)
        ).sortWithinPartitions(*duplicates.columns)
        spans = materialize(
            map_batches(sorted_spans, _SPAN_SCHEMA, partial(map, _merge_spans))
        )
    release(bucket_results)
    return spans


def _sample_text_chunks(
    texts: DataFrame, window_bytes: int, sample_rate: float
) -> DataFrame:
    """Split the texts into chunks and sample each with probability ``sample_rate``."""

    def extract_chunk(start: Column) -> Column:
        content = substring("text", start + 1, _WINDOWS_PER_CHUNK + window_bytes - 1)
        return struct(start.alias("start"), content.alias("text"))

    starts = sequence(lit(0), octet_length("text"), lit(_WINDOWS_PER_CHUNK))
    sampled_starts = F.filter(
        starts, lambda start: seeded_uniform(0, "doc", start) < sample_rate
    )
    return texts.select(
        "doc", lit(0).alias("variant"), inline(transform(sampled_starts, extract_chunk))
    )


def _iter_half_window_hashes(
    suffixes: SuffixRecords, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in split_batches(batches, "text"):
        yield from suffixes.half_hashes(*flatten_bytes(batch["text"]))


def _iter_suffix_records(
    suffixes: SuffixRecords, repeats: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Records:
    for batch in split_batches(batches, "text"):
        content, bounds = flatten_bytes(batch["text"])
        doc, variant, start = (
            batch[name].to_numpy() for name in ("doc", "variant", "start")
        )
        source_spans = Spans(doc, variant, start, start + np.diff(bounds))
        yield from suffixes.of_texts(
            content, bounds, source_spans, repeats.value.may_repeat
        )


def _find_bucket_duplicates(
    suffixes: SuffixRecords, at_once: int, records: Records
) -> Iterator[Columns]:
    """Yield the duplicate spans within a bucket, plus each boundary ``window`` that may also occur in other buckets."""

    def to_duplicate_columns(spans: Spans) -> Columns:
        merged = spans.merged()
        return [*merged, pa.nulls(len(merged.doc))]

    distinct = np.empty(0, suffixes.dtype)
    # Deduplicate incrementally so that a large group of duplicates missed by the sample cannot exhaust memory.
    for buffer in buffer_records(records, at_once):
        distinct, duplicates = suffixes.sort_distinct(
            concat_records([distinct, buffer])
        )
        yield to_duplicate_columns(duplicates)
    duplicates, boundary_candidates = suffixes.compare_windows(distinct)
    yield to_duplicate_columns(duplicates)
    for candidate_spans, windows in boundary_candidates:
        yield [
            *candidate_spans,
            to_binary_array(
                windows.ravel(), np.arange(len(windows) + 1) * suffixes.length
            ),
        ]


def _find_cross_bucket_duplicates(candidates: DataFrame) -> DataFrame:
    """Return all but the earliest occurrence of each boundary window.

    A bucket emits each window at most once, so no group has more rows than there are buckets.
    """
    location = struct("doc", "variant", "start")
    is_later = location > F.min(location).over(Window.partitionBy("window"))
    return (
        candidates.withColumn("is_later", is_later)
        .filter("is_later")
        .drop("window", "is_later")
    )


def _merge_spans(batch: pa.RecordBatch) -> Columns:
    return Spans(*[column.to_numpy() for column in batch.columns]).merged()


def _cut(texts: pa.Array, found: pa.ListArray) -> Columns:
    content, bounds = flatten_bytes(texts)
    rows = lengths_to_segment_ids(list_lengths(found))
    starts, stops = (field.to_numpy() for field in found.flatten().flatten())
    rows, _, starts, stops = Spans(rows, rows, starts, stops).merged()
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))

    def remove_spans(flat_starts: np.ndarray, flat_stops: np.ndarray) -> pa.Array:
        endpoints = np.maximum.accumulate(
            np.concatenate(
                [
                    [0],
                    np.column_stack([flat_starts, flat_stops]).ravel(),
                    [len(content)],
                ]
            )
        )
        keep_mask = np.repeat(
            np.arange(len(endpoints) - 1) % 2 == 0, np.diff(endpoints)
        )
        return to_binary_array(
            content[keep_mask],
            bounds - lengths_to_bounds(np.diff(endpoints)[1::2])[span_bounds],
        )

    flat_starts, flat_stops = bounds[rows] + starts, bounds[rows] + stops
    kept_bytes = remove_spans(flat_starts, flat_stops)
    # Expand spans to UTF-8 character boundaries. A character has at most three continuation bytes.
    is_continuation = np.append(content & 0xC0 == 0x80, False)
    for _ in range(3):
        flat_starts = flat_starts - (
            is_continuation[flat_starts] & (flat_starts > bounds[rows])
        )
        flat_stops = flat_stops + (
            is_continuation[flat_stops] & (flat_stops < bounds[rows + 1])
        )
    spans = pa.StructArray.from_arrays([starts, stops - starts], ["start", "length"])
    removed_spans = pa.ListArray.from_arrays(pa.array(span_bounds, pa.int32()), spans)
    return [
        np.diff(bounds),
        segment_sums(stops - starts, span_bounds),
        removed_spans,
        kept_bytes,
        remove_spans(flat_starts, flat_stops).view(pa.string()),
    ]
