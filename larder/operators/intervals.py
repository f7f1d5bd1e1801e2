"""Count each interval's overlaps and find the longest one without enumerating overlapping pairs.

The number of overlapping pairs grows quadratically with traffic, so an overlap join does not scale. However, every
other interval lies around, inside, before or after a given one, and for each of these overlap types the best match
is the first in a fixed sort order. Each interval therefore needs only four minima, which can be shared:

1. Endpoints are range-partitioned by time into equal-sized bins. A traffic burst just spans more bins.
2. Intervals with an endpoint in the same bin are compared within that bin, in O(n log n).
3. The remaining comparisons depend only on the bins. Each cell (a start bin and end bin pair) propagates its four
   best candidates to bins of doubling width. Two different start bins fall in sibling halves at exactly one width.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from larder.operators.lookups import lookup_join
from larder.operators.ranking import top_per_group, with_running_total
from larder.session import configure_worker_imports, get_shuffle_partition_count
from larder.sources.scratch import materialize, eager_shuffle_cleanup, release

SPAN = ["start", "end"]
_CELL_KEYS = ["start_bin", "end_bin"]
_PARTNER_SCHEMA = "struct<start: bigint, end: bigint, name: string>"


class _OverlapType(NamedTuple):
    """Another interval's relative position, with a sort key on its start and end that ranks the best match first."""

    name: str
    starts_earlier: bool
    ends_earlier: bool
    preference: Callable


# When two intervals share a start or end, the longer one is treated as containing the other.
_OVERLAP_TYPES = (
    _OverlapType("around", True, False, lambda start, end: (end - start, start)),
    _OverlapType("inside", False, True, lambda start, end: (start - end, start)),
    _OverlapType("before", True, True, lambda start, end: (-end, -start)),
    _OverlapType("after", False, False, lambda start, end: (start, end)),
)


def longest_overlaps(intervals: DataFrame, rows_per_bin: int = 200_000) -> DataFrame:
    """Compute overlap statistics for distinct intervals with a string ``name`` and integers ``start`` <= ``end``.

    Intervals are closed, so touching intervals overlap by 0. Adds the count of other ``overlapping`` intervals, the
    longest ``overlap``, and that match's ``other_name`` and ``other_start`` (null if there is no match). Ties are
    broken by shortest length, earliest start, then smallest name. Each task handles about ``rows_per_bin`` endpoints.
    """
    configure_worker_imports(intervals.sparkSession)
    with eager_shuffle_cleanup(intervals.sparkSession):
        intervals = materialize(
            intervals.select("name", *[col(name).cast("long") for name in SPAN])
        )
        spans = materialize(
            intervals.groupBy(*SPAN).agg(
                F.min("name").alias("name"), count("*").alias("copies")
            )
        )
        bin_count = max(
            get_shuffle_partition_count(intervals.sparkSession),
            math.ceil(2 * spans.count() / rows_per_bin),
        )
        binned = materialize(_compare_within_bins(spans, bin_count))
        release(spans)
        cells = materialize(_compare_across_bins(binned, bin_count))

    overlap_count = col("started_by") - col("ended_before") + col("open_across") - 1
    candidates = [_overlap_candidate(col(kind.name)) for kind in _OVERLAP_TYPES]
    # A cell has no more rows than a bin, so this join has no hot key.
    span_stats = binned.join(cells, _CELL_KEYS).select(
        "name",
        *SPAN,
        "copies",
        overlap_count.alias("overlapping"),
        least("best", *candidates).alias("best"),
    )
    singletons = span_stats.filter("copies = 1").drop("copies")
    return singletons.unionByName(
        _pair_identical_intervals(intervals, span_stats.filter("copies > 1"))
    ).select(
        "name",
        *SPAN,
        "overlapping",
        (-col("best.shortfall")).alias("overlap"),
        col("best.name").alias("other_name"),
        col("best.start").alias("other_start"),
    )


def _overlap_candidate(other: Column) -> Column:
    """Build a struct that sorts the best match first, or null if ``other`` does not overlap the row's interval."""
    overlap = least("end", other["end"]) - greatest("start", other["start"])
    length = other["end"] - other["start"]
    sort_key = struct(-overlap, length, other["start"], other["name"])
    candidate = sort_key.cast(
        "struct<shortfall: bigint, length: bigint, start: bigint, name: string>"
    )
    return when(other.isNotNull() & (overlap >= 0), candidate)


def _pair_identical_intervals(
    intervals: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    """Match intervals with identical endpoints, which are always each other's best match.

    Each is matched to the smallest name in its group, which is in turn matched to the second smallest.
    """
    span_stats = duplicate_spans.select(
        *SPAN, "overlapping", col("name").alias("first")
    )
    duplicates = materialize(lookup_join(intervals, span_stats, SPAN))
    other_rows = duplicates.filter("name != first").withColumnRenamed("first", "other")
    first_rows = top_per_group(other_rows, SPAN, ["name"], 1).withColumns(
        {"name": col("other"), "other": col("name")}
    )
    best_match = _overlap_candidate(struct(*SPAN, col("other").alias("name"))).alias(
        "best"
    )
    return other_rows.unionByName(first_rows.drop("position")).select(
        "name", *SPAN, "overlapping", best_match
    )


def _compare_within_bins(spans: DataFrame, bin_count: int) -> DataFrame:
    """Assign each span a start and end bin, then find its ``best`` match and count preceding endpoints in those bins."""
    is_end = col("is_end")
    endpoint, opposite = (
        when(is_end, col(if_end)).otherwise(col(if_start))
        for if_end, if_start in (SPAN[::-1], SPAN)
    )
    endpoints = spans.withColumn("is_end", explode(lit([False, True])))
    binned = endpoints.repartitionByRange(
        bin_count, endpoint, is_end, opposite.desc()
    ).withColumn("bin", spark_partition_id())
    schema = f"{binned.schema.toNullable().toDDL()}, passed bigint, partners array<{_PARTNER_SCHEMA}>"
    return (
        binned.mapInArrow(_compare_bin, schema)
        .groupBy(*SPAN, "name", "copies")
        .agg(
            F.min("bin").alias("start_bin"),
            F.max("bin").alias("end_bin"),
            F.sum(when(~is_end, col("passed"))).alias("ended_before"),
            F.sum(when(is_end, col("passed"))).alias("started_by"),
            F.min(
                least(
                    *[
                        _overlap_candidate(col("partners")[i])
                        for i in range(len(_OVERLAP_TYPES))
                    ]
                )
            ).alias("best"),
        )
    )


def _compare_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``passed`` (the count of ends before a start, or starts before an end) and the best match per overlap type."""
    if not (batches := list(batches)):
        return
    batch = pa.concat_batches(batches)
    start, end, copies = (batch[name].to_numpy() for name in (*SPAN, "copies"))
    is_end = batch["is_end"].to_numpy(zero_copy_only=False)
    by_time = np.lexsort((is_end, np.where(is_end, end, start)))
    ended, started = (
        np.cumsum((copies * mask)[by_time])[np.argsort(by_time)]
        for mask in (is_end, ~is_end)
    )

    by_start = np.lexsort((-end, start))
    is_new_span = np.append(
        True, (np.diff(start[by_start]) != 0) | (np.diff(end[by_start]) != 0)
    )
    span_rows = by_start[is_new_span]
    row_to_span = (np.cumsum(is_new_span) - 1)[np.argsort(by_start)]
    by_end = np.lexsort((-start[span_rows], end[span_rows]))
    match_indices = []
    for kind in _OVERLAP_TYPES:
        by_rank = np.lexsort(kind.preference(start[span_rows], end[span_rows])[::-1])
        best_rank = _conditional_prefix_min(
            np.argsort(by_rank),
            by_end if kind.ends_earlier else by_end[::-1],
            kind.starts_earlier,
        )
        match_indices.append(np.append(span_rows[by_rank], -1)[best_rank][row_to_span])

    match_indices = np.column_stack(match_indices).ravel()
    matches = (
        batch.select([*SPAN, "name"])
        .to_struct_array()
        .take(pa.array(match_indices, mask=match_indices < 0))
    )
    match_lists = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1, dtype=np.int32) * len(_OVERLAP_TYPES), matches
    )
    yield batch.append_column(
        "passed", pa.array(np.where(is_end, started, ended))
    ).append_column("partners", match_lists)


def _conditional_prefix_min(
    values: np.ndarray, order: np.ndarray, from_lower: bool
) -> np.ndarray:
    """For each item, return the minimum value among its predecessors in ``order`` that have a lower index.

    If ``from_lower`` is false, higher indices are used instead. ``values`` must be a permutation, and its length is
    the sentinel for no match. Indices are radix-partitioned from the most significant bit, so each pair of items is
    considered once, at the first bit where they differ.
    """
    sentinel = len(values)
    minima = np.full(sentinel, sentinel)
    for bit in reversed(range(sentinel.bit_length())):
        is_target = (order >> bit & 1) == from_lower
        # Offset each group below all earlier groups to reset the running minimum.
        offsets = np.cumsum(np.append(0, np.diff(order >> bit + 1) != 0)) * (
            sentinel + 1
        )
        running_min = (
            np.minimum.accumulate(
                np.where(is_target, sentinel, values[order]) - offsets
            )
            + offsets
        )
        minima[order[is_target]] = np.minimum(
            minima[order[is_target]], running_min[is_target]
        )
        order = np.concatenate([order[is_target], order[~is_target]])
    return minima


def _compare_across_bins(binned: DataFrame, bin_count: int) -> DataFrame:
    """Compute each cell's ``open_across`` count and its best match per overlap type among cells sharing neither bin."""
    best_candidates = [
        F.min(
            struct(
                struct(*kind.preference(*map(col, SPAN))).alias("rank"), *SPAN, "name"
            )
        ).alias(kind.name)
        for kind in _OVERLAP_TYPES
    ]
    cells = materialize(
        binned.groupBy(*_CELL_KEYS).agg(
            F.sum("copies").alias("copies"), *best_candidates
        )
    )
    widths = explode(sequence(lit(0), lit(max(bin_count - 1, 1).bit_length() - 1)))
    halves = cells.withColumn("width", widths).withColumn(
        "half", expr("shiftright(start_bin, width)")
    )
    half_keys = ["width", "half", "end_bin"]
    min_aggs = [F.min(kind.name).alias(kind.name) for kind in _OVERLAP_TYPES]

    def find_best_in_sibling(kind: _OverlapType) -> Column:
        # Each window partition has at most two rows per bin.
        sibling_window = Window.partitionBy("width", shiftright("half", 1))
        ordered = sibling_window.orderBy(
            asc("end_bin") if kind.ends_earlier else desc("end_bin")
        )
        is_target = col("half") % 2 == int(kind.starts_earlier)
        candidate = F.min(when(~is_target, col(kind.name))).over(
            ordered.rangeBetween(Window.unboundedPreceding, -1)
        )
        return when(is_target, candidate).alias(kind.name)

    matches = (
        halves.groupBy(*half_keys)
        .agg(*min_aggs)
        .select(*half_keys, *map(find_best_in_sibling, _OVERLAP_TYPES))
    )
    best_matches = (
        halves.select("start_bin", *half_keys)
        .join(matches, half_keys)
        .groupBy(*_CELL_KEYS)
        .agg(*min_aggs)
    )
    started = _count_in_earlier_bins(cells, "start_bin").toDF("end_bin", "started")
    ended = _count_in_earlier_bins(cells, "end_bin").toDF("start_bin", "ended")
    return (
        best_matches.join(started, "end_bin")
        .join(ended, "start_bin")
        .withColumn("open_across", expr("started - ended"))
    )


def _count_in_earlier_bins(cells: DataFrame, bin_column: str) -> DataFrame:
    """For each non-empty bin, count the intervals whose ``bin_column`` is an earlier bin."""
    unpivoted = cells.unpivot("copies", _CELL_KEYS, "kind", "bin")
    interval_count = when(col("kind") == bin_column, col("copies")).otherwise(0)
    totals = unpivoted.groupBy("bin").agg(F.sum(interval_count).alias("own"))
    running_totals = with_running_total(
        totals, [], shiftright("bin", 10), ["bin"], col("own")
    )
    return running_totals.select("bin", col("running_total") - col("own"))
