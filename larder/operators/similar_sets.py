"""Approximate Jaccard similarity search over tag sets, with an audited bound on false negatives.

Identical sets are matched by grouping. The remaining sets, of any size, are compared with their neighbours under
random sort orders. A sample of the unmatched sets is then audited with an exact search against all sets, and the
search repeats with new sort orders while the audit finds too many false negatives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from larder.operators.lookups import lookup_join
from larder.operators.ranking import first_per_group
from larder.operators.reshape import repartition_for_fan_out, union_by_name
from larder.session import get_shuffle_partition_count
from larder.sources.scratch import materialize, release, scratch_scope

# The exact search bounds intersection sizes by hashing tags into _BINS bins, _BLOCK_SETS sets at a time.
_BINS = 1024
_BLOCK_SETS = 2048


def find_similar_sets(
    items: DataFrame,
    threshold: float,
    orders: int = 32,
    max_miss_ratio: float = 0.05,
    audit_size: int = 2048,
) -> DataFrame:
    """Find one ``partner`` per ``id`` whose sorted ``tags`` have a Jaccard ``similarity`` of at least ``threshold``.

    Every pair is verified, and identical sets are always matched. Each iteration tries ``orders`` sort orders and
    audits ``audit_size`` unmatched sets. The search stops when the audit shows with 99.9% confidence that the ratio
    of misses to matches is at most ``max_miss_ratio``, or when it finds no misses. In the latter case, at most about
    7 in ``audit_size`` unmatched sets have a partner.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = materialize(items.select("id", "tags")).filter(size("tags") > 0)
    sets = materialize(
        items.groupBy("tags").agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
    )
    duplicates = sets.filter(col("id") != col("last_id")).withColumnRenamed(
        "id", "first_id"
    )
    duplicate_id = when(col("id") == col("first_id"), col("last_id")).otherwise(
        col("first_id")
    )
    identical_pairs = lookup_join(items, duplicates, "tags").select(
        "id", duplicate_id.alias("partner"), lit(1.0).alias("similarity")
    )

    exact_threshold = Fraction(str(threshold))
    all_sets = sets.select("id", "tags")
    pending = sets.filter("id = last_id").select("id", "tags")
    results = [identical_pairs]
    match_count = 0
    for seed in count():
        with scratch_scope() as keep:
            matched = keep(
                materialize(
                    _best_neighbours(pending, all_sets, exact_threshold, orders, seed)
                )
            )
            unmatched = materialize(pending.join(matched, "id", "left_anti"))
            audit_sample = materialize(
                unmatched.orderBy(xxhash64(lit(seed), "id")).limit(audit_size)
            )
            missed = keep(
                materialize(
                    find_most_similar_exact(audit_sample, all_sets, exact_threshold)
                )
            )
            results += [matched, missed]
            miss_count, unaudited_count = missed.count(), unmatched.count() - audit_size
            match_count += matched.count() + miss_count
            release(pending)
            if (
                not miss_count
                or _poisson_upper_bound(miss_count) / audit_size * unaudited_count
                <= max_miss_ratio * match_count
            ):
                return union_by_name(results)
            pending = keep(materialize(unmatched.join(audit_sample, "id", "left_anti")))


def sorted_neighbours(sets: DataFrame, orders: int, seed: int = 0) -> DataFrame:
    """Return pairs of sets that sort next to each other under ``orders`` random tag orderings, with hashed tags.

    Under a random ordering, two sets with similarity s share a prefix of n tags with probability about s^n. Sorting
    places each set next to the one with the longest common prefix, so buckets adapt to the density of the data.
    There are at most ``orders`` pairs per set, and range partitioning spreads dense clusters across tasks.
    """

    def pair_adjacent_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            yield pa.record_batch(
                [*rows[:-1].columns, *rows[1:].columns],
                ["id", "tags", "partner", "partner_tags"],
            )
            carryover = [rows[-1:]]

    hashed_sets = materialize(
        repartition_for_fan_out(sets, "id")
        .withColumn(
            "order", explode(sequence(lit(seed * orders + 1), lit((seed + 1) * orders)))
        )
        .select(
            "id",
            sort_array(transform("tags", lambda tag: F.hash("order", tag))).alias(
                "tags"
            ),
        )
    )
    schema = hashed_sets.selectExpr("*", "id AS partner", "tags AS partner_tags").schema
    sorted_sets = hashed_sets.repartitionByRange(
        get_shuffle_partition_count(sets.sparkSession), "tags"
    ).sortWithinPartitions("tags")
    return sorted_sets.mapInArrow(pair_adjacent_rows, schema)


def find_most_similar_exact(
    query_sets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the best match in ``sets`` for each query set that has one at or above ``threshold``.

    ``query_sets`` must be small, because it is collected and sent to every task. Overlap in hash bins is an upper
    bound on overlap in tags, so one matrix product prunes nearly all pairs in a block.
    """
    bins = transform("tags", lambda tag: pmod(F.hash(tag), lit(_BINS))).alias("bins")
    queries = [
        (row.id, frozenset(row.tags), row.bins)
        for row in query_sets.select("id", "tags", bins).collect()
    ]
    min_overlap_ratio = float(threshold / (1 + threshold)) - 1e-9

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(tags) for _, tags, _ in queries])
        has_bin = np.zeros((_BINS, len(queries)), np.float32)
        for query_idx, (_, _, query_bins) in enumerate(queries):
            has_bin[query_bins, query_idx] = 1
        for block in (
            batch.slice(i, _BLOCK_SETS)
            for batch in batches
            for i in range(0, len(batch), _BLOCK_SETS)
        ):
            lengths = block["bins"].value_lengths().to_numpy()
            counts = np.zeros((len(block), _BINS), np.float32)
            np.add.at(
                counts,
                (
                    np.repeat(np.arange(len(block)), lengths),
                    block["bins"].flatten().to_numpy(),
                ),
                1,
            )
            ids, tag_lists, best = (
                block["id"].to_pylist(),
                block["tags"].to_pylist(),
                {},
            )
            for row, query_idx in np.argwhere(
                counts @ has_bin >= min_overlap_ratio * (lengths[:, None] + sizes)
            ):
                query_id, tags, _ = queries[query_idx]
                overlap = len(tags.intersection(tag_lists[row]))
                similarity = Fraction(
                    overlap, len(tags) + len(tag_lists[row]) - overlap
                )
                if similarity >= threshold and query_id != ids[row]:
                    best[query_id] = min(
                        best.get(query_id, (0,)), (-similarity, ids[row])
                    )
            pairs = [
                (query_id, partner, float(-neg_score))
                for query_id, (neg_score, partner) in best.items()
            ]
            pair_type = pa.struct(
                {
                    "id": block["id"].type,
                    "partner": block["id"].type,
                    "similarity": pa.float64(),
                }
            )
            yield pa.RecordBatch.from_struct_array(pa.array(pairs, pair_type))

    schema = sets.selectExpr(
        "id", "id AS partner", "0D AS similarity"
    ).schema.toNullable()
    return _select_best_match(
        sets.select("id", "tags", bins).mapInArrow(scan_partition, schema)
    )


def _best_neighbours(
    pending: DataFrame, sets: DataFrame, threshold: Fraction, orders: int, seed: int
) -> DataFrame:
    """Return each pending set's most similar sorted neighbour, verified on the original tags rather than hashes."""
    similar_pairs = _filter_by_similarity(
        sorted_neighbours(sets, orders, seed), threshold
    )
    candidates = (
        similar_pairs.selectExpr("stack(2, id, partner, partner, id) AS (id, partner)")
        .distinct()
        .join(pending, "id")
        .join(sets.toDF("partner", "partner_tags"), "partner")
    )
    return _select_best_match(_filter_by_similarity(candidates, threshold))


def _select_best_match(pairs: DataFrame) -> DataFrame:
    return first_per_group(pairs, ["id"], [desc("similarity"), "partner"])


def _filter_by_similarity(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep pairs whose ``tags`` and ``partner_tags`` meet the Jaccard threshold, adding ``similarity``."""
    union_size = size("tags") + size("partner_tags") - col("both")
    return (
        pairs.withColumn("both", size(array_intersect("tags", "partner_tags")))
        .filter(col("both") * threshold.denominator >= union_size * threshold.numerator)
        .select("id", "partner", (col("both") / union_size).alias("similarity"))
    )


def _poisson_upper_bound(observed: int) -> float:
    """Return a 99.9% upper confidence bound on a Poisson mean, given the observed count."""
    return (math.sqrt(observed + 1) + 1.65) ** 2
