"""Approximate maximum inner product search over an inverted file (IVF) index, scanned by ``dimension_scan``.

Centroids are trained on a bounded sample, which is also used to estimate how many lists a query must probe. Each
vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split into equal-sized
shards, so a large list spans several tasks and small lists share one. Each shard is shuffled once, and the queries
that probe it are streamed against it in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from larder.functions.numbers import is_finite
from larder.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    list_lengths,
    lengths_to_segment_ids,
    ranges,
    run_bounds,
)
from larder.llm.batches import (
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from larder.llm.dimension_scan import (
    Rotation,
    VectorBlocks,
    normalize_vectors,
    scan_lists,
)
from larder.llm.fitting import bounded_sample
from larder.operators.ranking import top_per_group
from larder.operators.reshape import create_small_df
from larder.sources.scratch import materialize

RESULT = "query_id long, rank int, vec_id long, score double"
_K_MEANS_PASSES = 10
_MIN_SAMPLES_PER_LIST = 16
_LEAST_SAMPLE = 32_768
_LEAST_SHARD_VECTORS = 4_096
_MOST_SHARD_NUMBERS = 1 << 23
# Approximate number of elements per chunk of the vector-centroid similarity matrix.
_CELLS_AT_ONCE = 1 << 22
_TRIAL_QUERIES = 256


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``rows`` holds every valid ``id`` and ``vector`` with its assigned ``list``.

    The size of the other fields is bounded by the sample size.
    """

    rows: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    probes: int


def build_index(
    vectors_df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    recall: float = 0.97,
    sample_size: int = 1 << 19,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows, training the centroids on half of a sample of at most ``sample_size`` rows.

    The number of lists is the square root of the row count, and the sample grows with it; once the sample is capped,
    there is one list per 32 sampled rows. The probe count is the smallest that reaches the target ``recall`` of the
    true top ``k`` on the held-out half; a recall of 1 probes every list. A row is invalid if its integer key is null,
    or its vector is null, all zeros, or contains a null or non-finite value. Shorter vectors are treated as
    zero-padded to the longest. Other columns are ignored.
    """
    valid_df = _select_valid_vectors(vectors_df, key, vector)
    dimensions, count = valid_df.agg(F.max(size("vector")), F.count("*")).first()
    if not count:
        return VectorIndex(
            valid_df.withColumn("list", lit(0)),
            np.zeros((0, 0)),
            np.zeros(0, np.int64),
            0,
        )

    sample_size = min(
        max(2 * _MIN_SAMPLES_PER_LIST * math.isqrt(count), _LEAST_SAMPLE), sample_size
    )
    sample = _to_matrix(
        bounded_sample(valid_df, sample_size, "id", seed, count).toArrow()["vector"],
        dimensions,
    )
    training, holdout = sample[::2], sample[1::2]
    centroids = _k_means(
        training, max(min(math.isqrt(count), len(training) // _MIN_SAMPLES_PER_LIST), 1)
    )
    probes = _estimate_num_probes(holdout, centroids, k, recall)

    def assign_lists(batch: pa.Array) -> Columns:
        return [
            _nearest_centroids(
                normalize_vectors(_to_matrix(batch, dimensions))[0], centroids
            )
        ]

    indexed_df = materialize(
        with_computed_columns(valid_df, "list int", assign_lists, col("vector"))
    )
    sizes = dict(indexed_df.groupBy("list").count().collect())
    return VectorIndex(
        indexed_df,
        centroids,
        np.array([sizes.get(i, 0) for i in range(len(centroids))]),
        probes,
    )


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    block_dimensions: int = 16,
    significance: float = 0.002,
    shard_vectors: int | None = None,
    block_queries: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id.
    A query excludes rows with its own id, and matches all remaining rows if there are fewer than ``k``. Invalid
    queries, or an empty input on either side, produce no rows. Duplicate indexed rows are separate candidates;
    queries are deduplicated by id, keeping the maximum vector. A query with more dimensions than the index raises
    an error.

    Each task holds ``shard_vectors`` indexed vectors and ``block_queries`` queries in memory. The default is one shard
    per core, capped at about eight million values per shard. A query is replicated to every shard it probes.
    """
    spark = queries_df.sparkSession
    if not len(index.centroids):
        return create_small_df(spark, RESULT)
    dimensions = index.centroids.shape[1]
    deduped_df = (
        _select_valid_vectors(queries_df, key, vector)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    count = int(index.list_sizes.sum())
    vectors_per_core = max(
        math.ceil(count / spark.sparkContext.defaultParallelism), _LEAST_SHARD_VECTORS
    )
    shard_vectors = shard_vectors or min(
        vectors_per_core, math.ceil(_MOST_SHARD_NUMBERS / dimensions)
    )

    route = partial(
        _route_queries,
        index.centroids,
        index.list_sizes,
        index.probes,
        k,
        shard_vectors,
    )
    routed_df = map_batches(
        deduped_df,
        f"shard long, id long, vector {dict(deduped_df.dtypes)['vector']}, lists array<int>",
        route,
    )
    layout = zip(
        range(len(index.list_sizes)),
        lengths_to_bounds(index.list_sizes).tolist(),
        index.list_sizes.tolist(),
    )
    position = col("first") + pmod(xxhash64("id", "vector"), "size")
    indexed_df = index.rows.join(
        broadcast(create_small_df(spark, "list int, first long, size long", layout)),
        "list",
    ).select(
        floor(position / shard_vectors).alias("shard"),
        "id",
        "vector",
        array("list").alias("lists"),
    )
    combined_df = indexed_df.withColumn("asks", lit(False)).union(
        routed_df.withColumn("asks", lit(True))
    )
    sharded_df = combined_df.repartitionById(
        math.ceil(count / shard_vectors), col("shard").cast("int")
    )
    scan = partial(
        _scan_shard,
        Rotation.draw(dimensions, block_dimensions, significance, seed),
        k,
        block_queries,
    )
    candidates_df = map_batches(
        sharded_df.sortWithinPartitions("asks", "id"),
        "query_id long, vec_id long, score double",
        scan,
    )
    ranked_df = top_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_valid_vector = forall("vector", lambda x: is_finite(x)) & exists(
        "vector", lambda x: x != 0
    )
    return vectors_df.filter(col("id").isNotNull() & is_valid_vector)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"A vector has {lengths.max()} dimensions, but the index has {dimensions}"
        )
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _CELLS_AT_ONCE + 1
    )
    return np.concatenate([np.argmax(chunk @ centroids.T, axis=1) for chunk in chunks])


def _k_means(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit unit-length centroids with spherical k-means, initialised from the first rows of the sample."""
    if not len(sample):
        return np.eye(1, sample.shape[1])
    unit_vectors = normalize_vectors(sample)[0].astype(np.float32)
    centroids = unit_vectors[:count].copy()
    for _ in range(_K_MEANS_PASSES):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(
            cluster_sums, _nearest_centroids(unit_vectors, centroids), unit_vectors
        )
        is_nonzero = cluster_sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(cluster_sums[is_nonzero])[0]
    return centroids


def _estimate_num_probes(
    holdout: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall``, using a brute-force search of the holdout as ground truth."""
    if recall >= 1 or len(holdout) <= k + 1:
        return len(centroids)
    unit_vectors = normalize_vectors(holdout)[0]
    centroid_scores = unit_vectors[:_TRIAL_QUERIES] @ centroids.T
    scores = unit_vectors[:_TRIAL_QUERIES] @ holdout.T
    np.fill_diagonal(scores, -np.inf)
    top_k_list_ids = _nearest_centroids(unit_vectors, centroids)[
        np.argpartition(scores, -k, axis=1)[:, -k:]
    ]
    list_ranks = np.argsort(np.argsort(-centroid_scores, axis=1, kind="stable"), axis=1)
    return (
        int(
            np.quantile(
                np.take_along_axis(list_ranks, top_k_list_ids, axis=1),
                recall,
                method="higher",
            )
        )
        + 1
    )


def _route_queries(
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    k: int,
    shard_vectors: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Emit one row per query and probed shard, with the lists to probe in that shard, nearest first."""
    bounds = lengths_to_bounds(sizes)
    first_shard = bounds[:-1] // shard_vectors
    shard_counts = np.where(
        sizes > 0, (bounds[1:] - 1) // shard_vectors - first_shard + 1, 0
    )
    for batch in split_batches(
        batches, "vector", max((4 << 20) // int(shard_counts.sum()), 1)
    ):
        unit_vectors = normalize_vectors(
            _to_matrix(batch["vector"], centroids.shape[1])
        )[0]
        probe_order = np.argsort(-unit_vectors @ centroids.T, axis=1, kind="stable")
        needs_more_candidates = (
            np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order] <= k
        )
        query_idx, ranks = np.nonzero(
            (np.arange(len(centroids)) < probes) | needs_more_candidates
        )
        list_ids = probe_order[query_idx, ranks]
        shard_ids = ranges(first_shard[list_ids], shard_counts[list_ids])
        query_idx = np.repeat(query_idx, shard_counts[list_ids])
        list_ids = np.repeat(list_ids, shard_counts[list_ids])
        sort_order = np.lexsort((shard_ids, query_idx))
        group_bounds = run_bounds(query_idx[sort_order], shard_ids[sort_order])
        first_idx = sort_order[group_bounds[:-1]]
        yield [
            shard_ids[first_idx],
            *batch.take(query_idx[first_idx]).columns,
            to_list_array(list_ids[sort_order], group_bounds),
        ]


def _scan_shard(
    rotation: Rotation, k: int, block_queries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Buffer the shard's indexed vectors, which must precede its queries, then scan them for each query block."""

    def to_vector_blocks(rows: pa.RecordBatch) -> VectorBlocks:
        return VectorBlocks(
            rows["id"].to_numpy(),
            _to_matrix(rows["vector"], len(rotation.matrix)),
            rotation,
        )

    buffered_batches, indexed_vectors = [], None
    for batch in batches:
        query_offset = batch["asks"].false_count
        if query_offset:
            buffered_batches.append(batch[:query_offset])
        if indexed_vectors is None and buffered_batches and query_offset < len(batch):
            rows = pa.concat_batches(buffered_batches)
            rows = rows.take(pc.sort_indices(rows["lists"].flatten()))
            indexed_vectors = to_vector_blocks(rows)
            list_ids = rows["lists"].flatten().to_numpy()
        for start in (
            range(query_offset, len(batch), block_queries) if indexed_vectors else ()
        ):
            queries = batch[start : start + block_queries]
            lengths = list_lengths(queries["lists"])
            probed_list_ids = queries["lists"].flatten().to_numpy()
            min_list_id = min(list_ids[0], probed_list_ids.min())
            max_list_id = max(list_ids[-1], probed_list_ids.max())
            probe_ranks = np.full((len(queries), max_list_id - min_list_id + 1), np.inf)
            probe_ranks[
                lengths_to_segment_ids(lengths), probed_list_ids - min_list_id
            ] = ranges(np.zeros_like(lengths), lengths)
            yield scan_lists(
                to_vector_blocks(queries),
                probe_ranks,
                indexed_vectors,
                list_ids - min_list_id,
                rotation,
                k,
            )
