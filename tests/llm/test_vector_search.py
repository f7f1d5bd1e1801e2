"""Tests for inner-product vector search against a brute-force baseline on random vectors."""

from unittest import mock

import numpy as np
import pytest

from larder.llm import jobs, vector_search
from larder.llm.dimension_scan import Rotation, VectorBlocks, prune_candidates
from larder.llm.tables import read_corpus_table
from larder.llm.vector_search import build_index, search
from tests.llm.brute_force import nearest_neighbor_rows
from tests.support import assert_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors(count: int, dimensions: int, clusters: int) -> np.ndarray:
    rng = np.random.default_rng(clusters)
    centers = rng.standard_normal((clusters, dimensions))[
        rng.integers(clusters, size=count)
    ]
    return (centers + 0.5 * rng.standard_normal((count, dimensions))) * rng.uniform(
        0.5, 2, (count, 1)
    )


@pytest.mark.parametrize("clusters", [30, 4000])
def test_recall_and_exact_scores(table, clusters):
    rows = list(enumerate(random_vectors(4000, 64, clusters).tolist()))
    vectors = table(rows, VECTORS_SCHEMA)
    index = build_index(vectors)
    actual = collect_rows(
        search(
            index,
            vectors.filter("vec_id % 20 = 0"),
            shard_vectors=500,
            block_queries=64,
        )
    )
    expected = {
        (query, *rest)
        for query, _, *rest in nearest_neighbor_rows(rows, range(0, 4000, 20), 20)
    }
    assert len(actual) == len(expected) and index.probes < len(index.centroids)
    assert len(expected & {(query, *rest) for query, _, *rest in actual}) >= 0.93 * len(
        expected
    )


def test_skewed_inverted_list_is_sharded_and_ties_break_by_lowest_id(table):
    matrix = random_vectors(900, 20, 900)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = table(rows, VECTORS_SCHEMA)
    actual = search(
        build_index(vectors, recall=1),
        vectors.filter("vec_id % 20 = 0"),
        significance=0,
        shard_vectors=50,
    )
    assert_rows(actual, nearest_neighbor_rows(rows, range(0, 900, 20), 20))


def test_partial_distances_prune_most_candidates_and_retain_top_k():
    matrix = random_vectors(1100, 64, 30)
    rotation = Rotation.draw(64, 16, 0.002, 0)
    first_test_only = Rotation(
        rotation.matrix, rotation.block_ends, rotation.share_limits[:1]
    )
    queries, corpus = (
        VectorBlocks(np.arange(len(part)), part, rotation)
        for part in (matrix[:100], matrix[100:])
    )
    scores = matrix[:100] @ matrix[100:].T
    cutoffs = np.sort(scores, axis=1)[:, -10]
    query_idx, corpus_idx = prune_candidates(
        queries, np.arange(100), cutoffs, corpus, slice(0, 1000), first_test_only
    )
    assert (
        len(query_idx) < 0.1 * scores.size
        and (scores[query_idx, corpus_idx] >= cutoffs[query_idx]).sum() >= 995
    )


def test_handles_invalid_vectors_duplicates_and_small_inputs(table):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(
        [(*row, "x") for row in [*rows, *enumerate(invalid, 3)]],
        f"{VECTORS_SCHEMA}, id string",
    )
    expected = [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, -1.0),
        (1, 2, 0, -2.0),
        (1, 3, 0, -2.0),
    ]
    index = build_index(vectors)
    assert_rows(search(index, vectors.filter("vec_id IS DISTINCT FROM 2")), expected)
    assert (
        search(index, vectors.limit(0)).isEmpty()
        and search(build_index(vectors.limit(0)), vectors).isEmpty()
    )
    assert search(build_index(vectors.limit(1)), vectors.limit(1)).isEmpty()


def test_variable_length_vectors_are_zero_padded(table):
    vectors = table(
        [(1, [2.0]), (2, [1.0, 3.0]), (3, [1.0, 1.0]), (4, [0.0, 1.0, 5.0])],
        VECTORS_SCHEMA,
    )
    padded = [(1, [2, 0, 0]), (2, [1, 3, 0]), (3, [1, 1, 0]), (4, [0, 1, 5])]
    assert_rows(
        search(build_index(vectors), vectors),
        nearest_neighbor_rows(padded, range(1, 5), 20),
    )


def test_indexed_vectors_are_shuffled_once_regardless_of_query_block_count(table):
    vectors = table(enumerate(random_vectors(600, 8, 600).tolist()), VECTORS_SCHEMA)
    with mock.patch.object(
        vector_search, "map_batches", wraps=vector_search.map_batches
    ) as map_batches_spy:
        search(build_index(vectors), vectors, shard_vectors=200, block_queries=10)
    shuffled = map_batches_spy.call_args.args[0]
    assert (
        shuffled.filter("NOT asks").count() == 600
        and shuffled.filter("asks").count() <= 3 * 600
    )


def test_nearest_vectors_job_queries_every_twentieth_id_with_90_percent_recall(
    spark, medium_dir
):
    rows = collect_rows(
        read_corpus_table(spark, medium_dir, "embeddings").select("vec_id", "embedding")
    )
    exact = nearest_neighbor_rows(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = collect_rows(jobs.nearest_vectors(spark, medium_dir))
    assert_rows([row[:2] for row in actual], [row[:2] for row in exact])
    assert len(
        {(row[0], *row[2:]) for row in actual} & {(row[0], *row[2:]) for row in exact}
    ) >= 0.9 * len(exact)
