"""Tests that item embeddings match a NumPy reference and keep shuffle size bounded."""

import random

import numpy as np

from larder.models.embeddings import DEGREE_PRIOR, embed_items
from larder.operators.reshape import create_small_df
from tests.support import collect_rows, measure_shuffle_write

ITEMS, SESSIONS, DIMENSIONS = 300, 10_000, 32


def test_embeddings_match_matrix_products_and_are_not_shuffled_per_edge(spark):
    rng = random.Random(0)
    rows = [
        (item, "session", context)
        for context in range(SESSIONS)
        for item in rng.sample(range(ITEMS), 4)
    ]
    rows += [
        (item, "tag", SESSIONS + tag)
        for tag, count in enumerate([ITEMS, 280, 30])
        for item in range(count)
    ]
    edges = create_small_df(spark, "item int, kind string, context int", rows)
    actual = {}
    shuffle_bytes = measure_shuffle_write(
        spark, lambda: actual.update(collect_rows(embed_items(edges, DIMENSIONS, 3, 0)))
    )

    matrix = np.zeros((ITEMS, SESSIONS + 3))
    matrix[[row[0] for row in rows], [row[2] for row in rows]] = 1
    by_kind = [
        block / np.sqrt(block.sum(1, keepdims=True) + DEGREE_PRIOR)
        for block in np.hsplit(matrix, [SESSIONS])
    ]
    matrix = np.hstack(by_kind) / np.sqrt(matrix.sum(0) + DEGREE_PRIOR)
    init_exprs = [
        f"xxhash64(xxhash64(kind, context), 0, 'axis{axis}') / 9e18"
        for axis in range(DIMENSIONS)
    ]
    initial = np.array(
        collect_rows(
            edges.drop("item").distinct().orderBy("context").selectExpr(*init_exprs)
        )
    )
    u, _, vt = np.linalg.svd(
        np.linalg.matrix_power(matrix @ matrix.T, 3) @ matrix @ initial,
        full_matrices=False,
    )
    expected = u @ vt / np.linalg.norm(u, axis=1, keepdims=True)

    np.testing.assert_allclose(
        [actual[item] for item in range(ITEMS)], expected, atol=1e-7
    )
    assert shuffle_bytes < 1.5 * len(rows) * 8 * DIMENSIONS
