"""Scan inverted lists one block of dimensions at a time, pruning candidates early.

Implements adaptive dimension sampling (Gao and Long, 2023). After a random rotation, the fraction of a squared
distance in the first j of d dimensions follows Beta(j/2, (d - j)/2). If a candidate's partial distance makes it
unlikely to reach the query's top k, it is pruned without reading its remaining dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from larder.llm.arrays import changes, run_bounds

_VECTORS_PER_STEP = 128
# Allows for rounding error in single-precision partial distances.
_TOLERANCE = 1e-5


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows scaled to unit length, and their original L2 norms. Rows must be non-zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms).ravel()


@dataclass(frozen=True)
class Rotation:
    """A random orthogonal matrix, its column blocks, and an upper bound on the distance fraction after each block."""

    matrix: np.ndarray
    block_ends: np.ndarray
    share_limits: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, block_dimensions: int, significance: float, seed: int
    ) -> "Rotation":
        """Sample a rotation. ``significance`` is the per-test probability of pruning a borderline top-k candidate."""
        matrix = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )[0]
        block_ends = np.arange(block_dimensions, dimensions, block_dimensions)
        # Substituting sin(angle)^2 for the fraction makes the Beta density smooth enough to integrate on a grid.
        angles = np.linspace(0, np.pi / 2, 20_001)[1:-1]
        limits = []
        for block_end in block_ends:
            log_density = (block_end - 1) * np.log(np.sin(angles)) + (
                dimensions - block_end - 1
            ) * np.log(np.cos(angles))
            cdf = np.cumsum(np.exp(log_density - log_density.max()))
            limits.append(
                np.sin(angles[np.searchsorted(cdf, (1 - significance) * cdf[-1])]) ** 2
            )
        return cls(
            matrix,
            block_ends,
            np.append(limits if significance else np.ones(len(limits)), 1.0),
        )


class VectorBlocks:
    """Vectors laid out for scanning: rotated unit vectors in column blocks, and the originals in column-major order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        unit_vectors, self.lengths = normalize_vectors(vectors)
        blocks = np.split(
            (unit_vectors @ rotation.matrix).astype(np.float32),
            rotation.block_ends,
            axis=1,
        )
        self.blocks = [np.ascontiguousarray(block) for block in blocks]
        self.squares = [np.einsum("ij,ij->i", block, block) for block in blocks]


class TopKCandidates:
    """The running top ``k`` candidates per query, and the minimum score (``floor``) a new candidate must reach."""

    def __init__(self, query_count: int, k: int):
        self.floor = np.full(query_count, -np.inf)
        self._k, self._waiting = k, 0
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer candidates that meet the score threshold, and merge them once enough have accumulated."""
        meets_threshold = scores >= self.floor[query_idx]
        self._found.append(
            (query_idx[meets_threshold], ids[meets_threshold], scores[meets_threshold])
        )
        self._waiting += meets_threshold.sum()
        if 2 * self._waiting > self._k * len(self.floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the buffer, update the thresholds, and return the query index, id and score of each top-k candidate."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order))
        ranks -= np.maximum.accumulate(np.where(changes(query_idx[order]), ranks, 0))
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self.floor[query_idx[kth]] = scores[kth]
        self._found, self._waiting = [(query_idx[top_k], ids[top_k], scores[top_k])], 0
        return self._found[0]


def scan_lists(
    queries: VectorBlocks,
    probe_ranks: np.ndarray,
    stored: VectorBlocks,
    list_ids: np.ndarray,
    rotation: Rotation,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, stored id and inner product of each query's top ``k`` matches in its probed lists.

    ``list_ids`` is sorted and gives the inverted list of each stored vector. ``probe_ranks`` has one row per query and
    one column per list, and is infinite where the list is not probed. Matches with the query's own id are excluded.
    """
    top_k = TopKCandidates(len(queries.ids), k)
    is_probed = np.isfinite(probe_ranks)
    is_nearest = probe_ranks == probe_ranks.min(axis=1, keepdims=True)
    # Scan each query's nearest list first to establish a score threshold for pruning.
    for probe_mask in (is_probed & is_nearest, is_probed & ~is_nearest):
        for rows in _iter_scan_slices(list_ids):
            if len(active_idx := np.flatnonzero(probe_mask[:, list_ids[rows.start]])):
                query_idx, stored_idx = prune_candidates(
                    queries, active_idx, top_k.floor[active_idx], stored, rows, rotation
                )
                not_self = queries.ids[query_idx] != stored.ids[stored_idx]
                query_idx = query_idx[not_self]
                stored_idx = stored_idx[not_self]
                scores = np.zeros(len(query_idx))
                for query_column, stored_column in zip(queries.columns, stored.columns):
                    scores += query_column[query_idx] * stored_column[stored_idx]
                top_k.offer(query_idx, stored.ids[stored_idx], scores)
        positions, ids, scores = top_k.settle()
    return queries.ids[positions], ids, scores


def prune_candidates(
    queries: VectorBlocks,
    active_idx: np.ndarray,
    min_scores: np.ndarray,
    stored: VectorBlocks,
    rows: slice,
    rotation: Rotation,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (active query, stored row) pairs that pass every partial distance test."""
    # An inner product reaches the minimum score iff the squared distance between the unit vectors is within this bound.
    max_dist = (
        2
        - 2 * (min_scores / queries.lengths[active_idx])[:, None] / stored.lengths[rows]
    )
    products = queries.blocks[0][active_idx] @ stored.blocks[0][rows].T
    partial_dist = (
        queries.squares[0][active_idx, None] + stored.squares[0][rows] - 2 * products
    )
    keep = np.nonzero(partial_dist <= rotation.share_limits[0] * max_dist + _TOLERANCE)
    query_idx = active_idx[keep[0]]
    stored_idx = rows.start + keep[1]
    partial_dist = partial_dist[keep]
    max_dist = max_dist[keep]
    for block, limit in enumerate(rotation.share_limits[1:], 1):
        diffs = queries.blocks[block].take(query_idx, axis=0) - stored.blocks[
            block
        ].take(stored_idx, axis=0)
        partial_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep = np.flatnonzero(partial_dist <= limit * max_dist + _TOLERANCE)
        query_idx = query_idx[keep]
        stored_idx = stored_idx[keep]
        partial_dist = partial_dist[keep]
        max_dist = max_dist[keep]
    return query_idx, stored_idx


def _iter_scan_slices(list_ids: np.ndarray) -> Iterator[slice]:
    for start, stop in pairwise(run_bounds(list_ids)):
        for offset in range(start, stop, _VECTORS_PER_STEP):
            yield slice(offset, min(offset + _VECTORS_PER_STEP, stop))
