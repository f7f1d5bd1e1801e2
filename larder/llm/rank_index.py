"""A learned index over sorted offsets: a piecewise linear model predicts a rank's offset, and a residual corrects it.

Every prediction is within ``max_error``, so a residual takes one byte instead of the eight needed for an offset.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import lengths_to_bounds, ranges

MAX_ERROR = 127
_MAX_SEGMENT_LENGTH = 2048
# Slopes are fixed-point numbers so that fitting and prediction round identically on every machine.
_SLOPE_BITS = 16


@dataclass(frozen=True)
class RankIndex:
    """A piecewise linear index: ``first_rank``, ``first_offset`` and ``slope`` per segment, and a residual per rank."""

    first_rank: np.ndarray
    first_offset: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(
        cls, chunks: Iterable[np.ndarray], max_error: int = MAX_ERROR
    ) -> "RankIndex":
        """Build an index from consecutive chunks of offsets, holding only one full chunk in memory at a time."""
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(f"max_error must lie between 0 and {MAX_ERROR}")
        segments = [np.empty((3, 0), np.int64)]
        residuals = [np.empty(0, np.int8)]
        base_rank = 0
        for offsets in chunks:
            chunk_segments, chunk_residuals = _fit_segments(offsets, max_error)
            chunk_segments[0] += base_rank
            segments.append(chunk_segments)
            residuals.append(chunk_residuals)
            base_rank += len(offsets)
        return cls(*np.hstack(segments), np.concatenate(residuals))

    def __len__(self) -> int:
        return len(self.residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Predict the offsets of the given ranks, to within the error bound."""
        segment = np.searchsorted(self.first_rank, ranks, "right") - 1
        return self.first_offset[segment] + (
            self.slope[segment] * (ranks - self.first_rank[segment]) >> _SLOPE_BITS
        )

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets of the given ranks."""
        return self.predict(ranks) + self.residuals[ranks]

    def ranks(self, offsets: np.ndarray) -> np.ndarray:
        """Count the indexed offsets smaller than each given offset, using binary search."""
        lower_bounds = np.zeros(len(offsets), np.int64)
        for bit in reversed(range(len(self).bit_length())):
            candidate_ranks = np.minimum(lower_bounds + (1 << bit), len(self))
            lower_bounds = np.where(
                self.offsets(candidate_ranks - 1) < offsets,
                candidate_ranks,
                lower_bounds,
            )
        return lower_bounds


def _fit_segments(offsets: np.ndarray, max_error: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit a line through each segment's endpoints, bisecting segments until the error is within ``max_error``."""
    residuals = np.empty(len(offsets), np.int8)
    accepted_segments = [np.empty((3, 0), np.int64)]
    starts = np.arange(0, len(offsets), _MAX_SEGMENT_LENGTH)
    sizes = np.minimum(len(offsets) - starts, _MAX_SEGMENT_LENGTH)
    while len(starts):
        slopes = (
            offsets[starts + sizes - 1] - offsets[starts] << _SLOPE_BITS
        ) // np.maximum(sizes - 1, 1)
        ranks = ranges(starts, sizes)
        intercepts = (offsets[starts] << _SLOPE_BITS) - slopes * starts
        errors = offsets[ranks] - (
            np.repeat(slopes, sizes) * ranks + np.repeat(intercepts, sizes)
            >> _SLOPE_BITS
        )
        # Residuals of a segment that exceeds the error bound are overwritten after it is bisected.
        residuals[ranks] = errors
        within_bound = (
            np.maximum.reduceat(np.abs(errors), lengths_to_bounds(sizes)[:-1])
            <= max_error
        )
        accepted_segments.append(
            np.stack([starts, offsets[starts], slopes])[:, within_bound]
        )
        starts, sizes, left_sizes = (
            starts[~within_bound],
            sizes[~within_bound],
            sizes[~within_bound] // 2,
        )
        starts = np.concatenate([starts, starts + left_sizes])
        sizes = np.concatenate([left_sizes, sizes - left_sizes])
    segments = np.hstack(accepted_segments)
    return segments[:, np.argsort(segments[0])], residuals
