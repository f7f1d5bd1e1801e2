"""MinHash signatures, LSH band keys and odd sketches for word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips one bit. Equal
samples cancel in the XOR of two sketches, so the Hamming distance estimates how many samples differ. The estimate
is accurate when few differ, as with near duplicates, and the sketch is one sixteenth the size of the signature.
"""

import math
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import lengths_to_bounds, reduce_windows, mix
from larder.llm.words import Words

SAMPLES = 256
SKETCH_BITS = 512
_SAMPLE_NUMBERS = np.arange(1, SAMPLES + 1, dtype=np.uint64)
# Multiplying by an odd number permutes the odd 32-bit integers.
_MULTIPLIERS = mix(_SAMPLE_NUMBERS, _SAMPLE_NUMBERS).astype(np.uint32) | 1


@dataclass(frozen=True)
class SketchPlan:
    """LSH banding parameters and the minimum estimated similarity for a candidate pair to be verified."""

    bands: int
    band_samples: int
    least_estimate: float

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float
    ) -> "SketchPlan":
        """Return the most selective plan for the given similarity threshold.

        Banding and sketch filtering each miss a pair at the threshold with probability at most ``false_negative_rate``.
        """
        for band_samples in range(16, 0, -1):
            for bands in range(1, SAMPLES // band_samples + 1):
                if (1 - similarity**band_samples) ** bands <= false_negative_rate:
                    return cls(
                        bands,
                        band_samples,
                        float(
                            estimate_jaccard(
                                _max_hamming_distance(similarity, false_negative_rate)
                            )
                        ),
                    )
        raise ValueError(
            f"{SAMPLES} samples cannot find pairs of similarity {similarity} that reliably"
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per text and band."""
        keys = np.broadcast_to(
            _SAMPLE_NUMBERS[: self.bands], (len(signatures), self.bands)
        )
        for start in range(0, self.bands * self.band_samples, self.bands):
            keys = mix(keys, signatures[:, start : start + self.bands])
        return keys.view(np.int64)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their bounds. A text shorter than ``width`` is one shingle."""
    words = words.padded(width)
    hashes = reduce_windows(words.hashes, width, mix)[words.window_starts(width)]
    bounds = lengths_to_bounds(np.maximum(words.counts - width + 1, 0))
    for doc_hashes in np.split(hashes, bounds[1:-1]):
        doc_hashes.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[bounds] = True
    return (
        hashes[is_first_occurrence[:-1]],
        lengths_to_bounds(is_first_occurrence)[bounds],
    )


def min_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature: its minimum under each permutation, or zeros if the set is empty."""
    non_empty = np.flatnonzero(np.diff(bounds))
    elements = hashes.astype(np.uint32) | 1
    starts = bounds[non_empty]
    permuted = np.empty_like(elements)
    signatures = np.zeros((SAMPLES, len(bounds) - 1), np.uint32)
    for min_values, multiplier in zip(signatures, _MULTIPLIERS):
        min_values[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(signatures.T)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash signature into a parity bitmap, packed as bytes."""
    bit_indices = (mix(_SAMPLE_NUMBERS, signatures) % np.uint64(SKETCH_BITS)).astype(
        np.int64
    )
    bit_indices += SKETCH_BITS * np.arange(len(signatures))[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
    )
    return np.packbits((flip_counts & 1).astype(bool)).reshape(-1, SKETCH_BITS // 8)


def estimate_jaccard(hamming_distance: np.ndarray | int) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    return np.maximum(
        1
        + SKETCH_BITS
        / (4 * SAMPLES)
        * np.log(np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)),
        0,
    )


def _max_hamming_distance(similarity: float, false_negative_rate: float) -> int:
    """Return the distance that a pair of this similarity exceeds with probability at most ``false_negative_rate``.

    The number of differing samples is binomial, and each flips two random bits of the XOR.
    """
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    conditional_pmf = (set_bit_fraction == 0).astype(float)
    distance_pmf = np.zeros(SKETCH_BITS + 1)
    for n_differing in range(SAMPLES + 1):
        probability = (
            math.comb(SAMPLES, n_differing)
            * (1 - similarity) ** n_differing
            * similarity ** (SAMPLES - n_differing)
        )
        distance_pmf += float(probability) * conditional_pmf
        for _ in range(2):
            conditional_pmf = np.roll(
                conditional_pmf * (1 - set_bit_fraction), 1
            ) + np.roll(conditional_pmf * set_bit_fraction, -1)
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - false_negative_rate))
