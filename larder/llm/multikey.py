"""Multikey quicksort (Bentley and Sedgewick, 1997) for strings stored in a shared buffer.

Strings are partitioned three ways on one character, and only the partition equal to the pivot advances to the next
character, so known common prefixes are never partitioned on again. A character here is an eight-byte word, and all
active partitions are split together using vectorized operations. For the first character, every distinct value is
used as a pivot at once.
"""

import numpy as np

WORD_BYTES = 8
# After every this many matching words, compare a partition's full strings and stop early if they are all equal.
_COMPARE_EVERY = 4


def uint64_word_view(buffer: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a big-endian uint64, which sorts like the bytes."""
    return np.ndarray(max(len(buffer) - WORD_BYTES + 1, 0), ">u8", buffer, strides=(1,))


def word_offsets(start: int, stop: int) -> np.ndarray:
    """Return the word offsets covering a range of at least eight bytes. The last two words may overlap."""
    return np.minimum(np.arange(start, stop, WORD_BYTES), stop - WORD_BYTES)


def multikey_ranks(
    buffer: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Rank each string by the number of smaller strings. A string consists of the words at ``offsets`` from its start."""
    words = uint64_word_view(buffer)
    ranks = np.zeros(len(starts), np.int64)
    # Each partition pivots on its last string, so a single shuffle randomizes all pivots.
    string_ids = np.random.default_rng(0).permutation(len(starts))
    keys = words[starts[string_ids] + offsets[0]].astype(np.uint64)
    _, partition_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    base_ranks = sizes.cumsum() - sizes
    depth = np.zeros(len(sizes), np.int64)
    length = offsets.max() + WORD_BYTES
    full_strings = np.ndarray(
        max(len(buffer) - length + 1, 0), f"S{length}", buffer, strides=(1,)
    )
    while len(string_ids):
        pivots = np.empty(len(depth), np.uint64)
        pivots[partition_ids] = keys
        pivot = pivots[partition_ids]
        equals_pivot = keys == pivot
        partition_ids = 3 * partition_ids + equals_pivot + 2 * (keys > pivot)
        sizes = np.bincount(partition_ids, minlength=3 * len(depth)).reshape(-1, 3)
        base_ranks = (base_ranks[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depth = (depth[:, None] + (0, 1, 0)).ravel()

        is_active = (sizes.ravel() > 1) & (depth < len(offsets))
        check_indices = np.flatnonzero(
            equals_pivot & (is_active & (depth % _COMPARE_EVERY == 0))[partition_ids]
        )
        if len(check_indices):
            check_partitions = partition_ids[check_indices]
            check_starts = starts[string_ids[check_indices]]
            ref_starts = np.empty(len(depth), np.int64)
            ref_starts[check_partitions], is_active[check_partitions] = (
                check_starts,
                False,
            )
            is_active[
                check_partitions[
                    full_strings[check_starts]
                    != full_strings[ref_starts[check_partitions]]
                ]
            ] = True
        keep_mask = is_active[partition_ids]
        if not keep_mask.all():
            ranks[string_ids[~keep_mask]] = base_ranks[partition_ids[~keep_mask]]
            string_ids = string_ids[keep_mask]
            keys = keys[keep_mask]
            partition_ids = partition_ids[keep_mask]
            equals_pivot = equals_pivot[keep_mask]
        advance_indices = np.flatnonzero(equals_pivot)
        keys[advance_indices] = words[
            starts[string_ids[advance_indices]]
            + offsets[depth[partition_ids[advance_indices]]]
        ]
        partition_ids = (np.cumsum(is_active) - 1)[partition_ids]
        base_ranks = base_ranks[is_active]
        depth = depth[is_active]
    return ranks


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length for each pair of corresponding rows in two byte matrices."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        mismatches.shape[1],
    )
