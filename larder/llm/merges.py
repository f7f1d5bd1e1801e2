"""Vectorized BPE merges over the symbols of many words stored in one flat array.

Each round merges the lowest-ranked pair in every word. Ranks are looked up by binary search over the sorted keys
of all mergeable pairs. After the first round, only pairs created by a merge are looked up.
"""

import numpy as np
import pyarrow as pa

from larder.llm.arrays import to_list_array, flatten_bytes, changes

_NO_MERGE = np.iinfo(np.int32).max
# Bytes that map to their own code point in vocabulary files. The rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class MergeTable:
    """Merge rules for a byte-level BPE ``model`` loaded from a ``tokenizers`` file."""

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type", "BPE") != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("only plain byte-level BPE is supported")
        vocabulary = model["vocab"]
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._id_of_byte, self._id_of_last_byte = (
            np.array([vocabulary[char + suffix] for char in alphabet], np.int32)
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        # A sentinel ID outside the vocabulary terminates each word and never merges.
        self._end = max(vocabulary.values()) + 1

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs],
            np.int32,
        )
        left, right, self._merged = merges.T
        rank_by_token = np.full(self._end, -1)
        rank_by_token[self._merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge is listed before one that makes its parts")
        self._pair_keys, self._pair_ranks = np.unique(
            self._key(left, right), return_index=True
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token IDs. Fully merged words are set aside, so later rounds are cheaper."""
        word_bytes, bounds = flatten_bytes(words)
        symbols = self._id_of_byte[word_bytes]
        symbols[bounds[1:] - 1] = self._id_of_last_byte[word_bytes[bounds[1:] - 1]]
        symbols = np.insert(symbols, bounds[1:], self._end)

        active_words = np.arange(len(words))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        finished_words = [active_words[:0]]
        finished_symbols = [symbols[:0]]
        while len(active_words):
            bounds = np.append(0, np.flatnonzero(symbols == self._end) + 1)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, np.diff(bounds))
            keep_mask = target_ranks != _NO_MERGE
            finished_words.append(active_words[min_ranks == _NO_MERGE])
            finished_symbols.append(symbols[~keep_mask])
            active_words = active_words[min_ranks != _NO_MERGE]

            positions = np.flatnonzero(keep_mask & (ranks == target_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            run_start = np.maximum.accumulate(
                np.where(changes(positions - np.arange(len(positions))), positions, 0)
            )
            positions = positions[(positions - run_start) % 2 == 0]
            symbols[positions], ranks[positions], keep_mask[positions + 1] = (
                self._merged[ranks[positions]],
                -1,
                False,
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(ranks < 0)
            ranks[positions] = self._rank(symbols[positions], symbols[positions + 1])
            ranks[positions - 1] = self._rank(
                symbols[positions - 1], symbols[positions]
            )

        symbols = np.concatenate(finished_symbols)
        bounds = np.append(
            0, np.flatnonzero(symbols == self._end) - np.arange(len(words))
        )
        return to_list_array(symbols[symbols != self._end], bounds).take(
            np.argsort(np.concatenate(finished_words))
        )

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._end + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE``, looking up each distinct pair only once."""
        pairs = pa.array(self._key(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.minimum(
            np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1
        )
        ranks = np.where(
            self._pair_keys[positions] == keys, self._pair_ranks[positions], _NO_MERGE
        )
        return ranks.astype(np.int32)[pairs.indices.to_numpy()]
