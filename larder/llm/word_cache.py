"""Per-word cache of token ids, which avoids re-encoding words that recur throughout a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import to_list_array


class WordCache:
    """An LRU cache of token ids by word, backed by Arrow arrays and limited to roughly ``max_bytes``."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._age = np.zeros(0, np.int32)

    def encode_texts(
        self, vocabulary: pa.Array, codes: np.ndarray, bounds: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids, given its words as ``codes`` into a ``vocabulary`` of distinct words."""
        # Build the hash table from the batch's words and probe it with the cached words to keep the table small.
        vocab_idx = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        cache_misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        self._age = np.append(
            np.where(vocab_idx >= 0, 0, self._age + 1),
            np.zeros(len(cache_misses), np.int32),
        )

        ids_by_word = self._ids.take(cache_idx).take(codes)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            recent = np.argsort(self._age)[: len(self._age) // 2]
            self._words, self._ids, self._age = (
                self._words.take(recent),
                self._ids.take(recent),
                self._age[recent],
            )
        return to_list_array(ids_by_word.values, ids_by_word.offsets.to_numpy()[bounds])
