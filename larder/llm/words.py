"""Vectorised word splitting. A word is a run of characters other than space and U+0009 to U+000D."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from larder.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_lengths,
    lengths_to_segment_ids,
    ranges,
    run_bounds,
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` indexes into a ``vocabulary`` of distinct words, and ``bounds`` holds the texts' offsets into ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a column of texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_bounds(list_lengths(word_lists)),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def padded(self, width: int) -> "Words":
        """Pad non-empty texts of fewer than ``width`` words with empty words, so that each has one window."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.bounds[1:], pad_counts), len(self.vocabulary)
        )
        return Words(
            pa.concat_arrays([self.vocabulary, pa.array([""])]),
            codes,
            lengths_to_bounds(self.counts + pad_counts),
        )


class WordLayout:
    """Byte offsets of the words in a batch of texts, for slicing the texts without allocating a string per word.

    Word spans are given as ``starts`` and ``lengths``, with words indexed across the whole batch.
    """

    def __init__(self, texts: pa.Array):
        self._content, self._text_at = flatten_bytes(texts)
        self._is_white = (self._content == 0x20) | (self._content - np.uint8(0x09) < 5)
        follows_whitespace = np.append(True, self._is_white)
        follows_whitespace[self._text_at] = True
        self._follows_white = follows_whitespace[:-1]
        self._word_at = np.append(
            np.flatnonzero(self._follows_white & ~self._is_white), len(self._content)
        )
        self.bounds = np.searchsorted(self._word_at, self._text_at)
        self.counts = np.diff(self.bounds)
        self.owners = lengths_to_segment_ids(self.counts)

    def single_spaced(self) -> pa.Array:
        """Trim each text and collapse runs of whitespace to a single space."""
        is_extra_space = self._is_white & self._follows_white
        content = np.where(self._is_white, np.uint8(0x20), self._content)[
            ~is_extra_space
        ]
        bounds = self._text_at - np.searchsorted(
            np.flatnonzero(is_extra_space), self._text_at
        )
        return pc.ascii_rtrim_whitespace(
            to_binary_array(content, bounds).view(pa.string())
        )

    def runs(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of consecutive flagged words within each text."""
        bounds = run_bounds(flags, self.owners)
        return bounds[:-1][flags[bounds[:-1]]], np.diff(bounds)[flags[bounds[:-1]]]

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes of each span, from its first word through its last."""
        content = self._content.tobytes()
        return (
            content[start:stop].rstrip()
            for start, stop in zip(*map(list, self._reach(starts, lengths)))
        )

    def without(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the texts with each span and its trailing whitespace removed. Spans must be sorted and disjoint."""
        byte_starts, byte_stops = self._reach(starts, lengths)
        segment_bounds = np.concatenate(
            [
                [0],
                np.column_stack([byte_starts, byte_stops]).ravel(),
                [len(self._content)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
        )
        bounds = (
            self._text_at
            - lengths_to_bounds(byte_stops - byte_starts)[
                np.searchsorted(starts, self.bounds)
            ]
        )
        return to_binary_array(self._content[keep_mask], bounds).view(pa.string())

    def _reach(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        end_of_text = self._text_at[self.owners[starts] + 1]
        return self._word_at[starts], np.minimum(
            self._word_at[starts + lengths], end_of_text
        )
