"""Sparse suffix array records and duplicate substring detection within a sorted bucket.

A window is ``length`` consecutive bytes of a text. Its anchor is the start position of its minimizer, the k-gram
with the smallest hash. The anchor depends only on the window's bytes, so equal windows have the same anchor offset,
and the suffixes at those anchors match up to the end of the window. Sorting only the anchored suffixes (one in 43
for 100-byte windows) is therefore enough to find every duplicate.

A record stores the bytes around one anchor, from the start of its first window to the end of its last. Its two
halves extend from the minimizer halfway to the left and halfway to the right. Each of its windows contains a half,
so a record whose halves occur nowhere else cannot contain a duplicate window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import changes, reduce_windows, mix
from larder.llm.multikey import (
    WORD_BYTES,
    common_prefix_lengths,
    multikey_ranks,
    word_offsets,
    uint64_word_view,
)

# Batch size for anchoring and emitting windows. Bounds memory usage regardless of text length.
WINDOWS_AT_ONCE = 1 << 17
# The low bits of a hash, which are replaced with its position in the chunk.
_PLACE_MASK = np.uint32(2 * WINDOWS_AT_ONCE - 1)
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Number of evenly spaced words sampled to hash a record half.
_HALF_WORDS = 5


class Spans(NamedTuple):
    """Byte ranges in texts. A text is identified by ``doc``; ``variant`` distinguishes texts that share a key."""

    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, indices: np.ndarray) -> "Spans":
        """Return the spans at the given indices."""
        return Spans(*[column[indices] for column in self])

    def merged(self) -> "Spans":
        """Return sorted spans with overlapping and adjacent ranges merged."""
        doc, variant, start, stop = self.take(
            np.lexsort((self.start, self.variant, self.doc))
        )
        # Shift each text into a disjoint range so that one running maximum works across all texts.
        base = np.cumsum(changes(doc, variant)) << 32
        max_stop = np.maximum.accumulate(base + stop)
        is_start = base + start > np.append(-1, max_stop[:-1])
        return Spans(
            doc[is_start],
            variant[is_start],
            start[is_start],
            (max_stop - base)[np.roll(is_start, -1)],
        )

    def earliest(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the earliest span per rank, in rank order, and the indices of all later spans."""
        order = np.argsort(ranks)
        tied = np.flatnonzero(np.bincount(ranks)[ranks[order]] > 1)
        doc, variant, start, _ = self.take(order[tied])
        order[tied] = order[tied][np.lexsort((start, variant, doc, ranks[order[tied]]))]
        is_first = changes(ranks[order])
        duplicates = order[~is_first]
        originals = order[is_first][np.cumsum(is_first)[~is_first] - 1]
        # Only a duplicate input row can have exactly the same position as the earliest span.
        is_later = np.any(
            [column[duplicates] != column[originals] for column in self], axis=0
        )
        return order[is_first], duplicates[is_later]


@dataclass(frozen=True)
class SuffixRecords:
    """Builds, sorts and compares suffix records for windows of ``length`` bytes."""

    length: int

    @cached_property
    def anchor_bytes(self) -> int:
        """Length in bytes of the k-grams hashed to select anchors."""
        return 2 * WORD_BYTES if self.length >= 4 * WORD_BYTES else WORD_BYTES

    @cached_property
    def max_offset(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.anchor_bytes

    @cached_property
    def dtype(self) -> np.dtype:
        """Record layout. Windows start ``nearest`` to ``farthest`` bytes before ``anchor``; other text bytes are 0."""
        content_fields = [
            ("text", "u1", (self.max_offset + self.length,)),
            ("nearest", "<u2"),
            ("farthest", "<u2"),
        ]
        return np.dtype(
            [*content_fields, ("doc", "<i8"), ("variant", "<u4"), ("anchor", "<i4")]
        )

    def of_texts(
        self,
        content: np.ndarray,
        bounds: np.ndarray,
        source_spans: Spans,
        may_repeat: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield records for all windows of the text segments, located at ``source_spans`` in their documents.

        If ``may_repeat`` is given, keep only records for which it flags the hash of at least one half.
        """
        for chunk_start, chunk, anchors, nearest, farthest in self._anchored_chunks(
            content, bounds
        ):
            if may_repeat:
                record_idx, hashes = self._halves(chunk, anchors, nearest, farthest)
                is_candidate = (
                    np.bincount(record_idx[may_repeat(hashes)], minlength=len(anchors))
                    > 0
                )
                anchors = anchors[is_candidate]
                nearest = nearest[is_candidate]
                farthest = farthest[is_candidate]
            records = self._cut(chunk, anchors, nearest, farthest)
            text_idx = np.searchsorted(bounds, chunk_start + anchors, "right") - 1
            records["doc"], records["variant"] = (
                source_spans.doc[text_idx],
                source_spans.variant[text_idx],
            )
            records["anchor"] = (
                source_spans.start[text_idx] + chunk_start + anchors - bounds[text_idx]
            )
            yield records

    def half_hashes(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the hashes of all record halves required by at least one window."""
        for _, *anchored_chunk in self._anchored_chunks(content, bounds):
            yield self._halves(*anchored_chunk)[1]

    def sort_keys(self, records: np.ndarray) -> np.ndarray:
        """Return each suffix's leading bytes, salted with a position hash so equal suffixes can span buckets."""
        salts = mix(
            records["doc"].astype(np.uint64), records["anchor"].astype(np.uint64)
        ).astype(">u8")
        keys = np.hstack(
            [self._suffixes(records), salts.view(np.uint8).reshape(-1, WORD_BYTES)]
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def sort_distinct(self, records: np.ndarray) -> tuple[np.ndarray, Spans]:
        """Deduplicate records. Return the first occurrences in suffix order and the spans of later duplicates."""
        suffix_end = self.max_offset + self.length
        extents_offset = suffix_end + 4 - WORD_BYTES
        prefix_offsets = word_offsets(0, max(self.max_offset, WORD_BYTES))
        offsets = np.concatenate(
            [
                word_offsets(self.max_offset, suffix_end),
                [extents_offset],
                prefix_offsets,
            ]
        )
        ranks = multikey_ranks(
            records.view(np.uint8), np.arange(len(records)) * records.itemsize, offsets
        )
        spans = self._spans(
            records, slice(None), records["farthest"], records["nearest"]
        )
        first_idx, duplicate_idx = spans.earliest(ranks)
        return records.take(first_idx), spans.take(duplicate_idx)

    def compare_windows(
        self, records: np.ndarray
    ) -> tuple[Spans, Iterator[tuple[Spans, np.ndarray]]]:
        """Find duplicate windows among one bucket's distinct, sorted records.

        Returns spans covering the windows that have an earlier occurrence in the bucket, and bounded batches of
        (spans, bytes) for the windows that may also have duplicates in other buckets.

        Records are also sorted by their bytes read backwards from the anchor. Two windows at the same offset are
        equal if their records' longest common prefix (LCP) is long enough in both orders, which avoids sorting
        individual windows by content.
        """
        suffixes = self._suffixes(records)
        lcp = common_prefix_lengths(suffixes[:-1], suffixes[1:])
        # A suffix's maximum LCP is with a neighbour. Its LCP with any suffix in another bucket is bounded by its
        # LCP with this bucket's first or last suffix.
        neighbour_lcp = np.maximum(
            np.append(self.length, lcp), np.append(lcp, self.length)
        )
        first_lcp = np.minimum.accumulate(np.append(self.length, lcp))
        last_lcp = np.minimum.accumulate(np.append(self.length, lcp[::-1]))[::-1]
        boundary_lcp = np.maximum(first_lcp, last_lcp)

        nearest = np.maximum(records["nearest"], self.length - neighbour_lcp)
        candidates = np.flatnonzero(nearest <= records["farthest"])
        forward_lcp = np.append(
            0, np.minimum.reduceat(np.append(lcp, 0), candidates)[:-1]
        )
        forward_ranks = np.lexsort(
            [records[name][candidates] for name in ("anchor", "variant", "doc")]
        )
        candidates = candidates[forward_ranks]
        backward_ranks, backward_lcp = self._sort_backwards(records, candidates)
        # Only records from duplicate input rows can have exactly the same position.
        position_ids = np.cumsum(
            changes(
                *[records[name][candidates] for name in ("anchor", "variant", "doc")]
            )
        )
        nearest = nearest[candidates]
        farthest = records["farthest"][candidates]
        boundary_lcp = boundary_lcp[candidates]

        min_offsets = np.full(len(candidates), self.length)
        max_offsets = np.full(len(candidates), -1)
        unresolved = []
        for offset in range(nearest.min(), farthest.max() + 1):
            active = np.flatnonzero((nearest <= offset) & (offset <= farthest))
            suffix_ids = np.cumsum(forward_lcp < self.length - offset)[
                forward_ranks[active]
            ]
            prefix_ids = np.cumsum(backward_lcp < WORD_BYTES + offset)[
                backward_ranks[active]
            ]
            _, first_idx, window_ids = np.unique(
                suffix_ids << 32 | prefix_ids, return_index=True, return_inverse=True
            )
            first_idx = active[first_idx]
            duplicates = active[
                position_ids[active] != position_ids[first_idx][window_ids]
            ]
            min_offsets[duplicates], max_offsets[duplicates] = (
                np.minimum(min_offsets[duplicates], offset),
                offset,
            )
            boundary_idx = candidates[
                first_idx[self.length - offset <= boundary_lcp[first_idx]]
            ]
            unresolved.append(
                boundary_idx * records.itemsize + self.max_offset - offset
            )
        # All windows of a record overlap, so a single span covers exactly its duplicate windows.
        has_duplicate = max_offsets >= 0
        spans = self._spans(
            records,
            candidates[has_duplicate],
            max_offsets[has_duplicate],
            min_offsets[has_duplicate],
        )
        return spans, self._windows(records, np.concatenate(unresolved))

    def _sort_backwards(
        self, records: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort ranks and LCP array of the selected records, read backwards from the anchor's first word."""
        width = self.max_offset + WORD_BYTES
        texts = np.ascontiguousarray(records["text"][indices, :width][:, ::-1])
        order = np.argsort(
            multikey_ranks(
                texts.ravel(), np.arange(len(texts)) * width, word_offsets(0, width)
            )
        )
        texts = texts[order]
        return np.argsort(order), np.append(
            0, common_prefix_lengths(texts[:-1], texts[1:])
        )

    def _windows(
        self, records: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[Spans, np.ndarray]]:
        """Yield batches of (spans, bytes) for the windows at byte offsets ``starts`` in the record buffer."""
        for batch_start in range(0, len(starts), WINDOWS_AT_ONCE):
            batch = starts[batch_start : batch_start + WINDOWS_AT_ONCE]
            record_idx = batch // records.itemsize
            offsets = self.max_offset - batch % records.itemsize
            windows = sliding_window_view(records.view(np.uint8), self.length)[batch]
            yield self._spans(records, record_idx, offsets, offsets), windows

    def _anchored_chunks(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each chunk's start and bytes, with the anchors and nearest and farthest offsets of its records."""
        splits = np.concatenate([bounds, bounds - self.length + 1])
        for base in range(0, len(content) - self.length + 1, WINDOWS_AT_ONCE):
            chunk = content[base : base + WINDOWS_AT_ONCE + self.length - 1]
            anchors = self._anchors(chunk)
            is_run_start = changes(anchors)
            is_run_start[
                splits[(base <= splits) & (splits < base + len(is_run_start))] - base
            ] = True
            runs = np.append(np.flatnonzero(is_run_start), len(is_run_start))
            in_one_text = (
                base + runs[:-1] + self.length
                <= bounds[np.searchsorted(bounds, base + runs[:-1], "right")]
            )
            starts = runs[:-1][in_one_text]
            stops = runs[1:][in_one_text]
            anchors = anchors[starts].astype(np.int64)
            yield base, chunk, anchors, anchors - stops + 1, anchors - starts

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimum hash in each window."""
        hashes = np.ndarray(len(chunk) - 3, "<u4", chunk, strides=(1,)).copy()
        hashes = hashes[:-4] * _MULTIPLIERS[0] + hashes[4:]
        if self.anchor_bytes > WORD_BYTES:
            hashes = hashes[:-WORD_BYTES] * _MULTIPLIERS[1] + hashes[WORD_BYTES:]
        hash_and_position = hashes * _MULTIPLIERS[2] & ~_PLACE_MASK | np.arange(
            len(hashes), dtype=np.uint32
        )
        return (
            reduce_windows(hash_and_position, self.max_offset + 1, np.minimum)
            & _PLACE_MASK
        )

    def _halves(
        self,
        chunk: np.ndarray,
        anchors: np.ndarray,
        nearest: np.ndarray,
        farthest: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the record index and hash of each required half. A window's offset determines which it requires."""
        midpoint = self.max_offset // 2
        left_idx = np.flatnonzero(farthest >= midpoint)
        right_idx = np.flatnonzero(nearest < midpoint)
        starts = np.concatenate([anchors[left_idx] - midpoint, anchors[right_idx]])
        words = uint64_word_view(chunk)
        last_offset = midpoint + self.anchor_bytes - WORD_BYTES
        hashes = (np.arange(len(starts)) < len(left_idx)).astype(np.uint64)
        for word_idx in range(_HALF_WORDS):
            hashes = mix(
                hashes, words[starts + last_offset * word_idx // (_HALF_WORDS - 1)]
            )
        return np.concatenate([left_idx, right_idx]), hashes

    def _cut(
        self,
        chunk: np.ndarray,
        anchors: np.ndarray,
        nearest: np.ndarray,
        farthest: np.ndarray,
    ) -> np.ndarray:
        width = self.max_offset + self.length
        records = np.empty(len(anchors), self.dtype)
        records["nearest"], records["farthest"] = nearest, farthest
        text = sliding_window_view(np.pad(chunk, self.max_offset), width)[anchors]
        # Mask row n keeps the first (width - n) bytes.
        masks = sliding_window_view(
            np.repeat(np.array([0xFF, 0], np.uint8), width), width
        )
        records["text"] = text & masks[nearest] & ~masks[self.length + farthest]
        return records

    def _suffixes(self, records: np.ndarray) -> np.ndarray:
        return records["text"][:, self.max_offset :]

    def _spans(
        self,
        records: np.ndarray,
        indices: np.ndarray | slice,
        farthest: np.ndarray,
        nearest: np.ndarray,
    ) -> Spans:
        anchors = records["anchor"][indices].astype(np.int64)
        doc = records["doc"][indices].copy()
        variant = records["variant"][indices].astype(np.int64)
        return Spans(doc, variant, anchors - farthest, anchors - nearest + self.length)
