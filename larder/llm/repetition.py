"""Quality rules that detect repetition within a document using a word-level suffix array.

Suffixes that start with a repeated phrase form an interval of the suffix array, and the minimum longest common
prefix (LCP) in that interval is the phrase. The deepest LCP interval containing a suffix therefore gives the longest
repeat starting there. Repeats that cannot be extended to the left are maximal, and their spans are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.llm.arrays import (
    flatten_bytes,
    changes,
    span_coverage_mask,
    list_lengths,
    lengths_to_segment_ids,
    segment_sums,
)
from larder.llm.batches import Columns, sanitize_text, with_computed_columns
from larder.llm.words import Words

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, repeat_chars long, longest_repeat long"
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def measure_repetition(
    docs: DataFrame, text: str = "text", repeat_words: int = 8
) -> DataFrame:
    """Add repetition metrics for each full text. A repeat is a phrase that occurs at least twice in the same text.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts the characters
    ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` and
    ``repeat_chars`` cover all occurrences, including the first, of repeats of at least ``repeat_words`` words.
    ``longest_repeat`` is measured in words.

    All metrics are 0 for null and empty texts. Rows are measured independently, including duplicates. Existing
    columns are preserved unless they share a name with a metric. Empty input returns an empty DataFrame.
    """
    return with_computed_columns(
        docs,
        FIELDS,
        partial(_compute_repetition_metrics, repeat_words=repeat_words),
        sanitize_text(text),
    )


def apply_repetition_rules(
    docs: DataFrame,
    text: str = "text",
    repeat_words: int = 8,
    min_words: int = 20,
    max_covered_percent: int = 30,
    max_repeat_words: int = 200,
    max_repeat_percent: int = 10,
) -> DataFrame:
    """Add repetition metrics and a boolean ``kept`` column. See ``measure_repetition`` for metrics and edge cases.

    A text fails if it has fewer than ``min_words`` words (including null and empty texts); if repeats cover more
    than ``max_covered_percent`` of its words or word characters; or if its longest repeat exceeds both
    ``max_repeat_words`` and ``max_repeat_percent`` of its words. A text exactly at a threshold passes.
    """
    n_words = col("n_words")
    longest_repeat = col("longest_repeat")
    passes_rules = (
        (n_words >= min_words)
        & (100 * col("n_repeat_words") <= max_covered_percent * n_words)
        & (100 * col("repeat_chars") <= max_covered_percent * col("word_chars"))
        & (
            (longest_repeat <= max_repeat_words)
            | (100 * longest_repeat <= max_repeat_percent * n_words)
        )
    )
    return measure_repetition(docs, text, repeat_words).withColumn("kept", passes_rules)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array (the prefix length each suffix shares with its predecessor).

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The pass that separates two adjacent
    suffixes gives the most significant bit of their LCP, and the ranks from earlier passes give the remaining bits.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.full(size + 1, -1)
    lcp = np.full(size, -1)
    ranks_by_pass = []
    while len(tied):
        prefix_length = 1 << len(ranks_by_pass)
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][order]
        is_group_start = changes(keys[order])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        ranks_by_pass.append(rank.astype(np.int32))
        lcp[tied[is_group_start & (lcp[tied] < 0)]] = prefix_length // 2
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]] * (size + 1)
            + rank[suffix_array[tied] + prefix_length]
        )

    for bit, ranks in reversed(list(enumerate(ranks_by_pass))):
        candidates = np.flatnonzero(lcp > 1 << bit)
        can_extend = (
            ranks[suffix_array[candidates] + lcp[candidates]]
            == ranks[suffix_array[candidates - 1] + lcp[candidates]]
        )
        lcp[candidates[can_extend]] += 1 << bit
    return suffix_array, lcp


def find_maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence that is not contained in a longer one."""
    # Give each text a disjoint alphabet so the batch can share one suffix array without matching across texts.
    suffix_array, lcp = build_suffix_array(
        words.owners * len(words.vocabulary) + words.codes
    )
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _compute_repetition_metrics(texts: pa.Array, repeat_words: int) -> Columns:
    words = Words.of(texts)
    word_chars = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    content, byte_bounds = flatten_bytes(texts)
    starts, lengths = find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    meets_min_length = lengths >= repeat_words
    in_repeat = span_coverage_mask(
        starts[meets_min_length], lengths[meets_min_length], len(words.codes)
    )
    return [
        words.counts,
        segment_sums(word_chars, words.bounds),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[content]), byte_bounds)),
        _count_duplicate_lines(texts),
        segment_sums(in_repeat, words.bounds),
        segment_sums(word_chars * in_repeat, words.bounds),
        longest_repeat,
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    keys = (
        lengths_to_segment_ids(list_lengths(lines_by_text)) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[~changes(keys)] // len(lines), minlength=len(texts))
