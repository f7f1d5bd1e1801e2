"""Vectorised pre-tokenization for byte-level BPE: split a batch of texts into the words that merges apply within.

A word is an English contraction; a run of letters, numbers or other symbols, with an optional leading space;
or a run of whitespace, whose last character is split off if more text follows.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.arrays import changes, decode_code_points, ranges

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _WHITE = range(5)
_char_class_cache = np.zeros(0x110000, np.uint8)


def word_bounds(
    data: np.ndarray, text_bounds: np.ndarray, atomic_spans: np.ndarray
) -> np.ndarray:
    """Return the word bounds in the UTF-8 ``data``. Each (start, end) pair in ``atomic_spans`` is a single word."""
    code_points, byte_offsets = decode_code_points(data)
    spans = np.searchsorted(byte_offsets, atomic_spans)
    is_hard_boundary = np.zeros(len(byte_offsets), bool)
    is_hard_boundary[np.searchsorted(byte_offsets, text_bounds)] = is_hard_boundary[
        spans.ravel()
    ] = True

    classes = _classify_characters(code_points)
    is_word_start = np.append(changes(classes), True) | is_hard_boundary
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, 1):
            candidates = candidates[~is_hard_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_word_start[candidates + 1], is_word_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )

    is_word_start[ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    return byte_offsets[is_word_start]


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify code points by probing ``tokenizers`` once for each, since Unicode tables differ between libraries."""
    classes = _char_class_cache[code_points]
    if classes.all():
        return classes
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.unique(code_points[classes == _UNKNOWN]):
        probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
        _char_class_cache[code] = next(
            (cls for cls, probe in probes if len(split(probe + chr(code))) == 1), _WHITE
        )
    return _char_class_cache[code_points]
