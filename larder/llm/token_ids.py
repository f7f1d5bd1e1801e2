"""Encode text to token ids with any ``tokenizers`` file, caching per distinct word when the tokenizer allows it."""

import json
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    flatten_bytes,
    changes,
    decode_code_points,
    segment_sums,
)
from larder.llm.batches import iter_slices
from larder.llm.merges import MergeTable
from larder.llm.word_cache import WordCache
from larder.llm.words import Words

CACHE_BYTES = 16 << 20
# ``tokenizers`` uses about 100 bytes of memory per token, so limit the input size of each call.
_BYTES_PER_CALL = 512 << 10
# Preprocessing used by tokenizers with end-of-word markers: NFC, lowercasing and splitting into whitespace-free pieces.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_UNKNOWN, _LETTER, _NUMBER, _SIGN, _NEEDS_CONTEXT = range(5)
_CATEGORY_TO_CHAR_CLASS = {"L": _LETTER, "N": _NUMBER, "P": _SIGN, "S": _SIGN}
_HANGUL_JAMO = range(0x1100, 0x1200)


class TextEncoder:
    """Encodes text columns without special tokens, truncation or padding. Safe to broadcast."""

    def __init__(self, path: str):
        self._description = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._description)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splitters = (config["pre_tokenizer"] or {}).get("pretokenizers")
        added = [token["content"] for token in config["added_tokens"]]
        per_word = (
            normalizers == _WORD_NORMALIZERS
            and splitters == _WORD_PRE_TOKENIZERS
            and " " not in "".join(added)
        )
        self._merges = MergeTable(config["model"]) if per_word else None
        self._openers = {"'", *(token[0] for token in added)}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the full list of token ids for each text."""
        if self._merges is None:
            return self._by_library(texts)
        words = Words.of(texts)
        return self._cache.encode_texts(words.vocabulary, words.codes, words.bounds)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, CACHE_BYTES)

    @cached_property
    def _character_tables(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(0x110000, np.uint8), np.zeros(0x110000, np.uint32)

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        batches = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in iter_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], batches[0].type)
            )
        return pa.concat_arrays(batches)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in NumPy, falling back to ``tokenizers`` for the few with context-dependent characters."""
        content, byte_bounds = flatten_bytes(words)
        code_points, byte_offsets = decode_code_points(content)
        bounds = np.searchsorted(byte_offsets, byte_bounds)
        classes, normalized = self._look_up(code_points)
        is_simple = segment_sums(classes == _NEEDS_CONTEXT, bounds) == 0
        mask = np.repeat(is_simple, np.diff(bounds))
        classes = classes[mask]
        normalized = normalized[mask]
        bounds = lengths_to_bounds(np.diff(bounds)[is_simple])

        is_boundary = np.append(changes(classes) | (classes == _NUMBER), True)
        is_boundary[bounds] = True
        content = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        pieces = to_binary_array(
            content, decode_code_points(content)[1][is_boundary]
        ).dictionary_encode()
        piece_ids = self._merges.encode_words(pieces.dictionary).take(pieces.indices)
        simple_ids = to_list_array(
            piece_ids.values,
            piece_ids.offsets.to_numpy()[lengths_to_bounds(is_boundary)[bounds]],
        )
        all_ids = pa.concat_arrays(
            [simple_ids, self._by_library(words.filter(~is_simple))]
        )
        return all_ids.take(
            np.where(
                is_simple, np.cumsum(is_simple), len(simple_ids) + np.cumsum(~is_simple)
            )
            - 1
        )

    def _look_up(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class and normalized form of each code point.

        Characters that may compose or start a longer match are classified as ``_NEEDS_CONTEXT``.
        """
        classes, normalized = self._character_tables
        for code in np.unique(code_points[classes[code_points] == _UNKNOWN]).tolist():
            form = self._tokenizer.normalizer.normalize_str(chr(code))
            category = unicodedata.category(chr(code))[0]
            context_free = (
                len(form) == 1
                and form not in self._openers
                and code not in _HANGUL_JAMO
                and code < 0x10000
            )
            classes[code] = (
                _CATEGORY_TO_CHAR_CLASS.get(category, _NEEDS_CONTEXT)
                if context_free
                else _NEEDS_CONTEXT
            )
            normalized[code] = ord(form[0])
        return classes[code_points], normalized[code_points]
