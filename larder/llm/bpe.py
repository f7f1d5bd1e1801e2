"""Byte-level BPE encoding and decoding in NumPy, matching the output of the ``tokenizers`` library.

``bpe_words`` pre-tokenizes a batch of texts into words, and ``merges`` applies the BPE merges to uncached words.
"""

import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_lengths,
)
from larder.llm.batches import Columns, sanitize_text, with_computed_columns
from larder.llm.bpe_words import word_bounds
from larder.llm.merges import CHAR_TO_BYTE, MergeTable
from larder.llm.word_cache import WordCache

CACHE_BYTES = 12 << 20


class ByteBpe:
    """A byte-level BPE tokenizer. Truncation, padding and post-processing settings in its config are ignored."""

    def __init__(self, description: dict):
        _check_supported(description)
        self._merges = MergeTable(description["model"])
        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in self._added
                else bytes(map(CHAR_TO_BYTE.get, token))
            )
            for token, token_id in (description["model"]["vocab"] | self._added).items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._contents = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file. The path only needs to be accessible to the calling process."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens that appear in the text map to their own ids."""
        data, bounds = flatten_bytes(texts)
        offsets = word_bounds(data, bounds, self._added_spans(data, bounds))
        words = to_binary_array(data, offsets).view(pa.string()).dictionary_encode()
        return self._cache.encode_texts(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(offsets, bounds)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        data, bounds = flatten_bytes(self._contents.take(lookup_ids))
        texts = to_binary_array(data, bounds[lengths_to_bounds(list_lengths(ids))])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, CACHE_BYTES)

    def _added_spans(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        longest_first = sorted(
            (token.encode() for token in self._added), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        spans = [
            match.span()
            for start, stop in pairwise(bounds)
            for match in pattern.finditer(data, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        bpe_ids = self._merges.encode_words(words)
        added_indices = pc.index_in(
            words, value_set=pa.array(list(self._added), pa.string())
        )
        return pc.coalesce(
            pa.array([[id_] for id_ in self._added.values()], bpe_ids.type).take(
                added_indices
            ),
            bpe_ids,
        )


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` with each text's token ids, without truncation. Null or empty text gives an empty list.

    Rows, including duplicates, are encoded independently and keep their other columns. Empty input returns an
    empty result. The tokenizer is broadcast; its size scales with its vocabulary.
    """
    bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        docs,
        "ids array<int>",
        lambda texts: [bc.value.encode(texts)],
        sanitize_text(text_col),
    )


def decode_ids(df: DataFrame, tokenizer: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text of each id list, including special tokens. Null gives empty text."""
    bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df, "decoded string", lambda ids: [bc.value.decode(ids)], col(ids_col)
    )


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single UDF."""
    bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = bc.value.encode(texts)
        return [ids, bc.value.decode(ids)]

    return with_computed_columns(
        docs,
        "ids array<int>, decoded string",
        encode_and_decode,
        sanitize_text(text_col),
    )


def _check_supported(description: dict) -> None:
    pre_tokenizer = description.get("pre_tokenizer") or {}
    if (
        description["model"].get("end_of_word_suffix")
        or description.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in description["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE without a normaliser or a prefix space is supported"
        )
