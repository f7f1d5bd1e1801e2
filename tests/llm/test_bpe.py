"""Tests comparing byte-level BPE with the ``tokenizers`` library on synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.bpe import ByteBpe, decode_ids, encode_texts, round_trip
from larder.llm.tables import tokenizer_path
from larder.llm.word_cache import WordCache
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
OURS = ByteBpe.from_file(TOKENIZER_PATH)
THEIRS = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *"'' \n\t\u00a0\u2028\x1c\x85.!1²sSé\u0558\u1c89😀",
    "  ",
    "re",
    "ll",
    "aaa",
    "<|endoftext|>",
    "<|end",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


def expected_ids(text: str | None) -> list[int]:
    return THEIRS.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_matches_reference_and_round_trips(texts):
    ids = OURS.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert OURS.decode(ids).to_pylist() == texts


@settings(database=None, deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference(ids):
    decoded = OURS.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [THEIRS.decode(ids, skip_special_tokens=False)]


def test_dataframe_round_trip_handles_edge_cases_and_long_texts(table):
    long_word = "".join(random.Random(0).choices("abcdefghinorst", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000, 5000),
        "=" * 100_001,
        long_word,
    ]
    docs_df = table([(text, "old") for text in texts], "text string, ids string")
    tokenizer = ByteBpe.from_file(TOKENIZER_PATH)
    expected = [(text, expected_ids(text), text or "") for text in texts]
    assert_rows(round_trip(docs_df, tokenizer), expected, ordered=True)
    assert_rows(
        decode_ids(encode_texts(docs_df, tokenizer), tokenizer), expected, ordered=True
    )
    assert round_trip(docs_df.limit(0), tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_ids(table):
    ids_df = table([(None,), ([None, -1, 64, 10**6],)], "ids array<int>")
    assert_rows(
        decode_ids(ids_df, ByteBpe.from_file(TOKENIZER_PATH)).select("decoded"),
        [("",), ("a",)],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_path("word_bpe_49k.json"))


def test_full_cache_evicts_cold_words_and_retains_hot_words():
    cache_misses = []

    def encode(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[int(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, max_bytes=200)
    for token_id in [*range(1, 100), 1]:
        ids = cache.encode_texts(
            pa.array(["0", str(token_id)]), np.array([1, 0, 1]), np.array([0, 3])
        )
        assert ids.to_pylist() == [[token_id, 0, token_id]]
    assert cache_misses.count("0") == 1 and cache_misses.count("1") == 2
