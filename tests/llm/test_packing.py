"""Tests for sequence packing on synthetic texts: each token packed once, bounded padding and best-fit placement."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.jobs import packed_pieces
from larder.llm.packing import (
    BestFitPacker,
    PackingLimits,
    Piece,
    assemble_sequences,
    pack_documents,
)
from larder.llm.tables import read_corpus_table, tokenizer_path
from larder.llm.token_ids import TextEncoder
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")
OURS = TextEncoder(TOKENIZER_PATH)
THEIRS = Tokenizer.from_file(TOKENIZER_PATH)
SCHEMA = "sequence_id long, offset long, ids binary, length long"
TOKENIZER_EDGE_CASES = [
    "It's  ΟΔΟΣ İ e\u0301 \u0301x 12.5\n<|endoftext|>a<|ENDOFTEXT|>",
    " 'll\tx \r\n",
]


def place_all(lengths: list[int], limits: PackingLimits) -> list[list[tuple[int, int]]]:
    """Pack documents of the given lengths and return each sequence's (document index, piece length) pairs in output order."""
    packer = BestFitPacker(limits, 0, 0)
    sequences = defaultdict(list)
    for doc_index, length in enumerate(lengths):
        packer.place(Piece(doc_index, 0, length, bytes(4 * length)))
    packer.close(final=False)
    for doc_index, _, _, _, length, sequence_id, _, _ in zip(*next(packer.drain())):
        sequences[sequence_id].append((doc_index, length))
    return list(sequences.values())


def pack_documents_brute_force(
    lengths: list[int], sequence_tokens: int, open_windows: int, max_padding: int
) -> list[list[tuple[int, int]]]:
    """Compute the reference placement by scanning all open windows. Ties go to the least recently updated window."""
    windows, emitted = [], []

    def get_free_space(window: list) -> int:
        return sequence_tokens - sum(length for _, length in window)

    for doc_index, remaining in enumerate(lengths):
        while remaining:
            window = min(
                (window for window in windows if get_free_space(window) >= remaining),
                key=get_free_space,
                default=None,
            )
            if (
                window is None
                and remaining < sequence_tokens
                and len(windows) == open_windows
            ):
                window = min(windows, key=get_free_space)
            windows = [other for other in windows if other is not window]
            if window and get_free_space(window) <= min(max_padding, remaining - 1):
                emitted.append(window)
                window = None
            window = [
                *(window or []),
                (doc_index, min(remaining, get_free_space(window or []))),
            ]
            remaining -= window[-1][1]
            (windows if get_free_space(window) else emitted).append(window)
    return emitted + windows


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 45), min_size=1), st.integers(1, 4), st.integers(0, 20))
def test_placement_matches_brute_force(lengths, open_windows, max_padding):
    limits = PackingLimits(20, open_windows, max_padding)
    assert sorted(place_all(lengths, limits)) == sorted(
        pack_documents_brute_force(lengths, *limits)
    )


def test_packed_pieces_job_returns_checksum_per_piece(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    token_ids = {
        doc.doc_id: np.array(
            [*THEIRS.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc in docs
    }
    pieces = packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_packer_picks_best_fit_window_and_evicts_fullest():
    sequences = place_all(
        [5, 7, 2, 6, 4], PackingLimits(10, open_windows=2, max_padding=10)
    )
    assert sequences == [[(1, 7), (2, 2)], [(3, 6), (4, 4)], [(0, 5)]]


def test_splits_piece_to_avoid_exceeding_max_padding():
    assert place_all([7, 7, 21], PackingLimits(10, open_windows=1, max_padding=2)) == [
        [(0, 7), (1, 3)],
        [(2, 10)],
        [(2, 10)],
        [(1, 4), (2, 1)],
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [*EDGE_CASE_TEXTS[1:], *TOKENIZER_EDGE_CASES]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    token_ids = TextEncoder(tokenizer_path(name)).encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_every_bmp_character_is_split_and_normalized_like_reference_tokenizer():
    texts = [
        f"A{char}{char}b !{char}1"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    ]
    assert OURS.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in THEIRS.encode_batch_fast(texts)
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from("aEs' 1.<=İ\u0301\u0338\u1161가")
            | st.characters(codec="utf-8")
        )
    )
)
def test_batch_encoding_matches_reference_tokenizer(texts):
    assert OURS.encode(pa.array(texts, pa.string())).to_pylist() == [
        THEIRS.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("merge_fan_in", [2, 256])
def test_packs_each_token_once_with_bounded_padding(table, merge_fan_in):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000, 99),
        *(generate_text(seed, seed % 60, 99) for seed in range(300)),
    ]
    docs_df = table(enumerate(texts)).repartition(7)
    pieces = pack_documents(
        docs_df,
        TOKENIZER_PATH,
        2,
        sequence_tokens=256,
        open_windows=4,
        max_padding=3,
        merge_fan_in=merge_fan_in,
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and piece.length == len(piece.ids) // 4 > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*THEIRS.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) == 256
        and sorted(sequence_lengths.values())[1] >= 253
    )


def test_handles_null_and_duplicate_ids_column_name_collisions_and_empty_input(table):
    docs_df = table(
        [(None, None, "x"), (1, "", "x"), (1, "", "x")],
        "doc_id int, text string, offset string",
    )
    pieces_df = pack_documents(docs_df, TOKENIZER_PATH, 2)
    assert_rows(
        pieces_df.select("doc_id", "start", "length"),
        [(None, 0, 1), (1, 0, 1), (1, 0, 1)],
    )
    assert_rows(pieces_df.select("offset"), [(0,), (1,), (2,)])
    assert pack_documents(docs_df.limit(0), TOKENIZER_PATH, 2).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(table):
    rows = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    pieces_df = table(
        [(*row[:2], np.array(row[2], "<u4").tobytes(), len(row[2])) for row in rows],
        SCHEMA,
    )
    expected = [(1, 3, [0, 2], [5, 6, 7, 0, 0, 0]), (2, 4, [0], [1, 2, 3, 4])]
    assert_rows(assemble_sequences(pieces_df, pad_id=0, sequence_tokens=6), expected)
