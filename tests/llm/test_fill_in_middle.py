"""Tests on synthetic data comparing fill-in-the-middle with brute force, and its rank index with exact offsets."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.fill_in_middle import (
    FimSentinels,
    fill_in_middle,
    restore_original_text,
)
from larder.llm.rank_index import RankIndex
from tests.llm.brute_force import EDGE_CASE_TEXTS, infill_row, generate_text
from tests.support import assert_rows, executed_plan

OUTPUT_COLUMNS = ["n_tokens", "form", "prefix_chars", "middle_chars", "output"]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 10**9), max_size=300),
    st.sampled_from([0, 3, 127]),
)
def test_rank_index_error_is_bounded_and_lookups_are_exact(deltas, max_error):
    offsets = np.cumsum(deltas, dtype=np.int64)
    ranks = np.arange(len(deltas))
    index = RankIndex.fit(np.array_split(offsets, 3), max_error)
    assert np.all(np.abs(index.predict(ranks) - offsets) <= max_error)
    assert np.array_equal(index.offsets(ranks), offsets)
    probes = np.concatenate([[0], offsets, offsets + 1])
    assert np.array_equal(index.ranks(probes), np.searchsorted(offsets, probes))


def test_rank_index_is_compact_for_typical_token_lengths():
    index = RankIndex.fit([np.cumsum(np.random.default_rng(0).integers(1, 9, 100_000))])
    assert (
        len(index.slope) < 200
        and index.residuals.itemsize == 1
        and index.residuals.any()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_output_matches_brute_force_and_round_trips(table, seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aZ@[`{ é😀\n<>PSM", k=rng.randrange(12)))
        for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 5,
        "a<M>b",
        "a" * 400_000,
        generate_text(0, 300_000),
        "é" * 200_000,
    ]
    docs = [
        *enumerate(texts, -700),
        (2**63 - 1, "two words"),
        (2**63 - 1, "two words"),
        (None, "no key"),
    ]
    result_df = fill_in_middle(table(docs), seed=seed)
    expected = [
        (doc_id, *infill_row(doc_id, text, seed), text or "") for doc_id, text in docs
    ]
    assert_rows(
        result_df.select("doc_id", *OUTPUT_COLUMNS, restore_original_text()), expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert "Exchange" not in executed_plan(result_df)


def test_handles_custom_sentinels_column_name_collisions_and_empty_input(table):
    sentinels = FimSentinels("<|pre|>", "<|suf|>", "<|mid|>")
    docs_df = table(
        [(n, "a <P> b", 7, 7) for n in range(20)],
        "form int, output string, n_tokens int, digest int",
    )
    result_df = fill_in_middle(
        docs_df,
        "form",
        "output",
        rearranged_percent=100,
        suffix_first_percent=100,
        markers=sentinels,
    )
    restored_df = result_df.select(
        "form", "n_tokens", "digest", restore_original_text(markers=sentinels)
    )
    assert_rows(restored_df, [("spm", 7, 7, "a <P> b")] * 20)
    assert fill_in_middle(table([])).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("##", "S", "M"), ("ab", "bc", "x")],
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="markers"):
        FimSentinels(*markers).check()
