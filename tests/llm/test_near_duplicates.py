"""Tests for near-duplicate detection against an all-pairs reference, using synthetic texts with injected duplicates."""

import random
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import near_duplicates
from larder.llm.linking import link_within_groups
from larder.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    approx_semi_join,
)
from larder.llm.odd_sketch import (
    SketchPlan,
    estimate_jaccard,
    min_hashes,
    odd_sketches,
    shingle_sets,
)
from larder.llm.words import Words
from tests.llm.brute_force import EDGE_CASE_TEXTS, near_duplicate_rows, generate_text
from tests.support import NO_BROADCAST, assert_rows, settings


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_sketches_estimate_high_jaccard_and_retain_all_pairs_at_threshold():
    texts = [
        generate_text(seed, n_words) for seed in range(2000) for n_words in (100, 85)
    ]
    signatures = min_hashes(*shingle_sets(Words.of(pa.array(texts)), 1))
    plan = SketchPlan.for_similarity(0.85, 1e-6)
    sketches = odd_sketches(signatures)
    estimates = estimate_jaccard(
        np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    )
    assert (
        estimates.mean() == pytest.approx(0.85, abs=0.003) and estimates.std() < 0.027
    )
    assert 0.65 < plan.least_estimate < estimates.min()
    band_keys = plan.band_keys(signatures)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.85**plan.band_samples, abs=0.01
    )


@pytest.mark.parametrize(
    "width, similarity, block_members",
    [(3, "0.85", 1024), (3, "0.85", 4), (5, "0.8", 16)],
)
def test_connected_components_match_brute_force(
    table, width, similarity, block_members
):
    borderline = [
        mutate_text(generate_text(1, 60), seed, seed % 4 + 1) for seed in range(120)
    ]
    chain = [
        " ".join(generate_text(2, 200).split()[start : start + 60])
        for start in range(0, 140, 4)
    ]
    at_threshold = [
        generate_text(3, 102),
        generate_text(3, 87),
        generate_text(4, 102),
        generate_text(4, 86),
    ]
    short_texts = ["a b", "A\n B", "a b c", "a", "É", "é", "a a a a a", "a a a a a a"]
    long_texts = [
        generate_text(5, 60_000),
        mutate_text(generate_text(5, 60_000), 0, 50),
        f"{generate_text(5, 30_000)} {generate_text(6, 30_000)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *borderline,
        *chain,
        *at_threshold,
        *short_texts,
        *long_texts,
        *[generate_text(7, 30)] * 90,
    ]
    docs = list(zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts))
    options = {
        "shingle_words": width,
        "similarity": float(similarity),
        "block_members": block_members,
    }
    assert_rows(
        find_near_duplicates(table(docs), **options),
        near_duplicate_rows(docs, width, similarity),
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark, table):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    docs_df = table(
        [(*row, "mine", "mine") for row in rows],
        "doc_id int, text string, kept string, node string",
    )
    with settings(spark, NO_BROADCAST):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert_rows(
            deduplicated_df,
            [
                (*row, "mine", "mine")
                for row in [(None, text_a), (1, text_a), (4, None), (5, None)]
            ],
        )
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and drop_near_duplicates(docs_df.limit(0)).isEmpty()
    )


def test_large_matching_group_needs_linear_comparisons_in_bounded_tasks(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(contents):
        def match_all(member, candidates):
            assert len(candidates) < 200
            comparisons.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members_df = spark.range(20_000).selectExpr(
        "0 AS group", "id AS node", "'' AS content"
    )
    components_df = link_within_groups(members_df, make_matcher, block_members=100)
    assert_rows(components_df.groupBy("component").count(), [(0, 19_999)])
    assert comparisons.value <= 40_000


def test_comparisons_scale_linearly_for_similar_texts_below_threshold(spark, table):
    match_params = 3, Fraction("0.85")

    def count_comparisons(group_size: int) -> int:
        # All pairs are 75% similar, except for a few texts that match a longer copy of themselves.
        texts = [
            f"{generate_text(0, 62)} {generate_text(seed, 10)}"
            for seed in range(1, group_size)
        ]
        docs = list(
            enumerate(texts + [f"{text} {generate_text(-1, 9)}" for text in texts[:6]])
        )
        comparisons = spark.sparkContext.accumulator(0)

        def make_matcher(contents):
            matcher = near_duplicates._exact_matcher(*match_params, contents)
            return lambda member, candidates: comparisons.add(
                len(candidates)
            ) or matcher(member, candidates)

        members_df = table(
            [(0, *doc) for doc in docs], "group long, node long, content string"
        )
        components_df = link_within_groups(
            members_df,
            make_matcher,
            None,
            16,
            partial(near_duplicates._split_by_prefix_filter, *match_params),
        )
        expected = [
            (doc_id, component)
            for doc_id, _, component, is_kept in near_duplicate_rows(docs, 3, "0.85")
            if not is_kept
        ]
        assert len(expected) >= 6
        assert_rows(components_df, expected)
        return comparisons.value

    assert count_comparisons(600) < 2.3 * count_comparisons(300)


def test_approx_semi_join_keeps_all_matches_with_few_false_positives(spark):
    nodes_df = spark.range(50_000).toDF("node")
    filtered_df = approx_semi_join(nodes_df, nodes_df.filter("node % 10 = 0"))
    assert (
        filtered_df.filter("node % 10 = 0").count() == 5_000
        and filtered_df.count() < 6_500
    )
