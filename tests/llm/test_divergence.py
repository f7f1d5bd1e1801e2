"""Tests comparing source divergence with brute-force term frequency tables on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from larder.llm import divergence
from larder.llm.divergence import compute_source_divergence, frequencies
from tests.llm.brute_force import EDGE_CASE_TEXTS, divergence_rows
from tests.support import NO_BROADCAST, assert_rows, settings

SCHEMA = "lang string, source string, text string"


def mixed_corpus() -> list[tuple]:
    rng = random.Random(0)
    terms = [
        prefix + suffix
        for prefix in ("a", "B", "É", "é", "ｚ", "😀")
        for suffix in "abcdefgh"
    ]

    def sample_text(offset: int, num_terms: int) -> str:
        return "".join(
            rng.choice(terms[offset : offset + 20]) + rng.choice(" 1_\n[`@{")
            for _ in range(num_terms)
        )

    docs = [
        (
            rng.choice(["en", "de", None, ""]),
            f"s{n % 9}",
            sample_text(3 * (n % 9), n % 30),
        )
        for n in range(400)
    ]
    docs += [
        ("en", source, text) for source in (None, "", "odd") for text in EDGE_CASE_TEXTS
    ]
    docs += [
        ("en", "silent", "123"),
        ("rare", "a", "one"),
        ("rare", "b", None),
        ("alone", "a", "x"),
    ]
    return [*docs, *docs[:40], ("en", "long", sample_text(0, 300_000))]


@pytest.mark.parametrize("shard", [{}, {"shard_terms": 7, "shard_sources": 3}])
def test_divergence_matches_brute_force_regardless_of_shard_size(spark, table, shard):
    docs = mixed_corpus()
    with settings(spark, NO_BROADCAST if shard else {}):
        divergence_df = compute_source_divergence(
            table(docs, SCHEMA).repartition(5), min_docs=3, top_terms=4, **shard
        )
        assert_rows(divergence_df, divergence_rows(docs, 3, 4))


def test_known_values_with_tie_and_column_name_collisions(table):
    rows = [("en", "a", "X x, y9y z", 0, "p"), ("en", "b", "x y z z once", 0, "p")]
    docs_df = table(rows, f"{SCHEMA}, count int, term string")
    # Smoothed frequencies of x, y, z: 7/20, 7/20, 6/20 in source a; 6/19, 6/19, 7/19 in b; 1/3 each overall.
    distance = 2 * (350_000_000 - 315_789_473) + (368_421_052 - 300_000_000)
    expected = [
        ("en", "a", "pair", "b", distance, 1),
        ("en", "b", "pair", "a", distance, 1),
        ("en", "a", "term", "x", 16_666_667, 1),
        ("en", "a", "term", "y", 16_666_667, 2),
        ("en", "b", "term", "z", 35_087_719, 1),
    ]
    assert_rows(compute_source_divergence(docs_df, min_docs=2), expected)
    assert compute_source_divergence(docs_df.limit(0)).isEmpty()


def test_frequencies_are_exact_when_product_would_overflow():
    counts = [0, 10**10 + 1, 3 * 10**14 + 7]
    total = 9 * 10**14 + 11
    assert frequencies(np.array(counts), total, 3, 5).tolist() == [
        1 + 10**9 * (n + 5) // (total + 15) for n in counts
    ]


def test_partial_counts_are_flushed_when_buffer_is_full(monkeypatch):
    monkeypatch.setattr(divergence, "_HELD_ROWS", 10)
    batches = [
        pa.record_batch(
            {"lang": ["en"], "source": ["a"], "text": [f"the {'x' * n} the"]}
        )
        for n in range(1, 50)
    ]
    term_counts, doc_freqs = Counter(), Counter()
    for _, _, terms, batch_counts, batch_doc_freqs in divergence._count_partition(
        iter(batches)
    ):
        assert len(terms) <= 13
        term_counts.update(dict(zip(terms.to_pylist(), batch_counts.to_pylist())))
        doc_freqs.update(dict(zip(terms.to_pylist(), batch_doc_freqs.to_pylist())))
    assert (term_counts["the"], doc_freqs["the"], term_counts["xxx"]) == (98, 49, 1)


def test_term_in_all_sources_emits_one_doc_frequency_row_per_partition(table):
    docs_df = table(
        [("en", f"s{n}", f"the {'x' * (n + 1)}") for n in range(300)], SCHEMA
    ).repartition(3)
    doc_freqs_df = divergence.compute_partial_counts(docs_df, 5).filter(
        "docs IS NOT NULL AND term IN ('the', '', 'xx')"
    )
    totals_df = doc_freqs_df.groupBy("term").agg(count("*"), F.sum("docs"))
    assert_rows(totals_df, [("the", 3, 300), ("", 3, 300), ("xx", 1, 1)])


def test_locally_frequent_term_retains_counts_from_other_partitions(table):
    frequent_rows = (
        [("en", "a", "near far")] * 3
        + [("en", "a", "edge")] * 2
        + [("de", "a", "far")] * 2
    )
    sparse_rows = [
        ("en", "a", "near"),
        ("en", "b", "far far edge"),
        ("en", "c", "lone"),
    ]
    docs_df = (
        table(frequent_rows, SCHEMA)
        .coalesce(1)
        .union(table(sparse_rows, SCHEMA).repartition(2))
    )
    merged_df = divergence.merge_counts(
        divergence.compute_partial_counts(docs_df, 3), 3
    ).filter("term != ''")
    expected = [
        ("en", "a", "near", 4, True, 4),
        ("en", "a", "far", 5, True, 3),
        ("en", "b", "far", 5, False, 2),
        ("en", "a", "edge", 3, True, 2),
        ("en", "b", "edge", 3, False, 1),
    ]
    assert_rows(merged_df, expected)
