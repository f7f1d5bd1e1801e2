"""Tests for repeated-passage removal against a brute-force set of all word windows, using synthetic texts."""

import random

import pyarrow as pa
import pytest

from larder.llm.repeated_passages import (
    _verify_and_remove_spans,
    find_candidate_passages,
    compact_paths,
    find_later_occurrences,
    compute_minimizer_segments,
    remove_repeated_passages,
    find_repeated_edges,
    find_shared_segments,
)
from larder.sources.scratch import materialize
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    deduplicate_word_spans,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST, assert_rows, collect_rows, settings


@pytest.mark.parametrize("width", [1, 5, 20])
def test_removals_match_brute_force(spark, table, width):
    rng = random.Random(width)
    passage = generate_text(0, 80).split()
    excerpts = [
        " ".join(passage[start : start + rng.randrange(50)])
        for start in rng.choices(range(60), k=60)
    ]
    texts = [
        f"{generate_text(n, n % 30)}\n{excerpt}  {generate_text(n + 99, n % 7)}"
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        (generate_text(200 + period, period) + " ") * (width // period + 2)
        for period in range(1, 25)
    ]
    texts += [generate_text(seed, 150, vocabulary=2) for seed in range(20)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(300, 40)] * 60,
        generate_text(301, 60_000),
        generate_text(301, 40_000) + " end",
    ]
    docs = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    expected = deduplicate_word_spans(docs, width)
    with settings(spark, NO_BROADCAST):
        rows = remove_repeated_passages(
            table(docs).repartition(9), window_words=width
        ).collect()
    assert {row.doc_id: split_words(row.kept_text) for row in rows} == expected
    for row in rows:
        assert (
            row.n_words
            == len(split_words(row.text))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed == sum(span.length for span in row.removed_spans)


def test_nonbranching_paths_compact_to_one_span_each(table):
    texts_df = table(
        [(1, "p a b c d e f g"), (2, "q a b c d e f g"), (3, "r c d e s")],
        "doc long, text string",
    )
    candidates_df = materialize(find_candidate_passages(texts_df, 2))
    paths_df = compact_paths(
        materialize(find_repeated_edges(candidates_df, 2)), candidates_df, 2
    )
    assert_rows(
        paths_df.select("doc", "position", "length"), [(1, 1, 3), (1, 3, 3), (1, 5, 3)]
    )


def test_shuffle_keys_are_stable_when_task_retry_reorders_rows(table):
    rows = [
        (seed % 7, f"{generate_text(seed, 15)} {generate_text(99, 30)}")
        for seed in range(20)
    ]
    original_df, reversed_df = (
        table(ordered_rows, "doc long, text string").coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert_rows(
        compute_minimizer_segments(reversed_df, 5),
        collect_rows(compute_minimizer_segments(original_df, 5)),
    )


def test_duplicate_rows_do_not_cause_join_fan_out(table):
    passage = generate_text(0, 40)
    texts_df = table(
        [(1, passage), *[(2, passage)] * 300], "doc long, text string"
    ).repartition(4)
    assert (
        len(find_shared_segments(texts_df, 5).filter("doc = 2").first().segments) <= 36
    )
    candidates_df = materialize(find_candidate_passages(texts_df, 5))
    paths_df = compact_paths(
        materialize(find_repeated_edges(candidates_df, 5)), candidates_df, 5
    )
    assert_rows(
        find_later_occurrences(paths_df, candidates_df, 5).select(
            "doc", "spans.start", "spans.length"
        ),
        [(2, [0], [40])],
    )


def test_handles_whitespace_null_and_duplicate_ids_and_column_name_collisions(table):
    rows = [
        (1, " a b\nc ", " a b\nc ", []),
        (1, " a b\nc ", " a b\nc ", []),
        (2, "x\n\na\tb  c y\r\nz", "x\n\ny\r\nz", [(1, 3)]),
        (2, "k l m n", "k l m n", []),
        (3, "é a b c", "é ", [(1, 3)]),
        (4, "a b c", "", [(0, 3)]),
        (None, "a b c", "a b c", []),
        (5, None, "", []),
    ]
    docs_df = table(
        [(*row[:2], 7, 7) for row in rows],
        "doc_id int, text string, spans int, kept_text int",
    )
    deduplicated_df = remove_repeated_passages(docs_df, window_words=3)
    assert_rows(
        deduplicated_df.filter("spans = 7").select(
            "doc_id", "text", "kept_text", "removed_spans"
        ),
        rows,
    )
    normalized_df = remove_repeated_passages(docs_df, window_words=3, keep_layout=False)
    assert_rows(
        normalized_df.select("doc_id", "kept_text"),
        [(row[0], " ".join(split_words(row[2]))) for row in rows],
    )
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()


def test_keeps_spans_with_mismatched_digest():
    span_type = pa.struct(
        {"start": pa.int32(), "length": pa.int32(), "digest": pa.binary()}
    )
    invalid_spans = pa.array([[(0, 2, bytes(16)), (2, 9, b"")]], pa.list_(span_type))
    assert _verify_and_remove_spans(pa.array(["a b c"]), invalid_spans)[
        -1
    ].to_pylist() == ["a b c"]
