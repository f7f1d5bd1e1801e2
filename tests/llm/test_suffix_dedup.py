"""Tests for byte-level substring deduplication against a brute-force set of all windows, using synthetic texts."""

import random
import zlib
from bisect import bisect_left
from hashlib import sha256

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from larder.llm import jobs, suffix_records
from larder.llm.arrays import to_binary_array, lengths_to_bounds
from larder.llm.batches import map_batches
from larder.llm.multikey import multikey_ranks, word_offsets
from larder.llm.sample_sort import SampleSort, concat_records
from larder.llm.suffix_dedup import remove_repeated_bytes, find_repeated_spans
from larder.llm.suffix_records import Spans, SuffixRecords
from larder.llm.tables import read_corpus_table
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text, deduplicate_byte_spans
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    collect_rows,
    settings,
    measure_shuffle_write,
)
from tests.test_executor_loss import simulate_executor_loss


def generate_overlapping_texts(width: int) -> list[str | None]:
    """Generate excerpts of one passage near the minimum match length, periodic texts, random repeats and many duplicates."""
    rng = random.Random(width)
    passage = generate_text(0, 60)
    excerpts = [
        passage[start : start + width + rng.randrange(-2, 40)]
        for start in rng.choices(range(300), k=80)
    ]
    texts = [
        f"{generate_text(n, n % 13)}{excerpt}{generate_text(n + 99, n % 7)}"
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        (generate_text(200 + period, 20)[:period] * 300)[
            : width + period + period % 3 - 1
        ]
        for period in range(1, 130)
    ]
    texts += [generate_text(seed, 400, vocabulary=2) for seed in range(10)]
    texts += [
        "\x00" * (width + extra) + tail
        for extra in (-1, 0, 30)
        for tail in ("", "é😀" * 40)
    ]
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(300, 30)] * 150]


@hypothesis.settings(database=None, deadline=None)
@hypothesis.given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=200),
    st.integers(8, 30),
)
def test_multikey_quicksort_ranks_match_builtin_sort(values, length):
    content = bytes(values) * 2
    starts = np.arange(2 * len(values) - length + 1)
    strings = [content[start : start + length] for start in starts]
    ranks = multikey_ranks(
        np.frombuffer(content, np.uint8), starts, word_offsets(0, length)
    )
    sorted_strings = sorted(strings)
    assert ranks.tolist() == [bisect_left(sorted_strings, string) for string in strings]


def test_each_window_is_in_exactly_one_record_regardless_of_chunking(monkeypatch):
    monkeypatch.setattr(suffix_records, "WINDOWS_AT_ONCE", 77)
    texts = [(text or "").encode() for text in generate_overlapping_texts(40)[::5]]
    suffixes = SuffixRecords(40)
    doc_ids = np.arange(len(texts))
    lengths = np.array([len(text) for text in texts])
    content = np.frombuffer(b"".join(texts), np.uint8)
    source_spans = Spans(doc_ids, doc_ids, 0 * doc_ids, lengths)
    windows = [
        (
            record["doc"],
            record["anchor"] - offset,
            record["text"][suffixes.max_offset - offset :][:40].tobytes(),
        )
        for record in concat_records(
            list(suffixes.of_texts(content, lengths_to_bounds(lengths), source_spans))
        )
        for offset in range(record["nearest"], record["farthest"] + 1)
    ]
    assert sorted(windows) == [
        (doc_id, start, text[start : start + 40])
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 39)
    ]


@pytest.mark.parametrize("max_ranges", [4096, 4])
def test_sample_sort_partitions_skewed_suffixes_into_balanced_ordered_buckets(
    spark, max_ranges
):
    suffixes = SuffixRecords(8)
    sorter = SampleSort(suffixes.dtype, suffixes.sort_keys, 2048, max_ranges)

    def make_records(batches):
        for batch in batches:
            records = np.zeros(len(batch), suffixes.dtype)
            records["doc"] = batch["id"].to_numpy()
            records["text"][:, 0] = np.maximum(records["doc"] % 251, 125)
            yield records

    def make_sort_keys(batches):
        return (
            [to_binary_array(suffixes.sort_keys(records), np.arange(len(records) + 1))]
            for records in make_records(batches)
        )

    def summarize_bucket(records):
        sorted_keys = np.sort(suffixes.sort_keys(concat_records(list(records))))
        yield [[bytes(sorted_keys[0])], [bytes(sorted_keys[-1])], [len(sorted_keys)]]

    sample_df = map_batches(
        spark.range(0, 60_000, round(1 / sorter.sample_rate)),
        "key binary",
        make_sort_keys,
    )
    bucket_stats_df = sorter.map_buckets(
        spark.range(60_000),
        make_records,
        sample_df,
        "low binary, high binary, n long",
        summarize_bucket,
    )
    min_keys, max_keys, sizes = zip(*sorted(collect_rows(bucket_stats_df)))
    assert sum(sizes) == 60_000 and max(sizes) < 2 * 2048
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (100, {}),
        (100, {"bucket_bytes": 4000}),
        (8, {"bucket_bytes": 9000}),
        (37, {"bucket_bytes": 2000, "max_ranges": 5}),
    ],
)
def test_removals_match_brute_force_regardless_of_bucket_boundaries(
    spark, table, width, layout
):
    texts = generate_overlapping_texts(width) + (
        []
        if layout
        else [
            generate_text(301, 60_000),
            generate_text(301, 40_000) + " end",
            "ab" * 200_000,
        ]
    )
    docs = sorted(
        zip(random.Random(0).sample(range(-(2**61), 2**61), len(texts)), texts)
    )
    expected = deduplicate_byte_spans([text for _, text in docs], width)
    with settings(spark, NO_BROADCAST):
        rows = sorted(
            remove_repeated_bytes(
                table(docs).repartition(5), window_bytes=width, **layout
            ).collect()
        )
    assert [(row.removed_spans, row.kept_bytes) for row in rows] == expected
    for row in rows:
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept_bytes)
        )


def test_text_without_repeats_is_not_shuffled(spark, table):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randbytes(5000)) for doc_id in range(200)]
    texts_df = table(
        [*rows, (200, 0, rows[7][2][300:400])], "doc long, variant long, text binary"
    )
    shuffle_bytes = measure_shuffle_write(
        spark,
        lambda: assert_rows(find_repeated_spans(texts_df, 100), [(200, 0, 0, 100)]),
    )
    assert shuffle_bytes < 0.5 * 200 * 5000


@pytest.mark.parametrize("layout", [{}, {"bucket_bytes": 40_000}])
def test_near_duplicates_with_about_one_edit_per_window_match_brute_force(
    table, layout
):
    rng = random.Random(1)
    words = generate_text(5, 150).split()
    texts = [
        " ".join(
            word if rng.random() > 0.06 else str(rng.randrange(3)) for word in words
        )
        for _ in range(200)
    ]
    rows = sorted(
        remove_repeated_bytes(table(list(enumerate(texts))), **layout).collect()
    )
    assert [
        (row.removed_spans, row.kept_bytes) for row in rows
    ] == deduplicate_byte_spans(texts, 100)


def test_handles_null_and_duplicate_ids_split_characters_and_column_name_collisions(
    table,
):
    first, second = sorted(
        ["<<same key>>1", "<<same key>>2"], key=lambda text: zlib.crc32(text.encode())
    )
    rows = [
        (1, "ä12345678é", "ä12345678é", []),
        (1, "ä12345678é", "ä12345678é", []),
        # The match splits both multibyte characters: it includes the last byte of the first and the first byte of the second.
        (2, "xŤ12345678èy", "xy", [(2, 10)]),
        (3, "1234567", "1234567", []),
        (4, first, first, []),
        (4, second, second[-1], [(0, 12)]),
        (5, "12345678", "", [(0, 8)]),
        (5, "12345678", "", [(0, 8)]),
        (None, "12345678 keyless", "12345678 keyless", []),
        (6, " keyless", " keyless", []),
        (7, None, "", []),
    ]
    docs_df = table(
        [(*row[:2], 7, 7) for row in rows],
        "doc_id int, text string, variant int, kept_text int",
    )
    deduplicated_df = remove_repeated_bytes(docs_df, window_bytes=8).filter(
        "variant = 7"
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text", "kept_text", "removed_spans"), rows
    )
    assert deduplicated_df.filter("doc_id = 2").first().kept_bytes == b"x\xc5\xa8y"
    assert remove_repeated_bytes(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="window_bytes"):
        remove_repeated_bytes(docs_df, window_bytes=7)


def test_byte_removals_job_matches_brute_force_before_and_after_executor_loss(
    spark, small_dir
):
    docs = sorted(
        collect_rows(
            read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, deduplicate_byte_spans([text for _, text in docs], 100)
        )
    ]
    result_df = jobs.byte_removals(spark, small_dir)
    assert_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)
