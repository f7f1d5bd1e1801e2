"""Tests for the compression-based quality classifier, using the sample corpus and synthetic prose and spam."""

import math
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from larder.llm.compression_quality import BLOCK_BYTES, fit_classifier, score_quality
from larder.llm.jobs import is_held_out, quality_scores
from larder.llm.tables import read_corpus_table
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def spam(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, 40).replace("w", "BUY!!").replace(" ", "$$$ ")


@pytest.fixture
def labelled(table):
    docs = [
        (doc_id, generate_text(doc_id, 80, 300) if doc_id % 3 else spam(doc_id, 80))
        for doc_id in range(240)
    ]
    return table(docs), table(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in docs], LABELS_SCHEMA
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, medium_dir):
    scores_df = quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = scores_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    score, predicted, quality = np.array(
        labelled_df.select("score", "predicted", "quality").collect()
    ).T
    assert (
        np.mean(predicted[quality == 1]) >= 0.98
        and np.mean(predicted[quality == 0]) <= 0.2
    )
    assert np.mean((score - quality) ** 2) <= 0.25 * quality.var()


def test_scoring_uses_full_text_and_handles_edge_cases(table, labelled):
    model = fit_classifier(*labelled)
    mostly_spam = f"{generate_text(1, 900, 300)} {spam(1, 90_000)}"
    mostly_prose = f"{spam(2, 900)} {generate_text(2, 90_000, 300)}"
    rows = [
        (None, text, "old")
        for text in [mostly_spam, mostly_prose, mostly_prose, *EDGE_CASE_TEXTS]
    ]
    scored_rows = collect_rows(
        score_quality(table(rows, "doc_id long, text string, score string"), model)
    )
    assert [row[3] for row in scored_rows[:3]] == [0, 1, 1] and scored_rows[
        1
    ] == scored_rows[2]
    assert scored_rows[3][2] == scored_rows[4][2] and all(
        0 <= row[2] <= 1 for row in scored_rows
    )
    assert score_quality(table([]), model).isEmpty()


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(table, labelled):
    docs_df, labels_df = labelled
    invalid_labels_df = table([(None, 0), (1, None), (2, 7), (999, 0)], LABELS_SCHEMA)
    assert fit_classifier(
        docs_df.union(docs_df).repartition(5), labels_df.union(invalid_labels_df)
    ) == fit_classifier(docs_df, labels_df)


def test_duplicate_labels_do_not_skew_training_sample(table, labelled):
    docs_df, labels_df = labelled
    duplicate_labels_df = table(
        [(None, 0), (1, 1), (2, 1), (3, 0)] * 500, LABELS_SCHEMA
    )
    assert fit_classifier(
        docs_df, labels_df.union(duplicate_labels_df), sample_size=200
    ) == fit_classifier(docs_df, labels_df, sample_size=200)


@pytest.mark.parametrize(
    "wanted, predicted", [("false", 1), ("quality = 1", 1), ("quality = 0", 0)]
)
def test_prediction_is_constant_when_a_class_is_missing(labelled, wanted, predicted):
    docs_df, labels_df = labelled
    model = fit_classifier(docs_df, labels_df.filter(wanted))
    assert_rows(
        score_quality(docs_df, model).select("predicted").distinct(), [(predicted,)]
    )


def test_scores_match_reference_implementation(table, labelled):
    model = fit_classifier(*labelled)

    def get_compressed_size(content: bytes, dictionary: bytes) -> int:
        options = {
            "dict_data": zstandard.ZstdCompressionDict(dictionary),
            "write_dict_id": False,
        }
        blocks = [
            content[start : start + BLOCK_BYTES]
            for start in range(0, len(content), BLOCK_BYTES)
        ]
        return sum(
            len(zstandard.ZstdCompressor(level=3, **options).compress(block))
            for block in blocks
        )

    def compute_score(text: str | None) -> float:
        content = (text or "").encode()
        saved_percent = (
            100
            * (
                get_compressed_size(content, model.bad)
                - get_compressed_size(content, model.good)
            )
            / max(len(content), 1)
        )
        length_weight, (intercept, slope, short_text_bias) = (
            len(content) / (len(content) + 128),
            model.weights,
        )
        return 1 / (
            1
            + math.exp(
                -intercept
                - slope * length_weight * saved_percent
                - short_text_bias * (1 - length_weight)
            )
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(n, 40 * n, 300)} {spam(n, 400 - 40 * n)}"
            for n in range(11)
        ],
    ]
    assert_rows(
        score_quality(table(enumerate(texts)), model).select("doc_id", "score"),
        enumerate(map(compute_score, texts)),
    )


def test_training_texts_are_not_truncated(table):
    # All texts share the same long prefix, so only the suffix distinguishes the classes.
    suffixes = [
        generate_text(doc_id, 30, 300) if doc_id % 2 else spam(doc_id, 30)
        for doc_id in range(60)
    ]
    docs_df = table(
        [
            (doc_id, f"{'-' * 500_000}\n{suffix}")
            for doc_id, suffix in enumerate(suffixes)
        ]
    )
    model = fit_classifier(
        docs_df, table([(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA)
    )
    assert b"BUY!!" in model.bad and b"BUY!!" not in model.good


def test_trains_dictionaries_on_single_character_texts(table):
    docs_df = table(enumerate("abcdefghijklmnop"))
    labels_df = table([(n, n % 2) for n in range(16)], LABELS_SCHEMA)
    model = fit_classifier(docs_df, labels_df)
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for dictionary in (model.good, model.bad)
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_corpus_table(spark, small_dir, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_scores = collect_rows(quality_scores(spark, small_dir))
    assert_rows(quality_scores(spark, str(tmp_path)), baseline_scores)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in baseline_scores
    )
