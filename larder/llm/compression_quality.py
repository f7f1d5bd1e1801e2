"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on texts labelled good and the other on texts labelled bad. The bytes saved by the good
dictionary, per input byte, are converted to a probability by Platt scaling on a held-out set of labelled texts.
"""

import math
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct

from larder.functions.numbers import seeded_uniform
from larder.llm.batches import sanitize_text, with_computed_columns
from larder.llm.fitting import bounded_sample, fit_logistic, sigmoid
from larder.sources.scratch import materialize, release

# Compress in blocks; otherwise a long text would mostly match its own earlier content instead of the dictionary.
BLOCK_BYTES = 1024
_LEVEL = 3
# Minimum input and output sizes accepted by the dictionary trainer.
_LEAST_TRAINING_BYTES = 16 << 10
_LEAST_DICTIONARY_BYTES = 1 << 10
# Very short texts do not compress with either dictionary. At this length the savings feature gets half weight.
_HALF_WEIGHT_BYTES = 128


@dataclass(frozen=True)
class CompressionClassifier:
    """Per-class dictionaries and the ``weights`` that map compression savings to the log-odds of the good class."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-byte savings with the good dictionary over the bad one, and its size in bytes."""
        contents = texts.cast(pa.binary()).to_pylist()
        sizes = np.array([len(content) for content in contents])
        bytes_saved = _compressed_sizes(contents, self.bad) - _compressed_sizes(
            contents, self.good
        )
        return bytes_saved / np.maximum(sizes, 1), sizes

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        return sigmoid(_calibration_features(*self.evidence(texts)) @ self.weights)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_size: int = 12_000,
    sample_bytes: int = 256 << 20,
    dictionary_bytes: int = 256 << 10,
) -> CompressionClassifier:
    """Fit a classifier on the documents of at most ``sample_size`` labelled keys (1 for good, 0 for bad).

    Texts are never truncated. Half of the sample's distinct texts are collected to train the dictionaries, and the
    other half is scored on the cluster for calibration. If the training half exceeds ``sample_bytes``, its longest
    texts move to the calibration set. Texts are deduplicated, and conflicting labels resolve to bad. Null keys, other
    label values and labels with no matching document are ignored. If either class is missing, every text is scored
    with the smoothed fraction of good texts, falling back to 0.5.
    """
    valid_labels = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    # Deduplicate first: rows with the same key would be sampled together and displace other keys.
    deduped_labels = (
        valid_labels.dropna().groupBy("key").agg(F.min("label").alias("label"))
    )
    sampled_labels = broadcast(bounded_sample(deduped_labels, sample_size, "key"))
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text")).join(
        sampled_labels, "key"
    )
    sample = materialize(texts.groupBy("text").agg(F.min("label").alias("label")))
    random_value = seeded_uniform(0, "text")

    sort_key = struct(octet_length("text").alias("size"), random_value.alias("draw"))
    sizes = (
        sample.filter(random_value < 0.5)
        .select(sort_key.alias("by_size"))
        .orderBy("by_size")
        .limit(sample_size)
    )
    within_budget = (
        F.sum("by_size.size").over(Window.orderBy("by_size")) <= sample_bytes
    )
    cutoff = sizes.withColumn("fits", within_budget).filter("fits").agg(
        F.max("by_size")
    ).first()[0] or (0, 0.0)
    is_train = (random_value < 0.5) & (sort_key <= struct(*map(lit, cutoff)))
    train_rows = sorted(
        sample.filter(is_train)
        .select(random_value, "label", col("text").cast("binary"))
        .collect()
    )
    good, bad = _remove_shared_lines(
        [(target, bytes(content)) for _, target, content in train_rows]
    )
    # Dictionaries of unequal size would favour the majority class.
    size = min(dictionary_bytes, sum(map(len, good)), sum(map(len, bad)))
    model = CompressionClassifier(
        _build_dictionary(good, size), _build_dictionary(bad, size)
    )

    holdout = with_computed_columns(
        sample.filter(~is_train),
        "advantage double, size long",
        model.evidence,
        col("text"),
    )
    calibration_rows = sorted(
        holdout.select("advantage", "size", "label").limit(sample_size).collect()
    )
    release(sample)
    savings, sizes, targets = np.array(calibration_rows, float).reshape(-1, 3).T
    return replace(
        model,
        weights=tuple(
            _fit_platt_scaling(
                _calibration_features(savings, sizes), targets == 1
            ).tolist()
        ),
    )


def score_quality(
    docs: DataFrame, model: CompressionClassifier, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the full text is good) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Scores depend only on the text, so duplicates score the same. Null and empty texts favour neither dictionary and
    score like the shortest labelled texts. Existing columns with these two names are overwritten, and all others are
    preserved. Empty input returns an empty DataFrame.
    """
    scored = with_computed_columns(
        docs,
        "score double",
        lambda texts: [model.probability(texts)],
        sanitize_text(text),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _split_into_blocks(content: bytes) -> list[bytes]:
    return [
        content[start : start + BLOCK_BYTES]
        for start in range(0, len(content), BLOCK_BYTES)
    ]


def _remove_shared_lines(
    texts: list[tuple[int, bytes]],
) -> tuple[list[bytes], list[bytes]]:
    """Remove lines that occur in more than one text, and return the good and bad texts.

    A boilerplate line in one dictionary would otherwise dominate the score of every text that contains it.
    """
    doc_counts = Counter(
        line for _, content in texts for line in set(content.split(b"\n"))
    )
    by_label = {0: [], 1: []}
    for label, content in texts:
        by_label[label].append(
            b"\n".join(line for line in content.split(b"\n") if doc_counts[line] == 1)
        )
    return by_label[1], by_label[0]


def _build_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, repeating the texts as needed to reach the trainer's minimum input size."""
    if not size:
        return b""
    blocks = [block for content in texts for block in _split_into_blocks(content)]
    blocks *= math.ceil(_LEAST_TRAINING_BYTES / sum(map(len, blocks)))
    return zstandard.train_dictionary(
        max(size, _LEAST_DICTIONARY_BYTES), blocks, k=256, d=8, level=_LEVEL
    ).as_bytes()


def _compressed_sizes(contents: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        _LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return np.array(
        [
            sum(len(compress(block)) for block in _split_into_blocks(content))
            for content in contents
        ]
    )


def _calibration_features(savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build features that are linear in the percentage savings and shrink towards a constant for short texts."""
    weight = sizes / (sizes + _HALF_WEIGHT_BYTES)
    return np.column_stack([np.ones(len(sizes)), 100 * weight * savings, 1 - weight])


def _fit_platt_scaling(terms: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the calibration weights, smoothing the targets so that separable classes still give finite weights."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    return fit_logistic(terms, targets, np.zeros(terms.shape[1]), penalty=0.1)
