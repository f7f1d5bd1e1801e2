"""Deduplicate passages across a corpus using a word-level compacted de Bruijn graph.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last k - 1 words. A
repeated passage is a path of repeated edges. All edges of a nonbranching path occur in the same places, so the path
is compacted into a single span whose source is its first occurrence.

1. Filter the corpus by minimizer to candidate passages that may contain a repeated window. Identical windows have
   the same minimizer, so there are no false negatives.
2. Count the edges in those passages, recording each edge's first occurrence and whether it branches.
3. Self-join the repeated edges on their nodes to find the heads and tails of the nonbranching paths.
4. Treat each later occurrence of a head as an occurrence of its path, and remove the words if they match the source.

Edges are identified by 64-bit fingerprints. The check in step 4 ensures a collision never removes the wrong words.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from larder.llm.arrays import (
    to_list_array,
    span_coverage_mask,
    reduce_windows,
    list_lengths,
    mix,
    lengths_to_segment_ids,
    run_bounds,
    segment_sums,
)
from larder.llm.batches import (
    Columns,
    map_slices,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from larder.llm.words import WordLayout, Words
from larder.session import get_shuffle_partition_count
from larder.sources.scratch import materialize, eager_shuffle_cleanup, release

FIELDS = "n_words long, n_removed long, removed_spans array<struct<start: int, length: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = 50,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the input.

    Occurrences are ordered by integer ``key``, then by word position. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (in words) and ``kept_text``, the original text minus each removed word and its trailing
    whitespace. If ``keep_layout`` is false, ``kept_text`` is the remaining words joined by single spaces.

    Null text is treated as empty, and texts are never truncated. Rows with a null key are excluded from matching.
    Rows with the same key tie, so duplicate rows are not deduplicated against each other. Existing columns are
    preserved unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = docs.select(
        col(key).cast("long").alias("doc"), sanitize_text(text).alias("text")
    ).filter("doc IS NOT NULL")
    with eager_shuffle_cleanup(docs.sparkSession):
        passages = materialize(find_candidate_passages(texts, window_words))
        edges = materialize(find_repeated_edges(passages, window_words))
        paths = materialize(compact_paths(edges, passages, window_words))
        release(edges)
        spans = materialize(find_later_occurrences(paths, passages, window_words))
    release(passages)
    release(paths)

    doc_col = temp_column_name()
    spans_col = temp_column_name()
    joined = docs.join(
        spans.toDF(doc_col, spans_col), col(key).cast("long") == col(doc_col), "left"
    )
    remove_spans = partial(_verify_and_remove_spans, keep_layout=keep_layout)
    return with_computed_columns(
        joined, FIELDS, remove_spans, sanitize_text(text), col(spans_col)
    ).drop(doc_col, spans_col)


def compute_minimizer_segments(texts: DataFrame, k: int) -> DataFrame:
    """Return each run of windows with the same minimizer, its ``anchor``, and whether it is known to be ``shared``.

    Anchors are shuffle keys and depend on which texts share a batch. Sorting ensures that a retried task builds the
    same batches. Otherwise it could send a segment to a reducer that has already finished, losing that segment.
    """
    schema = "anchor long, doc long, start int, edges int, shared boolean"
    return map_slices(
        texts.sortWithinPartitions("doc", "text"),
        schema,
        partial(_segment_by_minimizer, k),
    )


def find_shared_segments(texts: DataFrame, k: int) -> DataFrame:
    """Collect the ``segments`` with a repeated minimizer for each ``doc``, using a set to ignore duplicate rows."""
    is_shared = col("shared") | (count("*").over(Window.partitionBy("anchor")) > 1)
    return (
        compute_minimizer_segments(texts, k)
        .withColumn("shared", is_shared)
        .filter("shared")
        .groupBy("doc")
        .agg(
            collect_set(
                struct("start", "edges", shiftright("anchor", 32).cast("int"))
            ).alias("segments")
        )
    )


def find_candidate_passages(texts: DataFrame, k: int) -> DataFrame:
    """Return runs of windows with a repeated minimizer as ``doc``, ``start``, ``text`` and a ``stretch`` ID.

    ``likeness`` is the passage's smallest minimizer, which similar passages tend to share.
    """
    schema = "doc long, start int, text string, likeness int"
    passages = map_slices(
        texts.join(find_shared_segments(texts, k), "doc"),
        schema,
        partial(_extract_passages, k),
    )
    return passages.withColumn("stretch", monotonically_increasing_id())


def find_repeated_edges(passages: DataFrame, k: int) -> DataFrame:
    """Return each ``edge`` with multiple ``copies``, its first ``stretch`` and ``position``, and a ``forks`` flag.

    Similar passages are co-located first, so most duplicates are pre-aggregated before the shuffle.
    """
    # Rehash to avoid skew: long passages have the smallest minimizers and would all land in the first partition.
    partitioned = passages.repartitionByRange(
        get_shuffle_partition_count(passages.sparkSession),
        F.hash("likeness"),
        "stretch",
    )
    schema = "edge long, copies long, low int, high int, doc long, position int, stretch long"
    return (
        map_slices(
            partitioned.sortWithinPartitions("likeness"),
            schema,
            partial(_count_edges, k),
        )
        .groupBy("edge")
        .agg(
            F.sum("copies").alias("copies"),
            (F.min("low") != F.max("high")).alias("forks"),
            F.min(struct("doc", "position", "stretch")).alias("first"),
        )
        .filter("copies > 1")
        .select("edge", "copies", "forks", "first.stretch", "first.position")
    )


def compact_paths(edges: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    """Compact repeated edges into nonbranching paths.

    Each path has a head ``edge``, a ``length`` in words, a source ``doc`` and ``position``, and a ``digest``.

    An edge that never branches always has the same successor. If both have the same count, the successor has no
    other predecessor and their first occurrences are adjacent, so a node can be identified by its source location.
    """
    outgoing = edges.select("stretch", "position", "copies", "edge")
    incoming = edges.select(
        "stretch", (col("position") + 1).alias("position"), "copies", "forks"
    )
    endpoints = (
        outgoing.join(incoming, ["stretch", "position", "copies"], "full")
        .filter("edge IS NULL OR forks IS NULL OR forks")
        .groupBy("stretch")
        .agg(
            sort_array(
                collect_list(when(isnotnull("edge"), struct("position", "edge")))
            ).alias("heads"),
            sort_array(collect_list(when(isnotnull("forks"), col("position")))).alias(
                "tails"
            ),
        )
    )
    schema = "edge long, length int, doc long, position int, digest binary"
    return map_slices(
        passages.join(endpoints, "stretch"), schema, partial(_assemble_paths, k)
    )


def find_later_occurrences(paths: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    """Return the set of ``spans`` in each ``doc`` that match a path first seen earlier in the corpus."""
    occurrences = map_slices(
        passages, "edge long, at_doc long, start int", partial(_list_edges, k)
    )
    is_later = expr("at_doc > doc OR at_doc = doc AND start > position")
    return (
        occurrences.join(paths, "edge")
        .filter(is_later)
        .groupBy(col("at_doc").alias("doc"))
        .agg(collect_set(struct("start", "length", "digest")).alias("spans"))
    )


def _segment_by_minimizer(k: int, batch: pa.RecordBatch) -> Columns:
    """Group consecutive windows by minimizer, the leftmost n-gram in a window with the smallest hash."""
    words = Words.of(batch["text"])
    ngram_size = max(2 * k // 5, 1)
    starts = words.window_starts(k)
    ngram_hashes = reduce_windows(words.hashes, ngram_size, mix)
    hash_then_position = ngram_hashes << np.uint64(32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minimizer_idx = reduce_windows(hash_then_position, k - ngram_size + 1, np.minimum)[
        starts
    ].astype(np.uint32)
    runs = run_bounds(minimizer_idx)
    starts = starts[runs[:-1]]
    anchors = ngram_hashes[minimizer_idx[runs[:-1]]]
    _, first_idx, inverse, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    # A minimizer repeated within the batch is known to be shared, so keep its key on one row and salt the rest.
    keys = anchors ^ starts.astype(np.uint64)
    keys[first_idx] = anchors[first_idx]
    rows = words.owners[starts]
    doc_ids = batch["doc"].take(rows)
    return [
        keys.view(np.int64),
        doc_ids,
        starts - words.bounds[rows],
        np.diff(runs),
        counts[inverse] > 1,
    ]


def _extract_passages(k: int, batch: pa.RecordBatch) -> Columns:
    layout = WordLayout(batch["text"])
    rows, (segment_starts, n_edges, minimizers) = _unnest(batch["segments"])
    # A segment can only extend past the end of its text if it came from another row with the same key.
    n_edges = np.minimum(n_edges, layout.counts[rows] - k + 1 - segment_starts)
    segment_starts, minimizers, n_edges = (
        column[n_edges > 0]
        for column in (layout.bounds[rows] + segment_starts, minimizers, n_edges)
    )
    starts, n_edges = layout.runs(
        span_coverage_mask(segment_starts, n_edges, len(layout.owners))
    )
    min_hashes = np.full(len(starts), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(
        min_hashes, np.searchsorted(starts, segment_starts, "right") - 1, minimizers
    )
    rows = layout.owners[starts]
    texts = pa.array(layout.excerpts(starts, n_edges + k - 1), pa.binary())
    return [batch["doc"].take(rows), starts - layout.bounds[rows], texts, min_hashes]


def _fingerprint_windows(k: int, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the fingerprint, row index, document position and next-word hash of each window in the passages."""
    words = Words.of(batch["text"])
    starts = words.window_starts(k)
    rows = words.owners[starts]
    positions = starts - words.bounds[rows] + batch["start"].to_numpy()[rows]
    next_hashes = np.append(words.hashes.astype(np.int32), np.int32(0))[starts + k]
    next_hashes[starts + k == words.bounds[rows + 1]] = 0
    return (
        reduce_windows(words.hashes, k, mix)[starts].view(np.int64),
        rows,
        positions,
        next_hashes,
    )


def _list_edges(k: int, batch: pa.RecordBatch) -> Columns:
    edges, rows, positions, _ = _fingerprint_windows(k, batch)
    return [edges, batch["doc"].take(rows), positions]


def _count_edges(k: int, batch: pa.RecordBatch) -> Columns:
    edges, rows, positions, next_hashes = _fingerprint_windows(k, batch)
    doc_ids = batch["doc"].to_numpy()[rows]
    passage_ids = batch["stretch"].to_numpy()[rows]
    order = np.lexsort((passage_ids, positions, doc_ids, edges))
    runs = run_bounds(edges[order])
    low, high = (
        ufunc.reduceat(next_hashes[order], runs[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    first_idx = order[runs[:-1]]
    return [
        edges[first_idx],
        np.diff(runs),
        low,
        high,
        doc_ids[first_idx],
        positions[first_idx],
        passage_ids[first_idx],
    ]


def _assemble_paths(k: int, batch: pa.RecordBatch) -> Columns:
    """Build paths by pairing the n-th head in a passage with the n-th tail, since paths are edge-disjoint."""
    normalized = WordLayout(WordLayout(batch["text"]).single_spaced())
    rows, (positions, edges) = _unnest(batch["heads"])
    lengths = batch["tails"].flatten().to_numpy() - positions + k - 1
    starts = normalized.bounds[rows] + positions - batch["start"].to_numpy()[rows]
    return [
        edges,
        lengths,
        batch["doc"].take(rows),
        positions,
        _hash_spans(normalized, starts, lengths),
    ]


def _verify_and_remove_spans(
    texts: pa.Array, spans: pa.ListArray, keep_layout: bool = True
) -> Columns:
    layout = WordLayout(texts)
    normalized = WordLayout(layout.single_spaced())
    rows, (starts, lengths, digests) = _unnest(spans)
    in_bounds = starts + lengths <= layout.counts[rows]
    starts = (layout.bounds[rows] + starts)[in_bounds]
    lengths = lengths[in_bounds]
    is_match = (
        np.array(_hash_spans(normalized, starts, lengths), object) == digests[in_bounds]
    )

    starts, lengths = layout.runs(
        span_coverage_mask(starts[is_match], lengths[is_match], len(layout.owners))
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - layout.bounds[layout.owners[starts]], lengths], ["start", "length"]
    )
    span_bounds = np.searchsorted(starts, layout.bounds)
    kept_text = (
        layout.without(starts, lengths)
        if keep_layout
        else pc.ascii_rtrim(normalized.without(starts, lengths), " ")
    )
    return [
        layout.counts,
        segment_sums(lengths, span_bounds),
        to_list_array(removed_spans, span_bounds),
        kept_text,
    ]


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per struct field."""
    fields = lists.flatten().flatten()
    return lengths_to_segment_ids(list_lengths(lists)), [
        field.to_numpy(zero_copy_only=False) for field in fields
    ]


def _hash_spans(
    normalized: WordLayout, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Return a cryptographic digest for each span of whitespace-normalized text."""
    return [
        hashlib.blake2b(span, digest_size=16).digest()
        for span in normalized.excerpts(starts, lengths)
    ]
