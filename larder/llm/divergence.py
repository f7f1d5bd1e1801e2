"""Measure how term distributions differ between the sources of a corpus, per language.

Tasks count terms with Arrow compute kernels. Spark merges the partial counts and partitions them into shards, each
a bounded block of the term-by-source matrix. Each shard computes its contribution to every divergence, and the
contributions are summed. Frequencies are integer parts per billion, so results do not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from larder.llm.batches import Columns, map_batches, split_batches, sanitize_text
from larder.operators.lookups import lookup_join, materialize_lookup
from larder.operators.ranking import top_per_group
from larder.operators.reshape import repartition_for_fan_out
from larder.sources.scratch import materialize, eager_shuffle_cleanup

# Terms are delimited by runs of non-letter ASCII characters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
GROUP = ["lang", "source"]
# Sentinel term emitted for every group, so that groups without terms are retained. Real terms are never empty.
_NO_TERM = ""
_SHARD = ["lang", "term_block", "low_block", "high_block"]
# A task merges its buffered counts when they exceed this many rows, and flushes them if over half remain.
_HELD_ROWS = 1 << 19
_FINDINGS = "lang string, source string, part string, item string, value long"


def compute_source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    shard_terms: int = 1024,
    shard_sources: int = 64,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by distance and list its most overrepresented terms.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's vocabulary is the V
    terms that appear in at least ``min_docs`` of its rows. A term that occurs c times among N in-vocabulary tokens has
    frequency ``1 + floor(10^9 (c + smoothing) / (N + smoothing V))``. Output rows have a ``part``, ``item``, ``value``
    and ``rank``, where ``part`` is one of:

    - ``pair``: each other source in the language, with the L1 distance between the two frequency vectors.
    - ``term``: up to ``top_terms`` terms used by the source, with their excess over the language-wide frequency.

    Rows are ranked by descending value, with ties broken by item. Null texts, languages and sources are treated as
    empty strings. Texts are not truncated and rows are not deduplicated. Sources without terms are still compared, and
    a language with an empty vocabulary has distances of 0. No other columns are read, and empty input returns an empty
    DataFrame. ``shard_terms`` and ``shard_sources`` control the shard size and do not affect the result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be positive")
    texts = docs.select(
        sanitize_text(lang).alias("lang"),
        sanitize_text(source).alias("source"),
        sanitize_text(text).alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = materialize(
            merge_counts(compute_partial_counts(texts, min_docs), min_docs)
        )
    groups = materialize_lookup(_group_totals(counts, shard_terms, shard_sources))

    term_counts = lookup_join(counts.filter(col("term") != _NO_TERM), groups, GROUP)
    term_counts = _replicate_to_shards(
        term_counts,
        pmod(xxhash64("term"), "term_blocks"),
        "term",
        "count",
        "lang_count",
    )
    all_term_blocks = explode(sequence(lit(0), col("term_blocks") - 1))
    source_stats = _replicate_to_shards(
        groups.rows, all_term_blocks, "block", "total", "lang_total", "terms"
    )
    shards = source_stats.groupBy(*_SHARD).cogroup(term_counts.groupBy(*_SHARD))
    shard_results = shards.applyInArrow(
        lambda left, right: _compare_shard(left, right, smoothing, top_terms), _FINDINGS
    )

    totals = materialize(
        shard_results.groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    )
    order = [desc("value"), "item"]
    distance_rank = row_number().over(Window.partitionBy(*GROUP).orderBy(*order))
    pairs = totals.filter("part = 'pair'").withColumn("rank", distance_rank)
    return pairs.unionByName(
        top_per_group(totals.filter("part = 'term'"), GROUP, order, top_terms, "rank")
    )


def compute_partial_counts(texts: DataFrame, min_docs: int) -> DataFrame:
    """Compute partial occurrence (``count``) and document (``docs``) counts per ``lang``, ``source`` and ``term``.

    If a term reaches ``min_docs`` within a single task, one row carries its document count and its other rows have
    null ``docs``.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for counts in _count_partition(batches):
            yield from _collapse_frequent_doc_counts(*counts, min_docs)

    return map_batches(
        texts,
        "lang string, source string, term string, count long, docs long",
        count_terms,
    )


def merge_counts(partial_counts: DataFrame, min_docs: int) -> DataFrame:
    """Return each vocabulary term's ``count`` per group and its ``lang_count``. ``is_first`` flags one row per term.

    Only rows with non-null ``docs`` must be co-located to apply the threshold, and a task emits fewer than ``min_docs``
    of them per term at a time. The rest are aggregated per source, which limits skew: even the most frequent term then
    has at most two rows per source.
    """
    # Spark sorts fastest on the first key, so put the high-cardinality column first.
    salted_window = Window.partitionBy("term", "lang", "lane")
    term_window = Window.partitionBy("term", "lang")
    vocab_counts = (
        partial_counts.withColumn("lane", when(col("docs").isNull(), F.hash("source")))
        .withColumn("lang_docs", F.sum("docs").over(salted_window))
        .filter(
            col("lane").isNotNull()
            | (col("lang_docs") >= min_docs)
            | (col("term") == _NO_TERM)
        )
        .groupBy(*GROUP, "term", "lane")
        .agg(F.sum("count").alias("count"))
    )
    aggregates = {"lang_count": F.sum("count"), "first_source": F.min("source")}
    return (
        vocab_counts.withColumns(
            {
                name: aggregate.over(term_window)
                for name, aggregate in aggregates.items()
            }
        )
        .groupBy(
            *GROUP,
            "term",
            "lang_count",
            (col("source") == col("first_source")).alias("is_first")
        )
        .agg(F.sum("count").alias("count"))
    )


def frequencies(
    counts: np.ndarray, totals: np.ndarray | int, terms: int, smoothing: int
) -> np.ndarray:
    """Return smoothed frequencies in parts per billion.

    Long division keeps the result exact in 64 bits for totals up to 9 * 10^15.
    """
    divisor = np.maximum(totals + smoothing * terms, 1)
    quotient, remainder = 0, counts + smoothing
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, divisor)
        quotient = 1000 * quotient + digits
    return quotient + 1


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in split_batches(batches, "text"):
        buffer.append(_count_slice(batch))
        if sum(map(len, buffer)) > _HELD_ROWS:
            buffer = [_sum_counts(pa.concat_tables(buffer), [*GROUP, "term"])]
            if len(buffer[0]) > _HELD_ROWS // 2:
                yield from _iter_column_batches(buffer.pop())
    if buffer:
        yield from _iter_column_batches(
            _sum_counts(pa.concat_tables(buffer), [*GROUP, "term"])
        )


def _iter_column_batches(counts: pa.Table) -> Iterator[Columns]:
    return (batch.columns for batch in counts.combine_chunks().to_batches())


def _collapse_frequent_doc_counts(
    langs: pa.Array,
    sources: pa.Array,
    terms: pa.Array,
    counts: pa.Array,
    docs: pa.Array,
    min_docs: int,
) -> Iterator[Columns]:
    """Move the ``docs`` of each term that reaches ``min_docs`` in this batch into one extra row with a zero count."""
    # Terms never contain spaces, so the joined key is unique per language and term.
    codes = (
        pc.binary_join_element_wise(langs, terms, " ")
        .dictionary_encode()
        .indices.to_numpy()
    )
    lang_docs = np.bincount(codes, docs.to_numpy()).astype(np.int64)
    is_frequent = lang_docs >= min_docs
    yield [
        langs,
        sources,
        terms,
        counts,
        pa.array(docs.to_numpy(), mask=is_frequent[codes]),
    ]
    row_by_code = np.empty(len(lang_docs), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    rows = row_by_code[is_frequent]
    yield [
        langs.take(rows),
        sources.take(rows),
        terms.take(rows),
        np.zeros_like(rows),
        lang_docs[is_frequent],
    ]


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    # Prepend a space so that every text yields the empty sentinel term for its group. Cast to binary to skip decoding.
    lowered = pc.binary_join_element_wise("", pc.ascii_lower(batch["text"]), " ").cast(
        pa.binary()
    )
    tokens = pc.split_pattern_regex(lowered, SEPARATORS)
    terms, langs, sources = (
        column.dictionary_encode()
        for column in (tokens.flatten(), *batch.select(GROUP))
    )
    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens).cast(pa.int32()), "term": terms.indices}
    )
    counts_by_doc = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    encoded = {
        "lang": langs.indices.take(counts_by_doc["row"]),
        "source": sources.indices.take(counts_by_doc["row"]),
        "term": counts_by_doc["term"],
        "count": counts_by_doc["count_all"],
        "docs": pa.repeat(1, len(counts_by_doc)),
    }
    counts = _sum_counts(pa.table(encoded), [*GROUP, "term"])
    dictionaries = {
        "lang": langs.dictionary,
        "source": sources.dictionary,
        "term": terms.dictionary.view(pa.string()),
    }
    return pa.table(
        {
            name: (
                dictionaries[name].take(counts[name])
                if name in dictionaries
                else counts[name]
            )
            for name in encoded
        }
    )


def _sum_counts(counts: pa.Table, keys: list[str]) -> pa.Table:
    summed = counts.group_by(keys, use_threads=False).aggregate(
        [("count", "sum"), ("docs", "sum")]
    )
    return summed.select([*keys, "count_sum", "docs_sum"]).rename_columns(
        [*keys, "count", "docs"]
    )


def _group_totals(counts: DataFrame, shard_terms: int, shard_sources: int) -> DataFrame:
    """Return each group's ``total`` and ``block``, with its language's ``lang_total``, ``terms`` and block counts."""
    is_term = col("term") != _NO_TERM
    lang_window = Window.partitionBy("lang")
    return (
        counts.groupBy(*GROUP)
        .agg(
            F.sum(when(is_term, col("count")).otherwise(0)).alias("total"),
            count_if(is_term & col("is_first")).alias("terms"),
        )
        .withColumns(
            {
                "lang_total": F.sum("total").over(lang_window),
                "terms": F.sum("terms").over(lang_window),
                "source_blocks": ceil(count("*").over(lang_window) / shard_sources),
            }
        )
        .withColumn("term_blocks", greatest(ceil(col("terms") / shard_terms), lit(1)))
        .withColumn("block", pmod(xxhash64("source"), "source_blocks"))
    )


def _replicate_to_shards(df: DataFrame, term_block: Column, *columns: str) -> DataFrame:
    """Replicate each row to the shards that pair its source block with every source block, including its own."""
    replicated = df.withColumn("term_block", term_block).withColumn(
        "other", explode(sequence(lit(0), col("source_blocks") - 1))
    )
    blocks = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    # Both sides of the cogroup derive from the group totals, so alias the columns to avoid ambiguous references.
    aliased = replicated.withColumns(blocks).select(
        [col(name).alias(name) for name in (*_SHARD, "source", *columns)]
    )
    return repartition_for_fan_out(aliased, *_SHARD)


@dataclass(frozen=True)
class _Shard:
    """A subset of one language's terms for the sources in one or two blocks. Matrices have one row per source."""

    sources: pa.Array
    blocks: np.ndarray
    terms: pa.Array
    counts: np.ndarray
    frequency: np.ndarray
    lang_frequency: np.ndarray
    unused_frequency: np.ndarray

    def distances(
        self, n_unused_terms: int, within_block: bool
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return pairwise L1 distances over the shard's terms plus ``n_unused_terms`` that neither source uses."""
        l1_distances = np.array(
            [
                np.abs(self.frequency - source_freq).sum(axis=1)
                for source_freq in self.frequency
            ]
        )
        l1_distances += n_unused_terms * np.abs(
            self.unused_frequency[:, None] - self.unused_frequency
        )
        group_ids = np.arange(len(self.blocks)) if within_block else self.blocks
        source_idx, other_idx = np.nonzero(group_ids[:, None] != group_ids)
        return (
            source_idx,
            self.sources.take(other_idx),
            l1_distances[source_idx, other_idx],
        )

    def overused(self, top: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return each source's ``top`` overrepresented terms. The stable sort keeps tied terms in byte order."""
        excess = np.where(self.counts > 0, self.frequency - self.lang_frequency, 0)
        top_idx = np.argsort(-excess, axis=1, kind="stable")[:, :top]
        source_idx, ranks = np.nonzero(np.take_along_axis(excess, top_idx, axis=1) > 0)
        return (
            source_idx,
            self.terms.take(top_idx[source_idx, ranks]),
            excess[source_idx, top_idx[source_idx, ranks]],
        )


def _compare_shard(
    source_stats: pa.Table, term_counts: pa.Table, smoothing: int, top_terms: int
) -> pa.Table:
    metadata = source_stats.slice(0, 1).to_pylist()[0]
    sources = source_stats["source"].combine_chunks()
    terms = term_counts["term"].unique().sort()
    rows = pc.index_in(term_counts["source"], sources).to_numpy()
    columns = pc.index_in(term_counts["term"], terms).to_numpy()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    lang_counts = np.zeros(len(terms), np.int64)
    counts[rows, columns], lang_counts[columns] = (
        term_counts["count"].to_numpy(),
        term_counts["lang_count"].to_numpy(),
    )
    to_frequency = partial(frequencies, terms=metadata["terms"], smoothing=smoothing)
    totals = source_stats["total"].to_numpy()
    shard = _Shard(
        sources,
        source_stats["block"].to_numpy(),
        terms,
        counts,
        to_frequency(counts, totals[:, None]),
        to_frequency(lang_counts, metadata["lang_total"]),
        to_frequency(np.zeros_like(totals), totals),
    )
    # Terms that none of these sources use are absent from all their shards. To account for them, the first shard
    # treats the whole vocabulary as unused, and each shard subtracts the terms it contains.
    n_unused_terms = metadata["terms"] * (metadata["term_block"] == 0) - len(terms)
    within_block = metadata["low_block"] == metadata["high_block"]
    results = {
        "pair": shard.distances(n_unused_terms, within_block),
        "term": shard.overused(top_terms * within_block),
    }
    return pa.concat_tables(
        pa.table(
            {
                "lang": pa.repeat(metadata["lang"], len(source_idx)),
                "source": sources.take(source_idx),
                "part": pa.repeat(part, len(source_idx)),
                "item": items,
                "value": values,
            }
        )
        for part, (source_idx, items, values) in results.items()
    )
