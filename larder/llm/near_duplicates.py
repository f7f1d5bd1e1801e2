"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Compute the LSH band keys and a 64-byte odd sketch of each text in a single pass. Texts with identical MinHash
   signatures are reduced to one representative.
2. Compare the sketches of texts that share a band key. Texts that may meet the threshold form a candidate group.
3. Shuffle each candidate text to its one group and verify matches on exact shingle sets. No text is shuffled before
   this step, and a Bloom filter drops most non-candidates first. Large groups of texts just below the threshold are
   first split by an exact prefix filter.

Two documents match if the Jaccard similarity of their word shingles, after ASCII lowercasing, meets the threshold.
There are no false positives. A pair exactly at the threshold is missed with probability at most twice
``false_negative_rate``, and more similar pairs far less often. Bucket and group sizes are not capped: ``linking``
splits them at any size without losing matches.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    flatten_bytes,
    changes,
    reduce_windows,
    mix,
    lengths_to_segment_ids,
    segment_sums,
)
from larder.llm.batches import Columns, map_slices, sanitize_text, temp_column_name
from larder.llm.linking import BLOCK_MEMBERS, link_within_groups
from larder.llm.odd_sketch import (
    SKETCH_BITS,
    SketchPlan,
    estimate_jaccard,
    min_hashes,
    odd_sketches,
    shingle_sets,
)
from larder.llm.words import Words
from larder.operators.graph import connected_components
from larder.operators.lookups import lookup_join
from larder.sources.scratch import (
    materialize,
    eager_shuffle_cleanup,
    release,
    scratch_scope,
)

# Maximum size, in 64-bit words, of the broadcast Bloom filter of candidate nodes.
_MAX_FILTER_WORDS = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    false_negative_rate: float = 1e-6,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A text with fewer
    than ``shingle_words`` words is a single shingle. A text that is null or has no words has no shingles and never
    matches. Rows with a null id never match either, and are kept with a null component. Rows that share an id are
    treated as one document, which can match through any of its texts. Texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    plan = SketchPlan.for_similarity(similarity, false_negative_rate)
    texts = docs.select(
        col(key).cast("long").alias("node"), sanitize_text(text).alias("text")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        schema = "node long, n_shingles long, digest binary, bands array<long>, sketch binary"
        signatures = materialize(
            map_slices(texts, schema, partial(_compute_signatures, plan, shingle_words))
        )
        with scratch_scope() as keep:
            valid_signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
            candidate_groups = keep(
                materialize(
                    _find_candidate_groups(valid_signatures, plan, block_members)
                )
            )
        # Candidate groups grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
        members = approx_semi_join(texts, candidate_groups).join(
            candidate_groups.hint("shuffle_hash"), "node"
        )
        match_args = shingle_words, Fraction(similarity).limit_denominator(10**6)
        make_matcher = partial(_exact_matcher, *match_args)
        split_groups = partial(_split_by_prefix_filter, *match_args)
        contents = members.withColumnRenamed("text", "content")
        components = link_within_groups(
            contents, make_matcher, block_members=block_members, narrow=split_groups
        )
    release(candidate_groups)
    return signatures.join(components, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("component", "node").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns, deduplicated on id and text."""
    duplicate_id_col = temp_column_name()
    id_col = temp_column_name()
    duplicates = (
        find_near_duplicates(docs, key, text, **options)
        .filter("NOT kept")
        .select(col("doc_id").alias(duplicate_id_col))
    )
    docs_with_id = docs.withColumn(id_col, col(key).cast("long"))
    retained_docs = docs_with_id.join(
        duplicates, col(id_col) == col(duplicate_id_col), "left_anti"
    )
    return retained_docs.dropDuplicates([id_col, text]).drop(id_col)


def approx_semi_join(df: DataFrame, members: DataFrame) -> DataFrame:
    """Approximate a semi join with ``members`` on ``node`` using a broadcast Bloom filter.

    All matching rows are kept. The false positive rate is about 2%, and rises beyond four million members.
    """
    word_index = pmod(
        xxhash64("node"), lit(min(members.count() // 4 + 1, _MAX_FILTER_WORDS))
    )
    bitmask = expr("shiftleft(1L, hash(node)) | shiftleft(1L, hash(node, 1))")
    bloom = members.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
    return df.join(
        broadcast(bloom),
        [word_index == col("word"), col("bits").bitwiseAND(bitmask) == bitmask],
        "left_semi",
    )


def _compute_signatures(plan: SketchPlan, width: int, batch: pa.RecordBatch) -> Columns:
    hashes, bounds = shingle_sets(Words.of(pc.ascii_lower(batch["text"])), width)
    signatures = min_hashes(hashes, bounds)
    row_bounds = np.arange(len(batch) + 1)
    return [
        batch["node"],
        np.diff(bounds),
        [xxhash.xxh3_128_digest(signature) for signature in signatures],
        to_list_array(plan.band_keys(signatures).ravel(), row_bounds * plan.bands),
        to_binary_array(
            odd_sketches(signatures).ravel(), row_bounds * (SKETCH_BITS // 8)
        ),
    ]


def _find_candidate_groups(
    signatures: DataFrame, plan: SketchPlan, block_members: int
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that may have a match. Matches never cross groups."""
    representatives = materialize(
        signatures.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            first("bands").alias("bands"),
            first("sketch").alias("content"),
        )
    )
    duplicate_digests = representatives.filter("node < last").select(
        "digest", col("node").alias("leader")
    )
    same_signature_edges = signatures.join(duplicate_digests, "digest").select(
        "node", "leader"
    )

    buckets = representatives.select("node", explode("bands").alias("group"))
    shared_buckets = materialize(
        buckets.groupBy("group").count().filter("count > 1").select("group")
    )
    candidates = buckets.join(shared_buckets, "group", "left_semi").join(
        representatives.select("node", "content"), "node"
    )
    components = link_within_groups(
        candidates, partial(_sketch_matcher, plan), same_signature_edges, block_members
    )
    return _with_roots(components).toDF("node", "group")


def _with_roots(components: DataFrame) -> DataFrame:
    return components.union(
        components.select(col("component").alias("node"), "component").distinct()
    )


def _split_by_prefix_filter(
    width: int, threshold: Fraction, members: DataFrame
) -> DataFrame:
    """Split groups using prefix filtering (Xiao et al., 2008), ranking shingles by frequency within each group.

    At threshold t, the overlap of two similar sets is at least t times the size of either set, and 2t / (1 + t)
    times the size of the smaller one. Their rarest shared shingle therefore has at least that rank in each set, in
    descending order of frequency. Shingles from a common template never reach that rank.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, bounds = shingle_sets(Words.of(pc.ascii_lower(batch["text"])), width)
        row_indices = lengths_to_segment_ids(np.diff(bounds))
        tokens = mix(
            batch["group"].to_numpy().view(np.uint64)[row_indices], hashes
        ).view(np.int64)
        return [tokens, batch["member"].take(row_indices), np.diff(bounds)[row_indices]]

    def in_prefix(min_overlap_ratio: Fraction) -> Column:
        return (
            col("place") * min_overlap_ratio.denominator
            >= col("size") * min_overlap_ratio.numerator
        )

    texts = members.select("group", "member", col("content").alias("text"))
    with scratch_scope() as keep:
        tokens = materialize(
            map_slices(texts, "token long, member long, size long", explode_shingles)
        )
        shared_tokens = lookup_join(
            tokens, tokens.groupBy("token").count().filter("count > 1"), "token"
        )
        frequency_rank = (
            row_number()
            .over(Window.partitionBy("member").orderBy(desc("count"), "token"))
            .cast("long")
        )
        prefixes = materialize(
            shared_tokens.withColumn("place", frequency_rank).filter(
                in_prefix(threshold)
            )
        )
        index_prefixes = prefixes.filter(in_prefix(2 * threshold / (1 + threshold)))
        representatives = index_prefixes.groupBy("token").agg(
            F.min("member").alias("leader")
        )
        edges = keep(
            materialize(
                lookup_join(prefixes, representatives, "token")
                .select("member", "leader")
                .distinct()
            )
        )
    return _with_roots(connected_components(edges)).toDF("member", "group")


def _sketch_matcher(
    plan: SketchPlan, contents: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = flatten_bytes(contents)[0].view(np.uint64).reshape(len(contents), -1)
    is_match_by_distance = (
        estimate_jaccard(np.arange(SKETCH_BITS + 1)) >= plan.least_estimate
    )
    return lambda query, candidates: is_match_by_distance[
        np.bitwise_count(sketches[candidates] ^ sketches[query]).sum(axis=1)
    ]


def _exact_matcher(
    width: int, threshold: Fraction, texts: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard matcher. Shingles are dictionary-encoded, so distinct shingles never share an id."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
        )

    words = Words.of(pc.ascii_lower(texts)).padded(width)
    starts = words.window_starts(width)
    doc_shingle_keys = np.sort(
        words.owners[starts] << 32
        | reduce_windows(words.codes, width, encode_pairs)[starts]
    )
    doc_shingle_keys = doc_shingle_keys[changes(doc_shingle_keys)]
    sizes = np.bincount(doc_shingle_keys >> 32, minlength=len(texts))
    shingle_ids = doc_shingle_keys & 0xFFFFFFFF
    shingles_by_doc = np.split(shingle_ids, lengths_to_bounds(sizes)[1:-1])
    max_overlap = segment_sums(
        np.bincount(shingle_ids)[shingle_ids] > 1, lengths_to_bounds(sizes)
    )
    in_query = np.zeros(len(words.codes) + 1, bool)

    def meets_threshold(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[query] + sizes[candidates] - overlap
        return (overlap > 0) & (
            threshold.denominator * overlap >= threshold.numerator * union
        )

    def match_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
        # Shingles unique to one text cannot overlap. This upper bound prunes most pairs just below the threshold.
        is_match = meets_threshold(
            np.minimum(max_overlap[query], max_overlap[candidates]), query, candidates
        )
        if len(candidates := candidates[is_match]):
            in_query[shingles_by_doc[query]] = True
            hits = np.flatnonzero(
                in_query[
                    np.concatenate(
                        [
                            shingles_by_doc[candidate]
                            for candidate in candidates.tolist()
                        ]
                    )
                ]
            )
            in_query[shingles_by_doc[query]] = False
            is_match[is_match] = meets_threshold(
                np.diff(np.searchsorted(hits, lengths_to_bounds(sizes[candidates]))),
                query,
                candidates,
            )
        return is_match

    return match_candidates
