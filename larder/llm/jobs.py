"""Jobs that run each operator on a full corpus table and report counts and digests for easy comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, expr, lit, sha2, size

from larder.llm.bpe import ByteBpe, round_trip
from larder.llm.chat import format_conversations, summarize_formatted_conversations
from larder.llm.compression_quality import fit_classifier, score_quality
from larder.llm.divergence import compute_source_divergence
from larder.llm.fill_in_middle import fill_in_middle, restore_original_text
from larder.llm.main_text import extract_main_text, fit_block_weights
from larder.llm.near_duplicates import find_near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.repetition import apply_repetition_rules
from larder.llm.suffix_dedup import remove_repeated_bytes
from larder.llm.tables import read_corpus_table, tokenizer_path
from larder.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from larder.llm.vector_search import build_index, search

DEFAULT_URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag the deterministic one-third holdout split used to evaluate the classifier."""
    return coalesce(crc32(col(id_col).cast("string")) % 3 == 1, lit(False))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the top ``k`` embeddings by inner product for each vector whose ID is divisible by ``query_stride``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, k=k),
        vectors.filter(col("vec_id") % query_stride == 0),
        k=k,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages, weights=fit_block_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token ID checksum."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    chunks = pack_documents(docs, tokenizer_path(tokenizer), END_OF_DOCUMENT)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str]] = DEFAULT_URL_RULES,
) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page URL, without stripping the host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, rules, bare_host=False).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repetition metrics and the verdict per document. ``base_failed`` flags failures on word counts alone."""
    metrics = apply_repetition_rules(
        read_corpus_table(spark, data_dir, "documents", spread=True)
    )
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
        "base_failed"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return metrics.select(
        "doc_id", *count_cols, base_failed, "kept", "repeat_chars", "longest_repeat"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    model = fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return round_trip(docs, ByteBpe.from_file(tokenizer_path(tokenizer))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format conversations for training, parse them back, and return digests of their turns and training targets."""
    turns = read_corpus_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return summarize_formatted_conversations(
        format_conversations(
            turns if extra_turns is None else turns.unionByName(extra_turns)
        )
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return find_near_duplicates(
        docs, shingle_words=shingle_words, similarity=similarity
    )


def passage_removals(
    spark: SparkSession, data_dir: str, window_words: int = 20
) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of its space-joined remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    deduplicated = remove_repeated_passages(
        docs, window_words=window_words, keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def byte_removals(
    spark: SparkSession, data_dir: str, window_bytes: int = 100
) -> DataFrame:
    """Deduplicate substrings and return each document's removed byte and span counts and a digest of the remainder."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return remove_repeated_bytes(docs, window_bytes=window_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_divergences(
    spark: SparkSession, data_dir: str, min_docs: int = 30, top_terms: int = 50
) -> DataFrame:
    """Compute vocabulary divergence between same-language sources, and each source's overrepresented terms."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return compute_source_divergence(docs, min_docs=min_docs, top_terms=top_terms)


def infill_examples(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return fill_in_middle(docs, seed=seed).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(), 256).alias("restored_sha256"),
    )
