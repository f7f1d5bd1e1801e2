"""Corpus pipeline from raw documents to training sequences: two quality filters, two deduplications, then packing.

Each stage takes the session, the previous stage's output and the input table directory. Its result is materialized
as Parquet before the next stage reads it, so losing an executor never recomputes an earlier stage. Every stage but
the last preserves its input columns, regardless of their names. All stages treat null text as empty, process text
of any length without truncation, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from larder.llm.compression_quality import fit_classifier, score_quality
from larder.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER, is_held_out
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.repetition import apply_repetition_rules
from larder.llm.tables import read_corpus_table, tokenizer_path
from larder.sources.scratch import materialize, release


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than 20 words, including null and empty texts.

    Each row is evaluated independently, even if it is a duplicate or has a null id.
    """
    return apply_repetition_rules(_nest_input_row(docs)).filter("kept").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rated low quality by a compression-based classifier fitted on the labelled subset of ``docs``.

    Without labels, all documents are kept. Identical texts get the same prediction, and empty text is classified
    like the shortest labelled documents.
    """
    model = fit_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        score_quality(_nest_input_row(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Duplicate rows are reduced to one. Empty texts and rows with a null id belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occurred earlier, and drop documents whose words are all removed.

    Documents with nothing to remove, including null and empty ones, are unchanged. The rest get an updated ``n_chars``.
    """
    deduped = remove_repeated_passages(_nest_input_row(docs), window_words=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    new_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        new_row = new_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(
        when(col("n_removed") > 0, new_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the pieces with their token ids and a CRC32 checksum.

    Empty text yields only the end-of-document token. Duplicate rows and rows with a null id are packed as usual.
    """
    pieces = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("quality_classifier", drop_low_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
