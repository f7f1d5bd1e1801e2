"""Tests for the stored-table jobs and the pipeline, using the sample corpus with injected synthetic documents."""

import html
import re
from functools import partial
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder import llm
from larder.cli import find_jobs, main
from larder.llm import jobs, jobs_sql
from larder.llm.tables import SCHEMAS, read_corpus_table, tokenizer_path
from larder.sources.scratch import materialize
from tests.llm import brute_force
from tests.support import assert_rows, collect_rows
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return collect_rows(
        read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_document_jobs_match_brute_force(spark, small_dir, docs):
    assert_rows(
        jobs.near_duplicate_groups(spark, small_dir),
        brute_force.near_duplicate_rows(docs, 3, "0.85"),
    )

    kept_words = brute_force.deduplicate_word_spans(docs, 20)
    counts = {doc_id: brute_force.repetition_counts(text) for doc_id, text in docs}
    expected_removals = [
        (
            doc_id,
            counts[doc_id][0],
            counts[doc_id][0] - len(words),
            digest(" ".join(words)),
        )
        for doc_id, words in kept_words.items()
    ]
    assert_rows(jobs.passage_removals(spark, small_dir), expected_removals)

    expected_verdicts = [
        (doc_id, *stats[:5], stats[0] < 20 or 100 * stats[4] > 30 * stats[0])
        for doc_id, stats in counts.items()
    ]
    assert_rows(
        [row[:7] for row in jobs.repetition_verdicts(spark, small_dir).collect()],
        expected_verdicts,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in docs
    }
    expected_digests = [
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(",".join(map(str, token_ids[doc_id]))),
            digest(text),
        )
        for doc_id, text in docs
    ]
    assert_rows(jobs.token_digests(spark, small_dir), expected_digests)


@pytest.mark.parametrize(
    "job",
    [job for name, job in find_jobs([llm]).items() if hasattr(jobs_sql, name.upper())],
)
def test_jobs_match_reference_sql(spark, small_dir, job):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        result_df = job(spark, small_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.passage_removals, jobs.packed_pieces]
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, job):
    result_df = job(spark, small_dir)
    expected = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)


def test_reads_corpus_table_from_temp_view(spark, small_dir):
    session = spark.newSession()
    read_corpus_table(session, small_dir, "pages").createTempView("pages")
    assert_rows(
        jobs.url_verdicts(session, "catalog:"),
        collect_rows(jobs.url_verdicts(spark, small_dir)),
    )


def test_cli_lists_corpus_jobs(capsys):
    main(["list"], [llm])
    assert "passage_removals " in capsys.readouterr().out


def test_extracts_articles_from_sample_pages(spark, small_dir):
    expected = []
    for page in read_corpus_table(spark, small_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(jobs.page_texts(spark, small_dir), expected)


def test_each_stage_removes_its_injected_bad_data(spark, medium_dir, table):
    sample_df = read_corpus_table(spark, medium_dir, "documents")
    high_quality_df = sample_df.join(
        read_corpus_table(spark, medium_dir, "labels").filter("quality = 1"), "doc_id"
    )
    words = (
        high_quality_df.filter("lang = 'en'")
        .orderBy("n_chars")
        .tail(1)[0]
        .text.split()[::-1]
    )
    clean_text = " ".join(words[:300])
    other_text = " ".join(words[300:600])
    injected_docs = {
        -9: clean_text,
        -1: None,
        -2: " ".join(words[600:640] * 5),
        -3: "$$$ ".join(words[700:900]),
        -4: f"{clean_text} again",
        -5: f"{other_text} {' '.join(words[100:160])}",
    }
    rows = [
        (doc_id, text, None, None, 0, "mine")
        for doc_id, text in [*injected_docs.items(), (-9, clean_text)]
    ]
    docs_df = table(rows, f"{SCHEMAS['documents']}, kept string").unionByName(
        sample_df, allowMissingColumns=True
    )

    kept_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, medium_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.count() > 0.8 * docs_df.count()
        )
        docs_df = result_df
        kept_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("kept = 'mine'").collect())
        )
    assert kept_ids_by_stage == [
        [-9, -9, -5, -4, -3],
        [-9, -9, -5, -4],
        [-9, -5],
        [-9, -5],
    ]
    assert_rows(
        docs_df.filter("doc_id < 0").select("text", "n_chars"),
        [(clean_text, 0), (f"{other_text} ", len(other_text) + 1)],
    )


def test_full_pipeline_packs_each_kept_document_once(spark, small_dir, docs):
    pieces_df = corpus_pipeline.run(spark, small_dir)
    packed_docs = collect_rows(pieces_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert 0.6 * len(docs) < len(packed_docs) < len(docs) and all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in packed_docs
    )


def test_each_stage_handles_empty_input(spark, small_dir, table):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table([], SCHEMAS["documents"]), small_dir).isEmpty()


def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, small_dir, table, check_together
):
    long_text = brute_force.generate_text(1, 150_000)
    duplicate_text = brute_force.generate_text(2, 60)
    texts = [
        (-1, None),
        (-2, ""),
        (-3, long_text),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (None, brute_force.generate_text(3, 60)),
    ]
    colliding_columns = "row kept score predicted n_words kept_text component_id ids start offset".split()
    schema = ", ".join(
        [SCHEMAS["documents"], *[f"{name} string" for name in colliding_columns]]
    )
    rows = [(*doc, None, None, None, *colliding_columns) for doc in texts]
    # None of these document IDs has a label, and without labels the classifier keeps every row.
    expected_by_stage = {
        "quality_rules": rows[2:],
        "quality_classifier": rows,
        "near_dedup": set(rows),
        "substring_dedup": rows,
    }

    def check_stage(name, stage):
        result_df = stage(spark, table(rows, schema), small_dir)
        if name in expected_by_stage:
            return assert_rows(result_df, expected_by_stage[name])
        tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
        token_counts = {}
        for doc_id, text in texts:
            token_counts[doc_id] = (
                token_counts.get(doc_id, 0)
                + len(tokenizer.encode(text or "", add_special_tokens=False))
                + 1
            )
        assert_rows(result_df.groupBy("doc_id").sum("length"), token_counts.items())

    check_together(
        {
            name: partial(check_stage, name, stage)
            for name, stage in corpus_pipeline.STAGES
        }
    )
