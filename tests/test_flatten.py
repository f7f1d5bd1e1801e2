"""Tests for JSON flattening against hand-computed rows and Python's parser. All valid and invalid JSON is synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import parse_json, posexplode, to_json, to_variant_object

from larder.operators.flatten import flatten_json
from larder.operators.reshape import create_small_df
from larder.plans.event_log import clean_events, payload_flatten, payload_key_profile
from larder.plans.preferences import recipe_tag_index
from larder.plans.recipes import search_filter_demand
from larder.sources.tables import validate_table_schemas, read_table
from tests.support import assert_rows, final_plan, count_spark_jobs, query, collect_rows

INVALID_JSON = [
    "",
    '{"a":1',
    "[1,]",
    "[1] tail",
    '{"a":1,"a":2}',
    '[{"b":{"c":1,"c":1}}]',
    "{'a':1}",
    "[NaN]",
]


def documents(spark, *json_strings):
    return create_small_df(spark, "id int, doc string", enumerate(json_strings))


def expected_flattened_rows(parsed_doc, path: str = "") -> list[tuple]:
    """Recursively flatten a parsed JSON document into expected rows. All numbers must be integers."""
    type_names = {
        str: "string",
        int: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    children = (
        parsed_doc.items()
        if isinstance(parsed_doc, dict)
        else enumerate(parsed_doc) if isinstance(parsed_doc, list) else []
    )
    rows = []
    for segment, child in children:
        child_path = f"{path}/{str(segment).replace('~', '~0').replace('/', '~1')}"
        value = (
            child
            if isinstance(child, str)
            else json.dumps(child) if isinstance(child, int) else None
        )
        key_and_index = (segment, None) if isinstance(segment, str) else (None, segment)
        rows += [
            (child_path, *key_and_index, type_names[type(child)], value),
            *expected_flattened_rows(child, child_path),
        ]
    return rows


def test_flatten_json_returns_expected_rows(spark):
    text = r'{"filters":["a", 7, null, [], {"x/~":true}], "origin":{"":" \"é\" ", "n":-1.50}, "none":{}}'
    expected = [
        ("/filters", "filters", None, "array", None),
        ("/filters/0", None, 0, "string", "a"),
        ("/filters/1", None, 1, "number", "7"),
        ("/filters/2", None, 2, "null", None),
        ("/filters/3", None, 3, "array", None),
        ("/filters/4", None, 4, "object", None),
        ("/filters/4/x~1~0", "x/~", None, "boolean", "true"),
        ("/origin", "origin", None, "object", None),
        ("/origin/", "", None, "string", ' "é" '),
        ("/origin/n", "n", None, "number", "-1.5"),
        ("/none", "none", None, "object", None),
    ]
    assert_rows(flatten_json(documents(spark, text), "doc").drop("id"), expected)
    top_level = [row for row in expected if row[0].count("/") == 1]
    assert_rows(
        flatten_json(documents(spark, text).drop("id"), "doc", recursive=False),
        top_level,
    )


def test_random_string_and_variant_documents_match_python_reference(spark):
    rng = random.Random(0)

    def generate_document(depth: int):
        if depth == 0 or rng.random() < 0.25:
            return rng.choice(
                [
                    None,
                    True,
                    False,
                    0,
                    -7,
                    2**63 + 1,
                    "",
                    "null",
                    "7",
                    '[{"',
                    "a\tb\\",
                    "🍲",
                ]
            )
        children = [generate_document(depth - 1) for _ in range(rng.randrange(4))]
        keys = rng.sample(
            ["", "0", "a", "A", "~1", "a/b", "a.b", "ｚ", "🍲", "`"], len(children)
        )
        return children if rng.random() < 0.5 else dict(zip(keys, children))

    docs = [generate_document(6) for _ in range(300)] + [
        list(range(20_000)),
        {"wide": [[n] for n in range(5_000)]},
    ]
    docs_df = documents(
        spark, *[json.dumps(doc, indent=rng.choice([None, 1])) for doc in docs]
    )
    expected = [
        (doc_id, *node)
        for doc_id, doc in enumerate(docs)
        for node in expected_flattened_rows(doc)
    ]
    assert_rows(flatten_json(docs_df, "doc"), expected)
    assert_rows(
        flatten_json(docs_df.withColumn("doc", parse_json("doc")), "doc"), expected
    )


def test_flattens_deeply_nested_document_in_one_job_without_shuffle(spark):
    flattened_df = flatten_json(
        documents(spark, '{"a":[' * 499 + "1" + "]}" * 499), "doc"
    )
    assert count_spark_jobs(spark, flattened_df.collect) == 1
    assert "Exchange" not in final_plan(flattened_df) and "Join" not in final_plan(
        flattened_df
    )
    assert (
        flattened_df.count() == 998
        and flattened_df.filter("value = '1'").first().path == "/a/0" * 499
    )


def test_jobs_handle_max_depth_payload_without_stack_overflow(spark, tables):
    nested_json = '{"event":' * 997 + "1" + "}" * 997
    data_dir = tables(
        website_activity=[
            (1, "s", None, f'{{"event":{nested_json}}}'),
            (2, "s", None, "[" * 5000 + "]" * 5000),
        ]
    )
    assert payload_flatten(spark, data_dir).count() == 998
    assert_rows(
        clean_events(spark, data_dir).select("event_id", "event_type"),
        [(1, nested_json), (2, None)],
    )
    assert_rows(
        payload_key_profile(spark, data_dir).select("payload_key", "json_type"),
        [("event", "object")],
    )


def test_empty_scalar_and_invalid_documents_in_default_and_strict_modes(spark):
    empty_or_scalar_docs = [None, "7", '"text"', "null", "[]", " {} "]
    assert flatten_json(
        documents(spark, *empty_or_scalar_docs, *INVALID_JSON), "doc"
    ).isEmpty()
    outer_df = flatten_json(
        documents(spark, *empty_or_scalar_docs), "doc", strict=True, outer=True
    )
    assert_rows(
        outer_df, [(doc_id, *[None] * 5) for doc_id in range(len(empty_or_scalar_docs))]
    )
    for text in INVALID_JSON:
        with pytest.raises(PySparkException, match="Invalid JSON"):
            flatten_json(documents(spark, text), "doc", strict=True).collect()


def test_preserves_duplicate_rows_and_passthrough_columns_with_special_names(spark):
    input_df = create_small_df(
        spark,
        "pos int, `a.b` int, row int, key int, value string",
        [(1, 2, 3, 4, '["x","x"]')] * 2,
    )
    expected_per_row = [
        (1, 2, 3, f"/{index}", None, index, "string", "x") for index in (0, 1)
    ]
    assert_rows(flatten_json(input_df, "value"), expected_per_row * 2)


def test_flattened_sample_log_matches_python_reference(spark, small_dir):
    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    expected = []
    for *event_fields, text in query(small_dir, "SELECT * FROM website_activity"):
        try:
            parsed_doc = json.loads(text or "", object_pairs_hook=reject_duplicate_keys)
        except ValueError:
            continue
        expected += [
            (*event_fields, *node) for node in expected_flattened_rows(parsed_doc)
        ]
    assert {"/filters/0", "/origin/event"} <= {row[3] for row in expected}
    assert_rows(payload_flatten(spark, small_dir), expected)


@pytest.mark.parametrize("stored_as", [to_json, to_variant_object])
def test_supports_tag_lists_stored_as_json_arrays(
    spark, awkward_dir, tmp_path, stored_as
):
    recipes_df = read_table(spark, awkward_dir, "recipe")
    recipes_df.withColumn("tag_list", stored_as("tag_list")).write.parquet(
        f"{tmp_path}/recipe.parquet"
    )
    validate_table_schemas(spark, str(tmp_path), ["recipe"])
    assert_rows(
        recipe_tag_index(spark, str(tmp_path)),
        collect_rows(recipe_tag_index(spark, awkward_dir)),
    )
    flattened_df = flatten_json(
        spark.read.parquet(f"{tmp_path}/recipe.parquet"), "tag_list"
    )
    expected = collect_rows(recipes_df.select("recipe_id", posexplode("tag_list")))
    assert_rows(flattened_df.select("recipe_id", "index", "value"), expected)


def test_search_filter_demand_returns_expected_rows(spark, tables):
    def make_event(event_id, session_id, filters, event_type="search"):
        return (
            event_id,
            session_id,
            None,
            json.dumps({"event": event_type, "filters": filters}),
        )

    events = [
        *[
            make_event(1, "a", ["fig", ' "fig"', "Fig"]),
            make_event(1, "a", ["fig"]),
            make_event(2, "a", ["fig", "", None, 7]),
        ],
        *[
            make_event(3, None, ["fig", ["nested"]]),
            make_event(4, "b", ["fig"], "pageview"),
        ],
        *[
            make_event(5, "c", filters)
            for filters in ("fig", {"diet": "fig"}, [], None)
        ],
    ]
    data_dir = tables(
        website_activity=events,
        recipe=[("1", None, ["fig", '"fig"']), ("2", None, ["fig "])],
    )
    assert_rows(
        search_filter_demand(spark, data_dir), [("fig", 3, 1, 2), ("Fig", 1, 1, 0)]
    )
