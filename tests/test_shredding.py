"""Test JSON shredding with hand-computed rows and round trips. All documents, valid or malformed, are synthetic."""

import json
import random
from decimal import Decimal

from larder.operators.flatten import flatten_json
from larder.operators.shredding import (
    Field,
    infer_common_fields,
    shred_json,
    reconstruct_nodes,
)
from larder.plans.typed_log import payload_columns
from larder.plans.typed_log_sql import PAYLOAD_COLUMNS
from larder.sources.stored import SnapshotTable
from tests.support import assert_matches_sql, assert_rows, executed_plan, final_plan
from tests.test_flatten import INVALID_JSON, documents, expected_flattened_rows


def test_shredding_matches_hand_computed_example(spark):
    docs_df = documents(
        spark,
        '{"n":1, "price":2, "box":{"a/b":true}, "Id":"x", "id":"y"}',
        '{"n":"one", "price":2.50, "box":{"a/b":false}, "Id":"", "id":null}',
        '{"n":9223372036854775807, "price":0.1234567890123456789, "id":"z", "rare":["r"]}',
        None,
    )
    fields = infer_common_fields(docs_df, "doc", one_in=2)
    assert fields == [
        ("field_price", "/price", "number", "decimal(38,18)"),
        ("field_id", "/Id", "string", "string"),
        ("field_box_a_b", "/box/a~1b", "boolean", "boolean"),
        ("field_id__2", "/id", "string", "string"),
        ("field_n", "/n", "number", "bigint"),
    ]
    shredded_df = shred_json(
        docs_df.selectExpr("*", "0 AS field_n", "0 AS other_nodes"), "doc", fields
    ).drop("doc")
    expected = [
        (0, 2, "x", True, "y", 1, ["/box"]),
        (1, Decimal("2.5"), "", False, None, None, ["/box", "/id", "/n"]),
        (2, None, None, None, "z", 2**63 - 1, ["/price", "/rare", "/rare/0"]),
        (3, None, None, None, None, None, []),
    ]
    assert_rows(
        shredded_df.selectExpr(
            "id", *[field.name for field in fields], "sort_array(other_nodes.path)"
        ),
        expected,
    )
    assert_rows(
        reconstruct_nodes(shredded_df, fields), flatten_json(docs_df, "doc").collect()
    )


def test_shredding_is_lossless_regardless_of_field_count(spark):
    rng = random.Random(1)

    def generate_json_value(depth: int):
        if depth == 0 or rng.random() < 0.3:
            return rng.choice([None, True, 0, -7, 2**70, "", "7", "é\n"])
        members = {
            key: generate_json_value(depth - 1)
            for key in rng.sample(["a", "A", "0", "~1", ""], rng.randrange(5))
        }
        return members if rng.random() < 0.7 else list(members.values())

    json_values = [generate_json_value(3) for _ in range(150)]
    docs_df = documents(spark, *map(json.dumps, json_values), *INVALID_JSON)
    expected = [
        (doc_id, *node)
        for doc_id, value in enumerate(json_values)
        for node in expected_flattened_rows(value)
    ]
    inferred_fields = infer_common_fields(docs_df, "doc", max_fields=12)
    assert len(inferred_fields) == 12
    for fields in ([], inferred_fields, [Field("first", "/0", "number", "bigint")]):
        nodes_df = reconstruct_nodes(
            shred_json(docs_df, "doc", fields).drop("doc"), fields
        )
        assert_rows(nodes_df, expected)
        assert "Exchange" not in executed_plan(nodes_df)


def test_stored_log_query_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, tmp_path
):
    assert_matches_sql(
        payload_columns(spark, small_dir, str(tmp_path)), small_dir, PAYLOAD_COLUMNS
    )
    log_df = SnapshotTable(spark, f"{tmp_path}/log").read()
    plan = final_plan(
        log_df.filter("field_event = 'search'").select("field_search_term")
    )
    assert (
        "EqualTo(field_event,search)" in plan
        and "struct<field_event:string,field_search_term:string>" in plan
    )


def test_payloads_without_nodes_are_preserved_unchanged(spark, tables, tmp_path):
    payloads = [None, "7", "{}", *INVALID_JSON]
    data_dir = tables(
        website_activity=[(1, None, None, payload) for payload in [*payloads, "[1]"]]
    )
    assert payload_columns(spark, data_dir, f"{tmp_path}/out").isEmpty()
    log_df = (
        SnapshotTable(spark, f"{tmp_path}/out/log")
        .read()
        .select("event_details", "other_nodes.value")
    )
    assert_rows(log_df, [*[(payload, []) for payload in payloads], (None, ["1"])])
