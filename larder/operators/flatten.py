"""Flatten JSON into rows so that any field can be queried without knowing the schema.

Top-level members come from a lateral join with ``variant_explode``. Nested values are expanded within each row,
one level at a time. Any depth therefore takes a single scan and no shuffle, and streaming input is supported.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    map_entries,
    replace,
    sequence,
    size,
    struct,
    transform,
    variant_get,
    when,
)
from pyspark.sql.types import VariantType

from larder.functions.payload import json_type, parse_payload

NODE_COLUMNS = ["path", "key", "index", "json_type", "value"]
_NODES_SCHEMA = "array<struct<path: string, key: string, index: int, json_type: string, value: string>>"


def flatten_json(
    df: DataFrame,
    column: str,
    strict: bool = False,
    recursive: bool = True,
    outer: bool = False,
) -> DataFrame:
    """Replace a JSON string or variant column with one row per object member and array element.

    - ``path`` is the node's JSON Pointer (RFC 6901), such as ``/filters/0``.
    - ``key`` is a member's decoded name and ``index`` is an element's zero-based position. The unused one is null.
    - ``json_type`` is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    - ``value`` is the decoded text of a string or the shortest representation of a number or boolean, otherwise null.

    Nulls, top-level scalars and invalid JSON produce no rows, or one row of nulls if ``outer`` is set. With ``strict``,
    invalid JSON fails the job. If ``recursive`` is false, only the top level is flattened. Other input columns are
    preserved unless their names collide with the five above.
    """
    document = as_variant(df, column, strict)
    passthrough_columns = [
        df[f"`{name}`"] for name in df.drop(column, *NODE_COLUMNS).columns
    ]
    explode = (
        df.sparkSession.tvf.variant_explode_outer
        if outer
        else df.sparkSession.tvf.variant_explode
    )
    documents = df.select(
        struct(*passthrough_columns).alias("row"), document.alias("document")
    )
    members = documents.lateralJoin(explode(col("document").outer()))

    position = when(col("key").isNull(), col("pos"))
    nodes = members.select(
        "row", _build_node(lit(""), col("key"), position, col("value")).alias("node")
    )
    node = col("node")
    output_nodes = array(_to_output_node(node))
    if recursive:
        output_nodes = when(_is_container(node), _with_descendants(node)).otherwise(
            output_nodes
        )
    return nodes.select("row.*", inline(output_nodes))


def json_nodes(document: Column) -> Column:
    """Return the rows that ``flatten_json`` would produce for a variant as a single array."""
    root = _build_node(lit(""), lit(None), lit(None), document).withField(
        "path", lit("")
    )
    return F.filter(_with_descendants(root), lambda node: node["path"] != "")


def as_variant(df: DataFrame, column: str, strict: bool = False) -> Column:
    """Parse a JSON string column into a variant. Variant columns are returned unchanged."""
    is_variant = isinstance(df.select(column).schema[0].dataType, VariantType)
    return col(column) if is_variant else parse_payload(column, strict)


def _build_node(
    parent_path: Column, key: Column, index: Column, content: Column
) -> Column:
    key, index = key.cast("string"), index.cast("int")
    escaped_key = replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return struct(
        concat(
            parent_path, lit("/"), coalesce(escaped_key, index.cast("string"))
        ).alias("path"),
        key.alias("key"),
        index.alias("index"),
        json_type(content).alias("json_type"),
        content.alias("content"),
    )


def _is_container(node: Column) -> Column:
    return node["json_type"].isin("array", "object")


def _to_output_node(node: Column) -> Column:
    value = when(~_is_container(node), node["content"].cast("string"))
    return struct(
        *[node[name].alias(name) for name in NODE_COLUMNS[:-1]], value.alias("value")
    )


def _children(node: Column) -> Column:
    members = map_entries(variant_get(node["content"], "$", "map<string, variant>"))
    elements = variant_get(node["content"], "$", "array<variant>")
    object_children = transform(
        members,
        lambda member: _build_node(
            node["path"], member["key"], lit(None), member["value"]
        ),
    )
    array_children = transform(
        elements,
        lambda element, index: _build_node(node["path"], lit(None), index, element),
    )
    return when(node["json_type"] == "object", object_children).otherwise(
        array_children
    )


def _with_descendants(container: Column) -> Column:
    """Return the node and its descendants. Traversal is iterative, so deep nesting cannot overflow an executor's stack."""

    def expand_level(state: Column) -> Column:
        visited = concat(state["found"], transform(state["level"], _to_output_node))
        next_level = flatten(
            transform(F.filter(state["level"], _is_container), _children)
        )
        return struct(visited.alias("found"), next_level.alias("level"))

    # Spark's parser rejects nesting beyond 1,000 levels. Three nested ten-step folds cover that depth and
    # short-circuit once no nodes remain.
    expand_all = _repeat_ten_times(_repeat_ten_times(_repeat_ten_times(expand_level)))
    return expand_all(
        struct(
            array().cast(_NODES_SCHEMA).alias("found"), array(container).alias("level")
        )
    )["found"]


def _repeat_ten_times(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def step_unless_done(state: Column, _: Column) -> Column:
        return when(size(state["level"]) > 0, step(state)).otherwise(state)

    return lambda state: aggregate(sequence(lit(1), lit(10)), state, step_unless_done)
