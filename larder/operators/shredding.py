"""JSON shredding: extract frequent fields into typed columns while preserving the rare ones.

A stored JSON column must be read and parsed in full for every query. Shredded fields benefit from column pruning and
Parquet predicate pushdown. One pass counts the paths, and a second, shuffle-free pass splits each document. Values
that have no column, or cannot be cast to its type losslessly, stay in an array of nodes.
"""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from larder.operators.flatten import NODE_COLUMNS, as_variant, flatten_json, json_nodes
from larder.operators.ranking import first_per_group

OTHER_NODES = "other_nodes"
WHOLE, FRACTION = "bigint", "decimal(38,18)"


class Field(NamedTuple):
    """A shredded column ``name`` of type ``data_type``, holding the ``json_type`` values at JSON Pointer ``path``."""

    name: str
    path: str
    json_type: str
    data_type: str

    @property
    def key(self) -> str:
        """The object key: the last segment of the path, unescaped."""
        return self.path.rpartition("/")[2].replace("~1", "/").replace("~0", "~")


def infer_common_fields(
    df: DataFrame, json_col: str, one_in: int = 1000, max_fields: int = 200
) -> list[Field]:
    """Infer the object fields, at any depth, that have the same scalar type in at least 1 in ``one_in`` rows.

    Each path uses its most frequent type. Returns the top ``max_fields`` paths by frequency, with ties broken by name.
    Columns are named after their paths, as in ``field_origin_event``, with a numeric suffix on collisions.
    """
    scalars = flatten_json(df.select(json_col), json_col).filter(
        "key IS NOT NULL AND value IS NOT NULL"
    )
    is_fraction = when(
        col("json_type") == "number", _cast_lossless(col("value"), WHOLE).isNull()
    )
    counts = scalars.groupBy("path", "json_type").agg(
        count("*").alias("count"), F.max(is_fraction).alias("fraction")
    )
    frequent = counts.filter(col("count") * one_in >= df.count())
    ranked_paths = first_per_group(
        frequent, ["path"], [desc("count"), "json_type"]
    ).orderBy(desc("count"), "path")

    fields, name_counts = [], Counter()
    for path, json_type, _, has_fraction in ranked_paths.limit(max_fields).collect():
        name = re.sub("(~[01]|[^A-Za-z0-9])+", "_", f"field{path}").rstrip("_").lower()
        name_counts[name] += 1
        data_type = (
            json_type if json_type != "number" else FRACTION if has_fraction else WHOLE
        )
        fields.append(
            Field(
                name if name_counts[name] == 1 else f"{name}__{name_counts[name]}",
                path,
                json_type,
                data_type,
            )
        )
    return fields


def shred_json(
    df: DataFrame, json_col: str, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Shred a JSON string or variant column into one typed column per field, keeping the rest in ``other_nodes``.

    A field is null if it is missing, has another type or cannot be cast losslessly. Nulls, top-level scalars and
    invalid JSON yield no nodes; with ``strict``, invalid JSON fails the job. Existing columns with the same names are
    replaced. ``fields`` may be inferred from other data, so later loads and streams can keep a stable schema.
    """
    nodes = col(OTHER_NODES)
    # Single-row generators stop Catalyst from re-parsing and re-flattening the document for every field.
    parsed = df.withColumn(
        OTHER_NODES, explode(array(as_variant(df, json_col, strict)))
    )
    flattened = parsed.withColumn(OTHER_NODES, explode(array(json_nodes(nodes))))
    shredded = flattened.withColumns(
        {field.name: _extract_field(nodes, field) for field in fields}
    )
    paths = array(
        *[
            when(col(field.name).isNotNull(), field.path).otherwise("")
            for field in fields
        ],
        lit(""),
    )
    return shredded.withColumn(
        OTHER_NODES, F.filter(nodes, lambda node: ~array_contains(paths, node["path"]))
    )


def reconstruct_nodes(shredded: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rebuild the ``flatten_json`` output using only the typed columns and ``other_nodes``."""

    def build_node(field: Field) -> Column:
        values = [
            field.path,
            field.key,
            lit(None).cast("int"),
            field.json_type,
            _spelling(col(field.name)),
        ]
        return struct(
            *[
                lit(value).alias(name)
                for value, name in zip(values, NODE_COLUMNS, strict=True)
            ]
        )

    node_arrays = [
        F.slice(array(build_node(field)), 1, col(field.name).isNotNull().cast("int"))
        for field in fields
    ]
    nodes = shredded.drop(*NODE_COLUMNS).select(
        "*", inline(concat(OTHER_NODES, *node_arrays))
    )
    return nodes.drop(OTHER_NODES, *[field.name for field in fields])


def _extract_field(nodes: Column, field: Field) -> Column:
    def matches_field(node: Column) -> Column:
        # Require a key, because an array's first element has the same path as an object field named "0".
        return (
            (node["path"] == field.path)
            & (node["json_type"] == field.json_type)
            & node["key"].isNotNull()
        )

    return get(
        transform(
            F.filter(nodes, matches_field),
            lambda node: _cast_lossless(node["value"], field.data_type),
        ),
        0,
    )


def _cast_lossless(value: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null unless it round-trips to the same string."""
    if data_type == "string":
        return value
    return when(
        _spelling(value.try_cast(data_type)) == value, value.try_cast(data_type)
    )


def _spelling(value: Column) -> Column:
    return value.cast("variant").cast("string")
