"""Column expressions for parsing the event log's JSON payloads."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get_json_object,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from larder.functions.numbers import as_column


def parse_payload(raw_json: Column | str, strict: bool = False) -> Column:
    """Parse a JSON string into a variant. Invalid JSON returns null, or fails the job if ``strict``.

    Truncated JSON, duplicate keys and trailing content after the first value are invalid. Null input is allowed.
    """
    raw_json = as_column(raw_json)
    parsed = when(_has_no_trailing_content(raw_json), try_parse_json(raw_json))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Invalid JSON payload: "), raw_json))
    return when(raw_json.isNotNull(), coalesce(parsed, parse_error))


def _has_no_trailing_content(raw_json: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parser ignores trailing content.

    An object whose first closing brace is the last character has no trailing content. Any other input must
    parse as the first element of an array whose second element is a sentinel, the input's own hash.
    """
    is_flat_object = raw_json.startswith("{") & (
        octet_length(substring_index(raw_json, "}", 1)) + 1 == octet_length(raw_json)
    )
    sentinel = xxhash64(raw_json)
    wrapped = try_parse_json(
        concat(lit("["), raw_json, lit(","), sentinel.cast("string"), lit("]"))
    )
    return is_flat_object | (try_variant_get(wrapped, "$[1]", "long") == sentinel)


def get_field_as_string(
    payload: Column | str, raw_json: Column | str, key: str
) -> Column:
    """Return a top-level field of the parsed ``payload`` as a string, or null if it is missing or JSON null.

    Variants reorder keys and reformat fractional numbers, so those rare values are extracted from ``raw_json``.
    """
    path = f"$['{key}']"
    value = try_variant_get(payload, path, "variant")
    # Only strings cast to binary, so the common case needs no type lookup.
    string_value = try_variant_get(payload, path, "binary").cast("string")
    can_cast = coalesce(
        _string_or_container_type(value), schema_of_variant(value)
    ).isin("BIGINT", "BOOLEAN", "VOID")
    fallback = when(can_cast, value.cast("string")).otherwise(
        get_json_object(raw_json, path)
    )
    return coalesce(string_value, when(value.isNotNull(), fallback))


def is_json_object(payload: Column | str, raw_json: Column | str) -> Column:
    """Return whether ``raw_json`` is a single valid JSON object, given its parsed form ``payload``."""
    return as_column(payload).isNotNull() & btrim(raw_json, lit(" \t\r\n")).startswith(
        "{"
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant."""
    dtype = schema_of_variant(value)
    scalar_type = (
        when(dtype == "BOOLEAN", "boolean")
        .when(dtype == "VOID", "null")
        .when(dtype.isNotNull(), "number")
    )
    return coalesce(_string_or_container_type(value), scalar_type)


def _string_or_container_type(value: Column | str) -> Column:
    """Return ``string``, ``object`` or ``array`` for a variant of that type, and null otherwise.

    Avoid ``schema_of_variant`` on containers: it recurses, and deep nesting could overflow the executor's stack.
    """
    casts = {
        "string": "binary",
        "object": "map<string, variant>",
        "array": "array<variant>",
    }
    return coalesce(
        *[
            when(try_variant_get(value, "$", ddl).isNotNull(), name)
            for name, ddl in casts.items()
        ]
    )


def may_contain_any(raw_json: Column | str, keywords: Iterable[str]) -> Column:
    """Return a cheap prefilter that matches every payload containing a keyword, even in JSON-escaped form."""
    raw_json = as_column(raw_json)
    return reduce(or_, [raw_json.contains(keyword) for keyword in (*keywords, "\\")])
