"""Tests for column functions against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from larder.functions import clock, geo, numbers, payload, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on rows of the given schema and collects the values."""

    def evaluate_expression(expression, schema, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_title_case(evaluate):
    cases = {
        "winston-SALEM": "Winston-Salem",
        "MT.ORVA": "Mt.Orva",
        "st. louis": "St. Louis",
        "O'FALLON a`b c=d": "O'fallon A`b C=d",
        "a\tb\nc\xa0d": "A\tB\nC\xa0d",
        "a--b_c\\d[e]": "A--B_C\\D[E]",
        "  île  PEÑA ": "  Île  Peña ",
        "3RD st": "3rd St",
        "": "",
        None: None,
    }
    assert evaluate(text.title_case("s"), "s string", cases) == list(cases.values())


def test_words_ignore_case_and_punctuation(evaluate):
    tokens = evaluate(
        text.words("s"), "s string", [" Stir-Fry, Crème! ", "STRASSE", "straße", "?"]
    )
    assert tokens == [["stir-fry", "crème"], ["strasse"], ["strasse"], []]


def test_to_money_decimal_rounds_decimal_representation_half_up(evaluate):
    amounts = evaluate(
        numbers.to_money_decimal("x"),
        "x double",
        [1.005, -2.675, float("nan"), float("inf"), None],
    )
    assert [amount and str(amount) for amount in amounts] == [
        "1.01",
        "-2.68",
        None,
        None,
        None,
    ]


def test_rounded_ratio(evaluate):
    ratio_expr = numbers.rounded_ratio(col("a"), col("b"))
    cases = [(5, 2), (1, 3), (4, 0), (2**60 + 1, 2)]
    assert evaluate(ratio_expr, "a long, b long", cases) == [3, 0, None, 2**59 + 1]


def test_seconds_are_truncated_before_subtracting(evaluate):
    cases = [
        (datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 0, 0, 1, 100000)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            datetime(1970, 1, 1, 0, 0, 0, 400000),
        ),
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30)),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(clock.whole_seconds_between("a", "b"), schema, cases) == [
        1,
        1,
        7200,
    ]
    assert evaluate(clock.micros_between("a", "b"), schema, cases) == [
        200_000,
        900_000,
        7_200_000_000,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(evaluate):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30)]
    assert evaluate(
        clock.floor_time("t", clock.HOUR), "t timestamp_ntz", dst_gap_timestamps
    ) == [datetime(2024, 3, 10, 2)]
    assert evaluate(
        clock.truncate_to_week("t"), "t timestamp_ntz", dst_gap_timestamps
    ) == [date(2024, 3, 4)]


def test_distances(evaluate):
    schema = "a struct<lon: double, lat: double>, b struct<lon: double, lat: double>"
    cases = [
        ((-87.63, 41.88), (-87.35, 41.59)),
        ((179.5, 0.0), (-179.5, 0.0)),
        ((10.0, 20.0), (-170.0, -20.0)),
        ((5.0, 5.0), (5.0, 5.0)),
        ((5.0, float("nan")), (5.0, 5.0)),
        (None, (5.0, 5.0)),
    ]
    expected_km = [39.74, 111.2, 20015.11, 0.0, None, None]
    assert evaluate(geo.distance_km("a", "b"), schema, cases) == expected_km
    assert evaluate(geo.distance_km("b", "a"), schema, cases) == expected_km
    assert evaluate(geo.distance_miles("a", "b"), schema, cases) == [
        25,
        69,
        12439,
        0,
        None,
        None,
    ]


def test_extracts_payload_field_as_string(evaluate):
    # The malformed payloads are synthetic test data.
    cases = {
        '{"k":"caf\\u00e9"}': "café",
        '{"k":7}': "7",
        '{"k": {"z": 1, "a": [true]}}': '{"z":1,"a":[true]}',
        ' {"k":"}"} ': "}",
        '{"k":null}': None,
        '{"K":"x"}': None,
        '{"inner":{"k":"x"}}': None,
        '[{"k":"x"}]': None,
        '{"k":"x"': None,
        '{"k":"x","k":"y"}': None,
        '{"k":"x"} more': None,
        '{"k":"x"},1]': None,
        "{'k':'x'}": None,
        None: None,
    }
    field_expr = payload.get_field_as_string(payload.parse_payload("s"), "s", "k")
    assert evaluate(field_expr, "s string", cases) == list(cases.values())


# These malformed payloads are synthetic test data.
@pytest.mark.parametrize("invalid", ["{bad", "", '{"k":1}}', '{"k":1,"k":2}'])
def test_strict_parsing_fails_on_invalid_json(evaluate, invalid):
    with pytest.raises(PySparkException, match="Invalid JSON payload"):
        evaluate(
            payload.json_type(payload.parse_payload("s", strict=True)),
            "s string",
            [invalid],
        )


def test_strict_parsing_accepts_null_and_any_json_value(evaluate):
    json_type_expr = payload.json_type(payload.parse_payload("s", strict=True))
    json_types = evaluate(json_type_expr, "s string", [None, "null", "[]", "1.5"])
    assert json_types == [None, "null", "array", "number"]
