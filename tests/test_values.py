"""Tests for the column functions, using hand-written cases."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from fitrank.functions import json_text, text, tokens, values

CASES = {
    values.whole_number: {
        " +12\t": 12,
        "12.0": None,
        "2147483648": None,
        "1e2": None,
        "": None,
    },
    values.truncated_number: {
        " 12 ": 12,
        "12.7": 12,
        "-3.9": -3,
        "abc": None,
        "120h": None,
    },
    values.plain_decimal: {
        ".5": 0.5,
        "-2.": -2.0,
        "2,5": None,
        "NaN": None,
        "1e3": None,
    },
    values.grade: {
        "3,5": 3.5,
        " 3.5 ": 3.5,
        "87,5": 87.5,
        "1,234,5": None,
        "85%": None,
    },
    values.month_first_date: {
        **dict.fromkeys(
            ["3/7/2024", "03/07/2024", " 3/7/2024 10:00"], date(2024, 3, 7)
        ),
        **dict.fromkeys(["13/45/2024", "2/29/2023", "3/7/24", "2024-03-07"]),
    },
    values.year_first_date: {
        **dict.fromkeys(
            ["2024-3-7", "2024-03-07T01:02:03", "2024-03-07 x"], date(2024, 3, 7)
        ),
        **dict.fromkeys(["2024", "2024-03", "2024-03-07x", "3/7/2024"]),
    },
    json_text.json_list: {
        "['a','b']": ["a", "b"],
        '["a",1,null]': ["a", "1", None],
        "[]": [],
        **dict.fromkeys(['["a"', '["a"] x', '"a"', "null"]),
    },
    json_text.is_json_object: {
        ' {"a": [1]}\n': True,
        **dict.fromkeys(["{}{}", "{},{}", "{'a':1}", "[{}]", '{"a":', None], False),
    },
    text.split_items: {" a,b ;;c\r\n a": ["a", "b", "c", "a"], " ": [], None: []},
    text.uniform_lines: {"\r\na\r\n\rb\n": "a\n\nb"},
    text.email_key: {" A@B.example\t": "a@b.example", "none": None},
    tokens.normalized: {
        "\tWound \n Care ": "wound_care",
        "A\xa0É": "a\xa0é",
        " \x0b": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(case,) for case in CASES[function]], "text string"
    )
    assert dict(input_df.select("text", function("text")).collect()) == CASES[function]


def generate_corrupted_variants(payload):
    """Return variants with a truncation or single-character deletion or insertion at each position."""
    return {
        variant
        for position in range(len(payload) + 1)
        for prefix, suffix in [(payload[:position], payload[position:])]
        for variant in (
            prefix,
            prefix + suffix[1:],
            *(prefix + char + suffix for char in '{}[],:"\\ x'),
        )
    }


def test_corrupted_json_object_parsing_matches_strict_parser(spark):
    # Synthetic payloads: one flat, and one with a nested object and a field of the wrong type.
    payloads = generate_corrupted_variants(
        '{"id":7,"tags":["a","b"],"note":"x"}'
    ) | generate_corrupted_variants('{"tags":{"a":1},"id":7}')
    input_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "text string"
    )
    parsed_col = json_text.parse_json_object("text", "id bigint, tags array<string>")
    for payload, is_object, parsed_id in input_df.select(
        "text", parsed_col.isNotNull(), parsed_col["id"]
    ).collect():
        try:
            expected = json.loads(payload)
        except ValueError:
            expected = None
        assert is_object == isinstance(expected, dict), payload
        assert parsed_id == (expected.get("id") if is_object else None), payload


def test_corrupted_json_array_parsing_matches_strict_parser(spark):
    # Synthetic JSON arrays, one with a bracket inside a string element.
    payloads = generate_corrupted_variants(
        '["a",null,12]'
    ) | generate_corrupted_variants('["a]","b"]')
    input_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "text string"
    )
    for payload, items in input_df.select(
        "text", json_text.json_list("text")
    ).collect():
        try:
            expected = [
                None if item is None else str(item) for item in json.loads(payload)
            ]
        except ValueError:
            expected = None
        assert items == expected, payload


def test_truncate_to_hour_ignores_session_timezone(spark, setting):
    setting("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_timestamp = expr("TIMESTAMP_NTZ '2025-03-30 02:30:00'")
    assert spark.range(1).select(values.truncate_to_hour(dst_gap_timestamp)).first()[
        0
    ] == datetime(2025, 3, 30, 2)


def test_digest_distinguishes_near_duplicate_rows(spark):
    earlier_ts = datetime(2025, 1, 1, microsecond=1)
    later_ts = datetime(2025, 1, 1, microsecond=2)
    rows = [
        ("a", None, earlier_ts),
        (None, "a", earlier_ts),
        ("a", "", earlier_ts),
        ("a", "", later_ts),
    ]
    input_df = spark.createDataFrame(rows, "x string, y string, moment timestamp_ntz")
    assert input_df.select(tokens.digest("x", "y", "moment")).distinct().count() == len(
        rows
    )
