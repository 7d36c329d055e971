from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from smogcast.functions.nested import parse_json_object, last_positions
from smogcast.functions.numbers import decimal_text, round_to_tenth
from smogcast.functions.times import (
    hour_start,
    iso_text,
    parse_wall_time,
    to_local_time,
)
from smogcast.session import create_small_df


def apply(spark, column_fn, values, data_type):
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_function_outputs(spark, column_fn, cases, data_type):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_parses_all_logged_timestamp_formats(spark):
    cases = {
        "2024-08-02T01:00": datetime(2024, 8, 2, 1),
        "2024-08-02 01:00:07": datetime(2024, 8, 2, 1, 0, 7),
        "  2024-02-29T23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2025-03-09T02:30:00.000123": datetime(2025, 3, 9, 2, 30, 0, 123),
    }
    assert_function_outputs(spark, parse_wall_time, cases, "string")


def test_invalid_timestamps_parse_to_null(spark):
    out_of_range = [
        "2025-02-30T10:00",
        "2025-13-01 00:00",
        "2025-01-01T24:00",
        "0000-01-01T00:00",
    ]
    wrong_format = [
        "2025-01-01",
        "2025-1-1T1:00",
        "2025-01-01T10:00Z",
        "2025-01-01T10:00\n",
    ]
    other_invalid = [
        None,
        "",
        "n/a",
        "2025-01-01T10:00:00.1234567",
        "2025-01-01  10:00",
    ]
    assert_function_outputs(
        spark,
        parse_wall_time,
        dict.fromkeys(out_of_range + wrong_format + other_invalid),
        "string",
    )


def test_strict_parsing_error_includes_invalid_value(spark):
    with pytest.raises(PySparkException, match="Unreadable time: n/a"):
        apply(spark, lambda text: parse_wall_time(text, strict=True), ["n/a"], "string")


def test_local_time_in_session_dst_gap_is_not_shifted(spark):
    ts = datetime(2025, 3, 9, 2, 30, 0, 120)
    truncated_ts = datetime(2025, 3, 9, 2)
    cases = {
        ts: "2025-03-09T02:30:00.000120",
        truncated_ts: "2025-03-09T02:00:00.000000",
    }
    assert_function_outputs(spark, iso_text, cases, "timestamp_ntz")
    assert_function_outputs(spark, hour_start, {ts: truncated_ts}, "timestamp_ntz")


def test_converts_utc_to_station_local_time(spark):
    cases = {
        datetime(2025, 11, 2, 5, 30, 0, 7, UTC): datetime(2025, 11, 2, 11, 15, 0, 7)
    }
    assert_function_outputs(
        spark, lambda ts: to_local_time(ts, lit("Asia/Kathmandu")), cases, "timestamp"
    )


def test_rounding_uses_exact_binary_value(spark):
    values = [hundredths / 100 for hundredths in range(-505, 120_000, 10)]
    assert apply(spark, round_to_tenth, values, "double") == [
        round(v, 1) for v in values
    ]


def test_formats_numbers_without_scientific_notation(spark):
    values = [174.0, 1234.5, -0.0, 0.1 + 0.2, 1e-4, -2.5e-7, 1e7, 12345678.9, -1.25e15]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply(spark, decimal_text, values, "double") == expected


def test_parses_only_single_well_formed_json_objects(spark):
    valid = ["{}", ' {\n "a": 1, "other": [{"a": "x"}]\n}\n', '{"_closed": true}']
    # Synthetic malformed response bodies.
    malformed = [
        '{"a": 1',
        '{"a": 1, "b": [2',
        '{"a": 1,}',
        '{"a": 1}x',
        '{"a": 1}{}',
        '{"a": 1},{}',
    ]
    other_invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a": 1}]',
        "<html>",
        "{'a': 1}",
        '{"a": 1}]',
    ]
    # Synthetic injection attempts that try to close the parser's wrapper array.
    injections = [
        '{"a":1},{"_closed":true}] junk',
        '{"a":1},{"_seal":"' + "0" * 32 + '"}] junk',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        malformed + other_invalid + injections, False
    )
    assert_function_outputs(
        spark,
        lambda body: parse_json_object(body, "a: double").isNotNull(),
        cases,
        "string",
    )


def test_last_positions_returns_last_matching_index(spark):
    pairs = [
        [["a", "b"], ["a", "b"]],
        [["a", "a", "b"], ["a", "a", "b"]],
        [["a", "b", "c"], ["c", None, "a", "c"]],
        [["a"], None],
    ]
    positions = apply(
        spark,
        lambda pair: last_positions(pair[0], pair[1]),
        pairs,
        "array<array<string>>",
    )
    assert positions == [[0, 1], [1, 1, 2], [2, None, 3], [None]]
