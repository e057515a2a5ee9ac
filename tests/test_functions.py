"""Tests for column expressions on edge cases that a plain cast or operator would mishandle."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from granary.functions import aggregates, numeric, text
from granary.functions.audit import utc_timestamp
from granary.operators.sets import create_literal_df


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_literal_df(spark, ([value] for value in inputs), f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_period_to_year_returns_middle_year(spark):
    valid_cases = {
        "2021": 2021,
        "2020-2022": 2021,
        "2019-2020": 2019,
        " 1999 ": 1999,
        "2019/20": 2019,
    }
    invalid_cases = dict.fromkeys(
        ["2020-21", "n.d.", "base-year", "999", "+999", "-2020", "", None]
    )
    check(spark, text.period_to_year("x"), valid_cases | invalid_cases)


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid_cases = {"12.5E0": 12.5, " -3 ": -3.0, "+.5": 0.5, "5.": 5.0, "1e-2": 0.01}
    invalid_inputs = [
        "<2.5",
        "NaN",
        "Infinity",
        "12F",
        "12d",
        "0x1p3",
        "1,204",
        "1e999",
        "1\n",
        "\t1",
        ".",
        "-",
        "1e",
        "1-2",
        "",
        None,
    ]
    check(spark, text.parse_decimal("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_integer_accepts_only_digits_within_int_range(spark):
    valid_cases = {"7": 7, " 007 ": 7, "0" * 30 + "1": 1, "2147483647": 2**31 - 1}
    check(
        spark,
        text.parse_integer("x"),
        valid_cases
        | dict.fromkeys(["2147483648", "+7", "-7", "7.0", "7\n", "7 7", "٧", ""]),
    )


def test_geography_codes_are_padded_but_never_truncated(spark):
    check(
        spark,
        text.normalize_geography_code("x"),
        {"'004": "004", " '8 ": "008", "1234": "1234", "' ": None, None: None},
    )


def test_recode_matches_exactly_and_falls_back_to_default(spark):
    check(
        spark,
        text.recode("x", {"A": "Official"}, "Other"),
        {"A": "Official", "a": "Other", " A": "Other", None: "Other"},
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    # Synthetic test documents; the malformed ones are intentional.
    valid_inputs = [
        "{}",
        ' \n{"a": [1, {"b": null}]} ',
        '{"a": 1, "a": 2}',
        '{"a": "}\\""}',
        '{"closed": false}',
    ]
    invalid_inputs = [
        *(
            "[{}]",
            '"{}"',
            "null",
            "",
            None,
            '{"a": 1',
            '{"a": [1}',
            "{'a': 1}",
            "{a: 1}",
            '{"a": 1,}',
            '{"a": NaN}',
        ),
        *(
            '{"a": "x\ny"}',
            '{"a": 01}',
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{}}",
            '{},"b":2',
            '{},"closed":true}',
        ),
    ]
    check(
        spark,
        text.is_json_object("x"),
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_clip_preserves_nulls(spark):
    check(
        spark,
        numeric.clip("x", -3, 3),
        {-9.0: -3.0, 1.0: 1.0, 9.0: 3.0, None: None},
        "double",
    )


def test_undefined_arithmetic_returns_null_instead_of_raising(spark):
    check(
        spark,
        numeric.growth_pct("x", lit(3.0)),
        {2.0: 50.0, 0.0: None, None: None},
        "double",
    )
    check(
        spark, numeric.revision_pct("x", lit(-1.0)), {-2.0: 50.0, 0.0: None}, "double"
    )
    check(
        spark,
        numeric.annual_growth_pct("x", lit(4.0), lit(2)),
        {1.0: 100.0, 0.0: None, -1.0: None},
        "double",
    )
    assert evaluate_expression(
        spark,
        numeric.finite_or_null("x"),
        [1.0, math.nan, math.inf, -math.inf],
        "double",
    ) == [1.0, None, None, None]


def test_row_statistics_skip_nulls_but_remainder_propagates_them(spark):
    df = create_literal_df(
        spark,
        [(9.0, 1.0, 2.0), (9.0, None, 3.0), (None, None, None)],
        "a double, b double, c double",
    )
    columns = (
        numeric.row_mean(df.columns),
        numeric.row_non_null_count(df.columns),
        numeric.remainder("a", ["b", "c"]),
    )
    assert [tuple(row) for row in df.select(*columns).collect()] == [
        (4.0, 3, 6.0),
        (6.0, 2, None),
        (None, 0, None),
    ]


def test_aggregates_skip_nulls_and_break_ties_by_earliest_year(spark):
    values = [None, 1.0, 5.0, 1.0, 5.0, 2.0, None]
    df = create_literal_df(
        spark, list(enumerate(values, start=2000))[::-1], "year int, x double"
    )
    result_df = df.agg(
        aggregates.first_present("x"),
        aggregates.last_present("x"),
        aggregates.peak_period("x"),
        aggregates.trough_period("x"),
        aggregates.first_crossover("x", lit(1.0)),
        aggregates.weighted_mean("x", lit(1.0)),
        aggregates.correlation("year", "4D"),
    )
    assert tuple(result_df.first()) == (
        1.0,
        2.0,
        2002,
        2001,
        2002,
        pytest.approx(2.0),
        None,
    )


def test_utc_timestamp_converts_offset_datetime_to_utc(spark):
    run_time = datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(utc_timestamp(run_time)).first()[0] == datetime(
        2026, 3, 8, 2, 30
    )
