"""Test column functions on edge cases and against exact arithmetic in Python."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillwise import Period
from tillwise.functions import clock, text
from tillwise.functions.bands import Bins, quantile_bin
from tillwise.functions.demographics import AGE_GROUPS, normalize_gender
from tillwise.functions.money import (
    MONEY_TYPE,
    amount,
    margin,
    sum_scaled_amounts,
    scaled_unit_price,
)
from tillwise.functions.ratios import comparable_ratio, ratio, rounded_ratio

QUANTITIES = st.integers(-5, 2**31 - 1)
CENTS = st.integers(0, 10**14)
PERCENTS = st.integers(-5, 110)


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: list
) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(
    spark: SparkSession, expression: Column, schema: str, cases: dict
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, list(cases))))
        == cases
    )


def test_parse_timestamp_requires_exact_format(spark):
    invalid = [
        "",
        None,
        "2023-02-29 00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
    ]
    invalid += ["2024-01-01 00:00:00\n", " 2024-01-01 00:00:00"]
    invalid += ["2024-01-01 00:00:00.5", "２０２４-01-01 00:00:00"]
    dst_gap_case = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert_expression_results(
        spark,
        text.parse_timestamp("x"),
        "x string",
        dict.fromkeys(invalid) | dst_gap_case,
    )


def test_parse_integer_preserves_precision_and_rejects_overflow(spark):
    valid = {
        "812.0": 812,
        "-3": -3,
        "007": 7,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = dict.fromkeys([str(2**63), "1.5", "1.00", "1e3", "+1", " 1", "", None])
    assert_expression_results(
        spark, text.parse_integer("x"), "x string", valid | invalid
    )


def test_parse_price_strips_currency_formatting(spark):
    valid = {
        "8200": 8200.0,
        "　 8,200 원": 8200.0,
        "8200.50": 8200.5,
        "-500": -500.0,
        "0": 0.0,
    }
    invalid = dict.fromkeys(["1.2만원", "NaN", "1e3", "8 200", "원", "", None])
    assert_expression_results(spark, text.parse_price("x"), "x string", valid | invalid)


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    long_gap = "a" + " " * 200_000 + "b"
    cases = {"\t Home Care　 \n": "Home Care", " ": "", None: None, long_gap: long_gap}
    assert_expression_results(spark, text.trim_whitespace("x"), "x string", cases)


def test_normalize_gender_requires_exact_match(spark):
    cases = {
        "여": "F",
        "F": "F",
        "남": "M",
        "M": "M",
        "f": None,
        "M ": None,
        None: None,
    }
    assert_expression_results(spark, normalize_gender("x"), "x string", cases)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(QUANTITIES, CENTS, PERCENTS), min_size=50))
def test_line_amounts_are_exact(spark, lines):
    rows = [
        (quantity, cents / 100, percent / 100) for quantity, cents, percent in lines
    ]
    actual = evaluate_expression(
        spark, amount("q", "p", "d"), "q int, p double, d double", rows
    )
    assert [Fraction(value) for value in actual] == [
        Fraction(q * c * (100 - d), 10_000) for q, c, d in lines
    ]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(QUANTITIES, st.integers(-500, 10**9), PERCENTS),
        min_size=50,
        max_size=200,
    )
)
def test_summed_amounts_are_exact(spark, lines):
    rows = [
        (quantity, cents / 100, percent / 100) for quantity, cents, percent in lines
    ] + [(1, None, 0.0)]
    [actual] = evaluate_expression(
        spark,
        sum_scaled_amounts("q", scaled_unit_price("p", "d")),
        "q int, p double, d double",
        rows,
    )
    assert Fraction(actual) == sum(
        Fraction(q * c * (100 - d), 10_000) for q, c, d in lines
    )


def test_margin_is_zero_when_cost_is_null(spark):
    cases = {0.1: Decimal("0.6"), 0.5: Decimal("-0.6"), None: 0}
    assert_expression_results(
        spark,
        margin(amount(F.lit(3), F.lit(0.3)), F.lit(3), "cost"),
        "cost double",
        cases,
    )


@pytest.mark.parametrize("places", [0, 1, 3])
def test_rounded_ratio_rounds_half_to_even(spark, places):
    pairs = [
        (numerator, denominator)
        for numerator in range(-30, 260, 1)
        for denominator in (-4, 2, 3, 20, 2000)
    ]
    actual = evaluate_expression(
        spark, rounded_ratio("a", "b", places), "a long, b long", pairs
    )
    assert actual == [
        float(round(Fraction(numerator, denominator), places))
        for numerator, denominator in pairs
    ]


def test_rounded_ratio_rounds_up_just_above_half(spark):
    cases = {
        (Decimal("25000000000.0001"), 10**10): 3.0,
        (Decimal("25000000000"), 10**10): 2.0,
    }
    assert_expression_results(
        spark, rounded_ratio("a", "b"), "a decimal(38,4), b long", cases
    )


@pytest.mark.parametrize("divide", [ratio, rounded_ratio, comparable_ratio])
def test_zero_and_null_divisors_return_null(spark, divide):
    null_cases = dict.fromkeys([(1, 0), (0, 0), (1, None), (None, 1)])
    assert_expression_results(spark, divide("a", "b"), "a long, b long", null_cases)


def test_comparable_ratio_preserves_equality_and_handles_large_values(spark):
    pairs = [
        tuple(map(Decimal, pair))
        for pair in [("0.1", "0.3"), ("0.3", "0.9"), (10**30, 10**29)]
    ]
    first, second, large_input_ratio = evaluate_expression(
        spark, comparable_ratio("a", "b"), f"a {MONEY_TYPE}, b {MONEY_TYPE}", pairs
    )
    assert first == second == pytest.approx(1 / 3)
    assert large_input_ratio == pytest.approx(10)


def test_elapsed_days_are_floored_24_hour_periods(spark):
    cases = {
        datetime(2024, 3, 10, 11, 59, 59): 0,
        datetime(2024, 3, 10, 12): 1,
        datetime(2024, 3, 9): -1,
        datetime(2024, 4, 9, 11): 30,
    }
    start = clock.shop_time(datetime(2024, 3, 9, 12))
    assert_expression_results(
        spark, clock.elapsed_days(start, "x"), "x timestamp_ntz", cases
    )


def test_weeks_start_on_monday(spark):
    cases = {
        datetime(2024, 1, 7, 23, 59, 59): date(2024, 1, 1),
        datetime(2024, 1, 8): date(2024, 1, 8),
    }
    assert_expression_results(spark, clock.week_start("x"), "x timestamp_ntz", cases)


def test_bin_upper_bound_is_inclusive(spark):
    ages = {
        0: None,
        1: "1-29",
        29: "1-29",
        30: "30-49",
        100: "50-100",
        101: None,
        None: None,
    }
    assert_expression_results(spark, AGE_GROUPS.label("x"), "x int", ages)
    assert_expression_results(
        spark,
        Bins({"low": 5, "high": None}).number("x"),
        "x int",
        {-9: 1, 5: 1, 6: 2, None: None},
    )


def test_quantile_bin_matches_pandas_qcut_quintiles(spark):
    sizes = range(2, 40)
    ranks = [(rank, size) for size in sizes for rank in range(1, size + 1)]
    expected = [
        bin_index + 1
        for size in sizes
        for bin_index in pd.qcut(range(1, size + 1), 5, labels=False)
    ]
    assert (
        evaluate_expression(spark, quantile_bin("k", "n", 5), "k long, n long", ranks)
        == expected
    )


def test_quantile_bin_handles_single_row_and_trillions_of_rows(spark):
    size = 3 * 10**12 + 1
    cases = {
        (rank, size): math.ceil(Fraction(3 * (rank - 1), size - 1))
        for rank in (10**12 + 1, 10**12 + 2)
    }
    assert_expression_results(
        spark, quantile_bin("k", "n", 3), "k long, n long", cases | {(1, 1): 1}
    )


def test_period_spans_whole_months():
    period = Period(date(2023, 11, 1), date(2024, 3, 1))
    assert [month.month for month in period.months] == [11, 12, 1, 2]
    assert (period.last_day, period.months_before_end(3)) == (
        date(2024, 2, 29),
        date(2023, 12, 1),
    )
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2), date(2024, 3, 1))
