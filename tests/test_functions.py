"""Test the rounding, array and text functions against exact results computed in Python."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybridge.functions.arithmetic import (
    compound_growth_pct,
    decimal_lit,
    percent,
    rounded_ratio,
)
from tallybridge.functions.lists import last_per_key, array_median
from tallybridge.functions.text import format_accounting, remove_first_occurrence
from tests.comparison import round_half_away_from_zero

AMOUNTS = st.decimals(-(10**12), 10**12, places=8) | st.integers(-64, 64).map(Decimal)


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=40),
    st.sampled_from([0, 1, 2, 4, 6, 8]),
)
def test_rounded_ratio_matches_exact_quotient_rounded_once(spark, pairs, places):
    columns = [pa.array(operands, pa.decimal128(22, 8)) for operands in zip(*pairs)]
    df = spark.createDataFrame(pa.table(columns, names=["a", "b"]))
    for a, b, actual in df.select("a", "b", rounded_ratio("a", "b", places)).collect():
        assert actual == (
            round_half_away_from_zero(Fraction(a) / Fraction(b), places) if b else None
        )


@pytest.mark.parametrize(
    ("numerator", "divisor", "expected"),
    [
        ("49999996", "10000000000", "0.00"),
        ("1", "8", "0.13"),
        ("1", "-8", "-0.13"),
        ("201", "200", "1.01"),
    ],
)
def test_exact_ties_round_away_from_zero_without_double_rounding(
    spark, numerator, divisor, expected
):
    assert evaluate_column(spark, rounded_ratio(numerator, divisor, 2)) == Decimal(
        expected
    )


def test_decimal_literals_sum_exactly(spark):
    assert evaluate_column(
        spark, decimal_lit(0.1) + decimal_lit(0.2) + decimal_lit(1e3)
    ) == Decimal("1000.3")


def test_percent_returns_null_on_division_by_zero(spark):
    assert evaluate_column(spark, percent("1", "0")) is None
    assert math.isclose(evaluate_column(spark, percent("1", "3")), 100 / 3)


@pytest.mark.parametrize(
    ("first", "last", "periods", "expected"),
    [
        ("100", "121", "2", Decimal("10.0")),
        ("2000", "2001", "1", Decimal("0.1")),
        ("4000000", "4004001", "2", Decimal("0.1")),
        ("2000", "1999", "1", Decimal("-0.1")),
        ("5", "0", "3", Decimal("-100.0")),
        ("0", "5", "2", None),
        ("5", "-1", "2", None),
        ("5", "5", "0", None),
    ],
)
def test_compound_growth(spark, first, last, periods, expected):
    assert evaluate_column(spark, compound_growth_pct(first, last, periods)) == expected


def test_last_per_key_deduplicates_keeping_last_entry(spark):
    entries = [("b", 1), ("a", 2), None, (None, 3), ("b", None), ("a", 4)]
    schema = "list array<struct<k string, v int>>"
    df = spark.createDataFrame([(entries,), ([],), (None,)], schema)
    actual = [row[0] for row in df.select(last_per_key("list", "k")).collect()]
    assert actual == [[("a", 4), ("b", None)], [], None]


def test_array_median(spark):
    assert evaluate_column(spark, array_median("array(9D, 1D, 2D)")) == 2
    assert evaluate_column(spark, array_median("array(9D, 1D, 2D, 3D)")) == 2.5


@pytest.mark.parametrize(
    ("amount", "shown"),
    [
        ("1234.5", "$1,235K"),
        ("-2.5", "($3K)"),
        ("-0.2", "($0K)"),
        ("0", "$0K"),
        ("NULL", None),
    ],
)
def test_format_accounting(spark, amount, shown):
    assert evaluate_column(spark, format_accounting(amount, suffix="K")) == shown


def test_removes_only_first_occurrence(spark):
    assert evaluate_column(spark, remove_first_occurrence("'é.a.b'", ".")) == "éa.b"
    assert evaluate_column(spark, remove_first_occurrence("'ab'", ".")) == "ab"
