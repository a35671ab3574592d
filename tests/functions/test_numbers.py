"""Tests for the numeric functions. The malformed numbers are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import (
    safe_divide,
    parse_number,
    percentage,
    decimal_divide,
)
from ledgerlens.schemas import MONEY, RATE


def test_parse_number_parses_valid_amounts(apply):
    cases = {
        "1234.50": "1234.50",
        "1,234.50": "1234.50",
        "12,5": "125",
        " 1 234 ": "1234",
        "+7": "7",
        ".05": "0.05",
        "5.": "5",
        "6.25e-02": "0.06",
        "1E3": "1000",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-999999999": "0",
    }
    assert apply(parse_number, cases) == [Decimal(value) for value in cases.values()]


def test_parse_number_returns_null_for_invalid_input(apply):
    malformed = [
        None,
        "",
        "NaN",
        "12.50 CR",
        "(45.00)",
        "6.25%",
        "1.204.50",
        "-",
        ".",
        "1e",
        "1f",
    ]
    invalid_characters = [
        "12\n",
        "\t12",
        "１２",
        "1\N{NO-BREAK SPACE}200",
        "Infinity",
        "0x10",
    ]
    too_large = [
        "9" * 17,
        "9" * 50,
        "9999999999999999.995",
        "1e16",
        "1e999999999",
        "1e" + "9" * 30,
    ]
    values = malformed + invalid_characters + too_large + ["1e2147483647"]
    assert apply(parse_number, values) == [None] * len(values)


def test_parse_number_enforces_rate_precision_and_scale(apply):
    rates = apply(
        lambda col: parse_number(col, RATE), ["0.0625005", "999.999999", "1000"]
    )
    assert rates == [Decimal("0.062501"), Decimal("999.999999"), None]


@pytest.mark.parametrize(
    "dividend, divisor, expected",
    [
        ("2.01", 2, "1.01"),
        ("-2.01", 2, "-1.01"),
        ("1", 3, "0.33"),
        ("4999999999999.99", 10**15, "0.00"),
        ("19999999999999999.98", 2, "9999999999999999.99"),
    ],
)
def test_decimal_divide_rounds_once_half_away_from_zero(
    spark, dividend, divisor, expected
):
    result = decimal_divide(F.lit(Decimal(dividend)), F.lit(divisor), MONEY)
    assert spark.range(1).select(result).first()[0] == Decimal(expected)


def test_division_by_zero_returns_null(spark):
    one, zero = F.lit(1), F.col("id")
    results = [
        decimal_divide(one, zero, MONEY),
        percentage(one, zero, MONEY),
        safe_divide(one, zero),
    ]
    assert tuple(spark.range(1).select(*results).first()) == (None, None, None)
