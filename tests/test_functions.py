"""Test column functions against hand-computed values and exact decimal arithmetic."""

import json
import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.execution import create_local_dataframe
from ledgerlake.functions import numbers, periods, text
from tests.builders import day


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, value_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {value_type}"
        )
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def test_to_number_parses_only_plain_decimals(apply):
    valid_cases = {"1e3": 1000, " 7 ": 7, "-.5": -0.5, "+2.": 2, "0": 0}
    invalid_inputs = [
        ".",
        "",
        "n/a",
        "1,204",
        "12.5%",
        "NaN",
        "inf",
        "3d",
        "0x1p3",
        "1\n",
        "1e999",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply(numbers.to_number, expected) == expected


def test_percent_change_rounding_matches_decimal_arithmetic(spark):
    bases = [Decimal(base) for base in ("1.28", "-6.4", "3.2", "0.0064", "128000", "7")]
    pairs = [
        (base + Decimal(step) / 1000, base)
        for base in bases
        for step in range(-400, 400)
    ]
    df = create_local_dataframe(
        spark, [tuple(map(float, pair)) for pair in pairs], "new double, old double"
    )
    change = numbers.percent_change(col("new"), col("old"))
    rounded = df.select(
        numbers.round_half_away(change, 4, F.abs(change) + 200)
    ).collect()
    exact = [(new - old) * 100 / abs(old) for new, old in pairs]
    assert [row[0] for row in rounded] == [
        float(value.quantize(Decimal("0.0001"), ROUND_HALF_UP)) for value in exact
    ]


def test_half_even_rounding_of_quotients_matches_decimal_arithmetic(apply):
    expected = {
        n: float((Decimal(n) / 20000).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
        for n in range(-3000, 3000)
    }
    assert (
        apply(lambda n: numbers.round_half_even(n / 20000, 4), expected, "int")
        == expected
    )


def test_near_ties_round_to_nearest_value(apply):
    above, below = 0.1234500000001, 0.1234499999999
    assert apply(lambda x: numbers.round_half_even(x, 4), [above], "double") == {
        above: 0.1235
    }
    assert apply(lambda x: numbers.round_half_away(x, 4), [below], "double") == {
        below: 0.1234
    }


def test_titles_are_normalised(apply):
    expected = {
        " Cost of Making & Buying ": "cost of making and buying",
        "Selling/Office-Costs (net) (x": "selling office costs x",
        "Owners’ Stake, total": "owners stake total",
        "Régulatory_Levy 2": "régulatory_levy 2",
        "(all)": "",
    }
    assert apply(text.normal_name, expected) == expected


def test_ciks_are_padded_without_truncation_and_validated(apply):
    expected_padded = {
        "1234.0": "0000001234",
        "12345678901": "12345678901",
        "": "0" * 10,
        None: None,
    }
    assert apply(text.pad_cik, expected_padded) == expected_padded
    expected_validity = {
        "0000001234": True,
        "0000001234\n": False,
        "000000n/a0": False,
        None: False,
    }
    assert apply(text.is_valid_cik, expected_validity) == expected_validity


def test_identifiers_are_sanitised_and_disambiguated():
    assert text.clean_identifier("#Market--Cap_ (Raw)") == "market_cap_raw"
    names = text.distinct_column_names(["P/E", "p e", "Symbol", "%"], taken=["symbol"])
    assert names == {"P/E": "P/E", "p e": "p e_2", "Symbol": "Symbol_2", "%": "%_2"}


def test_trading_days_are_utc_dates(apply):
    expected = {
        -1: day("1969-12-31"),
        86_399_999: day("1970-01-01"),
        86_400_000: day("1970-01-02"),
    }
    assert apply(periods.utc_date, expected, "bigint") == expected


def test_headers_split_on_last_underscore(apply):
    assert apply(periods.header_period, ["Q1_2024", "X_Y_7"]) == {
        "Q1_2024": "Q1",
        "X_Y_7": "X_Y",
    }
    assert apply(periods.header_year, ["Q1_2024", "X_Y_7"]) == {
        "Q1_2024": 2024,
        "X_Y_7": 7,
    }


def test_round_to_tens_matches_decimal_arithmetic(apply):
    ties = [5.0, 15.0, -25.0, 1e15 + 5]
    values = [
        math.nextafter(tie, target) for tie in ties for target in (0, tie, 2 * tie)
    ] + [2e24]
    assert apply(numbers.round_to_tens, values, "double") == {
        v: round(v, -1) for v in values
    }
