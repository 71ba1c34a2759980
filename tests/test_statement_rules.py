"""Unit tests for the financial statement transformation rules, using hand-calculated values."""

import pytest
from pyspark.sql.functions import col
from ledgerlake.operators import metrics
from ledgerlake.operators.fiscal_periods import (
    align_periods,
    derive_missing_periods,
    convert_ytd_to_quarters,
)
from tests.builders import collect_row_set, day, make_line, make_lines_df

BALANCE_SHEET = "Balance Sheet"


@pytest.fixture
def sales(spark):
    def make_revenue_df(**values):
        return make_lines_df(
            spark, [make_line("revenue", f"{p}_2024", v) for p, v in values.items()]
        )

    return make_revenue_df


def collect_values_by_period(lines_df):
    return dict(collect_row_set(lines_df, "fiscal_period", "original_value"))


def calculate_metrics(spark, lines, formulas):
    lines_df = make_lines_df(spark, lines)
    totals_df = metrics.with_prior_balances(
        metrics.aggregate_period_totals(lines_df, "cik"), "cik"
    )
    return dict(
        collect_row_set(
            metrics.compute_metric_lines(totals_df, "cik", formulas),
            "item",
            "original_value",
        )
    )


def test_converts_ytd_values_to_quarters_that_sum_to_full_year(sales):
    periods_df = derive_missing_periods(
        convert_ytd_to_quarters(sales(Q1=10, Q2=25, Q3=45, FY=70), "cik"), "cik"
    )
    assert collect_values_by_period(periods_df) == {
        "Q1": 10,
        "Q2": 15,
        "Q3": 20,
        "Q4": 25,
        "FY": 70,
    }
    q4_df = periods_df.filter("fiscal_period = 'Q4'")
    assert collect_row_set(q4_df, "header", "period_date", "filing_type") == {
        ("Q4_2024", day("2024-12-31"), "Derived-Q4")
    }


def test_keeps_filed_value_when_previous_quarter_is_missing(sales):
    assert collect_values_by_period(
        convert_ytd_to_quarters(sales(Q1=None, Q2=25, Q3=45), "cik")
    ) == {"Q2": 25, "Q3": 20}


def test_non_cumulative_lines_are_unchanged(sales):
    quarters_df = convert_ytd_to_quarters(
        sales(Q1=10, Q2=25), "cik", col("filing_type") != "10-K"
    )
    assert collect_values_by_period(quarters_df) == {"Q1": 10, "Q2": 25}


def test_derives_full_year_only_when_unreported_and_all_quarters_exist(sales):
    assert (
        collect_values_by_period(
            derive_missing_periods(sales(Q1=1, Q2=2, Q3=3, Q4=4), "cik")
        )["FY"]
        == 10
    )
    assert (
        collect_values_by_period(
            derive_missing_periods(sales(Q1=1, Q2=2, Q3=3, Q4=4, FY=9), "cik")
        )["FY"]
        == 9
    )
    assert "FY" not in collect_values_by_period(
        derive_missing_periods(sales(Q1=1, Q3=3, Q4=4), "cik")
    )


def test_relabels_semiannual_periods_unless_header_exists(sales):
    assert collect_row_set(
        align_periods(sales(Q2=1, Q4=2), "cik"), "header", "fiscal_period"
    ) == {
        ("H1_2024", "Q2"),
        ("FY_2024", "Q4"),
    }
    assert collect_values_by_period(align_periods(sales(Q2=1, Q4=2, FY=3), "cik")) == {
        "Q2": 1,
        "FY": 3,
    }


def test_year_end_balances_appear_under_q4_and_fy_headers(spark):
    lines = [
        make_line("cash", "Q4_2023", None, BALANCE_SHEET),
        make_line("cash", "FY_2024", 5, BALANCE_SHEET),
    ]
    aligned_df = align_periods(make_lines_df(spark, lines), "cik")
    assert collect_row_set(aligned_df, "header", "original_value", "filing_type") == {
        ("Q4_2023", None, "10-K"),
        ("FY_2023", None, "Derived-FY-BS"),
        ("Q4_2024", 5, "Derived-Q4-BS"),
        ("FY_2024", 5, "10-K"),
    }


def test_subtotals_treat_missing_roles_as_zero(spark):
    assert calculate_metrics(
        spark, [make_line("cogs", "FY_2024", 30)], metrics.SUBTOTALS
    ) == {
        "Gross Profit": -30,
        "EBIT": 0,
        "EBITDA": 0,
    }


def test_return_ratios_average_current_and_prior_year_balances(spark):
    leap_day = day("2024-02-29")
    lines = [
        make_line("net_income", "FY_2024", 30, period_date=leap_day),
        make_line("assets", "FY_2024", 200, BALANCE_SHEET, period_date=leap_day),
        make_line(
            "assets", "FY_2023", 100, BALANCE_SHEET, period_date=day("2023-02-28")
        ),
    ]
    assert calculate_metrics(spark, lines, metrics.RETURN_RATIOS) == {
        "Return on Assets (ROA)": 0.2
    }


@pytest.mark.parametrize(
    ("last_year", "expected"),
    [
        ([], 0.15),
        ([("assets", "FY_2023", 100), ("assets", "Q4_2023", 400)], 0.1),
        ([("assets", "FY_2023", 100), ("assets", "Q4_2023", None)], 0.3),
        ([("cash", "FY_2023", 100)], 0.3),
    ],
    ids=[
        "no sheet",
        "last header",
        "last header without value",
        "sheet without assets",
    ],
)
def test_prior_year_balance_selection(spark, last_year, expected):
    lines = [
        make_line("net_income", "FY_2024", 30, period_date=day("2024-12-31")),
        make_line(
            "assets", "FY_2024", 200, BALANCE_SHEET, period_date=day("2024-12-31")
        ),
        *(
            make_line(*balance, BALANCE_SHEET, period_date=day("2023-12-31"))
            for balance in last_year
        ),
    ]
    assert calculate_metrics(spark, lines, metrics.RETURN_RATIOS) == {
        "Return on Assets (ROA)": expected
    }


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    equity_lines = [
        make_line(f"e{v}", "FY_2024", v, BALANCE_SHEET, calc_role="equity")
        for v in (0.1, 0.2, -0.3)
    ]
    lines = [
        *equity_lines,
        make_line("debt", "FY_2024", 5, BALANCE_SHEET),
        make_line("assets", "FY_2024", 20, BALANCE_SHEET),
    ]
    assert calculate_metrics(spark, lines, metrics.SOLVENCY_RATIOS) == {
        "Debt to Assets Ratio": 0.25
    }


@pytest.mark.parametrize("revenue", [2e24, 1e305])
def test_totals_include_amounts_that_overflow_decimal(spark, revenue):
    lines = [
        make_line(role, "FY_2024", revenue) for role in ("revenue", "operating_income")
    ]
    actual = calculate_metrics(
        spark, [*lines, make_line("cogs", "FY_2024", 5)], metrics.SUBTOTALS
    )
    assert (actual["Gross Profit"], actual["EBITDA"], actual["Gross Margin"]) == (
        revenue,
        revenue,
        1,
    )
