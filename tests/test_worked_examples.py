"""End-to-end job tests on small synthetic datasets with hand-calculated expected results."""

import itertools
import json
import math
import operator
from datetime import timedelta

import pytest

from ledgerlake.cli import discover_jobs
from tests.builders import (
    CHART_OF_ACCOUNTS,
    make_bars,
    make_company,
    day,
    make_fact,
    make_facts,
    make_timestamp,
    make_screener_body,
    write_raw_tables,
)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes raw tables and returns a job runner collecting selected columns."""

    def write_inputs(**tables):
        data_dir = write_raw_tables(
            tmp_path / "raw", concept_map=CHART_OF_ACCOUNTS, **tables
        )

        def run_job(job_name, columns, **options):
            return rows(discover_jobs()[job_name](spark, data_dir, **options), columns)

        return run_job

    return write_inputs


def rows(df, columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with dates as ISO strings and floats rounded."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 6)
        return value.isoformat() if hasattr(value, "isoformat") else value

    column_names = columns.split()
    return [
        tuple(map(normalize_value, row))
        for row in df.select(*column_names).orderBy(*column_names).collect()
    ]


def make_screener_batch(batch_id, run_date, metrics_by_symbol):
    return (
        batch_id,
        day(run_date),
        1,
        make_timestamp(0),
        make_screener_body(metrics_by_symbol),
    )


def make_january_closes(*closes) -> dict:
    return {
        f"2024-01-{day_of_month:02d}": close
        for day_of_month, close in enumerate(closes, start=1)
    }


def test_selects_best_fact_per_period(given):
    run_job = given(
        filing_facts=make_facts(
            make_fact("Sales", "Q1_2024", 10),
            make_fact("Sales", "Q1_2024", 11, form="10-q/a", filed=day("2024-06-01")),
            make_fact("Sales", "Q1_2024", 12, form="8-K/A", filed=day("2024-04-01")),
            make_fact("Sales", "Q2_2024", None, unit_code="eur"),
            make_fact("Sales", "Q2_2024", 25),
            make_fact("Sales", "Q3_2024", 35, fy=None),
            make_fact("Sales", "Q3_2024", 36, filed=day("2024-12-01")),
            make_fact("Sales", "FY_2024", 90, end_date=day("2023-12-31")),
            make_fact("Sales", "FY_2024", 100),
            make_fact("Unmapped", "FY_2024", 1),
        )
    )
    assert run_job(
        "filing_lines", "header original_value original_currency fact_id"
    ) == [
        ("FY_2024", 100, "USD", 8),
        ("Q1_2024", 11, "USD", 1),
        ("Q2_2024", None, "EUR", 3),
    ]
    assert run_job("stream_best_facts", "fact_id") == [(1,), (3,), (5,), (7,), (8,)]


def test_restatements_unmapped_concepts_and_weekly_activity(given):
    sales_by_filing_date = {
        "2025-02-02": 10,
        "2025-02-03": 10,
        "2025-02-04": 12,
        "2025-02-09": 10,
    }
    facts = make_facts(
        *(
            make_fact("Sales", "FY_2024", v, filed=day(date), accn=date)
            for date, v in sales_by_filing_date.items()
        ),
        *(make_fact("Odd", "FY_2024", 1, cik, form="10-K/A") for cik in (1, 1, 2)),
        make_fact("Rare", "FY_2024", None),
        make_fact("Rare", "FY_2024", 1, 2, form="8-K"),
    )
    run_job = given(filing_facts=facts + facts[3:5])
    columns = "revision_no previous_value new_value days_after_first"
    assert run_job("restatement_history", columns) == [(1, 10, 12, 2), (2, 12, 10, 7)]
    unmapped_concepts = run_job("unmapped_concepts", "priority concept facts filers")
    assert unmapped_concepts == [(1, "Odd", 3, 2), (2, "Rare", 1, 1)]
    assert run_job(
        "stream_filing_activity", "week_start form_group facts mapped_facts filings"
    ) == [
        ("2025-01-27", "amended", 3, 0, 2),
        ("2025-01-27", "original", 2, 1, 2),
        ("2025-01-27", "other", 1, 0, 1),
        ("2025-02-03", "original", 3, 3, 3),
    ]


def test_screener_statistics_round_half_up_and_keep_null_groups(given):
    metrics_by_symbol = {"A": {"m": 1}, "B": {"m": "2.001"}, "Z": {"m": 10}}
    run_job = given(
        companies=[
            make_company(symbol, None, sector="S", industry=symbol) for symbol in "ab"
        ],
        screener_batches=[make_screener_batch(1, "2025-01-31", metrics_by_symbol)],
    )
    stats = run_job(
        "screener_statistics", "grouping_set sector average median standard_deviation"
    )
    assert [row for row in stats if row[0] in ("ALL", "S")] == [
        ("ALL", None, 4.334, 2.001, 4.933),
        ("S", None, 10, 10, 0),
        ("S", "S", 1.501, 1.501, 0.708),
    ]
    # 13 grouping sets include industry, 9 include sector but not industry, and 11 include neither.
    assert len(stats) == 13 * 3 + 9 * 2 + 11


def test_outliers_are_clipped_until_convergence(given):
    metrics_by_symbol = {
        f"s{i}": {"m": value} for i, value in enumerate([1, 3] * 10 + [20, 1000])
    }
    run_job = given(
        screener_batches=[make_screener_batch(1, "2025-01-31", metrics_by_symbol)]
    )
    columns = "kept removed rounds clipped_mean clipped_deviation"
    clipped_stats = run_job("screener_clipped_statistics", columns)
    assert clipped_stats == [(20, 2, 2, 2, round(math.sqrt(20 / 19), 6))]


def test_stock_screen_sums_value_and_quality_ranks(given):
    metric_names = "market_cap", "pe_ratio", "roe", "debt_to_equity"
    metric_rows = [
        (1e8, 10, 1, 0),
        (1e9, 5, 1, 2),
        (1e9, 20, 3, 1),
        (9e7, 1, 9, 1),
        (1e9, -1, 9, 1),
    ]
    metrics_by_symbol = {
        symbol: dict(zip(metric_names, row))
        for symbol, row in zip("abcde", metric_rows, strict=True)
    }
    run_job = given(
        companies=[
            make_company(symbol, None, sector="S") for symbol in metrics_by_symbol
        ],
        screener_batches=[make_screener_batch(1, "2025-01-31", metrics_by_symbol)],
    )
    rankings = run_job("stock_screen", "place symbol value_rank quality_rank")
    assert rankings == [(1, "b", 1, 2), (2, "a", 2, 2), (3, "c", 3, 1)]


def test_screener_upsert_keeps_only_latest_run_per_symbol(given):
    run_job = given(
        screener_batches=[
            make_screener_batch(1, "2025-02-28", {"A": {"m": None, "n": 2}}),
            make_screener_batch(2, "2025-02-28", {"a": {"m": 3}}),
            make_screener_batch(3, "2025-01-31", {"A": {"o": 4}, "B": {"m": 5}}),
        ]
    )
    latest_metrics = run_job(
        "stream_screener_upsert", "symbol screener_metric metric_value"
    )
    assert latest_metrics == [("a", "n", 2), ("b", "m", 5)]


def test_price_gaps_count_only_trading_days_even_with_far_future_date(given):
    complete_closes = {
        f"2024-01-0{day_of_month}": 1 for day_of_month in (2, 4, 5, 8, 9)
    }
    closes_with_gaps = make_january_closes(10, 0) | {
        "2024-01-05": 15,
        "2024-01-08": 20,
        "9000-01-01": 5,
    }
    run_job = given(price_bars=make_bars(a=complete_closes, b=closes_with_gaps))
    assert run_job("price_gaps", "symbol gap_start gap_end days_missing jump_pct") == [
        ("b", "2024-01-02", "2024-01-04", 2, 50),
        ("b", "2024-01-09", "2024-01-09", 1, -75),
    ]


def test_trailing_returns_start_at_last_close_before_each_horizon(given):
    closes = {"2022-06-29": 10, "2025-06-20": 40, "2025-06-27": 80, "2025-07-01": 1}
    assert given(price_bars=make_bars(a=closes))(
        "trailing_returns", "horizon return_pct cagr_pct"
    ) == [
        ("1m", 700, None),
        ("1w", 100, None),
        ("1y", 700, 700),
        ("3m", 700, None),
        ("3y", 700, 100),
        ("6m", 700, None),
        ("ytd", 700, None),
    ]


def test_index_betas_and_correlations_of_proportional_returns(given):
    def make_price_history(scale):
        growth_factors = (1 + scale * (0.1 if i % 2 else -0.1) for i in range(1, 61))
        closes = itertools.accumulate(growth_factors, operator.mul, initial=100.0)
        return {
            str(day("2024-01-01") + timedelta(n)): close
            for n, close in enumerate(closes)
        }

    run_job = given(
        companies=[
            make_company(s, None, sector="S", industry="i", market_cap_group="g")
            for s in "abc"
        ],
        price_bars=make_bars(
            a=make_price_history(1), b=make_price_history(3), c=make_price_history(-1)
        ),
    )
    sector_index = run_job(
        "sector_index", "date members advancers mean_return index_level"
    )
    assert sector_index[:2] == [
        ("2024-01-02", 3, 2, 0.1, 110),
        ("2024-01-03", 3, 1, -0.1, 99),
    ]
    betas = run_job("market_beta", "symbol days beta alpha r_squared")
    assert betas == [("a", 60, 1, 0, 1), ("b", 60, 3, 0, 1), ("c", 60, -1, 0, 1)]
    peers = run_job("correlated_peers", "symbol place peer_symbol correlation")
    assert peers[:2] == [("a", 1, "b", 1), ("a", 2, "c", -1)]


def test_earnings_take_effect_the_day_after_filing(given):
    dates = ["2024-01-29", "2024-01-30", "2024-01-31", "2024-02-29", "2024-03-01"]
    closes = dict(zip(dates, [8, 10, 12, 18, 2], strict=True))
    run_job = given(
        companies=[make_company("a", 1)],
        filing_facts=make_facts(make_fact("Eps", "FY_2023", 2, unit_code="USD/shares")),
        price_bars=make_bars(a=closes),
    )
    ratios = run_job("point_in_time_valuation", "date pe_ratio")
    assert ratios == list(zip(closes, [None, None, 6, 9, 1], strict=True))
    reactions = run_job("filing_price_reaction", "filed reaction_pct drift_pct")
    assert reactions == [("2024-01-30", 50, 50)]
    assert run_job("stream_filing_prices", "date close") == [
        ("2024-01-30", 10),
        ("2024-01-31", 12),
    ]


def test_peers_exclude_share_classes_of_same_filer(given):
    facts = [
        make_fact("Shares", "FY_2024", 10, cik, unit_code="shares")
        for cik in (1, 2, 3, 4)
    ]
    facts += [make_fact("Sales", "FY_2024", 100, cik) for cik in (1, 2, 4)]
    facts += [make_fact("Sales", "FY_2024", 50, 3, unit_code="EUR")]
    closes = {"a": 10, "b": 30, "c": 20, "d": 80, "e": 5}
    run_job = given(
        companies=[
            make_company(symbol, cik, industry=None if cik == 4 else "i")
            for symbol, cik in zip("abcde", (1, 1, 2, 3, 4), strict=True)
        ],
        filing_facts=make_facts(*facts),
        fx_observations=[(1, "EUR", "m", day("2024-06-01"), "2", False)],
        price_bars=make_bars(
            **{
                symbol: make_january_closes(1, close)
                for symbol, close in closes.items()
            }
        ),
    )
    assert run_job(
        "valuation_comps", "symbol multiple value peers peer_median implied_price"
    ) == [
        ("a", "ps", 1, 2, 5, 50),
        ("b", "ps", 3, 2, 5, 50),
        ("c", "ps", 2, 3, 3, 30),
        ("d", "ps", 8, 3, 2, 20),
        ("e", "ps", 0.5, 0, None, None),
    ]


def test_portfolios_use_prior_month_data_and_keep_members_with_missing_close(given):
    earnings = [
        make_fact("Eps", "FY_2023", 1, cik, unit_code="USD/shares") for cik in (1, 2)
    ]
    run_job = given(
        companies=[make_company("a", 1), make_company("b", 2)],
        filing_facts=make_facts(*earnings),
        price_bars=make_bars(
            a={"2024-01-31": 10, "2024-02-28": 15, "2024-03-28": 30},
            b={"2024-01-31": 20, "2024-02-29": 18},
        ),
    )
    columns = "month_start_date quintile members entrants mean_return excess_return index_level"
    assert run_job("value_backtest", columns) == [
        ("2024-02-01", 1, 1, 1, -0.1, -0.3, 90),
        ("2024-02-01", 3, 1, 1, 0.5, 0.3, 150),
        ("2024-03-01", 1, 1, 0, 0, -0.5, 90),
        ("2024-03-01", 3, 1, 0, 1, 0.5, 300),
    ]
