"""Market reports: technical indicators, benchmarks, co-movement and price reactions to filings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, max_by

from ledgerlake.operators.companies import build_company_directory, get_listed_filers
from ledgerlake.operators.components import with_components
from ledgerlake.operators.correlation import (
    COHORT_KEY,
    find_top_correlated_peers,
    assign_cohort_blocks,
)
from ledgerlake.operators.currency import monthly_rates
from ledgerlake.operators.filing_events import (
    compute_earnings_multiples,
    get_filing_days,
    compute_price_reactions,
)
from ledgerlake.operators.fundamentals import annual_figures
from ledgerlake.operators.market import (
    compute_equal_weighted_index,
    estimate_liquidity_quantiles,
    fit_market_regression,
    find_trading_gaps,
)
from ledgerlake.operators.prices import (
    daily_bars,
    get_daily_closes,
    compute_daily_returns,
)
from ledgerlake.operators.selection import first_per_key
from ledgerlake.operators.technicals import (
    compute_horizon_returns,
    compute_rolling_ranges,
    compute_rsi_and_atr,
    compute_trend_signals,
    compute_max_drawdowns,
)
from ledgerlake.operators.valuation import (
    with_peer_valuation,
    compute_price_multiples,
    backtest_value_portfolios,
    with_latest_fx_rate,
)
from ledgerlake.plans.filings import load_quarterly_lines
from ledgerlake.plans.prices import DEFAULT_AS_OF
from ledgerlake.sizing import sized_report
from ledgerlake.sources.raw_tables import RawTables

# Minimum correlation for two peers to share an edge in the co-movement graph.
MIN_EDGE_CORRELATION = 0.5


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and flag 50-day/200-day crossovers."""
    return compute_trend_signals(_load_closes(spark, data_dir))


def trailing_returns(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each symbol's trailing returns over one week to five years, including CAGR."""
    return compute_horizon_returns(_load_closes(spark, data_dir), as_of)


@sized_report
def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 52-week range and all-time high as of each date."""
    return compute_rolling_ranges(_load_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return compute_max_drawdowns(_load_closes(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day RSI and ATR over each symbol's full price history."""
    return compute_rsi_and_atr(daily_bars(RawTables(spark, data_dir)["price_bars"]))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading halts and data gaps in each symbol's price history."""
    return find_trading_gaps(_load_closes(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily equal-weighted price index for each sector."""
    returns_df = compute_daily_returns(_load_closes(spark, data_dir))
    return compute_equal_weighted_index(returns_df, _load_companies(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta and alpha against the overall market."""
    return fit_market_regression(compute_daily_returns(_load_closes(spark, data_dir)))


def approx_liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily dollar volume by sector and month."""
    daily_bars_df = daily_bars(RawTables(spark, data_dir)["price_bars"])
    return estimate_liquidity_quantiles(daily_bars_df, _load_companies(spark, data_dir))


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price-to-earnings ratio using only earnings published as of each date."""
    raw_tables = RawTables(spark, data_dir)
    companies_df = _load_companies(spark, data_dir)
    closes_df = _load_closes(spark, data_dir)
    return compute_earnings_multiples(
        closes_df, raw_tables["filing_facts"], raw_tables["concept_map"], companies_df
    )


def valuation_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's valuation multiples and the share prices implied by industry peers."""
    raw_tables = RawTables(spark, data_dir)
    companies_df = _load_companies(spark, data_dir)
    annual_df = annual_figures(load_quarterly_lines(raw_tables), "cik")
    latest_annual_df = first_per_key(annual_df, ["cik"], [desc("fiscal_year")])
    last_close = max_by("close", "date").alias("close")
    closes_df = _load_closes(spark, data_dir).groupBy("symbol").agg(last_close)
    valuation_inputs_df = (
        with_latest_fx_rate(
            latest_annual_df, monthly_rates(raw_tables["fx_observations"])
        )
        .join(get_listed_filers(companies_df, "industry"), "cik")
        .join(closes_df, "symbol")
    )
    return with_peer_valuation(
        compute_price_multiples(valuation_inputs_df), companies_df.count()
    )


def value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a value strategy that ranks stocks monthly by point-in-time earnings yield."""
    daily_df = point_in_time_valuation(spark, data_dir)
    return backtest_value_portfolios(daily_df, _load_companies(spark, data_dir).count())


def filing_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each company's price moved around and after its filings."""
    events_df = get_filing_days(
        RawTables(spark, data_dir)["filing_facts"], _load_companies(spark, data_dir)
    )
    return compute_price_reactions(events_df, _load_closes(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's three most correlated peers within its industry and size cohort."""
    cohorts_df = assign_cohort_blocks(_load_companies(spark, data_dir))
    return find_top_correlated_peers(
        compute_daily_returns(_load_closes(spark, data_dir)), cohorts_df
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into the connected components of the peer correlation graph."""
    companies_df = _load_companies(spark, data_dir)
    edges_df = (
        correlated_peers(spark, data_dir)
        .filter(col("correlation") >= MIN_EDGE_CORRELATION)
        .join(assign_cohort_blocks(companies_df), "symbol")
        .repartition(*COHORT_KEY, "block")
        .sortWithinPartitions(*COHORT_KEY)
        .select("symbol", "peer_symbol")
    )
    return with_components(companies_df.select("symbol"), "symbol", edges_df).select(
        "symbol", col("root").alias("group_symbol"), col("size").alias("group_size")
    )


def _load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_closes(RawTables(spark, data_dir)["price_bars"])


def _load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_company_directory(RawTables(spark, data_dir)["companies"])
