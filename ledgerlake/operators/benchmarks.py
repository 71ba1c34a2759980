"""Benchmark companies against their sector and industry.

Every sector or industry group used here has at most one row per listed company, so
``company_count`` is an upper bound on group size and determines how ranks and medians are computed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, struct, when

from ledgerlake.execution import materialize
from ledgerlake.functions.accounting import UNIT_SHARES
from ledgerlake.operators.companies import get_filer_sectors
from ledgerlake.operators.order_statistics import (
    STANDINGS,
    aggregate_with_median,
    fits_one_task,
    with_standings,
)
from ledgerlake.operators.screener import pivot_metrics
from ledgerlake.operators.selection import top_n_per_key


@dataclass(frozen=True)
class ScreenCriteria:
    """Eligibility thresholds for the stock screen and the number of results per sector."""

    min_market_cap: float = 100_000_000
    max_debt_to_equity: float = 2
    places: int = 10


DEFAULT_SCREEN_CRITERIA = ScreenCriteria()


def compute_metric_benchmarks(metrics: DataFrame, company_count: int) -> DataFrame:
    """Return each screener value with its sector and industry medians and industry percentile."""
    columns = ["symbol", "screener_metric", "sector", "industry", "metric_value"]
    stats = _with_peer_stats(
        metrics[columns], ["screener_metric"], "metric_value", company_count
    )
    other_peer_count = greatest(col("industry_peers") - 1, lit(1))
    return stats.select(
        *columns,
        "sector_median",
        "industry_median",
        "industry_peers",
        (col("metric_value") - col("industry_median")).alias("gap_to_industry"),
        (col("industry_smaller") / other_peer_count).alias("industry_percentile"),
    )


def compute_ratio_benchmarks(ratios: DataFrame, company_count: int) -> DataFrame:
    """Return each ratio with same-period industry and sector statistics and its industry rank."""
    columns = ["symbol", "item", "header", "sector", "industry", "value"]
    return _with_peer_stats(
        ratios[columns], ["item", "header"], "value", company_count
    ).select(
        *columns,
        "industry_peers",
        "industry_mean",
        "industry_median",
        "sector_median",
        (col("industry_larger") + 1).alias("industry_rank"),
    )


def compute_sector_totals(
    converted: DataFrame, companies: DataFrame, company_count: int
) -> DataFrame:
    """Compute the total, median and top filer of each annual USD figure by sector.

    A filer with several share classes is counted once, in the sector of its first symbol.
    """
    value = col("value")
    is_comparable = ~col("rate_missing") & (col("original_currency") != UNIT_SHARES)
    keys = ["sector", "item", "fiscal_year"]
    annual_figures = (
        converted.filter(
            (col("fiscal_period") == "FY") & value.isNotNull() & is_comparable
        )
        .join(get_filer_sectors(companies), "cik")
        .select(*keys, "cik", "value")
    )
    if not fits_one_task(company_count):
        annual_figures = materialize(annual_figures)
    aggregates = [
        count("*").alias("filers"),
        F.sum(value).alias("total_usd"),
        F.min(struct(-value, "cik"))["cik"].alias("leader_cik"),
    ]
    return aggregate_with_median(
        annual_figures, keys, "value", aggregates, company_count
    ).select(
        *keys, "filers", "total_usd", col("median").alias("median_usd"), "leader_cik"
    )


def screen_by_value_and_quality(
    metrics: DataFrame,
    companies: DataFrame,
    company_count: int,
    criteria: ScreenCriteria = DEFAULT_SCREEN_CRITERIA,
) -> DataFrame:
    """Return each sector's top candidates by the sum of value (P/E) and quality (ROE) ranks."""
    candidates = (
        pivot_metrics(metrics, ["market_cap", "pe_ratio", "debt_to_equity", "roe"])
        .filter(col("market_cap") >= criteria.min_market_cap)
        .filter(col("pe_ratio") > 0)
        .filter(col("debt_to_equity").between(0, criteria.max_debt_to_equity))
        .join(companies.select("symbol", "sector").dropna(), "symbol")
    )
    ranked = with_standings(candidates, ["sector"], "pe_ratio", "pe", company_count)
    ranked = with_standings(
        ranked, ["sector"], "roe", "roe", company_count
    ).withColumns(
        {"value_rank": col("pe_smaller") + 1, "quality_rank": col("roe_larger") + 1}
    )
    order_by = [col("value_rank") + col("quality_rank"), "symbol"]
    return top_n_per_key(ranked, ["sector"], order_by, criteria.places).select(
        "sector", "place", "symbol", "pe_ratio", "roe", "value_rank", "quality_rank"
    )


def _with_peer_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, company_count: int
) -> DataFrame:
    """Add the ``sector_`` and ``industry_`` peer statistics, null where that attribute is null."""
    for level in ("sector", "industry"):
        is_known = isnotnull(level)
        # The directory size does not bound the number of unlisted symbols, so group each separately.
        keyed = df.withColumn("loner", when(~is_known, col("symbol")))
        stats = with_standings(
            keyed, [*keys, level, "loner"], value_col, level, company_count
        )
        df = stats.withColumns(
            _null_unless(is_known, [f"{level}_{s}" for s in STANDINGS])
        )
    return df


def _null_unless(condition: Column, columns: Sequence[str]) -> dict[str, Column]:
    return {name: when(condition, col(name)) for name in columns}
