"""Anomaly scores for detecting errors and manipulation in a filer's figures.

Each period is described by signals that are independent of the filer's size and currency. A
signal's baseline is its median and spread across periods of the same length in the same sector,
which makes it robust to the outliers being detected.

Flows are annualised over the days they cover. Comparing single quarters is unreliable: if the prior
quarter is missing, the value remains year-to-date and would look like a spike.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.accounting import is_flow_statement
from ledgerlake.functions.periods import QUARTERS, rank_in
from ledgerlake.operators.order_statistics import largest_group, with_standings

# SQL expressions over a period's key figures and those of the same period in the prior year.
SIGNALS = {
    "balance_gap": "try_divide(assets - liabilities - equity, abs(assets))",
    "accruals": "try_divide(net_income - operating_cash, abs(assets))",
    "gross_margin": "try_divide(revenue - cogs, abs(revenue))",
    "operating_margin": "try_divide(operating_income, abs(revenue))",
    "asset_turnover": "try_divide(revenue, abs(assets))",
    "cash_share": "try_divide(cash, abs(assets))",
    "current_share": "try_divide(current_assets, abs(assets))",
    "debt_share": "try_divide(debt, abs(assets))",
    "revenue_growth": "ln(try_divide(revenue, earlier.revenue))",
    "asset_growth": "ln(try_divide(assets, earlier.assets))",
}

# Weight of the market prior, in observations, when shrinking sector statistics towards it.
MARKET_WEIGHT = 30

DAYS_PER_YEAR = 365.25

# The IQR of a normal distribution in standard deviations, and a floor on the estimated spread.
IQR_PER_STDDEV = 1.349
MIN_SPREAD = 0.005

REVIEW_THRESHOLD = 10.0


def annualise_flows(line_items: DataFrame) -> DataFrame:
    """Annualise reported flows, treating those without a valid ``start_date`` as year-to-date."""
    days = datediff("period_date", "start_date") + 1
    quarters = least(rank_in(col("fiscal_period"), QUARTERS), lit(4))
    years = when(days > 1, days / DAYS_PER_YEAR).otherwise(quarters / 4)
    scale = when(is_flow_statement(col("statement_type")), years).otherwise(1)
    return line_items.dropna(subset="original_value").withColumn(
        "original_value", col("original_value") / scale
    )


def score_periods(figures: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return one scored row per filer and period in ``role_totals`` with at least one signal.

    ``score`` is the L2 norm of the signals' robust z-scores, ``top_signal`` is the largest
    contributor, and ``sector_rank`` is the rank within the sector by descending score.
    """
    signals = materialize(_compute_signals(figures).join(sectors, "cik", "left"))
    group_keys = ["signal", "is_annual"]
    z = col("z")
    top_signal = F.max(struct(F.abs("z"), "signal", "z"))
    scores = materialize(
        signals.join(_compute_robust_stats(signals, group_keys, "market"), group_keys)
        .join(
            _compute_robust_stats(signals, [*group_keys, "sector"], "own"),
            [*group_keys, "sector"],
            "left",
        )
        .withColumn(
            "z",
            (col("value") - _shrink_to_market("median")) / _shrink_to_market("spread"),
        )
        .groupBy("cik", "header", "period_date", "sector")
        .agg(
            count("*").cast("int").alias("signals"),
            F.round(sqrt(F.sum(z * z)), 6).alias("score"),
            top_signal["signal"].alias("top_signal"),
            top_signal["z"].alias("top_z"),
        )
    )
    max_group_size = largest_group(scores, ["sector"])
    return with_standings(scores, ["sector"], "score", "sector", max_group_size).select(
        *scores.columns,
        (col("sector_larger") + 1).alias("sector_rank"),
        (col("score") >= REVIEW_THRESHOLD).alias("needs_review"),
    )


def _compute_signals(figures: DataFrame) -> DataFrame:
    period_window = Window.partitionBy("cik", "fiscal_period", "currency").orderBy(
        "fiscal_year"
    )
    prior_year = first(struct("revenue", "assets")).over(
        period_window.rangeBetween(-1, -1)
    )
    stack_args = ", ".join(f"'{name}', {formula}" for name, formula in SIGNALS.items())
    return (
        figures.withColumn("earlier", prior_year)
        .selectExpr(
            "cik",
            "header",
            "period_date",
            "fiscal_period = 'FY' as is_annual",
            f"stack({len(SIGNALS)}, {stack_args}) as (signal, value)",
        )
        .filter(isnotnull("value"))
    )


def _shrink_to_market(field: str) -> Column:
    sector_stat = col("own")[field]
    market_stat = col("market")[field]
    sample_size = col("own.size")
    return market_stat + zeroifnull(
        (sector_stat - market_stat) * sample_size / (sample_size + MARKET_WEIGHT)
    )


def _compute_robust_stats(
    signals: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    spread = greatest((quartiles[2] - quartiles[0]) / IQR_PER_STDDEV, lit(MIN_SPREAD))
    fields = (
        count("*").alias("size"),
        quartiles[1].alias("median"),
        spread.alias("spread"),
    )
    return signals.groupBy(*group_keys).agg(struct(*fields).alias(output_col))
