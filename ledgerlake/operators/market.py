"""Metrics that compare a symbol's prices with its sector or the whole market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    isnotnull,
    lag,
    lead,
    product,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.numbers import (
    approximate_percentiles,
    percent_return,
    has_variation,
)
from ledgerlake.operators.prices import symbol_date_window, month_start

# Minimum number of daily returns for a meaningful regression or correlation.
MIN_RETURN_DAYS = 60


def find_trading_gaps(closes: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive closes of each symbol.

    A trading day is a date on which any symbol has a close. The trading calendar is numbered once,
    and gap lengths are computed from the difference between row numbers.
    """
    date, previous = col("date"), col("before")
    jump_pct = percent_return(col("close"), previous["close"]).alias("jump_pct")
    gap = struct("symbol", previous["date"].alias("last_date"), jump_pct)
    # One scan yields both the trading dates and the candidate gaps (closes over a day apart).
    dates_and_gaps = materialize(
        closes.withColumn(
            "before", lag(struct("date", "close")).over(symbol_date_window())
        )
        .select(date, when(datediff(date, previous["date"]) > 1, gap).alias("pause"))
        .distinct()
    )
    date_window = Window.orderBy("date")
    calendar = materialize(
        dates_and_gaps.select(date)
        .distinct()
        .select(
            date, *(f.over(date_window) for f in (row_number(), lag(date), lead(date)))
        )
    )
    return (
        dates_and_gaps.filter(isnotnull("pause"))
        .select(date, "pause.*")
        .join(
            calendar.toDF("last_date", "last_no", "day_before", "gap_start"),
            "last_date",
        )
        .filter(col("gap_start") < date)
        .join(calendar.toDF("date", "day_no", "gap_end", "day_after"), "date")
        .withColumn("days_missing", col("day_no") - col("last_no") - 1)
        .select("symbol", "gap_start", "gap_end", "days_missing", "jump_pct")
    )


def compute_equal_weighted_index(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each sector's daily mean return, breadth and compounded index level (base 100)."""
    cumulative_window = (
        Window.partitionBy("sector")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        returns.join(companies.select("symbol", "sector").dropna(), "symbol")
        .groupBy("sector", "date")
        .agg(
            count("*").alias("members"),
            count_if(col("daily_return") > 0).alias("advancers"),
            avg("daily_return").alias("mean_return"),
        )
        .withColumn(
            "index_level", product(col("mean_return") + 1).over(cumulative_window) * 100
        )
    )


def fit_market_regression(returns: DataFrame) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the mean return of all symbols."""
    symbol_return = col("daily_return")
    market_return = col("market_return")
    market_returns = returns.groupBy("date").agg(
        avg(symbol_return).alias("market_return")
    )
    covariance = covar_pop(symbol_return, market_return)
    beta = when(
        has_variation(market_return), try_divide(covariance, var_pop(market_return))
    )
    return (
        returns.join(market_returns, "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            beta.alias("beta"),
            (avg(symbol_return) - beta * avg(market_return)).alias("alpha"),
            when(
                has_variation(symbol_return),
                try_divide(beta * covariance, var_pop(symbol_return)),
            ).alias("r_squared"),
        )
        .filter(col("days") >= MIN_RETURN_DAYS)
    )


def estimate_liquidity_quantiles(
    daily_bars: DataFrame, companies: DataFrame
) -> DataFrame:
    """Estimate daily dollar volume quantiles by sector and month using mergeable sketches."""
    close, volume = col("close"), col("volume")
    quantiles = approximate_percentiles(close * volume, [10, 50, 90])
    return (
        daily_bars.filter((close > 0) & (volume > 0))
        .join(companies.select("symbol", "sector"), "symbol")
        .groupBy("sector", month_start())
        .agg(count("*").alias("bar_count"), *quantiles)
    )
