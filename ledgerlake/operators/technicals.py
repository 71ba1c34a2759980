"""Technical indicators computed per symbol from its price history."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_sub,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from ledgerlake.functions.numbers import percent_return
from ledgerlake.operators.prices import symbol_date_window, with_volatility
from ledgerlake.operators.rolling import (
    wilder_smoothed,
    with_moving_averages,
    with_trailing_range,
)
from ledgerlake.operators.selection import first_per_key

MOVING_AVERAGES = {"ma_20": 20, "ma_50": 50, "ma_150": 150, "ma_200": 200}

# Moving averages within this tolerance are treated as equal and labeled 'Below'.
TREND_MARGIN = 1e-9

DAYS_IN_52_WEEKS = 364
SMOOTHING_DAYS = 14
ALERT_DEVIATIONS = 3


def compute_trend_signals(closes_df: DataFrame) -> DataFrame:
    """Add moving averages, the 50-day vs. 200-day ``trend`` and a crossover flag (``crossed``)."""
    ma_spread = col("ma_50") - col("ma_200")
    trend = col("trend")
    trend_label = when(ma_spread > TREND_MARGIN, "Above").when(
        ma_spread.isNotNull(), "Below"
    )
    return (
        with_moving_averages(closes_df, symbol_date_window(), "close", MOVING_AVERAGES)
        .withColumn("trend", trend_label)
        .withColumn(
            "crossed",
            coalesce(trend != lag(trend).over(symbol_date_window()), lit(False)),
        )
    )


def compute_horizon_returns(closes_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each symbol's trailing returns up to ``as_of`` for all horizons in one aggregation.

    Both endpoints use the latest close on or before their date. Whole-year horizons also include
    the compound annual growth rate (CAGR).
    """
    as_of_date = lit(as_of.isoformat()).cast("date")
    horizons = [
        ("1w", date_sub(as_of_date, 7), None),
        *[
            (f"{months}m", add_months(as_of_date, -months), None)
            for months in (1, 3, 6)
        ],
        ("ytd", date_sub(trunc(as_of_date, "year"), 1), None),
        *[
            (f"{years}y", add_months(as_of_date, -12 * years), years)
            for years in (1, 3, 5)
        ],
    ]

    def aggregate_last_close(cutoff_date: Column, name: str) -> list[Column]:
        eligible_date = when(col("date") <= cutoff_date, col("date"))
        return [
            F.max(eligible_date).alias(f"{name}_date"),
            max_by("close", eligible_date).alias(name),
        ]

    horizon_structs = [
        struct(
            lit(name).alias("horizon"),
            lit(num_years).alias("years"),
            *aggregate_last_close(start_date, "base"),
        )
        for name, start_date, num_years in horizons
    ]
    end_price = col("end")
    base_price = col("base")
    return (
        closes_df.groupBy("symbol")
        .agg(
            *aggregate_last_close(as_of_date, "end"),
            array(*horizon_structs).alias("bases"),
        )
        .select("*", inline("bases"))
        .filter(col("end_date") > col("base_date"))
        .select(
            "symbol",
            "horizon",
            "base_date",
            "end_date",
            percent_return(end_price, base_price).alias("return_pct"),
            ((F.pow(end_price / base_price, 1 / col("years")) - 1) * 100).alias(
                "cagr_pct"
            ),
        )
    )


def compute_rolling_ranges(closes_df: DataFrame) -> DataFrame:
    """Compute the rolling 52-week range and the all-time high as of each date."""
    cumulative_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    close = col("close")
    all_time_high = col("record")
    high_sort_key = struct(close, -col("day"), "date")
    daily_df = closes_df.withColumn("day", unix_date("date"))
    return (
        with_trailing_range(daily_df, "symbol", "day", "close", DAYS_IN_52_WEEKS)
        .withColumn("record", F.max(high_sort_key).over(cumulative_window))
        .select(
            *closes_df.columns,
            col("high").alias("high_52w"),
            col("low").alias("low_52w"),
            all_time_high["close"].alias("all_time_high"),
            all_time_high["date"].alias("all_time_high_date"),
            ((1 - close / all_time_high["close"]) * 100).alias("below_high_pct"),
        )
    )


def compute_max_drawdowns(closes_df: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates.

    Every close at the running high starts a new drawdown period, so a period's recovery date is
    the start of the next one.
    """
    cumulative_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    ratio_to_peak = (col("close") / col("peak.close")).alias("share")
    peak_window = Window.partitionBy("symbol").orderBy("peak_date")
    drawdowns_df = (
        closes_df.withColumn(
            "peak", F.max(struct("close", "date")).over(cumulative_window)
        )
        .groupBy("symbol", col("peak.date").alias("peak_date"))
        .agg(F.min(struct(ratio_to_peak, "date")).alias("trough"))
        .withColumn("recovery_date", lead("peak_date").over(peak_window))
        .filter(col("trough.share") < 1)
    )
    return first_per_key(drawdowns_df, ["symbol"], ["trough"]).select(
        "symbol",
        "peak_date",
        col("trough.date").alias("trough_date"),
        "recovery_date",
        ((1 - col("trough.share")) * 100).alias("drawdown_pct"),
    )


def compute_rsi_and_atr(daily_bars_df: DataFrame) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR) from daily bars."""
    high = col("high")
    low = col("low")
    close = col("close")
    prev_close = col("previous")
    gain = col("gain")
    loss = col("loss")
    price_changes_df = (
        daily_bars_df.filter((high > 0) & (low > 0) & (close > 0))
        .withColumn("previous", lag(close).over(symbol_date_window()))
        .filter(prev_close.isNotNull())
        .select(
            "symbol",
            "date",
            greatest(close - prev_close, lit(0.0)).alias("gain"),
            greatest(prev_close - close, lit(0.0)).alias("loss"),
            greatest(
                high - low, F.abs(high - prev_close), F.abs(low - prev_close)
            ).alias("span"),
        )
    )
    rsi = coalesce(try_divide(gain * 100, gain + loss), lit(50.0))
    smoothed_df = wilder_smoothed(
        price_changes_df, "symbol", "date", ["gain", "loss", "span"], SMOOTHING_DAYS
    )
    return smoothed_df.select(
        "symbol",
        "date",
        rsi.alias(f"rsi_{SMOOTHING_DAYS}"),
        col("span").alias(f"atr_{SMOOTHING_DAYS}"),
    )


def find_extreme_moves(closes_df: DataFrame) -> DataFrame:
    """Return closes whose log return is an outlier relative to the preceding year's volatility."""
    stddev = col("deviation")
    return (
        with_volatility(closes_df)
        .withColumn("deviation", lag(stddev).over(symbol_date_window()))
        .filter((stddev > 0) & (F.abs("log_return") > stddev * ALERT_DEVIATIONS))
        .select("symbol", "date", "close", "log_return", "deviation")
    )
