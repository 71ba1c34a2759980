"""Daily bars, their returns and volatility, and monthly summaries.

A symbol may be polled many times a day, so raw bars are first deduplicated by symbol and date.
This leaves at most one row per symbol and calendar day, which keeps per-symbol windows small.
"""

import datetime
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    lower,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from ledgerlake.functions.numbers import finite_or_null, round_to_tens
from ledgerlake.functions.periods import MILLIS_PER_DAY, utc_date
from ledgerlake.operators.companies import PROFILE_COLUMNS
from ledgerlake.operators.rolling import with_rolling_deviation
from ledgerlake.operators.selection import latest_per_key
from ledgerlake.sources.raw_tables import BAR_FIELDS

PRICE_COLUMNS = tuple(BAR_FIELDS.values())
TRADING_DAYS_PER_YEAR = 252

DAY_KEY = ("date", "symbol")
MONTH_KEY = ("month_start_date", "symbol")

# Decimal places for the daily change and the volatility.
CHANGE_PLACES, VOLATILITY_PLACES = 3, 4


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def filter_bars_between(
    bars: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Filter raw bars to an inclusive date range, using a predicate that can be pushed down."""
    epoch = datetime.date(1970, 1, 1)
    start_day = (start_date - epoch).days
    end_day = (end_date - epoch).days + 1
    return bars.filter(
        col("t").between(start_day * MILLIS_PER_DAY, end_day * MILLIS_PER_DAY - 1)
    )


def parse_bars(bars: DataFrame) -> DataFrame:
    """Lowercase symbols, derive trading dates, rename price fields and null non-finite values."""
    return bars.select(
        lower("symbol").alias("symbol"),
        utc_date(col("t")).alias("date"),
        "bar_id",
        *[
            finite_or_null(col(raw_name)).alias(name)
            for raw_name, name in BAR_FIELDS.items()
        ],
        "fetched_at",
    )


def latest_revisions(bars: DataFrame) -> DataFrame:
    """Return the latest parsed bar for each symbol and date."""
    return latest_per_key(bars, ["symbol", "date"], "bar_id")


def daily_bars(bars: DataFrame) -> DataFrame:
    """Parse raw bars and deduplicate them to one per symbol and trading day."""
    return latest_revisions(parse_bars(bars)).drop("bar_id", "fetched_at")


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the positive daily closing prices from raw bars."""
    return daily_bars(bars).filter(col("close") > 0).select("symbol", "date", "close")


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Compute ``daily_return`` from the symbol's previous close, regardless of any date gap."""
    daily_return = col("close") / lag("close").over(symbol_date_window()) - 1
    returns = closes.select("symbol", "date", daily_return.alias("daily_return"))
    return returns.filter(isnotnull("daily_return"))


def with_volatility(daily_bars: DataFrame) -> DataFrame:
    """Add ``previous_close``, ``log_return`` and its one-year rolling standard ``deviation``."""
    close = col("close")
    previous_close = col("previous_close")
    window = symbol_date_window()
    returns = daily_bars.withColumn(
        "previous_close", lag(close).over(window)
    ).withColumn(
        "log_return",
        when((close > 0) & (previous_close > 0), log(close / previous_close)),
    )
    return with_rolling_deviation(
        returns, window, "log_return", TRADING_DAYS_PER_YEAR, "deviation"
    )


def build_price_history(daily_bars: DataFrame) -> DataFrame:
    """Enrich daily bars with percentage change, dollar volume and annualised volatility."""
    close = col("close")
    volatility = col("deviation") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return with_volatility(daily_bars).select(
        *daily_bars.columns,
        close.alias("adjusted_close"),
        _daily_change(col("previous_close")).alias("change"),
        round_to_tens(close * col("volume")).alias("dollar_volume"),
        bround(volatility, VOLATILITY_PLACES).alias("volatility_past_year"),
    )


def with_daily_change(daily_bars: DataFrame) -> DataFrame:
    """Set ``change`` to the percentage change in close from the symbol's previous row."""
    return daily_bars.withColumn(
        "change", _daily_change(lag("close").over(symbol_date_window()))
    )


def compute_daily_upserts(
    existing: DataFrame,
    incoming: DataFrame,
    derive_columns: Callable[[DataFrame], DataFrame],
    lookback_rows: int,
) -> DataFrame:
    """Return the rows to write when upserting ``incoming`` daily bars into ``existing``.

    ``derive_columns`` adds columns that depend on the preceding ``lookback_rows`` rows, so
    ``existing`` must cover that lookback. Incoming bars have an ``action`` of 'inserted' or
    'updated'. Existing bars up to ``lookback_rows`` rows after one are recomputed and marked 'kept'.
    """
    columns = ["symbol", "date", *PRICE_COLUMNS]
    combined = existing.select(*columns, lit(False).alias("is_new")).unionByName(
        incoming.select(*columns, lit(True).alias("is_new"))
    )
    merge_window = Window.partitionBy("symbol").orderBy("date", "is_new")
    date = col("date")
    is_new = col("is_new")
    row_number = col("place")
    action = (
        when(is_new & (date == lag(date).over(merge_window)), "updated")
        .when(is_new, "inserted")
        .when(~date.eqNullSafe(lead(date).over(merge_window)), "kept")
    )
    return (
        derive_columns(
            combined.withColumn("action", action).filter(isnotnull("action"))
        )
        .withColumn("place", F.row_number().over(symbol_date_window()))
        .withColumn(
            "last_new", F.max(when(is_new, row_number)).over(symbol_date_window())
        )
        .filter(row_number <= col("last_new") + lookback_rows)
        .drop("is_new", "place", "last_new")
    )


def with_merge_actions(daily_bars: DataFrame, upserts: DataFrame) -> DataFrame:
    """Add the ``action`` from ``compute_daily_upserts`` to each row of the merged table.

    Actions are joined on ``MONTH_KEY``, so a later join with monthly data needs no extra shuffle.
    """
    actions = (
        upserts.filter(col("action") != "kept")
        .groupBy(month_start(), "symbol")
        .agg(map_from_entries(collect_list(struct("date", "action"))))
        .toDF("revised_month", "revised_symbol", "actions")
    )
    same_month = trunc("date", "month") == col("revised_month")
    action = coalesce(try_element_at("actions", "date"), lit("kept")).alias("action")
    joined = daily_bars.join(
        actions, same_month & (col("symbol") == col("revised_symbol")), "left"
    )
    return joined.select(*daily_bars.columns, action)


def month_start() -> Column:
    """Truncate ``date`` to the first day of its month."""
    return trunc("date", "month").alias("month_start_date")


def summarise_by_month(history: DataFrame) -> DataFrame:
    """Compute mean price, volume and dollar volume and the high-low range by company and month."""
    return history.groupBy("symbol", *PROFILE_COLUMNS, month_start()).agg(
        avg("adjusted_close").alias("average_adjusted_close"),
        avg("volume").alias("average_volume"),
        avg("dollar_volume").alias("average_dollar_volume"),
        (F.max("high") - F.min("low")).alias("monthly_high_low_range_volatility"),
    )


def _daily_change(previous_close: Column) -> Column:
    relative_change = try_divide(col("close") - previous_close, previous_close)
    return bround(relative_change * 100, CHANGE_PLACES)
