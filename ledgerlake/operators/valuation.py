"""Peer-relative valuation and value portfolio backtesting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    product,
    size,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.accounting import UNIT_USD
from ledgerlake.operators.order_statistics import with_positions

# SQL expressions over fundamentals for each multiple: (amount added to market value, denominator).
MULTIPLES = {
    "pe": ("0", "net_income"),
    "ps": ("0", "revenue"),
    "pb": ("0", "equity"),
    "pfcf": ("0", "operating_cash - capex"),
    "ev_ebit": ("debt - cash", "operating_income"),
}

PEER_GROUP_KEY = ["industry", "multiple"]
NUM_PORTFOLIOS = 5


def with_latest_fx_rate(fundamentals_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the latest USD exchange ``rate`` for each row's currency as of its period's month."""
    next_month = lead("month").over(
        Window.partitionBy("currency_code").orderBy("month")
    )
    rate_intervals_df = rates_df.select(
        "currency_code", "month", "rate_to_usd", next_month.alias("next_month")
    )
    period_date = col("period_date")
    currency = col("currency")
    join_condition = (
        (currency == col("currency_code"))
        & (period_date >= col("month"))
        & (isnull("next_month") | (period_date < col("next_month")))
    )
    rate = when(currency == UNIT_USD, 1.0).otherwise(col("rate_to_usd"))
    return fundamentals_df.join(rate_intervals_df, join_condition, "left").select(
        *fundamentals_df.columns, rate.alias("rate")
    )


def compute_price_multiples(companies_df: DataFrame) -> DataFrame:
    """Compute the positive ``MULTIPLES`` from fundamentals, ``rate``, ``shares`` and ``close``."""
    stack_args = ", ".join(
        f"'{name}', ({adjustment}) * rate, ({denominator}) * rate"
        for name, (adjustment, denominator) in MULTIPLES.items()
    )
    numerator = col("market_value") + col("claims")
    return (
        companies_df.withColumn("market_value", col("close") * col("shares"))
        .selectExpr(
            *(
                "symbol",
                "cik",
                "industry",
                "fiscal_year",
                "close",
                "shares",
                "market_value",
            ),
            f"stack({len(MULTIPLES)}, {stack_args}) as (multiple, claims, base)",
        )
        .filter((numerator > 0) & (col("base") > 0))
        .withColumn("value", numerator / col("base"))
    )


def with_peer_valuation(multiples_df: DataFrame, max_group_size: int) -> DataFrame:
    """Add each filer's exact leave-one-out industry median and the share price it implies.

    Each peer group is ranked once. A filer's median is then looked up at the middle positions,
    offset to skip the filer's own rows, which avoids joining every company to all of its peers.
    """
    multiples_df = materialize(multiples_df)
    valid_df = multiples_df.select("symbol", "cik", *PEER_GROUP_KEY, "value").dropna()
    ranked_df = materialize(
        with_positions(valid_df, PEER_GROUP_KEY, "value", "symbol", max_group_size)
    )

    def to_group_position(peer_position: Column) -> Column:
        return aggregate(
            "own",
            peer_position,
            lambda acc, own_pos: acc + (own_pos <= acc).cast("long"),
        )

    peer_count = col("peers")
    median_positions = array(
        to_group_position(floor((peer_count - 1) / 2)),
        to_group_position(floor(peer_count / 2)),
    )
    medians_df = (
        ranked_df.groupBy("cik", *PEER_GROUP_KEY, "group_size")
        .agg(sort_array(collect_list("position")).alias("own"))
        .withColumn("peers", col("group_size") - size("own"))
        .filter(peer_count > 0)
        .withColumn("position", explode(median_positions))
        .join(
            ranked_df.select(*PEER_GROUP_KEY, "position", "value"),
            [*PEER_GROUP_KEY, "position"],
        )
        .groupBy("cik", *PEER_GROUP_KEY, "peers")
        .agg(avg("value").alias("peer_median"))
    )
    implied_value = col("peer_median") * col("base") - col("claims")
    return multiples_df.join(medians_df, ["cik", *PEER_GROUP_KEY], "left").select(
        *(
            "symbol",
            "multiple",
            "industry",
            "fiscal_year",
            "close",
            "market_value",
            "value",
        ),
        zeroifnull(peer_count).alias("peers"),
        "peer_median",
        (implied_value / col("shares")).alias("implied_price"),
    )


def backtest_value_portfolios(daily_df: DataFrame, max_group_size: int) -> DataFrame:
    """Compute monthly returns of earnings-yield quintiles from daily ``close`` and ``eps``.

    Constituents are selected at each month's last close and held through the next month. A symbol
    with no close in the holding month stays in its portfolio with a zero return.
    """
    month = col("month_start_date")
    quintile = col("quintile")
    symbol_window = Window.partitionBy("symbol").orderBy(month)

    def get_value_at_offset(column: str, months: int) -> Column:
        is_expected_month = lead(month, months).over(symbol_window) == add_months(
            month, months
        )
        return when(is_expected_month, lead(column, months).over(symbol_window))

    holding_month = date_add(last_day("date"), 1).alias("month_start_date")
    month_ends_df = materialize(
        daily_df.groupBy("symbol", holding_month)
        .agg(*(max_by(name, "date").alias(name) for name in ("close", "eps")))
        .select(
            "symbol",
            month,
            (col("eps") / col("close")).alias("earnings_yield"),
            zeroifnull(get_value_at_offset("close", 1) / col("close") - 1).alias(
                "gain"
            ),
        )
    )
    (incomplete_month,) = month_ends_df.agg(F.max(unix_date(month))).first()
    candidates_df = month_ends_df.filter(
        unix_date(month) < lit(incomplete_month)
    ).dropna()
    ranked_df = with_positions(
        candidates_df, ["month_start_date"], "earnings_yield", "symbol", max_group_size
    )

    mean_return = col("mean_return")
    month_window = Window.partitionBy(month)
    market_return = F.sum(mean_return * col("members")).over(month_window) / F.sum(
        "members"
    ).over(month_window)
    cumulative_growth = product(1 + mean_return).over(
        Window.partitionBy(quintile).orderBy(month)
    )
    return (
        ranked_df.withColumn(
            "quintile", expr(f"int(1 + {NUM_PORTFOLIOS} * position div group_size)")
        )
        .withColumn(
            "is_entrant", ~quintile.eqNullSafe(get_value_at_offset("quintile", -1))
        )
        .groupBy(month, quintile)
        .agg(
            count("*").alias("members"),
            count_if("is_entrant").alias("entrants"),
            avg("gain").alias("mean_return"),
        )
        .withColumns(
            {
                "excess_return": mean_return - market_return,
                "index_level": 100 * cumulative_growth,
            }
        )
    )
