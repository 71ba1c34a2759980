"""Tables updated incrementally from a stream of price bars and their revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    date_sub,
    explode,
    getbit,
    isnotnull,
    last_day,
    lit,
    struct,
)

from ledgerlake.execution import materialize
from ledgerlake.operators.companies import get_listed_filers
from ledgerlake.operators.filings import filter_accepted_facts
from ledgerlake.operators.prices import (
    DAY_KEY,
    MONTH_KEY,
    TRADING_DAYS_PER_YEAR,
    latest_revisions,
    month_start,
    parse_bars,
)
from ledgerlake.operators.technicals import find_extreme_moves
from ledgerlake.sinks.histories import first_changes, history_since
from ledgerlake.sinks.table import Table

# Calendar-day offsets at which a filing is matched to price bars; 0 is the filing date.
MATCH_DAY_OFFSETS = [0, 1, 2, 3]


def merge_bars(batch_df: DataFrame, bars_table: Table) -> DataFrame:
    """Merge raw bars into the daily bars table and return the parsed batch."""
    incoming_df = parse_bars(batch_df)
    bars_table.merge(incoming_df, latest_revisions)
    return incoming_df


def update_monthly_summaries(
    batch_df: DataFrame,
    companies_df: DataFrame,
    bars_table: Table,
    monthly_table: Table,
) -> None:
    """Merge raw bars and recompute the affected months, so superseded bars are excluded."""
    incoming_df = merge_bars(batch_df, bars_table)
    affected_months_df = incoming_df.select(
        "symbol", month_start(), last_day("date").alias("end")
    ).distinct()
    summaries_df = (
        bars_table.read_around(affected_months_df, "month_start_date", "end")
        .select("*", month_start())
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("trading_days"),
            avg("close").alias("average_close"),
            avg("volume").alias("average_volume"),
            (F.max("high") - F.min("low")).alias("high_low_range"),
        )
        .join(affected_months_df, list(MONTH_KEY), "left_semi")
    )
    enriched_df = summaries_df.join(
        companies_df.select("symbol", "sector"), "symbol"
    ).select(
        "symbol", "month_start_date", "sector", *summaries_df.drop(*MONTH_KEY).columns
    )
    monthly_table.upsert(materialize(enriched_df), MONTH_KEY)


def update_alerts(
    batch_df: DataFrame, bars_table: Table, first_days_table: Table, alerts_table: Table
) -> None:
    """Merge raw bars and recompute each symbol's price alerts from its earliest changed date."""
    start_dates_df = materialize(first_changes(merge_bars(batch_df, bars_table)))
    first_days_table.merge(
        start_dates_df.toDF("symbol", "first_day"), _get_earliest_days
    )
    lookback = TRADING_DAYS_PER_YEAR + 1
    columns = ("symbol", "date", "close")
    closes_df = history_since(
        bars_table,
        start_dates_df,
        lookback,
        "close > 0",
        first_days_table.read(),
        columns,
    )

    def filter_affected_days(df: DataFrame) -> DataFrame:
        return (
            df.join(start_dates_df, "symbol")
            .filter(col("date") >= col("start"))
            .drop("start")
        )

    new_alerts_df = materialize(filter_affected_days(find_extreme_moves(closes_df)))
    stale_alerts_df = (
        filter_affected_days(alerts_table.read_around(start_dates_df, first="start"))
        if alerts_table.exists()
        else new_alerts_df
    )
    alerts_table.replace_keys(stale_alerts_df.select(*DAY_KEY), new_alerts_df)


def union_filings_and_bars(facts_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Union filings and bars into one stream so they share a writer and a checkpoint."""
    filings_df = filter_accepted_facts(facts_df).select("cik", "filed")
    return parse_bars(bars_df).unionByName(filings_df, allowMissingColumns=True)


def update_matches(
    batch_df: DataFrame,
    companies_df: DataFrame,
    state_table: Table,
    matches_table: Table,
) -> None:
    """Match filings to bars across a ``union_filings_and_bars`` batch and all earlier batches.

    ``state_table`` stores both sides of the join, one row per symbol and date: the latest ``bar``
    and a ``filed_ago`` bitmask in which bit n is set if the company filed n days earlier.
    """
    days_ago = col("ago")
    bar_struct = struct("fetched_at", "bar_id", "close", "volume")
    filing_windows_df = (
        batch_df.select("cik", "filed")
        .distinct()
        .join(get_listed_filers(companies_df), "cik")
        .withColumn("ago", explode(lit(MATCH_DAY_OFFSETS)))
        .selectExpr(
            "date_add(filed, ago) as date", "symbol", "shiftleft(1, ago) as filed_ago"
        )
    )
    bars_df = batch_df.filter(isnotnull("bar_id")).select(
        *DAY_KEY, bar_struct.alias("bar")
    )
    incoming_df = materialize(
        _aggregate_by_day(
            bars_df.unionByName(filing_windows_df, allowMissingColumns=True)
        )
    )
    state_table.merge(incoming_df, _aggregate_by_day)
    matched_df = (
        state_table.read_around(incoming_df)
        .dropna()
        .join(incoming_df, list(DAY_KEY), "left_semi")
        .withColumn("ago", explode(lit(MATCH_DAY_OFFSETS)))
        .filter(getbit("filed_ago", days_ago) == 1)
        .select(
            "symbol",
            date_sub("date", days_ago).alias("filed"),
            "date",
            "bar.close",
            "bar.volume",
        )
    )
    matches_table.upsert(materialize(matched_df), DAY_KEY)


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    latest_bar = F.max("bar").alias("bar")
    filing_bitmask = bit_or("filed_ago").alias("filed_ago")
    return rows.groupBy(*DAY_KEY).agg(latest_bar, filing_bitmask)


def _get_earliest_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol").agg(F.min("first_day").alias("first_day"))
