"""As-of and range joins between filings and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_date,
    upper,
    when,
)

from ledgerlake.execution import hint_sort_merge_join
from ledgerlake.functions.accounting import UNIT_USD, UNIT_SHARES
from ledgerlake.functions.numbers import percent_return
from ledgerlake.operators.companies import get_listed_filers
from ledgerlake.operators.filings import (
    filter_accepted_facts,
    concepts_with_role,
    map_facts_to_items,
)
from ledgerlake.operators.prices import symbol_date_window

# Event windows in calendar days: reaction on either side of a filing, drift after it.
REACTION_DAYS = 7
DRIFT_DAYS = 30


def compute_earnings_multiples(
    closes: DataFrame, facts: DataFrame, concept_map: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute the P/E ratio of each close using the latest annual EPS filed before that day.

    The as-of join needs only one sort: reports are unioned with a symbol's closes, dated the day
    after filing, and a running max picks the latest report for each close.
    """
    report = struct(
        "end_date", "filed", bitwise_not("fact_id").alias("priority"), "val"
    )
    reports = (
        map_facts_to_items(facts, concepts_with_role(concept_map, "eps"))
        .filter(
            (col("fp") == "FY") & (upper("unit_code") == f"{UNIT_USD}/{UNIT_SHARES}")
        )
        .filter(isnotnull("val"))
        .groupBy("cik", date_add("filed", 1).alias("date"))
        .agg(F.max(report).alias("report"))
        .join(get_listed_filers(companies), "cik")
        .drop("cik")
    )
    eps = col("report.val")
    return (
        closes.join(companies.select("symbol"), "symbol")
        .unionByName(reports, allowMissingColumns=True)
        .withColumn("report", F.max("report").over(symbol_date_window()))
        .filter(isnotnull("close"))
        .select(
            "symbol",
            "date",
            "close",
            eps.alias("eps"),
            col("report.end_date").alias("eps_end_date"),
            col("report.filed").alias("eps_filed"),
            when(eps > 0, try_divide("close", eps)).alias("pe_ratio"),
        )
    )


def get_filing_days(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per company and ``filed`` date, with the number of periodic reports filed."""
    return (
        filter_accepted_facts(facts)
        .groupBy("cik", "filed")
        .agg(count_distinct("accn").alias("filings"))
        .join(get_listed_filers(companies), "cik")
        .select("symbol", "filed", "filings")
    )


def compute_price_reactions(events: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the price reaction and one-month drift for each event from ``get_filing_days``.

    Dates are grouped into buckets as long as the event window, which turns the range join into an
    equi-join of each filing with at most two buckets.
    """
    start = date_sub("filed", REACTION_DAYS)
    end = date_add("filed", DRIFT_DAYS)
    bucketed_events = events.withColumn(
        "span", explode(sequence(_date_bucket(start), _date_bucket(end)))
    )
    offset = datediff("date", "filed")

    def offset_in_range(low: int, high: int) -> Column:
        return when(offset.between(low, high), offset)

    close_before = col("close_before")
    close_after = col("close_after")
    return (
        closes.withColumn("span", _date_bucket(col("date")))
        .join(hint_sort_merge_join(bucketed_events), ["symbol", "span"])
        .filter(col("date").between(start, end))
        .groupBy(*events.columns)
        .agg(
            max_by("close", offset_in_range(-REACTION_DAYS, -1)).alias("close_before"),
            min_by("close", offset_in_range(1, REACTION_DAYS)).alias("close_after"),
            max_by("close", offset_in_range(1, DRIFT_DAYS)).alias("close_later"),
        )
        .dropna()
        .select(
            *events.columns,
            close_before,
            close_after,
            percent_return(close_after, close_before).alias("reaction_pct"),
            percent_return(col("close_later"), close_after).alias("drift_pct"),
        )
    )


def _date_bucket(date: Column) -> Column:
    return floor(unix_date(date) / (REACTION_DAYS + 1 + DRIFT_DAYS))
