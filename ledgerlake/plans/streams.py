"""Streaming jobs. Each processes all available input and returns a snapshot of its output table.

Rerunning a job with the same ``output`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.companies import build_company_directory
from ledgerlake.operators.screener import extract_metric_values, with_field_names
from ledgerlake.sinks.layout import (
    BY_SYMBOL,
    BY_SYMBOL_AND_DATE,
    BY_SYMBOL_AND_MONTH,
    Layout,
)
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sizing import configure_state_store, sized_job
from ledgerlake.sources.raw_tables import RawTables
from ledgerlake.streaming.changes import detect_price_changes
from ledgerlake.streaming.feeds import StreamSourceConfig, StreamContext
from ledgerlake.streaming.filings import merge_best_facts, update_weekly_activity
from ledgerlake.streaming.pages import merge_screener_cells, replace_ratios, read_ratios
from ledgerlake.streaming.prices import (
    union_filings_and_bars,
    merge_bars,
    update_alerts,
    update_matches,
    update_monthly_summaries,
)

DEFAULT_DELIVERY = StreamSourceConfig()


def stream_price_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Upsert a stream of price bars and their revisions into the daily price table."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_prices", delivery
    )
    stream = ctx.read("price_bars")
    bars_table = ctx.table("bars", BY_SYMBOL_AND_DATE)
    return ctx.drain(
        stream, lambda batch: merge_bars(batch, bars_table), bars_table
    ).drop("fetched_at")


def stream_price_change_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Build a change feed of new daily bars and corrections, with no limit on lateness.

    Files are processed in modification time order, which must match delivery order.
    """
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_changes", delivery
    )
    with configure_state_store(spark, ctx.size("price_bars")):
        return ctx.append(detect_price_changes(ctx.read("price_bars")), "price_changes")


def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Incrementally update monthly price summaries, retracting bars superseded by revisions."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_months", delivery
    )
    stream = ctx.read("price_bars")
    companies = build_company_directory(ctx.raw["companies"])
    bars_table = ctx.table("bars", BY_SYMBOL_AND_DATE)
    monthly_table = ctx.table("summaries", BY_SYMBOL_AND_MONTH)
    return ctx.drain(
        stream,
        lambda batch: update_monthly_summaries(
            batch, companies, bars_table, monthly_table
        ),
        monthly_table,
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Flag price moves that are outliers for the trailing year, revising alerts for late bars."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_alerts", delivery
    )
    stream = ctx.read("price_bars")
    bars_table = ctx.table("bars", BY_SYMBOL_AND_DATE)
    first_days_table = ctx.table("first_days", BY_SYMBOL)
    alerts_table = ctx.table("moves", BY_SYMBOL_AND_DATE)
    return ctx.drain(
        stream,
        lambda batch: update_alerts(batch, bars_table, first_days_table, alerts_table),
        alerts_table,
    )


@sized_job
def stream_best_facts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Maintain the best fact per filer, item and period end as filings arrive."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_facts", delivery
    )
    facts = ctx.read("filing_facts")
    concept_map = ctx.raw["concept_map"]
    best_facts_table = ctx.table("best", Layout("cik", "end_date"))
    return ctx.drain(
        facts,
        lambda batch: merge_best_facts(batch, concept_map, best_facts_table),
        best_facts_table,
    )


def stream_filing_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Track weekly counts of filings, filers, facts and mapped facts in the filing stream."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_activity", delivery
    )
    facts = ctx.read("filing_facts")
    concept_map = ctx.raw["concept_map"]
    seen_facts_table = ctx.table("seen_facts", Layout("cik", "week_start"))
    weekly_table = ctx.table("weeks")
    return ctx.drain(
        facts,
        lambda batch: update_weekly_activity(
            batch, concept_map, seen_facts_table, weekly_table
        ),
        weekly_table,
    )


def stream_filing_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Join the filing and price streams to track trading in the days after each filing."""
    raw = RawTables(spark, data_dir)
    ctx = StreamContext(raw, Warehouse(spark, output), "live_filing_prices", delivery)
    companies = build_company_directory(raw["companies"])
    combined_stream = union_filings_and_bars(
        ctx.read("filing_facts"), ctx.read("price_bars")
    )
    daily_table, matches_table = (
        ctx.table(name, BY_SYMBOL_AND_DATE) for name in ("days", "matches")
    )
    return ctx.drain(
        combined_stream,
        lambda batch: update_matches(batch, companies, daily_table, matches_table),
        matches_table,
    )


def stream_screener_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Upsert batches from successive runs into the long-format screener table."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_screener", delivery
    )
    batches = ctx.read("screener_batches")
    cells_table = ctx.table("cells", BY_SYMBOL)
    quarantine = ctx.quarantine()
    latest_cells = ctx.drain(
        batches,
        lambda batch: merge_screener_cells(batch, cells_table, quarantine),
        cells_table,
    )
    return extract_metric_values(
        with_field_names(latest_cells, ctx.raw["screener_fields"])
    )


def stream_ratio_replace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: StreamSourceConfig = DEFAULT_DELIVERY,
) -> DataFrame:
    """Replace a company's stored ratios whenever a newer ratio page arrives."""
    ctx = StreamContext(
        RawTables(spark, data_dir), Warehouse(spark, output), "live_ratios", delivery
    )
    stream = ctx.read("company_pages")
    companies = build_company_directory(ctx.raw["companies"])
    pages_table = ctx.table("pages", BY_SYMBOL)
    quarantine = ctx.quarantine()
    latest_pages = ctx.drain(
        stream,
        lambda batch: replace_ratios(batch, companies, pages_table, quarantine),
        pages_table,
    )
    return read_ratios(latest_pages)
