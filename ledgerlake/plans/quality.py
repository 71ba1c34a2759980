"""Data quality reports that guide backfills and maintenance of the chart of accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.execution import materialize
from ledgerlake.operators.currency import (
    in_dollars,
    monthly_rates,
    revalue_at_last_rate,
)
from ledgerlake.operators.filings import map_facts_to_items
from ledgerlake.operators.prices import daily_bars, get_daily_closes
from ledgerlake.operators.quality import (
    check_balance_identity,
    compare_ratios,
    rank_unmapped_concepts,
    compute_data_coverage,
    find_filing_failures,
    find_invalid_bars,
    find_quarter_gaps,
    reconcile_sources,
    find_restatements,
)
from ledgerlake.operators.sourcing import sifted_lines
from ledgerlake.plans.filings import (
    load_filed_lines,
    load_filtered_facts,
    solvency_ratios,
)
from ledgerlake.plans.fundamentals import key_figures
from ledgerlake.plans.ratios import published_ratios
from ledgerlake.plans.statements import vocabulary_of
from ledgerlake.plans.work_list import WorkList
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.company_pages import (
    latest_statement_pages,
    extract_statement_figures,
)
from ledgerlake.sources.raw_tables import RawTables


def cik_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report companies with no usable filing data, along with the failure reason."""
    work_list = WorkList(spark, data_dir)
    facts = load_filtered_facts(work_list.raw)
    return find_filing_failures(
        work_list.companies, facts, sifted_lines(facts, work_list.raw["concept_map"])
    )


def company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage and freshness of filings, ratios and prices for each company."""
    work_list = WorkList(spark, data_dir)
    closes = get_daily_closes(work_list.raw["price_bars"])
    return compute_data_coverage(
        work_list.companies,
        load_filed_lines(work_list.raw),
        published_ratios(work_list),
        closes,
    )


def price_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily bars that are incomplete or inconsistent and should be fetched again."""
    return find_invalid_bars(daily_bars(RawTables(spark, data_dir)["price_bars"]))


def unmapped_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank concepts missing from the concept map by the number of filers that use them."""
    raw = RawTables(spark, data_dir)
    return rank_unmapped_concepts(raw["filing_facts"], raw["concept_map"])


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all restatements, where a later filing changed a previously reported value."""
    raw = RawTables(spark, data_dir)
    return find_restatements(
        map_facts_to_items(raw["filing_facts"], raw["concept_map"])
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile annual figures from filings against the fallback source."""
    work_list = WorkList(spark, data_dir)
    raw = work_list.raw
    figures = extract_statement_figures(latest_statement_pages(raw["company_pages"]))
    resolved_figures = vocabulary_of(raw).resolve(figures, "title")
    page_items = resolved_figures.join(raw["concept_map"], "item", "left_semi")
    return reconcile_sources(load_filed_lines(raw), page_items, work_list.companies)


def published_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check solvency ratios computed from filings against the published ratios."""
    work_list = WorkList(spark, data_dir)
    return compare_ratios(
        solvency_ratios(spark, data_dir),
        published_ratios(work_list),
        work_list.companies,
    )


def balance_identity_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that assets equal liabilities plus equity, and store the unbalanced periods."""
    check_results = materialize(
        check_balance_identity(key_figures(spark, data_dir), "cik")
    )
    exceptions = check_results.filter(col("status") == "unbalanced")
    Warehouse(spark, output).store("balance_exceptions", exceptions)
    return check_results


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing quarters for each quarterly filer and line item."""
    return find_quarter_gaps(
        load_filed_lines(RawTables(spark, data_dir), by_filer=True), "cik"
    )


def missing_rate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue foreign-currency amounts that were treated as USD, using the last known FX rate."""
    raw = RawTables(spark, data_dir)
    rates = monthly_rates(raw["fx_observations"])
    return revalue_at_last_rate(
        in_dollars(load_filed_lines(raw), rates, raw["metric_tree"]), rates
    ).select(
        "cik",
        "item",
        "header",
        "period_date",
        "original_currency",
        "original_value",
        "rate_month",
        "rate_to_usd",
        "months_stale",
        "repaired_value",
    )
