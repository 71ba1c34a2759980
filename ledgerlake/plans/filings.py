"""Individual steps of the per-filer financial statement pipeline, based on filings only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlake.execution import materialize, run_concurrently
from ledgerlake.functions.accounting import SOURCE_DERIVED_FY, SOURCE_DERIVED_Q4
from ledgerlake.functions.periods import year_month
from ledgerlake.operators.currency import in_dollars, monthly_rates
from ledgerlake.operators.filings import (
    LINE_COLUMNS,
    build_filed_lines,
    map_facts_to_items,
)
from ledgerlake.operators.fiscal_periods import (
    align_periods,
    derive_missing_periods,
    convert_ytd_to_quarters,
)
from ledgerlake.operators.metrics import (
    RETURN_RATIOS,
    SOLVENCY_RATIOS,
    SUBTOTALS,
    compute_metric_lines,
    aggregate_period_totals,
    with_prior_balances,
)
from ledgerlake.operators.sourcing import sift_facts
from ledgerlake.operators.statements import number_lines
from ledgerlake.plans.ingest import quarantine_bad_responses
from ledgerlake.sinks.filers import FETCH_TYPES, replace_unless_older, with_fetch
from ledgerlake.sinks.layout import BY_FILER
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sizing import sized_report
from ledgerlake.sources.filing_documents import document_facts, latest_documents
from ledgerlake.sources.raw_tables import RawTables


def load_filed_lines(
    raw_tables: RawTables, by_filer: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Load all filed lines, optionally partitioned by filer and with the ``carry`` fact columns."""
    concept_map_df = raw_tables["concept_map"]
    facts_df = map_facts_to_items(raw_tables["filing_facts"], concept_map_df)
    return build_filed_lines(facts_df, concept_map_df, by_filer=by_filer, carry=carry)


def load_filtered_facts(raw_tables: RawTables) -> DataFrame:
    """Scan the filing facts once, filter them with ``sift_facts`` and materialize the result."""
    items_df = raw_tables["concept_map"].select("concept", "item")
    return materialize(
        sift_facts(raw_tables["filing_facts"].join(items_df, "concept", "left"))
    )


def load_quarterly_lines(raw_tables: RawTables) -> DataFrame:
    """Load filed lines partitioned by filer, with flow values converted to discrete quarters."""
    return convert_ytd_to_quarters(load_filed_lines(raw_tables, by_filer=True), "cik")


def load_usd_lines(raw_tables: RawTables) -> DataFrame:
    """Load all filed lines with their values converted to USD."""
    return in_dollars(
        load_filed_lines(raw_tables),
        monthly_rates(raw_tables["fx_observations"]),
        raw_tables["metric_tree"],
    )


def filing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the authoritative filed value for each filer, line item and fiscal period."""
    lines_df = load_filed_lines(RawTables(spark, data_dir))
    return lines_df.select("cik", *LINE_COLUMNS, "filed_date", "fact_id")


def discrete_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert year-to-date flow values to discrete quarterly values."""
    return load_quarterly_lines(RawTables(spark, data_dir)).select("cik", *LINE_COLUMNS)


def period_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel semiannual filers' periods, and give other filers both Q4 and FY balance sheets."""
    aligned_df = align_periods(load_quarterly_lines(RawTables(spark, data_dir)), "cik")
    return aligned_df.select("cik", *LINE_COLUMNS, "half_yearly")


def derived_q4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing fourth quarters from the full year and the other three quarters."""
    return _load_derived_lines(RawTables(spark, data_dir), SOURCE_DERIVED_Q4)


def derived_fy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing full years from their four quarters."""
    return _load_derived_lines(RawTables(spark, data_dir), SOURCE_DERIVED_FY)


def statement_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit, EBIT, EBITDA and margins for every filer and period."""
    totals_df = aggregate_period_totals(
        load_quarterly_lines(RawTables(spark, data_dir)), "cik"
    )
    return compute_metric_lines(totals_df, "cik", SUBTOTALS).drop("filing_type")


def return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and turnover ratios using the average of current and prior-year balances."""
    lines_df = load_quarterly_lines(RawTables(spark, data_dir))
    totals_df = with_prior_balances(aggregate_period_totals(lines_df, "cik"), "cik")
    return compute_metric_lines(totals_df, "cik", RETURN_RATIOS).drop("filing_type")


def solvency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity, leverage and interest coverage ratios for every filer and period."""
    totals_df = aggregate_period_totals(
        load_quarterly_lines(RawTables(spark, data_dir)), "cik"
    )
    return compute_metric_lines(totals_df, "cik", SOLVENCY_RATIOS).drop("filing_type")


def fx_rate_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store monthly exchange rates from daily, monthly or quarterly observations."""
    rates_df = monthly_rates(RawTables(spark, data_dir)["fx_observations"]).select(
        "currency_code",
        year_month(col("month")).alias("year_month"),
        "rate_to_usd",
        "frequency",
    )
    return Warehouse(spark, output).store("fx_rate_load", rates_df)


def usd_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert filed values to USD at their month's rate, leaving shares and ratios unchanged."""
    usd_lines_df = load_usd_lines(RawTables(spark, data_dir))
    return usd_lines_df.select(
        "cik", *LINE_COLUMNS, "forex_rate_vs_usd", "rate_missing", "value"
    )


@sized_report
def statement_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each filer's statement lines, ordered by item and period."""
    lines_df = load_filed_lines(RawTables(spark, data_dir), by_filer=True)
    return number_lines(lines_df.withColumn("sort_order_metric", lit(0)), "cik").select(
        "cik",
        "item",
        "header",
        "statement_type",
        "statement_sort_order",
        "sort_order_item",
        "sort_key",
        "extracted_order",
    )


def filer_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload filers from their latest documents, overwriting all stored lines for those filers only.

    If the table does not exist, it is first built from the filing facts. A filer is left unchanged
    if its documents produce no lines or its stored lines come from a newer document.
    """
    raw_tables = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    table = warehouse.table("filer_lines", layout=BY_FILER)

    def select_output_columns(lines_df: DataFrame, origin: str) -> DataFrame:
        return lines_df.select(
            "cik", *LINE_COLUMNS, "filed_date", lit(origin).alias("origin")
        )

    def create_table_if_missing() -> None:
        if not table.exists():
            table.replace(
                with_fetch(
                    select_output_columns(
                        load_filed_lines(raw_tables, by_filer=True), "stored"
                    )
                )
            )

    def reload_filers() -> DataFrame:
        documents_df = quarantine_bad_responses(
            latest_documents(raw_tables["filing_docs"]), warehouse, "filing_docs"
        )
        facts_df = document_facts(documents_df, raw_tables["concept_map"]).dropna(
            subset=["end_date", "filed"]
        )
        lines_df = build_filed_lines(
            facts_df, raw_tables["concept_map"], position=["unit_no", "fact_no"]
        )
        return materialize(
            with_fetch(select_output_columns(lines_df, "document"), documents_df)
        )

    reloaded_df, _ = run_concurrently(spark, reload_filers, create_table_if_missing)
    replace_unless_older(table, reloaded_df)
    return table.read().drop(*FETCH_TYPES)


def _load_derived_lines(raw_tables: RawTables, filing_type: str) -> DataFrame:
    all_periods_df = derive_missing_periods(load_quarterly_lines(raw_tables), "cik")
    return all_periods_df.filter(col("filing_type") == filing_type).select(
        "cik", *LINE_COLUMNS
    )
