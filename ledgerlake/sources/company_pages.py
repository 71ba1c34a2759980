"""Parsers for the fallback source's statement, ratio and profile pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from ledgerlake.functions.accounting import UNIT_USD
from ledgerlake.functions.json_values import as_date, as_integer, as_string, get_field
from ledgerlake.functions.periods import period_header, quarter_header
from ledgerlake.operators.selection import first_per_key
from ledgerlake.sources.pointer_tables import (
    data_nodes,
    entry_values,
    resolve_pointer,
    resolve_pointers,
    explode_numeric_cells,
    extract_page_tables,
    explode_titled_entries,
)
from ledgerlake.sources.responses import COMPANY_PAGES, READABLE, filter_readable

STATEMENT_KINDS = ("income", "balance", "cashflow")
PROFILE_KIND = "profile"

# Captures the period and year in a column label such as 'Q1 2024 (restated)'.
LABEL_PATTERN = r"([A-Z0-9]+)\s(\d{4})"

# Lowercase titles of ratio entries that cover the trailing twelve months, not a fiscal period.
TRAILING_TITLES = ("ttm", "last 12 months")


def latest_statement_pages(pages: DataFrame) -> DataFrame:
    """Return the latest readable statement page per company, kind and span, plus rejected pages."""
    return _latest_pages(pages, STATEMENT_KINDS, ["symbol", "page_kind", "page_span"])


def latest_statement_sources(pages: DataFrame) -> DataFrame:
    """Return the union of ``latest_statement_pages`` and ``latest_profiles`` in a single scan."""
    span = when(col("page_kind") != PROFILE_KIND, col("page_span"))
    kinds = [*STATEMENT_KINDS, PROFILE_KIND]
    return _latest_pages(
        pages.withColumn("page_span", span), kinds, ["symbol", "page_kind", "page_span"]
    )


def latest_ratio_pages(pages: DataFrame) -> DataFrame:
    """Return the latest readable ratio page per company, plus rejected pages."""
    return _latest_pages(pages, ["ratios"], ["symbol"])


def latest_profiles(pages: DataFrame) -> DataFrame:
    """Return the latest readable profile page per company, plus rejected pages."""
    return _latest_pages(pages, [PROFILE_KIND], ["symbol"])


def extract_statement_figures(pages: DataFrame) -> DataFrame:
    """Extract figures and their fiscal periods from the output of ``latest_statement_pages``."""
    tables = extract_page_tables(filter_readable(pages)).withColumn(
        "periods", transform(_column_labels(), _period)
    )
    entries = explode_titled_entries(tables).filter(~lower("title").contains("ttm"))
    period = col("column.period")
    year = col("column.year")
    return explode_numeric_cells(
        entries, resolve_pointers(resolve_pointer(col("pointer"))), "periods"
    ).select(
        "page_id",
        "symbol",
        "page_kind",
        "page_span",
        "entry_key",
        "column_no",
        "title",
        period_header(period, year).alias("header"),
        period.alias("fiscal_period"),
        year.alias("fiscal_year"),
        col("value").alias("original_value"),
    )


def extract_ratio_figures(pages: DataFrame) -> DataFrame:
    """Extract dated values with calendar-quarter headers from the output of ``latest_ratio_pages``.

    An entry points either to a list of cell pointers or to the start of a contiguous cell range.
    """
    dates = transform(entry_values("datekey"), as_date)
    tables = extract_page_tables(filter_readable(pages)).withColumn("dates", dates)
    entries = explode_titled_entries(tables).filter(
        ~lower("title").isin(*TRAILING_TITLES)
    )
    pointer = col("pointer")
    target = resolve_pointer(pointer)
    contiguous_cells = F.slice("slots", as_integer(pointer) + 1, array_size("dates"))
    cells = coalesce(
        resolve_pointers(target), when(target.isNotNull(), contiguous_cells)
    )
    return explode_numeric_cells(entries, cells, "dates").select(
        "symbol",
        "entry_key",
        "column_no",
        "title",
        col("column").alias("period_date"),
        quarter_header(F.quarter("column"), F.year("column")).alias("header"),
        "value",
        "page_id",
    )


def extract_reporting_currencies(pages: DataFrame) -> DataFrame:
    """Extract each company's currency from the output of ``latest_profiles``, defaulting to USD."""

    def get_listing_currencies(slots: Column) -> Column:
        listings = F.filter(
            slots,
            lambda slot: get_field(slot, "currency").isNotNull()
            & get_field(slot, "symbol").isNotNull(),
        )
        return transform(
            listings,
            lambda slot: as_string(resolve_pointer(get_field(slot, "currency"), slots)),
        )

    is_readable = col("status") == READABLE
    first_currency = get(flatten(transform(data_nodes(), get_listing_currencies)), 0)
    profiles = pages.withColumn(
        "stated", nullif(when(is_readable, first_currency), lit(""))
    )
    return first_per_key(profiles, ["symbol"], [is_readable.desc()]).select(
        "symbol",
        coalesce(upper("stated"), lit(UNIT_USD)).alias("currency"),
        isnull("stated").alias("is_default"),
    )


def _latest_pages(
    pages: DataFrame, kinds: Sequence[str], key: Sequence[str]
) -> DataFrame:
    matching_pages = pages.filter(col("page_kind").isin(*kinds)).withColumn(
        "symbol", lower("symbol")
    )
    return COMPANY_PAGES.latest(matching_pages, key)


def _column_labels() -> Column:
    """Return a statement table's column labels, falling back to its fiscal quarters and years."""

    def format_label_part(value: Column) -> Column:
        return coalesce(as_string(value), as_integer(value, "bigint").cast("string"))

    column_map = resolve_pointer(get_field(get("slots", 0), "column"))
    columns = resolve_pointers(resolve_pointer(get_field(column_map, "columns")))
    explicit_labels = transform(
        columns, lambda column: as_string(get_field(column, "t"))
    )

    years = transform(entry_values("fiscalYear"), format_label_part)
    quarters = transform(entry_values("fiscalQuarter"), format_label_part)
    repeated_quarter = array_repeat(get(quarters, 0), array_size(years))
    quarters = when(array_size(quarters) == 1, repeated_quarter).otherwise(quarters)
    fallback_labels = zip_with(
        quarters, years, lambda quarter, year: concat(quarter, lit(" "), year)
    )
    return when(
        exists(explicit_labels, lambda label: label.isNotNull()), explicit_labels
    ).otherwise(fallback_labels)


def _period(label: Column) -> Column:
    period = regexp_extract(label, LABEL_PATTERN, 1).alias("period")
    year = regexp_extract(label, LABEL_PATTERN, 2).try_cast("int").alias("year")
    return when(label.rlike(LABEL_PATTERN), struct(period, year))
