"""Data quality checks for missing, unmapped, restated or inconsistent filing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    upper,
    when,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.accounting import is_amendment
from ledgerlake.functions.numbers import round_half_away
from ledgerlake.functions.periods import QUARTERS, quarter_index, quarter_index_header
from ledgerlake.operators.companies import get_listed_filers
from ledgerlake.operators.filings import filter_accepted_facts
from ledgerlake.operators.metrics import METRIC_PLACES
from ledgerlake.operators.selection import first_per_key

# Two values match if their relative difference is at most 1 / divisor.
SOURCE_TOLERANCE_DIVISOR = 200
BALANCE_TOLERANCE_DIVISOR = 1000

# Absolute tolerance when comparing a computed ratio with a published one.
RATIO_TOLERANCE = 0.01


def find_filing_failures(
    companies: DataFrame, facts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return companies with no filed lines, each with the first applicable ``reason``."""
    cik = when(col("cik_valid"), col("cik_code"))
    ciks_with_facts = facts.select("cik", lit(True).alias("has_facts")).distinct()
    reason = (
        when(isnull("cik_code"), "no_cik")
        .when(~col("cik_valid"), "invalid_cik")
        .when(isnull("has_facts"), "not_found")
        .otherwise("no_usable_facts")
    )
    return (
        companies.withColumn("cik", cik)
        .join(lines.select("cik").distinct(), "cik", "left_anti")
        .join(ciks_with_facts, "cik", "left")
        .select("symbol", "company_name", "cik_code", reason.alias("reason"))
    )


def find_unmapped_facts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return accepted facts whose concept is missing from ``concept_map``."""
    return filter_accepted_facts(facts).join(concept_map, "concept", "left_anti")


def rank_unmapped_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Summarise usage of each unmapped concept, with its rank by filer count as ``priority``.

    Ranking runs over the distinct filer counts, of which there are at most sqrt(2n) for n facts.
    """
    usage = materialize(
        find_unmapped_facts(facts, concept_map)
        .groupBy("taxonomy", "concept", "cik")
        .agg(
            count_distinct("fact_id").alias("facts"),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
        )
        .groupBy("taxonomy", "concept")
        .agg(
            F.sum("facts").alias("facts"),
            count("*").alias("filers"),
            F.min("first_filed").alias("first_filed"),
            F.max("last_filed").alias("last_filed"),
        )
    )
    higher_ranked_count = F.sum("count").over(Window.orderBy(desc("filers"))) - col(
        "count"
    )
    ranks = (
        usage.groupBy("filers")
        .count()
        .select("filers", (higher_ranked_count + 1).alias("priority"))
    )
    return usage.join(ranks, "filers").select(*usage.columns, "priority")


def find_restatements(facts: DataFrame) -> DataFrame:
    """Return mapped facts that changed a previously reported value."""
    key_cols = ["cik", "item", "currency", "start_date", "end_date"]
    reported = facts.filter(isnotnull("val")).withColumn("currency", upper("unit_code"))
    filing_window = Window.partitionBy(*key_cols).orderBy("filed")
    return (
        first_per_key(reported, [*key_cols, "filed"], [desc("fact_id")])
        .withColumns(
            {
                "previous_value": lag("val").over(filing_window),
                "days_after_first": datediff(
                    "filed", F.min("filed").over(filing_window)
                ),
            }
        )
        .filter(col("val") != col("previous_value"))
        .select(
            "fact_id",
            *key_cols,
            "filed",
            row_number().over(filing_window).alias("revision_no"),
            "previous_value",
            col("val").alias("new_value"),
            "days_after_first",
            is_amendment(col("form")).alias("amended"),
        )
    )


def reconcile_sources(
    lines: DataFrame, page_items: DataFrame, companies: DataFrame
) -> DataFrame:
    """Reconcile annual values from filings and pages for companies present in both sources.

    ``page_items`` holds page values whose titles have been resolved to chart items.
    """
    key_cols = ["symbol", "item", "fiscal_year"]
    is_annual = (col("fiscal_period") == "FY") & isnotnull("original_value")
    from_filings = lines.filter(is_annual).join(get_listed_filers(companies), "cik")
    from_pages = first_per_key(
        page_items.filter(is_annual), key_cols, ["page_id", "entry_key", "column_no"]
    )
    combined = from_filings.select(
        *key_cols, col("original_value").alias("filed_value")
    ).unionByName(
        from_pages.select(*key_cols, col("original_value").alias("page_value")),
        allowMissingColumns=True,
    )
    filed_value = col("filed_value")
    page_value = col("page_value")
    symbol_window = Window.partitionBy("symbol")
    status = (
        when(page_value.isNull(), "filing_only")
        .when(filed_value.isNull(), "page_only")
        .when(
            F.abs(filed_value - page_value) * SOURCE_TOLERANCE_DIVISOR
            <= F.abs(filed_value),
            "match",
        )
        .otherwise("differs")
    )
    return (
        combined.repartition("symbol")
        .groupBy(*key_cols)
        .agg(
            F.max(filed_value).alias("filed_value"),
            F.max(page_value).alias("page_value"),
        )
        .withColumn(
            "fewest",
            least(
                count(filed_value).over(symbol_window),
                count(page_value).over(symbol_window),
            ),
        )
        .filter(col("fewest") > 0)
        .select(*key_cols, filed_value, page_value, status.alias("status"))
    )


def compare_ratios(
    computed: DataFrame, published: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compare ratios computed from filings with published ratios by symbol, item and date."""
    computed_value = col("original_value")
    published_value = col("value")
    difference = round_half_away(
        computed_value - published_value,
        METRIC_PLACES,
        F.abs(computed_value) + F.abs(published_value),
    )
    join_keys = ["symbol", "item", "period_date"]
    return (
        computed.join(get_listed_filers(companies), "cik")
        .join(published.select(*join_keys, "value"), join_keys)
        .select(
            "symbol",
            "item",
            "header",
            "period_date",
            computed_value.alias("computed_value"),
            published_value.alias("published_value"),
            difference.alias("difference"),
        )
        .withColumn("disagrees", F.abs("difference") > RATIO_TOLERANCE)
    )


def check_balance_identity(role_totals: DataFrame, entity_col: str) -> DataFrame:
    """Check that assets equal liabilities plus equity in each ``role_totals`` row with assets."""
    assets = col("assets")
    imbalance = assets - col("liabilities") - col("equity")
    status = (
        when(imbalance.isNull(), "incomplete")
        .when(F.abs(imbalance) * BALANCE_TOLERANCE_DIVISOR <= F.abs(assets), "balanced")
        .otherwise("unbalanced")
    )
    return role_totals.filter(assets.isNotNull()).select(
        entity_col,
        "header",
        "period_date",
        "currency",
        assets,
        imbalance.alias("gap"),
        status.alias("status"),
    )


def find_quarter_gaps(lines: DataFrame, entity_col: str) -> DataFrame:
    """Find ranges of missing quarters within each item's history, for quarterly reporters."""
    period = col("fiscal_period")
    quarter = col("quarter")
    previous_quarter = col("before")
    item_window = Window.partitionBy(entity_col, "item").orderBy("quarter")
    return (
        lines.filter(period.isin(*QUARTERS, "FY") & isnotnull("original_value"))
        .withColumn("quarter", quarter_index(period, col("fiscal_year")))
        .withColumn("before", lag(quarter).over(item_window))
        .withColumn(
            "quarterly",
            bool_or(period.isin("Q1", "Q3")).over(Window.partitionBy(entity_col)),
        )
        .filter(col("quarterly") & (quarter - previous_quarter > 1))
        .select(
            entity_col,
            "item",
            quarter_index_header(previous_quarter + 1).alias("first_missing"),
            quarter_index_header(quarter - 1).alias("last_missing"),
            (quarter - previous_quarter - 1).cast("int").alias("quarters_missing"),
        )
    )


def compute_data_coverage(
    companies: DataFrame, lines: DataFrame, ratios: DataFrame, closes: DataFrame
) -> DataFrame:
    """Compute each company's row counts and latest dates for filed lines, ratios and closes."""

    def summarise_coverage(
        df: DataFrame, key_col: str, date_col: str, count_col: str, latest_col: str
    ) -> DataFrame:
        return df.groupBy(key_col).agg(
            count("*").alias(count_col), F.max(date_col).alias(latest_col)
        )

    filing_stats = summarise_coverage(
        lines, "cik", "filed_date", "filed_lines", "last_filed"
    )
    ratio_stats = summarise_coverage(
        ratios, "symbol", "period_date", "ratio_values", "last_ratio"
    )
    close_stats = summarise_coverage(closes, "symbol", "date", "closes", "last_close")
    count_cols = ["filed_lines", "ratio_values", "closes"]
    return (
        companies.select("symbol", "sector")
        .join(
            filing_stats.join(get_listed_filers(companies), "cik").drop("cik"),
            "symbol",
            "left",
        )
        .join(ratio_stats, "symbol", "left")
        .join(close_stats, "symbol", "left")
        .fillna(0, count_cols)
        .withColumn("is_complete", least(*count_cols) > 0)
    )


def find_invalid_bars(daily_bars: DataFrame) -> DataFrame:
    """Return daily bars that fail validation, each with the first applicable ``fault``."""
    low, high = col("low"), col("high")
    is_incomplete = isnull(col("open") + high + low + col("close") + col("volume"))
    is_in_range = col("open").between(low, high) & col("close").between(low, high)
    fault = (
        when(is_incomplete, "missing_value")
        .when(
            (least("open", high, low, "close") <= 0) | (col("volume") < 0),
            "not_positive",
        )
        .when(~is_in_range, "outside_range")
    )
    return daily_bars.withColumn("fault", fault).filter(isnotnull("fault"))
