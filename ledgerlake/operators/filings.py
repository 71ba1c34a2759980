"""Select one filed figure per filer, chart item and fiscal period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, upper

from ledgerlake.functions.accounting import is_accepted_form, is_amendment
from ledgerlake.functions.numbers import finite_or_null
from ledgerlake.functions.periods import period_header
from ledgerlake.operators.selection import first_per_key

# Columns common to all statement lines, excluding the filer or company key.
LINE_COLUMNS = (
    "item",
    "header",
    "statement_type",
    "sort_order_item",
    "fiscal_year",
    "fiscal_period",
    "period_date",
    "original_value",
    "original_currency",
    "filing_type",
)


def get_chart_items(concept_map: DataFrame) -> DataFrame:
    """Return each chart-of-accounts item with the statement, order and role of its first entry."""
    return first_per_key(concept_map.drop("concept"), ["item"], ["entry_no"])


def concepts_with_role(concept_map: DataFrame, role: str) -> DataFrame:
    """Return the concept map entries whose item has ``role``."""
    items = get_chart_items(concept_map).filter(col("calc_role") == role)
    return concept_map.join(items, "item", "left_semi")


def filter_accepted_facts(facts: DataFrame) -> DataFrame:
    """Keep facts from periodic reports, replacing NaN and infinite values with null."""
    return facts.filter(is_accepted_form(col("form"))).withColumn(
        "val", finite_or_null(col("val"))
    )


def map_facts_to_items(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Join accepted facts to their chart ``item``, dropping unmapped concepts."""
    return filter_accepted_facts(facts).join(
        concept_map.select("concept", "item"), "concept"
    )


def best_facts(
    facts: DataFrame, position: Sequence[str] = ("fact_id",), apart: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate facts by filer, item and period end, preferring amendments, then earliest filed.

    ``position`` lists the columns that define arrival order, which breaks ties. ``apart`` lists
    extra columns to include in the deduplication key.
    """
    order_by = [is_amendment(col("form")).desc(), "filed", *position]
    return first_per_key(facts, ["cik", "item", "end_date", *apart], order_by)


def build_filed_lines(
    facts: DataFrame,
    concept_map: DataFrame,
    position: Sequence[str] = ("fact_id",),
    by_filer: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one statement line per filer, item and fiscal period from mapped facts.

    A filing labels its comparative figures with its own fiscal period, so each period keeps the
    earliest filed of its deduplicated facts and, within that filing, the latest period end.

    Only ``best_facts`` processes the full input; it leaves at most one row per filer, item and date.
    With ``by_filer`` these are partitioned by filer, so later per-filer steps need no shuffle.
    The ``position`` and ``carry`` columns are passed through from the source fact.
    """
    candidates = best_facts(facts, position).dropna(subset=["fy", "fp"])
    candidates = (
        candidates.repartition("cik")
        if by_filer
        else candidates.repartition("cik", "item", "fy")
    )
    selected = first_per_key(
        candidates, ["cik", "item", "fy", "fp"], ["filed", desc("end_date")]
    )
    return selected.select(
        "cik",
        "item",
        period_header(col("fp"), col("fy")).alias("header"),
        col("fy").alias("fiscal_year"),
        col("fp").alias("fiscal_period"),
        col("end_date").alias("period_date"),
        col("val").alias("original_value"),
        upper("unit_code").alias("original_currency"),
        col("form").alias("filing_type"),
        col("filed").alias("filed_date"),
        *position,
        *carry,
    ).join(get_chart_items(concept_map).drop("entry_no"), "item")
