"""Subtotals and financial ratios, computed from the calculation roles of chart items.

Synonymous items share a role, so every formula is defined over role totals. One aggregation
computes all totals for a period, and one projection produces any number of metric lines. There are
no joins, so input that is partitioned by entity is scanned once and not shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerlake.functions.accounting import (
    BALANCE_SHEET,
    CASH_FLOW_STATEMENT,
    INCOME_STATEMENT,
    SOURCE_DERIVED_RATIO,
    UNIT_SHARES,
    SOURCE_DERIVED_SUBTOTAL,
)
from ledgerlake.functions.numbers import round_half_even
from ledgerlake.operators.vocabulary import PLACEMENT_SCHEMA, Placement

GROSS_PROFIT = "Gross Profit"
METRIC_PLACES = 4

# Fractional amounts are summed as decimals so that offsetting values give exactly 0. Whole numbers
# and values that overflow this type are summed as doubles.
AMOUNT_TYPE = "decimal(36,12)"

INCOME_ROLES = (
    "revenue",
    "cogs",
    "operating_income",
    "interest",
    "depreciation",
    "net_income",
)
AVERAGED_ROLES = ("assets", "equity", "receivables")
BALANCE_ROLES = (
    *AVERAGED_ROLES,
    "current_assets",
    "current_liabilities",
    "inventory",
    "cash",
    "debt",
)

# Line fields other than entity and header, grouped by their source when building a metric line.
METRIC_FIELDS = ("item", "filing_type", "original_value")
PLACEMENT_FIELDS = ("statement_type", "sort_order_item", "calc_role")
TEMPLATE_FIELDS = ("fiscal_year", "fiscal_period", "period_date", "original_currency")


@dataclass(frozen=True)
class Formula:
    """A metric defined in SQL over the output of ``aggregate_period_totals``.

    A null operand or a zero denominator produces no line.
    """

    item: str
    numerator: str
    denominator: str = "1"
    condition: str = "true"
    filing_type: str = SOURCE_DERIVED_RATIO
    is_rounded: bool = True


def _subtotal_formula(item: str, numerator: str, denominator: str = "1") -> Formula:
    return Formula(
        item, numerator, denominator, "has_income_statement", SOURCE_DERIVED_SUBTOTAL
    )


def _exact_sum_sql(left: str, right: str) -> str:
    decimal_sum = (
        f"try_cast({left} as {AMOUNT_TYPE}) + try_cast({right} as {AMOUNT_TYPE})"
    )
    are_integers = f"{left} = rint({left}) and {right} = rint({right})"
    return (
        f"coalesce(if({are_integers}, null, double({decimal_sum})), {left} + {right})"
    )


def _average_balance_ratio(item: str, flow_role: str, balance_role: str) -> Formula:
    average = (
        _exact_sum_sql(balance_role, f"coalesce(prior_{balance_role}, {balance_role})")
        + " / 2"
    )
    return Formula(item, f"nullif({flow_role}, 0)", average, "has_balance_sheet")


SUBTOTALS = (
    Formula(
        GROSS_PROFIT,
        _exact_sum_sql("revenue", "-cogs"),
        condition="has_income_statement and not has_gross_profit",
        filing_type=SOURCE_DERIVED_SUBTOTAL,
        is_rounded=False,
    ),
    _subtotal_formula("EBIT", "operating_income"),
    _subtotal_formula(
        "EBITDA",
        _exact_sum_sql(
            "operating_income", "coalesce(nullif(added_back, 0), depreciation)"
        ),
    ),
    _subtotal_formula("Operating Margin", "operating_income", "revenue"),
    _subtotal_formula(
        "Gross Margin",
        f"coalesce(gross_profit, {_exact_sum_sql('revenue', '-cogs')})",
        "revenue",
    ),
)

RETURN_RATIOS = (
    _average_balance_ratio("Return on Assets (ROA)", "net_income", "assets"),
    _average_balance_ratio("Return on Equity (ROE)", "net_income", "equity"),
    _average_balance_ratio("Asset Turnover", "revenue", "assets"),
    _average_balance_ratio("Accounts Receivable Turnover", "revenue", "receivables"),
)

SOLVENCY_RATIOS = (
    Formula("Interest Coverage Ratio", "nullif(operating_income, 0)", "interest"),
    Formula("Current Ratio", "nullif(current_assets, 0)", "current_liabilities"),
    Formula(
        "Quick Ratio",
        "nullif(current_assets, 0) - nullif(inventory, 0)",
        "current_liabilities",
    ),
    Formula("Cash Ratio", "nullif(cash, 0)", "current_liabilities"),
    Formula("Debt to Equity Ratio", "nullif(debt, 0)", "equity"),
    Formula("Debt to Assets Ratio", "nullif(debt, 0)", "assets"),
)

RATIOS = RETURN_RATIOS + SOLVENCY_RATIOS
CALCULATED_ITEMS = tuple(formula.item for formula in SUBTOTALS + RATIOS)


def template_line() -> Column:
    """Aggregate a period to its first reported monetary line, used for its date and currency."""
    line = struct("sort_order_item", "item", *TEMPLATE_FIELDS)
    is_eligible = (col("original_currency") != UNIT_SHARES) & (
        col("filing_type") != SOURCE_DERIVED_SUBTOTAL
    )
    return F.min(when(is_eligible, line))


def aggregate_period_totals(lines: DataFrame, entity_col: str) -> DataFrame:
    """Aggregate by entity and header into ``lines``, ``template`` and role totals (0 if absent)."""
    line = struct(*METRIC_FIELDS, *PLACEMENT_FIELDS, *TEMPLATE_FIELDS)
    return (
        lines.groupBy(entity_col, "header")
        .agg(
            collect_list(line).alias("lines"),
            template_line().alias("template"),
            expr(
                f"bool_or(statement_type = '{INCOME_STATEMENT}') as has_income_statement"
            ),
            expr(f"bool_or(statement_type = '{BALANCE_SHEET}') as has_balance_sheet"),
            expr(f"bool_or(item = '{GROSS_PROFIT}') as has_gross_profit"),
            expr(
                f"sum(original_value) filter (where item = '{GROSS_PROFIT}') as gross_profit"
            ),
            sort_array(collect_list(_role_amount())).alias("amounts"),
            collect_set(_dated_balance()).alias("balances"),
        )
        .selectExpr(
            "* except (amounts)",
            _role_total_sql(CASH_FLOW_STATEMENT, "depreciation", "added_back"),
            *[_role_total_sql(INCOME_STATEMENT, role, role) for role in INCOME_ROLES],
            *[_role_total_sql(BALANCE_SHEET, role, role) for role in BALANCE_ROLES],
        )
    )


def with_prior_balances(totals: DataFrame, entity_col: str) -> DataFrame:
    """Add ``prior_<role>``: the balance dated exactly one year earlier, or null if there is none.

    Each period is exploded into balance rows keyed by their dates and a lookup row keyed by its
    prior-year date. Balances are deduplicated by item and date, keeping the header that sorts last.
    """
    lookup_entry = "struct(add_months(template.period_date, -12) as date, null as item, null as amount)"
    entries = f"posexplode(concat(array({lookup_entry}), balances)) as (place, entry)"
    is_balance = col("place") > 0
    date_window = Window.partitionBy(entity_col, "entry.date")
    item_window = Window.partitionBy(entity_col, "entry.date", "entry.item").orderBy(
        desc("header")
    )
    balance_amounts = sort_array(collect_list("amount").over(date_window))
    prior_totals = [
        _role_total_sql(BALANCE_SHEET, role, f"prior_{role}") for role in AVERAGED_ROLES
    ]
    return (
        totals.selectExpr("* except (balances)", entries)
        .withColumn("lines", when(~is_balance, col("lines")))
        .withColumn(
            "amount", when(row_number().over(item_window) == 1, col("entry.amount"))
        )
        .withColumn(
            "amounts", when(bool_or(is_balance).over(date_window), balance_amounts)
        )
        .filter(~is_balance)
        .selectExpr("* except (place, entry, amount, amounts)", *prior_totals)
    )


def compute_metric_lines(
    totals: DataFrame, entity_col: str, formulas: Sequence[Formula]
) -> DataFrame:
    """Return one line per applicable formula for each row of ``totals`` that has a template."""
    return totals.select(
        entity_col, "header", "template", inline(_evaluate_formulas(formulas))
    ).select(
        entity_col,
        "header",
        "item",
        "original_value",
        "template.period_date",
        "template.original_currency",
        "filing_type",
    )


def combine_lines_and_metrics(
    totals: DataFrame,
    entity_col: str,
    formulas: Sequence[Formula],
    get_placement: Callable[[str], Placement],
) -> DataFrame:
    """Return the source lines of ``totals`` plus metric lines positioned by ``get_placement``."""
    items = [formula.item for formula in formulas]
    placement_type = f"struct<{PLACEMENT_SCHEMA}>"
    placements = array(
        *(struct(*map(lit, get_placement(item))).cast(placement_type) for item in items)
    )
    placement_by_item = map_from_arrays(lit(items), placements)

    def to_line(metric: Column) -> Column:
        sources = {
            METRIC_FIELDS: metric,
            PLACEMENT_FIELDS: placement_by_item[metric["item"]],
            TEMPLATE_FIELDS: col("template"),
        }
        return struct(
            *(
                sources[fields][field].alias(field)
                for fields in sources
                for field in fields
            )
        )

    metric_lines = transform(_evaluate_formulas(formulas), to_line)
    return totals.select(entity_col, "header", inline(concat("lines", metric_lines)))


def _evaluate_formulas(formulas: Sequence[Formula]) -> Column:
    """Return the ``METRIC_FIELDS`` of each non-null metric for an ``aggregate_period_totals`` row."""
    metric_structs = ", ".join(f"""struct(
            '{formula.item}' as item,
            '{formula.filing_type}' as filing_type,
            {formula.is_rounded} as is_rounded,
            if(template is not null and {formula.condition},
                try_divide(double({formula.numerator}), double({formula.denominator})),
                null) as exact)""" for formula in formulas)

    def apply_rounding(metric: Column) -> Column:
        rounded = when(metric.is_rounded, round_half_even(metric.exact, METRIC_PLACES))
        value = rounded.otherwise(metric.exact).alias("original_value")
        return struct(
            metric["item"].alias("item"), metric.filing_type.alias("filing_type"), value
        )

    return transform(
        expr(f"filter(array({metric_structs}), term -> term.exact is not null)"),
        apply_rounding,
    )


def _role_amount() -> Column:
    """Return a line's contribution to its role total, or null if it has no role or no value."""
    has_role_and_value = isnotnull("calc_role") & isnotnull("original_value")
    return when(
        has_role_and_value, struct("calc_role", "statement_type", "original_value")
    )


def _dated_balance() -> Column:
    """Return a balance sheet line's date, with its item and amount if its role is averaged."""
    is_averaged = col("calc_role").isin(*AVERAGED_ROLES)
    balance = struct(
        col("period_date").alias("date"),
        when(is_averaged, col("item")).alias("item"),
        when(is_averaged, _role_amount()).alias("amount"),
    )
    return when(
        (col("statement_type") == BALANCE_SHEET) & isnotnull("period_date"), balance
    )


def _role_total_sql(statement: str, role: str, output_col: str) -> str:
    predicate = f"line.calc_role = '{role}' and line.statement_type = '{statement}'"
    merge_expr = (
        f"if({predicate}, {_exact_sum_sql('total', 'line.original_value')}, total)"
    )
    return f"aggregate(amounts, 0d, (total, line) -> {merge_expr}) as {output_col}"
