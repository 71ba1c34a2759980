"""Fiscal period transformations: YTD conversion, period alignment and missing period derivation.

``entity_col`` is the column that identifies a line's filer or company. Every step is a window or a
generator within one entity, so the input is scanned once and needs no additional shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from ledgerlake.functions.accounting import (
    BALANCE_SHEET,
    SOURCE_DERIVED_FY_BALANCE,
    SOURCE_DERIVED_Q4_BALANCE,
    SOURCE_DERIVED_FY,
    SOURCE_DERIVED_Q4,
    UNIT_SHARES,
    is_flow_statement,
)
from ledgerlake.functions.periods import (
    QUARTERS,
    calendar_period_end,
    period_header,
    quarter_index,
)


def convert_ytd_to_quarters(
    lines: DataFrame, entity_col: str, is_cumulative: Column | bool = True
) -> DataFrame:
    """Convert year-to-date Q2 and Q3 flow values to single-quarter values.

    A value is left unchanged if its preceding quarter is missing or ``is_cumulative`` is false.
    Flow lines with a null value are dropped.
    """
    period = col("fiscal_period")
    value = col("original_value")
    is_flow = is_flow_statement(col("statement_type"))
    q1, q2 = _values_in_year(entity_col, "Q1", "Q2")
    previous_ytd = when(period == "Q2", q1).when(period == "Q3", q2)
    return lines.filter(~is_flow | value.isNotNull()).withColumn(
        "original_value",
        value - coalesce(when(is_flow & is_cumulative, previous_ytd), lit(0.0)),
    )


def align_periods(lines: DataFrame, entity_col: str) -> DataFrame:
    """Relabel the periods of half-yearly entities and fill in year-end balances for the others.

    An entity is ``half_yearly`` if its flow lines have Q2 and Q4 but never Q1 or Q3; its Q2 and Q4
    headers become H1 and FY. For the others, a Q4 balance is copied to a missing FY and vice
    versa. An existing line with the target header always takes precedence.
    """
    period = col("fiscal_period")
    statement = col("statement_type")
    entity_window = Window.partitionBy(entity_col)
    year_window = _item_year_window(entity_col)
    flow_period = when(is_flow_statement(statement), period)

    def has_flow_period(*periods: str) -> Column:
        return count_if(flow_period.isin(*periods)).over(entity_window) > 0

    def label_if_missing(label: str) -> Column:
        return when(~bool_or(period == label).over(year_window), label)

    is_half_yearly = col("half_yearly")
    label = col("label")
    fy_label = label_if_missing("FY")
    aligned_label = (
        when(is_half_yearly & (period == "Q2"), label_if_missing("H1"))
        .when(is_half_yearly & (period == "Q4"), fy_label)
        .otherwise(period)
    )
    copy_label = when(
        ~is_half_yearly & (statement == BALANCE_SHEET),
        when(period == "Q4", fy_label).when(period == "FY", label_if_missing("Q4")),
    )
    is_copy = ~is_half_yearly & (label != period)
    copy_type = when(label == "FY", SOURCE_DERIVED_FY_BALANCE).otherwise(
        SOURCE_DERIVED_Q4_BALANCE
    )
    return (
        lines.withColumn(
            "half_yearly",
            has_flow_period("Q2")
            & has_flow_period("Q4")
            & ~has_flow_period("Q1", "Q3"),
        )
        .withColumn("labels", array(aligned_label, copy_label))
        .withColumn("label", explode("labels"))
        .filter(label.isNotNull())
        .withColumns(
            {
                "header": period_header(label, col("fiscal_year")),
                "fiscal_period": when(is_copy, label).otherwise(period),
                "filing_type": when(is_copy, copy_type).otherwise(col("filing_type")),
            }
        )
        .drop("labels", "label")
    )


def derive_missing_periods(lines: DataFrame, entity_col: str) -> DataFrame:
    """Derive a flow item's missing Q4 or FY value when the other four periods are present.

    A derived Q4 is based on the FY line and dated 31 December; a derived FY is based on the Q4
    line. Their ``filing_type`` is ``SOURCE_DERIVED_Q4`` or ``SOURCE_DERIVED_FY``.
    """
    period = col("fiscal_period")
    year = col("fiscal_year")
    q1, q2, q3, q4, full_year = _values_in_year(entity_col, *QUARTERS, "FY")
    derived_value = when((period == "FY") & q4.isNull(), full_year - q1 - q2 - q3).when(
        (period == "Q4") & full_year.isNull(), q1 + q2 + q3 + q4
    )
    is_new = col("is_new")
    is_derived_q4 = is_new & (period == "FY")
    is_derived_fy = is_new & (period == "Q4")
    label = when(is_derived_q4, "Q4").when(is_derived_fy, "FY").otherwise(period)
    year_end = calendar_period_end(lit("Q4"), year)
    filing_type = when(is_derived_q4, SOURCE_DERIVED_Q4).when(
        is_derived_fy, SOURCE_DERIVED_FY
    )
    return (
        lines.withColumn(
            "missing", when(is_flow_statement(col("statement_type")), derived_value)
        )
        .withColumn("is_new", explode(lit([False, True])))
        .filter(~is_new | isnotnull("missing"))
        .withColumns(
            {
                "header": when(is_new, period_header(label, year)).otherwise(
                    col("header")
                ),
                "fiscal_period": label,
                "period_date": when(is_derived_q4, year_end).otherwise(
                    col("period_date")
                ),
                "original_value": coalesce(
                    when(is_new, col("missing")), "original_value"
                ),
                "filing_type": filing_type.otherwise(col("filing_type")),
            }
        )
        .drop("missing", "is_new")
    )


def get_monetary_quarters(lines: DataFrame, entity_col: str) -> DataFrame:
    """Return reported and derived quarters of monetary flow items, with a ``quarter`` index."""
    period = col("fiscal_period")
    return (
        derive_missing_periods(
            lines.filter(is_flow_statement(col("statement_type"))), entity_col
        )
        .filter(period.isin(*QUARTERS) & (col("original_currency") != UNIT_SHARES))
        .withColumn("quarter", quarter_index(period, col("fiscal_year")))
    )


def _item_year_window(entity_col: str) -> WindowSpec:
    return Window.partitionBy(entity_col, "item", "fiscal_year")


def _values_in_year(entity_col: str, *periods: str) -> list[Column]:
    """Return the item's value for each of ``periods`` within the same entity and fiscal year."""
    year_window = _item_year_window(entity_col)
    fiscal_period = col("fiscal_period")
    value = col("original_value")
    return [
        F.max(when(fiscal_period == period, value)).over(year_window)
        for period in periods
    ]
