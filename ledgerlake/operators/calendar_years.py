"""Convert annual flows from fiscal years to calendar years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    date_sub,
    dayofyear,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    sequence,
)

from ledgerlake.functions.accounting import is_flow_statement


def prorate_to_calendar_years(lines: DataFrame, entity_col: str) -> DataFrame:
    """Prorate full-year flow lines by day and sum them per calendar year.

    Overlapping days are assigned to the line that ends last. Each line is truncated before the
    earliest start of the lines that end after it, which avoids exploding to one row per day.
    """
    keys = [entity_col, "item", "original_currency"]
    start = col("start_date")
    end = col("period_date")
    is_amount = isnotnull("original_value") & ~col("calc_role").eqNullSafe("shares")
    is_yearly_flow = is_flow_statement(col("statement_type")) & (
        col("fiscal_period") == "FY"
    )
    later_window = (
        Window.partitionBy(*keys)
        .orderBy(end.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    year = col("calendar_year")
    effective_end = col("last_own_day")
    year_start, year_end = (
        make_date(year, lit(m), lit(d)) for m, d in ((1, 1), (12, 31))
    )
    days = date_diff(least(effective_end, year_end), greatest(start, year_start)) + 1
    proration_factor = days / (date_diff(end, start) + 1)
    return (
        lines.filter(is_yearly_flow & is_amount & (start <= end))
        .withColumn(
            "last_own_day", least(end, date_sub(F.min(start).over(later_window), 1))
        )
        .filter(start <= effective_end)
        .withColumn(
            "calendar_year", explode(sequence(F.year(start), F.year(effective_end)))
        )
        .groupBy(*keys, year)
        .agg(
            F.sum(col("original_value") * proration_factor).alias("value"),
            F.sum(days).cast("int").alias("days_covered"),
        )
        .withColumn("is_complete", col("days_covered") == dayofyear(year_end))
    )
