"""Infer screener field types using a widening-only type lattice.

Each kind of value (number, date or other text) is a bit flag. The kinds of a set of values are the
bitwise OR of their flags, so they can be merged across tasks and runs in any order. No bits set
means 'empty', a single bit maps to its own type, and any combination widens to 'string'.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    nullif,
    when,
)

from ledgerlake.functions.json_values import as_date
from ledgerlake.operators.selection import first_per_key

NULL, NUMBER, DATE, TEXT = 0, 1, 2, 4
COUNT_COLUMNS = {
    NULL: "null_values",
    NUMBER: "number_values",
    DATE: "date_values",
    TEXT: "text_values",
}


def count_kinds_per_run(cells: DataFrame) -> DataFrame:
    """Count deduplicated values by kind per run and ``column_name``, with a ``kinds`` bitmask."""
    keyed = cells.filter(isnotnull("field_key"))
    deduplicated = first_per_key(
        keyed, ["run_date", "symbol", "field_key"], ["batch_id"]
    )
    kind = (
        when(isnull("text"), NULL)
        .when(col("is_numeric"), NUMBER)
        .when(isnotnull(as_date(col("text"))), DATE)
        .otherwise(TEXT)
    )
    counts = [
        count_if(col("kind") == bit).alias(name) for bit, name in COUNT_COLUMNS.items()
    ]
    return (
        deduplicated.withColumn("kind", kind)
        .groupBy("run_date", col("field_name").alias("column_name"))
        .agg(*counts, bit_or("kind").alias("kinds"))
    )


def build_type_history(kind_counts: DataFrame) -> DataFrame:
    """Add each run's type, cumulative type and change status to ``count_kinds_per_run`` output."""
    window = Window.partitionBy("column_name").orderBy("run_date")
    merged = col("merged_type")
    previous = col("previous_type")
    change = (
        when(previous.isNull(), "new")
        .when(merged != previous, "widened")
        .otherwise("same")
    )
    return (
        kind_counts.withColumn("merged_kinds", bit_or("kinds").over(window))
        .withColumns(
            {
                "run_type": _infer_type("kinds"),
                "merged_type": _infer_type("merged_kinds"),
            }
        )
        .withColumn("previous_type", lag(merged).over(window))
        .withColumn("change", change)
        .drop("kinds", "merged_kinds")
    )


def apply_merged_types(columns: DataFrame, history: DataFrame) -> DataFrame:
    """Set the wide table's ``columns`` to their latest merged type, using string for empty ones."""
    latest_type = nullif(max_by("merged_type", "run_date"), lit("empty"))
    types = history.groupBy(col("column_name").alias("field_name")).agg(
        coalesce(latest_type, lit("string")).alias("column_type")
    )
    return columns.drop("column_type").join(types, "field_name")


def _infer_type(kinds_col: str) -> Column:
    bits = col(kinds_col)
    narrow_type = (
        when(bits == NULL, "empty")
        .when(bits == NUMBER, "double")
        .when(bits == DATE, "date")
    )
    return narrow_type.otherwise("string")
