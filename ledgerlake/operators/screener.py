"""Build the long and wide screener tables from batches of cells (symbol/field/value records)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from ledgerlake.execution import collect_bounded
from ledgerlake.functions.numbers import to_number
from ledgerlake.functions.text import quote_identifier, string_array_literal
from ledgerlake.operators.companies import FULL_PROFILE_COLUMNS, with_profile
from ledgerlake.operators.reshape import get_column_names_by_key, map_to_columns
from ledgerlake.operators.selection import first_per_key

LONG_COLUMNS = ("symbol", *FULL_PROFILE_COLUMNS, "screener_metric", "metric_value")


def current_cells(cells: DataFrame) -> DataFrame:
    """Return the cells from each symbol's latest run, keeping the first batch for each field.

    Grouping cells by symbol is equivalent to a full outer join of all batches. The result can be
    unioned with new cells and deduplicated again, which lets a stream update it incrementally.
    """
    deduped_df = first_per_key(
        cells, ["symbol", "field_key"], [desc("run_date"), "batch_id"]
    )
    return (
        deduped_df.withColumn(
            "latest_run", F.max("run_date").over(Window.partitionBy("symbol"))
        )
        .filter(col("run_date") == col("latest_run"))
        .drop("latest_run")
    )


def with_field_names(cells: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Add ``field_name`` and ``is_descriptor``; unmapped keys become metrics named after the key."""
    return cells.join(fields_df.drop("field_rank"), "field_key", "left").withColumns(
        {
            "field_name": coalesce("field_name", "field_key"),
            "is_descriptor": coalesce("is_descriptor", lit(False)),
        }
    )


def extract_metric_values(cells: DataFrame) -> DataFrame:
    """Return one row per symbol and metric with a numeric value. Requires ``field_name``."""
    return (
        cells.filter(~col("is_descriptor"))
        .select(
            "symbol",
            col("field_name").alias("screener_metric"),
            to_number(col("text")).alias("metric_value"),
            "run_date",
        )
        .filter(isnotnull("metric_value"))
    )


def get_metrics_with_profile(cells: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return metric values with company profile columns, which are null for unmatched symbols."""
    return with_profile(
        extract_metric_values(cells).drop("run_date"),
        companies_df,
        FULL_PROFILE_COLUMNS,
        "left",
    )


def build_long_table(
    cells: DataFrame, companies_df: DataFrame, fields_df: DataFrame
) -> DataFrame:
    """Extend ``get_metrics_with_profile`` with one string column per descriptor field."""
    descriptor_fields_df = fields_df.filter("is_descriptor").orderBy(*_column_order())
    field_names = [
        row.field_name for row in collect_bounded(descriptor_fields_df, "descriptors")
    ]
    descriptors_df = _pivot(
        cells.filter("is_descriptor"),
        dict.fromkeys(field_names, "string"),
        LONG_COLUMNS,
    )
    return get_metrics_with_profile(cells, companies_df).join(
        descriptors_df, "symbol", "left"
    )


def pivot_metrics(metrics_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot ``metric_names`` into columns, dropping symbols that are missing any of them."""
    metric = col("screener_metric")
    value = col("metric_value")
    return (
        metrics_df.filter(metric.isin(*metric_names))
        .groupBy("symbol")
        .agg(*[F.max(when(metric == name, value)).alias(name) for name in metric_names])
        .dropna()
    )


def count_field_usage(cells: DataFrame, sign: int = 1) -> DataFrame:
    """Count each field's ``symbols`` and non-numeric values (``texts``), multiplied by ``sign``."""
    is_text = isnotnull("text") & ~col("is_numeric")
    return (
        cells.filter(isnotnull("field_name"))
        .groupBy("field_name")
        .agg(
            (count("*") * sign).alias("symbols"),
            (count_if(is_text) * sign).alias("texts"),
        )
    )


def infer_field_columns(usage_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Infer each field's ``column_no`` and ``column_type`` from ``count_field_usage`` output.

    Ranked fields come first, followed by the rest in name order. The type is double if all source
    values were numeric, and string otherwise. The ``symbols`` count is passed through.
    """
    column_type = (
        when(col("texts") == 0, "double").otherwise("string").alias("column_type")
    )
    column_no = row_number().over(Window.orderBy(*_column_order())).alias("column_no")
    ranked_df = usage_df.join(fields_df, "field_name", "left")
    return ranked_df.select("field_name", column_no, column_type, "symbols")


def build_wide_table(
    cells: DataFrame, columns_df: DataFrame, max_columns: int | None = None
) -> DataFrame:
    """Pivot cells to one row per symbol, using the ordered columns from ``infer_field_columns``.

    If ``max_columns`` is set, keep only that many of the most frequently used fields.
    """
    if max_columns is not None:
        columns_df = columns_df.orderBy(desc("symbols"), "column_no").limit(max_columns)
    sorted_columns = sorted(columns_df.collect(), key=lambda column: column.column_no)
    return _pivot(
        cells, {column.field_name: column.column_type for column in sorted_columns}
    )


def melt(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table into ``symbol``, ``field_name`` and ``text``, dropping null values."""
    columns = get_column_names_by_key(wide_df)
    casts_sql = ", ".join(
        f"string({quote_identifier(name)})" for name in columns.values()
    )
    return (
        wide_df.selectExpr(
            "symbol", f"posexplode(array({casts_sql})::array<string>) as (place, text)"
        )
        .filter(isnotnull("text"))
        .select(
            "symbol",
            string_array_literal(columns)[col("place")].alias("field_name"),
            "text",
        )
    )


def find_overflow_cells(cells: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Return non-null cells that have no column in ``wide_df``, in the same schema as ``melt``."""
    has_column = array_contains(
        string_array_literal(get_column_names_by_key(wide_df)), col("field_name")
    )
    return cells.filter(~has_column & isnotnull("text")).select(
        "symbol", "field_name", "text"
    )


def _column_order() -> list[Column]:
    return [asc_nulls_last("field_rank"), asc("field_name")]


def _pivot(
    cells: DataFrame, column_types: dict[str, str], reserved_names: Sequence[str] = ()
) -> DataFrame:
    map_entry = when(isnotnull("text"), struct("field_name", "text"))
    grouped_df = cells.groupBy("symbol").agg(
        map_from_entries(collect_list(map_entry)).alias("texts")
    )
    return map_to_columns(grouped_df, "texts", column_types, reserved_names)
