"""Parsers for screener batches: JSON objects that map symbols to their fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, explode_outer, lower, when

from ledgerlake.functions.json_text import quote_numbers
from ledgerlake.functions.json_values import is_number_type, json_type
from ledgerlake.sources.responses import SCREENER_BATCHES, filter_readable

SYMBOLS_SCHEMA = "map<string,map<string,variant>>"


def explode_screener_cells(batches: DataFrame) -> DataFrame:
    """Explode classified batches to one row per symbol and field, with ``text`` and ``is_numeric``.

    A symbol with no usable fields still gets a row, with a null ``field_key``.
    """
    value_type = col("kind")
    is_scalar = is_number_type(value_type) | value_type.isin("STRING", "VOID")
    return (
        filter_readable(batches)
        .select(
            "*",
            explode(SCREENER_BATCHES.root(SYMBOLS_SCHEMA)).alias("symbol", "fields"),
        )
        .filter(col("fields").isNotNull())
        .withColumn("symbol", lower("symbol"))
        .select("symbol", "run_date", "batch_id", explode_outer("fields"))
        .withColumn("kind", json_type(col("value")))
        .select(
            "symbol",
            when(is_scalar, col("key")).alias("field_key"),
            "run_date",
            "batch_id",
            when(is_scalar, col("value").cast("string")).alias("text"),
            is_number_type(value_type).alias("is_numeric"),
        )
    )


def parse_batches_preserving_numbers(batches: DataFrame) -> DataFrame:
    """Parse and classify batches, keeping numbers as strings in their original format."""
    return SCREENER_BATCHES.classify(
        batches.withColumn("body", quote_numbers(col("body")))
    )
