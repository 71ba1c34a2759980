"""Company descriptor history as validity intervals (SCD Type 2)."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from ledgerlake.operators.selection import first_per_key

HISTORY_KEY = ("symbol", "field_name")

# Sentinel end date for open intervals. Using a date puts them all in one partition.
OPEN_END_DATE = datetime.date.max


def observations(cells: DataFrame) -> DataFrame:
    """Deduplicate cells to one per symbol, descriptor and run, keeping the earliest batch."""
    columns = [*HISTORY_KEY, "run_date", "batch_id", "text"]
    return first_per_key(
        cells.select(*columns), [*HISTORY_KEY, "run_date"], ["batch_id"]
    )


def build_validity_intervals(
    observed: DataFrame, active_intervals: DataFrame | None = None
) -> DataFrame:
    """Merge consecutive observations with the same value into validity intervals.

    ``active_intervals`` holds earlier intervals that are still valid when these observations begin.
    """
    versions = observed.select(
        *HISTORY_KEY,
        col("run_date").alias("valid_from"),
        col("text").alias("field_value")
    )
    if active_intervals is not None:
        versions = versions.union(active_intervals.select(*versions.columns))
    window = Window.partitionBy(*HISTORY_KEY).orderBy("valid_from")
    value = struct("field_value")
    valid_to = coalesce(lead("valid_from").over(window), lit(OPEN_END_DATE))
    return (
        versions.withColumn("is_change", ~value.eqNullSafe(lag(value).over(window)))
        .filter("is_change")
        .select(*HISTORY_KEY, "valid_from", valid_to.alias("valid_to"), "field_value")
    )
