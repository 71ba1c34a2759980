"""Identify and filter corpus rows by key, even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, struct, xxhash64

from ledgerlake.execution import materialize
from ledgerlake.operators.skew import fits_broadcast


def row_key() -> Column:
    """Build a ``row_key`` from a document's id and text hash. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each distinct ``row_key`` in ``keys``.

    Most rows are retained and have a unique key, so only dropped or duplicate keys are handled
    separately.
    """
    key_counts = docs.select(row_key()).groupBy("row_key").count()
    flagged_keys = key_counts.join(
        keys.withColumn("stays", lit(True)), "row_key", "left"
    )
    dropped_or_duplicate_keys = materialize(
        flagged_keys.filter(isnull("stays") | (col("count") > 1))
    )
    unique_rows = anti_join_keys(docs, dropped_or_duplicate_keys.select("row_key"))
    duplicate_keys = dropped_or_duplicate_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = _nest_with_row_key(docs).join(
        _broadcast_if_small(duplicate_keys), "row_key", "left_semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["row_key"]).select("row.*"))


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``row_key`` is not in ``keys``.

    The texts are shuffled only if ``keys`` is too large to broadcast.
    """
    excluded_keys = _broadcast_if_small(materialize(keys))
    return (
        _nest_with_row_key(docs)
        .join(excluded_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return broadcast(keys) if fits_broadcast(keys) else keys


def _nest_with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), struct("*").alias("row"))
