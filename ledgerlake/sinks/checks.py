"""Integrity checks that written data must pass before it is published to readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from ledgerlake.functions.text import quote_identifier


class IntegrityError(ValueError):
    """Raised when rows violate a table constraint."""


def require_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``IntegrityError`` unless the ``key`` columns form a unique, non-null key.

    Only key hashes are shuffled; full keys are compared for duplicate hashes to rule out collisions.
    """
    has_null = expr(
        " or ".join(f"{quote_identifier(column)} is null" for column in key)
    )
    hashed_keys = rows.select(
        *key, xxhash64(*key).alias("key_hash"), has_null.alias("has_null")
    )
    is_violation = (col("count") > 1) | col("has_null")
    candidate_hashes = (
        hashed_keys.groupBy("key_hash", "has_null").count().filter(is_violation)
    )
    if candidate_hashes.count():
        key_counts = (
            hashed_keys.join(candidate_hashes, "key_hash", "left_semi")
            .groupBy(*key, "has_null")
            .count()
        )
        if invalid_key := key_counts.filter(is_violation).select(*key).first():
            raise IntegrityError(f"key is null or repeated: {invalid_key.asDict()}")


def check_foreign_key(rows: DataFrame, parent_df: DataFrame, column: str) -> None:
    """Raise ``IntegrityError`` unless every value of ``column`` exists in ``parent_df``."""
    orphan_count = (
        rows.select(column).distinct().join(parent_df, column, "left_anti").count()
    )
    if orphan_count:
        raise IntegrityError(f"{orphan_count} values of {column} have no parent row")
