"""Row selection helpers: top-N per key, deduplication and null-safe anti joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``."""
    return top_n_per_key(df, key, order_by, 1).drop("place")


def latest_per_key(df: DataFrame, key: Sequence[str], *tiebreakers: str) -> DataFrame:
    """Return the most recently fetched row per key, breaking ties by descending ``tiebreakers``."""
    return first_per_key(
        df, key, [desc(column) for column in ("fetched_at", *tiebreakers)]
    )


def anti_join_null_safe(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``keys_df`` on all ``keys_df`` columns, using null-safe equality."""
    renamed_df = keys_df.toDF(*(f"unwanted_{name}" for name in keys_df.columns))
    join_conditions = [
        col(name).eqNullSafe(col(f"unwanted_{name}")) for name in keys_df.columns
    ]
    return df.join(renamed_df, join_conditions, "left_anti")
