"""Salted joins between rows and their group aggregates, for skewed join keys.

Each row is assigned to one of 64 salt buckets by hashing its identifying columns. Each group tracks
its occupied buckets in a bitmap and is replicated only to those, so a hot key is spread over 64 join
keys while a single-row group is not duplicated. Adaptive query execution may split buckets further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    explode,
    expr,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

SALT_BUCKETS = 64

# Broadcast the groups up to this total measured size; use a salted join above it.
MAX_BROADCAST_BYTES = 16 << 20


def compute_salt(*id_columns: Column | str) -> Column:
    """Hash ``id_columns`` into a salt bucket, aliased as ``lane``."""
    return pmod(xxhash64(*id_columns), lit(SALT_BUCKETS)).cast("int").alias("lane")


def salt_bitmap_agg() -> Column:
    """Aggregate a group's salt values (``lane``) into a bitmap (``lanes``)."""
    return bit_or(expr("shiftleft(1L, lane)")).alias("lanes")


def set_bit_positions(bitmap: Column | str) -> Column:
    """Return the positions of the set bits in a 64-bit integer."""
    return F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(bitmap, bit) == 1)


def salted_join(df: DataFrame, groups_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join ``df``, salted by ``lane``, to ``groups_df``, replicated by its ``lanes`` bitmap."""
    replicated_df = groups_df.withColumn(
        "lane", explode(set_bit_positions("lanes"))
    ).drop("lanes")
    return df.join(replicated_df, [*key, "lane"], "left")


def broadcast_or_salted_join(
    df: DataFrame, groups_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Broadcast-join ``groups_df`` if it is small enough, otherwise fall back to ``salted_join``.

    Broadcasting avoids shuffling ``df``. ``groups_df`` should already be materialized.
    """
    if fits_broadcast(groups_df):
        return df.join(broadcast(groups_df.drop("lanes")), list(key), "left")
    return salted_join(df, groups_df, key)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON size of a materialized ``df`` is at most ``MAX_BROADCAST_BYTES``."""
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
