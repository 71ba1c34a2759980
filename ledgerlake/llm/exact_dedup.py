"""Skew-safe exact deduplication using salted aggregation and only built-in functions.

Duplicates are aggregated in three stages. Each groups by the full normalised content as well as its
digest, so a hash collision never merges different texts.

1. Each input partition reduces its duplicates to one candidate before the shuffle.
2. Candidates are merged by digest and salt. The salt comes from the partition id, so a hot key is
   spread across many tasks.
3. The per-salt candidates, at most ``salts`` per text, are merged.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from ledgerlake.execution import materialize
from ledgerlake.llm.rows import select_one_row_per_key, row_key
from ledgerlake.operators.skew import salted_join, compute_salt, salt_bitmap_agg

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in ASCII_WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of ``content`` as lowercase hex."""
    return sha2(content, 256)


@dataclass(frozen=True)
class ExactDedupConfig:
    """Deduplication settings.

    Texts are duplicates if equal after ``normalise``. ``digest`` and ``salts`` set the shuffle key.
    """

    normalise: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256
    salts: int = 256


def find_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Map each row of ``docs`` (``doc_id``, ``text``) to the row kept from its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. The row with the most
    code points is kept, with ties broken by smallest id, nulls last. Null, empty and blank texts
    are duplicates of each other. Rows with the same id and text are all counted and get the same
    result.
    """
    hashed = _compute_digests(docs, config)
    groups = _group_by_content(hashed, config.salts)
    collisions = groups.filter(isnotnull("content"))
    collision_free = groups.filter(isnull("content")).drop("content")
    members = salted_join(hashed.drop("content"), collision_free, ["digest"])
    if not collisions.isEmpty():
        collision_members = salted_join(hashed, collisions, ["digest", "content"]).drop(
            "content"
        )
        members = members.unionByName(collision_members).filter(isnotnull("winner"))
    return members.select(
        "rank.row_key.doc_id",
        col("winner.row_key.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return one copy of each row that ``find_exact_duplicates`` keeps, with all columns."""
    groups = _group_by_content(_compute_digests(docs, config), config.salts)
    return select_one_row_per_key(docs, groups.select("winner.row_key"))


def _compute_digests(docs: DataFrame, config: ExactDedupConfig) -> DataFrame:
    text = coalesce("text", lit(""))
    rank = struct((-length(text)).alias("shortness"), row_key()).alias("rank")
    normalised = docs.select(
        rank, compute_salt("doc_id"), config.normalise(text).alias("content")
    )
    return normalised.withColumn("digest", config.digest(col("content")))


def _group_by_content(df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with ``content`` null unless its digest collides."""
    # Each partition has a single salt, so map-side partial aggregation performs the first stage.
    partial_groups = (
        df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("rank").alias("rank"), count("*").alias("copies"), salt_bitmap_agg())
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("rank").alias("winner"),
            F.sum("copies").alias("group_size"),
            bit_or("lanes").alias("lanes"),
        )
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return materialize(
        groups.withColumn("content", when(has_collision, col("content")))
    )
