"""Test that ordered views paginate in sort order and read few files per page."""

import itertools
import re
from functools import cmp_to_key
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc
from ledgerlake.operators.ordering import with_row_numbers, with_exclusive_prefix_sum
from tests.builders import day

SYMBOLS = [None, "", "B", "a", "é", "￮", "😀", *(f"s{n}" for n in range(200))]
MONTHS = [
    None,
    *(day(f"{year}-{month:02}-01") for year in (2023, 2024) for month in range(1, 13)),
]


def compare(one, other) -> int:
    for a, b, direction in zip(one, other, (1, -1), strict=True):
        if a != b:
            return (
                1
                if a is None
                else -1 if b is None else direction if a > b else -direction
            )
    return 0


SORTED_KEYS = sorted(itertools.product(SYMBOLS, MONTHS), key=cmp_to_key(compare))


def test_row_numbers_and_prefix_sums_continue_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000, numPartitions=5).withColumn("size", col("id") % 7)
    numbered_df = with_row_numbers(df, [desc("id")], "place")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert numbered_df["id", "place"].collect() == [(999 - n, n) for n in range(1000)]
    prefix_sums = (
        with_exclusive_prefix_sum(df, ["id"], "size", "before").orderBy("id").collect()
    )
    assert [row.before for row in prefix_sums] == [
        sum(k % 7 for k in range(n)) for n in range(1000)
    ]
