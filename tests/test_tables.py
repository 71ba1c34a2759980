"""Tests for warehouse tables: atomic overwrites, integrity checks and partition-level merges."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ledgerlake.execution import create_local_dataframe
from ledgerlake.files import Folder
from ledgerlake.sinks.checks import IntegrityError, check_foreign_key
from ledgerlake.sinks.layout import (
    BY_SYMBOL,
    BY_SYMBOL_AND_DATE,
    PARTITION_BYTES_SETTING,
    Layout,
)
from ledgerlake.sinks.warehouse import Warehouse
from tests.builders import collect_row_set, day, get_physical_plan


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware [house]"))


def make_range_df(spark, start, end, label):
    return spark.range(start, end, numPartitions=4).withColumn("label", lit(label))


def test_table_does_not_exist_before_first_commit(warehouse):
    assert not warehouse.table("t").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("t")
    original_df = make_range_df(spark, 0, 8, "old")
    table.replace(original_df)
    failing_label = when(col("id") < 7, "new").otherwise(raise_error("lost executor"))
    for write in (table.replace, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(Exception, match="lost executor"):
            write(original_df.withColumn("label", failing_label))
        assert collect_row_set(table.read()) == collect_row_set(original_df)


@pytest.mark.parametrize("key", ["id % 3", "nullif(id, 2)"])
def test_store_rejects_duplicate_or_null_keys(spark, warehouse, key):
    warehouse.store("t", spark.range(2), ["id"])
    with pytest.raises(IntegrityError):
        warehouse.store("t", spark.range(4).selectExpr(f"{key} as id"), ["id"])
    assert warehouse.table("t").read().count() == 2


def test_foreign_key_check_rejects_orphan_rows(spark):
    check_foreign_key(spark.range(3), spark.range(4), "id")
    with pytest.raises(IntegrityError):
        check_foreign_key(spark.range(4), spark.range(3), "id")


def test_single_key_upsert_and_read_each_touch_one_partition(spark, warehouse, scans):
    table = warehouse.table("t", layout=Layout("id", buckets=16))
    files_before = set(table.replace(make_range_df(spark, 0, 200, "old")).inputFiles())
    for _ in range(5):
        table.upsert(make_range_df(spark, 199, 200, "new"), ["id"])
    assert collect_row_set(table.read()) == {
        (n, "old" if n < 199 else "new") for n in range(200)
    }
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        16,
        1,
    )
    pruned_df = table.read_around(spark.range(1))
    assert re.search(
        r"PartitionFilters: \[[^]]*key_bucket", get_physical_plan(pruned_df)
    )
    assert len(scans["t"][-1]) == 1
    assert table.writes() == 6


def make_quotes_df(spark, num_symbols, num_days, day_offset=0):
    """Build a DataFrame of incompressible quote rows, about 60 bytes each."""
    return spark.range(num_symbols * num_days).selectExpr(
        f"concat('s', id % {num_symbols}) as symbol",
        f"date_add(date'2024-01-01', int(id div {num_symbols}) + {day_offset}) as date",
        "unhex(sha2(string(id), 384)) as payload",
    )


def measure_rewritten_bytes(table, merge_fn) -> int:
    folders_before = set(table.version().folders)
    merge_fn()
    new_folders = set(table.version().folders) - folders_before
    return sum(
        Folder(table.spark, f"{table.path}/{folder}").size() for folder in new_folders
    )


def test_merge_rewrite_size_stays_bounded_as_table_grows(spark, warehouse, configure):
    configure(PARTITION_BYTES_SETTING, 400_000)
    updates_df = make_quotes_df(spark, 1, 20)
    rewritten_bytes = []
    for num_symbols in (1000, 10_000):
        table = warehouse.table(f"t{num_symbols}", layout=BY_SYMBOL)
        table.replace(make_quotes_df(spark, num_symbols, 20))
        rewritten_bytes.append(
            measure_rewritten_bytes(
                table, partial(table.replace_keys, updates_df[["symbol"]], updates_df)
            )
        )
        assert table.read().count() == num_symbols * 20
    assert table.size() > 9_000_000 and max(rewritten_bytes) < 500_000
    assert collect_row_set(table.read_company("S0"), "date") == collect_row_set(
        updates_df, "date"
    )


def test_single_day_upsert_rewrites_only_partitions_for_that_day(
    spark, warehouse, configure
):
    configure(PARTITION_BYTES_SETTING, 50_000)
    table = warehouse.table("t", layout=BY_SYMBOL_AND_DATE)
    updates_df = make_quotes_df(spark, 1500, 1, 7)
    table.replace(make_quotes_df(spark, 1500, 10))
    folders_before = set(table.version().folders)
    table.upsert(updates_df, ["symbol", "date"])
    assert table.version().layout == Layout("symbol", "date", buckets=2, days=1)
    changed_periods = {
        folder.split("/")[1] for folder in folders_before ^ set(table.version().folders)
    }
    assert changed_periods == {"period_start=2024-01-08"}
    assert table.read().count() == 15_000
    assert table.read_around(updates_df).exceptAll(updates_df).isEmpty()


def test_bucket_count_adapts_as_table_grows_and_shrinks(spark, warehouse, configure):
    configure(PARTITION_BYTES_SETTING, 100_000)
    table = warehouse.table("t", layout=BY_SYMBOL)
    bucket_counts = []
    for num_symbols in (1000, 2000, 6000, 7000, 20_000):
        table.upsert(make_quotes_df(spark, num_symbols, 1), ["symbol"])
        bucket_counts.append(table.version().layout.buckets)
        assert table.read().count() == num_symbols
    assert (
        1
        == bucket_counts[0]
        == bucket_counts[1]
        < bucket_counts[2]
        == bucket_counts[3]
        < bucket_counts[4]
    )
    table.replace(make_quotes_df(spark, 100, 1))
    assert len(table.version().folders) == 1


def test_replace_keys_can_move_rows_across_date_partitions(spark, warehouse):
    def make_dated_df(*rows):
        parsed_rows = [(row_id, date and day(date)) for row_id, date in rows]
        return create_local_dataframe(spark, parsed_rows, "id long, date date")

    table = warehouse.table("t", layout=Layout(date="date", days=365))
    table.replace(
        make_dated_df(
            (1, "2020-01-01"), (2, "2021-01-01"), (3, None), (4, "2022-01-01")
        )
    )
    table.replace_keys(
        make_dated_df((1, "2020-01-01")), make_dated_df((1, "2021-06-01"), (5, None))
    )
    expected_df = make_dated_df(
        (1, "2021-06-01"), (2, "2021-01-01"), (3, None), (4, "2022-01-01"), (5, None)
    )
    assert collect_row_set(table.read()) == collect_row_set(expected_df)


def test_replace_keys_with_empty_dataframe_deletes_rows(spark, warehouse):
    table = warehouse.table("t")
    table.replace(make_range_df(spark, 0, 4, "old"))
    table.replace_keys(spark.range(4), make_range_df(spark, 0, 0, "new"))
    assert table.read().collect() == []


@pytest.mark.parametrize("buckets", [1, 4])
def test_superseded_folders_are_listed_for_cleanup(spark, warehouse, buckets):
    table = warehouse.table("t", layout=Layout("id", buckets=buckets))
    table.replace(spark.range(20))
    folders_before = set(table.version().folders)
    table.upsert(spark.range(1), ["id"])
    (superseded_folder,) = folders_before.difference(table.version().folders)
    assert warehouse.superseded_folders("t") == [f"{table.path}/{superseded_folder}"]


def test_stored_tables_can_be_queried_by_name(spark, warehouse):
    warehouse.store("daily bars", spark.range(3))
    assert warehouse.register_views() == ["daily bars"]
    assert spark.sql("SELECT sum(id) FROM `daily bars`").first()[0] == 3
