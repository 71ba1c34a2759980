"""Test that an incremental screener refresh matches a full rebuild while reading little data."""

import random
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from ledgerlake.plans.screener import (
    screener_load,
    screener_refresh,
    screener_schema_drift,
)
from ledgerlake.sinks.table import Table
from ledgerlake.sinks.warehouse import Warehouse
from tests.builders import (
    collect_row_set,
    make_company,
    day,
    make_timestamp,
    make_screener_body,
    write_raw_tables,
)
from tests.comparison import assert_same_rows

FIELDS = [("cap", "market_cap", False, 1), ("born", "founded", True, 2)]
COMPANIES = [make_company(f"s{n}", n, sector=f"sector {n % 3}") for n in range(60)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def runs(tmp_path_factory):
    """Return a function that writes raw tables with one screener run per given month of 2025."""

    def write_runs(runs_by_month: dict) -> str:
        batches = [
            (
                month,
                day(f"2025-0{month}-28"),
                1,
                make_timestamp(0),
                make_screener_body(metrics_by_symbol),
            )
            for month, metrics_by_symbol in runs_by_month.items()
        ]
        tables = {
            "screener_batches": batches,
            "screener_fields": FIELDS,
            "companies": COMPANIES,
        }
        return write_raw_tables(tmp_path_factory.mktemp("runs"), **tables)

    return write_runs


def assert_same_screener(warehouse, data_dir):
    rebuilt = Warehouse(warehouse.spark)
    screener_load(warehouse.spark, data_dir, rebuilt.folder)
    for name in ("screener_wide", "screener_long", "screener_statistics"):
        actual_df, expected_df = (
            source.table(name).read() for source in (warehouse, rebuilt)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_refresh_matches_rebuild_with_outliers_and_schema_drift(spark, warehouse, runs):
    rng = random.Random(0)

    def generate_metrics(symbol_ids):
        return {
            f"s{n}": {"cap": rng.gauss(100, 2), "z": rng.randint(-2, 2)}
            for n in symbol_ids
        }

    runs_by_month = {
        1: generate_metrics(range(50))
        | {"s1": {"cap": 1e18, "gone": 1}, "s2": {"z": "n/a"}},
        3: generate_metrics(range(20))
        | {"s3": {}, "unlisted": {"new": -1e-300, "born": "1999"}},
        2: generate_metrics(range(10, 60)),
    }
    for month in (1, 3, 2, 3):
        screener_refresh(spark, runs({month: runs_by_month[month]}), warehouse.folder)
    assert_same_screener(warehouse, runs(runs_by_month))


@pytest.mark.parametrize("table", ["screener_value_counts", "screener_statistics"])
def test_retry_after_failure_does_not_retract_values_twice(
    spark, warehouse, runs, monkeypatch, table
):
    runs_by_month = {1: {"s0": {"cap": 1}, "s1": {"cap": 5}}, 2: {"s0": {"cap": 2}}}
    screener_load(
        spark, runs({1: runs_by_month[1]}), warehouse.folder, refreshable=True
    )
    original_publish = Table._publish

    def publish_then_fail(target_table, version):
        original_publish(target_table, version)
        if target_table.path.endswith(table):
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_publish", publish_then_fail)
        screener_refresh(spark, runs({2: runs_by_month[2]}), warehouse.folder)
    screener_refresh(spark, runs({2: runs_by_month[2]}), warehouse.folder)
    assert_same_screener(warehouse, runs(runs_by_month))


def test_schema_evolution_only_widens_types_and_infers_dates(spark, warehouse, runs):
    january = {
        "day": "2024-02-29",
        "cap": 1,
        "late": None,
        "none": None,
        "odd": "2024-01-31",
    }
    february = {"day": None, "cap": "2", "late": "2025-01-01", "odd": "2025-02-29"}
    march = {"day": "2025-03-01", "cap": 3, "none": None}
    data_dir = runs({1: {"S0": january}, 2: {"s1": february}, 3: {"s0": march}})
    drift_df = screener_schema_drift(spark, data_dir, warehouse.folder).filter(
        "change != 'new'"
    )
    assert collect_row_set(
        drift_df, "column_name", "run_type", "merged_type", "change"
    ) == {
        ("day", "empty", "date", "same"),
        ("day", "date", "date", "same"),
        ("market_cap", "string", "string", "widened"),
        ("market_cap", "double", "string", "same"),
        ("late", "date", "date", "widened"),
        ("none", "empty", "empty", "same"),
        ("odd", "string", "string", "widened"),
    }
    typed_df = warehouse.table("screener_typed").read()
    assert [name for name, dtype in typed_df.dtypes if dtype != "string"] == [
        "day",
        "late",
    ]
    assert collect_row_set(typed_df) == {
        ("s0", "3", day("2025-03-01"), None, None, None),
        ("s1", "2", None, day("2025-01-01"), None, "2025-02-29"),
    }
