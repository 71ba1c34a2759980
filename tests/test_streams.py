"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import itertools

import pyarrow.parquet as pq
import pytest

from ledgerlake.cli import discover_jobs
from ledgerlake.plans.streams import (
    stream_monthly_prices,
    stream_price_alerts,
    stream_ratio_replace,
)
from ledgerlake.sinks.table import Table
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.raw_tables import RawTables
from ledgerlake.streaming.feeds import StreamSourceConfig, StreamContext
from tests.builders import (
    collect_row_set,
    make_timestamp,
    make_ratio_page,
    make_raw_table,
)

STREAMING_JOBS = sorted(name for name in discover_jobs() if name.startswith("stream_"))

STREAMED_TABLES = ("price_bars", "filing_facts", "screener_batches", "company_pages")


@pytest.fixture(scope="module")
def in_thirds(awkward_dir, tmp_path_factory):
    """Return a source config for the edge-case tables, split round-robin into three batches."""
    source_dir = tmp_path_factory.mktemp("feeds")
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        (source_dir / f"{name}.parquet").mkdir()
        for batch_index in range(3):
            batch = table.take(list(range(batch_index, len(table), 3)))
            pq.write_table(
                batch, source_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            )
    return StreamSourceConfig(str(source_dir), files_per_batch=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file to a raw table and runs a streaming job on it."""
    raw_dir = tmp_path / "raw"
    file_ids = itertools.count()
    raw_dir.mkdir()
    pq.write_table(
        make_raw_table("companies", [{"symbol": "AA"}]), raw_dir / "companies.parquet"
    )

    def append_and_run(job, table_name, rows):
        table_dir = raw_dir / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_raw_table(table_name, rows), table_dir / f"{next(file_ids)}.parquet"
        )
        return job(spark, str(raw_dir), str(tmp_path / "warehouse"))

    return append_and_run


def make_bar(epoch_day, close, fetch_offset=0):
    ohlcv = [close] * 4 + [1.0]
    return (
        epoch_day * 10 + fetch_offset,
        "AA",
        epoch_day * 86_400_000,
        *ohlcv,
        make_timestamp(fetch_offset),
    )


def test_stream_processes_all_rows_in_batches_exactly_once(
    spark, awkward_dir, in_thirds, tmp_path
):
    raw_tables = RawTables(spark, awkward_dir)
    batch_sizes = []
    context = StreamContext(
        raw_tables, Warehouse(spark, str(tmp_path)), "counting", in_thirds
    )
    last_batch_table = context.table("last_batch")

    def record_batch_size(batch_df):
        batch_sizes.append(last_batch_table.replace(batch_df).count())

    for _ in range(2):
        context.drain(context.read("price_bars"), record_batch_size, last_batch_table)
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == raw_tables["price_bars"].count()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_source_returns_empty_result(spark, empty_dir, tmp_path, name):
    for table_name in STREAMED_TABLES:
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert (
        discover_jobs()[name](
            spark, empty_dir, delivery=StreamSourceConfig(str(tmp_path))
        ).collect()
        == []
    )


def test_monthly_prices_apply_revisions_and_ignore_stale_bars(deliver):
    initial = [make_bar(0, 10.0), make_bar(1, 20.0)]
    revised = [make_bar(1, 40.0, 2)]
    stale = [make_bar(1, 0.0, 1)]
    for bars, expected_average in ((initial, 15), (revised, 25), (stale, 25)):
        monthly_df = deliver(stream_monthly_prices, "price_bars", bars)
        assert collect_row_set(monthly_df, "trading_days", "average_close") == {
            (2, expected_average)
        }


def test_alert_is_retracted_when_bar_is_corrected(deliver):
    baseline_bars = [
        make_bar(epoch_day, 100.0 + epoch_day % 2) for epoch_day in range(253)
    ]
    alerts_df = deliver(
        stream_price_alerts, "price_bars", [*baseline_bars, make_bar(253, 150.0)]
    )
    assert collect_row_set(alerts_df, "close") == {(150,)}
    assert deliver(
        stream_price_alerts, "price_bars", [make_bar(253, 101.0, 1)]
    ).isEmpty()


def test_price_alerts_scan_only_partitions_in_lookback_window(
    deliver, split_tables, scans
):
    def make_new_listing_bar(epoch_day):
        return -epoch_day, "BB", *make_bar(epoch_day, 5.0)[2:]

    baseline_bars = [
        make_bar(epoch_day, 100.0 + epoch_day % 2) for epoch_day in range(3500)
    ]
    deliver(
        stream_price_alerts, "price_bars", [*baseline_bars, make_new_listing_bar(3499)]
    )
    scans.clear()
    alerts_df = deliver(
        stream_price_alerts,
        "price_bars",
        [make_bar(3500, 150.0), make_new_listing_bar(3500)],
    )
    assert collect_row_set(alerts_df, "close") == {(150,)}
    scanned_periods = {
        partition.split("/")[0] for partition in set().union(*scans["bars"])
    }
    assert scanned_periods == {"period_start=1977-12-30", "period_start=1978-12-30"}


def test_newer_empty_page_clears_ratios_and_stale_pages_are_ignored(deliver):
    def make_page_rows(fetch_offset, body):
        return [
            (fetch_offset, "aa", "ratios", None, make_timestamp(fetch_offset), body)
        ]

    ratios_body = make_ratio_page(["2024-03-31"], roe=[0.5])
    assert (
        deliver(
            stream_ratio_replace, "company_pages", make_page_rows(1, ratios_body)
        ).count()
        == 1
    )
    assert deliver(
        stream_ratio_replace, "company_pages", make_page_rows(3, '{"nodes":[]}')
    ).isEmpty()
    assert deliver(
        stream_ratio_replace, "company_pages", make_page_rows(2, ratios_body)
    ).isEmpty()
