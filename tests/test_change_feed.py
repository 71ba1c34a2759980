"""Test the price change feed with micro-batches, late corrections and restarts."""

import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlake import sizing
from ledgerlake.plans.streams import stream_price_change_feed
from ledgerlake.streaming.changes import BAR_DTYPE, apply_bars, get_current_prices
from ledgerlake.streaming.feeds import StreamSourceConfig
from tests.builders import collect_row_set, make_timestamp, make_raw_table
from tests.comparison import assert_same_rows, compute_expected_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes bar tables as files and processes one per micro-batch."""
    source_dir = tmp_path / "raw" / "price_bars.parquet"
    file_ids = itertools.count(1)
    source_dir.mkdir(parents=True)

    def write_and_process(*tables):
        for table, file_id in zip(tables, file_ids):
            pq.write_table(table, source_dir / f"{file_id}.parquet")
            os.utime(source_dir / f"{file_id}.parquet", (file_id, file_id))
        source_config = StreamSourceConfig(files_per_batch=1)
        return stream_price_change_feed(
            spark, str(source_dir.parent), str(tmp_path), source_config
        )

    return write_and_process


def make_symbol_bars(*rows):
    """Build price bars for one symbol from (bar ID, day, close, fetch hour) tuples."""
    records = [
        {
            "bar_id": bar_id,
            "symbol": "AA",
            "t": day * 86_400_000,
            "c": close,
            "fetched_at": make_timestamp(hour),
        }
        for bar_id, day, close, hour in rows
    ]
    return make_raw_table("price_bars", records)


def with_symbols(table, symbols):
    symbol_field = table.schema.field("symbol")
    return table.set_column(
        table.column_names.index("symbol"), symbol_field, pa.array(symbols)
    )


def read_state_store(spark, warehouse_dir, source_format="statestore"):
    return spark.read.format(source_format).load(
        str(warehouse_dir / "_streams" / "live_changes" / "checkpoint")
    )


def test_output_is_independent_of_batch_boundaries_and_restarts(deliver, awkward_dir):
    table = pq.read_table(f"{awkward_dir}/price_bars.parquet").sort_by("bar_id")
    batch_size = len(table) // 3
    deliver(table[:batch_size])
    feed_df = deliver(
        table[batch_size:-batch_size], table[:batch_size], table[-batch_size:]
    )
    assert_same_rows(
        feed_df.toArrow(),
        compute_expected_rows("stream_price_change_feed", awkward_dir),
    )
    expected_prices = compute_expected_rows(
        "stream_price_upsert", awkward_dir
    ).drop_columns("bar_id")
    assert_same_rows(get_current_prices(feed_df).toArrow(), expected_prices)


def test_late_corrections_write_only_changed_rows(spark, deliver):
    existing_files = deliver(
        make_symbol_bars(*((day, day, 10.0, 0) for day in range(2000)))
    ).inputFiles()
    unchanged = (3000, 5, 10.0, 9)
    stale = (3001, 5, 99.0, 8)
    corrected = (3002, 0, 11.0, 0)
    null_close = (3003, 0, None, 1)
    infinite_close = (3004, 0, 1e999, 2)
    feed_df = deliver(
        make_symbol_bars(unchanged),
        make_symbol_bars(stale, infinite_close, corrected, null_close),
    )
    appended_df = spark.read.parquet(
        *set(feed_df.inputFiles()).difference(existing_files)
    )
    assert collect_row_set(
        appended_df, "bar_id", "version", "action", "close", "old_close"
    ) == {
        (3002, 2, "updated", 11, 10),
        (3003, 3, "updated", None, 11),
    }
    assert feed_df.count() == 2002


def test_batch_replay_after_failure_is_idempotent(deliver, tmp_path):
    deliver(make_symbol_bars((1, 0, 1.0, 0)), make_symbol_bars((2, 0, 2.0, 1)))
    # Simulate a failure after the second batch is written but before its checkpoint commit.
    for commit_file in (
        tmp_path / "_streams" / "live_changes" / "checkpoint" / "commits"
    ).glob("*1*"):
        commit_file.unlink()
    feed_df = deliver(make_symbol_bars((3, 0, 3.0, 2)))
    assert collect_row_set(feed_df, "version", "close", "old_close") == {
        (1, 1, None),
        (2, 2, 1),
        (3, 3, 2),
    }


def test_symbols_share_state_entries_but_are_versioned_independently(
    spark, deliver, tmp_path
):
    symbols = [None, "", *(f"s{n}" for n in range(2, 5000))]
    deliver(
        with_symbols(
            make_symbol_bars(*((n, 7, n, 0) for n in range(0, 5000, 10))), symbols[::10]
        )
    )
    second_batch = make_symbol_bars(
        *((5000 + n, 7, n + 0.5, 1) for n in reversed(range(5000)))
    )
    feed_df = deliver(with_symbols(second_batch, symbols[::-1]))
    expected = {
        (symbol, 1, n + 0.5 if n % 10 else n, None) for n, symbol in enumerate(symbols)
    }
    expected |= {(symbols[n], 2, n + 0.5, n) for n in range(0, 5000, 10)}
    assert (
        collect_row_set(feed_df, "symbol", "version", "close", "old_close") == expected
    )
    assert feed_df.count() == len(expected)
    assert read_state_store(spark, tmp_path).count() < len(symbols) / 2


def test_preserves_dates_at_state_entry_boundaries(deliver):
    days = [-257, -256, -1, 0, 255, 256]
    first_batch = make_symbol_bars(*((n, day, 1.0, 0) for n, day in enumerate(days)))
    feed_df = deliver(
        first_batch,
        make_symbol_bars(*((10 + n, day, 2.0, 1) for n, day in enumerate(days))),
    )
    actual = feed_df.selectExpr("unix_date(date)", "version").collect()
    assert sorted(map(tuple, actual)) == list(itertools.product(days, [1, 2]))


def test_hot_key_emits_every_version_in_order(deliver):
    feed_df = deliver(make_symbol_bars(*((n, 3, n, 0) for n in range(70_000, 0, -1))))
    in_order_df = feed_df.filter(
        "version = bar_id AND old_close <=> nullif(bar_id - 1, 0)"
    )
    assert feed_df.count() == in_order_df.distinct().count() == 70_000


def test_state_is_off_heap_and_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    input_file = tmp_path / "price_bars.parquet"
    pq.write_table(make_symbol_bars((1, 0, 1.0, 0)), input_file)
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_STORE", input_file.stat().st_size // 11
    )
    assert stream_price_change_feed(session, str(tmp_path), str(tmp_path)).count() == 1
    assert (
        read_state_store(spark, tmp_path, "state-metadata").first().numPartitions == 11
    )
    assert not list(tmp_path.rglob("*.delta"))
    assert session.conf.get(provider_key, None) is None
    assert session.conf.get(sizing.SHUFFLE_PARTITIONS_SETTING) == "8"


@pytest.mark.parametrize("seed", range(20))
def test_apply_bars_matches_row_by_row_reference(seed):
    rng = random.Random(seed)
    closes = [None, 0.0, -0.0, 1.0]
    bar_pool = [
        (n, n % 7 - 3, rng.randint(0, n // 8), rng.choice(closes)) for n in range(80)
    ]
    state, latest_by_day = np.empty(0, BAR_DTYPE), {}
    for _ in range(8):
        batch, expected = rng.choices(bar_pool, k=rng.randint(1, 30)), set()
        for bar_id, day, fetched_at, close in sorted(batch):
            recency_key, version, old_close = latest_by_day.get(
                day, ((-1, -1), 0, None)
            )
            if (fetched_at, bar_id) > recency_key:
                if not version or close != old_close:
                    version += 1
                    expected.add((day, version, bar_id, close, old_close))
                latest_by_day[day] = (fetched_at, bar_id), version, close

        incoming_bars = [
            (day, 0, fetched_at, n, [1, 1, None, close, 1])
            for n, day, fetched_at, close in batch
        ]
        state, changes = apply_bars(state, np.array(incoming_bars, BAR_DTYPE))
        change_rows = zip(
            *(
                changes[name]
                for name in ("day", "version", "bar_id", "close", "old_close")
            )
        )
        actual = [
            tuple(None if math.isnan(value) else value for value in row)
            for row in change_rows
        ]
        assert set(actual) == expected and len(actual) == len(expected)
        assert list(state["day"]) == sorted(latest_by_day)
