"""Change data capture for a stream of price bars, backed by Spark's state store.

The state holds the current bar for every symbol and day. Each state entry covers a date range for a
group of symbols, using at most 16 KB per symbol. A micro-batch reads and writes only the affected
entries, and emits only inserts and updates. Entries never expire, because corrections must be
applied no matter how old the date is.

Bars for a day are applied sequentially, so a task buffers all of a batch's bars for one state key.
Memory use is bounded by the batch size, even for a symbol that is polled all day.

Spark converts every column to and from pandas separately for each state key, which costs far more
than processing the bars. Input bars and output changes are therefore packed into one binary column.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    floor,
    isnotnull,
    pmod,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.operators.prices import PRICE_COLUMNS, parse_bars
from ledgerlake.operators.selection import first_per_key

# Spark adds milliseconds of overhead per state key regardless of state size, so symbols share keys.
# A stream cannot resume from its checkpoint if either of these values changes.
DAYS_PER_STATE_KEY = 256
NUM_SYMBOL_GROUPS = 2048

# Spark sizes Arrow batches for stateful operators by row count, so packed rows must stay small.
BARS_PER_ROW = 32

# Bars for a hot key are applied in chunks to bound the size of intermediate arrays.
BARS_PER_CHUNK = 1 << 16

# Record layout of a bar in the state store. Null prices are NaN. The version counts the changes to
# the bar's day, and is 0 until the bar is applied. Within a state entry, day indexes start at 0 for
# the first symbol, at DAYS_PER_STATE_KEY for the second, and so on.
BAR_DTYPE = np.dtype(
    [
        ("day", "<i4"),
        ("version", "<i4"),
        ("fetched", "<i8"),
        ("bar_id", "<i8"),
        ("prices", "<f8", len(PRICE_COLUMNS)),
    ]
)

CHANGE_DTYPE = np.dtype(
    [
        ("day", "<i4"),
        ("version", "<i4"),
        ("bar_id", "<i8"),
        *((name, "<f8") for name in (*PRICE_COLUMNS, "old_close")),
    ]
)

STATE_SCHEMA = "symbols array<string>, bars binary"
PACKED_BARS_SCHEMA = "symbol_group long, span long, symbol string, bars binary"
PACKED_CHANGES_SCHEMA = "symbol string, changes binary"
CHANGE_SCHEMA = """
    symbol string, day int, version int, bar_id long, open double, high double, low double,
    close double, volume double, old_close double"""


def detect_price_changes(bars: DataFrame) -> DataFrame:
    """Emit a change for each raw bar that becomes current and adds a day or changes its prices.

    Within a batch, bars are applied in id order. Bars without a date are dropped.
    """
    keyed_bars = parse_bars(bars).select(
        pmod(xxhash64("symbol"), NUM_SYMBOL_GROUPS).alias("symbol_group"),
        floor(unix_date("date") / DAYS_PER_STATE_KEY).alias("span"),
        "symbol",
        unix_date("date").alias("day"),
        unix_micros("fetched_at").alias("fetched"),
        "bar_id",
        *PRICE_COLUMNS,
    )
    changes = (
        keyed_bars.where(isnotnull("day"))
        .mapInArrow(_pack_bars, PACKED_BARS_SCHEMA)
        .groupBy("symbol_group", "span")
        .applyInPandasWithState(
            _update_state,
            PACKED_CHANGES_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(_unpack_changes, CHANGE_SCHEMA)
    )
    return changes.select(
        "symbol",
        date_from_unix_date("day").alias("date"),
        "version",
        "bar_id",
        when(col("version") == 1, "inserted").otherwise("updated").alias("action"),
        *PRICE_COLUMNS,
        "old_close",
    )


def get_current_prices(changes: DataFrame) -> DataFrame:
    """Rebuild the current daily price table from a stored change feed."""
    latest = first_per_key(changes, ["symbol", "date"], [desc("version")])
    return latest.select("symbol", "date", *PRICE_COLUMNS)


def apply_bars(
    stored: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Upsert ``incoming`` bars into the ``stored`` bars by day; both are ``BAR_DTYPE`` arrays.

    Returns the updated current bars and a ``CHANGE_DTYPE`` array of changes.
    """
    incoming = incoming.take(np.argsort(incoming["bar_id"], stable=True))
    bars = _filter_out_stale_bars(np.concatenate([stored, incoming], dtype=BAR_DTYPE))
    is_first_of_day = np.append(True, bars["day"][1:] != bars["day"][:-1])
    prices = bars["prices"]
    prev_prices = np.where(is_first_of_day[:, None], np.nan, np.roll(prices, 1, axis=0))
    has_same_prices = (
        (prices == prev_prices) | (np.isnan(prices) & np.isnan(prev_prices))
    ).all(axis=1)
    is_change = (bars["version"] == 0) & (is_first_of_day | ~has_same_prices)

    increments = bars["version"] + is_change
    running_total = np.cumsum(increments)
    bars["version"] = running_total - np.maximum.accumulate(
        np.where(is_first_of_day, running_total - increments, 0)
    )

    changes = np.empty(np.count_nonzero(is_change), CHANGE_DTYPE)
    for name in ("day", "version", "bar_id"):
        changes[name] = bars[name][is_change]
    for name, values in zip(PRICE_COLUMNS, prices[is_change].T):
        changes[name] = values
    changes["old_close"] = prev_prices[is_change, PRICE_COLUMNS.index("close")]
    return bars.compress(np.roll(is_first_of_day, -1)), changes


def _filter_out_stale_bars(bars: np.ndarray) -> np.ndarray:
    """Sort ``bars`` by day and drop any that arrived after a newer bar for the same day."""
    bars = bars.take(np.argsort(bars["day"], stable=True))
    ranks = np.argsort(np.lexsort((bars["bar_id"], bars["fetched"], bars["day"])))
    return bars.compress(ranks == np.maximum.accumulate(ranks))


def _pack_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize bars into binary rows, each covering a single symbol and date range."""
    for batch in filter(len, batches):
        bars = np.zeros(len(batch), BAR_DTYPE)
        for name in ("day", "fetched", "bar_id"):
            bars[name] = batch[name].fill_null(np.iinfo(BAR_DTYPE[name]).min)
        bars["prices"] = np.column_stack([batch[name] for name in PRICE_COLUMNS])
        symbol_ids = (
            batch["symbol"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        spans = batch["span"].to_numpy()
        order = np.lexsort((spans, symbol_ids))
        starts, packed = _pack_records(
            bars.take(order), symbol_ids[order], spans[order]
        )
        keys = batch.select(["symbol_group", "span", "symbol"]).take(order[starts])
        yield keys.append_column("bars", packed)


def _update_state(
    key: tuple[int, int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a batch's packed bars to the state for ``key`` and yield the packed changes."""
    known_symbols, stored_bytes = state.get if state.exists else ([], b"")
    symbols, incoming = _index_symbols_and_bars(known_symbols, frames)
    current = np.frombuffer(stored_bytes, BAR_DTYPE)
    order = np.argsort(incoming["bar_id"], stable=True)
    for start in range(0, len(order), BARS_PER_CHUNK):
        current, changes = apply_bars(
            current, incoming.take(order[start : start + BARS_PER_CHUNK])
        )
        if len(changes):
            symbol_ids, day_offsets = np.divmod(changes["day"], DAYS_PER_STATE_KEY)
            changes["day"] = key[1] * DAYS_PER_STATE_KEY + day_offsets
            starts, packed = _pack_records(changes, symbol_ids)
            yield pd.DataFrame(
                {"symbol": symbols[symbol_ids[starts]], "changes": np.asarray(packed)}
            )
    if current.tobytes() != stored_bytes:
        state.update((symbols.tolist(), current.tobytes()))


def _index_symbols_and_bars(
    known_symbols: list[str], frames: Iterator[pd.DataFrame]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a state entry's symbols (new ones appended) and incoming bars with its day indexes."""
    symbol_to_id = {symbol: i for i, symbol in enumerate(known_symbols)}
    buffer = bytearray()
    for frame in frames:
        symbol_ids = np.array(
            [
                symbol_to_id.setdefault(s, len(symbol_to_id))
                for s in frame["symbol"].tolist()
            ]
        )
        row_indices, bars = _unpack_records(frame["bars"].tolist(), BAR_DTYPE)
        bars["day"] = (
            symbol_ids[row_indices] * DAYS_PER_STATE_KEY
            + bars["day"] % DAYS_PER_STATE_KEY
        )
        buffer += bars.tobytes()
    return np.array(list(symbol_to_id), object), np.frombuffer(buffer, BAR_DTYPE)


def _unpack_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, changes = _unpack_records(
            batch["changes"].to_pylist(), CHANGE_DTYPE
        )
        columns = {
            name: pa.array(changes[name], from_pandas=True)
            for name in CHANGE_DTYPE.names
        }
        yield pa.record_batch({"symbol": batch["symbol"].take(row_indices), **columns})


def _pack_records(
    records: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split ``records`` into small chunks with equal ``keys``; return start indexes and bytes."""
    is_boundary = np.r_[True, np.diff(keys).any(axis=0), True]
    is_boundary[::BARS_PER_ROW] = True
    boundaries = np.flatnonzero(is_boundary)
    offsets = pa.array(boundaries * records.itemsize, pa.int32())
    buffers = [*offsets.buffers(), pa.py_buffer(records.tobytes())]
    return boundaries[:-1], pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    )


def _unpack_records(
    packed_rows: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed rows; return each record's source row index and the records."""
    row_indices = np.repeat(
        np.arange(len(packed_rows)), [len(row) // dtype.itemsize for row in packed_rows]
    )
    return row_indices, np.frombuffer(bytearray().join(packed_rows), dtype)
