"""Find each company's most correlated peers exactly, without emitting all pairs.

Each cohort (one industry and market cap group) is split into blocks of bounded size. A task takes
two blocks, computes their correlations with a few matrix products and emits only each symbol's top
peers. A large cohort therefore increases the number of tasks, not their size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from ledgerlake.operators.market import MIN_RETURN_DAYS
from ledgerlake.operators.selection import top_n_per_key

COHORT_KEY = ("industry", "market_cap_group")
SYMBOLS_PER_BLOCK = 1024
TOP_PEER_COUNT = 3

# Correlations that agree to this many decimals are tied; the rest is floating-point noise.
TIE_DECIMALS = 12

# A series is constant if its centered sum of squares is at most this fraction of the raw one.
ZERO_VARIANCE_TOLERANCE = 1e-13

MATCH_SCHEMA = (
    "symbol string, peer_symbol string, common_days bigint, correlation double"
)


def assign_cohort_blocks(
    companies: DataFrame, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return companies that have peers, with their ``block`` and their cohort's ``blocks`` count."""
    members = companies.select("symbol", *COHORT_KEY).dropna()
    cohort_sizes = members.groupBy(*COHORT_KEY).count().filter(col("count") > 1)
    num_blocks = ceil(col("count") / block_symbols)
    block = pmod(xxhash64("symbol"), num_blocks)
    return members.join(cohort_sizes, list(COHORT_KEY)).select(
        "symbol", *COHORT_KEY, num_blocks.alias("blocks"), block.alias("block")
    )


def find_top_correlated_peers(
    returns: DataFrame, members: DataFrame, top_n: int = TOP_PEER_COUNT
) -> DataFrame:
    """Find the ``top_n`` peers by return correlation for each ``assign_cohort_blocks`` row."""
    history = collect_list(struct(unix_date("date").alias("day"), "daily_return"))
    tiles = (
        returns.groupBy("symbol")
        .agg(history["day"].alias("days"), history["daily_return"].alias("returns"))
        .filter(array_size("days") >= MIN_RETURN_DAYS)
        .join(members, "symbol")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def find_tile_peers(tile: pa.Table) -> pa.Table:
        return _top_peers_in_tile(tile.sort_by("symbol"), top_n)

    matches = tiles.groupBy(*COHORT_KEY, "low", "high").applyInArrow(
        find_tile_peers, MATCH_SCHEMA
    )
    order_by = [rint(col("correlation") * 10.0**TIE_DECIMALS).desc(), "peer_symbol"]
    return top_n_per_key(matches, ["symbol"], order_by, top_n).select(
        "symbol", "place", "peer_symbol", "common_days", "correlation"
    )


def _top_peers_in_tile(tile: pa.Table, top_n: int) -> pa.Table:
    values, mask = _build_returns_matrix(tile)
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    days, correlation = _correlate(values[left], mask[left], values[right], mask[right])
    if low[0] == high[0]:
        np.fill_diagonal(correlation, np.nan)
        views = [(left, right, days, correlation)]
    else:
        views = [(left, right, days, correlation), (right, left, days.T, correlation.T)]
    return pa.concat_tables(
        _top_peers_per_row(tile["symbol"], *view, top_n) for view in views
    )


def _build_returns_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled symbol-by-day returns matrix and a mask that is 1 where data exists."""
    rows = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["days"]).to_numpy()
    )
    unique_days, columns = np.unique(
        pc.list_flatten(tile["days"]).to_numpy(), return_inverse=True
    )
    values, mask = np.zeros((2, len(tile), len(unique_days)))
    values[rows, columns] = pc.list_flatten(tile["returns"]).to_numpy()
    mask[rows, columns] = 1
    return values, mask


def _correlate(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return common-day counts and Pearson correlations; NaN for too few days or zero variance."""
    days = mask_x @ mask_y.T
    sum_x, sum_sq_x = x @ mask_y.T, x**2 @ mask_y.T
    sum_y, sum_sq_y = mask_x @ y.T, mask_x @ y.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_ss_x = sum_sq_x - sum_x**2 / days
        centered_ss_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(
            centered_ss_x * centered_ss_y
        )
    is_valid = (
        (days >= MIN_RETURN_DAYS)
        & (centered_ss_x > sum_sq_x * ZERO_VARIANCE_TOLERANCE)
        & (centered_ss_y > sum_sq_y * ZERO_VARIANCE_TOLERANCE)
    )
    return days, np.where(is_valid, correlation.clip(-1, 1), np.nan)


def _top_peers_per_row(
    symbols: pa.ChunkedArray,
    symbol_indices: np.ndarray,
    peer_indices: np.ndarray,
    days: np.ndarray,
    correlation: np.ndarray,
    top_n: int,
) -> pa.Table:
    top_indices = np.argsort(-correlation.round(TIE_DECIMALS), axis=1, kind="stable")[
        :, :top_n
    ]
    rows, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(correlation, top_indices, axis=1))
    )
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "symbol": symbols.take(symbol_indices[rows]),
            "peer_symbol": symbols.take(peer_indices[columns]),
            "common_days": days[rows, columns].astype(np.int64),
            "correlation": correlation[rows, columns],
        }
    )
