"""Count pairs of ids using a tiled co-occurrence matrix.

Ids are frequency ranks, so most occurrences fall into the few tiles near the origin. Those are
counted in dense arrays, with no hashing or sorting. The many sparse tiles are counted together as a
sorted coordinate list.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

SIDE_BITS = 8
CELL_BITS = 2 * SIDE_BITS

# A tile is dense if it has at least one occurrence per this many cells. This also bounds the memory
# used by dense tiles to a multiple of the number of occurrences.
CELLS_PER_OCCURRENCE = 8


class PairCounts(NamedTuple):
    """Distinct id pairs and their occurrence counts."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray


def count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None = None
) -> PairCounts:
    """Count pairs of non-negative 64-bit ids, optionally weighted by ``weights``.

    Weighted totals are exact below 2 ** 53.
    """
    side_mask = (1 << SIDE_BITS) - 1
    tiles_per_row = (right.max(initial=0) >> SIDE_BITS) + 1
    tile_codes, tiles = pd.factorize(
        (left >> SIDE_BITS) * tiles_per_row + (right >> SIDE_BITS)
    )
    is_dense = np.bincount(tile_codes) * CELLS_PER_OCCURRENCE >= 1 << CELL_BITS

    # Assign the first slots to dense tiles so that they all fit in one counter array.
    tile_order = np.argsort(~is_dense, stable=True)
    slots = np.empty_like(tile_order)
    slots[tile_order] = np.arange(len(tiles))
    addresses = (
        slots[tile_codes] << CELL_BITS
        | (left & side_mask) << SIDE_BITS
        | right & side_mask
    )
    dense_mask = is_dense[tile_codes]
    partial_counts = [
        count_fn(addresses[mask], None if weights is None else weights[mask])
        for count_fn, mask in ((_count_dense, dense_mask), (_count_sparse, ~dense_mask))
    ]
    pair_addresses, counts = (
        np.concatenate(arrays) for arrays in zip(*partial_counts, strict=True)
    )

    tile_rows, tile_columns = np.divmod(tiles[tile_order], tiles_per_row)
    pair_slots = pair_addresses >> CELL_BITS
    return PairCounts(
        tile_rows[pair_slots] << SIDE_BITS | pair_addresses >> SIDE_BITS & side_mask,
        tile_columns[pair_slots] << SIDE_BITS | pair_addresses & side_mask,
        counts,
    )


def _count_dense(
    addresses: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    counts = np.bincount(addresses, weights)
    unique_addresses = np.flatnonzero(counts)
    return unique_addresses, counts[unique_addresses].astype(np.int64)


def _count_sparse(
    addresses: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    if weights is None:
        return np.unique(addresses, return_counts=True)
    unique_addresses, inverse = np.unique(addresses, return_inverse=True)
    return unique_addresses, np.bincount(inverse, weights).astype(np.int64)


def find_pairs(
    known_left: np.ndarray, known_right: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of each pair among the distinct known pairs, or -1 if it is not found."""
    (rows, left_ids), (columns, right_ids) = pd.factorize(known_left), pd.factorize(
        known_right
    )
    row = pd.Index(left_ids).get_indexer(left)
    column = pd.Index(right_ids).get_indexer(right)
    lookup_keys = np.where(
        (row >= 0) & (column >= 0), row * len(right_ids) + column, -1
    )
    return pd.Index(rows * len(right_ids) + columns).get_indexer(lookup_keys)
