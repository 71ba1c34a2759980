"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree built from a small sample partitions the space into cells. A point's neighbours within
its own cell bound its search radius, and the point is replicated only to cells within that radius.
The sample affects how balanced the cells are, but never the result.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.execution import materialize
from ledgerlake.operators.selection import top_n_per_key

POINTS_PER_CELL = 1024
SAMPLES_PER_CELL = 16
MAX_SAMPLE_SIZE = 200_000

# Number of pairwise distances that a task holds in memory at a time.
DISTANCES_PER_CHUNK = 1 << 20


class Split(NamedTuple):
    """An internal k-d tree node; each child is another split or a cell ID."""

    dimension: int
    threshold: float
    below: "Split | int"
    above: "Split | int"


def find_nearest_neighbours(
    points: DataFrame, key: str, k: int, cell_points: int = POINTS_PER_CELL
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by ``vector``, breaking ties by smallest key.

    The result has ``key``, ``place``, ``peer`` and ``distance``. Duplicate vectors are queried
    once, and at most ``k + 1`` rows per vector are kept as candidate neighbours.
    ``points`` is read twice, so materialize it first.
    """
    k_with_self = k + 1
    candidates = materialize(
        top_n_per_key(
            points.select(col(key).alias("peer"), "vector"),
            ["vector"],
            ["peer"],
            k_with_self,
        )
    )
    tree = _build_tree_from_sample(candidates, cell_points)
    cell_candidates = _replicate_to_cells(
        candidates.withColumn("reach", lit(0.0)), tree
    )

    def compute_search_radius(cell: pa.Table) -> pa.Table:
        queries = cell.filter(pc.field("place") == 1).select(["vector"])
        radius = np.full(len(queries), np.inf)
        if len(cell) >= k_with_self:
            radius = _find_nearest_in_cell(
                _to_matrix(queries), _to_matrix(cell), k_with_self
            )[1][:, -1]
        return queries.append_column("reach", pa.array(radius))

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("peer")
        neighbour_indices, distances = _find_nearest_in_cell(
            _to_matrix(queries), _to_matrix(cell), k_with_self
        )
        query_indices = np.repeat(np.arange(len(queries)), neighbour_indices.shape[1])
        return pa.table(
            {
                "vector": queries["vector"].take(query_indices),
                "peer": cell["peer"].take(neighbour_indices.ravel()),
                "distance": distances.ravel(),
            }
        )

    search_radii = cell_candidates.groupBy("cell").applyInArrow(
        compute_search_radius, "vector array<double>, reach double"
    )
    cell_neighbours = (
        _replicate_to_cells(search_radii, tree)
        .groupBy("cell")
        .cogroup(cell_candidates.groupBy("cell"))
        .applyInArrow(search_cell, "vector array<double>, peer string, distance double")
    )
    # Materialize so that Spark can split the skewed join when many rows share a vector.
    nearest = materialize(
        top_n_per_key(cell_neighbours, ["vector"], ["distance", "peer"], k_with_self)
    )
    neighbours = points.join(nearest, "vector").filter(col(key) != col("peer"))
    return top_n_per_key(neighbours, [key], ["distance", "peer"], k).select(
        key, "place", "peer", "distance"
    )


def _build_tree_from_sample(points: DataFrame, cell_points: int) -> Split | int:
    fraction = min(
        1.0, SAMPLES_PER_CELL / cell_points, MAX_SAMPLE_SIZE / max(points.count(), 1)
    )
    sample = points.select("vector").sample(fraction, seed=0).collect()
    return _build_kd_tree(np.array([row.vector for row in sample]), itertools.count())


def _build_kd_tree(sample: np.ndarray, cell_ids: Iterator[int]) -> Split | int:
    """Split recursively at the mean of the highest-variance dimension, also isolating outliers."""
    if len(sample) > SAMPLES_PER_CELL:
        dimension = int(sample.var(axis=0).argmax())
        threshold = float(sample[:, dimension].mean())
        is_below = sample[:, dimension] <= threshold
        if is_below.any() and not is_below.all():
            children = (
                _build_kd_tree(sample[mask], cell_ids) for mask in (is_below, ~is_below)
            )
            return Split(dimension, threshold, *children)
    return next(cell_ids)


def _replicate_to_cells(df: DataFrame, tree: Split | int) -> DataFrame:
    """Replicate each row to every ``cell`` within radius ``reach`` of its ``vector``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _to_matrix(batch)
            radius = batch["reach"].to_numpy()
            assignments = _find_cells_in_radius(
                tree, points, radius, np.arange(len(batch)), np.zeros_like(points)
            )
            cell_ids, indices_per_cell = zip(*assignments, strict=True)
            row_cell_ids = np.repeat(
                cell_ids, [len(indices) for indices in indices_per_cell]
            )
            yield batch.take(np.concatenate(indices_per_cell)).append_column(
                "cell", pa.array(row_cell_ids)
            )

    return df.mapInArrow(assign_cells, f"{df.schema.toDDL()}, cell bigint")


def _find_cells_in_radius(
    tree: Split | int,
    points: np.ndarray,
    radius: np.ndarray,
    indices: np.ndarray,
    box_distances: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield cell IDs under ``tree`` with the indices of points whose radius intersects the cell.

    ``box_distances`` holds each point's per-dimension distance to the bounding box of ``tree``.
    """
    if isinstance(tree, int):
        yield tree, indices
        return
    offset = points[indices, tree.dimension] - tree.threshold
    children = ((tree.below, offset, offset <= 0), (tree.above, -offset, offset > 0))
    for child, signed_distance, is_same_side in children:
        child_distances = box_distances.copy()
        child_distances[:, tree.dimension] = np.maximum(
            box_distances[:, tree.dimension], signed_distance
        )
        in_radius = is_same_side | (
            (radius[indices] > 0)
            & (np.linalg.norm(child_distances, axis=1) <= radius[indices])
        )
        if in_radius.any():
            yield from _find_cells_in_radius(
                child, points, radius, indices[in_radius], child_distances[in_radius]
            )


def _find_nearest_in_cell(
    queries: np.ndarray, cell: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's ``k`` nearest points, with ties in cell order."""
    k = min(k, len(cell))
    indices = np.empty((len(queries), k), dtype=np.int64)
    squared_distances = np.empty((len(queries), k))
    chunk_size = max(1, DISTANCES_PER_CHUNK // max(len(cell), 1))
    for start in range(0, len(queries) if k else 0, chunk_size):
        chunk = queries[start : start + chunk_size]
        rows = np.arange(len(chunk))
        pairwise_squared = sum(
            (query_coords[:, None] - cell_coords) ** 2
            for query_coords, cell_coords in zip(chunk.T, cell.T)
        )
        for rank in range(k):
            nearest = pairwise_squared.argmin(axis=1)
            indices[start + rows, rank] = nearest
            squared_distances[start + rows, rank] = pairwise_squared[rows, nearest]
            pairwise_squared[rows, nearest] = np.inf
    return indices, np.sqrt(squared_distances)


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(table["vector"]).to_numpy()
    return values.reshape(len(table), -1 if len(table) else 0)
