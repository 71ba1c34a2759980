"""Vectorised forward algorithm: sum path weights over a batch of sequences in log space.

All sequences advance together, one position per step. To limit the number of steps, long sequences
are split into chunks that are processed in parallel. Sums are propagated exactly across chunk
boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

CHUNK_POSITIONS = 1024

# Finite substitute for log(0). Unlike -inf, subtracting it from itself does not produce NaN.
LOG_ZERO = -1e30


class Edges(NamedTuple):
    """Edges that all point in the same direction, each with one or more log weights."""

    tails: np.ndarray
    heads: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Edges":
        """Return the edges at ``indices``."""
        return Edges(*(field.take(indices, axis=0) for field in self))

    def by_turn(self, steps: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Group edges by the step at which their tail node is processed, in ascending order."""
        tails, heads, weights = self.take(np.argsort(steps[self.tails], stable=True))
        bounds = [0, *np.flatnonzero(np.diff(steps[tails])) + 1, len(tails)]
        return ((tails[a:b], heads[a:b], weights[a:b]) for a, b in pairwise(bounds))


def sum_paths(edges: Edges, distances: np.ndarray) -> np.ndarray:
    """Return the log of the total path weight to each node, given its distance from its origin."""
    totals = np.full((len(distances), *edges.weights.shape[1:]), LOG_ZERO)
    totals[distances == 0] = 0
    steps = (distances % CHUNK_POSITIONS).astype(np.int16)
    if distances.max() >= CHUNK_POSITIONS:
        chunks = distances // CHUNK_POSITIONS
        crosses = chunks[edges.tails] != chunks[edges.heads]
        cross_edges, edges = (
            edges.take(np.flatnonzero(mask)) for mask in (crosses, ~crosses)
        )
        for tails, heads, weights in _build_shortcut_edges(
            edges, cross_edges, steps
        ).by_turn(chunks):
            np.logaddexp.at(totals, heads, totals[tails] + weights)
    return _propagate_totals(totals, edges, steps)


def _build_shortcut_edges(
    inner_edges: Edges, cross_edges: Edges, steps: np.ndarray
) -> Edges:
    """Collapse the paths from each chunk entry node through each outgoing edge into one edge."""
    direction = np.sign(cross_edges.heads[0] - cross_edges.tails[0])
    shortcuts = []
    for entry_step in np.union1d(steps[cross_edges.heads], [0]):
        totals = np.full((len(steps), *inner_edges.weights.shape[1:]), LOG_ZERO)
        totals[steps == entry_step] = 0
        weights = (
            _propagate_totals(totals, inner_edges, steps)[cross_edges.tails]
            + cross_edges.weights
        )
        entry_nodes = cross_edges.tails + direction * (
            entry_step - steps[cross_edges.tails]
        )
        shortcuts.append((entry_nodes, cross_edges.heads, weights))
    return Edges(*map(np.concatenate, zip(*shortcuts, strict=True)))


def _propagate_totals(
    totals: np.ndarray, edges: Edges, steps: np.ndarray
) -> np.ndarray:
    for tails, heads, weights in edges.by_turn(steps):
        incoming = totals.take(tails, axis=0) + weights
        current = totals.take(heads, axis=0)
        larger = np.maximum(incoming, current)
        smaller = np.minimum(incoming, current)
        totals[heads] = larger + np.log1p(np.exp((smaller - larger).clip(min=-40)))
    return totals
