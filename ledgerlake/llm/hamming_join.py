"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Subtrees are traversed in pairs, and a pair is pruned as soon as the Hamming distance between their
prefixes exceeds the maximum distance, ``budget``.

A single trie of all fingerprints would not fit in one task, so the bits are split into
``budget + 1`` bands. By the pigeonhole principle, any two fingerprints within that distance agree
on a whole band, so it is enough to self-join one trie per band value. Oversized tries are split
recursively on the bits that vary within them. No matches are lost.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from ledgerlake.execution import materialize
from ledgerlake.operators.components import union_sets
from ledgerlake.operators.skew import (
    salted_join,
    compute_salt,
    salt_bitmap_agg,
    set_bit_positions,
)

# Maximum node pairs processed per step; the rest stay on a stack.
PAIRS_PER_STEP = 1 << 16


def find_spanning_edges(
    df: DataFrame, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting the distinct ``fingerprint`` values of ``df``.

    The edges give the same connected components as all pairs within ``max_distance``, but each trie
    emits fewer edges than it has leaves. No trie has more than ``max_trie_size`` leaves, unless
    they are all within ``max_distance`` of each other.
    """
    leaves = _partition_into_tries(df, max_distance, max_trie_size)
    return (
        leaves.repartition("trie")
        .sortWithinPartitions("trie", "fingerprint")
        .mapInArrow(
            partial(_link_partition, budget=max_distance), "node long, root long"
        )
    )


class TrieForest:
    """Path-compressed binary tries over ``keys``, which are sorted within each of ``trie_ids``.

    Node ``i`` is the leaf for key ``i``; node ``len(keys) + i`` is the branch node between that
    leaf and the next. ``open_bits`` masks the bits not yet fixed by a node's prefix.
    """

    def __init__(self, trie_ids: np.ndarray, keys: np.ndarray):
        size = len(keys)
        masks = np.where(trie_ids[1:] == trie_ids[:-1], keys[1:] ^ keys[:-1], 0)
        for shift in (1, 2, 4, 8, 16, 32):
            masks |= masks >> shift
        self.paths = np.concatenate([keys, keys[:-1]])
        self.open_bits = np.concatenate([np.zeros(size, np.uint64), masks])
        self.children = np.zeros((2, len(self.paths)), np.int64)

        first_leaf = np.arange(len(self.paths))
        last_leaf = np.arange(len(self.paths))
        root_by_start = np.arange(size)
        root_by_end = np.arange(size)
        for level in np.unique(masks[masks > 0]):
            splits = np.flatnonzero(masks == level)
            parents = size + splits
            left = root_by_end[splits]
            right = root_by_start[splits + 1]
            self.children[:, parents] = left, right
            first_leaf[parents], last_leaf[parents] = first_leaf[left], last_leaf[right]
            root_by_start[first_leaf[parents]] = root_by_end[last_leaf[parents]] = (
                parents
            )

    def close_leaves(self, budget: int) -> Iterator[np.ndarray]:
        """Yield, in batches, all same-trie leaf pairs that differ in at most ``budget`` bits."""
        stack = [self.children[:, self.open_bits > 0]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            paths = self.paths[pairs]
            open_bits = self.open_bits[pairs]
            suffix_mask = open_bits[0] | open_bits[1]
            is_close = np.bitwise_count((paths[0] ^ paths[1]) & ~suffix_mask) <= budget
            yield pairs[:, is_close & (suffix_mask == 0)]

            higher_first = np.where(open_bits[0] >= open_bits[1], pairs, pairs[::-1])
            higher, lower = higher_first[:, is_close & (suffix_mask > 0)]
            if len(higher):
                stack.append(
                    np.stack([self.children[:, higher].ravel(), np.tile(lower, 2)])
                )


def _partition_into_tries(df: DataFrame, budget: int, max_trie_size: int) -> DataFrame:
    bits = 1 << np.arange(64)
    masks = np.array([bits[band :: budget + 1].sum() for band in range(budget + 1)])
    pending = df.select("fingerprint", lit(0).alias("trie"), lit(masks).alias("parts"))
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    finished = []
    while True:
        leaves = pending.withColumn("part", explode("parts")).select(
            xxhash64("trie", "part", expr("fingerprint & part")).alias("trie"),
            "fingerprint",
            compute_salt("fingerprint"),
        )
        oversized = materialize(
            leaves.groupBy("trie")
            .agg(F.count("*").alias("size"), varying_bits, salt_bitmap_agg())
            .filter((col("size") > max_trie_size) & (bit_count("varying") > budget))
            .select("trie", "lanes", _parts(col("varying"), budget + 1))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, leaves).select(
                "trie", "fingerprint"
            )
        joined = materialize(salted_join(leaves, oversized, ["trie"]))
        finished.append(joined.filter(isnull("parts")).drop("parts"))
        pending = joined.filter(isnotnull("parts"))


def _parts(bits: Column, count: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``count`` band masks."""

    def build_mask(band: int) -> Column:
        positions = F.filter(set_bit_positions(bits), lambda _, i: i % count == band)
        zero = lit(0).cast("long")
        one = lit(1).cast("long")
        return aggregate(
            positions,
            zero,
            lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    return array(*map(build_mask, range(count))).alias("parts")


def _link_partition(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for trie_ids, keys in _rebatch_by_trie(batches):
        roots = leaves = np.arange(len(keys))
        for pairs in TrieForest(trie_ids, keys.astype(np.uint64)).close_leaves(budget):
            roots = union_sets(roots, pairs)
        yield pa.record_batch({"node": keys, "root": keys[roots]}).filter(
            roots != leaves
        )


def _rebatch_by_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no trie spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_trie_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_trie_start]
            buffer = buffer[:, last_trie_start:]
    if buffer.size:
        yield buffer
