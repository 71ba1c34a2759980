"""Pack documents into training sequences using best-fit decreasing with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces are placed longest first, each in the fullest bin that has enough capacity
and contains nothing from the same source or duplicate cluster.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. This
spreads a skewed source or cluster over all shards and makes the result independent of the input
partitioning.
"""

from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerlake.execution import materialize

# A bin id is the shard id times this value, plus the bin's index within the shard.
BINS_PER_SHARD = 1 << 32

ALL_BITS_MASK = -1


@dataclass(slots=True)
class Bin:
    """A sequence being packed, with bitmasks of the sources and duplicate clusters it contains."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """A segment tree of open bins, indexed by residual capacity.

    Each node caches the sources and clusters known to be common to all bins in its subtree, so the
    search can skip a whole range of bins blocked by a dominant source or cluster.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._bins: dict[int, list[Bin]] = {}
        self._sources = [ALL_BITS_MASK] * (2 * self._leaves)
        self._clusters = [ALL_BITS_MASK] * (2 * self._leaves)

    def add(self, open_bin: Bin) -> None:
        """Insert a bin, making it available to later pieces."""
        node = self._leaves + open_bin.residual
        self._bins.setdefault(node, []).append(open_bin)
        while node:
            self._sources[node] &= open_bin.sources
            self._clusters[node] &= open_bin.clusters
            node >>= 1

    def take_tightest(self, size: int, source_bit: int, cluster_bit: int) -> Bin | None:
        """Pop the best-fitting conflict-free bin for ``size``; ties go to the last one added."""
        sources, clusters = self._sources, self._clusters
        node = self._leaves + size
        while True:
            is_empty = sources[node] == ALL_BITS_MASK
            if not (
                is_empty or sources[node] & source_bit or clusters[node] & cluster_bit
            ):
                if node < self._leaves:
                    node *= 2
                    continue
                if best_bin := self._take_from(node, source_bit, cluster_bit):
                    return best_bin
            while node & 1:
                node >>= 1
                if not node:
                    return None
                sources[node] = sources[2 * node] & sources[2 * node + 1]
                clusters[node] = clusters[2 * node] & clusters[2 * node + 1]
            node += 1

    def _take_from(self, leaf: int, source_bit: int, cluster_bit: int) -> Bin | None:
        bins = self._bins[leaf]
        common_sources = common_clusters = ALL_BITS_MASK
        for index in reversed(range(len(bins))):
            if not (
                bins[index].sources & source_bit or bins[index].clusters & cluster_bit
            ):
                return bins.pop(index)
            common_sources &= bins[index].sources
            common_clusters &= bins[index].clusters
        self._sources[leaf], self._clusters[leaf] = common_sources, common_clusters
        return None


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Place pieces in input order and return each one's bin index and offset within the bin."""
    bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for size, source_bit, cluster_bit in zip(
        sizes,
        _assign_conflict_bits(sources),
        _assign_conflict_bits(clusters),
        strict=True,
    ):
        best_bin = bins.take_tightest(size, source_bit, cluster_bit)
        if best_bin is None:
            best_bin = Bin(num_bins, capacity)
            num_bins = num_bins + 1
        placements.append((best_bin.number, capacity - best_bin.residual))
        best_bin.residual -= size
        best_bin.sources |= source_bit
        best_bin.clusters |= cluster_bit
        bins.add(best_bin)
    return placements


def pack_documents(
    docs: DataFrame, capacity: int = 2048, shard_size: int = 8192
) -> DataFrame:
    """Assign ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster_id``) to bins.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster_id``, the piece's ``token_start``
    in its document, its ``n_tokens``, its ``bin_id`` and its ``bin_offset`` in that bin.

    A null source or cluster never conflicts, so an all-null column disables that constraint. A
    null, zero or negative length produces one zero-length piece. Duplicate rows are packed
    separately, and pieces of equal length are ordered by id, nulls last. ``shard_size`` is the mean
    number of pieces per shard; larger shards pack slightly more efficiently.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    length = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(length - 1, lit(0)), lit(capacity))
    pieces = materialize(
        docs.select(
            "doc_id",
            "source",
            "cluster_id",
            explode(starts).alias("token_start"),
            "n_tokens",
        ).withColumn("n_tokens", least(length - col("token_start"), lit(capacity)))
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.columns[:-1]),
    ]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        columns = [
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
        ]
        bin_indices, offsets = zip(*best_fit(*columns, capacity), strict=True)
        base_id = key[0].as_py() * BINS_PER_SHARD
        shard = shard.append_column(
            "bin_id", pa.array(base_id + index for index in bin_indices)
        )
        return shard.append_column("bin_offset", pa.array(offsets))

    num_shards = pieces.count() // shard_size + 1
    schema = pieces.schema.toNullable().add("bin_id", "long").add("bin_offset", "long")
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64(*pieces.columns), lit(num_shards))
    )
    # Pieces are small but slow to pack, so size-based partitioning would create too few tasks.
    num_tasks = min(num_shards, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    return (
        sharded.repartition(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def _assign_conflict_bits(values: Sequence[Hashable]) -> list[int]:
    """Assign a distinct bit to each repeated value; other values cannot conflict and get zero."""
    counts = Counter(value for value in values if value is not None)
    repeated = (value for value, count in counts.most_common() if count > 1)
    bit_by_value = {value: 1 << index for index, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]
