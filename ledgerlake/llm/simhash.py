"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, matched by Hamming distance in a trie self-join,
and grouped into connected components, so exact duplicates are never expanded into pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from ledgerlake.execution import materialize
from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.hamming_join import find_spanning_edges
from ledgerlake.llm.rows import select_one_row_per_key, row_key
from ledgerlake.llm.shingles import shingle_hashes
from ledgerlake.operators.components import (
    MAX_EDGES_PER_TASK,
    find_connected_components,
)
from ledgerlake.operators.skew import salted_join, compute_salt, salt_bitmap_agg

# Summing hashes under this mask counts eight bit positions at once, one per byte, for up to
# 255 hashes.
LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. ``trie_size`` only limits memory use per task."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    trie_size: int = 100_000


def fingerprint(text: Column | str, rules: SimHashConfig = SimHashConfig()) -> Column:
    """Return the 64-bit SimHash: the bits set in over half of a text's XXH64 word shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by
    frequency. A text with too few words is one shingle; a null or blank text has fingerprint zero.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            _majority_bits(*shingle_hashes(texts, rules.shingle_words, rules.seed))
        )

    return map_texts(text, kernel, "long").alias("fingerprint")


def near_duplicates(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``text`` is dropped, existing columns with the two new names are replaced, and other
    columns pass through. Duplicate rows are preserved. Null and blank texts match like any others.
    """
    passthrough = (
        struct("*").dropFields("text", "fingerprint", "component_id").alias("row")
    )
    rows = materialize(docs.select(passthrough, *_fingerprint_columns(rules)))
    fingerprints = _cluster_fingerprints(rows, rules)
    representatives = fingerprints.groupBy("root").agg(
        F.min("row_key").alias("leader"), salt_bitmap_agg()
    )
    assignments = salted_join(fingerprints, representatives, ["root"]).select(
        "fingerprint", "lanes", "leader"
    )
    return salted_join(rows, assignments, ["fingerprint"]).select(
        "row.*", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one full row per component, choosing the smallest id (nulls last)."""
    fingerprints = _cluster_fingerprints(
        docs.select(*_fingerprint_columns(rules)), rules
    )
    return select_one_row_per_key(
        docs, fingerprints.groupBy("root").agg(F.min("row_key").alias("row_key"))
    )


def _fingerprint_columns(rules: SimHashConfig) -> list[Column]:
    return [row_key(), compute_salt("doc_id"), fingerprint("text", rules)]


def _cluster_fingerprints(rows: DataFrame, rules: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its smallest ``row_key`` and its component ``root``."""
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("row_key").alias("row_key"), salt_bitmap_agg()
        )
    )
    edges = materialize(
        find_spanning_edges(fingerprints, rules.max_distance, rules.trie_size)
    )
    roots = find_connected_components(
        edges.coalesce(edges.count() // MAX_EDGES_PER_TASK + 1)
    )
    return fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumns(
        {"root": coalesce("root", "fingerprint"), "lane": compute_salt("fingerprint")}
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's ``counts[i]`` consecutive hashes."""
    text_starts = (np.cumsum(counts) - counts)[counts > 0]
    chunk_starts = np.union1d(text_starts, np.arange(0, len(hashes), 255))
    packed_counts = [
        np.add.reduceat(hashes >> bit & LOW_BIT_OF_EACH_BYTE, chunk_starts)
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [packed.view(np.uint8) for packed in packed_counts], axis=1
    ).reshape(-1, 64)
    bit_counts = np.zeros((len(counts), 64), np.int64)
    bit_counts[counts > 0] = np.add.reduceat(
        chunk_counts, np.searchsorted(chunk_starts, text_starts), dtype=np.int64
    )
    return np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view(
        np.int64
    )
