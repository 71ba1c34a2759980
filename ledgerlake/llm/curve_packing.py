"""Pack documents into training sequences so that adjacent documents are similar.

Each document's tokens are feature-hashed into a vector, which is projected onto the top principal
components of the corpus. A Hilbert curve maps that space to a locality-preserving sort key. The
documents are range-sorted by this key, concatenated, and split into sequences.

Texts are tokenised once. Only keys and lengths are sorted, and token ids are shuffled once to join
them to their positions. The result is independent of input partitioning and range boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerlake.execution import (
    materialize,
    hint_sort_merge_join,
    materialize_as_parquet,
)
from ledgerlake.llm.batches import (
    iter_block_slices,
    from_byte_buffer,
    sanitize_utf8,
    sum_vectors,
    to_byte_buffer,
)
from ledgerlake.llm.characters import mix_bits
from ledgerlake.llm.hilbert import KEY_BITS, hilbert_keys
from ledgerlake.llm.token_ids import TokenEncoder
from ledgerlake.operators.ordering import with_exclusive_prefix_sum

# Output token ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

TEXT_BLOCK_BYTES = 1 << 23
VECTOR_BATCH_SIZE = 512

# Projections of unit vectors are roughly standard normal; this scales them to the int8 range.
SKETCH_SCALE = 32

ENCODED_FIELDS = "sketch binary, doc_tokens long, ids binary"
PIECE_FIELDS = """
    curve_key long, doc_tokens long, start long, length long, sequence_id long, offset long,
    ids binary"""


@dataclass(frozen=True)
class CurveConfig:
    """Settings for mapping documents to Hilbert keys.

    Tokens are counted in hashed ``buckets``. A random projection, seeded by ``seed``, reduces the
    counts to a sketch of ``sketch_size`` bytes. The curve spans the top ``dimensions`` principal
    components of all sketches.
    """

    buckets: int = 1024
    sketch_size: int = 64
    dimensions: int = 5
    seed: int = 0

    def sketches(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a sketch of the ids between consecutive offsets; spans must be non-empty."""
        projection = np.random.RandomState(self.seed).normal(
            size=(self.sketch_size, self.buckets)
        )
        hashes = mix_bits(np.arange(1, int(ids.max()) + 2, dtype=np.uint64))
        bucket_by_id = (hashes % self.buckets).astype(np.int32)
        points = []
        for start in range(0, len(offsets) - 1, VECTOR_BATCH_SIZE):
            bounds = offsets[start : start + VECTOR_BATCH_SIZE + 1]
            vectors = self._unit_vectors(
                bucket_by_id[ids[bounds[0] : bounds[-1]]], np.diff(bounds)
            )
            points.append(np.einsum("db,ab->da", vectors, projection))
        return (
            np.rint(np.concatenate(points) * SKETCH_SCALE)
            .clip(-127, 127)
            .astype(np.int8)
        )

    def fitted_key(self, df: DataFrame) -> Column:
        """Fit PCA on the ``sketch`` column of ``df`` and return the Hilbert key expression."""
        size = self.sketch_size
        bits = min(KEY_BITS // self.dimensions, 20)

        def to_matrix(sketches: pa.Array) -> np.ndarray:
            return (
                to_byte_buffer(sketches)[0]
                .view(np.int8)
                .reshape(-1, size)
                .astype(float)
            )

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.insert(to_matrix(batch["sketch"]), 0, 1, axis=1)
            return augmented.T @ augmented

        # Sums of small integers are exact, so summation order does not affect the result.
        sums = sum_vectors(df.select("sketch"), compute_moments, (size + 1, size + 1))
        means = sums / max(sums[0, 0], 1)
        centroid = means[0, 1:]
        variances, components = np.linalg.eigh(
            means[1:, 1:] - np.outer(centroid, centroid)
        )
        components = components.T[::-1][: self.dimensions] / np.sqrt(
            max(variances[-1], 1)
        )

        def compute_keys(sketches: pa.Array) -> pa.Array:
            points = np.einsum("ds,as->da", to_matrix(sketches) - centroid, components)
            cells = np.rint((np.tanh(points / 2) + 1) / 2 * ((1 << bits) - 1))
            return pa.array(hilbert_keys(cells, bits))

        return arrow_udf(compute_keys, "long")("sketch")

    def _unit_vectors(self, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return square roots of relative bucket frequencies, so common tokens do not dominate."""
        row_offsets = np.repeat(np.arange(len(sizes)) * self.buckets, sizes)
        counts = np.bincount(row_offsets + buckets, minlength=len(sizes) * self.buckets)
        return np.sqrt(counts.reshape(len(sizes), -1) / sizes[:, None])


class SequenceLayout:
    """Sequence boundaries in a stream of ``total_tokens`` tokens.

    Full sequences hold ``length`` tokens. The remainder is split into descending powers of two,
    which can be batched without padding.
    """

    def __init__(self, total_tokens: int, length: int):
        self._length = length
        self._full, remainder = divmod(total_tokens, length)
        sizes = [
            1 << i
            for i in reversed(range(remainder.bit_length()))
            if remainder >> i & 1
        ]
        self._last_starts = np.cumsum([total_tokens - remainder, *sizes])

    def sequence_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the sequence containing each stream position."""
        tail_indices = np.searchsorted(self._last_starts[1:], positions, side="right")
        return positions // self._length + tail_indices

    def start_of(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Return each sequence's start position; one past the last id maps to the token total."""
        tail_starts = self._last_starts[np.maximum(sequence_ids - self._full, 0)]
        return np.minimum(sequence_ids * self._length, tail_starts)


def pack_along_curve(
    docs: DataFrame,
    encoder: TokenEncoder,
    length: int = 1024,
    config: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``) into pieces packed into ``length``-token sequences.

    Each piece has its document's ``doc_id``, ``curve_key`` and ``doc_tokens``; its ``start`` in the
    document and its ``length``; its 0-based ``sequence_id`` in curve order and ``offset`` in that
    sequence; and its ``ids`` as ``ID_TYPE``. Every token belongs to exactly one piece. Sequences
    have no gaps, and the length of a partial sequence is a power of two.

    A null or empty text yields only the end-of-document token, and a long text spans as many
    sequences as needed. Curve key ties are broken by id, nulls last. Duplicate rows are all packed.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    encoded = materialize_as_parquet(_encode_documents(docs, encoder, config))
    (total_tokens,) = encoded.agg(F.sum("doc_tokens")).first()
    order = ["curve_key", asc_nulls_last("doc_id"), "ids_hash", "row_no"]
    keyed = encoded.withColumn("curve_key", config.fitted_key(encoded)).drop(
        "ids", "sketch"
    )
    positions = with_exclusive_prefix_sum(
        materialize(keyed), order, "doc_tokens", "position"
    )
    positioned = encoded.select("row_no", "ids").join(
        hint_sort_merge_join(positions), "row_no"
    )
    layout = SequenceLayout(total_tokens or 0, length)
    id_dtype = encoder.id_type

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["ids"], TEXT_BLOCK_BYTES // 4):
                yield _pieces(batch[block], layout, id_dtype)

    return positioned.mapInArrow(
        split_documents, _schema_with_doc_id(docs, PIECE_FIELDS)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode_documents(
    docs: DataFrame, encoder: TokenEncoder, config: CurveConfig
) -> DataFrame:
    """Compute each document's token ids and sketch, and assign it a unique ``row_no``."""
    # Each worker deserializes a broadcast only once. The vocabulary is fixed at a few megabytes.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], TEXT_BLOCK_BYTES):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][block])
                sketches = config.sketches(ids, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block],
                        "sketch": pa.array(
                            map(np.ndarray.tobytes, sketches), pa.binary()
                        ),
                        "doc_tokens": np.diff(offsets),
                        "ids": from_byte_buffer(
                            ids, offsets * ids.itemsize, pa.binary()
                        ),
                    }
                )

    return (
        docs.select("doc_id", sanitize_utf8("text").alias("text"))
        .mapInArrow(encode, _schema_with_doc_id(docs, ENCODED_FIELDS))
        .withColumns(
            {"ids_hash": xxhash64("ids"), "row_no": monotonically_increasing_id()}
        )
    )


def _pieces(
    docs: pa.RecordBatch, layout: SequenceLayout, id_dtype: np.dtype
) -> pa.RecordBatch:
    positions = docs["position"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    first_seq_ids = layout.sequence_at(positions)
    counts = layout.sequence_at(positions + sizes - 1) - first_seq_ids + 1
    doc_idx = np.repeat(np.arange(len(docs)), counts)
    seq_ids = (
        np.arange(len(doc_idx)) + (first_seq_ids + counts - np.cumsum(counts))[doc_idx]
    )
    seq_starts = layout.start_of(seq_ids)
    starts = np.maximum(seq_starts, positions[doc_idx])
    lengths = (
        np.minimum(layout.start_of(seq_ids + 1), (positions + sizes)[doc_idx]) - starts
    )

    ids = to_byte_buffer(docs["ids"])[0].view(id_dtype).astype(ID_TYPE)
    byte_offsets = np.cumulative_sum(lengths, include_initial=True) * ID_TYPE.itemsize
    return pa.record_batch(
        {
            name: docs[name].take(doc_idx)
            for name in ("doc_id", "curve_key", "doc_tokens")
        }
        | {
            "start": starts - positions[doc_idx],
            "length": lengths,
            "sequence_id": seq_ids,
            "offset": starts - seq_starts,
            "ids": from_byte_buffer(ids, byte_offsets, pa.binary()),
        }
    )


def _schema_with_doc_id(docs: DataFrame, fields: str) -> StructType:
    return StructType(
        [*docs.select("doc_id").schema, *StructType.fromDDL(fields)]
    ).toNullable()
