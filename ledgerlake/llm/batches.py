"""Helpers for running vectorized kernels over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Bytes of text per block. Bounds memory in kernels that allocate several values per character.
BLOCK_BYTES = 1 << 18


def sanitize_utf8(text: Column | str) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 so that Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of at most ``block_bytes``, excluding each slice's first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    block_starts = np.flatnonzero(np.diff(ends // block_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*block_starts.tolist(), len(texts)]))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of texts in an Arrow UDF, producing one value per text."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    return arrow_udf(map_blocks, result_type)(sanitize_utf8(text))


def sum_vectors(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays ``kernel`` returns for each batch, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(kernel, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def list_array(
    values: np.ndarray | pa.Array, list_ids: np.ndarray, size: int
) -> pa.ListArray:
    """Group ``values`` into ``size`` lists by ``list_ids``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(size + 1)), values
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and offsets from 0 to its size."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts), dtype=np.int64, include_initial=True
    )
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[binary.offset]
    return np.frombuffer(data or b"", np.uint8)[start : start + offsets[-1]], offsets


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)
