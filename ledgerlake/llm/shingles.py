"""Compute XXH64 hashes of the word shingles in a block of texts without building the shingles.

After whitespace is collapsed to single spaces, each shingle is a contiguous byte span of the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Constants from the XXH64 specification: the five primes and the stripe length.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
STRIPE_BYTES = 32

WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def shingle_hashes(
    texts: pa.Array, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the count per text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields one shingle, or none if it is blank. ``texts`` must not contain nulls.
    """
    joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    data = np.frombuffer(joined.lower().translate(WHITESPACE_TRANSLATION), np.uint8)
    is_space = data == ord(" ")
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1])
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    cumulative_words = np.searchsorted(word_ends, text_ends)
    word_counts = np.diff(cumulative_words, prepend=0)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)

    normalised = data[1:][~(is_space[1:] & is_space[:-1])]
    word_starts = np.append(0, np.flatnonzero(normalised == ord(" ")) + 1)
    index_shifts = (cumulative_words - word_counts) - (
        np.cumsum(shingle_counts) - shingle_counts
    )
    first_word_indices = np.arange(shingle_counts.sum()) + np.repeat(
        index_shifts, shingle_counts
    )
    ends = (
        word_starts[
            first_word_indices
            + np.repeat(np.minimum(word_counts, width), shingle_counts)
        ]
        - 1
    )
    return (
        span_hashes(normalised.tobytes(), word_starts[first_word_indices], ends, seed),
        shingle_counts,
    )


def span_hashes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each span of ``data``.

    The overhead of a library call is several times the cost of hashing a few words, so spans
    shorter than a stripe use a vectorised implementation of the specification.
    """
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + (seed + PRIME_5) % (1 << 64)
    for offset in range(0, STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        mixed = _rotate_left(uint64_view[starts[rows] + offset] * PRIME_2, 31) * PRIME_1
        hashes[rows] = _rotate_left(hashes[rows] ^ mixed, 27) * PRIME_1 + PRIME_4

    tail_bytes = uint64_view[ends - (lengths & 7)]
    rows = np.flatnonzero(lengths & 4 > 0)
    mixed = (tail_bytes[rows] & 0xFFFFFFFF) * PRIME_1
    hashes[rows] = _rotate_left(hashes[rows] ^ mixed, 23) * PRIME_2 + PRIME_3
    tail_bytes[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(lengths & 3 > offset)
        mixed = (tail_bytes[rows] >> 8 * offset & 0xFF) * PRIME_5
        hashes[rows] = _rotate_left(hashes[rows] ^ mixed, 11) * PRIME_1

    hashes = (hashes ^ hashes >> 33) * PRIME_2
    hashes = (hashes ^ hashes >> 29) * PRIME_3
    hashes ^= hashes >> 32

    rows = np.flatnonzero(lengths >= STRIPE_BYTES)
    spans = zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)
    hashes[rows] = np.fromiter(
        (xxh64_intdigest(data[a:b], seed) for a, b in spans), np.uint64
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
