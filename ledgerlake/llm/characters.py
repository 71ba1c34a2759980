"""Vectorized span detection and hashing over a block of texts stored as one code point array."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. LOWER to DIGIT are word characters; LOWER includes caseless letters and marks.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE, LINE_FEED, STOP = KIND_CODES = range(8)

# Sentence terminators that must be followed by whitespace, and full-width ones that need not be.
SPACED_TERMINATORS = ".!?…؟।"
FULL_WIDTH_TERMINATORS = "。！？"

# All letters and digits have code points below this limit.
SCRIPT_CODE_POINT_LIMIT = 0x34000

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


def _build_char_class_table() -> np.ndarray:
    by_category = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION}
    chars = np.arange(SCRIPT_CODE_POINT_LIMIT + 1, dtype=np.uint32).view("U1")
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in range(len(chars))
    )
    classes = np.array(
        [by_category.get(category, SYMBOL) for category in categories], np.uint8
    )
    classes[(classes == LOWER) & np.strings.isupper(chars)] = UPPER
    classes[np.strings.isspace(chars)] = SPACE
    classes[ord("\n")] = LINE_FEED
    classes[[ord(char) for char in SPACED_TERMINATORS + FULL_WIDTH_TERMINATORS]] = STOP
    return classes


CHAR_CLASSES = _build_char_class_table()


class CharacterBatch:
    """The concatenated characters of ``texts``, with a line feed appended to each text."""

    def __init__(self, texts: pa.Array):
        self.points = code_points(texts)
        self.kinds = CHAR_CLASSES.take(self.points, mode="clip")
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
        self.text_starts = np.cumsum(self.lengths) - self.lengths
        self.text_at = np.repeat(np.arange(len(texts)), self.lengths)
        terms = code_points(pc.utf8_lower(texts)) * _powers(HASH_BASE, len(self.points))
        self._sums = np.cumulative_sum(terms, include_initial=True)
        self._shifts = _powers(INVERSE_HASH_BASE, len(self.points))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters and digits."""
        return runs(self.kinds <= DIGIT)

    def sentence_ends(self) -> np.ndarray:
        """Return the offset immediately after each sentence terminator or line feed."""
        is_sentence_end = self.kinds == LINE_FEED
        terminators = np.flatnonzero(self.kinds == STOP)
        has_space_after = np.isin(self.kinds[terminators + 1], (SPACE, LINE_FEED))
        is_full_width = np.isin(
            self.points[terminators], [ord(c) for c in FULL_WIDTH_TERMINATORS]
        )
        is_sentence_end[terminators[has_space_after | is_full_width]] = True
        return np.flatnonzero(is_sentence_end) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive, position-independent 64-bit hash of each span."""
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= np.uint64(HASH_BASE)
        combined += hashes[offset : offset + num_windows]
    return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a hash finalizer to unsigned 64-bit values, diffusing differences across all bits."""
    values = (values ^ (values >> 32)) * np.uint64(HASH_BASE)
    return values ^ (values >> 29)


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of ``texts``, with a line feed after each text."""
    return np.frombuffer(
        "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
