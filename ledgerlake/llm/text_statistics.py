"""Statistics that distinguish prose from lists, all-caps text, noise, repetition and gibberish."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.characters import (
    DIGIT,
    KIND_CODES,
    LINE_FEED,
    LOWER,
    PUNCTUATION,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    CharacterBatch,
    runs,
    window_hashes,
)
from ledgerlake.llm.spelling import Spelling

# Statistic names in output order. Each value lies between 0 and about 1.
STATISTICS = (
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "stops",
    "doubled_marks",
    "length",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
    "rare_trigrams",
    "unknown_trigrams",
)

# Smoothing terms added to the character, word and line denominators to keep the ratios stable
# for very short texts.
EXTRA_CHARACTERS = 25
EXTRA_WORDS = 5
EXTRA_LINES = 2

# Punctuation and symbols are rare even in noisy text, so scale their ratios up to match the others.
MARK_SCALE = 5


def text_statistics(text: Column | str, spelling: Spelling) -> Column:
    """Return the ``STATISTICS`` of a whole text as an array; all zeros for a null or empty text."""

    def kernel(texts: pa.Array) -> pa.Array:
        characters = CharacterBatch(texts)
        stats = (
            _character_statistics(characters)
            | _word_statistics(characters)
            | _line_statistics(characters)
        )
        stats |= _trigram_statistics(characters, spelling)
        matrix = np.stack([stats[name] for name in STATISTICS], axis=1).astype(
            np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), matrix.ravel()
        )

    return map_texts(text, kernel, "array<float>")


def _character_statistics(characters: CharacterBatch) -> dict[str, np.ndarray]:
    kinds = characters.kinds
    code_points = characters.points
    n_texts = len(characters.lengths)
    bins = characters.text_at * len(KIND_CODES) + kinds
    counts = (
        np.bincount(bins, minlength=n_texts * len(KIND_CODES)).reshape(n_texts, -1).T
    )
    total = characters.lengths + EXTRA_CHARACTERS
    repeat_indices = np.flatnonzero(code_points[1:] == code_points[:-1])
    repeat_indices = repeat_indices[
        np.isin(kinds[repeat_indices], (PUNCTUATION, SYMBOL, STOP))
    ]
    mark_counts = {
        "punctuation": counts[PUNCTUATION],
        "symbols": counts[SYMBOL],
        "stops": counts[STOP],
        "doubled_marks": np.bincount(
            characters.text_at[repeat_indices], minlength=n_texts
        ),
    }
    return {
        name: np.tanh(MARK_SCALE * count / total) for name, count in mark_counts.items()
    } | {
        "upper_case": counts[UPPER]
        / (counts[UPPER] + counts[LOWER] + EXTRA_CHARACTERS),
        "digits": counts[DIGIT] / total,
        "spaces": counts[SPACE] / total,
    }


def _word_statistics(characters: CharacterBatch) -> dict[str, np.ndarray]:
    starts, ends = characters.words()
    text_indices = characters.text_at[starts]
    hashes = characters.hashes(starts, ends)
    word_counts = np.bincount(text_indices, minlength=len(characters.lengths))
    is_trigram = text_indices[2:] == text_indices[:-2]
    matches = {
        "short_words": text_indices[ends - starts <= 3],
        "long_words": text_indices[ends - starts >= 20],
        "stuttered_words": text_indices[1:][
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ],
        "repeated_words": _duplicate_hash_text_indices(text_indices, hashes),
        "repeated_trigrams": _duplicate_hash_text_indices(
            text_indices[2:][is_trigram], window_hashes(hashes, 3)[is_trigram]
        ),
    }
    return _ratios_per_text(matches, word_counts + EXTRA_WORDS) | {
        "length": np.log1p(word_counts) / 10
    }


def _line_statistics(characters: CharacterBatch) -> dict[str, np.ndarray]:
    starts, ends = runs(characters.kinds != LINE_FEED)
    text_indices = characters.text_at[starts]
    matches = {
        "repeated_lines": _duplicate_hash_text_indices(
            text_indices, characters.hashes(starts, ends)
        ),
        "unfinished_lines": text_indices[characters.kinds[ends - 1] <= DIGIT],
    }
    return _ratios_per_text(
        matches,
        np.bincount(text_indices, minlength=len(characters.lengths)) + EXTRA_LINES,
    )


def _trigram_statistics(
    characters: CharacterBatch, spelling: Spelling
) -> dict[str, np.ndarray]:
    trigram_counts, unknown_counts, rarity_sums = spelling.sums(characters)
    total = trigram_counts + EXTRA_CHARACTERS
    return {
        "rare_trigrams": rarity_sums / total,
        "unknown_trigrams": unknown_counts / total,
    }


def _ratios_per_text(
    matches: dict[str, np.ndarray], totals: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        name: np.bincount(text_indices, None, len(totals)) / totals
        for name, text_indices in matches.items()
    }


def _duplicate_hash_text_indices(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the text index of each hash, excluding its first occurrence within that text."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40
