"""Tokenize and dictionary-encode text batches so expensive work runs once per distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Large enough for most words in a block to repeat, while fitting comfortably in worker memory.
WORD_BLOCK_BYTES = 1 << 24


class TokenizedTexts:
    """Whitespace-tokenized texts. ``normalize`` may rewrite tokens or add spaces to split them."""

    def __init__(self, texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]):
        self._parts = _WhitespaceSplit(texts)
        self._words = _WhitespaceSplit(normalize(self._parts.distinct))
        self._is_word = pc.binary_length(self._words.distinct).to_numpy() > 0
        self.distinct = self._words.distinct.filter(self._is_word)

    def frequencies(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        token_counts = np.bincount(self._parts.codes)[self._words.owners]
        return np.bincount(self._words.codes, token_counts)[self._is_word].astype(
            np.int64
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per distinct word) over all word occurrences in each text."""
        padded = np.zeros(len(self._is_word))
        padded[self._is_word] = values
        return self._parts.sum(self._words.sum(padded))


class _WhitespaceSplit:
    """Strings split on whitespace. Each yields at least one token, which may be empty."""

    def __init__(self, strings: pa.Array):
        tokens = pc.utf8_split_whitespace(strings)
        encoded = tokens.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = np.repeat(
            np.arange(len(strings)), tokens.value_lengths().to_numpy()
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values[self.codes])
