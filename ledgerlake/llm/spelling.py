"""A spelling model built from the hashed character trigrams of a trusted corpus."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import iter_block_slices, sanitize_utf8, sum_vectors
from ledgerlake.llm.characters import UPPER, CharacterBatch

CELL_BITS = 18

# An odd multiplier that mixes 32-bit numbers well.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Spelling:
    """The ``rarity`` (normalised inverse document frequency) of each hashed trigram.

    Rarity is 0 for a trigram found in every trusted text and 1 for one found in at most one text,
    so a trusted text does not benefit from being in the training data itself.
    """

    rarity: np.ndarray

    @classmethod
    def learn(cls, trusted_docs: DataFrame) -> "Spelling":
        """Fit the model from the document frequency of each trigram in the ``text`` column."""

        def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
            # An extra bucket holds the document count.
            buckets = [np.full(len(batch), 1 << CELL_BITS)]
            for block in iter_block_slices(batch["text"]):
                text_indices, block_buckets = _trigrams(
                    CharacterBatch(batch["text"][block])
                )
                buckets.append(
                    pd.unique(text_indices << CELL_BITS | block_buckets)
                    & (1 << CELL_BITS) - 1
                )
            return np.bincount(np.concatenate(buckets), minlength=(1 << CELL_BITS) + 1)

        texts = trusted_docs.select(sanitize_utf8("text").alias("text"))
        doc_freqs, (n_docs,) = np.split(
            sum_vectors(texts, count_doc_freqs, ((1 << CELL_BITS) + 1,)), [-1]
        )
        return cls(
            np.float32(1 - np.log(doc_freqs.clip(min=1)) / np.log(max(n_docs, 2)))
        )

    def sums(
        self, characters: CharacterBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigram count, unknown trigram count and total rarity of each text."""
        text_indices, buckets = _trigrams(characters)
        rarity = self.rarity[buckets]
        n_texts = len(characters.lengths)
        return tuple(
            np.bincount(text_indices, weights, n_texts)
            for weights in (None, rarity == 1, rarity)
        )


def _trigrams(characters: CharacterBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the trigram centred on each letter.

    All non-letters are treated as the same character.
    """
    is_letter = characters.kinds <= UPPER
    code_points = np.append(np.uint32(0), characters.points * is_letter)
    hashes = (
        (code_points[:-2] * HASH_MULTIPLIER + code_points[1:-1]) * HASH_MULTIPLIER
        + code_points[2:]
    ) * HASH_MULTIPLIER
    return characters.text_at[is_letter], hashes[is_letter[:-1]] >> 32 - CELL_BITS
