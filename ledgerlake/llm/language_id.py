"""Language identification with unigram models that marginalise over all segmentations.

All languages share one public vocabulary of byte-level pieces, and each language has its own piece
probabilities, learned by expectation-maximisation (Kudo, "Subword Regularization", 2018). The
likelihood of a text under a language is the sum, over all segmentations, of the product of the
piece probabilities. The forward algorithm computes that sum in linear time.

Text is tokenised into lower-cased runs of letters, each prefixed with a space. No piece spans two
words, so the sum factorises over words, and every distinct word is segmented only once per block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from ledgerlake.execution import collect_bounded, materialize
from ledgerlake.llm.batches import (
    iter_block_slices,
    map_texts,
    sanitize_utf8,
    struct_array,
    sum_vectors,
)
from ledgerlake.llm.path_sums import Edges, sum_paths
from ledgerlake.llm.words import WORD_BLOCK_BYTES, TokenizedTexts

UNDETERMINED = "und"

# Bounds the model size: it has one column per language and is serialised with every task.
MAX_LANGUAGES = 500

# Approximate size of a lattice, in positions times languages.
LATTICE_CELLS = 1 << 19


class PieceTrie:
    """A trie over the vocabulary plus all single bytes, with vectorised edge lookups."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        edges, piece_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_nodes.append(node)
        self._edges = pd.Index(np.array(list(edges)))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[piece_nodes] = np.arange(len(self.pieces))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the starts, ends and piece ids of matches with ``end <= limits[start]``."""
        starts = np.flatnonzero(np.arange(len(data)) < limits)
        ends, nodes = starts, np.zeros_like(starts)
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield np.stack([starts[matched], ends[matched], piece_ids[matched]])
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]


class Lattice:
    """A segmentation lattice for a batch of words: nodes are byte positions, edges are pieces."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        # Each word gets a leading space, plus a trailing one as a placeholder for its final node.
        data = np.frombuffer(f" {'  '.join(words.to_pylist())} ".encode(), np.uint8)
        sizes = pc.binary_length(words).to_numpy() + 2
        self._finals = np.cumsum(sizes) - 1
        self._origins = self._finals + 1 - sizes
        self._word_at = np.repeat(np.arange(len(words)), sizes)
        matches = trie.matches(data, self._finals[self._word_at])
        self._starts, self._ends, self._pieces = np.hstack(list(matches))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood for each column of ``log_probs``."""
        return self._forward(log_probs[self._pieces])[self._finals]

    def expected_counts(
        self, log_probs: np.ndarray, language_ids: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per language, given each word's language and frequency."""
        word_ids = self._word_at[self._starts]
        flat_indices = self._pieces * log_probs.shape[1] + language_ids[word_ids]
        weights = log_probs.ravel()[flat_indices]
        forward = self._forward(weights)
        backward = self._backward(weights)
        log_joint = forward[self._starts] + weights + backward[self._ends]
        edge_counts = (
            np.exp(log_joint - forward[self._finals][word_ids]) * frequencies[word_ids]
        )
        return np.bincount(flat_indices, edge_counts, log_probs.size).reshape(
            log_probs.shape
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        distances = np.arange(len(self._word_at)) - self._origins[self._word_at]
        return sum_paths(Edges(self._starts, self._ends, weights), distances)

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        distances = self._finals[self._word_at] - np.arange(len(self._word_at))
        return sum_paths(Edges(self._ends, self._starts, weights), distances)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by piece (row) and language (column), plus each language's log prior."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray
    log_priors: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``language`` and its posterior probability ``score``.

        Ties go to the language that sorts first. The result is ``und`` with score zero if the text
        is null or has no letters, or if the model has no languages. Long runs of letters are never
        split or truncated.
        """
        return map_texts(
            text, self._identify, "language string, score double", WORD_BLOCK_BYTES
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = self._log_likelihoods(texts)[has_letter] + self.log_priors
            best[has_letter] = joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return struct_array(
            language=pc.take([*self.languages, UNDETERMINED], best), score=scores
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts, _normalise_letters)
        word_scores = np.empty((len(words.distinct), len(self.languages)), np.float32)
        for block in iter_block_slices(
            words.distinct, LATTICE_CELLS // len(self.languages)
        ):
            lattice = Lattice(self.trie, words.distinct[block])
            word_scores[block] = lattice.log_likelihoods(self.log_probs)
        return np.stack([words.sum_by_text(column) for column in word_scores.T], axis=1)


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 1e-4,
) -> LanguageModel:
    """Train a model on all rows of ``docs`` (``text``, ``lang``) with a non-null language.

    Rows are not deduplicated. The texts are read once and aggregated into word counts, which the
    EM iterations reuse. ``smoothing`` is the fraction of each language's probability mass that is
    spread uniformly over all pieces.
    """
    labelled = docs.where(isnotnull("lang")).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    sizes = sorted(
        collect_bounded(labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES)
    )
    languages = [language for language, _ in sizes]
    trie = PieceTrie(pieces)
    word_counts = materialize(
        labelled.mapInArrow(_count_words, "lang string, word string, frequency long")
        .groupBy("lang", "word")
        .agg(F.sum("frequency").alias("frequency"))
    )
    log_probs = np.full((len(trie.pieces), len(languages)), -np.log(len(trie.pieces)))
    for _ in range(iterations):
        counts = _expected_counts(word_counts, languages, trie, log_probs)
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        log_probs = np.log((1 - smoothing) * probs + smoothing / len(trie.pieces))
    doc_counts = np.array([count for _, count in sizes])
    return LanguageModel(
        languages, trie, log_probs, np.log(doc_counts / doc_counts.sum())
    )


def _expected_counts(
    word_counts: DataFrame, languages: list[str], trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    def count_block(block: pa.RecordBatch) -> np.ndarray:
        language_ids = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
        lattice = Lattice(trie, block["word"])
        return lattice.expected_counts(
            log_probs, language_ids, block["frequency"].to_numpy()
        )

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            count_block(batch[rows])
            for rows in iter_block_slices(batch["word"], LATTICE_CELLS)
        )

    return sum_vectors(word_counts, count_batch, log_probs.shape)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in iter_block_slices(texts, WORD_BLOCK_BYTES):
                words = TokenizedTexts(texts[block], _normalise_letters)
                languages = pa.repeat(language, len(words.distinct))
                yield pa.record_batch(
                    {
                        "lang": languages,
                        "word": words.distinct,
                        "frequency": words.frequencies(),
                    }
                )


def _normalise_letters(parts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(parts), r"[^\pL\pM]+", " ")
