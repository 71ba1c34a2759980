"""Toxicity classifier that uses multiple-instance learning to locate toxic sentences.

Training needs only document labels. A logistic model scores each sentence, and the sentence scores
are combined into a document score with a noisy-OR:

    P(document) = 1 - (1 - leak) * product(1 - P(sentence))

The leak probability accounts for toxic labels that no sentence explains. The selected features
(``cues``) are words and stems that are significantly more frequent in toxic documents. A sentence
without a selected feature scores zero, so length alone does not raise a clean document's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, log, when, xxhash64

from ledgerlake.execution import materialize
from ledgerlake.llm.batches import (
    iter_block_slices,
    list_array,
    map_texts,
    sanitize_utf8,
    struct_array,
)
from ledgerlake.llm.characters import CharacterBatch

# Prefix lengths used to stem longer words, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)

# Feature selection thresholds: toxic-to-clean document frequency ratio and G-statistic.
MIN_LIFT = 3.0
MIN_EVIDENCE = 10.0

# Intercept of the sentence logit. Fixed, because a learned one could absorb the feature weights.
SENTENCE_BIAS = -6.0

SCORE_TYPE = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. ``rows_per_label`` caps the documents sampled per class.

    Every selected feature gets a weight, with ``sparsity`` as the L1 regularisation strength.
    """

    rows_per_label: int = 10_000
    sparsity: float = 0.03
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: feature hashes, their weights and the document-level leak probability."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and ``sentences`` reaching ``sentence_threshold``.

        Each sentence has a 0-based ``start`` and exclusive ``end`` in code points, and its own
        ``score``. A null or empty text gets the leak probability as its score and no sentences.
        """
        feature_index = pd.Index(self.cues)

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = Sentences(texts)
            sentence_ids, sentence_positions, feature_ids = sentences.with_cues(
                feature_index
            )
            logits = SENTENCE_BIAS + np.bincount(
                sentence_positions, self.weights[feature_ids]
            )
            doc_indices = sentences.texts[sentence_ids]
            scores = _sigmoid(logits)
            hazards = np.bincount(doc_indices, np.logaddexp(0, logits), len(texts))
            is_toxic = scores >= sentence_threshold
            starts, ends = sentences.spans(sentence_ids[is_toxic])
            toxic_spans = struct_array(start=starts, end=ends, score=scores[is_toxic])
            return struct_array(
                score=1 - (1 - self.leak) * np.exp(-hazards),
                sentences=list_array(toxic_spans, doc_indices[is_toxic], len(texts)),
            )

        return map_texts(text, score_batch, SCORE_TYPE)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and null ids are ignored. Texts are deduplicated and treated as toxic if any
    duplicate is labelled toxic. If there are no toxic examples, the model scores every text zero.
    """
    sample = _sample_labelled_docs(docs, labels, config.rows_per_label)
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if not class_counts.get(True):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    cues = _select_features(sample, class_counts[True], class_counts.get(False, 0))
    return _fit_model(_TrainingBags(sample, cues), cues, config)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.where(model.score("text")["score"] < threshold)


class Sentences:
    """Sentence boundaries and hashed word and stem features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        characters = CharacterBatch(texts)
        self._ends = characters.sentence_ends()
        self._word_starts, word_ends = characters.words()
        self._sentence_of_word = np.searchsorted(
            self._ends, self._word_starts, side="right"
        )
        self._characters = characters
        self.texts = characters.text_at[self._ends - 1]

        features = [characters.hashes(self._word_starts, word_ends)]
        sentence_ids = [self._sentence_of_word]
        for length in STEM_LENGTHS:
            long_word_indices = np.flatnonzero(word_ends - self._word_starts > length)
            starts = self._word_starts[long_word_indices]
            features.append(characters.hashes(starts, starts + length))
            sentence_ids.append(self._sentence_of_word[long_word_indices])
        self.features = np.concatenate(features).view(np.int64)
        self.holders = np.concatenate(sentence_ids)

    def with_cues(
        self, feature_index: pd.Index
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the sentences that contain a feature in ``feature_index``.

        Returns their ids and two parallel arrays describing the distinct (sentence, feature) pairs:
        the sentence's position among those ids and the feature's position in ``feature_index``.
        """
        feature_ids = feature_index.get_indexer(self.features)
        pairs = np.unique(
            self.holders[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
        )
        sentence_ids, sentence_positions = np.unique(pairs >> 32, return_inverse=True)
        return sentence_ids, sentence_positions, pairs & 0xFFFFFFFF

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's offsets in its text, from first word through final punctuation."""
        text_starts = self._characters.text_starts[self.texts[sentence_ids]]
        starts = self._word_starts[
            np.searchsorted(self._sentence_of_word, sentence_ids)
        ]
        ends = self._ends[sentence_ids]
        return (
            starts - text_starts,
            ends - (self._characters.points[ends - 1] == ord("\n")) - text_starts,
        )


class _TrainingBags:
    """Training documents encoded on the executors as bags of per-sentence feature ids."""

    def __init__(self, sample: DataFrame, cues: np.ndarray):
        feature_index = pd.Index(cues)

        def encode_batch(texts: pa.Array) -> pa.Array:
            sentences = Sentences(texts)
            sentence_ids, sentence_positions, feature_ids = sentences.with_cues(
                feature_index
            )
            sentence_features = list_array(
                feature_ids.astype(np.int32), sentence_positions, len(sentence_ids)
            )
            return list_array(
                sentence_features, sentences.texts[sentence_ids], len(texts)
            )

        bag = map_texts("text", encode_batch, "array<array<int>>").alias("bag")
        table = sample.select("text_hash", "toxic", bag).toArrow().sort_by("text_hash")
        bags = table["bag"].combine_chunks()
        self.is_toxic = table["toxic"].to_numpy()
        self.bag_of_sentence = pc.list_parent_indices(bags).to_numpy()
        self.holders = pc.list_parent_indices(bags.flatten()).to_numpy()
        self.cues = bags.flatten().flatten().to_numpy()


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    boolean_labels = labels.select("doc_id", col("toxic").cast("boolean"))
    toxic_labels, clean_labels = (
        boolean_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (True, False)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(toxic_labels.union(clean_labels)), "doc_id"
    )
    return materialize(
        labelled_docs.select("toxic", sanitize_utf8("text").alias("text"))
        .withColumn("text_hash", xxhash64("text"))
        .groupBy("text_hash", "text")
        .agg(bool_or("toxic").alias("toxic"))
    )


def _select_features(sample: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Return all features that pass the lift and G-test thresholds, by descending G-statistic."""
    counts = (
        sample.mapInArrow(_document_frequencies, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    contingency_cells = (
        (toxic, pooled_rate * n_toxic),
        (clean, pooled_rate * n_clean),
        (n_toxic - toxic, (1 - pooled_rate) * n_toxic),
        (n_clean - clean, (1 - pooled_rate) * n_clean),
    )
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    candidates = counts.where(
        (toxic * n_clean >= MIN_LIFT * clean * n_toxic) & (toxic > 1)
    )
    selected = candidates.where(g_statistic >= MIN_EVIDENCE).orderBy(
        g_statistic.desc(), "feature"
    )
    return selected.toArrow()["feature"].to_numpy()


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["text"])
    ):
        sentences = Sentences(block["text"])
        codes, features = pd.factorize(sentences.features)
        pairs = pd.unique(sentences.texts[sentences.holders] << 32 | codes)
        doc_indices, codes = np.divmod(pairs, 1 << 32)
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        toxic_counts = np.bincount(codes[is_toxic], minlength=len(features))
        clean_counts = np.bincount(codes[~is_toxic], minlength=len(features))
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _fit_model(
    bags: _TrainingBags, cues: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Maximise the L1-penalised likelihood with Adam, keeping the weights non-negative."""
    parameters = np.append(np.zeros(len(cues)), -4.0)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, config.steps + 1):
        gradient = _compute_gradient(bags, parameters)
        gradient[:-1] += config.sparsity
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        parameters -= 0.4 * (1 - step / config.steps) * direction
        parameters[:-1].clip(min=0, out=parameters[:-1])
    weights = parameters[:-1]
    leak_logit = parameters[-1]
    return ToxicityModel(cues[weights > 0], weights[weights > 0], _sigmoid(leak_logit))


def _compute_gradient(bags: _TrainingBags, parameters: np.ndarray) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood under the noisy-OR model.

    The hazard ``h = -log(1 - P(document))`` is additive over sentences. The loss is ``h`` for a
    clean document and ``-log(1 - exp(-h))`` for a toxic one.
    """
    weights = parameters[:-1]
    leak_logit = parameters[-1]
    logits = SENTENCE_BIAS + np.bincount(bags.holders, weights[bags.cues])
    sentence_hazard_sums = np.bincount(
        bags.bag_of_sentence, np.logaddexp(0, logits), len(bags.is_toxic)
    )
    hazards = np.logaddexp(0, leak_logit) + sentence_hazard_sums
    grad_hazards = np.where(bags.is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
    grad_logits = grad_hazards[bags.bag_of_sentence] * _sigmoid(logits)
    grad_weights = np.bincount(bags.cues, grad_logits[bags.holders], len(weights))
    return np.append(grad_weights, grad_hazards.sum() * _sigmoid(leak_logit))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
