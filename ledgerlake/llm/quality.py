"""A positive-unlabelled (PU) quality classifier that uses trusted documents as positive examples.

Given ``prior``, the fraction of good documents in the unlabelled data, the loss on bad documents
can be estimated as the unlabelled loss minus ``prior`` times the trusted loss. The classifier
minimises the risk with this estimate clamped at zero (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017):

    prior * loss(trusted, good) + max(0, loss(unlabelled, bad) - prior * loss(trusted, bad))

The prior comes from best-bin estimation (Garg et al., "Mixture Proportion Estimation and PU
Learning", 2021). Both procedures are full-batch: each step aggregates the features of all
documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    lit,
    when,
    xxhash64,
    zip_with,
)

from ledgerlake.execution import materialize
from ledgerlake.llm.batches import sum_vectors
from ledgerlake.llm.spelling import Spelling
from ledgerlake.llm.text_statistics import STATISTICS, text_statistics

# The intercept plus one weight per feature.
NUM_WEIGHTS = 1 + len(STATISTICS)

ROWS_PER_TASK = 100_000
SCORE_BINS = 1000

# Keeps the estimated prior above zero even if few unlabelled documents resemble the trusted ones.
MIN_PRIOR = 0.01


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. ``prior`` overrides the estimated prior; ``ridge`` is the L2 penalty.

    Overestimating the prior lets low-quality text pass, while underestimating it only lowers good
    scores slightly. The risk therefore uses a prior reduced by the fraction ``caution``.

    The spelling model is trained on at most ``spelling_rows`` trusted documents. Regularisation
    shrinks the weight of unknown trigrams towards ``-distrust`` instead of zero, so gibberish is
    rejected even if the training data contained none.
    """

    prior: float | None = None
    caution: float = 0.05
    ridge: float = 2e-5
    spelling_rows: int = 20_000
    distrust: float = 20.0
    max_passes: int = 25
    tolerance: float = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over ``text_statistics``, with its given or estimated class prior."""

    spelling: Spelling
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good; zero if it is null, empty or has no words."""
        return _probability(self.weights, text_statistics(text, self.spelling))


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Train on and score ``docs`` (``doc_id``, ``text``), using the ``trusted`` ids as positives.

    Returns ``doc_id``, ``score`` and ``class_prior`` for every row, including duplicates. A null id
    is never trusted. A text that is null, empty or has no words scores zero. If there are no
    trusted documents, all other scores are 0.5.
    """
    ids = trusted.select("doc_id")
    sample = broadcast(
        ids.distinct().orderBy(xxhash64("doc_id")).limit(config.spelling_rows)
    )
    spelling = Spelling.learn(
        docs.select("doc_id", "text").join(sample, "doc_id", "left_semi")
    )
    features = materialize(
        docs.select("doc_id", text_statistics("text", spelling).alias("statistics"))
    )
    weights, prior = _train(features.join(ids, "doc_id", "left_semi"), features, config)
    score = _probability(weights, col("statistics"))
    return features.select(
        "doc_id", score.alias("score"), lit(prior).alias("class_prior")
    )


def train_quality(
    trusted: DataFrame,
    unlabelled: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on the ``text`` of both DataFrames. Each is deduplicated when computing the risk."""
    sample = (
        trusted.select("text").orderBy(xxhash64("text")).limit(config.spelling_rows)
    )
    spelling = Spelling.learn(sample)
    features = text_statistics("text", spelling).alias("statistics")
    examples = trusted.select(features), unlabelled.select(features)
    return QualityModel(spelling, *_train(*examples, config))


def _train(
    trusted: DataFrame, unlabelled: DataFrame, config: QualityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the classifier and return its weights and class prior."""
    examples = materialize(
        trusted.select("statistics", lit(True).alias("is_trusted"))
        .union(unlabelled.select("statistics", lit(False)))
        .distinct()
    )
    label_counts = dict(examples.groupBy("is_trusted").count().collect())
    if len(label_counts) < 2:
        return np.zeros(NUM_WEIGHTS), config.prior or 0.5
    examples = examples.coalesce(sum(label_counts.values()) // ROWS_PER_TASK + 1)
    prior = config.prior or _estimate_prior(examples, config)
    scaled_prior = prior * (1 - config.caution)

    def non_negative_risk(losses: _Losses) -> tuple[np.ndarray, np.ndarray]:
        pos_risk = scaled_prior * losses.trusted_as_good
        return (
            pos_risk,
            pos_risk + losses.unlabelled_as_bad - scaled_prior * losses.trusted_as_bad,
        )

    return _minimise(examples, non_negative_risk, config), prior


def _estimate_prior(examples: DataFrame, config: QualityTrainingConfig) -> float:
    """Estimate the class prior using best-bin estimation.

    Above a score threshold that only good documents reach, the ratio of unlabelled to trusted tail
    mass equals the prior. The chosen threshold minimises an upper confidence bound on that ratio.
    A trusted-versus-unlabelled classifier is trained on half of the examples, and the ratio is
    measured on the held-out half.
    """

    def balanced_risk(losses: _Losses) -> tuple[np.ndarray, np.ndarray]:
        risk = (losses.trusted_as_good + losses.unlabelled_as_bad) / 2
        return risk, risk

    is_train = xxhash64("statistics") < 0
    weights = _minimise(examples.filter(is_train), balanced_risk, config)

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        scores = (
            _sigmoid(features @ weights)
            for features in _split_trusted_unlabelled(batch)
        )
        return np.array(
            [np.histogram(group, SCORE_BINS, (0, 1))[0] for group in scores]
        )

    counts = sum_vectors(
        examples.filter(~is_train), compute_histograms, (2, SCORE_BINS)
    )
    sample_sizes = counts.sum(axis=1, keepdims=True)
    if not sample_sizes.all():
        return 1.0
    tail_probs = counts[:, ::-1].cumsum(axis=1) / sample_sizes
    trusted, unlabelled = tail_probs[:, tail_probs[0] > 0]
    uncertainty = np.sqrt(np.log(40) / (2 * sample_sizes)).sum()
    best_bin = np.argmin((unlabelled + uncertainty) / trusted)
    return float(np.clip(unlabelled[best_bin] / trusted[best_bin], MIN_PRIOR, 1))


class _Losses:
    """The mean logistic losses at ``weights``, computed in one pass over the examples.

    Each loss packs its value, gradient and Hessian into one vector, so losses add elementwise.
    """

    def __init__(self, examples: DataFrame, weights: np.ndarray):
        def sum_losses(batch: pa.RecordBatch) -> np.ndarray:
            trusted, unlabelled = _split_trusted_unlabelled(batch)
            return np.array(
                [
                    _negative_class_loss(x, weights)
                    for x in (-trusted, trusted, unlabelled)
                ]
            )

        totals = sum_vectors(
            examples, sum_losses, (3, 2 + NUM_WEIGHTS + NUM_WEIGHTS**2)
        )
        means = totals[:, 1:] / np.maximum(totals[:, :1], 1)
        self.trusted_as_good, self.trusted_as_bad, self.unlabelled_as_bad = means


def _minimise(
    examples: DataFrame,
    risk_fn: Callable[[_Losses], tuple[np.ndarray, np.ndarray]],
    config: QualityTrainingConfig,
) -> np.ndarray:
    """Minimise the maximum of two convex risks using Newton's method with step halving."""
    centre = -config.distrust * (
        np.array(["intercept", *STATISTICS]) == "unknown_trigrams"
    )
    weights = centre
    step = np.zeros(NUM_WEIGHTS)
    best_risk = np.inf
    for _ in range(config.max_passes):
        candidate = weights + step
        offset = candidate - centre
        l2_penalty = np.concatenate(
            [[offset @ offset / 2], offset, np.eye(NUM_WEIGHTS).ravel()]
        )
        risk_a, risk_b = (
            np.array(risk_fn(_Losses(examples, candidate))) + config.ridge * l2_penalty
        )
        if max(risk_a[0], risk_b[0]) >= best_risk:
            step /= 2
            continue
        weights = candidate
        best_risk = max(risk_a[0], risk_b[0])
        # By the minimax theorem, the optimum is the largest minimum over all convex combinations.
        mixtures = (
            risk_a + alpha * (risk_b - risk_a) for alpha in np.linspace(0, 1, 1001)
        )
        predicted_risk, step = max(
            map(_newton_step, mixtures), key=lambda result: result[0]
        )
        if best_risk - predicted_risk < config.tolerance:
            break
    return weights


def _newton_step(risk: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the minimum of the risk's quadratic approximation and the step that reaches it."""
    (value,), gradient, hessian = np.split(risk, [1, 1 + NUM_WEIGHTS])
    step = -np.linalg.solve(hessian.reshape(NUM_WEIGHTS, NUM_WEIGHTS), gradient)
    return value + gradient @ step / 2, step


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = features @ weights
    scores = _sigmoid(logits)
    hessian = (features.T * (scores * (1 - scores))) @ features
    loss = np.logaddexp(0, logits).sum()
    return np.concatenate([[len(features), loss], scores @ features, hessian.ravel()])


def _split_trusted_unlabelled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    design_matrix = np.hstack([np.ones((len(batch), 1)), features])
    is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
    return design_matrix[is_trusted], design_matrix[~is_trusted]


def _probability(weights: np.ndarray, features: Column) -> Column:
    intercept, *coefficients = weights.tolist()
    terms = zip_with(features, lit(coefficients), lambda value, coef: value * coef)
    logit = aggregate(terms, lit(intercept), lambda acc, term: acc + term)
    has_words = features[STATISTICS.index("length")] > 0
    return when(has_words, 1 / (1 + exp(-logit))).otherwise(0.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
