"""Standardised feature vectors built from company fundamentals."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct, when

from ledgerlake.execution import materialize
from ledgerlake.functions.numbers import has_variation
from ledgerlake.operators.screener import pivot_metrics

FUNDAMENTALS = (
    "gross_margin",
    "operating_margin",
    "roe",
    "revenue_growth",
    "debt_to_equity",
    "current_ratio",
)


@dataclass(frozen=True)
class FeatureVectors:
    """A DataFrame of ``symbol`` and ``vector`` columns, with its row count and vector length."""

    rows: DataFrame
    count: int
    dimensions: int


def standardise_features(
    metrics: DataFrame, metric_names: Sequence[str] = FUNDAMENTALS
) -> FeatureVectors:
    """Scale each metric to zero mean and unit variance, for symbols that have all ``metric_names``.

    A metric that is constant across symbols is set to 0.
    """
    pivoted = materialize(pivot_metrics(metrics, metric_names))
    moments = [
        struct(avg(name), when(has_variation(name), stddev_pop(name)))
        for name in metric_names
    ]
    count, *metric_stats = pivoted.agg(F.count("*"), *moments).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(metric_names, metric_stats, strict=True)
    ]
    return FeatureVectors(
        pivoted.select("symbol", array(*z_scores).alias("vector")),
        count,
        len(metric_names),
    )


def dot_product(weights: np.ndarray) -> Column:
    """Return the dot product of the ``vector`` column and constant ``weights``."""
    return expr(" + ".join(f"vector[{i}] * {w:.17e}" for i, w in enumerate(weights)))
