"""Principal component analysis (PCA) of company fundamentals."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from ledgerlake.execution import create_local_dataframe
from ledgerlake.models.features import FeatureVectors, dot_product

SCORE_SCHEMA = "symbol string, factor int, score double, variance_share double"


def compute_factor_scores(features: FeatureVectors, n_factors: int) -> DataFrame:
    """Return each symbol's scores on the first ``n_factors`` principal components, numbered from 1.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result is
    empty unless there are more symbols than factors and the total variance is positive.
    """
    covariance = (
        _compute_covariance(features)
        if features.count > n_factors
        else np.zeros((1, 1))
    )
    total_variance = covariance.trace()
    if not total_variance > 0:
        return create_local_dataframe(features.rows.sparkSession, [], SCORE_SCHEMA)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    scores = []
    for factor in range(1, n_factors + 1):
        loadings = eigenvectors[:, -factor]
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        explained_variance_ratio = max(
            float(eigenvalues[-factor] / total_variance), 0.0
        )
        scores.append(
            struct(
                lit(factor).alias("factor"),
                dot_product(loadings).alias("score"),
                lit(explained_variance_ratio).alias("variance_share"),
            )
        )
    return features.rows.select("symbol", inline(array(*scores)))


def _compute_covariance(features: FeatureVectors) -> np.ndarray:
    """Compute the covariance matrix of mean-centred features in a single aggregation."""
    rows, columns = np.triu_indices(features.dimensions)
    covariance_exprs = [
        f"avg(vector[{i}] * vector[{j}])" for i, j in zip(rows, columns, strict=True)
    ]
    covariance = np.empty((features.dimensions, features.dimensions))
    covariance[rows, columns] = covariance[columns, rows] = features.rows.selectExpr(
        covariance_exprs
    ).first()
    return covariance
