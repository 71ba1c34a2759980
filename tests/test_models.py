"""Test models against brute-force results, held-out data and synthetic cases."""

import random

import numpy as np
import pytest

from ledgerlake.execution import create_local_dataframe
from ledgerlake.models.clusters import cluster_points
from ledgerlake.models.factors import compute_factor_scores
from ledgerlake.models.features import (
    FUNDAMENTALS,
    FeatureVectors,
    standardise_features,
)
from ledgerlake.models.revenue import forecast_latest_quarter
from ledgerlake.models.valuation import with_least_squares
from tests.builders import collect_row_set
from tests.comparison import compute_expected_rows

METRIC_SCHEMA = "symbol string, screener_metric string, metric_value double"
QUARTER_SCHEMA = """
    cik string, item string, calc_role string, header string, quarter bigint,
    original_currency string, original_value double"""


def load_pivoted_metrics(data_dir):
    metrics = compute_expected_rows("screener_long", data_dir).to_pandas()
    return metrics.pivot(
        index="symbol", columns="screener_metric", values="metric_value"
    )


@pytest.fixture(scope="module")
def standardised(large_dir):
    features = load_pivoted_metrics(large_dir)[list(FUNDAMENTALS)].dropna()
    return (features - features.mean()) / features.std(ddof=0)


def make_standardised_points(spark, vectors):
    metric_names = [f"m{index}" for index in range(len(vectors[0]))]
    rows = [
        (f"s{n}", *metric)
        for n, vector in enumerate(vectors)
        for metric in zip(metric_names, vector)
    ]
    return standardise_features(
        create_local_dataframe(spark, rows, METRIC_SCHEMA), metric_names
    )


def compute_distances(points, centroids):
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centroids), axis=2)


def compute_best_kmeans_cost(points, num_clusters, restarts=30):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(40):
            labels = compute_distances(points, centroids).argmin(axis=1)
            centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
        costs.append((compute_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_extreme_outliers_form_singleton_clusters(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 2)).tolist() + [
        [1e6, 0],
        [0, -1e6],
    ]
    sizes_df = (
        cluster_points(make_standardised_points(spark, vectors), 3)
        .groupBy("cluster")
        .count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [1, 1, 3000]


def test_detects_small_distant_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(3)
    centroids = np.vstack([rng.normal(0, 6, (5, 3)), [[900, 0, 0]]])
    labels = np.append(rng.integers(0, 5, 100_000), [5] * 8)
    vectors = centroids[labels] + rng.normal(size=(len(labels), 3))
    rows = [(f"{n:06d}", vector) for n, vector in enumerate(vectors.tolist())]
    df = create_local_dataframe(
        spark, rows, "symbol string, vector array<double>"
    ).checkpoint()
    result = (
        cluster_points(FeatureVectors(df, len(rows), 3), 6).toArrow().sort_by("symbol")
    )
    assignments = result["cluster"].to_numpy()
    means = [vectors[assignments == cluster].mean(axis=0) for cluster in range(6)]
    assert (
        compute_distances(vectors, means).argmin(axis=1) == assignments
    ).mean() >= 0.95
    assert (result["distance"].to_numpy() ** 2).sum() <= (
        (vectors - centroids[labels]) ** 2
    ).sum()
    assert (assignments == assignments[-1]).sum() == 8


def test_identical_vectors_form_one_cluster_and_have_no_factors(spark):
    points = make_standardised_points(spark, [[0.1, 7.0, 0.0]] * 9)
    assert collect_row_set(
        cluster_points(points, 6).select("cluster", "distance").distinct()
    ) == {(0, 0)}
    assert compute_factor_scores(points, 3).isEmpty()


def test_least_squares_handles_collinear_and_constant_regressors(spark):
    rows = [
        ("g", x, 0.1 * x + 3, 7.0, y)
        for x, y in [(0, 1), (1, 1), (2, 4), (3, 2), (4, 7)]
    ]
    df = create_local_dataframe(
        spark, rows, "g string, a double, b double, c double, y double"
    )
    fitted_rows = (
        with_least_squares(df, "g", ["c", "a", "b"], "y").orderBy("a").collect()
    )
    assert [row.fitted for row in fitted_rows] == pytest.approx(
        [0.4, 1.7, 3.0, 4.3, 5.6]
    )


@pytest.mark.parametrize("length", [6, 9])
def test_held_out_quarters_do_not_influence_forecasts(spark, length):
    def compute_forecasts(latest_revenue):
        rows = [
            (
                cik,
                "Sales",
                "revenue",
                f"h{n}",
                n,
                "USD",
                latest_revenue if n == length - 1 else 1.1**n,
            )
            for cik in "ab"
            for n in range(length)
        ]
        result_df = forecast_latest_quarter(
            create_local_dataframe(spark, rows, QUARTER_SCHEMA)
        )
        return collect_row_set(result_df, "cik", "forecast")

    baseline = compute_forecasts(2.0)
    assert len(baseline) == 2 and all(forecast > 0 for _, forecast in baseline)
    assert baseline == compute_forecasts(500.0)
