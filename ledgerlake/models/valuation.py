"""Regress market cap on fundamentals, with one least-squares fit per sector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    expr,
    log,
    try_divide,
    var_pop,
    when,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.numbers import has_variation
from ledgerlake.operators.screener import pivot_metrics

MIN_SECTOR_SIZE = 5

# A regressor is collinear if earlier ones leave less than this share of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_valuations(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's market cap and the value fitted from its revenue, margin and growth."""
    features = materialize(
        pivot_metrics(
            metrics, ["market_cap", "revenue", "operating_margin", "revenue_growth"]
        )
        .filter((col("market_cap") > 0) & (col("revenue") > 0))
        .join(companies.select("symbol", "sector").dropna(), "symbol")
        .withColumns({"log_cap": log("market_cap"), "log_revenue": log("revenue")})
    )
    regressors = ["log_revenue", "operating_margin", "revenue_growth"]
    fitted_cap = exp("fitted")
    return (
        with_least_squares(features, "sector", regressors, "log_cap")
        .filter(col("group_size") >= MIN_SECTOR_SIZE)
        .select(
            "symbol",
            "sector",
            col("group_size").alias("sector_size"),
            "market_cap",
            fitted_cap.alias("fitted_cap"),
            try_divide("market_cap", fitted_cap).alias("premium"),
        )
    )


def with_least_squares(
    df: DataFrame, group_col: str, regressors: Sequence[str], target_col: str
) -> DataFrame:
    """Add ``group_size`` and the ``fitted`` value of a per-group least-squares fit with intercept.

    A single aggregation computes each group's covariances. The normal equations are then solved
    within that row by Gauss-Jordan elimination; constant or collinear regressors get zero weight.
    """
    columns = [*regressors, target_col]
    n = len(regressors)
    matrix_indices = [(i, j) for i in range(n) for j in range(n + 1)]
    fits = df.groupBy(group_col).agg(
        count("*").alias("group_size"),
        *[avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)],
        *[
            when(has_variation(x), var_pop(x)).alias(f"variance_{i}")
            for i, x in enumerate(regressors)
        ],
        *[
            covar_pop(columns[i], columns[j]).alias(f"m_{i}_{j}")
            for i, j in matrix_indices
        ],
    )
    for pivot in range(n):
        is_independent = (
            f"m_{pivot}_{pivot} > variance_{pivot} * {COLLINEARITY_TOLERANCE}"
        )
        updates = {}
        for i, j in matrix_indices:
            scaled = f"if({is_independent}, m_{pivot}_{j} / m_{pivot}_{pivot}, 0)"
            entry_sql = (
                scaled if i == pivot else f"m_{i}_{j} - m_{i}_{pivot} * {scaled}"
            )
            updates[f"m_{i}_{j}"] = expr(entry_sql)
        fits = fits.withColumns(updates)
    fitted = col(f"mean_{n}")
    for i, name in enumerate(regressors):
        fitted += col(f"m_{i}_{n}") * (col(name) - col(f"mean_{i}"))
    return df.join(fits, group_col).select(
        *df.columns, "group_size", fitted.alias("fitted")
    )
