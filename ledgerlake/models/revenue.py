"""Forecast next-quarter revenue from growth persistence across all filers.

Growth is measured year over year to remove seasonality. The model bins the previous quarter's
growth into quantile bands and learns the median subsequent growth for each band. Medians make it
robust to misreported quarters, which are common.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exp,
    lag,
    lead,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from ledgerlake.execution import materialize

HISTORY_QUARTERS = 5
GROWTH_BANDS = 20


def forecast_latest_quarter(
    quarters: DataFrame, num_bands: int = GROWTH_BANDS
) -> DataFrame:
    """Hold out and forecast each revenue series' latest quarter from ``get_monetary_quarters``.

    ``baseline`` is the seasonal naive forecast: the same quarter a year earlier. Training quarters
    are split into ``num_bands`` quantile bands; more bands fit more closely but need more history.
    """
    examples = materialize(_build_examples(quarters))
    growth = log("actual") - log("baseline")
    train = examples.filter(~col("is_latest"))
    edges = percentile_approx("last_growth", [i / num_bands for i in range(num_bands)])
    inner_edges = lit((train.agg(edges).first()[0] or [])[1:]).cast("array<double>")
    band = array_size(F.filter(inner_edges, lambda edge: edge < col("last_growth")))
    model = train.groupBy(band.alias("band")).agg(
        percentile_approx(growth, 0.5).alias("growth")
    )
    forecast = col("baseline") * exp(zeroifnull("growth"))
    return (
        examples.filter("is_latest")
        .withColumn("band", band)
        .join(model, "band", "left")
        .select(
            "cik", "item", "header", "actual", "baseline", forecast.alias("forecast")
        )
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative error of the forecasts and of the baseline."""
    actual = col("actual")
    errors = [
        percentile_approx(F.abs(col(name) - actual) / actual, 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(count("*").alias("series"), *errors)


def _build_examples(quarters: DataFrame) -> DataFrame:
    """Build examples from positive-revenue quarters with enough gapless, same-currency history."""
    value, quarter, currency = map(
        col, ("original_value", "quarter", "original_currency")
    )
    series_window = Window.partitionBy("cik", "item").orderBy(quarter)
    history_window = series_window.rangeBetween(-HISTORY_QUARTERS, 0)
    has_full_history = (count("*").over(history_window) > HISTORY_QUARTERS) & (
        F.min(currency).over(history_window) == F.max(currency).over(history_window)
    )
    lag_1, lag_4, lag_5 = (
        lag(value, offset).over(series_window) for offset in (1, 4, 5)
    )
    return (
        quarters.filter((col("calc_role") == "revenue") & (value > 0))
        .select(
            "cik",
            "item",
            "header",
            value.alias("actual"),
            lag_4.alias("baseline"),
            (log(lag_1) - log(lag_5)).alias("last_growth"),
            lead(quarter).over(series_window).isNull().alias("is_latest"),
            has_full_history.alias("is_unbroken"),
        )
        .filter("is_unbroken")
    )
