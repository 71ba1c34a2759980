"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    stddev_samp,
    struct,
)

from ledgerlake.execution import materialize
from ledgerlake.operators.order_statistics import fits_one_task, largest_group

# Three standard deviations, plus a tolerance so rounding error does not clip boundary values.
OUTLIER_DEVIATIONS = 3 * (1 + 1e-12)

RESULT_SCHEMA = "kept bigint, removed bigint, rounds int, mean double, deviation double"
RESULT_TYPE = pa.struct(
    {
        "kept": pa.int64(),
        "removed": pa.int64(),
        "rounds": pa.int32(),
        "mean": pa.float64(),
        "deviation": pa.float64(),
    }
)


def compute_clipped_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Iteratively remove each group's outliers and return statistics of the remaining values.

    ``rounds`` counts the iterations that removed a value. If every group fits in one task, groups
    are clipped in memory; otherwise each iteration is a distributed aggregation.
    """
    values = materialize(
        df.select(struct(*keys).alias("group"), col(value_col).alias("value"))
    )
    clip = (
        _clip_in_tasks
        if fits_one_task(largest_group(values, ["group"]))
        else _clip_distributed
    )
    return clip(values).select(
        "group.*",
        "kept",
        "removed",
        "rounds",
        col("mean").alias("clipped_mean"),
        col("deviation").alias("clipped_deviation"),
    )


def _clip_in_tasks(values: DataFrame) -> DataFrame:
    @arrow_udf(RESULT_SCHEMA)
    def clip_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_sigma_clip(group.values.to_numpy()) for group in groups], RESULT_TYPE
        )

    groups = values.groupBy("group").agg(
        sort_array(collect_list("value")).alias("values")
    )
    return groups.select("group", clip_groups("values").alias("result")).select(
        "group", "result.*"
    )


def _sigma_clip(values: np.ndarray) -> tuple:
    inliers, rounds = values, 0
    while len(inliers) > 1:
        is_inlier = np.abs(
            inliers - inliers.mean()
        ) <= OUTLIER_DEVIATIONS * inliers.std(ddof=1)
        if is_inlier.all() or not is_inlier.any():
            break
        inliers, rounds = inliers[is_inlier], rounds + 1
    stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
    return len(inliers), len(values) - len(inliers), rounds, inliers.mean(), stddev


def _clip_distributed(values: DataFrame) -> DataFrame:
    """Clip by repeated aggregation. Inliers form one interval, so only its bounds carry over."""
    value = col("value")
    low = col("low")
    high = col("high")
    has_outlier = (low < high) & (_is_outlier(low) | _is_outlier(high))
    remaining = values.withColumn("total", lit(None).cast("bigint"))
    converged = []
    for rounds in itertools.count():
        moments = materialize(
            remaining.groupBy("group").agg(
                count("*").alias("kept"),
                coalesce(F.max("total"), count("*")).alias("total"),
                avg(value).alias("mean"),
                stddev_samp(value).alias("deviation"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        converged.append(moments.filter(~has_outlier).withColumn("rounds", lit(rounds)))
        unconverged = moments.filter(has_outlier)
        if unconverged.isEmpty():
            break
        is_inlier = value.between(low, high) & ~_is_outlier(value)
        remaining = values.join(unconverged, "group").filter(is_inlier)
    removed_count = col("total") - col("kept")
    return reduce(DataFrame.unionByName, converged).withColumn("removed", removed_count)


def _is_outlier(value: Column) -> Column:
    return F.abs(value - col("mean")) > col("deviation") * OUTLIER_DEVIATIONS
