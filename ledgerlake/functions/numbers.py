"""Numeric parsing, cleaning and rounding."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    least,
    lit,
    percentile_approx,
    rint,
    signum,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Relative error that can accumulate over a few double-precision operations.
FLOAT_RELATIVE_ERROR = 2.0**-50

# Cap on the rounding tie tolerance, in units of the last decimal place, for any operand magnitude.
MAX_TIE_TOLERANCE = 1e-5

# Doubles of at least this magnitude have no fractional part, and scaling them could overflow.
INTEGRAL_DOUBLE_THRESHOLD = 2.0**52

# Limits the rank error of percentile sketches to 0.1 percent of the group size.
SKETCH_ACCURACY = 1000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def to_number(text: Column) -> Column:
    """Parse a plain, finite decimal string as a double, returning null for anything else.

    A bare cast would also accept 'NaN', 'inf' and Java literals such as '3d'.
    """
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even, allowing for floating-point error when detecting ties."""
    scaled = value * 10.0**places
    nearest_half = rint(scaled * 2) / 2
    is_tie = F.abs(scaled - nearest_half) <= _tie_tolerance(F.abs(value), places)
    rounded = rint(when(is_tie, nearest_half).otherwise(scaled)) / 10.0**places
    return when(F.abs(value) < INTEGRAL_DOUBLE_THRESHOLD, rounded).otherwise(value)


def round_to_tens(value: Column) -> Column:
    """Round half to even, like ``bround(value, -1)`` but without its slow decimal arithmetic."""
    return when(
        F.abs(value) < INTEGRAL_DOUBLE_THRESHOLD, rint(value / 10) * 10 + 0.0
    ).otherwise(value)


def round_half_away(
    value: Column, places: int, operand_size: Column | None = None
) -> Column:
    """Round half away from zero, allowing for floating-point error when detecting ties.

    In double precision, (1.29 - 1.28) / 1.28 only approximates the tie 0.0078125, so a result
    within its operands' floating-point error of a tie is treated as that tie. Pass their magnitude
    as ``operand_size`` when subtraction makes the result smaller than the operands.
    """
    magnitude = F.abs(value)
    scaled = magnitude * 10.0**places
    nearest = rint(scaled)
    tolerance = _tie_tolerance(
        magnitude if operand_size is None else operand_size, places
    )
    tie_rounded_down = (scaled - nearest >= 0.5 - tolerance).cast("int")
    return signum(value) * (nearest + tie_rounded_down) / 10.0**places


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change relative to ``abs(previous)``, or null if ``previous`` is 0."""
    return try_divide((current - previous) * 100, F.abs(previous))


def percent_return(end_price: Column, start_price: Column) -> Column:
    """Compute the percentage return between two positive prices."""
    return (end_price / start_price - 1) * 100


def has_variation(value: Column | str) -> Column:
    """Return an aggregate that is true if the values in a group differ.

    Compares min and max because the computed variance of equal values may not be exactly 0.
    """
    return F.min(value) < F.max(value)


def approximate_percentiles(value: Column, percents: Sequence[int]) -> list[Column]:
    """Return percentile aggregates named ``p<percent>`` that share one mergeable sketch."""
    estimates = percentile_approx(value, [p / 100 for p in percents], SKETCH_ACCURACY)
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def _tie_tolerance(magnitude: Column, places: int) -> Column:
    return least(
        magnitude * (10.0**places * FLOAT_RELATIVE_ERROR), lit(MAX_TIE_TOLERANCE)
    )
