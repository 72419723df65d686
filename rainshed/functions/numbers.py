"""Null handling, bitmasks and statistics. Missing values are always null; NaN is removed at the source."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Differences and standard deviations this small are treated as floating-point noise.
EPSILON = 1e-9
# Decimal places used when comparing with class thresholds, so summation order can't change a classification.
COMPARISON_DECIMALS = 6
MIN_PAIRS = 3


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def round_for_comparison(value: Column) -> Column:
    """Round to the precision used for class thresholds and rankings."""
    return F.round(value, COMPARISON_DECIMALS)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def has_bit(bits: Column, position: Column | int) -> Column:
    """Check whether the bit at ``position`` is set."""
    return F.getbit(bits, F.lit(position)) == 1


def array_sum(values: Column) -> Column:
    """Sum an array as a double, returning 0 if the array or all of its elements are null."""
    return coalesce_zero(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + coalesce_zero(value))
    )


def sum_or_zero(value: Column) -> Column:
    """Sum a group's values, returning 0 if all are null."""
    return coalesce_zero(F.sum(value))


def _round_to_binary_places(value: Column, places: int) -> Column:
    """Round a value below 2 ** (51 - places) to ``places`` binary places. Sums of such values are exact."""
    shift = 1.5 * 2.0 ** (52 - places)
    return (value + shift) - shift


def repeatable_sum(value: Column) -> Column:
    """Compute a group's order-independent sum, with a resolution of about 1e-19. The sum must be below two billion.

    Each value is split into a high and a low part, and each part is summed without rounding error.
    """
    high_part = _round_to_binary_places(value, 22)
    return F.sum(high_part) + F.sum(_round_to_binary_places(value - high_part, 64))


def weighted_mean(
    value: Column, weight: Column, sum_func: Callable[[Column], Column] = F.sum
) -> Column:
    """Compute a group's weighted mean, excluding null values and their weights."""
    return F.try_divide(
        sum_func(weight * value), sum_func(F.when(value.isNotNull(), weight))
    )


def leave_one_out_mean(value: Column, window: WindowSpec) -> Column:
    """Average a non-null column over the other rows in the window, returning null if there are none."""
    return F.try_divide(
        F.sum(value).over(window) - value, F.count(value).over(window) - 1
    )


def can_correlate(x: Column, y: Column) -> Column:
    """Check whether a group has enough pairs, and enough variance in both x and y, to compute a correlation."""
    return (
        (F.count("*") >= MIN_PAIRS)
        & (F.stddev_samp(x) >= EPSILON)
        & (F.stddev_samp(y) >= EPSILON)
    )


def correlation(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation, or null if there are too few pairs or either column is constant."""
    coefficient = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(can_correlate(x, y), clamp(coefficient, -1.0, 1.0))


def logistic(
    intercept: float, weights: Iterable[float], features: Iterable[Column]
) -> Column:
    """Return the probability predicted by a fitted logistic regression model."""
    margin = sum(
        (weight * value for weight, value in zip(weights, features, strict=True)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-margin))
