"""Aggregates that return null instead of an error or floating-point noise on empty or constant input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast finite values to double and return null otherwise."""
    return F.when(is_finite(value), value.cast("double"))


def positive_or_null(value: Column) -> Column:
    return F.when(value > 0, value)


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight.cast("double"))
    return F.try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def has_variation(value: Column) -> Column:
    """Check for at least two distinct values. Floating-point variance is unreliable here, as it is rarely exactly 0."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Return the sample variance: exactly 0 for constant input and null for fewer than two values."""
    return F.when(has_variation(value), F.var_samp(value)).when(F.count(value) > 1, 0.0)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if x or y is constant across them."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def slope(x: Column, y: Column) -> Column:
    """Return the least-squares regression slope of y on x, or null if x is constant."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.when(has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def intercept(x: Column, y: Column) -> Column:
    """Return the least-squares regression intercept of y on x, or null if x is constant."""
    return F.regr_avgy(y, x) - slope(x, y) * F.regr_avgx(y, x)


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
