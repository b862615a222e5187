"""Numeric casts and safe arithmetic that return null instead of raising errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_integer(name: str) -> Column:
    """Cast the named column to a 64-bit integer; unparseable strings become null."""
    return F.col(name).try_cast("long")


def as_double(name: str) -> Column:
    """Cast the named column to a double; strings such as ``n/a`` or ``1,5`` become null."""
    return F.col(name).try_cast("double")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when((value > 0) & (value < math.inf), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.greatest(F.least(value, F.lit(float(high))), F.lit(float(low)))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return F.try_divide(part, total) * 100.0


def per_thousand(count: Column, population: Column) -> Column:
    """Return ``count`` per 1,000 inhabitants, or null if the population is null or zero."""
    return F.try_divide(count * 1000.0, population)


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals as pandas and NumPy do: scale the double, then round half to even."""
    return F.rint(value * 100.0) / 100.0


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight)
    return F.try_divide(F.sum(value * valid_weight), F.sum(valid_weight))
