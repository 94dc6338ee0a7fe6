"""Numeric helpers with R-like null semantics instead of ANSI errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemass.functions.text import col_


def safe_div(a, b) -> Column:
    """a / b, null when either side is null or b is 0."""
    return F.try_divide(col_(a), col_(b))


def pearson(x, y) -> Column:
    """Pearson correlation aggregate; null with fewer than two pairs or a constant side.

    Built from covariance and standard deviations, which are partial aggregates,
    so map-side combining works and no ANSI division error can occur.
    """
    x, y = col_(x), col_(y)
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(den > 0, F.covar_samp(x, y) / den)


def cv(x) -> Column:
    """Coefficient of variation: sample sd / mean; null with < 2 values or mean 0."""
    return safe_div(F.stddev_samp(col_(x)), F.avg(col_(x)))


def null_if_any_null_max(x) -> Column:
    """max(x) that is null when any value in the group is null."""
    return F.when(F.count(F.lit(1)) == F.count(col_(x)), F.max(col_(x)))


def null_if_any_null_min(x) -> Column:
    return F.when(F.count(F.lit(1)) == F.count(col_(x)), F.min(col_(x)))
