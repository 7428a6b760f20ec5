"""Arithmetic functions that return null instead of raising on nulls, zeros and out-of-range input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, to_column


def safe_add(*terms: Expr) -> Column:
    """Sum the terms, treating null as 0. The result is null only on overflow."""
    if not terms:
        raise ValueError("safe_add needs at least one term")
    return reduce(F.try_add, (F.coalesce(to_column(term), F.lit(0)) for term in terms))


def safe_divide(numerator: Expr, denominator: Expr) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return F.try_divide(to_column(numerator), to_column(denominator))


def log_natural(value: Expr) -> Column:
    """Return the natural logarithm, or null if ``value`` is not positive."""
    return F.ln(to_column(value))


def width_bucket(value: Expr, low: float, high: float, num_buckets: int) -> Column:
    """Return the 1-based bucket number of ``value`` among equal-width buckets between ``low`` and ``high``.

    Lower bounds are inclusive. Values below ``low`` map to 0, and values at or above ``high`` to ``num_buckets + 1``.
    """
    if num_buckets < 1 or low >= high:
        raise ValueError("width_bucket needs low < high and at least one bucket")
    return F.width_bucket(
        to_column(value), F.lit(low), F.lit(high), F.lit(num_buckets)
    ).cast("int")
