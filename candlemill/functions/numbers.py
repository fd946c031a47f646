"""Numeric expressions that return null for undefined results instead of an error or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above every number."""
    return F.when(F.abs(value) < math.inf, value)


def simple_return(start: Column, end: Column) -> Column:
    """Compute the fractional return from ``start`` to ``end``; null if either is null or ``start`` is 0."""
    return F.try_divide(end, start) - 1


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def fraction_true(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def sum_or_zero(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the named columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
