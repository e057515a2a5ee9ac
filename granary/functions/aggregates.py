"""Aggregate expressions with fixed-size buffers, so any number can share one pass with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from granary.functions import ColumnOrName, as_column


def first_present(value: ColumnOrName, order: ColumnOrName = "year") -> Column:
    """Return the earliest non-null value."""
    return min_by(value, when(isnotnull(value), as_column(order)))


def last_present(value: ColumnOrName, order: ColumnOrName = "year") -> Column:
    """Return the latest non-null value."""
    return max_by(value, when(isnotnull(value), as_column(order)))


def peak_period(value: ColumnOrName, period: ColumnOrName = "year") -> Column:
    """Return the period with the maximum value, breaking ties by earliest period."""
    return trough_period(-as_column(value), period)


def trough_period(value: ColumnOrName, period: ColumnOrName = "year") -> Column:
    """Return the period with the minimum value, breaking ties by earliest period."""
    return min_by(period, when(isnotnull(value), struct(value, period)))


def first_crossover(
    value: ColumnOrName, baseline: ColumnOrName, period: ColumnOrName = "year"
) -> Column:
    """Return the first period in which ``value`` is strictly greater than ``baseline``."""
    return F.min(when(as_column(value) > as_column(baseline), as_column(period)))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check for at least two distinct values. Unlike a variance check, this is unaffected by floating-point error."""
    return F.min(value) < F.max(value)


def share_where(condition: Column) -> Column:
    """Return the fraction of all rows that match the condition, or null for empty input."""
    return try_divide(count_if(condition), count("*"))


def total(value: ColumnOrName) -> Column:
    """Return the sum, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return ``sum(value * weight) / sum(weight)``. Weights of null values still count in the denominator."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def correlation(x: str, y: str) -> Column:
    """Return Pearson's r over non-null pairs, or null for constant input, where the built-in ``corr`` would raise."""
    return expr(correlation_sql(x, y))


def correlation_sql(x: str, y: str) -> str:
    """Build the SQL string for ``correlation`` from two column names or SQL expressions."""
    return (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
