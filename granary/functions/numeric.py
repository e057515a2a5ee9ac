"""Row-level arithmetic that returns null for null inputs, division by zero and undefined logarithms."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from granary.functions import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0
) -> Column:
    """Return ``scale * numerator / denominator`` as a double."""
    return try_divide(as_column(numerator) * float(scale), denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(numerator, denominator, 100)


def to_thousands(value: ColumnOrName) -> Column:
    """Divide by one thousand, e.g. to convert kilograms to tonnes."""
    return as_column(value) / 1e3


def to_millions(value: ColumnOrName) -> Column:
    """Divide by one million, e.g. to convert tonnes to megatonnes."""
    return as_column(value) / 1e6


def growth_pct(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the percentage growth from ``start`` to ``end``."""
    return (try_divide(end, start) - 1) * 100


def revision_pct(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the change as a percentage of ``abs(old)``, so an increase is positive even if ``old`` is negative."""
    return percent(as_column(new) - as_column(old), F.abs(old))


def annual_growth_pct(
    start: ColumnOrName, end: ColumnOrName, years: ColumnOrName
) -> Column:
    """Return the compound annual growth rate (CAGR) between two positive values, as a percentage."""
    annual_factor = F.pow(try_divide(end, start), try_divide(lit(1.0), years))
    return when(
        (as_column(start) > 0) & (as_column(end) > 0), (annual_factor - 1) * 100
    )


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    column = clipped = as_column(value)
    if low is not None:
        clipped = greatest(clipped, lit(float(low)))
    if high is not None:
        clipped = least(clipped, lit(float(high)))
    return when(column.isNotNull(), clipped)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even in floating point, like NumPy. ``bround`` converts via a decimal string and is much slower."""
    column, scale = as_column(value), 10.0**decimals
    has_fraction = F.abs(column) < 2.0**52 / scale
    return when(has_fraction, rint(column * scale) / scale).otherwise(column)


def row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum, or null if any value is null."""
    return reduce(operator.add, map(as_column, values))


def row_non_null_count(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise count of non-null values."""
    return row_sum(isnotnull(value).cast("int") for value in values)


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean, ignoring nulls."""
    return try_divide(
        row_sum(coalesce(value, lit(0.0)) for value in values),
        row_non_null_count(values),
    )


def remainder(total: ColumnOrName, parts: Sequence[ColumnOrName]) -> Column:
    """Subtract ``parts`` from ``total``, returning null if any input is null."""
    return reduce(operator.sub, map(as_column, parts), as_column(total))
