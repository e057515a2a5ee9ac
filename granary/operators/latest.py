"""Three ways to select the latest data, which give different results on a panel with missing observations.

* ``filter_latest_period``: a single year for the whole table. Entities that stopped reporting are excluded.
* ``get_latest_rows``: the latest row per entity. An entity's values all come from the same year.
* ``get_latest_values``: the latest non-null value per column. An entity's values may come from different years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from granary.functions.aggregates import last_present


def last_year(df: DataFrame) -> Column:
    """Return the maximum year in ``df`` as a scalar subquery, usable in expressions on any other DataFrame."""
    return df.agg(F.max("year")).scalar()


def filter_latest_period(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Filter to the latest year in ``reference_df``, which defaults to ``df``."""
    return df.filter(
        col("year") == last_year(df if reference_df is None else reference_df)
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    required: Sequence[str] = (),
    max_age: int | None = None,
) -> DataFrame:
    """Return the latest row per key with no nulls in the ``required`` columns. Expects one row per key and year.

    If ``max_age`` is set, rows more than that many years older than the panel's latest year are ignored.
    """
    complete_df = _filter_recent(df, max_age).dropna(subset=list(required))
    agg_exprs = [
        max_by(column, "year").alias(column)
        for column in df.columns
        if column not in keys
    ]
    return complete_df.groupBy(*keys).agg(*agg_exprs)


def get_latest_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_age: int | None = None,
) -> DataFrame:
    """Return the latest non-null value per key, selected independently for each column."""
    return (
        _filter_recent(df, max_age)
        .groupBy(*keys)
        .agg(*(last_present(column).alias(column) for column in columns))
    )


def _filter_recent(df: DataFrame, max_age: int | None) -> DataFrame:
    return df if max_age is None else df.filter(col("year") >= last_year(df) - max_age)
