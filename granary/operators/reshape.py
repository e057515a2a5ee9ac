"""Reshape data between long fact tables, wide panels and array columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, str],
    value: str = "value",
) -> DataFrame:
    """Pivot long-format rows into one column per named SQL condition, taking the maximum if several rows match.

    The columns are known in advance, so this is a single hash aggregate, and Catalyst prunes unused columns.
    """
    measures = [
        expr(f"max({value}) FILTER (WHERE {condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys).agg(*measures)


def stack_labelled_rows(label: str, rows: Mapping[str, Sequence[Column]]) -> Column:
    """Build a generator expression that expands each input row into one row per entry of ``rows``, in a single pass.

    Each output row is labelled with its entry's key. All entries must have the same column names and types.
    """
    return inline(
        array(
            *(
                struct(lit(name).alias(label), *columns)
                for name, columns in rows.items()
            )
        )
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines a projected expression wherever a filter references it, and each copy is evaluated.
    Catalyst cannot push a filter through a generator, so the columns are emitted by a single-row generator.
    """
    values = struct(*(expression.alias(name) for name, expression in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )


def compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    start: int | Column,
    end: int | Column,
) -> DataFrame:
    """Pivot two years per key into ``<column>_start`` and ``<column>_end``, keeping keys present in both years."""
    flagged_df = df.withColumns(
        {"_start": col("year") == start, "_end": col("year") == end}
    ).filter("_start OR _end")
    agg_exprs = [
        F.max(when(col(suffix), col(column))).alias(column + suffix)
        for column in columns
        for suffix in ("_start", "_end")
    ]
    paired_df = flagged_df.groupBy(*keys).agg(
        *agg_exprs, (F.max("_start") & F.max("_end")).alias("_both")
    )
    return paired_df.filter("_both").drop("_both")


def complete_period_mean(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Average the columns from ``start_year`` to ``end_year`` inclusive, for keys with a row in each of those years."""
    means_df = (
        df.filter(col("year").between(start_year, end_year))
        .groupBy(*keys)
        .agg(
            count("*").alias("_years"),
            *(avg(column).alias(column) for column in columns),
        )
    )
    return means_df.filter(col("_years") == end_year - start_year + 1).drop("_years")


def pack_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each key's rows into a sorted ``years`` array and one aligned array per column, preserving nulls.

    The keys must identify a single time series, so that array length is bounded by the number of years.
    """
    packed_df = df.groupBy(*keys).agg(
        sort_array(collect_list(struct("year", *columns))).alias("_rows")
    )
    return packed_df.selectExpr(
        *keys,
        "_rows.year AS years",
        *(f"_rows.{column} AS {column}" for column in columns),
    )
