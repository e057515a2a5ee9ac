"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all values of a group in one task's memory. This module first counts rows
by distinct value, which collapses duplicates, and then builds a histogram of narrow value bands. Bands that contain
the target ranks are counted again by sub-band (``_slice``), and only the distinct values in the target sub-bands are
sorted. Regardless of skew, a band has at most about a million sub-bands, and a sub-band about a million doubles.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from granary.operators.joins import join_group_stats

# A band is 0.008 % wide. Values that span a factor of a million fall into about 160,000 bands.
BANDS_PER_DOUBLING = 8192
# Offset that makes the base-2 logarithm positive for every non-zero double.
_EXPONENT_BIAS = 1075
_SUB_BANDS_PER_DOUBLING = 2**32
# A coarse band is 2 % wide, which limits the number of partial counts that each task shuffles.
_BANDS_PER_COARSE_BAND = 256


def quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, returning the keys, the count ``n`` and one column per named fraction.

    The quantile for fraction p lies at position ``p * (n - 1)`` of the sorted non-null values. Groups with only null
    values are omitted.
    """
    counts_df = (
        df.filter(isnotnull(value))
        .groupBy(
            struct(*keys).alias("_group"), col(value).cast("double").alias("_value")
        )
        .agg(count("*").alias("_rows"))
        .withColumn("_band", value_band("_value"))
        .withColumn("_slice", value_sub_band("_value", "_band"))
    )
    ordered_window = Window.partitionBy("_group").orderBy("_band")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_counts_df = counts_df.groupBy("_group", "_band").agg(
        F.sum("_rows").alias("_rows")
    )
    totals = {"n": F.sum("_rows").over(group_window), "_before": lit(0)}
    bands_df = _select_quantile_cells(
        band_counts_df.withColumns(totals), ["_group"], "_band", fractions.values()
    )
    candidates_df = counts_df.join(bands_df, ["_group", "_band"])
    sub_band_counts_df = candidates_df.groupBy(*bands_df.columns, "_slice").agg(
        F.sum("_rows").alias("_rows")
    )
    sub_bands_df = _select_quantile_cells(
        sub_band_counts_df, ["_group", "_band"], "_slice", fractions.values()
    )
    sub_band_window = Window.partitionBy("_group", "_band", "_slice").orderBy("_value")
    ranked_df = counts_df.join(sub_bands_df, ["_group", "_band", "_slice"]).withColumn(
        "_through", col("_before") + F.sum("_rows").over(sub_band_window)
    )
    quantile_exprs = [
        _interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        ranked_df.groupBy("_group", "n")
        .agg(*quantile_exprs)
        .select("_group.*", "n", *fractions)
    )


def medians(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median"
) -> DataFrame:
    """Return each group's keys and its median as column ``name``, omitting groups with only null values."""
    return quantiles(df, keys, value, {name: 0.5}).drop("n")


def clip_around_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Drop null values and clip the rest to a narrow range around the group median, leaving the median unchanged.

    This costs an extra scan of ``df``, but most values become duplicates, which ``medians`` collapses before shuffling.
    """
    non_null_df = df.filter(isnotnull(value))
    bands_df = non_null_df.groupBy(
        *keys, floor(value_band(value) / _BANDS_PER_COARSE_BAND).alias("_stretch")
    ).agg(
        count("*").alias("_rows"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    totals = {"n": F.sum("_rows").over(Window.partitionBy(*keys)), "_before": lit(0)}
    median_bands_df = _select_quantile_cells(
        bands_df.withColumns(totals), keys, "_stretch", [0.5]
    )
    bounds_df = median_bands_df.groupBy(*keys).agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high")
    )
    clipped = least(greatest(value, "_low"), "_high")
    return (
        join_group_stats(non_null_df, bounds_df, keys)
        .withColumn(value, clipped)
        .select(*df.columns)
    )


def value_band(value: str) -> Column:
    """Return a band index that is non-decreasing in ``value``. It uses no sampling, so task retries reproduce it."""
    magnitude = f"(log2(abs({value})) + {_EXPONENT_BIAS}) * {BANDS_PER_DOUBLING}"
    return expr(f"coalesce(floor(sign({value}) * {magnitude}), 0)")


def value_sub_band(value: str, band: str) -> Column:
    """Return a sub-band index, non-decreasing in ``value`` within a band: its leading bits at the band's scale."""
    exponent = f"least(greatest(floor(abs(double({band})) / {BANDS_PER_DOUBLING}) - {_EXPONENT_BIAS}, -1022), 1023)"
    return expr(
        f"coalesce(floor({value} / pow(2, {exponent}) * {_SUB_BANDS_PER_DOUBLING}), 0)"
    )


def _quantile_position_sql(fraction: float) -> str:
    return f"({float(fraction)!r}D * (n - 1))"


def _select_quantile_cells(
    bins_df: DataFrame, keys: Sequence[str], bin_col: str, fractions: Iterable[float]
) -> DataFrame:
    """Keep the bins containing the floor or ceiling of a quantile position, with ``_before`` as their start offset."""
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(bin_col)
    ) - col("_rows")
    rank_conditions = (
        expr(f"_before <= ceil({position}) AND floor({position}) < _before + _rows")
        for position in map(_quantile_position_sql, fractions)
    )
    offsets_df = bins_df.withColumn("_before", col("_before") + preceding_count)
    return offsets_df.filter(reduce(operator.or_, rank_conditions)).drop("_rows")


def _interpolate_quantile(fraction: float) -> Column:
    position = _quantile_position_sql(fraction)
    lower = f"min(_value) FILTER (WHERE _through > floor({position}))"
    upper = f"min(_value) FILTER (WHERE _through > ceil({position}))"
    return expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")
