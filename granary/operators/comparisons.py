"""Comparison operators: growth decomposition, frontier gaps, band summaries and composite z-scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    log,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from granary.functions import alias_columns
from granary.functions.aggregates import share_where, has_multiple_values
from granary.functions.numeric import (
    clip,
    growth_pct,
    percent,
    row_non_null_count,
    row_mean,
)
from granary.operators.joins import join_group_stats
from granary.operators.quantiles import medians, quantiles
from granary.operators.reshape import stack_labelled_rows


def decompose_log_growth(
    paired_df: DataFrame, total: str, factors: Mapping[str, str]
) -> DataFrame:
    """Decompose the growth of a product into factor contributions, given the output of ``compare_periods``.

    Adds ``growth_pct`` and, per named factor, ``<name>_contrib_pct`` in log points and ``<name>_share`` of the total's
    log growth. Shares are 0 when the total is unchanged.
    """

    def growth_ratio(column: str) -> Column:
        return try_divide(f"{column}_end", f"{column}_start")

    columns = {"growth_pct": growth_pct(f"{total}_start", f"{total}_end")}
    for name, factor in factors.items():
        share = percent(log(growth_ratio(factor)), log(growth_ratio(total)))
        columns[f"{name}_share"] = when(growth_ratio(total) == 1, 0.0).otherwise(share)
        columns[f"{name}_contrib_pct"] = log(growth_ratio(factor)) * 100
    return paired_df.withColumns(columns)


def with_frontier_gap(
    df: DataFrame, keys: Sequence[str], value: str, size: str, fraction: float = 0.9
) -> DataFrame:
    """Compare each row with its group's ``frontier``, the quantile at ``fraction``.

    Adds ``gap`` (negative above the frontier), ``gap_pct`` and ``potential``: the gap, clipped at 0, times ``size``.
    """
    frontiers_df = quantiles(df, keys, value, {"frontier": fraction}).drop("n")
    gap = col("frontier") - col(value)
    return join_group_stats(df, frontiers_df, keys).withColumns(
        {
            "gap": gap,
            "gap_pct": (1 - try_divide(value, "frontier")) * 100,
            "potential": clip(gap, low=0) * col(size),
        }
    )


def band_membership(
    df: DataFrame, bands: Mapping[str, Column], outcome: str
) -> DataFrame:
    """Return one ``band, inside, outcome`` row per input row and band. Bands may overlap or leave gaps."""
    value = col(outcome).alias("outcome")
    return df.select(
        stack_labelled_rows(
            "band",
            {name: [in_band.alias("inside"), value] for name, in_band in bands.items()},
        )
    )


def summarise_bands(membership_df: DataFrame) -> DataFrame:
    """Aggregate ``band_membership`` output by band: row count ``n``, ``share``, and mean, median and max outcome."""
    in_band = col("inside")
    outcome = when(in_band, col("outcome"))
    summary_df = membership_df.groupBy("band").agg(
        *alias_columns(
            n=count_if(in_band),
            share=share_where(in_band),
            mean_value=avg(outcome),
            max_value=F.max(outcome),
        )
    )
    medians_df = medians(
        membership_df.filter(in_band), ["band"], "outcome", "median_value"
    )
    return summary_df.join(medians_df, "band", "left").select(
        "band", "n", "share", "mean_value", "median_value", "max_value"
    )


def with_composite_score(
    df: DataFrame, signs: Mapping[str, int], limit: float = 3, at_least: int = 6
) -> DataFrame:
    """Add z-scores as ``<indicator>_z``, their non-null count as ``n_indicators`` and their mean as ``score``.

    Each z-score is signed so that higher is better, and clipped so that one outlier cannot dominate the score. Rows
    with fewer than ``at_least`` z-scores are dropped, but still count towards the means and standard deviations. A
    constant indicator has a null z-score.
    """
    moments = {
        name: struct(
            *alias_columns(
                mean=avg(name), sd=when(has_multiple_values(name), stddev_samp(name))
            )
        )
        for name in signs
    }
    z_scores = {
        f"{name}_z": clip(
            expr(f"try_divide({sign} * ({name} - _all.{name}.mean), _all.{name}.sd)"),
            -limit,
            limit,
        )
        for name, sign in signs.items()
    }
    return (
        df.withColumn("_all", df.agg(struct(*alias_columns(**moments))).scalar())
        .withColumns(z_scores)
        .withColumns(
            {
                "score": row_mean(list(z_scores)),
                "n_indicators": row_non_null_count(list(z_scores)),
            }
        )
        .filter(col("n_indicators") >= at_least)
        .drop("_all")
    )
