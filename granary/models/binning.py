"""Approximate equal-frequency feature binning for tree split finding, with a separate bin for missing values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, when

from granary.functions import alias_columns
from granary.operators.quantiles import value_band

N_BINS = 64
# The bin for missing or non-finite values. Each bin b > 0 holds values up to the feature's b-th edge.
MISSING_BIN = 0


def fit_bin_edges(df: DataFrame, feature_exprs: Sequence[str]) -> np.ndarray:
    """Compute upper bin edges, one row per SQL feature expression, padded with the largest finite double.

    All values are counted in narrow bands, and edges lie midway between bands. Unlike a quantile sketch, this gives the
    same edges regardless of partitioning. Low-cardinality features get one bin per distinct value.
    """
    exploded = df.selectExpr(
        f"posexplode(array({', '.join(feature_exprs)})) AS (input, value)"
    )
    bands = (
        exploded.filter(F.abs("value") < float("inf"))
        .groupBy("input", value_band("value").alias("band"))
        .agg(*alias_columns(n=count("*"), low=F.min("value"), high=F.max("value")))
    )
    running_window = Window.partitionBy("input").orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile = (F.sum("n").over(running_window) - F.col("n") / 2) / F.sum("n").over(
        full_window
    )
    bin_id = when(count("*").over(full_window) < N_BINS, F.col("band")).otherwise(
        floor(quantile * (N_BINS - 1))
    )
    bins = (
        bands.withColumn("bin", bin_id)
        .groupBy("input", "bin")
        .agg(F.min("low"), F.max("high"))
        .drop("bin")
    )
    feature_ids, lows, highs = np.array(sorted(bins.collect())).reshape(-1, 3).T
    edges = np.full((len(feature_exprs), N_BINS - 1), np.finfo(float).max)
    for feature_id, feature_edges in enumerate(edges):
        midpoints = (
            highs[feature_ids == feature_id][:-1] / 2
            + lows[feature_ids == feature_id][1:] / 2
        )
        feature_edges[: len(midpoints)] = midpoints
    return edges


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Convert a feature matrix to ``uint8`` bin indices."""
    bins = np.column_stack(
        [np.searchsorted(col_edges, col) + 1 for col_edges, col in zip(edges, values.T)]
    )
    return np.where(np.isfinite(values), bins, MISSING_BIN).astype(np.uint8)
