"""Median imputation and standardisation, using statistics that are fitted once and then applied to any DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, isnotnull, lit, var_pop

from granary.functions import alias_columns
from granary.functions.aggregates import share_where, has_multiple_values
from granary.operators.quantiles import clip_around_median, medians


@dataclass(frozen=True)
class FeatureScale:
    """A feature's median, and its mean and population standard deviation after median imputation."""

    feature: str
    median: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def filled(self) -> str:
        """SQL expression for the feature with nulls replaced by the median."""
        return f"coalesce(double({self.feature}), {self.median!r}D)"

    @property
    def standardised(self) -> str:
        """SQL expression for the z-score of the imputed value, or 0 for a constant feature."""
        return (
            f"({self.filled} - {self.mean!r}D) / {self.deviation!r}D"
            if self.deviation
            else "0D"
        )


def fit_scales(rows: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Fit a ``FeatureScale`` for each feature. All-null features are imputed with 0.

    MLlib's ``Imputer`` does not interpolate its median, and its ``StandardScaler`` uses the sample standard deviation;
    either would shift the optimum of a regularised model.
    """
    return fit_group_scales(rows.withColumn("_all", lit(0)), features, "_all")[0]


def fit_group_scales(
    rows: DataFrame,
    features: Sequence[str],
    group_col: str,
    non_null_features: Collection[str] = (),
) -> defaultdict[int, list[FeatureScale]]:
    """Fit scales for a small number of groups at once. ``non_null_features`` need no imputation and get no median."""
    keys = [group_col, "feature"]
    long_df = rows.unpivot(group_col, list(features), "feature", "value")
    nullable_df = long_df.filter(~col("feature").isin(*non_null_features))
    medians_df = medians(clip_around_median(nullable_df, keys, "value"), keys, "value")
    moments_df = long_df.groupBy(*keys).agg(
        *alias_columns(
            known=share_where(isnotnull("value")),
            mean=avg("value"),
            variance=var_pop("value"),
            varies=has_multiple_values("value"),
        )
    )
    # Imputed data is a mixture of the observed values and their median, so its moments need no second pass.
    imputed_stats_df = (
        moments_df.filter("known > 0")
        .join(medians_df, keys, "left")
        .fillna(0, ["median"])
        .selectExpr(
            *keys,
            "median",
            "mean + (1 - known) * (median - mean) AS mean",
            "if(varies, sqrt(known * variance + known * (1 - known) * pow(median - mean, 2)), 0) AS deviation",
        )
    )
    scales = defaultdict(lambda: list(map(FeatureScale, features)))
    for group_id, feature, *stats in imputed_stats_df.collect():
        scales[group_id][features.index(feature)] = FeatureScale(feature, *stats)
    return scales


def standardised_array(scales: Sequence[FeatureScale]) -> Column:
    """Return the standardised features as an array column."""
    return expr(f"array({', '.join(scale.standardised for scale in scales)})")
