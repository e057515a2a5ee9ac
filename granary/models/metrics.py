"""Evaluation metrics computed per group, so that many models or variants are evaluated in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from granary.functions import alias_columns
from granary.functions.aggregates import has_multiple_values
from granary.operators.quantiles import value_band
from granary.operators.ranking import with_running_totals

DECISION_THRESHOLD = 0.5
# Number of value bands sorted in one window partition, covering scores within about 0.3% of one another.
_BANDS_PER_SORT = 32


def regression_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n, mae, rmse, r2, mape_pct`` of ``prediction`` against ``target``. MAPE excludes zero targets."""
    error = col("prediction") - col("target")
    mse = avg(error * error)
    return scored_df.groupBy(*keys).agg(
        *alias_columns(
            n=count("*"),
            mae=avg(F.abs(error)),
            rmse=sqrt(mse),
            r2=when(
                has_multiple_values("target"), 1 - try_divide(mse, var_pop("target"))
            ),
            mape_pct=avg(F.abs(try_divide(error, "target"))) * 100,
        )
    )


def compute_roc_curves(
    scored_df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Return one ROC point per distinct score (``threshold``) for every group that contains both classes.

    ``tp`` and ``fp`` count the rows at or above the threshold, ``tpr`` and ``fpr`` are their rates, and
    ``positives`` and ``negatives`` count the rows exactly at it. Thresholds are not downsampled.
    """
    counts_df = _count_labels_by_threshold(scored_df, keys, score_col)
    roc_df = with_running_totals(
        counts_df,
        keys,
        [desc("threshold")],
        {"tp": col("positives"), "fp": col("negatives")},
    )
    return roc_df.filter("tp_total > 0 AND fp_total > 0").selectExpr(
        "*", "tp / tp_total AS tpr", "fp / fp_total AS fpr"
    )


def classification_metrics(
    scored_df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Compute exact ranking metrics, and confusion matrix metrics with scores >= ``DECISION_THRESHOLD`` as positive.

    MLlib's evaluator bins the scores and interpolates the area under the precision-recall curve;
    ``average_precision`` here does neither.

    Distinct scores are sorted within narrow bands, and the per-band sums are then merged. Nothing is sampled or cached,
    and the second pass for ``average_precision`` is skipped if the caller does not select that column.
    """
    counts_df = _count_labels_by_threshold(scored_df, keys, score_col).withColumn(
        "band", floor(value_band("threshold") / _BANDS_PER_SORT)
    )
    predicted_positive = col("threshold") >= DECISION_THRESHOLD
    partials_df = counts_df.withColumns(
        {
            "ordered_pairs": expr("double(positives) * negatives / 2"),
            "tp": when(predicted_positive, col("positives")).otherwise(0),
            "fp": when(predicted_positive, col("negatives")).otherwise(0),
        }
    )
    bands_df = _merge_partial_counts(partials_df, [*keys, "band"], "threshold")
    count_cols = "positives", "negatives"
    offsets_df = bands_df.select(
        *keys,
        "band",
        *(
            _sum_higher_ranked(name, keys, "band").alias(f"{name}_before")
            for name in count_cols
        ),
    )
    tp, fp = (
        col(f"{name}_before")
        + _sum_higher_ranked(name, [*keys, "band"], "threshold")
        + col(name)
        for name in count_cols
    )
    precision_df = (
        counts_df.join(offsets_df, [*keys, "band"])
        .withColumn("precision", tp / (tp + fp))
        .groupBy(*keys)
        .agg(
            expr(
                "try_divide(sum(positives * precision), sum(positives)) AS average_precision"
            )
        )
    )
    totals_df = (
        _merge_partial_counts(bands_df, keys, "band")
        .withColumnsRenamed({"positives": "tp_total", "negatives": "fp_total"})
        .filter("tp_total > 0 AND fp_total > 0")
        .withColumn("roc_auc", expr("ordered_pairs / tp_total / fp_total"))
        .join(precision_df, list(keys), "left")
    )
    return totals_df.selectExpr(
        *keys,
        "tp_total + fp_total AS n",
        "roc_auc",
        "average_precision",
        "2 * tp / (tp + fp + tp_total) AS f1",
        "(tp / tp_total + (fp_total - fp) / fp_total) / 2 AS balanced_accuracy",
        "tp",
        "fp",
        "tp_total - tp AS fn",
        "fp_total - fp AS tn",
    )


def _count_labels_by_threshold(
    scored_df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score (``threshold``)."""
    # Exclude null scores through the counts. A filter on the score would be pushed down and run the model twice.
    scores_by_class = {
        "positives": when(col("label") == 1, col(score_col)),
        "negatives": when(col("label") == 0, col(score_col)),
    }
    return (
        scored_df.groupBy(*keys, col(score_col).alias("threshold"))
        .agg(*(count(value).alias(name) for name, value in scores_by_class.items()))
        .filter("positives + negatives > 0")
    )


def _sum_higher_ranked(count_col: str, keys: Sequence[str], order_col: str) -> Column:
    """Sum ``count_col`` over the rows in the group that have a higher ``order_col``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(window) - col(count_col)


def _merge_partial_counts(
    partials_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum partial counts per group, adding to ``ordered_pairs`` each negative paired with a higher-ranked positive."""
    cross_pairs = _sum_higher_ranked("positives", keys, order_col).cast("double") * col(
        "negatives"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("positives", "negatives", "ordered_pairs", "tp", "fp")
    )
    return (
        partials_df.withColumn("ordered_pairs", col("ordered_pairs") + cross_pairs)
        .groupBy(*keys)
        .agg(*sums)
    )
