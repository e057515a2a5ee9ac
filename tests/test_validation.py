"""Test cross-validation against a reference implementation that fits each fold independently."""

from __future__ import annotations

import numpy as np
import pytest

from granary.models.features import risk_features, yield_forecast_features
from granary.models.validation import cross_validate_models
from granary.operators.quantiles import clip_around_median, medians
from tests.comparison import assert_same_rows
from tests.inputs import area, make_fact, write_tables
from tests.linear import (
    reference_auc,
    reference_logistic_predictions,
    reference_ridge_predictions,
)


def reference_folds(examples):
    country_fold = (examples.area_code.rank(method="dense") - 1) % 5
    is_train = examples.split == "train"
    folds = [("published", 0, is_train, ~is_train)]
    folds += [
        (
            "unseen_country",
            fold,
            is_train & (country_fold != fold),
            ~is_train & (country_fold == fold),
        )
        for fold in range(5)
    ]
    folds += [
        ("next_year", year, examples.year < year, examples.year == year)
        for year in set(examples.year)
    ]
    for scheme, fold, train_mask, test_mask in folds:
        if train_mask.any() and test_mask.any():
            yield scheme, fold, examples[train_mask].assign(split="train"), examples[
                test_mask
            ]


def absolute_error(train, test):
    return float((reference_ridge_predictions(train, test) - test.target).abs().mean())


def area_under_curve(train, test):
    if train.label.nunique() < 2 or test.label.nunique() < 2:
        return None
    return float(
        reference_auc(
            test.assign(prediction=reference_logistic_predictions(train, test))
        )
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_fold_scores_match_independent_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tasks = {
        "yield_forecast": (yield_forecast_features, absolute_error),
        "risk_classifier": (risk_features, area_under_curve),
    }
    expected = [
        (task, scheme, fold, len(train), len(test), score(train, test))
        for task, (build_features, score) in tasks.items()
        for scheme, fold, train, test in reference_folds(
            build_features(spark, data_dir).toPandas()
        )
    ]
    assert_same_rows(
        cross_validate_models(spark, data_dir).collect(), expected, tolerance=1e-7
    )


def test_single_class_fold_reports_row_counts_and_null_score(spark, tmp_path):
    series = {"QCL/1717/5312": 6e5, "FS/210041/6121": 20.0, "FS/22013/6126": 900.0}
    facts = [
        make_fact(name, 1, year, value)
        for name, value in series.items()
        for year in (2015, 2016, 2017)
    ]
    folds_df = cross_validate_models(
        spark,
        write_tables(tmp_path, observation=facts, dim_area=[area(1, "Aland", "Asia")]),
    )
    assert_same_rows(
        folds_df.drop("task").collect(),
        [
            ("published", 0, 2, 1, None),
            ("next_year", 2016, 1, 1, None),
            ("next_year", 2017, 2, 1, None),
        ],
    )


def test_clipping_preserves_fold_medians_and_reduces_distinct_values_to_shuffle(spark):
    fold_expr = "if(id < 5, id div 2, 3 + id % 2) AS fold"
    df = spark.range(6000).selectExpr(
        fold_expr, "if(id % 11 = 10, NULL, exp(3 * sin(id)) - 2) AS value"
    )
    clipped_df = clip_around_median(df, ["fold"], "value")
    expected = {
        fold: np.nanmedian(group.value) for fold, group in df.toPandas().groupby("fold")
    }
    assert dict(medians(clipped_df, ["fold"], "value").collect()) == pytest.approx(
        expected, rel=1e-12
    )
    assert (
        clipped_df.count() == df.dropna().count()
        and clipped_df.distinct().count() < 100
    )
