"""Cross-validate the linear models on unseen countries and on each successive year.

There are about sixty folds, all fitted together: each pass over the examples aggregates the gradients and Hessians of
every fold's loss, and each fold then takes its own Newton step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from granary.models.boosting import log_loss, squared_loss
from granary.models.contest import ModelComparison
from granary.models.estimators import NEWTON_TOLERANCE
from granary.models.hunger_risk import LOGISTIC_STRENGTH
from granary.models.outputs import build_model_comparisons
from granary.models.preparation import FeatureScale, fit_group_scales
from granary.models.yield_forecast import RIDGE_ALPHA
from granary.operators.arrays import as_matrix, sum_over_batches
from granary.operators.joins import broadcast_if_small
from granary.operators.ranking import rank_rows
from granary.operators.sets import create_literal_df, union_all
from granary.warehouse import Warehouse, warehouse_query
from granary.workspace import run_in_parallel, materialize, choose_partition_count

_CELL_KEY = ["year", "split", "country_fold"]
_MAX_PASSES = 100
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Fold:
    """A fold's train and test masks over *cells*: groups of examples with the same year, split and country fold."""

    scheme: str
    number: int
    trains: np.ndarray
    tests: np.ndarray


class CrossValidation:
    """Refits a model comparison's linear model on every fold that has both training and test rows.

    The fit minimises the summed loss plus ``penalty`` times half the squared coefficients. Classifiers use balanced
    class weights in each fold. The number of years bounds the number of cells and folds, and only their aggregates are
    collected to the driver.
    """

    def __init__(
        self, comparison: ModelComparison, penalty: float, country_folds: int = 5
    ) -> None:
        self._contest = comparison
        self._penalty = penalty
        self._spark = comparison.examples.sparkSession
        self._classifies = comparison.outcome == "label"
        countries = comparison.examples.selectExpr(
            "area_code", "0 AS everywhere"
        ).distinct()
        ranked_countries = rank_rows(countries, ["everywhere"], ["area_code"])
        fold_assignments = ranked_countries.selectExpr(
            "area_code", f"int((rank - 1) % {country_folds}) AS country_fold"
        )
        columns = dict.fromkeys([*_CELL_KEY, comparison.outcome, *comparison.features])
        examples = materialize(
            comparison.examples.join(fold_assignments, "area_code").select(*columns)
        )

        cells = sorted(
            examples.groupBy(*_CELL_KEY)
            .agg(count("*"), F.sum(comparison.outcome))
            .collect()
        )
        *keys, self._sizes, self._outcome_sums = (
            np.array([cell[i] for cell in cells]) for i in range(5)
        )
        self.folds = [
            fold
            for fold in _generate_folds(*keys)
            if fold.trains.any() and fold.tests.any()
        ]
        cell_rows = [(*cell[:3], cell_id) for cell_id, cell in enumerate(cells)]
        indexed_df = examples.join(
            self._lookup(
                cell_rows, "year int, split string, country_fold int, cell int"
            ),
            _CELL_KEY,
        )
        n_partitions = choose_partition_count(
            self._spark, int(self._sizes.sum()) * len(self.folds)
        )
        self._examples = materialize(indexed_df.repartition(n_partitions))

    def scores(self) -> DataFrame:
        """Return each fold's row counts and test score. The score is null if the training or test set lacks a class."""
        fittable = [
            i
            for i, fold in enumerate(self.folds)
            if not self._classifies or 0 < self._mean(fold) < 1
        ]
        fold_sizes = [
            (
                i,
                self._contest.task,
                fold.scheme,
                fold.number,
                self._count(fold.trains),
                self._count(fold.tests),
            )
            for i, fold in enumerate(self.folds)
        ]
        schema = "fit int, task string, scheme string, fold int, n_train bigint, n_test bigint"
        metrics_df = self._contest.measure(self._margins(fittable), ["fit"])
        scores_df = metrics_df.select(
            "fit", col(self._contest.criterion).alias("score")
        )
        return (
            create_literal_df(self._spark, fold_sizes, schema)
            .join(scores_df, "fit", "left")
            .drop("fit")
        )

    def _margins(self, fold_ids: Sequence[int]) -> DataFrame:
        """Return the folds' test rows with the raw margin as ``prediction``. It ranks rows as a probability would."""
        features, models = self._contest.features, []
        if fold_ids:
            non_null_counts = self._examples.agg(*map(count, features)).first()
            complete_features = [
                feature
                for feature, n in zip(features, non_null_counts)
                if n == self._sizes.sum()
            ]
            scales = fit_group_scales(
                self._rows({i: self.folds[i].trains for i in fold_ids}),
                features,
                "fit",
                complete_features,
            )
            medians, means, factors = _scales_to_arrays([scales[i] for i in fold_ids])
            coefficients = self._fit(
                [self.folds[i] for i in fold_ids], medians, means, factors
            )
            params = coefficients[:, 0], coefficients[:, 1:] * factors, medians, means
            models = list(zip(fold_ids, *(param.tolist() for param in params)))
        schema = "fit int, intercept double, slopes array<double>, medians array<double>, means array<double>"
        terms = (
            f"slopes[{i}] * (coalesce({name}, medians[{i}]) - means[{i}])"
            for i, name in enumerate(features)
        )
        test_df = self._rows({i: self.folds[i].tests for i in fold_ids}).join(
            self._lookup(models, schema), "fit"
        )
        return test_df.withColumn("prediction", expr(" + ".join(["intercept", *terms])))

    def _fit(
        self,
        folds: Sequence[Fold],
        medians: np.ndarray,
        means: np.ndarray,
        factors: np.ndarray,
    ) -> np.ndarray:
        """Fit each fold's intercept and coefficients by Newton's method, halving any step that increases its loss."""
        is_classifier = self._classifies
        n_params = medians.shape[1] + 1
        positive_rates = [self._mean(fold) for fold in folds]

        def compute_derivatives(
            coefficients: np.ndarray, batch: pa.RecordBatch
        ) -> np.ndarray:
            """Return each fold's Hessian, followed by one row for the gradient and one for the loss."""
            values = as_matrix(batch["values"])
            sums = np.zeros((len(folds), n_params + 2, n_params))
            cells = batch["cell"].to_numpy()
            outcomes = batch["outcome"].to_numpy()
            for i, fold in enumerate(folds):
                is_train = fold.trains[cells]
                imputed = np.where(
                    np.isnan(values[is_train]), medians[i], values[is_train]
                )
                outcome = outcomes[is_train]
                x = np.c_[np.ones(len(imputed)), (imputed - means[i]) * factors[i]]
                loss, gradient, hessian = _compute_loss_and_derivatives(
                    x @ coefficients[i], outcome, is_classifier and positive_rates[i]
                )
                sums[i, :-1], sums[i, -1] = (
                    np.vstack([x.T * hessian, gradient]) @ x,
                    loss.sum(),
                )
            return sums

        values = array(*self._contest.features).cast("array<double>").alias("values")
        input_df = self._examples.select(
            "cell", col(self._contest.outcome).alias("outcome"), values
        )
        penalties = np.r_[0.0, np.full(n_params - 1, self._penalty)]
        best = np.zeros((len(folds), n_params))
        step = np.zeros((len(folds), n_params))
        best_loss = np.full(len(folds), np.inf)
        for _ in range(_MAX_PASSES):
            candidate = best - step
            sums = sum_over_batches(
                input_df,
                partial(compute_derivatives, candidate),
                (len(folds), n_params + 2, n_params),
            )
            loss, gradient = (
                sums[:, -1, 0] + candidate**2 @ penalties / 2,
                sums[:, -2] + candidate * penalties,
            )
            newton_step = np.linalg.solve(
                sums[:, :-2] + np.diag(penalties), gradient[..., None]
            )[..., 0]
            accepted = loss <= best_loss * (1 + _ROUNDING_TOLERANCE)
            best[accepted], best_loss[accepted], step = (
                candidate[accepted],
                loss[accepted],
                np.where(accepted[:, None], newton_step, step / 2),
            )
            if np.abs(step).max() < NEWTON_TOLERANCE:
                return best - step
        raise ArithmeticError(
            f"The folds of {self._contest.task} did not converge in {_MAX_PASSES} passes."
        )

    def _rows(self, masks: dict[int, np.ndarray]) -> DataFrame:
        """Return the examples selected by each fold's cell mask, with the fold index in the ``fit`` column."""
        fold_cells = [
            (fold_id, cell)
            for fold_id, mask in masks.items()
            for cell in np.flatnonzero(mask).tolist()
        ]
        return self._examples.join(
            self._lookup(fold_cells, "fit int, cell int"), "cell"
        )

    def _lookup(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        return broadcast_if_small(
            create_literal_df(self._spark, rows, schema), len(rows)
        )

    def _count(self, cell_mask: np.ndarray) -> int:
        return int(self._sizes[cell_mask].sum())

    def _mean(self, fold: Fold) -> float:
        return self._outcome_sums[fold.trains].sum() / self._count(fold.trains)


def _generate_folds(
    years: np.ndarray, splits: np.ndarray, country_folds: np.ndarray
) -> Iterator[Fold]:
    is_train = splits.astype(str) == "train"
    yield Fold("published", 0, is_train, ~is_train)
    for fold_number in np.unique(country_folds).tolist():
        is_held_out = country_folds == fold_number
        yield Fold(
            "unseen_country",
            fold_number,
            is_train & ~is_held_out,
            ~is_train & is_held_out,
        )
    for year in np.unique(years).tolist():
        yield Fold("next_year", year, years < year, years == year)


def _scales_to_arrays(scales: Sequence[Sequence[FeatureScale]]) -> np.ndarray:
    """Return the medians, means and standardisation factors, each indexed by fold and feature."""
    stats = [
        [
            (scale.median, scale.mean, scale.deviation and 1 / scale.deviation)
            for scale in fold
        ]
        for fold in scales
    ]
    return np.moveaxis(stats, -1, 0)


def _compute_loss_and_derivatives(
    margin: np.ndarray, outcome: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return each row's loss, gradient and Hessian.

    Use class-balanced log loss if ``positive_rate`` is non-zero, and squared loss otherwise.
    """
    if not positive_rate:
        return np.vstack([(margin - outcome) ** 2 / 2, squared_loss(margin, outcome)])
    weight = 0.5 / np.where(outcome == 1, positive_rate, 1 - positive_rate)
    return weight * np.vstack(
        [np.logaddexp(0, margin) - outcome * margin, log_loss(margin, outcome)]
    )


@warehouse_query
def cross_validate_models(wh: Warehouse, country_folds: int = 5) -> DataFrame:
    """Return the ridge model's MAE and the logistic model's ROC-AUC for each fold of three validation schemes.

    ``published`` is the standard time-based split. ``unseen_country`` assigns countries to folds round-robin, tests on
    each fold's later years and trains on the other countries' earlier years. ``next_year`` tests on each year and
    trains on all preceding years. Medians, scales and class weights always come from the fold's own training rows.
    """

    def cross_validate(comparison: ModelComparison, penalty: float) -> DataFrame:
        return CrossValidation(comparison, penalty, country_folds).scores()

    tasks = zip(build_model_comparisons(wh), (RIDGE_ALPHA, 1 / LOGISTIC_STRENGTH))
    return union_all(
        run_in_parallel(wh.spark, (partial(cross_validate, *task) for task in tasks))
    )
