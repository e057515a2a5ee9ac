"""Model estimators. Each fit function returns a ``Model``, a plain dataclass that preprocesses raw features itself.

Regressors are fitted on ``target``. Classifiers use ``label`` and ``weight``, and predict the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    expr,
    least,
    lit,
    stddev_pop,
    xxhash64,
)

from granary.functions import alias_columns
from granary.models.binning import fit_bin_edges
from granary.models.boosting import (
    BoostingConfig,
    Loss,
    fit_boosted_trees,
    log_loss,
    squared_loss,
)
from granary.models.forest import ForestConfig, grow_forest
from granary.models.preparation import FeatureScale, standardised_array
from granary.models.swaps import predict_with_feature_swaps
from granary.models.trees import TreeEnsemble, expand_missing_directions
from granary.operators.arrays import as_matrix, sum_over_batches

# Adds a ``prediction`` column to a DataFrame that contains the feature columns.
Predictor = Callable[[DataFrame], DataFrame]

# Inverse link functions, which map a model's raw margin to its prediction.
INVERSE_LINKS: dict[str, Callable[[Column], Column]] = {
    "identity": lambda margin: margin,
    "logistic": lambda margin: 1 / (1 + exp(-margin)),
    "share": lambda margin: least(margin, lit(1.0)),
}

_MAX_NEWTON_STEPS = 10
# Newton's method converges quadratically: the remaining error is of the order of the last step squared.
NEWTON_TOLERANCE = 1e-5


@dataclass(frozen=True)
class TrainingSet:
    """Materialised training data with its row count and fitted feature scales."""

    rows: DataFrame
    n: int
    scales: Sequence[FeatureScale]


@dataclass(frozen=True)
class LinearModel:
    """A linear predictor. ``coefficients`` holds the intercept, then one coefficient per standardised feature."""

    scales: Sequence[FeatureScale]
    coefficients: Sequence[float]
    link: str = "identity"

    def __call__(self, rows: DataFrame) -> DataFrame:
        inputs = ["1", *(scale.standardised for scale in self.scales)]
        margin = expr(
            " + ".join(
                f"{weight!r}D * {value}"
                for weight, value in zip(self.coefficients, inputs)
            )
        )
        return rows.withColumn("prediction", INVERSE_LINKS[self.link](margin))


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble predictor that sums the tree outputs and the optional base margin feature ``start_from``.

    Missing features stay null, or are imputed with the training median if ``fills_gaps`` is set. ``groves`` holds the
    serialised tree groups, which are broadcast once per model and deserialised one at a time in each task.
    """

    scales: Sequence[FeatureScale]
    groves: Sequence[bytes] = ()
    link: str = "identity"
    fills_gaps: bool = False
    start_from: str | None = None

    @property
    def trees(self) -> TreeEnsemble:
        """The fully deserialised ensemble, for inspection. Scoring and saving avoid this memory cost."""
        return TreeEnsemble.joined(list(map(TreeEnsemble.unpack, self.groves)))

    @cached_property
    def shared_groves(self) -> Broadcast:
        """The serialised tree groups as a broadcast variable."""
        return SparkContext.getOrCreate().broadcast(self.groves)

    @property
    def inputs(self) -> list[str]:
        """The SQL expression for each preprocessed feature."""
        return [
            scale.filled if self.fills_gaps else f"double({scale.feature})"
            for scale in self.scales
        ]

    @property
    def values(self) -> Column:
        """The preprocessed features as an array column."""
        return expr(f"array({', '.join(self.inputs)})")

    @property
    def first_guess(self) -> Column:
        """The base margin, before any tree outputs are added."""
        imputed_exprs = {scale.feature: scale.filled for scale in self.scales}
        return expr(imputed_exprs[self.start_from] if self.start_from else "0D")

    def __call__(self, rows: DataFrame) -> DataFrame:
        tree_groups = self.shared_groves

        @arrow_udf("double")
        def sum_tree_outputs(values: pa.Array) -> pa.Array:
            expanded = expand_missing_directions(as_matrix(values))
            return pa.array(
                sum(
                    TreeEnsemble.unpack(group).total(expanded)
                    for group in tree_groups.value
                )
            )

        return self.from_sums(rows, sum_tree_outputs(self.values))

    def from_sums(self, rows: DataFrame, tree_sum: Column) -> DataFrame:
        """Add the ``prediction`` column, given the sum of the tree outputs."""
        return rows.withColumn(
            "prediction", INVERSE_LINKS[self.link](self.first_guess + tree_sum)
        )

    def swapped_sums(self, values: Column, donors: Column) -> Column:
        """Return one tree sum per feature, swapping in only that feature's donor value. Both arrays hold raw values."""
        tree_groups = self.shared_groves
        fill_values = [
            scale.median if self.fills_gaps else None for scale in self.scales
        ]

        @arrow_udf("array<double>")
        def sum_swapped_outputs(original: pa.Array, donor: pa.Array) -> pa.Array:
            totals = predict_with_feature_swaps(
                map(TreeEnsemble.unpack, tree_groups.value),
                as_matrix(original),
                as_matrix(donor),
            )
            return pa.ListArray.from_arrays(
                np.arange(0, totals.size + 1, totals.shape[1]), totals.ravel()
            )

        def impute(raw: Column) -> Column:
            return array(
                *(
                    coalesce(raw[i], lit(fill).cast("double"))
                    for i, fill in enumerate(fill_values)
                )
            )

        return sum_swapped_outputs(impute(values), impute(donors))


Model = LinearModel | TreeModel


def no_predictions(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with a ``prediction`` column. Used as the fallback when no model could be fitted."""
    return rows.limit(0).withColumn("prediction", lit(None).cast("double"))


def _drop_constant_features(scales: Sequence[FeatureScale]) -> Sequence[FeatureScale]:
    """Drop constant features, unless all of them are constant.

    Their optimal coefficient is 0, and keeping them would make MLlib fall back to an inexact solver.
    """
    return [scale for scale in scales if scale.deviation] or scales


def _fit_linear(
    estimator: Estimator, rows: DataFrame, scales: Sequence[FeatureScale]
) -> np.ndarray:
    """Fit the estimator on standardised features and return the intercept followed by the coefficients."""
    model = estimator.fit(
        rows.withColumn("features", array_to_vector(standardised_array(scales)))
    )
    return np.r_[model.intercept, model.coefficients.toArray()]


def fit_ridge(train: TrainingSet, alpha: float = 1.0) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the squared coefficients of the standardised features."""
    scales = _drop_constant_features(train.scales)
    # MLlib averages the errors and divides its penalty by the target's standard deviation.
    penalty = alpha * train.rows.agg(stddev_pop("target")).first()[0] / train.n
    estimator = LinearRegression(
        labelCol="target",
        regParam=penalty,
        solver="normal",
        standardization=False,
        tol=1e-12,
    )
    return LinearModel(scales, _fit_linear(estimator, train.rows, scales).tolist())


def fit_logistic(train: TrainingSet, inverse_reg: float = 0.5) -> LinearModel:
    """Minimise ``inverse_reg`` times the weighted log loss plus half the squared coefficients.

    MLlib's solver is stable but slow near the optimum, so Newton steps refine its result with quadratic convergence.
    """
    scales = _drop_constant_features(train.scales)
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / (inverse_reg * train.n), standardization=False
    )
    coefficients = _fit_linear(estimator, train.rows, scales)
    examples = train.rows.select(
        "label", "weight", standardised_array(scales).alias("x")
    )
    for _ in range(_MAX_NEWTON_STEPS):
        step = _newton_step(examples, coefficients, inverse_reg)
        coefficients = coefficients - step
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    return LinearModel(scales, coefficients.tolist(), "logistic")


def _newton_step(
    examples: DataFrame, coefficients: np.ndarray, inverse_reg: float
) -> np.ndarray:
    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        """Return the Hessian of the log loss, with the gradient appended as the last row."""
        x = np.c_[np.ones(len(batch)), as_matrix(batch["x"])]
        gradient, hessian = (
            log_loss(x @ coefficients, batch["label"].to_numpy())
            * batch["weight"].to_numpy()
        )
        return np.vstack([x.T * hessian, gradient]) @ x

    size = len(coefficients)
    derivatives = inverse_reg * sum_over_batches(
        examples, compute_derivatives, (size + 1, size)
    )
    penalty_mask = np.r_[0.0, np.ones(size - 1)]
    return np.linalg.solve(
        derivatives[:-1] + np.diag(penalty_mask),
        derivatives[-1] + penalty_mask * coefficients,
    )


def _fit_boosted_model(
    model: TreeModel,
    rows: DataFrame,
    label_col: str,
    loss: Loss,
    config: BoostingConfig,
) -> TreeModel:
    examples = rows.select(
        "weight",
        *alias_columns(
            values=model.values, outcome=col(label_col), margin=model.first_guess
        ),
    )
    trees = fit_boosted_trees(examples, fit_bin_edges(rows, model.inputs), loss, config)
    return replace(
        model,
        groves=[
            trees.with_exact_sums(len(trees.roots) * np.abs(trees.value).max()).pack()
        ],
    )


def fit_boosted_regressor(
    train: TrainingSet, config: BoostingConfig, start_from: str
) -> TreeModel:
    """Fit gradient-boosted trees with squared loss, using the feature ``start_from`` as the base margin.

    Trees cannot extrapolate beyond their training range, so on a rising series they only model the residual.
    """
    weighted_df = train.rows.withColumn("weight", lit(1.0))
    return _fit_boosted_model(
        TreeModel(train.scales, start_from=start_from),
        weighted_df,
        "target",
        squared_loss,
        config,
    )


def fit_boosted_classifier(train: TrainingSet, config: BoostingConfig) -> TreeModel:
    """Fit gradient-boosted trees with weighted log loss, starting from a probability of 0.5."""
    return _fit_boosted_model(
        TreeModel(train.scales, link="logistic"), train.rows, "label", log_loss, config
    )


def fit_forest(train: TrainingSet, config: ForestConfig) -> TreeModel:
    """Fit a random forest on median-imputed features. It balances the classes itself, so ``weight`` is ignored."""
    model = TreeModel(train.scales, link="share", fills_gaps=True)
    row_hash = xxhash64(*train.rows.drop("weight").columns)
    examples = train.rows.select(
        *alias_columns(row=row_hash, values=model.values, outcome=col("label"))
    )
    return replace(
        model,
        groves=grow_forest(
            examples, train.n, fit_bin_edges(train.rows, model.inputs), config
        ),
    )
