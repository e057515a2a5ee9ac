"""Model selection: train candidates on the same years, evaluate them on later years and predict with the best one."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from granary.functions import alias_columns
from granary.models import SEED
from granary.models.estimators import (
    Model,
    Predictor,
    TrainingSet,
    TreeModel,
    no_predictions,
)
from granary.models.importance import (
    VARIANT_KEY,
    shuffled_variants,
    summarise_importance,
)
from granary.models.preparation import fit_scales
from granary.models.store import ModelStore
from granary.operators.reshape import pivot_measures
from granary.operators.sets import union_all
from granary.workspace import run_in_parallel, materialize, choose_partition_count

ROW_KEY = ["area_code", "year"]
# A boosting pass evaluates many trees per row, so even small partitions justify the task overhead.
_TRAINING_ROWS_PER_TASK = 5_000


class ModelComparison(ABC):
    """Compare candidate models for one learning task. Each step is computed lazily and cached.

    With insufficient data no model is fitted, and all dependent tables are empty. The best model is selected on the
    same held-out rows used to report its score, so that score is slightly optimistic.
    """

    task: str
    features: Sequence[str]
    # Columns passed through from the examples to the published predictions.
    labels: Sequence[str]
    # The target column, the model selection metric, and its sign: 1 if lower is better, otherwise -1.
    outcome: str
    criterion: str
    loss_sign: int

    def __init__(
        self,
        examples: DataFrame,
        fit_fns: Mapping[str, partial[Model]],
        baselines: Mapping[str, Predictor] | None = None,
        models_dir: str | None = None,
    ) -> None:
        """``examples`` must have a ``split`` column and be cheap to re-read. Each partial's keywords are its settings.

        Baselines need no fitting. Ties go to baselines, then to the earlier model. If ``models_dir`` is given, models
        are cached there and reused as long as their training rows and settings are unchanged.
        """
        self.examples = examples
        self._fits = fit_fns
        self._baselines = baselines or {}
        self._entrants = [*self._baselines, *fit_fns]
        self._store = ModelStore(examples.sparkSession, models_dir)
        self.test = examples.filter("split = 'test'")

    @property
    @abstractmethod
    def can_fit(self) -> bool:
        """Whether the training data is sufficient to fit a model."""

    @abstractmethod
    def measure(self, scored: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the row count ``n`` and ``prediction`` metrics per group. Omit groups that cannot be evaluated."""

    def _weighted(self, train: DataFrame) -> DataFrame:
        return train

    @cached_property
    def sizes(self) -> Row:
        """Row counts (``n_train``, ``n_test``) and mean outcomes (``train_mean``, ``test_mean``) of the splits."""
        return self.examples.selectExpr(
            *(
                f"count_if(split = '{split}') AS n_{split}"
                for split in ("train", "test")
            ),
            *(
                f"avg({self.outcome}) FILTER (WHERE split = '{split}') AS {split}_mean"
                for split in ("train", "test")
            ),
        ).first()

    def _split(self, name: str) -> DataFrame:
        columns = dict.fromkeys([*ROW_KEY, self.outcome, *self.features])
        return self.examples.filter(col("split") == name).select(*columns)

    @cached_property
    def _training_set(self) -> TrainingSet:
        train = self._split("train")
        n = self.sizes.n_train
        repartitioned = train.repartition(
            choose_partition_count(train.sparkSession, n, _TRAINING_ROWS_PER_TASK),
            *ROW_KEY,
        )
        jobs = [
            partial(materialize, self._weighted(repartitioned)),
            partial(fit_scales, train, self.features),
        ]
        weighted_train, scales = run_in_parallel(train.sparkSession, jobs)
        return TrainingSet(weighted_train, n, scales)

    def _fit(self, names: Sequence[str]) -> list[Predictor]:
        if not self.can_fit:
            return [no_predictions for _ in names]
        training_set_lock = threading.Lock()

        def fit_model(name: str) -> Model:
            with training_set_lock:
                train = self._training_set
            return self._fits[name](train)

        def get_or_fit_model(name: str) -> Predictor:
            if name in self._baselines:
                return self._baselines[name]
            settings = self._fits[name].keywords
            return self._store.fit_once(
                f"{self.task}/{name}",
                self._split("train"),
                settings,
                partial(fit_model, name),
            )

        return run_in_parallel(
            self.test.sparkSession, (partial(get_or_fit_model, name) for name in names)
        )

    def fit(self, name: str) -> Predictor:
        """Fit only the named model."""
        return self._fit([name])[0]

    def fit_and_predict(self, name: str) -> DataFrame:
        """Fit only the named model, and return its predictions for the test rows."""
        return self.fit(name)(self.test).select(*ROW_KEY, self.outcome, "prediction")

    @cached_property
    def models(self) -> dict[str, Predictor]:
        """All candidate models by name, fitted in parallel."""
        return dict(zip(self._entrants, self._fit(list(self._entrants))))

    @cached_property
    def predictions(self) -> DataFrame:
        """Test set predictions for each ``model``, with the ``labels`` columns."""
        columns = (*ROW_KEY, *self.labels, self.outcome, "prediction")
        dfs = (
            model(self.test).select(*columns, lit(name).alias("model"))
            for name, model in self.models.items()
        )
        return materialize(union_all(dfs))

    def side_by_side(self) -> DataFrame:
        """Pivot predictions to one column per model, keeping each test row's labels and its outcome as ``target``."""
        model_filters = {name: f"model = '{name}'" for name in self._entrants}
        predictions = self.predictions.withColumnRenamed(self.outcome, "target")
        return pivot_measures(
            predictions, [*ROW_KEY, *self.labels, "target"], model_filters, "prediction"
        )

    @cached_property
    def _measured(self) -> DataFrame:
        return materialize(self.measure(self.predictions, ["model"]).drop("n"))

    @cached_property
    def metrics(self) -> dict[str, dict[str, float | None]]:
        """Test set metrics, keyed by model name and then by metric name."""
        return {
            model: dict(zip(self._measured.columns[1:], values))
            for model, *values in self._measured.collect()
        }

    @property
    def winner(self) -> str | None:
        """The name of the best model, or None if no model could be evaluated."""
        evaluated = (name for name in self._entrants if name in self.metrics)
        return min(
            evaluated,
            key=lambda name: self.loss_sign * self.metrics[name][self.criterion],
            default=None,
        )

    def standings(self, **extra_metrics: float | None) -> DataFrame:
        """Return one row per model with the split sizes, any ``extra_metrics``, its test metrics and ``is_best``."""
        return self._measured.select(
            "model",
            *alias_columns(
                n_train=lit(self.sizes.n_train).cast("bigint"),
                n_test=lit(self.sizes.n_test).cast("bigint"),
            ),
            *(
                lit(value).cast("double").alias(name)
                for name, value in extra_metrics.items()
            ),
            *self._measured.columns[1:],
            (col("model") == self.winner).alias("is_best"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the best model's ``prediction`` and its name as ``model``. It is not refitted on the test years."""
        return self._signed(self.models.get(self.winner, no_predictions)(df))

    def importance(self, repeats: int = 15, seed: int = SEED) -> DataFrame:
        """Compute the best model's permutation feature importance on the test set, using the selection metric."""
        model = self.models.get(self.winner, no_predictions)
        test = materialize(self._split("test"))
        permute = partial(
            shuffled_variants,
            test,
            self.sizes.n_test,
            ROW_KEY,
            self.features,
            repeats,
            seed,
        )
        if isinstance(model, TreeModel):
            rescored = model.from_sums(permute(model.swapped_sums), col("swapped"))
        else:
            rescored = model(permute())
        permuted_metrics = self.measure(rescored, VARIANT_KEY)
        baseline_score = (
            self.metrics[self.winner][self.criterion] if self.winner else 0.0
        )
        loss_increases = permuted_metrics.withColumn(
            "rise", (col(self.criterion) - baseline_score) * self.loss_sign
        )
        summary = self._signed(summarise_importance(loss_increases, self.features))
        return summary.select("feature", "model", "importance", "importance_sd")

    def _signed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("model", lit(self.winner).cast("string"))
