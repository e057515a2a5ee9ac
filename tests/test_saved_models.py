"""Tests for saving and reusing fitted models."""

from __future__ import annotations

import pytest

from granary.ingest.releases import load_staged_release
from granary.models.estimators import LinearModel
from granary.models.features import risk_features, yield_forecast_features
from granary.models.preparation import FeatureScale
from granary.models.rescoring import rescore_saved_models
from granary.models.store import ModelStore
from granary.operators.sets import create_literal_df
from tests.linear import table
from tests.outputs import edition, read_json_records


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("fitted"))


def test_saved_model_is_reused_only_for_same_training_data_and_settings(
    spark, tmp_path
):
    fitted_models = []

    def fit():
        fitted_models.append(
            LinearModel(
                [FeatureScale("a", 0.1, 1 / 3, 2.0)],
                [float(len(fitted_models)), 1e-300],
            )
        )
        return fitted_models[-1]

    def load_or_fit(rows, alpha=1):
        train_df = create_literal_df(spark, rows, "a double, b double").repartition(
            len(fitted_models) + 1
        )
        return ModelStore(spark, str(tmp_path)).fit_once(
            "task/model", train_df, {"alpha": alpha}, fit
        )

    rows = [(1.0, None), (2.0, 3.0)]
    swapped_rows = [(None, 1.0), (2.0, 3.0)]
    assert load_or_fit(rows) == load_or_fit(rows[::-1]) and len(fitted_models) == 1
    assert (
        load_or_fit(rows, alpha=2)
        != load_or_fit(swapped_rows, alpha=2)
        != load_or_fit(swapped_rows + 2 * rows[:1], alpha=2)
        and len(fitted_models) == 4
    )
    assert ModelStore(spark, str(tmp_path)).load("task/model") == fitted_models[-1]
    (metadata,) = read_json_records(edition(tmp_path / "task/model") / "basis")
    assert (metadata["settings"], metadata["n_train"]) == ("{'alpha': 2}", 4)


def test_interrupted_save_does_not_commit_model(spark, tmp_path):
    def write_then_fail(session, _, model_dir):
        session.range(1).write.json(f"{model_dir}/model")
        raise InterruptedError

    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        store.fit_once("task/model", spark.range(3), {}, object, write_then_fail)
    assert store.names("task") == []
    with pytest.raises(FileNotFoundError, match="task/model"):
        store.load("task/model")
