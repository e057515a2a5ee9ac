"""Score a new release with previously saved models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from granary.ingest.releases import upsert_facts, load_staged_release
from granary.models.boosting import BoostingConfig
from granary.models.contest import ROW_KEY, ModelComparison
from granary.models.hunger_risk import RISK_SETTINGS, RiskSettings
from granary.models.outputs import build_model_comparisons
from granary.models.store import ModelStore
from granary.models.yield_forecast import YIELD_BOOSTING
from granary.operators.sets import create_literal_df, union_all
from granary.warehouse import Warehouse
from granary.workspace import run_in_parallel, new_shared_path

_KEY = ["task", "model", *ROW_KEY]
_SCORES_SCHEMA = "task string, model string, area_code bigint, year int, target double, prediction double"


def score_with_saved_models(wh: Warehouse, models_dir: str) -> DataFrame:
    """Score the warehouse's held-out years with every yield and risk model in ``models_dir``.

    No models are fitted. Features are preprocessed with the training statistics saved with each model.
    """
    store = ModelStore(wh.spark, models_dir)
    score_dfs = [create_literal_df(wh.spark, [], _SCORES_SCHEMA)]
    for comparison in build_model_comparisons(wh):
        for name in store.names(comparison.task):
            extra_columns = {
                "task": lit(comparison.task),
                "model": lit(name),
                "target": col(comparison.outcome),
            }
            scored_df = store.load(f"{comparison.task}/{name}")(comparison.test)
            score_dfs.append(
                scored_df.withColumns(extra_columns).select(
                    *_KEY, "target", "prediction"
                )
            )
    return union_all(score_dfs)


def rescore_saved_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    boosting_config: BoostingConfig = YIELD_BOOSTING,
    risk_settings: RiskSettings = RISK_SETTINGS,
) -> DataFrame:
    """Compare each model's held-out predictions before and after upserting the staged release into the facts.

    Models are fitted on the warehouse and saved, unless ``models_dir`` already has them for the same rows and settings.
    The release is scored using only the saved models. Rows added by the release have a null ``old_prediction``. Tasks
    whose models could not be compared are omitted.
    """

    def get_held_out_predictions(comparison: ModelComparison) -> DataFrame:
        return comparison.predictions.select(
            lit(comparison.task).alias("task"), *_KEY[1:], "prediction"
        )

    wh = Warehouse.open(spark, data_dir)
    root = models_dir or new_shared_path(spark, "fitted")
    comparisons = build_model_comparisons(wh, boosting_config, risk_settings, root)
    old_df = union_all(
        run_in_parallel(
            spark,
            (
                partial(get_held_out_predictions, comparison)
                for comparison in comparisons
            ),
        )
    )
    new_df = score_with_saved_models(
        wh.with_facts(
            upsert_facts(wh.observation, load_staged_release(spark, data_dir))
        ),
        root,
    )
    return (
        new_df.filter(
            col("task").isin(
                [comparison.task for comparison in comparisons if comparison.winner]
            )
        )
        .withColumnRenamed("prediction", "new_prediction")
        .join(old_df.withColumnRenamed("prediction", "old_prediction"), _KEY, "left")
        .select(*_KEY, "target", "old_prediction", "new_prediction")
    )
