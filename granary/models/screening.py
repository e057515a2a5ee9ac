"""Screen the yields in a new release for anomalies using a previously saved model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, try_divide

from granary.ingest.releases import load_staged_release
from granary.models.contest import ROW_KEY
from granary.models.estimators import LinearModel, no_predictions
from granary.models.features import (
    YIELD_INPUTS,
    build_yield_examples,
    build_yield_history,
)
from granary.models.metrics import regression_metrics
from granary.models.panel import build_feature_panel
from granary.models.preparation import FeatureScale
from granary.models.yield_forecast import YieldContest
from granary.operators.joins import broadcast_if_small
from granary.operators.sets import create_literal_df, upsert
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.exports import read_json, write_json
from granary.sources.tables import FACT_KEY
from granary.warehouse import Warehouse
from granary.workspace import materialize, new_shared_path

MODEL_SCHEMA = (
    "scales array<struct<feature: string, median: double, mean: double, deviation: double>>, "
    "coefficients array<double>, held_out_rmse double"
)


def save_yield_model(wh: Warehouse, root: str) -> str:
    """Fit the ridge model and save it as a new version, along with its training statistics and held-out RMSE.

    Return the version's directory. If there are no training rows, the version contains no model.
    """
    comparison, records = YieldContest.of(wh), []
    if comparison.can_fit:
        model = comparison.fit("ridge")
        rmse = regression_metrics(model(comparison.test), []).first().rmse
        records.append((list(map(asdict, model.scales)), model.coefficients, rmse))
    with new_edition(wh.spark, root) as version_dir:
        write_json(
            create_literal_df(wh.spark, records, MODEL_SCHEMA), f"{version_dir}/model"
        )
    return version_dir


def screen_release(wh: Warehouse, release: DataFrame, model_dir: str) -> DataFrame:
    """Compare each cereal yield in a release with the saved model's prediction from the merged history.

    Features depend only on a country's own rows, so the upsert is limited to countries that report a yield.
    """
    record = read_json(wh.spark, f"{model_dir}/model", MODEL_SCHEMA).first()
    predict = (
        LinearModel(
            [FeatureScale(*scale) for scale in record.scales], record.coefficients
        )
        if record
        else no_predictions
    )
    held_out_rmse = lit(record and record.held_out_rmse).cast("double")

    reported_keys = materialize(
        wh.with_facts(release).measures("cereal_yield_t_ha").select(*ROW_KEY)
    )
    reporting_countries = broadcast_if_small(
        reported_keys.select("area_code").distinct(), reported_keys.count()
    )
    stored, incoming = (
        facts.join(reporting_countries, "area_code", "left_semi")
        for facts in (wh.observation, release)
    )
    panel = build_feature_panel(
        wh.with_facts(upsert(stored, incoming, FACT_KEY)), YIELD_INPUTS
    )
    return (
        predict(
            build_yield_examples(build_yield_history(panel)).join(
                reported_keys, ROW_KEY, "left_semi"
            )
        )
        .join(wh.with_facts(stored).measures("cereal_yield_t_ha"), ROW_KEY, "left")
        .select(*ROW_KEY, "target", "cereal_yield_t_ha", "prediction")
        .toDF(*ROW_KEY, "reported_t_ha", "stored_t_ha", "expected_t_ha")
        .withColumn(
            "surprise", try_divide(expr("reported_t_ha - expected_t_ha"), held_out_rmse)
        )
    )


def screen_reported_yields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each cereal yield in the staged release by its residual divided by the model's held-out RMSE.

    Use the model saved under ``out_dir``, or fit one on the warehouse if none exists. The release is never used to fit.
    """
    wh = Warehouse.open(spark, data_dir)
    root = out_dir or new_shared_path(spark, "yield-model")
    model_dir = get_latest_version(spark, root) or save_yield_model(wh, root)
    return screen_release(wh, load_staged_release(spark, data_dir), model_dir)
