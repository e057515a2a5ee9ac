"""Model outputs for downstream jobs, held-out predictions, and analyst watchlists."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from granary.models.boosting import BoostingConfig
from granary.models.contest import ModelComparison
from granary.models.features import RISK_INPUTS, YIELD_INPUTS
from granary.models.hunger_risk import RISK_SETTINGS, RiskContest, RiskSettings
from granary.models.metrics import DECISION_THRESHOLD
from granary.models.panel import build_feature_panel
from granary.models.typology import TYPOLOGY_FEATURES
from granary.models.yield_forecast import YIELD_BOOSTING, YieldContest
from granary.operators.ranking import rank_rows
from granary.operators.sets import union_all
from granary.sources.editions import versioned_output
from granary.sources.exports import read_csv, write_csv
from granary.warehouse import Warehouse
from granary.workspace import run_in_parallel, materialize

_COUNTRY_SCHEMA = "area_code bigint, area string, region string"
_TEST_ROW_SCHEMA = "area_code bigint, year int, area string, region string"
_PREDICTIONS_SCHEMA = (
    f"task string, model string, {_TEST_ROW_SCHEMA}, "
    "target double, observed_pou_pct double, prediction double, is_best boolean"
)
OUTPUT_SCHEMAS = {
    "yield_predictions": f"{_TEST_ROW_SCHEMA}, target double, persistence double, ridge double, boosted double",
    "risk_predictions": (
        f"{_TEST_ROW_SCHEMA}, observed_pou_pct double, target int, logistic double, forest double, boosted double"
    ),
    "yield_forecasts": (
        f"{_COUNTRY_SCHEMA}, year int, last_yield_t_ha double, cereal_area_ha double, model string, forecast_t_ha double, "
        "change_pct double"
    ),
    "risk_scores": f"{_COUNTRY_SCHEMA}, year int, observed_pou_pct double, model string, risk_score double",
    "typology": f"{_COUNTRY_SCHEMA}, cluster int, cluster_name string, pc1 double, pc2 double, "
    + ", ".join(f"{feature} double" for feature in TYPOLOGY_FEATURES),
}


def read_model_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an output listed in ``OUTPUT_SCHEMAS`` from the CSV files that a training run wrote to ``folder``."""
    return read_csv(spark, f"{folder}/{name}", OUTPUT_SCHEMAS[name])


def build_watchlists(
    spark: SparkSession,
    folder: str,
    min_area_ha: float = 500_000,
    min_risk: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Rank large producers by forecast yield change and at-risk countries by score, using the outputs in ``folder``."""
    id_cols = ("area_code", "area", "region", "year")
    producers_df = read_model_output(spark, folder, "yield_forecasts").filter(
        col("cereal_area_ha") >= min_area_ha
    )
    at_risk_df = read_model_output(spark, folder, "risk_scores").filter(
        col("risk_score") >= min_risk
    )
    watchlists_df = producers_df.selectExpr(
        "'yield' AS list_name", *id_cols, "change_pct AS value"
    ).unionByName(
        at_risk_df.selectExpr("'risk' AS list_name", *id_cols, "risk_score AS value")
    )
    ranked_df = rank_rows(
        watchlists_df, ["list_name"], [desc_nulls_last("value"), "area_code"]
    )
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def build_model_comparisons(
    wh: Warehouse,
    boosting: BoostingConfig = YIELD_BOOSTING,
    risk: RiskSettings = RISK_SETTINGS,
    models_dir: str | None = None,
) -> tuple[YieldContest, RiskContest]:
    """Build the yield and risk model comparisons on a shared feature panel."""
    panel = materialize(build_feature_panel(wh, (*YIELD_INPUTS, *RISK_INPUTS)))
    return YieldContest(panel, boosting, models_dir), RiskContest(
        panel, risk, models_dir
    )


def watchlists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingConfig = YIELD_BOOSTING,
    risk: RiskSettings = RISK_SETTINGS,
    models_dir: str | None = None,
) -> DataFrame:
    """Write next year's yield forecasts and the latest risk scores, and return the two watchlists built from them."""
    yield_comparison, risk_comparison = build_model_comparisons(
        Warehouse.open(spark, data_dir), boosting, risk, models_dir
    )
    with versioned_output(spark, out_dir, "watchlists") as folder:
        run_in_parallel(
            spark,
            [
                lambda: write_csv(
                    yield_comparison.next_year(), f"{folder}/yield_forecasts"
                ),
                lambda: write_csv(
                    risk_comparison.latest_scores(), f"{folder}/risk_scores"
                ),
            ],
        )
    return build_watchlists(spark, folder)


def held_out_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingConfig = YIELD_BOOSTING,
    risk: RiskSettings = RISK_SETTINGS,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the test set predictions of every yield and risk model, with country attributes and observed values.

    Each task is also written as one CSV table with a column per model.
    """

    def publish_predictions(comparison: ModelComparison, path: str) -> DataFrame:
        write_csv(comparison.side_by_side(), path)
        is_best = col("model") == comparison.winner
        extra_cols = {
            "task": lit(comparison.task),
            "target": col(comparison.outcome),
            "is_best": is_best,
        }
        predictions_df = comparison.predictions.withColumns(extra_cols).dropna(
            subset=["is_best"]
        )
        return predictions_df.to(StructType.fromDDL(_PREDICTIONS_SCHEMA))

    yield_comparison, risk_comparison = build_model_comparisons(
        Warehouse.open(spark, data_dir), boosting, risk, models_dir
    )
    with versioned_output(spark, out_dir, "predictions") as folder:
        tasks = [
            partial(
                publish_predictions, yield_comparison, f"{folder}/yield_predictions"
            ),
            partial(publish_predictions, risk_comparison, f"{folder}/risk_predictions"),
        ]
        return union_all(run_in_parallel(spark, tasks))
