"""Test the supervised models using closed-form solutions, brute-force references and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from granary.ingest.releases import load_staged_release
from granary.models import outputs, screening
from granary.models.boosting import BoostingConfig
from granary.models.estimators import (
    TrainingSet,
    fit_boosted_classifier,
    fit_boosted_regressor,
    fit_forest,
    fit_logistic,
    fit_ridge,
)
from granary.models.features import risk_features, yield_forecast_features
from granary.models.forest import ForestConfig
from granary.models.importance import shuffled_variants
from granary.models.metrics import classification_metrics
from granary.models.panel import build_feature_panel
from granary.models.preparation import fit_scales
from granary.operators.sets import create_literal_df, upsert
from granary.sources.exports import write_csv
from granary.sources.tables import FACT_KEY
from granary.warehouse import Warehouse
from granary.workspace import materialize
from tests.comparison import assert_same_rows
from tests.inputs import FAST_BOOSTING_PARAMS, area, make_fact, write_tables
from tests.linear import reference_auc, reference_ridge_predictions, table
from tests.outputs import edition


@pytest.fixture(scope="module")
def panel(spark, sample_dir):
    return materialize(build_feature_panel(Warehouse.open(spark, sample_dir)))


def test_yield_features_do_not_leak_future_data(spark, awkward_dir):
    wh = Warehouse.open(spark, awkward_dir)
    modified_wh = wh.with_facts(
        wh.observation.withColumn("value", expr("if(year > 2010, value * 3, value)"))
    )
    assert_same_rows(
        *(
            yield_forecast_features.on(warehouse).where("year <= 2010").collect()
            for warehouse in (wh, modified_wh)
        )
    )


def test_boosting_improves_with_more_rounds_and_handles_null_features(spark):
    columns = ("0D AS guess", "nullif(id % 21, 10) AS x", "sin(id % 21) AS target")
    df = materialize(spark.range(400, numPartitions=1).selectExpr(*columns))
    train = TrainingSet(df, 400, fit_scales(df, ["guess", "x"]))

    def fit_and_evaluate(rounds):
        predict = fit_boosted_regressor(
            train, BoostingConfig(rounds, 0.3, 2, 5), "guess"
        )
        return (
            predict(df)
            .selectExpr("avg(abs(prediction - target))", "count(prediction)")
            .first()
        )

    (early_mae, _), (final_mae, prediction_count) = fit_and_evaluate(
        2
    ), fit_and_evaluate(25)
    assert final_mae < early_mae / 3 and prediction_count == 400


@pytest.mark.parametrize(
    "n, x", [(2, "double(id)"), (2, "1D"), (50, "double(NULL)"), (50, "id / 7")]
)
def test_all_estimators_handle_degenerate_training_data(spark, n, x):
    columns = (
        f"{x} AS x",
        f"2 * {x} AS twin",
        "0.1D AS target",
        "int(id % 2) AS label",
        "1D AS weight",
    )
    df = materialize(spark.range(n, numPartitions=1).selectExpr(*columns))
    train = TrainingSet(df, n, fit_scales(df, ["x", "twin"]))
    boosting_config = FAST_BOOSTING_PARAMS

    def collect_predictions(predict):
        return [row.prediction for row in predict(df).collect()]

    for regressor in (
        fit_ridge(train),
        fit_boosted_regressor(train, boosting_config, "x"),
    ):
        assert np.isfinite(collect_predictions(regressor)).all()
    for classifier in (
        fit_logistic(train),
        fit_forest(train, ForestConfig(trees=40)),
        fit_boosted_classifier(train, boosting_config),
    ):
        assert all(
            0 <= probability <= 1 for probability in collect_predictions(classifier)
        )


def test_shuffled_variant_permutes_only_one_feature(spark):
    df = spark.range(3000).selectExpr("id", "id AS a", "nullif(id % 7, 0) AS b")
    variants_df = shuffled_variants(df, 3000, ["id"], ["a", "b"], repeats=2, seed=1)
    variants_pdf = variants_df.toPandas().fillna(0).sort_values("id")
    permuted = [
        variant
        for _, variant in variants_pdf[variants_pdf.shuffled == 0].groupby("repeat")
    ]
    for variant in permuted:
        assert sorted(variant.a) == list(range(3000)) and list(variant.b) == list(
            variant.id % 7
        )
        assert abs(np.corrcoef(variant.id, variant.a)[0, 1]) < 0.1
    assert list(permuted[0].a) != list(permuted[1].a)


def test_two_row_permutation_varies_across_repeats(spark):
    variants_df = shuffled_variants(
        spark.range(2).selectExpr("id", "id AS a"), 2, ["id"], ["a"], repeats=15, seed=1
    )
    assert {row.a for row in variants_df.where("id = 0").collect()} == {0, 1}


def test_classification_metrics_match_known_values(spark):
    cases = {
        "ranked": [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (None, 1)],
        "tied": [(0.0, 0)] * 507 + [(0.5, 0)] * 27 + [(0.0, 1)] * 73 + [(0.5, 1)] * 199,
        "one label": [(0.3, 1)],
    }
    df = create_literal_df(
        spark,
        [(name, *row) for name, rows in cases.items() for row in rows],
        "name string, p double, label int",
    )
    metrics = {
        row.name: row for row in classification_metrics(df, ["name"], "p").collect()
    }
    assert metrics.keys() == {"ranked", "tied"}
    assert (
        metrics["ranked"].roc_auc,
        metrics["ranked"].average_precision,
    ) == pytest.approx((0.75, 5 / 6))
    tied = metrics["tied"]
    assert (tied.f1, tied.balanced_accuracy, tied.roc_auc) == pytest.approx(
        (0.799197, 0.840528, 0.840528), abs=1e-6
    )


def test_roc_auc_is_exact_in_a_single_scan_without_materialization(spark, capsys):
    df = spark.range(900).selectExpr(
        "id % 2 AS half", "round(sin(id), 3) AS prediction", "int(id % 3 = 0) AS label"
    )
    auc_df = classification_metrics(df, ["half"], "prediction").select(
        "half", "roc_auc"
    )
    auc_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Range (") == 1 and "ExistingRDD" not in plan and "Join" not in plan
    )
    expected = {
        half: reference_auc(scored_pdf)
        for half, scored_pdf in df.toPandas().groupby("half")
    }
    assert dict(auc_df.collect()) == pytest.approx(expected)


def test_yield_screening_uses_saved_model_without_refitting(
    spark, sample_dir, tmp_path, monkeypatch
):
    wh = Warehouse.open(spark, sample_dir)
    release_df = load_staged_release(spark, sample_dir)
    before_pdf = table(yield_forecast_features.on(wh))
    after_pdf = table(
        yield_forecast_features.on(
            wh.with_facts(upsert(wh.observation, release_df, FACT_KEY))
        )
    )
    is_yield = "domain = 'QCL' AND item_code = '1717' AND element_code = 5412"
    reported_pdf = after_pdf[
        after_pdf.index.isin(table(release_df.where(is_yield)).index)
    ]
    test_pdf = before_pdf[before_pdf.split == "test"]
    expected = reference_ridge_predictions(before_pdf, reported_pdf)
    rmse = np.sqrt(
        (
            (reference_ridge_predictions(before_pdf, test_pdf) - test_pdf.target) ** 2
        ).mean()
    )

    screening.save_yield_model(wh, str(tmp_path))
    monkeypatch.setattr(screening, "save_yield_model", pytest.fail)
    screened_pdf = table(
        screening.screen_reported_yields(spark, sample_dir, str(tmp_path))
    )
    assert (
        list(screened_pdf.index) == list(reported_pdf.index) and len(reported_pdf) > 100
    )
    assert screened_pdf.surprise.to_numpy() == pytest.approx(
        (reported_pdf.target - expected).to_numpy() / rmse, abs=1e-6
    )
    stored_yields = (
        table(wh.observation.where(is_yield)).value.reindex(reported_pdf.index) / 1000
    )
    assert screened_pdf.stored_t_ha.to_numpy() == pytest.approx(
        stored_yields.to_numpy(), nan_ok=True
    )


def test_watchlists_have_consecutive_ranks_with_null_changes_last(spark, tmp_path):
    producers = [(4, 5e5, None), (3, 9e5, 2.0), (2, 9e5, 2.0), (1, 4e5, 9.0)]
    rows_by_output = {
        "yield_forecasts": [
            (code, "A, B", "Asia", 2025, 1.0, hectares, "ridge", 1.0, change)
            for code, hectares, change in producers
        ],
        "risk_scores": [
            (code, "A, B", "Asia", 2024, None, "forest", score)
            for code, score in enumerate((0.49, 0.5, 0.9))
        ],
    }
    for name, rows in rows_by_output.items():
        write_csv(
            create_literal_df(spark, rows, outputs.OUTPUT_SCHEMAS[name]),
            f"{tmp_path}/{name}",
        )
    assert_same_rows(
        outputs.build_watchlists(spark, str(tmp_path))
        .select("list_name", "rank", "area_code")
        .collect(),
        [
            ("yield", 1, 2),
            ("yield", 2, 3),
            ("yield", 3, 4),
            ("risk", 1, 2),
            ("risk", 2, 1),
        ],
    )
