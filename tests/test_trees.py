"""Test gradient boosting and random forests against a reference implementation and on synthetic signals."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from granary.models import boosting
from granary.models.binning import N_BINS, fit_bin_edges, to_bins
from granary.models.boosting import BoostingConfig
from granary.models.estimators import (
    TrainingSet,
    TreeModel,
    fit_boosted_classifier,
    fit_boosted_regressor,
    fit_forest,
)
from granary.models.forest import ForestConfig
from granary.models.importance import shuffled_variants
from granary.models.preparation import FeatureScale
from granary.models.store import read_model, write_model
from granary.models.trees import TreeGrower, expand_missing_directions
from granary.operators import arrays
from granary.operators.sets import create_literal_df
from granary.workspace import materialize

FEATURES = ["a", "b", "c"]
STANDARD_BOOSTING_PARAMS = BoostingConfig(
    rounds=4,
    rate=0.3,
    depth=3,
    leaf_rows=12,
    l2=0.5,
    trees_per_sweep=1,
    feature_share=1,
)
SWEEP_BOOSTING_PARAMS = BoostingConfig(
    rounds=12,
    rate=0.2,
    depth=3,
    leaf_rows=12,
    l2=0.5,
    trees_per_sweep=5,
    feature_share=0.5,
)


def examples(n=600):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.integers(0, 30, (n, 3)).astype(float), columns=FEATURES)
    signal = np.sin(pdf.a / 4) + (pdf.b > 20) * pdf.c / 15 + rng.normal(0, 0.5, n)
    pdf = pdf.mask(rng.random(pdf.shape) < [0.2, 0.1, 0])
    return pdf.assign(
        guess=0.0,
        target=signal,
        label=(signal > 0.5).astype("int32"),
        weight=rng.uniform(1, 2, n),
    )


def make_training_set(spark, pdf, num_partitions=3):
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf.assign(id=range(len(pdf))))
    ).repartition(num_partitions)
    return TrainingSet(
        materialize(df),
        len(pdf),
        [FeatureScale(name) for name in (*FEATURES, "guess") if name in pdf],
    )


def predictions(model, df):
    return model(df).orderBy("id").toPandas().prediction.to_numpy()


def reference_leaf_values(x, gradient, hessian, depth, config):
    """Return each row's leaf value using exact greedy splits, trying missing values on both sides."""

    def node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + config.l2)

    splits = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column in x.T
        for threshold in np.unique(column)
        for missing_left in (True, False)
    ]
    valid_splits = [
        left
        for left in splits
        if depth and config.leaf_rows <= left.sum() <= len(x) - config.leaf_rows
    ]
    left = max(
        valid_splits,
        key=lambda left: node_score(left) + node_score(~left),
        default=None,
    )
    leaf_values = np.full(len(x), -gradient.sum() / (hessian.sum() + config.l2))
    if left is not None and node_score(left) + node_score(~left) > node_score(
        left | ~left
    ):
        for mask in (left, ~left):
            leaf_values[mask] = reference_leaf_values(
                x[mask], gradient[mask], hessian[mask], depth - 1, config
            )
    return leaf_values


def test_one_tree_per_sweep_matches_reference_boosting_for_both_losses(spark):
    pdf = examples()
    train = make_training_set(spark, pdf)
    x = pdf[FEATURES].to_numpy()
    weight = pdf.weight.to_numpy()
    y_pred = np.zeros(len(x))
    log_odds = np.zeros(len(x))
    for _ in range(STANDARD_BOOSTING_PARAMS.rounds):
        y_pred += STANDARD_BOOSTING_PARAMS.rate * reference_leaf_values(
            x,
            y_pred - pdf.target.to_numpy(),
            np.ones(len(x)),
            3,
            STANDARD_BOOSTING_PARAMS,
        )
        p = 1 / (1 + np.exp(-log_odds))
        gradient = weight * (p - pdf.label.to_numpy())
        hessian = weight * p * (1 - p)
        log_odds += STANDARD_BOOSTING_PARAMS.rate * reference_leaf_values(
            x, gradient, hessian, 3, STANDARD_BOOSTING_PARAMS
        )
    assert predictions(
        fit_boosted_regressor(train, STANDARD_BOOSTING_PARAMS, "guess"), train.rows
    ) == pytest.approx(y_pred)
    assert predictions(
        fit_boosted_classifier(train, STANDARD_BOOSTING_PARAMS), train.rows
    ) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_trees_in_same_sweep_fit_residuals_sequentially(spark, monkeypatch):
    pdf, passes = examples(), []
    monkeypatch.setattr(
        boosting,
        "sum_over_batches",
        lambda *args: passes.append(1) or arrays.sum_over_batches(*args),
    )
    trees = fit_boosted_regressor(
        make_training_set(spark, pdf), SWEEP_BOOSTING_PARAMS, "guess"
    ).trees
    assert len(trees.roots) == 12 and len(passes) == 3 * (
        SWEEP_BOOSTING_PARAMS.depth + 1
    )
    residuals = pdf.target
    for leaves in trees.leaves(
        expand_missing_directions(pdf[[*FEATURES, "guess"]].to_numpy()), trees.roots
    ):
        sums, sizes = (
            residuals.groupby(leaves).transform(agg) for agg in ("sum", "size")
        )
        assert trees.value[leaves] == pytest.approx(
            (
                SWEEP_BOOSTING_PARAMS.rate * sums / (sizes + SWEEP_BOOSTING_PARAMS.l2)
            ).to_numpy()
        )
        assert (
            sizes.min() >= SWEEP_BOOSTING_PARAMS.leaf_rows
            and 1 < len(set(leaves)) <= 2**SWEEP_BOOSTING_PARAMS.depth
        )
        residuals = residuals - trees.value[leaves]


def test_trees_are_identical_regardless_of_partitioning(spark, monkeypatch):
    def fit_node_tables(num_partitions):
        train = make_training_set(spark, examples(), num_partitions)
        models = fit_boosted_classifier(
            train, replace(SWEEP_BOOSTING_PARAMS, rounds=7)
        ), fit_forest(train, ForestConfig(trees=13))
        return [model.trees.to_table() for model in models]

    monkeypatch.setattr(arrays, "FAN_IN", 2)
    assert fit_node_tables(1) == fit_node_tables(7)


def test_boosting_learns_from_missingness(spark):
    # Most non-missing values equal the median, so median imputation would hide the signal.
    values = np.tile([5, 5, 5, 1, 9, np.nan], 50)
    is_missing = np.isnan(values)
    pdf = pd.DataFrame(
        {
            "a": values,
            "guess": 0.0,
            "target": 3.0 * is_missing,
            "label": is_missing * 1,
            "weight": 1.0,
        }
    )
    train = make_training_set(spark, pdf)
    config = BoostingConfig(20, 0.5, 1, 5, trees_per_sweep=4, feature_share=1)
    test_df = create_literal_df(
        spark,
        enumerate([None, 5.0, -1e9, 1e9, np.nan]),
        "id int, a double, guess double",
    )
    regressor = fit_boosted_regressor(train, config, "guess")
    classifier = fit_boosted_classifier(train, config)
    assert predictions(regressor, test_df) == pytest.approx([3, 0, 0, 0, 3], abs=1e-4)
    assert predictions(classifier, test_df) == pytest.approx([1, 0, 0, 0, 1], abs=0.01)


def test_missing_values_unseen_in_training_go_to_larger_child(spark):
    pdf = pd.DataFrame(
        {"a": np.arange(50.0), "guess": 0.0, "target": 1.0 * (np.arange(50) >= 10)}
    )
    model = fit_boosted_regressor(
        make_training_set(spark, pdf),
        BoostingConfig(1, 1.0, 1, 5, feature_share=1),
        "guess",
    )
    test_df = create_literal_df(
        spark, enumerate([None, 9.4, 9.6]), "id int, a double, guess double"
    )
    assert list(predictions(model, test_df)) == [1, 0, 1]


def test_bins_are_equal_frequency_and_separate_rare_values(spark):
    feature_exprs = [
        "exp(id / 500)",
        "double(id = 7)",
        "double(NULL)",
        "if(id < 3000, -1D, sin(id))",
    ]
    df = spark.range(6300, numPartitions=3)
    bins = to_bins(
        df.selectExpr(*feature_exprs).toPandas().to_numpy(float),
        fit_bin_edges(df, feature_exprs),
    )
    assert list(np.bincount(bins[:, 0])) == [0] + [100] * (N_BINS - 1)
    assert list(np.bincount(bins[:, 1])) == [0, 6299, 1] and not bins[:, 2].any()
    assert np.bincount(bins[:, 3])[2:].max() <= 110


def test_forest_balances_classes_within_each_tree_sample(spark):
    pdf = examples().assign(label=lambda rows: (rows.target > 2).astype("int32"))
    model = fit_forest(
        make_training_set(spark, pdf), ForestConfig(trees=25, features_per_split=3)
    )
    assert pdf.label.mean() < 0.1 and model.trees.value[
        model.trees.roots
    ] * 25 == pytest.approx([0.5] * 25)
    assert len(set(np.bincount(model.trees.tree))) > 5


def test_forest_tree_size_adapts_to_data_and_is_bounded_by_sample_size(spark):
    # An 8x8 checkerboard pattern requires at least 64 leaves.
    grid = pd.DataFrame(
        np.random.default_rng(1).integers(0, 8, (6000, 2)).astype(float),
        columns=["a", "b"],
    )
    pdf = grid.assign(label=((grid.a + grid.b) % 2).astype("int32"))
    train = make_training_set(spark, pdf)
    deep_forest = fit_forest(train, ForestConfig(trees=10, features_per_split=2))
    assert predictions(deep_forest, train.rows) == pytest.approx(
        pdf.label.to_numpy(), abs=0.11
    )
    assert (
        np.bincount(
            fit_forest(train, ForestConfig(trees=10, rows_per_tree=100)).trees.tree
        ).max()
        < 2 * 140 / 5
    )


def test_forest_fit_save_load_and_predict_do_not_materialize_nodes_on_driver(
    spark, tmp_path, monkeypatch
):
    train = make_training_set(spark, examples())
    dataframe_cls = type(spark.range(0))
    with monkeypatch.context() as patched:
        patched.setattr(
            dataframe_cls,
            "toArrow",
            lambda _: pytest.fail("A table of nodes was collected."),
        )
        patched.setattr(
            TreeModel,
            "trees",
            property(lambda _: pytest.fail("All trees were unpacked at once.")),
        )
        model = fit_forest(train, ForestConfig(trees=25))
        write_model(spark, model, str(tmp_path))
        loaded_model = read_model(spark, str(tmp_path))
        assert list(predictions(loaded_model, train.rows)) == list(
            predictions(model, train.rows)
        )
    assert loaded_model.trees.to_table() == model.trees.to_table()
    assert sum(map(len, model.groves)) < model.trees.to_table().nbytes / 2


def test_shared_traversal_matches_independent_scoring_of_permuted_variants(spark):
    pdf = examples(300)
    train = make_training_set(spark, pdf)
    regressor = fit_boosted_regressor(
        train, replace(SWEEP_BOOSTING_PARAMS, rounds=5), "a"
    )
    for model in (regressor, fit_forest(train, ForestConfig(trees=13))):
        variants_df = shuffled_variants(
            train.rows, len(pdf), ["id"], [*FEATURES, "guess"], 3, 1, model.swapped_sums
        )
        shared_df = model.from_sums(
            variants_df, variants_df["swapped"]
        ).withColumnRenamed("prediction", "shared")
        scored_pdf = model(shared_df).toPandas()
        assert len(scored_pdf) == 300 * 3 * 4 and list(scored_pdf.shared) == list(
            scored_pdf.prediction
        )


@pytest.mark.parametrize("curvatures", [1, 3])
def test_per_tree_histograms_match_histograms_over_all_row_tree_pairs(curvatures):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, N_BINS, (500, 4)).astype(np.uint8)
    gradients = rng.integers(-9, 9, 500) + (bins[:, 0] == 0) * 30.0
    derivatives = np.stack([gradients, rng.integers(0, curvatures, 500) + 2])

    def compute_histograms(level):
        leaves = level.trees.leaves(expand_missing_directions(bins), level.trees.roots)
        expected = level.histograms(
            bins,
            derivatives,
            np.tile(np.arange(len(bins)), len(leaves)),
            leaves.ravel(),
        )
        assert np.array_equal(level.trees.binned_leaves(bins), leaves)
        assert np.array_equal(
            level.histograms_of_all(bins, derivatives, leaves), expected
        )
        return expected

    assert (
        len(
            TreeGrower(4, 2, leaf_rows=10, depth=6)
            .grow(range(5, 9), compute_histograms, rng)
            .left
        )
        > 40
    )


def test_pass_computes_root_histograms_once_and_combines_batches(monkeypatch):
    values = np.random.default_rng(4).normal(size=(100, 4))
    bincount = np.bincount
    calls = []
    batch = pa.record_batch(
        {
            "values": list(values),
            "outcome": values[:, 0],
            "weight": [1] * 100,
            "margin": [0] * 100,
        }
    )
    objective = boosting._Objective(4, boosting.squared_loss, 2.0**-30)
    edges = np.tile(np.linspace(-9, 9, 63), (4, 1))
    blocks = list(objective.pack(edges, iter([batch] * 3)))

    def compute_histograms(level):
        blocks_with_leaves = (
            block
            for packed in blocks
            for block in objective.locate(level.trees, packed)
        )
        return sum(level.histograms_of_all(*block) for block in blocks_with_leaves)

    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    trees = TreeGrower(4, 2, leaf_rows=10, depth=1).grow(
        range(25), compute_histograms, np.random.default_rng(5)
    )
    assert len(calls) == 2 * 4 and trees.value[trees.roots] == pytest.approx(
        [values[:, 0].mean()] * 25
    )
