"""Tests for per-task memory usage and batch size independence in random forest training."""

from __future__ import annotations

import tracemalloc

import numpy as np

from granary.models import forest
from granary.models.estimators import fit_forest
from granary.models.trees import TreeGrower
from tests.test_trees import examples, make_training_set


def test_grow_tree_does_not_copy_bins_to_float64():
    bins = np.random.default_rng(1).integers(1, 64, (50_000, 21)).astype(np.uint8)
    labels = (bins[:, 0] > 30).astype(np.uint8)
    sample_counts = np.ones(len(bins), np.uint8)
    tracemalloc.start()
    tree = forest._grow_tree(
        0, bins, labels, sample_counts, TreeGrower(21, 21, 5), np.random.default_rng(2)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(tree.value[1:]) == [0, 1] and peak_bytes < 8 * bins.size


def test_forest_is_independent_of_arrow_batch_size(spark):
    def fit_with_batch_size(batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        return fit_forest(
            make_training_set(session, examples()), forest.ForestConfig(trees=13)
        ).trees.to_table()

    assert fit_with_batch_size(37) == fit_with_batch_size(10_000)
