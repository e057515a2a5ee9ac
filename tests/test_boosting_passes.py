"""Tests for the per-task compute and memory cost of a boosting pass."""

from __future__ import annotations

import numpy as np

from granary.models.binning import N_BINS
from granary.models.trees import TreeGrower, TreeLevel


def build_deepest_level() -> tuple[TreeLevel, np.ndarray, np.ndarray]:
    rng, levels = np.random.default_rng(3), []
    bins = rng.integers(0, N_BINS, (4000, 4)).astype(np.uint8)
    derivatives = np.stack(
        [rng.integers(-9, 9, len(bins)) + bins.sum(axis=1) - 126.0, np.ones(len(bins))]
    )

    def compute_histograms(level):
        levels.append(level)
        return level.histograms_of_all(
            bins, derivatives, level.trees.binned_leaves(bins)
        )

    TreeGrower(4, 2, leaf_rows=10, depth=6).grow(range(5), compute_histograms, rng)
    return levels[-1], bins, derivatives


def test_histograms_do_not_rescan_all_rows_per_node(monkeypatch):
    level, bins, derivatives = build_deepest_level()
    leaves = level.trees.binned_leaves(bins)
    flatnonzero = np.flatnonzero
    scan_sizes = []
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: scan_sizes.append(len(mask)) or flatnonzero(mask),
    )
    level.histograms_of_all(bins, derivatives, leaves)
    assert len(level.nodes) > 100 and scan_sizes.count(len(bins)) <= len(
        level.trees.roots
    )


def test_leaf_indices_use_at_most_two_bytes_per_row_per_tree():
    level, bins, _ = build_deepest_level()
    assert level.trees.binned_leaves(bins).nbytes <= 2 * len(bins) * len(
        level.trees.roots
    )
