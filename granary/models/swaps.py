"""Compute tree predictions with one feature value replaced at a time, without scoring every modified row.

With all other features fixed, a tree ensemble is a step function of the remaining feature. A row's decision path can
change only at a split on that feature, so a few short traversals from those splits give the whole function. Each
replacement value then costs a single lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from granary.models.trees import TreeEnsemble, expand_missing_directions

_ROWS_PER_WALK, _TREES_PER_WALK = 1024, 10


def predict_with_feature_swaps(
    tree_groups: Iterable[TreeEnsemble], values: np.ndarray, replacements: np.ndarray
) -> np.ndarray:
    """Return the summed tree output for each row and feature, with only that feature taken from ``replacements``.

    Consecutive duplicate rows share their traversals.
    """
    bits = values.view(np.int64)
    is_run_start = np.r_[True, (bits[1:] != bits[:-1]).any(axis=1)]
    expanded = expand_missing_directions(values[is_run_start])
    run_ids = is_run_start.cumsum() - 1
    totals = np.zeros(values.shape)
    for trees in tree_groups:
        intervals = _ThresholdIntervals(trees, values.shape[1])
        interval_ids = intervals.cells(replacements)
        for start in range(0, len(expanded), _ROWS_PER_WALK):
            rows = slice(*np.searchsorted(run_ids, [start, start + _ROWS_PER_WALK]))
            predictions = intervals.levels(expanded[start : start + _ROWS_PER_WALK])
            totals[rows] += predictions[
                run_ids[rows, None] - start,
                np.arange(values.shape[1]),
                interval_ids[rows],
            ]
    return totals


class _ThresholdIntervals:
    """The intervals between each feature's thresholds, plus a last one for missing values, and the nodes they reach."""

    def __init__(self, trees: TreeEnsemble, n_features: int) -> None:
        self._trees = trees
        self._is_split = trees.left != np.arange(len(trees.left))
        splits = [
            np.flatnonzero(self._is_split & (trees.feature == feature))
            for feature in range(n_features)
        ]
        self._thresholds = [
            np.unique(trees.threshold[split_nodes]) for split_nodes in splits
        ]
        self._gap = 1 + max(map(len, self._thresholds))
        cuts = np.zeros(len(trees.left), np.int16)
        for split_nodes, thresholds in zip(splits, self._thresholds):
            cuts[split_nodes] = (
                np.searchsorted(thresholds, trees.threshold[split_nodes]) + 1
            )

        # Per node and feature, track the range [low, high) of intervals that reach it and whether missing values do.
        shape = (len(trees.left), n_features)
        nodes = trees.roots
        low = np.zeros(shape, np.int16)
        high = np.full(shape, self._gap, np.int16)
        allows_missing = np.ones(shape, bool)
        while len(nodes := nodes[self._is_split[nodes]]):
            left, feature = trees.left[nodes], trees.feature[nodes]
            for bounds in (low, high, allows_missing):
                bounds[left] = bounds[left + 1] = bounds[nodes]
            cut = np.clip(cuts[nodes], low[nodes, feature], high[nodes, feature])
            high[left, feature] = low[left + 1, feature] = cut
            allows_missing[left + ~trees.gaps_right[nodes], feature] = False
            nodes = np.r_[left, left + 1]
        self._low = low
        self._high = high
        self._gaps = allows_missing

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the interval index of each value."""
        interval_ids = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._thresholds, values.T)
            ]
        )
        return np.where(np.isfinite(values), interval_ids, self._gap)

    def levels(self, expanded: np.ndarray) -> np.ndarray:
        """Return the summed tree output by row, feature and interval, with that feature moved into that interval.

        ``expanded`` is the output of ``expand_missing_directions``.
        """
        trees = self._trees
        n_features = len(self._thresholds)
        n_intervals = self._gap + 1
        increments = np.zeros(len(expanded) * n_features * n_intervals)
        missing_deltas = np.zeros(len(expanded) * n_features)
        totals = np.zeros(len(expanded))
        for first_tree in range(0, len(trees.roots), _TREES_PER_WALK):
            roots = trees.roots[first_tree : first_tree + _TREES_PER_WALK]
            base_values, untaken_branches = self._paths(expanded, roots)
            totals += base_values.reshape(len(roots), -1).sum(axis=0)
            for paths, features, leaves in self._detours(expanded, *untaken_branches):
                deltas = trees.value.take(leaves) - base_values.take(paths)
                bound_indices = leaves * n_features + features
                row_feature_indices = paths % len(expanded) * n_features + features
                np.add.at(
                    increments,
                    row_feature_indices * n_intervals + self._low.take(bound_indices),
                    deltas,
                )
                np.add.at(
                    increments,
                    row_feature_indices * n_intervals + self._high.take(bound_indices),
                    -deltas,
                )
                np.add.at(
                    missing_deltas,
                    row_feature_indices,
                    deltas * self._gaps.take(bound_indices),
                )
        interval_deltas = increments.reshape(
            len(expanded), n_features, n_intervals
        ).cumsum(axis=-1)
        interval_deltas[..., self._gap] = missing_deltas.reshape(
            len(expanded), n_features
        )
        return interval_deltas + totals[:, None, None]

    def _paths(
        self, expanded: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the leaf value for each tree and row, and the path, feature and node of each branch not taken."""
        trees = self._trees
        nodes = np.repeat(roots, len(expanded))
        paths = np.arange(len(nodes))
        leaf_values = np.empty(len(nodes))
        untaken_branches = []
        while len(nodes):
            leaf_values[paths], active = trees.value.take(nodes), np.flatnonzero(
                self._is_split.take(nodes)
            )
            paths = paths.take(active)
            nodes = nodes.take(active)
            children = trees.descend(
                expanded, paths % len(expanded) * expanded.shape[1], nodes
            )
            untaken_branches.append(
                (
                    paths,
                    trees.feature.take(nodes),
                    2 * trees.left.take(nodes) + 1 - children,
                )
            )
            nodes = children
        return leaf_values, list(map(np.concatenate, zip(*untaken_branches)))

    def _detours(
        self,
        expanded: np.ndarray,
        paths: np.ndarray,
        features: np.ndarray,
        nodes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the paths, features and leaves reachable from the branches not taken.

        Follow both children at splits on the swapped feature, and the row's own values at all other splits.
        """
        trees = self._trees
        branch_ids = np.arange(len(nodes))
        row_offsets = paths % len(expanded) * expanded.shape[1]
        while len(nodes):
            is_split = self._is_split.take(nodes)
            finished = np.flatnonzero(~is_split)
            active = np.flatnonzero(is_split)
            yield paths.take(branch_ids.take(finished)), features.take(
                branch_ids.take(finished)
            ), nodes.take(finished)
            branch_ids = branch_ids.take(active)
            nodes = nodes.take(active)
            children = trees.descend(expanded, row_offsets.take(branch_ids), nodes)
            swap_splits = np.flatnonzero(
                trees.feature.take(nodes) == features.take(branch_ids)
            )
            siblings = (
                2 * trees.left.take(nodes.take(swap_splits))
                + 1
                - children.take(swap_splits)
            )
            branch_ids = np.concatenate([branch_ids, branch_ids.take(swap_splits)])
            nodes = np.concatenate([children, siblings])
