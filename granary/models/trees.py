"""Histogram-based decision trees that grow level by level and learn a default direction for missing values.

MLlib's trees do not support missing values, leaf regularisation or per-tree row weights. The caller keeps the training
rows and only has to aggregate their gradients, so boosting and the random forest share the same growth algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from granary.models.binning import MISSING_BIN, N_BINS

NODES_SCHEMA = "node bigint, tree int, feature int, threshold double, gaps_right boolean, left bigint, value double"
# Below this Hessian sum, a leaf's Newton step is mostly noise.
MIN_HESSIAN = 1e-3
_ROUNDING_TOLERANCE = 1e-9
# A double has 53 bits of precision. The remaining bits are headroom for sums of differences.
_EXACT_BITS = 50
# These traversal batch sizes keep the arrays in the CPU cache.
_ROWS_PER_WALK = 1024
_TREES_PER_WALK = 25
_LEVELS_PER_WALK = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree nodes stored as arrays matching the columns of ``NODES_SCHEMA``. Each tree's first node is its root.

    A row goes to the right child, ``left + 1``, if its ``feature`` exceeds ``threshold``, or is missing and
    ``gaps_right`` is set. A leaf's ``left`` points to itself and its threshold is infinite.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gaps_right: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, tree: np.ndarray, value: np.ndarray) -> TreeEnsemble:
        """Create an ensemble containing only leaf nodes."""
        n, tree = len(tree), tree.astype(np.int32)
        return cls(
            tree,
            np.zeros(n, np.int32),
            np.full(n, np.inf),
            np.zeros(n, bool),
            np.arange(n),
            value,
        )

    @classmethod
    def joined(cls, parts: Sequence[TreeEnsemble]) -> TreeEnsemble:
        """Concatenate the nodes of several ensembles, offsetting their child indices."""
        offsets = np.cumsum([0, *(len(part.left) for part in parts)])
        shifted = (
            replace(part, left=part.left + offset).columns
            for part, offset in zip(parts, offsets)
        )
        return cls(
            *map(np.concatenate, zip(*(columns.values() for columns in shifted)))
        )

    @classmethod
    def from_table(cls, nodes: pa.Table) -> TreeEnsemble:
        """Build an ensemble from ``to_table`` rows in any order. A subset of rows must consist of whole trees."""
        sorted_nodes = nodes.sort_by("node")
        trees = cls(*(sorted_nodes[name].to_numpy() for name in cls.__annotations__))
        return replace(
            trees, left=np.searchsorted(sorted_nodes["node"].to_numpy(), trees.left)
        )

    @classmethod
    def unpack(cls, packed: bytes) -> TreeEnsemble:
        """Deserialise an ensemble from the output of ``pack``."""
        nodes = pa.ipc.open_stream(
            packed, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        trees = cls(
            *(column.to_numpy(zero_copy_only=False) for column in nodes.columns)
        )
        return replace(trees, left=trees.left + np.arange(len(nodes)))

    def to_table(self, first_node: int = 0) -> pa.Table:
        """Return a table with one ``NODES_SCHEMA`` row per node, numbered from ``first_node``."""
        node_ids = np.arange(len(self.left)) + first_node
        return pa.table(
            {"node": node_ids, **self.columns, "left": self.left + first_node}
        )

    def pack(self) -> bytes:
        """Serialise the nodes as compressed Arrow IPC, storing child indices as relative offsets to keep them small."""
        nodes = pa.record_batch(
            {
                **self.columns,
                "left": (self.left - np.arange(len(self.left))).astype(np.int32),
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, nodes.schema, options=options) as stream:
            stream.write_batch(nodes)
        return sink.getvalue().to_pybytes()

    def with_exact_sums(self, bound: float) -> TreeEnsemble:
        """Round values up in their lowest bits so that sums within ``bound`` do not depend on summation order."""
        resolution = 2.0 ** (math.frexp(bound)[1] - _EXACT_BITS)
        return replace(self, value=np.ceil(self.value / resolution) * resolution)

    @property
    def columns(self) -> dict[str, np.ndarray]:
        """The node arrays, keyed by column name."""
        return {name: getattr(self, name) for name in type(self).__annotations__}

    @cached_property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.unique(self.tree, return_index=True)[1]

    @cached_property
    def _cell(self) -> np.ndarray:
        return 2 * self.feature.astype(np.intp) + self.gaps_right

    def on_values(self, bin_edges: np.ndarray) -> TreeEnsemble:
        """Return the trees with their thresholds converted from bin indices to feature values."""
        is_split = np.isfinite(self.threshold)
        threshold = self.threshold.copy()
        threshold[is_split] = bin_edges[
            self.feature[is_split], threshold[is_split].astype(int) - 1
        ]
        return replace(self, threshold=threshold)

    def descend(
        self, expanded: np.ndarray, row_offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Move rows one level down from ``nodes``. ``row_offsets`` locates each row in the flattened ``expanded``."""
        return self.left.take(nodes) + (
            expanded.take(row_offsets + self._cell.take(nodes))
            > self.threshold.take(nodes)
        )

    def leaves(self, expanded: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the leaf index for each root and each row of the ``expand_missing_directions`` output."""
        nodes = np.repeat(roots, len(expanded))
        row_offsets = np.tile(np.arange(len(expanded)) * expanded.shape[1], len(roots))
        leaf_ids = np.empty_like(nodes)
        positions = np.arange(len(nodes))
        while len(nodes):
            for _ in range(_LEVELS_PER_WALK):
                nodes = self.descend(expanded, row_offsets, nodes)
            leaf_ids[positions] = nodes
            active = np.flatnonzero(self.left.take(nodes) != nodes)
            nodes = nodes.take(active)
            positions = positions.take(active)
            row_offsets = row_offsets.take(active)
        return leaf_ids.reshape(len(roots), -1)

    def binned_leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row, for shallow trees whose thresholds are still bin indices.

        Each split is evaluated on a whole uint8 column, which is much cheaper than traversing the tree for each row.
        """
        columns = np.ascontiguousarray(bins.T)
        leaf_ids = np.empty(
            (len(self.roots), len(bins)), np.min_scalar_type(len(self.left))
        )
        # Subtracting one wraps the missing-value bin around to the largest uint8.
        wrapped = columns - np.uint8(1)
        for tree_leaves, root in zip(leaf_ids, self.roots):
            tree_nodes = np.flatnonzero(self.tree == self.tree[root])
            local_indices = np.arange(
                len(tree_nodes), dtype=np.min_scalar_type(len(tree_nodes))
            )
            local_leaves = self._reached(
                root, dict(zip(tree_nodes.tolist(), local_indices)), columns, wrapped
            )
            tree_leaves[:] = tree_nodes.astype(leaf_ids.dtype).take(local_leaves)
        return leaf_ids

    def _reached(
        self, node: int, local_indices: dict, columns: np.ndarray, wrapped: np.ndarray
    ) -> np.ndarray:
        """Return the tree-local index of the leaf that each row reaches from ``node``."""
        if (left := self.left[node]) == node:
            return local_indices[node]
        left_leaves, right_leaves = (
            self._reached(child, local_indices, columns, wrapped)
            for child in (left, left + 1)
        )
        feature = self.feature[node]
        threshold = int(self.threshold[node])
        goes_right = (
            wrapped[feature] >= threshold
            if self.gaps_right[node]
            else columns[feature] > threshold
        )
        return left_leaves + goes_right.view(np.uint8) * np.subtract(
            right_leaves, left_leaves
        )

    def total(self, expanded: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values in tree order, so that identical rows get identical sums."""
        totals = np.zeros(len(expanded))
        for first_tree in range(0, len(self.roots), _TREES_PER_WALK):
            roots = self.roots[first_tree : first_tree + _TREES_PER_WALK]
            for start in range(0, len(expanded), _ROWS_PER_WALK):
                rows = slice(start, start + _ROWS_PER_WALK)
                totals[rows] += sum(self.value.take(self.leaves(expanded[rows], roots)))
        return totals


def expand_missing_directions(values: np.ndarray) -> np.ndarray:
    """Duplicate each raw or binned column, with missing values first below all thresholds and then above them."""
    if values.dtype == np.uint8:
        is_missing = values == MISSING_BIN
        sentinels = np.array([MISSING_BIN, N_BINS], np.uint8)
    else:
        is_missing = ~np.isfinite(values)
        sentinels = [-np.inf, np.inf]
    return np.where(is_missing[..., None], sentinels, values[..., None]).reshape(
        len(values), -1
    )


@dataclass(frozen=True)
class TreeLevel:
    """Partially grown trees, the ``nodes`` that may be split next, and each node's feature ``candidates``."""

    trees: TreeEnsemble
    nodes: np.ndarray
    candidates: np.ndarray

    @property
    def shape(self) -> tuple[int, ...]:
        """The histogram shape: candidate feature, statistic (gradient, Hessian, count), node and bin."""
        return self.candidates.shape[1], 3, len(self.nodes), N_BINS

    def histograms(
        self,
        bins: np.ndarray,
        derivatives: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Build gradient, Hessian and count histograms from ``rows`` and the ``nodes`` they are assigned to."""
        slot_by_node = np.full(len(self.trees.left), -1)
        slot_by_node[self.nodes] = np.arange(len(self.nodes))
        is_active = slot_by_node.take(nodes) >= 0
        rows = rows[is_active]
        slots = slot_by_node.take(nodes[is_active])
        stat_weights = (*derivatives.take(rows, axis=1), None)
        row_offsets = rows * bins.shape[1]
        bin_offsets = slots * N_BINS
        sums = np.empty(self.shape)
        for candidate_hist, features in zip(sums, self.candidates.T):
            bin_indices = bin_offsets + bins.take(row_offsets + features.take(slots))
            for stat_hist, weights in zip(candidate_hist, stat_weights):
                stat_hist[:] = np.bincount(
                    bin_indices, weights, stat_hist.size
                ).reshape(stat_hist.shape)
        return sums

    def histograms_of_all(
        self, bins: np.ndarray, derivatives: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Build the ``histograms`` when every tree uses all rows, given the rows' current ``leaves`` in each tree.

        Each node reads only its candidate columns, and all roots share their histograms. If the Hessian is constant,
        its sums are derived from the counts.
        """
        columns = np.ascontiguousarray(bins.T)
        sums = np.empty(self.shape)
        is_constant_hessian = (derivatives[1] == derivatives[1, 0]).all()
        if np.array_equal(self.nodes, self.trees.roots):
            feature_hists = np.empty((len(columns), 3, N_BINS))
            for column, feature_hist in zip(columns, feature_hists):
                bin_indices = column.astype(np.intp)
                feature_hist[2] = np.bincount(bin_indices, None, N_BINS)
                for i, weights in enumerate(derivatives[: 2 - is_constant_hessian]):
                    feature_hist[i] = np.bincount(bin_indices, weights, N_BINS)
            sums[:] = feature_hists[self.candidates].transpose(1, 2, 0, 3)
        else:
            # Pack two statistics into a complex number to gather and accumulate both in one operation.
            packed_stats = derivatives[0] + 1j * (
                1 if is_constant_hessian else derivatives[1]
            )
            packed_sums = np.zeros(sums[:, 0].shape, complex)
            for slot, rows in self._members(leaves):
                node_stats = packed_stats.take(rows)
                for i, feature in enumerate(self.candidates[slot].tolist()):
                    bin_indices = columns[feature].take(rows).astype(np.intp)
                    np.add.at(packed_sums[i, slot], bin_indices, node_stats)
                    if not is_constant_hessian:
                        sums[i, 2, slot] = np.bincount(bin_indices, None, N_BINS)
            sums[:, 0], sums[:, 1 + is_constant_hessian] = (
                packed_sums.real,
                packed_sums.imag,
            )
        if is_constant_hessian:
            sums[:, 1] = sums[:, 2] * derivatives[1, 0]
        return sums

    def _members(self, leaves: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each index into ``nodes`` with its rows. One sort of byte-sized keys covers all nodes of a tree."""
        tree_ids = self.trees.tree[self.nodes]
        for tree, tree_leaves in zip(self.trees.tree[self.trees.roots], leaves):
            slots = np.flatnonzero(tree_ids == tree)
            key_by_node = np.full(
                len(self.trees.left), len(slots), np.min_scalar_type(len(slots))
            )
            key_by_node[self.nodes[slots]] = np.arange(len(slots))
            sort_keys = key_by_node.take(tree_leaves)
            order = sort_keys.argsort(kind="stable")
            group_ends = sort_keys.searchsorted(
                np.arange(len(slots), dtype=sort_keys.dtype), "right", order
            )
            yield from zip(slots.tolist(), np.split(order, group_ends))


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees by choosing each node's best split among ``candidates`` randomly sampled features."""

    n_features: int
    candidates: int
    leaf_rows: int
    depth: float = np.inf
    l2: float = 0.0

    def grow(
        self,
        tree_ids: Sequence[int],
        build_histograms: Callable[[TreeLevel], np.ndarray],
        rng: np.random.Generator,
    ) -> TreeEnsemble:
        """Grow the given trees together on binned features. ``build_histograms`` aggregates all rows for a level."""
        trees = TreeEnsemble.of_leaves(np.array(tree_ids), np.zeros(len(tree_ids)))
        nodes = np.arange(len(tree_ids))
        depth = 0
        while len(nodes) and depth < self.depth:
            sampled_features = rng.random((len(nodes), self.n_features)).argsort()[
                :, : self.candidates
            ]
            level = TreeLevel(trees, nodes, np.sort(sampled_features))
            trees, nodes = self._split(level, build_histograms(level))
            depth += 1
        return trees

    def step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the leaf value that minimises the second-order approximation of the regularised loss."""
        return -gradient / np.maximum(hessian + self.l2, MIN_HESSIAN)

    def _fall(self, sums: np.ndarray) -> np.ndarray:
        """Return a leaf's gain (twice its loss reduction), or -inf if its row count or Hessian sum is too small."""
        gradient, hessian, count = sums
        is_valid = (count >= self.leaf_rows) & (hessian >= MIN_HESSIAN)
        return np.where(is_valid, -gradient * self.step(gradient, hessian), -np.inf)

    def _split(
        self, level: TreeLevel, histograms: np.ndarray
    ) -> tuple[TreeEnsemble, np.ndarray]:
        """Apply each node's best split if it reduces the loss. Return the trees and new nodes large enough to split."""
        nodes = level.nodes
        totals = histograms[0].sum(axis=-1)
        best_gain = np.maximum(self._fall(totals), 0) * (1 + _ROUNDING_TOLERANCE)
        left_sums = np.zeros_like(totals)
        trees = TreeEnsemble.joined([level.trees])
        for features, sums in zip(level.candidates.T, histograms):
            cumulative = sums.cumsum(axis=-1)[..., MISSING_BIN + 1 :]
            has_missing = sums[2, :, MISSING_BIN] > 0
            without_missing = (
                cumulative[:, has_missing] - sums[:, has_missing, MISSING_BIN, None]
            )
            directions = (np.arange(len(nodes)), cumulative), (
                np.flatnonzero(has_missing),
                without_missing,
            )
            for missing_right, (slots, left) in enumerate(
                directions[: 1 + has_missing.any()]
            ):
                gains = self._fall(left) + self._fall(totals[:, slots, None] - left)
                improved = np.flatnonzero(gains.max(axis=1) > best_gain[slots])
                updated = slots[improved]
                cut = gains[improved].argmax(axis=1)
                best_gain[updated], left_sums[:, updated] = (
                    gains[improved, cut],
                    left[:, improved, cut],
                )
                # If only missing values go right, every other value must go left, however large.
                only_missing = (
                    left_sums[2, updated]
                    == totals[2, updated]
                    - missing_right * sums[2, updated, MISSING_BIN]
                )
                trees.feature[nodes[updated]] = features[updated]
                trees.threshold[nodes[updated]] = np.where(
                    only_missing, N_BINS - 1, cut + 1
                )
                # If a node saw no missing values in training, default to the child with more rows.
                is_right_larger = 2 * left_sums[2, updated] < totals[2, updated]
                trees.gaps_right[nodes[updated]] = np.where(
                    has_missing[updated], missing_right, is_right_larger
                )

        is_split = left_sums[2] > 0
        first_child = len(trees.left)
        trees.value[nodes] = self.step(*totals[:2])
        trees.left[nodes[is_split]] = first_child + 2 * np.arange(is_split.sum())
        gradient, hessian, count = np.stack([left_sums, totals - left_sums], axis=-1)[
            :, is_split
        ].reshape(3, -1)
        children = TreeEnsemble.of_leaves(
            trees.tree[nodes[is_split]].repeat(2), self.step(gradient, hessian)
        )
        return TreeEnsemble.joined([trees, children]), first_child + np.flatnonzero(
            count >= 2 * self.leaf_rows
        )
