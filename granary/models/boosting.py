"""Histogram-based gradient boosting with few passes over the data.

Binned rows stay in their partitions, and each pass aggregates the histograms for one tree level. Growing trees
sequentially would take one pass per level per tree, so trees are grouped into *sweeps* that share passes. Trees in a
sweep choose splits from the gradients at its start, each using its own feature samples. One more pass aggregates the
pairwise leaf overlaps, which are used to fit leaf values tree by tree, accounting for the updates of all earlier trees.
The leaf values match those from one pass per tree exactly under squared loss, and to second order under log loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from granary.models import SEED
from granary.models.binning import to_bins
from granary.models.trees import TreeGrower, TreeLevel, TreeEnsemble
from granary.operators.arrays import as_matrix, sum_over_batches
from granary.workspace import materialize

# Maps (margin, outcome) to the per-row gradient and Hessian of the loss with respect to the margin.
Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MIN_PASSES = 20
# Each block has a fixed per-node overhead, which a single Arrow batch is too small to amortize.
_BATCHES_PER_BLOCK = 8
# The overlap matrices for this many leaves take 16 MB.
_MAX_LEAVES_PER_PASS = 2048
# A double has 53 bits of precision. The remaining bits are headroom for temporary increases in the loss.
_EXACT_BITS = 50


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees. There is no early stopping or row subsampling.

    ``l2`` penalises squared leaf values. Each split considers a random ``feature_share`` of the features, which
    diversifies the trees in a sweep. With one tree per sweep and a share of 1, this is standard gradient boosting.
    """

    rounds: int
    rate: float
    depth: int
    leaf_rows: int
    l2: float = 0.0
    trees_per_sweep: int | None = None
    feature_share: float = 1 / 3
    seed: int = SEED

    @property
    def sweep_size(self) -> int:
        """Trees per sweep, capped by the leaf limit. Defaults to ``1 / rate``, or fewer to ensure enough sweeps."""
        target_size = self.trees_per_sweep or min(
            round(1 / self.rate), self.rounds // _MIN_PASSES
        )
        return max(1, min(target_size, _MAX_LEAVES_PER_PASS >> self.depth))


def squared_loss(margin: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """Return the gradient and Hessian of the squared loss for regression."""
    return np.stack([margin - outcome, np.ones_like(margin)])


def log_loss(margin: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """Return the gradient and Hessian of the binary log loss, where the margin is the log odds of label 1."""
    probability = (1 + np.tanh(margin / 2)) / 2
    return np.stack([probability - outcome, probability * (1 - probability)])


def fit_boosted_trees(
    examples: DataFrame, edges: np.ndarray, loss: Loss, settings: BoostingConfig
) -> TreeEnsemble:
    """Fit boosted trees to rows with ``values``, ``outcome`` and ``weight``, starting from their initial ``margin``.

    Derivatives are quantized so that their sums are exact, which makes the trees bitwise identical regardless of
    partitioning. Margins are checkpointed after each sweep, so losing an executor only recomputes part of one pass.
    """
    sum_bound = examples.selectExpr(
        "count(*) * max(weight * abs(outcome - margin))"
    ).first()[0]
    objective = _Objective(
        len(edges), loss, 2.0 ** (math.frexp(sum_bound)[1] - _EXACT_BITS)
    )
    features_per_split = max(2, math.ceil(len(edges) * settings.feature_share))
    grower = TreeGrower(
        len(edges), features_per_split, settings.leaf_rows, settings.depth, settings.l2
    )

    blocks = examples.mapInArrow(partial(objective.pack, edges), "block binary")
    sweeps = []
    rng = np.random.default_rng(settings.seed)
    for start in range(0, settings.rounds, settings.sweep_size):
        blocks = materialize(blocks)
        tree_ids = range(start, min(start + settings.sweep_size, settings.rounds))
        trees = grower.grow(tree_ids, partial(_sum_histograms, blocks, objective), rng)
        sweeps.append(_fit_leaf_values(trees, blocks, objective, grower, settings.rate))
        blocks = blocks.mapInArrow(
            partial(objective.advance, sweeps[-1]), blocks.schema
        )
    return TreeEnsemble.joined(sweeps).on_values(edges)


@dataclass(frozen=True)
class _Objective:
    """Executor-side training operations. Several batches are packed per ``block`` to avoid conversion on each pass."""

    n_features: int
    loss: Loss
    resolution: float

    @property
    def _layout(self) -> np.dtype:
        return np.dtype(
            [
                ("bins", "u1", (self.n_features,)),
                ("outcome", "f8"),
                ("weight", "f8"),
                ("margin", "f8"),
            ]
        )

    def pack(
        self, edges: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def serialize_batch(batch: pa.RecordBatch) -> bytes:
            rows = np.empty(len(batch), self._layout)
            rows["bins"] = to_bins(as_matrix(batch["values"]), edges)
            for name in self._layout.names[1:]:
                rows[name] = batch[name].to_numpy()
            return rows.tobytes()

        for buffers in batched(map(serialize_batch, batches), _BATCHES_PER_BLOCK):
            yield pa.record_batch({"block": [b"".join(buffers)]})

    def advance(
        self, trees: TreeEnsemble, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in (rows.copy() for batch in batches for rows in self._unpack(batch)):
            rows["margin"] += sum(
                map(trees.value.take, trees.binned_leaves(rows["bins"]))
            )
            yield pa.record_batch({"block": [rows.tobytes()]})

    def locate(
        self, trees: TreeEnsemble, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's bins, stacked gradients and Hessians, and leaf assignments for every tree."""
        for rows in self._unpack(batch):
            weighted = self.loss(rows["margin"], rows["outcome"]) * rows["weight"]
            bins = np.asfortranarray(rows["bins"])
            derivatives = np.rint(weighted / self.resolution) * self.resolution
            yield bins, derivatives, trees.binned_leaves(bins)

    def _unpack(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(block.as_buffer(), self._layout) for block in batch["block"]
        )


def _sum_histograms(
    blocks: DataFrame, objective: _Objective, level: TreeLevel
) -> np.ndarray:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            level.histograms_of_all(*block)
            for block in objective.locate(level.trees, batch)
        )

    return sum_over_batches(blocks, aggregate_batch, level.shape)


def _fit_leaf_values(
    trees: TreeEnsemble,
    blocks: DataFrame,
    objective: _Objective,
    grower: TreeGrower,
    rate: float,
) -> TreeEnsemble:
    """Fit leaf values tree by tree, using statistics from a single pass over the data.

    A leaf update shifts the gradient of a later tree's leaf by the update times the Hessian sum of their shared rows.
    """
    is_leaf = np.isinf(trees.threshold)
    leaves_by_tree = [
        np.flatnonzero(is_leaf & (trees.tree == tree_id))
        for tree_id in trees.tree[trees.roots]
    ]
    max_leaves = max(map(len, leaves_by_tree))
    leaf_index = np.zeros(len(is_leaf), np.min_scalar_type(max_leaves**2))
    for leaves in leaves_by_tree:
        leaf_index[leaves] = np.arange(len(leaves))
    n_trees = len(leaves_by_tree)
    pairs = list(combinations(range(len(leaves_by_tree)), 2))

    def aggregate_block(
        derivatives: np.ndarray, leaf_ids: list[np.ndarray]
    ) -> np.ndarray:
        leaf_sums = [
            np.bincount(leaves, derivative, max_leaves)
            for derivative in derivatives
            for leaves in leaf_ids
        ]
        pair_sums = [
            np.bincount(
                leaf_ids[a] * max_leaves + leaf_ids[b], derivatives[1], max_leaves**2
            )
            for a, b in pairs
        ]
        return np.concatenate(leaf_sums + pair_sums).reshape(-1, max_leaves)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        assignments = objective.locate(trees, batch)
        return sum(
            aggregate_block(derivs, list(map(leaf_index.take, leaves)))
            for _, derivs, leaves in assignments
        )

    sums = sum_over_batches(
        blocks, aggregate_batch, (2 * n_trees + len(pairs) * max_leaves, max_leaves)
    )
    gradients, hessians, pair_sums = np.split(sums, [n_trees, 2 * n_trees])
    overlaps = dict(zip(pairs, pair_sums.reshape(-1, max_leaves, max_leaves)))
    values = np.zeros(len(is_leaf))
    for tree, leaves in enumerate(leaves_by_tree):
        updates = rate * grower.step(gradients[tree], hessians[tree])
        values[leaves] = updates[: len(leaves)]
        for later_tree in range(tree + 1, n_trees):
            gradients[later_tree] += updates @ overlaps[tree, later_tree]
    return replace(trees, value=values)
