"""Random forest training in one shuffle: Spark draws the bootstrap samples and partitions them by tree group."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from granary.models import SEED
from granary.models.binning import to_bins
from granary.models.trees import (
    TreeGrower,
    TreeLevel,
    TreeEnsemble,
    expand_missing_directions,
)
from granary.operators.arrays import as_matrix

# Number of trees trained per task. A row sampled by several trees in a group is shuffled only once.
TREES_PER_GROUP = 10
# The probability that a tree group samples a row more often than this is far below double precision.
_MAX_DRAWS = 64

# One batch of a tree group's bootstrap sample, as uint8 arrays: bins, labels and per-tree draw counts.
_BootstrapSample = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. Trees grow until their leaves are pure or too small to split.

    Each tree draws its own bootstrap sample from all training rows, with an expected size of the row count capped at
    ``rows_per_tree``. The cap bounds the memory of training tasks and the size of the model, which scoring tasks hold
    serialised. ``features_per_split`` defaults to the square root of the number of features.
    """

    trees: int = 500
    leaf_rows: int = 5
    features_per_split: int | None = None
    rows_per_tree: int = 100_000
    seed: int = SEED


def grow_forest(
    examples: DataFrame, n_rows: int, edges: np.ndarray, config: ForestConfig
) -> list[bytes]:
    """Train a forest and return serialised tree groups whose outputs sum to the probability of ``outcome`` 1.

    ``examples`` needs ``values``, ``outcome`` and a row hash in ``row``. Class weights are balanced within each tree's
    sample. Sampling is hash-based, so the forest is independent of input partitioning and deterministic on task retry.
    """
    grower = TreeGrower(
        len(edges),
        config.features_per_split or math.isqrt(len(edges)),
        config.leaf_rows,
    )
    n_groups = math.ceil(config.trees / TREES_PER_GROUP)
    sample_rate = min(1.0, config.rows_per_tree / n_rows)
    cdf = _poisson_cdf(TREES_PER_GROUP * sample_rate)

    @arrow_udf("binary")
    def bin_features(values: pa.Array) -> pa.Array:
        return pa.array(map(bytes, to_bins(as_matrix(values), edges)), pa.binary())

    def grow_tree_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        group_id = first_batch["grove"][0].as_py()
        rng = np.random.default_rng([config.seed, group_id])
        sample = [
            _assign_bootstrap_draws(batch, cdf, rng)
            for batch in chain([first_batch], batches)
        ]
        indexed_ids = enumerate(
            range(group_id * TREES_PER_GROUP, config.trees)[:TREES_PER_GROUP]
        )
        trees = TreeEnsemble.joined(
            [
                _grow_tree(tree_id, *_get_tree_sample(i, sample), grower, rng)
                for i, tree_id in indexed_ids
            ]
        )
        scaled_trees = replace(trees.on_values(edges), value=trees.value / config.trees)
        yield pa.record_batch(
            {"grove": [group_id], "packed": [scaled_trees.with_exact_sums(1).pack()]}
        )

    uniform = shiftrightunsigned(xxhash64(lit(config.seed), "row", "grove"), 11) / 2**53
    tree_groups_df = (
        examples.select("row", "outcome", bin_features("values").alias("bins"))
        .withColumn("grove", explode(sequence(lit(0), lit(n_groups - 1))))
        .filter(uniform >= cdf[0])
        .repartitionById(n_groups, "grove")
        .sortWithinPartitions("row")
        .select("grove", "outcome", "bins", uniform.alias("uniform"))
        .mapInArrow(grow_tree_group, "grove bigint, packed binary")
    )
    return [bytes(packed) for _, packed in sorted(tree_groups_df.collect())]


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at each draw count below ``_MAX_DRAWS``, for inverse transform sampling."""
    return list(
        accumulate(
            math.exp(-mean) * mean**draws / math.factorial(draws)
            for draws in range(_MAX_DRAWS)
        )
    )


def _assign_bootstrap_draws(
    batch: pa.RecordBatch, cdf: list[float], rng: np.random.Generator
) -> _BootstrapSample:
    """Assign each row's draws uniformly at random to a group's trees, which gives independent Poisson counts."""
    draws = np.searchsorted(cdf, batch["uniform"].to_numpy(), "right")
    draws_per_tree = rng.multinomial(draws, [1 / TREES_PER_GROUP] * TREES_PER_GROUP)
    bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(
        len(batch), -1
    )
    return (
        bins,
        batch["outcome"].to_numpy().astype(np.uint8),
        draws_per_tree.astype(np.uint8),
    )


def _get_tree_sample(tree: int, sample: list[_BootstrapSample]) -> Iterator[np.ndarray]:
    """Return the bins, labels and draw counts of the rows sampled by one tree in the group."""
    batches = (
        [column[draws[:, tree] > 0] for column in (bins, labels, draws[:, tree])]
        for bins, labels, draws in sample
    )
    return map(np.concatenate, zip(*batches))


def _grow_tree(
    tree_id: int,
    bins: np.ndarray,
    labels: np.ndarray,
    draws: np.ndarray,
    grower: TreeGrower,
    rng: np.random.Generator,
) -> TreeEnsemble:
    if not draws.any():
        return TreeEnsemble.of_leaves(np.array([tree_id]), np.array([0.5]))
    draws = draws.astype(np.int64)
    weights = draws * draws.sum() / (2 * np.bincount(labels, draws)[labels])
    # With squared loss and a base margin of 0, leaf values are weighted positive rates and splits match Gini impurity.
    derivatives, expanded_bins = np.stack(
        [-weights * labels, weights]
    ), expand_missing_directions(bins)
    rows, nodes = np.arange(len(bins)), np.zeros(len(bins), np.intp)

    def build_histograms(level: TreeLevel) -> np.ndarray:
        nonlocal rows, nodes
        nodes = level.trees.descend(expanded_bins, rows * expanded_bins.shape[1], nodes)
        rows, nodes = rows[nodes >= level.nodes[0]], nodes[nodes >= level.nodes[0]]
        return level.histograms(bins, derivatives, rows, nodes)

    return grower.grow([tree_id], build_histograms, rng)
