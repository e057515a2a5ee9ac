"""Nearest-neighbour search on country profiles, using an inverted file (IVF) index to avoid comparing all pairs."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    xxhash64,
)

from granary.models.typology import Profiles
from granary.operators.ranking import first_k_per_group
from granary.warehouse import Warehouse, warehouse_query
from granary.workspace import materialize

_MAX_CELLS = 65_536
_DISTANCES_PER_BATCH = 1 << 18
_TILE_KEY = ["cell", "seeker_block", "member_block"]


def nearest_neighbours(
    points: DataFrame, k: int, probes: int = 32, tile_points: int = 2048
) -> DataFrame:
    """Return ``area_code, rank, peer_code, distance`` for the ``k`` nearest other points to each vector ``z``.

    About sqrt(n) points are sampled as cell centres. Each point is indexed in its nearest cell and queries at least its
    ``probes`` nearest cells, so neighbours in other cells can be missed. Distances are always exact, and ties go to the
    smaller code. Only the first ``k + 1`` duplicates of a vector are indexed, since the rest can never be returned.
    Large cells are split into tiles of up to about ``tile_points`` query points and as many indexed points.
    """
    points = points.select("area_code", "z")
    candidates_df = materialize(first_k_per_group(points, ["z"], ["area_code"], k + 1))
    distinct_df = candidates_df.where("rank = 1")
    n_cells = min(math.isqrt(distinct_df.count()) + 1, _MAX_CELLS)
    centres = np.array(
        [
            row.z
            for row in distinct_df.orderBy(xxhash64("area_code"))
            .limit(n_cells)
            .collect()
        ]
    )

    members = materialize(
        candidates_df.select(
            "area_code", "z", explode(_nearest_cells(centres, 1)).alias("cell")
        )
    )
    queries = materialize(
        points.select(
            "*", explode(_nearest_cells(centres, max(probes, k + 1))).alias("cell")
        )
    )
    sides = {"seeker": queries, "member": members}
    n_blocks = ceil(F.count("*") / tile_points)
    query_blocks, member_blocks = (
        df.groupBy("cell").agg(n_blocks.alias(side)) for side, df in sides.items()
    )
    # Safe to broadcast: there are at most _MAX_CELLS rows.
    block_counts_df = broadcast(materialize(query_blocks.join(member_blocks, "cell")))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        block = pmod(xxhash64("area_code", "cell"), col(side)).alias(f"{side}_block")
        other_blocks = explode(sequence(lit(0), col(other_side) - 1)).alias(
            f"{other_side}_block"
        )
        # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        columns = (col(name).alias(name) for name in ("area_code", "z", "cell"))
        return (
            sides[side]
            .join(block_counts_df, "cell")
            .select(*columns, block, other_blocks)
        )

    tiles = (
        assign_tiles("seeker", "member")
        .groupBy(*_TILE_KEY)
        .cogroup(assign_tiles("member", "seeker").groupBy(*_TILE_KEY))
    )
    pairs_df = tiles.applyInPandas(
        lambda left, right: _find_nearest_pairs(left, right, k),
        "area_code bigint, peer_code bigint, distance double",
    )
    return first_k_per_group(pairs_df, ["area_code"], ["distance", "peer_code"], k)


def _split_into_batches(vectors: np.ndarray, n_candidates: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, math.ceil(len(vectors) * n_candidates / _DISTANCES_PER_BATCH)
    )


def _pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    differences = x[:, None] - y
    return np.sqrt((differences * differences).sum(axis=2))


def _nearest_cells(centres: np.ndarray, count: int) -> Column:
    @pandas_udf("array<int>")
    def find_nearest_cells(z: pd.Series) -> pd.Series:
        rankings = (
            _pairwise_distances(x, centres).argsort(kind="stable")
            for x in _split_into_batches(np.stack(z), len(centres))
        )
        return pd.Series(
            [cells for ranking in rankings for cells in ranking[:, :count].copy()]
        )

    return find_nearest_cells("z")


def _find_nearest_pairs(
    queries: pd.DataFrame, members: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or members.empty:
        return pd.DataFrame()
    members = members.sort_values("area_code")
    compute_distances = partial(_pairwise_distances, y=np.stack(members["z"]))
    indices = []
    distances = []
    for distance_matrix in map(
        compute_distances, _split_into_batches(np.stack(queries["z"]), len(members))
    ):
        indices.append(distance_matrix.argsort(kind="stable")[:, : k + 1].copy())
        distances.append(np.take_along_axis(distance_matrix, indices[-1], axis=1))
    pairs = pd.DataFrame(
        {
            "area_code": queries["area_code"].to_numpy().repeat(indices[0].shape[1]),
            "peer_code": members["area_code"].to_numpy()[
                np.concatenate(indices).ravel()
            ],
            "distance": np.concatenate(distances).ravel(),
        }
    )
    return pairs[pairs["area_code"] != pairs["peer_code"]]


@warehouse_query
def country_peers(wh: Warehouse, k: int = 5, probes: int = 32) -> DataFrame:
    """Return each country's ``k`` most similar countries across the twelve indicators, regardless of region.

    The search is exact if ``probes`` is above the square root of the number of countries.
    """
    points = Profiles.of(wh).points
    return (
        nearest_neighbours(points, k, probes)
        .join(points.select("area_code", "area"), "area_code")
        .join(points.selectExpr("area_code AS peer_code", "area AS peer"), "peer_code")
        .select("area_code", "rank", "area", "peer_code", "peer", "distance")
    )
