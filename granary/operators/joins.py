"""Join helpers that avoid shuffling the large side by broadcasting the other when its row count is small enough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from granary.workspace import materialize

# A hash table of this many narrow rows takes a few hundred megabytes at most.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the threshold; otherwise fall back to a shuffle join.

    Adaptive query execution would make the same choice, but only after it has started shuffling the large side.
    """
    return broadcast(keys_df) if n_rows <= MAX_BROADCAST_KEYS else keys_df


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-group statistics onto ``rows``. With few groups, a broadcast join avoids shuffling ``rows``."""
    materialized_df = materialize(stats_df)
    joined_df = rows.join(
        broadcast_if_small(materialized_df, materialized_df.count()), list(keys), "left"
    )
    return joined_df.select(
        *rows.columns, *(column for column in stats_df.columns if column not in keys)
    )


def find_orphan_keys(
    rows: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``rows`` that have no match in the dimension table."""
    return rows.select(*keys).distinct().join(dimension_df, list(keys), "left_anti")
