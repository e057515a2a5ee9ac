"""Top-k selection, and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from granary.functions import ColumnOrName
from granary.workspace import materialize


def top_k(df: DataFrame, value: str, tiebreak: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``value`` with their ``rank``. Nulls sort last; ties sort by ascending ``tiebreak``.

    Each partition keeps only its local top ``k`` rows, and only the global top ``k`` are ranked.
    """
    order = [col(value).desc_nulls_last(), col(tiebreak)]
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def first_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank``.

    For ``k`` below 1,000 Spark applies the limit within each input partition, so a hot key is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_and_bottom_k(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: str,
    k: int,
    sides: tuple[str, str] = ("top", "bottom"),
) -> DataFrame:
    """Return the top and bottom ``k`` rows per group, with ``side`` and ``rank``. A row may appear on both sides."""
    exploded_df = df.filter(isnotnull(value)).withColumn(
        "side", explode(lit(list(sides)))
    )
    sort_key = when(col("side") == sides[0], -col(value)).otherwise(col(value))
    return first_k_per_group(exploded_df, [*keys, "side"], [sort_key, tiebreak], k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total within its group as ``<name>``, and the group total as ``<name>_total``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned, summed within each
    partition, and offset by the totals of the preceding partitions. ``order`` must be unique within a group, and the
    keys and measures must not be null.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialise to ensure both consumers below see the same partitioning.
    materialized_df = materialize(partitioned_df.withColumns(dict(measures)))

    ordered_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        materialized_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_slice",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_{name}_before"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized_df.join(offsets_df, [*keys, "_slice"])
        .withColumns(
            {
                name: col(f"_{name}_before") + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop("_slice", *(f"_{name}_before" for name in measures))
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``. Scales to groups of any size."""
    return with_running_totals(df, keys, order, {"rank": lit(1)}).drop("rank_total")
