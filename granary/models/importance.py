"""Permutation importance: the increase in a fitted model's loss when one feature is permuted across rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    sequence,
    stddev_pop,
    xxhash64,
)

from granary.operators.ranking import rank_rows
from granary.workspace import materialize, choose_partition_count

VARIANT_KEY = ["repeat", "shuffled"]


def shuffled_variants(
    rows: DataFrame,
    n_rows: int,
    row_key: Sequence[str],
    features: Sequence[str],
    repeats: int,
    seed: int,
    score: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Replicate the rows for every ``repeat`` and feature, with that feature's values permuted.

    ``shuffled`` is the feature's index. The optional ``score`` maps a row's original and donor feature arrays to one
    score per feature, output as ``swapped``. It receives all repeats of a row consecutively.

    Rows are ranked in independent seeded orders, one for recipients and one per repeat for donors, then joined on rank.
    Every permutation is equally likely, no single task sorts all rows, and task retries are deterministic.
    """
    replicated_df = rows.withColumn("repeat", explode(sequence(lit(0), lit(repeats))))
    hashed_df = replicated_df.withColumn(
        "_draw", xxhash64(lit(seed), "repeat", *row_key)
    )
    ranked_df = materialize(rank_rows(hashed_df, ["repeat"], ["_draw", *row_key]))
    values = array(*features).cast("array<double>")
    # Force a sort-merge join. Spark's size estimate ignores the repeats and array lengths, so it would broadcast this.
    donors_df = (
        ranked_df.filter("repeat > 0")
        .select("repeat", "rank", values.alias("_donor"))
        .hint("merge")
    )
    # Scoring the variants is the expensive step, and this partition count sets its parallelism.
    n_partitions = choose_partition_count(
        rows.sparkSession, n_rows * repeats * len(features)
    )
    paired_df = (
        ranked_df.filter("repeat = 0")
        .select(*rows.columns, "rank", values.alias("_values"))
        .join(donors_df, "rank")
        .repartition(n_partitions, "rank")
    )
    if score:
        paired_df = paired_df.sortWithinPartitions("rank")
        scores = score(col("_values"), col("_donor"))
    else:
        scores = array_repeat(lit(None).cast("double"), len(features))
    return (
        paired_df.select("*", posexplode_outer(scores).alias("shuffled", "swapped"))
        .withColumns(
            {
                name: expr(f"if(shuffled = {i}, _donor[{i}], {name})")
                for i, name in enumerate(features)
            }
        )
        .select(*VARIANT_KEY, "swapped", *rows.columns)
    )


def summarise_importance(
    loss_increases_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the mean and population standard deviation of the loss increase (``rise``) for each feature."""
    by_feature = loss_increases_df.groupBy(
        get(lit(list(features)), "shuffled").alias("feature")
    )
    return by_feature.agg(
        avg("rise").alias("importance"), stddev_pop("rise").alias("importance_sd")
    )
