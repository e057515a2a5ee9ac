"""Pairwise cross-country correlations between serving-layer indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    log,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from granary.functions import alias_columns
from granary.functions.aggregates import has_multiple_values
from granary.functions.numeric import clip
from granary.operators.reshape import with_columns_evaluated_once
from granary.serving.indicators import INDICATORS, build_indicator_panel
from granary.warehouse import Warehouse, warehouse_query


def pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], min_rows: int = 3
) -> DataFrame:
    """Compute ``n``, ``r``, ``n_positive`` and ``log_r`` per group and column pair, with ``x`` before ``y`` by name.

    Each pair uses all rows where both values are non-null and requires at least ``min_rows`` of them. Pairs are
    aggregated map-side, so shuffle size depends on the number of groups and columns rather than the row count.
    """
    names = sorted(columns)
    value_structs = (
        when(
            isnotnull(name),
            struct(*alias_columns(at=lit(index), value=col(name), log=log(name))),
        )
        for index, name in enumerate(names)
    )
    # Catalyst infers a filter on the exploded column. Pushing it down into this wide expression would hang planning.
    pairs_df = (
        with_columns_evaluated_once(df, {"known": array_compact(array(*value_structs))})
        .select(*keys, "known", posexplode("known").alias("earlier", "y"))
        .select(*keys, "y", explode(F.slice("known", 1, col("earlier"))).alias("x"))
    )
    both_positive = expr("x.value > 0 AND y.value > 0")
    stats_df = pairs_df.groupBy(
        *keys, col("x.at").alias("x_at"), col("y.at").alias("y_at")
    ).agg(
        *alias_columns(
            n=count("*"),
            r=_pearson(col("x.value"), col("y.value")),
            n_positive=count_if(both_positive),
            log_r=_pearson(
                when(both_positive, col("x.log")), when(both_positive, col("y.log"))
            ),
        )
    )
    return stats_df.filter(col("n") >= min_rows).select(
        *keys,
        *alias_columns(x=get(lit(names), "x_at"), y=get(lit(names), "y_at")),
        "n",
        "r",
        "n_positive",
        when(col("n_positive") >= min_rows, col("log_r")).alias("log_r"),
    )


def _pearson(x: Column, y: Column) -> Column:
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), clip(r, -1, 1))


@warehouse_query
def indicator_correlations(wh: Warehouse) -> DataFrame:
    """Compute yearly cross-country correlations for each pair of serving-layer indicators, on raw and log scales."""
    countries_df = build_indicator_panel(wh).join(
        wh.dim_area.filter("is_aggregate = 0"), "area_code", "left_semi"
    )
    # Each row explodes into up to 561 pairs, so Spark's size-based partitioning would create too few tasks.
    repartitioned_df = countries_df.repartition(
        int(wh.spark.conf.get("spark.sql.shuffle.partitions")), "area_code"
    )
    correlations_df = pairwise_correlations(repartitioned_df, ["year"], INDICATORS)
    return correlations_df.withColumnsRenamed({"x": "indicator_x", "y": "indicator_y"})
