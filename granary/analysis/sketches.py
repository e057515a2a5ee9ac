"""Approximate warehouse-wide statistics from mergeable sketches, using a single scan and fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from granary.functions import alias_columns
from granary.warehouse import Warehouse, warehouse_query

VALUE_PERCENTILES = (10, 25, 50, 75, 90)


@warehouse_query
def approx_value_bands(wh: Warehouse, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles across areas per measure and year, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in VALUE_PERCENTILES]
    bands_df = wh.observation.groupBy(
        "domain", "item_code", "element_code", "year"
    ).agg(
        *alias_columns(
            n=count("*"),
            min_value=F.min("value"),
            max_value=F.max("value"),
            estimates=percentile_approx("value", probabilities, accuracy),
        )
    )
    columns = {
        f"p{percentile}": col("estimates")[index]
        for index, percentile in enumerate(VALUE_PERCENTILES)
    }
    return bands_df.withColumns(columns).drop("estimates")


@warehouse_query
def approx_warehouse_coverage(wh: Warehouse, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct area and series counts per domain, by decade and overall.

    The default standard error is below 1%. Overall counts merge the per-decade HyperLogLog sketches, so the fact table
    is scanned only once.
    """
    decade = expr("cast(floor(year / 10) * 10 AS string) AS decade")
    series_hash = xxhash64("area_code", "item_code", "element_code")
    sketches_df = wh.observation.groupBy("domain", decade).agg(
        *alias_columns(
            facts=count("*"),
            areas=hll_sketch_agg("area_code", log2_registers),
            series=hll_sketch_agg(series_hash, log2_registers),
        )
    )
    return (
        sketches_df.withColumn("period", explode(array("decade", lit("all"))))
        .groupBy("domain", "period")
        .agg(
            F.sum("facts").alias("n_facts"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
                for name in ("areas", "series")
            ),
        )
    )
