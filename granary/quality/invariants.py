"""Checks for integrity constraints that a database would enforce but Parquet files cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
)

from granary.functions import alias_columns
from granary.functions.aggregates import total
from granary.operators.sets import union_all
from granary.sources.tables import FACT_KEY, read_table
from granary.warehouse import Warehouse, codes
from granary.warehouse.areas import has_aggregate_code, is_world

# Plausible range for the latest world cereal output, in tonnes. Other values suggest wrong units or double counting.
WORLD_CEREAL_OUTPUT_BOUNDS = (2.5e9, 4e9)


def check_invariants(wh: Warehouse, specs_df: DataFrame) -> DataFrame:
    """Return an ``invariant, observed, holds`` row for each of six invariants. Violations are reported, not raised."""
    has_required_null = greatest(
        *(isnull(column) for column in (*FACT_KEY, "year_label", "value"))
    )
    domain_metrics_df = (
        wh.observation.groupBy(*FACT_KEY)
        .agg(*alias_columns(copies=count("*"), incomplete=count_if(has_required_null)))
        .groupBy("domain")
        .agg(
            *alias_columns(
                repeated=count_if(col("copies") > 1), incomplete=F.sum("incomplete")
            )
        )
        .join(specs_df.selectExpr("domain", "true AS configured"), "domain", "full")
    )
    fact_metrics_df = domain_metrics_df.agg(
        *alias_columns(
            duplicate_keys=total("repeated"),
            null_required=total("incomplete"),
            unconfigured_domains=count_if(isnull("configured") & isnotnull("domain")),
            empty_domains=count_if(isnull("repeated")),
        )
    )
    area_metrics_df = wh.countries().agg(
        count_if(has_aggregate_code()).alias("aggregates_among_countries")
    )
    world_output_df = wh.facts("QCL", [codes.CEREALS], [codes.TONNES]).filter(
        is_world()
    )
    world_metrics_df = world_output_df.agg(
        max_by("value", "year").alias("world_cereal_output")
    )

    observed = col("observed")
    is_plausible = coalesce(observed.between(*WORLD_CEREAL_OUTPUT_BOUNDS), lit(False))
    return union_all(
        metrics_df.unpivot([], None, "invariant", "observed").withColumn(
            "holds", condition
        )
        for metrics_df, condition in (
            (fact_metrics_df, observed == 0),
            (area_metrics_df, observed == 0),
            (world_metrics_df, is_plausible),
        )
    )


def warehouse_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness, required values, configured domains, aggregate/country separation and value magnitudes."""
    return check_invariants(
        Warehouse.open(spark, data_dir), read_table(spark, data_dir, "domain_specs")
    )
