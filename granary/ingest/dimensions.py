"""Dimension tables for a release. Labels can vary between records, so the first one in file order is used.

The first valid record for a code is also the first for its fact key, so it is never a duplicate. Dimensions can
therefore be built directly from the valid records, without waiting for the deduplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from granary.functions.text import (
    blank_to_null,
    normalize_geography_code,
    is_blank,
    trimmed_or_empty,
)
from granary.ingest.normalize import validate_staged_rows, usable
from granary.operators.sets import first_per_key, union_all
from granary.sources.editions import versioned_output
from granary.sources.landing import read_geography
from granary.sources.tables import read_table, write_table, write_tables
from granary.warehouse.areas import has_aggregate_code
from granary.workspace import materialize

GEOGRAPHY_COLUMNS = ("iso3", "region", "subregion", "intermediate_region")
DEVELOPMENT_FLAG_COLUMNS = ("ldc", "lldc", "sids")
# Geography for reporting areas missing from the M49 table, keyed by area code.
GEOGRAPHY_OVERRIDES = {
    214: {"iso3": "TWN", "region": "Asia", "subregion": "Eastern Asia"}
}


def build_item_and_element_dimensions(
    validated: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Build ``dim_item`` and ``dim_element`` in one pass over the records. Codes are scoped to their domain."""
    item_columns = ["item_code", "item", "cpc_code"]
    element_columns = ["element_code", "element", "unit"]
    labels = usable(validated).select(
        "domain", *item_columns, *element_columns, *order_by
    )
    pairs = materialize(
        first_per_key(labels, ["domain", "item_code", "element_code"], order_by)
    )
    return (
        first_per_key(pairs, ["domain", "item_code"], order_by).select(
            "domain", *item_columns
        ),
        first_per_key(pairs, ["domain", "element_code"], order_by).select(
            "domain", *element_columns
        ),
    )


def build_flag_dimension(legend: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build ``dim_flag`` from the first description of each flag in each domain."""
    flags = legend.select(
        "domain", trimmed_or_empty("flag").alias("flag"), "description", *order_by
    )
    return first_per_key(flags, ["domain", "flag"], order_by).drop(*order_by)


def _geography_expressions() -> dict[str, Column]:
    """Return ``GEOGRAPHY_COLUMNS`` expressions for areas joined to the lookup, with overrides applied."""
    expressions = {column: blank_to_null(column) for column in GEOGRAPHY_COLUMNS}
    for area_code, overrides in GEOGRAPHY_OVERRIDES.items():
        for column, value in overrides.items():
            expressions[column] = when(col("area_code") == area_code, value).otherwise(
                expressions[column]
            )
    return expressions


def build_area_dimension(
    validated: DataFrame, order_by: Sequence[str], geography: DataFrame
) -> DataFrame:
    """Build ``dim_area`` from each area's first label in domain load order, enriched with geography.

    Areas missing from the lookup are kept with null geography. Aggregate areas also get null geography, so that
    grouping by region cannot double-count their members.
    """
    labels = usable(validated).select(
        "area_code", "m49_code", "area", "load_order", *order_by
    )
    first_labels = first_per_key(labels, ["area_code"], ["load_order", *order_by])
    areas, lookup = (
        df.withColumn("m49_code", normalize_geography_code("m49_code"))
        for df in (first_labels, geography)
    )
    deduplicated_lookup = first_per_key(lookup.drop("area"), ["m49_code"], ["line_no"])
    is_aggregate = has_aggregate_code()
    return areas.join(deduplicated_lookup, "m49_code", "left").select(
        "area_code",
        "m49_code",
        "area",
        is_aggregate.cast("int").alias("is_aggregate"),
        *(
            when(~is_aggregate, expr).alias(column)
            for column, expr in _geography_expressions().items()
        ),
        *(
            (~is_blank(flag)).cast("int").alias(f"is_{flag}")
            for flag in DEVELOPMENT_FLAG_COLUMNS
        ),
    )


def code_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the staged release's item, element and flag dimensions, and return their union as a single code list."""
    items, elements = build_item_and_element_dimensions(
        validate_staged_rows(spark, data_dir), ["row_id"]
    )
    flags = build_flag_dimension(
        read_table(spark, data_dir, "flag_legend"), ["line_no"]
    )
    with versioned_output(spark, out_dir, "dimensions") as folder:
        items, elements, flags = write_tables(
            spark, folder, dim_item=items, dim_element=elements, dim_flag=flags
        )
    code_lists = (
        items.selectExpr("'item'", "domain", "item_code", "item", "cpc_code"),
        elements.selectExpr(
            "'element'", "domain", "string(element_code)", "element", "unit"
        ),
        flags.selectExpr("'flag'", "domain", "flag", "description", "string(NULL)"),
    )
    return union_all(
        df.toDF("dimension", "domain", "code", "label", "extra") for df in code_lists
    )


def area_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    geography_csv: str | None = None,
) -> DataFrame:
    """Write and return the area dimension for the staged release."""
    areas = build_area_dimension(
        validate_staged_rows(spark, data_dir),
        ["row_id"],
        read_geography(spark, data_dir, geography_csv),
    )
    with versioned_output(spark, out_dir, "areas") as folder:
        return write_table(areas, folder, "dim_area")
