"""Row-level validation rules and a query for the facts that violate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, greatest, isnull, lit, when

from granary.operators.joins import find_orphan_keys, join_group_stats
from granary.sources.tables import FACT_KEY
from granary.warehouse import Warehouse, codes, warehouse_query

# Domains in which every value is a quantity and so cannot be negative.
QUANTITY_DOMAINS = ("QCL", "RFN", "RL", "OA", "PP", "CAHD")

# The publisher's codes for measures expressed as a percentage of a population.
PREVALENCE_DOMAINS = ("FS", "CAHD")
PREVALENCE_ELEMENT = 6121
PREVALENCE_ITEMS = (
    "210041",
    "210091",
    "210091F",
    "210091M",
    "210401",
    "21025",
    "21041",
    "21042",
    "21043",
    "21047",
    "21048",
    "7005",
)

# Relative tolerance for cereal output = area x yield. Areas at or below the minimum are too coarsely rounded to test.
IDENTITY_TOLERANCE = 0.02
IDENTITY_MIN_AREA_HA = 1000


def value_rules() -> dict[str, Column]:
    """Return the conditions that flag implausible fact values, keyed by check name."""
    is_prevalence = (
        col("domain").isin(*PREVALENCE_DOMAINS)
        & (col("element_code") == PREVALENCE_ELEMENT)
        & col("item_code").isin(*PREVALENCE_ITEMS)
    )
    return {
        "negative_quantities": (col("value") < 0)
        & col("domain").isin(*QUANTITY_DOMAINS),
        "prevalence_in_0_100": ~col("value").between(0, 100) & is_prevalence,
    }


def with_known_item(wh: Warehouse, df: DataFrame) -> DataFrame:
    """Add ``known_item``, which is null when a row's domain and item have no match in the item dimension."""
    items_df = wh.dim_item.selectExpr("domain", "item_code", "true AS known_item")
    return df.join(items_df, ["domain", "item_code"], "left")


def evaluate_cereal_identity(wh: Warehouse) -> DataFrame:
    """Return the cereal rows where output = area x yield can be tested, with violations flagged as ``broken``."""
    countries_df = wh.dim_area.filter("is_aggregate = 0").select("area_code")
    testable_df = (
        wh.crops(codes.CEREALS)
        .dropna()
        .filter(col("area_harvested_ha") > IDENTITY_MIN_AREA_HA)
    )
    relative_error = expr(
        "try_divide(abs(production_t - area_harvested_ha * yield_kg_ha / 1000), production_t)"
    )
    return testable_df.join(countries_df, "area_code").withColumn(
        "broken", relative_error > IDENTITY_TOLERANCE
    )


@warehouse_query
def quality_violations(wh: Warehouse) -> DataFrame:
    """Return one row per fact and violated rule, so the data can be corrected at the source."""
    rules = {
        **value_rules(),
        "orphan_area_codes": col("unknown_area"),
        "orphan_item_codes": isnull("known_item"),
    }
    # The area dimension can be too large to broadcast, but there are few orphan area codes. Finding them first with a
    # single-column scan avoids shuffling the whole fact table.
    orphan_areas_df = find_orphan_keys(
        wh.observation, wh.dim_area, ["area_code"]
    ).withColumn("unknown_area", lit(True))
    violated_rules = array(
        *(when(condition, name) for name, condition in rules.items())
    )
    row_violations_df = (
        join_group_stats(
            with_known_item(wh, wh.observation), orphan_areas_df, ["area_code"]
        )
        .filter(greatest(*rules.values()))
        .select(explode(violated_rules).alias("check_name"), *FACT_KEY, "value")
        .dropna(subset=["check_name"])
    )
    identity_violations_df = (
        evaluate_cereal_identity(wh)
        .filter("broken")
        .selectExpr(
            "'cereal_yield_identity' AS check_name",
            "'QCL' AS domain",
            "area_code",
            "item_code",
            f"{codes.TONNES} AS element_code",
            "year",
            "production_t AS value",
        )
    )
    return row_violations_df.unionByName(identity_violations_df)
