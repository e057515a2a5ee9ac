"""Queries on fertilizer, irrigation and land use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from granary.functions.aggregates import first_present, last_present
from granary.functions.numeric import growth_pct, to_millions, ratio, to_thousands
from granary.operators.latest import last_year, filter_latest_period, get_latest_rows
from granary.operators.windows import SeriesWindow
from granary.questions.frames import select_country_rows, select_region_rows
from granary.warehouse import Warehouse, warehouse_query

# The first of these years is compared with the last one that has data.
LAND_BENCHMARK_YEARS = (1990, 2000, 2010, 2020, 2022, 2023)


def _join_cereal_yield(
    wh: Warehouse, df: DataFrame, factor_col: str, min_area_ha: float
) -> DataFrame:
    producers = df.filter(col("cereal_area_ha") >= min_area_ha)
    columns = (
        "area_code",
        "year",
        factor_col,
        "cereal_yield_t_ha",
        "cereal_area_ha AS area_harvested_ha",
    )
    return select_country_rows(wh, producers.selectExpr(*columns))


@warehouse_query
def nitrogen_by_region(wh: Warehouse) -> DataFrame:
    """Return fertilizer use per cropland hectare by region and year, with nitrogen as a multiple of its first value."""
    fertilizer_use = select_region_rows(
        wh,
        wh.measures(
            "p2o5_kg_per_ha", "k2o_kg_per_ha", "n_use_t", required=["n_kg_per_ha"]
        ),
    )
    multiple = ratio("n_kg_per_ha", SeriesWindow("area_code").first("n_kg_per_ha"))
    return fertilizer_use.withColumns(
        {"n_use_mt": to_millions("n_use_t"), "n_multiple": multiple}
    ).drop("n_use_t")


@warehouse_query
def nitrogen_and_yield(wh: Warehouse, min_area_ha: float = 50_000) -> DataFrame:
    """Return nitrogen per hectare and cereal yield by country for the latest year any area reports nitrogen."""
    measures = wh.measures("n_kg_per_ha", "cereal_yield_t_ha", "cereal_area_ha").filter(
        "n_kg_per_ha > 0"
    )
    latest = filter_latest_period(measures, wh.measures("n_kg_per_ha"))
    return _join_cereal_yield(wh, latest, "n_kg_per_ha", min_area_ha)


@warehouse_query
def land_use_change(
    wh: Warehouse, years: Sequence[int] = LAND_BENCHMARK_YEARS
) -> DataFrame:
    """Compare start and end cropland, forest and pasture by region. If only one value exists, it is used for both."""
    measures_by_prefix = {
        "crop": "cropland_kha",
        "for": "forest_kha",
        "past": "pastures_kha",
    }
    land = select_region_rows(
        wh, wh.measures("any_land", *measures_by_prefix.values())
    ).filter(col("year").isin(*years))
    endpoint_aggs = [
        agg_func(measure).alias(f"{prefix}{index}")
        for prefix, measure in measures_by_prefix.items()
        for index, agg_func in enumerate((first_present, last_present))
    ]
    changes = {
        "cropland_chg_pct": growth_pct("crop0", "crop1"),
        "forest_chg_pct": growth_pct("for0", "for1"),
        "forest_chg_mha": to_thousands(col("for1") - col("for0")),
    }
    return (
        land.withColumn("to_year", last_year(land))
        .filter((col("year") == min(years)) | (col("year") == col("to_year")))
        .groupBy("area_code", "region", "to_year")
        .agg(*endpoint_aggs)
        .withColumns(changes)
    )


@warehouse_query
def irrigation_and_yield(wh: Warehouse, min_area_ha: float = 50_000) -> DataFrame:
    """Return the irrigated share of cropland and cereal yield for each country's latest year with irrigation data."""
    required_measures = ["irrigated_equipped_kha", "arable_kha"]
    measures = wh.measures(
        "irrigation_share_pct",
        "cereal_yield_t_ha",
        "cereal_area_ha",
        required=required_measures,
    )
    latest = get_latest_rows(measures, ["area_code"]).filter("arable_kha > 0")
    return _join_cereal_yield(wh, latest, "irrigation_share_pct", min_area_ha)


@warehouse_query
def organic_farming(wh: Warehouse) -> DataFrame:
    """Return organic farmland by region and year, as a share of all farmland and as a multiple of its first value."""
    land = select_region_rows(
        wh,
        wh.measures(
            "agri_land_kha", "organic_share_pct", required=["organic_agri_kha"]
        ),
    )
    return land.withColumn(
        "organic_multiple",
        ratio("organic_agri_kha", SeriesWindow("area_code").first("organic_agri_kha")),
    )
