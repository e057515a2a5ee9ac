"""Queries on undernourishment, diets and import dependency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from granary.functions.aggregates import trough_period
from granary.operators.joins import join_group_stats
from granary.operators.latest import last_year, filter_latest_period, get_latest_rows
from granary.operators.quantiles import medians
from granary.operators.reshape import compare_periods
from granary.operators.windows import SeriesWindow
from granary.questions.frames import select_country_rows, select_region_rows
from granary.warehouse import Warehouse, warehouse_query
from granary.warehouse.measures import HEALTHY_DIET
from granary.workspace import materialize


@warehouse_query
def undernourishment(wh: Warehouse) -> DataFrame:
    """Return the prevalence of undernourishment by region and year, with the year of each region's minimum."""
    regions = select_region_rows(
        wh, wh.measures("undernourished_m", required=["pou_pct"])
    )
    return regions.withColumn(
        "low_year", SeriesWindow("area_code").overall(trough_period("pou_pct"))
    )


@warehouse_query
def undernourishment_change(wh: Warehouse, since: int = 2010) -> DataFrame:
    """Compare undernourishment in ``since`` and the latest year any country reports, for countries with both years."""
    rates = select_country_rows(
        wh, wh.measures("undernourished_m", required=["pou_pct"])
    ).filter(col("year") >= since)
    key_cols = ["area_code", "area", "region"]
    comparison = compare_periods(
        rates,
        key_cols,
        ["year", "pou_pct", "undernourished_m"],
        since,
        last_year(rates),
    )
    return comparison.selectExpr(
        *key_cols,
        "year_end AS year",
        "pou_pct_end AS pou_pct",
        "undernourished_m_end AS undernourished_m",
        f"pou_pct_start AS pou_pct_{since}",
        "pou_pct_end - pou_pct_start AS change_pp",
    )


@warehouse_query
def gender_gap(wh: Warehouse) -> DataFrame:
    """Return regional rates of moderate or severe food insecurity by sex, with the gap (female minus male)."""
    rates = select_region_rows(
        wh, wh.measures(required=["fies_mod_sev_f_pct", "fies_mod_sev_m_pct"])
    )
    return rates.withColumn(
        "gap_pp", col("fies_mod_sev_f_pct") - col("fies_mod_sev_m_pct")
    )


@warehouse_query
def income_and_hunger(wh: Warehouse) -> DataFrame:
    """Return each country's latest row with both GDP per capita and an undernourishment rate."""
    measures = wh.measures("population_m", required=["gdp_cap_ppp", "pou_pct"])
    return select_country_rows(wh, get_latest_rows(measures, ["area_code"]))


@warehouse_query
def stunting_and_supply(wh: Warehouse) -> DataFrame:
    """Return each country's latest row with both energy adequacy and stunting, plus sanitation and water access."""
    measures = wh.measures(
        "sanitation_basic_pct",
        "water_basic_pct",
        required=["des_adequacy_pct", "stunting_pct"],
    )
    return select_country_rows(wh, get_latest_rows(measures, ["area_code"]))


@warehouse_query
def obesity_trends(wh: Warehouse) -> DataFrame:
    """Return adult obesity by region and year, with the increase since the region's first observation."""
    rates = select_region_rows(wh, wh.measures("obesity_pct"))
    return rates.withColumn(
        "rise_pp", col("obesity_pct") - SeriesWindow("area_code").first("obesity_pct")
    )


@warehouse_query
def import_dependency(wh: Warehouse) -> DataFrame:
    """Return each country's latest cereal import dependency (negative for net exporters) and its continent's median."""
    measures = wh.measures(
        "food_import_share_pct", "population_m", required=["cereal_import_dep_pct"]
    )
    countries = materialize(
        select_country_rows(wh, get_latest_rows(measures, ["area_code"]))
    )
    region_medians = medians(
        countries, ["region"], "cereal_import_dep_pct", "region_median_pct"
    )
    return join_group_stats(countries, region_medians, ["region"])


@warehouse_query
def diet_affordability(wh: Warehouse) -> DataFrame:
    """Return healthy diet cost and unaffordability by country for the latest year with any country-level diet data."""
    return filter_latest_period(
        select_country_rows(wh, _get_healthy_diet_measures(wh))
    ).dropna(subset=["unaffordable_pct"])


@warehouse_query
def regional_diet_affordability(wh: Warehouse) -> DataFrame:
    """Return healthy diet cost and unaffordability by region and year."""
    return select_region_rows(wh, _get_healthy_diet_measures(wh))


def _get_healthy_diet_measures(wh: Warehouse) -> DataFrame:
    return wh.measures("any_healthy_diet", *HEALTHY_DIET).drop("any_healthy_diet")
