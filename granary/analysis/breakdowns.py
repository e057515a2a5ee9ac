"""Metrics from the standard questions, extended from selected cases to every area, crop and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from granary.functions import alias_columns
from granary.functions.aggregates import first_crossover, weighted_mean
from granary.functions.numeric import percent, remainder, row_sum, to_thousands
from granary.operators.quantiles import medians
from granary.operators.ranking import top_and_bottom_k
from granary.questions.climate import country_emission_rates
from granary.questions.production import GROWTH_COLUMNS, decompose_output_growth
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.workspace import materialize

LAND_USES = {
    "cropland": "cropland_kha",
    "pasture": "pastures_kha",
    "forest": "forest_kha",
}


@warehouse_query
def crop_yield_extremes(wh: Warehouse, k: int = 3) -> DataFrame:
    """Return the top and bottom ``k`` countries by yield for each crop and year."""
    yields_df = wh.facts("QCL", elements=[codes.KG_PER_HECTARE]).join(
        wh.countries(), "area_code", "left_semi"
    )
    ranked_df = top_and_bottom_k(
        yields_df, ["item_code", "year"], "value", "area_code", k
    ).join(wh.countries("area"), "area_code")
    return ranked_df.select(
        "item_code",
        "year",
        "side",
        "rank",
        "area_code",
        "area",
        to_thousands("value").alias("yield_t_ha"),
    )


@warehouse_query
def crop_growth_sources(
    wh: Warehouse, years: tuple[int, int] = (2000, 2024)
) -> DataFrame:
    """Decompose output growth into area and yield effects for each country and crop."""
    effects_df = decompose_output_growth(wh.crops(), *years).join(
        wh.countries(), "area_code"
    )
    return effects_df.select("area_code", "item_code", *GROWTH_COLUMNS)


@warehouse_query
def poultry_crossover(wh: Warehouse) -> DataFrame:
    """Return the first year each area produced more poultry than pig meat, among years that report both."""
    production_df = wh.measures(required=["poultry_meat_t", "pig_meat_t"])
    return production_df.groupBy("area_code").agg(
        count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        first_crossover("poultry_meat_t", "pig_meat_t").alias("crossover_year"),
    )


@warehouse_query
def weighted_regional_emissions(wh: Warehouse) -> DataFrame:
    """Return per-capita food system emissions by region and year: population-weighted mean and country median."""
    keys = ["region", "year"]
    rates_df = materialize(
        country_emission_rates(wh).select(*keys, "population_m", "agrifood_t_per_cap")
    )
    weighted_df = rates_df.groupBy(*keys).agg(
        *alias_columns(
            n=count("*"),
            population_m=F.sum("population_m"),
            weighted_t_per_cap=weighted_mean("agrifood_t_per_cap", "population_m"),
        )
    )
    return weighted_df.join(
        medians(rates_df, keys, "agrifood_t_per_cap", "median_t_per_cap"), keys, "left"
    )


@warehouse_query
def land_use_shares(wh: Warehouse) -> DataFrame:
    """Unpivot land use into cropland, pasture, forest and other rows per area and year, with percentage shares."""
    land_use_columns = {
        **{land_use: col(measure) for land_use, measure in LAND_USES.items()},
        "other": remainder("land_area_kha", list(LAND_USES.values())),
    }
    # Compute the total before unpivoting to avoid a second shuffle for a window function.
    return (
        wh.measures("any_land", "land_area_kha", *LAND_USES.values())
        .withColumns(land_use_columns)
        .withColumn(
            "known_kha",
            row_sum(coalesce(land_use, lit(0.0)) for land_use in land_use_columns),
        )
        .unpivot(
            ["area_code", "year", "known_kha"],
            list(land_use_columns),
            "land_use",
            "kha",
        )
        .select(
            "area_code",
            "year",
            "land_use",
            "kha",
            percent("kha", "known_kha").alias("share_pct"),
        )
    )
