"""Queries on temperature change and food system emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from granary.functions import alias_columns
from granary.functions.numeric import to_millions, remainder
from granary.operators.latest import last_year, filter_latest_period
from granary.operators.regression import anomaly_correlation, with_trend_anomaly
from granary.operators.windows import SeriesWindow
from granary.questions.frames import select_country_rows, select_region_rows
from granary.warehouse import Warehouse, warehouse_query
from granary.warehouse.areas import is_world

# Map output columns (gigatonnes) to their source measures (kilotonnes).
FOOD_SYSTEM_STAGES = {
    "agrifood_gt": "agrifood_kt_co2eq",
    "farm_gate_gt": "farm_gate_kt_co2eq",
    "luc_gt": "land_use_change_kt_co2eq",
    "pre_post_gt": "pre_post_kt_co2eq",
}
FARM_GATE_SOURCES = {
    "enteric_gt": "enteric_kt_co2eq",
    "manure_gt": "manure_mgmt_kt_co2eq",
    "rice_gt": "rice_kt_co2eq",
    "synthetic_fert_gt": "synthetic_fert_kt_co2eq",
}


@warehouse_query
def regional_warming(wh: Warehouse, recent_years: int = 5) -> DataFrame:
    """Return temperature change by region and year, with a five-point rolling mean and the mean over recent years."""
    temperature_df = select_region_rows(wh, wh.measures("temp_change_c"))
    area_window = SeriesWindow("area_code")
    return (
        temperature_df.withColumn(
            "recent_from", last_year(temperature_df) - recent_years + 1
        )
        .withColumn("rolling5", area_window.rolling_mean("temp_change_c"))
        .withColumn(
            "recent_mean_c", area_window.mean_since("temp_change_c", col("recent_from"))
        )
        .drop("recent_from")
    )


@warehouse_query
def agrifood_emissions(wh: Warehouse) -> DataFrame:
    """Return food system emissions by region, year and stage, with their share of all-sector emissions."""
    emissions_df = wh.measures(
        "agrifood_share_pct",
        *FOOD_SYSTEM_STAGES.values(),
        required=["agrifood_kt_co2eq"],
    )
    return select_region_rows(wh, emissions_df).select(
        "area_code",
        "region",
        "year",
        *(
            to_millions(measure).alias(name)
            for name, measure in FOOD_SYSTEM_STAGES.items()
        ),
        "agrifood_share_pct",
    )


def country_emission_rates(wh: Warehouse, min_population: float = 1e6) -> DataFrame:
    """Return per-capita emissions and income for countries above ``min_population``, in years with emissions data."""
    measures_df = wh.measures(
        "agrifood_t_per_cap",
        "farm_gate_t_per_cap",
        "population_m",
        "gdp_cap_ppp",
        required=["any_emissions"],
    )
    return select_country_rows(
        wh,
        measures_df.filter(col("population_m") > min_population / 1e6).drop(
            "any_emissions"
        ),
    )


@warehouse_query
def emissions_per_head(wh: Warehouse, min_population: float = 1e6) -> DataFrame:
    """Return per-capita food system emissions and income for the latest year any area reports those emissions."""
    return filter_latest_period(
        country_emission_rates(wh, min_population), wh.measures("agrifood_kt_co2eq")
    )


@warehouse_query
def heat_sensitivity(
    wh: Warehouse, since: int = 1990, min_area_ha: float = 200_000, min_years: int = 20
) -> DataFrame:
    """Correlate temperature change with detrended wheat yield for each producing country.

    A negative ``r`` means that yields are lower in hotter years. A quadratic trend is removed because technological
    gains coincide with warming and would otherwise mask the effect.
    """
    wheat_df = wh.measures(
        required=["wheat_area_ha", "wheat_yield_kg_ha", "temp_change_c"]
    ).filter((col("year") >= since) & (col("wheat_area_ha") >= min_area_ha))
    sensitivity_df = (
        with_trend_anomaly(wheat_df, ["area_code"], "wheat_yield_kg_ha")
        .groupBy("area_code")
        .agg(
            *alias_columns(
                r=anomaly_correlation("temp_change_c"),
                n=count("*"),
                mean_area_ha=avg("wheat_area_ha"),
            )
        )
    )
    return select_country_rows(wh, sensitivity_df.filter(col("n") >= min_years))


@warehouse_query
def farm_gate_mix(wh: Warehouse) -> DataFrame:
    """Return world farm-gate emissions by year, split into the four main sources and a remainder."""
    world_df = wh.measures(
        *FARM_GATE_SOURCES.values(), required=["farm_gate_kt_co2eq"]
    ).filter(is_world())
    emissions_gt_df = world_df.select(
        "year",
        *(
            to_millions(measure).alias(name)
            for name, measure in FARM_GATE_SOURCES.items()
        ),
        to_millions("farm_gate_kt_co2eq").alias("farm_gate_gt"),
    )
    return emissions_gt_df.withColumn(
        "other_gt", remainder("farm_gate_gt", list(FARM_GATE_SOURCES))
    )
