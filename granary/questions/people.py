"""Queries on population and producer prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from granary.functions import alias_columns
from granary.functions.numeric import growth_pct, to_millions
from granary.operators.quantiles import quantiles
from granary.operators.reshape import compare_periods
from granary.questions.frames import select_country_rows, select_region_rows
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.warehouse.views import get_usd_prices
from granary.workspace import materialize

PRICED_STAPLES = (
    *codes.STAPLE_CEREALS,
    codes.POTATOES,
    codes.SOYA_BEANS,
    codes.COW_MILK,
    codes.HEN_EGGS,
)


@warehouse_query
def cereal_per_head(wh: Warehouse) -> DataFrame:
    """Return cereal production per capita by region and year."""
    required_measures = ["any_cereal", "any_population"]
    measures = wh.measures(
        "cereal_kg_per_cap",
        "cereal_production_mt",
        "population_m",
        required=required_measures,
    )
    column_renames = {
        "cereal_kg_per_cap": "kg_per_capita",
        "cereal_production_mt": "production_mt",
    }
    return select_region_rows(
        wh, measures.drop(*required_measures).withColumnsRenamed(column_renames)
    )


@warehouse_query
def urbanisation_and_land(wh: Warehouse) -> DataFrame:
    """Return the urban population share and hectares of farmland per capita by region and year."""
    measures = wh.measures(
        "urban_share_pct", "agri_ha_per_cap", required=["urban_population"]
    )
    return select_region_rows(
        wh,
        measures.drop("urban_population").withColumnRenamed(
            "agri_ha_per_cap", "agri_ha_per_capita"
        ),
    )


@warehouse_query
def staple_price_bands(wh: Warehouse, min_prices: int = 15) -> DataFrame:
    """Return the exact median and quartiles of wheat, rice and maize prices across all areas, by year."""
    prices = get_usd_prices(wh, *codes.STAPLE_CEREALS).filter("usd_per_tonne > 0")
    quartiles = quantiles(
        prices,
        ["item_code", "item", "year"],
        "usd_per_tonne",
        {"median": 0.5, "q1": 0.25, "q3": 0.75},
    )
    return quartiles.filter(col("n") >= min_prices).select(
        "item_code", "item", "year", "median", "q1", "q3", "n"
    )


@warehouse_query
def price_dispersion(wh: Warehouse) -> DataFrame:
    """Return prices of seven staples in each item's latest year, with the item's median and p90/p10 ratio."""
    prices = get_usd_prices(wh, *PRICED_STAPLES)
    # Both broadcast DataFrames have at most one row per staple.
    latest_years = prices.groupBy("item_code").agg(F.max("year").alias("year"))
    latest_prices = materialize(
        prices.join(broadcast(latest_years), ["item_code", "year"])
        .join(wh.dim_area, "area_code")
        .filter("usd_per_tonne > 0 AND region IS NOT NULL")
        .select(
            "item_code", "item", "area_code", "area", "region", "year", "usd_per_tonne"
        )
    )
    percentiles = quantiles(
        latest_prices,
        ["item_code"],
        "usd_per_tonne",
        {"p10": 0.1, "item_median": 0.5, "p90": 0.9},
    )
    item_stats = percentiles.selectExpr(
        "item_code", "item_median", "p90 / p10 AS p90_p10_ratio"
    )
    return latest_prices.join(broadcast(item_stats), "item_code")


@warehouse_query
def output_versus_population(
    wh: Warehouse,
    years: tuple[int, int] = (2010, 2024),
    min_population: float = 1e6,
    min_tonnes: float = 100_000,
) -> DataFrame:
    """Compare cereal production growth and population growth by country. Negative ``gap_pp`` means production lagged."""
    measure_cols = ["cereal_production_t", "population"]
    comparison = compare_periods(
        wh.measures(required=measure_cols), ["area_code"], measure_cols, *years
    ).filter(
        (col("population_end") >= min_population)
        & (col("cereal_production_t_start") >= min_tonnes)
    )
    growth_cols = alias_columns(
        prod_growth_pct=growth_pct(
            "cereal_production_t_start", "cereal_production_t_end"
        ),
        pop_growth_pct=growth_pct("population_start", "population_end"),
        population_m=to_millions("population_end"),
    )
    countries = select_country_rows(wh, comparison.select("area_code", *growth_cols))
    return countries.withColumn(
        "gap_pp", col("prod_growth_pct") - col("pop_growth_pct")
    )
