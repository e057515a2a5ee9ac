"""Small serving tables: areas, commodities, flags and global headline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from granary.functions import alias_columns
from granary.functions.numeric import to_millions, to_thousands
from granary.ingest.dimensions import build_flag_dimension
from granary.questions.production import convert_to_reporting_units
from granary.sources.tables import has_table, read_table
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.warehouse.areas import is_country, is_region, is_world
from granary.warehouse.views import country_view

# Item codes of the commodities and commodity groups available in dashboards.
SERVED_COMMODITIES = (
    "15",
    "27",
    "44",
    "56",
    "79",
    "83",
    "116",
    "125",
    "156",
    "236",
    "254",
    "486",
    "1717",
    "1720",
    "1726",
    "1735",
    "1738",
    "1765",
    "1780",
    "1783",
)


def get_served_areas(wh: Warehouse) -> DataFrame:
    """Return the countries, the continents and the world. Aggregate areas use their own name as ``region``."""
    return wh.dim_area.filter(is_country() | is_region()).selectExpr(
        "area_code",
        "area",
        "iso3",
        "if(is_aggregate = 1, area, region) AS region",
        "subregion",
        "is_aggregate",
        "is_ldc",
        "is_lldc",
        "is_sids",
    )


@warehouse_query
def area_directory(wh: Warehouse) -> DataFrame:
    """Return the selectable areas, and register the countries as the SQL view ``v_country``."""
    country_view.on(wh)
    return get_served_areas(wh)


@warehouse_query
def commodity_panel(wh: Warehouse) -> DataFrame:
    """Return production, harvested area and yield of the served commodities by served area and year."""
    return (
        wh.crops(*SERVED_COMMODITIES)
        .filter(col("year") >= codes.FIRST_YEAR)
        .join(wh.items("QCL"), "item_code", "left_semi")
        .join(get_served_areas(wh), "area_code", "left_semi")
        .select("area_code", "item_code", "year", *convert_to_reporting_units())
    )


@warehouse_query
def commodity_directory(wh: Warehouse) -> DataFrame:
    """Return the selectable commodities with their area count and year range, including those with no data."""
    coverage_aggs = alias_columns(
        n_areas=count_distinct("area_code"),
        first_year=F.min("year"),
        latest_year=F.max("year"),
    )
    coverage = commodity_panel.on(wh).groupBy("item_code").agg(*coverage_aggs)
    commodities = wh.items("QCL").filter(col("item_code").isin(*SERVED_COMMODITIES))
    return commodities.join(coverage, "item_code", "left").fillna(0, ["n_areas"])


def count_flags(observation: DataFrame, dim_flag: DataFrame) -> DataFrame:
    """Count facts by domain and origin flag. Aggregating first keeps the join with ``dim_flag`` small."""
    counts = observation.groupBy("domain", expr("coalesce(flag, '') AS flag")).agg(
        count("*").alias("n")
    )
    enriched_counts = counts.join(dim_flag, ["domain", "flag"], "left")
    return enriched_counts.selectExpr(
        "domain", "flag", "coalesce(description, 'unspecified') AS description", "n"
    )


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by domain and origin flag, with descriptions from ``dim_flag``, falling back to ``flag_legend``."""
    if has_table(spark, data_dir, "dim_flag"):
        dim_flag = read_table(spark, data_dir, "dim_flag")
    else:
        dim_flag = build_flag_dimension(
            read_table(spark, data_dir, "flag_legend"), ["line_no"]
        )
    return count_flags(read_table(spark, data_dir, "observation"), dim_flag)


@warehouse_query
def world_headlines(
    wh: Warehouse, year: int = 2024, emissions_year: int = 2023, diet_year: int = 2025
) -> DataFrame:
    """Return one row of global headline metrics, or no rows if any topic lacks data for its requested year."""
    topics = {
        "any_cereal": (year, ["cereal_production_t", "cereal_yield_kg_ha"]),
        "any_food_security": (year, ["pou_pct", "undernourished_m"]),
        "any_temperature": (year, ["temp_change_c"]),
        "any_emissions": (emissions_year, ["agrifood_kt_co2eq"]),
        "any_healthy_diet": (diet_year, ["unaffordable_pct"]),
    }
    year_by_measure = {
        name: target_year
        for topic, (target_year, names) in topics.items()
        for name in (topic, *names)
    }
    world = wh.measures(*year_by_measure).filter(
        is_world() & col("year").isin(year, emissions_year, diet_year)
    )
    metrics = world.agg(
        *(
            expr(f"max({name}) FILTER (WHERE year = {target_year:d}) AS {name}")
            for name, target_year in year_by_measure.items()
        )
    )
    return metrics.dropna(subset=list(topics)).select(
        to_millions("cereal_production_t").alias("cereal_production_mt"),
        to_thousands("cereal_yield_kg_ha").alias("cereal_yield_t_ha"),
        "pou_pct",
        "undernourished_m",
        to_millions("agrifood_kt_co2eq").alias("agrifood_gt"),
        "temp_change_c",
        "unaffordable_pct",
    )
