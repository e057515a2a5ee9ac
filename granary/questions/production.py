"""Queries on crop and livestock production by area and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, max_by, rank, when

from granary.functions import alias_columns
from granary.functions.numeric import growth_pct, to_millions, percent, to_thousands
from granary.functions.text import parse_integer
from granary.operators.comparisons import with_frontier_gap, decompose_log_growth
from granary.operators.latest import last_year
from granary.operators.ranking import top_k
from granary.operators.regression import detrended_cv
from granary.operators.reshape import compare_periods, complete_period_mean
from granary.operators.windows import SeriesWindow, share_of_group
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.warehouse.areas import is_continent, is_world
from granary.warehouse.measures import CROP
from granary.workspace import materialize

MEATS = (
    codes.BOVINE_MEAT,
    codes.POULTRY_MEAT,
    codes.PIG_MEAT,
    codes.SHEEP_AND_GOAT_MEAT,
)
LIVESTOCK_ITEMS = (codes.CATTLE, codes.PIGS, codes.SHEEP, codes.GOATS, codes.CHICKENS)
GROWTH_COLUMNS = (
    "growth_pct",
    "area_share",
    "yield_share",
    "area_contrib_pct",
    "yield_contrib_pct",
)


def convert_to_reporting_units() -> list[Column]:
    """Return the crop measure columns converted to megatonnes, million hectares and tonnes per hectare."""
    return alias_columns(
        production_mt=to_millions("production_t"),
        area_mha=to_millions("area_harvested_ha"),
        yield_t_ha=to_thousands("yield_kg_ha"),
    )


def decompose_output_growth(
    crops: DataFrame, start_year: int, end_year: int | Column
) -> DataFrame:
    """Decompose production growth between two years into ``GROWTH_COLUMNS`` for each area and item.

    Uses the published yield rather than production divided by area, so the two shares only approximately sum to 100.
    """
    comparison = compare_periods(
        crops, ["area_code", "item_code"], list(CROP), start_year, end_year
    )
    return decompose_log_growth(
        comparison,
        "production_t",
        {"area": "area_harvested_ha", "yield": "yield_kg_ha"},
    )


@warehouse_query
def world_cereals(wh: Warehouse, base_year: int = codes.FIRST_YEAR) -> DataFrame:
    """Return world cereal production, harvested area and yield by year, with indices relative to ``base_year``."""
    world = (
        wh.crops(codes.CEREALS)
        .filter(is_world())
        .select("area_code", "year", *convert_to_reporting_units())
    )
    series_window = SeriesWindow("area_code")
    index_cols = alias_columns(
        production_index=series_window.rebased("production_mt", base_year),
        area_index=series_window.rebased("area_mha", base_year),
        yield_index=series_window.rebased("yield_t_ha", base_year),
    )
    return world.select("*", *index_cols).drop("area_code")


@warehouse_query
def top_cereal_producers(wh: Warehouse, k: int = 15) -> DataFrame:
    """Return the top ``k`` cereal producers and their share of the stored world total, for that total's latest year."""
    cereals = wh.crops(codes.CEREALS)
    world_total = cereals.filter(is_world()).agg(
        *alias_columns(year=F.max("year"), world_t=max_by("production_t", "year"))
    )
    producers = cereals.join(broadcast(world_total), "year").join(
        wh.countries("area", "region"), "area_code"
    )
    return top_k(producers, "production_t", "area_code", k).select(
        "rank",
        "area_code",
        "area",
        "region",
        "year",
        *alias_columns(
            production_mt=to_millions("production_t"),
            share_pct=percent("production_t", "world_t"),
        ),
    )


@warehouse_query
def staple_yields(wh: Warehouse) -> DataFrame:
    """Return wheat, rice and maize yields of the five continents, ranked per item and year and indexed to 1961."""
    yields = (
        wh.crops(*codes.STAPLE_CEREALS)
        .filter(is_continent())
        .join(wh.regions(), "area_code")
        .join(wh.items("QCL"), "item_code")
        .select(
            "area_code",
            "region",
            "item_code",
            "item",
            "year",
            to_thousands("yield_kg_ha").alias("yield_t_ha"),
        )
    )
    rank_window = Window.partitionBy("item_code", "year").orderBy(
        col("yield_t_ha").desc_nulls_last()
    )
    return yields.withColumns(
        {
            "multiple_since_1961": SeriesWindow("area_code", "item_code").rebased(
                "yield_t_ha", codes.FIRST_YEAR, scale=1
            ),
            "rank": when(isnotnull("yield_t_ha"), rank().over(rank_window)),
        }
    )


def summarise_maize_producers(
    wh: Warehouse, years: tuple[int, int] = (2022, 2024), min_area_ha: float = 100_000
) -> DataFrame:
    """Return mean maize yield, area and production for countries that report every year and meet ``min_area_ha``."""
    means = complete_period_mean(
        wh.crops(codes.MAIZE), ["area_code", "item_code"], list(CROP), *years
    )
    return (
        means.filter(col("area_harvested_ha") >= min_area_ha)
        .join(wh.countries("area", "region", "subregion"), "area_code")
        .withColumns(
            {
                "yield_t_ha": to_thousands("yield_kg_ha"),
                "area_ha": col("area_harvested_ha"),
            }
        )
    )


@warehouse_query
def maize_yield_gap(
    wh: Warehouse,
    years: tuple[int, int] = (2022, 2024),
    min_area_ha: float = 100_000,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` maize producers by potential production gain from reaching the top-decile yield."""
    gaps = with_frontier_gap(
        materialize(summarise_maize_producers(wh, years, min_area_ha)),
        ["item_code"],
        "yield_t_ha",
        "area_ha",
    )
    return top_k(gaps, "potential", "area_code", k).selectExpr(
        "area_code",
        "area",
        "region",
        "subregion",
        "yield_t_ha",
        "area_ha",
        "production_t",
        "frontier AS frontier_t_ha",
        "gap AS gap_t_ha",
        "gap_pct",
        "potential / 1e6 AS potential_extra_mt",
    )


@warehouse_query
def growth_sources(wh: Warehouse, since: int = 2000) -> DataFrame:
    """Decompose regional cereal growth into area and yield contributions, up to the latest year of world data."""
    cereals = wh.crops(codes.CEREALS)
    to_year = last_year(cereals.filter(is_world() & (col("year") > since)))
    contributions = decompose_output_growth(cereals, since, to_year).join(
        wh.regions(), "area_code"
    )
    return contributions.select(
        "area_code", "region", to_year.alias("to_year"), *GROWTH_COLUMNS
    )


@warehouse_query
def meat_mix(wh: Warehouse) -> DataFrame:
    """Return world production of the four main meat types, with each type's share of their annual total."""
    meat = (
        wh.facts("QCL", MEATS, [codes.TONNES])
        .filter(is_world())
        .join(wh.items("QCL"), "item_code")
    )
    return meat.select(
        "item_code",
        "item",
        "year",
        *alias_columns(
            production_mt=to_millions("value"),
            share_pct=share_of_group("value", "year"),
        ),
    )


@warehouse_query
def output_volatility(
    wh: Warehouse,
    years: tuple[int, int] = (2010, 2024),
    min_years: int = 12,
    min_tonnes: float = 1e6,
) -> DataFrame:
    """Return the detrended coefficient of variation of cereal production, in percent, for each major producer."""
    production = wh.facts("QCL", [codes.CEREALS], [codes.TONNES]).filter(
        col("year").between(*years)
    )
    return (
        detrended_cv(production, ["area_code"], "value")
        .filter((col("n") >= min_years) & (col("mean") >= min_tonnes))
        .join(wh.countries("area", "region"), "area_code")
        .select(
            "area_code",
            "area",
            "region",
            "n",
            to_millions("mean").alias("mean_mt"),
            "detrended_cv_pct",
        )
    )


def select_major_commodities(wh: Warehouse, min_mt: float = 20) -> DataFrame:
    """Return 2000 and 2024 world production for commodities with at least ``min_mt`` in 2024, excluding item groups."""
    is_individual_item = (parse_integer("item_code") < codes.FIRST_GROUP_CODE) & ~col(
        "item_code"
    ).contains(" ")
    production = (
        wh.facts("QCL", elements=[codes.TONNES])
        .filter(is_world() & is_individual_item)
        .withColumn("mt", to_millions("value"))
    )
    return (
        compare_periods(production, ["item_code"], ["mt"], 2000, 2024)
        .filter(col("mt_end") >= min_mt)
        .join(wh.items("QCL"), "item_code")
        .selectExpr("item_code", "item", "mt_start AS mt_2000", "mt_end AS mt_2024")
        .withColumns(
            {
                "growth_pct": growth_pct("mt_2000", "mt_2024"),
                "added_mt": expr("mt_2024 - mt_2000"),
            }
        )
    )


@warehouse_query
def commodity_growth(wh: Warehouse, min_mt: float = 20, k: int = 20) -> DataFrame:
    """Return the top ``k`` major commodities by world production growth rate from 2000 to 2024."""
    return top_k(
        select_major_commodities(wh, min_mt), "growth_pct", "item_code", k
    ).drop("rank")


@warehouse_query
def livestock_herds(wh: Warehouse) -> DataFrame:
    """Return world stocks of five livestock species in million head, also indexed to the first year any has data."""
    stocks = wh.facts("QCL", LIVESTOCK_ITEMS, [codes.HEAD, codes.THOUSAND_HEAD])
    world_stocks = stocks.filter(is_world()).join(wh.items("QCL"), "item_code")
    head_count = col("value") * when(
        col("element_code") == codes.THOUSAND_HEAD, 1000
    ).otherwise(1)
    first_year = world_stocks.agg(F.min("year")).scalar()
    normalized_stocks = world_stocks.select(
        "item_code",
        "item",
        "year",
        "element_code",
        "value",
        to_millions(head_count).alias("head_m"),
    )
    return normalized_stocks.withColumn(
        "herd_index",
        SeriesWindow("item_code", "element_code").rebased("head_m", first_year),
    )
