"""Subject views: each domain's facts as a wide table. Building a view also registers the temp view ``v_<subject>``.

An area-year gets a row if it has any fact for the subject, even when all the listed measures are null.
The views are defined in SQL so that the same definitions can be persisted in a catalog for later sessions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from granary.warehouse import Warehouse, codes, measures, warehouse_query
from granary.warehouse.areas import IS_COUNTRY
from granary.warehouse.star import TABLES

_AREA_LABELS = "area_code, area, region, subregion, is_aggregate"


def _pivot(keys: str, condition: str, columns: Mapping[str, measures.Measure]) -> str:
    agg_exprs = (
        f"max(value) FILTER (WHERE {measure.condition}){'' if measure.scale == 1 else f' * {measure.scale}'} AS {name}"
        for name, measure in columns.items()
    )
    return f"SELECT {keys}, {', '.join(agg_exprs)} FROM {{observation}} WHERE {condition} GROUP BY {keys}"


def _build_subject_sql(
    subject_key: str, columns: Mapping[str, measures.Measure]
) -> str:
    return _pivot("area_code, year", measures.SUBJECTS[subject_key].condition, columns)


# SQL template for each view. Names in braces are placeholders for warehouse tables.
VIEW_DEFINITIONS = {
    "v_country": (
        "SELECT area_code, area, iso3, region, subregion, is_ldc, is_lldc, is_sids "
        f"FROM {{dim_area}} WHERE {IS_COUNTRY}"
    ),
    "v_production": (
        f"SELECT {_AREA_LABELS}, item_code, item, year, {', '.join(measures.CROP)} "
        f"FROM ({_pivot('area_code, item_code, year', measures.build_measures_predicate(measures.CROP.values()), measures.CROP)}) "
        "JOIN (SELECT item_code, item FROM {dim_item} WHERE domain = 'QCL') USING (item_code) "
        "JOIN {dim_area} USING (area_code)"
    ),
    "v_food_security": (
        f"SELECT {_AREA_LABELS}, year, {', '.join(measures.FOOD_SECURITY)} "
        f"FROM ({_build_subject_sql('any_food_security', measures.FOOD_SECURITY)}) JOIN {{dim_area}} USING (area_code)"
    ),
    "v_population": _build_subject_sql("any_population", measures.POPULATION),
    "v_land": _build_subject_sql("any_land", measures.LAND),
    "v_fertilizer": _build_subject_sql("any_fertilizer", measures.FERTILIZER),
    "v_temperature": _build_subject_sql("any_temperature", measures.TEMPERATURE),
    "v_emissions": _build_subject_sql("any_emissions", measures.EMISSIONS),
    "v_healthy_diet": _build_subject_sql("any_healthy_diet", measures.HEALTHY_DIET),
    "v_price_usd": (
        "SELECT area_code, item_code, item, year, value AS usd_per_tonne "
        "FROM {observation} JOIN {dim_item} USING (domain, item_code) "
        f"WHERE domain = 'PP' AND element_code = {codes.USD_PER_TONNE}"
    ),
}


def _register_view(wh: Warehouse, name: str) -> DataFrame:
    query = VIEW_DEFINITIONS[name]
    view = wh.spark.sql(
        query, **{table: wh.table(table) for table in TABLES if f"{{{table}}}" in query}
    )
    view.createOrReplaceTempView(name)
    return view


@warehouse_query
def country_view(wh: Warehouse) -> DataFrame:
    """``v_country``: present-day countries with their geography and development groups."""
    return _register_view(wh, "v_country")


@warehouse_query
def production_view(wh: Warehouse) -> DataFrame:
    """``v_production``: harvested area, yield and production for every known area, commodity and year."""
    return _register_view(wh, "v_production")


@warehouse_query
def food_security_view(wh: Warehouse) -> DataFrame:
    """``v_food_security``: 24 indicators of hunger, diet and access for every known area and year."""
    return _register_view(wh, "v_food_security")


@warehouse_query
def population_view(wh: Warehouse) -> DataFrame:
    """``v_population``: total, rural and urban population in persons."""
    return _register_view(wh, "v_population")


@warehouse_query
def land_view(wh: Warehouse) -> DataFrame:
    """``v_land``: nine land use categories in thousands of hectares."""
    return _register_view(wh, "v_land")


@warehouse_query
def fertilizer_view(wh: Warehouse) -> DataFrame:
    """``v_fertilizer``: nitrogen, phosphate and potash use, in tonnes and per hectare of cropland."""
    return _register_view(wh, "v_fertilizer")


@warehouse_query
def temperature_view(wh: Warehouse) -> DataFrame:
    """``v_temperature``: annual temperature change and its standard deviation."""
    return _register_view(wh, "v_temperature")


@warehouse_query
def emissions_view(wh: Warehouse) -> DataFrame:
    """``v_emissions``: greenhouse gas emissions from nine sources in kilotonnes of CO2 equivalent."""
    return _register_view(wh, "v_emissions")


@warehouse_query
def healthy_diet_view(wh: Warehouse) -> DataFrame:
    """``v_healthy_diet``: the daily cost of a healthy diet and the share and number of people who cannot afford it."""
    return _register_view(wh, "v_healthy_diet")


def get_usd_prices(wh: Warehouse, *items: str) -> DataFrame:
    """Return annual producer prices with item labels. Defaults to all items."""
    prices_df = wh.facts("PP", items, [codes.USD_PER_TONNE]).join(
        wh.items("PP"), "item_code"
    )
    return prices_df.selectExpr(
        "area_code", "item_code", "item", "year", "value AS usd_per_tonne"
    )


@warehouse_query
def price_view(wh: Warehouse) -> DataFrame:
    """``v_price_usd``: annual producer prices in USD per tonne."""
    return _register_view(wh, "v_price_usd")


SUBJECT_VIEWS = {
    "v_country": country_view,
    "v_production": production_view,
    "v_food_security": food_security_view,
    "v_population": population_view,
    "v_land": land_view,
    "v_fertilizer": fertilizer_view,
    "v_temperature": temperature_view,
    "v_emissions": emissions_view,
    "v_healthy_diet": healthy_diet_view,
    "v_price_usd": price_view,
}


def register_views(wh: Warehouse) -> list[str]:
    """Register all subject views as temp views for ``spark.sql`` and return their names."""
    for view in SUBJECT_VIEWS.values():
        view.on(wh)
    return list(SUBJECT_VIEWS)
