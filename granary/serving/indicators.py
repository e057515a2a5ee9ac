"""The 34 dashboard indicators by area and year, and their coverage statistics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from granary.functions import alias_columns
from granary.functions.numeric import clip
from granary.operators.reshape import pack_columns
from granary.operators.sets import create_literal_df, fill_missing_labels
from granary.serving.tables import get_served_areas
from granary.sources.editions import versioned_output
from granary.sources.exports import write_json
from granary.sources.tables import write_table
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.warehouse.measures import FORMULAS, resolve_base_measures
from granary.workspace import materialize

INDICATORS = (
    "cereal_production_mt",
    "cereal_yield_t_ha",
    "cereal_area_mha",
    "cereal_kg_per_cap",
    "meat_production_mt",
    "milk_production_mt",
    "population_m",
    "urban_share_pct",
    "gdp_cap_ppp",
    "pou_pct",
    "undernourished_m",
    "fies_mod_sev_pct",
    "fies_severe_pct",
    "des_adequacy_pct",
    "stunting_pct",
    "obesity_pct",
    "anemia_pct",
    "cereal_import_dep_pct",
    "water_basic_pct",
    "sanitation_basic_pct",
    "cohd_ppp_per_day",
    "unaffordable_pct",
    "n_kg_per_ha",
    "cropland_share_pct",
    "forest_share_pct",
    "pasture_share_pct",
    "irrigation_share_pct",
    "organic_share_pct",
    "agri_ha_per_cap",
    "temp_change_c",
    "agrifood_mt_co2eq",
    "agrifood_t_per_cap",
    "farm_gate_mt_co2eq",
    "agrifood_share_pct",
)

# Irrigated pasture can push the irrigated share of cropland above 100%, which would distort chart scales.
INDICATOR_CAPS = {"irrigation_share_pct": 100}

CHART_INDICATORS = (
    "cereal_production_mt",
    "cereal_yield_t_ha",
    "population_m",
    "pou_pct",
    "temp_change_c",
    "agrifood_t_per_cap",
)

_LEGEND_SCHEMA = (
    "indicator string, formula string, cap double, inputs "
    "array<struct<measure: string, domain: string, items: array<string>, elements: array<int>, scale: double>>"
)


def build_indicator_legend(spark: SparkSession) -> DataFrame:
    """Return each indicator's definition: its formula, optional cap, and the source facts of each input measure."""

    def get_inputs(indicator: str) -> list[dict]:
        return [
            {"measure": name, **asdict(measure)}
            for name, measure in resolve_base_measures([indicator]).items()
        ]

    rows = (
        (name, FORMULAS.get(name, name), INDICATOR_CAPS.get(name), get_inputs(name))
        for name in INDICATORS
    )
    return create_literal_df(spark, rows, _LEGEND_SCHEMA)


def build_indicator_panel(
    wh: Warehouse, indicators: Iterable[str] = INDICATORS
) -> DataFrame:
    """Compute the indicators for each served area and year that has a population fact."""
    panel = (
        wh.measures(*indicators, required=["any_population"])
        .drop("any_population")
        .filter(col("year").between(codes.FIRST_YEAR, codes.LAST_YEAR))
        .join(get_served_areas(wh), "area_code", "left_semi")
    )
    return panel.withColumns(
        {
            name: clip(name, high=cap)
            for name, cap in INDICATOR_CAPS.items()
            if name in panel.columns
        }
    )


def indicator_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the indicator panel as a table for dashboards, and return it."""
    with versioned_output(spark, out_dir, "indicators") as version_dir:
        return write_table(
            build_indicator_panel(Warehouse.open(spark, data_dir)),
            version_dir,
            "indicator_panel",
        )


def compute_indicator_coverage(wh: Warehouse, panel: DataFrame) -> DataFrame:
    """Return the value count, country count and year range of each indicator, excluding aggregate areas.

    Multi-stage aggregation gives exact country counts without shuffling all of an indicator's values to one task.
    """
    countries = panel.join(
        wh.dim_area.filter("is_aggregate = 0"), "area_code", "left_semi"
    )
    indicator_values = countries.unpivot(
        ["area_code", "year"], list(INDICATORS), "indicator", "value"
    ).dropna(subset=["value"])
    shared_aggs = alias_columns(
        n_values=F.sum("n_values"), first_year=F.min("first_year")
    )
    coverage = (
        indicator_values.groupBy("indicator", "area_code")
        .agg(
            *alias_columns(
                n_values=count("*"), first_year=F.min("year"), last_year=F.max("year")
            )
        )
        .groupBy("indicator", "last_year")
        .agg(*shared_aggs, count("*").alias("ending"))
        .groupBy("indicator")
        .agg(
            *shared_aggs,
            *alias_columns(
                n_countries=F.sum("ending"),
                latest_year=F.max("last_year"),
                n_countries_latest=max_by("ending", "last_year"),
            ),
        )
        .select(
            "indicator",
            "n_values",
            "n_countries",
            "first_year",
            "latest_year",
            "n_countries_latest",
        )
    )
    return fill_missing_labels(
        coverage,
        "indicator",
        INDICATORS,
        counts=["n_values", "n_countries", "n_countries_latest"],
    )


@warehouse_query
def indicator_coverage(wh: Warehouse) -> DataFrame:
    """Return the country and year coverage of each served indicator."""
    return compute_indicator_coverage(wh, build_indicator_panel(wh))


def packed_indicator_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one record per area with its chart indicators as arrays by year, and write the records as rounded JSON."""
    panel = build_indicator_panel(Warehouse.open(spark, data_dir), CHART_INDICATORS)
    packed = materialize(pack_columns(panel, ["area_code"], CHART_INDICATORS))
    with versioned_output(spark, out_dir, "series") as version_dir:
        write_json(packed, f"{version_dir}/indicator_series", decimals=3)
    return packed
