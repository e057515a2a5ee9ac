"""The country-year feature panel used to train all models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from granary.sources.editions import versioned_output
from granary.sources.tables import write_table
from granary.warehouse import Warehouse, codes

DEVELOPMENT_FLAGS = ("is_ldc", "is_lldc", "is_sids")
REGION_FLAGS = {f"region_{name.lower()}": name for name in codes.CONTINENT_NAMES}

PANEL_MEASURES = (
    "cereal_yield_t_ha",
    "cereal_production_t",
    "cereal_area_ha",
    "population",
    "urban_share",
    "n_kg_per_ha",
    "p2o5_kg_per_ha",
    "k2o_kg_per_ha",
    "cropland_kha",
    "arable_kha",
    "perm_crops_kha",
    "pastures_kha",
    "forest_kha",
    "land_area_kha",
    "irrigated_equipped_kha",
    "temp_change_c",
    "agrifood_kt_co2eq",
    "farm_gate_kt_co2eq",
    "pou_pct",
    "des_adequacy_pct",
    "des_kcal",
    "gdp_cap_ppp",
    "cereal_import_dep_pct",
    "food_import_share_pct",
    "stunting_pct",
    "obesity_pct",
    "water_basic_pct",
    "sanitation_basic_pct",
    "protein_g",
    "cereal_share_pct",
    "supply_variability_kcal",
    "fies_mod_sev_pct",
    "cohd_ppp_per_day",
    "unaffordable_pct",
    "cereal_kg_per_cap",
    "agrifood_t_per_cap",
    "irrigation_share",
    "cropland_share",
    "forest_share",
    "log_gdp_cap",
    "log_population",
)


def build_feature_panel(
    wh: Warehouse, needed: Collection[str] = PANEL_MEASURES, since: int = 1990
) -> DataFrame:
    """Build one row per country-year with cereal data, including available measures from the seven other subjects.

    Only the facts for the ``needed`` measures are read. Catalyst would prune the unused columns on its own, but would
    not filter out their source rows in the long-format table.
    """
    measures = [name for name in PANEL_MEASURES if name in needed]
    country_cols = ("area", "region", "subregion", *DEVELOPMENT_FLAGS)
    region_flag_exprs = (
        f"int(region = '{region}') AS {flag}" for flag, region in REGION_FLAGS.items()
    )
    return (
        wh.measures(*measures, required=["any_cereal"])
        .filter(col("year") >= since)
        .join(wh.countries(*country_cols), "area_code")
        .selectExpr("area_code", "year", *country_cols, *measures, *region_flag_exprs)
    )


def feature_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature panel as a table, and return it."""
    with versioned_output(spark, out_dir, "features") as folder:
        return write_table(
            build_feature_panel(Warehouse.open(spark, data_dir)),
            folder,
            "feature_panel",
        )
