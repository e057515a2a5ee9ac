"""Yield and risk datasets built from the panel. Both use a time-based split, so models are tested on unseen years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from granary.functions.numeric import row_mean
from granary.models.panel import DEVELOPMENT_FLAGS, REGION_FLAGS, build_feature_panel
from granary.operators.latest import filter_latest_period, get_latest_rows
from granary.operators.windows import SeriesWindow
from granary.warehouse import Warehouse, warehouse_query

YIELD_LAGS = ("yield_lag1", "yield_lag2", "yield_lag3")
# Growing conditions lagged by one row, mapped to their source columns.
LAGGED_COVARIATES = {
    "n_lag1": "n_kg_per_ha",
    "temp_lag1": "temp_change_c",
    "irrigation_lag1": "irrigation_share",
}
YIELD_FEATURES = (
    *YIELD_LAGS,
    "yield_mean3",
    "yield_trend5",
    *LAGGED_COVARIATES,
    "log_population",
    "year",
    *REGION_FLAGS,
)

# Structural features only. Undernourishment is computed from dietary energy, so those measures would leak the label.
RISK_FEATURES = (
    "log_gdp_cap",
    "cereal_kg_per_cap",
    "cereal_import_dep_pct",
    "food_import_share_pct",
    "water_basic_pct",
    "sanitation_basic_pct",
    "urban_share",
    "irrigation_share",
    "n_kg_per_ha",
    "temp_change_c",
    "cereal_yield_t_ha",
    "agrifood_t_per_cap",
    "forest_share",
    *DEVELOPMENT_FLAGS,
    *REGION_FLAGS,
)

# The panel columns that each dataset requires.
YIELD_INPUTS = (
    "cereal_yield_t_ha",
    "cereal_area_ha",
    "log_population",
    *LAGGED_COVARIATES.values(),
)
RISK_INPUTS = ("pou_pct", *RISK_FEATURES)

# The first year of each dataset's test split.
YIELD_SPLIT_YEAR = 2019
RISK_SPLIT_YEAR = 2017


def time_split(first_test_year: int) -> Column:
    """Return the ``split`` column: ``train`` before ``first_test_year``, otherwise ``test``."""
    return when(col("year") < first_test_year, "train").otherwise("test").alias("split")


def build_yield_history(panel: DataFrame, min_area_ha: float = 20_000) -> DataFrame:
    """Return panel rows with at least ``min_area_ha`` of cereals, with yield as ``target`` plus lag and trend features.

    The area filter runs first, so a lag refers to the previous remaining row. Population is the only measure taken from
    the target year, as it is known well ahead of the harvest.
    """
    window = SeriesWindow("area_code")
    lags = {
        **{
            name: window.lag("target", offset)
            for offset, name in enumerate(YIELD_LAGS, start=1)
        },
        **{name: window.lag(source) for name, source in LAGGED_COVARIATES.items()},
        "yield_trend5": window.rolling_slope("target", lag=1),
        "next_trend5": window.rolling_slope("target"),
    }
    next_year_cols = ("next_trend5", *LAGGED_COVARIATES.values())
    return (
        panel.filter(col("cereal_area_ha") >= min_area_ha)
        .withColumnRenamed("cereal_yield_t_ha", "target")
        .withColumns(lags)
        .withColumn("yield_mean3", row_mean(YIELD_LAGS))
        .select(
            "area_code",
            "area",
            "region",
            "cereal_area_ha",
            "target",
            *next_year_cols,
            *YIELD_FEATURES,
        )
    )


def build_yield_examples(
    history: DataFrame, first_test_year: int = YIELD_SPLIT_YEAR
) -> DataFrame:
    """Keep the rows from ``build_yield_history`` that have a target and all three lags, and add ``split``."""
    return history.dropna(subset=["target", *YIELD_LAGS]).select(
        "*", time_split(first_test_year)
    )


def build_next_year_features(
    history: DataFrame, refresh_trend: bool = False
) -> DataFrame:
    """Build one-year-ahead features for the countries that reported in the latest year.

    Lags shift by one row. Population is carried forward, and so is the trend unless ``refresh_trend`` is set.
    """
    latest_df = filter_latest_period(
        get_latest_rows(history, ["area_code"]).dropna(subset=list(YIELD_LAGS[:2]))
    )
    sources = {**dict(zip(YIELD_LAGS, ("target", *YIELD_LAGS))), **LAGGED_COVARIATES}
    if refresh_trend:
        sources["yield_trend5"] = "next_trend5"
    shifted_df = latest_df.withColumns(
        {
            "year": col("year") + 1,
            **{name: col(source) for name, source in sources.items()},
        }
    )
    return shifted_df.withColumn("yield_mean3", row_mean(YIELD_LAGS)).withColumnRenamed(
        "target", "last_yield_t_ha"
    )


def build_risk_examples(
    panel: DataFrame,
    *extra_cols: str | Column,
    threshold_pct: float = 15,
    first_test_year: int = RISK_SPLIT_YEAR,
) -> DataFrame:
    """Return country-years with non-null income and undernourishment, labelled 1 where ``pou_pct >= threshold_pct``."""
    label = (col("pou_pct") >= threshold_pct).cast("int").alias("label")
    valid_df = panel.dropna(subset=["pou_pct", "log_gdp_cap"])
    features = [name for name in RISK_FEATURES if name in panel.columns]
    return valid_df.select(
        "area_code", "year", time_split(first_test_year), label, *features, *extra_cols
    )


@warehouse_query
def yield_forecast_features(wh: Warehouse) -> DataFrame:
    """Return the dataset for forecasting a country's cereal yield one step ahead."""
    examples = build_yield_examples(
        build_yield_history(build_feature_panel(wh, YIELD_INPUTS))
    )
    return examples.select(
        "area_code",
        "year",
        "split",
        "target",
        *(name for name in YIELD_FEATURES if name != "year"),
    )


@warehouse_query
def risk_features(wh: Warehouse) -> DataFrame:
    """Return the dataset for classifying high undernourishment from structural features only."""
    return build_risk_examples(build_feature_panel(wh, RISK_INPUTS))
