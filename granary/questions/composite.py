"""Cross-domain queries: the country scorecard, country groups and data provenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from granary.functions import alias_columns
from granary.functions.text import first_matching_label, recode
from granary.operators.comparisons import with_composite_score
from granary.operators.latest import get_latest_values
from granary.operators.quantiles import quantiles
from granary.operators.reshape import stack_labelled_rows
from granary.operators.sets import fill_missing_labels
from granary.operators.windows import share_of_group
from granary.warehouse import Warehouse, warehouse_query
from granary.workspace import materialize

# Direction of each scorecard indicator: 1 if higher is better, -1 if lower is better.
SCORECARD_SIGNS = {
    "pou_pct": -1,
    "stunting_pct": -1,
    "cereal_import_dep_pct": -1,
    "unaffordable_pct": -1,
    "agrifood_t_per_cap": -1,
    "obesity_pct": -1,
    "cereal_yield_t_ha": 1,
    "des_adequacy_pct": 1,
}

# Development groups and their flag columns. Groups overlap, so each country is assigned to its first match.
COUNTRY_GROUPS = {
    "Least developed": "is_ldc",
    "Small island": "is_sids",
    "Land-locked developing": "is_lldc",
}
OTHER_COUNTRIES = "Other"
GROUP_INDICATORS = (
    "pou_pct",
    "fies_mod_sev_pct",
    "stunting_pct",
    "unaffordable_pct",
    "cereal_import_dep_pct",
    "cereal_yield_t_ha",
)

# Labels for the publisher's provenance flags.
FLAG_GROUPS = {
    "A": "Official",
    "E": "Estimated",
    "I": "Imputed",
    "X": "External source",
    "F": "Forecast",
    "B": "Time-series break",
    "P": "Provisional",
}
OTHER_FLAGS = "Other / unspecified"


def _get_latest_indicators(
    wh: Warehouse, measures_df: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value of each indicator for countries with any undernourishment data."""
    latest_df = get_latest_values(measures_df, ["area_code"], indicators).dropna(
        subset=["pou_pct"]
    )
    return wh.countries("area", "region", *COUNTRY_GROUPS.values()).join(
        latest_df, "area_code"
    )


def score_countries(wh: Warehouse, min_indicators: int = 6) -> DataFrame:
    """Compute the country scorecard, including indicator z-scores and development group flags."""
    # Take the rate from the latest year with both emissions and population data, even if the rate is null that year.
    # Wrapping it in a struct prevents that year from being skipped as missing.
    has_inputs = isnotnull("agrifood_kt_co2eq") & isnotnull("any_population")
    rate_struct = when(has_inputs, struct(col("agrifood_t_per_cap").alias("rate")))
    indicators = list(SCORECARD_SIGNS)
    measures_df = wh.measures(*indicators, "agrifood_kt_co2eq", "any_population")
    latest_df = _get_latest_indicators(
        wh, measures_df.withColumn("agrifood_t_per_cap", rate_struct), indicators
    )
    unwrapped_df = latest_df.withColumn(
        "agrifood_t_per_cap", col("agrifood_t_per_cap.rate")
    )
    return with_composite_score(
        materialize(unwrapped_df), SCORECARD_SIGNS, at_least=min_indicators
    )


@warehouse_query
def country_scorecard(wh: Warehouse, min_indicators: int = 6) -> DataFrame:
    """Score each country on the latest available values of eight hunger, diet, yield and emissions indicators."""
    scored_df = score_countries(wh, min_indicators)
    return scored_df.select(
        "area_code", "area", "region", "score", "n_indicators", *SCORECARD_SIGNS
    )


@warehouse_query
def scorecard_breakdown(wh: Warehouse, min_indicators: int = 6) -> DataFrame:
    """Return one row per country and contributing indicator, with its value and sign-adjusted z-score."""
    indicator_cols = {
        name: alias_columns(value=col(name), z=col(f"{name}_z"))
        for name in SCORECARD_SIGNS
    }
    scored_df = score_countries(wh, min_indicators)
    return scored_df.select(
        "area_code", "area", "score", stack_labelled_rows("indicator", indicator_cols)
    ).dropna(subset=["z"])


@warehouse_query
def data_provenance(wh: Warehouse) -> DataFrame:
    """Return the count and share of each domain's facts by provenance (official, estimated, imputed, etc.)."""
    return (
        wh.observation.groupBy(
            "domain", recode("flag", FLAG_GROUPS, OTHER_FLAGS).alias("flag_group")
        )
        .agg(count("*").alias("n"))
        .withColumn("share", share_of_group("n", "domain"))
    )


@warehouse_query
def country_groups(wh: Warehouse) -> DataFrame:
    """Return medians of the latest indicators for least developed, small island, land-locked and other countries."""
    group_label = first_matching_label(
        {name: col(flag) == 1 for name, flag in COUNTRY_GROUPS.items()}, OTHER_COUNTRIES
    )
    latest_df = _get_latest_indicators(
        wh, wh.measures(*GROUP_INDICATORS), GROUP_INDICATORS
    ).withColumn("grp", group_label)
    long_df = latest_df.unpivot("grp", list(GROUP_INDICATORS), "indicator", "value")
    medians_df = quantiles(long_df, ["grp", "indicator"], "value", {"median": 0.5})
    # Every country here has an undernourishment rate, so the largest count is the size of the group.
    groups_df = medians_df.groupBy("grp").agg(
        F.max("n").alias("n"),
        *(
            F.max(when(col("indicator") == name, col("median"))).alias(name)
            for name in GROUP_INDICATORS
        ),
    )
    return fill_missing_labels(
        groups_df, "grp", [*COUNTRY_GROUPS, OTHER_COUNTRIES], counts=["n"]
    )
