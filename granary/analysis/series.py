"""Profiles of every time series in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    mode,
    stddev_samp,
    when,
)

from granary.functions import alias_columns
from granary.functions.aggregates import peak_period, trough_period, has_multiple_values
from granary.functions.numeric import annual_growth_pct, growth_pct, percent
from granary.operators.windows import SeriesWindow
from granary.warehouse import Warehouse, warehouse_query

SERIES_KEY = ("domain", "area_code", "item_code", "element_code")
LAGGED_INDICATORS = (
    "stunting_pct",
    "obesity_pct",
    "cereal_import_dep_pct",
    "gdp_cap_ppp",
)


@warehouse_query
def series_summary(wh: Warehouse) -> DataFrame:
    """Compute each series' mean, standard deviation, endpoints, growth, peak, trough and modal flag in one pass."""
    # These aggregates force a sort-based aggregation, which is fastest with the most selective key column first.
    profiles_df = wh.observation.groupBy(
        "area_code", "domain", "item_code", "element_code"
    ).agg(
        *alias_columns(
            n=count("*"),
            mean_value=avg("value"),
            sd_value=stddev_samp("value") * has_multiple_values("value").cast("int"),
            first_year=F.min("year"),
            first_value=min_by("value", "year"),
            last_year=F.max("year"),
            last_value=max_by("value", "year"),
            peak_year=peak_period("value"),
            trough_year=trough_period("value"),
            usual_flag=mode(coalesce("flag", lit("")), deterministic=True),
        )
    )
    growth_columns = alias_columns(
        growth_pct=growth_pct("first_value", "last_value"),
        cagr_pct=annual_growth_pct(
            "first_value", "last_value", col("last_year") - col("first_year")
        ),
    )
    endpoint_columns = ("first_year", "first_value", "last_year", "last_value")
    return profiles_df.select(
        *SERIES_KEY,
        "n",
        "mean_value",
        "sd_value",
        *endpoint_columns,
        *growth_columns,
        "peak_year",
        "trough_year",
        "usual_flag",
    )


@warehouse_query
def series_smoothing(wh: Warehouse) -> DataFrame:
    """Return each fact with its lagged year and value, rolling mean and base-100 index, without look-ahead."""
    window = SeriesWindow(*SERIES_KEY)
    window_columns = alias_columns(
        previous_year=window.lag("year"),
        previous_value=window.lag("value"),
        rolling5=window.rolling_mean("value"),
        index_first=percent("value", window.first("value")),
    )
    return wh.observation.select(*SERIES_KEY, "year", "value", *window_columns)


@warehouse_query
def carry_forward_indicators(wh: Warehouse) -> DataFrame:
    """Forward-fill indicators with different reporting lags for each country and reported year."""
    indicators_df = wh.measures(
        "any_food_security", "pou_pct", *LAGGED_INDICATORS
    ).join(wh.countries(), "area_code")
    window = SeriesWindow("area_code")
    return indicators_df.select(
        "area_code",
        "year",
        window.carried("pou_pct").alias("pou_pct"),
        window.carried(when(isnotnull("pou_pct"), col("year"))).alias("pou_year"),
        *(window.carried(name).alias(name) for name in LAGGED_INDICATORS),
    )
