"""Helpers for computing findings from query results. Each report returns ``metric, subject, value`` rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from granary.functions import alias_columns
from granary.functions.aggregates import peak_period, trough_period
from granary.functions.numeric import annual_growth_pct, growth_pct, ratio
from granary.operators.latest import filter_latest_period
from granary.operators.quantiles import medians
from granary.operators.ranking import top_and_bottom_k
from granary.warehouse.areas import is_continent


@dataclass(frozen=True)
class Subject:
    """The entity a finding describes: SQL expressions for its ``label`` and a ``key`` to disambiguate equal labels."""

    label: str
    key: str = "0"

    @property
    def columns(self) -> list[Column]:
        return [
            F.expr(f"{self.label} AS subject"),
            F.expr(f"{self.key} AS subject_key"),
        ]


OVERALL = Subject("'all'")
WORLD = Subject("'World'")
REGION = Subject("region", "area_code")
CONTINENT = Subject("region")
ITEM = Subject("item", "item_code")
# Country names are not unique, so the label includes the area code.
COUNTRY = Subject("format_string('%s [%d]', area, area_code)", "area_code")

LATEST_STATS = ("latest", "latest_year")
ENDPOINT_STATS = ("first", "first_year", *LATEST_STATS)
PEAK_STATS = ("peak", "peak_year")
LOW_STATS = ("low", "low_year")


def _first_value() -> Column:
    return min_by("value", "year")


def _latest_value() -> Column:
    return max_by("value", "year")


_SERIES_STATISTICS = {
    "first": _first_value,
    "first_year": lambda: F.min("year"),
    "latest": _latest_value,
    "latest_year": lambda: F.max("year"),
    "change": lambda: _latest_value() - _first_value(),
    "multiple": lambda: ratio(_latest_value(), _first_value()),
    "growth_pct": lambda: growth_pct(_first_value(), _latest_value()),
    "annual_growth_pct": lambda: annual_growth_pct(
        _first_value(), _latest_value(), F.max("year") - F.min("year")
    ),
    "peak": lambda: F.max("value"),
    "peak_year": lambda: peak_period("value"),
    "low": lambda: F.min("value"),
    "low_year": lambda: trough_period("value"),
}


def _unpivot_measures(
    rows: DataFrame, subject: Subject, measures: Sequence[str], *id_cols: str
) -> DataFrame:
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return rows.select(
        *subject.columns,
        *id_cols,
        F.expr(f"stack({len(measures)}, {stack_args}) AS (measure, value)"),
    )


def report_values(rows: DataFrame, subject: Subject, *measures: str) -> DataFrame:
    """Unpivot the given measure columns into findings without aggregating."""
    return _unpivot_measures(rows, subject, measures).selectExpr(
        "measure AS metric", "subject", "value"
    )


def report_aggregates(
    rows: DataFrame, subject: Subject, **aggregates: str | Column
) -> DataFrame:
    """Report named aggregates per subject, each given as a SQL string or a Column."""
    agg_cols = {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in aggregates.items()
    }
    return report_values(
        rows.groupBy(subject.columns[0]).agg(*alias_columns(**agg_cols)),
        Subject("subject"),
        *aggregates,
    )


def report_series_stats(
    rows: DataFrame, subject: Subject, measures: Sequence[str], *statistics: str
) -> DataFrame:
    """Report statistics of each subject's annual time series as ``<measure>_<statistic>``, ignoring missing values."""
    long_df = _unpivot_measures(rows, subject, measures, "year").dropna(
        subset=["value"]
    )
    grouped = long_df.groupBy("subject", "subject_key", col("measure").alias("series"))
    stats_df = grouped.agg(
        *(_SERIES_STATISTICS[name]().alias(name) for name in statistics)
    )
    long_stats_df = _unpivot_measures(
        stats_df, Subject("subject"), statistics, "series"
    )
    return long_stats_df.selectExpr(
        "concat_ws('_', series, measure) AS metric", "subject", "value"
    )


def report_extremes(
    rows: DataFrame, subject: Subject, measure: str, highest: int = 0, lowest: int = 0
) -> DataFrame:
    """Report the top and bottom subjects as ``<measure>_highest_<rank>`` and ``<measure>_lowest_<rank>``."""
    long_df = _unpivot_measures(rows, subject, [measure])
    ranked_df = top_and_bottom_k(
        long_df,
        ["measure"],
        "value",
        "subject_key",
        max(highest, lowest),
        ("highest", "lowest"),
    )
    extremes_df = ranked_df.filter(f"rank <= if(side = 'highest', {highest}, {lowest})")
    return extremes_df.selectExpr(
        "concat_ws('_', measure, side, rank) AS metric", "subject", "value"
    )


def report_continent_ranking(rows: DataFrame, measure: str) -> DataFrame:
    """Rank the five continents by a measure in the latest year of a regional query result."""
    return report_extremes(
        filter_latest_period(rows).filter(is_continent()), REGION, measure, highest=5
    )


def report_medians(rows: DataFrame, measure: str, *subjects: Subject) -> DataFrame:
    """Report the exact median of a measure for each subject grouping as ``<measure>_median``."""
    subject_col = F.expr(
        f"explode(array({', '.join(subject.label for subject in subjects)})) AS subject"
    )
    medians_df = medians(
        rows.select(subject_col, measure), ["subject"], measure, "value"
    )
    return medians_df.selectExpr(f"'{measure}_median' AS metric", "subject", "value")
