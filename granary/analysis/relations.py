"""Regression fits, outliers and segment summaries for cross-country relationships, such as income versus hunger."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log10, when

from granary.functions import alias_columns
from granary.functions.numeric import clip, round_half_even
from granary.operators.comparisons import band_membership, summarise_bands
from granary.operators.ranking import top_and_bottom_k
from granary.operators.regression import fitted_value, line_points, linear_fit
from granary.operators.reshape import stack_labelled_rows
from granary.operators.sets import union_all, fill_missing_labels
from granary.questions.climate import emissions_per_head
from granary.questions.food_security import income_and_hunger, stunting_and_supply
from granary.questions.land import irrigation_and_yield, nitrogen_and_yield
from granary.sources.editions import versioned_output
from granary.sources.exports import write_csv
from granary.warehouse import Warehouse, warehouse_query
from granary.warehouse.star import WarehouseQuery
from granary.workspace import materialize


@dataclass(frozen=True)
class Relation:
    """A pair of query result columns to regress. ``notable`` is the SQL predicate that selects outlier candidates."""

    source: WarehouseQuery
    x: str
    y: str
    logarithmic: bool = False
    x_cap: float | None = None
    notable: str = "true"

    def point(self) -> list[Column]:
        """Return ``x`` (capped), ``y``, their regression-scale values ``line_x, line_y``, and the ``notable`` flag."""
        x = clip(self.x, high=self.x_cap)
        y = col(self.y)
        line_x, line_y = (log10(x), log10(y)) if self.logarithmic else (x, y)
        return alias_columns(
            x=x, y=y, line_x=line_x, line_y=line_y, notable=expr(self.notable)
        )


RELATIONS = {
    "income_hunger": Relation(
        income_and_hunger, "gdp_cap_ppp", "pou_pct", logarithmic=True
    ),
    "nitrogen_yield": Relation(
        nitrogen_and_yield,
        "n_kg_per_ha",
        "cereal_yield_t_ha",
        logarithmic=True,
        notable="area_harvested_ha >= 1e6",
    ),
    "income_emissions": Relation(
        emissions_per_head, "gdp_cap_ppp", "agrifood_t_per_cap", logarithmic=True
    ),
    "supply_stunting": Relation(
        stunting_and_supply, "des_adequacy_pct", "stunting_pct"
    ),
    "sanitation_stunting": Relation(
        stunting_and_supply, "sanitation_basic_pct", "stunting_pct"
    ),
    "irrigation_yield": Relation(
        irrigation_and_yield, "irrigation_share_pct", "cereal_yield_t_ha", x_cap=100
    ),
}


@dataclass(frozen=True)
class SegmentSpec:
    """Named SQL predicates that segment a query's ``usable`` rows, and the outcome to compare across segments."""

    source: WarehouseQuery
    outcome: str
    conditions: dict[str, str]
    usable: str = "true"

    def membership(self, df: DataFrame) -> DataFrame:
        """Assign usable rows to bands, producing the input for ``summarise_bands``."""
        conditions = {
            band: expr(condition) for band, condition in self.conditions.items()
        }
        return band_membership(df.filter(self.usable), conditions, self.outcome)


SEGMENT_SPECS = {
    "income": SegmentSpec(
        income_and_hunger,
        "pou_pct",
        {"income_high": "gdp_cap_ppp > 30000", "income_low": "gdp_cap_ppp < 3000"},
        usable="gdp_cap_ppp > 0 AND pou_pct > 0",
    ),
    "nitrogen": SegmentSpec(
        nitrogen_and_yield,
        "cereal_yield_t_ha",
        {
            "nitrogen_high": "n_kg_per_ha > 150",
            "nitrogen_mid": "n_kg_per_ha BETWEEN 50 AND 150",
        },
    ),
    "irrigation": SegmentSpec(
        irrigation_and_yield,
        "cereal_yield_t_ha",
        {
            "irrigation_low": "irrigation_share_pct < 5",
            "irrigation_high": "irrigation_share_pct > 40",
        },
    ),
}


def build_relation_points(df: DataFrame, *names: str) -> DataFrame:
    """Build one data point per country and named relation, with the relation name in the ``fit`` column."""
    return df.select(
        "area_code",
        "area",
        stack_labelled_rows("fit", {name: RELATIONS[name].point() for name in names}),
    )


def _load_relation_points(wh: Warehouse, names: Iterable[str]) -> DataFrame:
    by_source: dict[WarehouseQuery, list[str]] = {}
    for name in names:
        by_source.setdefault(RELATIONS[name].source, []).append(name)
    return union_all(
        build_relation_points(source.on(wh), *relation_names)
        for source, relation_names in by_source.items()
    )


def fit_relations(points_df: DataFrame) -> DataFrame:
    """Fit a linear regression per relation. For log-log fits, add the percentage change in y when x doubles."""
    is_logarithmic = col("fit").isin(
        *(name for name, relation in RELATIONS.items() if relation.logarithmic)
    )
    fits_df = linear_fit(points_df, ["fit"], "line_x", "line_y")
    return fits_df.withColumn(
        "doubling_effect_pct", when(is_logarithmic, (F.pow(2.0, "slope") - 1) * 100)
    )


def find_residual_outliers(points_df: DataFrame, k: int) -> DataFrame:
    """Return the top and bottom ``k`` ``notable`` points by residual for each relation. The fit uses all points."""
    # The fits are safe to broadcast: there is at most one row per entry in RELATIONS.
    candidates_df = points_df.filter("notable").join(
        broadcast(fit_relations(points_df)), "fit"
    )
    # Round residuals so that points on the line tie instead of being ranked by floating-point noise.
    residuals_df = candidates_df.withColumn(
        "residual", round_half_even(col("line_y") - fitted_value("line_x"), 12)
    )
    return top_and_bottom_k(
        residuals_df, ["fit"], "residual", "area_code", k, sides=("high", "low")
    )


def cross_country_fits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit all six relations and export 50 points per fitted line, on the regression scale, for plotting."""
    fits_df = materialize(
        fit_relations(_load_relation_points(Warehouse.open(spark, data_dir), RELATIONS))
    )
    with versioned_output(spark, out_dir, "fits") as output_path:
        write_csv(line_points(fits_df, ["fit"]), f"{output_path}/fitted_lines")
    summary_df = fits_df.select(
        "fit", "n", "slope", "intercept", "r", "doubling_effect_pct"
    )
    return fill_missing_labels(summary_df, "fit", RELATIONS, counts=["n"])


@warehouse_query
def fit_outliers(wh: Warehouse, k: int = 3) -> DataFrame:
    """Return the countries with the most extreme residuals in the income-hunger and nitrogen-yield regressions."""
    points_df = materialize(
        _load_relation_points(wh, ["income_hunger", "nitrogen_yield"])
    )
    return find_residual_outliers(points_df, k).select(
        "fit", "side", "rank", "area_code", "area", "x", "y", "residual"
    )


@warehouse_query
def threshold_band_summary(wh: Warehouse) -> DataFrame:
    """Summarise hunger by income band, and cereal yield by nitrogen and irrigation band."""
    membership_df = materialize(
        union_all(
            spec.membership(spec.source.on(wh)) for spec in SEGMENT_SPECS.values()
        )
    )
    band_names = [band for spec in SEGMENT_SPECS.values() for band in spec.conditions]
    return fill_missing_labels(
        summarise_bands(membership_df), "band", band_names, counts=["n"]
    )
