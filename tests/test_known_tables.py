"""Test views, serving tables and summaries on small inputs against hand-computed results."""

from __future__ import annotations

import math

import pytest

from granary.analysis.correlations import indicator_correlations
from granary.analysis.relations import fit_outliers, threshold_band_summary
from granary.ingest.dimensions import code_dimensions
from granary.questions.composite import scorecard_breakdown
from granary.questions.food_security import regional_diet_affordability
from granary.serving.tables import commodity_directory, world_headlines
from granary.warehouse.inventory import warehouse_inventory
from granary.warehouse.views import SUBJECT_VIEWS, country_view
from tests.comparison import assert_same_rows
from tests.inputs import (
    area,
    make_fact,
    make_item,
    make_domain_spec,
    make_staged_row,
    write_tables,
)

ALAND = {"area": "Aland", "region": "Asia"}
WHEAT = {"item_code": "15"}
INCOME = "FS/22013/6126"
HUNGER = "FS/210041/6121"
NITROGEN = "RFN/3102/5159"
CEREAL_YIELD = "QCL/1717/5412"
CEREAL_AREA = "QCL/1717/5312"
# View name -> (input facts for one area and year, expected values of the single output row).
VIEW_CASES = {
    "v_production": (
        {"QCL/15/5510": 6, "QCL/15/5312": 2, "QCL/15/5111": 9, "QCL/99/5510": 9},
        {
            **ALAND,
            "is_aggregate": 0,
            **WHEAT,
            "item": "QCL item 15",
            "production_t": 6,
            "area_harvested_ha": 2,
        },
    ),
    "v_food_security": (
        {"FS/210041/6121": 3, "FS/210041/6132": 4, "FS/210091F/6121": 5},
        {**ALAND, "is_aggregate": 0, "pou_pct": 4, "fies_mod_sev_f_pct": 5},
    ),
    "v_population": (
        {"OA/3010/511": 2.5, "OA/3010/561": 1},
        {"population": 2500, "urban_population": 1000},
    ),
    "v_land": ({"RL/6646/5110": 7, "RL/6601/7208": 9}, {"forest_kha": 7}),
    "v_fertilizer": (
        {"RFN/3102/5159": 8, "RFN/3104/5157": 3},
        {"n_kg_per_ha": 8, "k2o_use_t": 3},
    ),
    "v_temperature": (
        {"ET/7020/7271": -0.5, "ET/7001/6078": 9},
        {"temp_change_c": -0.5},
    ),
    "v_emissions": ({"GT/1234/723113": 9, "GT/6518/7225": 9}, {}),
    "v_healthy_diet": (
        {"CAHD/70040/6226": 3, "CAHD/70043/6226": 4, "CAHD/7005/6132": 9},
        {"cohd_ppp_per_day": 4},
    ),
    "v_price_usd": (
        {"PP/15/5532": 200, "PP/15/5530": 9},
        {**WHEAT, "item": "PP item 15", "usd_per_tonne": 200},
    ),
}


def warehouse(data_dir, facts, items=()):
    countries = [area(code, "Aland", "Asia") for code in range(1, 5)]
    areas = [*countries, area(5000, "World", is_aggregate=1), area(9, "Former state")]
    return write_tables(data_dir, observation=facts, dim_area=areas, dim_item=items)


def make_facts(series, values_by_area, year=2020):
    return [
        make_fact(name, code, year, value)
        for code, values in values_by_area.items()
        for name, value in zip(series, values)
    ]


@pytest.mark.parametrize("name", VIEW_CASES)
def test_view_pivots_only_its_own_facts(spark, tmp_path, name):
    facts = [
        make_fact(series, 2, 2020, value)
        for view_facts, _ in VIEW_CASES.values()
        for series, value in view_facts.items()
    ]
    (row,) = SUBJECT_VIEWS[name](
        spark,
        warehouse(tmp_path, facts, [make_item("QCL", "15"), make_item("PP", "15")]),
    ).collect()
    non_null_values = {
        column: value for column, value in row.asDict().items() if value is not None
    }
    assert non_null_values == {"area_code": 2, "year": 2020, **VIEW_CASES[name][1]}


def test_correlations_exclude_aggregates_and_log_transform_only_positive_pairs(
    spark, tmp_path
):
    values_by_area = {1: (1, 0), 2: (2, 4), 3: (3, 9), 4: (4, 16), 5000: (9, 1)}
    facts = [
        make_fact("OA/3010/511", code, 2020, 1000 * population_m)
        for code, (population_m, _) in values_by_area.items()
    ]
    facts += [
        make_fact("FS/210041/6121", code, 2020, pou_pct)
        for code, (_, pou_pct) in values_by_area.items()
    ]
    expected = [
        (2020, "population_m", "pou_pct", 4, 26.5 / math.sqrt(5 * 142.75), 3, 1.0)
    ]
    assert_same_rows(
        indicator_correlations(spark, warehouse(tmp_path, facts)).collect(), expected
    )


def test_commodity_directory_counts_served_areas_and_keeps_commodities_without_data(
    spark, tmp_path
):
    facts = [
        make_fact("QCL/15/5510", code, year, 1)
        for code, year in ((1, 1990), (1, 2000), (5000, 2010), (9, 2020))
    ]
    items = [make_item("QCL", code) for code in ("15", "56", "7")]
    directory_df = commodity_directory(spark, warehouse(tmp_path, facts, items))
    assert_same_rows(
        directory_df.collect(),
        [("15", "QCL item 15", 2, 1990, 2010), ("56", "QCL item 56", 0, None, None)],
    )


def test_each_headline_metric_uses_its_own_reference_year(spark, tmp_path):
    latest = {
        "QCL/1717/5510": (2024, 3e9),
        "FS/210041/6121": (2024, 8),
        "ET/7020/7271": (2024, 2),
    }
    latest |= {"GT/6518/723113": (2023, 16e6), "CAHD/7005/6121": (2025, 31)}
    facts = [
        make_fact(name, 5000, year - lag, value + lag)
        for name, (year, value) in latest.items()
        for lag in (0, 1)
    ]
    assert world_headlines(spark, warehouse(tmp_path, facts)).collect() == [
        (3000, None, 8, None, 16, 2, 31)
    ]


def test_code_label_comes_from_first_valid_record(spark, tmp_path):
    first_valid = make_staged_row(2, item="Wheat", element="Output", unit="t")
    rows = [
        make_staged_row(1, item="Dropped", value=""),
        first_valid,
        make_staged_row(3, item="Late"),
    ]
    legend = [
        {"line_no": n, "domain": "QCL", "flag": "A" + " " * n, "description": str(n)}
        for n in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        staged_rows=rows,
        domain_specs=[make_domain_spec("QCL")],
        flag_legend=legend,
    )
    assert_same_rows(
        code_dimensions(spark, data_dir).drop("domain").collect(),
        [
            ("item", "15", "Wheat", None),
            ("element", "5510", "Output", "t"),
            ("flag", "A", "0", None),
        ],
    )


def test_outliers_are_ranked_by_residual_and_small_producers_only_affect_the_fit(
    spark, tmp_path
):
    # With only two distinct x values, each fitted line passes through the mean of log(y) at both.
    values_by_area = {
        1: (1e3, 100, 10, 1e4, 1e6),
        2: (1e3, 1, 10, 1e3, 1e6),
        3: (1e4, 10, 100, 1e4, 1e6),
        4: (1e4, 1, 100, 1e3, 9e5),
        5000: (1e5, 90, 500, 1e2, 1e8),
    }
    facts = make_facts(
        (INCOME, HUNGER, NITROGEN, CEREAL_YIELD, CEREAL_AREA), values_by_area
    )
    facts += make_facts((INCOME, HUNGER), {1: (1e5, 3)}, year=2019)
    outliers_by_tail = {
        ("income_hunger", "high"): [
            (1, 1e3, 100.0, 1.0),
            (3, 1e4, 10.0, 0.5),
            (4, 1e4, 1.0, -0.5),
        ],
        ("income_hunger", "low"): [
            (2, 1e3, 1.0, -1.0),
            (4, 1e4, 1.0, -0.5),
            (3, 1e4, 10.0, 0.5),
        ],
        ("nitrogen_yield", "high"): [
            (1, 10.0, 10.0, 0.5),
            (3, 100.0, 10.0, 0.5),
            (2, 10.0, 1.0, -0.5),
        ],
        ("nitrogen_yield", "low"): [
            (2, 10.0, 1.0, -0.5),
            (1, 10.0, 10.0, 0.5),
            (3, 100.0, 10.0, 0.5),
        ],
    }
    expected = [
        (*tail, rank, *point)
        for tail, points in outliers_by_tail.items()
        for rank, point in enumerate(points, start=1)
    ]
    assert_same_rows(
        fit_outliers(spark, warehouse(tmp_path, facts)).drop("area").collect(), expected
    )


def test_only_middle_nitrogen_band_has_inclusive_bounds_and_empty_bands_are_listed(
    spark, tmp_path
):
    values_by_area = {
        1: (1000, 30, 50, 2000, 1e6, 4, 100),
        2: (2000, 10, 150, 4000, 1e6, 5, 100),
        3: (30000, 2, 151, 9000, 1e6, 40, 100),
        4: (40000, 0, 100, 12000, 1e6, 41, 100),
    }
    facts = make_facts(
        (
            INCOME,
            HUNGER,
            NITROGEN,
            CEREAL_YIELD,
            CEREAL_AREA,
            "RL/6690/5110",
            "RL/6621/5110",
        ),
        values_by_area,
    )
    expected = [
        ("income_high", 0, 0.0, None, None, None),
        ("income_low", 2, 2 / 3, 20.0, 20.0, 30.0),
        ("nitrogen_high", 1, 0.25, 9.0, 9.0, 9.0),
        ("nitrogen_mid", 3, 0.75, 6.0, 4.0, 12.0),
        ("irrigation_low", 1, 0.25, 2.0, 2.0, 2.0),
        ("irrigation_high", 1, 0.25, 12.0, 12.0, 12.0),
    ]
    assert_same_rows(
        threshold_band_summary(spark, warehouse(tmp_path, facts)).collect(), expected
    )


def test_country_view_excludes_aggregates_and_former_states(spark, tmp_path):
    assert sorted(
        row.area_code for row in country_view(spark, warehouse(tmp_path, [])).collect()
    ) == [1, 2, 3, 4]


def test_inventory_counts_distinct_areas_and_items_and_sums_absolute_values(
    spark, tmp_path
):
    facts = make_facts(
        ("QCL/15/5510", "QCL/56/5510", HUNGER), {1: (1, -2, 7), 77: (4,)}
    )
    inventory_df = warehouse_inventory(
        spark, warehouse(tmp_path, [*facts, make_fact("QCL/15/5312", 1, 1961, 8)])
    )
    assert_same_rows(
        inventory_df.collect(),
        [("QCL", 4, 2, 2, 1961, 2020, 15.0), ("FS", 1, 1, 1, 2020, 2020, 7.0)],
    )


def test_regional_diet_costs_use_published_aggregates_not_country_values(
    spark, tmp_path
):
    facts = make_facts(
        ("CAHD/70040/6226", "CAHD/7005/6121"), {1: (9, 90), 5000: (4, 35)}
    )
    (row,) = regional_diet_affordability(spark, warehouse(tmp_path, facts)).collect()
    metrics = row.cohd_ppp_per_day, row.unaffordable_pct, row.unaffordable_m
    assert (row.region, row.year, *metrics) == ("World", 2020, 4, 35, None)


def test_country_below_min_indicators_is_omitted_but_contributes_to_z_scores(
    spark, tmp_path
):
    facts = make_facts(
        (HUNGER, "FS/21010/6121"), {1: (10, 100), 2: (20, 120), 3: (30,)}
    )
    breakdown_df = scorecard_breakdown(
        spark, warehouse(tmp_path, facts), min_indicators=2
    )
    z = math.sqrt(0.5)
    expected = [
        (1, (1 - z) / 2, "pou_pct", 10.0, 1.0),
        (1, (1 - z) / 2, "des_adequacy_pct", 100.0, -z),
        (2, z / 2, "pou_pct", 20.0, 0.0),
        (2, z / 2, "des_adequacy_pct", 120.0, z),
    ]
    assert_same_rows(breakdown_df.drop("area").collect(), expected)
