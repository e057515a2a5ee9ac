"""Tests for each kind of finding, using results with nulls, zeros, ties and duplicate area names."""

from __future__ import annotations

import pytest

from granary.operators.sets import create_literal_df
from granary.questions import figures
from granary.questions.figures import CONTINENT, COUNTRY, OVERALL, REGION
from tests.comparison import assert_same_rows


@pytest.fixture
def regions(spark):
    series = {
        (5000, "World"): [None, 2.0, 8.0, 8.0],
        (5100, "Africa"): [0.0, 5.0, 1.0, 3.0],
        (5300, "Asia"): [9.0],
    }
    rows = [
        (*area, year, x)
        for area, values in series.items()
        for year, x in enumerate(values, start=2000)
    ]
    return create_literal_df(
        spark, rows, "area_code bigint, region string, year int, x double"
    )


@pytest.fixture
def countries(spark):
    rows = [
        (2, "Twin", "Asia", 7.0),
        (1, "Twin", "Asia", 7.0),
        (3, "Low", "Africa", 1.0),
        (4, "Unknown", "Europe", None),
    ]
    return create_literal_df(
        spark, rows, "area_code bigint, area string, region string, x double"
    )


def test_series_stats_use_only_years_with_values(regions):
    statistics = (
        "first_year",
        "latest",
        "change",
        "multiple",
        "growth_pct",
        "annual_growth_pct",
        "peak_year",
        "low",
    )
    actual = {
        row[:2]: row.value
        for row in figures.report_series_stats(
            regions, REGION, ["x"], *statistics
        ).collect()
    }
    assert [actual[f"x_{name}", "World"] for name in statistics] == [
        2001,
        8,
        6,
        4,
        300,
        100,
        2002,
        2,
    ]
    assert [actual[f"x_{name}", "Africa"] for name in statistics] == [
        2000,
        3,
        3,
        None,
        None,
        None,
        2001,
        0,
    ]


def test_ranking_excludes_world_and_continents_that_stopped_reporting(regions):
    assert_same_rows(
        figures.report_continent_ranking(regions, "x").collect(),
        [("x_highest_1", "Africa", 3.0)],
    )


def test_extremes_distinguish_areas_with_the_same_name(countries):
    assert_same_rows(
        figures.report_extremes(countries, COUNTRY, "x", highest=2, lowest=1).collect(),
        [
            ("x_highest_1", "Twin [1]", 7.0),
            ("x_highest_2", "Twin [2]", 7.0),
            ("x_lowest_1", "Low [3]", 1.0),
        ],
    )


def test_medians_and_aggregates_are_grouped_by_subject(countries):
    assert_same_rows(
        figures.report_medians(countries, "x", OVERALL, CONTINENT).collect(),
        [
            ("x_median", "all", 7.0),
            ("x_median", "Asia", 7.0),
            ("x_median", "Africa", 1.0),
        ],
    )
    assert_same_rows(
        figures.report_aggregates(countries, CONTINENT, known="count(x)").collect(),
        [("known", "Asia", 2.0), ("known", "Africa", 1.0), ("known", "Europe", 0.0)],
    )
