"""Tests for the generic panel operators against known results and NumPy."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    percentile,
)

from granary.operators import comparisons, latest, ranking, reshape
from granary.operators.quantiles import quantiles, value_sub_band, value_band
from granary.operators.sets import first_per_key, create_literal_df, upsert
from granary.operators.windows import SeriesWindow, share_of_group
from tests.comparison import assert_same_rows

PANEL_SCHEMA = "entity string, year int, x double, y double"


def make_series_df(spark, values, years=None):
    return create_literal_df(
        spark,
        [
            ("A", year, value)
            for year, value in zip(years or itertools.count(2000), values)
        ],
        PANEL_SCHEMA,
    )


def column(df, expression):
    return [value for _, value in sorted(df.select("year", expression).collect())]


NUMBERS = st.one_of(st.floats(-1e12, 1e12), st.sampled_from([0.0, 2.5, None]))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), NUMBERS), max_size=60))
@example([("a", float(value)) for value in (1, 2, 3, 4)])
@example(
    [("a", 1 + step * 1e-9) for step in range(50)]
    + [("a", -0.0), ("a", 5e-324), ("a", -1.7e308)]
)
def test_quantiles_are_exact(spark, rows):
    fractions = {"lowest": 0, "p10": 0.1, "median": 0.5, "p90": 0.9, "highest": 1}
    groups = {
        key: [value for k, value in rows if k == key and value is not None]
        for key, _ in rows
    }
    expected = [
        (key, len(values), *np.quantile(values, list(fractions.values())))
        for key, values in groups.items()
        if values
    ]
    result = quantiles(
        create_literal_df(spark, rows, "key string, x double"), ["key"], "x", fractions
    )
    assert_same_rows(result.collect(), expected, tolerance=1e-11)


def test_quantiles_handle_skewed_keys_and_values(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS key", "if(id % 5 < 2, 2.5D, sin(id) * id) AS x"
    )
    expected = df.groupBy("key").agg(
        count("*"), percentile("x", 0.5), percentile("x", 0.97)
    )
    assert_same_rows(
        quantiles(df, ["key"], "x", {"a": 0.5, "b": 0.97}).collect(), expected.collect()
    )


def test_dense_band_is_split_into_sub_bands_and_quantiles_stay_exact(spark):
    df = spark.range(60_000).selectExpr("0 AS key", "-1000 - id * 1e-7 AS x")
    bands = (
        df.withColumn("band", value_band("x"))
        .groupBy("band", value_sub_band("x", "band"))
        .count()
    )
    assert bands.agg(count_distinct("band"), F.max("count") < 10).first() == (1, True)
    expected = df.groupBy("key").agg(
        count("*"), percentile("x", 0.5), percentile("x", 0.123)
    )
    assert_same_rows(
        quantiles(df, ["key"], "x", {"a": 0.5, "b": 0.123}).collect(),
        expected.collect(),
        1e-15,
    )


def test_ranks_and_running_totals_continue_across_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    no_coalesce_session.conf.set("spark.sql.shuffle.partitions", "7")
    df = no_coalesce_session.range(500).selectExpr(
        "id", "int(id % 9 = 0) AS key", "if(id % 11 = 0, NULL, id % 3) AS x"
    )
    window = "OVER (PARTITION BY key ORDER BY x DESC NULLS LAST, id)"
    order = [desc_nulls_last("x"), "id"]
    assert_same_rows(
        ranking.rank_rows(df, ["key"], order).select("id", "rank").collect(),
        df.selectExpr("id", f"row_number() {window}").collect(),
    )
    assert_same_rows(
        ranking.with_running_totals(df, ["key"], order, {"sum": col("id")})
        .select("id", "sum", "sum_total")
        .collect(),
        df.selectExpr(
            "id", f"sum(id) {window}", "sum(id) OVER (PARTITION BY key)"
        ).collect(),
    )


def test_top_and_bottom_k_break_ties_by_smaller_key_and_sort_nulls_last(spark):
    df = make_series_df(spark, [None, 5.0, 5.0, 1.0])
    assert [row.year for row in ranking.top_k(df, "x", "year", 4).collect()] == [
        2001,
        2002,
        2003,
        2000,
    ]
    extremes = ranking.top_and_bottom_k(df, ["entity"], "x", "year", 2).select(
        "side", "rank", "year"
    )
    assert_same_rows(
        extremes.collect(),
        [("top", 1, 2001), ("top", 2, 2002), ("bottom", 1, 2003), ("bottom", 2, 2001)],
    )


def test_latest_period_rows_and_values_have_distinct_semantics(spark):
    df = create_literal_df(
        spark,
        [("A", 2020, 1.0, 2.0), ("A", 2021, 3.0, None), ("B", 2022, 5.0, 6.0)],
        PANEL_SCHEMA,
    )
    latest_row = ("B", 2022, 5.0, 6.0)
    assert_same_rows(latest.filter_latest_period(df).collect(), [latest_row])
    assert_same_rows(
        latest.get_latest_rows(df, ["entity"]).collect(),
        [("A", 2021, 3.0, None), latest_row],
    )
    assert_same_rows(
        latest.get_latest_rows(df, ["entity"], ["x", "y"]).collect(),
        [("A", 2020, 1.0, 2.0), latest_row],
    )
    assert_same_rows(
        latest.get_latest_rows(df, ["entity"], ["x", "y"], max_age=1).collect(),
        [latest_row],
    )
    assert_same_rows(
        latest.get_latest_values(df, ["entity"], ["x", "y"]).collect(),
        [("A", 3.0, 2.0), ("B", 5.0, 6.0)],
    )


def test_windows_are_row_based_not_year_based(spark):
    window = SeriesWindow("entity")
    assert column(
        make_series_df(spark, [1.0, 2.0, 3.0], [2000, 2001, 2005]), window.lag("x")
    ) == [None, 1.0, 2.0]
    assert column(
        make_series_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]), window.rolling_mean("x")
    ) == [None, None, 2, 2.5, 3, 4]
    assert column(
        make_series_df(spark, [1.0, 3.0, 5.0, 7.0, 9.0, 100.0]),
        window.rolling_slope("x", lag=1),
    ) == [None] * 5 + [2]
    assert column(
        make_series_df(spark, [None, 1.0, None, 3.0]), window.carried("x")
    ) == [None, 1, 1, 3]
    assert column(make_series_df(spark, [2.0, 4.0]), window.rebased("x", 2001)) == [
        50,
        100,
    ]
    assert column(make_series_df(spark, [2.0, 4.0]), window.rebased("x", 1961)) == [
        None,
        None,
    ]
    assert column(make_series_df(spark, [1.0, 3.0]), share_of_group("x", "entity")) == [
        25,
        75,
    ]


def test_first_per_key_keeps_entire_row_regardless_of_partitioning(spark):
    df = make_series_df(spark, [None, *map(float, range(200))]).repartition(8)
    assert_same_rows(
        first_per_key(df, ["entity"], ["year"]).collect(), [("A", 2000, None, None)]
    )


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    merged = upsert(
        make_series_df(spark, [1.0, 2.0]),
        make_series_df(spark, [None, 4.0], [2001, 2002]),
        ["entity", "year"],
    )
    assert column(merged, "x") == [1.0, None, 4.0]


def test_packed_arrays_preserve_null_positions(spark):
    packed = reshape.pack_columns(
        make_series_df(spark, [3.0, None, 1.0], [2009, 2004, 2001]),
        ["entity"],
        ["x", "y"],
    )
    assert tuple(packed.first()) == (
        "A",
        [2001, 2004, 2009],
        [1.0, None, 3.0],
        [None] * 3,
    )


def test_offsetting_growth_effects_have_zero_shares(spark):
    df = create_literal_df(
        spark,
        [("A", 2000, 1.0, 2.0), ("A", 2024, 2.0, 1.0), ("B", 2000, 1.0, 1.0)],
        PANEL_SCHEMA,
    )
    paired = reshape.compare_periods(
        df.withColumn("z", expr("x * y")), ["entity"], ["x", "y", "z"], 2000, 2024
    )
    effects = comparisons.decompose_log_growth(paired, "z", {"x": "x", "y": "y"})
    doubling_log_pct = 100 * math.log(2)
    assert_same_rows(
        effects.select(
            "x_share", "y_share", "x_contrib_pct", "y_contrib_pct"
        ).collect(),
        [(0, 0, doubling_log_pct, -doubling_log_pct)],
    )


def test_z_scores_are_clipped_and_computed_before_dropping_incomplete_rows(spark):
    xs = [*range(20), 1000, 50]
    df = create_literal_df(
        spark,
        [
            ("A", year, float(x), None if x == 50 else float(year % 2))
            for year, x in enumerate(xs)
        ],
        PANEL_SCHEMA,
    )
    scored = comparisons.with_composite_score(df, {"x": -1, "y": 1}, at_least=2)
    assert column(scored, "x_z") == pytest.approx(
        np.clip((np.mean(xs) - xs) / np.std(xs, ddof=1), -3, 3)[:-1]
    )
    assert min(column(scored, "x_z")) == -3
