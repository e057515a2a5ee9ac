"""Tests that approximate aggregations stay within their error bounds, including on skewed data."""

from __future__ import annotations

import math

import pytest

from granary.analysis.sketches import (
    VALUE_PERCENTILES,
    approx_value_bands,
    approx_warehouse_coverage,
)
from granary.warehouse import Warehouse


@pytest.fixture(scope="module")
def skewed(spark, tiny_dir):
    wh = Warehouse.open(spark, tiny_dir)
    hot_key_facts = spark.range(120_000).selectExpr(
        "'HOT' AS domain",
        "id div 2 AS area_code",
        "'1' AS item_code",
        "1 AS element_code",
        "int(1999 + id % 2) AS year",
        "if(id % 3 = 0, 2.5D, tan(id)) AS value",
    )
    return wh.with_facts(
        wh.observation.select(*hot_key_facts.columns).union(hot_key_facts)
    )


def test_percentile_rank_error_is_within_one_percent(skewed):
    group_cols = ["domain", "item_code", "element_code", "year"]
    groups = (
        skewed.observation.toPandas().groupby(group_cols).value.agg(sorted).to_dict()
    )
    bands = approx_value_bands.on(skewed).collect()
    assert len(bands) == len(groups)
    for row in bands:
        values = groups[row[: len(group_cols)]]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for p in VALUE_PERCENTILES:
            min_rank = max(math.floor((p - 1) / 100 * row.n), 1)
            max_rank = min(math.ceil((p + 1) / 100 * row.n) + 1, row.n)
            assert values[min_rank - 1] <= row[f"p{p}"] <= values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(skewed):
    facts = skewed.observation.toPandas().assign(
        decade=lambda df: (df.year // 10 * 10).astype(str)
    )
    coverage = approx_warehouse_coverage.on(skewed).collect()
    assert (
        len(coverage)
        == facts.groupby(["domain", "decade"]).ngroups + facts.domain.nunique()
    )
    for row in coverage:
        group_facts = facts[
            (facts.domain == row.domain)
            & ((facts.decade == row.period) | (row.period == "all"))
        ]
        n_series = len(
            group_facts.drop_duplicates(["area_code", "item_code", "element_code"])
        )
        assert row.n_facts == len(group_facts)
        assert (row.n_areas, row.n_series) == pytest.approx(
            (group_facts.area_code.nunique(), n_series), rel=0.05
        )
