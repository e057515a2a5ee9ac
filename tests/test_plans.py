"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pytest

from granary.analysis.breakdowns import crop_yield_extremes
from granary.analysis.series import series_smoothing, series_summary
from granary.ingest.normalize import deduplicate_facts, validate_staged_rows
from granary.ingest.releases import release_revisions, upsert_release_facts
from granary.models.panel import build_feature_panel
from granary.operators import joins
from granary.quality.rules import quality_violations
from granary.questions.catalogue import QUESTIONS
from granary.questions.food_security import import_dependency
from granary.questions.land import nitrogen_by_region
from granary.questions.people import staple_price_bands
from granary.serving.indicators import build_indicator_panel
from granary.sources.tables import write_facts
from granary.warehouse import Warehouse, star
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def wh(spark, sample_dir, tmp_path_factory):
    """Return the sample warehouse with facts in the partition layout written by the load job."""
    sample_wh = Warehouse.open(spark, sample_dir)
    return sample_wh.with_facts(
        write_facts(sample_wh.observation, str(tmp_path_factory.mktemp("facts")))
    )


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_fact_scans(plan_text):
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "observation.parquet" in line
    ]


def test_fact_scan_pushes_down_filters_and_prunes_partitions_and_columns(wh, plan):
    (scan,) = find_fact_scans(plan(nitrogen_by_region.on(wh)))
    partition_filters, pushed_filters, read_schema = re.search(
        "PartitionFilters: (.*)PushedFilters: (.*)ReadSchema: (.*)", scan
    ).groups()
    assert (
        "RFN" in partition_filters
        and "In(area_code" in pushed_filters
        and "item_code" in pushed_filters
        and "element_code" in pushed_filters
    )
    assert "note" not in read_schema and "flag" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        build_feature_panel,
        build_indicator_panel,
        series_summary.on,
        series_smoothing.on,
    ],
)
def test_wide_jobs_scan_and_shuffle_facts_once(wh, plan, query):
    plan_text = plan(query(wh))
    assert (
        len(find_fact_scans(plan_text)) == 1
        and plan_text.count("Exchange hashpartitioning") == 1
    )


def test_pivot_runs_after_repartitioning_facts_by_area(wh, plan):
    post_shuffle, _, pre_shuffle = plan(build_indicator_panel(wh)).partition(
        "Exchange hashpartitioning"
    )
    assert (
        "HashAggregate" in post_shuffle
        and "HashAggregate" not in pre_shuffle
        and find_fact_scans(pre_shuffle)
    )


def test_pivot_partition_count_scales_with_fact_table_size(
    spark, sample_dir, plan, monkeypatch
):
    expected = sorted(
        build_indicator_panel(Warehouse.open(spark, sample_dir)).collect()
    )
    file_bytes = Path(sample_dir, "observation.parquet").stat().st_size
    for num_partitions in (12, 24):
        monkeypatch.setattr(
            star, "FILE_BYTES_PER_PIVOT", math.ceil(file_bytes / num_partitions)
        )
        panel = build_indicator_panel(Warehouse.open(spark, sample_dir))
        assert re.findall(
            r"Exchange hashpartitioning\(area_code#\w+, (\d+)", plan(panel)
        ) == [str(num_partitions)]
        assert sorted(panel.collect()) == expected


def test_skewed_groups_are_reduced_before_shuffle(spark, sample_dir, wh, plan):
    assert re.search(
        "Exchange.*WindowGroupLimit.*Partial",
        plan(crop_yield_extremes.on(wh)),
        re.DOTALL,
    )
    assert re.search(
        "Exchange.*[pP]artial",
        plan(deduplicate_facts(validate_staged_rows(spark, sample_dir), ["row_id"])),
        re.DOTALL,
    )


def test_row_level_rules_avoid_shuffle_with_large_area_dimension(spark, wh, plan):
    large_dim_area = spark.range(10**7).selectExpr(
        "id AS area_code", "0 AS is_aggregate"
    )
    tables = {
        "observation": wh.observation,
        "dim_item": wh.dim_item,
        "dim_area": large_dim_area,
    }
    row_rules_plan = plan(
        quality_violations.on(Warehouse(spark, tables.get))
    ).partition("cereal_yield_identity")[0]
    assert (
        find_fact_scans(row_rules_plan)
        and "Exchange hashpartitioning" not in row_rules_plan
    )


@pytest.mark.parametrize(
    "query",
    [release_revisions, upsert_release_facts, quality_violations, import_dependency],
)
def test_results_are_unchanged_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        query(no_broadcast_session, awkward_dir), query.__name__, awkward_dir
    )


def test_exact_quantiles_scan_input_once(wh, plan):
    bands = staple_price_bands.on(wh)
    bands.collect()
    assert len(find_fact_scans(plan(bands))) == 1


@pytest.mark.parametrize("key", QUESTIONS)
def test_question_plans_avoid_python_udfs_cross_joins_and_percentile_aggregates(
    wh, plan, key
):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|percentile",
        plan(QUESTIONS[key].query.on(wh)),
    )
