"""Tests for catalog access across sessions and for shuffle elimination through bucketing."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import AnalysisException

from granary.analysis.series import series_smoothing, series_summary
from granary.cli import main
from granary.ingest.load import load_warehouse
from granary.models.panel import build_feature_panel
from granary.plans.sql_catalog import publish_catalog, reopen_warehouse, restore_catalog
from granary.quality.invariants import warehouse_invariants
from granary.serving.indicators import build_indicator_panel
from granary.sources.catalog import DATABASE
from granary.sources.tables import write_bucketed_facts, write_tables
from granary.statements import statement
from granary.warehouse import Warehouse
from granary.warehouse.star import TABLES
from granary.warehouse.views import SUBJECT_VIEWS
from tests import inputs
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.outputs import edition


@pytest.fixture(scope="module")
def loaded_dir(spark, tiny_dir, tmp_path_factory):
    """Load a warehouse and copy it to a path that is not registered in the catalog."""
    base_dir = tmp_path_factory.mktemp("loaded")
    load_warehouse(spark, tiny_dir, f"{base_dir}/first")
    return str(shutil.copytree(edition(base_dir / "first"), base_dir / "copy 100%"))


def find_shuffles(df, capsys):
    df.explain()
    return [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]


def population(data_dir, thousands):
    return inputs.write_tables(
        data_dir, observation=[inputs.make_fact("OA/3010/511", 2, 2020, thousands)]
    )


def test_pivots_and_series_on_loaded_warehouse_do_not_shuffle(
    spark, loaded_dir, capsys
):
    wh = Warehouse.open(spark, loaded_dir)
    for view in (*SUBJECT_VIEWS.values(), series_summary, series_smoothing):
        assert find_shuffles(view.on(wh), capsys) == []
        assert_matches_sql(view.on(wh), view.__name__, loaded_dir)
    assert (
        find_shuffles(build_feature_panel(wh), capsys)
        == find_shuffles(build_indicator_panel(wh), capsys)
        == []
    )


def test_key_check_finds_duplicates_without_shuffling_facts(
    spark, loaded_dir, tmp_path, capsys
):
    assert not any(
        "area_code" in shuffle
        for shuffle in find_shuffles(warehouse_invariants(spark, loaded_dir), capsys)
    )
    wh = Warehouse.open(spark, loaded_dir)
    duplicates_df = wh.observation.filter("year = 2020")
    write_bucketed_facts(wh.observation.union(duplicates_df), str(tmp_path), 4)
    write_tables(
        spark,
        str(tmp_path),
        dim_area=wh.dim_area,
        domain_specs=wh.table("domain_specs"),
    )
    observed = {
        row.invariant: row.observed
        for row in warehouse_invariants(spark, str(tmp_path)).collect()
    }
    assert observed["duplicate_keys"] == duplicates_df.count() > 0


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_reopened_warehouse_column_stats_match_stored_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    queries = {name: f"FROM {name}" for name in TABLES}
    queries |= {name: statement(view.__name__) for name, view in SUBJECT_VIEWS.items()}
    with connect_duckdb(data_dir) as connection:
        for name, query in queries.items():
            columns = connection.sql(query).columns
            rows = [dict(zip(columns, row)) for row in connection.sql(query).fetchall()]
            for column in columns:
                non_null_rows = [row for row in rows if row[column] is not None]
                numbers = [
                    float(row[column])
                    for row in non_null_rows
                    if not isinstance(row[column], str)
                ] or [None]
                years = [row["year"] for row in non_null_rows if "year" in row] or [
                    None
                ]
                bounds = min(numbers), max(numbers), min(years), max(years)
                expected.append((name, column, len(rows), len(non_null_rows), *bounds))
    assert_same_rows(reopen_warehouse(spark, data_dir).collect(), expected)


def test_republished_catalog_is_visible_to_open_sessions_and_restorable_after_drop(
    spark, tmp_path
):
    def read_population(session):
        return session.sql(
            "SELECT population, value FROM farm.v_population JOIN farm.observation USING (year)"
        ).first()

    reader_session = spark.newSession()
    out_dir = f"{tmp_path}/farmer's"
    for thousands in (1.0, 2.0):
        reopen_warehouse(
            spark,
            population(tmp_path / str(thousands), thousands),
            out_dir,
            database="farm",
        )
        assert read_population(reader_session) == (1000 * thousands, thousands)
    for database in ("farm", DATABASE):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    restore_catalog(spark.newSession(), f"{out_dir}/catalog")
    assert read_population(spark.newSession()) == (2000, 2)


def test_publish_accepts_any_data_dir_but_never_overwrites_a_table(spark, tmp_path):
    data_dir = population(tmp_path / "in", 3.0)
    assert main(["catalog", data_dir, f"{tmp_path}/out", "--database", "plain"]) == 0
    assert spark.newSession().table("plain.v_population").first().population == 3000
    spark.sql(f"CREATE DATABASE theirs LOCATION '{tmp_path}/theirs'")
    spark.range(5).write.saveAsTable("theirs.observation")
    with pytest.raises(AnalysisException):
        publish_catalog(spark, data_dir, f"{tmp_path}/out", database="theirs")
    assert spark.table("theirs.observation").count() == 5
