"""Tests for the outputs that staged-release jobs write in addition to the rows they return."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrameWriter

from granary.ingest import releases
from granary.ingest.dimensions import area_dimension
from granary.ingest.normalize import load_counters, normalize_observations
from granary.operators.sets import upsert
from granary.serving.indicators import build_indicator_panel
from granary.serving.refresh import refresh_served_indicators, open_panel_table
from granary.sources.landing import M49_HEADERS
from granary.sources.tables import FACT_KEY
from granary.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.inputs import (
    area,
    make_csv_text,
    make_fact,
    read_rows,
    make_domain_spec,
    make_staged_row,
    write_tables,
)
from tests.outputs import edition

STORED_FACTS = [
    make_fact("QCL/15/5510", 2, 2019, 5.0),
    make_fact("QCL/15/5510", 2, 2020, 6.0),
    make_fact("OA/3010/511", 2, 2020, 7.0),
]


def write_release_inputs(directory, *rows, stored=STORED_FACTS):
    return write_tables(
        directory,
        staged_rows=rows,
        domain_specs=[make_domain_spec("QCL")],
        observation=stored,
    )


def test_invalid_records_are_quarantined_with_raw_values(spark, tmp_path):
    data_dir = write_release_inputs(
        tmp_path,
        make_staged_row(1),
        make_staged_row(2, area_code="n/a"),
        make_staged_row(3, item_code=" "),
        make_staged_row(4, area_code="x", value=""),
    )
    assert [
        row.row_id
        for row in normalize_observations(spark, data_dir, f"{tmp_path}/out").collect()
    ] == [1]
    quarantined = read_rows(edition(tmp_path / "out"), "quarantine")
    assert [(row["area_code"], row["item_code"]) for row in quarantined] == [
        ("n/a", "15"),
        ("2", " "),
    ]
    assert (edition(tmp_path / "out") / "observation.parquet/domain=QCL").is_dir()


def test_each_run_appends_counters_to_load_log(spark, tmp_path):
    data_dir = write_release_inputs(tmp_path, make_staged_row(1), make_staged_row(2))
    for _ in range(2):
        load_counters(spark, data_dir, f"{tmp_path}/out")
    log = read_rows(f"{tmp_path}/out", "load_log")
    assert len({row["run_at"] for row in log}) == 2
    assert [json.loads(row["counters"])["rows_dropped_dupe"] for row in log] == [1, 1]


def test_area_dimension_reads_geography_from_csv(spark, tmp_path):
    geography_rows = [
        ("004", "Aland, Union of", "Asia", "South", "", "ALA", "x", "", " "),
        ("4", "Aland again", "Europe", "", "", "", "", "x", ""),
        ("001", "World", "Asia", "", "", "WLD", "", "", ""),
    ]
    (tmp_path / "m49.csv").write_text(
        make_csv_text(geography_rows, list(M49_HEADERS)), encoding="utf-8-sig"
    )
    rows = (
        make_staged_row(n, area_code=code, m49_code=m49)
        for n, (code, m49) in enumerate([("2", "'4"), ("5000", "1"), ("214", "158")])
    )
    areas = area_dimension(
        spark,
        write_release_inputs(tmp_path, *rows),
        geography_csv=f"{tmp_path}/m49.csv",
    )
    assert_same_rows(
        areas.drop("area", "subregion", "intermediate_region").collect(),
        [
            (2, "004", 0, "ALA", "Asia", 1, 0, 0),
            (5000, "001", 1, None, None, 0, 0, 0),
            (214, "158", 0, "TWN", "Asia", 0, 0, 0),
        ],
    )


def test_upserts_accumulate_and_recover_from_interrupted_write(
    spark, tmp_path, monkeypatch
):
    out_dir = f"{tmp_path}/out"
    first_dir = write_release_inputs(tmp_path / "first", make_staged_row(1, value="60"))
    second_dir = write_release_inputs(
        tmp_path / "second", make_staged_row(1, year_label="2021", value="70")
    )

    def read_fact_values():
        facts = releases.get_or_create_fact_table(
            Warehouse.open(spark, first_dir).observation, out_dir
        )
        return sorted(row.value for row in facts.read().collect())

    def write_then_fail(*args, write=DataFrameWriter.parquet, **options):
        write(*args, **options)
        raise InterruptedError

    releases.upsert_release_facts(spark, first_dir, out_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        releases.upsert_release_facts(spark, second_dir, out_dir)
    assert read_fact_values() == [5, 7, 60]
    for n_inserted in (1, 0):
        counts = (
            releases.upsert_release_facts(spark, second_dir, out_dir)
            .filter("domain = 'QCL'")
            .first()
        )
        assert (counts.n_inserted, counts.n_replaced, counts.n_kept) == (
            n_inserted,
            1 - n_inserted,
            2,
        )
        assert read_fact_values() == [5, 7, 60, 70]


def test_single_area_release_rewrites_only_affected_bucket(spark, tmp_path):
    stored = [
        make_fact(series, code, 2020, 1.0)
        for series in ("QCL/15/5510", "OA/3010/511")
        for code in range(80)
    ]
    data_dir = write_release_inputs(
        tmp_path, make_staged_row(1, value="9"), stored=stored
    )
    summary = releases.upsert_release_facts(spark, data_dir, f"{tmp_path}/out")
    assert summary.groupBy().sum("n_facts", "n_replaced", "abs_value_sum").first() == (
        160,
        1,
        168,
    )
    (rewritten_bucket,) = edition(tmp_path / "out").glob("*/domain=*/bucket=*")
    assert (
        rewritten_bucket.parent.name == "domain=QCL"
        and len(read_rows(edition(tmp_path / "out"), "observation")) < 20
    )


def test_population_revision_updates_dependent_indicators_in_other_domains(
    spark, tmp_path
):
    series = {"OA/3010/511": 1000.0, "QCL/1717/5510": 5e5}
    population_key = {"domain": "OA", "item_code": "3010", "element_code": "511"}
    data_dir = write_tables(
        tmp_path,
        observation=[
            make_fact(name, code, 2020, value)
            for name, value in series.items()
            for code in (1, 2, 3)
        ],
        dim_area=[area(code, "Aland", "Asia") for code in (1, 2, 3)],
        domain_specs=[make_domain_spec("OA")],
        staged_rows=[
            make_staged_row(1, area_code="1", value="2000", **population_key),
            make_staged_row(
                2, area_code="1", value="3000", year_label="2021", **population_key
            ),
            make_staged_row(3, area_code="2", value="0", **population_key),
            make_staged_row(4, area_code="77", value="5", **population_key),
        ],
    )
    assert_same_rows(
        refresh_served_indicators(spark, data_dir, f"{tmp_path}/out").collect(),
        [
            (1, 2020, "population_m", "revised", 1.0, 2.0),
            (1, 2020, "cereal_kg_per_cap", "revised", 500.0, 250.0),
            (1, 2021, "population_m", "added", None, 3.0),
            (2, 2020, "population_m", "revised", 1.0, 0.0),
            (2, 2020, "cereal_kg_per_cap", "removed", 500.0, None),
        ],
    )
    assert refresh_served_indicators(spark, data_dir, f"{tmp_path}/out").isEmpty()
    assert open_panel_table(spark, f"{tmp_path}/out").companion("changes").count() == 5


def test_refreshed_panel_matches_full_rebuild_from_merged_facts(
    spark, tiny_dir, tmp_path
):
    refresh_served_indicators(spark, tiny_dir, str(tmp_path))
    wh = Warehouse.open(spark, tiny_dir)
    merged = wh.with_facts(
        upsert(wh.observation, releases.load_staged_release(spark, tiny_dir), FACT_KEY)
    )
    assert_same_rows(
        open_panel_table(spark, str(tmp_path)).read().collect(),
        build_indicator_panel(merged).collect(),
    )
