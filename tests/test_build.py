"""Tests for the build pipeline from archives to dashboard data, including failures, reruns and the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest

from granary.cli import main
from granary.ingest.pins import PinMismatchError
from granary.models.outputs import OUTPUT_SCHEMAS
from granary.plans.build import STAGES, BuildPipeline, full_build
from granary.plans.sql_catalog import warehouse_sql_catalog
from granary.sources.landing import M49_HEADERS
from granary.statements import statement
from tests.comparison import connect_duckdb
from tests.inputs import (
    DATA_MEMBER,
    make_csv_text,
    make_download,
    make_pin,
    read_rows,
    make_domain_spec,
    write_tables,
    make_zip,
)
from tests.outputs import edition


def make_archive(tonnes):
    return make_zip(
        {
            DATA_MEMBER: make_csv_text(
                [(5000, "001", "World", 1717, "Cereals", 5510, 2024, tonnes, "A", "")]
            )
        }
    )


def collect_statuses(results_df):
    return [row.status for row in results_df.collect()]


def test_all_stages_complete_with_insufficient_data(spark, tiny_dir, tmp_path):
    inputs = {
        "landed_archives": [make_download(1, make_archive(1))],
        "publish_allowlist": read_rows(tiny_dir, "publish_allowlist"),
    }
    results_df = full_build(
        spark, write_tables(tmp_path, domain_specs=[make_domain_spec("QCL")], **inputs)
    )
    assert [(row.status, row.n) for row in results_df.collect()] == [
        ("done", n) for n in (1, 1, 11, 35, 0, 0)
    ]


def test_failed_quality_check_is_recorded_and_blocks_downstream_stages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        landed_archives=[make_download(1, make_archive(1))],
        domain_specs=[make_domain_spec("QCL"), make_domain_spec("FS")],
    )
    out_dir = f"{tmp_path}/out"
    results_df = full_build(spark, data_dir, out_dir)
    assert collect_statuses(results_df) == [
        "done",
        "done",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert [row.n for row in results_df.collect()] == [1, 1, 13, None, None, None]
    assert len(read_rows(f"{out_dir}/quality", "check_history")) == 13
    assert main(["build", data_dir, out_dir, "--only", "analysis"]) == 1
    assert not (tmp_path / "out/report").exists()


def test_runs_quality_checks_before_publishing_unvalidated_warehouse(
    spark, tiny_dir, tmp_path
):
    inputs = {
        "landed_archives": [make_download(1, make_archive(1))],
        "publish_allowlist": read_rows(tiny_dir, "publish_allowlist"),
    }
    data_dir = write_tables(
        tmp_path / "in",
        domain_specs=[make_domain_spec("QCL"), make_domain_spec("FS")],
        **inputs,
    )
    assert (
        main(["build", data_dir, f"{tmp_path}/out", "--only", "load", "dashboard"]) == 1
    )
    assert (
        read_rows(f"{tmp_path}/out/quality", "check_history")
        and not (tmp_path / "out/dashboard").exists()
    )


def test_sql_catalog_exposes_all_tables_and_views_despite_failed_checks(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        landed_archives=[make_download(1, make_archive(1))],
        domain_specs=[make_domain_spec("QCL"), make_domain_spec("FS")],
    )
    catalog = {
        row.name: row for row in warehouse_sql_catalog(spark, data_dir).collect()
    }
    assert sorted(row.kind for row in catalog.values()) == ["table"] * 7 + ["view"] * 10
    single_row_counts = dict.fromkeys(
        ("observation", "dim_area", "dim_item", "dim_element", "v_production"), 1
    )
    row_counts = {name: row.n_rows for name, row in catalog.items() if row.n_rows}
    assert row_counts == {**single_row_counts, "dim_domain": 2, "dq_check": 13}
    assert all(
        spark.sql(f"SELECT * FROM {name}").columns == row.column_names
        for name, row in catalog.items()
    )
    new_session = spark.newSession()
    assert all(
        new_session.table(name).count() == row.n_rows for name, row in catalog.items()
    )


def test_changed_release_is_loaded_only_after_acceptance(spark, tmp_path, capsys):
    def write_inputs(tonnes):
        inputs = {
            "landed_archives": [make_download(1, make_archive(tonnes))],
            "release_pins": [make_pin("qcl_1.zip", make_archive(1))],
        }
        return write_tables(
            tmp_path / "in", domain_specs=[make_domain_spec("QCL")], **inputs
        )

    def read_loaded_values():
        return [
            row["value"]
            for row in read_rows(edition(tmp_path / "out/warehouse"), "observation")
        ]

    out_dir = f"{tmp_path}/out"
    assert collect_statuses(
        BuildPipeline(spark, write_inputs(1), out_dir).run(["load", "extract"])
    ) == ["done", "done"]
    data_dir = write_inputs(2)
    with pytest.raises(PinMismatchError):
        BuildPipeline(spark, data_dir, out_dir).run()
    assert main(["build", data_dir, out_dir, "--skip-extract"]) == 1
    assert read_loaded_values() == [1]
    assert (
        main(
            [
                "build",
                data_dir,
                out_dir,
                "--accept-new-releases",
                "--only",
                "extract",
                "load",
            ]
        )
        == 0
    )
    assert read_loaded_values() == [2]

    warehouse_dir = str(edition(tmp_path / "out/warehouse"))
    assert main(["answer", warehouse_dir, f"{tmp_path}/report", "--only", "q01"]) == 0
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT area || ' grew ' || production_t FROM v_production",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "q01" in stdout and "World grew 2.0" in stdout


def test_reverting_to_previous_inputs_reloads_them(spark, tmp_path):
    data_dirs = {
        tonnes: write_tables(
            tmp_path / str(tonnes),
            landed_archives=[make_download(1, make_archive(tonnes))],
            domain_specs=[make_domain_spec("QCL")],
        )
        for tonnes in (1, 2)
    }
    for tonnes in (1, 2, 1):
        BuildPipeline(spark, data_dirs[tonnes], f"{tmp_path}/out").run(["load"])
        assert [
            row["value"]
            for row in read_rows(edition(tmp_path / "out/warehouse"), "observation")
        ] == [tonnes]


def test_builds_from_raw_files_and_default_config(spark, tiny_dir, tmp_path):
    data_dir = f"{tmp_path}/config"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "qcl_1.zip").write_bytes(make_archive(1))
    (landing_dir / "catalogue.json").write_text(
        '{"Datasets":\n{"Dataset": [{"DatasetCode": "QCL", "DateUpdate": "2026"}]}}'
    )
    (tmp_path / "m49.csv").write_text(make_csv_text([], list(M49_HEADERS)))

    assert main(["init", data_dir]) == main(["init", data_dir]) == 0
    source_args = ["--landing", str(landing_dir), "--geography", f"{tmp_path}/m49.csv"]
    assert (
        main(
            [
                "build",
                data_dir,
                f"{tmp_path}/out",
                *source_args,
                "--only",
                "extract",
                "load",
            ]
        )
        == 0
    )
    (source,) = read_rows(edition(tmp_path / "out/warehouse"), "source_files")
    assert (source["file_name"], source["catalogue_date_update"]) == (
        "qcl_1.zip",
        "2026",
    )

    def read_normalized_specs(config_dir):
        return [
            {**row, "domain_name": "", "elements": sorted(row["elements"])}
            for row in read_rows(config_dir, "domain_specs")
        ]

    assert read_normalized_specs(data_dir) == read_normalized_specs(tiny_dir)


def test_cli_runs_job_by_name(spark, tiny_dir, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "ingest.normalize.load_counters",
                tiny_dir,
                "--out-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        "rows_dropped_dupe" in capsys.readouterr().out
        and len(read_rows(str(tmp_path), "load_log")) == 9
    )
    for invalid_args in (
        ["ingest.nothing"],
        ["functions.numeric.clip"],
        ["warehouse.views.land_view", "--out-dir", "x"],
    ):
        with pytest.raises(SystemExit):
            main(["run", *invalid_args, tiny_dir])
