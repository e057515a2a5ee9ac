"""Tests for CSV and JSON round trips, versioned outputs and the shared directory."""

from __future__ import annotations

import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from granary.operators.sets import create_literal_df
from granary.session import CHECKPOINT_SETTING
from granary.sources import filesystem
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.exports import write_csv, write_json
from granary.workspace import (
    run_in_parallel,
    new_shared_path,
    scratch_folder,
    ensure_shared_dir,
)
from tests.comparison import assert_same_rows
from tests.outputs import read_json_records


def test_csv_preserves_special_characters_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    names = [
        "a, b",
        'say "hi"',
        "Île",
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "#hash",
        "",
        None,
        "null",
    ]
    rows = [
        (name, position, None if name is None else 0.1 + position / 3)
        for position, name in enumerate(names)
    ]
    table = write_csv(
        create_literal_df(spark, rows, "name string, position bigint, x double"),
        f"{tmp_path}/table",
    )
    assert_same_rows(table.collect(), rows, tolerance=0)


def test_empty_csv_includes_header(spark, tmp_path):
    assert write_csv(
        create_literal_df(spark, [], "a int, b string"), f"{tmp_path}/table"
    ).isEmpty()
    assert [path.read_text() for path in tmp_path.glob("table/*.csv")] == ["a,b\n"]


def test_json_writes_non_finite_values_as_null_and_rounds_half_to_even(spark, tmp_path):
    rows = [(0.125, [math.nan, None, 0.375], {"k": -math.inf}), (math.inf, None, None)]
    write_json(
        create_literal_df(
            spark, rows, "x double, xs array<double>, m map<string, double>"
        ),
        f"{tmp_path}/out",
        2,
    )
    assert read_json_records(tmp_path / "out") == [
        {"x": 0.12, "xs": [None, None, 0.38], "m": {"k": None}},
        {"x": None, "xs": None, "m": None},
    ]


def test_latest_version_ignores_interrupted_writes(spark, tmp_path):
    root = str(tmp_path)
    assert get_latest_version(spark, root) is None
    with new_edition(spark, root) as first_version:
        pass
    with pytest.raises(InterruptedError), new_edition(spark, root) as failed_version:
        Path(failed_version).mkdir()
        raise InterruptedError
    assert get_latest_version(spark, root) == first_version
    with new_edition(spark, root) as third_version:
        pass
    assert (
        get_latest_version(spark, root)
        == third_version
        not in (first_version, failed_version)
    )


def test_scratch_paths_are_under_configured_shared_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={CHECKPOINT_SETTING: f"{tmp_path}/"}
    )
    assert new_shared_path(session, "job").startswith(f"{tmp_path}/job-")


def test_scratch_folder_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), scratch_folder(spark, "job") as scratch_dir:
        spark.range(1).write.parquet(f"{scratch_dir}/rows")
        raise InterruptedError
    assert not filesystem.exists(spark, scratch_dir) and filesystem.exists(
        spark, ensure_shared_dir(spark)
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_actions_preserve_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, [spark.range(n).count for n in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(1).count, lambda: 1 / 0])
