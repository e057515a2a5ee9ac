"""Tests for bucketed tables under repeated writes: read amplification, bucket splitting and retention."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql.functions import input_file_name

from granary.operators.sets import create_literal_df
from granary.sources import buckets, filesystem
from granary.sources.buckets import MIN_BUCKETS, SUPERSEDED, BucketedTable, area_bucket
from tests.outputs import edition


def make_harvests_table(spark, root, **options):
    return BucketedTable(
        spark,
        str(root),
        "harvests",
        "crop string, area_code bigint, t int",
        [],
        "crop",
        **options,
    )


def rows(spark, start, end, tonnes=0, crop="wheat"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        f"'{crop}' AS crop", "id AS area_code", f"{tonnes} AS t"
    )


def merge(table, updates_df, **companions):
    unchanged_df = table.read(table.parts_of(updates_df)).join(
        updates_df, ["crop", "area_code"], "left_anti"
    )
    table.write(unchanged_df.unionByName(updates_df), **companions)


def test_repeated_writes_do_not_increase_directories_read(spark, tmp_path, monkeypatch):
    # Use one area per bucket so that each new row is the entire content of its partition.
    bucket_areas_df = (
        rows(spark, 0, 100).groupBy(area_bucket(MIN_BUCKETS)).min("area_code")
    )
    table = make_harvests_table(spark, tmp_path)
    area_codes = [code for _, code in bucket_areas_df.collect()]
    expected = {}
    for tonnes, code in zip(range(100), cycle(area_codes)):
        table.write(create_literal_df(spark, [("wheat", code, tonnes)], table.schema))
        expected[code] = tonnes

    resolved_paths, resolve = [], filesystem.resolve
    monkeypatch.setattr(
        filesystem,
        "resolve",
        lambda session, path: resolved_paths.append(path) or resolve(session, path),
    )
    current_df = make_harvests_table(spark, tmp_path).read()
    assert len(resolved_paths) == 3 and len(current_df.inputFiles()) == MIN_BUCKETS
    table.retire()
    assert (
        len(list(tmp_path.glob("*/*/*/bucket=*")))
        == MIN_BUCKETS
        >= len(list(tmp_path.iterdir()))
    )
    assert dict(current_df.select("area_code", "t").collect()) == expected


def test_splits_only_full_buckets_on_their_next_write(spark, tmp_path):
    def get_bucket_moduli(crop):
        return sorted(
            partition.modulus
            for partition in table.contents().parts
            if partition.group == crop
        )

    table = make_harvests_table(spark, tmp_path, rows_per_bucket=100)
    special_char_crop = "oats / rye = 100%"
    merge(table, rows(spark, 0, 10).union(rows(spark, 0, 10, crop=special_char_crop)))
    merge(table, rows(spark, 5, 2400, 1))
    merge(table, rows(spark, 7, 8, 2))
    assert (
        get_bucket_moduli("wheat") == [8] * 7 + [32] * 4
        and get_bucket_moduli(special_char_crop) == [8] * 8
    )
    merge(table, rows(spark, 2000, 2410, 3))
    assert (
        get_bucket_moduli("wheat") == [32] * 32
        and table.read(table.parts_of(rows(spark, 7, 8))).count() <= 100
    )
    row_counts = {
        (crop, tonnes): n
        for crop, tonnes, n in table.read().groupBy("crop", "t").count().collect()
    }
    assert row_counts == {
        (special_char_crop, 0): 10,
        ("wheat", 0): 5,
        ("wheat", 1): 1994,
        ("wheat", 2): 1,
        ("wheat", 3): 410,
    }


def test_previous_run_files_are_marked_superseded_but_not_deleted(spark, tmp_path):
    merge(
        make_harvests_table(spark, tmp_path),
        rows(spark, 0, 1),
        notes=spark.range(1),
        codes=spark.range(2),
    )
    previous_paths = set(tmp_path.rglob("*"))
    table = make_harvests_table(spark, tmp_path)
    merge(table, rows(spark, 0, 1, 5), notes=spark.range(3))
    table.retire()
    assert previous_paths < set(tmp_path.rglob("*"))
    (partition_dir,) = tmp_path.glob("edition-000001/harvests.parquet/*/*")
    superseded = (edition(tmp_path) / SUPERSEDED).read_text().splitlines()
    assert superseded == [
        str(partition_dir.relative_to(tmp_path)),
        "edition-000001/notes.parquet",
    ]
    assert (
        table.companion("notes").count(),
        table.companion("codes").count(),
        table.read().first().t,
    ) == (3, 2, 5)


def test_rows_sorted_per_task_are_bounded_for_large_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_SORT", 200, raising=False)
    table = make_harvests_table(spark, tmp_path)
    for end in (2400, 7200):
        merge(table, rows(spark, 0, end))
        rows_per_file = [
            n for _, n in table.read().groupBy(input_file_name()).count().collect()
        ]
        assert (
            sum(rows_per_file) == end
            and max(rows_per_file) < 250
            and len(table.contents().parts) == MIN_BUCKETS
        )
