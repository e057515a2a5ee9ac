"""Streams pick up new files, survive a stop in the middle of a batch, and end up equal to the batch rules."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from granary.ingest.normalize import validate_staged_rows
from granary.streaming import batch_log
from granary.streaming.batch_log import BatchLog
from granary.streaming.facts import StreamingFactTable, stream_load_observations
from granary.streaming.monitors import (
    stream_hourly_load_counters,
    stream_landing_zone,
    stream_revision_alerts,
)
from tests.comparison import assert_matches_sql
from tests.inputs import (
    make_download,
    make_fact,
    sha256,
    make_domain_spec,
    make_staged_row,
    write_rows,
    write_tables,
    make_zip,
)

# Each file brings an earlier row of the key that the one before it had, sent hours earlier.
FILES = [
    [
        make_staged_row(900, value="30"),
        make_staged_row(901, year_label="2021"),
        make_staged_row(902, value=""),
    ],
    [make_staged_row(130, value="20"), make_staged_row(903, value="11")],
    [
        make_staged_row(1, value="10.5"),
        make_staged_row(131, area_code="n/a"),
        make_staged_row(904, domain="ZZ"),
    ],
]
STREAMS = [
    stream_load_observations,
    stream_hourly_load_counters,
    stream_revision_alerts,
]


@pytest.fixture
def deliver(spark, tmp_path):
    folder = tmp_path / "in"
    write_rows(
        folder / "domain_specs.parquet", "domain_specs", [make_domain_spec("QCL")]
    )
    write_rows(
        folder / "observation.parquet",
        "observation",
        [make_fact("QCL/15/5510", 2, 2020, 10.0)],
    )

    def add_file(number):
        write_rows(
            folder / f"staged_rows.parquet/{number}.parquet",
            "staged_rows",
            FILES[number],
        )
        return str(folder)

    return add_file


@pytest.mark.parametrize("stream", STREAMS)
def test_each_run_continues_where_the_last_one_ended(spark, deliver, tmp_path, stream):
    for number in range(len(FILES)):
        data_dir = deliver(number)
        assert_matches_sql(
            stream(spark, data_dir, f"{tmp_path}/out"), stream.__name__, data_dir
        )
    assert_matches_sql(
        stream(spark, data_dir, f"{tmp_path}/out"), stream.__name__, data_dir
    )
    assert len(list(tmp_path.glob("out/progress/commits/[0-9]*"))) == len(FILES)


@pytest.mark.parametrize(
    "last_step",
    [(DataFrameWriter, "parquet"), (BatchLog, "write")],
    ids=["files", "marker"],
)
@pytest.mark.parametrize("stream", STREAMS)
def test_a_batch_that_stops_after_writing_is_not_doubled(
    spark, deliver, tmp_path, monkeypatch, stream, last_step
):
    write = getattr(*last_step)

    def write_then_stop(*args, **options):
        write(*args, **options)
        raise InterruptedError

    stream(spark, deliver(0), f"{tmp_path}/out")
    data_dir = deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*last_step, write_then_stop)
        stream(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(
        stream(spark, deliver(2), f"{tmp_path}/out"), stream.__name__, data_dir
    )


def test_a_single_file_is_streamed_in_several_batches_and_a_replay_changes_nothing(
    spark, tiny_dir, tmp_path
):
    stream_load_observations(spark, tiny_dir, str(tmp_path))
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 3
    facts = StreamingFactTable(spark, str(tmp_path))
    facts.merge(validate_staged_rows(spark, tiny_dir), batch_id=3)
    assert_matches_sql(facts.read(), "stream_load_observations", tiny_dir)


@pytest.mark.parametrize("stream", STREAMS)
def test_a_log_that_compacts_itself_gives_the_same_rows(
    spark, deliver, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(batch_log, "COMPACT_FROM", 1)
    *_, data_dir = map(deliver, range(len(FILES)))
    result = stream(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result, stream.__name__, data_dir)
    assert result.inputFiles() and all(
        "through-000002" in path for path in result.inputFiles()
    )


def test_a_batch_about_one_area_reads_and_writes_only_that_areas_bucket(
    spark, tmp_path
):
    rows = [
        make_staged_row(100 + code, area_code=str(code)) for code in range(1, 80)
    ] + [make_staged_row(1, value="5")]
    judged = validate_staged_rows(
        spark,
        write_tables(
            tmp_path, staged_rows=rows, domain_specs=[make_domain_spec("QCL")]
        ),
    )
    facts = StreamingFactTable(spark, f"{tmp_path}/out")
    facts.merge(judged.filter("row_id > 1"), batch_id=0)
    (own,) = (
        facts.log.read()
        .filter("area_code = 2")
        .selectExpr("substring_index(input_file_name(), '/', -2)")
        .first()
    )
    others = {
        path: path.read_bytes()
        for path in tmp_path.glob("out/**/*.parquet")
        if not str(path).endswith(own)
    }
    for path in others:
        path.write_bytes(b"corrupted for this test, so that reading it fails")
    facts.merge(judged.filter("row_id = 1"), batch_id=1)
    for path, content in others.items():
        path.write_bytes(content)
    assert (
        len(others) == 7
        and len(list(tmp_path.glob("out/facts/batch-000001/*/rows/bucket=*"))) == 1
    )
    assert facts.read().selectExpr("count(*)", "sum(value)").first() == (79, 83)


def test_full_buckets_are_split_and_facts_are_found_in_folders_of_any_layout(
    spark, tmp_path, monkeypatch
):
    rows = [make_staged_row(1000 + code, area_code=str(code)) for code in range(1, 121)]
    rows += [
        make_staged_row(code, area_code=str(code), value="5") for code in (2, 70, 110)
    ]
    judged = validate_staged_rows(
        spark,
        write_tables(
            tmp_path, staged_rows=rows, domain_specs=[make_domain_spec("QCL")]
        ),
    )
    facts = StreamingFactTable(spark, f"{tmp_path}/out", rows_per_bucket=4)
    facts.merge(judged.filter("row_id BETWEEN 1001 AND 1050"), batch_id=0)
    facts.merge(judged.filter("row_id BETWEEN 1051 AND 1100"), batch_id=1)
    one_area = judged.filter("row_id = 2")
    read_before = facts.log.read(near=one_area).count()
    facts.log.compact()
    assert [
        path.name for path in tmp_path.glob("out/facts/through-000001/*/_BUCKETS-*")
    ] == ["_BUCKETS-32"]
    assert 0 < facts.log.read(near=one_area).count() < read_before

    # A folder that records no number of its own has the one that the table began with.
    with monkeypatch.context() as patch:
        patch.setattr(batch_log, "record_buckets", lambda *_: 8)
        facts.merge(judged.filter("row_id > 1100"), batch_id=2)
    reopened = StreamingFactTable(spark, f"{tmp_path}/out")
    reopened.merge(judged.filter("row_id < 1000"), batch_id=3)
    assert [
        path.name for path in tmp_path.glob("out/facts/batch-000003/*/_BUCKETS-*")
    ] == ["_BUCKETS-32"]
    assert reopened.read().selectExpr("count(*)", "sum(value)").first() == (120, 132)


def test_the_landing_zone_resumes_after_a_stop_without_counting_twice(
    spark, tmp_path, monkeypatch
):
    older = make_zip({"readme": "older"})
    newer = make_zip({"readme": "newer"})
    write_rows(tmp_path / "release_pins.parquet", "release_pins", [])

    def land_and_watch(number, content, hour):
        arrival = make_download(number, content, "a.zip", hour)
        write_rows(
            tmp_path / f"landed_archives.parquet/{number}.parquet",
            "landed_archives",
            [arrival],
        )
        return stream_landing_zone(spark, str(tmp_path), f"{tmp_path}/out").collect()

    def write_then_stop(*args, write=BatchLog.write):
        write(*args)
        raise InterruptedError

    assert land_and_watch(1, None, hour=9) == [("a.zip", 1, 1, None, None, None)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", write_then_stop)
        land_and_watch(2, newer, hour=5)
    assert land_and_watch(3, older, hour=1) == [
        ("a.zip", 3, 1, 2, sha256(newer), "new")
    ]
