"""Tests for auditing, pinning, unpacking and loading zip archives. The corrupt archives are synthetic."""

from __future__ import annotations

import csv
import io
import json
import os
import zipfile
from contextlib import suppress
from datetime import UTC, datetime
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.ingest import unpack
from granary.ingest.load import load_warehouse
from granary.ingest.manifest import archive_manifest, read_manifest
from granary.ingest.pins import PinMismatchError, verify_pins, upsert_release_pins
from granary.ingest.unpack import unpack_archives
from granary.operators.sets import create_literal_df
from granary.serving.provenance import provenance_report
from granary.sources import landing as landing_files
from granary.sources.archives import CsvMemberSpec, read_members
from granary.sources.chunks import CHUNK_BYTES, split_into_chunks
from granary.sources.landing import read_downloads
from granary.sources.tables import RECORD_FIELDS, read_table
from granary.statements import statement
from granary.streaming.monitors import stream_landing_zone
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.inputs import (
    DATA_MEMBER,
    START,
    make_csv_text,
    make_download,
    make_pin,
    read_rows,
    sha256,
    make_domain_spec,
    write_tables,
    make_zip,
)
from tests.outputs import edition, read_json_records

RECORDS = [
    (2, "'004", "Aland", 15, "Wheat", *record, "")
    for record in [
        (5510, "2020", "100", "A"),
        (5510, "2020", "999", "E"),
        (5510, "2021", "", "O"),
        (5510, "2030", "5", "E"),
        (9999, "2022", "120", "E"),
        (5510, "2020-2022", "110", "E"),
    ]
]
FIRST_ARCHIVE = make_zip(
    {
        DATA_MEMBER: make_csv_text(RECORDS),
        "All_Flags.csv": "Flag, Description\nA,Official\n E ,Estimated\nA,Again\n",
    }
)
SECOND_ARCHIVE = make_zip({DATA_MEMBER: make_csv_text(RECORDS[1:2])})
BAD_CHECKSUM_ARCHIVE = make_zip(
    {DATA_MEMBER: make_csv_text(RECORDS), "readme": "sound"}, zipfile.ZIP_STORED
).replace(b"sound", b"found")


def make_catalogue_json(*entries):
    return json.dumps(
        {
            "Datasets": {
                "Dataset": [
                    {"DatasetCode": code, "DateUpdate": date} for code, date in entries
                ]
            }
        }
    )


@pytest.fixture(scope="module")
def landing_zone(spark, tmp_path_factory):
    catalogue_bodies = [
        make_catalogue_json(
            ("QCL", "2025-01-01"), ("QCL", None), ("qcl", "2040-01-01")
        ),
        make_catalogue_json(("QCL", "2026-01-05")),
        make_catalogue_json(("QCL", "2031-01-01"))[:-1],
        make_catalogue_json(("QCL", "2032-01-01")) + " trailing",
        None,
    ]
    return write_tables(
        tmp_path_factory.mktemp("landing"),
        landed_archives=[
            make_download(
                1, FIRST_ARCHIVE, "a.zip", hour=5, expected_bytes=len(FIRST_ARCHIVE)
            ),
            make_download(2, SECOND_ARCHIVE, "a.zip", hour=5, expected_bytes=0),
            make_download(3, FIRST_ARCHIVE, "a.zip", hour=2),
            make_download(4, BAD_CHECKSUM_ARCHIVE, "a.zip", hour=9),
            make_download(
                5, FIRST_ARCHIVE[:-9], "b.zip", expected_bytes=len(FIRST_ARCHIVE)
            ),
            make_download(6, b"<html>busy</html>", "b.zip"),
            make_download(7, None, "b.zip", expected_bytes=5),
            make_download(8, FIRST_ARCHIVE, "c.zip"),
            make_download(
                9, make_zip({"readme": "no data"}), "d.zip", hour=2, domain="FS"
            ),
        ],
        release_pins=[
            make_pin("a.zip", FIRST_ARCHIVE),
            make_pin("b.zip", FIRST_ARCHIVE),
            make_pin("c.zip", FIRST_ARCHIVE),
        ],
        catalogue_docs=[
            {"doc_id": doc_id, "fetched_at": START, "body": body}
            for doc_id, body in enumerate(catalogue_bodies)
        ],
    )


def test_manifest_reports_invalid_downloads_and_pin_mismatches(
    spark, landing_zone, tmp_path
):
    manifest_df = archive_manifest(spark, landing_zone, str(tmp_path))
    assert_same_rows(
        manifest_df.select(
            "archive_id", "file_status", "is_current", "pin_status"
        ).collect(),
        [
            (1, "sound", False, "pinned"),
            (2, "sound", True, "mismatch"),
            (3, "sound", False, "pinned"),
            (4, "corrupt", False, None),
            (5, "wrong_size", False, None),
            (6, "corrupt", False, None),
            (7, "missing", False, None),
            (8, "sound", True, "pinned"),
            (9, "sound", True, "new"),
        ],
    )
    assert dict(manifest_df.select("domain", "catalogue_date_update").collect()) == {
        "QCL": "2026-01-05",
        "FS": None,
    }
    assert {
        record["archive_id"]
        for record in read_json_records(edition(tmp_path) / "refetch")
    } == {4, 5, 6, 7}
    with pytest.raises(PinMismatchError, match="a.zip"):
        verify_pins(read_manifest(spark, str(edition(tmp_path))))


def test_upsert_release_pins_is_idempotent(spark, landing_zone, tmp_path):
    first_df, rerun_df = (
        upsert_release_pins(spark, landing_zone, str(tmp_path)) for _ in range(2)
    )
    pins = {row.file_name: row for row in first_df.collect()}
    assert {name: row.action for name, row in pins.items()} == {
        "a.zip": "updated",
        "b.zip": "kept",
        "c.zip": "pinned",
        "d.zip": "new",
    }
    assert (pins["a.zip"].sha256, pins["a.zip"].catalogue_date_update) == (
        sha256(SECOND_ARCHIVE),
        "2026-01-05",
    )
    assert (pins["c.zip"].pinned_at, pins["d.zip"].pinned_at) == (
        make_pin("c.zip", FIRST_ARCHIVE)["pinned_at"],
        START.replace(hour=2),
    )
    assert_same_rows(
        rerun_df.drop("action").collect(), first_df.drop("action").collect()
    )
    assert {row.action for row in rerun_df.collect()} == {"pinned", "kept"}
    assert {
        name
        for record in read_json_records(edition(tmp_path) / "pins")
        for name in record
    } == pins.keys()


@pytest.mark.parametrize("batches", [1, 4])
def test_late_or_invalid_download_does_not_replace_current_archive(
    spark, landing_zone, batches
):
    assert_same_rows(
        stream_landing_zone(spark, landing_zone, batches=batches)
        .filter("file_name < 'd'")
        .collect(),
        [
            ("a.zip", 4, 1, 2, sha256(SECOND_ARCHIVE), "mismatch"),
            ("b.zip", 3, 3, None, None, None),
            ("c.zip", 1, 0, 8, sha256(FIRST_ARCHIVE), "pinned"),
        ],
    )


def test_unpack_reports_unusable_downloads_without_failing(
    spark, landing_zone, tmp_path
):
    assert {
        row.archive_id
        for row in unpack_archives(spark, landing_zone, str(tmp_path)).collect()
    } == {2, 8}
    problems = {
        record["archive_id"]: record["problem"]
        for record in read_json_records(edition(tmp_path) / "unusable_downloads")
    }
    assert problems == {
        4: "corrupt",
        5: "wrong_size",
        6: "corrupt",
        7: "missing",
        9: "no_data_member",
    }


@pytest.mark.parametrize("spread_from", [0, unpack.MIN_BYTES_TO_SPREAD])
def test_unpack_reads_all_records_across_encodings_and_layouts(
    spark, tmp_path, monkeypatch, spread_from
):
    monkeypatch.setattr(unpack, "MIN_BYTES_TO_SPREAD", spread_from)
    long_text = "x" * 3 * CHUNK_BYTES
    # Pad the note so that its CR is the last character of the first chunk.
    boundary_note = "y" * (CHUNK_BYTES - len('Area,Note\na,"\r')) + "\r\nz"
    filler = [("plain", None)] * (CHUNK_BYTES // 4)
    members = [
        (
            '\ufeffArea,Note\r\n Île ,"a ""b"",\r\nc"\r\n"",NULL\r\n',
            [(" Île ", 'a "b",\r\nc'), (None, "NULL")],
        ),
        (
            ("Area\nÃ©\n" + "plain\n" * len(filler) + "Île").encode("latin-1"),
            [("Ã©", None), *filler, ("Île", None)],
        ),
        (
            "Area,Note\n" + "plain,\n" * len(filler) + "short\n\nlong,1,2\n",
            [*filler, ("short", None), ("long", "1")],
        ),
        (f"Note,Other,Area\n{long_text},1,a\n", [("a", long_text)]),
        (f'Area,Note\na,"{boundary_note}"\n', [("a", boundary_note)]),
        ("Area,Note\n", []),
        ("", []),
    ]
    archives = [
        make_download(
            archive_id,
            make_zip(
                {
                    "readme": "",
                    DATA_MEMBER: body,
                    f"Second_{DATA_MEMBER}": "Area\nignored\n",
                }
            ),
        )
        for archive_id, (body, _) in enumerate(members)
    ]
    staged_df = unpack_archives(spark, write_tables(tmp_path, landed_archives=archives))
    expected = [
        (archive_id, row_no, *row)
        for archive_id, (_, rows) in enumerate(members)
        for row_no, row in enumerate(rows, 1)
    ]
    assert (
        sorted(
            map(
                tuple,
                staged_df.select("archive_id", "row_no", "area", "note").collect(),
            )
        )
        == expected
    )


CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\0",
    "\\",
    "\ufeff",
]


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=60).map("".join),
    st.sampled_from([1, 2, 3, 7, 20, CHUNK_BYTES]),
)
def test_chunked_parsing_matches_csv_module_for_any_chunk_size(body, chunk_size):
    chunks = split_into_chunks(io.BytesIO(f"A,B\n{body}".encode()), "utf-8", chunk_size)
    parsed_chunks = list(
        map(CsvMemberSpec(".csv", {"A": "a", "B": "b"}).columns, chunks)
    )
    actual = [
        row
        for columns in parsed_chunks
        for row in zip(*(columns[name].to_pylist() for name in ("a", "b", "surplus")))
    ]
    assert [
        row_no for columns in parsed_chunks for row_no in columns["row_no"].to_pylist()
    ] == list(range(1, len(actual) + 1))
    records = filter(None, csv.reader(io.StringIO(body, newline="")))
    padded = (record + [""] * (2 - len(record)) for record in records)
    assert actual == [
        (a or None, b or None, ",".join(rest) if rest else None)
        for a, b, *rest in padded
    ]


def test_parses_member_in_parallel_and_numbers_records_in_file_order(spark):
    notes = [
        f'a "{i}" inch\r\npipe, ' * 20 if i % 3 else f'{i}" pipe'
        for i in range(1, 30_000)
    ]
    lines = (
        make_csv_text([], [note]) if "," in note else f"{note}\n\n" for note in notes
    )
    schema = (
        "archive_id bigint, domain string, latin1_members array<int>, content binary"
    )
    archive_df = create_literal_df(
        spark,
        [(1, "QCL", [], make_zip({"big.csv": "Note\n" + "".join(lines)}))],
        schema,
    )
    records_df = read_members(
        archive_df, {"data": CsvMemberSpec(".csv", {"Note": "note"})}, spread_over=4
    )
    rows = sorted(
        records_df.selectExpr(
            "row_no", "note", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row[:2] for row in rows] == list(enumerate(notes, start=1)) and len(
        {row.task for row in rows}
    ) > 2


@pytest.mark.parametrize(
    "content, status", [(None, "missing"), (b"", "corrupt"), (make_zip({}), "sound")]
)
def test_audits_landing_zone_with_no_archive_members(spark, tmp_path, content, status):
    data_dir = write_tables(tmp_path, landed_archives=[make_download(1, content)])
    assert archive_manifest(spark, data_dir).first().file_status == status
    assert unpack_archives(spark, data_dir).isEmpty()


def is_sound(row):
    content = io.BytesIO(row["content"] or b"")
    has_valid_size = row["expected_bytes"] in (None, 0, len(content.getvalue()))
    return (
        has_valid_size
        and zipfile.is_zipfile(content)
        and zipfile.ZipFile(content).testzip() is None
    )


def reference_current_archives(data_dir):
    valid_downloads = filter(is_sound, read_rows(data_dir, "landed_archives"))
    return {
        row["file_name"]: row
        for row in sorted(
            valid_downloads, key=itemgetter("downloaded_at", "archive_id")
        )
    }


def reference_release_dates(data_dir):
    entries = []
    for document in read_rows(data_dir, "catalogue_docs"):
        with suppress(TypeError, ValueError, KeyError):
            entries += json.loads(document["body"])["Datasets"]["Dataset"]
    return dict(
        sorted(
            (entry["DatasetCode"], entry["DateUpdate"])
            for entry in entries
            if entry["DateUpdate"]
        )
    )


def test_audit_matches_reference_implementation(spark, sample_dir):
    current_archives = reference_current_archives(sample_dir)
    release_dates = reference_release_dates(sample_dir)
    pinned_hashes = {
        row["file_name"]: row["sha256"] for row in read_rows(sample_dir, "release_pins")
    }
    hashes = {name: sha256(row["content"]) for name, row in current_archives.items()}
    expected = [
        (
            name,
            row["archive_id"],
            hashes[name],
            {None: "new", hashes[name]: "pinned"}.get(
                pinned_hashes.get(name), "mismatch"
            ),
        )
        for name, row in current_archives.items()
    ]
    manifest_df = archive_manifest(spark, sample_dir)
    for current_df in (
        manifest_df.filter("is_current"),
        stream_landing_zone(spark, sample_dir).dropna(),
    ):
        assert_same_rows(
            current_df.select(
                "file_name", "archive_id", "sha256", "pin_status"
            ).collect(),
            expected,
        )
    assert all(
        row.catalogue_date_update == release_dates.get(row.domain)
        for row in manifest_df.collect()
    )
    assert (
        dict(
            upsert_release_pins(spark, sample_dir)
            .select("file_name", "sha256")
            .collect()
        )
        == pinned_hashes | hashes
    )


def reference_unpack_archives(data_dir):
    current_archives = map(
        itemgetter("archive_id", "domain", "content"),
        reference_current_archives(data_dir).values(),
    )
    for archive_id, domain, content in sorted(current_archives):
        archive = zipfile.ZipFile(io.BytesIO(content))
        body = next(
            (
                archive.read(name)
                for name in archive.namelist()
                if name.endswith("(Normalized).csv")
            ),
            b"",
        )
        text = body.decode(
            "latin-1" if "\ufffd" in body.decode(errors="replace") else "utf-8-sig"
        )
        for row_no, record in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), start=1
        ):
            fields = {
                column: record.get(header) or None
                for header, column in RECORD_FIELDS.items()
            }
            yield {
                "archive_id": archive_id,
                "row_no": row_no,
                "domain": domain,
                **fields,
            }


def test_unpack_matches_reference_implementation(spark, sample_dir):
    records = sorted(unpack_archives(spark, sample_dir).collect())
    assert [row.asDict() for row in records] == list(
        reference_unpack_archives(sample_dir)
    )


def test_loaded_warehouse_matches_reference_sql(spark, sample_dir, tmp_path):
    records = [
        {**record, "row_id": row_id}
        for row_id, record in enumerate(reference_unpack_archives(sample_dir))
    ]
    lookups = {
        name: read_rows(sample_dir, name) for name in ("domain_specs", "geo_lookup")
    }
    reference_dir = write_tables(tmp_path / "in", staged_rows=records, **lookups)
    summary_df = load_warehouse(spark, sample_dir, f"{tmp_path}/out")
    warehouse_dir = str(edition(tmp_path / "out"))

    assert_matches_sql(
        read_table(spark, warehouse_dir, "dim_area"), "area_dimension", reference_dir
    )
    counters_df = read_table(spark, warehouse_dir, "dim_domain").drop(
        "n_archives", "n_areas", "n_items", "abs_value_sum"
    )
    assert_matches_sql(counters_df, "load_counters", reference_dir)
    with connect_duckdb(reference_dir) as connection:
        facts = connection.sql(statement("normalize_observations")).select(
            "* EXCLUDE (row_id)"
        )
        assert_same_rows(
            read_table(spark, warehouse_dir, "observation")
            .select(*facts.columns)
            .collect(),
            facts.fetchall(),
        )
        expected_stats = facts.aggregate(
            "domain, count(DISTINCT area_code), count(DISTINCT item_code), sum(abs(value))"
        )
        stats_df = summary_df.filter("rows_loaded > 0").select(
            "domain", "n_areas", "n_items", "abs_value_sum"
        )
        assert_same_rows(stats_df.collect(), expected_stats.fetchall())


def test_load_counts_all_records_and_replaces_previous_warehouse(spark, tmp_path):
    specs = [make_domain_spec("QCL", [5510]), make_domain_spec("FS")]
    out_dir = f"{tmp_path}/out"
    load_warehouse(
        spark,
        write_tables(
            tmp_path / "old",
            landed_archives=[make_download(1, FIRST_ARCHIVE, domain="FS")],
            domain_specs=specs,
        ),
        out_dir,
    )
    archives = [
        make_download(2, SECOND_ARCHIVE),
        make_download(1, FIRST_ARCHIVE),
        make_download(3, make_zip({"readme": ""})),
        make_download(4, FIRST_ARCHIVE, domain="ZZ"),
    ]
    summary_df = load_warehouse(
        spark,
        write_tables(tmp_path / "new", landed_archives=archives, domain_specs=specs),
        out_dir,
    )

    assert_same_rows(
        summary_df.collect(),
        [("QCL", 3, 7, 2, 2, 1, 0, 2, 1, 1, 210.0), ("FS", *[0] * 9, 0.0)],
    )
    assert_same_rows(
        spark.sql("SELECT year, production_t FROM v_production").collect(),
        [(2020, 100.0), (2021, 110.0)],
    )
    assert spark.table("v_food_security").isEmpty()
    warehouse_dir = str(edition(out_dir))
    assert_same_rows(
        read_table(spark, warehouse_dir, "dim_flag").collect(),
        [("QCL", "A", "Official"), ("QCL", "E", "Estimated")],
    )
    assert sorted(
        json.loads(row["counters"])["rows_raw"]
        for row in read_rows(warehouse_dir, "load_log")
    ) == [0, 7]
    first_row = provenance_report(spark, warehouse_dir).first()
    assert (first_row.file_name, first_row.sha256_prefix, first_row.rows_loaded) == (
        "qcl_1.zip",
        sha256(FIRST_ARCHIVE)[:12],
        2,
    )


@pytest.mark.parametrize(
    "streamed_above", [len(SECOND_ARCHIVE), landing_files.MAX_CELL_BYTES]
)
def test_loads_archives_from_landing_directory(
    spark, tmp_path, monkeypatch, streamed_above
):
    monkeypatch.setattr(landing_files, "MAX_CELL_BYTES", streamed_above)
    landing_dir = tmp_path / "landing"
    (landing_dir / "later").mkdir(parents=True)
    for name, content in {
        "later/qcl_1.zip": FIRST_ARCHIVE,
        "qcl_2.zip": SECOND_ARCHIVE,
        "qcl_3.zip": BAD_CHECKSUM_ARCHIVE,
        "notes.txt": b"x",
    }.items():
        (landing_dir / name).write_bytes(content)
        os.utime(
            landing_dir / name, (0, datetime(2026, 3, 8, 2, 30, tzinfo=UTC).timestamp())
        )
    data_dir = write_tables(tmp_path, domain_specs=[make_domain_spec("QCL", [5510])])

    downloads_df = read_downloads(spark, data_dir, str(landing_dir)).select(
        "archive_id", "domain", "file_name", "downloaded_at"
    )
    assert_same_rows(
        downloads_df.collect(),
        [(n, "QCL", f"qcl_{n}.zip", datetime(2026, 3, 8, 2, 30)) for n in (1, 2, 3)],
    )
    streamed_df = read_downloads(spark, data_dir, str(landing_dir)).dropna(
        subset=["location"]
    )
    assert streamed_df.count() == sum(
        len(content) > streamed_above
        for content in (FIRST_ARCHIVE, SECOND_ARCHIVE, BAD_CHECKSUM_ARCHIVE)
    )
    summary = load_warehouse(spark, data_dir, landing_dir=str(landing_dir)).first()
    assert (summary.n_archives, summary.abs_value_sum) == (2, 210.0)


def test_empty_landing_file_is_marked_corrupt_and_listed_for_refetch(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    (landing_dir / "qcl_1 + 100%.zip").write_bytes(FIRST_ARCHIVE)
    (landing_dir / "qcl_2.zip").touch()
    manifest_df = archive_manifest(
        spark, write_tables(tmp_path), f"{tmp_path}/out", str(landing_dir)
    )
    assert_same_rows(
        manifest_df.select(
            "file_name", "size_bytes", "sha256", "file_status"
        ).collect(),
        [
            ("qcl_1 + 100%.zip", len(FIRST_ARCHIVE), sha256(FIRST_ARCHIVE), "sound"),
            ("qcl_2.zip", 0, sha256(b""), "corrupt"),
        ],
    )
    assert [
        record["file_name"]
        for record in read_json_records(edition(tmp_path / "out") / "refetch")
    ] == ["qcl_2.zip"]


@pytest.mark.parametrize("streamed_above", [1, landing_files.MAX_CELL_BYTES])
def test_supports_landing_directory_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch, streamed_above
):
    monkeypatch.setattr(landing_files, "MAX_CELL_BYTES", streamed_above)
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips/qcl_1 é.zip").write_bytes(FIRST_ARCHIVE)
    (tmp_path / "zips/qcl_2 é.zip").touch()
    # Hadoop caches mount tables by name, so each test case needs a unique one.
    mount_table = f"farm{streamed_above}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mount", tmp_path.as_uri()
    )
    data_dir = write_tables(tmp_path, domain_specs=[make_domain_spec("QCL", [5510])])
    landing_dir = f"viewfs://{mount_table}/mount/zips"
    manifest_df = archive_manifest(spark, data_dir, landing_dir=landing_dir).select(
        "file_name", "file_status"
    )
    assert dict(manifest_df.collect()) == {
        "qcl_1 é.zip": "sound",
        "qcl_2 é.zip": "corrupt",
    }
    assert (
        load_warehouse(
            spark, data_dir, f"viewfs://{mount_table}/mount/out", landing_dir
        )
        .first()
        .abs_value_sum
        == 210
    )


def test_records_with_extra_fields_are_reported_and_excluded_from_facts(
    spark, tmp_path
):
    malformed_lines = (
        f"2,'004,Aland,15,Wheat,5510,{year},1,204,A,\n" for year in (2021, 2040)
    )
    members = {
        DATA_MEMBER: make_csv_text(RECORDS[:1]) + "".join(malformed_lines),
        "All_Flags.csv": "Flag, Description\nA,Official, and checked\n",
    }
    data_dir = write_tables(
        tmp_path,
        landed_archives=[make_download(1, make_zip(members))],
        domain_specs=[make_domain_spec("QCL")],
    )
    assert unpack_archives(spark, data_dir, f"{tmp_path}/staged").count() == 3
    reported = read_json_records(edition(tmp_path / "staged") / "overlong_records")
    assert [(record["archive_id"], record["row_no"]) for record in reported] == [
        (1, 2),
        (1, 3),
    ]
    summary = load_warehouse(spark, data_dir, f"{tmp_path}/out").first()
    assert (
        summary.rows_raw,
        summary.rows_loaded,
        summary.rows_dropped_invalid,
        summary.abs_value_sum,
    ) == (3, 1, 1, 100)
    assert summary.rows_dropped_filter == 1
    assert (
        read_rows(edition(tmp_path / "out"), "dim_flag")[0]["description"]
        == "Official, and checked"
    )
