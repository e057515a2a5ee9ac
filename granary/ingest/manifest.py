"""Landing zone audit: validate downloads, select the current one for each file and check it against its pin."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    from_json,
    inline,
    isnull,
    struct,
    when,
)

from granary.functions.text import first_matching_label, is_json_object
from granary.sources.archives import CsvMemberSpec, archive_inspection_expr
from granary.sources.editions import versioned_output
from granary.sources.exports import read_json, write_json
from granary.sources.landing import read_catalogue, read_downloads
from granary.sources.tables import RECORD_FIELDS, read_table
from granary.workspace import run_in_parallel, materialize

DATA_MEMBER = CsvMemberSpec("(Normalized).csv", RECORD_FIELDS)
LEGEND_MEMBER = CsvMemberSpec(
    "_Flags.csv", {"Flag": "flag", "Description": "description"}
)

CATALOGUE_SCHEMA = (
    "Datasets struct<Dataset: array<struct<DatasetCode: string, DateUpdate: string>>>"
)
MANIFEST_SCHEMA = (
    "archive_id bigint, domain string, file_name string, source_url string, expected_bytes bigint, "
    "server_last_modified string, downloaded_at timestamp_ntz, size_bytes bigint, sha256 string, file_status string, "
    "has_data boolean, latin1_members array<int>, is_current boolean, pin_status string, catalogue_date_update string"
)


def inspect_downloads(downloads: DataFrame) -> DataFrame:
    """Replace each download's content with its size, hash, ``file_status``, ``has_data`` and ``latin1_members``.

    This is the only audit step that reads file content. It needs no shuffle, so it also works on streaming DataFrames.
    """
    failure_conditions = {
        "missing": isnull("found.size_bytes"),
        "wrong_size": expr("expected_bytes > 0 AND expected_bytes != found.size_bytes"),
        "corrupt": isnull("found.members"),
    }
    inspection_columns = {
        "size_bytes": col("found.size_bytes"),
        "sha256": col("found.sha256"),
        "file_status": first_matching_label(failure_conditions, "sound"),
        "has_data": exists(
            "found.members", lambda name: name.endswith(DATA_MEMBER.suffix)
        ),
        "latin1_members": col("found.latin1_members"),
    }
    inspected = downloads.withColumn("found", archive_inspection_expr(downloads))
    return inspected.withColumns(inspection_columns).drop(
        "content", "location", "found"
    )


def latest_valid_download() -> Column:
    """Return an aggregate expression for ``downloaded_at, archive_id, sha256`` of a file's latest valid download."""
    return F.max(
        when(
            col("file_status") == "sound",
            struct("downloaded_at", "archive_id", "sha256"),
        )
    )


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Inspect downloads and add ``is_current``, which marks the download to load for each file."""
    inspected = materialize(inspect_downloads(downloads))
    current = inspected.groupBy("file_name").agg(
        latest_valid_download()["archive_id"].alias("archive_id")
    )
    current_flags = current.selectExpr("archive_id", "true AS is_current")
    return inspected.join(current_flags, "archive_id", "left").fillna(
        False, ["is_current"]
    )


def with_pin_status(files: DataFrame, pins: DataFrame, is_valid: Column) -> DataFrame:
    """Add ``pin_status`` to valid files: ``new``, ``pinned``, or ``mismatch`` if the hash differs from the pin."""
    status = first_matching_label(
        {"new": isnull("_pinned"), "pinned": col("_pinned") == col("sha256")},
        "mismatch",
    )
    joined = files.join(
        pins.selectExpr("file_name", "sha256 AS _pinned"), "file_name", "left"
    )
    return joined.withColumn("pin_status", when(is_valid, status)).drop("_pinned")


def parse_release_dates(catalogue_docs: DataFrame) -> DataFrame:
    """Return each domain's latest ``catalogue_date_update``, skipping truncated documents even if they partly parse."""
    complete_docs = catalogue_docs.filter(is_json_object("body"))
    datasets = complete_docs.select(
        inline(from_json("body", CATALOGUE_SCHEMA)["Datasets"]["Dataset"])
    )
    by_domain = datasets.groupBy(col("DatasetCode").alias("domain"))
    return by_domain.agg(F.max("DateUpdate").alias("catalogue_date_update"))


def build_manifest(
    spark: SparkSession, data_dir: str, pins: DataFrame, landing_dir: str | None = None
) -> DataFrame:
    """Build one ``MANIFEST_SCHEMA`` row per download. Invalid files and pin mismatches are reported without raising."""
    audited = audit_downloads(read_downloads(spark, data_dir, landing_dir))
    verified = with_pin_status(audited, pins, col("file_status") == "sound")
    return materialize(
        verified.join(
            parse_release_dates(read_catalogue(spark, data_dir, landing_dir)),
            "domain",
            "left",
        )
    )


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Write the manifest and the list of invalid downloads to refetch as JSON."""
    invalid = manifest.filter("file_status != 'sound'").select(
        "archive_id", "file_name", "source_url", "file_status"
    )
    outputs = {"manifest": manifest, "refetch": invalid}
    run_in_parallel(
        manifest.sparkSession,
        (partial(write_json, df, f"{folder}/{name}") for name, df in outputs.items()),
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a manifest written by ``write_manifest``."""
    return read_json(spark, f"{folder}/manifest", MANIFEST_SCHEMA)


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build and write a manifest with each download's hash, integrity status, pin status and catalogue date."""
    manifest = build_manifest(
        spark, data_dir, read_table(spark, data_dir, "release_pins"), landing_dir
    )
    with versioned_output(spark, out_dir, "manifest") as folder:
        write_manifest(manifest, folder)
    audit_columns = ("file_status", "is_current", "pin_status", "catalogue_date_update")
    return manifest.select(
        "archive_id", "domain", "file_name", "size_bytes", "sha256", *audit_columns
    )
