"""Readers for inputs that arrive as raw files instead of tables: archives, the catalogue and the geography lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from granary.operators.joins import broadcast_if_small
from granary.operators.sets import create_literal_df, union_all
from granary.sources import filesystem
from granary.sources.archives import can_stream
from granary.sources.tables import read_table

# Spark loads each file into a single cell, and a task holds several copies of it. Larger files are streamed instead.
MAX_CELL_BYTES = 128 << 20

# Maps the headers of the United Nations M49 table to geography lookup columns.
M49_HEADERS = {
    "M49 Code": "m49_code",
    "Country or Area": "area",
    "Region Name": "region",
    "Sub-region Name": "subregion",
    "Intermediate Region Name": "intermediate_region",
    "ISO-alpha3 Code": "iso3",
    "Least Developed Countries (LDC)": "ldc",
    "Land Locked Developing Countries (LLDC)": "lldc",
    "Small Island Developing States (SIDS)": "sids",
}


def read_downloads(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read the ``landed_archives`` table or, if ``landing_dir`` is given, the zip files under it in the same shape.

    File names start with the domain, as in ``qcl_00003.zip``. Archive IDs are assigned in path order, and modification
    time is used as the download time. Spark reads the files with its own credentials, so any file system it supports
    works. Files larger than ``MAX_CELL_BYTES`` get a ``location`` instead of ``content``, provided that tasks can
    stream them. Otherwise Spark loads those too, up to its 2 GB limit.
    """
    if landing_dir is None:
        return read_table(spark, data_dir, "landed_archives")
    files_df = spark.read.load(
        landing_dir,
        format="binaryFile",
        pathGlobFilter="*.zip",
        recursiveFileLookup=True,
    )
    urls = sorted(files_df.inputFiles())
    listing_df = create_literal_df(
        spark, enumerate(urls, start=1), "archive_id bigint, source_url string"
    )
    listing_df = listing_df.withColumn("file", _normalize_file_url("source_url"))
    archives_df = files_df.withColumn(
        "file", _normalize_file_url("_metadata.file_path")
    ).join(broadcast_if_small(listing_df, len(urls)), "file")
    metadata_cols = "archive_id", "source_url", "unix_millis(modificationTime) AS ms"
    is_inline = col("length") <= MAX_CELL_BYTES
    if (
        oversized_url := archives_df.filter(~is_inline)
        .agg(F.min("source_url"))
        .first()[0]
    ) and not can_stream(oversized_url):
        is_inline = lit(True)

    # Spark returns no row for an empty file, but empty downloads still need to be reported and retried.
    empty_files = (
        listing_df.join(archives_df, "archive_id", "left_anti").drop("file").collect()
    )
    empty_file_rows = (
        (*file, filesystem.get_modification_time_ms(spark, file.source_url), b"", None)
        for file in empty_files
    )
    download_dfs = [
        archives_df.filter(is_inline).selectExpr(
            *metadata_cols, "content", "string(NULL) AS location"
        ),
        archives_df.filter(~is_inline).selectExpr(
            *metadata_cols, "binary(NULL) AS content", "source_url AS location"
        ),
        create_literal_df(
            spark,
            empty_file_rows,
            "archive_id bigint, source_url string, ms bigint, content binary, location string",
        ),
    ]
    return (
        union_all(download_dfs)
        .withColumn(
            "file_name",
            expr(
                "url_decode(replace(substring_index(source_url, '/', -1), '+', '%2B'))"
            ),
        )
        .selectExpr(
            "archive_id",
            "upper(regexp_extract(file_name, '^[A-Za-z0-9]*', 0)) AS domain",
            "file_name",
            "source_url",
            "cast(NULL AS bigint) AS expected_bytes",
            "cast(NULL AS string) AS server_last_modified",
            "TIMESTAMP_NTZ '1970-01-01' + ms * INTERVAL '0.001' SECOND AS downloaded_at",
            "content",
            "location",
        )
    )


def _normalize_file_url(url_col: str) -> Column:
    """Collapse the slashes after a URL's scheme, since file listings and scans use different numbers of them."""
    return regexp_replace(url_col, "^([^:/]+):/+", "$1:/")


def read_catalogue(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read the ``body`` of each fetched catalogue from ``catalogue_docs`` and any JSON files under ``landing_dir``."""
    bodies_df = read_table(spark, data_dir, "catalogue_docs").select("body")
    if landing_dir is None:
        return bodies_df
    return bodies_df.union(
        spark.read.text(
            landing_dir,
            wholetext=True,
            pathGlobFilter="*.json",
            recursiveFileLookup=True,
        )
    )


def read_geography(
    spark: SparkSession, data_dir: str, csv_file: str | None = None
) -> DataFrame:
    """Read the ``geo_lookup`` table or, if given, a CSV file whose header uses its column names or ``M49_HEADERS``.

    All CSV fields are read as strings to preserve leading zeros in codes.
    """
    if csv_file is None:
        return read_table(spark, data_dir, "geo_lookup")
    # A multi-line CSV file is read sequentially by a single task, so the generated IDs follow file order.
    lookup_df = spark.read.csv(
        csv_file, header=True, escape='"', multiLine=True
    ).withColumnsRenamed(M49_HEADERS)
    return lookup_df.select(
        (monotonically_increasing_id() + 1).alias("line_no"), *M49_HEADERS.values()
    )
