"""Provenance of a loaded warehouse: its source files and the counts of loaded and dropped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, substring

from granary.ingest.normalize import COUNTERS
from granary.sources.tables import read_table

HASH_PREFIX_LENGTH = 12


def _read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files").join(
        read_table(spark, data_dir, "dim_domain"), "domain"
    )


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded file with its domain's ingestion counters, using the dashboard column names."""
    return _read_sources(spark, data_dir).selectExpr(
        "domain",
        "domain_name AS name",
        "file_name AS source_file",
        "source_url",
        "sha256",
        "server_last_modified",
        "catalogue_date_update",
        "downloaded_at",
        *COUNTERS,
    )


def provenance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded file with a short hash and its domain's ingestion counters, by descending rows loaded."""
    short_hash = substring("sha256", 1, HASH_PREFIX_LENGTH).alias("sha256_prefix")
    columns = (
        "domain",
        "domain_name",
        "file_name",
        short_hash,
        "server_last_modified",
        *COUNTERS,
    )
    return (
        _read_sources(spark, data_dir)
        .select(*columns)
        .orderBy(desc("rows_loaded"), "domain", "file_name")
    )
