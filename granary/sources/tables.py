"""Table schemas, readers and writers. Each table is a file or directory at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from granary.sources import filesystem
from granary.sources.catalog import ExternalTableSpec, write_clustered
from granary.workspace import run_in_parallel

# Maps the publisher's bulk CSV headers to the string columns of a raw record.
RECORD_FIELDS = {
    "Area Code": "area_code",
    "Area Code (M49)": "m49_code",
    "Area": "area",
    "Item Code": "item_code",
    "Item Code (CPC)": "cpc_code",
    "Item": "item",
    "Months Code": "months_code",
    "Months": "months",
    "Element Code": "element_code",
    "Element": "element",
    "Year": "year_label",
    "Source Code": "source_code",
    "Unit": "unit",
    "Value": "value",
    "Flag": "flag",
    "Note": "note",
}

FACT_KEY = ["domain", "area_code", "item_code", "element_code", "year"]
# Key columns in storage sort order. Grouping or joining in this order avoids an extra sort on write.
FACT_ORDER = ["domain", "item_code", "element_code", "area_code", "year"]
FACT_COLUMNS = [*FACT_KEY, "year_label", "value", "flag", "note"]

SCHEMAS = {
    "observation": (
        "domain string, area_code bigint, item_code string, element_code int, year int, "
        "year_label string, value double, flag string, note string"
    ),
    "dim_area": (
        "area_code bigint, m49_code string, area string, is_aggregate int, iso3 string, region string, "
        "subregion string, intermediate_region string, is_ldc int, is_lldc int, is_sids int"
    ),
    "dim_item": "domain string, item_code string, item string, cpc_code string",
    "dim_element": "domain string, element_code int, element string, unit string",
    "dim_flag": "domain string, flag string, description string",
    "dim_domain": (
        "domain string, domain_name string, n_archives bigint, rows_raw bigint, rows_loaded bigint, "
        "rows_dropped_filter bigint, rows_dropped_missing bigint, rows_dropped_invalid bigint, "
        "rows_dropped_dupe bigint, n_areas bigint, n_items bigint, abs_value_sum double"
    ),
    "source_files": (
        "archive_id bigint, domain string, file_name string, source_url string, size_bytes bigint, sha256 string, "
        "server_last_modified string, catalogue_date_update string, downloaded_at timestamp_ntz"
    ),
    "load_log": "run_at timestamp_ntz, domain string, seconds double, counters string",
    "stage_log": "stage string, basis string, status string, n bigint, seconds double, logged_at timestamp_ntz",
    "check_history": (
        "run_at timestamp_ntz, domain string, check_name string, status string, observed double, threshold double, "
        "detail string"
    ),
    "domain_specs": (
        "domain string, load_order int, domain_name string, item_col string, elements array<int>, "
        "source_code string, months_code string"
    ),
    "staged_rows": "row_id bigint, sent_at timestamp_ntz, domain string, "
    + ", ".join(f"{name} string" for name in RECORD_FIELDS.values()),
    "landed_archives": (
        "archive_id bigint, domain string, file_name string, source_url string, expected_bytes bigint, "
        "server_last_modified string, downloaded_at timestamp_ntz, content binary"
    ),
    "release_pins": (
        "file_name string, sha256 string, size_bytes bigint, server_last_modified string, "
        "catalogue_date_update string, pinned_at timestamp_ntz"
    ),
    "catalogue_docs": "doc_id bigint, fetched_at timestamp_ntz, body string",
    "geo_lookup": (
        "line_no bigint, m49_code string, area string, region string, subregion string, "
        "intermediate_region string, iso3 string, ldc string, lldc string, sids string"
    ),
    "flag_legend": "line_no bigint, domain string, flag string, description string",
    "publication_drafts": "record_id bigint, payload_id bigint, block string, record_json string",
    "publish_allowlist": "block string, allowed_fields array<string>, allowed_prefix string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in a data directory."""
    return filesystem.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which skips schema inference and works even with no data files.

    A bucketed fact table is read through the catalog so that the planner can use its bucketing.
    """
    path = table_path(folder, name)
    if name == "observation" and (
        bucketed_spec := ExternalTableSpec.clustered(spark, path, SCHEMAS[name])
    ):
        return bucketed_spec.read(spark).select(*FACT_COLUMNS)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to a table's declared schema, filling missing columns with nulls."""
    return df.to(StructType.fromDDL(SCHEMAS[name]))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back, so that downstream steps scan the files instead of recomputing it."""
    path = table_path(folder, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> list[DataFrame]:
    """Write tables in parallel, using each keyword as the table name, and read them back."""
    return run_in_parallel(
        spark, (partial(write_table, df, folder, name) for name, df in tables.items())
    )


def write_facts(facts: DataFrame, folder: str) -> DataFrame:
    """Write the fact table partitioned by domain and read it back.

    Rows are not repartitioned, so the largest domain is written by all tasks rather than one. Each file is sorted by
    series, so queries can use Parquet page statistics to skip the items they do not need.
    """
    return write_table(
        facts.sortWithinPartitions(*FACT_ORDER),
        folder,
        "observation",
        partition_by="domain",
    )


def write_bucketed_facts(facts: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Like ``write_facts``, but also bucket by area. This costs one shuffle and avoids one in most downstream jobs."""
    write_clustered(
        facts.select(*FACT_COLUMNS), table_path(folder, "observation"), buckets
    )
    return read_table(facts.sparkSession, folder, "observation")
