"""Full refresh: rebuild the warehouse from the current archives and count every dropped record."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, count, isnotnull, lit, when

from granary.ingest.dimensions import (
    build_area_dimension,
    build_flag_dimension,
    build_item_and_element_dimensions,
)
from granary.ingest.manifest import DATA_MEMBER, LEGEND_MEMBER, audit_downloads
from granary.ingest.normalize import (
    build_domain_counters,
    deduplicate_facts,
    validate_records,
    load_log,
    outcome_counts,
)
from granary.ingest.unpack import unpack_current_downloads
from granary.sources.archives import EXTRA_FIELDS_COLUMN
from granary.sources.buckets import choose_bucket_count
from granary.sources.editions import versioned_output
from granary.sources.landing import read_downloads, read_geography
from granary.sources.tables import (
    conform_to_schema,
    read_table,
    write_bucketed_facts,
    write_table,
    write_tables,
)
from granary.warehouse import Warehouse
from granary.warehouse.inventory import summarize_domains
from granary.warehouse.views import register_views
from granary.workspace import run_in_parallel, scratch_folder

FILE_ORDER_COLUMNS = ["archive_id", "row_no"]


def write_warehouse(
    downloads: DataFrame,
    manifest: DataFrame,
    specs: DataFrame,
    geography: DataFrame,
    folder: str,
) -> DataFrame:
    """Write facts, dimensions, specs, provenance and a load log into an empty data folder; return ``dim_domain``."""
    spark = downloads.sparkSession
    start_time = time.monotonic()
    source_files = manifest.filter("is_current").join(specs, "domain", "left_semi")
    unpacked = unpack_current_downloads(
        downloads, source_files, {"data": DATA_MEMBER, "legend": LEGEND_MEMBER}
    )
    with scratch_folder(spark, "staging") as staging_dir:
        # Stage the records so that archives are unpacked and parsed once, and each table reads only the columns it needs.
        staged = write_table(
            _validate_unpacked_records(unpacked, specs), staging_dir, "judged"
        )
        validated = staged.filter("member = 'data'")
        legends = staged.filter("member = 'legend'")
        writers = [
            partial(
                write_bucketed_facts,
                deduplicate_facts(validated, FILE_ORDER_COLUMNS),
                folder,
                choose_bucket_count(staged.count()),
            ),
            partial(_write_code_dimensions, validated, legends, folder),
            partial(
                write_table,
                build_area_dimension(validated, FILE_ORDER_COLUMNS, geography),
                folder,
                "dim_area",
            ),
            partial(
                write_tables,
                spark,
                folder,
                source_files=conform_to_schema(source_files, "source_files"),
                domain_specs=specs,
            ),
        ]
        facts, *_ = run_in_parallel(spark, writers)
        domains = write_table(
            _build_domain_dimension(specs, source_files, validated, facts),
            folder,
            "dim_domain",
        )
    write_table(
        load_log(domains, seconds=time.monotonic() - start_time), folder, "load_log"
    )
    return domains


def _validate_unpacked_records(unpacked: DataFrame, specs: DataFrame) -> DataFrame:
    """Validate records, handling extra fields caused by unquoted commas.

    A data record with extra fields has shifted columns, so it is marked invalid unless it already has a drop reason.
    In a legend record, the extra fields are part of the description and are appended to it.
    """
    extra_field_updates = {
        "drop_reason": coalesce(
            "drop_reason", when(isnotnull(EXTRA_FIELDS_COLUMN), "invalid")
        ),
        "description": coalesce(
            concat("description", lit(","), EXTRA_FIELDS_COLUMN), "description"
        ),
    }
    return (
        validate_records(unpacked, specs)
        .withColumns(extra_field_updates)
        .drop("sent", EXTRA_FIELDS_COLUMN)
    )


def _write_code_dimensions(judged: DataFrame, legends: DataFrame, folder: str) -> None:
    items, elements = build_item_and_element_dimensions(judged, FILE_ORDER_COLUMNS)
    flags = build_flag_dimension(legends, FILE_ORDER_COLUMNS)
    write_tables(
        judged.sparkSession,
        folder,
        dim_item=items,
        dim_element=elements,
        dim_flag=flags,
    )


def _build_domain_dimension(
    specs: DataFrame, archives: DataFrame, judged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build ``dim_domain`` with input and output counts per domain. Output counts come from the written files."""
    counts = (
        archives.groupBy("domain")
        .agg(count("*").alias("n_archives"))
        .join(judged.groupBy("domain").agg(*outcome_counts(lit(1))), "domain", "left")
        .join(
            summarize_domains(facts).withColumnRenamed("n_facts", "rows_loaded"),
            "domain",
            "left",
        )
        .fillna(0)
    )
    return conform_to_schema(build_domain_counters(specs, counts), "dim_domain")


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    geography_csv: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse as a new version under ``out_dir``, register its SQL views and return its counters.

    A key duplicated across a domain's archives is loaded from the archive with the lowest ID. Pins are not verified
    here; the build verifies them before loading.
    """
    downloads = read_downloads(spark, data_dir, landing_dir)
    specs = read_table(spark, data_dir, "domain_specs")
    geography = read_geography(spark, data_dir, geography_csv)
    with versioned_output(spark, out_dir, "warehouse") as folder:
        domains = write_warehouse(
            downloads, audit_downloads(downloads), specs, geography, folder
        )
    register_views(Warehouse.open(spark, folder))
    return domains.drop("domain_name")
