"""Streaming ingestion monitors: download status, hourly counters and alerts on large revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit

from granary.functions import alias_columns
from granary.functions.numeric import revision_pct
from granary.ingest.manifest import (
    latest_valid_download,
    inspect_downloads,
    with_pin_status,
)
from granary.ingest.normalize import validate_records, outcome_counts, usable
from granary.ingest.releases import ReleaseScope, get_or_create_fact_table
from granary.sources import filesystem
from granary.sources.buckets import BucketedTable
from granary.sources.tables import FACT_KEY, read_table, table_path
from granary.streaming.arrivals import (
    DEFAULT_BATCHES,
    run_available_now,
    maintain_aggregate,
    stream_table,
)
from granary.streaming.batch_log import BatchLog
from granary.workspace import materialize, new_shared_path

ALERT_SCHEMA = (
    "row_id bigint, domain string, area_code bigint, item_code string, element_code int, year int, "
    "old_value double, new_value double, change_pct double"
)


def stream_landing_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track each file's download counts and latest valid download, and return them with their pin status.

    The state stores hashes, never file content. Pins are compared at read time, so accepting a release takes effect
    immediately.
    """
    job_dir = out_dir or new_shared_path(spark, "landing-zone")
    downloads_df = inspect_downloads(
        stream_table(spark, data_dir, "landed_archives", job_dir, batches)
    )
    state_df = downloads_df.groupBy("file_name").agg(
        *alias_columns(
            n_downloads=count("*"),
            n_damaged=count_if(col("file_status") != "sound"),
            archive_id=latest_valid_download()["archive_id"],
            sha256=latest_valid_download()["sha256"],
        )
    )
    files_df = maintain_aggregate(state_df, ["file_name"], job_dir, "landed_files")
    return with_pin_status(
        files_df, read_table(spark, data_dir, "release_pins"), isnotnull("archive_id")
    )


def stream_hourly_load_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count incoming records by validation outcome for each domain and ``sent_at`` hour.

    Late records are always counted in their event-time hour. The state grows by one small row per domain and hour.
    """
    job_dir = out_dir or new_shared_path(spark, "hourly-counters")
    # Avoid date_trunc: it converts through the session time zone, where some hours do not exist (DST gaps).
    hour_start = expr(
        "timestampadd(HOUR, hour(sent_at), cast(date(sent_at) AS timestamp_ntz)) AS hour_start"
    )
    records_df = stream_table(spark, data_dir, "staged_rows", job_dir, batches)
    validated_df = validate_records(
        records_df, read_table(spark, data_dir, "domain_specs")
    )
    counts_df = validated_df.groupBy("domain", hour_start).agg(*outcome_counts(lit(1)))
    return maintain_aggregate(
        counts_df, ["domain", "hour_start"], job_dir, "hourly_counters"
    )


def find_large_revisions(
    validated_df: DataFrame, fact_table: BucketedTable
) -> DataFrame:
    """Return valid records that differ from the stored fact by more than 10%, as ``ALERT_SCHEMA`` rows.

    The stored side has one row per join key, so adaptive query execution can split skewed keys on the incoming side.
    """
    incoming_df = materialize(
        usable(validated_df).selectExpr("row_id", *FACT_KEY, "value AS new_value")
    )
    pruned_df = fact_table.read(fact_table.parts_of(incoming_df))
    existing_df = (
        ReleaseScope(incoming_df)
        .inside(pruned_df)
        .selectExpr(*FACT_KEY, "value AS old_value")
    )
    revised_df = incoming_df.join(existing_df, FACT_KEY).filter(
        "10 * abs(new_value - old_value) > abs(old_value)"
    )
    return revised_df.withColumn("change_pct", revision_pct("old_value", "new_value"))


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Write an alert for each incoming record that would change a stored fact by more than 10%; return all alerts.

    A plain stream-static join would shuffle the whole fact table for every micro-batch. Instead, a bucketed copy is
    built once and rebuilt if the source files change. Each batch scans only the buckets for its domains and areas.
    """
    job_dir = out_dir or new_shared_path(spark, "revision-alerts")
    alert_log = BatchLog(spark, f"{job_dir}/alerts", ALERT_SCHEMA)
    fingerprint = filesystem.fingerprint_files(
        spark, [table_path(data_dir, "observation")]
    )
    fact_table = get_or_create_fact_table(
        read_table(spark, data_dir, "observation"), f"{job_dir}/warehouse/{fingerprint}"
    )
    specs_df = read_table(spark, data_dir, "domain_specs")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alert_log.write(
            find_large_revisions(validate_records(batch_df, specs_df), fact_table),
            batch_id,
        )

    run_available_now(
        stream_table(
            spark, data_dir, "staged_rows", job_dir, batches
        ).writeStream.foreachBatch(write_alerts),
        job_dir,
    )
    return alert_log.read().drop("batch_id")
