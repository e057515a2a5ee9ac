"""Streaming upserts into a fact table from raw records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from granary.ingest.normalize import deduplicate_facts, validate_records
from granary.ingest.releases import ReleaseScope
from granary.operators.joins import broadcast_if_small
from granary.sources.buckets import (
    ROWS_PER_BUCKET,
    choose_bucket_count,
    record_buckets,
    read_bucket_count,
)
from granary.sources.tables import (
    FACT_COLUMNS,
    FACT_KEY,
    FACT_ORDER,
    SCHEMAS,
    read_table,
)
from granary.streaming.arrivals import DEFAULT_BATCHES, run_available_now, stream_table
from granary.streaming.batch_log import BatchLog
from granary.workspace import materialize, new_shared_path


class StreamingFactTable:
    """A merge-on-read fact table under ``folder`` that keeps the row with the lowest ``row_id`` per key.

    Merges are append-only. They write facts with a new key and facts that supersede an existing one, whose ``row_id``
    is recorded in ``displaces``. Only the buckets for the batch's areas are scanned. ``expected_rows`` determines the
    bucket count of a new table; buckets that exceed ``rows_per_bucket`` are split during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expected_rows: int = 0,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        schema = f"{SCHEMAS['observation']}, row_id bigint, displaces bigint"
        initial_buckets = choose_bucket_count(expected_rows, rows_per_bucket)
        buckets = read_bucket_count(spark, folder) or record_buckets(
            spark, folder, initial_buckets
        )
        self.log = BatchLog(
            spark,
            f"{folder}/facts",
            schema,
            _drop_superseded_facts,
            buckets,
            FACT_ORDER,
            rows_per_bucket,
        )

    def merge(self, validated_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of validated records into the facts written by earlier batches."""
        incoming_df = materialize(deduplicate_facts(validated_df, ["row_id"]))
        prior_df = ReleaseScope(incoming_df).inside(
            self.log.read(near=incoming_df).filter(col("batch_id") < batch_id)
        )
        existing_df = prior_df.groupBy(*FACT_KEY).agg(
            F.min("row_id").alias("displaces")
        )
        changes_df = incoming_df.join(existing_df, FACT_KEY, "left").filter(
            "displaces IS NULL OR row_id < displaces"
        )
        self.log.write(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current fact for each key."""
        return _drop_superseded_facts(self.log.read()).select(*FACT_COLUMNS, "row_id")


def _drop_superseded_facts(written: DataFrame) -> DataFrame:
    """Drop superseded facts. There are usually few enough to broadcast their IDs and avoid a shuffle."""
    superseded_df = written.selectExpr("displaces AS row_id").dropna()
    return written.join(
        broadcast_if_small(superseded_df, superseded_df.count()), "row_id", "left_anti"
    )


def stream_load_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the staged rows into a fact table in micro-batches and return it. The result matches a batch load."""
    job_dir = out_dir or new_shared_path(spark, "streamed-facts")
    fact_table = StreamingFactTable(
        spark, job_dir, read_table(spark, data_dir, "staged_rows").count()
    )
    specs_df = read_table(spark, data_dir, "domain_specs")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.merge(validate_records(batch_df, specs_df), batch_id)

    run_available_now(
        stream_table(
            spark, data_dir, "staged_rows", job_dir, batches
        ).writeStream.foreachBatch(merge_batch),
        job_dir,
    )
    return fact_table.read()
