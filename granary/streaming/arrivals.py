"""Helpers for reading a table as a file stream and running a streaming query over all available data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from granary.operators.sets import first_per_key
from granary.sources import filesystem
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.tables import SCHEMAS, read_table, table_path
from granary.streaming.batch_log import BatchLog
from granary.workspace import choose_partition_count

DEFAULT_BATCHES = 3
# A large backlog is split into extra batches, so that at most this many files are reprocessed after a failure.
MAX_FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Read a table as a stream, splitting its current files into about ``batches`` micro-batches.

    A directory is streamed in place, and files added later are picked up. A single-file table is assumed to be
    complete and is split once into several files under ``job_dir``.
    """
    path = table_path(data_dir, name)
    if not filesystem.is_directory(spark, path):
        path = _split_into_batch_files(
            read_table(spark, data_dir, name), f"{job_dir}/inbox", batches
        )
    n_files = len(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    files_per_batch = min(max(1, math.ceil(n_files / batches)), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _split_into_batch_files(df: DataFrame, staging_dir: str, batches: int) -> str:
    spark = df.sparkSession
    version_dir = get_latest_version(spark, staging_dir)
    if version_dir is None:
        rows_per_batch = math.ceil(df.count() / batches)
        rows_per_file = math.ceil(
            rows_per_batch / choose_partition_count(spark, rows_per_batch)
        )
        with new_edition(spark, staging_dir) as version_dir:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{version_dir}/files"
            )
    return f"{version_dir}/files"


def run_available_now(writer: DataStreamWriter, job_dir: str) -> None:
    """Process all available data, checkpointing under ``job_dir``."""
    writer.option("checkpointLocation", f"{job_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def maintain_aggregate(
    agg_df: DataFrame, keys: list[str], job_dir: str, name: str
) -> DataFrame:
    """Write a streaming aggregation to a table and return the table once all available data is processed.

    Each micro-batch writes only the groups it updated. Reads deduplicate by key, keeping the row from the latest batch.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        return first_per_key(
            df.withColumn("age", -col("batch_id")), keys, ["age"]
        ).drop("age")

    log = BatchLog(
        agg_df.sparkSession, f"{job_dir}/{name}", agg_df.schema.toDDL(), keep_latest
    )
    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(log.write), job_dir
    )
    return keep_latest(log.read()).select(*agg_df.columns)
