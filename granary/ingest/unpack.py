"""Unpack the current archives into a single table of raw text records, tracking their original file order."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from granary.ingest.manifest import DATA_MEMBER, audit_downloads
from granary.operators.joins import broadcast_if_small
from granary.sources.archives import EXTRA_FIELDS_COLUMN, CsvMemberSpec, read_members
from granary.sources.editions import versioned_output
from granary.sources.exports import write_json
from granary.sources.landing import read_downloads
from granary.sources.tables import write_table
from granary.workspace import run_in_parallel

# Both thresholds are in compressed bytes; the uncompressed data is many times larger.
BYTES_PER_TASK = 128 << 20
MIN_BYTES_TO_SPREAD = 1 << 20


def unpack_current_downloads(
    downloads: DataFrame, manifest: DataFrame, members: Mapping[str, CsvMemberSpec]
) -> DataFrame:
    """Read records from the manifest's current downloads into partitions of similar size.

    Large inputs without skew are unpacked without a shuffle. Small inputs are first repartitioned across all cores.
    If one archive exceeds a single core's share of the data, its parsing is also distributed across tasks.
    """
    current = manifest.filter("is_current")
    parallelism = downloads.sparkSession.sparkContext.defaultParallelism
    archive_count, total_bytes, max_bytes = (
        current.agg(count("*"), F.sum("size_bytes"), F.max("size_bytes"))
        .fillna(0)
        .first()
    )
    task_count = max(parallelism, math.ceil(total_bytes / BYTES_PER_TASK))
    archives = downloads.join(
        broadcast_if_small(
            current.select("archive_id", "latin1_members"), archive_count
        ),
        "archive_id",
    )
    if task_count == parallelism:
        # Partition by a hash of the ID; otherwise Spark could merge this shuffle with the join's and then coalesce it.
        archives = archives.repartition(parallelism, xxhash64("archive_id"))
    is_skewed = max_bytes > max(total_bytes / parallelism, MIN_BYTES_TO_SPREAD)
    return read_members(
        archives, members, spread_over=task_count if is_skewed else None
    )


def unusable_downloads(manifest: DataFrame) -> DataFrame:
    """Return downloads that are invalid or have no data member, with the reason in ``problem``."""
    return manifest.filter("file_status != 'sound' OR NOT has_data").selectExpr(
        "archive_id",
        "domain",
        "file_name",
        "if(file_status = 'sound', 'no_data_member', file_status) AS problem",
    )


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage untrimmed records from current downloads, partitioned by domain. Report and skip unusable downloads.

    Records with more fields than the header are also reported; their extra fields are staged in the ``surplus`` column.
    """
    downloads = read_downloads(spark, data_dir, landing_dir)
    manifest = audit_downloads(downloads)
    records = unpack_current_downloads(downloads, manifest, {"data": DATA_MEMBER}).drop(
        "member"
    )
    with versioned_output(spark, out_dir, "unpacked") as folder:
        staged, _ = run_in_parallel(
            spark,
            [
                lambda: write_table(
                    records, folder, "staged_records", partition_by="domain"
                ),
                lambda: write_json(
                    unusable_downloads(manifest), f"{folder}/unusable_downloads"
                ),
            ],
        )
        malformed = staged.dropna(subset=[EXTRA_FIELDS_COLUMN]).select(
            "archive_id", "row_no", "domain", EXTRA_FIELDS_COLUMN
        )
        write_json(malformed, f"{folder}/overlong_records")
    return staged.drop(EXTRA_FIELDS_COLUMN)
