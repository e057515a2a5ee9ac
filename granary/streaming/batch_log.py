"""An idempotent Parquet sink that gives micro-batch writes exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from granary.sources import filesystem
from granary.sources.buckets import (
    ROWS_PER_BUCKET,
    area_bucket,
    choose_bucket_count,
    record_buckets,
    read_bucket_count,
    write_buckets,
)
from granary.sources.editions import list_latest_versions, new_edition

COMPACT_FROM = 16


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batch output under ``root``, with each row tagged with its ``batch_id``.

    Appending to a single Parquet directory is unsafe: an interrupted append leaves completed task files behind, and
    the next append commits them along with its own. Instead, each attempt writes a new version of its batch, which
    either stays invisible or replaces earlier attempts.

    ``standing`` selects the rows to retain during compaction. If ``buckets`` is set, rows are bucketed by area and
    sorted by ``order``. ``buckets`` is the initial count and must be a power of two: compaction splits buckets that
    exceed ``rows_per_bucket``, and later batches use the new count. Each directory records its own bucket count, so
    the log stays consistent if the job stops at any point.
    """

    spark: SparkSession
    root: str
    schema: str
    standing: Callable[[DataFrame], DataFrame] | None = None
    buckets: int | None = None
    order: Sequence[str] = ()
    rows_per_bucket: int = ROWS_PER_BUCKET

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write or overwrite a batch. Compact whenever the batch count doubles, keeping the amortized cost low."""
        self._publish(
            rows.withColumn("batch_id", lit(batch_id).cast("bigint")),
            f"batch-{batch_id:06d}",
        )
        folders = self._folders()
        if len(folders) > max(COMPACT_FROM, min(folders)):
            self.compact()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all committed batches, optionally pruned to the buckets containing the areas in ``near``."""
        paths = (
            self._bucket_paths(near)
            if self.buckets
            else [f"{folder}/rows" for folder in self._folders().values()]
        )
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(*paths)

    def compact(self) -> None:
        """Compact all committed batches into one. Their original directories are no longer read and can be deleted."""
        folders = self._folders()
        if len(folders) > 1:
            rows = self.read()
            n_rows = rows.count() if self.buckets else 0
            self._publish(
                self.standing(rows) if self.standing else rows,
                f"through-{max(folders):06d}",
                n_rows,
            )

    def _folders(self) -> dict[int, str]:
        """Return the directories of the latest compaction and subsequent batches, keyed by their last batch ID."""
        by_kind: dict[str, dict[int, str]] = {"batch": {}, "through": {}}
        for folder in list_latest_versions(self.spark, self.root):
            kind, batch_id = folder.split("/")[-2].split("-")
            by_kind[kind][int(batch_id)] = folder
        last_compacted = max(by_kind["through"], default=-1)
        return {
            last_id: folder
            for last_id, folder in (by_kind["batch"] | by_kind["through"]).items()
            if last_id >= last_compacted
        }

    def _bucket_counts(self) -> dict[str, int]:
        return {
            folder: read_bucket_count(self.spark, folder) or self.buckets
            for folder in self._folders().values()
        }

    def _bucket_paths(self, near: DataFrame | None) -> list[str]:
        """Return the bucket paths to scan.

        Bucket counts are powers of two, so an area's bucket under the largest count determines it in every directory.
        """
        counts, paths = self._bucket_counts(), []
        bucket_ids = range(max(counts.values(), default=0))
        if counts and near is not None:
            bucket_ids = [
                row.bucket
                for row in near.select(area_bucket(len(bucket_ids)))
                .distinct()
                .collect()
            ]
        for folder, count in counts.items():
            target_dirs = {f"bucket={bucket % count}" for bucket in bucket_ids}
            entries = filesystem.list_directory(self.spark, f"{folder}/rows")
            paths += [
                f"{folder}/rows/{name}" for name in entries if name in target_dirs
            ]
        return paths

    def _publish(self, rows: DataFrame, name: str, n_rows: int = 0) -> None:
        with new_edition(self.spark, f"{self.root}/{name}") as folder:
            if self.buckets:
                n_buckets = max(
                    self.buckets,
                    choose_bucket_count(n_rows, self.rows_per_bucket),
                    *self._bucket_counts().values(),
                )
                write_buckets(
                    rows,
                    f"{folder}/rows",
                    record_buckets(self.spark, folder, n_buckets),
                    self.order,
                )
            else:
                rows.write.parquet(f"{folder}/rows")
