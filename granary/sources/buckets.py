"""Tables hash-partitioned by area, so that processing a few areas reads and rewrites only a few directories."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from granary.operators.joins import broadcast_if_small
from granary.operators.sets import create_literal_df, union_all
from granary.sources import filesystem
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.tables import table_path, write_tables
from granary.workspace import run_in_parallel

MIN_BUCKETS, MAX_BUCKETS = 8, 65_536
ROWS_PER_BUCKET = 20_000_000
# Approximate maximum rows per sort task. Spark would size tasks by compressed bytes, which greatly understate the data.
ROWS_PER_SORT = 1_000_000
# Per-version metadata files: the manifest of data locations, and the list of directories that the version supersedes.
CONTENTS = "_CONTENTS.json"
SUPERSEDED = "_SUPERSEDED.txt"
_COUNT_MARKER = "_BUCKETS-"


def area_bucket(buckets: int) -> Column:
    """Return the ``bucket`` column, computed from the hash of ``area_code``."""
    return pmod(xxhash64("area_code"), lit(buckets)).cast("int").alias("bucket")


def choose_bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Return a power-of-two bucket count suitable for a table of ``n_rows`` rows."""
    return min(
        1 << (max(MIN_BUCKETS, math.ceil(n_rows / rows_per_bucket)) - 1).bit_length(),
        MAX_BUCKETS,
    )


def read_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the bucket count that ``record_buckets`` stored in a directory, if any."""
    markers = (
        name
        for name in filesystem.list_directory(spark, folder)
        if name.startswith(_COUNT_MARKER)
    )
    return next((int(name.removeprefix(_COUNT_MARKER)) for name in markers), None)


def record_buckets(spark: SparkSession, folder: str, buckets: int) -> int:
    """Store a directory's bucket count in a marker file for later readers, and return the count."""
    filesystem.touch(spark, f"{folder}/{_COUNT_MARKER}{buckets}")
    return buckets


def write_buckets(
    rows: DataFrame, path: str, buckets: int, order: Sequence[str]
) -> None:
    """Write rows as Parquet, partitioned by bucket."""
    # The rebalance hint lets Spark split a large bucket across several tasks.
    rebalanced_df = rows.withColumn("bucket", area_bucket(buckets)).hint(
        "rebalance", "bucket"
    )
    _write_partitioned(rebalanced_df, path, ["bucket"], order)


def _write_partitioned(
    dealt: DataFrame, path: str, folders: Sequence[str], order: Sequence[str]
) -> None:
    dealt.sortWithinPartitions(*dict.fromkeys([*folders, *order])).write.parquet(
        path, partitionBy=folders
    )


class BucketPartition(NamedTuple):
    """The rows of a group whose area hash is r modulo m, where m is a power of two. ``bucket`` encodes both as m + r."""

    group: str
    bucket: int

    @property
    def modulus(self) -> int:
        return 1 << self.bucket.bit_length() - 1

    def split(self, modulus: int) -> list[BucketPartition]:
        """Return the partitions that cover the same rows under a larger modulus."""
        return [
            BucketPartition(self.group, modulus + remainder)
            for remainder in range(self.bucket - self.modulus, modulus, self.modulus)
        ]


class StoredPartition(NamedTuple):
    """A partition's directory relative to the table root (None if empty) and its row count."""

    folder: str | None = None
    n_rows: int = 0


@dataclass(frozen=True)
class TableManifest:
    """The partitions and companion table directories that make up one version of a table."""

    parts: Mapping[BucketPartition, StoredPartition] = field(default_factory=dict)
    companions: Mapping[str, str] = field(default_factory=dict)
    edition: str | None = None

    @property
    def folders(self) -> set[str]:
        """All directories that this manifest references, including their parent version directories."""
        referenced = {
            self.edition,
            *self.companions.values(),
            *(stored.folder for stored in self.parts.values()),
        } - {None}
        return referenced | {folder.partition("/")[0] for folder in referenced}

    def to_json(self) -> str:
        parts = [[*part, *stored] for part, stored in sorted(self.parts.items())]
        return json.dumps(
            {"parts": parts, "companions": self.companions, "edition": self.edition}
        )

    @classmethod
    def from_json(cls, text: str) -> TableManifest:
        fields = json.loads(text)
        return cls(
            **fields
            | {
                "parts": {
                    BucketPartition(*entry[:2]): StoredPartition(*entry[2:])
                    for entry in fields["parts"]
                }
            }
        )


@dataclass(frozen=True)
class BucketedTable:
    """A table under ``root``, partitioned by ``group_by`` and area hash, that supports per-partition overwrites.

    Each version stores only the partitions it rewrote, plus a manifest of all partition locations. Writes are therefore
    atomic, their cost depends only on the affected partitions, and read cost does not grow with the number of versions.
    A partition that exceeds ``rows_per_bucket`` is split the next time it is rewritten.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    order: Sequence[str]
    group_by: str | None = None
    rows_per_bucket: int = ROWS_PER_BUCKET
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def exists(self) -> bool:
        """Whether the table has a complete version."""
        return get_latest_version(self.spark, self.root) is not None

    def contents(self) -> TableManifest:
        """Return the latest manifest. Reads that share a manifest see the same snapshot, regardless of later writes."""
        version_dir = get_latest_version(self.spark, self.root)
        return (
            TableManifest.from_json(
                filesystem.read_text(self.spark, f"{version_dir}/{CONTENTS}")
            )
            if version_dir
            else TableManifest()
        )

    def parts_of(self, rows: DataFrame) -> set[BucketPartition]:
        """Return the existing partitions that the given rows map to."""
        partition_keys_df = self._with_bucket(rows, self.contents().parts).select(
            self._group, "bucket"
        )
        return {BucketPartition(*row) for row in partition_keys_df.distinct().collect()}

    def read(
        self,
        parts: Collection[BucketPartition] | None = None,
        contents: TableManifest | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all) with one scan per group. Files in pruned partitions are not listed."""
        paths_by_group = defaultdict(list)
        dfs = [create_literal_df(self.spark, [], self.schema)]
        for part, stored in (contents or self.contents()).parts.items():
            if stored.folder and (parts is None or part in parts):
                paths_by_group[part.group].append(f"{self.root}/{stored.folder}")
        for group, paths in paths_by_group.items():
            group_df = self.spark.read.schema(self.schema).parquet(*paths)
            dfs.append(
                group_df.withColumn(self.group_by, lit(group))
                if self.group_by
                else group_df
            )
        return union_all(dfs)

    def companion(self, name: str, contents: TableManifest | None = None) -> DataFrame:
        """Read the named companion table from the given manifest (default: the latest)."""
        return self.spark.read.parquet(
            f"{self.root}/{(contents or self.contents()).companions[name]}"
        )

    def write(
        self,
        rows: DataFrame,
        sizing_df: DataFrame | None = None,
        /,
        **companions: DataFrame,
    ) -> None:
        """Atomically overwrite the partitions that ``rows`` map to, along with the given companion tables.

        The rows are counted first. If they are expensive to compute, pass ``sizing_df`` to be counted instead. It should
        have roughly the same number of rows in the same partitions.
        """
        old_manifest = self.contents()
        incoming_counts = self._count(
            rows if sizing_df is None else sizing_df, old_manifest
        )
        splits = self._planned_pieces(incoming_counts, old_manifest)
        sizes = {
            child: incoming_counts[part] / len(children)
            for part, children in splits.items()
            for child in children
            if incoming_counts[part]
        }
        repartitioned_df = self._dealt(
            self._with_bucket(
                rows, [child for children in splits.values() for child in children]
            ),
            sizes,
        )
        partition_cols = [self.group_by, "bucket"] if self.group_by else ["bucket"]
        with new_edition(self.spark, self.root) as version_dir:
            version = version_dir.rpartition("/")[2]
            path = table_path(version_dir, self.name)
            write_rows = partial(
                _write_partitioned, repartitioned_df, path, partition_cols, self.order
            )
            run_in_parallel(
                self.spark,
                [
                    write_rows,
                    partial(write_tables, self.spark, version_dir, **companions),
                ],
            )
            companion_paths = {name: table_path(version, name) for name in companions}
            written, parts = TableManifest(
                self._measure(version, partition_cols), companion_paths, version
            ), dict(old_manifest.parts)
            for part, children in splits.items():
                if not written.parts.keys().isdisjoint(children):
                    parts.pop(part, None)
                    parts |= {
                        child: written.parts.get(child, StoredPartition())
                        for child in children
                    }
            new_manifest = TableManifest(
                parts, {**old_manifest.companions, **companion_paths}, version
            )
            superseded = "".join(
                f"{name}\n"
                for name in sorted(old_manifest.folders - new_manifest.folders)
            )
            filesystem.write_text(
                self.spark, f"{version_dir}/{CONTENTS}", new_manifest.to_json()
            )
            filesystem.write_text(self.spark, f"{version_dir}/{SUPERSEDED}", superseded)
        self._written.update(written.folders)

    def retire(self) -> None:
        """Delete superseded directories written by this instance. This invalidates DataFrames that read them.

        Data from earlier runs may still have readers and is never deleted here. Once replaced, it is listed in the
        replacing version's ``SUPERSEDED`` file for the storage retention job to clean up.
        """
        for folder in self._written - self.contents().folders:
            filesystem.delete_directory(self.spark, f"{self.root}/{folder}")
            self._written.discard(folder)

    @property
    def _group(self) -> Column:
        return col(self.group_by) if self.group_by else lit("")

    def _count(
        self, rows: DataFrame, before: TableManifest
    ) -> Counter[BucketPartition]:
        """Count the rows in every candidate partition, from whole groups up to the largest existing modulus."""
        max_modulus = max((part.modulus for part in before.parts), default=1)
        counts = Counter()
        for group, slot, n_rows in (
            rows.groupBy(self._group, area_bucket(max_modulus)).count().collect()
        ):
            counts.update(
                {
                    BucketPartition(group, (1 << bit) + slot % (1 << bit)): n_rows
                    for bit in range(max_modulus.bit_length())
                }
            )
        return counts

    def _planned_pieces(
        self, incoming_counts: Mapping[BucketPartition, int], before: TableManifest
    ) -> dict[BucketPartition, list[BucketPartition]]:
        """Plan how each partition splits if rewritten. A new group starts as one partition sized by its incoming rows."""
        existing_groups = {part.group for part in before.parts}
        sizes = {
            part: n_rows
            for part, n_rows in incoming_counts.items()
            if part.bucket == 1 and part.group not in existing_groups
        }
        sizes |= {part: stored.n_rows for part, stored in before.parts.items()}
        moduli = {
            part: choose_bucket_count(n_rows * part.modulus, self.rows_per_bucket)
            for part, n_rows in sizes.items()
        }
        return {
            part: part.split(max(modulus, part.modulus))
            for part, modulus in moduli.items()
        }

    def _with_bucket(
        self, rows: DataFrame, parts: Collection[BucketPartition]
    ) -> DataFrame:
        """Add the ``bucket`` of each row's partition, dropping rows in groups that ``parts`` does not cover."""
        max_modulus = max((part.modulus for part in parts), default=1)
        partitions_df = create_literal_df(
            self.spark,
            ((*part, part.modulus) for part in parts),
            "_group string, bucket int, m int",
        )
        slots_df = partitions_df.selectExpr(
            "_group",
            "bucket",
            f"explode(sequence(bucket - m, {max_modulus - 1}, m)) AS _slot",
        )
        slots_df = broadcast_if_small(
            slots_df, sum(max_modulus // part.modulus for part in parts)
        )
        join_keys = {"_group": self._group, "_slot": area_bucket(max_modulus)}
        return (
            rows.withColumns(join_keys).join(slots_df, list(join_keys)).drop(*join_keys)
        )

    def _dealt(
        self, bucketed_df: DataFrame, sizes: Mapping[BucketPartition, float]
    ) -> DataFrame:
        """Repartition so that each table partition gets dedicated tasks in proportion to its estimated row count."""
        task_counts = [math.ceil(n_rows / ROWS_PER_SORT) for n_rows in sizes.values()]
        task_ranges = (
            (*part, first_task, n_tasks)
            for part, first_task, n_tasks in zip(
                sizes, accumulate(task_counts, initial=0), task_counts
            )
        )
        tasks_df = create_literal_df(
            self.spark, task_ranges, "_group string, bucket int, _first int, _tasks int"
        )
        return (
            bucketed_df.withColumn("_group", self._group)
            .join(
                broadcast_if_small(tasks_df, len(sizes)), ["_group", "bucket"], "left"
            )
            .select(
                *bucketed_df.columns,
                expr("coalesce(_first + pmod(hash(area_code), _tasks), 0) AS _task"),
            )
            .repartitionById(max(1, sum(task_counts)), "_task")
            .drop("_task")
        )

    def _measure(
        self, edition: str, partition_cols: Sequence[str]
    ) -> dict[BucketPartition, StoredPartition]:
        """Return the directory and row count of each partition just written to a version."""
        table_dir = table_path(edition, self.name)
        written_df = self.spark.read.schema(f"{self.schema}, bucket int").parquet(
            f"{self.root}/{table_dir}"
        )
        file_counts_df = written_df.groupBy(
            self._group, "bucket", "_metadata.file_path"
        ).count()
        stats_df = (
            file_counts_df.toDF("group", "bucket", "file", "n")
            .groupBy("group", "bucket")
            .agg(F.min("file"), F.sum("n"))
        )
        return {
            BucketPartition(group, bucket): StoredPartition(
                "/".join(
                    [
                        table_dir,
                        *map(unquote, file.split("/")[-len(partition_cols) - 1 : -1]),
                    ]
                ),
                n_rows,
            )
            for group, bucket, file, n_rows in stats_df.collect()
        }
