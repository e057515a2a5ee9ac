"""Register Parquet directories as external tables, since Spark only supports bucketing through its catalog.

Facts bucketed by area are already partitioned when read. Every pivot, series window and key check includes the area in
its grouping keys, so none of them shuffles the facts.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from granary.sources import filesystem

# Metadata-only database with one entry per stored table. Avoids name collisions in user databases.
DATABASE = "granary_folders"
SERIES_ORDER = ("item_code", "element_code", "area_code", "year")
_CREATE_DATABASE = f"CREATE DATABASE IF NOT EXISTS {DATABASE}"
_CLUSTERED_MARKER = "_CLUSTERED-"
_BUCKET_FILE_PATTERN = re.compile(r"_\d{5}\.c\d+\.[^/]*$")
_ddl_lock = threading.Lock()


def write_clustered(facts_df: DataFrame, path: str, n_buckets: int) -> None:
    """Write facts partitioned by domain and bucketed by area, and store the bucket count in a marker file."""
    spark = facts_df.sparkSession
    table_id = uuid.uuid4().hex
    spark.sql(_CREATE_DATABASE)
    writer = (
        facts_df.repartition(n_buckets, "area_code")
        .write.bucketBy(n_buckets, "area_code")
        .sortBy(*SERIES_ORDER)
    )
    staging_table = f"{DATABASE}.draft_{table_id}"
    writer.saveAsTable(
        staging_table,
        "parquet",
        partitionBy="domain",
        path=filesystem.qualify_path(spark, path),
    )
    spark.sql(f"DROP TABLE {staging_table}")
    filesystem.touch(spark, f"{path}/{_CLUSTERED_MARKER}{table_id}-{n_buckets}")


def is_clustered(facts_df: DataFrame) -> bool:
    """Return whether the facts are read from bucketed files, identified by a bucket ID in every file name."""
    files = facts_df.inputFiles()
    return bool(files) and all(map(_BUCKET_FILE_PATTERN.search, files))


@dataclass(frozen=True)
class ExternalTableSpec:
    """The catalog definition of a stored table. A new ``identity`` creates a new entry with no cached file listing."""

    location: str
    schema: str
    identity: str
    by_domain: bool = False
    buckets: int | None = None

    @classmethod
    def clustered(
        cls, spark: SparkSession, path: str, schema: str
    ) -> ExternalTableSpec | None:
        """Return the spec for the table at ``path``, or None if ``write_clustered`` did not write it."""
        for marker in filesystem.glob_paths(spark, path, f"{_CLUSTERED_MARKER}*"):
            _, table_id, n_buckets = marker.rsplit("-", 2)
            return cls(
                filesystem.qualify_path(spark, path),
                schema,
                table_id,
                True,
                int(n_buckets),
            )
        return None

    @classmethod
    def of(cls, spark: SparkSession, path: str, schema: str) -> ExternalTableSpec:
        """Return a spec for the current state of the table at ``path``, detecting its layout."""
        by_domain = bool(filesystem.glob_paths(spark, path, "domain=*"))
        unbucketed_spec = cls(
            filesystem.qualify_path(spark, path), schema, uuid.uuid4().hex, by_domain
        )
        return cls.clustered(spark, path, schema) or unbucketed_spec

    @property
    def name(self) -> str:
        """The qualified table name in the catalog."""
        return (
            f"{DATABASE}.table_{hashlib.sha256(repr(self).encode()).hexdigest()[:24]}"
        )

    @property
    def statements(self) -> list[str]:
        """Idempotent DDL statements that register the table without reading its data."""
        layout = " PARTITIONED BY (domain)" * self.by_domain
        if self.buckets:
            layout += f" CLUSTERED BY (area_code) SORTED BY ({', '.join(SERIES_ORDER)}) INTO {self.buckets} BUCKETS"
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        create_sql = f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) USING parquet{layout} LOCATION '{location}'"
        return [_CREATE_DATABASE, create_sql] + [
            f"ALTER TABLE {self.name} RECOVER PARTITIONS"
        ] * self.by_domain

    def read(self, spark: SparkSession) -> DataFrame:
        """Register the table and read it through the catalog."""
        with _ddl_lock:
            for statement in self.statements:
                spark.sql(statement)
            return spark.table(self.name)
