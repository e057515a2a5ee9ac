"""Directory listing and small-file I/O through the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

_MAX_SAMPLED_FILES = 64


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory and application."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time_ms(spark: SparkSession, url: str) -> int:
    """Return the modification time of the file at a percent-encoded URL, in epoch milliseconds."""
    fs, hadoop_path = resolve(spark, unquote(url))
    return fs.getFileStatus(hadoop_path).getModificationTime()


def estimate_total_bytes(spark: SparkSession, urls: Sequence[str]) -> float:
    """Estimate the total size of the files at percent-encoded URLs, sampling evenly if there are many."""
    sampled_urls = sorted(urls)[:: math.ceil(len(urls) / _MAX_SAMPLED_FILES) or 1]
    resolved = (resolve(spark, unquote(url)) for url in sampled_urls)
    return (
        sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved)
        * len(urls)
        / (len(sampled_urls) or 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist. With an explicit schema, an empty directory reads as an empty table."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve(spark, f"{escaped_folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(hadoop_path))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of the files under ``paths`` without reading their content."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest = files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    # Include the file count, because empty files produce no rows but do appear in the listing.
    return f"{len(files_df.inputFiles())}-{digest}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text``."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def delete_directory(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only for directories that the caller created in the current run."""
    fs, hadoop_path = resolve(spark, folder)
    fs.delete(hadoop_path, True)
