"""Atomic publishing of versioned outputs.

Jobs never overwrite existing output. Each writes a new numbered version (an ``edition-*`` directory) and marks it
complete as its last step, and readers use the latest complete version. A failed run is therefore invisible to readers,
and queries still reading the previous version keep their files. Cleanup of old versions is left to the storage
retention policy. Assumes a single writer per output directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from granary.sources import filesystem
from granary.workspace import new_shared_path

_VERSION_PREFIX = "edition-"
_COMPLETE_MARKER = "_COMPLETE"


def _list_version_numbers(spark: SparkSession, root: str) -> list[int]:
    suffixes = (
        name.removeprefix(_VERSION_PREFIX)
        for name in filesystem.list_directory(spark, root)
        if name.startswith(_VERSION_PREFIX)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def _folder(root: str, version: int) -> str:
    return f"{root}/{_VERSION_PREFIX}{version:06d}"


def list_complete_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Return the directories of the complete versions under ``root``, newest first."""
    version_dirs = (
        _folder(root, version)
        for version in reversed(_list_version_numbers(spark, root))
    )
    return (
        path
        for path in version_dirs
        if filesystem.exists(spark, f"{path}/{_COMPLETE_MARKER}")
    )


def get_latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the directory of the latest complete version, if any."""
    return next(list_complete_versions(spark, root), None)


def list_latest_versions(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the latest complete version of each output directly under ``parent_dir``, using a single glob."""
    markers = filesystem.glob_paths(
        spark, parent_dir, f"*/{_VERSION_PREFIX}*/{_COMPLETE_MARKER}"
    )
    version_dirs = (marker.removesuffix(f"/{_COMPLETE_MARKER}") for marker in markers)
    return list({path.rpartition("/")[0]: path for path in version_dirs}.values())


@contextmanager
def new_edition(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the latest version if the block exits without an error."""
    version_dir = _folder(root, max(_list_version_numbers(spark, root), default=0) + 1)
    yield version_dir
    filesystem.touch(spark, f"{version_dir}/{_COMPLETE_MARKER}")


def versioned_output(
    spark: SparkSession, out_dir: str | None, label: str
) -> AbstractContextManager[str]:
    """Return a context manager for a new version under ``out_dir`` (default: a new path in the shared directory)."""
    return new_edition(spark, out_dir or new_shared_path(spark, label))
