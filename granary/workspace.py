"""Utilities for storing intermediate results and running independent Spark actions concurrently."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from granary.session import CHECKPOINT_SETTING, create_local_checkpoint_dir
from granary.sources import filesystem

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000

_setup_lock = threading.Lock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    Clusters must configure ``spark.checkpoint.dir``. Only local sessions can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_dir or create_local_checkpoint_dir(sc.master)
            )
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{ensure_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete the directory on exit."""
    temp_dir = new_shared_path(spark, label)
    try:
        yield temp_dir
    finally:
        filesystem.delete_directory(spark, temp_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so downstream steps can reuse it without recomputation."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def choose_partition_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> int:
    """Return a partition count for compute-heavy rows, where Spark's size-based partitioning yields too few tasks."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows_per_task)
    )
    return max(1, target_parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps one action's straggler tasks from leaving the cluster idle. Job groups and tags are inherited.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
