"""Distributed summation of NumPy statistics, for iterative fits that need one fixed-size aggregate per pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Approximate maximum number of partial sums merged by a single task or the driver.
FAN_IN = 16
# If the partial sums exceed this combined size, merge them in a task so the driver collects only one.
MAX_COLLECTED_BYTES = 48 << 20
# Merging adds a stage. With more than a few partial sums, it pays off at a much lower size threshold.
_FEW_SUMS, _MAX_BYTES_OF_MANY = 6, 4 << 20
_PARTIAL_SUM_SCHEMA = StructType([StructField("sum", BinaryType())])


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length double arrays to a matrix, with nulls as NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic`` over all record batches of a materialised DataFrame.

    Each task emits one compressed array, and the arrays are merged by tree aggregation. The data received by a task or
    the driver therefore depends only on ``shape``, not on the number of rows or tasks.
    """

    def sum_per_partition(
        input_df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
            yield pa.record_batch({"sum": [pa.compress(total, "lz4", asbytes=True)]})

        return input_df.mapInArrow(sum_batches, _PARTIAL_SUM_SCHEMA)

    def merge_partial_sums(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        total = np.zeros(shape)
        for compressed in partial_sums["sum"]:
            total += np.frombuffer(
                pa.decompress(compressed.as_buffer(), total.nbytes, "lz4")
            ).reshape(shape)
        return total

    sums_df = sum_per_partition(df, statistic)
    n_partitions = df.rdd.getNumPartitions()
    max_bytes = MAX_COLLECTED_BYTES if n_partitions <= _FEW_SUMS else _MAX_BYTES_OF_MANY
    max_collected_sums = min(FAN_IN, max(1, max_bytes // (8 * math.prod(shape))))
    while n_partitions > max_collected_sums:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        sums_df = sum_per_partition(
            sums_df.repartition(n_partitions), merge_partial_sums
        )
    return merge_partial_sums(sums_df.toArrow())
