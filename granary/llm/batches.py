"""Process text in Python using Arrow batches, split into small slices by byte size and row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TextBatches = Iterator[tuple[pa.RecordBatch, list[str]]]
Columns = Sequence[Sequence]

# Arrays built from a slice of this size fit in the CPU cache. A longer text is never split across slices.
_SLICE_BYTES = 512 * 1024
_SLICE_ROWS = 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def apply_text_udf(
    column: str | Column, func: Callable[[list], Columns], schema_ddl: str
) -> Column:
    """Apply ``func`` to a text or binary column as an Arrow UDF, returning a struct matching ``schema_ddl``.

    ``func`` receives a list of values, with nulls replaced by empty values, and returns one sequence of the same
    length per output field.
    """
    schema, arrow_schema = _prepare_arrow_execution(SparkSession.active(), schema_ddl)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            batches = [
                _to_record_batch(func(_to_filled_list(array[row_slice])), arrow_schema)
                for row_slice in _iter_slices(array)
            ]
            yield pa.concat_batches(batches).to_struct_array()

    return arrow_udf(run, schema)(column)


def map_texts(
    df: DataFrame, func: Callable[[TextBatches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Map each partition of a DataFrame with a ``text`` column to any number of rows matching ``schema_ddl``.

    ``func`` receives the partition as (batch slice, list of texts) pairs, with null texts replaced by empty strings,
    and yields output columns.
    """
    schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            (batch[row_slice], _to_filled_list(batch["text"][row_slice]))
            for batch in batches
            for row_slice in _iter_slices(batch["text"])
        )
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(slices)
            if columns
        )

    return df.mapInArrow(run, schema)


def _prepare_arrow_execution(
    spark: SparkSession, schema_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Parse DDL into Spark and Arrow schemas, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    return schema, to_arrow_schema(schema)


def _iter_slices(array: pa.Array) -> Iterator[slice]:
    start = slice_bytes = 0
    for end, size in enumerate(
        pc.binary_length(array).fill_null(0).to_numpy().tolist(), 1
    ):
        slice_bytes += size
        if (
            slice_bytes >= _SLICE_BYTES
            or end - start == _SLICE_ROWS
            or end == len(array)
        ):
            yield slice(start, end)
            start, slice_bytes = end, 0


def _to_filled_list(array: pa.Array) -> list:
    return array.fill_null("").to_pylist()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)
