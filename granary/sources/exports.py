"""Read and write CSV and JSON exports that are compatible with other tools and round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform, transform_values, when
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from granary.functions.numeric import finite_or_null, round_half_even

# Standard CSV: include a header, escape quotes by doubling them, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader maps unquoted empty fields to nullValue. A sentinel that matches no real value keeps "" distinct from null.
_NULL_MARKER = "\0null\0"

# Write nulls explicitly and preserve microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a directory of CSV files with headers and return a DataFrame that reads them back."""
    df.write.options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on any header or value that does not match the schema."""
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        schema,
        multiLine=True,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json(
    df: DataFrame,
    path: str,
    decimals: int | None = None,
    partition_by: str | None = None,
) -> None:
    """Write strict JSON Lines with explicit nulls, converting NaN and infinite values to null.

    If ``decimals`` is given, doubles are rounded half to even, including those nested in arrays, maps and structs.
    """
    columns = [
        _to_json_safe(col(field.name), field.dataType, decimals).alias(field.name)
        for field in df.schema
    ]
    df.select(*columns).write.save(
        path, "json", partitionBy=partition_by, **JSON_OPTIONS
    )


def _to_json_safe(value: Column, data_type: DataType, decimals: int | None) -> Column:
    if isinstance(data_type, DoubleType):
        return (
            finite_or_null(value)
            if decimals is None
            else finite_or_null(round_half_even(value, decimals))
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _to_json_safe(element, data_type.elementType, decimals),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value,
            lambda _, element: _to_json_safe(element, data_type.valueType, decimals),
        )
    if isinstance(data_type, StructType):
        fields = (
            _to_json_safe(value[field.name], field.dataType, decimals).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_json``, failing on any malformed line."""
    return spark.read.options(**JSON_OPTIONS).json(path, schema, mode="FAILFAST")
