"""Unions, deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All inputs must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row by ``order``; ``dropDuplicates`` would keep an arbitrary one.

    Partial aggregation reduces each input partition to one row per key before the shuffle, so a heavily duplicated key
    costs no more to shuffle than any other.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        min_by(struct(*non_key_columns), struct(*order)).alias("_first")
    )
    return deduplicated_df.select(
        *(column if column in keys else f"_first.{column}" for column in df.columns)
    )


def upsert(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df`` by key: replace matching rows, insert new ones and keep the rest."""
    return existing_df.join(incoming_df, list(keys), "left_anti").unionByName(
        incoming_df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. Uses Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def fill_missing_labels(
    df: DataFrame, column: str, labels: Iterable[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Reindex a grouped result to a fixed list of labels, filling the ``counts`` columns with 0 for empty groups."""
    labels_df = create_literal_df(
        df.sparkSession, ([label] for label in labels), f"{column} string"
    )
    return labels_df.join(df, column, "left").fillna(0, list(counts))
