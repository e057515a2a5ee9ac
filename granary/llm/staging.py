"""Intermediate tables that survive executor loss, and a lookup join that handles skewed keys."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from granary.operators import joins
from granary.sources.tables import write_table
from granary.workspace import new_shared_path, scratch_folder

MaterializeFn = Callable[[DataFrame], DataFrame]

ROWS_PER_SALT = 256
_MAX_SALTS = 16_384
# Any key outside the _MAX_HOT_KEYS most frequent accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Unlike a checkpoint, the table has columnar compression, supports partial reads and is counted from file footers.
    """
    return write_table(df, new_shared_path(df.sparkSession, "corpus"), "rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with scratch_folder(spark, "corpus") as folder:
        step_counter = itertools.count()
        yield lambda df: write_table(df, folder, f"step-{next(step_counter)}")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    width: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a materialized lookup table with few rows per key.

    The lookup table is broadcast if its row count is small enough, and joined with ``salted_join`` otherwise. If given,
    ``width`` weights each row in that count as an equivalent number of narrow rows.
    """
    lookup_size = (
        lookup_df.count()
        if width is None
        else lookup_df.agg(F.sum(width)).first()[0] or 0
    )
    if lookup_size <= joins.MAX_BROADCAST_KEYS:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates the matching lookup rows for each salt."""
    hot_keys = broadcast(
        df.groupBy(key)
        .agg(least(ceil(count("*") / ROWS_PER_SALT), lit(_MAX_SALTS)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), key)
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
