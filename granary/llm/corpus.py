"""Helpers for reading corpus tables, building document keys and selecting training labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from granary.sources.tables import table_path

# Replaces a null id so that the row sorts last.
NULL_ID_SENTINEL = 2**63 - 1
_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``labels`` from a data folder, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))


def document_key() -> Column:
    """Return a document's join key: a struct of its id and a hash of its text.

    The key is never null and sorts by id. Rows with the same id but different texts remain separate documents.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def held_out() -> Column:
    """Return whether a row is in the evaluation holdout, which covers a quarter of the ids. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a ``label`` of 0 or 1, excluding held-out ids and ids with conflicting labels."""
    return (
        labels.filter(isnotnull("doc_id") & col(label_col).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
        .drop("highest")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_rows`` labelled documents, sampled by a hash of their id.

    The sampled ids are broadcast, so the corpus is scanned but not shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .filter(isnotnull("text"))
        .join(broadcast(sampled_labels), "doc_id")
    )
    return (
        examples.groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
        .drop("doc_id")
    )
