"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back, so losing an
executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from granary.llm import bpe
from granary.llm.corpus import read_corpus, get_training_labels
from granary.llm.decontamination import drop_contaminated
from granary.llm.line_dedup import drop_repeated_lines
from granary.llm.near_duplicates import drop_near_duplicates
from granary.llm.toxicity import drop_toxic, learn_lexicon
from granary.sources.tables import write_table
from granary.workspace import new_shared_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon extended from the training labels.

    Each text is evaluated independently and in full, so duplicate rows get the same result. Null and empty texts are
    retained.
    """
    labels = get_training_labels(read_corpus(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(docs, learn_lexicon(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped if deduplication removes all its words. Null texts and texts that had no words are unchanged.
    Duplicate rows count as one document and get the same result. Lines are compared without truncation.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster. Duplicate rows form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item.

    Texts are searched in full, and duplicate rows get the same result. Null and empty texts are retained.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if decoding is lossless.

    Texts are not truncated, and null is treated as an empty text with no tokens. Duplicate rows are each encoded.
    Other columns are preserved unless their names collide with the three output columns.
    """
    encoded_df = bpe.round_trip(
        docs.select("text", struct("*").alias("row")), bpe.Tokenizer.load()
    )
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    passthrough_names = docs.drop("text", "token_ids", "n_tokens", "round_trip").columns
    passthrough_columns = (col("row")[name].alias(name) for name in passthrough_names)
    return encoded_df.select(
        *passthrough_columns, "token_ids", "n_tokens", is_lossless.alias("round_trip")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes a table named after it to ``out_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Extra input columns are passed through, and empty input produces empty tables.
    """
    output_path = out_dir or new_shared_path(spark, "pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
