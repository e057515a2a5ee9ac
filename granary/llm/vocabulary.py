"""Build a vocabulary of the most frequent terms from exact counts over the full corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.staging import scratch_tables

_SLICES_PER_COUNT = 24


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes by descending count, plus the distinct and total counts of out-of-vocabulary terms."""

    terms: np.ndarray
    counts: np.ndarray
    other_terms: int
    other_occurrences: int

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each hash, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(pa.array(hashes), pa.array(self.terms)).fill_null(-1).to_numpy()
        )

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. Cheaper than ``ranks`` for a few hashes and a large vocabulary."""
        matched_terms = pc.filter(
            self.terms, pc.is_in(pa.array(self.terms), pa.array(hashes))
        )
        return np.isin(hashes, matched_terms)


def build_vocabulary(
    docs: DataFrame, extract_terms: Callable[[list[str]], np.ndarray], size: int
) -> Vocabulary:
    """Count the term hashes of every text and keep the ``size`` most frequent."""
    with scratch_tables(docs.sparkSession) as store:
        return select_top_terms(store(count_terms(docs, extract_terms)), size)


def count_terms(
    docs: DataFrame, extract_terms: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return each distinct ``term`` hash with its count ``n``.

    Counts are pre-aggregated within each task before the shuffle, so frequent terms do not cause skew.
    """

    def count_partition(batches: TextBatches) -> Iterator[Columns]:
        for group in batched(
            (extract_terms(texts) for _, texts in batches), _SLICES_PER_COUNT
        ):
            yield np.unique(np.concatenate(group).view(np.int64), return_counts=True)

    partial_counts = map_texts(
        docs.select("text"), count_partition, "term bigint, n bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def select_top_terms(term_counts: DataFrame, size: int) -> Vocabulary:
    """Select the ``size`` most frequent terms from materialized ``count_terms`` output; ties go to the smaller hash."""
    top_rows = term_counts.orderBy(desc("n"), "term").limit(size).collect()
    n_terms, n_occurrences = term_counts.agg(
        count("*"), coalesce(F.sum("n"), lit(0))
    ).first()
    terms, counts = np.array(top_rows, np.int64).reshape(-1, 2).T.copy()
    return Vocabulary(
        terms.view(np.uint64),
        counts,
        n_terms - len(top_rows),
        n_occurrences - int(counts.sum()),
    )
