"""Sample documents that resemble a target corpus, using importance weights on hashed n-grams and Gumbel noise.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Logarithms are stored as
fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.corpus import document_key
from granary.llm.staging import skew_safe_join, scratch_tables, materialize
from granary.operators.ranking import with_running_totals
from granary.workspace import run_in_parallel

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets n-grams of 1 to ``max_words`` words by their CRC-32.

    A word is a sequence of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-gram count per text and the buckets of all n-grams in order.

        Each n-gram is dictionary-encoded as a (prefix, last word) pair, so only distinct n-grams are hashed and each
        checksum is computed incrementally from that of its prefix.
        """
        token_lists = pc.split_pattern_regex(pc.ascii_lower(texts), _SEPARATOR_PATTERN)
        tokens = pc.list_flatten(token_lists)
        is_word = pc.not_equal(tokens, "")
        encoded = pc.dictionary_encode(tokens.filter(is_word))
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        word_ids = encoded.indices.to_numpy()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_pylist()
        ngram_ids, checksums = word_ids, list(map(zlib.crc32, vocab))
        for shift in range(self.max_words):
            if shift:
                pairs = pc.dictionary_encode(
                    pa.array(
                        ngram_ids[:-1].astype(np.int64) * len(vocab) + word_ids[shift:]
                    )
                )
                id_pairs = (
                    divmod(pair, len(vocab)) for pair in pairs.dictionary.to_pylist()
                )
                checksums = [
                    zlib.crc32(b" " + vocab[word_id], checksums[prefix_id])
                    for prefix_id, word_id in id_pairs
                ]
                ngram_ids = pairs.indices.to_numpy()
            in_same_text = text_indices[: len(ngram_ids)] == text_indices[shift:]
            buckets = pc.take(
                np.array(checksums, np.int64) % self.n_buckets, ngram_ids[in_same_text]
            )
            yield np.bincount(
                text_indices[shift:][in_same_text], minlength=len(texts)
            ), buckets.to_numpy()

    def count(self, docs: DataFrame) -> list[int]:
        """Count features by bucket across all texts. Each task pre-aggregates, so frequent words cause no skew."""

        def count_partition(batches: TextBatches) -> Iterator[Columns]:
            counts = np.zeros(self.n_buckets, np.int64)
            for _, buckets in (
                ngrams for batch, _ in batches for ngrams in self.of(batch["text"])
            ):
                counts += np.bincount(buckets, minlength=self.n_buckets)
            yield np.flatnonzero(counts), counts[counts > 0]

        counts_df = (
            map_texts(docs.select("text"), count_partition, "bucket bigint, n bigint")
            .groupBy("bucket")
            .sum("n")
        )
        totals = dict(counts_df.collect())
        return [totals.get(bucket, 0) for bucket in range(self.n_buckets)]


@dataclass(frozen=True)
class ImportanceModel:
    """Log-likelihood ratios (``gains``) of the target corpus to the raw corpus, one per bucket of ``features``."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams
    ) -> ImportanceModel:
        """Fit on the full ``text`` of both tables. Uses add-one smoothing, so either table may be empty."""
        counts = run_in_parallel(
            docs.sparkSession,
            (partial(features.count, corpus) for corpus in (docs, target)),
        )
        raw_total, target_total = (
            float(sum(corpus_counts) + features.n_buckets) for corpus_counts in counts
        )
        ratios = (
            (n_target + 1) * raw_total / ((n_raw + 1) * target_total)
            for n_raw, n_target in zip(*counts)
        )
        return cls(
            features,
            np.array(
                [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
            ),
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``document``, ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio)."""

        def compute_weights(batches: TextBatches) -> Iterator[Columns]:
            for batch, _ in batches:
                ngram_counts = []
                gain_sums = np.zeros(len(batch), np.int64)
                for counts, buckets in self.features.of(batch["text"]):
                    starts = (np.cumsum(counts) - counts)[counts > 0]
                    gain_sums[counts > 0] += np.add.reduceat(
                        pc.take(self.gains, buckets).to_numpy(), starts
                    )
                    ngram_counts.append(counts)
                yield batch["document"], batch["doc_id"], ngram_counts[0], sum(
                    ngram_counts
                ), gain_sums // np.maximum(sum(ngram_counts), 1)

        keyed_docs = docs.select(
            document_key().alias("document"), col("doc_id").cast("bigint"), "text"
        )
        fields = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
        return map_texts(
            keyed_docs,
            compute_weights,
            f"document struct<id: bigint, text_hash: bigint>, {fields}",
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Take a weighted sample, without replacement, of ``percent`` of the documents with at least ``min_words`` words.

    Returns the rows of ``ImportanceModel.weigh`` with a ``score``: the weight plus noise that depends only on the seed
    and the id. The top-scoring rows are sampled and get a ``rank`` starting at 1; the others get a null rank. The
    sample size is rounded down. Each task sorts only its own range of scores.

    Texts are not truncated. A null or empty text has no features and a weight of 0. Ties are broken by ascending id,
    nulls last. Duplicate rows count separately, with equal scores and consecutive ranks. Other columns are ignored, and
    empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        columns = {
            "score": col("weight") + _gumbel_noise(seed),
            "eligible": col("n_words") >= min_words,
        }
        scored = store(model.weigh(docs).withColumns(columns))
        ranked = with_running_totals(
            scored, ["eligible"], [desc("score"), "document"], {"rank": lit(1)}
        )
    is_sampled = col("eligible") & (col("rank") * 100 <= col("rank_total") * percent)
    return ranked.withColumn("rank", when(is_sampled, col("rank"))).drop(
        "eligible", "rank_total"
    )


def select_resampled_documents(
    docs: DataFrame, model: ImportanceModel, **options: int
) -> DataFrame:
    """Return the rows sampled by ``resample`` with all their columns. Duplicates of a sampled row are also kept."""
    sampled_keys = materialize(
        resample(docs, model, **options)
        .dropna(subset=["rank"])
        .select("document")
        .distinct()
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return skew_safe_join(keyed_docs, sampled_keys, "document", "left_semi").select(
        "row.*"
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))
