"""A k-nearest-neighbours quality classifier over latent semantic analysis (LSA) embeddings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from granary.llm.batches import Columns, TextBatches, map_texts, apply_text_udf
from granary.llm.corpus import sample_labelled_documents
from granary.llm.vocabulary import Vocabulary, build_vocabulary
from granary.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    mix_hash64,
    count_terms_per_text,
)

QUALITY_THRESHOLD = 0.7
NEUTRAL_SCORE = 0.5

_WORD_SHAPE_TABLE = WHITESPACE_TRANSLATION.translate(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    )
)
# Unit vectors are rounded to multiples of 1 / _QUANTIZATION_SCALE, so their dot products are exact in float32
# regardless of summation order.
_QUANTIZATION_SCALE = 2048
_ROWS_PER_BLOCK = 256
_POWER_ITERATIONS = 5


@dataclass(frozen=True)
class TermWeights:
    """A TF-IDF vectorizer with a column for each of the most common terms, plus hash buckets for all other terms."""

    vocabulary: Vocabulary
    idf: np.ndarray

    def matrix(self, texts: list[str]) -> np.ndarray:
        """Return an L2-normalized row of sublinear TF-IDF weights for each text."""
        (text_indices, terms, counts), n_features, vocab_size = (
            _extract_term_counts(texts),
            len(self.idf),
            len(self.vocabulary.terms),
        )
        ranks = self.vocabulary.ranks(terms)
        columns = np.where(
            ranks >= 0,
            ranks,
            vocab_size + terms.view(np.int64) % (n_features - vocab_size),
        )
        weights = np.bincount(
            text_indices * n_features + columns,
            (1 + np.log(counts)) * self.idf[columns],
            len(texts) * n_features,
        )
        return _l2_normalize_rows(weights.reshape(-1, n_features))


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN classifier holding an LSA basis and the embeddings and labels of its training documents."""

    terms: TermWeights
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled: int = 10_000,
        n_terms: int = 4096,
        n_hashed: int = 1024,
        dimensions: int = 64,
        seed: int = 2026,
    ) -> NeighbourClassifier:
        """Embed at most ``max_labelled`` documents that have a ``label``, bounding the data collected and broadcast.

        The terms are words, word shapes (``Aaaa!!``) and the shapes of words that repeat a nearby word, so the
        embedding captures text quality as well as topic. Term statistics come from all documents. The basis spans the
        leading singular vectors of the labelled documents. Labels without a matching document or text are ignored.
        """
        term_weights = _fit_term_weights(docs, n_terms, n_hashed)
        examples = _collect_sparse_rows(
            sample_labelled_documents(docs, labels, max_labelled), term_weights
        )
        basis = np.random.default_rng(seed).standard_normal(
            (len(term_weights.idf), min(dimensions, len(term_weights.idf)))
        )
        for _ in range(_POWER_ITERATIONS):
            products = (
                block.T @ (block @ basis)
                for block in _iter_dense_blocks(examples, len(basis))
            )
            basis = np.linalg.qr(sum(products, np.zeros_like(basis))).Q
        vectors = [
            _embed(block, basis) for block in _iter_dense_blocks(examples, len(basis))
        ]
        return cls(
            term_weights,
            basis,
            np.concatenate(vectors or [basis[:0]]),
            examples["label"].to_numpy(),
        )

    def score(self, text: str | Column, neighbours: int = 15) -> Column:
        """Return the fraction of a text's nearest labelled neighbours with label 1, weighted by cosine similarity.

        Each text is compared with every labelled vector, block by block, without a shuffle. Ties with the k-th
        neighbour are included. A text scores 0.5 if no neighbour has positive similarity, as do null and empty texts,
        and all texts when there are no labels. The score depends only on the text, so duplicate rows score the same.
        """
        if not len(self.labels):
            return lit(NEUTRAL_SCORE)
        term_weights = self.terms
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.basis, self.vectors, self.labels)
        )

        def score_block(texts: list[str]) -> np.ndarray:
            basis, vectors, labels = broadcast_model.value
            cosines = _embed(term_weights.matrix(texts), basis) @ vectors.T
            kth = max(len(labels) - neighbours, 0)
            rows, neighbour_indices = np.nonzero(
                cosines
                >= np.maximum(
                    np.partition(cosines, kth)[:, kth, None], _QUANTIZATION_SCALE**-2
                )
            )
            weights = cosines[rows, neighbour_indices]
            positive_weight, total_weight = (
                np.bincount(rows, votes, len(texts))
                for votes in (weights * labels[neighbour_indices], weights)
            )
            return np.divide(
                positive_weight,
                total_weight,
                out=np.full(len(texts), NEUTRAL_SCORE),
                where=total_weight > 0,
            )

        def score_in_blocks(texts: list[str]) -> Columns:
            starts = range(0, len(texts), _ROWS_PER_BLOCK)
            return [
                np.concatenate(
                    [
                        score_block(texts[start : start + _ROWS_PER_BLOCK])
                        for start in starts
                    ]
                )
            ]

        return apply_text_udf(text, score_in_blocks, "score double")["score"]


def _fit_term_weights(docs: DataFrame, n_terms: int, n_hashed: int) -> TermWeights:
    """Fit the vocabulary and IDF weights on all documents. Hash buckets share the out-of-vocabulary count equally."""
    vocabulary = build_vocabulary(
        docs, lambda texts: _extract_term_counts(texts)[1], n_terms
    )
    n_docs = docs.count()
    hashed_idf = np.full(
        n_hashed, np.log1p(n_docs / (1 + vocabulary.other_occurrences / n_hashed))
    )
    return TermWeights(
        vocabulary, np.r_[np.log((1 + n_docs) / vocabulary.counts), hashed_idf]
    )


def _extract_term_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = TokenizedBatch.of(texts, WHITESPACE_TRANSLATION.lower())
    shapes = TokenizedBatch.of(texts, _WORD_SHAPE_TABLE).hashes
    text_indices = [tokens.owners] * 2
    hashes = [tokens.hashes, mix_hash64(shapes)]
    for lag in (1, 2):
        is_repeat = (tokens.hashes[lag:] == tokens.hashes[:-lag]) & (
            text_indices[0][lag:] == text_indices[0][:-lag]
        )
        text_indices.append(text_indices[0][lag:][is_repeat])
        hashes.append(mix_hash64(shapes[lag:][is_repeat] + lag))
    return count_terms_per_text(np.concatenate(text_indices), np.concatenate(hashes))


def _collect_sparse_rows(sample: DataFrame, term_weights: TermWeights) -> pa.Table:
    """Collect the labels and non-zero term weights of a bounded sample, in an order independent of partitioning."""

    def vectorize_batches(batches: TextBatches) -> Iterator[Columns]:
        for batch, texts in batches:
            matrix = term_weights.matrix(texts)
            nonzero_columns = [np.flatnonzero(row).astype(np.int32) for row in matrix]
            yield batch["order"], batch["label"], nonzero_columns, [
                row[columns] for row, columns in zip(matrix, nonzero_columns)
            ]

    schema = "order bigint, label int, ranks array<int>, weights array<double>"
    return (
        map_texts(
            sample.withColumn("order", xxhash64("text", "label")),
            vectorize_batches,
            schema,
        )
        .toArrow()
        .sort_by("order")
    )


def _iter_dense_blocks(examples: pa.Table, n_features: int) -> Iterator[np.ndarray]:
    for batch in examples.to_batches(_ROWS_PER_BLOCK):
        block = np.zeros((len(batch), n_features))
        row_indices = np.repeat(np.arange(len(batch)), batch["ranks"].value_lengths())
        block[row_indices, batch["ranks"].flatten()] = batch["weights"].flatten()
        yield block


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.sqrt(np.vecdot(matrix, matrix)), 1e-9)[:, None]


def _embed(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalize_rows(matrix @ basis) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    ).astype(np.float32)
