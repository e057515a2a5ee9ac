"""Score documents by pseudo-likelihood, using a small network that predicts each word from its surrounding context."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from granary.llm.batches import Columns, TextBatches, map_texts, apply_text_udf
from granary.llm.staging import salted_join, scratch_tables, materialize
from granary.llm.vocabulary import Vocabulary, count_terms, select_top_terms
from granary.llm.words import WHITESPACE_TRANSLATION, TokenizedBatch

_TOKENIZER_TABLE = WHITESPACE_TRANSLATION.lower()
_MAX_LOGIT = 30
# Parameters per update chunk, sized to fit in the CPU cache along with their Adagrad accumulators and gradients.
_CACHED_PARAMETERS = 32_768
FAN_IN = 8
# Maximum number of sketch buckets. Their hashes and counts take 16 MB.
COUNT_CELLS = 1 << 20
# Pseudocount for words not seen in training, which keeps their scores finite.
UNSEEN_COUNT = 1e-6


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions and training hyperparameters.

    The embeddings of ``reach`` context words on each side feed one tanh layer. The output is a hierarchical softmax,
    first over word classes and then over the ids within a class. Each frequent word has its own id. The last class
    covers all rare words and is split into ``rare_classes``, whose ids serve as hash buckets for those words. Every id
    has its own embedding, and words with the same id share its probability in proportion to their counts. Each epoch
    has ``syncs`` synchronization rounds, in each of which a model replica trains on about ``shard_words`` words.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    class_size: int = 128
    epochs: int = 1
    syncs: int = 3
    batch: int = 4096
    rate: float = 0.05
    seed: int = 2026
    rare_classes: int = 32
    shard_words: int = 2_000_000

    @property
    def n_words(self) -> int:
        """The number of frequent words. Rare word ids start at this value."""
        return (self.classes - 1) * self.class_size

    @property
    def n_rare_ids(self) -> int:
        """The number of hash buckets for rare words."""
        return self.rare_classes * self.class_size

    @property
    def n_ids(self) -> int:
        """The total number of word ids. Also used as the padding id at text boundaries."""
        return self.n_words + self.n_rare_ids

    @property
    def shapes(self) -> tuple[tuple[int, ...], ...]:
        """The shapes of the embeddings, hidden weights, hidden biases, class weights and per-class word weights."""
        n_classes = self.n_ids // self.class_size
        return (
            (self.n_ids + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, n_classes),
            (n_classes, self.hidden, self.class_size),
        )

    def layers(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter or gradient vector into views with the shapes of the layers."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(vector, ends), self.shapes)
        ]


@dataclass(frozen=True)
class FrequentWordSketch:
    """A bounded hash table of word counts sent to every task. Each bucket keeps only its most frequent word."""

    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame) -> FrequentWordSketch:
        """Build a sketch with at most ``COUNT_CELLS`` buckets from the materialized word counts."""
        n_buckets = min(COUNT_CELLS, 2 * word_counts.count() + 1)
        top_terms = word_counts.groupBy(pmod("term", n_buckets)).agg(
            F.max(struct("n", "term")).alias("leader")
        )
        counts, terms = map(np.asarray, top_terms.select("leader.*").toArrow())
        buckets = np.zeros((2, n_buckets), np.int64)
        buckets[:, terms % n_buckets] = terms, counts
        return cls(*buckets)

    def get(self, terms: np.ndarray) -> np.ndarray:
        """Return the count of each term, or 0 if it is not in the sketch."""
        buckets = terms % len(self.terms)
        return np.where(self.terms[buckets] == terms, self.counts[buckets], 0)


@dataclass(frozen=True)
class Network:
    """The part of the model sent to tasks: the frequent-word vocabulary, per-id counts and weights.

    ``state`` holds the parameters in its first row and their Adagrad accumulators in its second.
    """

    architecture: ModelConfig
    vocabulary: Vocabulary
    id_counts: np.ndarray
    state: np.ndarray

    def partial_score(self, text: str | Column, sketch: FrequentWordSketch) -> Column:
        """Return a struct of ``n_tokens``, the partial score ``logs`` and ``rare`` word hashes not in the sketch."""

        def score_batch(texts: list[str]) -> Columns:
            words = TokenizedBatch.of(texts, _TOKENIZER_TABLE)
            ids, positions = self.lay_out(words)
            log_probs = np.concatenate(
                [self.conditionals(ids, batch) for batch in self._batches(positions)]
            )
            rare_idx = np.flatnonzero(ids[positions] >= self.architecture.n_words)
            # P(rare word | id) is the word's count over the id's count. A later join adds counts not in the sketch.
            counts = sketch.get(words.hashes[rare_idx].view(np.int64))
            log_probs[rare_idx] += np.log(
                np.maximum(counts, 1) / self.id_counts[ids[positions[rare_idx]]]
            )
            rare_idx = rare_idx[counts == 0]
            terms = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, words.bounds),
                words.hashes[rare_idx].view(np.int64),
            )
            return words.counts, np.bincount(words.owners, log_probs, len(texts)), terms

        return apply_text_udf(
            text, score_batch, "n_tokens bigint, logs double, rare array<bigint>"
        )

    def lay_out(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as ids with padding around each text, and return the ids and the word positions."""
        config = self.architecture
        ranks = self.vocabulary.ranks(words.hashes)
        positions = np.arange(len(ranks)) + config.reach * (words.owners + 1)
        ids = np.full(len(ranks) + config.reach * len(words.bounds), config.n_ids)
        rare_ids = config.n_words + words.hashes.view(np.int64) % config.n_rare_ids
        ids[positions] = np.where(ranks < 0, rare_ids, _assign_word_ids(ranks, config))
        return ids, positions

    def conditionals(
        self, ids: np.ndarray, positions: np.ndarray, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return log P(id | context) at each masked position. Write the loss gradient to ``gradient`` if given."""
        config = self.architecture
        embeddings, hidden_weights, hidden_biases, class_weights, word_weights = (
            config.layers(self.state[0])
        )
        order = np.argsort(
            (ids[positions] // config.class_size).astype(np.int16), kind="stable"
        )
        classes, slots = np.divmod(ids[positions[order]], config.class_size)
        bounds = np.searchsorted(classes, np.arange(len(word_weights) + 1)).tolist()
        rows = np.arange(len(positions))
        class_slices = [slice(*pair) for pair in pairwise(bounds)]

        context = ids[
            positions[order, None] + np.r_[-config.reach : 0, 1 : config.reach + 1]
        ]
        inputs = embeddings.take(context, axis=0).reshape(
            len(positions), len(hidden_weights)
        )
        hidden = np.tanh(inputs @ hidden_weights + hidden_biases)
        # Fix the first unit at 1 so that the first row of the output weights acts as the bias.
        hidden[:, 0] = 1
        word_logits = np.empty((len(positions), config.class_size), hidden.dtype)
        for class_slice, weights in zip(class_slices, word_weights):
            np.matmul(hidden[class_slice], weights, out=word_logits[class_slice])
        (class_scores, class_scales), (word_scores, word_scales) = _softmax(
            hidden @ class_weights
        ), _softmax(word_logits)
        log_probs = np.empty(len(positions))
        log_probs[order] = np.log(word_scores[rows, slots] * word_scales)
        log_probs[order] += np.log(class_scores[rows, classes] * class_scales)
        if gradient is None:
            return log_probs

        (
            d_embeddings,
            d_hidden_weights,
            d_hidden_biases,
            d_class_weights,
            d_word_weights,
        ) = config.layers(gradient)
        gradient[: len(gradient) - d_word_weights.size] = 0
        class_scores *= class_scales[:, None]
        word_scores *= word_scales[:, None]
        class_scores[rows, classes] -= 1
        word_scores[rows, slots] -= 1
        d_class_weights += hidden.T @ class_scores
        d_hidden = np.empty_like(hidden)
        for class_slice, weights, d_weights in zip(
            class_slices, word_weights, d_word_weights
        ):
            np.matmul(hidden[class_slice].T, word_scores[class_slice], out=d_weights)
            np.matmul(word_scores[class_slice], weights.T, out=d_hidden[class_slice])
        d_hidden += class_scores @ class_weights.T
        d_hidden *= 1 - hidden * hidden
        d_hidden_weights += inputs.T @ d_hidden
        d_hidden_biases += d_hidden.sum(axis=0)
        _scatter_add(
            d_embeddings,
            context.ravel(),
            (d_hidden @ hidden_weights.T).reshape(-1, config.embedding),
        )
        return log_probs

    def improve(self, batches: TextBatches) -> Iterator[Columns]:
        """Run one Adagrad pass over a partition. Yield the new state weighted by word count, with the count appended."""
        replica = replace(self, state=self.state.copy())
        n_words = 0
        gradient = np.empty_like(replica.state[0])
        split_points = range(_CACHED_PARAMETERS, len(gradient), _CACHED_PARAMETERS)
        chunks = list(
            zip(
                *(
                    np.split(vector, split_points)
                    for vector in (*replica.state, gradient)
                )
            )
        )
        rng = np.random.default_rng(self.architecture.seed)
        for _, texts in batches:
            ids, positions = replica.lay_out(TokenizedBatch.of(texts, _TOKENIZER_TABLE))
            n_words += len(positions)
            for minibatch in replica._batches(rng.permutation(positions)):
                replica.conditionals(ids, minibatch, gradient)
                for params, accumulators, grads in chunks:
                    accumulators += (buffer := np.square(grads))
                    grads *= self.architecture.rate
                    params -= np.divide(
                        grads, np.sqrt(accumulators, out=buffer), out=buffer
                    )
        yield [[(np.append(replica.state, 1) * n_words).astype(np.float32).tobytes()]]

    def _batches(self, positions: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            positions, max(1, math.ceil(len(positions) / self.architecture.batch))
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network and a materialized table with the hash (``term``) and count (``n``) of every training corpus word."""

    network: Network
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``log_likelihood``, the sum of log P(word | context) over all words.

        Texts are split on whitespace, with A-Z lowercased. A null or blank text has no words and scores 0. The score
        depends only on the text, and texts of any length are scored in bounded batches. Only the hashes of rare words
        missing from the ``FrequentWordSketch`` are shuffled to join with their counts. The join is salted because a
        word that was rare in training may be a hot key in another corpus. Duplicate rows get the same score, other
        columns are preserved unless they share a name with an output column, and empty input produces no rows.
        """
        other_cols = [
            name
            for name in docs.columns
            if name not in ("text", "n_tokens", "log_likelihood")
        ]
        # Add a placeholder field because Parquet cannot store an empty struct.
        passthrough = struct(lit(0).alias("text"), *other_cols).alias("own")
        sketch = FrequentWordSketch.of(self.word_counts)
        with scratch_tables(docs.sparkSession) as store:
            scored = docs.select(
                passthrough, self.network.partial_score("text", sketch).alias("score")
            )
            rows = store(scored.withColumn("row", monotonically_increasing_id()))
            rare_counts = salted_join(
                rows.selectExpr("row", "explode(score.rare) AS term"),
                self.word_counts,
                "term",
                "left",
            )
            log_counts = rare_counts.groupBy("row").agg(
                F.sum(log(coalesce("n", lit(UNSEEN_COUNT)))).alias("logs")
            )
            total = (col("score.logs") + coalesce("logs", lit(0.0))).alias(
                "log_likelihood"
            )
            return materialize(
                rows.join(log_counts, "row", "left")
                .select("own.*", "score.n_tokens", total)
                .drop("text")
            )


def train_masked_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> MaskedLanguageModel:
    """Count the words in the corpus, then train on every word of every text once per epoch.

    Rows are hashed into ``syncs`` rounds per epoch, and each round is hash-partitioned into shards. Each task trains a
    model replica on one shard, in hash order. The replicas are then averaged by tree aggregation, so no task or driver
    receives more than a few. Apart from rounding, the result is independent of file layout and cluster configuration.
    If the corpus has no words, the network keeps its initial state.
    """
    word_counts = materialize(
        count_terms(
            docs, lambda texts: TokenizedBatch.of(texts, _TOKENIZER_TABLE).hashes
        )
    )
    vocabulary = select_top_terms(word_counts, config.n_words)
    id_counts = _id_counts(config, vocabulary, word_counts)
    network = Network(config, vocabulary, id_counts, _initial_state(config, id_counts))
    words_per_round = (
        int(vocabulary.counts.sum()) + vocabulary.other_occurrences
    ) / config.syncs
    n_shards = max(1, math.ceil(words_per_round / config.shard_words))
    hashed = docs.select("text", xxhash64("doc_id", "text").alias("draw"))
    for sync_round in [*range(config.syncs)] * config.epochs:
        texts = hashed.filter(pmod("draw", config.syncs) == sync_round)
        sharded = texts.repartitionById(
            n_shards, pmod(F.hash("draw"), n_shards)
        ).sortWithinPartitions("draw")
        total = _tree_sum(
            map_texts(sharded, network.improve, "vector binary"), n_shards
        )
        if total[-1]:
            network = replace(
                network,
                state=(total[:-1] / total[-1]).astype(np.float32).reshape(2, -1),
            )
    return MaskedLanguageModel(network, word_counts)


def _assign_word_ids(ranks: np.ndarray, config: ModelConfig) -> np.ndarray:
    """Assign words to classes round-robin by frequency rank, so the classes are about equally likely."""
    slots, classes = np.divmod(ranks, config.classes - 1)
    return classes * config.class_size + slots


def _id_counts(
    config: ModelConfig, vocabulary: Vocabulary, word_counts: DataFrame
) -> np.ndarray:
    """Count the occurrences of each id, smoothed with the pseudocount for unseen words."""
    bucket_counts = (
        word_counts.groupBy(pmod("term", config.n_rare_ids)).agg(F.sum("n")).collect()
    )
    buckets, totals = np.array(bucket_counts, np.int64).reshape(-1, 2).T
    counts = np.zeros(config.n_ids, np.int64)
    counts[config.n_words + buckets] = totals
    # Move the counts of frequent words from their hash buckets to their dedicated ids.
    np.subtract.at(
        counts,
        config.n_words + vocabulary.terms.view(np.int64) % config.n_rare_ids,
        vocabulary.counts,
    )
    counts[_assign_word_ids(np.arange(len(vocabulary.counts)), config)] = (
        vocabulary.counts
    )
    return counts + UNSEEN_COUNT


def _initial_state(config: ModelConfig, id_counts: np.ndarray) -> np.ndarray:
    """Initialize the inner layers randomly and set the output biases to reproduce the corpus's unigram model."""
    state = np.zeros((2, sum(map(math.prod, config.shapes))), np.float32)
    state[1] = 1
    embeddings, hidden_weights, _, class_weights, word_weights = config.layers(state[0])
    rng = np.random.default_rng(config.seed)
    embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
    hidden_weights[:] = rng.normal(0, len(hidden_weights) ** -0.5, hidden_weights.shape)
    counts = id_counts.reshape(-1, config.class_size)
    class_weights[0] = np.log(counts.sum(axis=1) / counts.sum())
    word_weights[:, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return state


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits and each row's normalization factor.

    Normalization is left to the caller because scoring needs only one probability per row.
    """
    exp_logits = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
    return exp_logits, 1 / (exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype))


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given ``rows`` of ``table`` in place, accumulating repeated indices.

    If the column count is even, the arrays are viewed as complex numbers to add two columns at once.
    """
    if table.shape[1] % 2 == 0:
        table, values = (
            matrix.view(np.result_type(matrix, np.complex64))
            for matrix in (table, values)
        )
    flat_idx = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_idx.reshape(-1), values.reshape(-1))


def _tree_sum(vectors: DataFrame, n_partitions: int) -> np.ndarray:
    """Sum one serialized vector per partition by tree aggregation with a fan-in of about ``FAN_IN``.

    Returns an array holding a single zero if there are no vectors.
    """

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        buffers = (value.as_buffer() for batch in batches for value in batch["vector"])
        return sum(
            (np.frombuffer(buffer, np.float32) for buffer in buffers), np.zeros(1)
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"vector": [sum_vectors(batches).astype(np.float32).tobytes()]}
        )

    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        vectors = vectors.repartition(n_partitions).mapInArrow(
            sum_partition, vectors.schema
        )
    return sum_vectors(vectors.toArrow().to_batches())
