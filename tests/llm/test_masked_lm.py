"""Test the masked language model's probability normalization, gradients and use of bidirectional context."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from granary.llm import masked_lm
from granary.llm.masked_lm import ModelConfig, train_masked_model
from granary.llm.queries import pseudo_likelihoods
from granary.llm.words import WHITESPACE_TRANSLATION, TokenizedBatch
from tests.inputs import read_rows
from tests.llm.corpora import EDGE_CASE_ROWS, WORDS, make_documents_df, prose

SMALL_ARCHITECTURE = ModelConfig(
    embedding=8,
    hidden=24,
    classes=5,
    class_size=6,
    epochs=2,
    syncs=2,
    batch=128,
    rate=0.1,
)
WORD_CYCLE = WORDS[:26]


def make_cyclic_text(seed, n_words=60):
    return " ".join(
        WORD_CYCLE[(seed + offset) % len(WORD_CYCLE)] for offset in range(n_words)
    )


def conditionals(model, text, gradient=None):
    return model.network.conditionals(
        *model.network.lay_out(
            TokenizedBatch.of([text], WHITESPACE_TRANSLATION.lower())
        ),
        gradient,
    )


def compute_word_log_probs(model, text):
    """Return each word's log probability: that of its token ID plus, for a rare word, the log of its share of that ID."""
    tokens = TokenizedBatch.of([text], WHITESPACE_TRANSLATION.lower())
    counts = dict(model.word_counts.collect())
    ids, positions = model.network.lay_out(tokens)
    term_counts = np.array(
        [
            counts.get(term, masked_lm.UNSEEN_COUNT)
            for term in tokens.hashes.view(np.int64).tolist()
        ]
    )
    return conditionals(model, text) + np.log(
        term_counts / model.network.id_counts[ids[positions]]
    )


def scores(spark, model, texts):
    return [
        row.log_likelihood
        for row in model.score(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def train_small_model(spark, n_partitions):
    docs = make_documents_df(
        spark, [(seed, make_cyclic_text(seed, 40 + seed % 31)) for seed in range(400)]
    )
    return train_masked_model(
        docs.repartition(n_partitions), replace(SMALL_ARCHITECTURE, shard_words=1400)
    )


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(masked_lm, "FAN_IN", 2)
        return train_small_model(spark, 2)


def test_scores_are_independent_of_partitioning(spark, model):
    texts = [make_cyclic_text(3), prose(1), "ba fo de"]
    assert scores(spark, train_small_model(spark, 5), texts) == pytest.approx(
        scores(spark, model, texts), rel=1e-4
    )


def test_masked_word_probabilities_sum_to_one(model):
    assert model.network.vocabulary.other_terms == 2
    assert sum(
        np.exp(compute_word_log_probs(model, f"ba de {word} gu")[2])
        for word in WORD_CYCLE
    ) == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(model):
    def with_state(state):
        return replace(model, network=replace(model.network, state=state))

    state_f64 = model.network.state.astype(np.float64)
    text = " ".join(random.Random(1).choices(WORD_CYCLE, k=50))
    gradient = np.zeros(state_f64.shape[1])
    direction = np.random.default_rng(1).normal(size=state_f64.shape[1])
    conditionals(with_state(state_f64), text, gradient)
    log_probs_minus, log_probs_plus = (
        conditionals(with_state(state_f64 + step * direction), text)
        for step in (-1e-6, 1e-6)
    )
    assert gradient @ direction == pytest.approx(
        (log_probs_minus - log_probs_plus).sum() / 2e-6, rel=1e-4
    )


@pytest.mark.parametrize("embedding", [7, 8])
def test_gradient_buffer_is_reusable_without_zeroing(embedding):
    config = replace(SMALL_ARCHITECTURE, embedding=embedding)
    rng = np.random.default_rng(1)
    state = rng.normal(
        0, 0.1, masked_lm._initial_state(config, np.ones(config.n_ids)).shape
    )
    network = masked_lm.Network(config, None, None, state)
    positions = np.arange(50) + config.reach
    # No word belongs to the first class; its gradient must not retain stale values from the buffer.
    ids = rng.integers(
        config.class_size, config.n_ids, len(positions) + 2 * config.reach
    )
    reused_buffer = np.ones_like(state[0])
    fresh_buffer = np.zeros_like(state[0])
    for gradient in (reused_buffer, fresh_buffer):
        network.conditionals(ids, positions, gradient)
    assert fresh_buffer.any() and np.array_equal(reused_buffer, fresh_buffer)


def test_left_and_right_context_both_improve_prediction(model):
    def mean_log_prob(left_shift, right_shift):
        texts = (
            f"{make_cyclic_text(n + left_shift, 2)} {make_cyclic_text(n + 2, 1)} {make_cyclic_text(n + 3 + right_shift, 2)}"
            for n in range(26)
        )
        return np.mean([conditionals(model, text)[2] for text in texts])

    assert mean_log_prob(0, 0) > -0.5
    assert mean_log_prob(0, 0) > max(mean_log_prob(0, 9), mean_log_prob(9, 0))
    assert min(mean_log_prob(0, 9), mean_log_prob(9, 0)) > mean_log_prob(9, 15)


def test_score_sums_all_word_log_probs_independently_of_adjacent_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, make_cyclic_text(3)), (2, "BA")]
    docs = make_documents_df(spark, rows).selectExpr("*", "text AS copy")
    scored = model.score(docs).select("copy", "n_tokens", "log_likelihood").collect()
    assert len(scored) == len(rows)
    for text, n_tokens, log_likelihood in scored:
        assert n_tokens == len((text or "").encode().split())
        assert log_likelihood == pytest.approx(
            compute_word_log_probs(model, text or "").sum(), rel=1e-4
        )


def test_scoring_matches_per_word_forward_pass_and_preserves_other_columns(
    spark, model
):
    embeddings, hidden_weights, biases, class_weights, word_weights = (
        SMALL_ARCHITECTURE.layers(model.network.state[0].astype(float))
    )
    text = " ".join(random.Random(2).choices(WORD_CYCLE, k=200))
    hashes = TokenizedBatch.of([text], WHITESPACE_TRANSLATION).hashes
    counts = dict(model.word_counts.collect())
    ids = model.network.lay_out(TokenizedBatch.of([text], WHITESPACE_TRANSLATION))[
        0
    ].tolist()
    expected = 0.0
    for pos, term in enumerate(hashes.view(np.int64).tolist(), start=2):
        context_ids = [*ids[pos - 2 : pos], *ids[pos + 1 : pos + 3]]
        hidden = np.r_[
            1,
            np.tanh(np.concatenate(embeddings[context_ids]) @ hidden_weights + biases)[
                1:
            ],
        ]
        class_id, index_in_class = divmod(ids[pos], SMALL_ARCHITECTURE.class_size)
        for logits, target in (
            (hidden @ class_weights, class_id),
            (hidden @ word_weights[class_id], index_in_class),
        ):
            expected += logits[target] - np.logaddexp.reduce(logits)
        expected += np.log(counts[term] / model.network.id_counts[ids[pos]])
    column_names = ("own", "row", "score", "logs", "term", "_row", "_logs", "n_tokens")
    docs = spark.range(1).select(
        lit(text).alias("text"), *(lit(name).alias(name) for name in column_names)
    )
    assert tuple(model.score(docs).first()) == (
        *column_names[:-1],
        200,
        pytest.approx(expected, rel=1e-4),
    )


def test_word_count_lookup_falls_back_to_join_even_with_skewed_key(
    spark, model, monkeypatch
):
    monkeypatch.setattr(masked_lm, "COUNT_CELLS", 1)
    texts = [make_cyclic_text(seed, 2000) + " unseen" * 900 for seed in range(12)]
    assert scores(spark, model, texts) == pytest.approx(
        [compute_word_log_probs(model, text).sum() for text in texts], rel=1e-6
    )


def test_correct_rare_word_scores_above_other_rare_word_and_gibberish(spark, model):
    rare_indices = np.flatnonzero(
        model.network.vocabulary.ranks(
            TokenizedBatch.of(WORD_CYCLE, WHITESPACE_TRANSLATION).hashes
        )
        < 0
    ).tolist()
    # The last word is synthetic gibberish.
    words = [*(WORD_CYCLE[n] for n in rare_indices), "xqjhyq"]
    texts = [
        f"{make_cyclic_text(rare_indices[0] - 2, 2)} {word} {make_cyclic_text(rare_indices[0] + 1, 2)}"
        for word in words
    ]
    correct_score, incorrect_score, gibberish_score = scores(spark, model, texts)
    assert correct_score > incorrect_score + 1 and incorrect_score > gibberish_score + 1
    context_scores = [np.delete(conditionals(model, text), 2).sum() for text in texts]
    assert context_scores[0] > max(context_scores[1:])


def test_untrained_model_predicts_unigram_probabilities(spark):
    rows = [(seed, prose(seed)) for seed in range(40)]
    counts = Counter(word for _, text in rows for word in text.split())
    assert len(counts) > 3 * SMALL_ARCHITECTURE.n_ids
    untrained_model = train_masked_model(
        make_documents_df(spark, rows), replace(SMALL_ARCHITECTURE, epochs=0)
    )
    unigram_probs = [count / counts.total() for count in counts.values()]
    assert np.exp(scores(spark, untrained_model, counts)) == pytest.approx(
        unigram_probs, rel=1e-4
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, " ")]])
def test_trains_on_corpus_without_words(spark, rows):
    docs = make_documents_df(spark, rows)
    scored = (
        train_masked_model(docs, replace(SMALL_ARCHITECTURE, epochs=1, syncs=1))
        .score(docs.select("text"))
        .collect()
    )
    assert scored == [(0, 0.0)] * len(rows)


def test_computes_perplexity_for_every_sample_document(spark, tiny_dir):
    scored = pseudo_likelihoods(spark, tiny_dir).collect()
    assert len(scored) == len(read_rows(tiny_dir, "documents")) and all(
        1 < row.perplexity < 1e6 for row in scored
    )
