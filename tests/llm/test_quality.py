"""Test the quality rules against reference counts, and both quality models on synthetic low-quality text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from granary.llm.quality_neighbours import NEUTRAL_SCORE, NeighbourClassifier
from granary.llm.quality_rules import LikelihoodRatioModel, apply_quality_rules
from granary.llm.queries import quality_scores, quality_verdicts
from tests.comparison import assert_same_rows
from tests.inputs import read_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    labels,
    prose,
    uses_python_udf,
)


def make_low_quality_text(seed):
    words = prose(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ][seed % 3]


def reference_quality_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\u00a0",
        "<|>",
    ]
    rows = [
        *((i, "".join(rng.choices(fragments, k=i * 3))) for i in range(150)),
        *((200 + n, "a " * n) for n in (2, 3, 4)),
        (300, " ".join([*map(str, range(50)), *"abcdefghijklmnopqrstuvwxy" * 2])),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    quality_df = apply_quality_rules(
        docs, LikelihoodRatioModel.fit(docs, docs.limit(0))
    )
    results = quality_df.collect()
    assert_same_rows(
        (row[:7] for row in results), (reference_quality_counts(*row) for row in rows)
    )
    assert all(
        row.kept is not row.base_failed for row in results
    ) and not uses_python_udf(quality_df)


def test_log_ratio_matches_multinomial_reference(spark):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, [*words[1:], None])]

    rows = [
        (seed, prose(seed, 6) if seed < 12 else "ba | de | ba") for seed in range(16)
    ]
    docs = make_documents_df(spark, rows)
    trusted_df = docs.filter("doc_id < 12")
    raw_counts, target_counts = (
        Counter(ngram for _, text in corpus for ngram in extract_ngrams(text))
        for corpus in (rows, rows[:12])
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        (
            doc_id,
            np.mean(
                [
                    math.log(
                        (target_counts[ngram] + 4) / (raw_counts[ngram] * scale + 4)
                    )
                    for ngram in extract_ngrams(text)
                ]
            ),
        )
        for doc_id, text in rows
    ]
    quality_df = apply_quality_rules(
        docs, LikelihoodRatioModel.fit(docs, trusted_df, buckets=2**40)
    )
    assert_same_rows(
        quality_df.select("doc_id", "log_ratio").collect(), expected, tolerance=1e-6
    )


def test_rules_keep_high_quality_and_drop_most_low_quality_sample_documents(
    spark, sample_dir
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    results = quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.kept) for row in results
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_knn_score_matches_brute_force_reference(spark):
    train_rows = [
        (seed, prose(seed) if seed % 5 else make_low_quality_text(seed))
        for seed in range(150)
    ]
    # Duplicates with conflicting labels tie on similarity.
    train_rows += [(200 + i, prose(200)) for i in range(20)]
    held_out_rows = [
        (
            1000 + seed,
            prose(1000 + seed) if seed % 5 else make_low_quality_text(1000 + seed),
        )
        for seed in range(30)
    ]
    docs = make_documents_df(spark, [*train_rows, *held_out_rows, *EDGE_CASE_ROWS])
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id % 5 > 0)) for doc_id, _ in train_rows),
            (9001, 1),
            (7777, 0),
        ],
    )
    model = NeighbourClassifier.fit(docs, labels_df, dimensions=16)
    scored = docs.select("doc_id", "text", model.score("text").alias("score")).collect()

    for row in scored:
        latent = model.terms.matrix([row.text or ""])[0] @ model.basis
        similarities = model.vectors @ (
            np.rint(2048 * latent / (np.linalg.norm(latent) or 1)) / 2048
        )
        weights = np.where(
            similarities >= np.sort(similarities)[-15], similarities, 0
        ).clip(0)
        assert row.score == pytest.approx(
            weights @ model.labels / weights.sum() if weights.any() else NEUTRAL_SCORE
        )
    scores = {row.doc_id: row.score for row in scored}
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 5 > 0) for doc_id, _ in held_out_rows
    )
    assert (
        scores[200] == pytest.approx(0.8)
        and scores[9001] == scores[9002] == NEUTRAL_SCORE
    )


def test_word_outside_most_frequent_terms_still_determines_score(spark):
    rows = [(i, f"same old words {('wheat', 'prize')[i % 2]}") for i in range(40)]
    model = NeighbourClassifier.fit(
        make_documents_df(spark, rows),
        labels(spark, [(n, 1 - n % 2) for n, _ in rows]),
        n_terms=3,
    )
    scores = (
        make_documents_df(spark, rows[:2])
        .orderBy("doc_id")
        .select(model.score("text"))
        .collect()
    )
    assert scores == [(1.0,), (0.0,)]


def test_predicts_held_out_quality_labels_on_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    held_out_rows = quality_scores(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in held_out_rows
                if row.doc_id in true_labels
            ]
        )
        > 0.95
    )


def test_handles_empty_input_and_missing_labels(spark):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, [(1, "word")])
    assert (
        apply_quality_rules(
            empty_df, LikelihoodRatioModel.fit(empty_df, empty_df)
        ).collect()
        == []
    )
    for docs, expected in ((empty_df, []), (single_row_df, [(NEUTRAL_SCORE,)])):
        assert (
            docs.select(
                NeighbourClassifier.fit(docs, labels(spark, [])).score("text")
            ).collect()
            == expected
        )
