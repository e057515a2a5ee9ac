"""Test importance resampling against a reference implementation that materializes and hashes every n-gram."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from granary.llm.queries import resampled_documents
from granary.llm.resampling import (
    HashedNgrams,
    ImportanceModel,
    select_resampled_documents,
    resample,
)
from tests.comparison import assert_same_rows
from tests.inputs import read_rows, sha256
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, prose


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, lengths):
    words = split_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + n])) % 10_000
        for n in lengths
        for start in range(len(words) - n + 1)
    ]


def reference_resample(rows, target_texts, max_words, percent, seed):
    lengths = range(1, max_words + 1)
    raw_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, lengths)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, lengths)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    results, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_ngrams(text, lengths)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        seeded_hash = int(
            sha256((str(seed) if doc_id is None else f"{seed}:{doc_id}").encode())[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((seeded_hash + 0.5) / 2**32))
        )
        results.append([doc_id, len(buckets), weight, score, None])
        if len(split_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return results


@given(
    st.lists(st.none() | st.text("aZ9 _-\n\0É收\U0001f33e", max_size=12), max_size=5)
)
def test_hashed_ngrams_match_reference_for_each_text(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for length, (counts, buckets) in enumerate(
        HashedNgrams(max_words=3).of(sliced), start=1
    ):
        actual = [
            doc_buckets.tolist()
            for doc_buckets in np.split(buckets, np.cumsum(counts))[:-1]
        ]
        assert actual == [hash_ngrams(text, [length]) for text in texts]


def test_resampling_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    target_texts = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    assert_same_rows(
        resampled_documents(spark, sample_dir).collect(),
        reference_resample(rows, target_texts, 1, 10, 2024),
    )


@pytest.mark.parametrize("target", [[prose(3), None, "", prose(4).upper()], []])
def test_resampling_matches_reference_for_edge_cases_and_bigrams(spark, target):
    # Use enough duplicate texts to produce tied scores.
    rows = [(i, prose(i % 7, 17 + i % 7)) for i in range(600)] + EDGE_CASE_ROWS
    docs = make_documents_df(spark, rows)
    model = ImportanceModel.fit(
        docs, make_documents_df(spark, enumerate(target)), HashedNgrams(max_words=2)
    )
    expected = reference_resample(rows, target, 2, 70, 5)
    sampled_scores = [row[3] for row in expected if row[4]]
    assert len(set(sampled_scores)) < len(sampled_scores)
    assert_same_rows(
        resample(docs, model, percent=70, seed=5).drop("document", "n_words").collect(),
        expected,
    )


def test_resampling_favours_target_domain_and_preserves_columns(spark):
    def make_target_text(seed):
        return " ".join(f"wheat{len(word)}" for word in prose(seed).split())

    docs = make_documents_df(
        spark, [(i, (prose if i % 5 else make_target_text)(i)) for i in range(500)]
    )
    target_df = make_documents_df(
        spark, [(i, make_target_text(-i)) for i in range(2000)]
    )
    sampled_df = select_resampled_documents(
        docs, ImportanceModel.fit(docs, target_df, HashedNgrams()), percent=10
    )
    assert (
        sampled_df.schema.simpleString() == docs.schema.simpleString()
        and sampled_df.exceptAll(docs).isEmpty()
    )
    assert (
        sampled_df.count() == 50 and sampled_df.filter("doc_id % 5 = 0").count() >= 40
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert select_resampled_documents(
        docs, ImportanceModel.fit(docs, docs, HashedNgrams()), percent=10
    ).isEmpty()
