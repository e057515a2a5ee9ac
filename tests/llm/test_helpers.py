"""Tests for hashing, training labels, salted joins and connected components."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm import staging
from granary.llm.components import connected_components
from granary.llm.corpus import sample_labelled_documents, get_training_labels
from granary.llm.vocabulary import build_vocabulary
from granary.llm.words import WHITESPACE_TRANSLATION, TokenizedBatch
from granary.operators import joins
from granary.operators.sets import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_connected_components,
    labels,
    prose,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "é", "\0", "abcdefgh", " ", "\n"])).map("".join)
    ),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = [
        (doc_index, start, tuple(words[start : start + width]))
        for doc_index, words in enumerate(text.split() for text in texts)
        for start in range(len(words) - width + 1)
    ]
    doc_indices, positions, hashes = TokenizedBatch.of(
        texts, WHITESPACE_TRANSLATION
    ).shingles(width)
    shingles = [shingle for _, _, shingle in expected]
    assert list(zip(doc_indices, positions)) == [
        occurrence[:2] for occurrence in expected
    ]
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_vocabulary_counts_all_word_occurrences(spark):
    counts = Counter(
        word for _, text in EDGE_CASE_ROWS for word in (text or "").encode().split()
    )
    vocabulary = build_vocabulary(
        make_documents_df(spark, EDGE_CASE_ROWS),
        lambda texts: TokenizedBatch.of(texts, WHITESPACE_TRANSLATION).hashes,
        50,
    )
    assert list(vocabulary.counts) == [n for _, n in counts.most_common(50)]
    assert vocabulary.other_terms == len(counts) - 50
    assert vocabulary.other_occurrences + vocabulary.counts.sum() == counts.total()
    query_hashes = TokenizedBatch.of(
        [counts.most_common(1)[0][0].decode() + " unheard"], WHITESPACE_TRANSLATION
    ).hashes
    assert list(vocabulary.ranks(query_hashes)) == [0, -1] and list(
        vocabulary.contains(query_hashes)
    ) == [True, False]


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    rows = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (1, 0),
        (3, 1),
        (50, None),
        (None, 1),
    ]
    training_labels_df = get_training_labels(
        create_literal_df(spark, rows, "doc_id bigint, toxic int"), "toxic"
    )
    expected_ids = (
        doc_id
        for doc_id in range(40)
        if doc_id != 1 and zlib.crc32(str(doc_id).encode()) % 4 != 2
    )
    assert sorted(training_labels_df.collect()) == [
        (doc_id, doc_id % 2) for doc_id in expected_ids
    ]


def test_sample_respects_size_limit_with_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, prose(doc_id)) for doc_id in range(30)] * 3
    )
    assert (
        sample_labelled_documents(
            docs_df, labels(spark, ((doc_id, 1) for doc_id in range(30))), 10
        ).count()
        == 10
    )


@pytest.mark.parametrize("how, unmatched", [("inner", 0), ("left", 1000)])
def test_uses_salted_join_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, how, unmatched
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    skewed_df = spark.range(6000).selectExpr("id", "if(id < 4000, 0, id) AS key")
    joined_df = staging.skew_safe_join(
        skewed_df, spark.range(5000).selectExpr("id AS key", "-id AS value"), "key", how
    )
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert joined_df.columns == ["key", "id", "value"]
    assert Counter(row.value == -row.key for row in joined_df.collect()) == Counter(
        {True: 5000, False: unmatched}
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(40)),
        *((400, node) for node in range(100, 400)),
        *(tuple(rng.sample(range(500, 700), 2)) for _ in range(80)),
    ]
    with staging.scratch_tables(spark) as store:
        edges_df = store(create_literal_df(spark, edges, "id bigint, other bigint"))
        actual = dict(connected_components(edges_df, store).collect())
    expected = reference_connected_components(700, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})
