"""Test the Jaccard similarity join against a brute-force pairwise reference implementation."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from granary.llm import blocking
from granary.llm.corpus import NULL_ID_SENTINEL
from granary.llm.near_duplicates import (
    MinHashBanding,
    drop_near_duplicates,
    jaccard_join,
)
from granary.llm.queries import near_duplicate_classes
from tests.comparison import assert_same_rows
from tests.inputs import read_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_connected_components,
    prose,
    reworded,
)


def reference_similarity_join(rows):
    rows = sorted(rows, key=lambda row: NULL_ID_SENTINEL if row[0] is None else row[0])
    tokenized = [(text or "").casefold().encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (rows[node][0], rows[root][0], degrees[node])
        for node, root in enumerate(reference_connected_components(len(rows), edges))
    ]


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = MinHashBanding.for_recall(0.8, 0.9999, 288)
    assert banding == MinHashBanding(40, 7) and banding.chance(
        0.8
    ) >= 0.9999 > MinHashBanding(39, 7).chance(0.8)
    with pytest.raises(ValueError, match="recall"):
        MinHashBanding.for_recall(0.1, 0.9999, 16)


def test_join_matches_reference_for_large_cluster_transitive_chain_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(blocking, "PART_ITEMS", 16)
    words = prose(2, 400).split()
    rows = [
        *((i, reworded(prose(1, 100), i, 1 + i % 3)) for i in range(120)),
        *((200 + i, prose(3).upper() if i % 2 else prose(3)) for i in range(150)),
        (199, reworded(prose(3), 0)),
        *(
            (400 + step, " ".join(words[8 * step : 8 * step + 100]))
            for step in range(8)
        ),
        # The next two rows have a Jaccard similarity of exactly 0.8; the second and third fall just below the threshold.
        (500, " ".join(words[300:354])),
        (501, " ".join(words[300:344])),
        (502, " ".join(words[300:335])),
        (510, "two words"),
        (511, "Two\nwords "),
        (512, "words two"),
        (513, reworded(LONG_TEXT, 0, 500)),
        *EDGE_CASE_ROWS,
    ]
    expected = reference_similarity_join(rows)
    assert {
        (407, 400, 1),
        (501, 500, 1),
        (502, 502, 0),
        (199, 199, 150),
        (9005, 513, 1),
    } <= set(expected)
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows))
        .select("doc_id", "class_id", "n_links")
        .collect(),
        expected,
    )


def test_join_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir).collect(),
        reference_similarity_join(rows),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, prose(1)),
        (2, prose(1)),
        (3, reworded(prose(1), 0)),
        (4, prose(2)),
        (6, ""),
        (5, None),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(deduped_df.select("doc_id", "document", "row").collect()) == [
        (n, "mine", "mine") for n in (2, 4, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
