"""Tests for decontamination, compared with a brute-force sliding-window search and a SQL reference."""

from __future__ import annotations

import math
import re

import pytest

from granary.llm import decontamination
from granary.llm.decontamination import drop_contaminated, find_contamination
from granary.llm.queries import benchmark_overlap
from granary.operators import joins
from granary.operators.sets import create_literal_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    reworded,
)

QUESTION = prose(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:18])),
    (9, "Whose harvest?"),
    (7, "quinoa"),
    (None, "an item without any id"),
    (3, None),
    (4, " ... "),
    (5, "la " * 12),
]
ROWS = [
    (1, f"{prose(11)} {', '.join(QUESTION[3:16])} {prose(12)}"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[:10] + ["gap"] + QUESTION[20:])),
    (4, "WHOSE_harvest quinoa, Quinoa and quinoas"),
    (5, "la " * 9 + "x " + "la " * 11),
    (6, reworded(" ".join(QUESTION[:20]), 3, 2)),
    (7, f"{LONG_TEXT} {' '.join(QUESTION[-10:])}"),
    (8, " ".join(QUESTION).upper()),
    (None, "here is an item without any id"),
    (12, "quinoa"),
    (12, "quinoa"),
    (12, "barley"),
    *EDGE_CASE_ROWS,
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def meets_containment_threshold(item_window, doc_window, containment):
    width = min(3, len(item_window))
    ngram_matches = [
        item_window[i : i + width] == doc_window[i : i + width]
        for i in range(len(item_window) - width + 1)
    ]
    return sum(ngram_matches) >= math.ceil(containment * len(ngram_matches))


def reference_contamination_search(doc_id, text, containment):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text))
        for item_id, text in BENCHMARK_ITEMS
        if split_words(text)
    ):
        in_item, width = [word in item_words for word in words], min(
            len(item_words), 10
        )
        starts = [
            i
            for i in range(len(words) - width + 1)
            if 2 * sum(in_item[i : i + width]) > width
        ]
        for window in (
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        ):
            for start in (
                i
                for i in starts
                if meets_containment_threshold(
                    window, words[i : i + width], containment
                )
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
    )
    return doc_id, len(words), repr(spans), repr(sorted(matched_ids - {None}))


@pytest.mark.parametrize("containment, huge_benchmark", [(1.0, False), (0.6, True)])
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, containment, huge_benchmark
):
    if huge_benchmark:
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(decontamination, "MAX_SIEVE_WORDS", 4)
    result_df = find_contamination(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark),
        containment=containment,
    )
    assert_same_rows(
        (
            (
                row.doc_id,
                row.n_words,
                repr(list(map(tuple, row.spans))),
                repr(row.item_ids),
            )
            for row in result_df.collect()
        ),
        (reference_contamination_search(*row, containment) for row in ROWS),
    )


def test_sample_corpus_overlap_matches_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), "benchmark_overlap", sample_dir
    )


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs_df = make_documents_df(
        spark, [(1, "quinoa"), (1, "barley"), (2, None), (None, "more quinoa")]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.dtypes == docs_df.dtypes and dict(
        clean_df.select("doc_id", "text").collect()
    ) == {1: "barley", 2: None}


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    (row,) = find_contamination(
        make_documents_df(spark, [(1, "quinoa")]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.spans, row.item_ids) == (1, [], [])
