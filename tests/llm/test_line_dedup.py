"""Test fuzzy line deduplication against a brute-force pairwise reference implementation."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm import blocking, edits
from granary.llm.corpus import NULL_ID_SENTINEL
from granary.llm.edits import edit_distance, is_edit_similar
from granary.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    normal_form,
    normalize_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_connected_components,
    misspelt,
    prose,
    reworded,
)

LINES = st.lists(st.text("abé", min_size=1, max_size=3), min_size=1, max_size=12).map(
    " ".join
)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for first_char in first:
        prev_row, row = row, [row[0] + 1]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


def reference_line_dedup(rows):
    sorted_rows = sorted(
        set(rows), key=lambda row: NULL_ID_SENTINEL if row[0] is None else row[0]
    )
    first_occurrences = {}
    for row in sorted_rows:
        for line_no, line in enumerate((row[1] or "").split("\n")):
            first_occurrences.setdefault(normal_form(line), (row, line_no))
    first_occurrences.pop("", None)
    lines = list(first_occurrences)
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if 100 * abs(len(lines[i]) - len(lines[j]))
        <= 15 * max(len(lines[i]), len(lines[j]))
        and 100 * edit_distance(lines[i], lines[j])
        <= 15 * max(len(lines[i]), len(lines[j]))
    ]
    retained_line_nos = defaultdict(set)
    for row, line_no in (
        first_occurrences[lines[root]]
        for root in reference_connected_components(len(lines), edges)
    ):
        retained_line_nos[row].add(line_no)
    for doc_id, text in rows:
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if line_no in retained_line_nos[doc_id, text] or not normal_form(line)
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            doc_lines
        ), len(doc_lines) - len(retained_lines)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(LINES, LINES, LINES, st.sampled_from([0.5, 0.75, 0.875]))
def test_edit_similarity_fast_paths_match_reference(first, second, shared, similarity):
    for left, right in (
        (first, second),
        (f"{shared} {first}", f"{shared} {second}"),
        (shared, f"{first} {shared}"),
    ):
        distance = reference_edit_distance(left, right)
        assert edit_distance(left, right) == distance
        assert is_edit_similar(left, right, similarity) == (
            distance <= (1 - similarity) * max(len(left), len(right))
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aZß7 \n\r,\0\x85收", max_size=20), min_size=1, max_size=4))
def test_batch_normalization_matches_per_line_normalization(texts):
    assert normalize_lines(texts) == [
        normal_form(line).encode() for text in texts for line in text.split("\n")
    ]


def test_long_line_with_shifted_words_skips_quadratic_edit_distance(monkeypatch):
    monkeypatch.setattr(
        edits, "edit_distance", lambda *_: pytest.fail("The quadratic path was taken.")
    )
    remaining_words = [word for i, word in enumerate(LONG_TEXT.split()) if i % 500]
    assert is_edit_similar(
        LONG_TEXT, " ".join([prose(1, 30), *remaining_words, "the end"]), 0.85
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.text("abé", max_size=25),
    st.text("abé", max_size=25),
    st.integers(0, 15),
    st.integers(1, 6),
)
def test_edit_distance_within_limit_is_exact_for_any_strip_size(
    first, second, limit, strip_size
):
    with patch.object(edits, "_MIN_STRIP", strip_size):
        assert min(edit_distance(first, second, limit), limit + 1) == min(
            reference_edit_distance(first, second), limit + 1
        )


def test_edit_similarity_exits_early_for_long_lines_with_swapped_halves():
    halves = prose(1, 10_000), prose(2, 10_000)
    with patch.object(
        edits, "_net_rise", wraps=edits._net_rise
    ) as net_rise_spy:  # Called twice per strip.
        assert not is_edit_similar(" ".join(halves), " ".join(halves[::-1]), 0.85)
    assert 0 < net_rise_spy.call_count / 2 < edits._STRIPS / 3


def test_dedup_matches_reference_for_boilerplate_large_cluster_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(blocking, "PART_ITEMS", 16)
    rows = [
        *(
            (
                n,
                f"Page {n % 10} of 9!\n{prose(100 + n, 12)}\n\n---\n{reworded(prose(1, 60), n)}",
            )
            for n in range(90)
        ),
        (100, "twice\r\nTWICE\nonce"),
        # Reordering the words gives the same SimHash, but fails the edit similarity check.
        (101, " ".join(sorted(prose(1, 60).split()))),
        *EDGE_CASE_ROWS,
    ]
    expected = list(reference_line_dedup(rows))
    assert [row[3] for row in expected[:92]] == [0, *[2] * 89, 1, 0]
    result_df = dedup_lines(
        make_documents_df(spark, rows).withColumnRenamed("lang", "n_lines")
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed").collect(), expected
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "n_removed",
    ]


def test_dedup_matches_reference_with_ten_percent_of_words_changed(spark):
    lines = [prose(seed, 30 * (1 + seed % 3)) for seed in range(45)]
    # The replacement words are synthetic test data.
    rows = list(
        enumerate(
            [
                *lines,
                *(
                    reworded(line, n, len(line.split()) // 10)
                    for n, line in enumerate(lines)
                ),
            ]
        )
    )
    expected = list(reference_line_dedup(rows))
    assert [row[3] for row in expected] == [0] * 45 + [1] * 45
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows).select("doc_id", "text")).collect(),
        expected,
    )


def test_dedup_matches_reference_for_short_lines_with_one_insertion(spark):
    lines = [prose(seed, 2 + seed % 4) for seed in range(200)]
    rows = list(
        enumerate(
            [
                *lines,
                *(misspelt(line, seed, replaced=0) for seed, line in enumerate(lines)),
            ]
        )
    )
    expected = list(reference_line_dedup(rows))
    assert sum(row[3] for row in expected) > 180
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows).select("doc_id", "text")).collect(),
        expected,
    )


def test_unrelated_lines_do_not_affect_deduplication(spark):
    # The typos are synthetic, and frequent enough that only some pairs become candidates.
    lines = [prose(seed, 20) for seed in range(90)]
    rows = list(
        enumerate(
            [
                *lines,
                *(misspelt(line, seed, typos=10) for seed, line in enumerate(lines)),
            ]
        )
    )
    unrelated_rows = [(1000 + seed, prose(1000 + seed, 8)) for seed in range(300)]

    def get_modified_doc_ids(corpus):
        result_df = dedup_lines(
            make_documents_df(spark, corpus).select("doc_id", "text")
        )
        return {row.doc_id for row in result_df.filter("n_removed > 0").collect()}

    baseline_ids = get_modified_doc_ids(rows)
    assert baseline_ids and baseline_ids == get_modified_doc_ids(rows + unrelated_rows)


def test_removes_short_lines_only_when_one_edit_is_within_threshold(spark):
    # The lines are synthetic test data.
    lines = [
        "de basu",
        "dqe basu",
        "fo kéza",
        "fo koza",
        "abcdef",
        "abcxef",
        "uvwxyz",
        "uvwxyza",
        "de bqasu",
    ]
    expected = list(reference_line_dedup(list(enumerate(lines))))
    assert [row[3] for row in expected] == [0, 1, 0, 1, 0, 0, 0, 1, 1]
    assert_same_rows(
        dedup_lines(
            make_documents_df(spark, list(enumerate(lines))).select("doc_id", "text")
        ).collect(),
        expected,
    )


def test_drops_documents_only_when_dedup_removes_all_words(spark):
    docs = make_documents_df(
        spark,
        [
            (3, "home\n--"),
            (1, "Home\nfirst"),
            (2, "second\nhome"),
            (4, "--"),
            (5, None),
        ],
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "Home\nfirst",
        2: "second",
        4: "--",
        5: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
