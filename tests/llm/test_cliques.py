"""Tests that near-duplicate cliques are pairwise similar and are found even when the source text is absent."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pytest

from granary.llm.cliques import find_cliques, is_close_to_centre
from granary.llm.near_duplicates import ngram_sets
from granary.llm.staging import scratch_tables
from granary.operators.sets import create_literal_df
from tests.llm.corpora import prose, reworded


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
@pytest.mark.parametrize("size", [20, 45, 90])
def test_sets_close_to_centre_meet_jaccard_threshold_despite_disjoint_edits(
    threshold, size
):
    variants = [
        {*retained, *range(added_start, added_start + n_added)}
        for n_removed in range(size // 3)
        for n_added in range(0, size, 1 + size // 20)
        for retained, added_start in (
            (range(n_removed, size), 1000),
            (range(size - n_removed), 2000),
        )
    ]
    close_variants = [
        variant
        for variant in variants
        if is_close_to_centre(np.array(list(variant)), np.arange(size), threshold)
    ]
    assert close_variants and all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations(close_variants, 2)
    )


def test_empty_centre_has_no_matches():
    assert not is_close_to_centre(np.arange(1), np.arange(0), 0.8)


def test_near_duplicates_form_one_clique_with_degrees_weighted_by_copies(spark):
    near_duplicates = [reworded(prose(1, 200), seed, 2) for seed in range(200)]
    dissimilar_texts = [reworded(prose(1, 200), 0, 20), prose(2), "", None]
    texts_df = create_literal_df(
        spark,
        enumerate([*near_duplicates, *dissimilar_texts]),
        "id bigint, text string",
    )
    full_bucket_df = texts_df.selectExpr(
        "id", "if(id = 5, 10L, 1L) AS copies", "0L AS anchor", "4 AS parts"
    )
    assignments_df = full_bucket_df.union(
        full_bucket_df.filter("id % 2 = 1").selectExpr("id", "copies", "1L", "3")
    )
    with scratch_tables(spark) as store:
        result = find_cliques(
            assignments_df, lambda _: texts_df, partial(ngram_sets, ngram=5), 0.8, store
        ).collect()
    assert {row.id: row.n for row in result} == dict.fromkeys(range(200), 208) | {
        5: 199
    }
    (component_id,) = {row.component for row in result}
    assert component_id in range(200)
