"""Tests that blocking on skewed buckets matches all-pairs comparison, with cost proportional to bucket size."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from granary.llm import blocking
from granary.llm.staging import scratch_tables
from granary.operators.sets import create_literal_df


@pytest.fixture(autouse=True)
def _small_parts(monkeypatch):
    monkeypatch.setattr(blocking, "PART_ITEMS", 16)


def cluster_single_bucket(spark, texts):
    """Cluster texts that share a word within one bucket. Return the clusters and the candidate pair count."""
    n_pairs = spark.sparkContext.accumulator(0)

    def find_edges(tile):
        n_pairs.add(len(tile.left))
        word_sets = [set(text.split()) for text in tile.texts]
        return [
            (tile.ids[i], tile.ids[j])
            for i, j in zip(tile.left, tile.right)
            if word_sets[i] & word_sets[j]
        ]

    texts_df = create_literal_df(spark, enumerate(texts), "id bigint, text string")
    ids_by_component = defaultdict(set)
    with scratch_tables(spark) as store:
        items_df = store(
            texts_df.selectExpr(
                "id", "array(7L) AS keys", "length(text) AS length", "1L AS copies"
            )
        )
        assignments_df = blocking.assign_blocks(items_df, store)
        for row in blocking.find_linked_components(
            assignments_df, lambda _: texts_df, find_edges, store
        ).collect():
            ids_by_component[row.component].add(row.id)
    return sorted(map(sorted, ids_by_component.values())), n_pairs.value


def test_clusters_duplicates_without_generating_all_pairs(spark):
    clusters, n_pairs = cluster_single_bucket(spark, ["family"] * 800)
    assert clusters == [list(range(800))]
    assert n_pairs < 800 * 2 * blocking.PART_ITEMS


def test_finds_single_edges_across_blocks(spark):
    core_texts = [f"family member{n}" for n in range(400)]
    leaf_texts = [f"member{n}" for n in range(10)]
    paired_texts = [f"couple{n // 2}" for n in range(20)]
    clusters, n_pairs = cluster_single_bucket(
        spark, [*core_texts, *leaf_texts, *paired_texts, "alone"]
    )
    assert clusters == [list(range(410)), *([n, n + 1] for n in range(410, 430, 2))]
    assert n_pairs < 431 * (2 * blocking.PART_ITEMS + 31)


def test_generates_each_cross_component_pair_once_in_few_tiles(spark):
    components = [*[0] * 320, *[320] * 6, *range(326, 330)]
    df = create_literal_df(spark, enumerate(components), "id bigint, component bigint")
    n_tiles = spark.sparkContext.accumulator(0)

    def get_candidate_pairs(tile):
        n_tiles.add(1)
        return [
            tuple(sorted((tile.ids[i], tile.ids[j])))
            for i, j in zip(tile.left, tile.right)
        ]

    with scratch_tables(spark) as store:
        # The first blocking key pairs up consecutive IDs; the second puts all rows in one bucket.
        items_df = store(
            df.selectExpr(
                "id", "array(id div 2, -1L) AS keys", "1 AS length", "1L AS copies"
            )
        )
        assignments_df = blocking.assign_blocks(items_df, store)
        texts_df = df.selectExpr("id", "'' AS text")
        pairs_df = blocking.verify_tiles(
            assignments_df,
            df.filter("id < 326"),
            texts_df,
            get_candidate_pairs,
            "a bigint, b bigint",
            store,
        )
        actual = sorted(pairs_df.collect())
    assert actual == [
        (a, b) for a, b in combinations(range(330), 2) if components[a] != components[b]
    ]
    assert n_tiles.value < 30
