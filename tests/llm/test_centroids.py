"""Tests for k-means on dictionary-encoded subvectors, compared with Lloyd's algorithm using Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import lit

from granary.llm.centroids import Page, cluster_vectors
from granary.llm.queries import embedding_clusters
from granary.operators.sets import create_literal_df
from tests.comparison import assert_same_rows
from tests.inputs import read_rows, sha256


def make_embeddings_df(spark, rows):
    df = create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(("vector", "cluster", "distance", "page"), lit("mine"))
    ).repartition(3)


def reference_kmeans(rows, dimensions, k, n_iterations, seed):
    """Return ``(vec_id, cluster, squared distance)`` for each valid vector, along with the centroids."""
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}".encode()), row[1]),
    )
    centroids = [vector for _, vector in shuffled_rows[:k]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(n_iterations):
        labels = [find_nearest_centroid(vector)[1] for _, vector in valid_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)[::-1]) for vec_id, vector in valid_rows
    ], centroids


@given(
    arrays(np.int64, array_shapes(min_dims=2, max_dims=2, max_side=9)),
    st.integers(1, 10),
)
def test_page_encoding_is_lossless_and_distances_are_exact(vectors, block_width):
    page = Page.from_bytes(Page.encode(vectors, block_width).to_bytes())
    assert np.array_equal(
        np.hstack(
            [
                dictionary[codes]
                for codes, dictionary in zip(page.codes, page.dictionaries)
            ]
        ),
        vectors,
    )
    assert all(
        len(dictionary) == len(np.unique(dictionary, axis=0))
        for dictionary in page.dictionaries
    )
    exact = vectors.astype(object)
    assert (
        page.distances(vectors[:2]).tolist()
        == ((exact[:, None] - exact[:2]) ** 2).sum(axis=2).tolist()
    )


def test_sample_embedding_clusters_match_reference(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    members, centroids = reference_kmeans(rows, 64, 8, 10, 3)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid)).encode()) for centroid in centroids]
    expected = [
        (*member, inertias[member[1]], sum(inertias), digests[member[1]])
        for member in members
    ]
    assert_same_rows(embedding_clusters(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("k, block_width", [(4, 2), (500, 5)])
def test_handles_invalid_vectors_ties_and_duplicates(spark, k, block_width):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.choice((-0.5, -0.0004, 0.5)) for _ in range(3)])
        for vec_id in range(60)
    ]
    rows += (
        [(vec_id, [0.5, 0.5, 0.5]) for vec_id in range(60, 100)]
        + rows[:3]
        + [(None, [0.1, 0.2, 0.3])]
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    rows += enumerate(invalid_vectors, start=200)
    result = cluster_vectors(
        make_embeddings_df(spark, rows),
        dimensions=3,
        k=k,
        rounds=3,
        block_width=block_width,
    )
    members, centroids = reference_kmeans(rows, 3, k, 3, 0)
    assert_same_rows(result.members.collect(), members)
    assert [row.centroid for row in result.clusters.collect()] == centroids


def test_large_vectors_are_assigned_exactly_and_overflowing_metrics_are_null(spark):
    rows = [(1, [1e12, 0.0]), (2, [-1e12, 0.0]), (3, [0.0, 0.0])]
    result = cluster_vectors(make_embeddings_df(spark, rows), dimensions=2, k=1)
    assert_same_rows(result.members.collect(), [(1, 0, None), (2, 0, None), (3, 0, 0)])
    assert tuple(result.clusters.first()) == (0, [0, 0], 3, None, None)
    clamped = cluster_vectors(
        make_embeddings_df(spark, [(1, [1e30, -1e30])]), dimensions=2, k=1
    )
    assert clamped.clusters.first().centroid == [2**63 - 1, -(2**63)]


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(make_embeddings_df(spark, []), dimensions=3, k=2)
    assert result.members.isEmpty() and result.clusters.isEmpty()
