"""K-means in exact integer arithmetic, on vectors stored as dictionary-encoded subvectors."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
)

from granary.llm.staging import scratch_tables, materialize
from granary.operators.sets import create_literal_df

_MAX_BIGINT = 2**63 - 1
_CLUSTERS_SCHEMA = "cluster int, centroid array<bigint>, n_vectors bigint, cluster_inertia bigint, inertia bigint"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has each cluster's
    ``centroid``, ``n_vectors``, and the sum of squared distances per cluster (``cluster_inertia``) and overall
    (``inertia``).
    """

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class Page:
    """Losslessly dictionary-encoded integer vectors: block b of vector i is ``dictionaries[b][codes[b, i]]``."""

    codes: np.ndarray
    dictionaries: Sequence[np.ndarray]

    @classmethod
    def encode(cls, vectors: np.ndarray, block_width: int) -> Page:
        """Split the dimensions into blocks and dictionary-encode each block's subvectors."""
        downcast = vectors.astype(
            np.min_scalar_type(min(int(vectors.min()), -int(vectors.max()) - 1))
        )
        codes, dictionaries = [], []
        for start in range(0, downcast.shape[1], block_width):
            block = np.ascontiguousarray(downcast[:, start : start + block_width])
            subvectors = pa.Array.from_buffers(
                pa.binary(block[0].nbytes), len(block), [None, pa.py_buffer(block)]
            )
            encoded = subvectors.dictionary_encode()
            codes.append(encoded.indices.to_numpy())
            dictionaries.append(np.empty_like(block[: len(encoded.dictionary)]))
            dictionaries[-1][codes[-1]] = block
        return cls(np.array(codes, np.min_scalar_type(len(vectors))), dictionaries)

    @classmethod
    def from_bytes(cls, content: bytes) -> Page:
        """Deserialize a page written by ``to_bytes``."""
        with np.load(io.BytesIO(content)) as arrays:
            codes, *dictionaries = arrays.values()
        return cls(codes, dictionaries)

    def to_bytes(self) -> bytes:
        """Serialize the page for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, self.codes, *self.dictionaries)
        return buffer.getvalue()

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance to each centroid, evaluating each distinct subvector only once."""
        dtype = self._exact_type(centroids)
        distances = np.zeros((self.codes.shape[1], len(centroids)), dtype)
        start = 0
        for codes, dictionary in zip(self.codes, self.dictionaries):
            diffs = dictionary.astype(dtype)[:, None] - centroids[
                :, start : start + dictionary.shape[1]
            ].astype(dtype)
            distances += np.einsum("ijk,ijk->ij", diffs, diffs).take(codes, axis=0)
            start += dictionary.shape[1]
        return distances

    def cluster_totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return, for each centroid, the element-wise sum of the vectors nearest to it, followed by their count."""
        nearest = self.distances(centroids).argmin(axis=1)
        dtype = self._exact_type(centroids)
        blocks = [
            dictionary.take(codes, axis=0)
            for codes, dictionary in zip(self.codes, self.dictionaries)
        ]
        augmented = np.column_stack([*blocks, np.ones(len(nearest), np.int8)])
        return np.array(
            [
                augmented[nearest == cluster].sum(axis=0, dtype=dtype)
                for cluster in range(len(centroids))
            ]
        )

    def _exact_type(self, centroids: np.ndarray) -> type:
        """Return ``np.int64``, or ``object`` (arbitrary-precision Python integers) if that could overflow."""
        max_abs = max(
            max(-int(values.min()), int(values.max()))
            for values in (centroids, *self.dictionaries)
        )
        return (
            np.int64
            if centroids.shape[1] * (2 * max_abs) ** 2 <= _MAX_BIGINT
            else object
        )


def cluster_vectors(
    embeddings: DataFrame,
    *,
    dimensions: int,
    k: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = 1024,
    block_width: int = 4,
) -> ClusteringResult:
    """Cluster the ``embedding`` of each ``vec_id`` using Lloyd's algorithm, with the same result on any Spark cluster.

    Each component x is quantized to ``floor(scale * x)``. The initial centroids are the ``k`` vectors whose
    ``<seed>:<vec_id>`` has the smallest SHA-256. Each iteration moves a centroid to the floored mean of the vectors
    nearest to it, and a final pass reassigns them. Vectors are encoded once, one ``Page`` per batch, so dictionaries do
    not grow with the table. An iteration shuffles only each task's ``k`` partial sums, regardless of cluster skew.

    Vectors that are null, have the wrong length, or have a null or non-finite component are dropped. Ties go to the
    lower cluster number, and an empty cluster keeps its centroid. Duplicate rows are counted separately, and rows with
    a null id are picked last as initial centroids. With fewer than ``k`` vectors there are fewer clusters, and empty
    input returns no rows. Other columns are ignored. Components are clamped to the bigint range, and a distance or
    inertia that overflows it is null.
    """
    vectors = _quantize_embeddings(embeddings, dimensions, scale)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    with scratch_tables(embeddings.sparkSession) as store:
        pages = store(_encode_pages(vectors, block_width))
        for _ in range(rounds):
            centroids, previous = _update_centroids(pages, centroids), centroids
            if np.array_equal(centroids, previous):
                break
        members = materialize(_members(pages, centroids))
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def _quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, and a null component makes the whole predicate null.
    is_valid = (size(components) == dimensions) & forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def _encode_pages(vectors: DataFrame, block_width: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page = Page.encode(
                batch["vector"].flatten().to_numpy().reshape(len(batch), -1),
                block_width,
            )
            ids = pa.ListArray.from_arrays([0, len(batch)], batch["vec_id"])
            yield pa.record_batch({"ids": ids, "page": [page.to_bytes()]})

    return vectors.mapInArrow(
        encode,
        f"ids array<{vectors.schema['vec_id'].dataType.simpleString()}>, page binary",
    )


def _update_centroids(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    shape = len(centroids), centroids.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_totals = np.zeros(shape, object)
        for blob in (blob for batch in batches for blob in batch["page"]):
            partial_totals += Page.from_bytes(blob.as_py()).cluster_totals(centroids)
        yield pa.record_batch(
            {
                "place": np.arange(partial_totals.size),
                "total": pa.array(partial_totals.ravel(), pa.decimal128(38)),
            }
        )

    aggregated = (
        pages.select("page")
        .mapInArrow(sum_partition, "place bigint, total decimal(38)")
        .groupBy("place")
        .sum("total")
    )
    totals = np.zeros(shape, object)
    for flat_index, total in aggregated.collect():
        totals.flat[flat_index] = int(total)
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _members(pages: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blob in (row for batch in batches for row in zip(*batch.columns)):
            distances = Page.from_bytes(blob.as_py()).distances(centroids)
            nearest = distances.argmin(axis=1).astype(np.int32)
            min_distance = distances.min(axis=1)
            distance = pa.array(
                np.minimum(min_distance, _MAX_BIGINT).astype(np.int64),
                mask=min_distance > _MAX_BIGINT,
            )
            yield pa.record_batch(
                {"vec_id": ids.values, "cluster": nearest, "distance": distance}
            )

    id_type = pages.schema["ids"].dataType.elementType.simpleString()
    return pages.mapInArrow(
        assign_clusters, f"vec_id {id_type}, cluster int, distance bigint"
    )


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    def null_on_overflow(inertia: int) -> int | None:
        return inertia if inertia <= _MAX_BIGINT else None

    distance = expr(f"coalesce(cast(distance AS decimal(38)), {_MAX_BIGINT + 1})")
    cluster_stats = (
        members.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
    )
    sizes = {row[0]: row[1] for row in cluster_stats}
    inertias = {row[0]: int(row[2]) for row in cluster_stats}
    total_inertia = null_on_overflow(sum(inertias.values()))
    rows = (
        (
            cluster,
            centroid,
            sizes.get(cluster, 0),
            null_on_overflow(inertias.get(cluster, 0)),
            total_inertia,
        )
        for cluster, centroid in enumerate(centroids.tolist())
    )
    return create_literal_df(members.sparkSession, rows, _CLUSTERS_SCHEMA)
