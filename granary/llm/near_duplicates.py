"""Near-duplicate detection: a self-join on word n-gram Jaccard similarity using MinHash LSH."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
)

from granary.llm.batches import Columns, apply_text_udf
from granary.llm.blocking import Tile, assign_blocks, verify_tiles
from granary.llm.cliques import find_cliques
from granary.llm.components import connected_components
from granary.llm.corpus import NULL_ID_SENTINEL, document_key
from granary.llm.staging import (
    MaterializeFn,
    skew_safe_join,
    scratch_tables,
    materialize,
)
from granary.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    mix_hash64,
    generate_hash_multipliers,
)
from granary.operators.joins import broadcast_if_small

_MAX_BANDS = 63
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinHashBanding:
    """LSH parameters for a signature of ``bands * rows`` MinHashes. Texts that match in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int
    ) -> MinHashBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at the threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, _MAX_BANDS) + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def jaccard_join(
    docs: DataFrame,
    *,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 288,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on whitespace and compared case-insensitively. Exact duplicates are collapsed first and cost
    one row each. The distinct texts are shuffled by band hash, and every pair that shares a hash is verified against
    its full n-gram sets, so there are no false positives. A pair at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. In a large group of near duplicates, texts that are provably all
    linked are counted as a clique in linear time. Only the rest are compared with the whole group, in bounded tiles.

    Returns one row per input row: ``doc_id``, its ``document`` key, ``class_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it, including exact duplicates) and ``is_first``
    (whether it is the representative document of its class).

    A text with fewer than ``ngram`` words is treated as a single n-gram, so null and blank texts are duplicates of one
    another. Duplicate rows get identical results. A row with a null id sorts last in its class, and a class with only
    null ids has a null ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    banding = MinHashBanding.for_recall(threshold, recall, max_hashes)
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_sketch_documents(docs, ngram, banding))
        distinct_sketches = store(_collapse_exact_duplicates(sketches))
        assignments = assign_blocks(distinct_sketches, store)
        read_texts = partial(_read_candidate_texts, docs, store=store)
        cliques = find_cliques(
            assignments, read_texts, partial(ngram_sets, ngram=ngram), threshold, store
        )
        verify = partial(_verify_tile, ngram=ngram, threshold=threshold)
        verified = verify_tiles(
            assignments,
            cliques,
            read_texts(assignments),
            verify,
            "id bigint, other bigint, n bigint",
            store,
        )
        links = store(verified.union(cliques))
        return materialize(
            skew_safe_join(
                sketches.drop("length", "keys"),
                _assign_duplicate_classes(distinct_sketches, links, store),
                "wording",
            ).select(
                "doc_id",
                "document",
                nullif("first.id", lit(NULL_ID_SENTINEL)).alias("class_id"),
                "n_links",
                (col("document") == col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **join_options: float) -> DataFrame:
    """Deduplicate ``docs`` to one representative row per ``jaccard_join`` class, preserving all columns."""
    representatives = (
        jaccard_join(docs, **join_options).filter("is_first").select("document")
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return (
        keyed_docs.join(representatives, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def ngram_sets(texts: Sequence[str], ngram: int) -> list[np.ndarray]:
    """Return the distinct n-gram hashes of each text."""
    text_indices, hashes, _ = _hash_ngrams(texts, ngram)
    return [
        np.unique(text_hashes)
        for text_hashes in np.split(
            hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
    ]


def _sketch_documents(
    docs: DataFrame, ngram: int, banding: MinHashBanding
) -> DataFrame:
    """Compute each row's ``document`` key, exact-duplicate key (``wording``), text ``length`` and LSH band ``keys``."""
    sketch_fn = partial(_compute_minhash_sketches, ngram=ngram, banding=banding)
    keyed_docs = docs.select("doc_id", "text", document_key().alias("document"))
    sketches = keyed_docs.withColumn(
        "sketch",
        apply_text_udf(
            "text", sketch_fn, "digest bigint, length bigint, keys array<bigint>"
        ),
    )
    # Extend the digest to 128 bits with the first band hash to make accidental collisions negligible.
    fingerprint = struct("sketch.digest", col("sketch.keys")[0].alias("band")).alias(
        "wording"
    )
    return sketches.select(
        "doc_id", "document", fingerprint, "sketch.length", "sketch.keys"
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per ``wording`` with a surrogate ``id``, its first ``document`` and its row count (``copies``)."""
    return (
        sketches.groupBy("wording")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("copies"),
            F.max("length").alias("length"),
            first("keys").alias("keys"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _read_candidate_texts(
    docs: DataFrame, seats: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Re-read the texts for the block assignments in ``seats``, to avoid carrying every text through the shuffles."""
    candidates = store(seats.select("id", "document").distinct())
    keyed_docs = docs.select("text", document_key().alias("document"))
    return (
        keyed_docs.join(broadcast_if_small(candidates, candidates.count()), "document")
        .select("id", "text")
        .dropDuplicates(["id"])
    )


def _assign_duplicate_classes(
    distinct_sketches: DataFrame, links: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Return the class representative (``first``) and ``n_links`` for each distinct ``wording``."""
    components = connected_components(links.filter("id <> other"), store)
    degrees = links.groupBy("id").agg(F.sum("n").alias("n"))
    linked_docs = store(
        distinct_sketches.select("id", "document")
        .join(components, "id")
        .join(degrees, "id")
    )
    representatives = store(
        linked_docs.groupBy("component").agg(F.min("document").alias("first"))
    )
    return store(
        distinct_sketches.join(
            skew_safe_join(linked_docs, representatives, "component").drop("document"),
            "id",
            "left",
        ).selectExpr(
            "wording",
            "coalesce(first, document) AS first",
            "copies - 1 + coalesce(n, 0) AS n_links",
        )
    )


def _hash_ngrams(
    texts: Sequence[str], ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every n-gram, ordered by text, and a digest of each text's tokens."""
    tokens = TokenizedBatch.of(
        [text.casefold() for text in texts], WHITESPACE_TRANSLATION
    )
    text_indices, _, hashes = tokens.shingles(ngram)
    digests = tokens.digests()
    short_indices = np.flatnonzero(tokens.counts < ngram)
    insert_at = np.searchsorted(text_indices, short_indices)
    return (
        np.insert(text_indices, insert_at, short_indices),
        np.insert(hashes, insert_at, digests[short_indices]),
        digests,
    )


def _compute_minhash_sketches(
    texts: list[str], ngram: int, banding: MinHashBanding
) -> Columns:
    text_indices, hashes, digests = _hash_ngrams(texts, ngram)
    offsets = np.searchsorted(text_indices, np.arange(len(texts)))
    odd_hashes = hashes.astype(np.uint32) | 1
    minhashes = [
        np.minimum.reduceat(odd_hashes * factor, offsets)
        for factor in generate_hash_multipliers(banding.rows * banding.bands)
    ]
    band_keys = mix_hash64(np.arange(1, banding.bands + 1, dtype=np.uint64))[:, None]
    for row in np.reshape(minhashes, (banding.rows, banding.bands, len(texts))):
        band_keys = mix_hash64(band_keys + row)
    return (
        digests.view(np.int64),
        [len(text) for text in texts],
        list(band_keys.T.copy().view(np.int64)),
    )


def _verify_tile(
    tile: Tile, ngram: int, threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Verify the tile's candidate pairs and yield (id, component root id, link count) for each linked text."""
    sizes, overlaps = _count_ngram_overlaps(tile.texts, ngram)
    intersections = overlaps[tile.left, tile.right]
    is_match = (
        intersections / (sizes[tile.left] + sizes[tile.right] - intersections)
        >= threshold
    )
    src = np.concatenate([tile.left[is_match], tile.right[is_match]])
    dst = np.concatenate([tile.right[is_match], tile.left[is_match]])
    n_links, roots = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    np.add.at(n_links, src, np.array(tile.copies)[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return (
        (tile.ids[index], tile.ids[roots[index]], int(n_links[index]))
        for index in np.flatnonzero(n_links)
    )


def _count_ngram_overlaps(
    texts: Sequence[str], ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and all pairwise intersection sizes, using incidence matrix products."""
    text_indices, hashes, _ = _hash_ngrams(texts, ngram)
    order = np.argsort(hashes, kind="stable")
    text_indices = text_indices[order]
    hashes = hashes[order]
    is_new_ngram = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_ngram | np.append(True, text_indices[1:] != text_indices[:-1])
    text_indices = text_indices[is_distinct]
    is_new_ngram = is_new_ngram[is_distinct]
    sizes = np.bincount(text_indices)
    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    overlaps = np.zeros((len(texts), len(texts)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(texts), columns[chunk][-1] - start + 1), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return sizes, overlaps
