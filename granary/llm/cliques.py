"""Count the edges in a large near-duplicate cluster by comparing each text with one centre instead of pairwise.

Take any set of c n-grams as the centre. If one text is missing m of them and has e extra, and a second text m' and e',
then their intersection has at least c - m - m' n-grams and their union at most c + e + e'. Their Jaccard similarity is
thus at least t if m + t * e is at most (1 - t) * c / 2 for each. The texts within that bound form a clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, octet_length, pmod, struct, xxhash64

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.blocking import OVERSIZED_BLOCK_FILTER
from granary.llm.staging import MaterializeFn, skew_safe_join

# Returns the distinct 64-bit n-gram hashes of each text.
NgramSetsFn = Callable[[list[str]], list[np.ndarray]]

_CENTRE_SAMPLE_SIZE = 9


def find_cliques(
    assignments: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    hash_ngrams: NgramSetsFn,
    threshold: float,
    store: MaterializeFn,
) -> DataFrame:
    """Return each clique member's ``id``, ``component`` (a representative's id) and in-clique edge count ``n``.

    Only oversized blocks are searched. Each text is compared only with the centre of its largest block, so cliques
    never overlap. An edge counts once for every copy of the other text.
    """
    oversized_blocks = assignments.filter(OVERSIZED_BLOCK_FILTER)
    if oversized_blocks.isEmpty():
        return oversized_blocks.limit(0).selectExpr(
            "id", "id AS component", "copies AS n"
        )

    def filter_close_to_centre(batches: TextBatches) -> Iterator[Columns]:
        for rows, texts in batches:
            pairs = zip(hash_ngrams(texts), rows["centre"].to_pylist())
            is_close = [
                is_close_to_centre(ngrams, np.frombuffer(centre, np.uint64), threshold)
                for ngrams, centre in pairs
            ]
            yield rows.select(["id", "anchor", "copies"]).filter(is_close).columns

    largest_blocks = oversized_blocks.groupBy("id", "copies").agg(
        max_by("anchor", struct("parts", "anchor")).alias("anchor")
    )
    members = store(largest_blocks.join(load_texts(oversized_blocks), "id"))
    with_centres = skew_safe_join(
        members,
        store(_estimate_centres(members, hash_ngrams)),
        "anchor",
        width=1 + octet_length("centre") / 16,
    )
    clique_members = store(
        map_texts(
            with_centres,
            filter_close_to_centre,
            "id bigint, anchor bigint, copies bigint",
        )
    )
    component_id = min_by("id", xxhash64("id")).alias("component")
    totals = store(
        clique_members.groupBy("anchor").agg(
            component_id, F.sum("copies").alias("total")
        )
    )
    return store(
        skew_safe_join(clique_members, totals, "anchor")
        .selectExpr("id", "component", "total - copies AS n")
        .filter("n > 0")
    )


def is_close_to_centre(
    ngrams: np.ndarray, centre: np.ndarray, threshold: float
) -> bool:
    """Return whether a set is guaranteed to meet the Jaccard threshold with every other set close to this centre."""
    n_shared = len(np.intersect1d(ngrams, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(ngrams) - n_shared
    return n_missing + threshold * n_extra < (1 - threshold - 1e-9) * len(centre) / 2


def _estimate_centres(members: DataFrame, hash_ngrams: NgramSetsFn) -> DataFrame:
    """Estimate each anchor's centre (the common source text) as the n-grams found in a majority of sampled members.

    A poor estimate yields a smaller clique and leaves more pairs to compare, but never changes the final result.
    """

    def find_majority_ngrams(sample: pa.Table) -> pa.Table:
        ngrams, counts = np.unique(
            np.concatenate(hash_ngrams(sample["text"].fill_null("").to_pylist())),
            return_counts=True,
        )
        return pa.table(
            {
                "anchor": sample["anchor"][:1],
                "centre": [ngrams[2 * counts > len(sample)].tobytes()],
            }
        )

    sample_bucket = pmod(xxhash64("id"), _CENTRE_SAMPLE_SIZE).alias("lot")
    samples = members.groupBy("anchor", sample_bucket).agg(
        min_by("text", "id").alias("text")
    )
    return samples.groupBy("anchor").applyInArrow(
        find_majority_ngrams, "anchor bigint, centre binary"
    )
