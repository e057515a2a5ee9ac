"""Detect benchmark contamination in documents using a set-similarity join with prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
)

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.corpus import document_key
from granary.llm.staging import skew_safe_join, scratch_tables, materialize
from granary.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedBatch
from granary.operators.joins import broadcast_if_small

_BITS_PER_SHINGLE = 1024
MAX_SIEVE_WORDS = 2**22


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A broadcast single-hash Bloom filter, at most 32 MB, that drops non-matching shingles before the join.

    A larger benchmark raises the false positive rate and sends more rows to the join. There are no false negatives.
    """

    bits: Broadcast
    widths: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleBloomFilter:
        n_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
        bits = np.zeros(
            min(
                MAX_SIEVE_WORDS,
                1 << (n_shingles * _BITS_PER_SHINGLE // 64).bit_length(),
            ),
            np.int64,
        )
        by_cell = shingles.groupBy(
            expr(f"shiftright(shingle, 6) & {len(bits) - 1} AS cell")
        )
        bitmasks = by_cell.agg(
            expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
        ).toArrow()
        bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(shingles.sparkSession.sparkContext.broadcast(bits), widths)

    def sift(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the text indices, positions and hashes of the shingles that pass the filter."""
        bits = self.bits.value
        for width in self.widths:
            text_idx, positions, hashes = words.shingles(width)
            hashes = hashes.view(np.int64)
            hits = np.flatnonzero(
                bits[hashes >> 6 & len(bits) - 1] >> (hashes & 63) & 1
            )
            yield text_idx[hits], positions[hits], hashes[hits]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find where documents contain ``window`` consecutive words of a benchmark item, or all words of a shorter one.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is a set of n
    shingles. It matches a document span of equal length if at least a ``containment`` fraction of them appear at the
    same offsets; 1.0 requires an exact match. A matching span must contain one of any
    ``n - ceil(containment * n) + 1`` of the shingles, so only that many are joined, choosing the rarest in the corpus.
    A candidate is dropped if its window would extend past either end of the document. The remaining candidates are
    verified word by word.

    Returns one row per input row: ``doc_id``, its ``document`` key, ``n_words``, ``spans`` (the merged word ranges of
    the matches, with exclusive ends) and the sorted ``item_ids`` whose windows matched.

    Null and blank texts have no words, in either table. Items with the same id count once, and an item with a null id
    produces spans but is not listed. Duplicate documents and those with a null id are checked like any other. Other
    columns are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    keyed = docs.select("doc_id", document_key().alias("document"), "text")
    with scratch_tables(docs.sparkSession) as store:
        windows = store(_extract_windows(benchmark, window))
        shingles = store(
            _extract_shingles(
                windows.select(col("window").alias("text")).distinct(), shingle
            )
        )
        frequencies = store(
            _count_shingle_frequencies(keyed, _ShingleBloomFilter.of(shingles))
        )
        prefixes = store(_select_prefix_shingles(shingles, frequencies, containment))
        probes = store(
            _build_probe_rows(keyed, _ShingleBloomFilter.of(prefixes), window)
        )
        row_width = 4 + octet_length("window") / 16
        candidates = skew_safe_join(
            probes.filter("shingle IS NOT NULL"), prefixes, "shingle", width=row_width
        )
        matches = store(_verify_matches(candidates))
        ranges = matches.groupBy("document").agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
        matched_items = (
            skew_safe_join(
                matches.select("document", "window").distinct(),
                windows,
                "window",
                width=row_width,
            )
            .groupBy("document")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        contaminated = ranges.select(
            "document", _merge_ranges("ranges").alias("spans")
        ).join(matched_items, "document")
        return materialize(
            probes.filter("shingle IS NULL")
            .join(contaminated, "document", "left")
            .select(
                "doc_id",
                "document",
                "n_words",
                coalesce("spans", array()).alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    flagged = (
        find_contamination(docs, benchmark, **settings)
        .filter(size("spans") > 0)
        .select("document")
    )
    return docs.join(
        broadcast_if_small(flagged, flagged.count()),
        document_key() == flagged["document"],
        "left_anti",
    )


def _extract_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def generate_windows(batches: TextBatches) -> Iterator[Columns]:
        for rows, texts in batches:
            words = TokenizedBatch.of(texts, ALPHANUMERIC_TRANSLATION)
            windows = [
                (item_idx, words.phrase(start, min(start + window_size, item_end)))
                for item_idx, (item_start, item_end) in enumerate(
                    zip(words.bounds, words.bounds[1:])
                )
                if item_end > item_start
                for start in range(
                    item_start, max(item_end - window_size, item_start) + 1
                )
            ]
            if windows:
                item_indices, phrases = zip(*windows)
                yield rows["item_id"].take(list(item_indices)), phrases

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return map_texts(
        benchmark.select("item_id", "text"),
        generate_windows,
        f"item_id {id_type}, window string",
    ).distinct()


def _extract_shingles(windows: DataFrame, shingle_size: int) -> DataFrame:
    """Return each window's shingles and their offsets. A window shorter than a shingle yields one narrower shingle."""

    def generate_shingles(batches: TextBatches) -> Iterator[Columns]:
        for rows, texts in batches:
            words = TokenizedBatch.of(texts, ALPHANUMERIC_TRANSLATION)
            for width in range(1, shingle_size + 1):
                text_idx, offsets, hashes = words.shingles(width)
                lengths = words.counts[text_idx]
                width_mask = np.minimum(lengths, shingle_size) == width
                columns = (
                    lengths,
                    np.full(len(text_idx), width),
                    offsets,
                    hashes.view(np.int64),
                )
                yield rows["text"].take(text_idx[width_mask]), *(
                    column[width_mask] for column in columns
                )

    return map_texts(
        windows,
        generate_shingles,
        "window string, length int, width int, offset int, shingle bigint",
    )


def _count_shingle_frequencies(
    keyed: DataFrame, bloom_filter: _ShingleBloomFilter
) -> DataFrame:
    def count_shingles(batches: TextBatches) -> Iterator[Columns]:
        for _, texts in batches:
            for _, _, hashes in bloom_filter.sift(
                TokenizedBatch.of(texts, ALPHANUMERIC_TRANSLATION)
            ):
                yield np.unique(hashes, return_counts=True)

    partial_counts = map_texts(
        keyed.select("text"), count_shingles, "shingle bigint, n bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    n_shingles = expr("length - width + 1")
    return (
        skew_safe_join(shingles, frequencies, "shingle", "left")
        .withColumns(
            {
                "needed": ceil(n_shingles * containment - 1e-9),
                "rank": row_number().over(by_frequency),
            }
        )
        .filter(col("rank") <= n_shingles - col("needed") + 1)
        .drop("frequency", "rank")
    )


def _build_probe_rows(
    keyed: DataFrame, bloom_filter: _ShingleBloomFilter, window_size: int
) -> DataFrame:
    """Return one null-shingle row per document, plus one row per candidate prefix shingle with its context words."""

    def generate_probes(batches: TextBatches) -> Iterator[Columns]:
        for rows, texts in batches:
            words = TokenizedBatch.of(texts, ALPHANUMERIC_TRANSLATION)
            yield rows["doc_id"], rows["document"], words.counts, *[
                [None] * len(rows)
            ] * 4
            for text_idx, positions, hashes in bloom_filter.sift(words):
                n_words = words.counts[text_idx]
                text_offsets = words.bounds[text_idx]
                starts = np.maximum(positions - window_size + 1, 0)
                ends = np.minimum(positions + window_size, n_words)
                contexts = list(
                    map(words.phrase, text_offsets + starts, text_offsets + ends)
                )
                yield [None] * len(text_idx), rows["document"].take(
                    text_idx
                ), n_words, hashes, positions, starts, contexts

    return map_texts(
        keyed,
        generate_probes,
        "doc_id bigint, document struct<id: bigint, text_hash: bigint>, n_words bigint, "
        "shingle bigint, position int, context_start int, context string",
    )


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose window lies within the document and has enough shingles matching word for word."""
    span_words = "slice(split(context, ' '), start - context_start + 1, length)"
    is_equal = (
        f"zip_with({span_words}, split(window, ' '), (ours, theirs) -> ours = theirs)"
    )
    matched = "filter(sequence(1, length - width + 1), first -> array_min(slice(agree, first, width)))"
    return (
        candidates.withColumns(
            {
                "start": expr("position - offset"),
                "end": expr("position - offset + length"),
            }
        )
        .filter(
            f"if(start >= 0 AND end <= n_words, exists(array({is_equal}), agree -> size({matched}) >= needed), false)"
        )
        .select("document", "window", "start", "end")
    )


def _merge_ranges(ranges_col: str) -> Column:
    """Merge overlapping or adjacent ranges.

    Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    """
    endpoints = f"array(struct(sort_array({ranges_col}.start) AS starts, sort_array({ranges_col}.end) AS ends))"
    starts = (
        "filter(e.starts, (start, i) -> coalesce(start > get(e.ends, i - 1), true))"
    )
    ends = "filter(e.ends, (end, i) -> coalesce(end < get(e.starts, i + 1), true))"
    return expr(
        f"transform({endpoints}, e -> zip_with({starts}, {ends}, (start, end) -> struct(start, end)))[0]"
    )
