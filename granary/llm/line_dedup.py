"""Remove exact and near-duplicate lines across a corpus using SimHash and edit similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.blocking import Tile, find_linked_components, with_part_counts
from granary.llm.corpus import document_key
from granary.llm.edits import is_edit_similar
from granary.llm.expressions import bind_once
from granary.llm.simhash import (
    SIGNATURE_WORDS,
    BlockKeys,
    hamming_radius,
    find_candidate_lines,
    simhash,
)
from granary.llm.staging import MaterializeFn, scratch_tables, materialize
from granary.llm.words import ALPHANUMERIC_TRANSLATION, ragged_range
from granary.operators.joins import broadcast_if_small

_DIGIT_MASK_TABLE = ALPHANUMERIC_TRANSLATION.translate(
    bytes.maketrans(b"123456789", b"000000000")
)
_NORMALIZATION_TABLE = bytes(
    byte if byte == ord("\n") else mapped
    for byte, mapped in enumerate(_DIGIT_MASK_TABLE)
)
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LINES_PER_STEP = 128
# Blocking keys are always tuned for this many lines, so whether two lines are compared depends only on those lines.
_EXPECTED_LINE_COUNT = 10**9
# In lines up to this length, a single edit can change too many n-grams for the blocking keys to match.
_SHORT_LINE_LENGTH = 24


def dedup_lines(
    docs: DataFrame, *, similarity: float = 0.85, recall: float = 0.9
) -> DataFrame:
    """Keep only the first occurrence, by ``doc_id`` and line number, of each cluster of similar lines.

    Texts are split on line feeds. Lines are normalized for comparison by folding case, removing ASCII punctuation and
    replacing every digit with 0. Exact duplicates are aggregated before any join, so a line that appears in every
    document costs one row per task. Distinct lines are joined on SimHash blocks, and linked if they are within the
    Hamming radius and have an edit similarity of at least ``similarity``. Clusters are the connected components.
    Pairs right at the threshold are found at a rate of ``recall``, and more similar pairs are nearly always found.
    Which pairs are found does not depend on corpus size. Short lines that are one edit apart and meet the threshold
    are always linked. Lines are never truncated.

    Returns every input row with its columns, the new ``text``, ``n_lines`` and ``n_removed``; existing columns with
    those names are replaced. Lines without words are always kept. A null text stays null and has no lines. Duplicate
    rows count as one document and get identical results, and rows with a null id rank last. Empty input produces no
    rows.
    """
    keyed = docs.select(document_key().alias("document"), "text")
    radius = hamming_radius(similarity)
    with scratch_tables(docs.sparkSession) as store:
        distinct = store(_distinct_lines(keyed))
        block_keys = BlockKeys.choose(_EXPECTED_LINE_COUNT, similarity, recall)
        candidates = with_part_counts(
            find_candidate_lines(distinct.drop("short"), block_keys, similarity, store),
            store,
        )
        # Append the signature to the keys so that each tile can compute Hamming distances.
        candidates = candidates.withColumn(
            "keys", concat(block_keys.column, "signature")
        ).drop("signature")
        verify = partial(_verify_tile, similarity=similarity, radius=radius)
        known_links = store(_find_single_edit_links(distinct, similarity))
        clusters = find_linked_components(
            candidates,
            partial(_read_candidate_texts, keyed, store=store),
            verify,
            store,
            known_links,
        )
        clusters = broadcast_if_small(clusters, clusters.count())
        singletons = distinct.join(clusters, "id", "left_anti").select("first")
        canonical = (
            distinct.join(clusters, "id")
            .groupBy("component")
            .agg(F.min("first").alias("first"))
            .drop("component")
        )
        retained = materialize(
            singletons.union(canonical)
            .groupBy("first.document")
            .agg(collect_list("first.line").alias("kept"))
        )
    rows = docs.select(document_key().alias("document"), struct("*").alias("row")).join(
        retained, "document", "left"
    )
    # Emit the new text from a generator so it is computed once, however many downstream filters and columns use it.
    rewritten = rows.select(
        "row", inline(array(bind_once(split("row.text", "\n"), _rebuild_text)))
    )
    row = col("row")
    for name in rewritten.columns[1:]:
        row = row.withField(name, col(name))
    return rewritten.select(row.alias("row")).select("row.*")


def drop_repeated_lines(docs: DataFrame, **settings: float) -> DataFrame:
    """Apply ``dedup_lines``, keeping only the input columns and dropping documents that lost all their words."""
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("original")), **settings
    )
    retained = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(_WORD_CHAR_PATTERN)
    )
    return retained.select(
        col("original").withField("text", col("text")).alias("row")
    ).select("row.*")


def normal_form(line: str) -> str:
    """Normalize a line for comparison."""
    return b" ".join(
        line.casefold().encode().translate(_NORMALIZATION_TABLE).split()
    ).decode()


def normalize_lines(texts: Sequence[str]) -> list[bytes]:
    """Return the ``normal_form`` of every line in the texts as UTF-8, without allocating a Python object per word."""
    joined = b"\n".join([b"", *(text.casefold().encode() for text in texts)])
    translated = np.frombuffer(joined.translate(_NORMALIZATION_TABLE), np.uint8)
    collapsed = translated[1:][
        (translated[1:] != ord(" ")) | (translated[:-1] > ord(" "))
    ]
    return list(map(bytes.rstrip, collapsed.tobytes().split(b"\n")))


def _distinct_lines(keyed: DataFrame) -> DataFrame:
    """Return one row per distinct normalized line, with its SimHash, normalized ``length`` and ``first`` occurrence.

    Short lines also include their normalized text in the ``short`` column.
    """

    def fingerprint(batches: TextBatches) -> Iterator[Columns]:
        for rows, texts in batches:
            normalized = normalize_lines(texts)
            if lines := list(filter(None, normalized)):
                all_lengths = np.fromiter(
                    map(len, map(bytes.decode, normalized)), np.int32
                )
                positions = ragged_range(
                    np.array([text.count("\n") + 1 for text in texts])
                )
                text_idx, line_numbers, lengths = (
                    column[all_lengths > 0] for column in (*positions, all_lengths)
                )
                digests = np.frombuffer(
                    b"".join(hashlib.blake2b(line).digest()[:8] for line in lines),
                    np.int64,
                )
                flat_hashes = np.concatenate(
                    list(map(simhash, batched(lines, _LINES_PER_STEP)))
                ).ravel()
                signatures = pa.ListArray.from_arrays(
                    np.arange(0, len(flat_hashes) + 1, SIGNATURE_WORDS), flat_hashes
                )
                short = [
                    line if n <= _SHORT_LINE_LENGTH else None
                    for line, n in zip(lines, lengths.tolist())
                ]
                yield rows["document"].take(
                    text_idx
                ), line_numbers, lengths, digests, signatures, pa.array(
                    short, pa.string()
                )

    position_ddl = "document struct<id: bigint, text_hash: bigint>, line int"
    return (
        map_texts(
            keyed,
            fingerprint,
            f"{position_ddl}, length int, digest bigint, signature array<bigint>, short string",
        )
        .groupBy("digest", "signature")
        .agg(
            F.min(struct("document", "line")).alias("first"),
            count("*").alias("copies"),
            F.max("length").alias("length"),
            F.max("short").alias("short"),
        )
        .withColumn("id", monotonically_increasing_id())
        .drop("digest")
    )


def _find_single_edit_links(lines: DataFrame, similarity: float) -> DataFrame:
    """Return links connecting short lines that are one edit apart and meet the similarity threshold.

    Such lines share a prefix (``head``) and suffix (``tail``) around one substituted, inserted or deleted character.
    The alphabet size bounds the number of lines in each window partition.
    """
    edit_keys = (
        lines.filter("short IS NOT NULL")
        .selectExpr("id", "short", "length", "explode(sequence(0, length)) AS place")
        .withColumn("skipped", explode(lit([0, 1])))
        .filter(
            f"place + skipped <= length AND (length + 1 - skipped) * {1 - similarity!r}D + 1e-9 >= 1"
        )
        .selectExpr(
            "id",
            "left(short, place) AS head",
            "substr(short, place + skipped + 1) AS tail",
        )
    )
    return edit_keys.select(
        "id", F.min("id").over(Window.partitionBy("head", "tail")).alias("other")
    ).filter("id != other")


def _read_candidate_texts(
    keyed: DataFrame, seats: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Re-read candidate lines from their documents to avoid shuffling the text of every line."""
    positions = collect_set(struct("id", "first.line")).alias("places")
    lookup = store(seats.groupBy("first.document").agg(positions))
    n_lines = lookup.agg(F.sum(size("places"))).first()[0] or 0

    def select_lines(lines: Column) -> Column:
        return transform(
            "places",
            lambda position: position.withField("text", lines[position["line"]]),
        )

    texts = keyed.join(broadcast_if_small(lookup, n_lines), "document").select(
        inline(bind_once(split("text", "\n"), select_lines))
    )
    return texts.drop("line").dropDuplicates(["id"])


def _verify_tile(
    tile: Tile, similarity: float, radius: int
) -> Sequence[tuple[int, int]]:
    """Verify a tile's candidate pairs and return links from lines to their component roots.

    Pairs are checked in order of increasing Hamming distance, skipping those that are already connected.
    """
    signatures = tile.keys[:, -SIGNATURE_WORDS:].view(np.uint64)
    lines = list(map(normal_form, tile.texts))
    distances = np.bitwise_count(signatures[tile.left] ^ signatures[tile.right]).sum(
        axis=1
    )
    order, roots = distances.argsort()[: np.count_nonzero(distances <= radius)], list(
        range(len(lines))
    )
    for left, right in zip(tile.left[order].tolist(), tile.right[order].tolist()):
        if roots[left] != roots[right] and is_edit_similar(
            lines[left], lines[right], similarity
        ):
            new_root, old_root = sorted((roots[left], roots[right]))
            roots = [new_root if root == old_root else root for root in roots]
    return [
        (tile.ids[line], tile.ids[root])
        for line, root in enumerate(roots)
        if line != root
    ]


def _rebuild_text(lines: Column) -> Column:
    """Rebuild the text from lines that are listed in ``kept`` or have no words, and return it with the line counts."""
    wordless_idx = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(_WORD_CHAR_PATTERN), i))
    )

    def build_result(retained_idx: Column) -> Column:
        n_lines, n_retained = (
            coalesce(array_size(arr), lit(0)).cast("bigint")
            for arr in (lines, retained_idx)
        )
        text = array_join(transform(retained_idx, lambda i: lines[i]), "\n")
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - n_retained).alias("n_removed"),
        )

    return bind_once(
        sort_array(concat(coalesce("kept", array()), wordless_idx)), build_result
    )
