"""Verify every pair of items that share a blocking key, without materializing a row per pair.

An item has one key per slot: a MinHash band, or some bit ranges of a SimHash. Items with the same key form a bucket,
whose smallest id is its anchor. Similar items collide in many buckets, so buckets with the same anchor are merged into
a block, and each text is shuffled to that block only once. A block that is too large for one task is split into parts,
and each pair of parts forms a tile of bounded size. A pair of items is verified in exactly one tile: the one that holds
the bucket of their first matching slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.components import connected_components
from granary.llm.staging import MaterializeFn, skew_safe_join

PART_ITEMS = 512
_CHARS_PER_PART = 2_000_000
# Selects the members of blocks that are large enough for tile pruning to pay off.
OVERSIZED_BLOCK_FILTER = "parts > 2"
_TILE_KEY = ("anchor", "low_part", "high_part")


@dataclass(frozen=True)
class Tile:
    """A batch of items and their candidate pairs, given as indices (``left[i]``, ``right[i]``)."""

    ids: tuple[int, ...]
    texts: tuple[str, ...]
    copies: tuple[int, ...]
    keys: np.ndarray
    left: np.ndarray
    right: np.ndarray


def assign_blocks(items: DataFrame, store: MaterializeFn) -> DataFrame:
    """Assign each item to every block in which it has a candidate match.

    ``items`` is a materialized table with a unique ``id``, at most 63 ``keys`` that differ between slots, and the
    ``length`` and number of ``copies`` of its text. Each output row has the item's columns, the block's ``anchor``, a
    bit mask of the ``slots`` whose buckets put the item in that block, and the block's number of ``parts``.
    """
    slot_keys = items.select("id", posexplode("keys").alias("slot", "key"))
    buckets = slot_keys.groupBy("key").agg(
        F.min("id").alias("anchor"), count("*").alias("size")
    )
    shared_buckets = store(buckets.filter("size > 1").drop("size"))
    slot_masks = (
        skew_safe_join(slot_keys, shared_buckets, "key")
        .groupBy("anchor", "id")
        .agg(expr("bit_or(shiftleft(1L, slot)) AS slots"))
    )
    return with_part_counts(store(slot_masks.join(items, "id")), store)


def with_part_counts(assignments: DataFrame, store: MaterializeFn) -> DataFrame:
    """Add ``parts``, the number of parts each block is split into, to materialized block assignments."""
    parts = _num_parts(count("*"), F.sum("length"))
    split_blocks = store(
        assignments.groupBy("anchor").agg(parts.alias("parts")).filter("parts > 1")
    )
    return skew_safe_join(assignments, split_blocks, "anchor", "left").fillna(
        {"parts": 1}
    )


def verify_tiles(
    assignments: DataFrame,
    known_components: DataFrame,
    texts: DataFrame,
    verify: Callable[[Tile], Iterable[tuple]],
    schema: str,
    store: MaterializeFn,
) -> DataFrame:
    """Run ``verify`` on each tile and return its rows with ``schema``. ``texts`` has each assigned id's ``text``.

    ``known_components`` has the ``id`` and ``component`` of groups whose internal pairs need no verification, each
    labelled with a member's id. Those pairs are excluded from every tile, and the largest component of an oversized
    block is never tiled against itself.
    """
    small_blocks = _assign_parts(
        _with_components(
            assignments.filter(f"NOT ({OVERSIZED_BLOCK_FILTER})"), known_components
        ),
        _dealt("parts"),
        lit(0),
        col("parts") - 1,
    )
    oversized_blocks = _partition_unresolved_blocks(
        assignments.filter(OVERSIZED_BLOCK_FILTER), known_components, store
    )
    return _verify_partitioned_blocks(
        small_blocks.union(oversized_blocks.select(small_blocks.columns)),
        texts,
        verify,
        schema,
    )


def find_linked_components(
    assignments: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    link: Callable[[Tile], Iterable[tuple[int, int]]],
    store: MaterializeFn,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the ``id`` and ``component`` of the items that ``link`` connects.

    ``load_texts`` reads the texts for a set of block assignments. ``known`` is a materialized table of additional
    edges (``id``, ``other``) that need no verification.

    The result is the same as verifying every tile, but a cluster of near-duplicates takes only linear work. The first
    pass compares each part with itself and its adjacent parts, which connects such a cluster. Pairs within a block's
    largest component are then redundant, so the second pass compares only the items outside it with all the rest.
    """

    def find_edges(partitioned: DataFrame) -> DataFrame:
        return store(
            _verify_partitioned_blocks(
                partitioned, load_texts(partitioned), link, "id bigint, other bigint"
            )
        )

    part = _dealt("parts")
    singletons = assignments.withColumn("component", col("id"))
    adjacent_parts = _assign_parts(
        singletons, part, greatest(part - 1, lit(0)), least(part + 1, col("parts") - 1)
    )
    edges = find_edges(adjacent_parts)
    components = connected_components(
        edges if known is None else edges.union(known), store
    )
    unresolved = _partition_unresolved_blocks(
        assignments.filter(OVERSIZED_BLOCK_FILTER), components, store
    )
    if unresolved.isEmpty() or (new_edges := find_edges(unresolved)).isEmpty():
        return components
    return connected_components(
        new_edges.union(components.select("id", "component")), store
    )


def _with_components(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Add each item's ``component``, defaulting to its own id."""
    joined = assignments.join(components.select("id", "component"), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _partition_unresolved_blocks(
    assignments: DataFrame, components: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Return the blocks with multiple components, partitioned so that the largest is never compared with itself."""
    labelled = store(_with_components(assignments, components))
    component_sizes = labelled.groupBy("anchor", "component").agg(
        count("*").alias("n"), F.sum("length").alias("length")
    )
    largest = F.max(struct("n", "length", "component"))
    outer_parts = _num_parts(
        F.sum("n") - largest["n"], F.sum("length") - largest["length"]
    )
    block_stats = component_sizes.groupBy("anchor").agg(
        largest["component"].alias("largest"), outer_parts.alias("outer_parts")
    )
    in_largest = col("component") == col("largest")
    return _assign_parts(
        skew_safe_join(
            labelled, store(block_stats.filter("outer_parts > 0")), "anchor"
        ),
        when(in_largest, col("outer_parts") + _dealt("parts")).otherwise(
            _dealt("outer_parts")
        ),
        lit(0),
        col("outer_parts") + when(in_largest, 0).otherwise(col("parts")) - 1,
    )


def _num_parts(n_items: Column, length: Column) -> Column:
    return least(
        ceil(greatest(n_items / PART_ITEMS, length / _CHARS_PER_PART)), n_items
    )


def _dealt(parts: str) -> Column:
    return pmod(xxhash64("id", "anchor"), col(parts))


def _assign_parts(
    assignments: DataFrame, part: Column, first_faced: Column, last_faced: Column
) -> DataFrame:
    """Add each row's part and the range of parts it is paired with to form tiles."""
    return assignments.withColumns(
        {"part": part, "first_faced": first_faced, "last_faced": last_faced}
    )


def _verify_partitioned_blocks(
    partitioned: DataFrame,
    texts: DataFrame,
    verify: Callable[[Tile], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    members = (
        partitioned.select(
            "id",
            "anchor",
            "slots",
            "keys",
            "copies",
            "component",
            "part",
            "first_faced",
            "last_faced",
        )
        .join(texts, "id")
        .withColumn("facing", explode(sequence("first_faced", "last_faced")))
        .withColumns(
            {
                "low_part": least("part", "facing"),
                "high_part": greatest("part", "facing"),
            }
        )
        .drop("first_faced", "last_faced", "facing")
        .repartition(*_TILE_KEY)
        # Sort so that edges point to the member with the smallest hash, the contraction target in connected_components.
        .sortWithinPartitions(*_TILE_KEY, xxhash64("id"))
    )

    def verify_partition(batches: TextBatches) -> Iterator[Columns]:
        tiles = (
            _build_tile(*tile_key, rows)
            for tile_key, rows in groupby(_rows(batches), itemgetter(0))
        )
        results = (row for tile in tiles if len(tile.left) for row in verify(tile))
        return (list(zip(*rows)) for rows in batched(results, 10_000))

    return map_texts(members, verify_partition, schema)


def _rows(batches: TextBatches) -> Iterator[tuple]:
    for rows, texts in batches:
        tile_keys = zip(*(rows[column].to_numpy().tolist() for column in _TILE_KEY))
        numeric_columns = (
            rows[column].to_numpy().tolist()
            for column in ("id", "copies", "component", "part", "slots")
        )
        yield from zip(
            tile_keys,
            texts,
            rows["keys"].flatten().to_numpy().reshape(len(rows), -1),
            *numeric_columns,
        )


def _build_tile(
    _anchor: int, low_part: int, high_part: int, rows: Iterable[tuple]
) -> Tile:
    _, texts, keys, ids, copies, components, parts, slots = zip(*rows)
    keys, components, parts, slots = map(np.array, (keys, components, parts, slots))
    (low,), (high,) = (parts == low_part).nonzero(), (parts == high_part).nonzero()
    key_matches = keys[low, None] == keys[high]
    is_candidate = key_matches.any(axis=2) & (
        slots[low, None] >> key_matches.argmax(axis=2) & 1 == 1
    )
    is_candidate &= components[low, None] != components[high]
    left, right = (
        is_candidate & (low[:, None] < high) if low_part == high_part else is_candidate
    ).nonzero()
    return Tile(ids, texts, copies, keys, low[left], high[right])
