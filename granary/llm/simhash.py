"""Block-wise SimHash signatures for lines, and a locality-sensitive hashing (LSH) join on those blocks.

A line's features are its character n-grams. Each contributes +1 or -1 to every bit, and a bit is the sign of the
weighted sum. With equal weights, a few edits would flip bits throughout the signature, changing every block wide enough
to be a selective join key. Instead, each block ranks the features in its own pseudo-random order, and each feature
outweighs all lower-ranked ones combined. The top feature then determines the whole block, like the minimum in MinHash,
and the probability that two lines match on a block equals the Jaccard similarity of their features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    struct,
)

from granary.functions import alias_columns
from granary.llm.staging import MaterializeFn, skew_safe_join
from granary.llm.words import mix_hash64, generate_hash_multipliers, ragged_range

N_BLOCKS, BLOCK_BITS = 40, 16
_BLOCKS_PER_WORD = 64 // BLOCK_BITS
SIGNATURE_WORDS = N_BLOCKS // _BLOCKS_PER_WORD
# N-grams are shortest at the ends of a line and grow inwards by one byte every _BYTES_PER_STEP bytes. This gives short
# lines features that survive an edit, and long lines features that unrelated lines do not share.
_SHORTEST_GRAM = 3
_LONGEST_GRAM = 8
_BYTES_PER_STEP = 4
# Key slots must fit in a bigint bitmask.
_MAX_KEYS = 63
# Two unrelated lines in the same language match on a block with a probability of about 1 / _SELECTIVITY.
_SELECTIVITY = 200
_MAX_PREFILTER_BUCKET_SIZE = 32
# A key's three smallest ids are enough to find its anchor and to distinguish buckets of one, two or more lines.
_MAX_IDS_PER_KEY = 3
_BATCHES_PER_SORT, _ENTRIES_PER_RANGE = 2, 1 << 19
# Spreads keys uniformly over the 64-bit range. The multiplier is odd, so its modular inverse recovers the keys.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_byte_ngrams(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of the n-gram at each byte, and each line's start offset. Lines must be non-empty."""
    sizes = np.fromiter(map(len, lines), np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    edge_size = (_LONGEST_GRAM - _SHORTEST_GRAM) * _BYTES_PER_STEP
    ngrams = np.ndarray(
        sizes.sum(), "<u8", b"\n".join([b"", *lines, b"\n" * _LONGEST_GRAM]), strides=1
    ).copy()
    line_indices, edge_offsets = ragged_range(np.minimum(sizes, 2 * edge_size))
    offsets = (
        edge_offsets
        + (edge_offsets >= edge_size)
        * np.maximum(sizes - 2 * edge_size, 0)[line_indices]
    )
    remaining = sizes[line_indices] - offsets
    widths = np.minimum(
        _SHORTEST_GRAM + np.minimum(offsets, remaining) // _BYTES_PER_STEP,
        remaining + 1,
    )
    ngrams[starts[line_indices] + offsets] <<= (64 - 8 * widths).view(np.uint64)
    return mix_hash64(ngrams).astype(np.uint32), starts


def simhash(lines: Sequence[bytes]) -> np.ndarray:
    """Compute each non-empty line's signature as 64-bit words. A block is a hash of its top feature's rank."""
    features, starts = hash_byte_ngrams(lines)
    max_ranks = [
        np.maximum.reduceat(features * multiplier, starts)
        for multiplier in generate_hash_multipliers(N_BLOCKS)
    ]
    return (
        mix_hash64(np.column_stack(max_ranks).astype(np.uint64))
        .astype(np.uint16)
        .view(np.int64)
    )


def min_feature_overlap(similarity: float) -> float:
    """Estimate the Jaccard overlap of two lines' features at this edit similarity, if edits come in short runs."""
    unchanged_fraction = similarity**2.5
    return unchanged_fraction / (2 - unchanged_fraction)


def hamming_radius(similarity: float) -> int:
    """Return the Hamming distance threshold: the mean at ``min_feature_overlap`` plus 2.5 standard deviations."""
    p_mismatch = 1 - min_feature_overlap(similarity)
    half_block = BLOCK_BITS / 2
    variance = (
        p_mismatch * half_block / 2 + p_mismatch * (1 - p_mismatch) * half_block**2
    )
    return int(
        N_BLOCKS * p_mismatch * half_block + 2.5 * math.sqrt(N_BLOCKS * variance)
    )


@dataclass(frozen=True)
class BlockKeys:
    """The combinations of signature blocks used as join keys.

    The first combinations are disjoint. By the pigeonhole principle, two lines that differ in fewer blocks than there
    are disjoint combinations always share a key. Later ones use new permutations to catch pairs that differ in more.
    """

    combinations: Sequence[tuple[int, ...]]

    @classmethod
    def choose(cls, n_lines: int, similarity: float, recall: float) -> BlockKeys:
        """Choose keys wide enough for under one random collision per line, and enough of them to reach ``recall``.

        The recall holds at ``min_feature_overlap`` and is higher for more similar pairs. Recall takes priority: if
        reaching it would need too many keys, narrower keys are used.
        """
        for width in range(
            max(1, math.ceil(math.log(max(n_lines, 1), _SELECTIVITY))), 0, -1
        ):
            for n_keys in range(N_BLOCKS // width, _MAX_KEYS + 1):
                if (
                    _collision_probability(
                        min_feature_overlap(similarity), width, n_keys
                    )
                    >= recall
                ):
                    return cls(list(islice(_iter_block_combinations(width), n_keys)))
        raise ValueError(
            f"No keys reach a recall of {recall} at a similarity of {similarity}."
        )

    def entries(self, lines: DataFrame) -> DataFrame:
        """Explode each line's ``signature`` into (``id``, ``key``) rows. A key's lowest bits hold its slot."""
        # One expression for all slots stays small enough for the JVM to compile, unlike exploding ``self.column``.
        slots = posexplode(lit(list(map(list, self.combinations)))).alias(
            "slot", "blocks"
        )
        key_sql = _block_key_sql(
            [f"blocks[{i}]" for i in range(len(self.combinations[0]))]
        )
        return lines.select("id", "signature", slots).selectExpr(
            "id", f"{key_sql} | slot AS key"
        )

    def repeated_entries(self, lines: DataFrame) -> DataFrame:
        """Return up to three ``entries``, those with the smallest ids, for each key shared by materialized ``lines``.

        Nearly all keys are unique, which is the worst case for a hash aggregation. They are sorted instead, and
        shuffled as one packed run per key range. To avoid skew, the number of ranges scales with the line count and
        each key is limited to three entries before the shuffle.
        """
        n_keys = len(self.combinations)
        shift = 64 - max(1, (lines.count() * n_keys // _ENTRIES_PER_RANGE).bit_length())

        def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_SORT)):
                hashed_keys = self._keys(
                    batch["signature"].flatten().to_numpy()
                ) * np.uint64(_HASH_MULTIPLIER)
                keys, ids, _ = _limit_ids_per_key(
                    hashed_keys.ravel(), batch["id"].to_numpy().repeat(n_keys)
                )
                range_ids = (keys >> shift).view(np.int64)
                starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
                runs = (
                    list(map(_pack_byte_planes, np.split(column, starts[1:])))
                    for column in (_gaps(keys, starts), ids)
                )
                yield pa.record_batch(
                    [range_ids[starts], *runs], ["range", "keys", "ids"]
                )

        def merge_runs(runs: pa.Table) -> pa.Table:
            deltas, ids = (
                list(map(_unpack_byte_planes, runs[name].to_pylist()))
                for name in ("keys", "ids")
            )
            keys = np.concatenate([run.cumsum() for run in deltas])
            hashed_keys, ids, is_repeated = _limit_ids_per_key(
                keys, np.concatenate(ids).view(np.int64)
            )
            keys = hashed_keys[is_repeated] * np.uint64(
                pow(_HASH_MULTIPLIER, -1, 2**64)
            )
            return pa.table({"id": ids[is_repeated], "key": keys.view(np.int64)})

        packed = lines.select("id", "signature").mapInArrow(
            pack_runs, "range bigint, keys binary, ids binary"
        )
        return packed.groupBy("range").applyInArrow(merge_runs, "id bigint, key bigint")

    @property
    def column(self) -> Column:
        """An array column that combines each slot's ``signature`` blocks into one integer."""
        return expr(f"array({', '.join(map(_block_key_sql, self.combinations))})")

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the same keys as ``entries`` from a flat array of signatures, one row per signature."""
        blocks = signatures.view(np.uint16).reshape(-1, N_BLOCKS)
        keys = np.arange(len(self.combinations), dtype=np.uint64)
        for block_indices, offset in zip(
            zip(*self.combinations), _block_bit_offsets(len(self.combinations[0]))
        ):
            keys = keys ^ blocks.take(block_indices, axis=1).astype(np.uint64) << offset
        return keys


def _block_bit_offsets(width: int) -> list[int]:
    """Return each block's offset in a key, above the slot bits. Blocks are already hashes, so they may overlap."""
    return (
        np.linspace(_MAX_KEYS.bit_length(), 64 - BLOCK_BITS, width).astype(int).tolist()
    )


def _block_key_sql(blocks: Sequence[int | str]) -> str:
    def build_block_sql(block: int | str, offset: int) -> str:
        word = f"get(signature, int({block} div {_BLOCKS_PER_WORD}))"
        block_value = f"shiftright({word}, {block} % {_BLOCKS_PER_WORD} * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
        return f"shiftleft({block_value}, {offset})"

    return (
        f"({' ^ '.join(map(build_block_sql, blocks, _block_bit_offsets(len(blocks))))})"
    )


def _collision_probability(overlap: float, width: int, n_keys: int) -> float:
    def miss_probability(n_matching: int) -> float:
        probability = (
            math.comb(N_BLOCKS, n_matching)
            * overlap**n_matching
            * (1 - overlap) ** (N_BLOCKS - n_matching)
        )
        return (
            probability
            * (1 - math.comb(n_matching, width) / math.comb(N_BLOCKS, width)) ** n_keys
        )

    return 1 - sum(map(miss_probability, range(N_BLOCKS + 1)))


def _iter_block_combinations(width: int) -> Iterator[tuple[int, ...]]:
    for seed in count():
        permutation = mix_hash64(
            np.arange(N_BLOCKS, dtype=np.uint64) + seed * N_BLOCKS
        ).argsort()
        yield from batched(permutation[N_BLOCKS % width :].tolist(), width)


def _gaps(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Delta-encode sorted keys, storing the full key at the ``starts`` of runs."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return deltas


def _pack_byte_planes(numbers: np.ndarray) -> bytes:
    """Transpose 64-bit integers into byte planes, so the high-order bytes compress well in the shuffle."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    )


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Compute the ``argsort`` of uniformly distributed keys with a plain sort, which is several times faster.

    Each key's low bits are replaced with its index. Only keys that tie on the remaining bits are sorted again.
    """
    index_bits = np.uint64(len(keys).bit_length())
    offsets = keys - keys.min()
    prefixes = (
        offsets << np.uint64(64 - max(1, int(offsets.max()).bit_length())) >> index_bits
    )
    packed = np.sort(prefixes << index_bits | np.arange(len(keys), dtype=np.uint64))
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    prefixes = packed >> index_bits
    equals_previous = prefixes[1:] == prefixes[:-1]
    tied = np.flatnonzero(np.r_[False, equals_previous] | np.r_[equals_previous, False])
    order[tied] = order[tied[keys[order[tied]].argsort()]]
    return order


def _limit_ids_per_key(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by key, keep the ``_MAX_IDS_PER_KEY`` smallest ids per key, and flag repeated keys."""
    order = _argsort_keys(keys)
    keys, ids = keys.take(order), ids.take(order)
    equals_previous = keys[1:] == keys[:-1]
    is_repeated = np.r_[False, equals_previous] | np.r_[equals_previous, False]
    tied = np.flatnonzero(is_repeated)
    ids[tied] = ids[tied[np.lexsort((ids[tied], keys[tied]))]]
    keep_mask = np.ones(len(keys), bool)
    keep_mask[_MAX_IDS_PER_KEY:] = keys[_MAX_IDS_PER_KEY:] != keys[:-_MAX_IDS_PER_KEY]
    return keys[keep_mask], ids[keep_mask], is_repeated[keep_mask]


def find_candidate_lines(
    lines: DataFrame, keys: BlockKeys, similarity: float, store: MaterializeFn
) -> DataFrame:
    """Return the materialized lines that share a key, once per bucket ``anchor``, with a bitmask of matching ``slots``.

    Most buckets hold two lines, both already known from the repeated entries, so only larger buckets need a join to
    fetch all their members. In the small groups typical of random collisions, a line is filtered out before any text is
    read unless another has a similar length and signature.
    """
    grouped = keys.repeated_entries(lines).groupBy("key")
    buckets = store(
        grouped.agg(
            *alias_columns(anchor=F.min("id"), both=bit_xor("id"), n=F.count("*"))
        )
    )
    pair_members = buckets.filter("n = 2").selectExpr(
        "key", "anchor", "explode(array(anchor, anchor ^ both)) AS id"
    )
    large_bucket_members = skew_safe_join(
        keys.entries(lines), buckets.filter("n > 2").select("key", "anchor"), "key"
    )
    slots = expr(f"bit_or(shiftleft(1L, int(key & {_MAX_KEYS}))) AS slots")
    slot_masks = (
        pair_members.unionByName(large_bucket_members)
        .groupBy("anchor", "id")
        .agg(slots)
    )
    candidates = store(slot_masks.join(lines, "id"))

    with_counts = skew_safe_join(
        candidates,
        store(
            candidates.groupBy("anchor")
            .count()
            .filter(col("count") > _MAX_PREFILTER_BUCKET_SIZE)
        ),
        "anchor",
        "left",
    )
    distance = " + ".join(
        f"bit_count(signature[{word}] ^ other.signature[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    length_filter = f"least(length, other.length) + 1e-6 >= {similarity!r}D * greatest(length, other.length)"
    prefiltered = (
        with_counts.filter("count IS NULL")
        .withColumn(
            "around",
            collect_list(struct("length", "signature")).over(
                Window.partitionBy("anchor")
            ),
        )
        .filter(
            f"size(filter(around, other -> {length_filter} AND {distance} <= {hamming_radius(similarity)})) > 1"
        )
    )
    return store(
        with_counts.filter("count IS NOT NULL")
        .unionByName(prefiltered.drop("around"))
        .drop("count")
    )
