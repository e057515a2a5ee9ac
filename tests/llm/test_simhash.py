"""Test SimHash signatures against the full weighted vote sum, and blocking key recall against exact edit distance.

The misspelt and reworded lines are synthetic test data.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from granary.llm.edits import is_edit_similar
from granary.llm.line_dedup import normal_form
from granary.llm.simhash import (
    BLOCK_BITS,
    N_BLOCKS,
    BlockKeys,
    _argsort_keys,
    hash_byte_ngrams,
    hamming_radius,
    simhash,
)
from granary.llm.words import mix_hash64, generate_hash_multipliers
from granary.operators.sets import create_literal_df
from tests.inputs import read_rows
from tests.llm.corpora import misspelt, prose, reworded

EDITS = {
    **{
        f"{n} words and a letter more": (n, partial(misspelt, replaced=0))
        for n in (2, 3, 4, 5)
    },
    **{
        f"typos in {n * 3 // 10} of {n} words": (
            n,
            partial(misspelt, typos=n * 3 // 10),
        )
        for n in (10, 20, 60)
    },
    **{
        f"{n * 3 // 20} of {n} words replaced": (
            n,
            partial(reworded, changes=n * 3 // 20),
        )
        for n in (10, 20, 60)
    },
}


@pytest.fixture(scope="module")
def lines(sample_dir):
    texts = (row["text"] for row in read_rows(sample_dir, "documents"))
    return list(
        dict.fromkeys(
            filter(
                None, (normal_form(line) for text in texts for line in text.split("\n"))
            )
        )
    )


def compute_recall(pairs, block_keys):
    left_blocks, right_blocks = (
        simhash([line.encode() for line in side]).view(np.uint16)
        for side in zip(*pairs)
    )
    shares_key = (
        (left_blocks == right_blocks)[:, block_keys.combinations]
        .all(axis=2)
        .any(axis=1)
    )
    return np.mean(
        shares_key
        & (
            np.bitwise_count(left_blocks ^ right_blocks).sum(axis=1)
            <= hamming_radius(0.85)
        )
    )


def test_signature_bits_match_weighted_vote_sign_independently_of_other_lines():
    line = prose(1, 12).encode()
    features = np.unique(hash_byte_ngrams([line])[0])
    for block, multiplier in zip(
        simhash([b"before", line, b"x"]).view(np.uint16)[1],
        generate_hash_multipliers(N_BLOCKS),
    ):
        feature_hashes = mix_hash64(
            np.sort(features * multiplier).astype(np.uint64)
        ).tolist()
        for bit in range(BLOCK_BITS):
            assert block >> bit & 1 == (
                sum(
                    2**rank * (2 * (feature_hash >> bit & 1) - 1)
                    for rank, feature_hash in enumerate(feature_hashes)
                )
                > 0
            )


def test_key_width_grows_with_corpus_size_and_leading_keys_are_disjoint():
    for width, n_lines in enumerate((100, 10**4, 10**6, 10**9), start=1):
        leading_keys = BlockKeys.choose(n_lines, 0.85, 0.9).combinations[
            : N_BLOCKS // width
        ]
        assert (
            len({block for key_blocks in leading_keys for block in key_blocks})
            == N_BLOCKS // width * width
        )


@pytest.mark.parametrize("n_lines", [100, 10**6, 10**9])
def test_sorted_ranges_find_same_duplicate_keys_as_group_by(
    spark, monkeypatch, n_lines
):
    monkeypatch.setattr("granary.llm.simhash._ENTRIES_PER_RANGE", 500)
    texts = [
        reworded(prose(cluster_id, 30), seed)
        for cluster_id in range(60)
        for seed in range(1 + cluster_id % 6)
    ]
    signatures = simhash([text.encode() for text in texts]).tolist()
    block_keys = BlockKeys.choose(n_lines, 0.85, 0.9)
    signatures_df = create_literal_df(
        spark, enumerate(signatures), "id bigint, signature array<bigint>"
    ).repartition(3)
    buckets = defaultdict(list)
    for entry in sorted(block_keys.entries(signatures_df).collect()):
        buckets[entry.key].append(entry)
    assert {1, 2, 3, 4} <= set(map(len, buckets.values()))
    expected = [
        entry for bucket in buckets.values() if len(bucket) > 1 for entry in bucket[:3]
    ]
    assert sorted(block_keys.repeated_entries(signatures_df).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("n_lines", [10**4, 10**6, 10**9])
@pytest.mark.parametrize("edit", EDITS)
def test_blocking_reaches_90_percent_recall_with_few_false_positives(
    lines, edit, n_lines
):
    (n_words, apply_edit), block_keys = EDITS[edit], BlockKeys.choose(
        n_lines, 0.85, 0.9
    )
    originals = [
        " ".join(words[:n_words])
        for words in map(str.split, lines)
        if len(words) >= n_words
    ][:500]
    edited = [apply_edit(line, seed) for seed, line in enumerate(originals)]
    assert (
        compute_recall(
            [pair for pair in zip(originals, edited) if is_edit_similar(*pair, 0.85)],
            block_keys,
        )
        >= 0.9
    )
    assert compute_recall(zip(originals, edited[250:]), block_keys) < 0.02


@pytest.mark.parametrize("n_words", [20, 40, 100])
def test_blocking_reaches_99_percent_recall_for_single_word_edits(n_words):
    pairs = [
        (prose(seed, n_words), reworded(prose(seed, n_words), seed))
        for seed in range(300)
    ]
    assert compute_recall(pairs, BlockKeys.choose(10**9, 0.85, 0.9)) >= 0.99


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_argsort_orders_keys_even_when_only_low_bits_differ(size):
    indices = np.arange(size, dtype=np.uint64)
    for keys in (
        mix_hash64(indices.copy()),
        mix_hash64(indices // 7) ^ indices % 5,
        ~indices,
        indices * 0,
    ):
        order = _argsort_keys(keys)
        assert np.array_equal(np.sort(order), indices) and np.array_equal(
            keys[order], np.sort(keys)
        )
