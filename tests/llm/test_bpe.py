"""Tests for the tree-reduced BPE tokenizer: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm import bpe
from granary.llm.queries import token_round_trip
from granary.operators.sets import create_literal_df
from tests.comparison import assert_same_rows
from tests.inputs import read_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


def to_tiktoken_encoding(tokenizer):
    return tiktoken.Encoding(
        "own",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("aab ", max_size=200),
)
def test_cascading_merges_match_tiktoken_for_arbitrary_ranks(merges, text):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(merge.encode() for merge in merges),
    ]
    toy_tokenizer = bpe.Tokenizer({token: rank for rank, token in enumerate(tokens)})
    for sample in (text, text.replace(" ", "")):
        assert bpe.Encoder(toy_tokenizer).encode(sample) == pack_token_ids(
            to_tiktoken_encoding(toy_tokenizer).encode_ordinary(sample)
        )


def test_encoding_matches_tiktoken_across_character_classes(tokenizer):
    code_points = (
        *range(0x530),
        *range(0x1680, 0x16A0),
        *range(0x2000, 0x2190),
        *range(0x3000, 0x3100),
        0xFEFF,
        0x1F33E,
    )
    code_points += (0x88F, 0x11DE0, 0x323B0)
    text = "".join(
        f"a{character}'s {character * 2} 1{character}."
        for character in map(chr, code_points)
    )
    assert bpe.Encoder(tokenizer).encode(text) == pack_token_ids(
        to_tiktoken_encoding(tokenizer).encode_ordinary(text)
    )


def test_alphanumeric_classification_matches_tiktoken_for_all_code_points():
    # With these ranks, "?" merges with the next byte unless the pre-tokenizer regex splits them.
    tokens = [prefix + bytes([byte]) for prefix in (b"", b"?") for byte in range(256)]
    toy_tokenizer = bpe.Tokenizer({token: rank for rank, token in enumerate(tokens)})
    encoder = bpe.Encoder(toy_tokenizer)
    reference = to_tiktoken_encoding(toy_tokenizer)
    for plane in range(17):
        text = "".join(
            f"?{chr(code)}\n"
            for code in range(plane << 16, plane + 1 << 16)
            if not 0xD800 <= code < 0xE000
        )
        is_split = [match == "?" for match in encoder._split(text) if match[0] == "?"]
        assert is_split == [
            rank == ord("?")
            for rank in reference.encode_ordinary(text)
            if tokens[rank][0] == ord("?")
        ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, tokenizer):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|> isn't special"),
        (2, long_word),
        (3, " " * 3001 + "=" * 3001),
    ]
    docs_df = make_documents_df(spark, rows).withColumnsRenamed(
        {"lang": "token_ids", "source": "decoded"}
    )
    result = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    reference = to_tiktoken_encoding(tokenizer)
    assert len(result) == len(rows)
    for row in result:
        ids = reference.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            pack_token_ids(ids),
            len(ids),
            (row.text or "").encode(),
        )


def test_round_trip_evaluates_encoder_udf_once(spark, tokenizer):
    plan = (
        bpe.round_trip(make_documents_df(spark, EDGE_CASE_ROWS), tokenizer)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == plan.count("run(text") == 1


def test_unpacks_token_ids_and_decodes_unknown_ids_to_null(spark, tokenizer):
    hello_id = tokenizer.ranks[b" hello"]
    tokens_df = create_literal_df(
        spark,
        [
            (pack_token_ids([hello_id]),),
            (pack_token_ids([hello_id, 2**32 - 1]),),
            (None,),
        ],
        "token_ids binary",
    )
    decoded = (
        bpe.decode(tokens_df, tokenizer)
        .select(bpe.unpack_token_ids(), "decoded")
        .collect()
    )
    assert decoded == [
        ([hello_id], b" hello"),
        ([hello_id, 2**32 - 1], None),
        (None, b""),
    ]


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, tokenizer):
    expected = []
    reference = to_tiktoken_encoding(tokenizer)
    for row in read_rows(sample_dir, "documents"):
        ids = reference.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(token_round_trip(spark, sample_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
