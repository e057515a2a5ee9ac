"""Byte-level BPE as a tree reduction: the encodings of adjacent byte ranges are combined by an associative join.

The join relies on one property. A token sequence is the encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes: the first merge across a boundary in the full sequence would also occur in that pair alone.
So only a window around the boundary is re-encoded, and it grows until the pairs at both of its edges are stable.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from granary.llm.batches import apply_text_udf

TokenIds = tuple[int, ...]

# The split pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16. The tiktoken library, which defines the ids, treats them as neither.
_NEWER_UNICODE_PATTERN = re.compile(
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)
_NEWER_UNICODE_PREFILTER = re.compile("[^\0-՗]")
ID_BYTES = 4
_LEAF_TOKENS = 1024
# A cache is cleared when its keys, including a per-entry overhead, exceed this many bytes.
_MEMO_BYTES, _ENTRY_BYTES = 8_000_000, 24


@dataclass(frozen=True)
class Tokenizer:
    """Token ranks, which are also the token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None
    ) -> Tokenizer:
        """Read a file of base64 tokens and their ranks from ``folder``, by default ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    Training code memory-maps this layout; ``unpack_token_ids`` converts it to an array. No special tokens are
    recognised. Rows are encoded independently with no shuffle, so ids, duplicate rows and other columns do not affect
    the result. Existing columns with the two output names are replaced. Null and empty texts have no tokens. Letters
    and numbers are classified according to Unicode 16. Texts are never truncated, and empty input returns no rows.
    """
    encoder = Encoder(tokenizer)
    packed = apply_text_udf(
        "text", lambda texts: [list(map(encoder.encode, texts))], "ids binary"
    )
    return _with_token_counts(docs.withColumn("token_ids", packed["ids"]))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``token_ids``: empty for null, null if an id is unknown."""
    decoder = Decoder(tokenizer)
    decoded = apply_text_udf(
        "token_ids", lambda rows: [decoder.decode(rows)], "data binary"
    )
    return encoded.withColumn("decoded", decoded["data"])


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = Encoder(tokenizer)
    decoder = Decoder(tokenizer)

    def encode_and_decode(texts: list[str]) -> tuple[list, list]:
        rows = list(map(encoder.encode, texts))
        return rows, decoder.decode(rows)

    result = apply_text_udf("text", encode_and_decode, "ids binary, data binary")
    return _with_token_counts(
        docs.withColumns({"token_ids": result["ids"], "decoded": result["data"]})
    )


def unpack_token_ids(column: str = "token_ids") -> Column:
    """Unpack binary token ids into an array of integers."""
    hex_ids = regexp_extract_all(F.hex(column), lit(".{8}"), 0)
    return transform(
        hex_ids,
        lambda hex_id: conv(
            regexp_replace(hex_id, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("bigint"),
    )


def _with_token_counts(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", expr(f"length(token_ids) div {ID_BYTES}"))


class Decoder:
    """Looks up tokens by id and concatenates them recursively. Each leaf is a run of tokens contiguous in memory."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokens_by_id = {rank: token for token, rank in tokenizer.ranks.items()}
        # The last entry is a null sentinel for every id beyond the vocabulary.
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def decode(self, rows: list[bytes]) -> list[bytes | None]:
        """Decode each row of packed ids to bytes, or to None if it contains an unknown id."""
        all_tokens = self.tokens.take(
            np.minimum(np.frombuffer(b"".join(rows), "<u4"), len(self.tokens) - 1)
        )
        ends = np.cumsum([len(row) // ID_BYTES for row in rows]).tolist()
        tokens_per_row = (all_tokens[start:end] for start, end in zip([0, *ends], ends))
        return [
            None if tokens.null_count else self._concatenate(tokens)
            for tokens in tokens_per_row
        ]

    def _concatenate(self, tokens: pa.Array) -> bytes:
        if len(tokens) > _LEAF_TOKENS:
            return self._concatenate(tokens[: len(tokens) // 2]) + self._concatenate(
                tokens[len(tokens) // 2 :]
            )
        _, offsets, data = tokens.buffers()
        bounds = np.frombuffer(offsets, np.int32)
        return data[
            bounds[tokens.offset] : bounds[tokens.offset + len(tokens)]
        ].to_pybytes()


class _BoundedCache(dict):
    """A memoization cache that is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute, self.held = compute, 0

    def __missing__(self, key: str | bytes) -> object:
        if self.held > _MEMO_BYTES:
            self.clear()
            self.held = 0
        self.held += len(key) + _ENTRY_BYTES
        value = self[key] = self.compute(key)
        return value


class Encoder:
    """A per-task BPE encoder. Words share halves and boundary windows, so most of a new word's tree is already cached."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.ranks = tokenizer.ranks
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(tokenizer.pattern)
        self.matches, self.halves, self.windows = (
            _BoundedCache(self._match),
            _BoundedCache(self._reduce),
            _BoundedCache(self._merge),
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed ids. No token spans two pattern matches, so their encodings are simply concatenated."""
        return b"".join(map(self.matches.__getitem__, self._split(text)))

    def _split(self, text: str) -> list[str]:
        # The prefilter is several times faster and rules out most texts.
        if _NEWER_UNICODE_PREFILTER.search(text) and _NEWER_UNICODE_PATTERN.search(
            text
        ):
            return [
                text[slice(*match.span())]
                for match in self.pattern.finditer(
                    _NEWER_UNICODE_PATTERN.sub("?", text)
                )
            ]
        return self.pattern.findall(text, concurrent=False)

    def _match(self, match: str) -> bytes:
        data = match.encode()
        ids = (self.ranks[data],) if data in self.ranks else self._reduce(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _reduce(self, data: bytes) -> TokenIds:
        if len(data) == 1:
            return (self.ranks[data],)
        middle = len(data) // 2
        return self._join(self.halves[data[:middle]], self.halves[data[middle:]])

    def _join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        if self._stable(left[-1], right[0]):
            return left + right
        radius = 1
        while True:
            head, tail = left[:-radius], right[radius:]
            window = self.windows[
                b"".join(map(self.tokens.__getitem__, left[-radius:] + right[:radius]))
            ]
            if (not head or self._stable(head[-1], window[0])) and (
                not tail or self._stable(window[-1], tail[0])
            ):
                return head + window + tail
            radius *= 2

    def _stable(self, first: int, second: int) -> bool:
        return self.windows[self.tokens[first] + self.tokens[second]] == (first, second)

    def _merge(self, data: bytes) -> TokenIds:
        """Encode a window of bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        ends = {start: start + 1 for start in range(len(data))}
        starts = {end: start for start, end in ends.items()}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if (
                boundary in starts
                and boundary in ends
                and (token := data[starts[boundary] : ends[boundary]]) in self.ranks
            ):
                heapq.heappush(
                    merge_heap,
                    (self.ranks[token], starts[boundary], boundary, ends[boundary]),
                )

        for boundary in range(1, len(data)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if starts.get(boundary) == start and ends.get(boundary) == end:
                del starts[boundary], ends[boundary]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(self.ranks[data[start:end]] for start, end in ends.items())
