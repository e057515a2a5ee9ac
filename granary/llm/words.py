"""Vectorized tokenization and shingling of text batches into 64-bit hashes, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()

# Byte translation tables that map word delimiters to spaces.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or byte in _LETTERS_AND_DIGITS else 32 for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_TERM_BITS = 40


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, stored in flat arrays. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], translation: bytes) -> TokenizedBatch:
        """Tokenize texts by applying the byte translation table and splitting on spaces."""
        encoded = [text.encode() for text in texts]
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation)
        in_word = np.frombuffer(data, np.uint8) != 32
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        return cls(data, starts, ends, bounds, hash_spans(data, starts, ends - starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def phrase(self, start: int, end: int) -> str:
        """Join the words from ``start`` to ``end`` (exclusive) with single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[end - 1]].split()
        ).decode()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position within the text and hash of every shingle of ``width`` words."""
        text_indices, positions = ragged_range(np.maximum(self.counts - width + 1, 0))
        rolling_hashes = self.hashes.copy()
        for offset in range(1, width):
            rolling_hashes *= _STEP
            rolling_hashes[:-offset] += self.hashes[offset:]
        return (
            text_indices,
            positions,
            mix_hash64(rolling_hashes[self.bounds[text_indices] + positions]),
        )

    def digests(self) -> np.ndarray:
        """Hash each text's full word sequence."""
        positions = ragged_range(self.counts)[1].view(np.uint64)
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(mix_hash64(self.hashes + positions * _STEP)),
            ]
        )
        return mix_hash64(np.diff(prefix_sums[self.bounds]) + _STEP)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length in eight-byte chunks. ``data`` must end with eight bytes of padding."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix_hash64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    spans, chunk_indices = ragged_range((lengths[long_spans] - 1) // 8)
    spans = long_spans[spans]
    offsets = 8 * (chunk_indices + 1)
    tail_chunks = (
        chunks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, mix_hash64(tail_chunks + offsets.view(np.uint64) * _STEP))
    return hashes


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def count_terms_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, low 40 hash bits and count of each text's distinct terms, ordered by text."""
    term_mask = np.uint64(2**_TERM_BITS - 1)
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << _TERM_BITS | hashes & term_mask,
        return_counts=True,
    )
    return (keys >> _TERM_BITS).view(np.int64), keys & term_mask, counts


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers, each of which permutes the 32-bit integers."""
    return (
        mix_hash64(np.arange(1, count + 1, dtype=np.uint64) * _STEP).astype(np.uint32)
        | 1
    )
