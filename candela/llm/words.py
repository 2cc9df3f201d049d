"""Whole texts as word tables: positions and 64-bit hashes of all words of a batch.

Texts arrive as Arrow batches. The words of many documents are found and hashed
together with array operations on the batch's UTF-8 bytes, so the cost per word
does not depend on how long a document is. A batch is handled in slices of
bounded size; only a single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

WHITESPACE = np.ones(256, bool)
WHITESPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each run; equal runs have equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class WordTable:
    """Words of consecutive documents. Word i is data[starts[i]:ends[i]]; document d
    has the words first[d]:first[d + 1] and the bytes offsets[d]:offsets[d + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of each run of n consecutive words inside one document."""
        at = np.arange(len(self.hashes))
        at = at[at + n <= np.repeat(self.first[1:], self.counts)]
        return at, hash_runs(self.hashes, at, at + n)


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first document, its bytes, offsets) of slices of a text column; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_table(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WHITESPACE, fold_case: bool = False) -> WordTable:
    """Find and hash the words of one slice. word_bytes marks the bytes that belong to words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = hash_runs(_byte_codes(fold_case)[data], starts, ends)
    return WordTable(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def word_tables(texts: pa.Array, word_bytes: np.ndarray = WHITESPACE, fold_case: bool = False) -> Iterator[tuple[int, WordTable]]:
    """Yields (index of the first document, words) for slices of a text column."""
    for low, data, offsets in text_slices(texts):
        yield low, word_table(data, offsets, word_bytes, fold_case)
