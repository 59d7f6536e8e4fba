"""Finds and hashes the words of whole Arrow string columns at once.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). Everything works on the UTF-8 bytes of a batch
with numpy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BREAKS = r"[\x20\x09-\x0D]+"
_WORD_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    data: np.ndarray  # the bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # number of the first word of each text; one more entry at the end
    bounds: np.ndarray  # first byte of each text; one more entry at the end


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, or one longer text."""
    if not batch.num_rows:
        return
    sizes = batch.column(column)
    offsets = np.frombuffer(sizes.buffers()[1], np.int32)[sizes.offset : sizes.offset + len(sizes) + 1].astype(np.int64)
    part = (offsets[1:] - offsets[0] - 1) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def find_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][bounds[:-1] < n]
    begins[edges] = inside[1:-1][edges]
    edges = edges[edges > 0] - 1
    closes[edges] = inside[1:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.ones(1 << max(10, (n - 1).bit_length()), np.uint64)
        k = 1
        while k < len(have):
            have[k : 2 * k] = have[:k] * np.uint64(pow(base, k, 2**64))
            k *= 2
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """Hashes of any ranges of a sequence, from one pass of running sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])
        self.inverse = pow(base, -1, 2**64)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * powers(self.inverse, len(self.sums))[start])


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words."""
    return RangeHash(_BYTE_KEYS[words.data], _WORD_BASE)(words.starts, words.ends)
