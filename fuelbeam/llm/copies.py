"""Finds near copies among the texts of one batch, exactly and without comparing all pairs."""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa

from fuelbeam.llm.words import RangeHash, find_words, slices, word_hashes

_SHINGLE_BASE = 0xA0761D6478BD642F


def shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every word shingle; a text of fewer words is one shingle."""
    words = find_words(texts)
    n_words = np.diff(words.first)
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    return text, RangeHash(word_hashes(words), _SHINGLE_BASE)(start, np.minimum(start + shingle, words.first[text + 1]))


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of each distinct shingle of each text, ordered by hash."""
    found, before = [(np.zeros(0, np.int32), np.zeros(0, np.uint64))], 0
    # Hashing takes many times the size of its texts, so it gets few at once.
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        text, hashes = shingle_hashes(part.column("text"), shingle)
        found.append(((text + before).astype(np.int32), hashes))
        before += part.num_rows
    text, hashes = map(np.concatenate, zip(*found))
    order = np.argsort(hashes, kind="stable")  # texts stay in order within a hash
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def near_copies(texts: pa.Array, shingle: int = 5, similarity: float = 0.8) -> list[int | None]:
    """A number for each text, equal for near copies; None for a text without any.

    Two texts are near copies if they share at least ``similarity`` of their
    distinct word shingles, or if near copies link them. Texts without words
    have none.

    Most texts share too few shingles with all others together to be a copy
    and drop out at once. Each of the rest is compared with leaders only, the
    texts that were no copy of an earlier leader. By the triangle inequality
    members of two groups can only be near copies if their leaders are within
    three times the distance; only such groups are compared member by member.
    """
    text, hashes = shingle_sets(texts, shingle)
    size = np.bincount(text, minlength=len(texts))
    while True:
        _, number, holders = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = holders[number] > 1
        able = np.bincount(text[shared], minlength=len(texts)) >= similarity * np.maximum(size, 1) - 1e-6
        keep = shared & able[text]
        if keep.all():
            break
        text, hashes = text[keep], hashes[keep]
    order = np.argsort(text, kind="stable")
    ids, starts = np.unique(text[order], return_index=True)
    sets = dict(zip(ids.tolist(), np.split(number[order], starts[1:]))) if len(ids) else {}

    def overlaps(one: int, index: dict[int, list[int]]) -> list[tuple[float, int]]:
        """Similarity of a text with each indexed text that shares a shingle."""
        common = Counter(chain.from_iterable(index.get(s, ()) for s in sets[one].tolist()))
        return [(n / (size[one] + size[other] - n), other) for other, n in common.items()]

    def file(one: int, index: dict[int, list[int]]) -> None:
        for s in sets[one].tolist():
            index.setdefault(s, []).append(one)

    root: dict[int, int] = {}

    def find(one: int) -> int:
        while root[one] != one:
            root[one] = one = root[root[one]]
        return one

    leaders: dict[int, list[int]] = {}
    members: dict[int, list[int]] = {}
    close: list[tuple[int, int]] = []
    for one in sets:
        met = overlaps(one, leaders)
        linked = [(s, other) for s, other in met if s >= similarity]
        if linked:
            home = max(linked)[1]
            members[home].append(one)
            root[one] = home
            for _, other in linked:
                root[find(other)] = find(home)
        else:
            root[one], members[one] = one, [one]
            close += [(one, other) for s, other in met if s >= 1 - 3 * (1 - similarity)]
            file(one, leaders)
    for one, other in close:
        if find(one) != find(other):
            index: dict[int, list[int]] = {}
            for member in members[one]:
                file(member, index)
            if any(s >= similarity for member in members[other] for s, _ in overlaps(member, index)):
                root[find(one)] = find(other)
    groups = Counter(map(find, sets))
    return [find(i) if i in sets and groups[find(i)] > 1 else None for i in range(len(texts))]
