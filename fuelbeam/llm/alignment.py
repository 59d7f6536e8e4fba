"""Aligns the tokens that two tokenizers give the same texts.

Both tokenizers read the same bytes, so the ends of their tokens can be
compared: where both end, a group of tokens closes, and two tokens are linked
if their bytes overlap. Copies of a text align alike. Texts are therefore
shuffled by their full content, each distinct one is encoded once, and its
pairs count as often as documents hold it.

Neither tokenizer has tokens that run into a single space between two words
from the left, so a text falls apart there into units. Tasks remember the
alignment of the units they met; a frequent word is encoded once per task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelbeam.llm.joins import join_by_frequency
from fuelbeam.llm.storage import written
from fuelbeam.llm.words import slices

_UNIT_BREAK = re.compile(r"(?<=\S) (?=\S)")
_KNOWN_UNITS = 400_000
_UNITS_TOGETHER = 4_096
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_PAIR_BITS = 32
# Pairs sent to every task at most; some 30 bytes each.
MOST_PAIRS = 1_000_000


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, reversed.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Alignments(NamedTuple):
    """The alignments of several texts or units, one after the other."""

    counts: np.ndarray  # tokens of A, tokens of B, groups and links of each one
    pairs: np.ndarray  # linked ids of all, A in the high bits
    groups: list[str]  # "a1,a2|b1;" for each group of each one


def _counts(ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of the sorted ``ends`` lie in each part that ``limits`` close."""
    return np.diff(np.searchsorted(ends, limits, "right"), prepend=0)


class Aligner:
    """Aligns texts, remembering the units met last; takes the contents of both tokenizer files."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_level_alphabet()
        self.a_bytes = [bytes(map(alphabet.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Each id as written within its group, and as the last of its side.
        written_ids = [f"{i}{mark}" for entries, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(entries))]
        self.written = np.array(written_ids, object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.counts, self.pairs, self.groups = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), []

    def align(self, units: list[str]) -> Alignments | None:
        """Align units that stand one after the other with a space before each; None if a tokenizer does not give them back."""
        text = " ".join(units)
        a = np.array(self.a.encode(" " + text, add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(text, num_threads=1), np.int64)
        raw = b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != raw or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != raw:
            return None
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        closed = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Between two neighbouring ends lie the bytes that one A and one B token share: a link.
        cuts = np.union1d(a_ends, b_ends)
        pairs = a[np.searchsorted(a_ends, cuts)] << _PAIR_BITS | b[np.searchsorted(b_ends, cuts)]
        limits = np.cumsum([len(unit.encode()) + 1 for unit in units])
        counts = np.stack([_counts(ends, limits) for ends in (a_ends, b_ends, closed, cuts)], 1)

        sides = []
        for ends in (a_ends, b_ends):
            group = np.searchsorted(closed, ends)
            sides.append((2 * group + len(sides), np.diff(group, append=-1) != 0))
        codes = np.concatenate([a + len(self.a_bytes) * sides[0][1], b + 2 * len(self.a_bytes) + len(self.b_bytes) * sides[1][1]])
        tokens = self.written[codes[np.argsort(np.concatenate([sides[0][0], sides[1][0]]), kind="stable")]].tolist()
        ends = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        return Alignments(counts, pairs, ["".join(tokens[x:y]) for x, y in zip([0, *ends], ends)])

    def learn(self, units: set[str]) -> None:
        """Align all ``units`` not known yet; one that a tokenizer does not give back gets the number -1."""
        if len(self.known) > _KNOWN_UNITS:
            self.forget()
        new = [u for u in units if u not in self.known]
        plain = [u for u in new if not (u[0].isspace() or u[-1].isspace())]
        parts = [plain[i : i + _UNITS_TOGETHER] for i in range(0, len(plain), _UNITS_TOGETHER)]
        parts += [[u] for u in new if u[0].isspace() or u[-1].isspace()]
        found = [Alignments(self.counts, self.pairs, self.groups)]
        while parts:
            part = parts.pop()
            aligned = self.align(part)
            if aligned:
                self.known.update(zip(part, range(len(self.groups), len(self.groups) + len(part))))
                self.groups += aligned.groups
                found.append(aligned)
            elif len(part) > 1:
                parts += [part[: len(part) // 2], part[len(part) // 2 :]]
            else:
                self.known[part[0]] = -1
        self.counts = np.concatenate([f.counts for f in found])
        self.pairs = np.concatenate([f.pairs for f in found])
        self.starts = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]

    def __call__(self, texts: list[str]) -> Alignments:
        """Align whole texts; one that a tokenizer does not give back has no tokens."""
        split = [_UNIT_BREAK.split(text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(split)))
        found = [list(map(self.known.__getitem__, units)) for units in split]
        found = [[] if -1 in numbers else numbers for numbers in found]
        sizes = list(map(len, found))
        numbers = np.fromiter(chain.from_iterable(found), np.int64, sum(sizes))
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[numbers], 0)])
        counts = np.diff(sums[np.cumsum([0, *sizes])], axis=0)
        links = self.counts[numbers, 3]
        pairs = self.pairs[np.repeat(self.starts[numbers] - np.cumsum(links) + links, links) + np.arange(links.sum())]
        return Alignments(counts, pairs, ["".join(map(self.groups.__getitem__, units)) for units in found])


@lru_cache(1)
def shared_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a worker process, so that they share what it remembers."""
    return Aligner(byte_level, pieces)


def _count_pairs(aligned: Alignments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """End of each text's list of distinct pairs, the pairs, and how often each is linked there."""
    links = aligned.counts[:, 3]
    distinct, number = np.unique(aligned.pairs, return_inverse=True)
    keys = np.repeat(np.arange(len(links)), links) * max(1, len(distinct)) + number
    keys, times = np.unique(keys, return_counts=True)
    row, number = np.divmod(keys, max(1, len(distinct)))
    return np.searchsorted(row, np.arange(len(links) + 1)), distinct[number], times


def align_texts(texts: DataFrame, byte_level_file: str, piece_file: str, kept: list[str]) -> DataFrame:
    """``(*kept, n_a, n_b, n_groups, n_links, groups_sha256, pairs)`` for each row of ``texts``.

    ``pairs`` lists each linked pair of ids with the number of its links.
    The tokenizer files are read here and sent to the tasks.
    """
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        files = texts.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    rows = texts.select(*kept, "text")
    pair_type = pa.struct([("pair", pa.int64()), ("links", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*files.value)
        for batch in batches:
            for part in slices(batch, "text"):
                aligned = aligner(part.column("text").to_pylist())
                ends, pairs, times = _count_pairs(aligned)
                digests = [hashlib.sha256(groups[:-1].encode()).hexdigest() if groups else "" for groups in aligned.groups]
                linked = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times.astype(np.int32))], fields=list(pair_type))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in kept),
                        *(pa.array(c) for c in aligned.counts.T),
                        pa.array(digests, pa.string()),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), linked),
                    ],
                    names=[*kept, *_MEASURES, "groups_sha256", "pairs"],
                )

    before = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    counts = ", ".join(f"{c} long" for c in _MEASURES)
    return rows.mapInArrow(run, f"{before}, {counts}, groups_sha256 string, pairs array<struct<pair: long, links: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: the documents that hold each pair, and whether no pair of its A id is in more."""
    counts = aligned.select("copies", F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))
    counts = written(counts.withColumn("a", F.shiftright("pair", _PAIR_BITS)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("_highest"))
    return counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


def align_documents(
    docs: DataFrame,
    byte_level_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_pairs: int = MOST_PAIRS,
) -> DataFrame:
    """How two tokenizers cut every document, and how usual its token pairs are.

    Returns ``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``, one row per input row. A pair's count is the number of
    documents in which it is linked. ``n_best`` counts links whose pair has
    the highest count of all pairs with the same A id (ties included);
    ``count_sum`` adds the counts of all links. ``groups_sha256`` is the
    digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not give back byte
    for byte, have no tokens: their numbers are 0 and the digest is ''. Null
    or repeated ids are kept as they are; each row counts as a document.

    The pair counts are sent to every task if there are at most
    ``most_pairs``. Otherwise only the pairs held by a thousandth of all
    documents are, of which there are at most a thousand times as many as an
    average document has pairs; the others are shuffled.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    names = written(slim.select("id", digest.alias("key")), "text-keys")
    distinct = slim.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("key", digest)
    aligned = written(align_texts(distinct, byte_level_file, piece_file, ["key", "copies"]), "aligned-texts")

    n_docs = names.count()
    facts = written(pair_counts(aligned), "pair-facts")
    few = facts.count() <= most_pairs
    linked = aligned.select("key", F.inline("pairs"))
    told = join_by_frequency(linked, facts, "pair", F.lit(True) if few else F.col("count") * 1000 >= n_docs)
    sums = told.groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")
    )
    measured = aligned.drop("pairs").join(sums, "key", "left")
    measured = written(measured.fillna(0, ["n_best", "count_sum"]), "text-measures")
    # At most a thousand texts have a thousandth of all rows each.
    return join_by_frequency(names, measured, "key", F.col("copies") * 1000 >= n_docs).select(
        F.col("id").alias(id_col), *_MEASURES, "n_best", "count_sum", "groups_sha256"
    )
