"""N-best SentencePiece encoding and decoding.

A text is a lattice of vocabulary pieces. For the best ``n`` segmentations a
forward Viterbi pass gives the best score from the start to every position;
these scores are exact estimates for an A* search that walks the lattice
backwards, so complete segmentations leave the queue in order of their score.

No piece spans the border between a word and the white space after it, so the
lattice falls apart there into units. The forward scores, with the same from
the end, also tell what each unit loses by its second best way; only the n - 1
units that lose least can differ among the n best segmentations of a text, so
the search runs on those alone.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Stands for a "▁" of the text itself while spaces are written that way.
_OWN_MARK = "\uffff"
_LONGEST_TOGETHER = 24
_KNOWN_UNITS = 300_000


class Vocabulary(NamedTuple):
    scores: dict[str, tuple[tuple[int], float]]  # id and log probability of each normal piece
    pieces: list[bytes]  # UTF-8 bytes of each id; control pieces are empty
    byte_ids: list[int]  # id of the piece for each byte value
    longest: int
    byte_score: float


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Unigram models bring log probabilities. Models ranked by merges bring
    only an order; their pieces get the log probability that Zipf's law gives
    to their rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    raw = {i: model.get_score(i) for i in normal}
    if min(raw.values()) < -1000:
        total = math.log(sum(1 / (r + 2.7) for r in range(len(raw))))
        order = sorted(normal, key=lambda i: -raw[i])
        raw = {i: -math.log(r + 2.7) - total for r, i in enumerate(order)}
    scores, pieces, byte_ids = {}, [b""] * size, [0] * 256
    for i in range(size):
        piece = model.id_to_piece(i)
        if i in raw:
            pieces[i] = piece.replace(SPACE, " ").encode()
            if SPACE not in piece.lstrip(SPACE):
                scores[piece] = ((i,), raw[i])
        elif model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value], pieces[i] = i, bytes([value])
    return Vocabulary(scores, pieces, byte_ids, max(map(len, scores)), min(raw.values()) - 10.0)


Arc = tuple[int, float, tuple[int, ...]]


def _lattice(unit: str, vocabulary: Vocabulary) -> tuple[list[list[Arc]], list[float]]:
    """The arcs ``(start, score, ids)`` that end at each position, and the best score from the start to it.

    A character that is no piece is written as its bytes.
    """
    size, find, longest = len(unit), vocabulary.scores.get, vocabulary.longest
    forward, ending = [0.0] * (size + 1), [[]]
    for end in range(1, size + 1):
        arcs = []
        for start in range(end - longest if end > longest else 0, end):
            found = find(unit[start:end])
            if found:
                arcs.append((start, found[1], found[0]))
        if not arcs or arcs[-1][0] != end - 1:
            raw = unit[end - 1].replace(SPACE, " ").replace(_OWN_MARK, SPACE).encode()
            arcs.append((end - 1, vocabulary.byte_score * len(raw), tuple([vocabulary.byte_ids[b] for b in raw])))
        forward[end] = max([forward[start] + score for start, score, _ in arcs])
        ending.append(arcs)
    return ending, forward


def best_segmentation(unit: str, vocabulary: Vocabulary) -> tuple[tuple[int, ...], float, float]:
    """Ids and score of the best segmentation, and what the second best loses (infinite if there is none)."""
    ending, forward = _lattice(unit, vocabulary)
    at, ids, loss = len(unit), (), math.inf
    behind = [-math.inf] * at + [0.0]
    for end in range(at, 0, -1):
        rest, chosen = behind[end], None
        if end == at:
            chosen = max(ending[end], key=lambda arc: forward[arc[0]] + arc[1])
            at, ids = chosen[0], chosen[2] + ids
        for arc in ending[end]:
            start, score = arc[0], arc[1] + rest
            if score > behind[start]:
                behind[start] = score
            if arc is not chosen:
                lost = forward[-1] - forward[start] - score
                if lost < loss:
                    loss = lost
    return ids, forward[-1], max(loss, 0.0)


def best_segmentations(unit: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best ``(score, ids)`` of a unit, the best first; all, if it has fewer."""
    size = len(unit)
    ending, forward = _lattice(unit, vocabulary)
    # Backward A*: the estimate for the part still open is its exact best score.
    # Each of the n best ways leaves a position by one of its n best ends.
    order, visits = itertools.count(), [0] * (size + 1)
    queue: list[tuple[float, int, int, float, tuple | None]] = [(-forward[size], size, next(order), 0.0, None)]
    found_all: list[tuple[float, tuple[int, ...]]] = []
    while queue and len(found_all) < n:
        _, at, _, behind, way = heapq.heappop(queue)
        if at == 0:
            ids: list[int] = []
            while way:
                ids += way[0]
                way = way[1]
            found_all.append((behind, tuple(ids)))
            continue
        visits[at] += 1
        if visits[at] > n:
            continue
        for start, score, piece in ending[at]:
            total = behind + score
            heapq.heappush(queue, (-(forward[start] + total), start, next(order), total, (piece, way)))
    return found_all


class _PieceTable:
    """Looks up many strings at once by a rolling hash of their characters."""

    _STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, vocabulary: Vocabulary):
        pieces = list(vocabulary.scores)
        self.ids = np.array([vocabulary.scores[p][0][0] for p in pieces] + [0], np.int32)
        self.scores = np.array([vocabulary.scores[p][1] for p in pieces] + [-np.inf])
        self.hashes = np.array([self._hash(p) for p in pieces] + [0], np.uint64)
        # Pieces whose slot is taken go to the next table, which is far emptier.
        self.tables: list[np.ndarray] = []
        left = np.arange(len(pieces))
        while len(left):
            table = np.full(1 << 18, len(pieces), np.int32)
            slots = self._slots(self.hashes[left], len(self.tables))
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def _hash(self, piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(self._STEP) + ord(c) + 1) % 2**64
        return h

    @staticmethod
    def _slots(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * table)) >> np.uint64(46)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash; the last entry stands for none."""
        found = self.tables[0][self._slots(hashes, 0)]
        missed = np.flatnonzero(self.hashes[found] != hashes)
        found[missed] = len(self.ids) - 1
        for k, table in enumerate(self.tables[1:], 1):
            other = table[self._slots(hashes[missed], k)]
            hit = self.hashes[other] == hashes[missed]
            found[missed[hit]] = other[hit]
        return found

    def segment(self, units: list[str], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``best_segmentation`` of many units of one length: ids end to end, their counts, scores and losses.

        Units with a character that is no piece get the score minus infinity.
        """
        n, size = len(units), len(units[0])
        codes = np.array(units, f"<U{size}").view(np.uint32).reshape(n, size).astype(np.uint64) + np.uint64(1)
        codes = np.ascontiguousarray(codes.T)
        # Score and number of the piece of each width at each start.
        widths, hashes = [], np.zeros((size + 1, n), np.uint64)
        for width in range(1, min(size, longest) + 1):
            hashes = hashes[:-1] * self._STEP + codes[width - 1 :]
            found = self.find(hashes.reshape(-1)).reshape(hashes.shape)
            widths.append((found, self.scores[found]))
        forward, back = np.full((size + 1, n), -np.inf), np.zeros((size + 1, n), np.int64)
        chosen = np.zeros((size + 1, n), np.int32)
        forward[0] = 0
        for end in range(1, size + 1):
            for width, (found, scores) in enumerate(widths[:end], 1):
                start = end - width
                total = forward[start] + scores[start]
                better = total > forward[end]
                if better.any():
                    np.copyto(forward[end], total, where=better)
                    np.copyto(back[end], start, where=better)
                    np.copyto(chosen[end], found[start], where=better)
        on_path, rows = np.zeros((size + 1, n), bool), np.arange(n)
        on_path[size] = True
        behind, loss = np.full((size + 1, n), -np.inf), np.full(n, np.inf)
        behind[size] = 0
        with np.errstate(invalid="ignore"):
            for end in range(size, 0, -1):
                here = on_path[end]
                on_path[back[end][here], rows[here]] = True
                for width, (_, scores) in enumerate(widths[:end], 1):
                    start = end - width
                    rest = scores[start] + behind[end]
                    np.maximum(behind[start], rest, out=behind[start])
                    lost = forward[size] - forward[start] - rest
                    other = ~(here & (back[end] == start))
                    loss = np.where(other & (lost < loss), lost, loss)
        ends = on_path[1:].T
        return self.ids[chosen[1:].T[ends]], ends.sum(1), forward[size], np.maximum(loss, 0.0)


class _Units:
    """Best segmentations of the units met last, in arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.table = vocabulary, _PieceTable(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)

    def learn(self, units: set[str]) -> None:
        """Find the segmentations of all ``units`` that are not known yet."""
        if len(self.number) > _KNOWN_UNITS:
            self.forget()
        by_size: dict[int, list[str]] = {}
        for unit in units - self.number.keys():
            by_size.setdefault(len(unit), []).append(unit)
        parts = [(self.ids, self.counts, self.scores, self.losses)]
        for size, group in by_size.items():
            single = group
            if size <= _LONGEST_TOGETHER:
                ids, counts, scores, losses = self.table.segment(group, self.vocabulary.longest)
                whole = scores > -np.inf
                single = [group[i] for i in np.flatnonzero(~whole)]
                self.number.update(zip((group[i] for i in np.flatnonzero(whole)), range(len(self.number), 2**62)))
                parts.append((ids[np.repeat(whole, counts)], counts[whole], scores[whole], losses[whole]))
            for unit in single:
                ids, score, loss = best_segmentation(unit, self.vocabulary)
                self.number[unit] = len(self.number)
                parts.append((np.array(ids, np.int32), [len(ids)], [score], [loss]))
        self.ids, self.counts, self.scores, self.losses = map(np.concatenate, zip(*parts))
        self.begins = np.cumsum(self.counts) - self.counts


class Encoder:
    """Encodes texts into their ``n`` best segmentations."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.n, self.known = n, _Units(vocabulary)
        # A line break ends a unit unless some piece runs over it.
        lines = not any("\n" in piece and len(piece) > 1 for piece in vocabulary.scores)
        self.units = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if lines else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.search = lru_cache(20_000)(lambda unit: best_segmentations(unit, vocabulary, n))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]]:
        """Best ids of each text, their score and the next best segmentations.

        Each of these is its score and the changes against the best ids:
        ``(first id, number of ids, new ids)``, from left to right.
        """
        split = [self.units.findall(SPACE + text.replace(SPACE, _OWN_MARK).replace(" ", SPACE)) if text else [] for text in texts]
        self.known.learn(set(chain.from_iterable(split)))
        return [self._encode(units) for units in split]

    def _encode(self, units: list[str]) -> tuple[np.ndarray, float, list]:
        known = self.known
        numbers = np.fromiter(map(known.number.__getitem__, units), np.int64, len(units))
        counts = known.counts[numbers]
        begins = np.cumsum(counts) - counts
        total = int(counts.sum())
        ids = known.ids[np.arange(total) + np.repeat(known.begins[numbers] - begins, counts)]
        score, loss = float(known.scores[numbers].sum()), known.losses[numbers]
        # Only the n - 1 cheapest second choices can occur among the n best.
        places = np.arange(len(loss)) if len(loss) < self.n else np.argpartition(loss, self.n - 2)[: self.n - 1]
        places = sorted(p for p in places.tolist() if loss[p] < math.inf)
        if not places or self.n < 2:
            return ids, score, []
        found = [self.search(units[p]) for p in places]
        others = []
        for lost, picks in _combinations([[ways[0][0] - s for s, _ in ways] for ways in found], self.n)[1:]:
            changes = [(int(begins[places[i]]), int(counts[places[i]]), found[i][pick][1]) for i, pick in picks]
            others.append((score - lost, changes))
        return ids, score, others


def _combinations(losses: list[list[float]], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``n`` cheapest ways to pick one entry of every list, as ``(loss, [(list, entry > 0)])``."""
    best: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
    for i, options in enumerate(losses):
        best = heapq.nsmallest(
            n, ((loss + extra, picks + [(i, pick)] * (pick > 0)) for loss, picks in best for pick, extra in enumerate(options))
        )
    return best


_encoders: dict[tuple[str, int], Encoder] = {}


def encode_texts(docs: DataFrame, model_file: str, n: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, score, others)``: the ``n`` best segmentations of every text.

    ``ids`` and ``score`` are those of the best one. ``others`` lists the next
    ``n - 1`` as a score and the changes against ``ids``; ``expand`` writes one
    out. The model is read once on the driver and sent to the tasks.

    A null text has null ``ids``, an empty text an empty list, and neither has
    others. Equal texts get equal results. Spaces are kept, so decoding gives
    the text back; characters without a piece are written as bytes.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tasks of one worker process share what they remember.
        encoder = _encoders.setdefault((model_file, n), Encoder(vocabulary.value, n))
        item = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
        others_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(item))]))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                flat, ends, scores, others, missing = [], [0], [], [], []
                texts = part.column(1).to_pylist()
                for text, (ids, score, more) in zip(texts, encoder.encode([t or "" for t in texts])):
                    flat.append(ids)
                    ends.append(ends[-1] + len(ids))
                    scores.append(score)
                    missing.append(text is None)
                    others.append(
                        [
                            {"score": s, "changes": [{"start": a, "length": k, "ids": list(new)} for a, k, new in changes]}
                            for s, changes in more
                        ]
                    )
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(flat)), mask=pa.array(missing)
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(scores), pa.array(others, others_type)],
                    names=["id", "ids", "score", "others"],
                )

    changes = "array<struct<start:int,length:int,ids:array<int>>>"
    schema = f"id long, ids array<int>, score double, others array<struct<score:double,changes:{changes}>>"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def expand(ids: list[int], changes: list[tuple[int, int, list[int]]]) -> list[int]:
    """The ids of another segmentation: the best ones with its changes applied."""
    out, here = [], 0
    for start, length, new in changes:
        out += [*ids[here:start], *new]
        here = start + length
    return out + list(ids[here:])


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that a list of ids stands for."""
    raw = b"".join(map(vocabulary.pieces.__getitem__, ids))
    return raw[1:].decode("utf-8", "replace")


def decode_texts(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``text``, decoded from ``ids_col`` (null for null); an input column ``text`` is replaced."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [None if x is None else decode(x, vocabulary.value) for x in part.column(ids_col).to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, encoded.withColumn("text", F.lit(None).cast("string")).schema)
