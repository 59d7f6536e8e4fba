"""Removes long word sequences that already occur earlier in a corpus.

Every window of ``span`` consecutive words is filed under its smallest word
k-mer by hash, its anchor (a minimizer), so equal windows always meet under one
anchor, and most k-mers are never shuffled. Consecutive windows with one anchor form a path that
does not branch; it travels as a single row. Joins on the anchors then

* compact equal paths: all but the first are repeats as a whole;
* open only paths that branch (one anchor, different surroundings) into their
  windows, and find the first place of each.

Source coordinates (document, word position) decide which place is first, and
a repeat counts only where a whole window of ``span`` words matches (128 bits
of hash: anchor and window).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelbeam.llm.storage import written
from fuelbeam.llm.words import RangeHash, find_words, mix, slices, word_hashes

_BASE = 0xC2B2AE3D27D4EB4F
_POSITION_BITS = 39
_PATHS = "anchor long, path long, doc long, at long, n long, seen boolean"
_PATH_SCHEMA = pa.schema(
    [("anchor", pa.int64()), ("path", pa.int64()), ("doc", pa.int64()), ("at", pa.int64()), ("n", pa.int64()), ("seen", pa.bool_())]
)
_WINDOWS = "anchor long, path long, doc long, at long, n long"


class _Graph:
    """Windows of a batch of texts: their anchors and hashes."""

    def __init__(self, texts: pa.Array, span: int, k: int):
        self.words = find_words(texts)
        self.span = span
        hashes = word_hashes(self.words)
        self.range_hash = RangeHash(hashes, _BASE)
        n, counts = len(hashes), np.diff(self.words.first)
        self.text = np.repeat(np.arange(len(counts)), counts)
        left = np.repeat(self.words.first[1:], counts) - np.arange(n)
        self.windows = np.flatnonzero(left >= span)
        if not len(self.windows):
            self.anchor_at = self.anchors = np.zeros(0, np.int64)
            return
        grams = np.arange(n - k + 1)
        self.grams = self.range_hash(grams, grams + k)
        # Smallest k-mer of each window (the leftmost of equals), by doubling the reach.
        best, reach, width = grams, 1, span - k + 1
        while reach < width:
            step = min(reach, width - reach)
            other, best = best[step:], best[: len(best) - step]
            best = np.where(self.grams[other] < self.grams[best], other, best)
            reach += step
        self.anchor_at = best[self.windows]
        self.anchors = mix(self.grams[self.anchor_at])


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _paths(batches: Iterator[pa.RecordBatch], span: int, k: int) -> Iterator[pa.RecordBatch]:
    """Unbranched paths of each text; ``seen`` marks repeats of a path in the same batch."""
    for batch in batches:
        for part in slices(batch, "text"):
            graph = _Graph(part.column("text"), span, k)
            w = graph.windows
            if not len(w):
                continue
            new = np.ones(len(w), bool)
            new[1:] = (np.diff(w) != 1) | (np.diff(graph.anchor_at) != 0)
            head = np.flatnonzero(new)
            n = np.diff(np.append(head, len(w)))
            start = w[head]
            anchor, path = graph.anchors[head], graph.range_hash(start, start + n + span - 1)
            text = graph.text[start]
            doc = part.column("doc").to_numpy()[text]
            at = part.column("mark").to_numpy()[text] + start - graph.words.first[text]
            order = np.lexsort((at, doc, path))
            same = np.zeros(len(order), bool)
            same[1:] = (path[order[1:]] == path[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
            first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
            seen = np.zeros(len(order), bool)
            seen[order] = same & ((doc[first] != doc[order]) | (at[first] != at[order]))
            # Neighbouring repeats of a text become one row.
            joined = np.zeros(len(seen), bool)
            joined[1:] = seen[1:] & seen[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + n[:-1])
            keep = np.flatnonzero(~joined)
            n = np.add.reduceat(n, keep)
            anchor, path, doc, at, seen = anchor[keep], path[keep], doc[keep], at[keep], seen[keep]
            anchor = np.where(seen, mix(doc.astype(np.uint64) * np.uint64(_BASE) + at.astype(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (_signed(anchor), _signed(path), doc, at, n.astype(np.int64), seen)], schema=_PATH_SCHEMA
            )


def _spans_of(part: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word in the text, windows) of each span in a list column."""
    lists = part.column(column)
    counts = lists.value_lengths().fill_null(0).to_numpy()
    flat = lists.flatten()
    at = flat.field("at").to_numpy() & ((1 << _POSITION_BITS) - 1)
    return np.repeat(np.arange(len(counts)), counts), at, flat.field("n").to_numpy()


def _open_paths(batches: Iterator[pa.RecordBatch], span: int, k: int) -> Iterator[pa.RecordBatch]:
    """The windows of the branching paths listed beside each text."""
    schema = pa.schema(list(_PATH_SCHEMA)[:5])
    for batch in batches:
        for part in slices(batch, "text"):
            graph = _Graph(part.column("text"), span, k)
            row, at, n = _spans_of(part, "spans")
            first = np.repeat(at + graph.words.first[row], n)
            p = first + np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
            anchor = graph.anchors[np.searchsorted(graph.windows, p)]
            text = graph.text[p]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(x)
                    for x in (
                        _signed(anchor),
                        _signed(graph.range_hash(p, p + span)),
                        part.column("doc").to_numpy()[text],
                        part.column("mark").to_numpy()[text] + p - graph.words.first[text],
                        np.ones(len(p), np.int64),
                    )
                ],
                schema=schema,
            )


def _cut(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words its spans cover, and both word counts."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(part.column("text"))
            row, at, n = _spans_of(part, "spans")
            start = at + words.first[row]
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + n + span - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = np.diff(total[words.first])
            texts = part.column("text").to_pylist()
            for i in np.flatnonzero(removed).tolist():
                a, b = words.first[i], words.first[i + 1]
                lost = gone[a:b]
                # A word goes together with the white space after it.
                edge = np.append(words.starts[a:b], words.bounds[i + 1])
                turn = np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]])))
                raw, kept, here = words.data[words.bounds[i] : words.bounds[i + 1]].tobytes(), [], 0
                for x, y in (edge[turn] - words.bounds[i]).reshape(-1, 2).tolist():
                    kept.append(raw[here:x])
                    here = y
                texts[i] = b"".join([*kept, raw[here:]]).decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    pa.array(texts, pa.string()),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(removed.astype(np.int64)),
                ],
                names=["row", "kept_text", "n_words", "n_removed"],
            )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 20, k: int = 8
) -> DataFrame:
    """Cut every word that lies in a ``span``-word window whose words also start earlier.

    Earlier means a smaller id, or the same document at an earlier word.
    Windows are judged on the input. Returns the columns of ``docs`` with the
    text replaced by what is left of it, and ``n_words`` (of the input) and
    ``n_removed``; input columns of these two names are replaced.

    Null and empty texts have no words; a null text stays null. A null id
    counts as the largest. Rows that share both id and text are one document
    listed twice and are treated alike; rows that share only the id are
    ordered by a hash of their texts.
    """
    mark = F.shiftleft(F.xxhash64(text_col).bitwiseAND(F.lit((1 << 24) - 1)), _POSITION_BITS)
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    slim = docs.select(doc.alias("doc"), mark.alias("mark"), F.col(text_col).alias("text"))
    paths = slim.mapInArrow(lambda b: _paths(b, span, k), _PATHS).repartition("anchor")

    def after_first(df: DataFrame) -> DataFrame:
        """Add ``repeat``: an equal path starts earlier."""
        places = Window.partitionBy("anchor", "path").orderBy("doc", "at")
        return df.withColumn("_d", F.first("doc").over(places)).withColumn("_a", F.first("at").over(places)).withColumn(
            "repeat", (F.col("doc") != F.col("_d")) | (F.col("at") != F.col("_a"))
        )

    fork = Window.partitionBy("anchor")
    judged = after_first(paths).withColumn("branches", F.min("path").over(fork) != F.max("path").over(fork))
    found = written(
        judged.where("seen OR repeat OR branches").select("doc", "at", "n", (F.col("seen") | F.col("repeat")).alias("repeat")),
        "repeated-paths",
    )

    def by_text(spans: DataFrame) -> DataFrame:
        text_mark = F.shiftleft(F.shiftright("at", _POSITION_BITS), _POSITION_BITS)
        return spans.groupBy(F.col("doc").alias("_doc"), text_mark.alias("_mark")).agg(
            F.collect_list(F.struct("at", "n")).alias("spans")
        )

    # Both joins below read the texts in one partitioning.
    others = [c for c in docs.columns if c != text_col]
    texts = docs.select(doc.alias("doc"), mark.alias("mark"), F.col(text_col).alias("text"), F.struct(*others).alias("row"))
    match = (F.col("doc") == F.col("_doc")) & (F.col("mark") == F.col("_mark"))
    windows = texts.join(by_text(found.where("NOT repeat")), match).mapInArrow(lambda b: _open_paths(b, span, k), _WINDOWS)
    repeated = found.where("repeat").select("doc", "at", "n").unionByName(
        after_first(windows).where("repeat").select("doc", "at", "n")
    )
    row_type = texts.schema["row"].dataType.simpleString()
    cut = texts.join(by_text(repeated), match, "left").mapInArrow(
        lambda b: _cut(b, span), f"row {row_type}, kept_text string, n_words long, n_removed long"
    )
    columns = [
        F.col("kept_text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
        for c in docs.columns
        if c not in ("n_words", "n_removed")
    ]
    return cut.select(*columns, "n_words", "n_removed")
