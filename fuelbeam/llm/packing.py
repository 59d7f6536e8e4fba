"""Packs documents into training sequences of fixed length by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelbeam.llm.copies import near_copies

_PLACES = ["id", "copy", "part", "part_start", "part_length", "bin", "bin_start"]


class Bins:
    """Open bins ordered by residual capacity.

    A bin carries the bitmap of the sources and the bitmap of the duplicate
    clusters it holds. Bins with equal residual and equal bitmaps are kept
    together, so a search passes all of them in one step.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self.residuals: list[int] = []
        self.open: dict[int, dict[tuple[int, int], list[int]]] = {}

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put an item into the tightest compatible bin; return the bin and the start in it."""
        for i in range(bisect_left(self.residuals, length), len(self.residuals)):
            residual = self.residuals[i]
            groups = self.open[residual]
            for held in groups:
                if not (held[0] & source or held[1] & cluster):
                    members = groups[held]
                    number = members.pop()
                    if not members:
                        del groups[held]
                        if not groups:
                            del self.open[residual], self.residuals[i]
                    self._keep(number, residual - length, (held[0] | source, held[1] | cluster))
                    return number, self.capacity - residual
        self.count += 1
        self._keep(self.count - 1, self.capacity - length, (source, cluster))
        return self.count - 1, 0

    def _keep(self, number: int, residual: int, held: tuple[int, int]) -> None:
        if residual <= 0:
            return
        if residual not in self.open:
            insort(self.residuals, residual)
            self.open[residual] = {}
        self.open[residual].setdefault(held, []).append(number)


def pack_items(items: Iterable[tuple[int, int | None, int | None]], capacity: int) -> list[tuple[int, int]]:
    """``(bin, start)`` of each ``(length, source, cluster)`` item, the longest packed first.

    No bin holds two items of one cluster, or of one source. So a source with
    a large share needs a bin for each of its items, and bins stay partly empty
    where the other sources cannot fill them. None never conflicts. Equal
    lengths keep their order.
    """
    items = list(items)
    sources: dict[int, int] = {}
    clusters: dict[int, int] = {}
    repeated: set[int] = set()
    once: set[int] = set()
    for _, _, cluster in items:
        (repeated if cluster in once else once).add(cluster)
    bins, places = Bins(capacity), [(0, 0)] * len(items)
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        length, source, cluster = items[i]
        held = 1 << sources.setdefault(source, len(sources)) if source is not None else 0
        # A cluster with a single member here cannot conflict and needs no bit.
        alike = 1 << clusters.setdefault(cluster, len(clusters)) if cluster is not None and cluster in repeated else 0
        places[i] = bins.place(length, held, alike)
    return places


def pack_documents(
    docs: DataFrame,
    capacity: int,
    length: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    group_rows: int = 8_000,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Lay out every document in bins of ``capacity`` units.

    ``length`` gives a document's length in the units of ``capacity``. A
    document longer than a bin is cut: full parts fill bins of their own and
    the rest is packed. No bin holds two documents of one source, or two near
    copies (see ``near_copies``).

    Documents are dealt by a hash of id and text into groups of about
    ``group_rows`` documents or ``group_bytes`` of text, whichever is less.
    One task packs a group and finds the near copies in it; those in other
    groups cannot share its bins. So a source or a set of copies of any size
    spreads over all groups. Returns ``(id_col, copy, part, part_start,
    part_length, bin, bin_start)`` with one row per part. ``copy`` tells rows
    of one id apart, ``bin`` is unique over all groups. Null lengths count as
    zero; an item of length zero is placed like any other. Null sources
    conflict with nothing.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(F.col(source_col).isNotNull(), F.xxhash64(source_col)).alias("source"),
        F.lower(F.coalesce(text_col, F.lit(""))).alias("text"),
        F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0)).alias("length"),
    )
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_col).cast("long"))).first()
    groups = max(1, -(-count // group_rows), -(-(size or 0) // group_bytes))
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id", "text", F.lit("group")), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("id", "length", "source")]).combine_chunks()
        group = table.column("group")[0].as_py()
        ids, items, rows = [], [], []
        copies: Counter[int | None] = Counter()
        clusters = near_copies(table.column("text").chunk(0))
        for number, source, alike, total in zip(*(table.column(c).to_pylist() for c in ("id", "source")), clusters, table.column("length").to_pylist()):
            full, rest = divmod(total, capacity)
            for part in range(full + (rest > 0 or not full)):
                size = capacity if part < full else rest
                ids.append(number)
                rows.append((copies[number], part, part * capacity, size))
                items.append((size, source, alike))
            copies[number] += 1
        places = [(number * groups + group, start) for number, start in pack_items(items, capacity)]
        columns = [ids, *map(list, zip(*rows)), *map(list, zip(*places))]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_PLACES)

    packed = dealt.groupBy("group").applyInArrow(pack, ", ".join(f"{c} long" for c in _PLACES))
    return packed.withColumnRenamed("id", id_col)


def bin_fill(places: DataFrame, capacity: int) -> DataFrame:
    """Number of parts, used length and free length of each bin."""
    used = places.groupBy("bin").agg(F.count(F.lit(1)).alias("n_parts"), F.sum("part_length").alias("used"))
    return used.withColumn("free", F.lit(capacity) - F.col("used"))
