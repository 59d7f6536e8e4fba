"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fuelbeam.llm.storage import written
from fuelbeam.llm.words import mix
from fuelbeam.operators.components import connected_components

SAMPLE = 32_768
LEAF = 2_048


def shingle_hashes(text: str | None, shingle: int = 4) -> np.ndarray:
    """XXH64 with seed 42 of each word shingle of a text.

    ASCII letters are lower-cased. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    hash64 = xxhash.xxh64_intdigest
    return np.array([hash64(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())] or [hash64(joined, 42)], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """64-bit SimHash of shingle hashes; repeated ones count each time, none give zero."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        counts += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; one without words gives zero."""
    return simhash(shingle_hashes(text, shingle))


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, kept: Sequence[str] = ()
) -> DataFrame:
    """``(id, fingerprint, *kept)`` of each document, the 64 bits held in a long."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *kept)
    schema = StructType([StructField("id", LongType()), StructField("fingerprint", LongType()), *rows.schema.fields[2:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            columns = [batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


@dataclass
class Node:
    """An inner node (vantage point, radius, the bits compared) or a leaf with its number and block count."""

    vantage: int = 0
    radius: int = 0
    mask: int = 0
    reach: int = 0
    near: Node | None = None
    far: Node | None = None
    leaf: int = 0
    blocks: int = 1


def plant(sample: np.ndarray, total: int, metrics: list[tuple[int, int]], leaf_size: int = LEAF) -> Node:
    """A vantage-point tree whose leaves hold about ``leaf_size`` of ``total`` fingerprints.

    ``metrics`` lists masks of bits, each with the most bits in which a pair
    may differ there; the first one that still splits a node is used. Each
    node splits its part of the sample near the median distance from one of
    its members, of some tried the one with the fewest members within reach of
    the boundary. A leaf that no vantage point splits well is dealt out to
    several blocks.
    """
    numbers = iter(range(2 * len(sample) + 1))
    share = total / max(1, len(sample))

    def grow(part: np.ndarray) -> Node:
        if len(part) * share > leaf_size and len(part) >= 8:
            for mask, reach in metrics:
                bits, splits = part & np.uint64(mask), []
                for vantage in bits[:: max(1, len(part) // 16)].tolist():
                    counts = np.bincount(np.bitwise_count(bits ^ np.uint64(vantage)), minlength=65)
                    inside = np.concatenate([np.zeros(reach, np.int64), np.cumsum(counts), np.full(reach, len(part))])
                    middle = inside[reach : reach + 65]
                    edge = inside[2 * reach :] - inside[:65]
                    for radius in np.flatnonzero((4 * middle >= len(part)) & (4 * middle <= 3 * len(part))).tolist():
                        splits.append((int(edge[radius]), vantage, radius))
                if splits and 4 * min(splits)[0] <= 3 * len(part):
                    _, vantage, radius = min(splits)
                    near = np.bitwise_count(bits ^ np.uint64(vantage)) <= radius
                    return Node(vantage, radius, mask, reach, grow(part[near]), grow(part[~near]))
        return Node(leaf=next(numbers), blocks=max(1, round(len(part) * share / (4 * leaf_size))))

    return grow(sample)


def route(
    node: Node, prints: np.ndarray, home: np.ndarray
) -> Iterator[tuple[Node, np.ndarray, np.ndarray]]:
    """Yield each leaf with the fingerprints to compare there and whether they live there.

    By the triangle inequality two fingerprints within reach differ by at
    most the reach in their distance from a vantage point. Of a pair that a
    node separates, the nearer one visits the far side.
    """
    if not len(prints):
        return
    if node.near is None:
        yield node, prints, home
        return
    distance = np.bitwise_count((prints & np.uint64(node.mask)) ^ np.uint64(node.vantage)).astype(np.int64)
    inside = distance <= node.radius
    near = np.where(home, inside, distance - node.reach <= node.radius)
    far = np.where(home & ~inside, True, distance + node.reach > node.radius)
    yield from route(node.near, prints[near], home[near])
    yield from route(node.far, prints[far], (home & ~inside)[far])


def bit_fields(fields: int) -> list[int]:
    """Masks that cut 64 bits into ``fields`` parts of nearly equal size."""
    cuts = [64 * i // fields for i in range(fields + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def linked_stars(homes: np.ndarray, visitors: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups linked within one leaf, each as a star: (centre, member) pairs.

    Every pair with a home in it is compared. Stars keep the result no larger
    than the number of fingerprints, however many pairs lie within reach.
    """
    everyone = np.concatenate([homes, visitors])
    linked = np.zeros(len(everyone), bool)
    for i in range(0, len(everyone), 256):
        near = np.bitwise_count(everyone[i : i + 256, None] ^ homes[None, :]) <= reach
        own = np.arange(i, min(i + 256, len(homes)))
        near[own - i, own] = False
        linked[i : i + 256] |= near.any(1)
        linked[: len(homes)] |= near.any(0)
    left = everyone[linked]
    centres, members = [], []
    while len(left):
        centre, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = (np.bitwise_count(frontier[:256, None] ^ left[None, :]) <= reach).any(0)
            found, left = left[near], left[~near]
            frontier = np.concatenate([frontier[256:], found])
            centres.append(np.full(len(found), centre))
            members.append(found)
    return (np.concatenate(centres), np.concatenate(members)) if centres else (homes[:0], homes[:0])


def fingerprint_links(distinct: DataFrame, reach: int = 4, leaf_size: int = LEAF) -> DataFrame:
    """Edges ``(src, dst)`` that connect exactly the fingerprints linked at ``reach`` bits or fewer.

    Distances between random fingerprints lie close together, so one tree over
    all 64 bits would send most fingerprints to most leaves. Instead each of
    ``reach + 1`` parts of the bits has its tree. A pair within ``reach``
    agrees on one part at least, so the upper nodes, which measure distances
    on that part alone, never separate it. Nodes below compare all bits and
    send fingerprints within reach of a boundary to both sides. Whole
    fingerprints are compared in the leaves.

    ``distinct`` holds one row per fingerprint. The trees are fitted on at most
    ``SAMPLE`` of them; every fingerprint is routed through them and compared.
    """
    total = distinct.count()
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()
    sampled = np.array([r[0] for r in sample], np.int64).view(np.uint64)
    fields = reach + 1
    trees = [plant(sampled, total, [(mask, 0), ((1 << 64) - 1, reach)], leaf_size) for mask in bit_fields(fields)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for field, tree in enumerate(trees):
                for node, here, home in route(tree, prints, np.ones(len(prints), bool)):
                    own = (mix(here) % np.uint64(node.blocks)).astype(np.int64)
                    for block in range(node.blocks):
                        # A leaf's members also visit its later blocks.
                        comes = ~home | (own <= block)
                        n = int(comes.sum())
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(n, node.leaf * fields + field, np.int64)),
                                pa.array(np.full(n, block, np.int64)),
                                pa.array(here[comes].view(np.int64)),
                                pa.array((home & (own == block))[comes]),
                            ],
                            names=["leaf", "block", "fingerprint", "home"],
                        )

    def compare(table: pa.Table) -> pa.Table:
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        src, dst = linked_stars(prints[home], prints[~home], reach)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "leaf long, block long, fingerprint long, home boolean")
    return dealt.groupBy("leaf", "block").applyInArrow(compare, "src long, dst long")


def linked_fingerprints(prints: DataFrame, reach: int = 4) -> DataFrame:
    """``(fingerprint, least, component)``, one row per distinct fingerprint of ``prints``.

    ``least`` is the smallest id with that fingerprint, ``component`` the
    smallest fingerprint reachable over links of at most ``reach`` bits.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    edges = written(fingerprint_links(distinct, reach), "fingerprint-links")
    linked = connected_components(edges)
    return distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, reach: int = 4
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per input row.

    Documents whose fingerprints differ in at most ``reach`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Null ids
    stay null and never name a component that holds another id.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    labels = linked_fingerprints(prints, reach)
    least = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labels.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, reach: int = 4
) -> DataFrame:
    """Exactly one row of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows are told apart by a number of their own, so different texts that
    share an id are judged one by one. A null id counts as the largest; of
    rows with equal ids the first stays.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    prints = written(fingerprints(numbered, "_row", text_col, shingle, [id_col]), "fingerprints")
    components = linked_fingerprints(prints, reach).select("fingerprint", "component")
    rank = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("id").alias("row"))
    # Copies of a text are reduced to their first before groups meet.
    texts = prints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    first = texts.join(components, "fingerprint").groupBy("component").agg(F.min("rank").alias("rank"))
    kept = first.select(F.col("rank.row").alias("_kept"))
    return numbered.join(kept, numbered["_row"] == kept["_kept"], "left_semi").drop("_row")
