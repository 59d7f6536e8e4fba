"""Approximate nearest neighbours by inner product, over few stable projections.

Vectors get one more component that makes all of them equally long, which
turns the largest inner product into the smallest Euclidean distance. Random
normal projections keep distances: the squared distance between two projected
vectors, over the true one, follows a chi-square law with as many degrees of
freedom as projections. A kd-tree over the projected vectors deals them to
leaves. A query is first compared with the vectors of its own leaf; then it
visits further leaves, as long as the chi-square test leaves a real chance
that they hold a vector nearer than its k-th best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelbeam.llm.storage import written
from fuelbeam.llm.words import mix

SAMPLE = 32_768


def chi_square_cdf(x: np.ndarray, freedom: int) -> np.ndarray:
    """Distribution function of the chi-square law for an even number of degrees of freedom."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    with np.errstate(over="ignore", invalid="ignore"):
        for j in range(1, freedom // 2):
            term = term * half / j
            total = total + term
        return np.where(half > 700, 1.0, 1 - np.exp(-np.minimum(half, 700)) * total)


@dataclass
class Tree:
    """A kd-tree in arrays: inner nodes split at ``value`` in ``axis``; leaves have boxes."""

    axis: list[int]
    value: list[float]
    children: list[tuple[int, int]]  # inner node, or -1 - leaf
    low: np.ndarray
    high: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), np.int64)

        def walk(node: int, rows: np.ndarray) -> None:
            if node < 0:
                out[rows] = -1 - node
                return
            below = points[rows, self.axis[node]] < self.value[node]
            walk(self.children[node][0], rows[below])
            walk(self.children[node][1], rows[~below])

        walk(0 if self.axis else -1, np.arange(len(points)))
        return out

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point from each leaf's box."""
        gaps = [np.maximum(np.maximum(low - points, points - high), 0) for low, high in zip(self.low, self.high)]
        return np.stack([(g * g).sum(1) for g in gaps], 1)


def plant(sample: np.ndarray, leaves: int) -> Tree:
    """Split the sample at medians of its widest axis into about ``leaves`` parts."""
    axis, value, children, boxes = [], [], [], []
    smallest = max(2, len(sample) // max(1, leaves))

    def grow(part: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
        if len(part) >= 2 * smallest:
            for wide in np.argsort(-part.std(0)).tolist():
                middle = float(np.median(part[:, wide]))
                below = part[:, wide] < middle
                if 0 < below.sum() < len(part):
                    node = len(axis)
                    axis.append(wide)
                    value.append(middle)
                    children.append((0, 0))
                    left_high, right_low = high.copy(), low.copy()
                    left_high[wide] = right_low[wide] = middle
                    children[node] = (grow(part[below], low, left_high), grow(part[~below], right_low, high))
                    return node
        boxes.append((low, high))
        return -len(boxes)

    width = sample.shape[1]
    grow(sample, np.full(width, -np.inf), np.full(width, np.inf))
    return Tree(axis, value, children, np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes]))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _top(scores: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``k`` best vectors for one query."""
    scores = np.where(ids == own, -np.inf, scores)
    if len(scores) > k:
        # Matrix products round by position, so all near the k-th are summed again alike.
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= limit - 1e-9 * (1 + abs(limit)) if limit > -np.inf else scores > -np.inf)
    else:
        near = np.flatnonzero(scores > -np.inf)
    exact = (vectors[near] * query).sum(1)
    best = np.lexsort((ids[near], -exact))[:k]
    return ids[near][best], exact[best]


def usable(vector: Column) -> Column:
    """A vector that is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 8,
    certainty: float = 0.95,
    leaf_size: int = 4_096,
    seed: int = 7,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: vectors with the largest inner product for each query.

    ``queries`` selects the rows to search for; every other row is a
    candidate. Equal scores are ranked by id. ``certainty`` is the chance,
    under the chi-square law, that a nearer vector would lie in a visited
    leaf. ``projections`` must be even. The tree is fitted on at most
    ``SAMPLE`` vectors; all are indexed.

    Rows with a null id, and vectors that are null, zero or not finite, take
    no part. Vectors of different lengths have no inner product, so each
    length is searched apart. Rows that share an id are candidates each, but
    never for a query of that id; of queries with one id and length one is
    searched.
    """
    clean = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # One row per length, so one for the vectors of one model.
    lengths = clean.groupBy(F.size("vector").alias("size")).agg(
        F.sqrt(F.max(squared)).alias("longest"), F.count(F.lit(1)).alias("count"), F.count_if("asks").alias("asking")
    ).where("asking > 0").orderBy("size").collect()
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for row in lengths:
        alike = clean.where(F.size("vector") == row["size"])
        found = found.unionByName(_search(alike, *row, k, projections, certainty, leaf_size, seed))
    return found


def _search(
    clean: DataFrame,
    size: int,
    longest: float,
    count: int,
    asking: int,
    k: int,
    projections: int,
    certainty: float,
    leaf_size: int,
    seed: int,
) -> DataFrame:
    """``nearest_neighbours`` among ``count`` vectors of one ``size``, ``asking`` of which are queries."""
    directions = np.random.default_rng(seed).standard_normal((size + 1, projections))

    def project(matrix: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(matrix)) if query else np.sqrt(np.maximum(longest**2 - (matrix**2).sum(1), 0))
        return matrix @ directions[:-1] + rest[:, None] * directions[-1]

    def project_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = project(_matrix(batch.column(0), size), False)
            yield pa.RecordBatch.from_arrays([pa.array(list(points), pa.list_(pa.float64()))], names=["point"])

    sample = clean.orderBy(F.xxhash64("id", "vector")).select("vector").limit(SAMPLE)
    points = sample.mapInArrow(project_all, "point array<double>").collect()
    tree = plant(np.array([r[0] for r in points]), math.ceil(count / leaf_size))

    def find_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.leaf_of(project(_matrix(batch.column(0), size), False)))], names=["leaf"])

    # One row per leaf. Full leaves (many equal vectors) are dealt out to blocks, many queries to parts.
    found_leaves = clean.select("vector").mapInArrow(find_leaf, "leaf long")
    sizes = {r["leaf"]: r["count"] for r in found_leaves.groupBy("leaf").count().collect()}
    blocks = np.array([max(1, math.ceil(sizes.get(i, 0) / (2 * leaf_size))) for i in range(len(tree.low))])
    parts = math.ceil(asking / 20_000)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            leaf = tree.leaf_of(project(_matrix(batch.column("vector"), size), False))
            block = mix(ids.astype(np.uint64)) % blocks[leaf].astype(np.uint64)
            for part in range(parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), pa.array(block.astype(np.int64)), pa.array(np.full(len(ids), part)), *batch.columns],
                    names=["leaf", "block", "part", "id", "vector"],
                )

    visit_schema = "leaf long, block long, part long, id long, vector array<double>"
    data = clean.select("id", "vector").mapInArrow(place, visit_schema)
    asked = clean.where("asks").dropDuplicates(["id"]).select("id", "vector")

    def visits(batch: pa.RecordBatch, query: np.ndarray, leaf: np.ndarray) -> pa.RecordBatch:
        times = blocks[leaf]
        row = np.repeat(np.arange(len(leaf)), times)
        block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        source = pa.array(query[row])
        ids = batch.column("id").take(source)
        return pa.RecordBatch.from_arrays(
            [pa.array(leaf[row]), pa.array(block), pa.array(ids.to_numpy() % parts), ids, batch.column("vector").take(source)],
            names=["leaf", "block", "part", "id", "vector"],
        )

    def go_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = tree.distances(project(_matrix(batch.column("vector"), size), True)).argmin(1)
            yield visits(batch, np.arange(len(near)), near)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                matrix = _matrix(part.column("vector"), size)
                gaps = tree.distances(project(matrix, True))
                score = part.column("kth").fill_null(-np.inf).to_numpy(zero_copy_only=False)
                distance = np.maximum(longest**2 + (matrix**2).sum(1) - 2 * score, 1e-12)
                go = chi_square_cdf(gaps / distance[:, None], projections) < certainty
                go[np.arange(len(go)), gaps.argmin(1)] = False
                yield visits(part, *np.nonzero(go))

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if mine.num_rows and theirs.num_rows:
            candidates, ids = _matrix(mine.column("vector"), size), mine.column("id").to_numpy()
            wanted, askers = _matrix(theirs.column("vector"), size), theirs.column("id").to_numpy()
            for at in range(0, len(wanted), 256):
                scores = wanted[at : at + 256] @ candidates.T
                for i, row in enumerate(scores, at):
                    best, exact = _top(row, candidates, ids, wanted[i], askers[i], k)
                    found.append((np.full(len(best), askers[i]), best, exact))
        columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def search(trips: DataFrame) -> DataFrame:
        keys = ("leaf", "block", "part")
        return data.groupBy(*keys).cogroup(trips.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = written(search(asked.mapInArrow(go_home, visit_schema)), "home-neighbours")
    kth = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    informed = asked.join(kth, asked["id"] == kth["query_id"], "left").select("id", "vector", "kth")
    others = search(informed.mapInArrow(go_on, visit_schema))
    ranked = first.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
