"""Mixes the sources of a corpus to target weights, to the word where lengths allow it.

How many words of a source the mix takes is a subset-sum problem over its
documents. Documents of one length are alike for it, so it is solved on a table
of lengths and their numbers: most of the budget is spread over all lengths in
proportion, and a knapsack over what remains decides how many more documents
of each length hit the target best. Which ones these are is drawn by a seeded
hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelbeam.llm.storage import written

# Words of each source's budget that the knapsack fits; more cost time and memory, not accuracy.
FITTED_WORDS = 1 << 16
_PART_ROWS = 200_000


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int, seed: int = 0, fitted: int = FITTED_WORDS) -> list[int]:
    """How many documents of each size to take so that their sizes add up to ``budget``, or as near as possible.

    ``counts[i]`` documents have ``sizes[i]``. All but ``fitted`` units of the
    budget are spread over the sizes in proportion, the largest first, so that
    smaller ones make up for what a large one misses. The rest is a bounded
    knapsack: bit ``s`` of a number says whether sum ``s`` can be reached.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    spread = max(0, budget - fitted)
    taken, seen, used = [0] * len(sizes), 0, 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[i] > 0:
            seen += sizes[i] * counts[i]
            taken[i] = min(counts[i], (spread * seen // total - used) // sizes[i])
            used += taken[i] * sizes[i]

    rest = budget - used
    reachable, steps = 1, []
    for i in np.random.default_rng(seed).permutation(len(sizes)).tolist():
        left, copies = counts[i] - taken[i], 1
        # A sum beyond twice the rest is farther off than taking nothing.
        left = min(left, 2 * rest // sizes[i]) if sizes[i] > 0 else 0
        while left > 0 and not reachable >> rest & 1:
            copies = min(copies, left)
            steps.append((i, copies, reachable))
            reachable |= (reachable << copies * sizes[i]) & ((2 << 2 * rest) - 1)
            left, copies = left - copies, 2 * copies
    below = (reachable & ((2 << rest) - 1)).bit_length() - 1
    above = reachable >> rest
    above = rest + (above & -above).bit_length() - 1 if above else 2 * rest + 1
    reached = below if rest - below <= above - rest else above
    for i, copies, before in reversed(steps):
        if not before >> reached & 1:
            taken[i] += copies
            reached -= copies * sizes[i]
    return taken


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source: its part of ``share`` times the sum of ``source_size``.

    Sources in code point order, null last, have the ``weights`` in turn. No
    target exceeds ``most`` times the source; what it would is shared among
    the others by weight. So all targets are the same multiple of the weights
    or at their limit. In the order in which sources reach their limits, the
    multiple that the sources from each one on would get is greatest where
    the limits stop, which gives it without trying.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, map(float, weights)))
    weighted = sources.select("*", F.get(turn, (F.row_number().over(order) - 1) % len(weights)).alias("_w"), (most * F.col("source_size")).alias("_limit"))
    onward = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    open_budget = budget - F.sum("_limit").over(everything) + F.sum("_limit").over(onward)
    level = weighted.withColumn("_level", open_budget / F.sum("_w").over(onward))
    target = F.least(F.col("_limit"), F.col("_w") * F.max("_level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float = 1.0,
    most: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes every document: ``(id_col, source, size, source_size, target, times)``.

    The targets of the sources are those of ``source_targets``. A source whose
    target exceeds its size is taken whole as often as it fits, and the rest
    is made up of single documents, so no document is taken more than ``most``
    times. Documents of one source and size are drawn by a hash of seed, id
    and text: the same input gives the same mix.

    Null sources are one source, null sizes count as 0 and documents of size
    0 are taken as often as their whole source. Rows that agree in id, source
    and text are drawn apart. An empty table gives an empty result.
    """
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
        ),
        "document-sizes",
    )
    # Parts keep a length that most documents share from filling one task.
    parts = -(-rows.count() // _PART_ROWS) or 1
    rows = rows.withColumn("part", F.pmod("draw", F.lit(parts)))
    counts = written(rows.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "_source")

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("size")
        whole, target = int(table["source_size"].iloc[0]), round(table["target"].iloc[0])
        times = target // whole if whole else 0
        table["times"] = times
        table["extra"] = fit_budget(table["size"].tolist(), table["n"].tolist(), target - times * whole, seed)
        return table[["source", "size", "source_size", "target", "times", "extra"]]

    shares = lengths.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = shares.groupBy("source").applyInPandas(fit, "source string, size long, source_size long, target double, times long, extra long")
    plan = plan.withColumnsRenamed({"source": "_source", "size": "_size"})
    # The extra documents of a length come from its first parts.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("extra") - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    drawn = counts.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"), "source_size", "target", "times", left.alias("left")
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part"))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "id"))
    return rows.withColumn("place", place).join(drawn, same).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("times") + (F.col("place") <= F.col("left")).cast("long")).alias("times")
    )
