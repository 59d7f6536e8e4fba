"""Connected components of an edge list by minimum-label propagation with pointer jumping.

Each round every node takes the smallest label among its neighbours and
then the label of its label; the jump halves chains, so a path of n nodes
needs about log2(n) rounds instead of n. Labels are checkpointed every round
so lineage stays flat and a lost executor recomputes one round only. Only
the number of changed labels reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelbeam.workspace import checkpoint_root


def label_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> tuple[DataFrame, int]:
    """``((node, label), rounds)``: label is the smallest node id of the node's component."""
    checkpoint_root(edges.sparkSession)
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("offer"))
        stepped = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        jumped = stepped.join(parents, "label", "left").select(
            "node", "_old", F.least("label", F.coalesce("_grand", "label")).alias("label")
        ).checkpoint()
        if jumped.where(F.col("label") != F.col("_old")).isEmpty():
            return jumped.select("node", "label"), rounds
        labels = jumped.select("node", "label")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: component is the smallest node id of the node's component.

    Only nodes that occur in ``edges`` are returned.
    """
    labels, _ = label_components(edges, src, dst)
    return labels.select("node", F.col("label").alias("component"))
