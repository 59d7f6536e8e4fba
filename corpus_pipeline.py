"""Prepares a corpus for training: filter, drop near copies, cut repeats, pack.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written and read again before the next one, so that a lost executor never
repeats earlier stages. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.llm.quality import measure_quality
from fuelbeam.llm.queries import pack_texts
from fuelbeam.llm.repeats import remove_repeats
from fuelbeam.llm.simhash import drop_near_duplicates
from fuelbeam.llm.storage import read_table, written


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return measure_quality(docs).where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that already occur earlier; ``n_chars`` follows the text."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        docs.columns
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; returns the packing."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
