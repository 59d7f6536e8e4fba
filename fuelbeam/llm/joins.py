"""Joins to facts about keys of which some may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_by_frequency(rows: DataFrame, facts: DataFrame, key: str, frequent: Column) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for every key in ``rows``.

    Facts of ``frequent`` keys are sent to every task, so their rows are never
    shuffled; all others meet their facts in a shuffle, where no key is large.
    The caller chooses ``frequent`` so that a fixed number of keys can satisfy
    it, such as those with at least a thousandth of all rows.
    """
    common = F.broadcast(facts.where(frequent))
    rest = rows.join(F.broadcast(facts.where(frequent).select(key)), key, "left_anti")
    return rows.join(common, key).unionByName(rest.join(facts.where(~frequent), key))
