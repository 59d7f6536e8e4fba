"""Exact order statistics per group from value counts.

Values are first counted per ``(group, value)`` (a combinable aggregate), so
the window that accumulates ranks sees one row per distinct value, not one
per report. Ranks are compared in integer arithmetic, so nearest-rank
percentiles carry no rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cumulative(df: DataFrame, by: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(n.alias("_c"))
    upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    return counts.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(whole))


def nearest_rank_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percents: Sequence[int],
    names: Sequence[str] | None = None,
    count_name: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Per group: the count and, per percent X, the smallest v with at least X% of values <= v.

    With ``weight`` each input row stands for that many values (pre-aggregated input).
    """
    by = list(by)
    names = list(names or [f"p{p}" for p in percents])
    cum = _cumulative(df, by, value, weight)
    aggs = [F.max("_n").alias(count_name)]
    for p, name in zip(percents, names):
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name))
    return cum.groupBy(*by).agg(*aggs)


def exact_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group: the middle value, or the mean of the two middle values for an even count."""
    by = list(by)
    cum = _cumulative(df, by, value)
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    lo = F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
    hi = F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))
    return cum.groupBy(*by).agg(((lo + hi) / 2).alias(name))
