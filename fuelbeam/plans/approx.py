"""Approximate and iterative statistics over price reports.

Distinct stations per month are not re-counted from the reports: each day
keeps a HyperLogLog sketch, and a month is the union of its days' sketches,
so the month roll-up reads only the daily sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import fuel_prices
from fuelbeam.plans.highest_e10 import year_filter
from fuelbeam.sources import price_reports

# HyperLogLog size: 2^14 registers, about 0.8 % standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_daily_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of valid prices per file day and fuel."""
    long = fuel_prices(price_reports(spark, root), ["file_day"])
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        long.groupBy("file_day", "fuel")
        .agg(F.count(F.lit(1)).alias("n_reports"), q.alias("_q"))
        .select("file_day", "fuel", "n_reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting stations per file day and per month, from daily sketches."""
    daily = (
        price_reports(spark, root)
        .where(F.col("station_uuid").isNotNull())
        .groupBy("file_day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("station_uuid", HLL_LG_K).alias("_sketch"))
    )
    days = daily.select(
        F.lit("day").alias("grain"),
        F.date_format("file_day", "yyyy-MM-dd").alias("period"),
        "n_rows",
        F.hll_sketch_estimate("_sketch").alias("n_stations"),
    )
    months = (
        daily.groupBy(F.date_format("file_day", "yyyy-MM").alias("period"))
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("_sketch").alias("_sketch"))
        .select(F.lit("month").alias("grain"), "period", F.col("n_rows").cast("long"), F.hll_sketch_estimate("_sketch").alias("n_stations"))
    )
    return days.unionByName(months)


def approx_heavy_reporters(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Stations sending at least ``min_share`` of all reports.

    Counts are combined map-side per station before the shuffle, which makes
    them exact at the cost of one row per station in the shuffle.
    """
    counts = (
        price_reports(spark, root)
        .where(F.col("station_uuid").isNotNull())
        .groupBy("station_uuid")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    total = counts.agg(F.sum("n_reports")).first()[0] or 0
    return counts.where(F.col("n_reports") >= F.lit(min_share * total)).select(
        "station_uuid", "n_reports", (F.col("n_reports") / F.lit(total)).alias("share")
    )


def iterative_outlier_trim(spark: SparkSession, root: str, sigmas: float = 3.0, year: int = 2023) -> DataFrame:
    """Per fuel and month, repeated ``sigmas``-sigma clipping until a round removes nothing.

    Works on distinct (value, count) pairs per group, which are far fewer
    than reports. Every round is one small job; the kept table is
    checkpointed so lineage does not grow with the rounds.
    """
    from fuelbeam.workspace import checkpoint_root

    checkpoint_root(spark)
    prices = price_reports(spark, root).where(year_filter("file_day", year))
    long = fuel_prices(prices, ["file_day"]).withColumn("month", F.date_format("file_day", "yyyy-MM"))
    group = ["month", "fuel"]
    kept = long.groupBy(*group, "price").agg(F.count(F.lit(1)).alias("c")).withColumn("rounds", F.lit(0)).checkpoint()
    initial = kept.groupBy(*group).agg(F.sum("c").alias("n_initial"))
    while True:
        stats = _stats(kept, group, sigmas)
        marked = kept.join(stats, group).withColumn(
            "_out", F.abs(F.col("price") - F.col("_m")) > F.col("_k")
        )
        removed_here = F.max(F.col("_out").cast("int")).over(Window.partitionBy(*group))
        marked = marked.withColumn("_removed", removed_here).checkpoint()
        if marked.where(F.col("_out")).isEmpty():
            break
        kept = marked.where(~F.col("_out")).select(*group, "price", "c", (F.col("rounds") + F.col("_removed")).alias("rounds")).checkpoint()
    final = marked.groupBy(*group).agg(
        F.sum("c").alias("n_kept"),
        F.max("rounds").cast("int").alias("rounds"),
        F.first("_m").alias("mean_kept"),
        F.first(F.col("_m") - F.col("_k")).alias("lower_bound"),
        F.first(F.col("_m") + F.col("_k")).alias("upper_bound"),
    )
    return final.join(initial, group).select(
        "month", "fuel", "n_initial", "n_kept", "rounds", "mean_kept", "lower_bound", "upper_bound"
    )


def _stats(kept: DataFrame, group: list[str], sigmas: float) -> DataFrame:
    """Mean and ``sigmas`` times the population deviation per group, in two passes for accuracy."""
    mean = kept.groupBy(*group).agg((F.sum(F.col("c") * F.col("price")) / F.sum("c")).alias("_m"), F.sum("c").alias("_n"))
    spread = kept.join(mean, group).groupBy(*group, "_m", "_n").agg(
        F.sum(F.col("c") * F.pow(F.col("price") - F.col("_m"), 2)).alias("_ss")
    )
    return spread.select(*group, "_m", (F.lit(sigmas) * F.sqrt(F.col("_ss") / F.col("_n"))).alias("_k"))
