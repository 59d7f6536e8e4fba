"""How much brand, area, hour and month each add to the diesel price."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.functions import area_of_post_code, is_valid_price, local_hour, normalise_brand
from fuelbeam.plans.history import current_stations
from fuelbeam.sources import price_reports, station_snapshots
from fuelbeam.workspace import checkpoint_root

# Factors whose levels the calendar and the post codes bound: at most some 140 together.
BOUNDED = ["area", "hour", "month"]


def additive_effects(sums: DataFrame, free: str, bounded: list[str]) -> DataFrame:
    """Base and effects per factor and level that best explain a value as their sum, each effect shrunk a little.

    ``sums`` holds the number ``n`` and the ``total`` of the values per
    combination of levels, in one row or several. Minimises the squared errors plus the squared effects. The factor ``free``
    may have any number of levels: as every row has just one of them, their
    effects follow from the others. What remains is one equation per level of
    the ``bounded`` factors, summed up by Spark and solved on its driver.
    Returns ``factor, level, n_reports, effect``; nothing for an empty input.
    """
    # Null is a level of its own; a leading mark tells it from the others.
    checkpoint_root(sums.sparkSession)
    marked = sums.select(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in (free, *bounded)], "n", "total")
    cells = marked.groupBy(free, *bounded).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    terms = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in bounded])
    cells = cells.withColumn("terms", terms).select(free, "terms", "n", "total").checkpoint()

    of_free = cells.groupBy(free).agg(F.sum("n").alias("n_free"), F.sum("total").alias("total_free"))
    by_term = cells.select(free, F.explode("terms").alias("term"), "n", "total")
    within = by_term.groupBy(free, "term").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(of_free, free)
    share = F.col("n") / (F.col("n_free") + 1)
    singles = within.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum(share).alias("share"), F.sum(F.col("total") - share * F.col("total_free")).alias("rest")
    ).orderBy("term").collect()
    if not singles:
        return sums.sparkSession.createDataFrame([], "factor string, level string, n_reports long, effect double")
    together = cells.select(F.explode("terms").alias("a"), "terms", "n").select("a", F.explode("terms").alias("b"), "n")
    together = together.groupBy("a", "b").agg(F.sum("n").alias("n"))
    # The levels that one level of ``free`` meets, as a list of at most some 140.
    lists = within.groupBy(free).agg(F.collect_list(F.struct("term", "n")).alias("all"), F.first("n_free").alias("n_free"))
    paired = lists.select(F.explode("all").alias("a"), "all", "n_free").select("a", F.explode("all").alias("b"), "n_free")
    taken = paired.groupBy(F.col("a.term").alias("a"), F.col("b.term").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / (F.col("n_free") + 1)).alias("taken")
    )
    base = of_free.agg(
        F.sum(F.col("n_free") / (F.col("n_free") + 1)), F.sum(F.col("total_free") / (F.col("n_free") + 1)), F.sum("n_free")
    ).first()

    at = {r["term"]: i for i, r in enumerate(singles, start=1)}
    left, right = np.zeros((len(at) + 1, len(at) + 1)), np.zeros(len(at) + 1)
    left[0, 0], right[0], n_rows = base
    for r in singles:
        left[0, at[r["term"]]] = left[at[r["term"]], 0] = r["share"]
        right[at[r["term"]]] = r["rest"]
    for a, b, n, less in taken.join(together, ["a", "b"], "left").select("a", "b", "n", "taken").collect():
        left[at[a], at[b]] = (n or 0) - less + (a == b)
    for factor in bounded:
        # The effects of a factor sum to zero anyway; saying so keeps the equations well apart.
        own = [i for term, i in at.items() if term["factor"] == factor]
        left[np.ix_(own, own)] += n_rows / len(own) ** 2
    solved = np.linalg.solve(left, right)

    effects = [(*term, int(r["n"]), float(solved[at[term]])) for r in singles for term in [r["term"]]]
    known = sums.sparkSession.createDataFrame(effects, "factor string, level string, n_reports long, effect double")
    others = within.join(F.broadcast(known.select(F.struct("factor", "level").alias("term"), "effect")), "term")
    explained = others.groupBy(free).agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))
    rest = F.col("total_free") - F.col("n_free") * F.lit(float(solved[0])) - F.col("explained")
    free_effects = of_free.join(explained, free).select(
        F.lit(free).alias("factor"), F.col(free).alias("level"), F.col("n_free").alias("n_reports"), (rest / (F.col("n_free") + 1)).alias("effect")
    )
    level = F.when(F.col("level") != "", F.expr("substring(level, 2)"))
    whole = sums.sparkSession.createDataFrame([("base", "", n_rows, float(solved[0]))], known.schema)
    return known.unionByName(free_effects).unionByName(whole).withColumn("level", level)


def diesel_price_effects(
    spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 12, 31), ceiling: float = 3.0
) -> DataFrame:
    """What brand, post-code area, German hour and month of a report each add to its diesel price, in euros.

    Reports of listed stations with a valid price below ``ceiling`` count.
    Comparing brands by these effects is fair to those with stations in dear areas.
    """
    stations = current_stations(station_snapshots(spark, root)).select(
        F.col("uuid").alias("station_uuid"), normalise_brand("brand").alias("brand"), area_of_post_code("post_code").alias("area")
    )
    reports = price_reports(spark, root).where(
        F.col("file_day").between(F.lit(first), F.lit(last)) & F.col("date").isNotNull() & is_valid_price("diesel") & (F.col("diesel") < ceiling)
    )
    timed = reports.select(
        "station_uuid", F.lpad(local_hour("date").cast("string"), 2, "0").alias("hour"), F.date_format("file_day", "yyyy-MM").alias("month"), "diesel"
    )
    # One row per station, hour and month meets the station list, however many reports it sent.
    summed = timed.groupBy("station_uuid", "hour", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("diesel").alias("total"))
    return additive_effects(summed.join(stations, "station_uuid"), "brand", BOUNDED)
