"""Answers kept current day by day: highest E10, cheapest diesel, southernmost latitudes.

A value among the n most extreme of a period is among those of every day that
has it. So each day leaves only the rows at its own extremes, and every answer
comes from these few rows, without the earlier files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.functions import is_valid_price
from fuelbeam.operators import extreme_rows, ranked_values
from fuelbeam.plans.cheapest import cheapest_rows
from fuelbeam.plans.sql_parts import VALID_COORDINATES, valid
from fuelbeam.plans.stations import valid_coordinates
from fuelbeam.sinks import MergedTable
from fuelbeam.sources import price_reports, station_snapshots
from fuelbeam.workspace import work_dir

EXTREMES_SCHEMA = "day date, question string, value double, station string, n_rows long"
ANSWERS_SCHEMA = "day date, question string, rank int, value double, n_rows long, n_stations long"
_REPORTED = "reported"  # marks the days that have a price file


def daily_extremes(reports: DataFrame, stations: DataFrame, n: int = 3, ceiling: float = 3.0) -> DataFrame:
    """Per day and question the rows at the day's own ``n`` most extreme values, counted by station."""
    e10 = reports.where(is_valid_price("e10")).select(F.col("file_day").alias("day"), F.col("e10").alias("value"), F.col("station_uuid").alias("station"))
    asked = F.array_compact(F.array(F.lit("highest_e10"), F.when(F.col("value") < ceiling, F.lit("highest_e10_under_ceiling"))))
    values = e10.select("day", "value").distinct().withColumn("question", F.explode(asked))
    highest = e10.join(F.broadcast(ranked_values(values, "value", n, by=["day", "question"]).drop("rank")), ["day", "value"])  # n rows per day
    diesel = cheapest_rows(stations, reports, "diesel", n, by_day=True).select(
        "day", F.lit("cheapest_diesel").alias("question"), F.col("diesel").alias("value"), F.col("station_uuid").alias("station")
    )
    south = extreme_rows(valid_coordinates(stations), "latitude", n, largest=False, by=["day"]).select(
        "day", F.lit("southernmost").alias("question"), F.col("latitude").alias("value"), F.col("uuid").alias("station")
    )
    rows = highest.unionByName(diesel).unionByName(south)
    days = reports.groupBy(F.col("file_day").alias("day")).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("question", F.lit(_REPORTED))
    counted = rows.groupBy("day", "question", "value", "station").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.unionByName(days, allowMissingColumns=True).select("day", "question", "value", "station", "n_rows")


def answers_from_extremes(extremes: DataFrame, n: int = 3, station_days: int = 30) -> DataFrame:
    """The answers of every day with a price file, from the stored extremes of all days."""
    until = (
        F.when(F.col("question") == "cheapest_diesel", F.col("day"))
        .when(F.col("question") == "southernmost", F.date_add("day", station_days - 1))
        .otherwise(F.make_date(F.year("day"), F.lit(12), F.lit(31)))
    )
    days = extremes.where(F.col("question") == _REPORTED).select("day")
    given = extremes.where(F.col("question") != _REPORTED).withColumn("until", until)
    # At most n values per day and question, each good for a year at most.
    values = given.select("question", "value", "day", "until").distinct()
    offered = values.select("question", "value", F.explode(F.sequence("day", "until")).alias("day")).join(days, "day", "left_semi")
    highest, by = F.col("question").startswith("highest"), ["day", "question"]
    answers = ranked_values(offered.where(highest), "value", n, by=by).unionByName(
        ranked_values(offered.where(~highest), "value", n, largest=False, by=by)
    )
    held = given.select("question", "value", F.col("day").alias("since"), "until", "station", "n_rows")
    rows = answers.join(held, ["question", "value"]).where(F.col("day").between(F.col("since"), F.col("until")))
    counted = rows.groupBy("day", "question", F.col("rank").cast("int").alias("rank"), "value")
    return counted.agg(F.sum("n_rows").alias("n_rows"), F.count_distinct("station").alias("n_stations"))


def update_daily_answers(
    reports: DataFrame, stations: DataFrame, path: str, delivered: Iterable[dt.date] | None = None
) -> DataFrame:
    """Merge days into the answers stored under ``path`` and return all answers.

    ``delivered`` names the days whose price or station file is new or came
    again; only their rows are read, and they replace what these days gave
    before. Without it, all days not merged yet are.
    """
    spark = reports.sparkSession
    extremes = MergedTable(spark, f"{path.rstrip('/')}/extremes", EXTREMES_SCHEMA)
    answers = MergedTable(spark, f"{path.rstrip('/')}/answers", ANSWERS_SCHEMA)
    if delivered is None:
        listed = reports.select(F.col("file_day").alias("day")).union(stations.select("day")).distinct().collect()  # calendar-bounded
        todo = extremes.pending(r["day"] for r in listed)
    else:
        todo = sorted(set(delivered))
    if todo:
        fresh = daily_extremes(reports.where(F.col("file_day").isin(todo)), stations.where(F.col("day").isin(todo)))
        extremes.replace(extremes.read().where(~F.col("day").isin(todo)).unionByName(fresh), todo)
    if todo or answers.days != extremes.days:
        answers.replace(answers_from_extremes(extremes.read()), extremes.days)
    return answers.read()


def daily_answers_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """For every day with a price file: the three highest E10 prices of the year so far, with and without
    the ceiling, the day's three cheapest diesel prices, and the three southernmost latitudes of 30 days.

    Answers are stored under ``path`` (a new folder in the shared work folder if not given).
    """
    return update_daily_answers(price_reports(spark, root), station_snapshots(spark, root), path or work_dir(spark, "daily-answers"))


DAILY_ANSWERS_JOB_SQL = f"""
WITH d AS (SELECT DISTINCT file_day AS d FROM price_reports),
e AS (SELECT file_day AS day, e10 AS value, station_uuid AS station, count(*) AS n FROM price_reports WHERE {valid('e10')} GROUP BY ALL),
r AS (SELECT d, 'highest_e10' AS question, -value AS k, value, station, n FROM d JOIN e ON year(day) = year(d) AND day <= d
      UNION ALL
      SELECT d, 'highest_e10_under_ceiling', -value, value, station, n FROM d JOIN e ON year(day) = year(d) AND day <= d WHERE value < 3.0
      UNION ALL
      SELECT file_day, 'cheapest_diesel', diesel, diesel, station_uuid, 1
      FROM price_reports JOIN station_snapshots ON uuid = station_uuid AND day = file_day WHERE {valid('diesel')}
      UNION ALL
      SELECT d, 'southernmost', latitude, latitude, uuid, 1 FROM d JOIN ({VALID_COORDINATES}) ON day BETWEEN d - 29 AND d),
k AS (SELECT *, dense_rank() OVER (PARTITION BY d, question ORDER BY k) AS rank FROM r)
SELECT d AS day, question, CAST(rank AS INTEGER) AS rank, value, CAST(sum(n) AS BIGINT) AS n_rows, count(DISTINCT station) AS n_stations
FROM k WHERE rank <= 3 GROUP BY ALL
"""
