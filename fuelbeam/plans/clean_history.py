"""One clean price history from all landed files, with an account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.functions import fuel_prices
from fuelbeam.plans.history import with_listed_station
from fuelbeam.plans.loading import LOAD_PRICE_FILES_SQL, LOAD_STATION_FILES_SQL, QUARANTINE_PRICE_LINES_SQL, QUARANTINE_STATION_LINES_SQL
from fuelbeam.plans.sql_parts import LONG_PRICES, valid
from fuelbeam.sources import price_lines, station_lines
from fuelbeam.sources.landed import judged_price_lines, judged_station_lines
from fuelbeam.workspace import work_dir

DETAILS = ["name", "brand", "post_code", "city"]
_LINE = ["path", "line_no"]


def build_price_history(prices: DataFrame, stations: DataFrame, target: str) -> DataFrame:
    """Build the price history of landed lines under the new folder ``target`` and return it.

    Three tables are written: ``history``, by file day; ``set_aside``, the lines
    that break the layout, with the reason; and ``line_report``, how many lines
    per kind and file day were loaded, repeated an earlier one, or were set
    aside. Each line is parsed once. Headers and blank lines don't count.
    """
    spark = prices.sparkSession
    set_aside, reports, loaded = [], [], {}
    for kind, judged, day in (("prices", judged_price_lines(prices), "file_day"), ("stations", judged_station_lines(stations), "day")):
        judged.write.parquet(f"{target}/parsed/kind={kind}")
        parsed = spark.read.schema(judged.schema).parquet(f"{target}/parsed/kind={kind}")
        faulty = parsed.where(F.col("reason").isNotNull()).select(F.lit(kind).alias("kind"), F.col(day).alias("file_day"), *_LINE, "line", "reason")
        sound = parsed.where(F.col("reason").isNull()).drop("reason", "line", *_LINE)
        distinct = sound.groupBy(*sound.columns).agg(F.count(F.lit(1)).alias("copies"))
        counted = distinct.groupBy(F.col(day).alias("file_day")).agg(F.count(F.lit(1)).alias("n_loaded"), F.sum(F.col("copies") - 1).alias("n_repeated"))
        bad = faulty.groupBy("file_day").agg(F.count(F.lit(1)).alias("n_set_aside"))
        both = counted.unionByName(bad, allowMissingColumns=True).groupBy("file_day")
        reports.append(both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_loaded", "n_repeated", "n_set_aside")]).withColumn("kind", F.lit(kind)))
        set_aside.append(faulty)
        loaded[kind] = distinct.drop("copies")
    set_aside[0].unionByName(set_aside[1]).write.parquet(f"{target}/set_aside")
    reports[0].unionByName(reports[1]).write.parquet(f"{target}/line_report")

    listed = with_listed_station(loaded["prices"], loaded["stations"], DETAILS)
    history = fuel_prices(listed, ["file_day", "date", "station_uuid", "snapshot_day", *DETAILS])
    history = history.select("file_day", "date", "station_uuid", "fuel", "price", "snapshot_day", *DETAILS)
    # Few files per day, while a large day is still written by many tasks.
    history.hint("rebalance", "file_day").write.partitionBy("file_day").parquet(f"{target}/history")
    return spark.read.schema(history.schema).parquet(f"{target}/history").select(*history.columns)


def clean_price_history_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All valid prices of the landed files, one row per report and fuel, with the station as last listed by then.

    Landing a file again changes nothing. ``target`` is a new folder (in the shared work folder if not given).
    """
    return build_price_history(price_lines(spark, root), station_lines(spark, root), target or work_dir(spark, "price-history"))


CLEAN_PRICE_HISTORY_JOB_SQL = f"""
WITH price_reports AS (SELECT DISTINCT * EXCLUDE (path, line_no) FROM ({LOAD_PRICE_FILES_SQL})
                       ANTI JOIN ({QUARANTINE_PRICE_LINES_SQL}) USING (path, line_no)),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, day ORDER BY {', '.join(f'{c} NULLS LAST' for c in DETAILS)}) AS k
                     FROM ({LOAD_STATION_FILES_SQL}) ANTI JOIN ({QUARANTINE_STATION_LINES_SQL}) USING (path, line_no)) WHERE k = 1),
p AS (SELECT file_day, date, station_uuid, fuel, price FROM ({LONG_PRICES}) WHERE {valid('price')})
SELECT p.*, s.day AS snapshot_day, {', '.join(f's.{c}' for c in DETAILS)}
FROM p ASOF LEFT JOIN s ON p.station_uuid = s.uuid AND p.file_day >= s.day
"""
