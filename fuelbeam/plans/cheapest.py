"""Cheapest prices of a day, joined with the day's station list.

Reports of stations missing from the day's list take no slot, so the join
comes before the ranking. To keep the join small, the ranking first runs on
distinct (station, price) pairs; only the reports at the chosen prices are
then joined with the station details.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.functions import area_of_post_code, berlin_day_start_seconds, haversine_km, is_valid_price, trim_space
from fuelbeam.operators import nearest_rank_percentiles, ranked_values
from fuelbeam.plans.history import berlin_midnight_after
from fuelbeam.plans.sql_parts import VALID_COORDINATES, five_digits, trimmed, valid
from fuelbeam.plans.stations import valid_coordinates
from fuelbeam.sources import price_reports, station_snapshots

log = logging.getLogger(__name__)

STATION_DETAILS = ["uuid", "name", "brand", "post_code", "city"]


def day_inputs(spark: SparkSession, root: str, day: dt.date, require: bool = True) -> tuple[DataFrame, DataFrame]:
    """The day's station list and price reports; fails when either is missing."""
    stations = station_snapshots(spark, root).where(F.col("day") == F.lit(day))
    prices = price_reports(spark, root).where(F.col("file_day") == F.lit(day))
    if require:
        if stations.isEmpty():
            raise FileNotFoundError(f"no station file for {day}")
        if prices.isEmpty():
            raise FileNotFoundError(f"no price file for {day}")
    return stations, prices


def cheapest_rows(
    stations: DataFrame, prices: DataFrame, fuel: str = "diesel", n: int = 3, by_day: bool = False
) -> DataFrame:
    """Joined (station, report) rows at the n lowest distinct valid prices of ``fuel``.

    With ``by_day`` the ranking is per day (``day`` = ``file_day``) and the
    dense rank is returned as ``rank``.
    """
    day = ["day"] if by_day else []
    listed = stations.where(F.col("uuid").isNotNull()).select(*day, "uuid").distinct()
    valid_prices = prices.where(is_valid_price(fuel))
    if by_day:
        listed_days = F.broadcast(stations.select("day").distinct())
        valid_prices = valid_prices.withColumnRenamed("file_day", "day").join(listed_days, "day", "left_semi")
    pairs = valid_prices.select(*day, F.col("station_uuid").alias("uuid"), fuel).distinct()
    # The station lists of all days grow with the history: they are joined by shuffles, never sent to every task.
    candidates = pairs.join(listed.hint("shuffle_hash"), [*day, "uuid"], "left_semi")
    chosen = F.broadcast(ranked_values(candidates, fuel, n, largest=False, by=day))  # n rows per day
    hits = valid_prices.join(chosen, [*day, fuel])
    # Station columns get a prefix: the station list is also an input of `chosen`.
    details = stations.select(*[F.col(c).alias(f"_s_{c}") for c in [*day, *STATION_DETAILS]])
    cond = F.col("station_uuid") == F.col("_s_uuid")
    if by_day:
        cond = cond & (F.col("day") == F.col("_s_day"))
    cols = [F.col(f"_s_{c}").alias(c) for c in STATION_DETAILS] + [F.col("date"), F.col("station_uuid"), F.col(fuel)]
    if by_day:
        cols = [F.col("day"), F.col("rank").cast("int").alias("rank")] + cols
    return hits.join(details.hint("merge"), cond).select(*cols)


def result_profile(df: DataFrame) -> DataFrame:
    """Row count and non-null count per column of a result, computed in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
                F.lit(i + 1).alias("position"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows), F.col("_rows").alias("n_rows")).select(
        "column_name", "data_type", "non_null", "n_rows", "position"
    )


def run_cheapest_diesel_job(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 1, 16), days_back: int = 1, n: int = 3
) -> tuple[DataFrame, DataFrame]:
    """The day's cheapest-diesel reports with station details, and their column profile."""
    day = as_of - dt.timedelta(days=days_back)
    stations, prices = day_inputs(spark, root, day)
    result = cheapest_rows(stations, prices, "diesel", n)
    return result, result_profile(result)


def cheapest_diesel_job(spark: SparkSession, root: str) -> DataFrame:
    """All reports of 2024-01-15 at the three lowest distinct valid diesel prices, with station details."""
    result, profile = run_cheapest_diesel_job(spark, root)
    for r in profile.collect():  # one row per output column
        log.info("%s %s: %d of %d non-null", r["column_name"], r["data_type"], r["non_null"], r["n_rows"])
    return result


def daily_cheapest_diesel(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The cheapest-diesel answer for every snapshot day that also has reports."""
    stations = station_snapshots(spark, root)
    prices = price_reports(spark, root)
    return cheapest_rows(stations, prices, "diesel", n, by_day=True)


def cheapest_price_support(
    spark: SparkSession, root: str, day: dt.date = dt.date(2024, 1, 15), stale_after: dt.timedelta = dt.timedelta(hours=12)
) -> DataFrame:
    """Whether each station of the cheapest-diesel answer rests on thin (< 3) or stale reporting."""
    stations, prices = day_inputs(spark, root, day)
    answer = cheapest_rows(stations, prices, "diesel", 3).select("station_uuid").distinct()
    stale_before = F.lit(berlin_midnight_after(day) - stale_after).cast("timestamp")
    support = (
        prices.where(is_valid_price("diesel"))
        .join(answer, "station_uuid", "left_semi")
        .groupBy("station_uuid")
        .agg(F.min("diesel").alias("min_diesel"), F.count(F.lit(1)).alias("n_reports"), F.max("date").alias("last_report"))
    )
    return support.select(
        "station_uuid",
        "min_diesel",
        "n_reports",
        "last_report",
        (F.col("n_reports") < 3).alias("thin"),
        F.coalesce(F.col("last_report") < stale_before, F.lit(True)).alias("stale"),
    )


def cheapest_price_support_daily(
    spark: SparkSession, root: str, stale_after: dt.timedelta = dt.timedelta(hours=12), n: int = 3
) -> DataFrame:
    """For every snapshot day: thin or stale reporting behind each station of that day's cheapest-diesel answer.

    The answer's (day, station) pairs are few, so the reports are first
    narrowed to them by a semi-join and only then aggregated.
    """
    stations = station_snapshots(spark, root)
    prices = price_reports(spark, root)
    answer = cheapest_rows(stations, prices, "diesel", n, by_day=True).select("day", "station_uuid").distinct()
    valid = prices.where(is_valid_price("diesel")).withColumnRenamed("file_day", "day")
    support = (
        valid.join(answer, ["day", "station_uuid"], "left_semi")
        .groupBy("day", "station_uuid")
        .agg(F.min("diesel").alias("min_diesel"), F.count(F.lit(1)).alias("n_reports"), F.max("date").alias("last_report"))
    )
    stale_before = berlin_day_start_seconds(F.date_add("day", 1)) - int(stale_after.total_seconds())
    return support.select(
        "day",
        "station_uuid",
        "min_diesel",
        "n_reports",
        "last_report",
        (F.col("n_reports") < 3).alias("thin"),
        F.coalesce(F.unix_timestamp("last_report") < stale_before, F.lit(True)).alias("stale"),
    )


def cheapest_within_radius(
    spark: SparkSession,
    root: str,
    day: dt.date = dt.date(2024, 1, 15),
    point: tuple[float, float] = (50.0, 8.5),
    radius_km: float = 150.0,
    n: int = 3,
) -> DataFrame:
    """Cheapest diesel reports of a day among stations within ``radius_km`` of ``point``."""
    stations, prices = day_inputs(spark, root, day, require=False)
    lat, lon = point
    near = (
        valid_coordinates(stations)
        .withColumn("distance_km", haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude")))
        .where(F.col("distance_km") <= radius_km)
        .select("uuid", "name", "city", "distance_km")
    )
    valid_prices = prices.where(is_valid_price("diesel"))
    pairs = valid_prices.select(F.col("station_uuid").alias("uuid"), "diesel").distinct()
    chosen = F.broadcast(ranked_values(pairs.join(near.select("uuid").distinct(), "uuid", "left_semi"), "diesel", n, largest=False))
    hits = valid_prices.join(chosen, "diesel")
    return hits.join(near, hits["station_uuid"] == near["uuid"]).select(
        hits["rank"].cast("int").alias("rank"), "uuid", "name", "city", "distance_km", "date", "diesel"
    )


def city_cheapest_e10(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Per city on one day, the stations whose reports hold the city's lowest valid E10 price."""
    stations, prices = day_inputs(spark, root, day, require=False)
    per_price = (
        prices.where(is_valid_price("e10") & F.col("station_uuid").isNotNull())
        .groupBy(F.col("station_uuid").alias("uuid"), F.col("e10").alias("e10_price"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    listed = stations.where(F.col("city").isNotNull()).select("uuid", trim_space("city").alias("city"), "name")
    joined = per_price.join(listed, "uuid")
    lowest = joined.groupBy("city").agg(F.min("e10_price").alias("e10_price"))
    return (
        joined.join(lowest, ["city", "e10_price"])
        .groupBy("city", "uuid")
        .agg(F.min("name").alias("name"), F.first("e10_price").alias("e10_price"), F.sum("_n").alias("n_reports"))
    )


def post_code_area_percentiles(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Nearest-rank diesel percentiles (10, 50, 90) per two-digit post-code area on one day."""
    stations, prices = day_inputs(spark, root, day, require=False)
    per_price = (
        prices.where(is_valid_price("diesel") & F.col("station_uuid").isNotNull())
        .groupBy(F.col("station_uuid").alias("uuid"), "diesel")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    areas = stations.select("uuid", area_of_post_code("post_code").alias("area")).where(F.col("area").isNotNull())
    joined = per_price.join(areas, "uuid")
    return nearest_rank_percentiles(joined, ["area"], "diesel", [10, 50, 90], count_name="n_reports", weight="_n").select(
        "area", "n_reports", "p10", "p50", "p90"
    )


_DAY_JOIN = """
  SELECT s.uuid, s.name, s.brand, s.post_code, s.city, s.latitude AS s_lat, s.longitude AS s_lon,
         p.date, p.station_uuid, p.diesel, p.e10, p.file_day
  FROM price_reports p JOIN station_snapshots s ON p.station_uuid = s.uuid AND s.day = p.file_day
  WHERE p.file_day = DATE '2024-01-15'
"""

CHEAPEST_DIESEL_JOB_SQL = f"""
WITH j AS ({_DAY_JOIN}), v AS (SELECT * FROM j WHERE {valid('diesel')}),
r AS (SELECT *, dense_rank() OVER (ORDER BY diesel) AS rk FROM v)
SELECT uuid, name, brand, post_code, city, date, station_uuid, diesel FROM r WHERE rk <= 3
"""

DAILY_CHEAPEST_DIESEL_SQL = f"""
WITH j AS (
  SELECT s.day, s.uuid, s.name, s.brand, s.post_code, s.city, p.date, p.station_uuid, p.diesel
  FROM price_reports p JOIN station_snapshots s ON p.station_uuid = s.uuid AND s.day = p.file_day
  WHERE {valid('p.diesel')}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY diesel) AS rk FROM j)
SELECT day, CAST(rk AS INTEGER) AS rank, uuid, name, brand, post_code, city, date, station_uuid, diesel FROM r WHERE rk <= 3
"""

CHEAPEST_PRICE_SUPPORT_SQL = f"""
WITH a AS (SELECT DISTINCT station_uuid FROM ({CHEAPEST_DIESEL_JOB_SQL}))
SELECT p.station_uuid, min(p.diesel) AS min_diesel, count(*) AS n_reports, max(p.date) AS last_report,
       count(*) < 3 AS thin, coalesce(max(p.date) < TIMESTAMPTZ '2024-01-15 11:00:00+00', true) AS stale
FROM price_reports p JOIN a USING (station_uuid)
WHERE p.file_day = DATE '2024-01-15' AND {valid('p.diesel')}
GROUP BY 1
"""

CHEAPEST_WITHIN_RADIUS_SQL = f"""
WITH s AS (
  SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(
            pow(sin((radians(latitude) - radians(50.0)) / 2), 2)
            + cos(radians(50.0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(8.5)) / 2), 2)))) AS distance_km
  FROM ({VALID_COORDINATES}) WHERE day = DATE '2024-01-15'),
j AS (SELECT s.uuid, s.name, s.city, s.distance_km, p.date, p.diesel
      FROM price_reports p JOIN s ON p.station_uuid = s.uuid
      WHERE p.file_day = DATE '2024-01-15' AND s.distance_km <= 150.0 AND {valid('p.diesel')}),
r AS (SELECT *, dense_rank() OVER (ORDER BY diesel) AS rk FROM j)
SELECT CAST(rk AS INTEGER) AS rank, uuid, name, city, distance_km, date, diesel FROM r WHERE rk <= 3
"""

CITY_CHEAPEST_E10_SQL = f"""
WITH j AS (SELECT {trimmed('s.city')} AS city, s.uuid, s.name, p.e10
           FROM price_reports p JOIN station_snapshots s ON p.station_uuid = s.uuid AND s.day = p.file_day
           WHERE p.file_day = DATE '2024-01-15' AND {valid('p.e10')} AND s.city IS NOT NULL),
m AS (SELECT city, min(e10) AS e10 FROM j GROUP BY city)
SELECT city, uuid, min(name) AS name, min(e10) AS e10_price, count(*) AS n_reports
FROM j JOIN m USING (city, e10) GROUP BY city, uuid
"""

POST_CODE_AREA_PERCENTILES_SQL = f"""
WITH j AS (SELECT substr({trimmed('s.post_code')}, 1, 2) AS area, p.diesel
           FROM price_reports p JOIN station_snapshots s ON p.station_uuid = s.uuid AND s.day = p.file_day
           WHERE p.file_day = DATE '2024-01-15' AND {valid('p.diesel')} AND {five_digits('s.post_code')}),
c AS (SELECT area, diesel, count(*) AS c FROM j GROUP BY 1, 2),
w AS (SELECT *, sum(c) OVER (PARTITION BY area ORDER BY diesel ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(c) OVER (PARTITION BY area) AS n FROM c)
SELECT area, CAST(max(n) AS BIGINT) AS n_reports,
       min(diesel) FILTER (WHERE cum * 100 >= n * 10) AS p10,
       min(diesel) FILTER (WHERE cum * 100 >= n * 50) AS p50,
       min(diesel) FILTER (WHERE cum * 100 >= n * 90) AS p90
FROM w GROUP BY area
"""

CHEAPEST_PRICE_SUPPORT_DAILY_SQL = f"""
WITH a AS (SELECT DISTINCT day, station_uuid FROM ({DAILY_CHEAPEST_DIESEL_SQL}))
SELECT a.day, p.station_uuid, min(p.diesel) AS min_diesel, count(*) AS n_reports, max(p.date) AS last_report,
       count(*) < 3 AS thin,
       coalesce(epoch(max(p.date)) < epoch(timezone('Europe/Berlin', CAST(a.day + 1 AS TIMESTAMP))) - 43200, true) AS stale
FROM price_reports p JOIN a ON p.station_uuid = a.station_uuid AND p.file_day = a.day
WHERE {valid('p.diesel')}
GROUP BY a.day, p.station_uuid
"""
