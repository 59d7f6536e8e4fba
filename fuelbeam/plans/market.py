"""Market statistics over price reports: per day, month, weekday, hour and station.

All of them are grouped aggregates. Spark combines them map-side before the
shuffle, so a station or day that holds a large share of the reports adds
no skew; exact medians and distinct counts are combinable too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.functions import (
    is_timely,
    epoch_seconds,
    fuel_prices,
    is_valid_price,
    latest_fuel_prices,
    local_day,
    local_hour,
    local_iso_weekday,
)
from fuelbeam.operators import ranked_values
from fuelbeam.plans.highest_e10 import year_filter
from fuelbeam.plans.sequences import berlin_range
from fuelbeam.plans.sql_parts import BERLIN_DAY, BERLIN_TIME, LONG_PRICES, valid
from fuelbeam.schemas import FUELS, PRICE_COLUMNS
from fuelbeam.sources import price_reports, station_snapshots


def valid_fuel_prices(spark: SparkSession, root: str) -> DataFrame:
    """All valid prices of all fuels, one row per report and fuel."""
    return fuel_prices(price_reports(spark, root), ["date", "station_uuid", "file_day"])


def distinct_price_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct valid price per fuel, with its report and station counts."""
    long = fuel_prices(price_reports(spark, root), ["station_uuid"])
    return long.groupBy("fuel", "price").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_distinct("station_uuid").alias("n_stations")
    )


def daily_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per file day and fuel: count, stations, min, max, mean, exact median, sample deviation.

    The median is its own aggregate: mixed with the distinct station count,
    Spark would expand every row into the distinct-count rewrite.
    """
    long = fuel_prices(price_reports(spark, root), ["station_uuid", "file_day"])
    stats = long.groupBy("file_day", "fuel").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("station_uuid").alias("n_stations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )
    medians = long.groupBy("file_day", "fuel").agg(F.median("price").alias("median_price"))
    return stats.join(medians, ["file_day", "fuel"]).select(
        "file_day", "fuel", "n_reports", "n_stations", "min_price", "max_price", "mean_price", "median_price", "stddev_price"
    )


def monthly_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month of file day and fuel: valid and invalid counts, stations, price range."""
    long = fuel_prices(price_reports(spark, root), ["station_uuid", "file_day"], valid_only=False)
    ok = is_valid_price("price")
    good = F.when(ok, F.col("price"))
    return long.groupBy(F.date_format("file_day", "yyyy-MM").alias("month"), "fuel").agg(
        F.count_if(ok).alias("n_valid"),
        F.count_if(~ok).alias("n_invalid"),
        F.count_distinct(F.when(ok, F.col("station_uuid"))).alias("n_stations"),
        F.avg(good).alias("avg_price"),
        F.min(good).alias("min_price"),
        F.max(good).alias("max_price"),
    )


def _profile(spark: SparkSession, root: str, key: str, expr) -> DataFrame:
    prices = price_reports(spark, root).where(year_filter("file_day", 2023) & F.col("date").isNotNull())
    long = fuel_prices(prices, ["date"])
    return long.groupBy("fuel", expr.alias(key)).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def weekday_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average valid price per fuel and German ISO weekday (1 = Monday) over 2023."""
    return _profile(spark, root, "weekday", local_iso_weekday("date").cast("int"))


def hourly_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average valid price per fuel and German hour of day over 2023."""
    return _profile(spark, root, "hour", local_hour("date").cast("int"))


def e5_e10_spread_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per file day: spread between E5 and E10 on reports where both are valid."""
    spread = F.col("e5") - F.col("e10")
    return (
        price_reports(spark, root)
        .where(is_valid_price("e5") & is_valid_price("e10"))
        .groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.avg(spread).alias("avg_spread"),
            F.min(spread).alias("min_spread"),
            F.max(spread).alias("max_spread"),
            F.avg((spread < 0).cast("double")).alias("share_negative"),
        )
    )


def price_defect_counts(spark: SparkSession, root: str, ceiling: float = 3.0) -> DataFrame:
    """Per file day and fuel: missing, NaN, zero, negative, valid and implausibly high prices."""
    long = fuel_prices(price_reports(spark, root), ["file_day"], valid_only=False)
    p = F.col("price")
    ok = is_valid_price(p)
    return long.groupBy("file_day", "fuel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p.isNull()).alias("n_null"),
        F.count_if(F.isnan(p)).alias("n_nan"),
        F.count_if(p == 0).alias("n_zero"),
        F.count_if(p < 0).alias("n_negative"),
        F.count_if(ok).alias("n_valid"),
        F.count_if(ok & (p >= ceiling)).alias("n_at_or_above_ceiling"),
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null count and row count of every price-report column, in one scan."""
    prices = price_reports(spark, root)
    fields = prices.schema.fields
    counts = prices.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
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


def extreme_prices_by_fuel(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per fuel, every report at the n highest and at the n lowest distinct valid prices."""
    long = fuel_prices(price_reports(spark, root), ["date", "station_uuid", "file_day"])
    values = long.select("fuel", "price").distinct()
    top = ranked_values(values, "price", n, True, ["fuel"]).withColumn("direction", F.lit("highest"))
    low = ranked_values(values, "price", n, False, ["fuel"]).withColumn("direction", F.lit("lowest"))
    chosen = F.broadcast(top.unionByName(low))  # at most 2n rows per fuel
    return long.join(chosen, ["fuel", "price"]).select(
        "fuel", "direction", F.col("rank").cast("int").alias("rank"), "price", "date", "station_uuid", "file_day"
    )


def station_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per station, German day and fuel: valid report count, range, first and last price.

    First and last price are the min/max of (time, price) structs: a single
    aggregate that Spark combines map-side to one row per group before the
    shuffle (sort-based, since the buffer is a struct).
    """
    prices = price_reports(spark, root).where(F.col("station_uuid").isNotNull() & F.col("date").isNotNull())
    long = fuel_prices(prices, ["station_uuid", "date"]).withColumn("day", local_day("date"))
    return long.groupBy("station_uuid", "day", "fuel").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("date", "price"))["price"].alias("first_price"),
        F.max(F.struct("date", "price"))["price"].alias("last_price"),
    )


def _daily_min_diesel_2023(spark: SparkSession, root: str) -> DataFrame:
    start, end = berlin_range(dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    prices = price_reports(spark, root).where(
        F.col("station_uuid").isNotNull() & (F.col("date") >= start) & (F.col("date") < end) & is_valid_price("diesel")
    )
    day = local_day("date")
    return (
        prices.groupBy("station_uuid", day.alias("day"))
        .agg(F.min("diesel").alias("daily_min"))
    )


def station_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How much each station's daily lowest diesel price varies over German days of 2023."""
    return _daily_min_diesel_2023(spark, root).groupBy("station_uuid").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("daily_min").alias("mean_daily_min"),
        F.stddev_pop("daily_min").alias("stddev_daily_min"),
        F.min("daily_min").alias("min_daily_min"),
        F.max("daily_min").alias("max_daily_min"),
    )


def cheapest_hour_per_station(spark: SparkSession, root: str) -> DataFrame:
    """For each station, the German hour of day at which its diesel was cheapest on average in 2023."""
    prices = price_reports(spark, root).where(
        year_filter("file_day", 2023)
        & F.col("station_uuid").isNotNull()
        & F.col("date").isNotNull()
        & is_valid_price("diesel")
    )
    # Exact decimal means, so that equal means tie whatever number of reports they come from.
    mean = F.sum(F.col("diesel").cast("decimal(12,6)")) / F.count(F.lit(1))
    hourly = prices.groupBy("station_uuid", local_hour("date").cast("int").alias("hour")).agg(mean.alias("avg_diesel"))
    return hourly.groupBy("station_uuid").agg(
        F.min(F.struct("avg_diesel", "hour"))["hour"].alias("best_hour"),
        F.min("avg_diesel").cast("double").alias("best_avg"),
        F.max("avg_diesel").cast("double").alias("worst_avg"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )


def daily_price_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per station and German day: distinct reports and how many changed each fuel's price."""
    prices = (
        price_reports(spark, root)
        .where(F.col("station_uuid").isNotNull() & F.col("date").isNotNull())
        .dropDuplicates(PRICE_COLUMNS)
    )
    return prices.groupBy("station_uuid", local_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        *[F.count_if(F.col(f"{f}_change") == 1).alias(f"{f}_changes") for f in FUELS],
    )


def station_reporting_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per station and German calendar month: share of days with a report and median reports per such day.

    Covers every month of the price files for every station, silent months
    included; reports of a wrong clock do not count. Reports are first counted
    per station and day (combined map-side), so the median runs over at most
    31 daily counts per station and month.
    """
    prices = price_reports(spark, root)
    timely = prices.where(F.col("station_uuid").isNotNull() & is_timely())
    daily = timely.groupBy("station_uuid", local_day("date").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    per_month = daily.groupBy("station_uuid", F.trunc("day", "month").alias("_start")).agg(
        F.count(F.lit(1)).alias("n_days_reporting"), F.sum("_n").alias("n_reports"), F.median("_n").alias("median_daily_reports")
    )
    first, last = prices.agg(F.min("file_day"), F.max("file_day")).first()
    months = F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH"))
    every = daily.select("station_uuid").distinct().select("station_uuid", F.explode(months).alias("_start"))
    days = F.datediff(F.add_months("_start", 1), "_start")
    reporting = F.coalesce("n_days_reporting", F.lit(0))
    return every.join(per_month, ["station_uuid", "_start"], "left").select(
        "station_uuid",
        F.date_format("_start", "yyyy-MM").alias("month"),
        reporting.alias("n_days_reporting"),
        days.cast("int").alias("days_in_month"),
        (reporting / days).alias("share_days"),
        F.coalesce("n_reports", F.lit(0)).alias("n_reports"),
        "median_daily_reports",
    )


def deduplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct report (all nine columns, null = null, NaN = NaN) with its copy count.

    Nearly all reports differ, so counting copies before the shuffle would
    only fill a task's memory with its whole share of the files.
    """
    reports = price_reports(spark, root).repartition("station_uuid", "date")
    return reports.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def late_reports(spark: SparkSession, root: str, max_late_days: int = 3) -> DataFrame:
    """Reports filed on another day than their German calendar day: late deliveries or clock errors."""
    prices = price_reports(spark, root).where(F.col("date").isNotNull())
    lag = F.datediff("file_day", "local_day")
    return (
        prices.withColumn("local_day", local_day("date"))
        .withColumn("lag_days", lag.cast("int"))
        .where(F.col("lag_days") != 0)
        .withColumn(
            "kind",
            F.when(F.col("lag_days").between(1, max_late_days), F.lit("late")).otherwise(F.lit("clock_error")),
        )
    )


def price_as_of(spark: SparkSession, root: str, instant: dt.datetime = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Each station's price per fuel in force at ``instant``: its latest valid report at or before it."""
    at = F.lit(instant).cast("timestamp")
    prices = price_reports(spark, root).where(
        F.col("station_uuid").isNotNull() & F.col("date").isNotNull() & (F.col("date") <= at)
    )
    return latest_fuel_prices(prices).select(
        "station_uuid",
        "fuel",
        "price",
        F.col("date").alias("reported_at"),
        (epoch_seconds(at) - epoch_seconds("date")).cast("long").alias("age_seconds"),
    )


def orphan_price_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stations that send prices but are never listed in any station snapshot."""
    prices = price_reports(spark, root).where(F.col("station_uuid").isNotNull())
    per_station = prices.groupBy("station_uuid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.when(is_valid_price("diesel"), F.col("diesel"))).alias("min_diesel"),
    )
    listed = station_snapshots(spark, root).where(F.col("uuid").isNotNull()).select(F.col("uuid").alias("station_uuid")).distinct()
    return per_station.join(listed, "station_uuid", "left_anti")


VALID_FUEL_PRICES_SQL = f"""
SELECT date, station_uuid, file_day, fuel, price FROM ({LONG_PRICES}) WHERE {valid('price')}
"""

DISTINCT_PRICE_VALUES_SQL = f"""
SELECT fuel, price, count(*) AS n_reports, count(DISTINCT station_uuid) AS n_stations
FROM ({LONG_PRICES}) WHERE {valid('price')} GROUP BY fuel, price
"""

DAILY_PRICE_STATS_SQL = f"""
SELECT file_day, fuel, count(*) AS n_reports, count(DISTINCT station_uuid) AS n_stations,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       median(price) AS median_price, stddev_samp(price) AS stddev_price
FROM ({LONG_PRICES}) WHERE {valid('price')} GROUP BY file_day, fuel
"""

MONTHLY_PRICE_SUMMARY_SQL = f"""
SELECT strftime(file_day, '%Y-%m') AS month, fuel,
       count(*) FILTER (WHERE {valid('price')}) AS n_valid,
       count(*) FILTER (WHERE NOT coalesce({valid('price')}, false)) AS n_invalid,
       count(DISTINCT station_uuid) FILTER (WHERE {valid('price')}) AS n_stations,
       avg(price) FILTER (WHERE {valid('price')}) AS avg_price,
       min(price) FILTER (WHERE {valid('price')}) AS min_price,
       max(price) FILTER (WHERE {valid('price')}) AS max_price
FROM ({LONG_PRICES}) GROUP BY 1, 2
"""

WEEKDAY_PRICE_PROFILE_SQL = f"""
SELECT fuel, CAST(isodow({BERLIN_TIME}) AS INTEGER) AS weekday, count(*) AS n_reports,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({LONG_PRICES})
WHERE file_day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND date IS NOT NULL AND {valid('price')}
GROUP BY 1, 2
"""

HOURLY_PRICE_PROFILE_SQL = f"""
SELECT fuel, CAST(hour({BERLIN_TIME}) AS INTEGER) AS hour, count(*) AS n_reports,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({LONG_PRICES})
WHERE file_day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND date IS NOT NULL AND {valid('price')}
GROUP BY 1, 2
"""

E5_E10_SPREAD_DAILY_SQL = f"""
SELECT file_day, count(*) AS n_reports, avg(e5 - e10) AS avg_spread, min(e5 - e10) AS min_spread,
       max(e5 - e10) AS max_spread, avg(CASE WHEN e5 - e10 < 0 THEN 1.0 ELSE 0.0 END) AS share_negative
FROM price_reports WHERE {valid('e5')} AND {valid('e10')} GROUP BY file_day
"""

PRICE_DEFECT_COUNTS_SQL = f"""
SELECT file_day, fuel, count(*) AS n_rows,
       count(*) FILTER (WHERE price IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(price)) AS n_nan,
       count(*) FILTER (WHERE price = 0) AS n_zero,
       count(*) FILTER (WHERE price < 0) AS n_negative,
       count(*) FILTER (WHERE {valid('price')}) AS n_valid,
       count(*) FILTER (WHERE {valid('price')} AND price >= 3.0) AS n_at_or_above_ceiling
FROM ({LONG_PRICES}) GROUP BY 1, 2
"""

COLUMN_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(date) AS c1, count(station_uuid) AS c2, count(diesel) AS c3, count(e5) AS c4,
         count(e10) AS c5, count(diesel_change) AS c6, count(e5_change) AS c7, count(e10_change) AS c8,
         count(file_day) AS c9
  FROM price_reports)
SELECT * FROM (
  SELECT 'date' AS column_name, 'timestamp' AS data_type, c1 AS non_null, n AS n_rows, 1 AS position FROM c
  UNION ALL SELECT 'station_uuid', 'string', c2, n, 2 FROM c
  UNION ALL SELECT 'diesel', 'double', c3, n, 3 FROM c
  UNION ALL SELECT 'e5', 'double', c4, n, 4 FROM c
  UNION ALL SELECT 'e10', 'double', c5, n, 5 FROM c
  UNION ALL SELECT 'diesel_change', 'int', c6, n, 6 FROM c
  UNION ALL SELECT 'e5_change', 'int', c7, n, 7 FROM c
  UNION ALL SELECT 'e10_change', 'int', c8, n, 8 FROM c
  UNION ALL SELECT 'file_day', 'date', c9, n, 9 FROM c)
"""

EXTREME_PRICES_BY_FUEL_SQL = f"""
WITH v AS (SELECT fuel, price, date, station_uuid, file_day FROM ({LONG_PRICES}) WHERE {valid('price')}),
r AS (
  SELECT *, 'highest' AS direction, dense_rank() OVER (PARTITION BY fuel ORDER BY price DESC) AS rk FROM v
  UNION ALL
  SELECT *, 'lowest' AS direction, dense_rank() OVER (PARTITION BY fuel ORDER BY price ASC) AS rk FROM v)
SELECT fuel, direction, CAST(rk AS INTEGER) AS rank, price, date, station_uuid, file_day FROM r WHERE rk <= 3
"""

STATION_DAILY_PRICES_SQL = f"""
SELECT station_uuid, {BERLIN_DAY} AS day, fuel, count(*) AS n_reports, min(price) AS min_price,
       max(price) AS max_price,
       arg_min(price, (epoch_us(date), price)) AS first_price,
       arg_max(price, (epoch_us(date), price)) AS last_price
FROM ({LONG_PRICES})
WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND {valid('price')}
GROUP BY 1, 2, 3
"""

STATION_PRICE_VOLATILITY_SQL = f"""
WITH d AS (
  SELECT station_uuid, {BERLIN_DAY} AS day, min(diesel) AS m FROM price_reports
  WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND {valid('diesel')}
    AND year({BERLIN_DAY}) = 2023
  GROUP BY 1, 2)
SELECT station_uuid, count(*) AS n_days, avg(m) AS mean_daily_min, stddev_pop(m) AS stddev_daily_min,
       min(m) AS min_daily_min, max(m) AS max_daily_min
FROM d GROUP BY 1
"""

CHEAPEST_HOUR_PER_STATION_SQL = f"""
WITH h AS (
  SELECT station_uuid, CAST(hour({BERLIN_TIME}) AS INTEGER) AS hour, round(sum(CAST(diesel AS DECIMAL(12, 6))) / count(*), 12) AS a FROM price_reports
  WHERE file_day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND station_uuid IS NOT NULL
    AND date IS NOT NULL AND {valid('diesel')}
  GROUP BY 1, 2)
SELECT station_uuid, arg_min(hour, (a, hour)) AS best_hour, min(a) AS best_avg, max(a) AS worst_avg,
       CAST(count(*) AS INTEGER) AS n_hours
FROM h GROUP BY 1
"""

DAILY_PRICE_CHANGE_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM price_reports WHERE station_uuid IS NOT NULL AND date IS NOT NULL)
SELECT station_uuid, {BERLIN_DAY} AS day, count(*) AS n_reports,
       count(*) FILTER (WHERE diesel_change = 1) AS diesel_changes,
       count(*) FILTER (WHERE e5_change = 1) AS e5_changes,
       count(*) FILTER (WHERE e10_change = 1) AS e10_changes
FROM d GROUP BY 1, 2
"""

DEDUPLICATE_REPORTS_SQL = """
SELECT date, station_uuid, diesel, e5, e10, diesel_change, e5_change, e10_change, file_day, count(*) AS n_copies
FROM price_reports GROUP BY ALL
"""

LATE_REPORTS_SQL = f"""
SELECT *, CASE WHEN lag_days BETWEEN 1 AND 3 THEN 'late' ELSE 'clock_error' END AS kind FROM (
  SELECT *, {BERLIN_DAY} AS local_day, CAST(file_day - {BERLIN_DAY} AS INTEGER) AS lag_days
  FROM price_reports WHERE date IS NOT NULL)
WHERE lag_days <> 0
"""

PRICE_AS_OF_SQL = f"""
SELECT station_uuid, fuel, arg_max(price, (epoch_us(date), -price)) AS price, max(date) AS reported_at,
       CAST(epoch(TIMESTAMPTZ '2024-01-15 12:00:00+00') - epoch(max(date)) AS BIGINT) AS age_seconds
FROM ({LONG_PRICES})
WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND date <= TIMESTAMPTZ '2024-01-15 12:00:00+00'
  AND {valid('price')}
GROUP BY 1, 2
"""

ORPHAN_PRICE_REPORTS_SQL = f"""
SELECT station_uuid, count(*) AS n_reports, min(date) AS first_date, max(date) AS last_date,
       min(diesel) FILTER (WHERE {valid('diesel')}) AS min_diesel
FROM price_reports
WHERE station_uuid IS NOT NULL
  AND station_uuid NOT IN (SELECT uuid FROM station_snapshots WHERE uuid IS NOT NULL)
GROUP BY 1
"""

STATION_REPORTING_RELIABILITY_SQL = f"""
WITH d AS (SELECT station_uuid, {BERLIN_DAY} AS day, count(*) AS n FROM price_reports
           WHERE station_uuid IS NOT NULL AND {BERLIN_DAY} BETWEEN file_day - 3 AND file_day + 1 GROUP BY 1, 2),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(file_day)), date_trunc('month', max(file_day)), INTERVAL 1 MONTH)) AS DATE) AS start
      FROM price_reports),
e AS (SELECT station_uuid, start, date_diff('day', start, start + INTERVAL 1 MONTH) AS days FROM (SELECT DISTINCT station_uuid FROM d), m)
SELECT e.station_uuid, strftime(start, '%Y-%m') AS month, count(day) AS n_days_reporting, CAST(days AS INTEGER) AS days_in_month,
       count(day) / days AS share_days, coalesce(sum(n), 0) AS n_reports, median(n) AS median_daily_reports
FROM e LEFT JOIN d ON d.station_uuid = e.station_uuid AND date_trunc('month', day) = start GROUP BY e.station_uuid, start, days
"""
