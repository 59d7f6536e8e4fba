"""Price levels by region and brand.

Reports are reduced to one row per station and file day (sums and counts of
valid prices per fuel) before they meet the day's station list, so the join
moves one row per station and day and a busy station adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import area_of_post_code, is_valid_price, local_day, normalise_brand
from fuelbeam.plans.sequences import by_station_slot
from fuelbeam.plans.sql_parts import BERLIN_DAY, five_digits, norm_brand, trimmed, valid
from fuelbeam.schemas import FUELS
from fuelbeam.sources import price_reports, station_snapshots
from fuelbeam.workspace import work_dir


def station_day_sums(prices: DataFrame) -> DataFrame:
    """Per file day and station: report count and, per fuel, sum and count of valid prices."""
    return (
        prices.where(F.col("station_uuid").isNotNull())
        .groupBy(F.col("file_day").alias("day"), F.col("station_uuid").alias("uuid"))
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            *[F.sum(F.when(is_valid_price(f), F.col(f))).alias(f"s_{f}") for f in FUELS],
            *[F.count_if(is_valid_price(f)).alias(f"c_{f}") for f in FUELS],
        )
    )


def regional_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day, post-code area and fuel: stations, valid reports and average price.

    A station's area on a day comes from its smallest well-formed post code
    listed that day; stations without one are left out.
    """
    areas = (
        station_snapshots(spark, root)
        .where(F.col("uuid").isNotNull())
        .select("day", "uuid", area_of_post_code("post_code").alias("area"))
        .where(F.col("area").isNotNull())
        .groupBy("day", "uuid")
        .agg(F.min("area").alias("area"))
    )
    joined = areas.join(station_day_sums(price_reports(spark, root)), ["day", "uuid"])
    per_fuel = F.array(
        *[F.struct(F.lit(f).alias("fuel"), F.col(f"s_{f}").alias("s"), F.col(f"c_{f}").alias("c")) for f in FUELS]
    )
    long = joined.select("day", "area", "uuid", F.inline(per_fuel)).where(F.col("c") > 0)
    return long.groupBy("day", "area", "fuel").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("c").alias("n_reports"),
        (F.sum("s") / F.sum("c")).alias("avg_price"),
    )


def brand_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per month and normalised brand: how far its diesel price lies above the same day's market.

    premium is the report-weighted mean of (price minus that day's average
    over all listed stations). A station's brand on a file day comes from the
    latest station list up to that day that names it (trimmed, lower-cased,
    smallest per station); earlier reports are left out.
    """
    b = normalise_brand("brand")
    brands = (
        station_snapshots(spark, root)
        .where(F.col("uuid").isNotNull())
        .groupBy("day", "uuid")
        .agg(F.min(F.struct(b.isNull().alias("n"), b.alias("b")))["b"].alias("brand"))
    )
    # Lists and report days of a station in one window; its rows are bounded by the calendar.
    sums = station_day_sums(price_reports(spark, root)).select("day", "uuid", "s_diesel", "c_diesel")
    listed = brands.select("day", "uuid", F.struct("brand").alias("listed"))
    so_far = Window.partitionBy("uuid").orderBy("day", F.col("listed").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = listed.unionByName(sums, allowMissingColumns=True).withColumn("listed", F.last("listed", ignorenulls=True).over(so_far))
    per_station = both.where(F.col("listed").isNotNull() & (F.col("c_diesel") > 0)).withColumn("brand", F.col("listed.brand"))
    per_brand_day = per_station.groupBy("day", "brand").agg(F.sum("s_diesel").alias("s"), F.sum("c_diesel").alias("c"))
    market = per_brand_day.groupBy("day").agg((F.sum("s") / F.sum("c")).alias("market"))
    joined = per_brand_day.join(market, "day")
    return joined.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("c").alias("n_reports"),
        (F.sum("s") / F.sum("c")).alias("avg_diesel"),
        ((F.sum("s") - F.sum(F.col("market") * F.col("c"))) / F.sum("c")).alias("premium"),
    )


def diesel_changes(prices: DataFrame) -> DataFrame:
    """``(station_uuid, date, price, prev_price)``: valid diesel reports whose price differs from the station's previous one.

    A station's reports at one instant count as one, at their lowest price.
    The changes inside each time slot, and its first and last report, are
    stored, so the reports are sorted only once however often the result is read.
    """
    timed = prices.where(F.col("station_uuid").isNotNull() & F.col("date").isNotNull() & is_valid_price("diesel"))
    reports = by_station_slot(timed.select("station_uuid", "date", "diesel"))
    reports = reports.groupBy("station_uuid", "_slot", "date").agg(F.min("diesel").alias("price"))
    within = Window.partitionBy("station_uuid", "_slot").orderBy("date")
    beside = reports.select(
        "station_uuid", "date", "price", F.lag("price").over(within).alias("prev_price"), F.lead("price").over(within).isNull().alias("_last")
    )
    stored = work_dir(prices.sparkSession, "diesel-changes")
    first = F.col("prev_price").isNull()
    beside.where(first | F.col("_last") | (F.col("price") != F.col("prev_price"))).write.parquet(stored)
    kept = prices.sparkSession.read.schema(beside.schema).parquet(stored)
    # The report before the first one of a slot is the last one of an earlier slot.
    along = Window.partitionBy("station_uuid").orderBy("date")
    edges = kept.where(first | F.col("_last")).withColumn("_carry", F.lag("price").over(along)).where(first)
    paired = kept.where(~first).unionByName(edges.withColumn("prev_price", F.col("_carry")).drop("_carry"))
    return paired.where(F.col("price") != F.col("prev_price")).select("station_uuid", "date", "price", "prev_price")


def station_area_and_brand(stations: DataFrame) -> DataFrame:
    """``(station_uuid, area, brand)``, each from the latest day that has it; stations without an area are left out."""
    area, brand = area_of_post_code("post_code"), normalise_brand("brand")
    newest = -F.datediff("day", F.lit("1970-01-01").cast("date"))
    found = stations.where(F.col("uuid").isNotNull()).groupBy(F.col("uuid").alias("station_uuid")).agg(
        F.min(F.when(area.isNotNull(), F.struct(newest.alias("d"), area.alias("v"))))["v"].alias("area"),
        F.min(F.struct(newest.alias("d"), brand.isNull().alias("n"), brand.alias("v")))["v"].alias("brand"),
    )
    return found.where(F.col("area").isNotNull())


def brand_price_leadership(spark: SparkSession, root: str) -> DataFrame:
    """Per month and brand: on how many days its stations changed the diesel price first in their area.

    Only areas and days with changes at two stations or more count. Changes
    are reduced to the first of each station and day before they meet the
    station list, so a busy station adds no skew.
    """
    day = local_day("date")
    first = diesel_changes(price_reports(spark, root)).groupBy("station_uuid", day.alias("day")).agg(F.min("date").alias("at"))
    placed = first.join(station_area_and_brand(station_snapshots(spark, root)), "station_uuid")
    brands = placed.groupBy("area", "day", "brand").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("n"))
    here = Window.partitionBy("area", "day")
    judged = brands.withColumn("_n", F.sum("n").over(here)).withColumn("_first", F.min("at").over(here)).where(F.col("_n") >= 2)
    led = F.count_if(F.col("at") == F.col("_first"))
    return judged.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("n_area_days"), led.alias("n_first"), (led / F.count(F.lit(1))).alias("share_first")
    )


BRAND_PRICE_LEADERSHIP_SQL = f"""
WITH r AS (SELECT station_uuid, date, min(diesel) AS p FROM price_reports
           WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND {valid('diesel')} GROUP BY 1, 2),
w AS (SELECT *, lag(p) OVER (PARTITION BY station_uuid ORDER BY date) AS q FROM r),
c AS (SELECT station_uuid, date, {BERLIN_DAY} AS day FROM w WHERE p <> q),
a AS (SELECT uuid, min(substr({trimmed('post_code')}, 1, 2)) AS area
      FROM (SELECT *, max(day) OVER (PARTITION BY uuid) AS latest FROM station_snapshots WHERE {five_digits('post_code')})
      WHERE day = latest GROUP BY 1),
b AS (SELECT uuid, min({norm_brand('brand')}) AS brand
      FROM (SELECT *, max(day) OVER (PARTITION BY uuid) AS latest FROM station_snapshots) WHERE day = latest GROUP BY 1),
j AS (SELECT c.*, area, brand FROM c JOIN a ON a.uuid = station_uuid JOIN b ON b.uuid = station_uuid),
d AS (SELECT area, day, min(date) AS first FROM j GROUP BY 1, 2 HAVING count(DISTINCT station_uuid) >= 2),
e AS (SELECT area, day, brand, bool_or(date = first) AS led FROM j JOIN d USING (area, day) GROUP BY 1, 2, 3)
SELECT strftime(day, '%Y-%m') AS month, brand, count(*) AS n_area_days, count(*) FILTER (WHERE led) AS n_first,
       count(*) FILTER (WHERE led) / count(*) AS share_first
FROM e GROUP BY 1, 2
"""

BRAND_PRICE_PREMIUM_SQL = f"""
WITH b AS (SELECT day, uuid, min({norm_brand('brand')}) AS brand FROM station_snapshots WHERE uuid IS NOT NULL GROUP BY 1, 2),
j AS (SELECT p.file_day AS day, b.brand, p.diesel FROM price_reports p ASOF JOIN b ON p.station_uuid = b.uuid AND p.file_day >= b.day
      WHERE {valid('p.diesel')}),
m AS (SELECT day, avg(diesel) AS market FROM j GROUP BY day)
SELECT strftime(j.day, '%Y-%m') AS month, j.brand, count(DISTINCT j.day) AS n_days, count(*) AS n_reports,
       avg(j.diesel) AS avg_diesel, avg(j.diesel - m.market) AS premium
FROM j JOIN m USING (day) GROUP BY 1, 2
"""


REGIONAL_DAILY_PRICES_SQL = f"""
WITH a AS (SELECT day, uuid, min(substr({trimmed('post_code')}, 1, 2)) AS area FROM station_snapshots
           WHERE uuid IS NOT NULL AND {five_digits('post_code')} GROUP BY 1, 2),
j AS (SELECT a.day, a.area, a.uuid, p.* FROM a JOIN price_reports p ON p.station_uuid = a.uuid AND p.file_day = a.day),
l AS (SELECT day, area, uuid, 'diesel' AS fuel, diesel AS price FROM j UNION ALL
      SELECT day, area, uuid, 'e5', e5 FROM j UNION ALL SELECT day, area, uuid, 'e10', e10 FROM j)
SELECT day, area, fuel, count(DISTINCT uuid) AS n_stations, count(*) AS n_reports, avg(price) AS avg_price
FROM l WHERE {valid('price')} GROUP BY 1, 2, 3
"""
