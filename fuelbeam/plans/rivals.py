"""How stations price against the other stations around them.

Neighbours are never listed pair by pair with their reports. Sums over the
places around a station, or over the changes before a moment, stand for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import EARTH_RADIUS_KM, is_valid_price, local_day
from fuelbeam.operators.surrounding import totals_within
from fuelbeam.plans.regional import diesel_changes, station_area_and_brand
from fuelbeam.plans.sql_parts import BERLIN_DAY, VALID_COORDINATES, five_digits, trimmed, valid
from fuelbeam.plans.stations import latest_positions
from fuelbeam.sources import price_reports, station_snapshots

_DAY_MICROS = 86_400_000_000
_POSITION = ["latitude", "longitude"]


def local_price_gap(spark: SparkSession, root: str, max_km: float = 25.0) -> DataFrame:
    """Each station's lowest daily diesel price beside the prices of all others within ``max_km``.

    Days on which the station or all its rivals have no price are left out.
    """
    positions = latest_positions(station_snapshots(spark, root).where(F.col("uuid").isNotNull()))
    placed = positions.select(F.col("uuid").alias("station_uuid"), *_POSITION)
    daily = (
        price_reports(spark, root)
        .where(is_valid_price("diesel"))
        .groupBy("station_uuid", "file_day")
        .agg(F.min("diesel").alias("price"))
        .join(placed, "station_uuid")
    )
    per_place = daily.groupBy(*_POSITION, "file_day").agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"), F.min("price").alias("lowest")
    )
    around = totals_within(per_place, max_km)
    # The sums include the station itself.
    days = daily.join(around, [*_POSITION, "file_day"]).where(F.col("n") > 1)
    return days.groupBy("station_uuid").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("price").alias("avg_price"),
        F.avg((F.col("total") - F.col("price")) / (F.col("n") - 1)).alias("avg_rival_price"),
        F.count_if(F.col("price") <= F.col("lowest")).alias("n_days_cheapest"),
    )


def price_follow_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long each station takes to follow a diesel price change of another station in its post-code area.

    A station follows with its first later change in the same direction on the
    same German day. So each of its changes follows what the others in the
    area did since its change before; running counts and sums over the changes
    of an area and day give their number and total delay.
    """
    areas = station_area_and_brand(station_snapshots(spark, root)).select("station_uuid", "area")
    changes = diesel_changes(price_reports(spark, root)).join(areas, "station_uuid").select(
        "station_uuid", "area", local_day("date").alias("day"), (F.col("price") > F.col("prev_price")).alias("up"), "date"
    )
    changes = changes.withColumn("at", F.unix_micros("date") - F.unix_date("day") * F.lit(_DAY_MICROS)).drop("date")

    group = ["area", "day", "up"]
    earlier = Window.partitionBy(*group).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    moments = changes.select(
        "station_uuid",
        *group,
        "at",
        F.count(F.lit(1)).over(earlier).alias("n_before"),
        F.coalesce(F.sum("at").over(earlier), F.lit(0)).alias("at_before"),
    )
    own = Window.partitionBy("station_uuid", *group).orderBy("at")

    def since_last(c: str):
        return F.col(c) - F.coalesce(F.lag(c).over(own), F.lit(0))

    last = F.lag("at").over(own)
    followed = moments.select(
        "station_uuid",
        "area",
        "at",
        (since_last("n_before") - F.when(last.isNull(), 0).otherwise(1)).alias("n"),
        (since_last("at_before") - F.coalesce(last, F.lit(0))).alias("sum_at"),
    )
    per_station = followed.groupBy("station_uuid", "area").agg(
        F.count(F.lit(1)).alias("n_own"),
        F.sum("n").alias("n_followed"),
        F.sum(F.col("n") * F.col("at") - F.col("sum_at")).alias("delay"),
    )
    in_area = per_station.withColumn("n_area", F.sum("n_own").over(Window.partitionBy("area")))
    return in_area.where(F.col("n_area") > F.col("n_own")).select(
        "station_uuid",
        "area",
        (F.col("n_area") - F.col("n_own")).alias("n_neighbour_changes"),
        "n_followed",
        F.try_divide("delay", F.col("n_followed") * 60_000_000).alias("avg_lag_minutes"),
    )


LOCAL_PRICE_GAP_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY day DESC, latitude, longitude) AS k
                          FROM ({VALID_COORDINATES}) WHERE uuid IS NOT NULL) WHERE k = 1),
n AS (SELECT a.uuid AS station, b.uuid AS rival FROM s a JOIN s b ON a.uuid <> b.uuid
      WHERE 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 25),
p AS (SELECT station_uuid, file_day, min(diesel) AS price FROM price_reports WHERE {valid('diesel')} GROUP BY ALL),
d AS (SELECT o.station_uuid, o.file_day, any_value(o.price) AS price, avg(r.price) AS rivals, min(r.price) AS lowest
      FROM p o JOIN n ON n.station = o.station_uuid JOIN p r ON r.station_uuid = n.rival AND r.file_day = o.file_day
      GROUP BY ALL)
SELECT station_uuid, count(*) AS n_days, avg(price) AS avg_price, avg(rivals) AS avg_rival_price,
       count(*) FILTER (WHERE lowest >= price) AS n_days_cheapest
FROM d GROUP BY ALL
"""

PRICE_FOLLOW_LAG_SQL = f"""
WITH r AS (SELECT station_uuid, date, min(diesel) AS p FROM price_reports
           WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND {valid('diesel')} GROUP BY 1, 2),
w AS (SELECT *, lag(p) OVER (PARTITION BY station_uuid ORDER BY date) AS q FROM r),
a AS (SELECT uuid, min(substr({trimmed('post_code')}, 1, 2)) AS area
      FROM (SELECT *, max(day) OVER (PARTITION BY uuid) AS latest FROM station_snapshots WHERE {five_digits('post_code')})
      WHERE day = latest GROUP BY 1),
c AS (SELECT station_uuid, area, date, {BERLIN_DAY} AS day, p > q AS up FROM w JOIN a ON uuid = station_uuid WHERE p <> q),
s AS (SELECT DISTINCT station_uuid, area FROM c),
f AS (SELECT s.station_uuid, s.area, o.date, min(m.date) AS reply
      FROM s JOIN c o ON o.area = s.area AND o.station_uuid <> s.station_uuid
      LEFT JOIN c m ON m.station_uuid = s.station_uuid AND m.day = o.day AND m.up = o.up AND m.date > o.date
      GROUP BY s.station_uuid, s.area, o.station_uuid, o.date)
SELECT station_uuid, area, count(*) AS n_neighbour_changes, count(reply) AS n_followed,
       avg(epoch_us(reply) - epoch_us(date)) / 6e7 AS avg_lag_minutes
FROM f GROUP BY 1, 2
"""
