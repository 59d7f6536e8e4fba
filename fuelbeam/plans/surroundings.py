"""What lies around each station: its nearest neighbours, and cheaper stations further off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import EARTH_RADIUS_KM, is_five_digit_post_code, is_valid_price, trim_space
from fuelbeam.operators.nearby import search_places
from fuelbeam.plans.sql_parts import VALID_COORDINATES, five_digits, trimmed, valid
from fuelbeam.plans.stations import latest_positions, valid_coordinates
from fuelbeam.sources import price_reports, station_snapshots
from fuelbeam.workspace import checkpoint_root

_POSITION = ["latitude", "longitude"]


def _starts(places: DataFrame) -> DataFrame:
    """Each distinct position once; stations that share one share its search."""
    return places.select(F.struct(*_POSITION).alias("start"), *_POSITION).distinct()


def misplaced_stations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Stations none of whose ``k`` nearest neighbours has a post code that starts with the same digit.

    Each station counts at its latest valid position. A malformed post code
    matches no neighbour.
    """
    checkpoint_root(spark)
    zone = F.when(is_five_digit_post_code("post_code"), F.substring(trim_space("post_code"), 1, 1))
    positions = latest_positions(station_snapshots(spark, root).where(F.col("uuid").isNotNull()))
    stations = positions.select("uuid", zone.alias("zone"), *_POSITION).checkpoint()
    # The first k + 1 stations of a position stand for all there: nobody has more neighbours.
    crowd = F.row_number().over(Window.partitionBy(*_POSITION).orderBy("uuid"))
    shown = stations.withColumn("_n", crowd).where(F.col("_n") <= k + 1).drop("_n").checkpoint()
    pairs = search_places(_starts(stations), shown, {"n": F.count(F.lit(1))}, lambda nearer: F.sum("n").over(nearer) > k)
    place = F.row_number().over(Window.partitionBy("start").orderBy("distance_km", "uuid"))
    nearest = pairs.withColumn("_n", place).where(F.col("_n") <= k + 1)
    around = nearest.groupBy("start").agg(F.sort_array(F.collect_list(F.struct("distance_km", "uuid", "zone"))).alias("near"))
    others = F.slice(F.filter("near", lambda s: s["uuid"] != F.col("uuid")), 1, k)
    judged = stations.withColumn("start", F.struct(*_POSITION)).join(around, "start").withColumn("near", others)
    same = F.size(F.filter("near", lambda s: F.coalesce(s["zone"] == F.col("zone"), F.lit(False))))
    return judged.select(
        "uuid",
        "zone",
        *_POSITION,
        F.size("near").alias("n_neighbours"),
        same.alias("n_same_zone"),
        F.array_max(F.col("near.distance_km")).alias("farthest_km"),
        (same == 0).alias("misplaced"),
    )


def worthwhile_detours(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """From every station of ``day``, those that no other station beats in both distance and lowest diesel price."""
    checkpoint_root(spark)
    listed = valid_coordinates(station_snapshots(spark, root).where((F.col("day") == F.lit(day)) & F.col("uuid").isNotNull()))
    stations = listed.groupBy("uuid").agg(F.min(F.struct(*_POSITION)).alias("start")).select("uuid", "start", "start.*").checkpoint()
    reports = price_reports(spark, root).where((F.col("file_day") == F.lit(day)) & is_valid_price("diesel"))
    lowest = reports.groupBy(F.col("station_uuid").alias("uuid")).agg(F.min("diesel").alias("diesel"))
    priced = stations.join(lowest, "uuid").select("uuid", *_POSITION, "diesel").checkpoint()
    # At one position only the cheapest price can be unbeaten.
    places = priced.groupBy(*_POSITION).agg(F.min("diesel").alias("diesel")).checkpoint()

    pairs = search_places(
        _starts(stations), places, {"cheapest": F.min("diesel")}, lambda nearer: F.min("cheapest").over(nearer) <= F.col("cheapest")
    )
    so_far = Window.partitionBy("start").orderBy("distance_km").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cheap = pairs.withColumn("_lowest", F.min("diesel").over(so_far)).where(F.col("diesel") == F.col("_lowest"))
    nearest = F.min("distance_km").over(Window.partitionBy("start", "diesel"))
    unbeaten = cheap.withColumn("_nearest", nearest).where(F.col("distance_km") == F.col("_nearest"))
    return (
        unbeaten.select("start", *_POSITION, "diesel", "distance_km")
        .join(priced, [*_POSITION, "diesel"])
        .join(stations.select("start", F.col("uuid").alias("start_uuid")), "start")
        .select("start_uuid", "uuid", "distance_km", "diesel")
    )


def _km(a: str, b: str) -> str:
    return f"""2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(sin((radians({b}.latitude) - radians({a}.latitude)) / 2) ** 2
            + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * sin((radians({b}.longitude) - radians({a}.longitude)) / 2) ** 2)))"""


MISPLACED_STATIONS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {five_digits('post_code')} THEN substr({trimmed('post_code')}, 1, 1) END AS zone
           FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY day DESC, latitude, longitude, post_code NULLS LAST) AS k
                 FROM ({VALID_COORDINATES}) WHERE uuid IS NOT NULL) WHERE k = 1),
p AS (SELECT a.uuid, b.uuid AS other, b.zone = a.zone AS same, {_km('a', 'b')} AS km FROM s a JOIN s b ON a.uuid <> b.uuid),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY km, other) AS k FROM p) WHERE k <= 5)
SELECT s.uuid, any_value(s.zone) AS zone, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       CAST(count(other) AS INTEGER) AS n_neighbours, CAST(count(*) FILTER (WHERE same) AS INTEGER) AS n_same_zone,
       max(km) AS farthest_km, count(*) FILTER (WHERE same) = 0 AS misplaced
FROM s LEFT JOIN n USING (uuid) GROUP BY s.uuid
"""

WORTHWHILE_DETOURS_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY latitude, longitude) AS k
                          FROM ({VALID_COORDINATES}) WHERE uuid IS NOT NULL AND day = DATE '2024-01-15') WHERE k = 1),
d AS (SELECT station_uuid AS uuid, min(diesel) AS diesel FROM price_reports
      WHERE file_day = DATE '2024-01-15' AND {valid('diesel')} GROUP BY 1),
c AS (SELECT s.*, d.diesel FROM s JOIN d USING (uuid)),
p AS (SELECT s.uuid AS start_uuid, c.uuid, {_km('s', 'c')} AS distance_km, c.diesel FROM s, c)
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.start_uuid = p.start_uuid AND q.distance_km <= p.distance_km AND q.diesel <= p.diesel
                      AND (q.distance_km < p.distance_km OR q.diesel < p.diesel))
"""
