"""Station snapshots: positions, brands, duplicates and plausibility.

Snapshots are a dimension: one row per station and snapshot day. Positions
are published as text and are often junk, so every position query starts
from the same parsing and cleaning step.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import (
    area_of_post_code,
    is_five_digit_post_code,
    normalise_brand,
    parse_plain_decimal,
)
from fuelbeam.operators import first_per_key, ranked_values
from fuelbeam.plans.sql_parts import VALID_COORDINATES, five_digits, norm_brand, trimmed
from fuelbeam.sources import station_snapshots
from fuelbeam.sources.csv_files import window_days

log = logging.getLogger(__name__)

COORDINATE_COLUMNS = ["uuid", "name", "brand", "street", "house_number", "post_code", "city", "latitude", "longitude", "day"]

# Germany's bounding box in degrees: south, north, west, east.
COUNTRY_BOX = (47.27, 55.06, 5.86, 15.05)


def valid_coordinates(stations: DataFrame) -> DataFrame:
    """Rows whose position parses as two numbers that are not both zero.

    Text is trimmed and must be a plain decimal with '.'; '47,1', 'abc',
    'NaN' and blanks are junk. Latitude 0 with another longitude stays.
    """
    lat = parse_plain_decimal("latitude")
    lon = parse_plain_decimal("longitude")
    parsed = stations.withColumn("latitude", lat).withColumn("longitude", lon)
    return parsed.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )


def valid_station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Station snapshot rows with usable coordinates, converted to doubles."""
    return valid_coordinates(station_snapshots(spark, root)).select(*COORDINATE_COLUMNS)


def southernmost_stations(stations: DataFrame, n: int = 3) -> DataFrame:
    """Stations at the n lowest distinct valid latitudes, one row per station, south first.

    Ranking comes before de-duplication, so a station that moved can hold two
    of the n latitudes; it is then reported once, from its latest day.
    """
    rows = valid_coordinates(stations)
    lowest = F.broadcast(ranked_values(rows, "latitude", n, largest=False).drop("rank"))
    held = rows.join(lowest, "latitude")
    one = first_per_key(
        held,
        ["uuid"],
        [("day", False), "name", "brand", "street", "city", "longitude"],
        ["name", "brand", "street", "city", "latitude", "longitude"],
    )
    return one.orderBy("latitude", "uuid")


def southernmost_stations_job(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 1, 31), days: int = 30, n: int = 3
) -> DataFrame:
    """Southernmost stations over the snapshots of the ``days`` days before ``as_of``.

    Reads only the window's snapshots, logs window days without a snapshot
    and goes on without them; fails when no day of the window has one.
    """
    wanted = window_days(as_of, days, days_back=1)
    stations = station_snapshots(spark, root).where(F.col("day").between(F.lit(wanted[0]), F.lit(wanted[-1])))
    present = {r["day"] for r in stations.select("day").distinct().collect()}  # at most `days` dates
    missing = [d for d in wanted if d not in present]
    if not present:
        raise FileNotFoundError(f"no station snapshot between {wanted[0]} and {wanted[-1]}")
    if missing:
        log.warning("no station snapshot for %d window days: %s", len(missing), ", ".join(map(str, missing)))
    return southernmost_stations(stations, n)


def extreme_station_locations(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Stations at the n most extreme distinct valid positions in each compass direction.

    Distinct latitudes and longitudes are aggregated once; the at most 4n
    extreme values come to the Spark driver and select the rows by
    membership, so the snapshot history is never multiplied by direction.
    """
    rows = valid_coordinates(station_snapshots(spark, root))
    axis = {"south": ("latitude", False), "north": ("latitude", True), "west": ("longitude", False), "east": ("longitude", True)}
    both = F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("value")) for c in ("latitude", "longitude")])
    values = rows.select(F.inline(both)).distinct()
    # Ranked from each end apart, so that every task keeps only n values per axis.
    low, high = (ranked_values(values, "value", n, largest, by=["axis"]).withColumn("largest", F.lit(largest)) for largest in (False, True))
    found = low.unionByName(high).orderBy("rank").collect()  # at most 4n values
    extremes: dict[str, list[float]] = {
        direction: [r["value"] for r in found if (r["axis"], r["largest"]) == end] for direction, end in axis.items()
    }
    lat_values = sorted(set(extremes["south"]) | set(extremes["north"]))
    lon_values = sorted(set(extremes["west"]) | set(extremes["east"]))
    held = rows.where(F.col("latitude").isin(lat_values) | F.col("longitude").isin(lon_values))
    labels = F.array_compact(
        F.array(
            *[
                F.when(F.col(column).isin(extremes[direction]), F.lit(direction))
                for direction, (column, _) in axis.items()
                if extremes[direction]
            ]
        )
    )
    long = held.select("uuid", "name", "city", "latitude", "longitude", "day", F.explode(labels).alias("direction"))
    kept = first_per_key(
        long,
        ["direction", "uuid"],
        [("day", False), "name", "city", "latitude", "longitude"],
        ["name", "city", "latitude", "longitude"],
    )
    value = F.when(F.col("direction").isin("south", "north"), F.col("latitude")).otherwise(F.col("longitude"))
    ranks = spark.createDataFrame(
        [(d, float(v), r) for d, values in extremes.items() for r, v in enumerate(values, start=1)],
        "direction string, _value double, rank int",
    )
    ranked = kept.withColumn("_value", value).join(F.broadcast(ranks), ["direction", "_value"])  # at most 4n rows
    return ranked.select("direction", "rank", "uuid", "name", "city", "latitude", "longitude")


def latest_positions(stations: DataFrame) -> DataFrame:
    """One valid row per station: its latest day, then smallest latitude, longitude and post code (nulls last)."""
    return first_per_key(
        valid_coordinates(stations),
        ["uuid"],
        [("day", False), "latitude", "longitude", "post_code"],
        ["day", "post_code", "latitude", "longitude"],
    )


def location_flags(
    positions: DataFrame, by: list[str], box: tuple[float, float, float, float] = COUNTRY_BOX, max_degrees: float = 1.0
) -> DataFrame:
    """Plausibility flags for one position per station (and per ``by`` group, such as the day).

    far_from_area compares the latitude with the median latitude of the
    group's stations in the same two-digit post-code area.
    """
    south, north, west, east = box
    located = positions.withColumn("area", area_of_post_code("post_code"))
    medians = located.where(F.col("area").isNotNull()).groupBy(*by, "area").agg(F.median("latitude").alias("_median"))
    flagged = located.join(medians, [*by, "area"], "left").select(
        "uuid",
        "day",
        "post_code",
        "latitude",
        "longitude",
        (~F.col("latitude").between(south, north) | ~F.col("longitude").between(west, east)).alias("outside_box"),
        (~is_five_digit_post_code("post_code")).alias("bad_post_code"),
        F.coalesce(F.abs(F.col("latitude") - F.col("_median")) > max_degrees, F.lit(False)).alias("far_from_area"),
    )
    return flagged.withColumn("suspicious", F.col("outside_box") | F.col("bad_post_code") | F.col("far_from_area"))


def station_location_flags(
    spark: SparkSession, root: str, box: tuple[float, float, float, float] = COUNTRY_BOX, max_degrees: float = 1.0
) -> DataFrame:
    """Flag implausible latest positions: outside the box, bad post code, or far from the post-code area."""
    return location_flags(latest_positions(station_snapshots(spark, root)), [], box, max_degrees)


def location_plausibility_by_day(
    spark: SparkSession, root: str, box: tuple[float, float, float, float] = COUNTRY_BOX, max_degrees: float = 1.0
) -> DataFrame:
    """The same flags on every snapshot day, to see from when a station's position is implausible.

    Per station and day the valid row with the smallest latitude, then
    longitude, then post code (nulls last) is judged; area medians are taken per day.
    """
    daily = first_per_key(
        valid_coordinates(station_snapshots(spark, root)),
        ["uuid", "day"],
        ["latitude", "longitude", "post_code"],
        ["post_code", "latitude", "longitude"],
    )
    return location_flags(daily, ["day"], box, max_degrees)


def latest_day(stations: DataFrame) -> dt.date | None:
    """The latest snapshot day (one value on the Spark driver)."""
    return stations.agg(F.max("day")).first()[0]


def brand_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of stations per normalised brand on the latest snapshot day."""
    stations = station_snapshots(spark, root)
    last = latest_day(stations)
    today = stations.where((F.col("day") == F.lit(last)) & F.col("uuid").isNotNull())
    b = normalise_brand("brand")
    per_uuid = today.groupBy("uuid").agg(F.min(F.struct(b.isNull().alias("n"), b.alias("b")))["b"].alias("brand"))
    counts = per_uuid.groupBy("brand").agg(F.count(F.lit(1)).alias("n_stations"))
    total = today.select("uuid").distinct().count()
    return counts.withColumn("share", F.col("n_stations") / F.lit(total))


def duplicate_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stations listed more than once in one daily file, and whether the copies agree."""
    stations = station_snapshots(spark, root).where(F.col("uuid").isNotNull())
    copies = stations.groupBy(*stations.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        copies.groupBy("day", "uuid")
        .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .withColumn("identical", F.col("n_distinct") == 1)
    )


VALID_STATION_COORDINATES_SQL = f"SELECT * FROM ({VALID_COORDINATES})"

SOUTHERNMOST_STATIONS_JOB_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_COORDINATES}) WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'),
h AS (SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY latitude) AS r FROM v) WHERE r <= 3),
o AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY day DESC, name ASC NULLS LAST,
        brand ASC NULLS LAST, street ASC NULLS LAST, city ASC NULLS LAST, longitude ASC NULLS LAST) AS k FROM h)
SELECT uuid, name, brand, street, city, latitude, longitude FROM o WHERE k = 1
"""

EXTREME_STATION_LOCATIONS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_COORDINATES})),
l AS (
  SELECT 'south' AS direction, latitude AS key, * FROM v
  UNION ALL SELECT 'north', -latitude, * FROM v
  UNION ALL SELECT 'west', longitude, * FROM v
  UNION ALL SELECT 'east', -longitude, * FROM v),
r AS (SELECT *, dense_rank() OVER (PARTITION BY direction ORDER BY key) AS rk FROM l),
o AS (SELECT *, row_number() OVER (PARTITION BY direction, uuid ORDER BY day DESC, name ASC NULLS LAST,
        city ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS k FROM r WHERE rk <= 3)
SELECT direction, CAST(rk AS INTEGER) AS rank, uuid, name, city, latitude, longitude FROM o WHERE k = 1
"""

STATION_LOCATION_FLAGS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_COORDINATES})),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY day DESC, latitude, longitude, post_code ASC NULLS LAST) AS k FROM v) WHERE k = 1),
a AS (SELECT *, CASE WHEN {five_digits('post_code')} THEN substr({trimmed('post_code')}, 1, 2) END AS area FROM l),
m AS (SELECT area, median(latitude) AS med FROM a WHERE area IS NOT NULL GROUP BY area),
f AS (
  SELECT a.uuid, a.day, a.post_code, a.latitude, a.longitude,
         NOT (a.latitude BETWEEN 47.27 AND 55.06) OR NOT (a.longitude BETWEEN 5.86 AND 15.05) AS outside_box,
         NOT {five_digits('a.post_code')} AS bad_post_code,
         coalesce(abs(a.latitude - m.med) > 1.0, false) AS far_from_area
  FROM a LEFT JOIN m ON a.area = m.area)
SELECT *, outside_box OR bad_post_code OR far_from_area AS suspicious FROM f
"""

BRAND_STATION_COUNTS_SQL = f"""
WITH t AS (SELECT * FROM station_snapshots WHERE day = (SELECT max(day) FROM station_snapshots) AND uuid IS NOT NULL),
u AS (SELECT uuid, min({norm_brand('brand')}) AS brand FROM t GROUP BY uuid)
SELECT brand, count(*) AS n_stations, count(*) / (SELECT count(*) FROM u) AS share FROM u GROUP BY brand
"""

DUPLICATE_STATION_ROWS_SQL = """
SELECT day, uuid, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS c FROM station_snapshots WHERE uuid IS NOT NULL GROUP BY ALL)
GROUP BY day, uuid HAVING sum(c) > 1
"""

LOCATION_PLAUSIBILITY_BY_DAY_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_COORDINATES})),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, day ORDER BY latitude, longitude, post_code ASC NULLS LAST) AS k FROM v) WHERE k = 1),
a AS (SELECT *, CASE WHEN {five_digits('post_code')} THEN substr({trimmed('post_code')}, 1, 2) END AS area FROM l),
m AS (SELECT day, area, median(latitude) AS med FROM a WHERE area IS NOT NULL GROUP BY day, area),
f AS (
  SELECT a.uuid, a.day, a.post_code, a.latitude, a.longitude,
         NOT (a.latitude BETWEEN 47.27 AND 55.06) OR NOT (a.longitude BETWEEN 5.86 AND 15.05) AS outside_box,
         NOT {five_digits('a.post_code')} AS bad_post_code,
         coalesce(abs(a.latitude - m.med) > 1.0, false) AS far_from_area
  FROM a LEFT JOIN m ON a.area = m.area AND a.day = m.day)
SELECT *, outside_box OR bad_post_code OR far_from_area AS suspicious FROM f
"""
