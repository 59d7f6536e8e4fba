"""Edge cases of station positions, coordinate parsing and month labels, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from fuelbeam.functions import parse_plain_decimal, year_month
from fuelbeam.plans.stations import southernmost_stations, valid_coordinates
from fuelbeam.schemas import STATION_SCHEMA


# Station rows below are made up for the tests.
def _stations(spark, rows):
    full = [(u, f"n-{u}", "b", "s", "1", "01067", "c", lat, lon, None, None, d) for u, lat, lon, d in rows]
    return spark.createDataFrame(full, STATION_SCHEMA)


def test_moved_station_reported_once_from_latest_day(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("x", "47.1", "9", d1), ("x", "47.2", "9", d2), ("y", "47.3", "9", d1), ("z", "47.4", "9", d1)]
    got = [(r["uuid"], r["latitude"]) for r in southernmost_stations(_stations(spark, rows), 3).collect()]
    assert got == [("x", 47.2), ("y", 47.3)]


def test_only_missing_or_both_zero_positions_are_dropped(spark):
    d = dt.date(2024, 1, 1)
    rows = [("a", "0", "0", d), ("b", "0", "9", d), ("c", "48", "0", d), ("d", None, "9", d), ("e", "48", None, d)]
    kept = sorted(r["uuid"] for r in valid_coordinates(_stations(spark, rows)).collect())
    assert kept == ["b", "c"]


def test_junk_coordinate_text_is_null(spark):
    texts = ["abc", "", "NaN", "47,1", " 47.1 ", "\t47.1\n", "47d", "1e3", "-8.5", "+8.5", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal("t")).collect()]
    assert got == [None, None, None, None, 47.1, 47.1, None, None, -8.5, 8.5, None]


def test_month_follows_the_requested_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 12, 31, 23, 0, 7, tzinfo=dt.timezone.utc),)], "t timestamp")
    r = df.select(year_month("t", "UTC").alias("u"), year_month("t", "Europe/Berlin").alias("b")).first()
    assert (r["u"], r["b"]) == ("2022-12", "2023-01")
    assert df.select(year_month(F.lit(None).cast("timestamp"))).first()[0] is None


def test_extreme_locations_rank_tiny_and_large_values(spark, tmp_out):
    from fuelbeam.plans.stations import extreme_station_locations

    d = dt.date(2024, 1, 1)
    rows = [("a", "0.00001", "9", d), ("b", "47.5", "9", d), ("c", "12345678.5", "-0.0000002", d), ("d", "50", "10", d)]
    _stations(spark, rows).write.parquet(f"{tmp_out}/station_snapshots.parquet")
    got = {(r["direction"], r["uuid"]): r["rank"] for r in extreme_station_locations(spark, tmp_out, n=2).collect()}
    assert got[("south", "a")] == 1 and got[("south", "b")] == 2
    assert got[("north", "c")] == 1 and got[("north", "d")] == 2
    assert got[("west", "c")] == 1 and got[("east", "d")] == 1
