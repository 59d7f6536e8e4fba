"""Prices while stations are open: price reports joined with opening hours."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import is_valid_price, local_day
from fuelbeam.functions.time import BERLIN
from fuelbeam.operators import with_neighbour
from fuelbeam.plans.history import latest_day, station_opening_periods
from fuelbeam.plans.sequences import berlin_range, by_station_slot
from fuelbeam.sources import price_reports, station_snapshots

_MINUTES = 1440
_SECOND = 1_000_000


def clock_segments(first: dt.date, last: dt.date) -> list[tuple[dt.date, int, int, int]]:
    """``(day, start, end, clock)``: the spans of German days in which clocks run on without a jump.

    ``start`` and ``end`` are microseconds since 1970, ``clock`` those since
    midnight that the clock shows at ``start``. Only days on which summer time
    begins or ends have two spans.
    """
    zone, spans = ZoneInfo(BERLIN), []
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        start, end = (int(dt.datetime.combine(d, dt.time(), zone).timestamp()) for d in (day, day + dt.timedelta(days=1)))
        offset = None
        for at in range(start, end, 3600):
            shown = dt.datetime.fromtimestamp(at, zone)
            if shown.utcoffset() != offset:
                offset = shown.utcoffset()
                spans.append([day, at * _SECOND, end * _SECOND, (shown.hour * 3600 + shown.minute * 60) * _SECOND])
                if at > start:
                    spans[-2][2] = at * _SECOND
    return [tuple(s) for s in spans]


def _minutes(clock: str, last: str) -> Column:
    """Minutes since midnight of ``HH:MM`` up to ``last``; null for anything else."""
    valid = F.col(clock).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z") | (F.col(clock) == last)
    return F.when(valid, F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int"))


def opening_ranges(stations: DataFrame, periods: DataFrame) -> DataFrame:
    """``(uuid, weekday, opens, closes, hours_known)``: when each station is open, weekday 0 being Monday.

    Times are microseconds since midnight. A period that ends no later than it
    starts runs into the next day. Overlapping periods are merged. A station
    without a valid period is always open.
    """
    timed = periods.select(
        "uuid", F.coalesce(F.col("applicable_days").cast("int"), F.lit(0)).alias("days"), _minutes("startp", "00:00").alias("a"), _minutes("endp", "24:00").alias("b")
    ).where("a IS NOT NULL AND b IS NOT NULL")
    weekdays = F.array(*map(F.lit, range(7)))
    shown = timed.select("uuid", "a", F.when(F.col("b") > F.col("a"), F.col("b")).otherwise(F.col("b") + _MINUTES).alias("b"),
                         F.explode(F.filter(weekdays, lambda d: F.call_function("getbit", F.col("days"), d) == 1)).alias("weekday"))
    tonight = F.struct("weekday", "a", F.least("b", F.lit(_MINUTES)).alias("b"))
    tomorrow = F.struct(((F.col("weekday") + 1) % 7).alias("weekday"), F.lit(0).alias("a"), (F.col("b") - _MINUTES).alias("b"))
    parts = shown.select("uuid", F.inline(F.array(tonight, tomorrow))).where("a < b")

    order = Window.partitionBy("uuid", "weekday").orderBy("a", "b")
    reached = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_new", (reached.isNull() | (F.col("a") > reached)).cast("int"))
    merged = starts.withColumn("_nth", F.sum("_new").over(order)).groupBy("uuid", "weekday", "_nth").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    known = merged.select("uuid", "weekday", "a", "b", F.lit(True).alias("hours_known"))
    always = stations.join(timed, "uuid", "left_anti").select(
        "uuid", F.explode(weekdays).alias("weekday"), F.lit(0).alias("a"), F.lit(_MINUTES).alias("b"), F.lit(False).alias("hours_known")
    )
    minute = 60 * _SECOND
    return known.unionByName(always).select(
        "uuid", "weekday", (F.col("a").cast("long") * minute).alias("opens"), (F.col("b").cast("long") * minute).alias("closes"), "hours_known"
    )


def lowest_price_while_open(
    spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 1, 31)
) -> DataFrame:
    """Per station of the latest list and German day, the lowest diesel price in force while it was open.

    A price holds until the station's next one. It is cut at midnight and
    where clocks change, so that each part is a plain range of clock time,
    and then overlapped with the opening hours of that weekday.
    """
    snapshots = station_snapshots(spark, root)
    listed = snapshots.where((F.col("day") == F.lit(latest_day(snapshots))) & F.col("uuid").isNotNull()).select("uuid").distinct()
    start, end = berlin_range(first, last)
    reports = price_reports(spark, root).where((F.col("date") >= start) & (F.col("date") < end) & is_valid_price("diesel"))
    reports = reports.join(listed, F.col("station_uuid") == F.col("uuid"), "left_semi").select("station_uuid", "date", "diesel")
    prices = by_station_slot(reports).groupBy("station_uuid", "_slot", "date").agg(F.min("diesel").alias("diesel"))
    held = with_neighbour(prices, ["station_uuid"], ["date"], ["date"], "_slot", direction="next")
    until = F.coalesce("next_date", end)
    days = F.sequence(local_day("date"), local_day(until - F.expr("INTERVAL 1 MICROSECOND")))
    by_day = held.select(F.col("station_uuid").alias("uuid"), "diesel", F.unix_micros("date").alias("a"), F.unix_micros(until).alias("b"), F.explode(days).alias("day"))

    # One or two rows per calendar day.
    calendar = spark.createDataFrame(clock_segments(first, last), "day date, start long, end long, clock long")
    a, b = F.greatest("a", "start") - F.col("start") + F.col("clock"), F.least("b", "end") - F.col("start") + F.col("clock")
    shown = by_day.join(F.broadcast(calendar), "day").select("uuid", "day", F.weekday("day").alias("weekday"), "diesel", a.alias("a"), b.alias("b")).where("a < b")
    ranges = opening_ranges(listed, station_opening_periods(spark, root))
    open_time = F.least("b", "closes") - F.greatest("a", "opens")
    return shown.join(ranges, ["uuid", "weekday"]).withColumn("_open", open_time).where("_open > 0").groupBy("uuid", "day").agg(
        F.floor(F.sum("_open") / _SECOND).alias("open_seconds"), F.min("diesel").alias("lowest_price"), F.first("hours_known").alias("hours_known")
    )
