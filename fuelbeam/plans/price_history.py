"""How prices developed: validity intervals, revised daily averages, and the surroundings of the highest prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import is_valid_price, local_day
from fuelbeam.operators import with_neighbour, with_position
from fuelbeam.plans.highest_e10 import HIGHEST_E10_JOB_SQL, collect_price_lists, records_at, year_filter
from fuelbeam.plans.sequences import berlin_range, by_station_slot, lowest_prices_by_time
from fuelbeam.plans.sql_parts import BERLIN_DAY, LONG_PRICES, valid
from fuelbeam.schemas import FUELS
from fuelbeam.sources import price_reports

# Reports per task when they are sorted by station, which bounds the task's memory.
REPORTS_PER_TASK = 1_000_000


def price_history_intervals(
    spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 1, 31)
) -> DataFrame:
    """Per station and fuel, the periods in which the price stayed the same (German days first..last).

    Only reports that change the price start an interval. They are found, and
    numbered among all reports, slot by slot; so no task holds a whole station.
    The number of reports in an interval is the distance to the next start.
    The fuels stay side by side in one row per report until the end, so each
    task sorts its reports once and not once per fuel.
    """
    start, end = berlin_range(first, last)
    reports = price_reports(spark, root).where(
        F.col("station_uuid").isNotNull() & (F.col("date") >= start) & (F.col("date") < end)
    )
    prices = lowest_prices_by_time(reports)
    placed = with_position(prices, ["station_uuid"], ["date"], "_slot", FUELS, "_number", total="_all")
    paired = with_neighbour(placed, ["station_uuid"], ["date"], FUELS, "_slot", skip_nulls=True)
    starts = {f: F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"prev_{f}")) for f in FUELS}
    marked = paired.withColumns(
        {f"from_{f}": F.when(start, F.col("date")) for f, start in starts.items()}
        | {f"first_{f}": F.when(start, F.col(f"_number_{f}")) for f, start in starts.items()}
    )
    limits = [f"{limit}_{f}" for limit in ("from", "first") for f in FUELS]
    held = with_neighbour(marked, ["station_uuid"], ["date"], limits, "_slot", direction="next", skip_nulls=True)
    intervals = [
        F.struct(
            F.lit(f).alias("fuel"),
            F.col(f).alias("price"),
            F.col(f"from_{f}").alias("valid_from"),
            F.col(f"next_from_{f}").alias("valid_to"),
            (F.coalesce(f"next_first_{f}", f"_all_{f}") - F.col(f"first_{f}")).alias("n_reports"),
        )
        for f in FUELS
    ]
    return held.select("station_uuid", F.inline(F.array(*intervals))).where(F.col("valid_from").isNotNull())


def daily_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the average price of each German day and fuel changed with every file that brought reports of that day."""
    added = price_reports(spark, root).where(F.col("date").isNotNull()).groupBy(local_day("date").alias("day"), "file_day").agg(
        *[F.sum(F.when(is_valid_price(f), F.col(f))).alias(f"s_{f}") for f in FUELS],
        *[F.count_if(is_valid_price(f)).alias(f"n_{f}") for f in FUELS],
    )
    per_fuel = F.array(
        *[F.struct(F.lit(f).alias("fuel"), F.col(f"s_{f}").alias("total"), F.col(f"n_{f}").alias("n_new")) for f in FUELS]
    )
    long = added.select("day", "file_day", F.inline(per_fuel)).where(F.col("n_new") > 0)
    files = Window.partitionBy("day", "fuel").orderBy("file_day")
    so_far = files.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_reports = F.sum("n_new").over(so_far)
    return long.select(
        "day",
        "fuel",
        "file_day",
        F.row_number().over(files).alias("revision"),
        "n_new",
        n_reports.alias("n_reports"),
        (F.sum("total").over(so_far) / n_reports).alias("avg_price"),
        F.lead("file_day").over(files).isNull().alias("is_latest"),
    )


def highest_e10_evidence(spark: SparkSession, root: str) -> DataFrame:
    """The highest E10 reports with the station's prices before and after, and the median of the file's day.

    A price far from all three is an input error rather than a price.
    """
    prices = price_reports(spark, root)
    lists = collect_price_lists(prices)
    found = records_at(prices, lists, keep=["file_day"]).drop("year_month")
    valid_e10 = prices.where(is_valid_price("e10"))

    # Each found report is itself one of its station's reports, so their neighbours are its neighbours.
    is_found = year_filter("file_day", 2023) & F.col("e10").isin([p for prices_of in lists.values() for p in prices_of])
    stations = F.broadcast(found.select("station_uuid").distinct())  # at most the stations there are
    dated = valid_e10.where(F.col("date").isNotNull()).select("station_uuid", "date", "e10", is_found.alias("_found"))
    reports = by_station_slot(dated.join(stations, "station_uuid", "left_semi"), prices.count() // REPORTS_PER_TASK + 1)
    timed = reports.groupBy("station_uuid", "_slot", "date").agg(F.min("e10").alias("e10"), F.max("_found").alias("_found"))
    within = Window.partitionBy("station_uuid", "_slot").orderBy("date")
    beside = timed.withColumns({"_before": F.lag("e10").over(within), "_after": F.lead("e10").over(within)})
    # Beyond the first and last report of a slot lies the last or first one of another slot.
    kept = beside.where(F.col("_found") | F.col("_before").isNull() | F.col("_after").isNull())
    along = Window.partitionBy("station_uuid").orderBy("date")
    around = kept.select(
        "station_uuid",
        "date",
        "_found",
        F.coalesce("_before", F.lag("e10").over(along)).alias("previous_e10"),
        F.coalesce("_after", F.lead("e10").over(along)).alias("next_e10"),
    ).where("_found")

    days = F.broadcast(found.select("file_day").distinct())
    # Equal prices of a day are counted first, so that only distinct ones are sorted.
    counted = valid_e10.join(days, "file_day", "left_semi").groupBy("file_day", "e10").agg(F.count(F.lit(1)).alias("n"))
    medians = counted.groupBy("file_day").agg(F.percentile("e10", 0.5, F.col("n")).alias("median_e10"))
    joined = found.join(around.drop("_found"), ["station_uuid", "date"], "left").join(medians, "file_day", "left")
    return joined.select(
        "result", "e10_price", "date", "station_uuid", "file_day", "previous_e10", "next_e10", "median_e10"
    )


PRICE_HISTORY_INTERVALS_SQL = f"""
WITH t AS (SELECT station_uuid, fuel, date, min(price) AS price FROM ({LONG_PRICES})
           WHERE station_uuid IS NOT NULL AND {valid('price')} AND {BERLIN_DAY} BETWEEN DATE '2023-01-01' AND DATE '2024-01-31'
           GROUP BY ALL),
c AS (SELECT *, coalesce(price <> lag(price) OVER (PARTITION BY station_uuid, fuel ORDER BY date), true) AS new FROM t),
i AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY station_uuid, fuel ORDER BY date) AS number FROM c)
SELECT station_uuid, fuel, any_value(price) AS price, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY station_uuid, fuel ORDER BY number) AS valid_to, count(*) AS n_reports
FROM i GROUP BY station_uuid, fuel, number
"""

DAILY_PRICE_REVISIONS_SQL = f"""
WITH p AS (SELECT {BERLIN_DAY} AS day, fuel, file_day, price FROM ({LONG_PRICES}) WHERE date IS NOT NULL AND {valid('price')}),
f AS (SELECT day, fuel, file_day, count(*) AS n_new FROM p GROUP BY ALL)
SELECT f.day, f.fuel, f.file_day,
       CAST(row_number() OVER (PARTITION BY f.day, f.fuel ORDER BY f.file_day) AS INTEGER) AS revision,
       n_new, count(*) AS n_reports, avg(price) AS avg_price,
       f.file_day = max(f.file_day) OVER (PARTITION BY f.day, f.fuel) AS is_latest
FROM f JOIN p ON p.day = f.day AND p.fuel = f.fuel AND p.file_day <= f.file_day
GROUP BY f.day, f.fuel, f.file_day, n_new
"""

HIGHEST_E10_EVIDENCE_SQL = f"""
WITH lists AS (SELECT DISTINCT result, e10_price FROM ({HIGHEST_E10_JOB_SQL})),
v AS (SELECT * FROM price_reports WHERE {valid('e10')}),
h AS (SELECT result, e10_price, date, station_uuid, file_day FROM v JOIN lists ON e10 = e10_price
      WHERE file_day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
m AS (SELECT file_day, median(e10) AS median_e10 FROM v GROUP BY file_day)
SELECT h.*,
       (SELECT arg_max(e10, (date, -e10)) FROM v WHERE v.station_uuid = h.station_uuid AND v.date < h.date) AS previous_e10,
       (SELECT arg_min(e10, (date, e10)) FROM v WHERE v.station_uuid = h.station_uuid AND v.date > h.date) AS next_e10,
       median_e10
FROM h JOIN m USING (file_day)
"""
