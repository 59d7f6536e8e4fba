"""Queries over each station's reports in time order.

The previous or next report of a station comes from ``with_neighbour``.
It windows the reports of a station in fixed time slots and stitches them
together, so no task ever holds all reports of a station.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import BERLIN, berlin_day_start_seconds, is_valid_price, local_day
from fuelbeam.operators import with_neighbour
from fuelbeam.plans.sql_parts import BERLIN_DAY, valid
from fuelbeam.schemas import FUELS, PRICE_COLUMNS
from fuelbeam.sources import price_reports


# Length of the time slots that a station's reports are windowed in: a week holds many reports of a
# station, so the slots' edge rows are few, and a small part even of the busiest station's.
SLOT_SECONDS = 7 * 24 * 3600


def by_station_slot(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Add ``_slot``, the time slot of a report, and hash-partition once on (station, slot).

    Every station is cut the same way, however many reports it sends.
    De-duplication, the windows within a slot and the neighbour join all
    accept this partitioning, so the reports cross the network only once.
    Without a number of ``parts``, Spark chooses one.
    """
    keys = ["station_uuid", "_slot"]
    return df.withColumn("_slot", F.floor(F.unix_seconds("date") / SLOT_SECONDS)).repartition(*([parts] if parts else []), *keys)


def lowest_prices_by_time(reports: DataFrame) -> DataFrame:
    """Per station and report time, the lowest valid price of each fuel, partitioned by ``by_station_slot``.

    Reports of one time are merged where they lie side by side, in the order
    that the steps after this one need too. A ``groupBy`` would hold all
    reports of a task in a hash table besides the sorted ones.
    """
    valid = reports.select("station_uuid", "date", *[F.when(is_valid_price(f), F.col(f)).alias(f) for f in FUELS])
    along = Window.partitionBy("station_uuid", "_slot").orderBy("date")
    at_once = along.rangeBetween(Window.currentRow, Window.currentRow)
    lowest = by_station_slot(valid.where(F.coalesce(*FUELS).isNotNull())).select(
        "station_uuid",
        "_slot",
        "date",
        *[F.min(f).over(at_once).alias(f) for f in FUELS],
        F.lag("date").over(along).eqNullSafe(F.col("date")).alias("_repeated"),
    )
    return lowest.where(~F.col("_repeated")).drop("_repeated")


def _distinct_timed_reports(spark: SparkSession, root: str, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Reports with a station and a time, those equal in all ``columns`` once, partitioned by ``by_station_slot``.

    Equal reports are next to each other in the order in which the neighbours
    are looked for, so no table of all reports is needed to find them.
    """
    reports = price_reports(spark, root).where(F.col("station_uuid").isNotNull() & F.col("date").isNotNull())
    others = [c for c in columns if c not in ("station_uuid", "date")]
    along = Window.partitionBy("station_uuid", "_slot").orderBy("date", *others)
    same = [F.lag(c).over(along).eqNullSafe(F.col(c)) for c in ("date", *others)]
    marked = by_station_slot(reports.select(*columns)).withColumn("_repeated", reduce(and_, same))
    return marked.where(~F.col("_repeated")).drop("_repeated")


def price_jump_events(
    spark: SparkSession, root: str, threshold: float = 0.10
) -> DataFrame:
    """Changes of at least ``threshold`` between a station's consecutive valid reports of a fuel."""
    # Reports that differ only in their flags or file hold the same prices, so no jump lies between them.
    reports = _distinct_timed_reports(spark, root, ["station_uuid", "date", *FUELS])
    valid = reports.withColumns(
        {f"{c}_{f}": F.when(is_valid_price(f), F.col(of)) for f in FUELS for c, of in (("price", f), ("date", "date"))}
    )
    found = [f"{c}_{f}" for c in ("price", "date") for f in FUELS]
    paired = with_neighbour(valid, ["station_uuid"], ["date", *FUELS], found, "_slot", skip_nulls=True)
    changes = [
        F.struct(
            F.lit(f).alias("fuel"),
            "date",
            F.col(f"price_{f}").alias("price"),
            F.col(f"prev_date_{f}").alias("previous_date"),
            F.col(f"prev_price_{f}").alias("previous_price"),
            (F.col(f"price_{f}") - F.col(f"prev_price_{f}")).alias("delta"),
        )
        for f in FUELS
    ]
    return paired.select("station_uuid", F.inline(F.array(*changes))).where(F.abs("delta") >= threshold - 1e-9)


def change_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per fuel: how often the published change flag agrees with an actual price change."""
    flags = [f"{f}_change" for f in FUELS]
    reports = _distinct_timed_reports(spark, root).withColumn("_one", F.lit(1))
    # "_one" marks that a previous row exists even when all its prices are null.
    paired = with_neighbour(reports, ["station_uuid"], ["date", *FUELS, *flags], [*FUELS, "_one"], "_slot")
    per_fuel = F.array(
        *[
            F.struct(
                F.lit(f).alias("fuel"),
                F.col(f"{f}_change").alias("flag"),
                (~F.col(f).eqNullSafe(F.col(f"prev_{f}"))).alias("changed"),
            )
            for f in FUELS
        ]
    )
    rows = paired.where(F.col("prev__one").isNotNull()).select(F.inline(per_fuel)).where(F.col("flag").isNotNull())
    return rows.groupBy("fuel").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(((F.col("flag") == 1) & F.col("changed")) | ((F.col("flag") == 0) & ~F.col("changed"))).alias("n_agree"),
        F.count_if((F.col("flag") == 1) & ~F.col("changed")).alias("n_flag_without_change"),
        F.count_if((F.col("flag") == 0) & F.col("changed")).alias("n_change_without_flag"),
        F.count_if(~F.col("flag").isin(0, 1)).alias("n_other"),
    )


def berlin_range(first: dt.date, last: dt.date):
    """Start of the first and end of the last German day, as instants."""
    tz = ZoneInfo(BERLIN)
    start = dt.datetime.combine(first, dt.time(0), tzinfo=tz)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0), tzinfo=tz)
    return F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")


def reporting_gaps(
    spark: SparkSession,
    root: str,
    first: dt.date = dt.date(2023, 1, 1),
    last: dt.date = dt.date(2024, 1, 31),
    min_gap: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Periods longer than ``min_gap`` in which a station sent no report (German days first..last)."""
    start, end = berlin_range(first, last)
    reports = price_reports(spark, root).where(
        F.col("station_uuid").isNotNull() & (F.col("date") >= start) & (F.col("date") < end)
    )
    times = by_station_slot(reports.select("station_uuid", "date")).distinct()
    paired = with_neighbour(times, ["station_uuid"], ["date"], ["date"], "_slot")
    micros = F.unix_micros("date") - F.unix_micros("prev_date")
    return paired.where(micros > int(min_gap.total_seconds() * 1_000_000)).select(
        "station_uuid",
        F.col("prev_date").alias("gap_start"),
        F.col("date").alias("gap_end"),
        (micros / 3.6e9).alias("gap_hours"),
    )


def time_weighted_daily_price(
    spark: SparkSession,
    root: str,
    first: dt.date = dt.date(2023, 1, 1),
    last: dt.date = dt.date(2024, 1, 31)
) -> DataFrame:
    """Time-weighted average diesel price per station and German day.

    Each price holds from its report until the station's next valid report
    (or the end of the range). Every holding interval is cut at German
    midnights (days of 23, 24 or 25 hours) and the pieces are summed per day.
    """
    start, end = berlin_range(first, last)
    valid = price_reports(spark, root).where(
        F.col("station_uuid").isNotNull() & (F.col("date") >= start) & (F.col("date") < end) & is_valid_price("diesel")
    )
    reports = by_station_slot(valid).groupBy("station_uuid", "_slot", "date").agg(F.min("diesel").alias("price"))
    held = with_neighbour(reports, ["station_uuid"], ["date"], ["date"], "_slot", direction="next")
    held = held.withColumn("_until", F.coalesce(F.col("next_date"), end))
    t0 = F.unix_micros("date") / 1e6
    t1 = F.unix_micros("_until") / 1e6
    days = F.sequence(local_day("date"), local_day(F.col("_until") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 DAY"))
    pieces = held.select("station_uuid", "price", t0.alias("_t0"), t1.alias("_t1"), F.explode(days).alias("day"))
    day_start = berlin_day_start_seconds("day")
    day_end = berlin_day_start_seconds(F.date_add("day", 1))
    overlap = F.least(F.col("_t1"), day_end) - F.greatest(F.col("_t0"), day_start)
    pieces = pieces.withColumn("_s", overlap).where(F.col("_s") > 0)
    return (
        pieces.groupBy("station_uuid", "day")
        .agg((F.sum(F.col("price") * F.col("_s")) / F.sum("_s")).alias("twap_diesel"), F.sum("_s").alias("_covered"))
        .select("station_uuid", "day", "twap_diesel", F.round("_covered").cast("long").alias("covered_seconds"))
    )


_ORDER_PRICES = "date ASC NULLS FIRST, diesel ASC NULLS FIRST, e5 ASC NULLS FIRST, e10 ASC NULLS FIRST"

PRICE_JUMP_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM price_reports WHERE station_uuid IS NOT NULL AND date IS NOT NULL),
l AS (SELECT *, 'diesel' AS fuel, diesel AS price FROM d UNION ALL SELECT *, 'e5', e5 FROM d UNION ALL SELECT *, 'e10', e10 FROM d),
w AS (SELECT station_uuid, fuel, date, price,
             lag(date) OVER (PARTITION BY station_uuid, fuel ORDER BY {_ORDER_PRICES}) AS previous_date,
             lag(price) OVER (PARTITION BY station_uuid, fuel ORDER BY {_ORDER_PRICES}) AS previous_price
      FROM l WHERE {valid('price')})
SELECT station_uuid, fuel, date, price, previous_date, previous_price, price - previous_price AS delta
FROM w WHERE previous_price IS NOT NULL AND abs(price - previous_price) >= 0.10 - 1e-9
"""

CHANGE_FLAG_CONSISTENCY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM price_reports WHERE station_uuid IS NOT NULL AND date IS NOT NULL),
w AS (SELECT *, row_number() OVER o AS rn, lag(diesel) OVER o AS pd, lag(e5) OVER o AS p5, lag(e10) OVER o AS p10
      FROM d WINDOW o AS (PARTITION BY station_uuid ORDER BY {_ORDER_PRICES}, diesel_change ASC NULLS FIRST,
                          e5_change ASC NULLS FIRST, e10_change ASC NULLS FIRST)),
c AS (
  SELECT 'diesel' AS fuel, diesel_change AS flag, diesel IS DISTINCT FROM pd AS changed FROM w WHERE rn > 1
  UNION ALL SELECT 'e5', e5_change, e5 IS DISTINCT FROM p5 FROM w WHERE rn > 1
  UNION ALL SELECT 'e10', e10_change, e10 IS DISTINCT FROM p10 FROM w WHERE rn > 1)
SELECT fuel, count(*) AS n_compared,
       count(*) FILTER (WHERE (flag = 1 AND changed) OR (flag = 0 AND NOT changed)) AS n_agree,
       count(*) FILTER (WHERE flag = 1 AND NOT changed) AS n_flag_without_change,
       count(*) FILTER (WHERE flag = 0 AND changed) AS n_change_without_flag,
       count(*) FILTER (WHERE flag NOT IN (0, 1)) AS n_other
FROM c WHERE flag IS NOT NULL GROUP BY fuel
"""

REPORTING_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT station_uuid, date FROM price_reports
           WHERE station_uuid IS NOT NULL AND {BERLIN_DAY} BETWEEN DATE '2023-01-01' AND DATE '2024-01-31'),
w AS (SELECT *, lag(date) OVER (PARTITION BY station_uuid ORDER BY date) AS p FROM t)
SELECT station_uuid, p AS gap_start, date AS gap_end, (epoch_us(date) - epoch_us(p)) / 3.6e9 AS gap_hours
FROM w WHERE epoch_us(date) - epoch_us(p) > 86400000000
"""

TIME_WEIGHTED_DAILY_PRICE_SQL = f"""
WITH r AS (SELECT station_uuid, date, min(diesel) AS p FROM price_reports
           WHERE station_uuid IS NOT NULL AND {BERLIN_DAY} BETWEEN DATE '2023-01-01' AND DATE '2024-01-31'
             AND {valid('diesel')} GROUP BY 1, 2),
s AS (SELECT *, coalesce(lead(date) OVER (PARTITION BY station_uuid ORDER BY date),
                         timezone('Europe/Berlin', TIMESTAMP '2024-02-01 00:00:00')) AS nxt FROM r),
d AS (SELECT s.*, CAST(unnest(generate_series(CAST(timezone('Europe/Berlin', date) AS DATE),
                                              CAST(timezone('Europe/Berlin', nxt - INTERVAL 1 MICROSECOND) AS DATE),
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM s),
o AS (SELECT station_uuid, day, p,
             epoch(least(nxt, timezone('Europe/Berlin', CAST(day + 1 AS TIMESTAMP))))
               - epoch(greatest(date, timezone('Europe/Berlin', CAST(day AS TIMESTAMP)))) AS secs FROM d)
SELECT station_uuid, day, sum(p * secs) / sum(secs) AS twap_diesel, CAST(round(sum(secs)) AS BIGINT) AS covered_seconds
FROM o WHERE secs > 0 GROUP BY 1, 2
"""
