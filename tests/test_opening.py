"""Prices while open, minute by minute, around a night with a clock change."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from fuelbeam.plans.opening import lowest_price_while_open

BERLIN = ZoneInfo("Europe/Berlin")
HOURS = {  # made-up opening hours: (days, start, end)
    "night": [(127, "22:00", "02:30")],
    "split": [(31, "06:00", "12:00"), (31, "11:00", "14:00"), (64, "02:15", "03:00"), (64, "x", "09:00")],
    "whole": [(96, "00:00", "24:00")],
    "never": [(0, "06:00", "20:00")],
    "unknown": [],
}


def _text(periods):
    entries = [f'{{"applicable_days":{days},"periods":[{{"startp":"{a}","endp":"{b}"}}]}}' for days, a, b in periods]
    return f'{{"openingTimes":[{",".join(entries)}]}}'


def _is_open(periods, clock):
    if not periods:
        return True
    for days, a, b in periods:
        if a == "x":
            continue
        start, end = (int(t[:2]) * 60 + int(t[3:]) for t in (a, b))
        end += 1440 * (end <= start)
        for back in (0, 1):
            if days >> (clock.weekday() - back) % 7 & 1 and start <= clock.hour * 60 + clock.minute + 1440 * back < end:
                return True
    return False


def test_lowest_price_while_open(spark, tmp_out):
    draw = random.Random(4)
    first, last = dt.date(2023, 10, 27), dt.date(2023, 10, 31)
    start = dt.datetime(2023, 10, 27, tzinfo=BERLIN).astimezone(dt.timezone.utc)
    minutes = 5 * 1440 + 60  # the clock goes back by an hour on the 29th
    rows = []
    for uuid in [*HOURS, "unlisted"]:
        for at in sorted(draw.sample(range(minutes), 25)):
            rows += [(start + dt.timedelta(minutes=at), uuid, draw.choice([1.5, 1.6, 1.7, 1.8, 0.0, None]))] * draw.choice([1, 1, 2])
            rows.append((start + dt.timedelta(minutes=at), uuid, 1.9))
    columns = "date timestamp, station_uuid string, diesel double"
    others = "0D AS e5, 0D AS e10, 0 AS diesel_change, 0 AS e5_change, 0 AS e10_change, DATE'2023-10-29' AS file_day"
    spark.createDataFrame(rows, columns).selectExpr("date", "station_uuid", "diesel", *others.split(", ")).write.parquet(f"{tmp_out}/price_reports.parquet")
    listed = spark.createDataFrame([(uuid, _text(p)) for uuid, p in HOURS.items()], "uuid string, openingtimes_json string")
    texts = [f"CAST(NULL AS STRING) AS {c}" for c in ("name", "brand", "street", "house_number", "post_code", "city", "latitude", "longitude")]
    listed.selectExpr("uuid", *texts, "TIMESTAMP'2020-01-01' AS first_active", "openingtimes_json", "DATE'2023-10-31' AS day").write.parquet(
        f"{tmp_out}/station_snapshots.parquet"
    )

    prices, expected = {}, {}
    for at, uuid, price in rows:
        if price:
            prices[uuid, at] = min(price, prices.get((uuid, at), 9))
    for uuid, periods in HOURS.items():
        price = None
        for minute in range(minutes):
            now = start + dt.timedelta(minutes=minute)
            price = prices.get((uuid, now), price)
            clock = now.astimezone(BERLIN)
            if price and _is_open(periods, clock):
                seconds, lowest = expected.get((uuid, clock.date()), (0, 9))
                expected[uuid, clock.date()] = seconds + 60, min(lowest, price)
    found = lowest_price_while_open(spark, tmp_out, first, last).collect()
    assert {(r["uuid"], r["day"]): (r["open_seconds"], r["lowest_price"]) for r in found} == expected
    assert all(r["hours_known"] == (r["uuid"] != "unknown") for r in found)
