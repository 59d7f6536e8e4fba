"""Small invented inputs for rules that the stored tables rarely exercise."""

import datetime as dt

from fuelbeam.plans import loading, market
from fuelbeam.schemas import PRICE_SCHEMA
from fuelbeam.sources.landed import parse_price_lines, price_line_faults


def test_only_one_trailing_carriage_return_is_removed(spark):
    head, body = "date,station_uuid,diesel", "2023-01-06 00:00:10+01,s,1.5,1.6,1.7,1,0,1"
    lines = spark.createDataFrame(
        [("2023-01-06-prices.csv", i, text) for i, text in enumerate([head, body + "\r", body + "\r\r"], 1)],
        "path string, line_no int, line string",
    )
    flags = {r["line_no"]: r["e10_change"] for r in parse_price_lines(lines).collect()}
    assert flags == {2: 1, 3: None}
    assert [(r["line_no"], r["reason"]) for r in price_line_faults(lines).collect()] == [(3, "bad_number")]


def test_equal_hourly_means_take_the_earliest_hour(spark, tmp_out):
    day = dt.date(2023, 3, 1)
    rows = [
        (dt.datetime(2023, 3, 1, hour, minute), "s", 1.789, None, None, 0, 0, 0, day)
        for hour in range(3, 12)
        for minute in range(1 + (hour * 7) % 11)
    ]
    spark.createDataFrame(rows, PRICE_SCHEMA).write.parquet(f"{tmp_out}/price_reports.parquet")
    assert market.cheapest_hour_per_station(spark, tmp_out).first()["best_hour"] == 4


def test_a_day_reloaded_without_rows_becomes_empty(spark, tmp_out):
    days = [dt.date(2023, 5, 1), dt.date(2023, 5, 2)]
    rows = spark.createDataFrame([(dt.datetime(2023, 5, d.day, 9), "s", 1.5, 1.6, 1.7, 0, 0, 0, d) for d in days], PRICE_SCHEMA)
    loader = loading.PriceTableLoader(spark, f"{tmp_out}/prices")
    loader.load(rows, days)
    loader.load(rows.where("station_uuid = 'none'"), days[:1], reload=True)
    assert [r["file_day"] for r in loading.PriceTableLoader(spark, f"{tmp_out}/prices").read().collect()] == days[1:]


def test_quarantine_loads_the_other_lines(spark, data_root, tmp_out):
    root = f"{data_root}/odd"
    for query, folder in ((loading.quarantine_price_lines, "p"), (loading.quarantine_station_lines, "s")):
        bad = query(spark, root, f"{tmp_out}/{folder}")
        good = spark.read.parquet(f"{tmp_out}/{folder}/loaded")
        assert bad.count() > 0 and good.count() > 0
        assert good.join(bad, ["path", "line_no"]).count() == 0
