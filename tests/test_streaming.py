"""Streaming jobs against batch reference SQL, with files in any order and a stop and restart between them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelbeam.sources import price_reports
from fuelbeam.streaming import prices as sp
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streams_match_batch_sql(spark, data_root, scale, tmp_out):
    root = f"{data_root}/{scale}"
    assert_same(sp.streaming_latest_prices(spark, root, f"{tmp_out}/a"), root, sp.STREAMING_LATEST_PRICES_SQL)
    assert_same(sp.streaming_hourly_prices(spark, root, f"{tmp_out}/b"), root, sp.STREAMING_HOURLY_PRICES_SQL)
    assert_same(sp.streaming_price_alerts(spark, root, f"{tmp_out}/c"), root, sp.STREAMING_PRICE_ALERTS_SQL)


def test_files_newest_first_with_restart_and_repeated_delivery(spark, data_root, tmp_out):
    root = f"{data_root}/odd"
    month = F.date_format("file_day", "yyyy-MM")
    prices = price_reports(spark, root)
    months = [r["m"] for r in prices.select(month.alias("m")).distinct().orderBy(F.desc("m")).collect()]
    half = len(months) // 2
    jobs = {"latest": sp.maintain_latest_prices, "hourly": sp.maintain_hourly_prices, "alerts": sp.maintain_price_alerts}
    # The newest months land first; the jobs stop after each wave and restart on their checkpoints.
    for wave in (months[:half], months[half:]):
        for m in wave:
            prices.where(month == m).coalesce(1).write.parquet(f"{tmp_out}/landing/{m}")
        for name, maintain in jobs.items():
            stream = sp.folder_stream(spark, f"{tmp_out}/landing/*", max_files=2)
            maintain(stream, f"{tmp_out}/{name}/out", f"{tmp_out}/{name}/checkpoint")
    assert_same(sp.read_latest_prices(spark, f"{tmp_out}/latest/out"), root, sp.STREAMING_LATEST_PRICES_SQL)
    assert_same(sp.read_hourly_prices(spark, f"{tmp_out}/hourly/out"), root, sp.STREAMING_HOURLY_PRICES_SQL)
    assert_same(sp.read_price_alerts(spark, f"{tmp_out}/alerts/out"), root, sp.STREAMING_PRICE_ALERTS_SQL)
    # The oldest month is delivered again: no alert is raised twice.
    prices.where(month == months[-1]).coalesce(1).write.parquet(f"{tmp_out}/landing/again")
    stream = sp.folder_stream(spark, f"{tmp_out}/landing/*")
    sp.maintain_price_alerts(stream, f"{tmp_out}/alerts/out", f"{tmp_out}/alerts/checkpoint")
    assert_same(sp.read_price_alerts(spark, f"{tmp_out}/alerts/out"), root, sp.STREAMING_PRICE_ALERTS_SQL)


def test_each_silence_raises_one_alarm_across_restarts(spark, tmp_out):
    """Files arrive day by day over two runs, with a late report and a repeated row; the second run goes on where the first stopped."""
    from fuelbeam.schemas import PRICE_SCHEMA
    from fuelbeam.streaming import silence

    def land(day, reports):
        rows = [(dt.datetime(2024, 1, d, hour, tzinfo=dt.timezone.utc), uuid, 1.7, 1.8, 1.75, 1, 0, 0, dt.date(2024, 1, day)) for uuid, d, hour in reports]
        spark.createDataFrame(rows, PRICE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/price_reports.parquet")

    def run():
        silence.maintain_silence_alarms(sp.table_stream(spark, tmp_out, max_files=1), f"{tmp_out}/sink", f"{tmp_out}/checkpoint")
        return sorted((r["station_uuid"], r["alarm_day"].day) for r in silence.read_alarms(spark, f"{tmp_out}/sink").collect())

    land(2, [("a", 2, 8), ("b", 2, 8), ("b", 2, 8), ("c", 2, 9), ("c", 9, 9)])
    land(3, [("a", 3, 8)])
    assert run() == [("b", 3), ("c", 3)]
    land(4, [("a", 4, 8), ("b", 3, 9)])  # late: b stays silent
    land(6, [("b", 6, 8), ("d", 6, 8)])
    assert run() == [("a", 6), ("b", 3), ("c", 3)]
    ends = {(r["station_uuid"], r["alarm_day"].day): r["ended_day"] for r in silence.silences(silence.read_days(spark, f"{tmp_out}/sink")).collect()}
    assert ends == {("a", 6): None, ("b", 3): dt.date(2024, 1, 6), ("c", 3): None}
