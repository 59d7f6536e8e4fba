import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelbeam.plans import highest_e10 as h
from fuelbeam.schemas import PRICE_SCHEMA
from fuelbeam.sinks import read_by_month
from tests.oracle import assert_same

# Invented reports: three stations share no price, two share the highest one.


def _report(month, day, station, e10, file_day=None):
    when = dt.datetime(2023, month, day, 9, 30)
    return (when, station, 1.5, 1.6, e10, 0, 0, 1, file_day or when.date())


NORTH = _report(3, 14, "station-north", 2.119)
SOUTH = _report(10, 2, "station-south", 2.119)
HARBOUR = _report(5, 27, "station-harbour", 1.989)
VILLAGE = _report(3, 15, "station-village", 1.679)


def _prices(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def _by_result(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["result"], []).append((r["e10_price"], r["station_uuid"], r["year_month"]))
    return {k: sorted(v) for k, v in out.items()}


def test_every_holder_of_a_top_price_is_returned(spark):
    cheaper = _report(7, 1, "station-cheap", 1.559)
    prices = _prices(spark, [cheaper, VILLAGE, SOUTH, HARBOUR, NORTH])
    assert h.collect_price_lists(prices, n=2, ceiling=2.0) == {"max": [2.119, 1.989], "under_threshold": [1.989, 1.679]}
    res = _by_result(h.run_highest_e10_job(prices, n=2, ceiling=2.0))
    assert res["max"] == [
        (1.989, "station-harbour", "2023-05"), (2.119, "station-north", "2023-03"), (2.119, "station-south", "2023-10"),
    ]
    assert res["under_threshold"] == [(1.679, "station-village", "2023-03"), (1.989, "station-harbour", "2023-05")]


@pytest.mark.parametrize("invalid", [None, float("nan"), 0.0, -2.5])
def test_invalid_prices_never_count(spark, invalid):
    prices = _prices(spark, [HARBOUR, _report(6, 6, "station-broken", invalid)])
    assert h.collect_price_lists(prices, n=5) == {"max": [1.989], "under_threshold": [1.989]}
    assert {r["station_uuid"] for r in h.run_highest_e10_job(prices, n=5).collect()} == {"station-harbour"}


def test_limit_counts_distinct_values(spark):
    rows = [_report(3, 14, "station-north", p) for p in (2.0, 2.0, 1.9, 1.8, 1.7)]
    res = _by_result(h.run_highest_e10_job(_prices(spark, rows), n=2, ceiling=None))
    assert [r[0] for r in res["max"]] == [1.9, 2.0, 2.0]


def test_ceiling_is_strict_unless_inclusive(spark):
    rows = [_report(3, 14, "station-north", p) for p in (2.999, 3.0, 4.999)]
    prices = _prices(spark, rows)
    assert h.collect_price_lists(prices, n=1)["under_threshold"] == [2.999]
    assert h.collect_price_lists(prices, n=1, inclusive=True)["under_threshold"] == [3.0]


def test_no_valid_price_fails(spark):
    prices = _prices(spark, [_report(3, 14, "station-north", None)])
    with pytest.raises(ValueError):
        h.run_highest_e10_job(prices)
    with pytest.raises(ValueError):
        h.collect_price_lists(_prices(spark, [NORTH]), n=0)


def test_year_is_a_file_day_filter(spark):
    late = (dt.datetime(2024, 1, 2), "x", 1.0, 1.0, 2.5, 0, 0, 0, dt.date(2024, 1, 2))
    prices = _prices(spark, [NORTH, late])
    assert h.collect_price_lists(prices, n=1)["max"] == [2.119]
    assert h.collect_price_lists(prices, n=1, year=None)["max"] == [2.5]


def test_nothing_below_ceiling_gives_empty_result_with_columns(spark, tmp_out):
    prices = _prices(spark, [_report(3, 14, "station-north", 4.5)])
    res = h.run_highest_e10_job(prices, output=tmp_out, n=3, ceiling=3.0)
    assert res.where(F.col("result") == "under_threshold").count() == 0
    back = spark.read.option("header", True).csv(f"{tmp_out}/max")
    assert back.columns == ["e10_price", "date", "station_uuid", "year_month"]
    assert back.count() == 1


def test_write_is_one_file_and_overwrites(spark, tmp_out):
    import glob

    prices = _prices(spark, [NORTH, SOUTH, HARBOUR, VILLAGE])
    for _ in range(2):
        h.run_highest_e10_job(prices, output=tmp_out + "/", n=3, ceiling=2.0)
    assert len(glob.glob(f"{tmp_out}/max/part-*.csv")) == 1
    assert spark.read.option("header", True).csv(f"{tmp_out}/max").count() == 4


def test_month_folders_round_trip(spark, tmp_out):
    from fuelbeam.sinks import write_by_month

    rows = h.run_highest_e10_job(_prices(spark, [NORTH, SOUTH, HARBOUR, VILLAGE]), n=3, ceiling=None)
    rows = rows.where(F.col("result") == "max").drop("result")
    for path in (tmp_out, tmp_out + "/"):
        write_by_month(rows, path)
    schema = h.RESULT_SCHEMA
    back = read_by_month(spark, tmp_out, type(schema)([f for f in schema.fields if f.name != "result"]))
    assert back.count() == 4
    assert sorted(r["year_month"] for r in back.collect()) == ["2023-03", "2023-03", "2023-05", "2023-10"]
    assert {r["date"] for r in back.collect()} == {NORTH[0], SOUTH[0], HARBOUR[0], VILLAGE[0]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(h.highest_e10_job(spark, root), root, h.HIGHEST_E10_JOB_SQL)
    assert_same(h.highest_e10_price_list(spark, root), root, h.HIGHEST_E10_PRICE_LIST_SQL)
    assert_same(h.top_price_summary(spark, root), root, h.TOP_PRICE_SUMMARY_SQL)
    assert_same(h.monthly_highest_e10(spark, root), root, h.MONTHLY_HIGHEST_E10_SQL)
    assert_same(h.write_results_by_month(spark, root), root, h.WRITE_RESULTS_BY_MONTH_SQL)
    assert_same(h.highest_e10_records(h.price_reports(spark, root)), root, h.HIGHEST_E10_JOB_SQL)


def test_writer_refuses_to_replace_a_foreign_folder(spark, tmp_out):
    import os

    from fuelbeam.sinks import write_single_csv

    os.makedirs(f"{tmp_out}/data")
    with open(f"{tmp_out}/data/keep.txt", "w") as fh:
        fh.write("not a result")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        write_single_csv(df, f"{tmp_out}/data")
    assert os.path.exists(f"{tmp_out}/data/keep.txt")
    write_single_csv(df, f"{tmp_out}/fresh")
    write_single_csv(df, f"{tmp_out}/fresh/")
