"""The core analyses on daily CSV files laid out like the publisher's."""

import datetime as dt
import os

import pytest

from fuelbeam import jobs
from fuelbeam.__main__ import main

# Made-up station and price files for the tests.
STATION_HEADER = "uuid,name,brand,street,house_number,post_code,city,latitude,longitude,first_active,openingtimes_json\n"
PRICE_HEADER = "date,station_uuid,diesel,e5,e10,dieselchange,e5change,e10change\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture
def files(tmp_out):
    root = f"{tmp_out}/files"
    for day, rows in {
        "2024-01-14": ["a,A,X,S,1,01067,Nord,47.5,9.0,,", "b,B,Y,S,2,80331,Sued,47.3,11.0,,"],
        "2024-01-15": ["a,A,X,S,1,01067,Nord,47.5,9.0,,", "b,B,Y,S,2,80331,Sued,47.4,11.0,,", "c,C,Z,S,3,20095,Mitte,0,0,,"],
    }.items():
        _write(f"{root}/stations/2024/01/{day}-stations.csv", STATION_HEADER + "\n".join(rows) + "\n")
    _write(
        f"{root}/prices/2024/01/2024-01-15-prices.csv",
        PRICE_HEADER
        + "2024-01-15 08:00:00+01,a,1.699,1.8,1.7,1,0,0\n"
        + "2024-01-15 09:00:00+01,b,1.659,1.8,1.7,1,0,0\n"
        + "2024-01-15 10:00:00+01,zz,0.999,1.8,1.7,1,0,0\n"
        + "2024-01-15 11:00:00+01,a,1.659,1.8,4.999,1,0,0\n",
    )
    return root


def test_southernmost_over_a_window(spark, files):
    result, missing = jobs.southernmost_from_csv(spark, files, dt.date(2024, 1, 16), days=3)
    assert [(r["uuid"], r["latitude"]) for r in result.collect()] == [("b", 47.4), ("a", 47.5)]
    assert len(missing) == 1
    with pytest.raises(FileNotFoundError):
        jobs.southernmost_from_csv(spark, files, dt.date(2023, 1, 1), days=3)


def test_cheapest_diesel_of_a_day(spark, files):
    result, profile = jobs.cheapest_diesel_from_csv(spark, files, dt.date(2024, 1, 16))
    rows = sorted((r["uuid"], r["diesel"]) for r in result.collect())
    assert rows == [("a", 1.659), ("a", 1.699), ("b", 1.659)]
    assert {r["column_name"]: r["non_null"] for r in profile.collect()}["post_code"] == 3
    with pytest.raises(FileNotFoundError):
        jobs.cheapest_diesel_from_csv(spark, files, dt.date(2024, 1, 15))


def test_highest_e10_from_a_glob_and_the_command_line(spark, files, tmp_out):
    result = jobs.highest_e10_from_csv(spark, f"{files}/prices/*/*/*.csv", n=1)
    assert sorted((r["result"], r["e10_price"]) for r in result.collect()) == [
        ("max", 4.999), ("under_threshold", 1.7), ("under_threshold", 1.7), ("under_threshold", 1.7)]
    assert main(["highest-e10", "--input", f"{files}/prices/*/*/*.csv", "--out", f"{tmp_out}/res", "--top-n", "1"]) == 0
    assert spark.read.option("header", True).csv(f"{tmp_out}/res/under_threshold").count() == 3


def test_southernmost_of_downloaded_files(spark, files, tmp_out):
    from fuelbeam.sources.ingest import daily_manifest

    manifest = daily_manifest(spark, f"file://{files}", ["stations"], dt.date(2024, 1, 13), dt.date(2024, 1, 15))
    rows = jobs.refresh_southernmost(manifest, f"{tmp_out}/landing", retries=0).collect()
    assert [(r["section"], r["uuid"], r["latitude"], r["day"]) for r in rows] == [
        ("station", "b", 47.4, None), ("station", "a", 47.5, None), ("failed_day", None, None, dt.date(2024, 1, 13))]
    with pytest.raises(RuntimeError, match="2024-01-13"):
        jobs.refresh_southernmost(manifest.where("day = '2024-01-13'"), f"{tmp_out}/landing", retries=0)


def test_cheapest_diesel_of_downloaded_files(spark, files, tmp_out, capsys):
    from fuelbeam.sources.ingest import daily_manifest

    day = dt.date(2024, 1, 15)
    manifest = daily_manifest(spark, f"file://{files}", ["stations", "prices"], day, day)
    result, profile = jobs.refresh_cheapest_diesel(manifest, f"{tmp_out}/landing", retries=0)
    assert sorted((r["day"], r["uuid"], r["post_code"], r["diesel"]) for r in result.collect()) == [
        (day, "a", "01067", 1.659), (day, "a", "01067", 1.699), (day, "b", "80331", 1.659)]
    assert {r["column_name"]: (r["non_null"], r["n_rows"]) for r in profile.collect()}["date"] == (3, 3)
    with pytest.raises(FileNotFoundError, match="prices .none listed"):
        jobs.refresh_cheapest_diesel(manifest.where("kind = 'stations'"), f"{tmp_out}/landing", retries=0)
    early = daily_manifest(spark, f"file://{files}", ["stations", "prices"], dt.date(2024, 1, 14), dt.date(2024, 1, 14))
    with pytest.raises(FileNotFoundError, match="2024-01-14-prices.csv"):
        jobs.refresh_cheapest_diesel(early, f"{tmp_out}/landing", retries=0)
    assert main(["cheapest-diesel", "--root", f"{tmp_out}/new", "--as-of", "2024-01-16", "--from-url", f"file://{files}"]) == 0
    assert "1.659" in capsys.readouterr().out
    assert main(["southernmost", "--root", f"{tmp_out}/new", "--as-of", "2024-01-16", "--days", "2", "--from-url", f"file://{files}"]) == 0
    assert "47.4" in capsys.readouterr().out
