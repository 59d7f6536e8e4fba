"""Landed-line parsing and loading, checked against a plain-Python parse of the same lines."""

import csv
import datetime as dt
import re

import pytest

from fuelbeam.plans import loading
from fuelbeam.plans.highest_e10 import HIGHEST_E10_JOB_SQL
from fuelbeam.sources import price_lines, station_lines
from fuelbeam.sources.landed import (
    clean_price_lines,
    parse_price_lines,
    parse_station_lines,
    price_line_faults,
    station_line_faults,
)
from tests.oracle import assert_same

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2})?$")


def _fields(text):
    return next(csv.reader([text], doublequote=True))


def _time(v):
    if v is None or not TIME.match(v):
        return None
    off = int(v[19:]) if len(v) > 19 else 0
    try:
        local = dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return local - dt.timedelta(hours=off)


def _num(v):
    if v == "NaN":
        return "nan"
    return float(v) if v is not None and NUM.match(v) else None


def _flag(v):
    return int(v) if v is not None and re.match(r"^[+-]?[0-9]+$", v) else None


def _expected_prices(rows):
    out = {}
    for path, line_no, line in rows:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        f = [x if x != "" else None for x in _fields(text)] + [None] * 8
        day = dt.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})[^/]*$", path).group(1))
        out[(path, line_no)] = (_time(f[0]), f[1], _num(f[2]), _num(f[3]), _num(f[4]), _flag(f[5]), _flag(f[6]), _flag(f[7]), day)
    return out


def _norm(v):
    if isinstance(v, float) and v != v:
        return "nan"
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_lines_parse_like_plain_python(spark, data_root, scale):
    lines = price_lines(spark, f"{data_root}/{scale}")
    raw = [(r["path"], r["line_no"], r["line"]) for r in lines.collect()]
    want = _expected_prices(raw)
    got = {(r["path"], r["line_no"]): tuple(_norm(v) for v in r[2:]) for r in parse_price_lines(lines).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_price_quarantine_reasons(spark):
    # Made-up landed lines covering each fault once.
    rows = [
        ("l/prices/2023/01/2023-01-02-prices.csv", 1, "date,station_uuid,diesel,e5,e10,dieselchange,e5change,e10change"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 2, "2023-01-02 10:00:00+01,abc,1.5,1.6,1.7,1,0,1"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 3, "2023-01-02 10:00:00+01,abc,1.5,1.6,1.7"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 4, "2023-01-02T10:00:00Z,abc,1.5,1.6,1.7,1,0,1"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 5, "2023-02-30 10:00:00+01,abc,1.5,1.6,1.7,1,0,1"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 6, "2023-01-02 10:00:00+01,,1.5,1.6,1.7,1,0,1"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 7, '2023-01-02 10:00:00+01,abc,"1,5",1.6,1.7,1,0,1'),
        ("l/prices/2023/01/2023-01-02-prices.csv", 8, "2023-01-02 10:00:00+01,abc,NaN,1.6,1.7,1,0,1\r"),
        ("l/prices/2023/01/2023-01-02-prices.csv", 9, ""),
        ("l/prices/2023/01/2023-01-02-prices.csv", 10, "2023-01-02 10:00:00,abc,1.5,,1.7,1,,1"),
    ]
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, path string, line_no int, line string")
    faults = {r["line_no"]: r["reason"] for r in price_line_faults(lines).collect()}
    assert faults == {3: "field_count", 4: "bad_date", 5: "bad_date", 6: "missing_station", 7: "bad_number"}
    parsed = {r["line_no"]: r for r in parse_price_lines(lines).collect()}
    assert set(parsed) == {2, 3, 4, 5, 6, 7, 8, 10}
    assert parsed[10]["date"] == dt.datetime(2023, 1, 2, 10, 0) and parsed[10]["e5"] is None
    assert parsed[2]["date"] == dt.datetime(2023, 1, 2, 9, 0) and parsed[2]["file_day"] == dt.date(2023, 1, 2)
    assert parsed[7]["diesel"] is None and parsed[3]["e10_change"] is None
    assert parsed[8]["diesel"] != parsed[8]["diesel"]
    assert {r["line_no"] for r in clean_price_lines(lines).collect()} == {2, 8, 10}


def test_station_lines_bind_by_header(spark):
    # Made-up station files: one with the usual header, one reordered with an extra column and a BOM.
    a = "l/stations/2024/01/2024-01-02-stations.csv"
    b = "l/stations/2024/01/2024-01-03-stations.csv"
    rows = [
        (a, 1, "uuid,name,brand,street,house_number,post_code,city,latitude,longitude,first_active,openingtimes_json"),
        (a, 2, '00000000-0000-0000-0000-00000000000a,"A ""B"", Süd",NA,S,1,01067,C,47.1,9.1,2020-01-01 00:00:00+01,"{""x"":1}"'),
        (a, 3, "00000000-0000-0000-0000-00000000000b,N,B,S,1,1067,C,abc,9.1,,\r"),
        (b, 1, "﻿uuid,name,brand,street,house_number,city,post_code,longitude,latitude,openingtimes_json,region"),
        (b, 2, "00000000-0000-0000-0000-00000000000C,N2,,S,2,City,12345,9.5,48.5,{},R"),
        (b, 3, "not-a-uuid,N3,B,S,2,City,12345,9.5,48.5,{},R"),
        (b, 4, "00000000-0000-0000-0000-00000000000d,N4"),
    ]
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, path string, line_no int, line string")
    got = {(r["path"], r["line_no"]): r for r in parse_station_lines(lines).collect()}
    r = got[(a, 2)]
    assert (r["name"], r["brand"], r["post_code"], r["openingtimes_json"]) == ('A "B", Süd', "NA", "01067", '{"x":1}')
    assert got[(a, 3)]["first_active"] is None and got[(a, 3)]["latitude"] == "abc"
    r = got[(b, 2)]
    assert (r["uuid"], r["latitude"], r["longitude"], r["post_code"], r["brand"], r["first_active"]) == (
        "00000000-0000-0000-0000-00000000000C", "48.5", "9.5", "12345", None, None)
    assert r["day"] == dt.date(2024, 1, 3)
    faults = {r["line_no"] + (10 if r["path"] == b else 0): r["reason"] for r in station_line_faults(lines).collect()}
    assert faults == {3: "bad_coordinates", 13: "bad_uuid", 14: "field_count"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_lines_parse_like_plain_python(spark, data_root, scale):
    lines = station_lines(spark, f"{data_root}/{scale}")
    raw = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    headers = {p: l.lstrip("﻿").rstrip("\r").split(",") for p, n, l in raw if n == 1}
    want = {}
    for path, n, line in raw:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "":
            continue
        f = _fields(text)
        row = dict(zip(headers[path], f))
        want[(path, n)] = tuple((row.get(c) or None) for c in ["uuid", "name", "brand", "post_code", "latitude", "openingtimes_json"])
    got = {(r["path"], r["line_no"]): (r["uuid"], r["name"], r["brand"], r["post_code"], r["latitude"], r["openingtimes_json"])
           for r in parse_station_lines(lines).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_log_queries(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(loading.redact_fetch_errors(spark, root), root, loading.REDACT_FETCH_ERRORS_SQL)
    assert_same(loading.fetch_retry_summary(spark, root), root, loading.FETCH_RETRY_SUMMARY_SQL)
    assert_same(loading.load_report(spark, root), root, loading.LOAD_REPORT_SQL)
    assert_same(loading.scan_day_window(spark, root), root, loading.SCAN_DAY_WINDOW_SQL)


def test_no_password_survives(spark, data_root):
    root = f"{data_root}/sf0.01"
    log = spark.read.parquet(f"{root}/fetch_log.parquet")
    secrets = {m.group(1) for r in log.where("error is not null").collect() for m in re.finditer(r"://[^:/\s@]+:([^@/\s]+)@", r["error"])}
    assert secrets
    for r in loading.redact_fetch_errors(spark, root).where("error_redacted is not null").collect():
        assert not any(s in r["error_redacted"] for s in secrets)


def test_load_report_policy(spark, data_root):
    root = f"{data_root}/sf0.01"
    report = loading.load_report_table(spark, root)
    failed = loading.check_load_report(report, "skip")
    assert any(str(r["day"]) == "2023-07-19" for r in failed)
    with pytest.raises(RuntimeError):
        loading.check_load_report(report, "fail")
    empty = loading.load_report_table(spark, root, {"stations": (dt.date(2030, 1, 1), dt.date(2030, 1, 2))})
    with pytest.raises(RuntimeError):
        loading.check_load_report(empty, "skip")


def test_incremental_load_resumes_and_replaces(spark, data_root, tmp_out):
    root = f"{data_root}/sf0.01"
    prices = loading.price_reports(spark, root)
    days = sorted(r["file_day"] for r in prices.select("file_day").distinct().collect())
    loader = loading.PriceTableLoader(spark, f"{tmp_out}/t")
    assert loader.load(prices, days[:5]) == days[:5]
    # A restart after a stop: the same call again writes nothing new.
    assert loading.PriceTableLoader(spark, f"{tmp_out}/t").load(prices, days[:5]) == []
    loader.load(prices, days[3:8], reload=True)
    loader.load(prices, days)
    assert_same(loader.read(), root, loading.INCREMENTAL_PRICE_LOAD_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_highest_e10_from_files_matches_typed_parse(spark, data_root, scale, tmp_path):
    root = f"{data_root}/{scale}"
    parsed = parse_price_lines(price_lines(spark, root)).drop("path", "line_no")
    folder = str(tmp_path / "typed")
    parsed.write.parquet(f"{folder}/price_reports.parquet")
    assert_same(loading.highest_e10_from_files(spark, root), folder, HIGHEST_E10_JOB_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_parsers_match_reference_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(loading.load_price_files(spark, root), root, loading.LOAD_PRICE_FILES_SQL)
    assert_same(loading.quarantine_price_lines(spark, root), root, loading.QUARANTINE_PRICE_LINES_SQL)
    assert_same(loading.load_station_files(spark, root), root, loading.LOAD_STATION_FILES_SQL)
    assert_same(loading.quarantine_station_lines(spark, root), root, loading.QUARANTINE_STATION_LINES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_highest_e10_from_files_matches_reference_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(loading.highest_e10_from_files(spark, root), root, loading.HIGHEST_E10_FROM_FILES_SQL)


def test_load_with_quarantine_tables(spark, data_root, tmp_out):
    root = f"{data_root}/sf0.01"
    lines = price_lines(spark, root)
    loading.write_with_quarantine(clean_price_lines(lines), price_line_faults(lines), f"{tmp_out}/prices", f"{tmp_out}/bad")
    good = spark.read.parquet(f"{tmp_out}/prices").count()
    bad = spark.read.parquet(f"{tmp_out}/bad").count()
    assert good + bad == parse_price_lines(lines).count() and bad > 0
