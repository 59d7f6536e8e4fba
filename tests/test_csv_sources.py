"""CSV file scans: positional price files, header-bound station files, day windows."""

import datetime as dt
import os

from fuelbeam.sources.csv_files import (
    daily_file_paths,
    read_price_csv,
    read_price_window,
    read_station_csv,
    staged_price_paths,
    window_days,
)

# Invented report lines: one with an hour offset, one without and with an empty price, one cut short with junk.
HEADER = "date,station_uuid,diesel,e5,e10,dieselchange,e5change,e10change\n"
LINES = [
    "2023-05-20 07:15:30+02,station-west,1.559,1.739,1.679,0,1,1\n",
    "2023-05-20 07:15:30,station-east,1.569,,1.689,1,0,0\n",
    "2023-05-20 08:00:00+02,station-cut,n/a,1.749,1.699\n",
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_price_csv_round_trip(spark, tmp_out):
    path = f"{tmp_out}/prices/2023/05/2023-05-20-prices.csv"
    _write(path, HEADER + "".join(LINES))
    rows = {r["station_uuid"]: r for r in read_price_csv(spark, path).collect()}
    assert set(rows) == {"station-west", "station-east", "station-cut"}
    assert rows["station-west"]["date"] == dt.datetime(2023, 5, 20, 5, 15, 30) and rows["station-west"]["e10"] == 1.679
    assert rows["station-east"]["e5"] is None and rows["station-east"]["date"] == dt.datetime(2023, 5, 20, 7, 15, 30)
    assert rows["station-cut"]["diesel"] is None and rows["station-cut"]["e10_change"] is None
    assert {r["file_day"] for r in rows.values()} == {dt.date(2023, 5, 20)}
    assert read_price_csv(spark, path).select("date", "station_uuid", "e10").columns == ["date", "station_uuid", "e10"]


def test_station_files_bind_by_header(spark, tmp_out):
    a = f"{tmp_out}/stations/2024/01/2024-01-02-stations.csv"
    b = f"{tmp_out}/stations/2024/01/2024-01-03-stations.csv"
    # Made-up station rows: one file in the usual order, one reordered with an extra column.
    _write(a, "uuid,name,brand,street,house_number,post_code,city,latitude,longitude,first_active,openingtimes_json\n"
              'u1,"A ""B"", Süd",NA,S,1,01067,C,47.1,9.1,2020-01-01 00:00:00+01,"{""x"":1}"\n')
    _write(b, "uuid,name,brand,street,house_number,city,post_code,longitude,latitude,openingtimes_json,region\n"
              "u2,N2,,S,2,City,12345,9.5,48.5,{},R\n")
    rows = {r["uuid"]: r for r in read_station_csv(spark, [a, b]).collect()}
    assert (rows["u1"]["name"], rows["u1"]["brand"], rows["u1"]["post_code"]) == ('A "B", Süd', "NA", "01067")
    assert (rows["u2"]["latitude"], rows["u2"]["longitude"], rows["u2"]["first_active"]) == ("48.5", "9.5", None)
    assert rows["u2"]["day"] == dt.date(2024, 1, 3) and rows["u1"]["day"] == dt.date(2024, 1, 2)


def test_day_window_and_layouts(spark, tmp_out):
    days = window_days(dt.date(2024, 3, 1), 30)
    assert days[0] == dt.date(2024, 1, 31) and days[-1] == dt.date(2024, 2, 29) and len(days) == 30
    assert window_days(dt.date(2024, 1, 16), 1, days_back=0) == [dt.date(2024, 1, 16)]
    assert daily_file_paths("r", "prices", [dt.date(2023, 7, 4)]) == ["r/prices/2023/07/2023-07-04-prices.csv"]
    assert staged_price_paths("raw/prices", [dt.date(2023, 7, 4)]) == ["raw/prices/2023/7/2023-07-04.csv"]
    _write(f"{tmp_out}/prices/2024/01/2024-01-15-prices.csv", HEADER + LINES[0])
    df, missing = read_price_window(spark, tmp_out, dt.date(2024, 1, 16), 3)
    assert df.count() == 1 and len(missing) == 2


def test_staged_price_window(spark, tmp_out):
    # Staged files: month folder not padded, no kind suffix in the name.
    _write(f"{tmp_out}/raw/2024/1/2024-01-14.csv", HEADER + LINES[0])
    _write(f"{tmp_out}/raw/2024/1/2024-01-15.csv", HEADER + LINES[1])
    df, missing = read_price_window(spark, f"{tmp_out}/raw", dt.date(2024, 1, 16), 3, staged=True)
    assert sorted(r["file_day"] for r in df.collect()) == [dt.date(2024, 1, 14), dt.date(2024, 1, 15)]
    assert missing == [f"{tmp_out}/raw/2024/1/2024-01-13.csv"]


def test_headers_of_files_read_in_many_parts(spark, tmp_out):
    """Two layouts, each file longer than a scan split: the header still comes from the file's start."""
    row = {"uuid": "u{}", "name": "N{}", "latitude": "50.{}", "longitude": "9.5"}
    for day, columns in (("2024-01-01", ["uuid", "name", "latitude", "longitude"]), ("2024-01-02", ["longitude", "latitude", "uuid", "name"])):
        with open(f"{tmp_out}/{day}-stations.csv", "w") as fh:
            fh.write(",".join(columns) + "\n")
            fh.writelines(",".join(row[c].format(i) for c in columns) + "\n" for i in range(4000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = read_station_csv(spark, f"{tmp_out}/*.csv").groupBy("day", "longitude").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((str(r["day"]), r["longitude"], r["count"]) for r in found) == [("2024-01-01", "9.5", 4000), ("2024-01-02", "9.5", 4000)]
