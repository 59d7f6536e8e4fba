"""Scans of daily CSV files as published (or as landed in shared storage).

Prices bind by position to the declared eight-column schema; station files
bind by header name, because their column order and set change over time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.schemas import PRICE_FILE_SCHEMA, STATION_TEXT_COLUMNS

# File name patterns of the daily source files.
DAY_IN_NAME = r"(\d{4}-\d{2}-\d{2})[^/]*$"


def read_price_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema=PRICE_FILE_SCHEMA,
    header: bool = True,
) -> DataFrame:
    """Typed, permissive scan of price CSV files; bad fields become null.

    Adds ``file_day`` from the file name. Column pruning and filters reach
    the CSV scan, so only the needed fields are converted.
    """
    df = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[X]")
        .option("timeZone", "UTC")
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    return df.withColumn("file_day", file_day_from_name())


def file_day_from_name() -> F.Column:
    """Day of a daily file, taken from the ``YYYY-MM-DD`` in its name."""
    return F.regexp_extract(F.col("_metadata.file_path"), DAY_IN_NAME, 1).try_cast("date")


def read_station_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Station CSV files as text, bound by header name, tagged with the file's day.

    Files are grouped by their header line; each group is one CSV scan with
    the header's own column list, and the groups are combined by name with
    absent columns null.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # A station file lists each station once, so it fits into one row, which starts with the header.
    headers = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.substring_index("value", "\n", 1).alias("header")
    )
    groups: dict[str, list[str]] = {}
    for r in headers.collect():  # one row per file: bounded by the number of files
        groups.setdefault(r["header"].lstrip("\ufeff").strip(), []).append(r["path"])
    frames = []
    for header, files in groups.items():
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", False)
            .option("enforceSchema", False)
            .csv(files)
        )
        df = df.toDF(*[c.lstrip("﻿").strip() for c in df.columns])
        frames.append(df.select(*[c for c in df.columns if c in STATION_TEXT_COLUMNS], F.col("_metadata.file_path").alias("_path")))
    if not frames:
        raise FileNotFoundError("no station files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for c in STATION_TEXT_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    day = F.regexp_extract(F.col("_path"), DAY_IN_NAME, 1).try_cast("date")
    return out.select(*STATION_TEXT_COLUMNS, day.alias("day"))


def window_days(as_of: dt.date, days: int, days_back: int = 1) -> list[dt.date]:
    """Days of a window of ``days`` days ending ``days_back`` days before ``as_of``."""
    if days < 1:
        raise ValueError("days must be at least 1")
    end = as_of - dt.timedelta(days=days_back)
    return [end - dt.timedelta(days=i) for i in range(days - 1, -1, -1)]


def daily_file_paths(root: str, kind: str, days: Sequence[dt.date]) -> list[str]:
    """Paths ``<root>/<kind>/YYYY/MM/YYYY-MM-DD-<kind>.csv`` of the given days."""
    root = root.rstrip("/")
    return [f"{root}/{kind}/{d:%Y}/{d:%m}/{d:%Y-%m-%d}-{kind}.csv" for d in days]


def staged_price_paths(root: str, days: Sequence[dt.date]) -> list[str]:
    """Paths of price files staged as ``<root>/YYYY/M/YYYY-MM-DD.csv`` (month not padded)."""
    root = root.rstrip("/")
    return [f"{root}/{d:%Y}/{d.month}/{d:%Y-%m-%d}.csv" for d in days]


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split candidate file paths into those that exist and those that do not.

    Listing happens on the Spark driver through the Hadoop file system of
    each path, so object stores work too; the list holds one entry per day.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found, missing = [], []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        (found if path.getFileSystem(conf).exists(path) else missing).append(p)
    return found, missing


def read_price_window(
    spark: SparkSession, root: str, as_of: dt.date, days: int, days_back: int = 1, staged: bool = False
) -> tuple[DataFrame, list[str]]:
    """Price reports of only the window's files, and the window paths that are missing."""
    wanted = window_days(as_of, days, days_back)
    paths = staged_price_paths(root, wanted) if staged else daily_file_paths(root, "prices", wanted)
    found, missing = existing_paths(spark, paths)
    if not found:
        raise FileNotFoundError(f"no price file in the window ending {wanted[-1]}")
    return read_price_csv(spark, found), missing
