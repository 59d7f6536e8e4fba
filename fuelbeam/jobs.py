"""The core analyses run directly on daily CSV files, downloaded first if need be.

Files follow the publisher's layout ``<root>/<kind>/YYYY/MM/YYYY-MM-DD-<kind>.csv``
(or, for staged price files, any path or glob). Only the files of the
requested days are read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.plans.cheapest import cheapest_rows, result_profile
from fuelbeam.plans.highest_e10 import run_highest_e10_job
from fuelbeam.plans.stations import southernmost_stations
from fuelbeam.sources import ingest
from fuelbeam.sources.csv_files import (
    daily_file_paths,
    existing_paths,
    read_price_csv,
    read_station_csv,
    window_days,
)
from fuelbeam.sources.landed import parse_price_lines, parse_station_lines
from fuelbeam.workspace import checkpoint_root

log = logging.getLogger(__name__)


def highest_e10_from_csv(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    n: int = 3,
    ceiling: float | None = 3.0,
    year: int | None = None,
) -> DataFrame:
    """Highest E10 reports of the price CSV files at ``input_path`` (a file, folder or glob).

    The files are chosen by the path, so ``year`` is off by default. Writes
    ``<output>/max`` and ``<output>/under_threshold`` when ``output`` is given.
    """
    return run_highest_e10_job(read_price_csv(spark, input_path), output, n, ceiling, year)


def southernmost_from_csv(
    spark: SparkSession, root: str, as_of: dt.date, days: int = 30, n: int = 3
) -> tuple[DataFrame, list[str]]:
    """Southernmost stations over the station files of the ``days`` days before ``as_of``.

    Missing days are skipped and returned; fails when none of the window's files exists.
    """
    wanted = window_days(as_of, days, days_back=1)
    found, missing = existing_paths(spark, daily_file_paths(root, "stations", wanted))
    if not found:
        raise FileNotFoundError(f"no station file between {wanted[0]} and {wanted[-1]}")
    for path in missing:
        log.warning("station file missing: %s", path)
    return southernmost_stations(read_station_csv(spark, found), n), missing


def cheapest_diesel_from_csv(
    spark: SparkSession, root: str, as_of: dt.date, days_back: int = 1, n: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cheapest diesel reports of one day with station details, and the result's column profile.

    Fails at once when the day's station or price file is missing.
    """
    day = as_of - dt.timedelta(days=days_back)
    paths = {kind: daily_file_paths(root, kind, [day]) for kind in ("stations", "prices")}
    for kind, candidates in paths.items():
        found, _ = existing_paths(spark, candidates)
        if not found:
            raise FileNotFoundError(f"no {kind} file for {day}: {candidates[0]}")
    stations = read_station_csv(spark, paths["stations"])
    prices = read_price_csv(spark, paths["prices"])
    result = cheapest_rows(stations, prices.where(F.col("file_day") == F.lit(day)), "diesel", n)
    return result, result_profile(result)


def _stations_of(spark: SparkSession, paths: list[str]) -> DataFrame:
    # A station file lists each station once, so a file fits into one row.
    texts = spark.read.text(paths, wholetext=True)
    lines = texts.select(F.col("_metadata.file_path").alias("path"), F.posexplode(F.split("value", "\n")).alias("at", "line"))
    return parse_station_lines(lines.withColumn("line_no", F.col("at") + 1))


def refresh_cheapest_diesel(manifest: DataFrame, destination: str, n: int = 3, **options) -> tuple[DataFrame, DataFrame]:
    """Download one day's station and price files and find the cheapest diesel in them.

    Returns the reports with their stations, and the column profile of this
    result. Fails, naming the files, when one does not arrive or a kind has
    none. ``options`` go to ``ingest_files``.
    """
    spark = manifest.sparkSession
    files = ingest.ingest_files(manifest, destination, **options).collect()  # a few per day
    failed = [f"{r['url']} ({r['status_code'] or r['error']})" for r in files if r["status_code"] != 200]
    paths = {kind: [r["path"] for r in files if r["kind"] == kind] for kind in ("stations", "prices")}
    failed += [f"{kind} (none listed)" for kind, found in paths.items() if not found]
    if failed:
        raise FileNotFoundError(f"files did not arrive: {', '.join(failed)}")
    # The header needs no line number to be left out: it has no valid price.
    texts = spark.read.option("lineSep", "\n").text(paths["prices"])
    lines = texts.select(F.col("_metadata.file_path").alias("path"), F.lit(2).alias("line_no"), F.col("value").alias("line"))
    cheapest = cheapest_rows(_stations_of(spark, paths["stations"]), parse_price_lines(lines), "diesel", n, by_day=True)
    checkpoint_root(spark)
    result = cheapest.drop("rank").checkpoint()
    return result, result_profile(result)


def refresh_southernmost(manifest: DataFrame, destination: str, n: int = 3, **options) -> DataFrame:
    """Download the station files of ``manifest`` and find the southernmost stations in those that arrived.

    Returns the stations from south to north (section ``station``), then the
    days whose file is missing or empty, each with its last status (section
    ``failed_day``). Fails when no file arrives. ``options`` go to ``ingest_files``.
    """
    spark = manifest.sparkSession
    arrived = (F.col("status_code") == 200) & (F.col("bytes") > 0)
    files = ingest.ingest_files(manifest, destination, **options).withColumn("arrived", F.coalesce(arrived, F.lit(False)))
    paths = [r["path"] for r in files.where("arrived").select("path").collect()]  # one per day of the window
    failed = files.where("NOT arrived").select(F.lit("failed_day").alias("section"), "day", "status_code")
    if not paths:
        raise RuntimeError(f"no station file arrived for {sorted(str(r['day']) for r in failed.collect())}")
    found = southernmost_stations(_stations_of(spark, paths), n).withColumn("section", F.lit("station"))
    both = found.unionByName(failed, allowMissingColumns=True).orderBy(F.desc("section"), "latitude", "uuid", "day")
    return both.select(
        "section", "day", "status_code", "uuid", "name", "brand", "street", "city", "latitude", "longitude"
    )
