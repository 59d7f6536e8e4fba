"""Loading daily files: parsing landed lines, quarantine, load reports and incremental loads."""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fuelbeam.functions import redact_credentials
from fuelbeam.plans.highest_e10 import HIGHEST_E10_JOB_SQL, run_highest_e10_job
from fuelbeam.schemas import PRICE_COLUMNS, PRICE_SCHEMA
from fuelbeam.sinks.csv_results import ensure_replaceable
from fuelbeam.sources import fetch_log, price_lines, price_reports, station_lines, station_snapshots
from fuelbeam.sources.csv_files import window_days
from fuelbeam.sources.landed import (
    judged_price_lines,
    judged_station_lines,
    parse_price_lines,
    parse_station_lines,
)
from fuelbeam.workspace import work_dir

log = logging.getLogger(__name__)


def load_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed price reports parsed by position from the landed price lines."""
    return parse_price_lines(price_lines(spark, root))


def load_station_files(spark: SparkSession, root: str) -> DataFrame:
    """Station history parsed by header name from the landed station lines."""
    return parse_station_lines(station_lines(spark, root))


def quarantine_price_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the sound price lines and set the others aside, with a reason; returns those.

    Writes the tables ``loaded`` and ``quarantine`` under ``target`` (a shared work folder if not given).
    """
    return _load_apart(judged_price_lines(price_lines(spark, root)), target or work_dir(spark, "price-lines"))


def quarantine_station_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """As ``quarantine_price_lines``, for landed station lines."""
    return _load_apart(judged_station_lines(station_lines(spark, root)), target or work_dir(spark, "station-lines"))


def _load_apart(judged: DataFrame, target: str) -> DataFrame:
    judged = judged.persist(StorageLevel.DISK_ONLY)  # parsed once for both tables
    good = judged.where(F.col("reason").isNull()).drop("reason", "line")
    bad = judged.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    write_with_quarantine(good, bad, f"{target}/loaded", f"{target}/quarantine")
    judged.unpersist()
    return judged.sparkSession.read.schema(bad.schema).parquet(f"{target}/quarantine")


def write_with_quarantine(good: DataFrame, bad: DataFrame, table: str, quarantine: str) -> None:
    """Write the loadable rows and the set-aside lines as two Parquet tables (replacing earlier ones)."""
    for frame, path in ((good, table), (bad, quarantine)):
        ensure_replaceable(frame.sparkSession, path.rstrip("/"))
        frame.write.mode("overwrite").parquet(path)


def highest_e10_from_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The highest-E10 job run on the parsed landed price lines of 2023, with its CSV results under ``output``."""
    prices = parse_price_lines(price_lines(spark, root))
    return run_highest_e10_job(prices, output=output or work_dir(spark, "highest-e10-files"))


def redact_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Download attempts with credentials removed from the error texts."""
    return fetch_log(spark, root).select(
        "attempt_id", "kind", "day", "attempt", "status_code", redact_credentials("error").alias("error_redacted")
    )


def fetch_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: attempts, failures, runs, success, first and last start, bytes received."""
    ok = F.col("status_code") == 200
    return fetch_log(spark, root).groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("n_failed"),
        F.count_if(F.col("attempt") == 1).alias("n_runs"),
        F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("long").alias("total_bytes"),
    )


# Default windows of the load report: the price year and one month of station files.
LOAD_WINDOWS = {
    "prices": (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    "stations": (dt.date(2024, 1, 1), dt.date(2024, 1, 30)),
}


def load_status(spark: SparkSession, root: str, windows=LOAD_WINDOWS) -> DataFrame:
    """Per kind and day of its window: status, attempts and the last error (redacted), from the fetch log."""
    days = None
    for kind, (start, end) in windows.items():
        d = spark.range(1).select(
            F.lit(kind).alias("kind"), F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
        )
        days = d if days is None else days.unionByName(d)
    attempts = fetch_log(spark, root).groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status_code") == 200).alias("_ok"),
        F.max(F.struct("started_at", "attempt_id", "error"))["error"].alias("_last_error"),
    )
    status = F.when(F.col("_ok"), "ok").when(F.col("attempts") > 0, "failed").otherwise("missing")
    return days.join(attempts, ["kind", "day"], "left").select(
        "kind",
        "day",
        status.alias("status"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.when(~F.coalesce(F.col("_ok"), F.lit(False)), redact_credentials("_last_error")).alias("error"),
    )


def load_report_table(spark: SparkSession, root: str, windows=LOAD_WINDOWS) -> DataFrame:
    """``load_status`` with the number of rows loaded; only the days of the windows are scanned."""
    tables = {"prices": (price_reports, "file_day"), "stations": (station_snapshots, "day")}
    counts = None
    for kind, (first, last) in windows.items():
        read, day = tables[kind]
        rows = read(spark, root).where(F.col(day).between(F.lit(first), F.lit(last)))
        rows = rows.groupBy(F.lit(kind).alias("kind"), F.col(day).alias("day")).count()
        counts = rows if counts is None else counts.unionByName(rows)
    return load_status(spark, root, windows).join(counts, ["kind", "day"], "left").select(
        "kind", "day", "status", "attempts", F.coalesce("count", F.lit(0)).cast("long").alias("n_rows"), "error"
    )


def check_load_report(report: DataFrame, on_error: str = "skip") -> list:
    """Apply the failure policy: 'skip' logs failed days, 'fail' raises on the first.

    Always raises when no day of a kind's window loaded. Only the failed
    days (bounded by the calendar) reach the Spark driver.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    failed = report.where(F.col("status") != "ok").orderBy("kind", "day").collect()
    loaded = {r["kind"]: r["n"] for r in report.groupBy("kind").agg(F.count_if(F.col("status") == "ok").alias("n")).collect()}
    for kind, n in loaded.items():
        if n == 0:
            raise RuntimeError(f"no {kind} file of the window loaded: {[(str(r['day']), r['status']) for r in failed if r['kind'] == kind]}")
    if failed and on_error == "fail":
        r = failed[0]
        raise RuntimeError(f"{r['kind']} file of {r['day']} did not load ({r['status']}): {r['error']}")
    for r in failed:
        log.warning("%s file of %s did not load (%s): %s", r["kind"], r["day"], r["status"], r["error"])
    return failed


def load_report(spark: SparkSession, root: str, on_error: str = "skip") -> DataFrame:
    """Completeness report of the daily loads, after applying the failure policy."""
    check_load_report(load_status(spark, root), on_error)
    return load_report_table(spark, root)


def scan_day_window(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 1, 16), days: int = 7, days_back: int = 1
) -> DataFrame:
    """Price reports of the window's files only; the day range reaches the Parquet scan."""
    wanted = window_days(as_of, days, days_back)
    return price_reports(spark, root).where(F.col("file_day").between(F.lit(wanted[0]), F.lit(wanted[-1])))


class PriceTableLoader:
    """Load price reports day by day into a Parquet table that only grows.

    Each load writes a new folder ``load=N`` partitioned by ``file_day`` and
    then one small manifest file that names its days. Readers take every day
    from its latest load. So a day loaded again replaces its earlier rows, even
    if it has none now, a partly written load is never seen on any store, and
    a restarted job skips the days it has finished.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table.rstrip("/")
        # A folder starting with '_' is skipped by the Parquet reader of the table.
        self.manifest = f"{self.table}/_loaded_days"

    def loads(self) -> dict[dt.date, int]:
        """The latest load of each day (one manifest row per day and load)."""
        try:
            rows = self.spark.read.schema("load long, day date").json(self.manifest).groupBy("day").agg(F.max("load")).collect()
        except AnalysisException:
            rows = []
        return {day: load for day, load in rows}

    def loaded_days(self) -> set[dt.date]:
        return set(self.loads())

    def load(self, source: DataFrame, days: list[dt.date], reload: bool = False) -> list[dt.date]:
        """Load the given days (one write job); returns the days written."""
        done = self.loads()
        todo = sorted(d for d in days if reload or d not in done)
        if not todo:
            return []
        number = max(time.time_ns(), max(done.values(), default=0) + 1)  # never the folder of a stopped load
        # Few files per day, while a large day is still written by many tasks.
        rows = source.where(F.col("file_day").isin(todo)).hint("rebalance", "file_day")
        rows.write.partitionBy("file_day").parquet(f"{self.table}/load={number}")
        self.spark.createDataFrame([(number, d) for d in todo], "load long, day date").coalesce(1).write.mode("append").json(
            self.manifest
        )
        return todo

    def read(self) -> DataFrame:
        """The current rows of all loaded days, with the declared schema."""
        days: dict[int, list[dt.date]] = {}
        for day, load in self.loads().items():
            days.setdefault(load, []).append(day)
        current = F.lit(False)
        for load, of_load in days.items():
            current = current | ((F.col("load") == load) & F.col("file_day").isin(of_load))
        schema = StructType([*PRICE_SCHEMA.fields, StructField("load", LongType())])
        return self.spark.read.schema(schema).parquet(self.table).where(current).select(*PRICE_COLUMNS)


def incremental_price_load(spark: SparkSession, root: str, days_per_batch: int | None = None, table: str | None = None) -> DataFrame:
    """Load every file day of the price table that is not loaded yet and return the loaded table.

    A backfill reads the source once; ``days_per_batch`` cuts it into restartable parts.
    """
    prices = price_reports(spark, root)
    days = sorted(r["file_day"] for r in prices.select("file_day").distinct().collect())  # calendar-bounded
    loader = PriceTableLoader(spark, table or work_dir(spark, "prices-table"))
    step = days_per_batch or max(1, len(days))
    for i in range(0, len(days), step):
        loader.load(prices, days[i : i + step])
    return loader.read()


REDACT_FETCH_ERRORS_SQL = r"""
SELECT attempt_id, kind, day, attempt, status_code, regexp_replace(error, '://[^/\s@]*@', '://', 'g') AS error_redacted
FROM fetch_log
"""

FETCH_RETRY_SUMMARY_SQL = """
SELECT kind, day, count(*) AS n_attempts,
       count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS n_failed,
       count(*) FILTER (WHERE attempt = 1) AS n_runs,
       coalesce(bool_or(status_code = 200), false) AS succeeded,
       min(started_at) AS first_started, max(started_at) AS last_started,
       CAST(coalesce(sum(bytes) FILTER (WHERE status_code = 200), 0) AS BIGINT) AS total_bytes
FROM fetch_log GROUP BY kind, day
"""

LOAD_REPORT_SQL = r"""
WITH d AS (
  SELECT 'prices' AS kind, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  UNION ALL
  SELECT 'stations', CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE)),
a AS (SELECT kind, day, count(*) AS attempts, bool_or(status_code = 200) AS ok,
             arg_max_null(error, (started_at, attempt_id)) AS last_error
      FROM fetch_log GROUP BY 1, 2),
n AS (SELECT 'prices' AS kind, file_day AS day, count(*) AS c FROM price_reports GROUP BY 2
      UNION ALL SELECT 'stations', day, count(*) FROM station_snapshots GROUP BY 2)
SELECT d.kind, d.day,
       CASE WHEN a.ok THEN 'ok' WHEN a.attempts > 0 THEN 'failed' ELSE 'missing' END AS status,
       CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, CAST(coalesce(n.c, 0) AS BIGINT) AS n_rows,
       CASE WHEN NOT coalesce(a.ok, false) THEN regexp_replace(a.last_error, '://[^/\s@]*@', '://', 'g') END AS error
FROM d LEFT JOIN a USING (kind, day) LEFT JOIN n USING (kind, day)
"""

SCAN_DAY_WINDOW_SQL = """
SELECT * FROM price_reports WHERE file_day BETWEEN DATE '2024-01-09' AND DATE '2024-01-15'
"""

INCREMENTAL_PRICE_LOAD_SQL = "SELECT * FROM price_reports"


# Reference SQL for the landed-line parsers: the same field rule stated with DuckDB list functions.
_FIELDS = r"""list_transform(
      regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda t: CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END)"""

_PRICE_SPLIT = f"""
  SELECT path, line_no, line, {_FIELDS} AS f
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM price_lines WHERE line_no > 1)
  WHERE text <> ''
"""

_TIME_OK = r"regexp_full_match(coalesce(f[1], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2})?')"
_TIME = rf"""CASE WHEN {_TIME_OK} THEN timezone('UTC', try_strptime(substr(f[1], 1, 19), '%Y-%m-%d %H:%M:%S')
                  - to_hours(coalesce(TRY_CAST(nullif(substr(f[1], 20), '') AS INTEGER), 0))) END"""
_NUM = r"""CASE WHEN {c} = 'NaN' THEN CAST('NaN' AS DOUBLE)
               WHEN regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST({c} AS DOUBLE) END"""
_FLAG = r"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

LOAD_PRICE_FILES_SQL = f"""
SELECT path, line_no, {_TIME} AS date, nullif(f[2], '') AS station_uuid,
       {_NUM.format(c='f[3]')} AS diesel, {_NUM.format(c='f[4]')} AS e5, {_NUM.format(c='f[5]')} AS e10,
       {_FLAG.format(c='f[6]')} AS diesel_change, {_FLAG.format(c='f[7]')} AS e5_change,
       {_FLAG.format(c='f[8]')} AS e10_change,
       TRY_CAST(regexp_extract(path, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE) AS file_day
FROM ({_PRICE_SPLIT})
"""

_NUMBER_OK = r"(x IS NULL OR x = '' OR x = 'NaN' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))"

QUARANTINE_PRICE_LINES_SQL = f"""
SELECT path, line_no, line, reason FROM (
  SELECT *, CASE WHEN len(f) <> 8 THEN 'field_count'
                 WHEN ({_TIME}) IS NULL THEN 'bad_date'
                 WHEN f[2] IS NULL OR f[2] = '' THEN 'missing_station'
                 WHEN NOT list_bool_and(list_transform(f[3:8], lambda x: {_NUMBER_OK})) THEN 'bad_number' END AS reason
  FROM ({_PRICE_SPLIT}))
WHERE reason IS NOT NULL
"""

_STATION_SPLIT = f"""
  SELECT b.path, b.line_no, b.line, h.header, {_FIELDS} AS f
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM station_lines WHERE line_no > 1) b
  JOIN (SELECT path, string_split(regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', ''), ',') AS header
        FROM station_lines WHERE line_no = 1) h USING (path)
  WHERE b.text <> ''
"""


def _bound(c: str) -> str:
    return f"nullif(f[list_position(header, '{c}')], '')"


LOAD_STATION_FILES_SQL = f"""
SELECT path, line_no, TRY_CAST(regexp_extract(path, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE) AS day,
       {', '.join(f'{_bound(c)} AS {c}' for c in ['uuid', 'name', 'brand', 'street', 'house_number', 'post_code', 'city', 'latitude', 'longitude', 'first_active', 'openingtimes_json'])}
FROM ({_STATION_SPLIT})
"""

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_COORD_BAD = r"({t} IS NOT NULL AND {t} <> '' AND NOT regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))"

QUARANTINE_STATION_LINES_SQL = f"""
SELECT path, line_no, line, reason FROM (
  SELECT *, CASE WHEN len(f) <> len(header) THEN 'field_count'
                 WHEN {_bound('uuid')} IS NULL THEN 'missing_uuid'
                 WHEN NOT regexp_full_match({_bound('uuid')}, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}') THEN 'bad_uuid'
                 WHEN {_COORD_BAD.format(t=_TRIM.format(c=_bound('latitude')))} OR {_COORD_BAD.format(t=_TRIM.format(c=_bound('longitude')))} THEN 'bad_coordinates'
                 WHEN NOT coalesce(regexp_full_match({_bound('post_code')}, '[0-9]{{5}}'), false) THEN 'bad_post_code' END AS reason
  FROM ({_STATION_SPLIT}))
WHERE reason IS NOT NULL
"""

HIGHEST_E10_FROM_FILES_SQL = (
    "WITH price_reports AS (" + LOAD_PRICE_FILES_SQL + ") SELECT * FROM (" + HIGHEST_E10_JOB_SQL + ")"
)
