"""Highest E10 prices of a year, with and without a plausibility ceiling.

The job ranks distinct valid E10 prices of the year's price files, keeps
every report at the N highest values (ties and repeated reports included),
and does it once more among prices strictly below the ceiling, because
values such as 4.999 are data errors rather than prices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from fuelbeam.functions import is_valid_price, year_month
from fuelbeam.operators import ranked_values
from fuelbeam.sinks import read_by_month, write_by_month, write_single_csv
from fuelbeam.sources import price_reports
from fuelbeam.workspace import work_dir

RESULT_SCHEMA = StructType(
    [
        StructField("result", StringType(), True),
        StructField("e10_price", DoubleType(), True),
        StructField("date", TimestampType(), True),
        StructField("station_uuid", StringType(), True),
        StructField("year_month", StringType(), True),
    ]
)


def year_filter(column: str, year: int | None):
    """Calendar-year predicate on a date column, written as a range so it reaches the scan."""
    if year is None:
        return F.lit(True)
    return F.col(column).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def valid_e10(prices: DataFrame, year: int | None = 2023, keep: Sequence[str] = ()) -> DataFrame:
    """Reports of the year's files with a valid E10 price, projected for the job and the columns of ``keep``."""
    return prices.where(year_filter("file_day", year) & is_valid_price("e10")).select(
        F.col("e10").alias("e10_price"), "date", "station_uuid", *keep
    )


def _below(ceiling: float | None, inclusive: bool):
    if ceiling is None:
        return F.lit(True)
    return F.col("e10_price") <= ceiling if inclusive else F.col("e10_price") < ceiling


def price_lists(
    prices: DataFrame, n: int = 3, ceiling: float | None = 3.0, year: int | None = 2023, inclusive: bool = False
) -> DataFrame:
    """``(result, rank, price)``: the n highest distinct valid E10 prices, overall and below the ceiling.

    Both lists come from one distinct-price aggregate (its exchange is reused).
    """
    values = valid_e10(prices, year).select("e10_price").distinct()
    overall = ranked_values(values, "e10_price", n, largest=True).select(
        F.lit("max").alias("result"), F.col("rank").cast("int").alias("rank"), F.col("e10_price").alias("price")
    )
    under = ranked_values(values.where(_below(ceiling, inclusive)), "e10_price", n, largest=True).select(
        F.lit("under_threshold").alias("result"), F.col("rank").cast("int").alias("rank"), F.col("e10_price").alias("price")
    )
    return overall.unionByName(under)


def collect_price_lists(
    prices: DataFrame, n: int = 3, ceiling: float | None = 3.0, year: int | None = 2023, inclusive: bool = False
) -> dict[str, list[float]]:
    """The two price lists on the Spark driver (at most 2n numbers); fails when no price is valid."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    lists: dict[str, list[float]] = {"max": [], "under_threshold": []}
    for r in price_lists(prices, n, ceiling, year, inclusive).orderBy("result", "rank").collect():
        lists[r["result"]].append(r["price"])
    if not lists["max"]:
        raise ValueError("no valid E10 price in the input")
    return lists


def records_at(
    prices: DataFrame, lists: dict[str, list[float]], year: int | None = 2023, keep: Sequence[str] = ()
) -> DataFrame:
    """Every report at one of the listed prices, labelled with the list(s) it belongs to.

    The ``IN`` predicate is pushed into the scan; labelling is a narrow
    ``explode``, so no join or shuffle is needed.
    """
    wanted = sorted(set(lists["max"]) | set(lists["under_threshold"]))
    rows = valid_e10(prices, year, keep).where(F.col("e10_price").isin(wanted))
    labels = F.array_compact(
        F.array(
            *[
                F.when(F.col("e10_price").isin(values), F.lit(name))
                for name, values in lists.items()
                if values
            ]
        )
    )
    return rows.select(
        F.explode(labels).alias("result"),
        "e10_price",
        "date",
        "station_uuid",
        year_month("date", "UTC").alias("year_month"),
        *keep,
    )


def highest_e10_records(
    prices: DataFrame, n: int = 3, ceiling: float | None = 3.0, year: int | None = 2023, inclusive: bool = False
) -> DataFrame:
    """Lazy form of the job's result: the lists are joined back by a broadcast of at most 2n rows."""
    lists = F.broadcast(price_lists(prices, n, ceiling, year, inclusive).select("result", F.col("price").alias("_p")))
    rows = valid_e10(prices, year)
    return rows.join(lists, rows["e10_price"] == lists["_p"]).select(
        "result", "e10_price", "date", "station_uuid", year_month("date", "UTC").alias("year_month")
    )


def run_highest_e10_job(
    prices: DataFrame,
    output: str | None = None,
    n: int = 3,
    ceiling: float | None = 3.0,
    year: int | None = 2023,
    inclusive: bool = False,
) -> DataFrame:
    """Run the job: find the price lists, fail if none is valid, and optionally write both results.

    Writes ``<output>/max`` and ``<output>/under_threshold``, each one CSV
    file with header, replacing earlier output. Empty results keep the columns.
    """
    lists = collect_price_lists(prices, n, ceiling, year, inclusive)
    result = records_at(prices, lists, year)
    if output is not None:
        for name in ("max", "under_threshold"):
            write_single_csv(result.where(F.col("result") == name).drop("result"), f"{output.rstrip('/')}/{name}")
    return result


def highest_e10_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Reports of 2023 at the three highest distinct valid E10 prices, overall and below 3.00.

    Both results are written as CSV under ``output`` (a shared work folder if not given).
    """
    return run_highest_e10_job(price_reports(spark, root), output=output or work_dir(spark, "highest-e10"))


def highest_e10(spark: SparkSession, root: str) -> DataFrame:
    """Reports of 2023 at the three highest distinct valid E10 prices (no ceiling)."""
    result = run_highest_e10_job(price_reports(spark, root))
    return result.where(F.col("result") == "max").drop("result")


def highest_e10_under_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Reports of 2023 at the three highest distinct valid E10 prices strictly below 3.00."""
    result = run_highest_e10_job(price_reports(spark, root))
    return result.where(F.col("result") == "under_threshold").drop("result")


def highest_e10_price_list(spark: SparkSession, root: str) -> DataFrame:
    """The ordered price lists of the job: ``(result, rank, price)``; fails when no price is valid."""
    prices = price_reports(spark, root)
    collect_price_lists(prices)
    return price_lists(prices)


def top_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Record count, distinct prices and price range of both results; always two rows."""
    records = highest_e10_records(price_reports(spark, root))
    names = records.sparkSession.createDataFrame([("max",), ("under_threshold",)], "result string")
    stats = records.groupBy("result").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("e10_price").alias("n_values"),
        F.min("e10_price").alias("min_price"),
        F.max("e10_price").alias("max_price"),
    )
    return names.join(stats, "result", "left").select(
        "result",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        "min_price",
        "max_price",
    )


def monthly_highest_e10(spark: SparkSession, root: str, n: int = 3, ceiling: float = 3.0) -> DataFrame:
    """Per German calendar month, every report at the n highest distinct E10 prices below the ceiling."""
    rows = (
        price_reports(spark, root)
        .where(F.col("date").isNotNull() & is_valid_price("e10") & (F.col("e10") < ceiling))
        .select(year_month("date", "Europe/Berlin").alias("year_month"), F.col("e10").alias("e10_price"), "date", "station_uuid")
    )
    values = F.broadcast(ranked_values(rows, "e10_price", n, largest=True, by=["year_month"]))
    return rows.join(values, ["year_month", "e10_price"]).select(
        "year_month", F.col("rank").cast("int").alias("rank"), "e10_price", "date", "station_uuid"
    )


def write_results_by_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the below-ceiling result as one CSV folder per UTC month and read it back.

    Writing again to the same path (with or without a trailing slash)
    replaces the earlier output, so no row is doubled.
    """
    prices = price_reports(spark, root)
    lists = collect_price_lists(prices)
    rows = records_at(prices, {"max": [], "under_threshold": lists["under_threshold"]})
    output = output or work_dir(spark, "by-month")
    write_by_month(rows.drop("result"), output)
    schema = StructType([f for f in RESULT_SCHEMA.fields if f.name != "result"])
    return read_by_month(spark, output, schema).select("e10_price", "date", "station_uuid", "year_month")


# Reference SQL (DuckDB) for the job's records, by dense rank instead of distinct + limit.
HIGHEST_E10_JOB_SQL = """
WITH v AS (
  SELECT e10 AS e10_price, date, station_uuid
  FROM price_reports
  WHERE file_day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    AND e10 IS NOT NULL AND NOT isnan(e10) AND e10 > 0
), ranked AS (
  SELECT 'max' AS result, *, dense_rank() OVER (ORDER BY e10_price DESC) AS r FROM v
  UNION ALL
  SELECT 'under_threshold' AS result, *, dense_rank() OVER (ORDER BY e10_price DESC) AS r FROM v WHERE e10_price < 3.0
)
SELECT result, e10_price, date, station_uuid, strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS year_month
FROM ranked WHERE r <= 3
"""

HIGHEST_E10_PRICE_LIST_SQL = """
WITH v AS (
  SELECT DISTINCT e10 FROM price_reports
  WHERE file_day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    AND e10 IS NOT NULL AND NOT isnan(e10) AND e10 > 0
), ranked AS (
  SELECT 'max' AS result, e10, row_number() OVER (ORDER BY e10 DESC) AS r FROM v
  UNION ALL
  SELECT 'under_threshold', e10, row_number() OVER (ORDER BY e10 DESC) FROM v WHERE e10 < 3.0
)
SELECT result, CAST(r AS INTEGER) AS rank, e10 AS price FROM ranked WHERE r <= 3
"""

TOP_PRICE_SUMMARY_SQL = """
WITH rec AS (""" + HIGHEST_E10_JOB_SQL + """),
names AS (SELECT * FROM (VALUES ('max'), ('under_threshold')) t(result))
SELECT n.result, count(r.e10_price) AS n_records, count(DISTINCT r.e10_price) AS n_values,
       min(r.e10_price) AS min_price, max(r.e10_price) AS max_price
FROM names n LEFT JOIN rec r ON r.result = n.result
GROUP BY n.result
"""

MONTHLY_HIGHEST_E10_SQL = """
WITH v AS (
  SELECT strftime(date AT TIME ZONE 'Europe/Berlin', '%Y-%m') AS year_month, e10 AS e10_price, date, station_uuid
  FROM price_reports
  WHERE date IS NOT NULL AND e10 IS NOT NULL AND NOT isnan(e10) AND e10 > 0 AND e10 < 3.0
), r AS (SELECT *, dense_rank() OVER (PARTITION BY year_month ORDER BY e10_price DESC) AS rk FROM v)
SELECT year_month, CAST(rk AS INTEGER) AS rank, e10_price, date, station_uuid FROM r WHERE rk <= 3
"""

WRITE_RESULTS_BY_MONTH_SQL = """
SELECT e10_price, date, station_uuid, year_month FROM (""" + HIGHEST_E10_JOB_SQL + """) WHERE result = 'under_threshold'
"""

HIGHEST_E10_SQL = """
SELECT e10_price, date, station_uuid, year_month FROM (""" + HIGHEST_E10_JOB_SQL + """) WHERE result = 'max'
"""

HIGHEST_E10_UNDER_CEILING_SQL = WRITE_RESULTS_BY_MONTH_SQL
