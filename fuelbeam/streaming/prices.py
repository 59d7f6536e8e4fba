"""Streaming price jobs: current prices, hourly statistics and alerts.

Every job reads price report files as a stream. Each micro-batch is reduced
on its own and written into its own ``batch_id=N`` folder, which a replay
replaces; with the query checkpoint this gives exactly-once output across
restarts. Readers combine the batches. No job keeps a watermark, so a file
may arrive at any time and in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fuelbeam.functions import fuel_prices, latest_fuel_prices, local_day
from fuelbeam.schemas import FUELS, PRICE_COLUMNS, PRICE_SCHEMA
from fuelbeam.workspace import work_dir

# Reports may arrive up to three days after their German day, or one day early.
MAX_LATE_DAYS = 3
MAX_EARLY_DAYS = 1
ALERT_CEILING = 3.0
# Files per micro-batch, so that a backlog is worked off in parts.
MAX_FILES = 500


def folder_stream(spark: SparkSession, folder: str, max_files: int = MAX_FILES) -> DataFrame:
    """A stream over a folder (or pattern) into which price report Parquet files land."""
    return spark.readStream.schema(PRICE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str = "price_reports", max_files: int = MAX_FILES) -> DataFrame:
    """A stream over a stored table's files (a pattern, since a stream source starts at a folder or glob)."""
    return folder_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", max_files)


def run_batches(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    reduce: Callable[[DataFrame], DataFrame],
    until_done: bool = True,
    partition_by: tuple[str, ...] = (),
    known: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
):
    """Write ``reduce`` of every micro-batch into ``<sink>/batch_id=N`` (replaced on replay).

    ``known(rows, earlier)`` may drop rows that earlier batches wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch)
        if known:
            earlier = read_batches(batch.sparkSession, sink, rows.schema).where(F.col("batch_id") < batch_id)
            rows = known(rows, earlier.drop("batch_id"))
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{sink}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All batch folders of a sink, with their ``batch_id``; empty when none was written."""
    full = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    try:
        return spark.read.schema(full).option("basePath", sink).parquet(sink)
    except AnalysisException as err:  # a sink folder appears with its first batch
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def _schema_of(spark: SparkSession, reduce: Callable[[DataFrame], DataFrame]) -> StructType:
    return reduce(spark.createDataFrame([], PRICE_SCHEMA)).schema


# --- current price per station and fuel -------------------------------------------------

def latest_prices(rows: DataFrame) -> DataFrame:
    """Per station and fuel, the latest valid report (ties to the smallest price)."""
    timed = rows.where(F.col("station_uuid").isNotNull() & F.col("date").isNotNull())
    latest = F.struct(F.col("date"), (-F.col("price")).alias("neg"))
    return latest_fuel_prices(timed).select("station_uuid", "fuel", latest.alias("latest"))


def maintain_latest_prices(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True):
    return run_batches(stream, sink, checkpoint, latest_prices, until_done)


def read_latest_prices(spark: SparkSession, sink: str) -> DataFrame:
    """The current-price table: the latest of all batches."""
    rows = read_batches(spark, sink, _schema_of(spark, latest_prices))
    best = rows.groupBy("station_uuid", "fuel").agg(F.max("latest").alias("latest"))
    return best.select("station_uuid", "fuel", (-F.col("latest.neg")).alias("price"), F.col("latest.date").alias("reported_at"))


def streaming_latest_prices(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Current price of every station and fuel, maintained from the report stream."""
    base = sink or work_dir(spark, "latest-prices")
    maintain_latest_prices(table_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return read_latest_prices(spark, f"{base}/out")


# --- hourly statistics ---------------------------------------------------------------------

def hourly_prices(rows: DataFrame) -> DataFrame:
    """Hourly (UTC-aligned) count, min and max of valid prices per fuel, without misdated rows."""
    day = local_day("date")
    timely = rows.where(
        F.col("date").isNotNull()
        & (day >= F.date_sub("file_day", MAX_LATE_DAYS))
        & (day <= F.date_add("file_day", MAX_EARLY_DAYS))
    )
    return fuel_prices(timely, ["date"]).groupBy(F.window("date", "1 hour")["start"].alias("window_start"), "fuel").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def maintain_hourly_prices(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True):
    return run_batches(stream, sink, checkpoint, hourly_prices, until_done)


def read_hourly_prices(spark: SparkSession, sink: str) -> DataFrame:
    """Hourly statistics over all batches."""
    return read_batches(spark, sink, _schema_of(spark, hourly_prices)).groupBy("window_start", "fuel").agg(
        F.sum("n_reports").alias("n_reports"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")
    )


def streaming_hourly_prices(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Hourly minimum, maximum and count of valid prices per fuel from the report stream."""
    base = sink or work_dir(spark, "hourly-prices")
    maintain_hourly_prices(table_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return read_hourly_prices(spark, f"{base}/out")


# --- alerts on implausible prices ---------------------------------------------------------

def alert_reason(price: Column, ceiling: float = ALERT_CEILING) -> Column:
    return F.when(F.isnan(price), "nan").when(price >= ceiling, "too_high").when(price == 0, "zero").when(price < 0, "negative")


def suspicious_reports(rows: DataFrame) -> DataFrame:
    """The distinct reports with a price that raises an alert, a small share of all."""
    suspicious = F.lit(False)
    for f in FUELS:
        suspicious = suspicious | alert_reason(F.col(f)).isNotNull()
    return rows.where(suspicious).select(*PRICE_COLUMNS).dropDuplicates()


def _not_alerted(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Reports that no earlier batch holds; only the partitions of their file days are read."""
    days = [r["file_day"] for r in rows.select("file_day").distinct().collect()]  # calendar-bounded
    past = earlier.where(F.col("file_day").isin(days)).select(*[F.col(c).alias(f"_{c}") for c in PRICE_COLUMNS])
    same = [rows[c].eqNullSafe(past[f"_{c}"]) for c in PRICE_COLUMNS]
    return rows.join(past, same, "left_anti")


def maintain_price_alerts(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True):
    """Store each suspicious report once, however often and late its file arrives."""
    return run_batches(stream, sink, checkpoint, suspicious_reports, until_done, ("file_day",), _not_alerted)


def read_price_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """One alert per stored report and fuel whose price is too high, zero, negative or NaN."""
    reports = read_batches(spark, sink, PRICE_SCHEMA)
    long = fuel_prices(reports, ["date", "station_uuid", "file_day"], valid_only=False)
    return long.withColumn("reason", alert_reason(F.col("price"))).where(F.col("reason").isNotNull()).select(
        "date", "station_uuid", "file_day", "fuel", "price", "reason"
    )


def streaming_price_alerts(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Alerts on implausible or invalid prices, once per distinct report and fuel."""
    base = sink or work_dir(spark, "price-alerts")
    maintain_price_alerts(table_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return read_price_alerts(spark, f"{base}/out")


STREAMING_LATEST_PRICES_SQL = """
WITH l AS (
  SELECT station_uuid, date, 'diesel' AS fuel, diesel AS price FROM price_reports
  UNION ALL SELECT station_uuid, date, 'e5', e5 FROM price_reports
  UNION ALL SELECT station_uuid, date, 'e10', e10 FROM price_reports)
SELECT station_uuid, fuel, arg_max(price, (epoch_us(date), -price)) AS price, max(date) AS reported_at
FROM l WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
GROUP BY 1, 2
"""

STREAMING_HOURLY_PRICES_SQL = """
WITH t AS (SELECT * FROM price_reports WHERE date IS NOT NULL
             AND CAST(date AT TIME ZONE 'Europe/Berlin' AS DATE) BETWEEN file_day - 3 AND file_day + 1),
l AS (SELECT date, 'diesel' AS fuel, diesel AS price FROM t UNION ALL SELECT date, 'e5', e5 FROM t
      UNION ALL SELECT date, 'e10', e10 FROM t)
SELECT timezone('UTC', date_trunc('hour', date AT TIME ZONE 'UTC')) AS window_start, fuel, count(*) AS n_reports, min(price) AS min_price, max(price) AS max_price
FROM l WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 GROUP BY 1, 2
"""

STREAMING_PRICE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_reports),
l AS (SELECT date, station_uuid, file_day, 'diesel' AS fuel, diesel AS price FROM d
      UNION ALL SELECT date, station_uuid, file_day, 'e5', e5 FROM d
      UNION ALL SELECT date, station_uuid, file_day, 'e10', e10 FROM d),
r AS (SELECT *, CASE WHEN isnan(price) THEN 'nan' WHEN price >= 3.0 THEN 'too_high' WHEN price = 0 THEN 'zero'
                     WHEN price < 0 THEN 'negative' END AS reason FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
"""
