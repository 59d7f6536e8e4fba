"""Alarms for stations that fall silent while price files keep arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions.time import berlin_day_start_seconds
from fuelbeam.streaming.prices import read_batches, table_stream
from fuelbeam.workspace import work_dir

MAX_SILENCE = dt.timedelta(hours=24)
_DAYS = "station_uuid string, file_day date, last_report timestamp"
_ALARMS = "station_uuid string, alarm_day date, last_report timestamp"


def _end_of(day: str) -> F.Column:
    return F.timestamp_seconds(berlin_day_start_seconds(F.date_add(F.col(day), 1)))


def latest_by_file_day(rows: DataFrame) -> DataFrame:
    """Each station's latest report per file day, and a row without a station for every file day.

    Reports dated after the end of their file's day have a wrong clock and do not count.
    """
    counts = F.col("station_uuid").isNotNull() & (F.col("date") < _end_of("file_day"))
    station = F.when(counts, F.struct("station_uuid", "date"))
    marked = rows.select("file_day", F.explode(F.array(station, F.lit(None))).alias("r"))
    return marked.groupBy("r.station_uuid", "file_day").agg(F.max("r.date").alias("last_report"))


def silences(days: DataFrame, max_silence: dt.timedelta = MAX_SILENCE) -> DataFrame:
    """``(station_uuid, alarm_day, last_report, ended_day)`` of each silence, from rows of ``latest_by_file_day``.

    After every file day that arrived, a station is silent if its latest
    report so far is more than ``max_silence`` older than the end of that day.
    A silence starts with the first such day and ends with the first later
    file day after which it is not. Days without a file change nothing.
    """
    arrived = sorted(r[0] for r in days.select("file_day").distinct().collect())  # bounded by the calendar
    if not arrived:
        return days.sparkSession.createDataFrame([], f"{_ALARMS}, ended_day date")
    reports = days.where("station_uuid IS NOT NULL").groupBy("station_uuid", "file_day").agg(F.max("last_report").alias("_last"))
    following = F.filter(F.array(*map(F.lit, arrived)), lambda day: day >= F.col("_first"))
    grid = reports.groupBy("station_uuid").agg(F.min("file_day").alias("_first")).select("station_uuid", F.explode(following).alias("file_day"))

    order = Window.partitionBy("station_uuid").orderBy("file_day")
    known = grid.join(reports, ["station_uuid", "file_day"], "left").withColumn("last_report", F.max("_last").over(order))
    silent = F.unix_micros(_end_of("file_day")) - F.unix_micros("last_report") > int(max_silence.total_seconds() * 1e6)
    judged = known.withColumn("silent", silent)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    marked = judged.withColumns(
        {
            "_before": F.coalesce(F.lag("silent").over(order), F.lit(False)),
            "ended_day": F.first(F.when(~F.col("silent"), F.col("file_day")), ignorenulls=True).over(later),
        }
    )
    return marked.where("silent AND NOT _before").select("station_uuid", F.col("file_day").alias("alarm_day"), "last_report", "ended_day")


def maintain_silence_alarms(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True):
    """Raise each alarm once, under ``<sink>/alarms``; files must arrive in the order of their days.

    ``<sink>/days`` keeps the latest report per station and file day. Both get
    one folder per micro-batch, which a replay after a restart replaces.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest_by_file_day(batch).write.mode("overwrite").parquet(f"{sink}/days/batch_id={batch_id}")
        days = read_days(spark, sink).where(F.col("batch_id") <= batch_id)
        raised = read_alarms(spark, sink).where(F.col("batch_id") < batch_id)
        new = silences(days).drop("ended_day").join(raised, ["station_uuid", "alarm_day"], "left_anti")
        new.write.mode("overwrite").parquet(f"{sink}/alarms/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if until_done else writer).start()
    if until_done:
        query.awaitTermination()
    return query


def read_days(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, f"{sink}/days", spark.createDataFrame([], _DAYS).schema)


def read_alarms(spark: SparkSession, sink: str) -> DataFrame:
    """The alarms raised so far, with the micro-batch that raised each."""
    return read_batches(spark, f"{sink}/alarms", spark.createDataFrame([], _ALARMS).schema)


def silent_station_alarms(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Every alarm for a station without reports for 24 hours, and the file day that ended its silence."""
    base = sink or work_dir(spark, "silence-alarms")
    maintain_silence_alarms(table_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    ends = silences(read_days(spark, f"{base}/out")).select("station_uuid", "alarm_day", "ended_day")
    return read_alarms(spark, f"{base}/out").drop("batch_id").join(ends, ["station_uuid", "alarm_day"]).select(
        "station_uuid", "alarm_day", "last_report", "ended_day"
    )


SILENT_STATION_ALARMS_SQL = """
WITH d AS (SELECT DISTINCT file_day, timezone('Europe/Berlin', CAST(file_day + 1 AS TIMESTAMP)) AS day_end FROM price_reports),
r AS (SELECT station_uuid, file_day, max(date) AS date FROM price_reports JOIN d USING (file_day)
      WHERE station_uuid IS NOT NULL AND date < day_end GROUP BY ALL),
g AS (SELECT f.station_uuid, d.* FROM (SELECT station_uuid, min(file_day) AS first FROM r GROUP BY 1) f JOIN d ON file_day >= first),
l AS (SELECT g.*, max(date) OVER (PARTITION BY g.station_uuid ORDER BY g.file_day) AS last_report
      FROM g LEFT JOIN r ON r.station_uuid = g.station_uuid AND r.file_day = g.file_day),
s AS (SELECT *, epoch_us(day_end) - epoch_us(last_report) > 86400000000 AS silent FROM l),
b AS (SELECT *, coalesce(lag(silent) OVER w, FALSE) AS before,
             min(CASE WHEN NOT silent THEN file_day END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_day
      FROM s WINDOW w AS (PARTITION BY station_uuid ORDER BY file_day))
SELECT station_uuid, file_day AS alarm_day, last_report, ended_day FROM b WHERE silent AND NOT before
"""
