"""Downloads daily source files into any store that Spark writes to.

Tasks fetch the files (see ``downloads``), Spark writes their texts beside the
destination, and each is then moved to its place there, so a file is either
complete or absent. The result is one status row per file. Credentials travel
in a header and never appear in rows or error texts.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.schemas import FETCH_LOG_SCHEMA
from fuelbeam.sources.downloads import STATUS_SCHEMA, DailyFiles
from fuelbeam.sources.tables import table_path
from fuelbeam.workspace import work_dir


def daily_manifest(
    spark: SparkSession, base_url: str, kinds: Sequence[str], first: dt.date, last: dt.date
) -> DataFrame:
    """``(kind, day, url, relative_path)`` for ``<base>/<kind>/YYYY/MM/YYYY-MM-DD-<kind>.csv``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"),
    ).select("day", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    rel = F.concat_ws(
        "/", F.col("kind"), F.date_format("day", "yyyy"), F.date_format("day", "MM"),
        F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("-"), F.col("kind"), F.lit(".csv")),
    )
    return days.select(
        "kind", "day", F.concat(F.lit(base_url.rstrip("/") + "/"), rel).alias("url"), rel.alias("relative_path")
    )


def attempt_log(statuses: DataFrame) -> DataFrame:
    """One row per download attempt, in the layout of the fetch log that the load report reads."""
    tries = statuses.select("kind", "day", "url", F.inline("log"))
    return tries.select(
        F.xxhash64("url", "started_at", "attempt").alias("attempt_id"),
        *[F.col(f.name) for f in FETCH_LOG_SCHEMA.fields if f.name != "attempt_id"],
    )


def fetch_files(
    manifest: DataFrame, credentials: tuple[str, str] | None = None, parallelism: int = 4, **options
) -> DataFrame:
    """Status, attempts and text of every manifest file, downloaded once and kept in the shared work folder.

    ``options`` are those of the data source ``daily_files``.
    """
    spark = manifest.sparkSession
    files = [{**r.asDict(), "day": r["day"] and str(r["day"])} for r in manifest.collect()]  # a few per calendar day
    spark.dataSource.register(DailyFiles)
    source = spark.read.format(DailyFiles.name()).option("files", json.dumps(files)).options(parallelism=parallelism, **options)
    if credentials:
        source = source.options(user=credentials[0], password=credentials[1])
    kept = work_dir(spark, "downloads")
    source.load().write.parquet(kept)
    return spark.read.schema(STATUS_SCHEMA).parquet(kept)


def store_files(files: DataFrame, destination: str) -> None:
    """Write the ``content`` of each row as a file at ``relative_path`` under ``destination``, replacing an earlier one.

    Spark writes the texts to a new folder in ``destination``; its file system then moves them, one per row.
    """
    spark = files.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    new = f"{destination.rstrip('/')}/_new-{uuid.uuid4().hex}"
    # The writer ends each text with a line break of its own.
    texts = files.select(F.hex(F.col("relative_path").cast("binary")).alias("name"), F.regexp_replace("content", "\n\\z", ""))
    texts.repartition("name").write.partitionBy("name").text(new)
    paths, folder = jvm.org.apache.hadoop.fs, jvm.org.apache.hadoop.fs.Path(new)
    store = folder.getFileSystem(conf)
    context = paths.FileContext.getFileContext(store.makeQualified(folder).toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(paths.Options.Rename, 1)
    overwrite[0] = paths.Options.Rename.OVERWRITE
    for part in store.globStatus(paths.Path(f"{new}/name=*/part-*")):
        source = part.getPath()
        target = paths.Path(f"{destination.rstrip('/')}/{bytes.fromhex(source.getParent().getName()[5:]).decode()}")
        store.mkdirs(target.getParent())
        context.rename(source, store.makeQualified(target), overwrite)
    store.delete(folder, True)


def ingest_files(
    manifest: DataFrame,
    destination: str,
    credentials: tuple[str, str] | None = None,
    parallelism: int = 4,
    log_root: str | None = None,
    **options,
) -> DataFrame:
    """Download every manifest file into ``destination``; one status row per file.

    ``destination`` may be any path that Spark can write to. ``parallelism``
    caps the number of concurrent downloads. The downloads run once, when this
    is called; all attempts are added to the table ``fetch_log`` under
    ``log_root`` if given. Empty files are stored as an empty line.
    """
    files = fetch_files(manifest, credentials, parallelism, **options)
    store_files(files.where("status_code = 200"), destination)
    if log_root is not None:
        attempt_log(files).write.mode("append").parquet(table_path(log_root, "fetch_log"))
    path = F.when(F.col("status_code") == 200, F.concat(F.lit(destination.rstrip("/") + "/"), "relative_path"))
    return files.select("kind", "day", "url", path.alias("path"), "attempts", "status_code", "bytes", "error")
