"""CSV result writers.

Results are small (the rows at a handful of extreme prices), so a single
output file per result is affordable: ``repartition(1)`` adds a shuffle that
keeps the scan and join parallel and moves only the result rows to the one
writing task. Times are written with milliseconds and an offset.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


# Entries a Spark result folder holds; anything else means the folder is not an earlier result.
RESULT_ENTRY = re.compile(r"^(part-.*|_SUCCESS|_committed_.*|_started_.*|\..*\.crc|year_month=.*)$")


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder that is not an earlier result (for example a data folder).

    Overwriting replaces earlier output of the same writer; a mistyped
    path must not wipe unrelated files.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return
    if not fs.getFileStatus(target).isDirectory():
        raise ValueError(f"refusing to replace {path}: it is a file, not an earlier result folder")
    strangers = [st.getPath().getName() for st in fs.listStatus(target) if not RESULT_ENTRY.match(st.getPath().getName())]
    if strangers:
        raise ValueError(f"refusing to replace {path}: it holds {strangers[:3]}, which no earlier result wrote")


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV file with a header under ``path``, replacing earlier output."""
    ensure_replaceable(df.sparkSession, path.rstrip("/"))
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path.rstrip("/"))
    )


def write_by_month(df: DataFrame, path: str, column: str = "year_month") -> None:
    """Write one CSV folder per value of ``column`` (``year_month=yyyy-MM``), replacing the path."""
    ensure_replaceable(df.sparkSession, path.rstrip("/"))
    (
        df.repartition(column)
        .write.mode("overwrite")
        .partitionBy(column)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path.rstrip("/"))
    )


def read_by_month(spark: SparkSession, path: str, schema: StructType, column: str = "year_month") -> DataFrame:
    """Read back a month-partitioned CSV output with its declared schema.

    An empty result leaves no part files, so the schema is given, never inferred.
    """
    full = StructType([f for f in schema.fields if f.name != column] + [StructField(column, StringType(), True)])
    return (
        spark.read.schema(full)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("basePath", path.rstrip("/"))
        .csv(path.rstrip("/"))
    )
