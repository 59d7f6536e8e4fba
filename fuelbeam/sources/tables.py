"""Typed readers for the stored Parquet tables.

Each reader applies the declared schema instead of trusting the files, so a
job fails early on a type change and never infers types. Projections and
filters applied later reach the Parquet scan (``ReadSchema``, ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelbeam.schemas import FETCH_LOG_SCHEMA, LINES_SCHEMA, PRICE_SCHEMA, STATION_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def price_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per price report: time, station, three prices, change flags, file day."""
    return read_table(spark, root, "price_reports", PRICE_SCHEMA)


def station_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per station listed in a daily station file, tagged with the file's day."""
    return read_table(spark, root, "station_snapshots", STATION_SCHEMA)


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of landed daily price CSV files."""
    return read_table(spark, root, "price_lines", LINES_SCHEMA)


def station_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of landed daily station CSV files."""
    return read_table(spark, root, "station_lines", LINES_SCHEMA)


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per download attempt of a daily source file."""
    return read_table(spark, root, "fetch_log", FETCH_LOG_SCHEMA)
