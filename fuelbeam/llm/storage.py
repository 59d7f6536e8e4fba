"""Tables that jobs of this package read and keep between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelbeam.workspace import work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The result is computed once, has a short lineage and outlives executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
