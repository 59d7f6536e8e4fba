"""Tables that daily jobs keep up to date by merging new days into them."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MergedTable:
    """A Parquet table replaced as a whole by each merge, with the list of days merged so far.

    Each merge writes a new folder and then one small manifest file that
    names it and its days; readers take the latest folder listed. So a
    stopped merge is never seen, on any store, and the next run repeats it.
    Earlier folders stay until the owner of the table removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.manifest = f"{self.path}/_merges"
        self.version, self.days = self._state()

    def _state(self) -> tuple[int, set[dt.date]]:
        try:
            rows = self.spark.read.schema("version long, day date").json(self.manifest).collect()  # one per day and merge
        except AnalysisException:
            return 0, set()
        return max((r["version"] for r in rows), default=0), {r["day"] for r in rows}

    def read(self) -> DataFrame:
        """The rows after the latest merge; empty before the first."""
        if not self.version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={self.version}")

    def pending(self, days: Iterable[dt.date], corrected: Iterable[dt.date] = ()) -> list[dt.date]:
        """Those of ``days`` that are new or corrected, in order."""
        again = set(corrected)
        return sorted(d for d in set(days) if d not in self.days or d in again)

    def replace(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Make ``rows`` the content of the table and note that ``days`` are merged."""
        version = max(time.time_ns(), self.version + 1)  # never the folder of a stopped merge
        rows.write.parquet(f"{self.path}/version={version}")
        merged = [(version, d) for d in days]
        self.spark.createDataFrame(merged, "version long, day date").coalesce(1).write.mode("append").json(self.manifest)
        self.version, self.days = version, self.days | {d for _, d in merged}
