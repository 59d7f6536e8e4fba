"""Remote daily files as a Spark data source: tasks download them, Spark takes their contents on.

``spark.read.format("daily_files")`` gives one row per file with its status,
every attempt and the text, or null if it did not arrive. Nothing is written
here, so the result can go to any store that Spark writes to.
"""

from __future__ import annotations

import base64
import datetime as dt
import email.utils
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Statuses worth retrying: rate limiting and transient server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)
STATUS_SCHEMA = (
    "kind string, day date, url string, relative_path string, attempts int, status_code int, bytes long, error string, "
    "log array<struct<attempt: int, started_at: timestamp, status_code: int, bytes: long, error: string>>, content string"
)
_ATTEMPT = pa.struct(
    [
        ("attempt", pa.int32()),
        ("started_at", pa.timestamp("us", tz="UTC")),
        ("status_code", pa.int32()),
        ("bytes", pa.int64()),
        ("error", pa.string()),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("day", pa.date32()),
        ("url", pa.string()),
        ("relative_path", pa.string()),
        ("attempts", pa.int32()),
        ("status_code", pa.int32()),
        ("bytes", pa.int64()),
        ("error", pa.string()),
        ("log", pa.list_(_ATTEMPT)),
        ("content", pa.string()),
    ]
)

Fetch = Callable[[str, dict, float], tuple[int, bytes, dict]]


def fetch_url(url: str, headers: dict, timeout: float) -> tuple[int, bytes, dict]:
    """Status, body and reply headers of a url; addresses of other stores are read through their file systems."""
    if not url.startswith(("http:", "https:", "file:")):
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(url)
        with store.open_input_stream(path) as stream:
            return 200, stream.read(), {}
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)  # a redirect may lead to another host
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return getattr(response, "status", 200) or 200, response.read(), dict(response.headers or {})
    except urllib.error.HTTPError as err:
        return err.code, b"", dict(err.headers or {})


def _seconds_until(retry_after: str) -> float:
    """The header holds seconds or a date; anything else asks for no wait."""
    if str(retry_after).isdigit():
        return float(retry_after)
    try:
        return email.utils.parsedate_to_datetime(retry_after).timestamp() - time.time()
    except (TypeError, ValueError):
        return 0.0


@dataclass
class Downloader:
    """Downloads files with basic auth, retries and backoff; the password never appears in results."""

    user: str | None = None
    password: str | None = None
    retries: int = 5
    backoff: float = 0.5
    timeout: float = 60.0
    fetch: Fetch = fetch_url
    sleep: Callable[[float], None] = time.sleep

    def _clean(self, text: str) -> str:
        text = re.sub(r"://[^/\s@]*@", "://", text)
        return text.replace(self.password, "***") if self.password else text

    def __call__(self, file: dict) -> dict:
        """The row of ``STATUS_SCHEMA`` for a file with ``kind, day, url, relative_path``."""
        headers = {}
        if self.user is not None:
            headers["Authorization"] = "Basic " + base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        log: list[dict] = []
        for attempt in range(1, self.retries + 2):
            started = dt.datetime.now(dt.timezone.utc)
            try:
                status, body, reply = self.fetch(file["url"], headers, self.timeout)
                error = None if status == 200 else f"HTTP {status} for {file['url']}"
            except Exception as err:  # timeouts and connection errors are retried
                status, body, reply, error = None, b"", {}, f"{type(err).__name__}: {err}"
            received = None if status is None else len(body)
            error = error and self._clean(error)
            log.append({"attempt": attempt, "started_at": started, "status_code": status, "bytes": received, "error": error})
            if status == 200 or (status is not None and status not in RETRY_STATUSES) or attempt > self.retries:
                break
            wait = self.backoff * 2 ** (attempt - 1)
            self.sleep(max(wait, _seconds_until(reply["Retry-After"]) if reply.get("Retry-After") else 0.0))
        arrived = status == 200
        return {
            **file,
            "url": self._clean(file["url"]),
            "attempts": len(log),
            "status_code": status,
            "bytes": len(body) if arrived else None,
            "error": error,
            "log": log,
            "content": body.decode("utf-8", "replace") if arrived else None,
        }


@dataclass
class FileBatch(InputPartition):
    files: list[dict]


class DailyFilesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.files = json.loads(options["files"])
        self.parallelism = int(options.get("parallelism", 4))
        numbers = {name: kind(options[name]) for name, kind in (("retries", int), ("backoff", float), ("timeout", float)) if name in options}
        self.download = Downloader(options.get("user"), options.get("password"), **numbers)

    def partitions(self) -> list[InputPartition]:
        return [FileBatch(self.files[i :: self.parallelism]) for i in range(min(self.parallelism, len(self.files)))] or [FileBatch([])]

    def read(self, partition: FileBatch) -> Iterator[pa.RecordBatch]:
        for file in partition.files:
            row = self.download({**file, "day": file["day"] and dt.date.fromisoformat(file["day"])})
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)


class DailyFiles(DataSource):
    """Options: ``files`` (a JSON list of ``kind, day, url, relative_path``), ``parallelism`` (downloads
    at a time), ``user``, ``password``, ``retries``, ``backoff`` and ``timeout`` (seconds)."""

    @classmethod
    def name(cls) -> str:
        return "daily_files"

    def schema(self) -> str:
        return STATUS_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return DailyFilesReader(self.options)
