"""Web archives: WARC records in ZIP packages, read by ranges without extraction.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
one gzip member per record, and ``indexes/index.cdxj``, one line per record
with its place. Readers fetch the central directory, the index and then the
byte ranges of records.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    length: int
    refers_to: int | None  # the page whose record holds the same payload


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest[:16]}>"


def write_record(page: Page, date: str) -> bytes:
    """A WARC 1.1 response, or a revisit without payload if ``refers_to`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.length}\r\n\r\n".encode()
    revisit = page.refers_to is not None
    block = http if revisit else http + page.payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page.page_id, page.digest)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{page.digest}",
        f"Content-Length: {len(block)}",
    ]
    if page.url is not None:
        head.append("WARC-Target-URI: " + quote(page.url, safe="!#$%&'()*+,/:;=?@[]~"))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_record_id(page.refers_to, page.digest)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def pack(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP package of compressed records. Its comment is one line break, the last byte."""
    at, lines = 0, []
    for page_id, record in records:
        lines.append(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, data in ((DATA, b"".join(r for _, r in records)), (INDEX, "\n".join(lines).encode())):
            package.writestr(zipfile.ZipInfo(name), data)
        package.comment = b"\n"
    return out.getvalue()


class RangeReader:
    """Reads byte ranges of a file in any store that Arrow can open."""

    def __init__(self, uri: str):
        uri = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", uri))
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        self.size = self.file.size()

    def __call__(self, start: int, length: int) -> bytes:
        return self.file.read_at(length, start)


def members(read: RangeReader) -> dict[str, tuple[int, int]]:
    """``(start, length)`` of the data of each stored member, from the central directory (ZIP or ZIP64)."""
    tail_start = max(0, read.size - 65_557 - 20)
    tail = read(tail_start, read.size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, size, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (place,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        count, size, start = struct.unpack("<QQQ", read(place, 56)[32:56])
    directory, at, found = read(start, size), 0, {}
    for _ in range(count):
        method, _, _, _, packed, full, name_size, extra_size, comment_size = struct.unpack("<HHHIIIHHH", directory[at + 10 : at + 34])
        (local,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + length :]
        if method == 0:
            found[name] = (local, packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def member_start(read: RangeReader, local: int) -> int:
    """First data byte of the member whose local header starts at ``local``."""
    name_size, extra_size = struct.unpack("<HH", read(local, 30)[26:30])
    return local + 30 + name_size + extra_size


def write_archives(
    pages: DataFrame, path: str, date: str, min_shared: int = 100, package_bytes: int = 16_000_000
) -> None:
    """Write ``pages`` (``page_id, url, html``) as packages of about ``package_bytes`` under ``path``.

    Of pages with equal payloads of at least ``min_shared`` bytes, that with
    the smallest id keeps the payload and the others become revisits of it. A
    null html is an empty payload. Repeated rows of the page that keeps the
    payload keep it too; a null id refers to the smallest id with the payload,
    and keeps the payload if there is none.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(html, 256)
    first = (
        pages.select("page_id", digest.alias("digest"), F.octet_length(html).alias("length"))
        .where(F.col("length") >= min_shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"))
    )
    rows = pages.select("page_id", "url", html.alias("payload"), digest.alias("digest"), F.octet_length(html).alias("length"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("long")
    linked = rows.join(first, "digest", "left").select(F.col("page_id").cast("long"), "url", "payload", "digest", "length", refers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def package() -> pa.RecordBatch:
            # The writer ends each file with the line break that is the package's last byte.
            return pa.RecordBatch.from_arrays([pa.array([pack(held)[:-1]], pa.binary())], names=["package"])

        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)):
                    page = Page(*row)
                    record = gzip.compress(write_record(page, date), 6, mtime=0)
                    held.append((page.page_id, record))
                    size += len(record)
                    if size >= package_bytes:
                        yield package()
                        held, size = [], 0
        if held:
            yield package()

    packages = linked.mapInArrow(run, "package binary").select(F.col("package").cast("string"))
    packages.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


_PAGES = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all packages under ``path``.

    ``page_id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload``; a revisit has no payload, but the size and digest of the full one.
    A payload that does not match its digest raises an error.
    """
    packages = spark.read.format("binaryFile").load(path).where("length > 1").select("path")
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def rows(uri: str) -> Iterator[tuple]:
        read = RangeReader(uri)
        found = members(read)
        index_at, index_size = found[INDEX]
        data = member_start(read, found[DATA][0])
        for line in read(member_start(read, index_at), index_size).decode().splitlines():
            place = json.loads(line)
            fields, http, payload = read_record(gzip.decompress(read(data + place["offset"], place["length"])))
            digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
            if not revisit and sha256(payload).hexdigest() != digest:
                raise ValueError(f"damaged record of page {place['page_id']} in {uri}")
            refers = int(fields["WARC-Refers-To"].split(":")[2]) if revisit else None
            size = int(http["Content-Length"])
            yield place["page_id"], fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest, refers, None if revisit else payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                held: list[tuple] = []
                size = 0
                for row in rows(uri):
                    held.append(row)
                    size += row[3]
                    if size > 4_000_000 or len(held) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    return packages.mapInArrow(run, _PAGES)
