"""Ingest with a fake transport (no network): retries, backoff, failures and credential hygiene."""

import datetime as dt
import os

from fuelbeam.sources.downloads import Downloader
from fuelbeam.sources.ingest import daily_manifest, ingest_files

# Made-up credentials for the test.
USER, SECRET = "loader", "s3cr3t-pw"


def test_manifest_paths(spark):
    rows = daily_manifest(spark, "https://files.example.invalid/data", ["prices", "stations"], dt.date(2024, 1, 30), dt.date(2024, 2, 1)).collect()
    assert len(rows) == 6
    urls = {r["url"] for r in rows}
    assert "https://files.example.invalid/data/prices/2024/02/2024-02-01-prices.csv" in urls


def test_local_files_over_file_urls(spark, tmp_out):
    src = os.path.join(tmp_out, "remote")
    os.makedirs(f"{src}/prices/2024/01")
    with open(f"{src}/prices/2024/01/2024-01-02-prices.csv", "w") as fh:
        fh.write("date,station_uuid\n")
    manifest = daily_manifest(spark, f"file://{src}", ["prices"], dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    status = {r["day"]: r for r in ingest_files(manifest, f"{tmp_out}/landing", retries=0).collect()}
    assert status[dt.date(2024, 1, 2)]["status_code"] == 200
    assert os.path.exists(f"{tmp_out}/landing/prices/2024/01/2024-01-02-prices.csv")
    assert status[dt.date(2024, 1, 1)]["status_code"] is None and status[dt.date(2024, 1, 1)]["path"] is None


def _file(url):
    return {"kind": "prices", "day": dt.date(2024, 1, 1), "url": url, "relative_path": "a/b.csv"}


def test_retries_backoff_and_redaction():
    calls, waits = [], []

    def fake(url, headers, timeout):
        calls.append(url)
        assert headers["Authorization"].startswith("Basic ")
        if url.endswith("flaky.csv") and len([c for c in calls if c == url]) < 3:
            return 503, b"", {"Retry-After": "0"}
        if url.endswith("gone.csv"):
            raise TimeoutError(f"read timed out for https://{USER}:{SECRET}@host/gone.csv")
        return 200, b"ok", {}

    download = Downloader(USER, SECRET, retries=3, backoff=0.5, fetch=fake, sleep=waits.append)
    flaky, gone = download(_file("https://host/flaky.csv")), download(_file("https://host/gone.csv"))
    assert (flaky["attempts"], flaky["status_code"], flaky["content"]) == (3, 200, "ok")
    assert (gone["attempts"], gone["status_code"], gone["content"]) == (4, None, None)
    assert waits[:2] == [0.5, 1.0]
    assert SECRET not in f"{flaky}{gone}"


def test_retry_after_may_be_a_date():
    import email.utils
    import time

    # An invented server that first asks to wait until a date, then sends an unusable header, then answers.
    replies = iter([(429, b"", {"Retry-After": email.utils.formatdate(time.time() + 90)}), (503, b"", {"Retry-After": "soon"}), (200, b"x", {})])
    waits = []
    status = Downloader(fetch=lambda *_: next(replies), sleep=waits.append, backoff=0.5)(_file("https://example.org/a"))
    assert (status["status_code"], status["attempts"]) == (200, 3)
    assert 80 < waits[0] <= 90 and waits[1] == 1.0


def test_files_arrive_as_published_and_replace_earlier_ones(spark, tmp_out):
    source, target = f"{tmp_out}/2024-01-02-prices.csv", f"{tmp_out}/landing/prices/2024-01-02.csv"
    manifest = spark.createDataFrame(
        [("prices", dt.date(2024, 1, 2), f"file://{source}", "prices/2024-01-02.csv")], "kind string, day date, url string, relative_path string"
    )
    for text in ("\ufeffdate,Größe\r\n1,\"2\n3\"\n", "date\n\n\n", ""):
        with open(source, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        # A destination with a scheme, as an object store has.
        status = ingest_files(manifest, f"file:{tmp_out}/landing").first()
        assert (status["path"], status["bytes"]) == (f"file:{target}", len(text.encode()))
        with open(target, encoding="utf-8", newline="") as fh:
            assert fh.read() == (text or "\n")
    assert [name for name in os.listdir(f"{tmp_out}/landing") if name != "prices"] == []


def test_nothing_to_download(spark, tmp_out):
    manifest = spark.createDataFrame([], "kind string, day date, url string, relative_path string")
    assert ingest_files(manifest, f"{tmp_out}/landing").count() == 0


def test_credentials_stay_off_redirects(monkeypatch):
    import io
    import urllib.request
    import urllib.response

    sent = []

    def fake_open(request, timeout):
        # An invented answer that sends the client on to another host.
        moved = urllib.request.HTTPRedirectHandler().redirect_request(request, None, 302, "moved", {}, "https://other.example/a")
        sent.extend([dict(request.header_items()), dict(moved.header_items())])
        return urllib.response.addinfourl(io.BytesIO(b"x"), {}, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_open)
    Downloader(USER, SECRET, retries=0)(_file("https://example.org/a"))
    assert "Authorization" in sent[0] and "Authorization" not in sent[1]


def test_attempts_reach_the_load_report_and_files_load_once(spark, tmp_out):
    from fuelbeam.plans.loading import load_status

    source = f"{tmp_out}/remote/prices/2024/01/2024-01-02-prices.csv"
    os.makedirs(os.path.dirname(source))
    with open(source, "w") as fh:
        fh.write("date,station_uuid\n")
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 4)
    manifest = daily_manifest(spark, f"file://{tmp_out}/remote", ["prices"], first, dt.date(2024, 1, 3))
    status = ingest_files(manifest, f"{tmp_out}/landing", retries=1, backoff=0.01, log_root=tmp_out)
    with open(source, "w") as fh:
        fh.write("changed after the download\n")
    assert sorted((r["day"].day, r["bytes"]) for r in status.where("bytes > 0").collect()) == [(2, 18)]
    report = load_status(spark, tmp_out, {"prices": (first, last)}).orderBy("day").collect()
    assert [(r["status"], r["attempts"]) for r in report] == [("ok", 1), ("failed", 2), ("missing", 0)]
