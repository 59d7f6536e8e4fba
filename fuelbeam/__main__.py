"""Run one query and save its result, or run a core analysis on daily CSV files.

    spark-submit --py-files fuelbeam.zip fuelbeam/__main__.py run daily_price_stats --root ROOT --out OUT
    python -m fuelbeam list
    python -m fuelbeam highest-e10 --input 'raw/prices/2023/*/*.csv' --out results --top-n 3 --ceiling 3.0
    python -m fuelbeam southernmost --root files --as-of 2026-02-10 --days 30
    python -m fuelbeam cheapest-diesel --root files --as-of 2026-02-11

With --from-url, the last two first download the files they need into --root;
FUELBEAM_USER and FUELBEAM_PASSWORD are sent if set.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from fuelbeam.catalog import queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fuelbeam", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run a query and write its result")
    run.add_argument("query")
    run.add_argument("--root", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    high = sub.add_parser("highest-e10", help="highest E10 prices of price CSV files")
    high.add_argument("--input", required=True)
    high.add_argument("--out", required=True)
    high.add_argument("--top-n", type=int, default=3)
    high.add_argument("--ceiling", type=float, default=3.0)
    south = sub.add_parser("southernmost", help="southernmost stations over a window of station files")
    south.add_argument("--root", required=True)
    south.add_argument("--as-of", type=dt.date.fromisoformat, required=True)
    south.add_argument("--days", type=int, default=30)
    cheap = sub.add_parser("cheapest-diesel", help="cheapest diesel of the day before --as-of")
    cheap.add_argument("--root", required=True)
    cheap.add_argument("--as-of", type=dt.date.fromisoformat, required=True)
    for analysis in (south, cheap):
        analysis.add_argument("--from-url", help="download the daily files below this address first")
    args = parser.parse_args(argv)

    if args.command in ("highest-e10", "southernmost", "cheapest-diesel"):
        return _core_analysis(args)

    catalog = queries()
    if args.command == "list":
        print("\n".join(catalog))
        return 0
    if args.query not in catalog:
        parser.error(f"unknown query {args.query!r}; see 'list'")
    spark = SparkSession.builder.appName(f"fuelbeam-{args.query}").getOrCreate()
    writer = catalog[args.query](spark, args.root).write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


def _core_analysis(args) -> int:
    from fuelbeam import jobs

    spark = SparkSession.builder.appName(f"fuelbeam-{args.command}").getOrCreate()
    if args.command == "highest-e10":
        result = jobs.highest_e10_from_csv(spark, args.input, args.out, args.top_n, args.ceiling)
        result.groupBy("result").count().show()
    elif args.from_url:
        _download_and_analyse(spark, args)
    elif args.command == "southernmost":
        result, missing = jobs.southernmost_from_csv(spark, args.root, args.as_of, args.days)
        result.show(truncate=False)
        if missing:
            print(f"{len(missing)} station files missing")
    else:
        result, profile = jobs.cheapest_diesel_from_csv(spark, args.root, args.as_of)
        result.show(truncate=False)
        profile.show()
    return 0


def _download_and_analyse(spark: SparkSession, args) -> None:
    from fuelbeam import jobs
    from fuelbeam.sources.ingest import daily_manifest

    user = os.environ.get("FUELBEAM_USER")
    credentials = (user, os.environ.get("FUELBEAM_PASSWORD", "")) if user else None
    last = args.as_of - dt.timedelta(days=1)
    if args.command == "southernmost":
        manifest = daily_manifest(spark, args.from_url, ["stations"], args.as_of - dt.timedelta(days=args.days), last)
        jobs.refresh_southernmost(manifest, args.root, credentials=credentials).show(1000, truncate=False)
    else:
        manifest = daily_manifest(spark, args.from_url, ["stations", "prices"], last, last)
        result, profile = jobs.refresh_cheapest_diesel(manifest, args.root, credentials=credentials)
        result.show(truncate=False)
        profile.show()


if __name__ == "__main__":
    sys.exit(main())
