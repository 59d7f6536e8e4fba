"""Approximate queries against exact answers within their promised error, and the trim against numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelbeam.functions import fuel_prices
from fuelbeam.plans import approx
from fuelbeam.sources import price_reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = {(r["file_day"], r["fuel"]): r for r in approx.approx_daily_price_quantiles(spark, root).collect()}
    groups = {}
    for r in fuel_prices(price_reports(spark, root), ["file_day"]).collect():
        groups.setdefault((r["file_day"], r["fuel"]), []).append(r["price"])
    assert got.keys() == groups.keys()
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n_reports"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_stations_within_five_percent(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = price_reports(spark, root).where(F.col("station_uuid").isNotNull())
    exact = {}
    for grain, fmt in (("day", "yyyy-MM-dd"), ("month", "yyyy-MM")):
        for r in rows.groupBy(F.date_format("file_day", fmt).alias("p")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("station_uuid").alias("d")
        ).collect():
            exact[(grain, r["p"])] = (r["n"], r["d"])
    got = {(r["grain"], r["period"]): (r["n_rows"], r["n_stations"]) for r in approx.approx_distinct_stations(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_reporters(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    counts = {r["station_uuid"]: r["count"] for r in price_reports(spark, root).where("station_uuid is not null").groupBy("station_uuid").count().collect()}
    total = sum(counts.values())
    got = {r["station_uuid"]: r for r in approx.approx_heavy_reporters(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.009 * total:
            assert s not in got
    for s, r in got.items():
        assert abs(r["n_reports"] - counts[s]) <= 0.001 * total
        assert math.isclose(r["share"], r["n_reports"] / total)


def _trim(values):
    v = np.array(values, dtype=float)
    rounds = 0
    while True:
        m, s = v.mean(), v.std()
        keep = np.abs(v - m) <= 3 * s
        if keep.all():
            return len(values), len(v), rounds, m, m - 3 * s, m + 3 * s
        v = v[keep]
        rounds += 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlier_trim_matches_numpy(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    prices = price_reports(spark, root).where(F.year("file_day") == 2023)
    groups = {}
    for r in fuel_prices(prices, ["file_day"]).collect():
        groups.setdefault((r["file_day"].strftime("%Y-%m"), r["fuel"]), []).append(r["price"])
    got = {(r["month"], r["fuel"]): r for r in approx.iterative_outlier_trim(spark, root).collect()}
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        n0, n1, rounds, m, lo, hi = _trim(vals)
        r = got[k]
        assert (r["n_initial"], r["n_kept"], r["rounds"]) == (n0, n1, rounds), k
        for a, b in ((r["mean_kept"], m), (r["lower_bound"], lo), (r["upper_bound"], hi)):
            assert math.isclose(a, b, rel_tol=1e-9)
