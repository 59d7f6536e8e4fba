"""Operators against brute-force Python on small generated rows, including skewed keys and nulls."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelbeam.operators import extreme_rows, first_per_key, nearest_rank_percentiles, with_neighbour, with_position
from fuelbeam.operators.quantiles import exact_median

values = st.lists(st.one_of(st.none(), st.sampled_from([1.5, 1.6, 1.7, 1.8, 2.0, 2.5])), min_size=0, max_size=30)


@settings(max_examples=12, deadline=None)
@given(values, st.integers(1, 4), st.booleans())
def test_extreme_rows_keep_ties(spark, xs, n, largest):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id int, v double").repartition(3)
    got = sorted(r["id"] for r in extreme_rows(df, "v", n, largest).collect())
    distinct = sorted({x for x in xs if x is not None}, reverse=largest)[:n]
    assert got == sorted(i for i, x in enumerate(xs) if x in distinct)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["x", "y"]))), max_size=25))
def test_first_per_key_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, name string")
    got = {r["k"]: (r["d"], r["name"]) for r in first_per_key(df, ["k"], [("d", False), "name"]).collect()}
    want = {}
    for k, d, name in rows:
        cand = (d, name)
        best = want.get(k)
        key = lambda t: (-t[0], t[1] is None, t[1] or "")
        if best is None or key(cand) < key(best):
            want[k] = cand
    assert got == want


def test_neighbour_matches_a_plain_lag_across_buckets(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        # Sparse times leave many empty hours between reports.
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5, 7))
        rows.append((key, t, float(i)))
    df = spark.createDataFrame(rows, "k string, t timestamp, v double").dropDuplicates(["k", "t"])
    got = {(r["k"], r["t"]): (r["prev_t"], r["next_t"]) for r in with_neighbour(
        with_neighbour(df, ["k"], ["t"], ["t"], F.date_trunc("hour", "t")), ["k"], ["t"], ["t"], F.date_trunc("hour", "t"), "next"
    ).collect()}
    by_key = {}
    for k, t in sorted(got):
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        for i, t in enumerate(ts):
            want = (ts[i - 1] if i else None, ts[i + 1] if i + 1 < len(ts) else None)
            assert got[(k, t)] == want


def test_columns_find_their_neighbours_and_places_without_their_nulls(spark):
    rnd = random.Random(3)
    # "b" is missing for most times, and for key "y" always.
    rows = [(k, t, rnd.choice([None, 1.0, 2.0]), 3.0 + t if k == "x" and t % 17 == 0 else None) for k in "xy" for t in range(0, 200, 3)]
    df = spark.createDataFrame(rows, "k string, t int, a double, b double").withColumn("_slot", F.floor(F.col("t") / 20)).repartition(5)
    placed = with_position(df, ["k"], ["t"], "_slot", ["a", "b"], "at", total="all")
    paired = with_neighbour(placed, ["k"], ["t"], ["a", "b"], "_slot", skip_nulls=True)
    got = with_neighbour(paired, ["k"], ["t"], ["a", "b"], "_slot", "next", skip_nulls=True).collect()
    assert len(got) == len(rows)
    for r in got:
        for c, i in (("a", 2), ("b", 3)):
            before = [x[i] for x in rows if x[0] == r["k"] and x[1] < r["t"] and x[i] is not None]
            after = [x[i] for x in rows if x[0] == r["k"] and x[1] > r["t"] and x[i] is not None]
            assert r[f"prev_{c}"] == (before[-1] if before else None) and r[f"next_{c}"] == (after[0] if after else None)
            assert r[f"at_{c}"] == (None if r[c] is None else len(before))
            assert r[f"all_{c}"] == len(before) + len(after) + (r[c] is not None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=40))
def test_nearest_rank_percentiles(spark, xs):
    df = spark.createDataFrame([("g", float(x)) for x in xs], "g string, v double")
    r = nearest_rank_percentiles(df, ["g"], "v", [10, 50, 90]).first()
    s = sorted(xs)
    for p in (10, 50, 90):
        rank = max(1, -(-p * len(s) // 100))
        assert r[f"p{p}"] == s[rank - 1]
    m = exact_median(df, ["g"], "v").first()["median"]
    mid = len(s) // 2
    assert math.isclose(m, s[mid] if len(s) % 2 else (s[mid - 1] + s[mid]) / 2)
