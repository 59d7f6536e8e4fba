"""Duplicate-listing groups against an all-pairs brute force on small data."""

import math

import pytest

from fuelbeam.plans import duplicates
from fuelbeam.plans.stations import latest_positions
from fuelbeam.sources import station_snapshots


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _brute(points, max_km):
    ids = sorted(points)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if _hav(points[a], points[b]) <= max_km:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_match_all_pairs(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    pts = {r["uuid"]: (r["latitude"], r["longitude"]) for r in latest_positions(station_snapshots(spark, root)).collect()
           if r["uuid"] is not None}
    want = _brute(pts, 0.05)
    got = {r["uuid"]: (r["group_id"], r["group_size"]) for r in duplicates.station_duplicate_groups(spark, root).collect()}
    assert got == want


def test_chains_near_the_pole_and_shared_spots(spark):
    # Made-up positions: a chain of 40 m steps, three ids on one spot, and a far-north pair.
    rows = [("a", 50.0, 8.0), ("b", 50.00036, 8.0), ("c", 50.00072, 8.0), ("d", 50.01, 8.0),
            ("e", 10.0, 10.0), ("f", 10.0, 10.0), ("g", 10.0, 10.0),
            ("h", 89.9999, 0.0), ("i", 89.9999, 179.0)]
    df = spark.createDataFrame(rows, "uuid string, latitude double, longitude double")
    got = {r["uuid"]: (r["group_id"], r["group_size"]) for r in duplicates.duplicate_groups(df, 0.05).collect()}
    pts = {u: (la, lo) for u, la, lo in rows}
    assert got == _brute(pts, 0.05)
    assert got["c"] == ("a", 3) and "d" not in got and got["g"] == ("e", 3)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find_on_random_graphs(spark):
    import random

    from fuelbeam.operators.components import label_components

    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(60):03d}", f"n{rnd.randrange(60):03d}") for _ in range(45)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src string, dst string")
    labels, _ = label_components(df)
    assert {r["node"]: r["label"] for r in labels.collect()} == _union_find(edges)


def test_long_chain_needs_few_rounds(spark):
    from fuelbeam.operators.components import label_components

    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(256)]
    labels, rounds = label_components(spark.createDataFrame(chain[::-1], "src string, dst string"))
    assert {r["label"] for r in labels.collect()} == {"n0000"}
    assert rounds <= 12
