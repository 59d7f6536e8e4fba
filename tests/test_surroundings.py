"""Neighbours and detours where places are crowded, far apart or at the edge of the map."""

import random
import re

import pytest

from fuelbeam.operators import nearby
from fuelbeam.plans import rivals, surroundings
from fuelbeam.schemas import PRICE_SCHEMA, STATION_SCHEMA
from tests.oracle import assert_same


def _tables(spark, folder, positions):
    draw = random.Random(3)
    names = STATION_SCHEMA.fieldNames()
    stations, prices = [], []
    for i, (lat, lon) in enumerate(positions):
        row = dict.fromkeys(names) | {"uuid": f"s{i:03}", "latitude": str(lat), "longitude": str(lon), "post_code": draw.choice(["10115", "80331", "1"])}
        stations.append(tuple(row.values()))
        if draw.random() < 0.8:
            prices.append((f"s{i:03}", draw.choice([1.5, 1.6, 1.7, 1.8])))
    day = "DATE'2024-01-15' AS day"
    spark.createDataFrame(stations, STATION_SCHEMA).drop("day").selectExpr("*", day).write.parquet(f"{folder}/station_snapshots.parquet")
    others = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in PRICE_SCHEMA if f.name not in ("station_uuid", "diesel", "file_day")]
    rows = spark.createDataFrame(prices, "station_uuid string, diesel double").selectExpr("*", *others, "DATE'2024-01-15' AS file_day")
    rows.write.parquet(f"{folder}/price_reports.parquet")


def _scattered():
    draw = random.Random(7)
    town = [(50 + draw.random() / 100, 8 + draw.random() / 100) for _ in range(60)]
    country = [(draw.uniform(47, 55), draw.uniform(6, 15)) for _ in range(60)]
    return town + country + [(50.001, 8.001)] * 9 + [(-33.9, 151.2), (0.0, 179.9), (0.1, -179.9), (90.0, 0.0), (8.5, 50.0)]


@pytest.mark.parametrize("positions", [_scattered(), [(50.0, 8.0)], [(50.0, 8.0)] * 8, [(50.0, 8.0), (51.0, 8.0), (51.0, 9.0)]], ids=["scattered", "one", "same", "few"])
def test_surroundings(spark, tmp_out, positions):
    _tables(spark, tmp_out, positions)
    assert_same(surroundings.misplaced_stations(spark, tmp_out), tmp_out, surroundings.MISPLACED_STATIONS_SQL)
    assert_same(surroundings.worthwhile_detours(spark, tmp_out), tmp_out, surroundings.WORTHWHILE_DETOURS_SQL)


def test_rivals_are_summed_up_without_joining_pairs(spark, tmp_out):
    _tables(spark, tmp_out, _scattered())
    gap = rivals.local_price_gap(spark, tmp_out)
    assert_same(gap, tmp_out, rivals.LOCAL_PRICE_GAP_SQL)
    plan = gap._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    # A station's price meets its position (once per use) and the sums around it, never another station's price.
    assert len(joins) == 3 and not [line for line in joins if "p_uuid" in line or "near" in line]


@pytest.mark.parametrize("query,sql", [
    (surroundings.misplaced_stations, surroundings.MISPLACED_STATIONS_SQL),
    (surroundings.worthwhile_detours, surroundings.WORTHWHILE_DETOURS_SQL),
], ids=["misplaced", "detours"])
def test_search_is_cut_into_short_tasks_of_few_starts(spark, tmp_out, monkeypatch, query, sql):
    monkeypatch.setattr(nearby, "STARTS_PER_TASK", 20)
    _tables(spark, tmp_out, _scattered())
    found = query(spark, tmp_out)
    assert_same(found, tmp_out, sql)
    # Memory adds up over the windows that follow each other: one of the search is left, and those of the answer.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") <= 3


def test_levels_keep_the_number_of_starts_of_a_task(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(nearby, "STARTS_PER_TASK", 20)
    _tables(spark, tmp_out, _scattered())
    plan = surroundings.misplaced_stations(spark, tmp_out)._jdf.queryExecution().executedPlan().toString()
    parts = len(set(_scattered())) // 20 + 1
    # The window over the cubes a start has reached reads them as they were dealt out, not by their size.
    dealt = re.findall(r"Window \[sum\(n#.*\n.*Sort .*\n(?:.*Project .*\n)*.*Exchange hashpartitioning\(_id#\d+L, (\d+)\), (\w+)", plan)
    assert dealt == [(str(parts), "REPARTITION_BY_NUM")]
