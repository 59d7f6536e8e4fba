"""Price effects against one direct solution over all reports."""

import duckdb
import numpy as np
import pytest
from fuelbeam.plans.price_effects import BOUNDED, additive_effects, diesel_price_effects

FACTORS = ["brand", *BOUNDED]


def _direct(rows):
    """Effects by (factor, level), from one equation per level of every factor."""
    levels = sorted({(f, r[i]) for r in rows for i, f in enumerate(FACTORS)}, key=str)
    at = {level: i for i, level in enumerate(levels, start=1)}
    design = np.zeros((len(rows), len(at) + 1))
    design[:, 0] = 1
    for n, r in enumerate(rows):
        for i, f in enumerate(FACTORS):
            design[n, at[f, r[i]]] = 1
    penalty = np.eye(len(at) + 1)
    penalty[0, 0] = 0
    solved = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([r[-1] for r in rows]))
    counts = design.sum(axis=0)
    return {level: (counts[i], solved[i]) for level, i in [(("base", None), 0), *at.items()]}


def _check(found, rows):
    expected = _direct(rows)
    got = {(r["factor"], r["level"]): (r["n_reports"], r["effect"]) for r in found}
    assert len(found) == len(got) and got.keys() == expected.keys()
    for level, (n, effect) in expected.items():
        assert got[level][0] == n and got[level][1] == pytest.approx(effect, abs=1e-8), level
    for factor in FACTORS:
        assert sum(effect for (f, _), (_, effect) in got.items() if f == factor) == pytest.approx(0, abs=1e-8)


def test_levels_that_always_occur_together(spark):
    rows = [("a", "01", "00", None, 1.5), ("a", "01", "00", None, 1.7), ("", "02", "01", "m", 1.9), (None, "02", "01", "m", 1.2)]
    sums = spark.createDataFrame(rows, "brand string, area string, hour string, month string, total double").selectExpr("*", "1L AS n")
    _check(additive_effects(sums, "brand", BOUNDED).collect(), rows)


def test_no_reports(spark):
    empty = spark.createDataFrame([], "brand string, area string, hour string, month string, n long, total double")
    assert additive_effects(empty, "brand", BOUNDED).collect() == []
