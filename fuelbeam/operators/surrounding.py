"""Sums over everything near each place, without a row per pair of places.

The map is cut into cubes a few times wider than the distance. Each cube also
gets the places just outside it, so it can be summed up on its own, some days
at a time. Inside, a place's prices are an array over the days, and the arrays
of the places around it are added up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelbeam.functions import EARTH_RADIUS_KM

_DAYS = 32  # summed up together; one task holds the places of one cube on so many days
_SCHEMA = "latitude double, longitude double, file_day date, total double, n long, lowest double"


def totals_within(prices: DataFrame, max_km: float) -> DataFrame:
    """Per place and day: ``total``, ``n`` and ``lowest`` over all places at most ``max_km`` away, itself included.

    ``prices`` has these columns for each place (``latitude``, ``longitude``)
    and ``file_day`` with a price, one row each.
    """
    width, angle = 4 * max_km, max_km / EARTH_RADIUS_KM
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    def cube(axis: str, shift: float):
        return F.floor((axes[axis] * EARTH_RADIUS_KM + shift) / width)

    dealt = prices.withColumn("_days", F.floor(F.unix_date("file_day") / _DAYS))
    for axis in axes:
        touched = F.array_distinct(F.array(cube(axis, -max_km), cube(axis, 0), cube(axis, max_km)))
        dealt = dealt.withColumn(f"_{axis}", F.explode(touched))
    own = (F.col("_x") == cube("x", 0)) & (F.col("_y") == cube("y", 0)) & (F.col("_z") == cube("z", 0))
    dealt = dealt.select("*", own.alias("_own"))

    def sum_up(group: pa.Table) -> pa.Table:
        column = {name: group[name].to_numpy() for name in ("latitude", "longitude", "total", "n", "lowest", "_own")}
        days, day = np.unique(group["file_day"].to_numpy(), return_inverse=True)
        spots, first, spot = np.unique(column["latitude"] + 1j * column["longitude"], return_index=True, return_inverse=True)
        total, n, lowest = (np.full((len(spots), len(days)), empty) for empty in (0.0, 0, np.inf))
        total[spot, day], n[spot, day], lowest[spot, day] = column["total"], column["n"], column["lowest"]

        lat, lon = np.radians(spots.real), np.radians(spots.imag)
        points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
        chord = (2 * math.sin(min(angle, math.pi) / 2)) ** 2
        # Places are in the order of their latitudes, so those near one lie in one stretch.
        start, end = np.searchsorted(lat, lat - angle * 1.000001), np.searchsorted(lat, lat + angle * 1.000001)
        found = []
        for i in np.flatnonzero(column["_own"][first]):
            apart = points[start[i] : end[i]] - points[i]
            near = start[i] + np.flatnonzero(np.einsum("ij,ij->i", apart, apart) <= chord)
            on = np.flatnonzero(n[i])
            sums = total[near].sum(axis=0)[on], n[near].sum(axis=0)[on], lowest[near].min(axis=0)[on]
            found.append((np.full(len(on), spots[i].real), np.full(len(on), spots[i].imag), days[on], *sums))
        names = ["latitude", "longitude", "file_day", "total", "n", "lowest"]
        if not found:
            return pa.table({name: group[name][:0] for name in names})
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return dealt.groupBy("_x", "_y", "_z", "_days").applyInArrow(sum_up, _SCHEMA)
