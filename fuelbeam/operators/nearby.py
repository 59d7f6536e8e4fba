"""Search places around many starts at once, through ever smaller cells.

Space is cut into cubes, each split into 64 smaller ones per level. All starts
begin with the one cube that holds everything, step down to the cubes inside
it that hold places, and drop those that cannot matter because of cubes that
are nearer as a whole. So starts and places are never paired up in full, and
the search adapts to dense and empty regions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fuelbeam.functions import EARTH_RADIUS_KM, haversine_km

SIDE_KM = 4 * EARTH_RADIUS_KM  # of the first cube
LEVELS = 9  # the smallest cubes are about 100 m wide
# Down to cubes 100 km wide, the Earth's surface meets fewer than 200,000: few enough to broadcast.
BROADCAST_LEVELS = 4
# Starts of one task, at every level. It sorts the cubes each of them has reached, so their number bounds its memory.
STARTS_PER_TASK = 1000
# What was found is stored after these levels: a task holds buffers for every level it runs through.
STORED_LEVELS = (2, 4, 6, 8)
_MM = 1_000_000


def _axes() -> dict[str, Column]:
    """Coordinates in km inside the first cube."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    unit = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {axis: (c + 2) * EARTH_RADIUS_KM for axis, c in unit.items()}


def _cell(level: int) -> list[Column]:
    """The cube of a place at ``level``, from its smallest cube."""
    return [F.shiftright(f"_{axis}", 2 * (LEVELS - level)).alias(f"{axis}{level}") for axis in "xyz"]


def search_places(
    starts: DataFrame, places: DataFrame, summary: dict[str, Column], hopeless: Callable[[WindowSpec], Column]
) -> DataFrame:
    """Pairs of a start and a place that may matter to it, with their ``distance_km``.

    ``starts`` has ``start``, ``latitude`` and ``longitude``, one row each;
    ``places`` has ``latitude``, ``longitude`` and columns of its own, which
    are returned, and should be stored, as every level reads it. ``summary`` aggregates the places of a
    cube. ``hopeless`` tells from the summary whether no place of a cube can
    matter; the window it gets holds the cubes that lie nearer as a whole.
    """
    smallest = SIDE_KM / 4**LEVELS
    placed = places.withColumns({f"_{axis}": F.floor(c / smallest) for axis, c in _axes().items()})
    # The first cube is computed, as all others are: with constants, the first join would compare no keys.
    axes = _axes().items()
    # Starts go by a number: where a window's key holds floating-point values, Spark ignores how rows were dealt out.
    numbered = starts.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # A fixed number of parts: by their size alone, Spark would put too many starts into one task.
    parts = numbered.count() // STARTS_PER_TASK + 1
    found = numbered.select("_id", *[c.alias(f"_{a}") for a, c in axes], *[F.floor(c / SIDE_KM).alias(f"{a}0") for a, c in axes])
    for level in range(1, LEVELS + 1):
        size = SIDE_KM / 4**level
        above, here = [f"{a}{level - 1}" for a in "xyz"], [f"{a}{level}" for a in "xyz"]
        cubes = placed.groupBy(*_cell(level - 1), *_cell(level)).agg(*[c.alias(name) for name, c in summary.items()])
        if level <= BROADCAST_LEVELS:
            cubes = F.broadcast(cubes)
        off = [F.pow(F.col(f"_{a}") - (F.col(f"{a}{level}") + 0.5) * size, 2) for a in "xyz"]
        away = F.round(F.sqrt(off[0] + off[1] + off[2]) * _MM).cast("long")
        reached = found.join(cubes, above).repartition(parts, "_id").withColumn("_at", away)
        # Two centres further apart than a diagonal: every point of one cube is nearer than any of the other.
        diagonal = math.ceil(math.sqrt(3) * size * _MM) + 2
        nearer = Window.partitionBy("_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -diagonal)
        kept = reached.withColumn("_hopeless", F.coalesce(hopeless(nearer), F.lit(False))).where("NOT _hopeless")
        found = kept.select("_id", "_x", "_y", "_z", *here)
        if level in STORED_LEVELS:
            found = found.checkpoint()
    last = [f"{a}{LEVELS}" for a in "xyz"]
    inside = placed.select(*places.columns, *_cell(LEVELS))
    at = numbered.select("_id", "start", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    pairs = found.select("_id", *last).join(inside, last).join(at, "_id")
    distance = haversine_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    return pairs.select("start", *places.columns, distance.alias("distance_km"))
