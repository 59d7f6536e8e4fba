"""Duplicate listings: station ids within a few metres of each other, chained transitively.

Candidate pairs come from a grid on the unit sphere (3-D cells as wide as
the link distance), so only stations in neighbouring cells are compared and
the distance works the same at every latitude. Stations at exactly the same
position are first tied to one representative, so a position shared by many
ids produces a linear number of links, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.functions import EARTH_RADIUS_KM, haversine_km
from fuelbeam.operators.components import connected_components
from fuelbeam.plans.stations import latest_positions
from fuelbeam.sources import station_snapshots


def _cell(axis: F.Column, size_km: float) -> F.Column:
    return F.floor(axis * F.lit(EARTH_RADIUS_KM / size_km)).cast("long")


def near_pairs(points: DataFrame, max_km: float) -> DataFrame:
    """``(src, dst)`` of distinct positions at most ``max_km`` apart (src < dst by id)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cells = points.select(
        "uuid",
        "latitude",
        "longitude",
        _cell(F.cos(lat) * F.cos(lon), max_km).alias("cx"),
        _cell(F.cos(lat) * F.sin(lon), max_km).alias("cy"),
        _cell(F.sin(lat), max_km).alias("cz"),
    )
    shifts = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    probes = cells.select(
        F.col("uuid").alias("p_uuid"),
        F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"),
        F.explode(shifts).alias("s"),
        "cx",
        "cy",
        "cz",
    ).select(
        "p_uuid", "p_lat", "p_lon",
        (F.col("cx") + F.col("s")[0]).alias("cx"),
        (F.col("cy") + F.col("s")[1]).alias("cy"),
        (F.col("cz") + F.col("s")[2]).alias("cz"),
    )
    pairs = probes.join(cells, ["cx", "cy", "cz"]).where(F.col("p_uuid") < F.col("uuid"))
    close = haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("latitude"), F.col("longitude")) <= max_km
    return pairs.where(close).select(F.col("p_uuid").alias("src"), F.col("uuid").alias("dst"))


def duplicate_groups(positions: DataFrame, max_km: float = 0.05) -> DataFrame:
    """``(uuid, group_id, group_size)`` for ids in a group of two or more."""
    reps = positions.groupBy("latitude", "longitude").agg(F.min("uuid").alias("rep"))
    same_spot = positions.join(reps, ["latitude", "longitude"]).where(F.col("uuid") != F.col("rep")).select(
        F.col("rep").alias("src"), F.col("uuid").alias("dst")
    )
    nearby = near_pairs(reps.select(F.col("rep").alias("uuid"), "latitude", "longitude"), max_km)
    comps = connected_components(same_spot.unionByName(nearby))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("uuid"), F.col("component").alias("group_id"), "group_size")


def station_duplicate_groups(spark: SparkSession, root: str, max_km: float = 0.05) -> DataFrame:
    """Groups of station ids whose latest valid positions lie within ``max_km`` of each other."""
    stations = station_snapshots(spark, root).where(F.col("uuid").isNotNull())
    positions = latest_positions(stations).select("uuid", "latitude", "longitude")
    return duplicate_groups(positions, max_km)
