"""Price validity and the long (one row per fuel) form of price reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelbeam.schemas import FUELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_price(c: str | Column) -> Column:
    """A usable price: not null, not NaN and above zero.

    Spark treats NaN as larger than any number, so ``> 0`` alone would keep it.
    """
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def fuel_prices(
    prices: DataFrame,
    keep: Iterable[str],
    fuels: Iterable[str] = FUELS,
    valid_only: bool = True,
) -> DataFrame:
    """Turn the three fuel columns into rows ``(keep..., fuel, price)``.

    The unpivot is a narrow ``Expand`` inside the scan's stage; with
    ``valid_only`` the invalid prices are dropped right after it.
    """
    keep = list(keep)
    fuels = list(fuels)
    long = prices.unpivot(keep, fuels, "fuel", "price")
    if valid_only:
        long = long.where(is_valid_price("price"))
    return long


def latest_fuel_prices(prices: DataFrame) -> DataFrame:
    """``(station_uuid, fuel, price, date)``: each station's latest valid price of a fuel, of equal times the lowest.

    The latest times come first, from a small table of maxima. Only then are
    prices compared, so no task has to sort its reports.
    """
    newest = prices.groupBy("station_uuid").agg(
        *[F.max(F.when(is_valid_price(f), F.col("date"))).alias(f"_at_{f}") for f in FUELS]
    )
    # Both sides may read the same files, hence the new name of the key.
    newest = newest.withColumnRenamed("station_uuid", "_station").hint("shuffle_hash")
    at_newest = {f: is_valid_price(f) & (F.col("date") == F.col(f"_at_{f}")) for f in FUELS}
    found = prices.join(newest, F.col("station_uuid") == F.col("_station")).groupBy("station_uuid").agg(
        *[F.min(F.when(latest, F.col(f))).alias(f) for f, latest in at_newest.items()],
        *[F.max(f"_at_{f}").alias(f"_at_{f}") for f in FUELS],
    )
    per_fuel = [F.struct(F.lit(f).alias("fuel"), F.col(f).alias("price"), F.col(f"_at_{f}").alias("date")) for f in FUELS]
    return found.select("station_uuid", F.inline(F.array(*per_fuel))).where(F.col("price").isNotNull())
