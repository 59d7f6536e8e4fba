"""Input errors and lasting steps in the price history of every station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.operators import in_blocks, with_neighbour, with_position
from fuelbeam.plans.sequences import lowest_prices_by_time
from fuelbeam.plans.sql_parts import LONG_PRICES
from fuelbeam.schemas import FUELS
from fuelbeam.sources import price_reports


def _median(prices: list[Column]) -> Column:
    """The median of up to three prices, of which the later ones are missing first."""
    a, b, c = prices
    middle = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    return F.when(c.isNotNull(), middle).when(b.isNotNull(), (a + b) / 2).otherwise(a)


def price_steps_and_errors(
    spark: SparkSession, root: str, tolerance: float = 0.2, block_size: int = 50_000
) -> DataFrame:
    """Prices that leave their surroundings for one report or a few (``input_error``) or for good (``step``).

    An input error is more than ``tolerance`` above, or below, both the median
    of the three prices before it and that of the three after it; the first
    and the last price of a station are none. Among the other prices, a step
    differs by more than ``tolerance`` from the one before it.

    Prices are numbered per station and fuel and judged in blocks of equal
    size, each with three neighbours on both sides, so a station with most of
    all reports spreads over many tasks. The fuels of a report stay in one row
    until the end, so each task sorts its reports once and not once per fuel.
    """
    reports = price_reports(spark, root).where(F.col("station_uuid").isNotNull() & F.col("date").isNotNull())
    placed = with_position(lowest_prices_by_time(reports), ["station_uuid"], ["date"], "_slot", FUELS)
    blocks = in_blocks(placed.drop("_slot"), FUELS, "position", block_size, margin=3)

    order = Window.partitionBy("station_uuid", "block").orderBy("date")
    beside = blocks.withColumns(
        {f"{side}_{i}_{f}": F.expr(f"{side}({f}, {i}) IGNORE NULLS").over(order) for side in ("lag", "lead") for i in (1, 2, 3) for f in FUELS}
    )
    medians = beside.withColumns({f"{side}_{f}": _median([F.col(f"{side}_{i}_{f}") for i in (1, 2, 3)]) for side in ("lag", "lead") for f in FUELS})

    def is_error(fuel: str) -> Column:
        price, before, after = F.col(fuel), F.col(f"lag_{fuel}"), F.col(f"lead_{fuel}")
        off = (price > F.greatest(before, after) * (1 + tolerance)) | (price < F.least(before, after) * (1 - tolerance))
        return before.isNotNull() & after.isNotNull() & off

    judged = medians.select(
        "station_uuid",
        "block",
        "date",
        *[F.when(F.col(f"own_{f}"), F.col(f)).alias(f) for f in FUELS],
        *[F.when(F.col(f"own_{f}") & ~is_error(f), F.col(f)).alias(f"sound_{f}") for f in FUELS],
    )
    compared = with_neighbour(judged, ["station_uuid"], ["date"], [f"sound_{f}" for f in FUELS], "block", skip_nulls=True)

    def finding(fuel: str) -> Column:
        price, previous = F.col(fuel), F.col(f"prev_sound_{fuel}")
        error = price.isNotNull() & F.col(f"sound_{fuel}").isNull()
        kind = F.when(error, "input_error").when(F.abs(price - previous) > tolerance * previous, "step")
        return F.struct(F.lit(fuel).alias("fuel"), "date", kind.alias("kind"), price.alias("price"), previous.alias("previous_price"))

    return compared.select("station_uuid", F.inline(F.array(*[finding(f) for f in FUELS]))).where(F.col("kind").isNotNull())


PRICE_STEPS_AND_ERRORS_SQL = f"""
WITH p AS (SELECT station_uuid, fuel, date, min(price) AS price FROM ({LONG_PRICES})
           WHERE station_uuid IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
           GROUP BY ALL),
m AS (SELECT *, median(price) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS b,
             median(price) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS a
      FROM p WINDOW w AS (PARTITION BY station_uuid, fuel ORDER BY date)),
e AS (SELECT *, coalesce((price > 1.2 * a AND price > 1.2 * b) OR (price < 0.8 * a AND price < 0.8 * b), FALSE)
                AND a IS NOT NULL AND b IS NOT NULL AS error FROM m),
q AS (SELECT *, last_value(CASE WHEN NOT error THEN price END IGNORE NULLS)
                OVER (PARTITION BY station_uuid, fuel ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
      FROM e)
SELECT station_uuid, fuel, date, CASE WHEN error THEN 'input_error' ELSE 'step' END AS kind, price, previous AS previous_price
FROM q WHERE error OR abs(price - previous) > 0.2 * previous
"""
