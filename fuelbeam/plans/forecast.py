"""Next-day average diesel price per station from its own daily history.

The forecast is an exponentially weighted mean of all the station's daily
averages: recent days count most, and a single odd day is damped.
Daily averages are combinable aggregates, and the window that weights them
holds one row per station and day, so its size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelbeam.functions import is_timely, is_valid_price, local_day
from fuelbeam.sources import price_reports

# Smoothing: weight of the newest day; older days decay by (1 - ALPHA) per step.
ALPHA = 0.3


def daily_diesel(prices: DataFrame) -> DataFrame:
    """Mean valid diesel price per station and German day, without reports of a wrong clock."""
    valid = prices.where(F.col("station_uuid").isNotNull() & is_timely() & is_valid_price("diesel"))
    return valid.groupBy("station_uuid", local_day("date").alias("day")).agg(F.avg("diesel").alias("daily_mean"))


def forecast_next_day(daily: DataFrame, alpha: float = ALPHA, keys: tuple[str, ...] = ("station_uuid",)) -> DataFrame:
    """Per station: forecast for the day after its last observed day."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    recent = daily.withColumn("_age", F.row_number().over(newest_first) - 1)
    weight = F.pow(F.lit(1.0 - alpha), F.col("_age"))
    return recent.groupBy(*keys).agg(
        F.max("day").alias("last_day"),
        F.date_add(F.max("day"), 1).alias("forecast_day"),
        (F.sum(weight * F.col("daily_mean")) / F.sum(weight)).alias("forecast_diesel"),
        F.max(F.when(F.col("_age") == 0, F.col("daily_mean"))).alias("last_daily_mean"),
        F.count(F.lit(1)).cast("int").alias("n_days_used"),
    )


def station_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each station's next-day average diesel price."""
    return forecast_next_day(daily_diesel(price_reports(spark, root)))


def forecast_backtest(spark: SparkSession, root: str, alpha: float = ALPHA, days: int = 14) -> DataFrame:
    """Held-out check: forecast each of a station's last ``days`` days from the days before it.

    Returns one row with the number of forecasts, the mean absolute error of
    the forecast and of the naive forecast (the previous day's mean).
    """
    keys = ("station_uuid", "_held")
    daily = daily_diesel(price_reports(spark, root))
    newest_first = Window.partitionBy("station_uuid").orderBy(F.col("day").desc())
    ranked = daily.withColumn("_r", F.row_number().over(newest_first))
    held_out = ranked.select("station_uuid", F.col("_r").alias("_held"), F.col("day").alias("_day"), F.col("daily_mean").alias("actual"))
    known = ranked.withColumn("_held", F.explode(F.sequence(F.lit(1), F.lit(days)))).where(F.col("_r") > F.col("_held")).drop("_r")
    # Only days that directly follow the history before them are scored.
    scored = forecast_next_day(known, alpha, keys).join(held_out, list(keys)).where(F.col("forecast_day") == F.col("_day"))
    return scored.agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(F.abs(F.col("forecast_diesel") - F.col("actual"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("last_daily_mean") - F.col("actual"))).alias("mae_naive"),
    )
