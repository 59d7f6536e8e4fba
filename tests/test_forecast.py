import datetime as dt
import math

import pytest

from fuelbeam.functions import is_timely
from fuelbeam.plans import forecast
from fuelbeam.sources import price_reports


def test_forecast_weights(spark):
    rows = [("s", d, float(v)) for d, v in zip(["2024-01-01", "2024-01-02", "2024-01-03"], [1.0, 2.0, 4.0])]
    daily = spark.createDataFrame(rows, "station_uuid string, day string, daily_mean double").selectExpr(
        "station_uuid", "cast(day as date) day", "daily_mean")
    r = forecast.forecast_next_day(daily, alpha=0.5).first()
    assert math.isclose(r["forecast_diesel"], (4 + 0.5 * 2 + 0.25 * 1) / 1.75)
    assert str(r["forecast_day"]) == "2024-01-04" and r["n_days_used"] == 3
    assert forecast.forecast_next_day(daily, alpha=1.0).first()["forecast_diesel"] == 4.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    out = forecast.station_price_forecast(spark, root)
    stations = price_reports(spark, root).where("station_uuid is not null and diesel > 0 and not isnan(diesel)").where(is_timely())
    assert out.count() == stations.select("station_uuid").distinct().count()
    r = forecast.forecast_backtest(spark, root).first()
    assert r["n_forecasts"] > 0
    assert r["mae_forecast"] <= r["mae_naive"]
    last = price_reports(spark, root).agg({"file_day": "max"}).first()[0]
    assert out.agg({"forecast_day": "max"}).first()[0] <= last + dt.timedelta(days=2)
