from fuelbeam.__main__ import main
from fuelbeam.catalog import queries


def test_catalog_holds_the_queries():
    names = queries()
    assert {"highest_e10_job", "cheapest_diesel_job", "southernmost_stations_job", "streaming_latest_prices"} <= set(names)
    assert "day_inputs" not in names and "forecast_backtest" not in names


def test_run_writes_the_result(spark, data_root, tmp_out):
    assert main(["run", "column_profile", "--root", f"{data_root}/sf0.001", "--out", f"{tmp_out}/cp"]) == 0
    assert spark.read.parquet(f"{tmp_out}/cp").count() == 9
