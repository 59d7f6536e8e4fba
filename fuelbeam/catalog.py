"""Named queries of the library, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fuelbeam.plans import (
    approx,
    cheapest,
    clean_history,
    daily_answers,
    duplicates,
    forecast,
    highest_e10,
    history,
    loading,
    market,
    opening,
    price_effects,
    price_errors,
    price_history,
    regional,
    rivals,
    sequences,
    stations,
    surroundings,
)
from fuelbeam.streaming import prices as streaming_prices
from fuelbeam.streaming import silence

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    highest_e10, cheapest, stations, history, market, sequences, loading, approx,
    price_history, regional, rivals, duplicates, forecast, opening, price_errors, streaming_prices, silence,
    clean_history, daily_answers, price_effects, surroundings,
]

# Functions that take (spark, root) but are steps or checks, not queries.
_NOT_QUERIES = {"day_inputs", "run_cheapest_diesel_job", "load_report_table", "load_status", "forecast_backtest", "table_stream", "read_days", "read_alarms"}


def queries() -> dict[str, Query]:
    """Every query of the library by name."""
    found: dict[str, Query] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or name in _NOT_QUERIES or not callable(value):
                continue
            if getattr(value, "__module__", None) != module.__name__ or isinstance(value, type):
                continue
            code = getattr(value, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "root"):
                found[name] = value
    return dict(sorted(found.items()))
