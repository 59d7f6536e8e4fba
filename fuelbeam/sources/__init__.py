"""Readers for the stored tables and for landed daily CSV files."""

from fuelbeam.sources.tables import (
    fetch_log,
    price_lines,
    price_reports,
    read_table,
    station_lines,
    station_snapshots,
)

__all__ = [
    "fetch_log",
    "price_lines",
    "price_reports",
    "read_table",
    "station_lines",
    "station_snapshots",
]
