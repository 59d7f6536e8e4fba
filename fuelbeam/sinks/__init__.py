"""Writers for job results."""

from fuelbeam.sinks.csv_results import read_by_month, write_by_month, write_single_csv
from fuelbeam.sinks.merged import MergedTable

__all__ = ["MergedTable", "read_by_month", "write_by_month", "write_single_csv"]
