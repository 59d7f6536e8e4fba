"""Reusable DataFrame operators (DataFrame in, DataFrame out)."""

from fuelbeam.operators.ranking import extreme_rows, extreme_values, ranked_values
from fuelbeam.operators.selection import first_per_key, order_key
from fuelbeam.operators.sequence import in_blocks, with_neighbour, with_position
from fuelbeam.operators.quantiles import nearest_rank_percentiles

__all__ = [
    "extreme_rows",
    "extreme_values",
    "first_per_key",
    "nearest_rank_percentiles",
    "order_key",
    "ranked_values",
    "in_blocks",
    "with_neighbour",
    "with_position",
]
