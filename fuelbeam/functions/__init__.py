"""Column expressions: all built from Spark's own functions, so they stay in codegen."""

from fuelbeam.functions.prices import fuel_prices, is_valid_price, latest_fuel_prices
from fuelbeam.functions.text import (
    area_of_post_code,
    is_five_digit_post_code,
    normalise_brand,
    parse_plain_decimal,
    redact_credentials,
    trim_space,
)
from fuelbeam.functions.time import (
    BERLIN,
    berlin_day_start_seconds,
    epoch_seconds,
    is_timely,
    local_day,
    local_hour,
    local_iso_weekday,
    local_micros,
    year_month,
)
from fuelbeam.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "BERLIN",
    "EARTH_RADIUS_KM",
    "area_of_post_code",
    "berlin_day_start_seconds",
    "epoch_seconds",
    "fuel_prices",
    "haversine_km",
    "is_five_digit_post_code",
    "is_valid_price",
    "latest_fuel_prices",
    "local_day",
    "local_hour",
    "local_iso_weekday",
    "local_micros",
    "normalise_brand",
    "parse_plain_decimal",
    "redact_credentials",
    "trim_space",
    "year_month",
]
