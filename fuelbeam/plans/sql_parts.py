"""Shared fragments of the reference SQL (DuckDB dialect) kept beside the queries."""

# Valid price test in DuckDB: NaN is larger than any number there too.
VALID = "({c} IS NOT NULL AND NOT isnan({c}) AND {c} > 0)"


def valid(c: str) -> str:
    return VALID.format(c=c)


# Price reports in long form: one row per report and fuel, all prices kept.
LONG_PRICES = """
  SELECT *, 'diesel' AS fuel, diesel AS price FROM price_reports
  UNION ALL SELECT *, 'e5' AS fuel, e5 AS price FROM price_reports
  UNION ALL SELECT *, 'e10' AS fuel, e10 AS price FROM price_reports
"""

BERLIN_TIME = "(date AT TIME ZONE 'Europe/Berlin')"
BERLIN_DAY = "CAST(date AT TIME ZONE 'Europe/Berlin' AS DATE)"


def trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def plain_decimal(c: str) -> str:
    """DuckDB form of the plain-decimal parse of a text column."""
    t = trimmed(c)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST({t} AS DOUBLE) END)"


# Station rows with parsed coordinates, junk and (0, 0) removed.
VALID_COORDINATES = f"""
  SELECT * FROM (
    SELECT uuid, name, brand, street, house_number, post_code, city,
           {plain_decimal('latitude')} AS latitude, {plain_decimal('longitude')} AS longitude, day
    FROM station_snapshots)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
"""


def norm_brand(c: str) -> str:
    return f"nullif(lower({trimmed(c)}), '')"


def five_digits(c: str) -> str:
    return f"coalesce(regexp_full_match({trimmed(c)}, '[0-9]{{5}}'), false)"
