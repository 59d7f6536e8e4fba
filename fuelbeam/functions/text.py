"""Text cleaning: numbers published as text, brands, post codes, credentials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' and fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FIVE_DIGITS = r"^[0-9]{5}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_plain_decimal(c: str | Column, allow_nan: bool = False, trim: bool = True) -> Column:
    """Double of a plain decimal text; junk, decimal commas and blanks give null.

    ``try_cast`` alone would accept '47d', 'inf' or '1e3'; the pattern check
    keeps only what the source means by a number.
    """
    text = trim_space(c) if trim else _col(c)
    number = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    if allow_nan:
        number = F.when(text == F.lit("NaN"), F.lit(float("nan"))).otherwise(number)
    return number


def normalise_brand(c: str | Column) -> Column:
    """Brand trimmed of white space and lower-cased; empty becomes null."""
    b = F.lower(trim_space(c))
    return F.when(b != "", b)


def is_five_digit_post_code(c: str | Column) -> Column:
    """True when the trimmed post code is exactly five ASCII digits (null is false)."""
    return F.coalesce(trim_space(c).rlike(FIVE_DIGITS), F.lit(False))


def area_of_post_code(c: str | Column) -> Column:
    """Two-digit post-code area, or null when the post code is malformed."""
    return F.when(is_five_digit_post_code(c), F.substring(trim_space(c), 1, 2))


def redact_credentials(c: str | Column) -> Column:
    """Remove the user-information part ``user:password@`` after every ``://``."""
    return F.regexp_replace(_col(c), r"://[^/\s@]*@", "://")
