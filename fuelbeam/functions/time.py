"""Time helpers that give the same answer whatever the session time zone is.

Report times are instants. ``from_utc_timestamp`` shifts an instant's
microseconds to a zone's wall clock without reading the session zone;
calendar fields are then taken from those microseconds by integer
arithmetic, which keeps the whole expression in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone in which the source publishes report times.
BERLIN = "Europe/Berlin"
_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts: str | Column, tz: str = BERLIN) -> Column:
    """Wall-clock time of an instant in ``tz``, as microseconds since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_day(ts: str | Column, tz: str = BERLIN) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / _DAY_MICROS).cast("int"))


def local_hour(ts: str | Column, tz: str = BERLIN) -> Column:
    """Hour of day (0 to 23) of an instant in ``tz``."""
    return F.pmod(F.floor(local_micros(ts, tz) / _HOUR_MICROS), F.lit(24)).cast("int")


def local_iso_weekday(ts: str | Column, tz: str = BERLIN) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.unix_date(local_day(ts, tz)) + 3, F.lit(7)) + 1).cast("int")


def year_month(ts: str | Column, tz: str = "UTC") -> Column:
    """``yyyy-MM`` of an instant in ``tz``; null for a null time."""
    return F.date_format(local_day(ts, tz), "yyyy-MM")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC of an instant."""
    return F.unix_timestamp(_col(ts))


def berlin_day_start_seconds(day: str | Column, tz: str = BERLIN) -> Column:
    """Epoch seconds of the local midnight that starts ``day`` in ``tz``."""
    wall_midnight = F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86400)
    return F.unix_timestamp(F.to_utc_timestamp(wall_midnight, tz))


def is_timely(date: str = "date", file_day: str = "file_day") -> Column:
    """A report whose German day is at most three days before its file's day, or one after; others have a wrong clock."""
    day = local_day(date)
    return (day >= F.date_sub(F.col(file_day), 3)) & (day <= F.date_add(F.col(file_day), 1))
