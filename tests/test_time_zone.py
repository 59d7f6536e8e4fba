"""Local-day, hour and month logic must not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from fuelbeam.plans import highest_e10, market, sequences


def _rows(df):
    # Instants are compared as epoch microseconds, which do not depend on the session zone.
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize(
    "query",
    [
        highest_e10.highest_e10_job,
        highest_e10.monthly_highest_e10,
        market.late_reports,
        market.hourly_price_profile,
        market.station_daily_prices,
        sequences.time_weighted_daily_price,
    ],
    ids=lambda q: q.__name__,
)
def test_same_answer_in_any_session_zone(spark, data_root, query):
    root = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = _rows(query(spark, root))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _rows(query(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
