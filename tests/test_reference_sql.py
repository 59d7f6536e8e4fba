"""Each query against its reference SQL, on a regular and on the odd (dirty, repeated) tables."""

import datetime as dt
import random
import shutil
from collections import Counter
from pathlib import Path

import pytest

from fuelbeam.plans import (
    price_errors,
    price_history,
    sequences,
)
from fuelbeam.schemas import PRICE_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [
    (sequences.price_jump_events, sequences.PRICE_JUMP_EVENTS_SQL),
    (sequences.change_flag_consistency, sequences.CHANGE_FLAG_CONSISTENCY_SQL),
    (sequences.reporting_gaps, sequences.REPORTING_GAPS_SQL),
    (sequences.time_weighted_daily_price, sequences.TIME_WEIGHTED_DAILY_PRICE_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_sequences_with_one_station_sending_most_reports(spark, data_root, query, sql, tmp_out):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_root}/sf0.001/price_reports.parquet")
    at = table.schema.get_field_index("station_uuid")
    ids = [s if i % 5 == 0 else "busy" for i, s in enumerate(table.column(at).to_pylist())]
    pq.write_table(table.set_column(at, "station_uuid", pa.array(ids, pa.string())), f"{tmp_out}/price_reports.parquet")
    assert_same(query(spark, tmp_out), tmp_out, sql)


def test_steps_and_errors_do_not_depend_on_blocks(spark, data_root):
    root = f"{data_root}/sf0.001"
    assert_same(price_errors.price_steps_and_errors(spark, root, block_size=7), root, price_errors.PRICE_STEPS_AND_ERRORS_SQL)


@pytest.mark.parametrize("query,sql", [
    (price_history.price_history_intervals, price_history.PRICE_HISTORY_INTERVALS_SQL),
    (price_errors.price_steps_and_errors, price_errors.PRICE_STEPS_AND_ERRORS_SQL),
    (sequences.price_jump_events, sequences.PRICE_JUMP_EVENTS_SQL),
    (sequences.change_flag_consistency, sequences.CHANGE_FLAG_CONSISTENCY_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_prices_with_gaps_repeats_and_equal_times(spark, query, sql, tmp_out):
    rnd = random.Random(5)
    begin = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up reports: broken prices, missing ids and times, and several reports of a station at one time.
    prices = [None, float("nan"), 0.0, -1.0, 1.5, 1.5, 1.6, 1.75, 3.2]
    rows = [
        (
            rnd.choice([None, *[begin + dt.timedelta(hours=rnd.randrange(0, 1500)) for _ in range(30)]]),
            rnd.choice(["a", "b", None]),
            rnd.choice(prices),
            rnd.choice(prices),
            rnd.choice([None, None, None, None, 1.7]),
            1,
            rnd.choice([None, 0]),
            1,
            begin.date(),
        )
        for _ in range(1500)
    ]
    spark.createDataFrame(rows + rows[:200], PRICE_SCHEMA).coalesce(1).write.parquet(f"{tmp_out}/written")
    (part,) = Path(tmp_out, "written").glob("part-*.parquet")
    shutil.copy(part, f"{tmp_out}/price_reports.parquet")
    assert_same(query(spark, tmp_out), tmp_out, sql)
