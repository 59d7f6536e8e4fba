"""Physical-plan properties the queries rely on for large inputs."""

import contextlib
import io
import re

import pytest

from fuelbeam.catalog import queries
from fuelbeam.plans import cheapest, highest_e10, loading, market, price_errors, price_history, rivals, sequences
from fuelbeam.streaming import prices as streaming_prices
from tests.oracle import assert_same

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_is_one_pruned_scan_without_shuffle(spark, data_root):
    plan = _plan(highest_e10.highest_e10_job(spark, f"{data_root}/sf0.01"))
    assert "Exchange" not in plan
    assert "In(e10," in plan and "GreaterThanOrEqual(file_day,2023-01-01)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("diesel" not in line and "e5" not in line for line in read)


def test_day_filters_reach_the_scans(spark, data_root):
    plan = _plan(cheapest.cheapest_diesel_job(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(file_day,2024-01-15)" in plan and "EqualTo(day,2024-01-15)" in plan
    plan = _plan(loading.scan_day_window(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(file_day,2024-01-09)" in plan and "LessThanOrEqual(file_day,2024-01-15)" in plan


def test_neighbour_queries_shuffle_reports_once(spark, data_root):
    plan = _plan(sequences.price_jump_events(spark, f"{data_root}/sf0.01"))
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    # Every shuffle is keyed on the station: the de-duplication on all columns adds none of its own.
    assert shuffles and all(line.startswith("Arguments: hashpartitioning(station_uuid") for line in shuffles)
    assert any("_slot" in line and "REPARTITION_BY_COL" in line for line in shuffles)


@pytest.mark.parametrize("query", [sequences.price_jump_events, price_history.price_history_intervals, price_errors.price_steps_and_errors])
def test_fuels_of_a_station_are_not_shuffled_apart_by_slot(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]
    assert "station_uuid, _slot" in keys and not [k for k in keys if "fuel" in k and "_slot" in k]


@pytest.mark.parametrize("query", [sequences.price_jump_events, price_history.price_history_intervals, price_errors.price_steps_and_errors])
def test_tasks_sort_one_row_per_report_and_keep_no_table_of_them(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    # The fuels become rows once, at the end; and no hash table is keyed on the time of a report.
    assert len(re.findall(r"^Arguments: inline\(", plan, re.M)) == 1
    assert not [keys for keys in re.findall(r"^Keys \[\d+\]: (.*)", plan, re.M) if "date#" in keys]


def test_latest_prices_are_found_without_sorting_reports(spark, data_root):
    plan = _plan(market.price_as_of(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in plan and "Sort" not in plan
    plan = _plan(streaming_prices.latest_prices(spark.read.parquet(f"{data_root}/sf0.001/price_reports.parquet")))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_evidence_is_sorted_once_in_tasks_of_few_reports(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.01"
    monkeypatch.setattr(price_history, "REPORTS_PER_TASK", 10_000)
    found = price_history.highest_e10_evidence(spark, root)
    parts = spark.read.parquet(f"{root}/price_reports.parquet").count() // 10_000 + 1
    exchanges = re.findall(r"hashpartitioning\(station_uuid#\d+, _slot#\d+L, (\d+)\), (\w+)", _plan(found))
    assert parts > 1 and exchanges == [(str(parts), "REPARTITION_BY_NUM")]
    assert_same(found, root, price_history.HIGHEST_E10_EVIDENCE_SQL)


def test_reports_are_sorted_once_to_see_who_follows_whom(spark, data_root):
    plan = _plan(rivals.price_follow_lag(spark, f"{data_root}/sf0.001"))
    assert "diesel-changes" in plan and "price_reports.parquet" not in plan


def test_station_lists_of_all_days_are_not_sent_to_every_task(spark, data_root):
    plan = _plan(cheapest.daily_cheapest_diesel(spark, f"{data_root}/sf0.001"))
    joins = re.findall(r"\) (\w+Join)[^\n]*\nLeft keys \[\d+\]: \[(.*?)\]", plan)
    by_station = [kind for kind, keys in joins if "uuid" in keys]
    assert by_station and "BroadcastHashJoin" not in by_station


def test_reports_are_counted_only_after_their_shuffle(spark, data_root):
    plan = _plan(market.deduplicate_reports(spark, f"{data_root}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len(exchanges) == 1 and "REPARTITION_BY_COL" in exchanges[0]


@pytest.mark.parametrize("name", sorted(set(queries()) - {"incremental_price_load"}))
def test_no_cartesian_or_python_rows(spark, data_root, name):
    plan = _plan(queries()[name](spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]
