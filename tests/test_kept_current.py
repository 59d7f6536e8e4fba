"""Jobs that keep stored results current: answers day by day, and the history of landed files."""

import datetime as dt

from pyspark.sql import functions as F

from fuelbeam.plans.clean_history import build_price_history
from fuelbeam.plans.daily_answers import DAILY_ANSWERS_JOB_SQL, update_daily_answers
from fuelbeam.sources import price_lines, price_reports, station_lines, station_snapshots
from tests.oracle import assert_same


def test_answers_follow_new_and_repeated_days(spark, data_root, tmp_out):
    root, last = f"{data_root}/sf0.001", dt.date(2024, 1, 31)
    reports, stations = price_reports(spark, root), station_snapshots(spark, root)
    answers = f"{tmp_out}/answers"
    # The file of 2023-12-20 first arrives with a wrong price, which tops every later day of the year.
    wrong = reports.withColumn("e10", F.when(F.col("file_day") == "2023-12-20", 99.0).otherwise(F.col("e10")))
    first = update_daily_answers(wrong.where(F.col("file_day") < F.lit(last)), stations.where(F.col("day") < F.lit(last)), answers)
    assert first.where("question = 'highest_e10' AND rank = 1 AND value = 99").count() == 12
    # Later runs see only the days they are told to merge.
    again = dt.date(2023, 12, 20)
    update_daily_answers(reports.where(F.col("file_day") == F.lit(again)), stations.where(F.col("day") == F.lit(again)), answers, [again])
    final = update_daily_answers(reports.where(F.col("file_day") == F.lit(last)), stations.where(F.col("day") == F.lit(last)), answers, [last])
    assert_same(final, root, DAILY_ANSWERS_JOB_SQL)


def test_landing_files_again_changes_nothing(spark, data_root, tmp_out):
    root = f"{data_root}/sf0.001"
    prices, stations = price_lines(spark, root), station_lines(spark, root)
    once = build_price_history(prices, stations, f"{tmp_out}/once")
    again = [df.unionByName(df.withColumn("path", F.concat(F.lit("again/"), "path"))) for df in (prices, stations)]
    twice = build_price_history(*again, f"{tmp_out}/twice")
    assert once.count() == twice.count() > 0 and once.exceptAll(twice).isEmpty()

    def account(name):
        report = spark.read.parquet(f"{tmp_out}/{name}/line_report").groupBy("kind").sum("n_loaded", "n_repeated", "n_set_aside")
        return {r[0]: tuple(r)[1:] for r in report.collect()}

    one, two = account("once"), account("twice")
    for kind, lines in (("prices", prices), ("stations", stations)):
        loaded, repeated, aside = one[kind]
        body = lines.where("line_no > 1 AND trim(TRAILING '\r' FROM line) <> ''").count()
        assert loaded + repeated + aside == body and aside > 0
        assert two[kind] == (loaded, 2 * repeated + loaded, 2 * aside)
