"""Loads by day: ranges of run dates, reruns, and targets that existed before they were loaded by day."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtflow.operators.cleaning import INCREMENTAL, day_window, load_dates_sql, next_day, previous_day
from courtflow.plans import jobs
from courtflow.sources.sinks import CatalogSink, JdbcSink
from courtflow.sources.tables import RoutedTables

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
RANGE = ("2024-02-01", "2024-03-02")


def database(spark):
    return JdbcSink(spark, {"url": f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", "driver": DERBY})


def catalog(spark):
    return jobs.fresh_sink(spark)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def run_dates(first, last):
    while first <= last:
        yield first
        first = next_day(first)


def test_time_texts_are_loaded_for_the_days_whose_windows_hold_them(spark):
    # Made-up time texts, also cut short, with odd separators or no time at all.
    texts = ["2024-02-14 10:00:00", "2024-02-14", "2024-02-14T10:00:00", "2024/02/14 10:00:00", "2024-02-1", "2024-02", "2024",
             "2024-02-299", "2024-02-30", "2024-02-30 01:00:00", "2024-02-14 ", "2024-01-31", "2024-02-01", "2024-03-01", "2024-03-02",
             "2024-03-02 00:00:00", "2024-01-31 23:59:59", " 2024-02-14", "", None, "x", "2024-02-29 12:00:00", "2024-02-9"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = rows(df.where(day_window("t", RANGE[0]) | F.col("t").between(previous_day(RANGE[0]), RANGE[1]))
                 .selectExpr("i", f"explode({load_dates_sql('t', RANGE)})"))
    want = Counter()
    for run_date in run_dates(*RANGE):
        want.update((r.i, previous_day(run_date)) for r in df.where(day_window("t", run_date)).collect())
    assert found == want and len(want) > 12


@pytest.mark.parametrize("new_sink", [catalog, database])
def test_a_range_of_nights_gives_what_single_nights_give(spark, odd, new_sink):
    nights, whole = new_sink(spark), new_sink(spark)
    for job in (jobs.ic_card_job, jobs.payment_job, jobs.court_dimension_job):
        for run_date in ("2024-02-14", "2024-02-15", "2024-02-16"):
            written = job(spark, odd, nights, INCREMENTAL, run_date, day_slices=True)
        job(spark, odd, whole, INCREMENTAL, ("2024-02-14", "2024-02-15"))
        job(spark, odd, whole, INCREMENTAL, ("2024-02-15", "2024-02-16"))
        for (target, _) in written.collect():
            held = nights.read(target)
            assert rows(whole.read(target).select(*held.columns)) == rows(held), target


def test_a_backfill_clears_days_without_rows_and_leaves_others(spark):
    sink = catalog(spark)
    old = spark.createDataFrame([(d, 1) for d in ("2024-01-01", "2024-01-02", "2024-01-03")], "load_date string, n int")
    sink.replace_days("counts", old, "2024-01-01", "2024-01-03")
    sink.replace_days("counts", spark.createDataFrame([("2024-01-02", 5)], old.schema), "2024-01-02", "2024-01-03")
    assert rows(sink.read("counts").select("load_date", "n")) == Counter([("2024-01-01", 1), ("2024-01-02", 5)])
    held = jobs.holdings(sink, ["counts"], ("2024-01-01", "2024-01-03"))
    assert rows(held) == Counter([("counts", "2024-01-01", 1, None), ("counts", "2024-01-02", 1, None), ("counts", "2024-01-03", 0, None)])


@pytest.mark.parametrize("new_sink", [catalog, database])
def test_tables_that_existed_without_a_day_take_day_loads(spark, new_sink):
    sink = new_sink(spark)
    day = spark.createDataFrame([("new", 2)], "label string, n int")
    sink.write("counts", spark.createDataFrame([("old", 1)], day.schema))
    sink.write("counts", day, load_date="2024-01-01")  # a full load keeps the definition
    assert sink.read("counts").columns == day.columns
    for _ in range(2):
        sink.write("counts", day, INCREMENTAL, load_date="2024-01-02")
    assert rows(sink.read("counts").select("load_date", "label", "n")) == Counter([(None, "new", 2), ("2024-01-02", "new", 2)])


def test_nightly_runs_find_their_tables_in_the_catalog(spark, odd):
    reports = catalog(spark).database
    targets = jobs.nightly_refreshes(spark, RoutedTables(odd, {}), reports, ["2024-02-15", "2024-02-16", "2024-02-16"])
    held = jobs.holdings(CatalogSink(spark.newSession(), reports), targets, ("2024-02-14", "2024-02-15")).collect()
    assert len(held) == 32
    for day, run_date in (("2024-02-14", "2024-02-15"), ("2024-02-15", "2024-02-16")):
        written = {r.target: r.row_count for r in jobs.daily_refresh(spark, odd, run_date=run_date).collect()}
        assert written == {r.target: r.row_count for r in held if r.load_date == day}
