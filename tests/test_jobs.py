"""Daily jobs and report sinks: load semantics, failure handling and returned counts."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtflow.operators.cleaning import FULL, INCREMENTAL
from courtflow.plans import jobs, parking
from courtflow.sources.sinks import JdbcSink

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def derby():
    return {"url": f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", "driver": DERBY}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_job_counts_equal_report_sizes(spark, sf001):
    out = {r.target: r.row_count for r in jobs.car_parking_job(spark, sf001).collect()}
    assert set(out) == {f"{n}_result" for n in parking.REPORTS}
    for name, report in parking.REPORTS.items():
        assert out[f"{name}_result"] == report(parking.labelled(spark, sf001)).count()


def test_a_database_load_that_fails_after_clearing_keeps_old_rows(spark):
    sink = JdbcSink(spark, derby())
    sink.execute("CREATE TABLE totals (n INT CHECK (n < 10))", "INSERT INTO totals VALUES 1, 2")
    for mode in (FULL, INCREMENTAL):
        with pytest.raises(Exception):
            sink.write("totals", spark.createDataFrame([(3,), (11,)], "n int"), mode)
        assert rows(sink.read("totals")) == Counter([(1,), (2,)])
    with pytest.raises(ValueError, match="no column m"):
        sink.write("totals", spark.createDataFrame([(3, 4)], "n int, m int"), FULL)
    assert rows(sink.read("totals")) == Counter([(1,), (2,)])


def test_rerun_of_a_day_replaces_it(spark, sf001):
    out = jobs.rerun_day_replace(spark, sf001)
    want = Counter()
    for run_date, day in (("2024-02-15", "2024-02-14"), ("2024-02-16", "2024-02-15")):
        for r in parking.stoptime(parking.labelled(spark, sf001, INCREMENTAL, run_date)).collect():
            want[(day, *r)] += 1
    assert rows(out) == want


def test_empty_day_still_clears_its_slice(spark, sf001):
    sink = jobs.fresh_sink(spark)
    report = parking.stoptime(parking.labelled(spark, sf001, INCREMENTAL, "2024-02-15"))
    sink.write("stays", report, INCREMENTAL, load_date="2024-02-14")
    sink.write("stays", report.limit(0), INCREMENTAL, load_date="2024-02-14")
    assert sink.read("stays").count() == 0


def test_daily_refresh_runs_enabled_jobs_and_stops_on_failure(spark, sf001):
    out = jobs.daily_refresh(spark, sf001)
    assert out.count() == 16 and {r.mode for r in out.collect()} == {INCREMENTAL}
    assert jobs.daily_refresh(spark, sf001, include_device_auth=True, go_live="2099-01-01").count() == 19

    partial = tempfile.mkdtemp(prefix="partial-")
    for t in ("ic_card", "car_parking"):
        os.symlink(f"{sf001}/{t}.parquet", f"{partial}/{t}.parquet")
    with pytest.raises(jobs.JobFailed) as failed:
        jobs.daily_refresh(spark, partial)
    assert failed.value.job == "device_access_job"
    assert len(failed.value.written) == 8


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_read_catalog_tables(spark, sf001):
    from courtflow.sources.tables import SCHEMAS, catalog_location, read_table

    db = "warehouse_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='wh-')}/{db}'")
    for name in ("car_parking", "device_access"):
        read_table(spark, sf001, name).write.saveAsTable(f"{db}.{name}")
    assert rows(parking.car_parking_stoptime(spark, catalog_location(db))) == rows(
        parking.car_parking_stoptime(spark, sf001))
    from courtflow.plans import devices

    assert rows(devices.device_access_usertype(spark, catalog_location(db))) == rows(
        devices.device_access_usertype(spark, sf001))
    assert list(SCHEMAS["car_parking"].fieldNames()) == read_table(spark, catalog_location(db), "car_parking").columns


def test_views_serve_sql_users(spark, sf001):
    from courtflow.sources.tables import register_views

    register_views(spark, sf001, ["car_parking"])
    counted = spark.sql("SELECT count(*) AS n FROM car_parking WHERE courtid IS NOT NULL").first().n
    assert counted == parking.labelled(spark, sf001).count() + spark.sql(
        "SELECT count(*) AS n FROM car_parking WHERE courtid IS NOT NULL AND NOT ("
        + " AND ".join(f"{c} IS NOT NULL AND {c} != ''" for c in (
            "carporttypetext", "exitmodetext", "entermodetext", "stoptime", "intime", "outtime", "courtid",
            "carnum", "payedmoney")) + ")").first().n


def test_jdbc_day_slice_replaces_only_its_day(spark, sf001):
    sink = JdbcSink(spark, derby())
    day1 = parking.stoptime(parking.labelled(spark, sf001, INCREMENTAL, "2024-02-15"))
    day2 = parking.stoptime(parking.labelled(spark, sf001, INCREMENTAL, "2024-02-16"))
    sink.write("stays", day1, INCREMENTAL, load_date="2024-02-14")
    sink.write("stays", day2, INCREMENTAL, load_date="2024-02-15")
    sink.write("stays", day1, INCREMENTAL, load_date="2024-02-14")
    want = Counter({("2024-02-14", *r): n for r, n in rows(day1).items()})
    want += Counter({("2024-02-15", *r): n for r, n in rows(day2).items()})
    assert rows(sink.read("stays").select("load_date", *day1.columns)) == want


@pytest.mark.parametrize("kind", ["catalog", "database"])
def test_daily_upsert_jobs_keep_a_current_dimension(spark, sf001, kind):
    import datetime as dt

    from courtflow.plans import dimensions

    sink = jobs.fresh_sink(spark) if kind == "catalog" else JdbcSink(spark, derby())
    day = dt.date(2024, 1, 2)
    while day <= dt.date(2024, 1, 16):
        jobs.court_dimension_upsert_job(spark, sf001, sink, run_date=day.isoformat())
        if day.day == 9:
            jobs.court_dimension_upsert_job(spark, sf001, sink, run_date=day.isoformat())
        day += dt.timedelta(days=1)
    changed = dimensions.courts(spark, sf001).where(
        (F.col("update_time") >= F.lit("2024-01-01").cast("timestamp_ntz"))
        & (F.col("update_time") < F.lit("2024-01-16").cast("timestamp_ntz")))
    assert rows(sink.read("base_court_current")) == rows(dimensions.court_rows(changed))


def test_jdbc_merge_replaces_by_key(spark, sf001):
    from courtflow.plans import dimensions

    sink = JdbcSink(spark, derby())
    first = dimensions.court_dimension_incremental(spark, sf001, "2024-01-10")
    second = dimensions.court_dimension_incremental(spark, sf001, "2024-01-11")
    sink.merge("courts", first, ["uuid"])
    sink.merge("courts", second, ["uuid"])
    sink.merge("courts", second, ["uuid"])
    assert rows(sink.read("courts").select(*first.columns)) == rows(first) + rows(second)


def test_failed_job_lists_the_targets_it_had_written(spark, sf001):
    sink = jobs.fresh_sink(spark)
    write = sink.write

    def refuse_one(table, *args):
        if table == "ic_card_status_result":
            raise OSError("no room left")
        return write(table, *args)

    sink.write = refuse_one
    with pytest.raises(jobs.JobFailed, match="ic_card_status_result: no room left") as failed:
        jobs.daily_refresh(spark, sf001, sink)
    assert failed.value.written == [("ic_card_user_result", sink.read("ic_card_user_result").count(), INCREMENTAL)]


def test_device_targets_hold_their_reports(spark, sf001):
    from courtflow.plans import devices

    sink = jobs.fresh_sink(spark)
    jobs.device_access_job(spark, sf001, sink)
    want = rows(devices.device_access_devicetype(spark, sf001))
    assert rows(sink.read("device_access_devicetype_result")) == want
    assert rows(sink.read("device_access_updatetime_result")) == want


def test_an_unreachable_database_is_not_a_missing_table(spark):
    sink = JdbcSink(spark, derby())
    assert not sink.exists("stay_s")
    sink.execute("CREATE TABLE stayxs (n INT)")
    assert not sink.exists("stay_s") and sink.exists("stayxs")
    gone = JdbcSink(spark, {"url": "jdbc:derby:memory:never_created", "driver": DERBY})
    with pytest.raises(Exception, match="never_created"):
        gone.exists("stays")
