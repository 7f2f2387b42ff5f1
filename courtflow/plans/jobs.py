"""Daily jobs: clean, label, report and publish, in full or for one day.

Each job reads its input once, cleans and labels it, writes that shared detail
to the shared work folder, and publishes every report of it through a
``ReportSink``; a lost executor repeats no part of the detail.  A job returns one row per
target written: the target's name and its row count.

``daily_refresh`` picks the mode from a go-live date and runs the enabled
jobs in a fixed order with one mode and one run date, stopping at the first
failure.

Incremental jobs also take a first and a last run date.  They then load all
days of the range in one pass, each row tagged with its ``load_date``, and
replace what the targets held for these days.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.cleaning import (
    FULL, INCREMENTAL, LOAD_DATE, RunDates, check_mode, load_range, next_day, previous_day,
)
from courtflow.operators.payments import payment_money, payment_times
from courtflow.plans import DEFAULT_RUN_DATE, cards, devices, dimensions, parking
from courtflow.plans import payments as payment_plans
from courtflow.sources.day_store import DayStore, fill
from courtflow.sources.sinks import CatalogSink, ReportSink
from courtflow.sources.tables import Location
from courtflow.sources.workspace import materialise, new_work_folder

RESULT_SUFFIX = "_result"
RESULT_SCHEMA = "target string, row_count bigint"
DEFAULT_GO_LIVE = "2020-02-25"


class JobFailed(RuntimeError):
    """A daily job failed; carries the job's name and the targets already written."""

    def __init__(self, job: str, written: list[tuple[str, int, str]], cause: BaseException):
        super().__init__(f"daily refresh stopped at {job}: {cause}")
        self.job = job
        self.written = written


class PublishFailed(RuntimeError):
    """A report could not be published; carries the job's targets that were written all the same."""

    def __init__(self, target: str, written: list[tuple[str, int]], cause: BaseException):
        super().__init__(f"{target}: {cause}")
        self.written = written


PARALLEL_REPORTS = 4


def _publish(sink: ReportSink, reports: dict[str, Callable[[], DataFrame]], mode: str, run_date: RunDates,
             day_slices: bool) -> list[tuple[str, int]]:
    """Publish independent reports concurrently (each is its own Spark job); results in report order.

    Reports of a range of run dates tell each row's ``load_date`` themselves.

    Each target is still computed before it is touched, and the first
    failure is raised once the running loads have finished.
    """
    if isinstance(run_date, str):
        load, args = sink.write, (mode, previous_day(run_date) if day_slices else None)
    elif mode == INCREMENTAL:
        load, args = sink.replace_days, load_range(run_date)
    else:
        raise ValueError("a range of run dates needs incremental mode")
    with ThreadPoolExecutor(max_workers=min(PARALLEL_REPORTS, len(reports))) as pool:
        futures = {t: pool.submit(load, t, build(), *args) for t, build in reports.items()}
    written = [(t, f.result()) for t, f in futures.items() if not f.exception()]
    for target, future in futures.items():
        if error := future.exception():
            raise PublishFailed(target, written, error) from error
    return written


def _run_shared(detail: DataFrame, reports: dict[str, Callable[[DataFrame], DataFrame]], sink: ReportSink,
                mode: str, run_date: RunDates, day_slices: bool) -> list[tuple[str, int]]:
    """Write the shared detail once and publish each report of it; a report with several targets is computed once."""
    detail = materialise(detail, "job-detail")
    repeated = {f: materialise(f(detail), "job-report") for f, n in Counter(reports.values()).items() if n > 1}
    builds = {name + RESULT_SUFFIX: (lambda f=f: repeated[f] if f in repeated else f(detail)) for name, f in reports.items()}
    return _publish(sink, builds, mode, run_date, day_slices)


def _on_load_date(report: DataFrame, day: str, run_date: RunDates) -> DataFrame:
    """Over a range of run dates, tag rows that are loaded for the very day that column ``day`` tells."""
    return report if isinstance(run_date, str) else report.withColumn(LOAD_DATE, F.col(day))


def fresh_sink(spark: SparkSession, purpose: str = "reports") -> CatalogSink:
    """A new, empty report database in its own folder of the shared work area."""
    folder = new_work_folder(spark, purpose)
    return CatalogSink(spark, "courtflow_" + folder.rsplit("-", 1)[-1], location=folder)


def _result(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def ic_card_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """Card counts by holder type and by card status."""
    sink = sink or fresh_sink(spark)
    detail = cards.cleaned(spark, data_dir, check_mode(mode), run_date)
    reports = {"ic_card_user": cards.card_user, "ic_card_status": cards.card_status}
    return _result(spark, _run_shared(detail, reports, sink, mode, run_date, day_slices))


def car_parking_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                    run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """Six parking reports from one labelled detail."""
    sink = sink or fresh_sink(spark)
    detail = parking.labelled(spark, data_dir, check_mode(mode), run_date)
    return _result(spark, _run_shared(detail, parking.REPORTS, sink, mode, run_date, day_slices))


def device_auth_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                    run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """Permission counts by person type, device list and credential list."""
    sink = sink or fresh_sink(spark)
    detail = devices.auth_labelled(spark, data_dir, check_mode(mode), run_date)
    return _result(spark, _run_shared(detail, devices.AUTH_REPORTS, sink, mode, run_date, day_slices))


def device_access_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                      run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """Four daily passage reports from one labelled detail."""
    sink = sink or fresh_sink(spark)
    detail = devices.access_labelled(spark, data_dir, check_mode(mode), run_date)
    return _result(spark, _run_shared(detail, devices.ACCESS_REPORTS, sink, mode, run_date, day_slices))


def payment_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """Daily payment counts and amounts: one join and one aggregate feed both reports."""
    sink = sink or fresh_sink(spark)
    daily = payment_plans.daily(spark, data_dir, check_mode(mode), run_date)
    reports = {"payment_times": lambda d: _on_load_date(payment_times(d), "pay_date", run_date),
               "payment_money": lambda d: _on_load_date(payment_money(d), "pay_date", run_date)}
    return _result(spark, _run_shared(daily, reports, sink, mode, run_date, day_slices))


def court_dimension_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                        run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """The community list; incremental loads append the day's changed rows as a change log."""
    sink = sink or fresh_sink(spark)
    rows = dimensions.court_rows(dimensions.courts(spark, data_dir, check_mode(mode), run_date))
    rows = _on_load_date(rows, "update_time", run_date)
    return _result(spark, _publish(sink, {"base_court": lambda: rows}, mode, run_date, day_slices))


def org_dimension_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None, mode: str = FULL,
                      run_date: RunDates = DEFAULT_RUN_DATE, day_slices: bool = False) -> DataFrame:
    """Kept organisation units with level labels."""
    sink = sink or fresh_sink(spark)
    rows = dimensions.org_rows(dimensions.orgs(spark, data_dir, check_mode(mode), run_date))
    rows = _on_load_date(rows, "update_time", run_date)
    return _result(spark, _publish(sink, {"erp_org": lambda: rows}, mode, run_date, day_slices))


def court_dimension_upsert_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None,
                               run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Merge the communities changed on the day before ``run_date`` into the current table by uuid."""
    sink = sink or fresh_sink(spark)
    rows = dimensions.court_rows(dimensions.courts(spark, data_dir, INCREMENTAL, run_date))
    return _result(spark, [("base_court_current", sink.merge("base_court_current", rows, ["uuid"]))])


def org_dimension_upsert_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None,
                             run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Merge the kept organisation units changed on the day before ``run_date`` into the current table."""
    sink = sink or fresh_sink(spark)
    rows = dimensions.org_rows(dimensions.orgs(spark, data_dir, INCREMENTAL, run_date))
    return _result(spark, [("erp_org_current", sink.merge("erp_org_current", rows, ["uuid"]))])


def choose_mode(run_date: str, go_live: str = DEFAULT_GO_LIVE) -> str:
    """Incremental once ``run_date`` is past the go-live date, full before."""
    return INCREMENTAL if run_date > go_live else FULL


def daily_refresh(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None,
                  run_date: RunDates = DEFAULT_RUN_DATE,
                  go_live: str = DEFAULT_GO_LIVE, mode: str | None = None,
                  include_device_auth: bool = False, day_slices: bool = False) -> DataFrame:
    """Run the daily jobs in order with one mode and run date; stop and report on a failure.

    ``day_slices`` makes a rerun of an incremental day replace that day's rows.
    A range of run dates loads and replaces all of its days at once.
    """
    mode = check_mode(mode or (choose_mode(run_date, go_live) if isinstance(run_date, str) else INCREMENTAL))
    sink = sink or fresh_sink(spark)
    jobs: list[tuple[str, Callable[..., DataFrame]]] = [("ic_card_job", ic_card_job), ("car_parking_job", car_parking_job)]
    if include_device_auth:
        jobs.append(("device_auth_job", device_auth_job))
    jobs += [("device_access_job", device_access_job), ("payment_job", payment_job),
             ("court_dimension_job", court_dimension_job), ("org_dimension_job", org_dimension_job)]
    written: list[tuple[str, int, str]] = []
    for name, job in jobs:
        try:
            rows = job(spark, data_dir, sink, mode=mode, run_date=run_date, day_slices=day_slices).collect()
        except PublishFailed as exc:
            raise JobFailed(name, written + [(t, n, mode) for t, n in exc.written], exc) from exc
        except Exception as exc:
            raise JobFailed(name, written, exc) from exc
        written += [(r.target, r.row_count, mode) for r in rows]
    return spark.createDataFrame(written, "target string, row_count bigint, mode string")


def rerun_day_replace(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None,
                      run_dates: tuple[str, ...] = ("2024-02-15", "2024-02-15", "2024-02-16")) -> DataFrame:
    """Run the parking job as day slices for ``run_dates`` (a day may repeat); return the stay report.

    Each run replaces the rows of its own load day, so a repeated day holds
    its rows once and other days are untouched.
    """
    sink = sink or fresh_sink(spark, "day-slices")
    for run_date in run_dates:
        car_parking_job(spark, data_dir, sink, mode=INCREMENTAL, run_date=run_date, day_slices=True)
    return sink.read("car_parking_stoptime" + RESULT_SUFFIX).select(
        "load_date", "stopTimeLevel", "courtid", "countNum")


MEASURES = {"countNum", "total_times", "total_money", "payedmoney_total"}


def holdings(sink: ReportSink, targets: list[str], days: tuple[str, str] | None = None) -> DataFrame:
    """What report tables hold: per target row_count and the total of its measure, NULL if it has none.

    With a first and last day, a row for each target and ``load_date`` from one to the other,
    also for days without rows.
    """
    tables = []
    for target in targets:
        table = sink.read(target)
        total = [F.sum(F.col(c).cast("double")) for c in table.columns if c in MEASURES] or [F.lit(None).cast("double")]
        if days:
            table = table.where(F.col(LOAD_DATE).between(*days))
        tables.append(table.groupBy(F.lit(target).alias("target"), *[LOAD_DATE] if days else [])
                      .agg(F.count("*").alias("row_count"), total[0].alias("total")))
    held = reduce(DataFrame.union, tables)
    expected = [(t,) for t in targets]
    if days:
        dates = [days[0]]
        while dates[-1] < days[1]:
            dates.append(next_day(dates[-1]))
        expected = [(t, d) for t in targets for d in dates]
    keys = ["target", LOAD_DATE][:len(expected[0])]
    grid = sink.spark.createDataFrame(expected, ", ".join(f"{k} string" for k in keys))
    return grid.join(held, keys, "left").fillna(0, ["row_count"])


def nightly_refreshes(spark: SparkSession, data_dir: Location, database: str, run_dates: list[str]) -> list[str]:
    """Run the incremental refresh on each date against a lasting catalog database; returns the targets.

    Each run finds its tables through the catalog alone and replaces the rows of its own day.
    """
    targets: list[str] = []
    for run_date in run_dates:
        written = daily_refresh(spark, data_dir, CatalogSink(spark, database), run_date, mode=INCREMENTAL, day_slices=True)
        targets = [r.target for r in written.collect()]
    return targets


def daily_backfill_job(spark: SparkSession, data_dir: Location, sink: ReportSink | None = None,
                       first_run_date: str = "2024-01-02", last_run_date: str = "2024-04-01") -> DataFrame:
    """Load the daily reports of a whole range of run dates again, and tell what the targets then hold for each day.

    Every table is read once for the whole range, whose days are replaced; other days stay as they are.
    """
    sink = sink or fresh_sink(spark, "backfill")
    run_dates = (first_run_date, last_run_date)
    written = daily_refresh(spark, data_dir, sink, run_dates)
    return holdings(sink, [r.target for r in written.collect()], load_range(run_dates))


def event_day_store_job(spark: SparkSession, data_dir: Location, store: DayStore | None = None,
                        reload_day: str = "2024-02-14") -> DataFrame:
    """Keep the event tables by day: load all of them, then one day again, and tell what the store holds."""
    store = store or DayStore(spark, fresh_sink(spark, "events").database)
    fill(store, data_dir)
    fill(store, data_dir, [reload_day])
    return store.contents()
