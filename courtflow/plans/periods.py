"""Reports per community over weeks, months or any other periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.cleaning import CAR_PARKING, DEVICE_ACCESS, clean
from courtflow.plans import sql_rules
from courtflow.plans.jobs import fresh_sink
from courtflow.sources.period_counts import DAY, Period, PeriodCounts
from courtflow.sources.tables import Location, read_table

FIRST_QUARTER = (("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-31"),
                 ("2024-01-01", "2024-03-31"))


def starting_date(name: str) -> Column:
    """The date that time text starts with, written yyyy-MM-dd; NULL if it starts with none."""
    day = F.substring(name, 1, 10)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}\z"), day.try_cast("date"))


def visits(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Door passages with their persons and parking exits with their vehicles, as the daily reports keep them.

    A person's id is read without the spaces around it, and an id of only spaces names nobody.
    """
    passages = clean(read_table(spark, data_dir, "device_access"), DEVICE_ACCESS).select(
        F.lit("passages").alias("kind"), F.col("courtuuid").alias("court_uuid"), starting_date("updatetime").alias(DAY),
        "rowkey", F.nullif(F.trim("userid"), F.lit("")).alias("visitor"))
    exits = clean(read_table(spark, data_dir, "car_parking"), CAR_PARKING).select(
        F.lit("exits"), "courtid", starting_date("outtime"), "rowkey", "carnum")
    return passages.union(exits)


def court_period_report_job(spark: SparkSession, data_dir: Location, counts: PeriodCounts | None = None,
                            periods: Sequence[Period] = FIRST_QUARTER) -> DataFrame:
    """People, vehicles, passages and exits per community and period, each counted once however often it appears.

    All days are loaded into ``counts``, which then answers further periods without the event tables.
    """
    counts = counts or PeriodCounts(spark, fresh_sink(spark, "period-counts").database)
    counts.load(visits(spark, data_dir))
    return counts.report(periods).select("court_uuid", "first_day", "last_day", "people", "vehicles", "passages", "exits")


# Reference SQL (DuckDB), used by the tests: a full recount of every period.
_SPANS = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in FIRST_QUARTER)


def _day_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")


COURT_PERIOD_REPORT_SQL = f"""
WITH visits AS (
  SELECT courtuuid AS court_uuid, {_day_sql('updatetime')} AS day, nullif(trim(userid, ' '), '') AS person,
         NULL AS vehicle, rowkey AS passage, NULL AS parked
  FROM device_access WHERE {sql_rules.all_present(*sql_rules.ACCESS_REQUIRED)}
  UNION ALL
  SELECT courtid, {_day_sql('outtime')}, NULL, carnum, NULL, rowkey
  FROM car_parking WHERE {sql_rules.all_present(*sql_rules.PARKING_REQUIRED)})
SELECT court_uuid, first_day, last_day, COUNT(DISTINCT person) AS people, COUNT(DISTINCT vehicle) AS vehicles,
       COUNT(DISTINCT passage) AS passages, COUNT(DISTINCT parked) AS exits
FROM visits JOIN (VALUES {_SPANS}) AS periods(first_day, last_day) ON day BETWEEN first_day AND last_day
GROUP BY ALL"""
