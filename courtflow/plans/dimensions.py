"""Dimension copies: the community list and the organisation tree, with labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import labels
from courtflow.functions.text import date_text
from courtflow.operators.cleaning import FULL, INCREMENTAL, RunDates, changed_for, check_mode, previous_day
from courtflow.plans import DEFAULT_RUN_DATE, sql_rules
from courtflow.sources.tables import Location, read_table

COURT_COLUMNS = ("uuid", "name", "province", "city", "district", "update_time")
ORG_COLUMNS = ("uuid", "name", "parent_uuid", "description", "court_uuid", "court_name", "org_type", "update_time")
KEPT_ORG_FLAG = 1


def courts(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    df = read_table(spark, data_dir, "base_court")
    if check_mode(mode) == INCREMENTAL:
        df = df.where(changed_for("update_time", run_date))
    return df


def court_rows(df: DataFrame) -> DataFrame:
    """Community rows with normalised province and the day of last change."""
    return df.select(
        "uuid", "name", labels.province("province").alias("province"), "city", "district",
        date_text("update_time").alias("update_time"),
    )


def orgs(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    """Kept organisation units (delete_flag = 1); incremental runs also need a change on the day before."""
    cond = F.col("delete_flag") == KEPT_ORG_FLAG
    if check_mode(mode) == INCREMENTAL:
        cond = cond & changed_for("update_time", run_date)
    return read_table(spark, data_dir, "erp_org").where(cond)


def org_rows(df: DataFrame) -> DataFrame:
    """Organisation rows with level label and the day of last change."""
    return df.select(
        "uuid", "name", "parent_uuid", "description", "court_uuid", "court_name",
        labels.org_type("org_type").alias("org_type"), date_text("update_time").alias("update_time"),
    )


def court_dimension(spark: SparkSession, data_dir: Location) -> DataFrame:
    return court_rows(courts(spark, data_dir))


def court_dimension_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return court_rows(courts(spark, data_dir, INCREMENTAL, run_date))


def org_dimension(spark: SparkSession, data_dir: Location) -> DataFrame:
    return org_rows(orgs(spark, data_dir))


def org_dimension_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return org_rows(orgs(spark, data_dir, INCREMENTAL, run_date))


def label_province(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Every community with its normalised province name."""
    return read_table(spark, data_dir, "base_court").select(
        "uuid", "province", labels.province("province").alias("province_label")
    )


def label_org_type(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Every organisation unit, whatever its delete flag, with its level name."""
    return read_table(spark, data_dir, "erp_org").select(
        "uuid", "org_type", labels.org_type("org_type").alias("org_type_label")
    )


# Reference SQL (DuckDB) for the dimensions, used by the tests.
_D = previous_day(DEFAULT_RUN_DATE)
_ON_D = f"update_time >= TIMESTAMP '{_D} 00:00:00' AND update_time < TIMESTAMP '{DEFAULT_RUN_DATE} 00:00:00'"
_COURT = (f"SELECT uuid, name, {sql_rules.province('province')} AS province, city, district, "
          f"{sql_rules.date_text('update_time')} AS update_time FROM base_court WHERE {{where}}")
_ORG = (f"SELECT uuid, name, parent_uuid, description, court_uuid, court_name, "
        f"{sql_rules.org_type('org_type')} AS org_type, {sql_rules.date_text('update_time')} AS update_time "
        "FROM erp_org WHERE delete_flag = 1 AND {where}")
COURT_DIMENSION_SQL = _COURT.format(where="TRUE")
COURT_DIMENSION_INCREMENTAL_SQL = _COURT.format(where=_ON_D)
ORG_DIMENSION_SQL = _ORG.format(where="TRUE")
ORG_DIMENSION_INCREMENTAL_SQL = _ORG.format(where=_ON_D)
LABEL_PROVINCE_SQL = f"SELECT uuid, province, {sql_rules.province('province')} AS province_label FROM base_court"
LABEL_ORG_TYPE_SQL = f"SELECT uuid, org_type, {sql_rules.org_type('org_type')} AS org_type_label FROM erp_org"
COURT_DIMENSION_UPSERT_SQL = _COURT.format(
    where="update_time >= TIMESTAMP '2024-01-01 00:00:00' AND update_time < TIMESTAMP '2024-04-01 00:00:00'")
ORG_DIMENSION_UPSERT_SQL = _ORG.format(
    where="update_time >= TIMESTAMP '2024-01-01 00:00:00' AND update_time < TIMESTAMP '2024-04-01 00:00:00'")
