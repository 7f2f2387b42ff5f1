"""Device reports: permissions granted (device_auth) and door passages (device_access)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import labels
from courtflow.functions.text import whole_json
from courtflow.operators.aggregates import approx_count_distinct_rows, count_distinct_rows
from courtflow.operators.cleaning import (
    DEVICE_ACCESS, DEVICE_AUTH, FULL, INCREMENTAL, RunDates, clean, day_tag, previous_day,
)
from courtflow.plans import DEFAULT_RUN_DATE, sql_rules
from courtflow.sources.tables import Location, read_table

# ---------------------------------------------------------------------------
# Device permissions
# ---------------------------------------------------------------------------


def label_auth(rows: DataFrame) -> DataFrame:
    """Cleaned permissions with the person type decoded."""
    return rows.select(
        "rowkey", "courtuuid", labels.user_type("usertype").alias("usertype"),
        "devicename", "subdevicename", "credencetype", *day_tag(rows),
    )


def auth_labelled(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    return label_auth(clean(read_table(spark, data_dir, "device_auth"), DEVICE_AUTH, mode, run_date))


def auth_usertype(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("usertype", "courtuuid", "credencetype"))


def auth_devicetype(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("devicename", "courtuuid"))


def auth_credencetype(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("credencetype", "courtuuid"))


AUTH_REPORTS = {
    "device_auth_usertype": auth_usertype,
    "device_auth_devicetype": auth_devicetype,
    "device_auth_credencetype": auth_credencetype,
}


def credential_codes(rows: DataFrame) -> DataFrame:
    """One row per element of the credential list, read as a JSON array of ints.

    Text that is not such an array (a bare code, '[x]', junk), NULL and '[]'
    give no row.  Columns: the input's columns plus ``code``.
    """
    codes = F.when(whole_json(F.col("credencetype"), "["), F.from_json("credencetype", "array<int>"))
    return rows.select("*", F.explode(codes).alias("code"))


def credential_label(detail: DataFrame) -> DataFrame:
    """Permissions per decoded credential kind; a row counts once per kind it lists."""
    coded = credential_codes(detail.select("rowkey", "courtuuid", "credencetype"))
    return count_distinct_rows(
        coded.select("rowkey", "courtuuid", labels.credential_type("code").alias("credencetype")),
        ("credencetype", "courtuuid"),
    )


def device_auth_labelled(spark: SparkSession, data_dir: Location) -> DataFrame:
    return auth_labelled(spark, data_dir)


def device_auth_usertype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return auth_usertype(auth_labelled(spark, data_dir))


def device_auth_devicetype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return auth_devicetype(auth_labelled(spark, data_dir))


def device_auth_credencetype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return auth_credencetype(auth_labelled(spark, data_dir))


def device_auth_usertype_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return auth_usertype(auth_labelled(spark, data_dir, INCREMENTAL, run_date))


def device_auth_credential_label(spark: SparkSession, data_dir: Location) -> DataFrame:
    return credential_label(auth_labelled(spark, data_dir))


# ---------------------------------------------------------------------------
# Door passages
# ---------------------------------------------------------------------------


def label_access(rows: DataFrame) -> DataFrame:
    """Cleaned passages with person type, hour band and day."""
    return rows.select(
        "rowkey", "courtuuid", "userid",
        labels.user_type("usertype").alias("usertype"),
        "devicename",
        labels.access_hour_band("updatetime").alias("updatetimeLevel"),
        labels.day_label("updatetime").alias("updatetimeDay"),
        "description", *day_tag(rows),
    )


def access_rows(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return clean(read_table(spark, data_dir, "device_access"), DEVICE_ACCESS, mode, run_date)


def access_labelled(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    return label_access(access_rows(spark, data_dir, mode, run_date))


def access_usertype(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("usertype", "updatetimeDay", "courtuuid"))


def access_devicetype(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("devicename", "updatetimeDay", "courtuuid"))


def access_description(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("description", "updatetimeDay", "courtuuid"))


def access_hour_band(detail: DataFrame) -> DataFrame:
    """Passages per device, hour band, day and community."""
    return count_distinct_rows(detail, ("devicename", "updatetimeLevel", "updatetimeDay", "courtuuid"))


ACCESS_REPORTS = {
    "device_access_usertype": access_usertype,
    "device_access_devicetype": access_devicetype,
    "device_access_description": access_description,
    # The time-distribution report is published with the rows of the per-device report.
    "device_access_updatetime": access_devicetype,
}


def device_access_labelled(spark: SparkSession, data_dir: Location) -> DataFrame:
    return access_labelled(spark, data_dir)


def device_access_usertype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return access_usertype(access_labelled(spark, data_dir))


def device_access_devicetype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return access_devicetype(access_labelled(spark, data_dir))


def device_access_description(spark: SparkSession, data_dir: Location) -> DataFrame:
    return access_description(access_labelled(spark, data_dir))


def device_access_updatetime(spark: SparkSession, data_dir: Location) -> DataFrame:
    return access_devicetype(access_labelled(spark, data_dir))


def device_access_hour_band(spark: SparkSession, data_dir: Location) -> DataFrame:
    return access_hour_band(access_labelled(spark, data_dir))


def device_access_usertype_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return access_usertype(access_labelled(spark, data_dir, INCREMENTAL, run_date))


def device_access_hour_band_incremental(spark: SparkSession, data_dir: Location,
                                        run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's passages per device, hour band and community, as the daily increment loads them."""
    return access_hour_band(access_labelled(spark, data_dir, INCREMENTAL, run_date))


def device_access_devicetype_approx(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Daily passages per device and community with estimated distinct counts."""
    return approx_count_distinct_rows(access_labelled(spark, data_dir), ("devicename", "updatetimeDay", "courtuuid"))


# Reference SQL (DuckDB) for the device reports, used by the tests.
_AUTH_WINDOW = sql_rules.day_window("updatetime", DEFAULT_RUN_DATE, previous_day(DEFAULT_RUN_DATE))
_AUTH_USER_KEYS = {"usertype": sql_rules.user_type("usertype"), "courtuuid": "courtuuid", "credencetype": "credencetype"}
DEVICE_AUTH_USERTYPE_SQL = sql_rules.count_report("device_auth", sql_rules.AUTH_KEEP, _AUTH_USER_KEYS)
DEVICE_AUTH_USERTYPE_INCREMENTAL_SQL = sql_rules.count_report(
    "device_auth", f"{sql_rules.AUTH_KEEP} AND {_AUTH_WINDOW}", _AUTH_USER_KEYS)
DEVICE_AUTH_DEVICETYPE_SQL = sql_rules.count_report(
    "device_auth", sql_rules.AUTH_KEEP, {"devicename": "devicename", "courtuuid": "courtuuid"})
DEVICE_AUTH_CREDENCETYPE_SQL = sql_rules.count_report(
    "device_auth", sql_rules.AUTH_KEEP, {"credencetype": "credencetype", "courtuuid": "courtuuid"})

_ACCESS_KEEP = sql_rules.all_present(*sql_rules.ACCESS_REQUIRED)
_ACCESS_DAY = sql_rules.day_part("updatetime")
_ACCESS_DEVICE_KEYS = {"devicename": "devicename", "updatetimeDay": _ACCESS_DAY, "courtuuid": "courtuuid"}
_ACCESS_USER_KEYS = {"usertype": sql_rules.user_type("usertype"), "updatetimeDay": _ACCESS_DAY, "courtuuid": "courtuuid"}
DEVICE_ACCESS_USERTYPE_SQL = sql_rules.count_report("device_access", _ACCESS_KEEP, _ACCESS_USER_KEYS)
DEVICE_ACCESS_USERTYPE_INCREMENTAL_SQL = sql_rules.count_report(
    "device_access", f"{_ACCESS_KEEP} AND {_AUTH_WINDOW}", _ACCESS_USER_KEYS)
DEVICE_ACCESS_DEVICETYPE_SQL = sql_rules.count_report("device_access", _ACCESS_KEEP, _ACCESS_DEVICE_KEYS)
DEVICE_ACCESS_UPDATETIME_SQL = DEVICE_ACCESS_DEVICETYPE_SQL
DEVICE_ACCESS_DESCRIPTION_SQL = sql_rules.count_report(
    "device_access", _ACCESS_KEEP, {"description": "description", "updatetimeDay": _ACCESS_DAY, "courtuuid": "courtuuid"})
DEVICE_ACCESS_HOUR_BAND_SQL = sql_rules.count_report(
    "device_access", _ACCESS_KEEP,
    {"devicename": "devicename", "updatetimeLevel": sql_rules.access_band("updatetime"),
     "updatetimeDay": _ACCESS_DAY, "courtuuid": "courtuuid"})
DEVICE_ACCESS_LABELLED_SQL = (
    f"SELECT rowkey, courtuuid, userid, {sql_rules.user_type('usertype')} AS usertype, devicename, "
    f"{sql_rules.access_band('updatetime')} AS updatetimeLevel, {_ACCESS_DAY} AS updatetimeDay, description "
    f"FROM device_access WHERE {_ACCESS_KEEP}")
DEVICE_AUTH_LABELLED_SQL = (
    f"SELECT rowkey, courtuuid, {sql_rules.user_type('usertype')} AS usertype, devicename, subdevicename, "
    f"credencetype FROM device_auth WHERE {sql_rules.AUTH_KEEP}")
DEVICE_ACCESS_HOUR_BAND_INCREMENTAL_SQL = sql_rules.count_report(
    "device_access", f"{_ACCESS_KEEP} AND {_AUTH_WINDOW}",
    {"devicename": "devicename", "updatetimeLevel": sql_rules.access_band("updatetime"),
     "updatetimeDay": _ACCESS_DAY, "courtuuid": "courtuuid"})
