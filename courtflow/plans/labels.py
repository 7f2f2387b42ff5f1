"""Whole-table labelling: every input row with one label column, no cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.functions import labels
from courtflow.plans import sql_rules
from courtflow.plans.devices import credential_codes
from courtflow.sources.tables import Location, read_table


def label_stay_band(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "car_parking").select(
        "rowkey", "stoptime", labels.stay_band("stoptime").alias("stopTimeLevel"))


def label_entry_hour_band(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "car_parking").select(
        "rowkey", "intime", labels.entry_hour_band("intime").alias("intimeLevel"))


def label_plate_energy(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "car_parking").select(
        "rowkey", "carnum", labels.plate_energy("carnum").alias("car_energy"))


def label_plate_subtype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "car_parking").select(
        "rowkey", "carnum", labels.plate_subtype("carnum").alias("car_sub_energy"))


def label_access_hour_band(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "device_access").select(
        "rowkey", "updatetime", labels.access_hour_band("updatetime").alias("updatetimeLevel"))


def label_day(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "device_access").select(
        "rowkey", "updatetime", labels.day_label("updatetime").alias("updatetimeDay"))


def label_user_type(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "device_access").select(
        "rowkey", "usertype", labels.user_type("usertype").alias("usertype_label"))


def label_credential_type(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Every credential code listed on a permission, with its credential kind."""
    rows = read_table(spark, data_dir, "device_auth").select("rowkey", "credencetype")
    return credential_codes(rows).select(
        "rowkey", "code", labels.credential_type("code").alias("credential"))


# Reference SQL (DuckDB) for the whole-table labels, used by the tests.
LABEL_STAY_BAND_SQL = f"SELECT rowkey, stoptime, {sql_rules.stay_band('stoptime')} AS stopTimeLevel FROM car_parking"
LABEL_ENTRY_HOUR_BAND_SQL = f"SELECT rowkey, intime, {sql_rules.entry_band('intime')} AS intimeLevel FROM car_parking"
LABEL_PLATE_ENERGY_SQL = f"SELECT rowkey, carnum, {sql_rules.plate_energy('carnum')} AS car_energy FROM car_parking"
LABEL_PLATE_SUBTYPE_SQL = (
    f"SELECT rowkey, carnum, {sql_rules.plate_subtype('carnum')} AS car_sub_energy FROM car_parking")
LABEL_ACCESS_HOUR_BAND_SQL = (
    f"SELECT rowkey, updatetime, {sql_rules.access_band('updatetime')} AS updatetimeLevel FROM device_access")
LABEL_DAY_SQL = f"SELECT rowkey, updatetime, {sql_rules.day_part('updatetime')} AS updatetimeDay FROM device_access"
LABEL_USER_TYPE_SQL = (
    f"SELECT rowkey, usertype, {sql_rules.user_type('usertype')} AS usertype_label FROM device_access")
