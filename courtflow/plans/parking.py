"""Parking reports: stays by duration, entry hour, gate, space type, fees and plates.

All six reports read one cleaned and labelled detail (``labelled``): labels
are computed once per row and shared, instead of once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import labels
from courtflow.functions.text import decimal_amount
from courtflow.operators.aggregates import approx_count_distinct_rows, count_distinct_rows, sum_amounts
from courtflow.operators.cleaning import CAR_PARKING, FULL, INCREMENTAL, RunDates, clean, day_tag, previous_day
from courtflow.plans import DEFAULT_RUN_DATE, sql_rules
from courtflow.sources.tables import Location, read_table

LABELLED_COLUMNS = (
    "rowkey", "carnum", "car_energy", "car_sub_energy", "stopTimeLevel", "intimeLevel", "outtime",
    "entermodetext", "exitmodetext", "carporttypetext", "consumemoney", "payedmoney", "courtid",
)


def label(stays: DataFrame) -> DataFrame:
    """Cleaned stays with energy class, stay band, entry-hour band and the exit day as ``outtime``."""
    return stays.select(
        "rowkey", "carnum",
        labels.plate_energy("carnum").alias("car_energy"),
        labels.plate_subtype("carnum").alias("car_sub_energy"),
        labels.stay_band("stoptime").alias("stopTimeLevel"),
        labels.entry_hour_band("intime").alias("intimeLevel"),
        labels.day_label("outtime").alias("outtime"),
        "entermodetext", "exitmodetext", "carporttypetext", "consumemoney", "payedmoney", "courtid",
        *day_tag(stays),
    )


def labelled(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    """The shared input of all parking reports."""
    return label(clean(read_table(spark, data_dir, "car_parking"), CAR_PARKING, mode, run_date))


def stoptime(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("stopTimeLevel", "courtid"))


def intime(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("intimeLevel", "courtid"))


def exitmode(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("exitmodetext", "courtid"))


def parkingtype(detail: DataFrame) -> DataFrame:
    return count_distinct_rows(detail, ("carporttypetext", "courtid"))


def pay(detail: DataFrame) -> DataFrame:
    """Fees paid and charged per exit day and community, every kept row included."""
    return sum_amounts(
        detail, ("outtime", "courtid"),
        {"payedmoney_total": "payedmoney", "consumemoney_total": "consumemoney"},
    )


def energy(detail: DataFrame) -> DataFrame:
    """Passages per plate and exit day with the plate's energy class and subtype."""
    return count_distinct_rows(detail, ("outtime", "courtid", "carnum", "car_energy", "car_sub_energy"))


REPORTS = {
    "car_parking_stoptime": stoptime,
    "car_parking_intime": intime,
    "car_parking_exitmode": exitmode,
    "car_parking_parkingtype": parkingtype,
    "car_parking_pay": pay,
    "car_parking_energy": energy,
}


def daily_vehicles(detail: DataFrame) -> DataFrame:
    """Distinct plates and distinct stays leaving each community per day."""
    return detail.groupBy("outtime", "courtid").agg(
        F.count_distinct("carnum").alias("vehicles"), F.count_distinct("rowkey").alias("stays")
    )


def daily_vehicles_approx(detail: DataFrame) -> DataFrame:
    """Estimated distinct plates per exit day and community (HyperLogLog++, 1% error)."""
    return approx_count_distinct_rows(detail, ("outtime", "courtid"), id_col="carnum", alias="vehicles")


def new_energy_share(detail: DataFrame) -> DataFrame:
    """Per exit day and community: distinct plates, how many are new-energy, battery or hybrid.

    Plates are first reduced to one row per (day, community, plate), so the
    second aggregation only adds up flags; no multi-distinct expansion.
    """
    plates = detail.select("outtime", "courtid", "carnum").distinct()
    new_energy = F.length("carnum") >= labels.PLATE_NEW_ENERGY_MIN_LENGTH
    third = F.substring("carnum", 3, 1)
    flags = plates.select(
        "outtime", "courtid",
        F.col("carnum").isNotNull().cast("long").alias("v"),
        new_energy.cast("long").alias("ne"),
        (new_energy & (third == "D")).cast("long").alias("bat"),
        (new_energy & (third == "F")).cast("long").alias("hyb"),
    )
    return (
        flags.groupBy("outtime", "courtid")
        .agg(F.sum("v").alias("vehicles"), F.sum("ne").alias("new_energy"),
             F.sum("bat").alias("battery"), F.sum("hyb").alias("hybrid"))
        .withColumn("new_energy_share", F.col("new_energy").cast("double") / F.col("vehicles"))
    )


def fee_gap(detail: DataFrame) -> DataFrame:
    """Per exit day and community: fees charged, fees paid, the unpaid difference, underpaid stays.

    Amounts are read as in ``pay``; the difference is summed per stay over
    stays with both amounts readable, and a stay is underpaid when it paid
    less than it was charged.
    """
    charged, paid = decimal_amount("consumemoney"), decimal_amount("payedmoney")
    both = charged.isNotNull() & paid.isNotNull()
    return detail.groupBy("outtime", "courtid").agg(
        F.sum(charged).cast("double").alias("charged_total"),
        F.sum(paid).cast("double").alias("paid_total"),
        F.sum(F.when(both, charged - paid)).cast("double").alias("unpaid_total"),
        F.count(F.when(both & (paid < charged), 1)).alias("underpaid_stays"),
    )


def car_parking_labelled(spark: SparkSession, data_dir: Location) -> DataFrame:
    return labelled(spark, data_dir)


def car_parking_stoptime(spark: SparkSession, data_dir: Location) -> DataFrame:
    return stoptime(labelled(spark, data_dir))


def car_parking_intime(spark: SparkSession, data_dir: Location) -> DataFrame:
    return intime(labelled(spark, data_dir))


def car_parking_exitmode(spark: SparkSession, data_dir: Location) -> DataFrame:
    return exitmode(labelled(spark, data_dir))


def car_parking_parkingtype(spark: SparkSession, data_dir: Location) -> DataFrame:
    return parkingtype(labelled(spark, data_dir))


def car_parking_pay(spark: SparkSession, data_dir: Location) -> DataFrame:
    return pay(labelled(spark, data_dir))


def car_parking_energy(spark: SparkSession, data_dir: Location) -> DataFrame:
    return energy(labelled(spark, data_dir))


def car_parking_energy_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return energy(labelled(spark, data_dir, INCREMENTAL, run_date))


def car_parking_pay_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return pay(labelled(spark, data_dir, INCREMENTAL, run_date))


def car_parking_fee_gap(spark: SparkSession, data_dir: Location) -> DataFrame:
    return fee_gap(labelled(spark, data_dir))


def car_parking_daily_vehicles(spark: SparkSession, data_dir: Location) -> DataFrame:
    return daily_vehicles(labelled(spark, data_dir))


def car_parking_daily_vehicles_approx(spark: SparkSession, data_dir: Location) -> DataFrame:
    return daily_vehicles_approx(labelled(spark, data_dir))


def new_energy_share_by_court(spark: SparkSession, data_dir: Location) -> DataFrame:
    return new_energy_share(labelled(spark, data_dir))




# Reference SQL (DuckDB) for the parking reports, used by the tests.
_KEEP = sql_rules.all_present(*sql_rules.PARKING_REQUIRED)
_WINDOW = sql_rules.day_window("outtime", DEFAULT_RUN_DATE, previous_day(DEFAULT_RUN_DATE))
_DAY = sql_rules.day_part("outtime")
_ENERGY_KEYS = {"outtime": _DAY, "courtid": "courtid", "carnum": "carnum",
                "car_energy": sql_rules.plate_energy("carnum"), "car_sub_energy": sql_rules.plate_subtype("carnum")}
CAR_PARKING_STOPTIME_SQL = sql_rules.count_report(
    "car_parking", _KEEP, {"stopTimeLevel": sql_rules.stay_band("stoptime"), "courtid": "courtid"})
CAR_PARKING_INTIME_SQL = sql_rules.count_report(
    "car_parking", _KEEP, {"intimeLevel": sql_rules.entry_band("intime"), "courtid": "courtid"})
CAR_PARKING_EXITMODE_SQL = sql_rules.count_report(
    "car_parking", _KEEP, {"exitmodetext": "exitmodetext", "courtid": "courtid"})
CAR_PARKING_PARKINGTYPE_SQL = sql_rules.count_report(
    "car_parking", _KEEP, {"carporttypetext": "carporttypetext", "courtid": "courtid"})
CAR_PARKING_ENERGY_SQL = sql_rules.count_report("car_parking", _KEEP, _ENERGY_KEYS)
CAR_PARKING_ENERGY_INCREMENTAL_SQL = sql_rules.count_report("car_parking", f"{_KEEP} AND {_WINDOW}", _ENERGY_KEYS)
_PAY = (f"SELECT {_DAY} AS outtime, courtid, "
        f"CAST(SUM({sql_rules.amount('payedmoney')}) AS DOUBLE) AS payedmoney_total, "
        f"CAST(SUM({sql_rules.amount('consumemoney')}) AS DOUBLE) AS consumemoney_total "
        "FROM car_parking WHERE {where} GROUP BY 1, 2")
CAR_PARKING_PAY_SQL = _PAY.format(where=_KEEP)
CAR_PARKING_PAY_INCREMENTAL_SQL = _PAY.format(where=f"{_KEEP} AND {_WINDOW}")
CAR_PARKING_DAILY_VEHICLES_SQL = (
    f"SELECT {_DAY} AS outtime, courtid, COUNT(DISTINCT carnum) AS vehicles, COUNT(DISTINCT rowkey) AS stays "
    f"FROM car_parking WHERE {_KEEP} GROUP BY 1, 2")
NEW_ENERGY_SHARE_BY_COURT_SQL = (
    "SELECT outtime, courtid, COUNT(*) AS vehicles, "
    "COUNT(*) FILTER (WHERE length(carnum) > 7) AS new_energy, "
    "COUNT(*) FILTER (WHERE length(carnum) > 7 AND substring(carnum, 3, 1) = 'D') AS battery, "
    "COUNT(*) FILTER (WHERE length(carnum) > 7 AND substring(carnum, 3, 1) = 'F') AS hybrid, "
    "CAST(COUNT(*) FILTER (WHERE length(carnum) > 7) AS DOUBLE) / COUNT(*) AS new_energy_share "
    f"FROM (SELECT DISTINCT {_DAY} AS outtime, courtid, carnum FROM car_parking WHERE {_KEEP}) GROUP BY 1, 2")
CAR_PARKING_LABELLED_SQL = (
    f"SELECT rowkey, carnum, {sql_rules.plate_energy('carnum')} AS car_energy, "
    f"{sql_rules.plate_subtype('carnum')} AS car_sub_energy, {sql_rules.stay_band('stoptime')} AS stopTimeLevel, "
    f"{sql_rules.entry_band('intime')} AS intimeLevel, {_DAY} AS outtime, entermodetext, exitmodetext, "
    f"carporttypetext, consumemoney, payedmoney, courtid FROM car_parking WHERE {_KEEP}")
_CHARGED, _PAID = sql_rules.amount("consumemoney"), sql_rules.amount("payedmoney")
CAR_PARKING_FEE_GAP_SQL = (
    f"SELECT {_DAY} AS outtime, courtid, CAST(SUM({_CHARGED}) AS DOUBLE) AS charged_total, "
    f"CAST(SUM({_PAID}) AS DOUBLE) AS paid_total, "
    f"CAST(SUM(CASE WHEN {_CHARGED} IS NOT NULL AND {_PAID} IS NOT NULL THEN {_CHARGED} - {_PAID} END) AS DOUBLE) "
    "AS unpaid_total, "
    f"COUNT(*) FILTER (WHERE {_PAID} < {_CHARGED}) AS underpaid_stays "
    f"FROM car_parking WHERE {_KEEP} GROUP BY 1, 2")
