"""Payment reports: daily counts and amounts per community and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import labels
from courtflow.operators import payments
from courtflow.operators.cleaning import FULL, INCREMENTAL, RunDates, changed_for, check_mode, previous_day
from courtflow.plans import DEFAULT_RUN_DATE, sql_rules
from courtflow.sources.tables import Location, read_table


def records(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    """Payment records; an incremental run keeps the payments made on the day before ``run_date``."""
    df = read_table(spark, data_dir, "payment_record")
    if check_mode(mode) == INCREMENTAL:
        df = df.where(changed_for("pay_time", run_date))
    return df


def orders(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "payment_order")


def daily(spark: SparkSession, data_dir: Location, mode: str = FULL, run_date: RunDates = DEFAULT_RUN_DATE) -> DataFrame:
    """Joined payments per day, community and raw payment code (both measures)."""
    return payments.daily_payments(records(spark, data_dir, mode, run_date), orders(spark, data_dir))


def payment_join_detail(spark: SparkSession, data_dir: Location) -> DataFrame:
    return payments.join_detail(records(spark, data_dir), orders(spark, data_dir))


def payment_times(spark: SparkSession, data_dir: Location) -> DataFrame:
    return payments.payment_times(daily(spark, data_dir))


def payment_money(spark: SparkSession, data_dir: Location) -> DataFrame:
    return payments.payment_money(daily(spark, data_dir))


def payment_times_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return payments.payment_times(daily(spark, data_dir, INCREMENTAL, run_date))


def payment_money_incremental(spark: SparkSession, data_dir: Location, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return payments.payment_money(daily(spark, data_dir, INCREMENTAL, run_date))


def payment_unmatched(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Payments with no order and orders with no payment, counted per community or pay day."""
    return payments.unmatched(records(spark, data_dir), orders(spark, data_dir))


def label_payment_type(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Every payment order with its payment type name."""
    return orders(spark, data_dir).select(
        "out_trade_no", "payment_type", labels.payment_type("payment_type").alias("payment_type_name")
    )


def province_summary(daily_payments: DataFrame, courts: DataFrame) -> DataFrame:
    """Payments and amounts per normalised province and day.

    Payments are first reduced to one row per (community, day), so the join
    to the community list and the final grouping touch only that summary.
    Pairs whose community is not listed get province NULL.
    """
    per_court = daily_payments.groupBy("court_uuid", "pay_date").agg(
        F.sum("total_times").alias("payments"), F.sum("total_amount").alias("amount")
    )
    provinces = courts.select(F.col("uuid").alias("court_uuid"), labels.province("province").alias("province"))
    return (
        per_court.join(provinces, "court_uuid", "left")
        .groupBy("province", "pay_date")
        .agg(F.sum("payments").cast("bigint").alias("payments"),
             F.sum("amount").cast("decimal(20,2)").alias("amount"))
    )


def province_payment_summary(spark: SparkSession, data_dir: Location) -> DataFrame:
    return province_summary(daily(spark, data_dir), read_table(spark, data_dir, "base_court"))


# Reference SQL (DuckDB) for the payment reports, used by the tests.
_PAIRS = "payment_record r JOIN payment_order o ON r.out_trade_no = o.out_trade_no"
_D = previous_day(DEFAULT_RUN_DATE)
_ON_D = f"r.pay_time >= TIMESTAMP '{_D} 00:00:00' AND r.pay_time < TIMESTAMP '{DEFAULT_RUN_DATE} 00:00:00'"
_TIMES = (f"SELECT pay_date, court_uuid, {sql_rules.payment_type('code')} AS payment_type, total_times FROM ("
          f"SELECT {sql_rules.date_text('r.pay_time')} AS pay_date, o.court_uuid, o.payment_type AS code, "
          f"COUNT(*) AS total_times FROM {_PAIRS} WHERE {{where}} GROUP BY 1, 2, 3)")
_MONEY = (f"SELECT pay_date, court_uuid, {sql_rules.payment_type('code')} AS payment_type, "
          "CAST(total AS DECIMAL(10,2)) AS total_money FROM ("
          f"SELECT {sql_rules.date_text('r.pay_time')} AS pay_date, o.court_uuid, o.payment_type AS code, "
          f"SUM({sql_rules.amount('r.total_amount')}) AS total FROM {_PAIRS} WHERE {{where}} GROUP BY 1, 2, 3)")
PAYMENT_TIMES_SQL = _TIMES.format(where="TRUE")
PAYMENT_MONEY_SQL = _MONEY.format(where="TRUE")
PAYMENT_TIMES_INCREMENTAL_SQL = _TIMES.format(where=_ON_D)
PAYMENT_MONEY_INCREMENTAL_SQL = _MONEY.format(where=_ON_D)
PAYMENT_JOIN_DETAIL_SQL = (
    f"SELECT r.out_trade_no, r.pay_time, r.total_amount, o.payment_type, o.court_uuid FROM {_PAIRS}")
PROVINCE_PAYMENT_SUMMARY_SQL = (
    f"SELECT CASE WHEN c.uuid IS NULL THEN NULL ELSE {sql_rules.province('c.province')} END AS province, "
    f"{sql_rules.date_text('r.pay_time')} AS pay_date, COUNT(*) AS payments, "
    f"CAST(SUM({sql_rules.amount('r.total_amount')}) AS DECIMAL(20,2)) AS amount "
    f"FROM {_PAIRS} LEFT JOIN base_court c ON c.uuid = o.court_uuid GROUP BY 1, 2")
LABEL_PAYMENT_TYPE_SQL = (
    f"SELECT out_trade_no, payment_type, {sql_rules.payment_type('payment_type')} AS payment_type_name "
    "FROM payment_order")
PAYMENT_UNMATCHED_SQL = (
    "SELECT 'payment_without_order' AS kind, CAST(NULL AS VARCHAR) AS court_uuid, "
    f"{sql_rules.date_text('r.pay_time')} AS pay_date, COUNT(*) AS rows FROM payment_record r "
    "WHERE NOT EXISTS (SELECT 1 FROM payment_order o WHERE o.out_trade_no = r.out_trade_no) GROUP BY 3 "
    "UNION ALL SELECT 'order_without_payment', o.court_uuid, CAST(NULL AS VARCHAR), COUNT(*) FROM payment_order o "
    "WHERE NOT EXISTS (SELECT 1 FROM payment_record r WHERE r.out_trade_no = o.out_trade_no) GROUP BY 2")
