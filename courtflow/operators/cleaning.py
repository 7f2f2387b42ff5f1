"""Cleaning of the raw event tables before reporting.

Each event table has a rule: the columns that must be present (neither NULL
nor ''; white space counts as present), columns that must hold a list (text
starting with '['), and the time-text column that selects one day in an
incremental run.  All conditions are plain column predicates, so Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.functions.text import lit, present_sql, ref

FULL = "full"
INCREMENTAL = "incremental"
LIST_PREFIX = "["
EVENT_DAY = "event_day"  # the day under which a store keeps an event row
OTHER_DAYS = "other"  # there, all rows whose time text does not start with a day
LOAD_DATE = "load_date"  # the day for which an incremental run loads a row

# One run date, or the first and last of a range of them.
RunDates = Union[str, tuple[str, str]]


@dataclass(frozen=True)
class CleaningRule:
    """What a table's rows need before they are reported."""

    source: str
    required: tuple[str, ...]
    day_column: str
    list_columns: tuple[str, ...] = field(default=())

    def checks(self) -> list[tuple[str, str, str]]:
        """(column, rule name, passing predicate as SQL) for every check of the rule."""
        out = [(c, "non_empty", present_sql(ref(c))) for c in self.required]
        out += [(c, "list_prefix", list_text_sql(ref(c))) for c in self.list_columns]
        return out

    def keep_sql(self) -> str:
        return " AND ".join(check for _, _, check in self.checks())

    def keep(self) -> Column:
        """The predicate a row must pass."""
        return F.expr(self.keep_sql())


IC_CARD = CleaningRule(
    "ic_card",
    ("cardtype", "owneruuid", "ownertypetext", "courtid", "cardstatustext"),
    day_column="updatetime",
)
CAR_PARKING = CleaningRule(
    "car_parking",
    ("carporttypetext", "exitmodetext", "entermodetext", "stoptime", "intime", "outtime",
     "courtid", "carnum", "payedmoney"),
    day_column="outtime",
)
DEVICE_AUTH = CleaningRule(
    "device_auth",
    ("usertype", "courtuuid"),
    day_column="updatetime",
    list_columns=("devicename", "credencetype"),
)
DEVICE_ACCESS = CleaningRule(
    "device_access",
    ("userid", "usertype", "devicename", "updatetime", "courtuuid", "description"),
    day_column="updatetime",
)
RULES = {r.source: r for r in (IC_CARD, CAR_PARKING, DEVICE_AUTH, DEVICE_ACCESS)}


def list_text_sql(c: str) -> str:
    """True for text that starts with the list bracket '['."""
    return f"({c} IS NOT NULL AND startswith({c}, {lit(LIST_PREFIX)}))"


def previous_day(run_date: str) -> str:
    """The day before ``run_date`` (both yyyy-MM-dd)."""
    return (_dt.date.fromisoformat(run_date) - _dt.timedelta(days=1)).isoformat()


def next_day(day: str) -> str:
    """The day after ``day`` (both yyyy-MM-dd)."""
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()


def run_range(run_date: RunDates) -> tuple[str, str]:
    """The first and last run date."""
    return (run_date, run_date) if isinstance(run_date, str) else run_date


def load_range(run_date: RunDates) -> tuple[str, str]:
    """The first and last day that these run dates load."""
    first, last = run_range(run_date)
    return previous_day(first), previous_day(last)


def day_window_sql(c: str, run_date: RunDates) -> str:
    first, last = run_range(run_date)
    return f"{c} BETWEEN {lit(previous_day(first))} AND {lit(last)}"


def load_dates_sql(c: str, run_dates: tuple[str, str]) -> str:
    """The days of the range for which a time text is loaded, as an array.

    Text that starts with a day is loaded for that day, and a bare day also for the day
    before it.  Other text is compared with every day of the range.
    """
    first, last = load_range(run_dates)
    days = [first]
    while days[-1] < last:
        days.append(next_day(days[-1]))
    starts = ", ".join(map(lit, [*days, next_day(last)]))
    day = f"left({c}, 10)"
    bare = f"array(CAST(date_sub(CAST({day} AS DATE), 1) AS STRING), {day})"
    known = f"CASE WHEN length({c}) = 10 THEN {bare} ELSE array({day}) END"
    any_text = (f"filter(array({', '.join(map(lit, days))}), "
                f"d -> {c} BETWEEN d AND CAST(date_add(CAST(d AS DATE), 1) AS STRING))")
    return (f"filter(CASE WHEN {day} IN ({starts}) THEN {known} ELSE {any_text} END, "
            f"d -> d BETWEEN {lit(first)} AND {lit(last)})")


def day_tag(df: DataFrame) -> list[str]:
    """The column telling the day a row is loaded for, in runs over a range of days."""
    return [LOAD_DATE] if LOAD_DATE in df.columns else []


def day_window(c: str, run_date: str) -> Column:
    """The incremental window on time text: the previous day <= text <= run_date.

    Compared as text by code points, exactly as the daily load selects rows:
    every '<D> …' time is kept, as is a bare '<run_date>', while
    '<run_date> 00:00:00' sorts after the upper bound and is not.
    """
    return F.expr(day_window_sql(ref(c), run_date))


def changed_for(ts: str, run_date: RunDates) -> Column:
    """True for a timestamp on a day that these run dates load, as a half-open range the scan can use."""
    first, last = run_range(run_date)
    return F.expr(f"{ref(ts)} >= TIMESTAMP_NTZ {lit(previous_day(first) + ' 00:00:00')} "
                  f"AND {ref(ts)} < TIMESTAMP_NTZ {lit(last + ' 00:00:00')}")


def check_mode(mode: str) -> str:
    if mode not in (FULL, INCREMENTAL):
        raise ValueError(f"mode must be '{FULL}' or '{INCREMENTAL}', not {mode!r}")
    return mode


def clean(df: DataFrame, rule: CleaningRule, mode: str = FULL, run_date: RunDates | None = None) -> DataFrame:
    """Keep rows passing ``rule``; an incremental run also keeps only the window of ``run_date``.

    Over a range of run dates every row gets the ``load_date`` it is loaded for, and
    a row that two of them load appears twice.
    """
    cond = rule.keep_sql()
    if check_mode(mode) == INCREMENTAL:
        if run_date is None:
            raise ValueError("an incremental run needs run_date")
        cond += f" AND {day_window_sql(ref(rule.day_column), run_date)}"
        if EVENT_DAY in df.columns:  # tells the scan which days to read
            cond += f" AND ({day_window_sql(EVENT_DAY, run_date)} OR {EVENT_DAY} = {lit(OTHER_DAYS)})"
        if not isinstance(run_date, str):
            return df.where(cond).selectExpr("*", f"explode({load_dates_sql(ref(rule.day_column), run_date)}) AS {LOAD_DATE}")
    return df.where(cond).drop(EVENT_DAY)


def rejects(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Audit counts: per (source, column) the rows failing that check, all rows and kept rows.

    One pass over the table: each check becomes a conditional count, then the
    single aggregate row is unpivoted into one row per check.
    """
    checks = rule.checks()
    aggs = ["count(1) AS total_rows", f"count_if({rule.keep_sql()}) AS kept_rows"]
    aggs += [f"count_if(NOT ({check})) AS fail_{i}" for i, (_, _, check) in enumerate(checks)]
    totals = df.selectExpr(*aggs)
    rows = ", ".join(f"struct({lit(c)} AS column, {lit(name)} AS rule, fail_{i} AS failing_rows)"
                     for i, (c, name, _) in enumerate(checks))
    return totals.selectExpr(f"{lit(rule.source)} AS source", f"inline(array({rows}))", "total_rows", "kept_rows")


REJECTED_SCHEMA = "source string, row string, failed array<struct<column: string, rule: string>>"


def rejected_rows(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Rows the cleaning drops, one per dropped row: the row as JSON and the checks it failed."""
    failed = ", ".join(
        f"CASE WHEN NOT ({check}) THEN struct({lit(c)} AS column, {lit(name)} AS rule) END"
        for c, name, check in rule.checks())
    return (
        df.where(f"NOT ({rule.keep_sql()})")
        .selectExpr(f"{lit(rule.source)} AS source", "to_json(struct(*)) AS row",
                    f"filter(array({failed}), x -> x IS NOT NULL) AS failed")
    )


def audit_counts(quarantine: DataFrame, rules: list[CleaningRule], totals: DataFrame) -> DataFrame:
    """The audit counts of ``rejects`` for several tables, from their dropped rows and row counts.

    ``quarantine`` holds ``rejected_rows`` of every table; ``totals`` has one
    (source, total_rows) row per table.  Only the (usually small) quarantine
    is aggregated, so auditing costs the one pass over each table that writes
    its dropped rows.
    """
    spark = quarantine.sparkSession
    checks = spark.createDataFrame(
        [(r.source, c, name) for r in rules for c, name, _ in r.checks()],
        "source string, column string, rule string")
    failing = (quarantine.selectExpr("source", "inline(failed)").groupBy("source", "column", "rule")
               .agg(F.count(F.lit(1)).alias("failing_rows")))
    dropped = quarantine.groupBy("source").agg(F.count(F.lit(1)).alias("dropped"))
    return (
        checks.join(failing, ["source", "column", "rule"], "left")
        .join(dropped, "source", "left")
        .join(totals, "source", "inner")
        .select("source", "column", "rule",
                F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"),
                F.col("total_rows").cast("bigint").alias("total_rows"),
                (F.col("total_rows") - F.coalesce("dropped", F.lit(0))).cast("bigint").alias("kept_rows"))
    )
