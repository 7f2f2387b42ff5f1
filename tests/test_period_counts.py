"""Counts for any span of days from daily state: equal to a full recount, and days stay independent."""

from __future__ import annotations

import datetime
import random
import uuid
from collections import defaultdict

import pytest

from courtflow.plans import periods
from courtflow.sources.period_counts import PeriodCounts
from tests.compare import assert_same, duck

SCHEMA = "kind string, court_uuid string, event_day date, rowkey string, visitor string"


def fresh(spark) -> PeriodCounts:
    return PeriodCounts(spark, "periods_" + uuid.uuid4().hex[:8])


def day(n: int) -> datetime.date:
    return datetime.date(2024, 2, 26) + datetime.timedelta(n)


def recount(rows, spans):
    sets = defaultdict(lambda: [set(), set(), set(), set()])
    for kind, court, when, rowkey, visitor in rows:
        for first, last in spans:
            if court is not None and when is not None and first <= when.isoformat() <= last:
                held = sets[court, first, last]
                at = ("passages", "exits").index(kind)
                held[at].add(visitor)
                held[at + 2].add(rowkey)
    return {key: tuple(len(s - {None}) for s in held) for key, held in sets.items()}


def report(counts, spans):
    return {(r.court_uuid, r.first_day.isoformat(), r.last_day.isoformat()): (r.people, r.vehicles, r.passages, r.exits)
            for r in counts.report(spans).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_equals_a_recount_in_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(periods.court_period_report_job(spark, data_dir, fresh(spark)), duck(data_dir), periods.COURT_PERIOD_REPORT_SQL)


def test_days_loaded_late_again_or_empty(spark):
    # Made-up visits: people and row ids come back on other days; some values are missing.
    draw = random.Random(5)
    rows = [(draw.choice(["passages", "exits"]), draw.choice(["a", "a", "b", None]), draw.choice([day(n) for n in range(6)] + [None]),
             draw.choice([None, *map(str, range(300))]), draw.choice([None, "x", *map(str, range(90))])) for _ in range(900)]
    rows.append(("exits", "lonely", day(1), None, None))
    spans = [(day(a).isoformat(), day(b).isoformat()) for a in range(6) for b in range(a, 6)]
    counts = fresh(spark)
    frame = spark.createDataFrame(rows, SCHEMA)
    for n in (4, 0, 5, 1):  # not in the order of the calendar
        counts.load_day(frame, day(n).isoformat())
    loaded = [r for r in rows if r[2] in (day(4), day(0), day(5), day(1))]
    assert report(counts, spans) == recount(loaded, spans)

    numbers = {tuple(r) for r in spark.table(counts.numbers).collect()}
    other_days = spark.table(counts.state).where(f"event_day <> '{day(4)}'")
    before = {tuple(r) for r in other_days.collect()}
    counts.load_day(frame, day(4).isoformat())
    assert {tuple(r) for r in spark.table(counts.numbers).collect()} == numbers
    assert {tuple(r) for r in other_days.collect()} == before

    counts.load(frame)
    assert report(counts, [*spans, spans[0]]) == recount(rows, spans)
    assert len({(r.measure, r.court_uuid, r.part, r.place) for r in spark.table(counts.numbers).collect()}) \
        == spark.table(counts.numbers).count()
    counts.load_day(frame.limit(0), day(2).isoformat())
    assert report(counts, spans) == recount([r for r in rows if r[2] != day(2)], spans)


def test_more_visitors_than_one_bitmap_holds(spark):
    people = 70000
    frame = spark.range(2 * people).selectExpr(
        "'passages' AS kind", "'big' AS court_uuid", f"date_add(DATE'2024-03-01', int(id DIV {people})) AS event_day",
        "string(id) AS rowkey", f"string(id % {people} + (id DIV {people}) * 1000) AS visitor")
    counts = fresh(spark)
    counts.load(frame)
    assert report(counts, [("2024-03-01", "2024-03-02")]) == {
        ("big", "2024-03-01", "2024-03-02"): (people + 1000, 0, 2 * people, 0)}


def test_no_periods_is_an_error(spark):
    with pytest.raises(ValueError):
        fresh(spark).report([])
