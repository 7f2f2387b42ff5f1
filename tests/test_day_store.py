"""Event tables kept by day: same reports as from the tables, read from few days."""

from __future__ import annotations

import contextlib
import io
import re
import uuid
from collections import Counter

import pytest

from courtflow.operators.cleaning import RULES
from courtflow.plans import jobs
from courtflow.sources.day_store import DayStore, day_text
from courtflow.sources.tables import read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def store(spark, odd):
    store = DayStore(spark, "events_" + uuid.uuid4().hex[:8])
    held = jobs.event_day_store_job(spark, odd, store)
    want = Counter()
    for name in RULES:
        want.update((name, r[0]) for r in read_table(spark, odd, name).select(day_text(name)).collect())
    assert {(r.source, r.day): r.row_count for r in held.collect()} == want
    return store


def test_reloading_a_day_replaces_that_day_only(spark, odd, store):
    before = rows(store.contents())
    cut = read_table(spark, odd, "ic_card")
    for day in ("2024-02-14", "", None, "2024/02/14"):
        store.load_day("ic_card", cut.limit(0), day)
        left = rows(store.contents())
        assert left == Counter({k: n for k, n in before.items() if k[:2] != ("ic_card", day)})
        store.load_day("ic_card", cut, day)
        assert rows(store.contents()) == before
