"""Mined negatives against a comparison of all rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, leaf string"


def vectors(clusters: int) -> list[tuple]:
    """Made-up vectors of whole numbers around a few centres, with ties, copies and rows that take no part."""
    pick = random.Random(clusters)
    centres = [[pick.randint(-60, 60) for _ in range(6)] for _ in range(clusters)]
    rows = [(i, pick.choice([1, 1, 1, 2, 3]), [float(c + pick.randint(-4, 4)) for c in pick.choice(centres)]) for i in range(900)]
    rows += [(900 + i, 1 + i % 2, rows[0][2]) for i in range(200)] + [rows[40], rows[41], (1100, 7, [1.0] * 6), (1110, 1, [0.0] * 6)]
    rows += [(1200, None, [1.0] * 6), (1201, 1, None), (1202, 1, [1.0, None] * 3), (1203, 2, [float("nan")] * 6),
             (1204, 1, [float("inf")] * 6), (1205, 1, [5.0]), (1206, 1, []), (None, 1, [1.0] * 6)]
    return rows


def brute(rows: list[tuple], window: tuple[int, int]) -> Counter:
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and len(r[2]) == 6 and all(x is not None and abs(x) < 1e9 for x in r[2])]
    found = Counter()
    for i, anchor in enumerate(rows):
        if anchor[0] % 20:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1]) for j, r in enumerate(rows) if j != i)
        for best, positive, _ in [s for s in scored if s[2] == anchor[1]][:5]:
            inside = [s for s in scored if s[2] != anchor[1] and window[0] * -best <= 100 * -s[0] <= window[1] * -best]
            found.update((anchor[0], positive, rank, s[1], -best, -s[0]) for rank, s in enumerate(inside[:10], 1))
    return found


@pytest.mark.parametrize(("clusters", "leaf_rows", "window"), [(5, 20, (30, 90)), (60, 50, (30, 90)), (60, 10**6, (80, 120))])
def test_negatives_equal_brute_force(spark, clusters, leaf_rows, window):
    data = vectors(clusters)
    rows = spark.createDataFrame([(*r, 1, "x") for r in data], SCHEMA).repartition(3)
    found = hard_negatives.mine(rows, F.col("vec_id") % 20 == 0, window=window, sample_rows=300, leaf_rows=leaf_rows).collect()
    wanted = brute(data, window)
    assert len(wanted) > 500 and Counter(map(tuple, found)) == wanted


def test_far_leaves_are_left_out(spark):
    rows = spark.createDataFrame([(*r, 1, "x") for r in vectors(5)], SCHEMA).where("vec_id < 900")
    rows = rows.selectExpr("vec_id AS row", "vec_id AS id", "bigint(label) AS label", "CAST(embedding AS array<double>) AS vector")
    index = hard_negatives.build(rows, 300, 20)
    query = index.vectors[:1]
    own = float((query @ query.T)[0, 0])
    reached = [leaf for leaf, _ in index.tree.reach(query, np.array([0.98 * own]), np.array([1.02 * own]))]
    assert index.tree.leaves > 20 and 0 < len(reached) < index.tree.leaves / 2


def test_tables_without_usable_rows(spark):
    rows = spark.createDataFrame([(1, 1, None, 1, "x"), (2, None, [1.0], 1, "x"), (100, 1, [], 1, "x")], SCHEMA)
    for table in (rows, rows.limit(0)):
        assert hard_negatives.mine(table, F.lit(True)).count() == 0


def test_queries_are_not_gathered_on_the_driver(spark, capsys):
    rows = spark.createDataFrame([(*r, 1, "x") for r in vectors(5)], SCHEMA)
    hard_negatives.mine(rows, F.col("vec_id") % 20 == 0, sample_rows=300).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
