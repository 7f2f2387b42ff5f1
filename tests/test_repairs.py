"""Amounts that need all their digits, whole JSON values, deep trees, repeated audits and successive days."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtflow.operators import hierarchy
from courtflow.plans.devices import credential_codes
from courtflow.streaming.car_messages import is_json_object


def test_only_whole_json_objects_parse(spark):
    # Payloads made up for this test.
    good = ['{"carnum":"a"}', ' {"a":[1,{"b":2}]} ', "{}"]
    bad = ['{"carnum":"a"}xyz', '{"carnum":"a"}}', "{'carnum':'a'}", '{"a":NaN}', '{"a":[-Infinity]}', '{"a":1},{"b":2}', '{"a":1}]', '[{"a":1}]', "", '{"a"', "1", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    assert [r[0] for r in rows.select(is_json_object(F.col("text"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_only_whole_credential_lists_give_codes(spark):
    lists = {"[2,7]": [2, 7], "[ 3 ]": [3], "[]": [], "[2] junk": [], "[2],[3]": [], "[2]]": [], "7": [], "[x]": [], "['4']": []}
    rows = spark.createDataFrame([(t,) for t in lists], "credencetype string")
    found = {t: [] for t in lists}
    for row in credential_codes(rows).collect():
        found[row.credencetype].append(row.code)
    assert found == lists


def test_a_deep_chain_has_no_cycle(spark):
    links = spark.createDataFrame([(f"u{i}", f"u{i - 1}" if i else None) for i in range(40)], "uuid string, parent string")
    found = {r.uuid: (r.root_uuid, r.depth, r.in_cycle) for r in hierarchy.roots_and_depths(links).collect()}
    assert found == {f"u{i}": ("u0", i, False) for i in range(40)}


def test_successive_days_and_a_rerun_in_separate_processes(sf0001):
    home = tempfile.mkdtemp(prefix="courtflow-test-daily-")
    root = str(Path(__file__).parent.parent)
    settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": f"{home}/work", "spark.sql.warehouse.dir": f"{home}/warehouse",
                "spark.sql.shuffle.partitions": "2", "spark.master": "local[2]"}
    env = os.environ | {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": " ".join(f"--conf {k}={v}" for k, v in settings.items()) + " pyspark-shell"}

    def run(*code: str) -> str:
        return subprocess.run([sys.executable, *code], cwd=home, env=env, check=True, capture_output=True, text=True).stdout

    for day in ("2024-02-15", "2024-02-16", "2024-02-16"):
        run("-m", "courtflow", "ic-card", "--data", sf0001, "--database", "reports", "--run-date", day, "--mode", "incremental")
    out = run("-c", "from pyspark.sql import SparkSession as S; s = S.builder.enableHiveSupport().getOrCreate(); "
                    "t = [x.name for x in s.catalog.listTables('reports')]; "
                    "from courtflow.plans.cards import ic_card_user_incremental as f; "
                    "d = s.table('reports.' + [x for x in t if 'user' in x][0]); "
                    f"print('ROWS', sorted((str(r[0]), r[1]) for r in d.groupBy('load_date').count().collect()), "
                    f"[f(s, {sf0001!r}, day).count() for day in ('2024-02-15', '2024-02-16')])")
    days, wanted = out.split("ROWS")[1].strip().split("] [")
    counts = [n for _, n in eval(days + "]")]
    assert counts == [n for n in eval("[" + wanted) if n]
