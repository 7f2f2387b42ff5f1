"""Operators against brute force on small rows built here, odd rows included."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import types as T
from courtflow.operators.merge import KeyedTable, merge_by_key
from courtflow.plans import devices, labels, parking


def _int_list(text):
    """The credential list as JSON ints, or None when it is not such an array."""
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, list) or any(x is not None and (isinstance(x, bool) or not isinstance(x, int)) for x in v):
        return None
    if any(x is not None and not -2**31 <= x < 2**31 for x in v):
        return None
    return v


KINDS = {2: "卡片", 3: "卡片", 5: "车牌", 6: "指纹", 7: "人脸", 8: "二维码", 9: "蓝牙", 10: "密码", 12: "NFC"}


def _kind(code):
    return None if code is None else KINDS.get(code, "其他")


def test_credential_codes_match_json_reading(spark, odd):
    rows = pq.read_table(f"{odd}/device_auth.parquet").to_pylist()
    want = Counter()
    for r in rows:
        for code in _int_list(r["credencetype"]) or []:
            want[(r["rowkey"], code, _kind(code))] += 1
    got = Counter(tuple(r) for r in labels.label_credential_type(spark, odd).collect())
    assert got == want


def test_credential_label_counts_rows_once_per_kind(spark, odd):
    rows = pq.read_table(f"{odd}/device_auth.parquet").to_pylist()
    groups = {}
    for r in rows:
        keep = (r["usertype"] not in (None, "") and r["courtuuid"] not in (None, "")
                and (r["devicename"] or "").startswith("[") and (r["credencetype"] or "").startswith("["))
        if not keep:
            continue
        for code in _int_list(r["credencetype"]) or []:
            groups.setdefault((_kind(code), r["courtuuid"]), set()).add(r["rowkey"])
    want = {k: len(v) for k, v in groups.items()}
    got = {(r.credencetype, r.courtuuid): r.countNum for r in
           devices.device_auth_credential_label(spark, odd).collect()}
    assert got == want


def test_approximate_counts_stay_within_five_percent(spark, sf001):
    exact = {(r.devicename, r.updatetimeDay, r.courtuuid): r.countNum
             for r in devices.device_access_devicetype(spark, sf001).collect()}
    approx = {(r.devicename, r.updatetimeDay, r.courtuuid): r.countNum
              for r in devices.device_access_devicetype_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    exact_v = {(r.outtime, r.courtid): r.vehicles for r in parking.car_parking_daily_vehicles(spark, sf001).collect()}
    approx_v = {(r.outtime, r.courtid): r.vehicles
                for r in parking.car_parking_daily_vehicles_approx(spark, sf001).collect()}
    assert exact_v.keys() == approx_v.keys()
    assert all(abs(approx_v[k] - v) <= 0.05 * v for k, v in exact_v.items())


SCHEMA = T.StructType([T.StructField("uuid", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("update_time", T.StringType())])


def test_merge_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "old", "2024-01-01"), ("b", "keep", "2024-01-01")], SCHEMA)
    updates = spark.createDataFrame([("a", "new", "2024-01-02"), ("c", "added", "2024-01-02")], SCHEMA)
    once = merge_by_key(target, updates, ["uuid"])
    twice = merge_by_key(once, updates, ["uuid"])
    want = {("a", "new", "2024-01-02"), ("b", "keep", "2024-01-01"), ("c", "added", "2024-01-02")}
    assert {tuple(r) for r in once.collect()} == want
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())


def test_keyed_table_takes_the_latest_change_per_key(spark):
    table = KeyedTable(spark, SCHEMA, ["uuid"])
    table.merge(spark.createDataFrame([("a", "day1", "2024-01-01"), ("a", "day3", "2024-01-03"),
                                       ("b", "day2", "2024-01-02")], SCHEMA), order_col="update_time")
    table.merge(spark.createDataFrame([("b", "day4", "2024-01-04")], SCHEMA), order_col="update_time")
    table.merge(spark.createDataFrame([("b", "day4", "2024-01-04")], SCHEMA), order_col="update_time")
    assert {tuple(r) for r in table.current().collect()} == {("a", "day3", "2024-01-03"), ("b", "day4", "2024-01-04")}


def test_audit_from_quarantine_equals_direct_counts(spark, odd):
    from courtflow.operators.cleaning import RULES, audit_counts, rejected_rows, rejects
    from courtflow.sources.tables import read_table

    for source, rule in RULES.items():
        table = read_table(spark, odd, source)
        totals = spark.createDataFrame([(source, table.count())], "source string, total_rows bigint")
        direct = Counter(tuple(r) for r in rejects(table, rule).collect())
        derived = Counter(tuple(r) for r in audit_counts(rejected_rows(table, rule), [rule], totals).collect())
        assert derived == direct, source
