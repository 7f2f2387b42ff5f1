"""Stream jobs: exactly-once across restarts, compared with brute force over the stored topic."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq

from courtflow.streaming import car_messages as cm
from courtflow.streaming import runs


def _split_topic(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy the stored topic into ``parts`` files, so a stream can stop and resume between them."""
    table = pq.read_table(f"{data_dir}/car_messages.parquet")
    staging = tempfile.mkdtemp(prefix="topic-")
    files = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(staging, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _messages(data_dir):
    return pq.read_table(f"{data_dir}/car_messages.parquet").to_pylist()


def _text(b):
    return None if b is None else b.decode("utf-8")


def _payload(v):
    try:
        obj = json.loads(v)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _run_in_two_goes(spark, data_dir, start_job):
    """Stream half the topic files, stop, add the rest, resume on the same checkpoint, then resume again."""
    staging, files = _split_topic(data_dir, 4)
    source = tempfile.mkdtemp(prefix="topic-src-")
    work = tempfile.mkdtemp(prefix="stream-")
    ckpt = os.path.join(work, "checkpoint")
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    cm.run_until_caught_up(start_job(cm.file_source(spark, source, "*.parquet", 1), work, ckpt))
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    cm.run_until_caught_up(start_job(cm.file_source(spark, source, "*.parquet", 1), work, ckpt))
    cm.run_until_caught_up(start_job(cm.file_source(spark, source, "*.parquet", 1), work, ckpt))
    return work


def test_tail_delivers_each_message_once(spark, sf001):
    work = _run_in_two_goes(
        spark, sf001, lambda s, w, c: cm.tail_job(s, os.path.join(w, "out"), c, available_now=True))
    got = Counter(tuple(r) for r in spark.read.parquet(os.path.join(work, "out"))
                  .select("partition", "offset", "key", "value").collect())
    want = Counter((m["partition"], m["offset"], _text(m["key"]), _text(m["value"])) for m in _messages(sf001))
    assert got == want


def test_topic_stored_as_a_folder_of_files(spark, sf0001):
    staging, files = _split_topic(sf0001, 3)
    os.mkdir(os.path.join(staging, "car_messages.parquet"))
    for f in files:
        os.link(f, os.path.join(staging, "car_messages.parquet", os.path.basename(f)))
    want = Counter((m["partition"], m["offset"], _text(m["key"]), _text(m["value"])) for m in _messages(sf0001))
    for folder in (staging, sf0001):
        got = runs.car_message_stream_job(spark, folder).select("partition", "offset", "key", "value")
        assert Counter(map(tuple, got.collect())) == want


def test_parse_and_quarantine(spark, odd):
    work = _run_in_two_goes(spark, odd, lambda s, w, c: cm.parse_job(
        s, os.path.join(w, "events"), os.path.join(w, "bad"), c, available_now=True))
    events = cm.AttemptLog(os.path.join(work, "events")).read(spark, cm.GATE_EVENT_SCHEMA)
    bad = cm.AttemptLog(os.path.join(work, "bad")).read(spark, cm.QUARANTINE_SCHEMA)
    got = Counter((r.partition, r.offset, r.carnum, r.event) for r in events.collect())
    want, want_bad = Counter(), Counter()
    for m in _messages(odd):
        p = _payload(_text(m["value"]))
        if p is None:
            want_bad[(m["partition"], m["offset"])] += 1
        else:
            want[(m["partition"], m["offset"], p.get("carnum"), p.get("event"))] += 1
    assert got == want
    assert Counter((r.partition, r.offset) for r in bad.collect()) == want_bad


def test_replayed_batch_is_read_once(spark):
    log = cm.AttemptLog(tempfile.mkdtemp(prefix="attempts-"))
    batch = spark.createDataFrame([("a", 1)], "k string, n int")
    log.write(batch, 0)
    log.write(batch, 0)
    log.write(spark.createDataFrame([("b", 2)], "k string, n int"), 1)
    got = Counter(tuple(r) for r in log.read(spark, batch.schema).collect())
    assert got == Counter({("a", 1, 0): 1, ("b", 2, 1): 1})


def test_first_delivery_and_daily_counts(spark, odd):
    work = _run_in_two_goes(spark, odd, lambda s, w, c: cm.dedup_job(
        s, os.path.join(w, "out"), c, available_now=True, compact_every=2))
    got = {(r.key, r.value): (r.timestamp, r.partition, r.offset)
           for r in cm.first_delivery_log(os.path.join(work, "out")).read(spark).collect()}
    want = {}
    for m in _messages(odd):
        if m["value"] is None:
            continue
        k = (_text(m["key"]), _text(m["value"]))
        cand = (m["timestamp"].replace(tzinfo=None), m["partition"], m["offset"])
        want[k] = min(want.get(k, cand), cand)
    assert {k: (v[0].replace(tzinfo=None), v[1], v[2]) for k, v in got.items()} == want

    work = _run_in_two_goes(spark, odd, lambda s, w, c: cm.daily_counts_job(
        s, os.path.join(w, "out"), c, available_now=True, compact_every=2))
    assert os.path.isdir(os.path.join(work, "out", "_snapshots"))
    got_counts = {(r.courtid, r.event_day, r.event): r.events
                  for r in cm.daily_count_log(os.path.join(work, "out")).read(spark).collect()}
    want_counts = Counter()
    for key, value in {(m["key"], m["value"]) for m in _messages(odd)}:
        p = _payload(_text(value))
        if p is None or p.get("courtid") is None or p.get("event") is None or p.get("eventtime") is None:
            continue
        want_counts[(p["courtid"], p["eventtime"][:10], p["event"])] += 1
    assert got_counts == dict(want_counts)


def test_stay_pairs_match_a_sorted_walk(spark, sf001):
    from courtflow.streaming.runs import car_stream_stay_pairs

    got = Counter((r.carnum, r.courtid, r.in_time, r.out_time) for r in car_stream_stay_pairs(spark, sf001).collect())
    firsts = {}
    for m in _messages(sf001):
        if m["value"] is None:
            continue
        k = (m["key"], m["value"])
        cand = (m["timestamp"], m["partition"], m["offset"])
        firsts[k] = min(firsts.get(k, cand), cand)
    by_key = {}
    for (key, value), (_, part, off) in firsts.items():
        p = _payload(_text(value))
        if p is None or any(p.get(f) is None for f in ("carnum", "courtid", "event", "eventtime")):
            continue
        by_key.setdefault((p["carnum"], p["courtid"]), []).append((p["eventtime"], part, off, p["event"]))
    want = Counter()
    for (plate, court), evs in by_key.items():
        evs.sort()
        for i, (t, _, _, ev) in enumerate(evs):
            if ev != "in":
                continue
            want[(plate, court, t, next((later[0] for later in evs[i + 1:] if later[3] == "out"), None))] += 1
    assert got == want


def test_entries_in_a_row_share_the_next_exit(spark):
    """Made-up events of one plate, over several hours."""
    times = [("in", "08:00"), ("in", "08:30"), ("in", "10:00"), ("out", "12:00"), ("out", "12:30"), ("in", "12:40")]
    events = spark.createDataFrame(
        [("A", "c", e, "g", f"2024-01-01 {t}:00", None, 0, i) for i, (e, t) in enumerate(times)],
        "carnum string, courtid string, event string, gate string, eventtime string, payedmoney string, partition int, offset long")
    got = {r.in_time[11:16]: r.out_time and r.out_time[11:16] for r in cm.stay_pairs(events).collect()}
    assert got == {"08:00": "12:00", "08:30": "12:00", "10:00": "12:00", "12:40": None}


def test_occupancy_fills_quiet_hours(spark):
    """Made-up counts of two communities."""
    moves = spark.createDataFrame(
        [("a", "2024-01-01 22", 3, 1), ("a", "2024-01-02 01", 0, 4), ("b", "2024-01-01 05", 1, 0)], cm.HOURLY_MOVE_SCHEMA)
    assert sorted((r.courtid, r.hour[8:], r.vehicles_inside) for r in cm.occupancy(moves).collect()) == [
        ("a", "01 22", 2), ("a", "01 23", 2), ("a", "02 00", 2), ("a", "02 01", -2), ("b", "01 05", 1)]


def test_occupancy_counts_every_distinct_event(spark, sf001):
    from courtflow.streaming.runs import car_stream_occupancy

    want = Counter()
    for key, value in {(m["key"], m["value"]) for m in _messages(sf001) if m["value"] is not None}:
        p = _payload(_text(value))
        if p and p.get("courtid") and p.get("event") in ("in", "out"):
            try:
                datetime.strptime(p.get("eventtime") or "", "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            want[p["courtid"], p["eventtime"][:13], p["event"]] += 1
    got = car_stream_occupancy(spark, sf001).collect()
    assert want == Counter({(r.courtid, r.hour, e): n for r in got for e, n in (("in", r.entries), ("out", r.exits)) if n})



def test_preview_keeps_the_first_ten_of_every_batch(spark, sf001):
    staging, files = _split_topic(sf001, 3)
    work = tempfile.mkdtemp(prefix="preview-")
    cm.run_until_caught_up(cm.preview_job(cm.file_source(spark, staging, "*.parquet", 1),
                                          os.path.join(work, "out"), os.path.join(work, "ckpt"), available_now=True))
    got = cm.AttemptLog(os.path.join(work, "out")).read(spark, cm.PREVIEW_SCHEMA)
    per_batch = {}
    for r in got.collect():
        per_batch.setdefault(r.batch_id, set()).add((r.partition, r.offset))
    want = []
    for f in files:
        table = pq.read_table(f).to_pylist()
        want.append(set(sorted((m["partition"], m["offset"]) for m in table)[:10]))
    assert sorted(map(sorted, per_batch.values())) == sorted(map(sorted, want))


def test_five_second_trigger_then_resume(spark, sf001):
    staging, files = _split_topic(sf001, 2)
    source = tempfile.mkdtemp(prefix="topic-src-")
    os.link(files[0], os.path.join(source, os.path.basename(files[0])))
    work = tempfile.mkdtemp(prefix="tail-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    query = cm.tail_job(cm.file_source(spark, source, "*.parquet"), out, ckpt)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    os.link(files[1], os.path.join(source, os.path.basename(files[1])))
    cm.run_until_caught_up(cm.tail_job(cm.file_source(spark, source, "*.parquet"), out, ckpt, available_now=True))
    got = Counter((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == Counter((m["partition"], m["offset"]) for m in _messages(sf001))


def test_command_line_stream_tail(spark, sf001):
    from courtflow.__main__ import main

    work = tempfile.mkdtemp(prefix="cli-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for _ in range(2):
        assert main(["stream-tail", "--source-folder", sf001, "--output", out, "--checkpoint", ckpt,
                     "--available-now"]) == 0
    got = Counter((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == Counter((m["partition"], m["offset"]) for m in _messages(sf001))


def test_command_line_stream_counts_resume_from_stored_state(spark, sf001):
    from courtflow.__main__ import main
    from courtflow.streaming.runs import car_stream_daily_counts

    want = Counter(tuple(r) for r in car_stream_daily_counts(spark, sf001).collect())
    work = tempfile.mkdtemp(prefix="cli-counts-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for _ in range(2):
        assert main(["stream-counts", "--source-folder", sf001, "--output", out, "--checkpoint", ckpt,
                     "--available-now"]) == 0
    assert Counter(tuple(r) for r in cm.daily_count_log(out).read(spark).collect()) == want
    state = [name for _, _, names in os.walk(os.path.join(ckpt, "state")) for name in names]
    assert any(name.endswith(".zip") or name.endswith(".changelog") for name in state)


def test_numbers_in_payloads_keep_their_digits(spark):
    # Made-up payloads: amounts sent as JSON numbers, beside digits and quotes inside strings.
    long = "x1\\\"" * 200_000
    cases = [
        ('{"payedmoney": 1.50}', "1.50", None),
        ('{"gate":"a\\"1: 2","payedmoney":12345678901234567890.10}', "12345678901234567890.10", 'a"1: 2'),
        ('{"payedmoney":-0.0E+1,"gate":7}', "-0.0E+1", "7"),
        ('{"gate":{"n":1.5},"payedmoney":"2.0"}', "2.0", '{"n":1.5}'),
        ('{"gate":true,"payedmoney":null,"more":[1,2]}', None, "true"),
        ('{"remark":"' + long + '","payedmoney":3.10}', "3.10", None),
        ('{"payedmoney":1.2.3}', None, None),
    ]
    rows = spark.createDataFrame(
        [(i, text) for i, (text, _, _) in enumerate(cases)], "offset bigint, value string",
    ).selectExpr("0 AS partition", "offset", "'k' AS key", "value", "TIMESTAMP'2024-01-01 00:00:00' AS timestamp")
    got = {r.offset: (r.payedmoney, r.gate, r.parsed) for r in cm.parsed(rows).collect()}
    assert got == {i: (paid, gate, i != 6) for i, (_, paid, gate) in enumerate(cases)}


def test_occupancy_survives_a_wrong_year(spark):
    # Made-up counts: one event is dated 500 years early.
    moves = spark.createDataFrame([("a", "1524-03-01 22", 1, 0), ("a", "2024-03-01 01", 1, 1)], cm.HOURLY_MOVE_SCHEMA)
    hours = cm.occupancy(moves).selectExpr("count(*)", "count(DISTINCT hour)", "min(hour)", "max(hour)", "max(vehicles_inside)")
    want = 24 * (date(2024, 3, 1) - date(1524, 3, 1)).days - 22 + 2
    assert tuple(hours.first()) == (want, want, "1524-03-01 22", "2024-03-01 01", 1)
