"""Command line: run the daily refresh, one daily job or a stream job as a Spark application.

    spark-submit --py-files courtflow.zip courtflow/__main__.py daily-refresh \\
        --data s3a://bucket/community --database community_reports --run-date 2024-02-15

``--data`` is a folder of ``<table>.parquet`` inputs or ``catalog:<db>``;
reports are published into database ``--database`` of the Hive catalog, or
into the relational database whose JDBC options the JSON file
``--target-config`` holds.  Every run tags its rows with the day it loads, so
that a rerun replaces them; ``--append`` adds them without a tag.  Without
``--run-date`` the day is today, so the run loads yesterday.

Stream jobs (``stream-tail``, ``stream-parse``, ``stream-dedup``,
``stream-counts``, ``stream-preview``) read the topic from ``--brokers`` (or
stored topic files in ``--source-folder``) and run on five-second
micro-batches until stopped, or with ``--available-now`` until caught up.

``--remote-config`` names a JSON file read by the caller's deployment, with
the JDBC ``options`` (url, driver, user, password …), the ``relations``
holding tables read remotely (table name to remote relation) and optional
``ranges`` (table name to [partition column, number of ranges]); those
tables are read from the database, all others from ``--data``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import sys

from pyspark.sql import SparkSession

from courtflow.plans import jobs
from courtflow.streaming import car_messages as cm
from courtflow.sources.jdbc import JdbcTables
from courtflow.sources.sinks import CatalogSink, JdbcSink
from courtflow.sources.tables import Location, RoutedTables

JOBS = {
    "ic-card": jobs.ic_card_job,
    "car-parking": jobs.car_parking_job,
    "device-auth": jobs.device_auth_job,
    "device-access": jobs.device_access_job,
    "payment": jobs.payment_job,
    "court-dimension": jobs.court_dimension_job,
    "org-dimension": jobs.org_dimension_job,
}


UPSERTS = {
    "court-dimension-upsert": jobs.court_dimension_upsert_job,
    "org-dimension-upsert": jobs.org_dimension_upsert_job,
}

STREAMS = {
    "stream-tail": lambda src, out, ckpt, now: cm.tail_job(src, out, ckpt, available_now=now),
    "stream-parse": lambda src, out, ckpt, now: cm.parse_job(src, f"{out}/events", f"{out}/quarantine", ckpt,
                                                             available_now=now),
    "stream-dedup": lambda src, out, ckpt, now: cm.dedup_job(src, out, ckpt, available_now=now),
    "stream-counts": lambda src, out, ckpt, now: cm.daily_counts_job(src, out, ckpt, available_now=now),
    "stream-preview": lambda src, out, ckpt, now: cm.preview_job(src, out, ckpt, available_now=now),
}


def run_stream(spark: SparkSession, args) -> int:
    """Start a stream job on the broker topic (or stored topic files) and run it until stopped.

    State is kept in RocksDB, on disk, as de-duplication remembers every payload.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if args.brokers:
        source = cm.broker_source(spark, {"kafka.bootstrap.servers": args.brokers}, args.topic, args.max_messages)
    elif args.source_folder:
        source = cm.file_source(spark, args.source_folder, max_files_per_trigger=args.max_files)
    else:
        raise SystemExit("stream jobs need --brokers or --source-folder")
    query = STREAMS[args.job](source, args.output, args.checkpoint, args.available_now)
    cm.run_until_caught_up(query)
    return 0


def location(data: str, remote_config: str | None) -> Location:
    """The data location: ``data``, with the tables named in the remote configuration read over JDBC."""
    if not remote_config:
        return data
    with open(remote_config, encoding="utf-8") as f:
        config = json.load(f)
    remote = JdbcTables(config["options"], config["relations"],
                        {name: (col, int(n)) for name, (col, n) in config.get("ranges", {}).items()})
    return RoutedTables(data, {name: remote for name in config["relations"]})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["daily-refresh", *JOBS, *UPSERTS, *STREAMS])
    parser.add_argument("--data", help="input folder or catalog:<db> (report jobs)")
    parser.add_argument("--database", help="catalog database receiving the reports (report jobs)")
    parser.add_argument("--run-date", default=_dt.date.today().isoformat())
    parser.add_argument("--mode", choices=["full", "incremental"], help="default: from the go-live date")
    parser.add_argument("--go-live", default=jobs.DEFAULT_GO_LIVE)
    parser.add_argument("--include-device-auth", action="store_true")
    parser.add_argument("--remote-config", help="JSON file: JDBC options and the tables read remotely")
    parser.add_argument("--brokers", help="message broker servers (stream jobs)")
    parser.add_argument("--topic", default=cm.TOPIC)
    parser.add_argument("--max-messages", type=int, default=1_000_000, help="messages in a micro-batch from the broker, at most")
    parser.add_argument("--max-files", type=int, default=100, help="files in a micro-batch from a folder, at most")
    parser.add_argument("--source-folder", help="stored topic files instead of a broker (stream jobs)")
    parser.add_argument("--output", help="output folder (stream jobs)")
    parser.add_argument("--checkpoint", help="checkpoint folder on shared storage (stream jobs)")
    parser.add_argument("--available-now", action="store_true", help="consume what is there, then stop")
    parser.add_argument("--target-config", help="JSON file: JDBC options of the database receiving the reports")
    parser.add_argument("--append", action="store_true", help="append incremental rows instead of replacing their day")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"courtflow-{args.job}").enableHiveSupport().getOrCreate()
    if args.job in STREAMS:
        if not (args.output and args.checkpoint):
            parser.error("stream jobs need --output and --checkpoint")
        return run_stream(spark, args)
    if not (args.data and (args.database or args.target_config)):
        parser.error("report jobs need --data, and --database or --target-config")
    if args.target_config:
        with open(args.target_config, encoding="utf-8") as f:
            sink = JdbcSink(spark, json.load(f))
    else:
        sink = CatalogSink(spark, args.database)
    day_slices = not args.append
    data = location(args.data, args.remote_config)
    if args.job in UPSERTS:
        result = UPSERTS[args.job](spark, data, sink, run_date=args.run_date)
    elif args.job == "daily-refresh":
        result = jobs.daily_refresh(spark, data, sink, run_date=args.run_date, go_live=args.go_live,
                                    mode=args.mode, include_device_auth=args.include_device_auth, day_slices=day_slices)
    else:
        mode = args.mode or jobs.choose_mode(args.run_date, args.go_live)
        result = JOBS[args.job](spark, data, sink, mode=mode, run_date=args.run_date, day_slices=day_slices)
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
