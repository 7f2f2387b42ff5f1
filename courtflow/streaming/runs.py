"""Stream jobs run to completion over the stored topic, returning their final output.

Each run streams the stored ``car_messages`` table of a data folder with an
available-now trigger into a fresh folder of the shared work area, then reads
the committed output back.  Deployed, the same jobs run on ``broker_source``
with the five-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.sources.workspace import materialise, new_work_folder
from courtflow.streaming import car_messages as cm


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_work_folder(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"


def car_message_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once: partition, offset, key and value as text, timestamp."""
    out, ckpt = _folders(spark, "stream-tail")
    cm.run_until_caught_up(cm.tail_job(cm.file_source(spark, data_dir), out, ckpt, available_now=True))
    return spark.read.parquet(out).select("partition", "offset", "key", "value", "timestamp")


def car_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate events of the messages whose payload is a JSON object."""
    root = new_work_folder(spark, "stream-parse")
    events, bad, ckpt = f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint"
    cm.run_until_caught_up(cm.parse_job(cm.file_source(spark, data_dir), events, bad, ckpt, available_now=True))
    return cm.AttemptLog(events).read(spark, cm.GATE_EVENT_SCHEMA).select(*cm.GATE_EVENT_SCHEMA.fieldNames())


def car_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of each distinct (key, value)."""
    out, ckpt = _folders(spark, "stream-dedup")
    cm.run_until_caught_up(cm.dedup_job(cm.file_source(spark, data_dir), out, ckpt, available_now=True))
    return cm.first_delivery_log(out).read(spark)


def car_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate events per community, event day and direction, copies counted once."""
    out, ckpt = _folders(spark, "stream-counts")
    cm.run_until_caught_up(cm.daily_counts_job(cm.file_source(spark, data_dir), out, ckpt, available_now=True))
    return cm.daily_count_log(out).read(spark)


def car_message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed head of every micro-batch, as kept beside the console output."""
    out, ckpt = _folders(spark, "stream-preview")
    cm.run_until_caught_up(cm.preview_job(cm.file_source(spark, data_dir), out, ckpt, available_now=True))
    return cm.AttemptLog(out).read(spark, cm.PREVIEW_SCHEMA).select(
        "batch_id", "partition", "offset", "key", "value", "timestamp")


def car_stream_stay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays rebuilt from the topic: each entry with the plate's next exit at that community."""
    events = materialise(cm.gate_events(cm.parsed(car_message_dedup(spark, data_dir))), "gate-events")
    return cm.stay_pairs(events)


def car_stream_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles inside each community per hour: entries minus exits so far."""
    out, ckpt = _folders(spark, "stream-occupancy")
    cm.run_until_caught_up(cm.hourly_moves_job(cm.file_source(spark, data_dir), out, ckpt, available_now=True))
    return cm.occupancy(cm.hourly_move_log(out).read(spark))
