"""The car-gate message stream: tail, parse, de-duplicate and count.

Messages arrive on the ``community_car`` topic with binary ``key`` and
``value`` (UTF-8 JSON such as ``{"carnum": …, "courtid": …, "event": "in",
"gate": …, "eventtime": …}``) plus ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``; (partition, offset) identifies a message.

Sources: ``broker_source`` subscribes to the topic through Spark's Kafka
source; ``file_source`` streams files of the same shape (how the stored topic
is replayed, and what tests use).  Both feed the same transformations.

Delivery is exactly once across restarts:

* append-only outputs use Spark's file sink, whose commit log makes a
  replayed batch invisible;
* other outputs are written per micro-batch as an ``AttemptLog``: each
  attempt in its own folder, made visible by a commit marker, one committed
  attempt read per batch; update-mode results (counts, first deliveries)
  are a ``Changelog`` of such batches, read as each key's latest row, with
  periodic snapshots keeping reads bounded.

Micro-batches fire every five seconds by default; ``available_now=True``
consumes everything available and stops, which is how a backfill (or a
test) runs the same job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from courtflow.functions.text import NUMBER_FIELD_PATTERN, exact_time, present, quoted_numbers, whole_json
from courtflow.sources.tables import SCHEMAS

TOPIC = "community_car"
TRIGGER_INTERVAL = "5 seconds"
PREVIEW_ROWS = 10
BATCH_ID = "batch_id"

# Payload fields, matched by exact, case-sensitive name and read as text.
PAYLOAD_FIELDS = ("carnum", "courtid", "event", "gate", "eventtime", "payedmoney")
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PAYLOAD_FIELDS])
EVENT_IN = "in"
EVENT_OUT = "out"


# ---------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------


def broker_source(spark: SparkSession, options: dict[str, str], topic: str = TOPIC,
                  max_messages: int = 1_000_000) -> DataFrame:
    """Subscribe to ``topic`` on a message broker; ``options`` (servers, security) come from the caller.

    A micro-batch takes ``max_messages`` at most, also when a new stream replays the whole topic.
    """
    return (
        spark.readStream.format("kafka").option("maxOffsetsPerTrigger", max_messages).options(**options)
        .option("subscribe", topic).option("startingOffsets", "earliest").load()
    )


def file_source(spark: SparkSession, folder: str, file_glob: str = "car_messages.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored topic from ``folder`` with the topic's schema.

    What ``file_glob`` matches may be files or tables that are folders of files.
    """
    reader = spark.readStream.schema(SCHEMAS["car_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{file_glob}}}")  # as a pattern, the path may be a single file


# ---------------------------------------------------------------------------
# Transformations (work on streaming and batch frames alike)
# ---------------------------------------------------------------------------


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded from UTF-8 to text; NULL stays NULL."""
    return messages.select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp",
    )


def is_json_object(text: Column) -> Column:
    """True when text is one whole JSON object (not an array, scalar, '', cut short or followed by more)."""
    return whole_json(text, "{")


def parsed(messages: DataFrame) -> DataFrame:
    """Decoded messages with a ``parsed`` flag and the payload fields (NULL when missing).

    Fields are text as the payload has it; a number keeps its digits.
    """
    text = F.col("value").cast("string")
    numbers = text.rlike(NUMBER_FIELD_PATTERN)
    payload = F.from_json(F.when(numbers, quoted_numbers(text)).otherwise(text), PAYLOAD_SCHEMA)

    def field(name: str) -> Column:
        value = payload.getField(name)
        nested = numbers & value.rlike(r"^[{\[]")  # its own numbers stay unquoted
        return F.when(nested, F.from_json(text, PAYLOAD_SCHEMA).getField(name)).otherwise(value)

    return messages.select(
        "partition", "offset", "key", "value", "timestamp",
        is_json_object(text).alias("parsed"),
        *[F.when(is_json_object(text), field(f)).alias(f) for f in PAYLOAD_FIELDS],
    )


def gate_events(parsed_rows: DataFrame) -> DataFrame:
    """Typed gate events of the messages that parse."""
    return parsed_rows.where("parsed").select("partition", "offset", *PAYLOAD_FIELDS, "timestamp")


def quarantine(parsed_rows: DataFrame) -> DataFrame:
    """Messages that do not parse, with their position and raw text."""
    return parsed_rows.where(~F.col("parsed")).select(
        "partition", "offset", F.col("value").cast("string").alias("raw"), "timestamp")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Per distinct (key, value): the copy with the earliest timestamp (ties: partition, offset)."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("key", "value").agg(first)
        .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                "first.partition", "first.offset", "first.timestamp")
    )


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """One message of each (key, value).

    Copies are recognised by SHA-256 digests of key and value, so the
    de-duplication state holds two fixed-size digests per distinct payload.
    """
    return (
        messages.withColumn("key_digest", F.sha2(F.col("key"), 256))
        .withColumn("value_digest", F.sha2(F.col("value"), 256))
        .dropDuplicates(["key_digest", "value_digest"])
    )


def daily_counts(messages: DataFrame) -> DataFrame:
    """Gate events per community, event day and direction; copies count once.

    A message counts for the day of its own event time, however late it arrives.
    """
    events = gate_events(parsed(distinct_payloads(messages))).where(
        F.col("courtid").isNotNull() & F.col("event").isNotNull() & F.col("eventtime").isNotNull())
    return events.groupBy("courtid", F.substring("eventtime", 1, 10).alias("event_day"), "event").agg(
        F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------------------
# Sinks and runs
# ---------------------------------------------------------------------------


COMMITS = "_commits"
ATTEMPT = "attempt"
SNAPSHOTS = "_snapshots"


class AttemptLog:
    """Micro-batch outputs written once per attempt, made visible by a commit marker.

    Batch ``n`` is written to a new folder ``batch_id=<n>/attempt=<id>`` and,
    once that write has finished, a marker row (n, id) is appended to
    ``_commits``.  A batch replayed after a failure writes a new attempt; the
    reader takes exactly one committed attempt per batch.  Nothing is ever
    overwritten or deleted, so exactly-once delivery does not depend on
    removing earlier files.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        batch.write.parquet(f"{self.path}/{BATCH_ID}={batch_id}/{ATTEMPT}={attempt}")
        marker = batch.sparkSession.createDataFrame([(batch_id, attempt)], f"{BATCH_ID} long, {ATTEMPT} string")
        marker.write.mode("append").parquet(f"{self.path}/{COMMITS}")

    def committed(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """One committed attempt per batch (the first by id), or None before the first commit."""
        try:
            marks = spark.read.parquet(f"{self.path}/{COMMITS}")
        except AnalysisException:
            return None
        if upto is not None:
            marks = marks.where(F.col(BATCH_ID) <= upto)
        return marks.groupBy(BATCH_ID).agg(F.min(ATTEMPT).alias(ATTEMPT))

    def read(self, spark: SparkSession, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Committed rows of every batch (up to ``upto``), with their ``batch_id``."""
        empty = spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())]))
        marks = self.committed(spark, upto)
        if marks is None:
            return empty
        full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType()),
                                             T.StructField(ATTEMPT, T.StringType())])
        try:
            data = spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return empty
        return data.join(marks, [BATCH_ID, ATTEMPT], "left_semi").select(*schema.fieldNames(), BATCH_ID)


class Changelog:
    """An update-mode result kept as per-batch changes plus periodic snapshots.

    Each micro-batch appends the rows it changed (an ``AttemptLog``); readers
    take each key's row from its latest batch.  Every ``compact_every``
    batches the current table is written as a snapshot, so a reader touches
    one snapshot and the batches after it, not the whole history.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType, compact_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every
        self.changes = AttemptLog(self.path)
        self.snapshots = AttemptLog(f"{self.path}/{SNAPSHOTS}")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch function: record this batch's changes, and a snapshot when one is due."""
        self.changes.write(batch, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.snapshots.write(self.read(batch.sparkSession, upto=batch_id), batch_id)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current table: per key, the row of its latest batch (up to batch ``upto``)."""
        cols = self.schema.fieldNames()
        snaps = self.snapshots.committed(spark, upto)
        snap = None if snaps is None else snaps.agg(F.max(BATCH_ID)).first()[0]
        log = self.changes.read(spark, self.schema, upto)
        if snap is not None:
            base = self.snapshots.read(spark, self.schema, snap).where(F.col(BATCH_ID) == snap)
            log = base.unionByName(log.where(F.col(BATCH_ID) > snap))
        values = [c for c in cols if c not in self.keys]
        latest = F.max_by(F.struct(*values), BATCH_ID).alias("row")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"row.{c}") for c in values])


def start(df: DataFrame, checkpoint: str, *, path: str | None = None,
          batch_fn: Callable[[DataFrame, int], None] | None = None, output_mode: str = "append",
          available_now: bool = False, trigger_interval: str = TRIGGER_INTERVAL):
    """Start a streaming query into a file sink (``path``) or a foreachBatch function."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("path", path).start()


def run_until_caught_up(query) -> None:
    """Wait for an available-now run to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def tail_job(messages: DataFrame, output: str, checkpoint: str, available_now: bool = False):
    """Deliver every decoded message once to ``output`` (a file table), resuming from ``checkpoint``."""
    return start(decoded(messages), checkpoint, path=output, available_now=available_now)


def parse_job(messages: DataFrame, events_out: str, quarantine_out: str, checkpoint: str,
              available_now: bool = False):
    """Parse payloads into gate events; unparsable messages go to a quarantine table."""

    events_writer, quarantine_writer = AttemptLog(events_out).write, AttemptLog(quarantine_out).write

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parsed(batch).persist()
        try:
            events_writer(gate_events(rows), batch_id)
            quarantine_writer(quarantine(rows), batch_id)
        finally:
            rows.unpersist()

    return start(messages, checkpoint, batch_fn=write, available_now=available_now)


def first_delivery_log(output: str, compact_every: int = 100) -> Changelog:
    return Changelog(output, ["key", "value"], FIRST_DELIVERY_SCHEMA, compact_every)


def daily_count_log(output: str, compact_every: int = 100) -> Changelog:
    return Changelog(output, ["courtid", "event_day", "event"], DAILY_COUNT_SCHEMA, compact_every)


def dedup_job(messages: DataFrame, output: str, checkpoint: str, available_now: bool = False,
              compact_every: int = 100):
    """Keep the first delivery of each payload; results update as earlier copies arrive."""
    return start(first_deliveries(messages), checkpoint, batch_fn=first_delivery_log(output, compact_every).write,
                 output_mode="update", available_now=available_now)


def daily_counts_job(messages: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                     compact_every: int = 100):
    """Per community, event day and direction, counts updated as (late) messages arrive."""
    return start(daily_counts(messages), checkpoint, batch_fn=daily_count_log(output, compact_every).write,
                 output_mode="update", available_now=available_now)


def preview_job(messages: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                rows: int = PREVIEW_ROWS):
    """Print the first ``rows`` decoded messages of every micro-batch, and keep them in ``output``."""

    keep = AttemptLog(output).write

    def show(batch: DataFrame, batch_id: int) -> None:
        head = decoded(batch).orderBy("partition", "offset").limit(rows).persist()
        try:
            head.show(rows, truncate=False)
            keep(head, batch_id)
        finally:
            head.unpersist()

    return start(messages, checkpoint, batch_fn=show, available_now=available_now)


# Output schemas of the changelog-backed results.
FIRST_DELIVERY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("courtid", T.StringType()), T.StructField("event_day", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("events", T.LongType()),
])
HOURLY_MOVE_SCHEMA = T.StructType([
    T.StructField("courtid", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("entries", T.LongType()), T.StructField("exits", T.LongType()),
])
GATE_EVENT_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS]
    + [T.StructField("timestamp", T.TimestampType())]
)
PREVIEW_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("raw", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])


# ---------------------------------------------------------------------------
# Stays rebuilt from gate events
# ---------------------------------------------------------------------------


def stay_pairs(events: DataFrame, bucket_chars: int = 13) -> DataFrame:
    """Pair each entry with the next exit of the same plate and community.

    One row per entry event: its time and gate, and the exit's time, gate and
    payment (NULL while there is none, an open stay).  Entries in a row, as
    after a missed exit, share the exit that follows them.  Events lacking
    plate, community, direction or time are not paired.

    Exits are looked up within (plate, community, time bucket), where a bucket
    is the first ``bucket_chars`` characters of the event time (13 = the
    hour), and then in the first later bucket that has one.  So no task orders
    all events of a busy plate (a no-plate placeholder may carry a large share).
    """
    key = ["carnum", "courtid"]
    order = ["eventtime", "partition", "offset"]
    latest_first = [F.col(c).desc() for c in order]
    e = events.where(
        F.col("carnum").isNotNull() & F.col("courtid").isNotNull()
        & F.col("event").isNotNull() & F.col("eventtime").isNotNull()
    ).select(*key, "event", "eventtime", "gate", "payedmoney", "partition", "offset",
             F.substring("eventtime", 1, bucket_chars).alias("bucket"))
    leaving = F.when(F.col("event") == EVENT_OUT, F.struct(*order, "gate", "payedmoney"))
    within = Window.partitionBy(*key, "bucket").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*key).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = e.groupBy(*key, "bucket").agg(F.min(leaving).alias("first"))
    later = buckets.select(*key, "bucket", F.last("first", ignorenulls=True).over(across).alias("later"))
    found = e.withColumn("soon", F.last(leaving, ignorenulls=True).over(within)).where(F.col("event") == EVENT_IN)
    return found.join(later, [*key, "bucket"]).withColumn("exit", F.coalesce("soon", "later")).select(
        *key,
        F.col("eventtime").alias("in_time"), F.col("gate").alias("in_gate"),
        F.col("exit.eventtime").alias("out_time"), F.col("exit.gate").alias("out_gate"), F.col("exit.payedmoney"),
        F.col("partition").alias("in_partition"), F.col("offset").alias("in_offset"),
    )


# ---------------------------------------------------------------------------
# Vehicles inside each community
# ---------------------------------------------------------------------------


def hourly_moves(messages: DataFrame) -> DataFrame:
    """Entries and exits per community and hour of the event; copies count once."""
    events = gate_events(parsed(distinct_payloads(messages))).withColumn("time", exact_time("eventtime")).where(
        present("courtid") & F.col("event").isin(EVENT_IN, EVENT_OUT) & F.col("time").isNotNull())
    return events.groupBy("courtid", F.substring("eventtime", 1, 13).alias("hour")).agg(
        F.count_if(F.col("event") == EVENT_IN).alias("entries"), F.count_if(F.col("event") == EVENT_OUT).alias("exits"))


def hourly_move_log(output: str, compact_every: int = 100) -> Changelog:
    return Changelog(output, ["courtid", "hour"], HOURLY_MOVE_SCHEMA, compact_every)


def hourly_moves_job(messages: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                     compact_every: int = 100):
    """Entries and exits per community and hour, updated as (late) messages arrive."""
    return start(hourly_moves(messages), checkpoint, batch_fn=hourly_move_log(output, compact_every).write,
                 output_mode="update", available_now=available_now)


def occupancy(moves: DataFrame) -> DataFrame:
    """Vehicles inside at the end of every hour from a community's first to its last, quiet hours included.

    Vehicles that were inside before the first message are unknown, so the number may be negative.
    """
    start_of = F.concat("hour", F.lit(":00:00")).cast("timestamp_ntz")
    span = moves.groupBy("courtid").agg(F.min(start_of).alias("first"), F.max(start_of).alias("last"))
    # Days first: one event with a wrong year then gives many rows, not one huge array.
    days = span.select("courtid", "first", "last", F.explode(F.expr("sequence(date(first), date(last))")).alias("date"))
    hours = days.withColumn("day", F.col("date").cast("timestamp_ntz")).select("courtid", F.explode(F.expr(
        "sequence(greatest(first, day), least(last, day + INTERVAL 23 HOURS), INTERVAL 1 HOUR)")).alias("at")).select(
        "courtid", F.date_format("at", "yyyy-MM-dd HH").alias("hour"))
    so_far = Window.partitionBy("courtid").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(moves, ["courtid", "hour"], "left").fillna(0, ["entries", "exits"]).select(
        "courtid", "hour", "entries", "exits", F.sum(F.col("entries") - F.col("exits")).over(so_far).alias("vehicles_inside"))
