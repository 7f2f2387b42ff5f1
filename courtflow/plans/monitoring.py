"""Checks that compare the sources with one another, to find lost data and broken devices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.functions.text import exact_time, present, whole_json
from courtflow.plans import devices, sql_rules
from courtflow.sources.tables import Location, read_table
from courtflow.sources.workspace import materialise
from courtflow.streaming import car_messages as cm

# The column that names the community in each source.
COURT_REFERENCES = {
    "ic_card": "courtid",
    "car_parking": "courtid",
    "device_auth": "courtuuid",
    "device_access": "courtuuid",
    "payment_order": "court_uuid",
}


def side_by_side(left: DataFrame, right: DataFrame, keys: list[str], left_name: str, right_name: str) -> DataFrame:
    """Two counts ``n`` per key in one row each; a side without the key counts 0."""
    zero = F.lit(0).cast("bigint")
    both = left.select(*keys, F.col("n").alias(left_name), zero.alias(right_name)).unionByName(
        right.select(*keys, zero.alias(left_name), F.col("n").alias(right_name)))
    return both.groupBy(*keys).agg(F.sum(left_name).alias(left_name), F.sum(right_name).alias(right_name))


def car_exit_reconcile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Exits on the gate topic beside exits in the parking table, per community and day.

    A message delivered twice counts once.  Rows without a community or a time are left out.
    """
    day = F.substring("eventtime", 1, 10).alias("day")
    sent = (
        cm.parsed(read_table(spark, data_dir, "car_messages"))
        .where((F.col("event") == cm.EVENT_OUT) & present("courtid") & present("eventtime"))
        .dropDuplicates(["key", "value"]).groupBy("courtid", day).agg(F.count("*").alias("n"))
    )
    stored = (
        read_table(spark, data_dir, "car_parking").where(present("courtid") & present("outtime"))
        .groupBy("courtid", F.substring("outtime", 1, 10).alias("day")).agg(F.count_distinct("rowkey").alias("n"))
    )
    found = side_by_side(sent, stored, ["courtid", "day"], "topic_exits", "stored_exits")
    return found.withColumn("difference", F.col("topic_exits") - F.col("stored_exits"))


def _plain_id(name: str) -> Column:
    """An id without its outer spaces, ASCII letters in lower case."""
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)


def court_reference_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Community ids of each source that match no community, with the one that they probably mean."""
    counts = [
        read_table(spark, data_dir, source).groupBy(F.col(column).alias("court_ref")).agg(F.count("*").alias("row_count"))
        .select(F.lit(source).alias("source"), "court_ref", "row_count")
        for source, column in COURT_REFERENCES.items()
    ]
    used = counts[0]
    for other in counts[1:]:
        used = used.unionByName(other)
    courts = read_table(spark, data_dir, "base_court").select("uuid").distinct()
    meant = courts.groupBy(_plain_id("uuid").alias("plain")).agg(
        F.min("uuid").alias("intended_uuid"), F.count("*").alias("n")).where("n = 1")
    return (
        used.join(courts, F.col("court_ref") == F.col("uuid"), "left_anti")
        .join(meant, _plain_id("court_ref") == F.col("plain"), "left")
        .select("source", "court_ref", "row_count", "intended_uuid")
    )


def permitted_devices(permissions: DataFrame) -> DataFrame:
    """A row (rowkey, courtuuid, devicename) for each text in a permission's JSON list of devices."""
    items = F.when(whole_json(F.col("devicename"), "["), F.from_json("devicename", "array<variant>"))
    listed = permissions.select("rowkey", "courtuuid", F.explode(items).alias("item"))
    return listed.where(F.schema_of_variant("item") == "STRING").select(
        "rowkey", "courtuuid", F.variant_get("item", "$", "string").alias("devicename"))


def _by_device(rows: DataFrame) -> DataFrame:
    """Rows with a device name once outer spaces are gone."""
    return rows.withColumn("devicename", F.trim("devicename")).where(F.col("devicename") != "")


def device_permission_usage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Permissions beside passages per device: devices that nobody uses, or that nobody may use."""
    keys = ["courtuuid", "devicename"]
    permissions, passages = (
        _by_device(rows).groupBy(*keys).agg(F.count_distinct("rowkey").alias("n"))
        for rows in (permitted_devices(devices.auth_labelled(spark, data_dir)), devices.access_labelled(spark, data_dir))
    )
    return side_by_side(permissions, passages, keys, "permissions", "passages")


def _seconds(start: str, end: str) -> Column:
    """Seconds between two wall-clock times, whatever the session's time zone."""
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS BIGINT)")


def silent_gaps(passages: DataFrame) -> DataFrame:
    """Per device (courtuuid, devicename): its first and last ``time``, and its longest gap and silence.

    Gaps are found within each day and then between a device's days, so that a busy device is
    never ordered in one task.
    """
    keys = ["courtuuid", "devicename"]
    times = passages.select(*keys, "time", F.to_date("time").alias("day")).distinct()
    # The longest gap comes first, of equally long ones the earliest.
    gap = F.struct(_seconds("before", "time").alias("seconds"), (-_seconds("TIMESTAMP_NTZ'1970-01-01'", "before")).alias("age"),
                   F.col("before").alias("start"))
    gap = F.when(F.col("before").isNotNull(), gap)
    days = times.withColumn("before", F.lag("time").over(Window.partitionBy(*keys, "day").orderBy("time"))).groupBy(
        *keys, "day").agg(F.min("time").alias("time"), F.max("time").alias("last"), F.max(gap).alias("within"))
    days = days.withColumn("before", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")))
    found = materialise(days.groupBy(*keys).agg(
        F.min("time").alias("first_passage"), F.max("last").alias("last_passage"),
        F.max(F.greatest("within", gap)).alias("gap")), "device-gaps")
    latest = found.select(F.max("last_passage")).scalar()
    return found.withColumn("latest", latest).select(
        *keys, "first_passage", "last_passage", F.col("gap.seconds").alias("longest_gap_seconds"),
        F.col("gap.start").alias("gap_start"), _seconds("last_passage", "latest").alias("silent_seconds"))


def device_silent_gaps(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Longest silence and time since the last passage of each door device."""
    rows = devices.access_rows(spark, data_dir).withColumn("time", exact_time("updatetime"))
    return silent_gaps(_by_device(rows.where("time IS NOT NULL")))


# Reference SQL (DuckDB), used by the tests.
_SOURCES = " UNION ALL ".join(
    f"SELECT '{source}' AS source, {column} AS court_ref FROM {source}" for source, column in COURT_REFERENCES.items())
COURT_REFERENCE_AUDIT_SQL = f"""
WITH u AS (SELECT source, court_ref, COUNT(*) AS row_count FROM ({_SOURCES}) GROUP BY ALL),
     m AS (SELECT lower(trim(uuid, ' ')) AS plain, MIN(uuid) AS uuid FROM base_court GROUP BY 1 HAVING COUNT(DISTINCT uuid) = 1)
SELECT u.*, m.uuid FROM u LEFT JOIN m ON lower(trim(court_ref, ' ')) = plain
WHERE NOT EXISTS (SELECT 1 FROM base_court b WHERE b.uuid = court_ref)
"""

_KEPT_ACCESS = sql_rules.all_present(*sql_rules.ACCESS_REQUIRED)
DEVICE_SILENT_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT courtuuid, trim(devicename, ' ') AS devicename, try_cast(updatetime AS TIMESTAMP) AS t
           FROM device_access WHERE {_KEPT_ACCESS} AND trim(devicename, ' ') <> ''
             AND regexp_full_match(updatetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
     g AS (SELECT *, lag(t) OVER (PARTITION BY courtuuid, devicename ORDER BY t) AS p FROM t WHERE t IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY courtuuid, devicename ORDER BY t - p DESC NULLS LAST, p) AS k,
                  min(t) OVER (PARTITION BY courtuuid, devicename) AS a, max(t) OVER (PARTITION BY courtuuid, devicename) AS b,
                  max(t) OVER () AS z FROM g)
SELECT courtuuid, devicename, a, b, date_diff('second', p, t), p, date_diff('second', b, z) FROM r WHERE k = 1
"""

_PAYLOAD = "CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END"
CAR_EXIT_RECONCILE_SQL = f"""
WITH m AS (SELECT DISTINCT key, value, {_PAYLOAD} AS j FROM car_messages),
     b AS (SELECT j->>'courtid' AS courtid, left(j->>'eventtime', 10) AS day, 1 AS sent, NULL AS rowkey
           FROM m WHERE j->>'event' = 'out' AND j->>'eventtime' <> ''
           UNION ALL SELECT courtid, left(outtime, 10), 0, rowkey FROM car_parking WHERE outtime <> '')
SELECT courtid, day, SUM(sent), COUNT(DISTINCT rowkey), SUM(sent) - COUNT(DISTINCT rowkey)
FROM b WHERE courtid <> '' GROUP BY 1, 2
"""

DEVICE_PERMISSION_USAGE_SQL = f"""
WITH a AS (SELECT rowkey, courtuuid, unnest(CAST(devicename::JSON AS JSON[])) AS item
           FROM device_auth WHERE {sql_rules.AUTH_KEEP} AND json_valid(devicename)),
     b AS (SELECT courtuuid, trim(item->>'$', ' ') AS devicename, rowkey AS permission, NULL AS passage
           FROM a WHERE json_type(item) = 'VARCHAR'
           UNION ALL SELECT courtuuid, trim(devicename, ' '), NULL, rowkey FROM device_access WHERE {_KEPT_ACCESS})
SELECT courtuuid, devicename, COUNT(DISTINCT permission), COUNT(DISTINCT passage)
FROM b WHERE devicename <> '' GROUP BY 1, 2
"""
