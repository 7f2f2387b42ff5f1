"""Exact distinct counts per community for any span of days, from a state that is kept day by day.

Distinct counts of days can't be added up, so each day keeps what can be merged.  People and
vehicles come back day after day: each gets a lasting number within its community, and a day keeps
the numbers it saw as bitmaps, which a period combines.  Row ids hardly ever come back, so numbering
them would cost more than it saves: a day keeps the ids themselves.  The day's part of the state is
written at once, and loading a day again, or late, leaves all other days as they are.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.sources.sinks import clear_partition, identifier, overwrite_partitions
from courtflow.sources.workspace import materialise

#: What is counted for the rows of each kind: their visitors and their own ids.
VISITORS = {"passages": "people", "exits": "vehicles"}
MEASURES = (*VISITORS.values(), *VISITORS)
#: Tasks that number the new visitors of one community.
PARTS = 64

DAY = "event_day"
VISITOR_KEY = ["measure", "court_uuid", "visitor"]
NUMBERS_SCHEMA = "measure STRING, court_uuid STRING, visitor STRING, part INT, place BIGINT"
STATE_SCHEMA = f"measure STRING, court_uuid STRING, rowkey STRING, block BIGINT, bits BINARY, {DAY} DATE"

Period = tuple[str, str]


class PeriodCounts:
    """The state, in two tables of a catalog database.  One load runs at a time.

    Visits come as rows of kind (a key of ``VISITORS``), court_uuid, event_day (a date), rowkey and
    visitor.  A NULL visitor or rowkey is not counted; rows without a community or a day take no part.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        database = identifier(database)
        self.numbers, self.state = f"{database}.visitor_numbers", f"{database}.day_state"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.numbers} ({NUMBERS_SCHEMA}) USING parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.state} ({STATE_SCHEMA}) USING parquet PARTITIONED BY ({DAY})")

    def load(self, visits: DataFrame) -> None:
        """Keep the state of every day that ``visits`` has rows for, in place of what was known of it."""
        visits = materialise(
            visits.where(F.col("court_uuid").isNotNull() & F.col(DAY).isNotNull())
            .select("kind", "court_uuid", DAY, "rowkey", "visitor"), "visits")
        measure = F.create_map(*[F.lit(text) for pair in VISITORS.items() for text in pair])[F.col("kind")]
        seen = visits.where("visitor IS NOT NULL").select(measure.alias("measure"), "court_uuid", "visitor", DAY).distinct()
        self._number(seen.select(VISITOR_KEY).distinct())
        number = (F.col("place") * PARTS + F.col("part") + 1)
        group = ["measure", "court_uuid", "block", DAY]
        # Numbers, not half-filled bitmaps, are shuffled: every bitmap is built in one task.
        bitmaps = seen.join(self.spark.table(self.numbers), VISITOR_KEY).select(
            "measure", "court_uuid", DAY, F.bitmap_bucket_number(number).alias("block"),
            F.bitmap_bit_position(number).alias("position"),
        ).repartition(*group).groupBy(group).agg(F.bitmap_construct_agg("position").alias("bits"))
        rowkeys = visits.select(F.col("kind").alias("measure"), "court_uuid", "rowkey", DAY).distinct()
        columns = self.spark.table(self.state).columns
        overwrite_partitions(rowkeys.unionByName(bitmaps, allowMissingColumns=True).select(columns), self.state)

    def load_day(self, visits: DataFrame, day: str) -> None:
        """Replace the state of one day, which may have no rows."""
        visits = visits.where(F.col(DAY) == F.lit(day).cast("date"))
        if visits.isEmpty():
            clear_partition(self.spark, self.state, DAY, day)
        else:
            self.load(visits)

    def _number(self, visitors: DataFrame) -> None:
        """Number the visitors that are new to their community; the numbers of others never change.

        The visitors of a community are dealt to parts, and each part counts its own places from 0.
        """
        known = self.spark.table(self.numbers)
        part = ["measure", "court_uuid", "part"]
        new = visitors.join(known, VISITOR_KEY, "left_anti").withColumn(
            "part", F.pmod(F.xxhash64("visitor"), F.lit(PARTS)).cast("int"))
        taken = known.groupBy(part).agg((F.max("place") + 1).alias("taken"))
        rank = F.row_number().over(Window.partitionBy(part).orderBy("visitor"))
        placed = new.join(taken, part, "left").withColumn("place", F.coalesce("taken", F.lit(0)) + rank - 1)
        materialise(placed.select(known.columns), "new-visitors").write.insertInto(self.numbers)

    def report(self, periods: Sequence[Period]) -> DataFrame:
        """Per community and period (first and last day, both included) with at least one row: what it counts.

        Reads the state of the days from the first to the last that any period names.
        """
        if not periods:
            raise ValueError("name at least one period")
        state = self.spark.table(self.state).where(
            F.col(DAY).between(_date(min(p[0] for p in periods)), _date(max(p[1] for p in periods))))
        spans = F.array(*[F.struct(_date(a).alias("first_day"), _date(b).alias("last_day")) for a, b in dict.fromkeys(periods)])
        covering = F.inline(F.filter(spans, lambda p: F.col(DAY).between(p["first_day"], p["last_day"])))
        key = ["court_uuid", "first_day", "last_day"]
        visitors = (
            state.where(F.col("measure").isin(*VISITORS.values())).select("measure", "court_uuid", "block", "bits", covering)
            .groupBy("measure", *key, "block").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")))
        rows = (
            state.where(F.col("measure").isin(*VISITORS)).select("measure", "court_uuid", "rowkey", covering)
            .groupBy("measure", *key).agg(F.count_distinct("rowkey").alias("n")))
        return visitors.select("measure", *key, "n").union(rows).groupBy(key).agg(
            *[F.sum(F.when(F.col("measure") == m, F.col("n")).otherwise(0)).alias(m) for m in MEASURES])


def _date(day: str) -> Column:
    return F.lit(datetime.date.fromisoformat(day))
