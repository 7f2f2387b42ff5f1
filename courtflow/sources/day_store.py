"""Event tables kept by day, so that a nightly run reads its own days and not the whole history.

Tables are partitioned by the day that starts their time text; rows whose text starts with none
share one partition, which nightly runs read too, since such text can lie within their window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.cleaning import EVENT_DAY, OTHER_DAYS, RULES
from courtflow.sources.sinks import clear_partition, identifier, overwrite_partitions
from courtflow.sources.tables import SCHEMAS, Location, conform, read_table
from courtflow.sources.workspace import materialise


def day_text(name: str) -> Column:
    """What the time text of an event row says about its day: the first 10 characters, as they are."""
    return F.substring(RULES[name].day_column, 1, 10)


class DayStore:
    """The event tables in a catalog database, and a data location for reports and jobs.

    Tables have one more column than elsewhere, ``event_day``, by which incremental runs choose what to read.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = identifier(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def table(self, name: str) -> str:
        return f"{self.database}.{identifier(name)}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.table(name))

    def partitioned(self, rows: DataFrame, name: str) -> DataFrame:
        day = day_text(name)
        return conform(rows, name).withColumn(EVENT_DAY, F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day).otherwise(OTHER_DAYS))

    def load(self, name: str, rows: DataFrame) -> None:
        """Keep exactly ``rows``, repeated ones included."""
        rows = self.partitioned(rows, name)
        if not self.spark.catalog.tableExists(self.table(name)):
            rows.limit(0).write.format("parquet").partitionBy(EVENT_DAY).saveAsTable(self.table(name))
        overwrite_partitions(rows, self.table(name), others_stay=False)

    def load_day(self, name: str, rows: DataFrame, day: str | None) -> None:
        """Replace the rows of one day, given as their text has it, by those of ``rows``; other days stay."""
        same = day_text(name).eqNullSafe(F.lit(day))
        new = self.partitioned(rows.where(same), name)
        partition = self.partitioned(self.spark.createDataFrame([[day] * len(SCHEMAS[name])], SCHEMAS[name]), name).first()[EVENT_DAY]
        if partition == OTHER_DAYS:
            new = new.union(self.read(self.spark, name).where((F.col(EVENT_DAY) == OTHER_DAYS) & ~same))
        new = materialise(new, "event-day")
        if new.isEmpty():
            clear_partition(self.spark, self.table(name), EVENT_DAY, partition)
        else:
            overwrite_partitions(new, self.table(name))

    def contents(self) -> DataFrame:
        """Per table and day, as its text has it: the rows held and their distinct row ids."""
        return reduce(DataFrame.union, [
            self.read(self.spark, name).groupBy(F.lit(name).alias("source"), day_text(name).alias("day"))
            .agg(F.count("*").alias("row_count"), F.count_distinct("rowkey").alias("rowkeys")) for name in RULES
        ])


def fill(store: DayStore, data_dir: Location, days: list[str] | None = None) -> None:
    """Load all event tables whole, or only some days of them."""
    for name in RULES:
        rows = read_table(store.spark, data_dir, name)
        if days is None:
            store.load(name, rows)
        for day in days or []:
            store.load_day(name, rows, day)
