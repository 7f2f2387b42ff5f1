"""Merging changed rows into a current table by key (upsert).

A merge replaces the target rows whose key appears in the updates and
inserts the rest: an anti join of the target with the update keys, plus the
updates.  When several updates carry the same key, the one with the greatest
``order_col`` wins, which is what applying them one after another in that
order would leave.  Applying the same updates twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.sources.workspace import new_work_folder


def latest_per_key(updates: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (ties broken by the whole row)."""
    values = [c for c in updates.columns if c not in keys]
    pick = F.max_by(F.struct(*values), F.struct(order_col, *values)).alias("row")
    return updates.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"row.{c}") for c in values])


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows without an update, plus the updates (keys compared exactly)."""
    kept = target.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


class KeyedTable:
    """A current-state table kept as successive versions under the shared work folder.

    Each merge writes a new version folder, so a reader of the previous
    version is never disturbed and a failed merge leaves the last good
    version current.
    """

    def __init__(self, spark: SparkSession, schema, keys: Sequence[str], root: str | None = None):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.root = root or new_work_folder(spark, "keyed-table")
        self.version = 0

    def current(self) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{self.version}")

    def merge(self, updates: DataFrame, order_col: str | None = None) -> DataFrame:
        """Merge ``updates`` (reduced to the latest per key when ``order_col`` is given)."""
        if order_col is not None:
            updates = latest_per_key(updates, self.keys, order_col)
        merged = merge_by_key(self.current(), updates.select(*self.schema.fieldNames()), self.keys)
        merged.write.parquet(f"{self.root}/v{self.version + 1}")
        self.version += 1
        return self.current()
