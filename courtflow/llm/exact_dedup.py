"""Exact duplicates found with skew-safe combining, comparing whole texts.

Copies are merged three times: within each task (Spark's partial aggregation),
within each (digest, salt) group, and across the salts of a digest.  Every merge
groups by the text itself as well as by its digest, so two texts are equal only
if all their characters are.  Only digests that hold more than a thousandth of all
rows are salted, so whole texts cross the network once and only a few winners
of hot digests cross it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import documents
from courtflow.sources.workspace import materialise

HOT_SHARE = 1000
SALTS = 32


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Per row: id, digest, keep_id, group_size and kept.

    The largest id of equal texts is kept.  Null texts count as empty, and empty
    texts equal each other.  Rows that repeat both id and text are one document:
    each counts in group_size and all carry the same verdict.  A null id is kept
    only where every id of its group is null.  An empty table gives no rows, and
    columns other than the two named are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = rows.select(F.col(id_column).alias("id"), text.alias("text"), digest(text).alias("digest"))
    floor = max(2, rows.count() // HOT_SHARE)
    # At most HOT_SHARE digests can reach the floor, so this table is always small.
    hot = F.broadcast(
        rows.groupBy("digest").count().filter(F.col("count") >= floor)
        .select("digest", F.lit(True).alias("hot"))
    )
    rows = rows.join(hot, "digest", "left").withColumn(
        "salt", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(SALTS))).otherwise(0).cast("int")
    )
    salted = (
        rows.groupBy("digest", "salt", "hot", "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
        .select("digest", "salt", "hot", F.when(F.col("hot"), F.col("text")).alias("text"), "keep_id", "size")
    )
    salted = materialise(salted, "exact-dedup")
    combined = (
        salted.filter("hot").groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
        .select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "keep_id", "group_size")
    )
    winners = salted.filter("hot IS NULL").select("digest", "salt", "keep_id", F.col("size").alias("group_size"))
    winners = winners.unionByName(combined)
    clashes = (
        winners.filter("salt = 0").groupBy("digest").count().filter("count > 1").select("digest")
    )
    members = rows.select("id", "digest", "salt")
    if clashes.isEmpty():
        found = members.join(winners, ["digest", "salt"])
    else:
        found = members.join(clashes, "digest", "left_anti").join(winners, ["digest", "salt"])
        found = found.unionByName(_by_text(rows.join(clashes, "digest", "left_semi")))
    return found.select(
        "id", "digest", "keep_id", "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
    )


def _by_text(rows: DataFrame) -> DataFrame:
    """Winners for rows whose digest stands for several texts, joined on the text."""
    groups = rows.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["digest", "text"]).select("id", "digest", "salt", "keep_id", "group_size")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    return duplicate_groups(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
