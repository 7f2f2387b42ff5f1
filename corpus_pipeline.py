"""From raw documents to packed training sequences.

Documents in no known language go, then exact copies, then near copies; passages that
earlier documents hold are cut out, and what is left is packed.  Each stage's result is
written to the shared work folder and read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm import exact_dedup, language_id, ngram_join, sequence_packing, substring_dedup
from courtflow.llm.texts import documents, row_key
from courtflow.sources.workspace import materialise


def keys(docs: DataFrame) -> DataFrame:
    """Each document's key, which tells apart documents that share an id or have none, its id and its text."""
    return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "doc_id", "text")


def keep(docs: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The ``best`` document of each group (key, group), with all its columns; repeated rows become one."""
    ids = keys(docs).select("key", "doc_id").distinct().join(groups.select("key", "group").distinct(), "key")
    chosen = ids.groupBy("group").agg(best.alias("best")).select("best.key")
    rows = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), F.struct("*").alias("row"))
    return rows.join(chosen, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts that are null or have no letter go."""
    return language_id.recognised(docs, language_id.train(docs))


def one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id; one without an id only where no copy has one."""
    groups = exact_dedup.duplicate_groups(keys(docs), "key").select(F.col("id").alias("key"), F.col("keep_id").alias("group"))
    return keep(docs, groups, F.max(F.struct("doc_id", "key")))


def one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near copies (runs of five words, similarity 0.8), the document with the smallest id; one without an id only where none has one."""
    groups = ngram_join.similar_groups(keys(docs), 5, 80, "key").select(F.col("id").alias("key"), F.col("group_id").alias("group"))
    return keep(docs, groups, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that earlier ones hold; those with nothing left go."""
    rows = substring_dedup.without_repeats(docs).where("n_removed = 0 OR text <> ''")
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("text")).cast(
            docs.schema["n_chars"].dataType
        )
    return rows.select(*[new[c] if c in new else F.col("row")[c] for c in docs.columns]).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, a row for each piece of a document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return sequence_packing.pack(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", known_language),
    ("exact dedup", one_copy),
    ("n-gram Jaccard join", one_of_each_kind),
    ("substring dedup", without_repeats),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
