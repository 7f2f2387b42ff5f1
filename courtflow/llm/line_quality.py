"""Quality rules for documents: word measures and the frequency of lines across documents.

Lines that many different documents of one host share (notices, menus, slogans) say
nothing about a document.  Lines are normalised and hashed, counted once per distinct
document and host, and removed where their count exceeds the limits.  A document that
loses most of its words with them is depleted and rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import byte_texts, documents
from courtflow.sources.workspace import materialise

SYMBOLS = b"#*$%&|<>"
DIGITS = re.compile(rb"[0-9]+")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that the text holds twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    windows = codes[:n]
    for i in range(1, size):  # number the windows anew after each word, so that codes stay small and exact
        windows = pd.factorize(windows * len(words) + codes[i:n + i])[0]
    often = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i:n + i] |= often
    return int(covered.sum())


def measure(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """The measures of a text, and for each distinct normalised line its hash and number of words."""
    words = text.split()
    letters = sum(map(len, words))
    if not text.isascii():
        letters -= len(text) - len(text.decode())  # continuation bytes occur only in words
    symbols = sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS)))))
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes: dict[int, int] = {}
    for line in lines:
        parts = DIGITS.sub(b"0", line.lower()).split()
        key = xxhash.xxh3_64_intdigest(b" ".join(parts)) - 2**63
        sizes[key] = sizes.get(key, 0) + len(parts)
    measures = [len(words), letters, symbols, len(lines) - len(set(lines)), repeated_words(words)]
    return measures, list(sizes), list(sizes.values())


def measured(rows: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    id_type = rows.schema[id_column].dataType.simpleString()
    rows = rows.select(F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"),
                       F.col(text_column).alias("text"))
    schema = (f"row bigint, id {id_type}, host string, content bigint, " + "".join(f"{m} bigint, " for m in MEASURES)
              + "lines array<bigint>, line_words array<bigint>")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            found = [measure(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(texts)), pa.int64()), batch.column("id"), batch.column("host"),
                 pa.array([xxhash.xxh3_64_intdigest(t) - 2**63 for t in texts], pa.int64()),
                 *[pa.array([f[0][i] for f in found], pa.int64()) for i in range(len(MEASURES))],
                 *[pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (1, 2)]],
                ["row", "id", "host", "content", *MEASURES, "lines", "line_words"],
            )
            row += len(texts)

    return rows.mapInArrow(run, schema)


def judge_lines(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                host_share: float = 0.05, least_documents: int = 10, least_left: float = 0.5) -> DataFrame:
    """Per row: id, its measures, n_common_words (in removed lines) and depleted.

    A line is removed if, of the distinct texts of its host, at least ``least_documents`` and more
    than ``host_share`` hold it.  A text is depleted if less than ``least_left`` of its words stay.
    Null texts count as empty; a text without words is not depleted.  Rows without a host share one.
    Repeated rows and null ids are judged row by row; copies of a text count once for a line.
    """
    found = materialise(measured(rows, id_column, text_column, host_column), "line-quality")
    found = found.withColumn("host", F.coalesce("host", F.lit("")))
    lines = found.select("row", "host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
    lines = lines.select("row", "host", "content", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
    texts = found.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    common = (
        lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= least_documents)
        .join(texts, "host").where(F.col("holders") > host_share * F.col("texts")).select("host", "line")
    )
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_common_words"))
    common_words = F.coalesce("n_common_words", F.lit(0))
    return found.drop("lines", "line_words").join(removed, "row", "left").select(
        "id", *MEASURES, common_words.alias("n_common_words"),
        (F.col("n_words") - common_words < least_left * F.col("n_words")).alias("depleted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept for training."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_lines(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), *MEASURES, failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"),
        "n_common_words",
    )
