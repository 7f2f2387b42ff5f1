"""Texts as Arrow batches: bytes, words and hashes of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ODD = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def crc_bucket(id_column: Column, buckets: int) -> Column:
    """The remainder of the CRC-32 of an identifier written as text."""
    return F.crc32(id_column.cast("string").cast("binary")) % buckets


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def str_texts(column: pa.Array) -> list[str]:
    """Each text as ``str``; null counts as empty."""
    return [t or "" for t in column.to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values, so that sums of multiples become good hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int, factor: np.uint64 = ODD) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; none if there are fewer.

    Runs double in length step by step, so long windows cost little more than short ones.
    """
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total, done = np.zeros(n, np.uint64), 0
    block, length, power = hashes, 1, np.array([factor])
    while True:
        if size & length:
            total = total * power + block[done:done + n]
            done += length
        if done == size:
            return mix(total)
        block = block[:-length] * power + block[length:]
        length, power = 2 * length, power * power


def row_key(id_column: Column, text_column: Column) -> Column:
    """Identifies a row by its id and text, so that rows which repeat an id stay apart."""
    return F.xxhash64(id_column, text_column)


class KeyFilter:
    """A bitmap of fixed size that holds 64-bit keys; it may also pass keys that it does not hold.

    Executors build it, and every size of input gives the same few megabytes, so it can be broadcast
    to drop most rows before a join.  The join itself decides.
    """

    def __init__(self, keys: DataFrame, column: str = "key", bits: int = 2**25):
        self.mask = np.uint64(bits - 1)
        slot = F.col(column).bitwiseAND(F.lit(bits - 1))
        found = (
            keys.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        )
        self.words = np.zeros(bits // 64, np.uint64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) & self.mask
        return self.words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def filter_bits(keys: int) -> int:
    """A filter's size that passes few other keys; 32 megabytes at most, beyond which more of them pass."""
    return 2 ** min(28, max(16, (16 * keys).bit_length()))


def passing(rows: DataFrame, keys: KeyFilter, column: str = "key") -> DataFrame:
    """The rows whose key in ``column`` the filter may hold."""
    shared = rows.sparkSession.sparkContext.broadcast(keys)

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.holds(batch.column(column).to_numpy())))

    return map_batches(rows, choose, rows.schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces, so that what a step makes of a piece stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every small Arrow batch of ``df``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield fn(batch)

    return df.mapInArrow(run, schema)
