"""Best-fit packing of token pieces into sequences, planned on a histogram of lengths.

The plan looks only at how many pieces there are of each length, at most
``capacity`` numbers, so it costs the same for any corpus.  It says which places
the n-th piece of a length takes; pieces find their places by joining on their
length and their rank within it.  Ranks need no global sort: each task counts its
own pieces, and a small table of counts per task and length turns these into
global ranks.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.byte_tokens import SPECIAL_TOKENS, byte_encoding, byte_ranks
from courtflow.llm.texts import documents, slices, str_texts
from courtflow.sources.workspace import materialise


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """One tokenizer per worker process; it keeps nothing of the texts."""
    return byte_encoding(byte_ranks(path), SPECIAL_TOKENS)


def token_pieces(rows: DataFrame, path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Every document's ids and end id, cut into pieces, each with its task and rank of its length there."""
    id_type = rows.schema[id_column].dataType.simpleString()
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        encode = encoding(path).encode_to_numpy
        for batch in slices(batches):
            out: list[tuple] = []
            ids = batch.column("id").to_pylist()
            for key, text in zip(ids, str_texts(batch.column("text"))):
                data = encode(text, allowed_special="all").astype("<u4").tobytes() + end
                total = len(data) // 4
                stop = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    length = stop - start
                    out.append((key, piece, start, length, zlib.crc32(data[4 * start:4 * stop]), task, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = zip(*out) if out else [()] * len(names)
            types = [batch.schema.field("id").type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(
        pieces, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, task_rank bigint"
    )


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, longest first, each in the sequence with the least room that holds it.

    A row (length, rank, count, sequence, offset) gives the pieces of a length from ``rank`` on,
    ``count`` of them, ``offset`` in the sequences from ``sequence`` on, one in each.
    """
    places: list[tuple[int, int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # sequences, as (first, count), by the room left in them
    following = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in rooms if r >= length), default=capacity)
            if room in rooms:
                first, size = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
            else:
                first, size = following, -(-left // (capacity // length))
                following += size
            fit = room // length
            full = min(size, left // fit)
            # As many sequences as can be filled get ``fit`` pieces each; if none can, one gets the rest.
            used, each = (full, fit) if full else (1, left)
            for i in range(each):
                places.append((length, rank, used, first, capacity - room + i * length))
                rank += used
            left -= used * each
            for rest, start, n in ((room - each * length, first, used), (room, first + used, size - used)):
                if n and rest:
                    rooms.setdefault(rest, []).append((start, n))
    return places


def pack(rows: DataFrame, path: str, capacity: int = 1024, end_id: int = 2,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    ``path`` names a byte-level vocabulary stored as ranks.  Its special tokens count as such inside texts too.
    Null and empty texts give one piece that holds the end id alone.  Every row is packed, also
    repeated rows and null ids; an empty table gives no rows.  Other columns are not read.
    """
    pieces = materialise(token_pieces(rows, path, capacity, end_id, id_column, text_column), "packing")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # As an Arrow table; from a list of rows, Spark would start plain Python workers beside those for Arrow, and keep both.
    places = np.array(best_fit(histogram, capacity), np.int64).reshape(-1, 5)
    places = rows.sparkSession.createDataFrame(pa.table(list(places.T), ["length", "rank", "count", "sequence", "offset"]))
    # The places number a few per length whatever the corpus, so every task can hold them.
    return (
        pieces.join(bases, ["task", "length"])
        .withColumn("at", F.col("task_rank") + F.col("base"))
        .join(F.broadcast(places), "length")
        .where("at >= rank AND at < rank + count")
        .select("id", "piece", "start", "length", "ids_crc32",
                (F.col("sequence") + F.col("at") - F.col("rank")).alias("sequence_id"), "offset")
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, a row for each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(documents(spark, data_dir), path).withColumnRenamed("id", "doc_id")
