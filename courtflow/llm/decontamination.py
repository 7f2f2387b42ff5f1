"""Finding benchmark items inside texts with one Aho-Corasick automaton.

Texts and items are normalised alike: ASCII letters in lower case, words of ASCII letters,
digits and all characters beyond ASCII, one space between them.  The automaton holds every
window of ten words of every item, so one pass over a text finds all of them at once,
and words found are traced back to their offsets in the original text.

A benchmark too large for one automaton of fixed size is cut into several, and the texts
are read once for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import byte_texts, documents, row_key, slices
from courtflow.sources.workspace import materialise

WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
NORMAL = bytes(b if b in WORD_BYTES else 32 for b in bytes(range(256)).lower())
BLOCK = 2**22  # characters of windows in one automaton, each at most one node of some 32 bytes


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def windows(words: list[bytes], size: int) -> list[str]:
    """Each run of ``size`` words between spaces, or all words if there are fewer; bytes become characters."""
    runs = [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    return [(b" " + b" ".join(run) + b" ").decode("latin-1") for run in runs]


def item_windows(items: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """The distinct windows of all items, each with its item's id as text: window, item."""
    items = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in slices(batches, 1):
            found = windows(normal_words(byte_texts(item.column("text"))[0]), size)
            owners = pa.array(item.column("item").to_pylist() * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), owners], ["window", "item"])

    return items.mapInArrow(cut, "window string, item string").distinct()


def automaton(patterns: Iterable[tuple[str, str | None]]) -> ahocorasick.Automaton | None:
    """Finds all windows; each gives its number of words and the items that hold it."""
    owners = defaultdict(list)
    for window, item in patterns:
        owners[window] += [item] if item is not None else []
    if not owners:
        return None
    finder = ahocorasick.Automaton()
    for window, items in owners.items():
        finder.add_word(window, (window.count(" ") - 1, items))
    finder.make_automaton()
    return finder


def found_in(text: bytes, words: list[bytes], finder: ahocorasick.Automaton) -> tuple[list[dict], list[str]]:
    """The words inside windows, as code point offsets into ``text``, and the items found."""
    ends, sizes, items = [], [], set()
    for end, (size, owners) in finder.iter((b" " + b" ".join(words) + b" ").decode("latin-1")):
        ends.append(end)
        sizes.append(size)
        items.update(owners)
    if not ends:
        return [], []
    behind = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # the space after each word
    after = np.searchsorted(behind, ends) + 1
    edges = np.bincount(after - sizes, minlength=len(words) + 1) - np.bincount(after, minlength=len(words) + 1)
    hit = np.flatnonzero(np.cumsum(edges)[:-1])
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)[hit]
    points = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))  # code points before each byte
    return [{"start": a, "end": b} for a, b in points[turns].tolist()], sorted(items)


def scan(rows: DataFrame, finder: ahocorasick.Automaton | None) -> DataFrame:
    """One pass over the texts of ``rows`` (key, id, text): key, id, n_words, hits and items."""
    shared = rows.sparkSession.sparkContext.broadcast(finder)
    hits_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = shared.value
        for batch in slices(batches):
            texts = byte_texts(batch.column("text"))
            counts, found = [], []
            for text in texts:
                words = normal_words(text)
                counts.append(len(words))
                found.append(found_in(text, words, finder) if finder and words else ([], []))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("id"), pa.array(counts, pa.int64()),
                 pa.array([hits for hits, _ in found], hits_type), pa.array([items for _, items in found], pa.list_(pa.string()))],
                ["key", "id", "n_words", "hits", "items"],
            )

    return rows.mapInArrow(find, f"key bigint, id {rows.schema['id'].dataType.simpleString()}, n_words bigint, "
                                 "hits array<struct<start:bigint,end:bigint>>, items array<string>")


def find_items(rows: DataFrame, items: DataFrame, size: int = 10, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """Per row: id, n_words, hits (start and end of every word inside a window of an item) and items (their ids as text).

    Null texts and items have no words.  Items without an id mark words but are not listed; rows and items may
    repeat, and other columns are not read.  ``block`` limits the characters of windows searched for at once.
    """
    rows = rows.select(row_key(F.col(id_column), F.col(text_column)).alias("key"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    patterns = materialise(item_windows(items, size, item_id_column, item_text_column), "item-windows")
    blocks = -(-(patterns.agg(F.sum(F.length("window"))).first()[0] or 1) // block)
    number = F.pmod(F.xxhash64("window", "item"), F.lit(blocks))
    finders = (automaton(map(tuple, patterns.where(number == i).toLocalIterator())) for i in range(blocks))
    found = scan(rows, next(finders))
    # Later blocks report only the texts in which they find something, one block at a time.
    more = [materialise(scan(rows, finder).where("size(hits) > 0"), "item-hits") for finder in finders]
    if more:
        merged = reduce(DataFrame.union, more).groupBy("key").agg(
            F.flatten(F.collect_set("hits")).alias("more_hits"), F.flatten(F.collect_set("items")).alias("more_items")
        )
        found = found.join(merged, "key", "left").select(
            "id", "n_words", *[F.array_sort(F.array_union(c, F.coalesce(f"more_{c}", F.array()))).alias(c) for c in ("hits", "items")]
        )
    return found.select("id", "n_words", "hits", "items")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that it shares with benchmark items in runs of ten, and which items these are."""
    found = find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
