"""Removal of long passages that an earlier document holds, found by recompression.

Recompression rewrites a text in rounds.  A round names every run of equal symbols, then
every pair whose first symbol falls on the left and whose second on the right side of a
fixed split of all names.  A name is a hash of what it stands for, so all tasks give the
same names without asking each other, and equal passages get equal symbols but for a few
at their ends.

Every window of ``size`` words picks one of the symbols that its own words settle, and the
neighbouring windows that pick the same symbol form a stretch.  Equal stretches of two
documents settle all their windows at once.  Windows are compared one by one only where
documents share a symbol but not the stretch around it, and only once per distinct stretch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import (
    ODD, KeyFilter, byte_texts, documents, filter_bits, hash_words, map_batches, mix, passing, row_key, slices,
    window_hashes,
)
from courtflow.sources.workspace import discard, materialise

OTHER = np.uint64(0xBF58476D1CE4E5B9)
LEVELS = 4
PART = 100_000  # words handled at once, or one text if it has more
WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


class Symbols:
    """Symbols of a row of words: their names, and the words that settle each of them.

    ``since`` and ``until`` bound the words from which it follows that the symbol is there, and
    ``lengths`` count the words that it stands for.
    """

    def __init__(self, names: np.ndarray):
        self.names = names
        self.lengths = np.ones(len(names), np.int64)
        self.since = np.arange(len(names))
        self.until = self.since + 1

    def name_runs(self) -> None:
        starts = np.flatnonzero(np.r_[True, self.names[1:] != self.names[:-1]])
        ends = np.r_[starts[1:], len(self.names)] - 1
        repeats = (ends - starts + 1).astype(np.uint64)
        names = self.names[starts]
        # Where a run ends depends on the symbols around it.
        since, until = self.since[np.maximum(starts - 1, 0)], self.until[np.minimum(ends + 1, len(self.names) - 1)]
        self.names = np.where(repeats > 1, mix(names * ODD + repeats), names)
        self.lengths = np.add.reduceat(self.lengths, starts)
        self.since, self.until = since, until

    def name_pairs(self, level: int, breaks: np.ndarray) -> None:
        """Name pairs; symbols settled by a break between texts stay as they are."""
        left = mix(self.names + np.uint64(level)) & np.uint64(1) == 1
        pair = np.r_[left[:-1] & ~left[1:], False]
        last = len(self.names) - 1
        first = np.flatnonzero(~np.r_[False, pair[:-1]])
        paired = pair[first]
        after = np.minimum(first + 1, last)
        names = np.where(paired, mix(self.names[first] * ODD + self.names[after]), self.names[first])
        # A lone left symbol depends on the next one, a lone right symbol on the one before.
        since = np.where(left[first], self.since[first], self.since[np.maximum(first - 1, 0)])
        until = np.where(left[first], self.until[after], self.until[first])
        self.names, self.since, self.until = names, since, until
        self.lengths = np.add.reduceat(self.lengths, first)


def recompress(words: np.ndarray, levels: int) -> Symbols:
    symbols = Symbols(words)
    for level in range(levels):
        symbols.name_runs()
        symbols.name_pairs(level, words)
    return symbols


def longest(names: np.ndarray, lengths: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The place of the longest symbol in each range, of equals that with the lowest hash, then the first.

    Long symbols are rare by themselves, so few texts share one by chance.  No range is empty.
    """
    place = np.uint64(2**24 - 1)
    order = (63 - np.minimum(lengths, 63)).astype(np.uint64) << np.uint64(58) | mix(names) >> np.uint64(6)
    tables = [order & ~place | np.arange(len(names), dtype=np.uint64)]
    size = np.frexp(stop - start)[1] - 1
    for k in range(int(size.max(initial=0))):
        tables.append(np.minimum(tables[-1], np.r_[tables[-1][2**k:], tables[-1][-(2**k):]]))
    best = np.empty(len(start), np.uint64)
    for k, table in enumerate(tables):
        at = size == k
        best[at] = np.minimum(table[start[at]], table[stop[at] - 2**k])
    return (best & place).astype(np.int64)


def picks(words: np.ndarray, size: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``size`` words, the name and the place of the symbol that it picks."""
    symbols = recompress(words, levels)
    windows = np.arange(len(words) - size + 1)
    start = np.searchsorted(symbols.since, windows)
    stop = np.searchsorted(symbols.until, windows + size, "right")
    # A window whose words settle no symbol, such as one within a run, picks a word.
    high = stop > start
    names, places = np.empty(len(windows), np.uint64), np.empty(len(windows), np.int64)
    at = longest(symbols.names, symbols.lengths, start[high], stop[high])
    names[high], places[high] = symbols.names[at], at
    at = longest(words, np.ones(len(words), np.int64), windows[~high], windows[~high] + size)
    names[~high], places[~high] = words[at], ~at
    return names, places


def parts(texts: Iterable[bytes], size: int) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """The places and words of all texts with ``size`` words or more, some ``PART`` words at a time."""
    places, found, total = [], [], 0
    for i, text in enumerate(texts):
        words = text.split()
        if len(words) >= size:
            places.append(i)
            found.append(words)
            total += len(words) + 1
        if total >= PART:
            yield places, found
            places, found, total = [], [], 0
    if places:
        yield places, found


def picked(rows: DataFrame, size: int, levels: int) -> DataFrame:
    """Stretches of windows that pick the same symbol: key, id, name, content (a hash), first, last window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for part, texts in parts(byte_texts(batch.column("text")), size):
                yield find(batch, part, texts)

    def find(batch: pa.RecordBatch, part: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        # Texts stand in one row, with a break before, between and after them that equals no word and no other break.
        sizes = np.array([len(t) + 1 for t in texts])
        starts = 1 + np.cumsum(sizes) - sizes
        words = mix(np.arange(1 + sizes.sum(), dtype=np.uint64) + OTHER)
        inner = np.ones(len(words), bool)
        inner[starts - 1] = inner[-1] = False
        words[inner] = hash_words([w for t in texts for w in t])
        names, places = picks(words, size, levels)
        owner = np.r_[0, np.repeat(np.arange(len(texts)), sizes)][:len(names)]
        window = np.arange(len(names)) - starts[owner]
        whole = (window >= 0) & (window + size < sizes[owner])
        names, places, owner, window = names[whole], places[whole], owner[whole], window[whole]
        first = np.r_[True, (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])]
        last = np.r_[first[1:], True]
        at = pa.array(np.array(part)[owner[first]])
        # All these windows hold the symbol, so the first and the last of them cover the whole stretch.
        hashes = window_hashes(words, size)[whole]
        content = mix(mix(hashes[first] * ODD + hashes[last]) + (window[last] - window[first]).astype(np.uint64))
        return pa.RecordBatch.from_arrays(
            [batch.column("key").take(at), batch.column("id").take(at), pa.array(names[first].view(np.int64)),
             pa.array(content.view(np.int64)), pa.array(window[first].astype(np.int32)), pa.array(window[last].astype(np.int32))],
            ["key", "id", "name", "content", "first", "last"],
        )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"key bigint, id {id_type}, name bigint, content bigint, first int, last int")


def spans(stretches: list[dict], settled: bool) -> np.ndarray:
    """The windows of all stretches that are, or are not, settled as repeats."""
    found = [np.arange(s["first"], s["last"] + 1) for s in stretches if s["settled"] == settled]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def windows(rows: DataFrame, size: int) -> DataFrame:
    """Both hashes of the windows in ``stretches`` that are still open: key, id, window, hash, check."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for i, (text, stretches) in enumerate(zip(byte_texts(batch.column("text")), batch.column("stretches").to_pylist())):
                at = spans(stretches, False)
                if not len(at):
                    continue
                words = hash_words(text.split())
                own = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(own), batch.column("id").take(own), pa.array(at.astype(np.int32)),
                     pa.array(window_hashes(words, size)[at].view(np.int64)),
                     pa.array((window_hashes(words, size, OTHER)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["key", "id", "window", "hash", "check"],
                )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"key bigint, id {id_type}, window int, hash bigint, check int")


def left_over(text: bytes, repeats: list[int] | None, stretches: list[dict] | None, size: int) -> tuple[int, int, bytes]:
    """A text's words, how many of them repeated windows cover, and the text without those."""
    words = WORD.findall(text)
    covering = np.concatenate([spans(stretches or [], True), np.array(repeats or [], np.int64)])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, covering, 1)
    np.add.at(edges, covering + size, -1)
    left = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
    return len(words), len(words) - len(left), b"".join(left).strip()


def cut(rows: DataFrame, size: int, shown: Callable[[bytes], str]) -> DataFrame:
    """Texts without the words in ``repeats`` and settled ``stretches``: key, n_words, n_removed, kept."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = [batch.column(c).to_pylist() for c in ("repeats", "stretches")]
        found = [left_over(*row, size) for row in zip(byte_texts(batch.column("text")), *marks)]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([n for n, _, _ in found], pa.int64()), pa.array([n for _, n, _ in found], pa.int64()),
             pa.array([shown(left) for _, _, left in found], pa.string())],
            ["key", "n_words", "n_removed", "kept"],
        )

    return map_batches(rows, run, "key bigint, n_words bigint, n_removed bigint, kept string")


def keyed(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return rows.select(row_key(F.col(id_column), F.col(text_column)).alias("key"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))


def repeated_windows(rows: DataFrame, size: int, levels: int) -> DataFrame:
    """What rows of (key, id, text) repeat of rows with a smaller id: key, stretches, repeats.

    Settled stretches and the windows in ``repeats`` are all repeats; other rows have none.
    """
    found = materialise(picked(rows.where("id IS NOT NULL"), size, levels), "recompression")
    contents = found.groupBy("name", "content").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    contents = materialise(contents, "stretches")
    several = contents.groupBy("name").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b")
    shared = contents.join(several.select("name", F.lit(True).alias("open")), "name", "left").where("open OR low < high")
    shared = materialise(shared, "shared-contents")
    # Most stretches occur once; they are left out before the join sends rows around.
    known = KeyFilter(shared, "content", filter_bits(shared.count()))
    stretches = materialise(
        passing(found, known, "content").join(shared.select("name", "content", "low", "open"), ["name", "content"]).where("id > low OR open")
        .groupBy("key").agg(F.collect_set(F.struct("first", "last", (F.col("id") > F.col("low")).alias("settled"))).alias("stretches")),
        "shared-stretches",
    )
    discard(found, contents, shared)
    # Only texts with windows that are still open are read again.
    unsettled = stretches.where(F.exists("stretches", lambda s: ~s["settled"]))
    texts = passing(rows, KeyFilter(unsettled)).dropDuplicates(["key"])
    texts = materialise(texts.join(unsettled, "key"), "shared-texts")
    open_windows = windows(texts, size)
    earliest = open_windows.groupBy("hash", "check").agg(F.min("id").alias("low"))
    repeats = (
        open_windows.join(earliest, ["hash", "check"]).where("id > low")
        .groupBy("key").agg(F.collect_list("window").alias("repeats"))
    )
    settled = F.exists("stretches", lambda s: s["settled"])
    marks = materialise(stretches.join(repeats, "key", "left").where(settled | F.col("repeats").isNotNull()), "repeats")
    discard(texts, stretches)
    return marks


def remove_repeats(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50,
                   shown: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Texts that lose words: key (as ``row_key`` gives it), n_words, n_removed and kept.

    A word goes if it lies in a window of ``size`` words that a row with a smaller id holds too; the
    others keep their white space.  ``shown`` turns what is left into the value of kept.  Rows that lose
    nothing are not returned, and rows that repeat both id and text give one result.  Null texts, texts
    shorter than a window and rows with a null id lose nothing and take nothing from others.
    """
    rows = keyed(rows, id_column, text_column)
    marks = repeated_windows(rows, size, LEVELS)
    return cut(passing(rows, KeyFilter(marks)).dropDuplicates(["key"]).join(marks, "key"), size, shown)


def without_repeats(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50) -> DataFrame:
    """All rows as (row, text, n_removed): their other columns, and their texts as ``remove_repeats`` leaves them.

    Texts that lose nothing stay as they are.  Each text is sent around once, to meet what it repeats.
    """
    marks = repeated_windows(keyed(rows, id_column, text_column), size, LEVELS)
    others = F.struct(*[F.col(c) for c in rows.columns if c != text_column]).alias("row")
    marked = rows.select(row_key(F.col(id_column), F.col(text_column)).alias("key"), others, F.col(text_column).alias("text"))
    marked = marked.join(marks, "key", "left")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = np.flatnonzero(batch.column("stretches").is_valid().to_numpy(zero_copy_only=False))
        some = batch.take(pa.array(at))
        removed, texts = np.zeros(len(batch), np.int64), np.full(len(batch), None, object)
        repeated = [some.column(c).to_pylist() for c in ("repeats", "stretches")]
        for i, row in zip(at, zip(byte_texts(some.column("text")), *repeated)):
            _, removed[i], left = left_over(*row, size)
            texts[i] = left.decode()
        text = pc.if_else(pa.array(removed > 0), pa.array(texts, pa.string()), batch.column("text").cast(pa.string()))
        return pa.RecordBatch.from_arrays([batch.column("row"), text, pa.array(removed)], ["row", "text", "n_removed"])

    schema = marked.select("row", "text", F.lit(0).cast("bigint").alias("n_removed")).schema
    return map_batches(marked, run, schema)


def words_digest(text: bytes) -> str:
    return hashlib.sha256(b" ".join(text.split())).hexdigest()


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier documents, and a digest of the rest."""
    rows = documents(spark, data_dir)
    changed = remove_repeats(rows, shown=words_digest).select("key", "n_removed", F.col("kept").alias("changed"))

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = byte_texts(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("id"), pa.array([len(t.split()) for t in texts], pa.int64()),
             pa.array([words_digest(t) for t in texts], pa.string())],
            ["key", "doc_id", "n_words", "digest"],
        )

    return map_batches(keyed(rows, "doc_id", "text"), whole, "key bigint, doc_id bigint, n_words bigint, digest string").join(
        changed, "key", "left"
    ).select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
             F.coalesce("changed", "digest").alias("kept_sha256"))
