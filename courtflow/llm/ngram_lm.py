"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words are exact.  Counts of all pairs of words are quantised on a logarithmic
scale, and a pair of level q enters the filter q times, once with each level up to q.  A
count is read back by probing level after level until a probe fails.

The filter is cut into shards by the hashes of pairs.  Their number follows the number of
tokens, so that a shard stays small for any corpus.  Texts are scored in parts of a few
megabytes: a part asks once for each of its words and pairs, and each pair is probed in
its own shard.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import ODD, byte_texts, crc_bucket, documents, hash_words, mix
from courtflow.sources.workspace import materialise

SHARD = 2**18  # tokens of training text for each shard
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, beside the hashes of words
WEIGHT = 0.7  # of what the word before tells, against the frequency of the word alone
HALF = np.uint64(32)


class CountFilter:
    """A Bloom filter of (key, level)."""

    PROBES, BASE, ROOM = 6, 1.5, 16  # ROOM: bits for each entry

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        levels = 1 + np.floor(np.log(counts) / math.log(cls.BASE) + 1e-9).astype(int)
        flags = np.zeros(8 * (1 + int(levels.sum()) * cls.ROOM // 8), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in cls.places(keys[levels >= level], level, len(flags)):
                flags[at] = True
        return cls(np.packbits(flags, bitorder="little"))

    @classmethod
    def places(cls, keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        first = mix(keys + np.array([level], np.uint64) * ODD)
        step = mix(first) | np.uint64(1)
        for i in range(cls.PROBES):
            yield ((first + np.uint64(i) * step >> HALF) * np.uint64(size) >> HALF).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for keys not entered."""
        found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
        while len(left):
            entered = np.ones(len(left), bool)
            for at in self.places(keys[left], level, 8 * len(self.bits)):
                entered &= self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
            left = left[entered]
            found[left] = level
            level += 1
        return found

    @classmethod
    def counts(cls, levels: np.ndarray) -> np.ndarray:
        """The middle of the whole numbers that each level stands for."""
        edges = np.ceil(cls.BASE ** np.arange(int(levels.max(initial=0)) + 1.0) - 1e-9)
        return np.r_[0, (edges[:-1] + edges[1:] - 1) / 2][levels]


@dataclass
class Model:
    """The filter's shards (shard, data), their number, and the size of the training text."""

    pairs: DataFrame
    shards: int
    tokens: int
    types: int


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, each text followed by its end; number of tokens of each."""
    words = [t.lower().split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    tokens = np.full(sizes.sum(), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(sizes) - 1] = False
    tokens[inner] = hash_words([w for ws in words for w in ws])
    return tokens, sizes


def parts(batches: Iterable[pa.RecordBatch], size: int = 16_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches that hold about ``size`` bytes of text, with their texts."""
    for batch in batches:
        texts = byte_texts(batch.column("text"))
        part = np.cumsum([0, *map(len, texts)])[:-1] // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start), texts[start:stop]


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def word_counts(rows: DataFrame) -> DataFrame:
    """How often each word occurs, as (key, n); every task adds up its own words first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in parts(batches):
            keys, n = np.unique(text_tokens(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], ["key", "n"])

    return rows.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it.  Before the first stands the last, the end of a text."""
    return mix(np.roll(tokens, 1) * ODD + tokens)


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shards that hold some of the ordered keys, and where the keys of each start and stop."""
    shard = ((keys >> HALF) * np.uint64(shards) >> HALF).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    return shard[starts], starts, np.r_[starts[1:], len(keys)]


def packed(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array([values[i:j].tobytes() for i, j in zip(starts, stops)], pa.binary())


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def squeezed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers below 2^32, compressed byte by byte: all lowest bytes first, then the next."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def restored(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def pair_filters(rows: DataFrame, shards: int) -> DataFrame:
    """The filter of all pairs of words, as (shard, data).

    Within its shard a pair is known by half of its hash, which mixes up far fewer pairs than the filter does.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in parts(batches):
            keys, n = np.unique(pair_keys(text_tokens(texts)[0]), return_counts=True)
            shard, starts, stops = by_shard(keys, shards)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), packed(keys.astype(np.uint32), starts, stops),
                 pa.array([squeezed(n[i:j]) for i, j in zip(starts, stops)], pa.binary())],
                ["shard", "keys", "counts"],
            )

    def build(table: pa.Table) -> pa.Table:
        keys, at = np.unique(unpacked(table.column("keys"), np.uint32), return_inverse=True)
        counts = np.bincount(at, np.concatenate([restored(c) for c in table.column("counts").to_pylist()]))
        bits = CountFilter.of(keys.astype(np.uint64), counts).bits
        return pa.table({"shard": table.column("shard")[:1], "data": pa.array([bits.tobytes()], pa.binary())})

    found = rows.mapInArrow(run, "shard bigint, keys binary, counts binary")
    return found.groupBy("shard").applyInArrow(build, "shard bigint, data binary")


def train(rows: DataFrame, text_column: str = "text") -> tuple[Model, DataFrame]:
    """The model of all given rows, and their exact word counts as (key, n)."""
    rows = rows.select(F.col(text_column).alias("text"))
    vocabulary = materialise(word_counts(rows), "lm-words")
    types, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(1, -(-tokens // SHARD))
    return Model(materialise(pair_filters(rows, shards), "lm-pairs"), shards, tokens, types), vocabulary


def text_parts(rows: DataFrame) -> DataFrame:
    """Texts in parts: part, ids, sizes, words (hashes, frequent ones first) and tokens (places among the words)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch, texts in parts(batches):
            tokens, sizes = text_tokens(texts)
            words, places, n = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column("id")),
                 *[pa.array([x], pa.binary()) for x in (squeezed(sizes), words[order].tobytes(), squeezed(rank[places]))]],
                ["part", "ids", "sizes", "words", "tokens"],
            )
            part += 1

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"part bigint, ids array<{id_type}>, sizes binary, words binary, tokens binary")


def asked(texts: DataFrame, shards: int, keys_of: Callable[..., np.ndarray], columns: list[str], kind: type) -> DataFrame:
    """What each part asks of each shard, its keys in order: shard, part, data."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *text in zip(*[batch.column(c).to_pylist() for c in ("part", *columns)]):
                keys = np.unique(keys_of(*text))
                shard, starts, stops = by_shard(keys, shards)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(np.full(len(shard), part)), packed(keys.astype(kind), starts, stops)],
                    ["shard", "part", "data"],
                )

    return texts.select("part", *columns).mapInArrow(run, "shard bigint, part bigint, data binary")


def answered(questions: DataFrame, held: DataFrame, look: Callable[[bytes, bytes], np.ndarray], kind: type, name: str) -> DataFrame:
    """A number for each key asked, from what its shard holds (shard, data): part, shard and ``name``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, data = -1, b""
        for batch in batches:
            found: list[tuple[int, int, bytes]] = []
            for shard, part, keys in zip(*[batch.column(c).to_pylist() for c in ("shard", "part", "data")]):
                if part is None:
                    at, data = shard, keys
                else:
                    n = look(data, keys) if shard == at else np.zeros(len(keys) // np.dtype(kind).itemsize)
                    found.append((part, shard, zlib.compress(n.astype(np.int64).tobytes(), 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                ["part", "shard", name],
            )

    both = questions.union(held.select("shard", F.lit(None).cast("bigint"), "data"))
    # What a shard holds stands before what is asked of it.
    both = both.repartition("shard").sortWithinPartitions("shard", F.col("part").asc_nulls_first())
    return both.mapInArrow(run, f"part bigint, shard bigint, {name} binary")


def word_shards(vocabulary: DataFrame, shards: int) -> DataFrame:
    """The exact word counts as (shard, data): ordered pairs of key and count."""

    def build(table: pa.Table) -> pa.Table:
        keys, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        data = np.stack([keys[order], n[order]]).tobytes()
        return pa.table({"shard": table.column("shard")[:1], "data": pa.array([data], pa.binary())})

    shard = F.shiftright(F.shiftrightunsigned("key", 32) * F.lit(shards), 32)
    return vocabulary.select(shard.alias("shard"), "key", "n").groupBy("shard").applyInArrow(build, "shard bigint, data binary")


def word_numbers(data: bytes, asked_keys: bytes) -> np.ndarray:
    keys, n = np.frombuffer(data, np.uint64).reshape(2, -1)
    wanted = np.frombuffer(asked_keys, np.uint64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, n[at], 0)


def pair_levels(data: bytes, asked_keys: bytes) -> np.ndarray:
    return CountFilter(np.frombuffer(data, np.uint8)).levels(np.frombuffer(asked_keys, np.uint32).astype(np.uint64))


def text_pairs(words: bytes, tokens: bytes) -> np.ndarray:
    return pair_keys(np.frombuffer(words, np.uint64)[restored(tokens)])


def score(rows: DataFrame, model: Model, vocabulary: DataFrame, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Per row: id, n_tokens, n_known (seen in training), base_score and score, both log10.

    Null and empty texts consist of their end alone.  Rows are scored one by one, so
    repeated rows and null ids keep results of their own.  With an empty training table every
    token is unknown.  Columns other than the two named are not read.
    """
    id_type = rows.schema[id_column].dataType.simpleString()
    texts = text_parts(rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    texts = materialise(texts, "lm-texts")
    n_tokens, n_types = model.tokens, model.types

    def judge(table: pa.Table) -> pa.Table:
        text = table.filter(table.column("ids").is_valid())
        words = np.frombuffer(text.column("words")[0].as_py(), np.uint64)
        at, sizes = (restored(text.column(c)[0].as_py()).astype(np.int64) for c in ("tokens", "sizes"))
        counts, levels = (
            np.frombuffer(b"".join(map(zlib.decompress, table.filter(table.column(c).is_valid()).sort_by("shard").column(c).to_pylist())), np.int64)
            for c in ("counts", "levels")
        )
        counts = counts[np.argsort(np.argsort(words))]
        _, pair = np.unique(pair_keys(words[at]), return_inverse=True)
        together = CountFilter.counts(levels)[pair]
        alone = ((counts + 0.1) / (n_tokens + 0.1 * (n_types + 1)))[at]
        before = np.roll(counts[at], 1)
        follows = np.minimum(together / np.maximum(before, 1), 1)
        chance = np.where(before > 0, WEIGHT * follows + (1 - WEIGHT) * alone, alone)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((counts[at] > 0).astype(np.int64), np.log10(alone), np.log10(chance))]
        ids = text.column("ids").combine_chunks().flatten()
        return pa.table([ids, pa.array(sizes), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    words = asked(texts, model.shards, lambda words: np.frombuffer(words, np.uint64), ["words"], np.uint64)
    words = answered(words, word_shards(vocabulary, model.shards), word_numbers, np.uint64, "counts")
    pairs = asked(texts, model.shards, text_pairs, ["words", "tokens"], np.uint32)
    pairs = answered(pairs, model.pairs, pair_levels, np.uint32, "levels")
    found = texts.unionByName(words, True).unionByName(pairs, True)
    return found.groupBy("part").applyInArrow(
        judge, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents."""
    rows = documents(spark, data_dir).select("doc_id", "text")
    held_out = crc_bucket(F.col("doc_id"), 10) == 0
    model, vocabulary = train(rows.where(~F.coalesce(held_out, F.lit(False))))
    return score(rows, model, vocabulary).select(
        F.col("id").alias("doc_id"), (crc_bucket(F.col("id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )
