"""Which tokens of two vocabularies stand for the same bytes.

Both vocabularies cut a text into tokens whose ends ascend.  Wherever two tokens end
together, a group of aligned tokens ends.  Most groups are one token on each side, so a
stretch of them keeps the same shift between the two indices: slices of growing length are
compared at that shift, and whole stretches are jumped over.  Only where they differ are
tokens walked one by one, until they end together again and give the new shift.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.byte_tokens import byte_encoding, byte_ranks
from courtflow.llm.texts import documents, slices, str_texts
from courtflow.sources.workspace import materialise

COMMON = 2**20  # pairs of tokens that every task may hold


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups that are not one token on each side: (first, past last) in ``a`` and in ``b``.

    ``a`` and ``b`` are the ascending ends of tokens over the same bytes.
    """
    groups = []
    i, shift, n = 0, 0, len(a)
    while True:
        step = 1
        while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1 and i < n:
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        if i >= n:
            return groups
        x, y = i, i + shift
        while a[x] != b[y]:
            if a[x] < b[y]:
                x += 1
            else:
                y += 1
        groups.append((i, x + 1, i + shift, y + 1))
        i, shift = x + 1, y - x


def group_numbers(n: int, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each of ``n`` tokens and whether it is its group's last, given where irregular groups lie."""
    edges = np.bincount(firsts, minlength=n + 1) - np.bincount(lasts, minlength=n + 1)
    last = np.cumsum(edges)[:n] == 0
    return np.cumsum(last) - last, last


def weighted_links(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray,
                   size_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids that share a group, as one number each, and how often they do.

    Within a group equal ids are taken together first, so a long group of few ids stays small.
    """
    keys_a, times_a = np.unique(group_a << 32 | ids_a, return_counts=True)
    keys_b, times_b = np.unique(group_b << 32 | ids_b, return_counts=True)
    sizes = np.bincount(keys_b >> 32, minlength=int(group_a[-1]) + 1)
    own = sizes[keys_a >> 32]
    first = (np.cumsum(sizes) - sizes)[keys_a >> 32]
    left = np.repeat(np.arange(len(keys_a)), own)
    right = np.arange(len(left)) - np.repeat(np.cumsum(own) - own - first, own)
    pairs = (keys_a[left] & 0xFFFFFFFF) * size_b + (keys_b[right] & 0xFFFFFFFF)
    pairs, place = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(place, times_a[left] * times_b[right]).astype(np.int64)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary with those of a SentencePiece vocabulary."""

    def __init__(self, ranks_path: str, pieces_path: str):
        ranks = byte_ranks(ranks_path)
        self.first = byte_encoding(ranks)
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.lengths = [0] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.size_b = model.get_piece_size()
        self.pieces = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.size_b)
        ]
        # How an id is written in a group: followed by another of its side, or as the last one.
        self.names = [f"{i}{mark}" for i in range(len(self.lengths)) for mark in ",|"]
        self.second_names = len(self.names)
        self.names += [f"{i}{mark}" for i in range(self.size_b) for mark in ",;"]

    def align(self, text: str, ids_b: list[int]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Token counts of both sides, groups, links, the groups written out, pairs of ids and how often each is linked."""
        pieces = list(map(self.pieces.__getitem__, ids_b))
        if not text or b"".join(pieces) != b" " + text.encode():
            return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        ids_a = self.first.encode_ordinary(" " + text)
        ends_a, ends_b = list(accumulate(map(self.lengths.__getitem__, ids_a))), list(accumulate(map(len, pieces)))
        irregular = np.array(irregular_groups(ends_a, ends_b), np.int64).reshape(-1, 4)
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        group_a, last_a = group_numbers(len(a), irregular[:, 0], irregular[:, 1] - 1)
        group_b, last_b = group_numbers(len(b), irregular[:, 2], irregular[:, 3] - 1)
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + np.cumsum(sizes_a)[group_b]] = self.second_names + 2 * b + last_b
        written = "".join(map(self.names.__getitem__, order.tolist()))[:-1]
        links = weighted_links(group_a, a, group_b, b, self.size_b)
        return len(a), len(b), len(sizes_a), int((sizes_a * sizes_b).sum()), written, *links


@lru_cache(maxsize=1)
def aligner(ranks_path: str, pieces_path: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(ranks_path, pieces_path)


def align_tokens(rows: DataFrame, ranks_path: str, pieces_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: id, n_a, n_b, n_groups, n_links, groups and links (pair, times).

    ``groups`` writes every group as ``a1,a2|b1``, with ``;`` between groups.  A pair is the first vocabulary's id
    times the second one's size plus its id.  Null and empty texts, and those that the second vocabulary changes,
    have no tokens.  Each row is aligned alone, so rows and ids may repeat or be null; other columns are not read.
    """
    id_type = rows.schema[id_column].dataType.simpleString()
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(ranks_path, pieces_path)
        for batch in slices(batches, 500):
            texts = str_texts(batch.column("text"))
            found = [tool.align(t, b) for t, b in zip(texts, tool.second.encode(texts, num_threads=1))]
            *counts, groups, pairs, times = zip(*found)
            offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
            links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), links)], names,
            )

    return rows.mapInArrow(align, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                  "groups string, links array<struct<pair:bigint,times:bigint>>")


def link_support(aligned: DataFrame, size_b: int, common: int = COMMON) -> DataFrame:
    """How well the corpus supports each row's links: the columns of ``aligned`` without links, n_best and count_sum.

    A pair's count is the number of rows that hold it.  ``n_best`` counts the links whose pair has the highest
    count of its first id, ``count_sum`` adds the counts of all links.

    Pairs held more often than the sum of all counts divided by ``common`` can number ``common`` at most, so every
    task gets them; only the rarer pairs are joined by a shuffle.
    """
    aligned = materialise(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline("links"))
    counts = materialise(links.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first = F.floor(F.col("pair") / size_b).alias("first")
    best = counts.groupBy(first).agg(F.max("n").alias("most"))  # a row for each id of a vocabulary
    counts = counts.withColumn("first", first).join(best, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    least = (counts.agg(F.sum("n")).first()[0] or 0) / common
    often, seldom = F.broadcast(counts.where(F.col("n") > least)), counts.where(F.col("n") <= least)
    known = links.join(often, "pair").union(links.join(often, "pair", "left_anti").join(seldom, "pair"))
    support = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return aligned.drop("links").join(support, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how the tokens of two vocabularies align and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"), pieces)
    written = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    size_b = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    return link_support(aligned.withColumn("groups_sha256", written).drop("groups"), size_b).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
