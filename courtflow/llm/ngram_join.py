"""Groups of texts whose sets of word n-grams are alike, by vertical partitioning.

All n-grams stand in one global order, rare ones first.  Two sets of a given similarity
must share one of the first n-grams of each, which gives the candidate pairs.  The order
is cut into fragments; the overlap of a pair is counted in each fragment on its own and
then summed, so that no task needs a whole long text twice.

Frequencies come from a sketch of fixed size that covers all texts.  It only decides how
good the order is, never which pairs are found.

Large families of near copies are not compared all with all: every candidate is first
compared with the most typical text that shares an n-gram with it, and after that only
texts that are still in different groups are.

Before sets are compared, their parity sketches are: one bit for each few n-grams, which
tells whether an odd number of them fell there.  Sketches never differ in more bits than
the sets differ in n-grams, so no pair that reaches the similarity is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.components import connected
from courtflow.llm.texts import (
    KeyFilter, byte_texts, documents, hash_words, map_batches, mix, slices, window_hashes,
)
from courtflow.sources.workspace import materialise

SLOTS = 2**22
BLOCK = 2**17
FRAGMENT_BITS = 2


def ngrams(text: bytes, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` lower-case words, or of all words if there are fewer."""
    words = hash_words(text.lower().split())
    return np.unique(window_hashes(words, max(1, min(size, len(words)))))


def set_digest(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams + np.uint64(len(grams))).sum()], np.uint64)).view(np.int64)[0])


def slots(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(SLOTS - 1)).astype(np.int64)


def parity_sketch(grams: np.ndarray) -> bytes:
    """Two to four bits for each n-gram, a power of two in all: whether an odd number fell on each."""
    bits = max(64, 2 << (2 * len(grams) - 1).bit_length() - 1)
    counts = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A number of n-grams in which two sketched sets differ at least."""
    a, b = sorted((x, y), key=len)
    while len(b) > len(a):
        half = len(b) // 2
        b = (int.from_bytes(b[:half], "little") ^ int.from_bytes(b[half:], "little")).to_bytes(half, "little")
    return (int.from_bytes(a, "little") ^ int.from_bytes(b, "little")).bit_count()


def summarise(rows: DataFrame, size: int) -> DataFrame:
    """A row for each text (id, node, n, sketch), and each task's n-gram counts in blocks (block, counts)."""
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts, id_type = ["id", "node", "n", "sketch", "block", "counts"], np.zeros(SLOTS, np.uint32), None
        for batch in slices(batches):
            nodes, sizes, sketches, id_type = [], [], [], batch.schema.field("id").type
            for text in byte_texts(batch.column("text")):
                grams = ngrams(text, size)
                np.add.at(counts, slots(grams), 1)
                nodes.append(set_digest(grams) if len(grams) else None)
                sizes.append(len(grams))
                sketches.append(parity_sketch(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.nulls(len(nodes), pa.int32()), pa.nulls(len(nodes), pa.binary())], names)
        for block, part in enumerate(counts.reshape(-1, BLOCK)):
            if part.any():
                kind = np.min_scalar_type(part.max())
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                     pa.array([block], pa.int32()), pa.array([part.astype(kind).tobytes()], pa.binary())], names)

    return rows.mapInArrow(run, f"id {kind}, node bigint, n bigint, sketch binary, block int, counts binary")


def frequencies(blocks: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts, less what every slot holds, in two bytes a slot."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(data, f"u{len(data) // BLOCK}")
                sums[block] = sums.get(block, np.zeros(BLOCK, np.uint64)) + part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes() for s in sums.values()], pa.binary())],
            ["block", "counts"])

    total = np.zeros((SLOTS // BLOCK, BLOCK), np.uint32)
    merged = blocks.repartition("block").mapInArrow(run, "block int, counts binary")
    for row in merged.toLocalIterator():
        total[row["block"]] = np.frombuffer(row["counts"], np.uint32)
    return np.minimum(total - total.min(), 2**16 - 1).astype(np.uint16).ravel()


def first_grams(rows: DataFrame, size: int, percent: int, order: np.ndarray) -> DataFrame:
    """The n-grams of each text of which a similar text must share one: gram, node, n, rest.

    ``rest`` counts the n-grams from this one on.
    """
    shared = rows.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            found, nodes, sizes = [], [], []
            for text in byte_texts(batch.column("text")):
                grams = ngrams(text, size)
                node = set_digest(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    first = len(grams) - -(-percent * len(grams) // 100) + 1
                    found.append(grams[np.lexsort((grams, shared.value[slots(grams)]))[:first]])
                    nodes.append(node)
                    sizes.append(len(grams))
            if found:
                counts = np.array(list(map(len, found)))
                n = np.repeat(sizes, counts)
                place = np.arange(len(n)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), counts)),
                     pa.array(n.astype(np.int32)), pa.array((n - place).astype(np.int32))],
                    ["gram", "node", "n", "rest"])

    return rows.mapInArrow(run, "gram bigint, node bigint, n int, rest int")


def enough(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m members that share ``overlap`` reach the similarity."""
    return (100 + percent) * overlap.cast("bigint") >= percent * (n.cast("bigint") + m)


def promising(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches (node, n, sketch) allow the similarity."""

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        both = zip(*[batch.column(c).to_pylist() for c in ("n", "m", "left", "right")])
        near = [(100 + percent) * least_difference(x, y) <= (100 - percent) * (n + m) for n, m, x, y in both]
        return batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = (
        pairs.join(sketches.select(F.col("node").alias("a"), "n", F.col("sketch").alias("left")), "a")
        .join(sketches.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("right")), "b")
    )
    return map_batches(both.select("a", "b", "n", "m", "left", "right"), choose, "a bigint, b bigint")


def linked(pairs: DataFrame, rows: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity, by overlaps summed over the fragments of the order."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = members.join(nodes, "node").groupBy("node").agg(F.min("id").alias("id")).select(F.xxhash64("id").alias("key"))
    chosen = rows.sparkSession.sparkContext.broadcast(KeyFilter(texts))

    def fragments(batch: pa.RecordBatch) -> pa.RecordBatch:
        # One text stands for all with the same set; others that the filter lets through meet no pair or repeat a set.
        held = batch.filter(pa.array(chosen.value.holds(batch.column("key").to_numpy())))
        keys, places, sizes, grams = [], [], [], []
        for text in byte_texts(held.column("text")):
            found = ngrams(text, size)
            if not len(found):
                continue
            node = set_digest(found)
            cuts = np.searchsorted(found >> np.uint64(64 - FRAGMENT_BITS), np.arange(1, 2**FRAGMENT_BITS))
            for fragment, part in enumerate(np.split(found, cuts)):
                keys.append(node)
                places.append(fragment)
                sizes.append(len(found))
                grams.append(part.tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(places, pa.int32()), pa.array(sizes, pa.int64()), pa.array(grams, pa.binary())],
            ["node", "fragment", "n", "grams"])

    sets = map_batches(rows.select(F.xxhash64("id").alias("key"), "text"), fragments, "node bigint, fragment int, n bigint, grams binary")
    sets = materialise(sets.dropDuplicates(["node", "fragment"]), "ngram-fragments")

    def overlap(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(c).to_pylist() for c in ("left", "right")]
        counts = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True)) for x, y in zip(*columns)]
        return pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("a", "b", "n", "m")], pa.array(counts, pa.int64())], ["a", "b", "n", "m", "overlap"])

    both = (
        pairs.join(sets.select(F.col("node").alias("a"), "fragment", "n", F.col("grams").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), "fragment", F.col("n").alias("m"), F.col("grams").alias("right")), ["b", "fragment"])
    )
    partial = map_batches(both.select("a", "b", "n", "m", "left", "right"), overlap, "a bigint, b bigint, n bigint, m bigint, overlap bigint")
    total = partial.groupBy("a", "b", "n", "m").agg(F.sum("overlap").alias("overlap"))
    return total.where(enough(F.col("overlap"), F.col("n"), F.col("m"), percent)).select("a", "b")


def similar_groups(rows: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per row: id, n_ngrams and group_id, the smallest id that links reach.

    Two texts link if their sets of n-grams have a Jaccard similarity of ``percent`` or more.  Texts
    with fewer words than an n-gram form one n-gram of all their words.  Null texts and texts without
    words link with nothing and stand alone.  Rows that repeat an id are all returned; rows with a null id take
    part in no link but may stand in a group of rows with equal texts.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    summary = materialise(summarise(rows, size), "ngram-sets")
    members = summary.where("block IS NULL").select("id", "node", "n")
    order = frequencies(summary.where("block IS NOT NULL").select("block", "counts"))
    grams = materialise(first_grams(rows.where("id IS NOT NULL"), size, percent, order), "first-ngrams")

    # The hub of an n-gram has the fewest rarer n-grams before it: it is the most typical text there.
    typical = F.struct((F.col("n") - F.col("rest")).alias("rarer"), "node", "n", "rest")
    hubs = grams.groupBy("gram").agg(F.min(typical).alias("hub"), F.min("node").alias("low"), F.max("node").alias("high"))
    shared = materialise(grams.join(hubs.where("low <> high").select("gram", "hub"), "gram"), "shared-ngrams")
    stars = shared.where(F.col("node") != F.col("hub.node")).where(
        enough(F.least("rest", "hub.rest"), F.col("n"), F.col("hub.n"), percent)
    ).select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
    sketches = summary.where("node IS NOT NULL").select("node", "n", "sketch").dropDuplicates(["node"])
    stars = materialise(promising(stars.distinct(), sketches, percent), "ngram-pairs")
    links = materialise(linked(stars, rows, members, size, percent), "ngram-links")
    labels = connected(links)

    # What is left to compare: texts that share an n-gram but are in different groups so far.
    spread = shared.select("gram", "node", "n", "rest").distinct().join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    open_grams = spread.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("n").alias("least"))
    spread = spread.join(open_grams.where("low <> high").select("gram", "least"), "gram").where(
        enough(F.col("rest"), F.col("n"), F.greatest("least", F.ceil(F.col("n") * percent / 100)), percent)
    )
    spread = materialise(spread.select("gram", "node", "n", "rest", "label"), "open-ngrams")
    other = spread.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "rest", "label")])
    pairs = spread.join(other, "gram").where("node < other_node AND label <> other_label").where(
        enough(F.least("rest", "other_rest"), F.col("n"), F.col("other_n"), percent)
    ).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    pairs = materialise(promising(pairs, sketches, percent), "ngram-pairs")
    if not pairs.isEmpty():
        labels = connected(links.union(linked(pairs, rows, members, size, percent)))

    grouped = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("group_id"))
    return grouped.join(first, "label", "left").select(
        "id", F.col("n").alias("n_ngrams"), F.coalesce("group_id", "id").alias("group_id")
    )


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group under a similarity of 90 % in runs of three words."""
    return similar_groups(documents(spark, data_dir), 3, 90).select(
        F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("group_id").alias("component_id")
    )
