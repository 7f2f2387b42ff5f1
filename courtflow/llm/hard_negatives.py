"""Hard negatives for contrastive training: rows of other labels nearly as close as a positive.

A tree over bounded sample splits space between points, several at each node, and every row
goes to the nearest.  Each split point keeps the range of its distances to the rows of every
sibling.  A search for scores within a window is a search between two spheres around the query,
so a sibling whose range cannot meet that annulus is left out with all its rows.  Rows of the
remaining leaves are compared exactly.

Inner products become distances by one more component that gives all rows the same norm.

Queries grow with the table and take far more memory than their compressed size tells, so joins
with them merge sorted rows and never gather one side on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.texts import slices
from courtflow.sources.workspace import materialise

WAYS = 8
PACK = 4096  # rows compared at a time
QUERIES = 256
QUERY_SCHEMA = "row bigint, slot int, label bigint, vector array<double>, low double, high double"


@dataclass
class Split:
    """A node: its split points, what lies nearest to each, and the points' distances to those rows."""

    points: np.ndarray
    below: list[Split | int] = field(default_factory=list)  # another node or a leaf's number
    nearest: np.ndarray | None = None  # [point, sibling]: least and greatest distance
    farthest: np.ndarray | None = None


class Tree:
    """Splits a sample until a leaf stands for ``leaf_rows`` rows; ``norm`` is the greatest of all rows."""

    def __init__(self, sample: np.ndarray, share: float, leaf_rows: int, norm: float):
        self.norm = norm
        self.nodes: list[Split] = []
        self.leaves = 0
        self.root = self.split(self.lift(sample), max(WAYS, leaf_rows * share))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def split(self, sample: np.ndarray, enough: float) -> Split | int:
        points = far_apart(sample) if len(sample) > enough else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Split(points)
        self.nodes.append(node)
        node.nearest, node.farthest = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
        near = distances(sample, points).argmin(1)
        node.below = [self.split(sample[near == j], enough) for j in range(len(points))]
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector; on the way, the ranges of distances take it in."""
        leaf = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        vectors = self.lift(vectors)
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                leaf[at] = node
                continue
            far = distances(vectors[at], node.points)
            near = far.argmin(1)
            for j in np.unique(near):
                own = far[near == j]
                node.nearest[:, j] = np.minimum(node.nearest[:, j], own.min(0))
                node.farthest[:, j] = np.maximum(node.farthest[:, j], own.max(0))
                todo.append((node.below[j], at[near == j]))
        return leaf

    def ranges(self) -> list[np.ndarray]:
        return [np.stack([n.nearest, -n.farthest]).ravel() for n in self.nodes]

    def take(self, ranges: list[tuple[int, int, float]]) -> None:
        """Set the ranges of all rows: node, position within its ranges and least value."""
        found = [np.full(r.shape, np.inf) for r in self.ranges()]
        for node, position, least in ranges:
            found[node][position] = least
        for node, values in zip(self.nodes, found):
            node.nearest, farthest = values.reshape(2, *node.nearest.shape)
            node.farthest = -farthest

    def reach(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that may hold scores from ``low`` to ``high``, each with its queries."""
        squares = (queries**2).sum(1) + self.norm**2
        slack = 1e-6 * np.sqrt(squares)  # rounding must not hide a row
        inner, outer = (np.sqrt(np.maximum(squares - 2 * s, 0)) for s in (high, low))
        inner, outer = inner - slack, outer + slack
        queries = np.column_stack([queries, np.zeros(len(queries))])
        todo = [(self.root, np.flatnonzero(low <= high))]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                if len(at):
                    yield node, at
                continue
            far = distances(queries[at], node.points)
            least = np.maximum(far - outer[at, None], inner[at, None] - far)
            most = far + outer[at, None]
            for j, below in enumerate(node.below):
                meets = (node.farthest[:, j] >= least) & (node.nearest[:, j] <= most)
                todo.append((below, at[meets.all(1)]))


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (points**2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def far_apart(sample: np.ndarray) -> np.ndarray:
    """Up to ``WAYS`` different points of the sample, each as far as possible from those before it."""
    chosen = [0]
    far = distances(sample, sample[:1])[:, 0]
    while len(chosen) < WAYS and far.max() > 1e-6 * (1 + np.abs(sample).max()):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


@dataclass
class Index:
    """All rows in packs by leaf, the tree that leads to them, and the sample that gives first bounds."""

    packs: DataFrame
    tree: Tree
    rows: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def build(rows: DataFrame, sample_rows: int, leaf_rows: int) -> Index | None:
    """Index ``rows`` (row, id, label, vector); none if there are none."""
    size = rows.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"),
                    F.max(F.size("vector")).alias("width")).first()
    if not size.n:
        return None
    width = size.width
    share = min(1.0, sample_rows / size.n)
    chance = F.pmod(F.xxhash64("row"), F.lit(2**31)) < F.lit(share * 2**31)  # a random sample of bounded size
    sample = rows.where(chance).select("row", "label", "vector").toArrow().combine_chunks()
    vectors = matrix(sample.column("vector").combine_chunks(), width)
    tree = Tree(vectors, share, leaf_rows, float(np.sqrt(size.norm)))
    shared = rows.sparkSession.sparkContext.broadcast(tree)
    fields = ["leaf", "rows", "ids", "labels", "vectors", "node", "ranges"]
    lists = [pa.list_(pa.int64())] * 3 + [pa.binary()]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        tree.take([])
        waiting: dict[int, list] = {}

        def packed(leaf: int) -> pa.RecordBatch:
            *numbers, found = (np.concatenate(part) for part in zip(*waiting.pop(leaf)))
            made = [pa.array([x], t) for x, t in zip([*numbers, found.tobytes()], lists)]
            return pa.RecordBatch.from_arrays(
                [pa.array([leaf]), *made, pa.array([None], pa.int64()), pa.array([None], pa.list_(pa.float64()))], fields
            )

        for batch in slices(batches, PACK):
            found = matrix(batch.column("vector"), width)
            numbers = [batch.column(c).to_numpy() for c in ("row", "id", "label")]
            leaves = tree.place(found)
            for leaf in np.unique(leaves).tolist():
                at = leaves == leaf
                waiting.setdefault(leaf, []).append([*(x[at] for x in numbers), found[at]])
                if sum(len(part[0]) for part in waiting[leaf]) >= PACK:
                    yield packed(leaf)
        for leaf in list(waiting):
            yield packed(leaf)
        ranges = tree.ranges()
        none = [pa.nulls(len(ranges), t) for t in (pa.int64(), *lists)]
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(len(ranges)), pa.int64()), pa.array(ranges, pa.list_(pa.float64()))], fields)

    packs = materialise(rows.mapInArrow(pack, "leaf bigint, rows array<bigint>, ids array<bigint>, labels array<bigint>, "
                                              "vectors binary, node bigint, ranges array<double>"), "vector-packs")
    ranges = packs.where("node IS NOT NULL").select("node", F.posexplode("ranges")).groupBy("node", "pos").agg(F.min("col"))
    tree.take([tuple(r) for r in ranges.collect()])  # the tree's size, whatever the number of rows
    return Index(packs.where("leaf IS NOT NULL").drop("node", "ranges"), tree,
                 *(sample.column(c).to_numpy() for c in ("row", "label")), vectors)


def fitting(scores: np.ndarray, rows: np.ndarray, labels: np.ndarray, own: dict[str, np.ndarray], same: bool) -> np.ndarray:
    """Which scores count for each query: in its window, of another row, with the same label or another."""
    alike = own["label"][:, None] == labels
    inside = (100 * scores >= own["low"][:, None]) & (100 * scores <= own["high"][:, None])
    return inside & (alike if same else ~alike) & (own["row"][:, None] != rows)


def search(index: Index, queries: DataFrame, same: bool, best: int) -> DataFrame:
    """The ``best`` rows of each query: row, slot, rank, id and score.

    Queries have the columns of ``QUERY_SCHEMA``; ``low`` and ``high`` are hundredfold scores.
    """
    width = index.vectors.shape[1]
    shared = queries.sparkSession.sparkContext.broadcast((index.tree, index.rows, index.labels, index.vectors))
    names = ["row", "slot", "label", "low", "high"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows, labels, vectors = shared.value
        for batch in slices(batches, QUERIES):
            own = {c: batch.column(c).to_numpy() for c in names}
            asked = matrix(batch.column("vector"), width)
            scores = asked @ vectors.T
            scores[~fitting(scores, rows, labels, own, same)] = -np.inf
            if len(rows) >= best:  # the sample's own best rows: none that is worse can be among the best of all
                own["low"] = np.maximum(own["low"], 100 * np.partition(scores, -best)[:, -best])
            for leaf, at in tree.reach(asked, own["low"] / 100, own["high"] / 100):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([leaf]), *[pa.array([own[c][at]], pa.list_(t)) for c, t in zip(names, kinds)],
                     pa.array([asked[at].tobytes()], pa.binary())], ["leaf", *names, "asked"],
                )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in slices(batches, 1):
            own = {c: one.column(c).flatten().to_numpy() for c in names}
            rows, ids, labels = (one.column(c).flatten().to_numpy() for c in ("rows", "ids", "labels"))
            asked, vectors = (np.frombuffer(one.column(c)[0].as_py()).reshape(-1, width) for c in ("asked", "vectors"))
            scores = asked @ vectors.T
            query, found = np.nonzero(fitting(scores, rows, labels, own, same))
            scores = scores[query, found]
            order = np.lexsort([ids[found], -scores, query])
            query, found, scores = query[order], found[order], scores[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < best
            query = query[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (own["row"][query], own["slot"][query], ids[found[kept]], scores[kept])],
                ["row", "slot", "id", "score"],
            )

    asked = queries.mapInArrow(ask, "leaf bigint, row array<bigint>, slot array<int>, label array<bigint>, low array<double>, "
                                    "high array<double>, asked binary")
    found = index.packs.join(asked.hint("merge"), "leaf").mapInArrow(compare, "row bigint, slot int, id bigint, score double")
    order = Window.partitionBy("row", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double"


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[float, float] = (30, 90),
         id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
         sample_rows: int = 4096, leaf_rows: int = 8192) -> DataFrame:
    """Per anchor and each of its closest rows of the same label, the closest rows of other labels within a window.

    Scores are inner products; the window is a share of the positive's score, in percent, both ends included.
    Higher scores come first, then smaller ids.  Ids are whole numbers.  Rows without an id, a label or a vector, with a
    component that is null or not finite, or with fewer components than the longest vector take no part.  Repeated rows
    are rows of their own.  Inner products of whole numbers are exact below 2^53.  The tree is fitted on about
    ``sample_rows`` random rows; all rows are indexed and searched.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    odd = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.withColumn("anchor", is_anchor).where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & ~odd)
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"),
                       F.xxhash64(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"), "anchor")
    rows = materialise(rows, "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == width)
    index = build(rows.drop("anchor"), sample_rows, leaf_rows) if width else None
    if index is None:
        return spark.createDataFrame([], RESULT)
    anchors = rows.where("anchor").select("row", F.col("id").alias("anchor_id"), "label", "vector")
    everything = [F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    near = search(index, anchors.select("row", F.lit(0).alias("slot"), "label", "vector", *everything), True, positives)
    near = materialise(near.select("row", F.col("rank").alias("slot"), F.col("id").alias("positive_id"),
                                   F.col("score").alias("positive_score")).join(anchors.hint("merge"), "row"), "positives")
    bounds = [(F.col("positive_score") * share).alias(name) for name, share in zip(("low", "high"), window)]
    found = search(index, near.select("row", "slot", "label", "vector", *bounds), False, negatives)
    return found.join(near.drop("label", "vector").hint("merge"), ["row", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, on components in steps of 1/256 and labels shifted on every seventh vector."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double"))
                    .otherwise(F.floor(256 * x.cast("double")).cast("double"))).alias("embedding"),
    )
    scores = [F.col(c).cast("bigint").alias(c) for c in ("positive_score", "negative_score")]
    return mine(rows, F.col("vec_id") % 100 == 0).select("anchor_id", "positive_id", "rank", "negative_id", *scores)
