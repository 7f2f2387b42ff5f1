"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams, followed by a linear
softmax.  Both are trained with stochastic gradient descent in numpy on a bounded
sample of labelled rows.  A temperature fitted on rows kept out of the training makes
the probabilities honest, and texts less certain than nearly all of those are rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.texts import byte_texts, crc_bucket, documents, map_batches

BUCKETS = 2**14
UNKNOWN = "und"
NO_LABEL = "unlabelled"
LETTER = regex.compile(r"\p{L}")
# Digits, signs and white space only separate words.
PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: bytes) -> np.ndarray:
    """Hashed byte n-grams of two to four bytes over the lower-case words of a text."""
    data = b" ".join([b"", *text.lower().translate(PLAIN).split(), b""])
    x = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = []
    code = x * np.uint32(2654435761)
    for size in range(1, 4):
        code = (code[:-1] ^ x[size:]) * np.uint32(2654435761)
        grams.append(code >> np.uint32(32 - 14))
    return np.concatenate(grams)


def has_letter(text: bytes) -> bool:
    return bool(text.translate(PLAIN, b" \t\n\r\x0b\x0c").strip()) and bool(LETTER.search(text.decode()))


@dataclass
class Classifier:
    labels: list[str]
    table: np.ndarray  # what each n-gram adds to each label's score
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0  # less certain texts are rejected

    def logits(self, grams: np.ndarray) -> np.ndarray:
        """Scores of a text's n-grams before the softmax."""
        return np.bincount(grams, minlength=BUCKETS) @ self.table / max(1, len(grams)) + self.bias

    def rejects(self, label: str, score: float) -> bool:
        """Whether a prediction is too uncertain; without labels only texts without letters are."""
        return label == UNKNOWN or bool(self.labels) and score < self.least

    def predict(self, text: bytes) -> tuple[str, float]:
        if not has_letter(text):
            return UNKNOWN, 0.0
        if not self.labels:
            return NO_LABEL, 0.0
        p = softmax(self.logits(subwords(text)) / self.temperature)
        return self.labels[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


BAG = np.dtype([("gram", "<u2"), ("share", "<f4")])


def bag(grams: np.ndarray) -> np.ndarray:
    """The share of each distinct n-gram; however long a text is, there are ``BUCKETS`` at most."""
    found, times = np.unique(grams, return_counts=True)
    out = np.empty(len(found), BAG)
    out["gram"], out["share"] = found, times / len(grams)
    return out


def shares(bags: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(bags), BUCKETS))
    for row, one in zip(out, bags):
        row[one["gram"]] = one["share"]
    return out


def fit(bags: list[np.ndarray], labels: list[str], size: int = 16, epochs: int = 12, rate: float = 1.0,
        batch: int = 32) -> Classifier:
    """Train on bags of n-grams; every fifth is kept out for the temperature and the rejection."""
    names = sorted(set(labels))
    y = np.searchsorted(names, labels)
    random = np.random.default_rng(1)
    embeddings = random.normal(0, 0.1, (BUCKETS, size))
    weights, bias = np.zeros((size, len(names))), np.zeros(len(names))
    aside = np.arange(len(bags)) % 5 == 4
    train = np.flatnonzero(~aside)
    steps = max(1, epochs * -(-len(train) // batch))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(train), -(-len(train) // batch)):
            pace = rate * (1 - step / steps)
            step += 1
            found = shares([bags[i] for i in rows])
            hidden = found @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            back = error @ weights.T
            weights -= pace * hidden.T @ error
            bias -= pace * error.sum(0) / len(rows)
            embeddings -= pace * found.T @ back
    model = Classifier(names, embeddings @ weights, bias)
    if aside.any():
        logits, truth = np.concatenate([shares([bags[i]]) @ model.table + model.bias for i in np.flatnonzero(aside)]), y[aside]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-300).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        certain = softmax(logits / model.temperature).max(axis=1)
        model.least = float(min(0.5, np.quantile(certain, 0.001)))
    return model


def train(rows: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id",
          per_label: int = 600) -> Classifier:
    """Fit on at most ``per_label`` rows of each label, with all n-grams of each text.

    Some texts to be judged are short, so some rows also teach a short stretch of their text.

    Rows without a label or without letters teach nothing.  The sample follows a hash of the id, so it
    is the same in every run.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    sample = rows.where("label IS NOT NULL AND text RLIKE '\\\\p{L}'").select("id", "label")
    # Ranked in parts first, so that a label with most of the rows does not fill one task.
    for group in (["label", F.pmod(F.xxhash64("id"), F.lit(64))], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id", "label"), "id")
        sample = sample.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label)
    sample = rows.join(F.broadcast(sample.select("id", "label")), ["id", "label"], "left_semi")

    def draw(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for i, label, text in zip(*[batch.column(c).to_pylist() for c in ("id", "label")], byte_texts(batch.column("text"))):
            out.append((str(i), label, bag(subwords(text)).tobytes()))
            random = np.random.default_rng(zlib.crc32(text))
            if random.random() < 0.4:
                words = text.split()
                start = random.integers(len(words))
                if len(stretch := subwords(b" ".join(words[start:start + random.integers(3, 30)]))):
                    out.append((str(i), label, bag(stretch).tobytes()))
        columns = zip(*out) if out else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary()))],
                                          ["id", "label", "bag"])

    found = map_batches(sample, draw, "id string, label string, bag binary").collect()
    found = sorted((r for r in found if r["bag"]), key=lambda r: (zlib.crc32(r["id"].encode()), bytes(r["bag"])))
    if not found:
        return Classifier([], np.zeros((BUCKETS, 0)), np.zeros(0))
    return fit([np.frombuffer(r["bag"], BAG) for r in found], [r["label"] for r in found])


def identify(rows: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, lang_pred, score (its probability) and rejected.

    Texts that are null or have no letter are ``und`` with a score of 0 and rejected.  A model that saw
    no labelled text calls all others ``unlabelled`` and rejects none of them.  Each row is judged by its text alone; repeated rows and
    null ids come back as they are, and other columns are not read.
    """
    id_type = rows.schema[id_column].dataType.simpleString()
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(t) for t in byte_texts(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
             pa.array([shared.value.rejects(*f) for f in found], pa.bool_())],
            ["id", "lang_pred", "score", "rejected"],
        )

    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_batches(rows, predict, f"id {id_type}, lang_pred string, score double, rejected boolean")


def recognised(rows: DataFrame, model: Classifier, text_column: str = "text") -> DataFrame:
    """The rows that are not rejected, with all their columns."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = byte_texts(batch.column(batch.schema.names.index(text_column)))
        return batch.filter(pa.array([not shared.value.rejects(*shared.value.predict(t)) for t in texts], pa.bool_()))

    return map_batches(rows, choose, rows.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that saw three quarters of the documents."""
    rows = documents(spark, data_dir)
    held_out = crc_bucket(F.col("doc_id"), 4) == 2
    return identify(rows, train(rows.where(~held_out))).select(
        F.col("id").alias("doc_id"), (crc_bucket(F.col("id"), 4) == 2).alias("held_out"), "lang_pred", "score", "rejected"
    )
