"""Token counts of byte-pair vocabularies without producing token identifiers.

A text's count is its number of initial symbols minus the merges applied to them.
The merges come from a heap of adjacent pairs over a linked list of symbols: the
pair of lowest rank is merged first, the leftmost of equals.  A SentencePiece
vocabulary ranks a pair by the score of the piece that it forms.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import documents, map_batches, str_texts
from courtflow.llm.units import UnitCache

SPACE = "▁"


class MergeCounter:
    """Counts tokens as the vocabulary in ``model_path`` gives them."""

    def __init__(self, model_path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytewise = any(map(model.is_byte, ids))
        # Units may be cut before a space only if no piece holds one behind another character.
        self.cuts = not any(SPACE in piece.lstrip(SPACE) for piece in self.ranks)
        self.lines = not any("\n" in piece for piece in self.ranks)
        self.known = UnitCache(lambda units: map(self.merged, units))

    def merged(self, unit: str) -> int:
        """Symbols left after all merges; an unknown character counts its bytes."""
        symbols = list(unit)
        count = sum(1 if c in self.ranks or not self.bytewise else len(c.encode()) for c in symbols)
        last = len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        ranks = self.ranks
        heap = [(ranks[pair], i, i + 1, pair) for i in range(last) if (pair := symbols[i] + symbols[i + 1]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            beyond = after[left] = after[right]
            after[right] = -1
            count -= 1
            if beyond <= last:
                before[beyond] = left
                if (grown := pair + symbols[beyond]) in ranks:
                    heapq.heappush(heap, (ranks[grown], left, beyond, grown))
            if (prior := before[left]) >= 0 and (grown := symbols[prior] + pair) in ranks:
                heapq.heappush(heap, (ranks[grown], prior, left, grown))
        return count

    def units(self, text: str) -> list[str]:
        """Cut before every run of spaces and around line feeds, which no merge crosses."""
        if not text:
            return []
        text = self.model.normalize(text)
        if not self.cuts:
            return [text]
        units = [u for line in text.replace("\n", "\0\n\0").split("\0") for u in self.spaced(line)] \
            if self.lines and "\0" not in text else self.spaced(text)
        return units

    def spaced(self, text: str) -> list[str]:
        head, *rest = text.split(SPACE)
        if "" not in rest:
            return [head, *[SPACE + u for u in rest]]
        units, spaces = [head], ""
        for u in rest:
            spaces += SPACE
            if u:
                units.append(spaces + u)
                spaces = ""
        return [*units, spaces] if spaces else units

    def counts(self, texts: list[str]) -> list[int]:
        return [sum(found) for found in self.known.of_texts(texts, self.units)]


@lru_cache(maxsize=1)
def counter(model_path: str) -> MergeCounter:
    """One counter per worker process, whose known units serve all its tasks."""
    return MergeCounter(model_path)


def count_tokens(rows: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, n_bytes (UTF-8) and n_tokens.

    Null and empty texts have no tokens.  Each row is counted alone, so repeated rows
    and null ids come back as they are, and other columns are not read.
    """
    id_type = rows.schema[id_column].dataType.simpleString()
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = str_texts(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
             pa.array(counter(model_path).counts(texts), pa.int64())],
            ["id", "n_bytes", "n_tokens"],
        )

    return map_batches(rows, count, f"id {id_type}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """For every document, its bytes, its tokens and whether they exceed a context of ``limit``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, data_dir), model).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
