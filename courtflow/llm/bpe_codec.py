"""Byte-pair encoding and decoding that works out shared word prefixes once.

The distinct words of a batch go into a trie.  A depth-first walk gives every
node the last token of the encoding of its prefix: the one vocabulary entry that
ends there and does not merge with the last token of the shorter prefix before
it.  Following last tokens back to the root spells a word's encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtflow.llm.texts import documents, map_batches, str_texts
from courtflow.llm.units import UnitCache

SPACE = re.compile(r"[\s\x1c-\x1f]")

class Endings:
    """Reads letters one by one and tells which tokens end at each, longest first.

    A state is the longest run of letters read last that begins some token; ``shorter`` leads
    to the next shorter one.
    """

    def __init__(self, vocabulary: dict[str, int], word_end: str):
        self.next: dict[int, int] = {}
        self.shorter, own = [0], [{}]
        levels: list[list[tuple[int, int, int]]] = []
        for token, number in vocabulary.items():
            letters = token.removesuffix(word_end)
            state = 0
            for depth, letter in enumerate(map(ord, letters)):
                key = state << 9 | letter
                if key not in self.next:
                    self.next[key] = len(own)
                    own.append({})
                    self.shorter.append(0)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((state, letter, self.next[key]))
                state = self.next[key]
            own[state][letters != token] = (number, len(letters))
        # For each state: tokens inside a word, and tokens at its end.
        self.tokens: list[tuple] = [((), ())] * len(own)
        for depth, level in enumerate(levels):
            for parent, letter, state in level:
                self.shorter[state] = self.step(self.shorter[parent], letter) if depth else 0
                below = self.tokens[self.shorter[state]]
                self.tokens[state] = tuple((own[state][e], *below[e]) if e in own[state] else below[e] for e in (False, True))

    def step(self, state: int, letter: int) -> int:
        while (found := self.next.get(state << 9 | letter)) is None and state:
            state = self.shorter[state]
        return found or 0


def trie(words: list[str]) -> tuple[list[int], list[int], dict[int, str]]:
    """The nodes of a trie in depth-first order: each one's letter and depth, and the words that end at a node.

    Sorted words are inserted one after the other, so a word's new nodes follow those that it shares.
    """
    letters, depths, ends = [0], [0], {}
    before = ""
    for word in sorted(words):
        shared = 0
        for old, new in zip(before, word):
            if old != new:
                break
            shared += 1
        letters += map(ord, word[shared:])
        depths += range(shared + 1, len(word) + 1)
        ends[len(letters) - 1] = before = word
    return letters, depths, ends


class TrieCodec:
    """Encodes with a vocabulary file of lower-case words with word ends and no decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError(f"{path}: expected a vocabulary with word ends and without a decoder")
        vocabulary: dict[str, int] = model["vocab"]
        self.names = {i: token for token, i in vocabulary.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        # How each token is made: its rank and two parts.  Letters come first of all.
        self.made = {i: (-1, i, i) for i in self.names}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.ranks[pair] = rank
            self.made[vocabulary[left + right]] = (rank, *pair)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.endings = Endings({t: i for t, i in vocabulary.items() if t not in self.special}, model["end_of_word_suffix"])
        rules = Tokenizer.from_file(path)
        self.normalise, self.words = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.tokens = UnitCache(self.encode_words)
        self.known = UnitCache(self.solve)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens together gives back these two tokens.

        Merges are taken back, the last one first.  Whatever then meets at the border must not have
        merged before the merge taken back; of equal ranks, the left merge comes first.
        """
        ranks, made = self.ranks, self.made
        if (left, right) in ranks:
            return False
        (last_left, _, left_part), (last_right, right_part, _) = made[left], made[right]
        while last_left >= 0 or last_right >= 0:
            if last_left > last_right:
                left, last = left_part, last_left
                last_left, _, left_part = made[left]
            else:
                right, last = right_part, last_right + 1
                last_right, right_part, _ = made[right]
            if ranks.get((left, right), last) < last:
                return False
        return True

    def encode_words(self, words: list[str]) -> list[tuple[int, str, str]]:
        """The tokens of each word, given in byte letters: their number, ids and names, joined by a space."""
        letters, depths, ends = trie(words)
        out = {}
        deepest = max(depths) + 1
        # Of the prefix of each length on the way down: its state, last token and where that starts.
        states, lasts, starts = [0] * deepest, [-1] * deepest, [0] * deepest
        step, endings, apart, names = self.endings.step, self.endings.tokens, self.stay_apart, self.names
        for node in range(1, len(letters)):
            depth = depths[node]
            state = states[depth] = step(states[depth - 1], letters[node])
            inside, at_end = endings[state]
            for token, size in inside:
                start = depth - size
                if not start or apart(lasts[start], token):
                    lasts[depth], starts[depth] = token, start
                    break
            if node in ends:
                for token, size in at_end:
                    start = depth - size
                    if not start or apart(lasts[start], token):
                        break
                ids = [token]
                while start:
                    ids.append(lasts[start])
                    start = starts[start]
                ids.reverse()
                out[ends[node]] = len(ids), " ".join(map(str, ids)), " ".join([names[i] for i in ids])
        return [out[word] for word in words]

    def split(self, unit: str) -> list[str]:
        """The words of a unit in byte letters, and special tokens as they are."""
        parts = self.specials.split(unit)
        return [w for i, part in enumerate(parts) if part
                for w in ([part] if i % 2 else [word for word, _ in self.words(self.normalise(part))])]

    def split_all(self, units: list[str]) -> list[list[str]]:
        """As ``split``, for all units; those without special tokens or other spaces are split together."""
        plain = [u for u in units if u and not SPACE.search(u) and "<|" not in u]
        text = self.normalise(" ".join(plain))
        ends = list(accumulate(len(u) + 1 for u in text.split(" ")))
        found: dict[str, list[str]] = {u: [] for u in plain}
        at = 0
        for word, (start, _) in self.words(text):
            while start >= ends[at]:
                at += 1
            found[plain[at]].append(word)
        return [found[u] if u in found else self.split(u) for u in units]

    def solve(self, units: list[str]) -> list[tuple[int, str, str]]:
        """Per unit: the number of tokens, their ids and the tokens, both joined by a space."""
        split = self.split_all(units)
        self.tokens.learn(set().union(*split) - self.special.keys())
        special = {t: (1, str(i), t) for t, i in self.special.items()}
        out = []
        for words in split:
            if len(words) == 1 and words[0] not in special:
                out.append(self.tokens[words[0]])
                continue
            found = [special[w] if w in special else self.tokens[w] for w in words]
            out.append((sum([n for n, _, _ in found]), " ".join([i for _, i, _ in found]), " ".join([t for _, _, t in found])))
        return out

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: the number of tokens, their ids as text, and the decoded text."""
        for found in self.known.of_texts(texts, lambda text: text.replace("\n", " ").split(" ")):
            found = [x for x in found if x[0]]
            yield sum([x[0] for x in found]), " ".join([x[1] for x in found]), " ".join([x[2] for x in found])


@lru_cache(maxsize=1)
def codec(path: str) -> TrieCodec:
    """One codec per worker process, whose known units serve all its tasks."""
    return TrieCodec(path)


def encode_texts(rows: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, n_tokens, token ids (decimal, joined by a space) and the text they decode to.

    Null and empty texts have no tokens and decode to an empty text.  Each row is encoded
    alone, so repeated rows and null ids come back as they are; other columns are not read.
    """
    return _encoded(rows, vocabulary_path, id_column, text_column, str)


def _encoded(rows: DataFrame, path: str, id_column: str, text_column: str,
             shown: Callable[[str], str]) -> DataFrame:
    id_type = rows.schema[id_column].dataType.simpleString()
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, ids, decoded = [], [], []
        for n, i, d in codec(path).encode(str_texts(batch.column("text"))):
            counts.append(n)
            ids.append(shown(i))
            decoded.append(shown(d))
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["id", "n_tokens", "ids", "decoded"],
        )

    return map_batches(rows, encode, f"id {id_type}, n_tokens bigint, ids string, decoded string")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, digests of its token ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return _encoded(documents(spark, data_dir), path, "doc_id", "text", sha256).select(
        F.col("id").alias("doc_id"), "n_tokens", F.col("ids").alias("ids_sha256"),
        F.col("decoded").alias("decoded_sha256"),
    )
