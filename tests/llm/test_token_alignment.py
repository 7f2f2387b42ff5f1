"""Aligned tokens against a search for common ends, from the libraries' own tokens."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from courtflow.llm import token_alignment

SIZE_B = 32000


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts() -> list[str | None]:
    """Made-up texts of odd words, long runs, several scripts and special tokens' strings."""
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("aeioustrné") for _ in range(pick.randint(1, 9)))
    plain = [" ".join(word() for _ in range(pick.randint(1, 80))) for _ in range(50)]
    return plain + plain[:5] + [None, "", " ", "  two  spaces ", "\n\n\tx", "-" * 700, "<|endoftext|> </s> <0x41>", "漢字🙂 ﬁ ½",
                                "ok ▁ no", " " * 999 + "a", "á zwj‍", "0123 4567 don't", "\x00\x01"]


def bytes_of_byte_level() -> dict[str, int]:
    """The printable characters that byte-level vocabularies use for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, from the sets of byte offsets at which tokens end."""
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    alphabet = bytes_of_byte_level()
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
    whole = b" " + (text or "").encode()
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return []
    found, left = [([], [])], {0: a, 1: b}
    ends = [{sum(len(t) for _, t in side[:i + 1]): i for i in range(len(side))} for side in (a, b)]
    at = [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        found.append(tuple([i for i, _ in left[s][at[s]:ends[s][end] + 1]] for s in (0, 1)))
        at = [ends[0][end] + 1, ends[1][end] + 1]
    return found[1:]


@pytest.mark.parametrize("common", [token_alignment.COMMON, 40, 1])
def test_alignment_equals_common_ends(spark, common):
    data = list(enumerate(texts())) + [(None, "of no one"), (0, texts()[0])]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in data], "doc_id long, text string, links string, row int").repartition(3)
    aligned = token_alignment.align_tokens(rows, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    found = token_alignment.link_support(aligned, SIZE_B, common).collect()
    wanted = [(i, groups(t)) for i, t in data]
    links = [Counter((a, b) for g in own for a in g[0] for b in g[1]) for _, own in wanted]
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = Counter(
        (i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), sum(link.values()),
         ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own),
         sum(n for pair, n in link.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in link.items()))
        for (i, own), link in zip(wanted, links)
    )
    assert sum(not own for _, own in wanted) >= 3
    assert Counter((r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found) == expected


def test_stretches_are_jumped_over_exactly():
    pick = random.Random(3)
    for _ in range(300):
        n = pick.randint(1, 90)
        a, b = (sorted({*pick.sample(range(1, n + 1), pick.randint(n // 2, n)), n}) for _ in "ab")
        regular = set(a) & set(b)
        found = token_alignment.irregular_groups(a, b)
        assert all(a[x - 1] == b[y - 1] and (x - i, y - j) != (1, 1) for i, x, j, y in found)
        inside = {e for i, x, j, y in found for e in a[i:x - 1] + b[j:y - 1]}
        assert inside == (set(a) | set(b)) - regular


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(none, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    assert token_alignment.link_support(aligned, SIZE_B).count() == 0
