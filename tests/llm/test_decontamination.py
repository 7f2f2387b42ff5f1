"""Benchmark items inside texts, against a search for every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from courtflow.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id string, `hits` int"


def lower(text: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text)


def brute(texts: dict, items: list, size: int) -> dict:
    """Per text, the hit words' offsets and the items found."""
    found = {}
    for i, text in texts.items():
        spans = [m.span() for m in WORD.finditer(lower(text or ""))]
        words = [lower(text)[a:b] for a, b in spans]
        hit, names = set(), set()
        for name, item in items:
            own = WORD.findall(lower(item or ""))
            runs = [own[j:j + size] for j in range(max(1, len(own) - size + 1))] if own else []
            for k in range(len(words)):
                for run in runs:
                    if words[k:k + len(run)] == run:
                        hit.update(range(k, k + len(run)))
                        names.add(name)
        found[i] = (len(words), [spans[k] for k in sorted(hit)], sorted(str(n) for n in names if n is not None))
    return found


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts and items: passages of other lengths, odd punctuation, short, null and repeated ones."""
    pick = random.Random(7)
    words = ["Tee", "kühl", "x1", "no", "漢字", "so", "é", "A", "b"]
    say = lambda n: "".join(pick.choice(words) + pick.choice([" ", ", ", "\n", "--", "\x7f", "_"]) for _ in range(n))
    items = [(i, say(pick.randint(9, 40))) for i in range(12)] + [(20, "One! two"), (21, None), (22, " ?"), (None, say(30))]
    items += [items[0], (30, items[0][1])]
    texts = [say(pick.randint(0, 60)) + (items[i % 12][1][5:] if i % 3 else "") + say(pick.randint(0, 9)) for i in range(60)]
    texts += [None, "", "?", "one TWO", "stone two", "one twofold", items[2][1] * 3, "no " * 3000 + items[3][1]]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    return dict(enumerate(texts)), items, spark.createDataFrame(rows + [rows[1], rows[1]], SCHEMA), \
        spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(("size", "block"), [(10, decontamination.BLOCK), (10, 3000), (4, 3000)])
def test_found_items_equal_brute_force(tables, size, block):
    texts, items, rows, item_rows = tables
    found = decontamination.find_items(rows, item_rows, size, block=block).collect()
    wanted = brute(texts, items, size)
    assert len(found) == len(texts) + 2 and any(w[1] for w in wanted.values())
    for r in found:
        assert (r.n_words, [(h.start, h.end) for h in r.hits], r["items"]) == wanted[r.id]


def test_empty_tables(tables, spark):
    texts, _, rows, item_rows = tables
    assert decontamination.find_items(rows.limit(0), item_rows).count() == 0
    found = decontamination.find_items(rows, item_rows.limit(0)).collect()
    assert len(found) == len(texts) + 2 and not any(r.hits or r["items"] for r in found)
