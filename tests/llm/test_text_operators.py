"""The text operators against brute force, library results and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from courtflow.llm import (
    bpe_codec, exact_dedup, html_extraction, language_id, line_quality, ngram_join, ngram_lm, sequence_packing,
    substring_dedup, token_counts,
)
from courtflow.llm.units import UnitCache

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, `hot` int"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus() -> list[tuple]:
    """Random texts with copies, near copies, shared passages, empty, null and odd ones, and repeated rows."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6))) for _ in range(400)]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage = say(60)
    texts = [say(pick.randint(1, 150)) for _ in range(60)]
    texts += [texts[i] for i in range(0, 20, 2)] + [f"{say(20)}\n{passage}\t{say(30)}" for _ in range(8)]
    for i in range(20, 40):
        near = texts[i].split(" ")
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    texts += [None, None, "", " \n ", "123 !", "x", "a " * 120, "a " * 90, "<|endoftext|> İ 🙂 ﬁ", say(5000)]
    rows = [(i, t, ("en", "de", None)[i % 3], "s" if i % 2 else None, i, "k", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "of no one", "en", "s", 1, "k", 1)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in corpus() if r[0] is not None}


def test_every_operator_accepts_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model, counts = ngram_lm.train(none)
    for found in (
        exact_dedup.duplicate_groups(none), line_quality.judge_lines(none), ngram_join.similar_groups(none),
        substring_dedup.remove_repeats(none), ngram_lm.score(none, model, counts),
        language_id.identify(none, language_id.train(none)), sequence_packing.pack(none, vocabulary("byte_bpe_50k.tiktoken")),
        token_counts.count_tokens(none, vocabulary("piece_bpe_32k.model")),
        bpe_codec.encode_texts(none, vocabulary("word_bpe_49k.json")), html_extraction.extract(none, "text"),
    ):
        assert found.count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.length(text)])
def test_copies_are_found_by_their_text(rows, texts, digest):
    """Also with a digest that mixes up different texts."""
    found = exact_dedup.duplicate_groups(rows, digest=digest).where("id IS NOT NULL").collect()
    last = {t: i for i, t in sorted(texts.items())}
    assert len(found) == len(corpus()) - 1
    assert all(r.keep_id == last[texts[r.id]] and r.kept == (r.id == r.keep_id) for r in found)


def test_token_counts_and_codes_equal_the_libraries(rows, texts):
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for r in token_counts.count_tokens(rows, vocabulary("piece_bpe_32k.model")).where("id IS NOT NULL").collect():
        assert r.n_tokens == len(pieces.encode(texts[r.id])) and r.n_bytes == len(texts[r.id].encode())
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for r in bpe_codec.encode_texts(rows, vocabulary("word_bpe_49k.json")).where("id IS NOT NULL").collect():
        ids = library.encode(texts[r.id], add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, ids)) and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_sequences_have_no_gaps_and_hold_the_librarys_tokens(rows, texts):
    found = sequence_packing.pack(rows, vocabulary("byte_bpe_50k.tiktoken"), capacity=256).collect()
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    total = sum(r.length for r in found)
    assert max(ends.values()) <= 256 and len(ends) <= -(-total // 256) + 1
    assert sum(r.piece == 0 for r in found) == len(corpus())
    library, wanted = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), set()
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        wanted |= {(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4"))) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {(r.id, r.piece, r.start, r.length, r.ids_crc32) for r in found if r.id is not None} == wanted


def test_packing_plan_needs_no_python_workers(rows, capsys):
    sequence_packing.pack(rows, vocabulary("byte_bpe_50k.tiktoken"), capacity=256).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_a_cache_is_limited_by_the_size_of_its_units():
    cache = UnitCache(lambda units: map(len, units), max_size=1000)
    for i in range(50):
        assert list(cache.of_texts([f"{i} " + "x" * 300], str.split)) == [[len(str(i)), 300]]
        assert sum(len(u) + 50 for u in cache) == cache.size <= 1000


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(rows, texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = ngram_join.similar_groups(rows, size, percent).where("id IS NOT NULL").collect()
    assert {r.id: (r.n_ngrams, r.group_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(3)
    for n, m in ((1, 1), (1, 2), (40, 44), (300, 250), (1000, 3000)):
        pool = np.unique(draw.integers(0, 2**63, n + m, np.uint64))
        x, y = pool[:n], pool[n // 2:n // 2 + m]
        least = ngram_join.least_difference(ngram_join.parity_sketch(x), ngram_join.parity_sketch(y))
        assert least <= len(np.setxor1d(x, y)) and ngram_join.least_difference(*[ngram_join.parity_sketch(x)] * 2) == 0


def test_removed_words_equal_brute_force(rows, texts):
    first: dict[tuple, int] = {}
    split = {i: texts[i].split() for i in sorted(texts)}
    for i, w in split.items():
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    wanted = {}
    for i, w in split.items():
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        if gone:
            wanted[len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] = i
    found = substring_dedup.remove_repeats(rows).collect()
    assert {(r.n_removed, " ".join(r.kept.split())) for r in found} == set(wanted)


def test_copies_are_removed_wherever_their_batch_holds_them(spark):
    """Batches of two texts: each text once stands first and its copy second, or the other way round."""
    pick = random.Random(4)
    say = lambda: " ".join(f"w{pick.randrange(5000)}" for _ in range(50))
    texts = [say() for _ in range(600)]
    data = list(enumerate(texts)) + [(600 + i, texts[i ^ 1]) for i in range(600)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        found = substring_dedup.remove_repeats(spark.createDataFrame(data, "doc_id long, text string").coalesce(1)).collect()
    finally:
        spark.conf.set(name, before)
    assert [(r.n_removed, r.kept) for r in found] == [(50, "")] * 600


def test_few_texts_are_held_as_words_at_once():
    lengths = [30_000, 10, 50, 49, 0, 250_000] + [30_000] * 20
    found = list(substring_dedup.parts((b"a " * n for n in lengths), 50))
    assert [(i, len(words)) for part in found for i, words in zip(*part)] == [(i, n) for i, n in enumerate(lengths) if n >= 50]
    assert all(sum(map(len, texts[:-1])) < 100_000 for _, texts in found)


def test_line_measures_and_common_lines(spark):
    notice = "please accept our cookies today"
    data = [(i, f"{notice}\n" + " ".join(chr(97 + i) + chr(97 + j % 26) + chr(97 + j // 26) for j in range(60)), "h") for i in range(12)]
    data += [(12, f"{notice}\n{notice}\na b c a b c #", "h"), (13, None, "h"), (14, notice, None)]
    found = {r.id: r for r in line_quality.judge_lines(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()}
    assert [found[i].depleted for i in range(15)] == [False] * 12 + [True, False, False]
    assert (found[12].n_dup_lines, found[12].n_symbols, found[12].n_words, found[12].n_repeat_words) == (1, 1, 17, 16)


def test_main_text_of_marked_and_plain_pages():
    story = "A long story about very many things that goes on and on. " * 3
    plain = f"<body><div><a href=x>Home</a> <a href=y>News</a></div><p>{story}<p>Short &amp; <b>bo</b>ld.<div class=comments>No!</div></body>"
    assert html_extraction.main_text(plain) == " ".join(story.split()) + " Short & bold."
    marked = "<nav>Menu</nav><article><h1>T</h1><p>One<p>two<aside>ad</aside></article><footer>(c)</footer><script>1"
    assert html_extraction.main_text(marked) == "T One two"
    assert html_extraction.main_text("") == html_extraction.main_text("<p") == ""


def test_a_story_beside_a_marked_teaser_is_kept():
    story = ["A long story about very many things that goes on and on, with no end in sight."] * 5
    page = f"<article><a href=x>Read this too</a></article><nav>1<p>2<p>3</nav><div><p>{'<p>'.join(story)}</div>"
    assert html_extraction.main_text(page) == " ".join(story)
    page = f"<div>By someone</div><article><p>{'<p>'.join(story)}<p>End.</article><div>Last changed today</div>"
    assert html_extraction.main_text(page) == " ".join([*story, "End."])


def test_names_of_the_whole_page_do_not_hide_its_text():
    story = "A long story about very many things that goes on and on, with no end in sight at all."
    page = '<body class="page has-sidebar"><div class="row with-comments">{}<p>%s</p>{}</div><div class="sidebar">Ad</div></body>' % story
    assert html_extraction.main_text(page.format("", "")) == story
    assert html_extraction.main_text(page.format('<main class="content comments">', "</main>")) == story


STORY = "A long story about very many things that goes on and on, with no end in sight at all."


@pytest.mark.parametrize(("page", "text"), [
    ("<body><form id=page><div><a href=x>Home</a></div><p>{0}<p>{0}</form></body>", "{0} {0}"),
    ("<article><h1>On it</h1><section id='search-methods'><h2 id='related-work'>Related work</h2><p>{0}</section></article>",
     "On it Related work {0}"),
    ("<div><p>{0}<p>{0}" + "<div class=ad>Buy this</div>" * 4 + "<p>The end.</div>", "{0} {0} The end."),
    ("<body><p>Short and good.</p></body>", "Short and good."),
    ("<body><nav><a href=x>Home</a><a href=y>News</a><article><p>{0}</article></body>", "{0}"),
    ("<form><p>Tell us your name and why you write</form><article><p>{0}<div id=comments><p>{0}</div></article>", "{0}"),
    ("<nav>All that we have to say</nav><div><p>{0}</div>", "{0}"),
])
def test_common_page_layouts(page, text):
    assert html_extraction.main_text(page.format(STORY)) == text.format(STORY)


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    say = lambda parts: " ".join("".join(pick.choice(parts) for _ in range(3)) for _ in range(40))
    data = [(i, say(("th", "er", "ing") if i % 2 else ("sch", "eu", "ung")), "en" if i % 2 else "de") for i in range(300)]
    table = spark.createDataFrame(data + [(300, None, "en"), (301, "12 !?", "en")], "doc_id long, text string, lang string")
    found = {r.id: r for r in language_id.identify(table, language_id.train(table.where("doc_id < 200"))).collect()}
    assert np.mean([found[i].lang_pred == data[i][2] for i in range(200, 300)]) > 0.98
    assert {(found[i].lang_pred, found[i].score, found[i].rejected) for i in (300, 301)} == {("und", 0.0, True)}


def test_scores_use_exact_word_counts_and_learn_word_order(spark):
    data = [(i, "red house blue car " * 30 if i % 2 else "blue house") for i in range(40)]
    table = spark.createDataFrame(data + [(40, None), (41, "unseen word")], "doc_id long, text string")
    model, counts = ngram_lm.train(table.where("doc_id < 30"))
    found = {r.id: r for r in ngram_lm.score(table, model, counts).collect()}
    seen = Counter(w for _, t in data[:30] for w in [*t.split(), None])
    share = lambda w: np.log10((seen[w] + 0.1) / (sum(seen.values()) + 0.1 * (len(seen) + 1)))
    assert all(abs(found[i].base_score - sum(map(share, [*(t or "").split(), None]))) < 1e-6 for i, t in [*data, (40, None)])
    assert found[31].score > found[31].base_score and (found[41].n_tokens, found[41].n_known) == (3, 1)


def test_rare_pairs_count_in_a_model_of_many_shards(spark, monkeypatch):
    """Every pair of words is read back, also one that a large corpus holds once."""
    monkeypatch.setattr(ngram_lm, "SHARD", 500)
    pick = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    data = [(i, " ".join(pick.choices(words, k=100))) for i in range(200)]
    table = spark.createDataFrame(data, "doc_id long, text string").repartition(4)
    model, counts = ngram_lm.train(table)
    assert model.shards == 41
    seen, pairs = Counter(), Counter()
    for _, t in data:
        tokens = [None, *t.split(), None]
        seen.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
    assert max(n for (a, b), n in pairs.items() if a and b) <= 5
    total = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for r in ngram_lm.score(table, model, counts).collect():
        tokens = [None, *data[r.id][1].split(), None]
        exact = sum(np.log10(0.7 * pairs[a, b] / seen[a] + 0.3 * (seen[b] + 0.1) / total) for a, b in zip(tokens, tokens[1:]))
        assert abs(r.score - exact) < 0.02 * abs(exact)


def test_pipeline_drops_copies_and_packs_the_rest(spark, rows, texts):
    docs = rows
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == rows.columns
    left = [r.text for r in docs.collect()]
    assert len(left) == len(set(left)) and 60 <= len(left) < len(texts)
    assert hashlib.sha256(texts[59].encode()).hexdigest() in {hashlib.sha256(t.encode()).hexdigest() for t in left}


def test_pipeline_keeps_different_texts_that_share_an_id_or_have_none(spark):
    say = lambda word: " ".join(f"{word}{i}" for i in range(30))
    data = [(1, say("a")), (1, say("b")), (2, say("b")), (None, say("c")), (None, say("d")), (None, say("a")), (None, say("c"))]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    wanted = {1: say("a"), 2: say("b")}
    for stage in (corpus_pipeline.one_copy, corpus_pipeline.one_of_each_kind):
        docs = stage(spark, docs, "")
        found = [(r.doc_id, r.text) for r in docs.collect()]
        assert len(found) == 4 and {t for i, t in found if i is None} == {say("c"), say("d")}
        assert {i: t for i, t in found if i is not None} == wanted


def test_rows_without_repeats_keep_their_other_columns(spark):
    # Made-up texts: a shared passage in different surroundings, an exact copy, and odd rows.
    passage = " ".join(f"w{i}" for i in range(60))
    data = [(1, f"start  {passage} end", "a"), (2, f"other {passage}\tclose\n", None), (3, passage, "c"), (4, None, "d"), (5, "", "e"),
            (6, " short\ttext ", "f"), (6, " short\ttext ", "f"), (None, passage, "g")]
    rows = spark.createDataFrame(data, "doc_id long, text string, stretches string")
    found = substring_dedup.without_repeats(rows).select("row.*", "text", "n_removed").collect()
    want = [(i, text, other, 0) for i, text, other in data]
    want[1], want[2] = (2, "other\tclose", None, 60), (3, "", "c", 60)
    assert Counter((r.doc_id, r.text, r.stretches, r.n_removed) for r in found) == Counter(want)
    kept = corpus_pipeline.without_repeats(spark, rows, "")
    assert kept.columns == rows.columns
    assert Counter(map(tuple, kept.collect())) == Counter(row[:3] for row in want if row[0] != 3)
