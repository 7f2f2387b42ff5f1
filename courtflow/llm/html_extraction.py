"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block becomes a line.  Lines of menus, adverts and
other furniture have no length.  Summing lengths over a sliding window of lines gives
a curve that surges where an article starts and dives where it ends; the text between
surge and dive is kept.  Where marked articles hold most of a page's text, their lines weigh more.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.texts import map_batches, pages, str_texts

# Elements that hold no running text, removed with all they contain.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|select|textarea|button|iframe|head)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>")
OPENING = re.compile(r"<[a-zA-Z/!?]")  # where a page ends within a tag, that tag is no text
# Elements that run on within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("footer aside dialog".split())
# Furniture too, unless they hold most of a page: some pages are one form, and some menus are never closed.
WRAPPERS = frozenset("form nav menu".split())
# Adverts stand amid running text; they leave no line behind.
ADVERTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*)(?=$|[\s_-])", re.I)
ARTICLE = frozenset(("article", "main"))
# Words in a class, id or role that mark furniture.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|"
    r"masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
# Names that tell what a page has or lacks elsewhere, and elements that hold the text whatever their names.
ELSEWHERE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S*", re.I)
HOLDERS = ARTICLE | {"html", "body"}
# Headings and sections of an article have ids made of their titles, so there only a single word marks furniture.
TITLE = re.compile(r"\S*[_-]\S*")
NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Lines:
    """The lines of a page, each with its text and whether it is furniture or part of a marked article."""

    def __init__(self, page: str):
        self.lines: list[tuple[str, bool, bool]] = []
        self.wrappers: list[int] = []  # for each line, the outermost wrapper it lies in, or 0
        self.seen = 0
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool, bool, bool, int, bool]] = []  # name, furniture, article, link, wrapper, advert
        position = 0
        page = HIDDEN.sub(" ", page)
        for tag in TAG.finditer(page):
            self.text(page[position:tag.start()])
            position = tag.end()
            if name := (tag[2] or "").lower():
                (self.close if tag[1] else self.start)(name, tag[3])
        rest = page[position:]
        unfinished = OPENING.search(rest)
        self.text(rest[:unfinished.start()] if unfinished and ">" not in rest[unfinished.start():] else rest)
        self.end_line()
        sizes = Counter()
        for (text, furniture, _), wrapper in zip(self.lines, self.wrappers):
            sizes[wrapper] += 0 if furniture else len(text)
        small = {w for w in sizes if w and 2 * sizes[w] <= sizes.total()}
        self.lines = [(text, furniture or w in small, article) for (text, furniture, article), w in zip(self.lines, self.wrappers)]

    def state(self) -> tuple[bool, bool, bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, False, False, 0, False)

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            if self.state()[2]:
                self.linked += len(raw.strip())

    def end_line(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        furniture, article, _, wrapper, advert = self.state()
        if text and not advert:
            self.wrappers.append(wrapper)
            self.lines.append((text, furniture or not article and 2 * self.linked > len(text), article))
        self.parts, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self.end_line()
            # A paragraph or list item ends where the next block starts, also without its end tag.
            if self.open and self.open[-1][0] in ("p", "li", "dt", "dd") and name not in ("ul", "ol", "br"):
                self.open.pop()
        if name in EMPTY or attributes.endswith("/") or name in INLINE and name != "a":
            return
        furniture, article, link, wrapper, advert = self.state()
        names = [(kind.lower(), "".join(values)) for kind, *values in NAMED.findall(attributes)]
        marked = ELSEWHERE.sub("", " ".join(TITLE.sub("", v) if article and kind == "id" else v for kind, v in names))
        if name in WRAPPERS and not wrapper:
            self.seen += 1
            wrapper = self.seen
        furniture |= name in FURNITURE or name == "header" and not article
        furniture |= name not in HOLDERS and bool(MARKS.search(marked))
        advert |= name not in HOLDERS and bool(ADVERTS.search(marked))
        self.open.append((name, furniture, article or name in ARTICLE, link or name == "a", wrapper, advert))

    def close(self, name: str, _: str) -> None:
        if name not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                del self.open[i:]
                break


def main_text(page: str, window: int = 3, surge: int = 80) -> str:
    """The text between surge and dive, its lines joined by a space.

    A character of a marked article weighs as much as ``weight`` others: ``surge`` where the page has no
    other text, so that any line is a surge, and 1 where articles are a small part, such as teasers.
    On a page with less text than that, the window with most of it is the surge.
    """
    lines = Lines(page).lines
    lengths = [0 if furniture else len(text) for text, furniture, _ in lines]
    marked = sum(n for n, (_, _, article) in zip(lengths, lines) if article)
    weight = max(1, surge * (marked / max(1, sum(lengths))) ** 2)
    lengths = [n * weight if article else n for n, (_, _, article) in zip(lengths, lines)]
    windows = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    surge = min(surge, max(windows, default=0))
    kept, inside = [], False
    for i, ((text, _, _), ahead) in enumerate(zip(lines, windows)):
        inside = ahead >= weight if inside else lengths[i] >= weight and ahead >= surge
        if inside and lengths[i]:
            kept.append(text)
    return " ".join(kept)


def extract(rows: DataFrame, html_column: str = "html") -> DataFrame:
    """The rows' own columns but the page, and main_text.

    Null and empty pages, and pages without an article, give an empty text.  Each row is
    read alone, so repeated rows give repeated results; a column main_text is replaced.
    """
    others = [c for c in rows.columns if c not in (html_column, "main_text")]
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in str_texts(batch.column(html_column))]
        return pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in others], pa.array(texts, pa.string())], [*others, "main_text"]
        )

    return map_batches(rows.select(*others, html_column), run, f"{fields}, main_text string" if others else "main_text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(pages(spark, data_dir).select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars")
    )
