"""Extract the main text of web pages by the density of text among their tags.

The page's parser events become lines, one per block of text. The ratio of text
to tags along the page is smoothed with a Gaussian, and lines above a threshold
form the content clusters. The region that encloses the clusters is the article;
all its blocks are kept, short ones too, except those that the page itself marks
as menus, adverts, forms, comments and the like. Such a mark counts only as long as
the page's body stands elsewhere: many pages wrap all they have in one form, or in
a plain element whose class mentions a sidebar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGMA = 1.0
THRESHOLD = 0.5
DENSE_CHARS = 40  # text outside links from which a block counts as running text
OUTWEIGHS = 3     # a marked part with so many times the running text of the unmarked ones is the page's body

CONTAINERS = frozenset("""html body div article main section aside nav header footer form table tbody thead tfoot tr td th
ul ol dl menu figure fieldset details dialog center head title script style noscript template iframe svg select
textarea button object canvas video audio""".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address figcaption caption hr summary hgroup".split())
# Elements whose text is never shown as part of an article.
HIDDEN = frozenset("""head title script style noscript template iframe svg select textarea button object canvas video
audio""".split())
HEAD_PARTS = frozenset("title script style noscript template meta link base".split())  # any other element ends an open head
# Elements that seldom hold the article.
ASIDES = frozenset("aside nav header footer form menu fieldset dialog".split())
# Words in a class, id or role that mark such parts on pages that use plain elements for them.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login nav navbar navigation menu breadcrumb
breadcrumbs pagination pager header masthead footer sidebar widget related recommended share sharing social comment comments
reply replies respond disqus contentinfo complementary search form toolbar""".split())
# Those of them that stand for readers' texts, which are often longer than the article.
TALK_WORDS = frozenset("comment comments reply replies respond disqus".split())
# With one of these, a header is the article's own.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Parts of a table whose end tags may be left out: what each ends when it begins.
TABLE_PARTS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
               **dict.fromkeys(("thead", "tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody", "tfoot"))}


@dataclass
class Line:
    """One block of text: where it stands, and how much text and how many tags it has."""

    path: tuple[int, ...]
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


class PageLines(HTMLParser):
    """Turns a stream of parser events into lines, and notes which containers are marked as asides."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # containers around the current place: name, number, hidden or not
        self.names: dict[int, str] = {}
        self.parents: list[int] = []      # by number; -1 for none
        self.marks: dict[int, bool] = {}  # containers marked as asides, and whether for readers' texts
        self.lines: list[Line] = []
        self.line: Line | None = None
        self.tags, self.links = 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.open.pop()
        if tag in BLOCKS:
            self.line = None
        elif tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.links += 1
        if tag in TABLE_PARTS:
            self._end_table_parts(TABLE_PARTS[tag])
        if tag in CONTAINERS:
            number = len(self.names)
            self.names[number] = tag
            self.parents.append(self.open[-1][1] if self.open else -1)
            self.open.append((tag, number, bool(self.open and self.open[-1][2]) or tag in HIDDEN))
            words = self._aside_words(tag, attrs)
            if words or tag in ASIDES:
                self.marks[number] = bool(words & TALK_WORDS)

    def _end_table_parts(self, names: tuple[str, ...]) -> None:
        depth = len(self.open)
        while depth and self.open[depth - 1][0] != "table":
            depth -= 1
            if self.open[depth][0] in names:
                del self.open[depth:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path"):  # only foreign elements close themselves
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.line = None
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in CONTAINERS:
            for depth in reversed(range(len(self.open))):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        if self.line is None:
            self.line = Line(tuple(number for _, number, _ in self.open))
            self.lines.append(self.line)
        self.line.parts.append(data)
        self.line.tags += self.tags
        self.line.linked += len(data) if self.links else 0
        self.tags = 0

    @staticmethod
    def _aside_words(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        if tag in ("html", "body", "main", "article"):
            return frozenset()
        words = {w for name, value in attrs if name in ("class", "id", "role") and value
                 for w in re.split(r"[^a-z]+", value.lower())}
        return ASIDE_WORDS & words - ({"header"} if words & ARTICLE_WORDS else set())


def unmarked(page: PageLines, texts: list[str]) -> list[bool]:
    """Which lines stand in no aside, once the marks around the page's body are cleared.

    Outer marks go first. A main element clears the marks around it. A part with an article element is the
    body if it holds more text than all unmarked lines, any other part if its running text is OUTWEIGHS times
    as much, and readers' texts if there is no other running text besides. Where an unmarked article or main
    element has running text, parts outside of such elements stay marked.
    """
    root = len(page.parents)  # the page itself, which is also what -1 leads to
    own = np.zeros((root + 1, 2), np.int64)  # text outside links right in a container: all, and in running text
    for line, text in zip(page.lines, texts, strict=True):
        chars = max(0, len(text) - line.linked)
        own[line.path[-1] if line.path else root] += (chars, chars if chars >= DENSE_CHARS else 0)
    own = own.tolist()
    held = [list(x) for x in own]
    holds = [""] * (root + 1)  # "main" or "article" if such an element with text stands inside
    inner: list[list[int]] = [[] for _ in range(root + 1)]
    for k in reversed(range(root)):
        above, name = page.parents[k], page.names[k]
        inner[above].append(k)
        held[above][0] += held[k][0]
        held[above][1] += held[k][1]
        holds[above] = max(holds[above], holds[k], name if name in ("article", "main") and held[k][0] else "")
    within = [False] * (root + 1)  # whether a container is an article or main element, or stands in one
    for k in range(root):
        within[k] = within[page.parents[k]] or page.names[k] in ("article", "main")

    free, marked = set(), set()
    chars, running, told = 0, 0, False

    def clear(container: int) -> None:
        nonlocal chars, running, told
        todo = [container]
        while todo:
            k = todo.pop()
            free.add(k)
            chars, running = chars + own[k][0], running + own[k][1]
            told = told or bool(own[k][1] and within[k])
            marked.update(x for x in inner[k] if x in page.marks)
            todo += [x for x in inner[k] if x not in page.marks]

    def is_body(k: int) -> bool:
        if holds[k] == "main":
            return True
        if told and not within[k] or page.marks[k] and running:
            return False
        return held[k][0] > chars if holds[k] else held[k][1] > OUTWEIGHS * chars

    clear(root)
    while bodies := [k for k in marked if is_body(k)]:
        body = max(bodies, key=lambda k: (holds[k] == "main", not page.marks[k], holds[k], held[k][1], -k))
        marked.remove(body)
        clear(body)
    return [(line.path[-1] if line.path else root) in free for line in page.lines]


def smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian-weighted mean over neighbouring lines."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel)[reach:-reach] / np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, white space folded."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    texts = [" ".join("".join(line.parts).split()) for line in page.lines]
    lines, passed = [], 0
    for line, text, kept in zip(page.lines, texts, unmarked(page, texts), strict=True):
        if not kept:
            passed += line.tags - 1
            continue
        line.tags += passed
        passed = 0
        if text:
            lines.append((line, text))
    if not lines:
        return ""
    ratios = np.array([max(0, len(text) - line.linked) / line.tags for line, text in lines])
    smoothed = smooth(ratios)
    content = [line.path for (line, _), ratio in zip(lines, smoothed, strict=True) if ratio >= THRESHOLD * smoothed.mean()]
    region = _enclosing(content, page.names)
    return "\n".join(text for line, text in lines if line.path[:len(region)] == region)


def _enclosing(paths: list[tuple[int, ...]], names: dict[int, str]) -> tuple[int, ...]:
    """The article or main element that holds most content lines, else the smallest element around them all."""
    for wanted in ("article", "main"):
        held: dict[tuple[int, ...], int] = {}
        for path in paths:
            for depth, number in enumerate(path):
                if names[number] == wanted:
                    held[path[:depth + 1]] = held.get(path[:depth + 1], 0) + 1
                    break
        if held and max(held.values()) > len(paths) / 2:
            return max(held, key=held.get)
    common = paths[0]
    for path in paths:
        same = 0
        while same < min(len(common), len(path)) and common[same] == path[same]:
            same += 1
        common = common[:same]
    return common


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("html")
        for begin in range(0, batch.num_rows, 256):
            rows = batch.slice(begin, 256)
            texts = pa.array((main_text(x.as_py()) for x in rows.column(place)), pa.string())
            keep = [c for c in rows.schema.names if c not in ("html", "text")]
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in keep] + [texts], [*keep, "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the html of every page by its main text (empty for a null or text-free page)."""
    kept = pages.drop("text")
    schema = kept.drop("html").withColumn("text", F.lit("")).schema
    return kept.mapInArrow(_extract, schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in characters, for every page."""
    texts = extract_main_text(pages.select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
