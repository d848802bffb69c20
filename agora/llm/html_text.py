"""Main text of web pages from flat text blocks.

A page is read once into a flat list of blocks. Each block has its number of
words, the share of them inside links, the same figures of the blocks before and
after it, and what the markup around it says. A decision tree, trained on the
blocks of a few labelled pages below, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.textbytes import small_batches

_MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/<>]*)")
_STOP = re.compile("[>\"']")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "iframe", "svg", "object"}
#: Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements that hold blocks; only these are tracked, as others are often left open.
HOLDERS = {"article", "aside", "body", "div", "dl", "fieldset", "footer", "form", "header", "main", "menu", "nav", "ol", "section", "table", "ul"}
ARTICLE, PAGE_PARTS = {"article", "main"}, {"aside", "footer", "form", "menu", "nav"}
#: Words of class, id and role names that mark parts around an article.
SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that, in one name with those, tell how a whole page is laid out, as in ``has-sidebar``.
LAYOUT_NAMES = {"has", "no", "with", "without"}

#: Kinds of surroundings: the innermost element that tells, if any. A frame counts as a
#: side part, but may hold the article, as forms around whole pages do.
FRAME, SIDE, UNKNOWN, MAIN = -2, -1, 0, 1


def _kind(tag: str, attributes: str, around: int) -> int:
    """Surroundings inside an element, given those outside.

    Articles within side parts are comments or teasers and stay side parts. The
    ``main`` element never belongs to one, so what is around it is a frame.
    """
    names = [x for found in _NAMES.findall(attributes) for x in "".join(found).lower().split()] if attributes else []
    words = [{name} if tag in ARTICLE or tag == "body" else set(re.split(r"[-_]+", name)) for name in names]
    telling = [x for x in words if x & SIDE_NAMES]
    if tag in PAGE_PARTS or (tag == "header" and around != MAIN) or telling:
        frame = tag == "body" or (tag not in PAGE_PARTS - {"form"} and tag != "header" and all(x & LAYOUT_NAMES for x in telling))
        return FRAME if frame and around in (FRAME, UNKNOWN) else SIDE
    return MAIN if tag == "main" or (tag == "article" and around != SIDE) else around


class _Tags:
    """The tags and comments of a page in order, found without reading any part of it twice."""

    def __init__(self, page: str):
        self.page, self.last = page, page.rfind(">")
        #: Where text ends: a tag that the page's end cuts off is none.
        self.end = len(page)
        #: Marks that can end a tag or begin a quoted value, and where a tag ends that comes to each of them.
        self.stops = [match.start() for match in _STOP.finditer(page)]
        self.ends = [-1] * (len(self.stops) + 1)
        partner: dict[str, int] = {}
        for i in range(len(self.stops) - 1, -1, -1):
            if (mark := page[self.stops[i]]) == ">":
                self.ends[i] = self.stops[i] + 1
            else:
                self.ends[i] = self.ends[partner[mark] + 1] if mark in partner else -1
                partner[mark] = i

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """``start, end, slash, name, attributes`` of the next tag; comments have no name."""
        for match in _MARKUP.finditer(self.page, at):
            if match[0] == "<!--":
                end = self.page.find("-->", match.end())
                return match.start(), end + 3 if end >= 0 else len(self.page), "", "", ""
            if match.start() > self.last:
                self.end = match.start()
                return None
            if not match[2]:
                return match.start(), self.page.find(">", match.end()) + 1, "", "", ""
            end = self.ends[bisect_left(self.stops, match.end())]
            if end >= 0:
                return match.start(), end, match[1], match[2].lower(), self.page[match.end() : end - 1]
        return None

    def after(self, name: str, at: int) -> int:
        """Where an element closes whose content isn't read."""
        closing = re.compile(f"</{re.escape(name)}", re.I).search(self.page, at)
        return self.page.find(">", closing.end()) + 1 or len(self.page) if closing else len(self.page)


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """``text, words, linked words, surroundings`` of each block of a page in order.

    Character references are decoded, white space is one space, and blocks
    without text are left out.
    """
    blocks: list[tuple[str, int, int, int]] = []
    holders: list[tuple[str, int]] = []
    parts: list[str] = []
    linked, in_link, around, done = 0, False, UNKNOWN, 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(raw)
            if in_link:
                linked += len(html.unescape(raw).split())

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), max(around, SIDE)))
        parts.clear()
        linked = 0

    tags, opened = _Tags(page), Counter()
    while found := tags.next(done):
        start, end, closes, tag, attributes = found
        add(page[done:start])
        done = end
        if tag in HIDDEN and not closes:
            done = tags.after(tag, done)
        elif tag == "a":
            in_link = not closes
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
            if tag in HOLDERS and not closes:
                holders.append((tag, around))
                opened[tag] += 1
                around = _kind(tag, attributes, around)
                in_link = False
            elif opened[tag]:
                name = ""
                while name != tag:
                    name, around = holders.pop()
                    opened[name] -= 1
                in_link = False
    add(page[done : tags.end])
    close()
    return blocks


def features(blocks: list[tuple[str, int, int, int]]) -> list[tuple[float, ...]]:
    """Surroundings, and words and link density of a block, the one before and the one after."""
    flat = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in blocks), (0, 0.0)]
    return [(float(b[3]), *flat[i + 1], *flat[i], *flat[i + 2]) for i, b in enumerate(blocks)]


_LONG = "The river rose for three days and the lower bridge had to be closed to all traffic until the water fell again."
_MORE = "Nobody was hurt, said the mayor on Monday, but many cellars in the old town will need weeks to dry out fully."
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
#: Made-up pages for training, as pieces of markup with the label of all blocks inside: 1 for article text.
LABELLED_PAGES = (
    (("<nav>" + _MENU + "</nav><article>", 0), ("<h1>River floods town</h1>", 1), (f"<p>{_LONG}</p><p>Dry.</p><p>{_MORE}</p>", 1),
     ('<aside>Read our letter every week for more.</aside>', 0), ("<p>More soon.</p>", 1), ("</article><footer>&copy; The Herald. All rights reserved.</footer>", 0)),
    ((f'<div class="cookie-notice">{_LONG}</div><main>', 0), ("<h1>Bread</h1><p>Mix.</p><p>Let it rise.</p>", 1), (f"<p>{_MORE}</p>", 1),
     (f'<section id="comments"><p>Great, thanks!</p><p>{_LONG}</p></section>', 0), ("</main>", 0)),
    (('<header><a href="/">The Herald</a> since 1902</header><article>', 0), (f"<h1>One</h1><p>{_LONG}</p>", 1),
     ('<p>See <a href="/x">the full report</a>.</p><p><a href="/y">Report</a></p>', 1), ("</article><form>Your name <button>Send</button></form>", 0)),
    (("<article>", 0), (f"<h1>Flood</h1><p>{_MORE}</p><p>{_LONG}</p>", 1),
     (f'</article><section id="comments"><article class="comment-body"><p>{_LONG}</p></article></section><aside><article><p>{_MORE}</p></article></aside>', 0)),
    (("<div>" + _MENU + "</div><div>", 0), (f"<p>{_LONG}</p><p>{_MORE}</p><p>Why?</p><p>{_LONG}</p><p>Nobody knows why.</p><p>{_MORE}</p>", 1),
     ('</div><div><p><a href="/a">All we know about the flood of last spring</a></p><p><a href="/c">Contact the editors</a></p><p>Imprint</p><p><a href="/t">Terms of use for readers and guests</a></p></div>', 0)),
    (("<div>" + _MENU + "</div><div>", 0), (f"<h1>Bridge closed again</h1><p>{_LONG}</p><p>{_MORE}</p><p>It is over.</p>", 1), ('</div><div><a href="/i">Imprint</a></div>', 0)),
    (('<div><a href="/">Home</a> <a href="/n">News</a></div>', 0), (f"<h2>Cellars under water</h2><div>By Ann Hill</div><div>{_LONG} {_MORE}</div><div>{_MORE}</div><div>More on Friday.</div>", 1),
     ('<div><a href="/i">Imprint</a></div><div>Hotline</div><div><a href="/t">Terms of use</a></div>', 0)),
    (("<div>" + _MENU + "</div>", 0), (f"<h1>Floods</h1><div>{_MORE}</div><div>Over.</div>", 1), ('<div><a href="/i">Imprint</a></div><div>Hotline</div><div><a href="/t">Terms of use</a></div>', 0)),
    (("<nav>" + _MENU + "</nav><article>", 0), ('<h1>Fog</h1><p>Wet.</p><p><a href="/y">Report</a></p><p>Cold.</p><p><a href="/z">Map of the fog</a></p><p>Gone.</p>', 1), ("</article>" + _MENU, 0)),
    ((f"<h1>No menu here</h1><div>{_LONG}</div><div>Nothing more.</div>", 1),),
    (('<div><a href="/">Back to the start page</a></div><div><a href="/w">Weather for the coming week in all regions of the country and at sea, hour by hour</a></div><div>', 0), (f"{_MORE}</div><div>{_LONG} {_MORE}", 1), ('</div><div><a href="/1">1</a> <a href="/2">2</a></div>', 0)),
)


def _gini(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return 2 * share * (1 - share) * len(labels)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree of ``(feature, threshold, below or equal, above)``; its leaves are labels."""
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= threshold
            score = _gini(labels[below]) + _gini(labels[~below])
            if best is None or score < best[0] - 1e-12:
                best = score, feature, float(threshold), below
    if depth == 0 or best is None or best[0] >= _gini(labels) - 1e-12:
        return int(2 * labels.sum() >= len(labels))
    _, feature, threshold, below = best
    return feature, threshold, grow_tree(rows[below], labels[below], depth - 1), grow_tree(rows[~below], labels[~below], depth - 1)


@cache
def block_classifier() -> tuple | int:
    """The tree trained on the labelled pages."""
    rows, labels = [], []
    for pieces in LABELLED_PAGES:
        blocks = text_blocks("".join(markup for markup, _ in pieces))
        rows += features(blocks)
        for markup, label in pieces:
            labels += [label] * len(text_blocks(markup))
    return grow_tree(np.array(rows), np.array(labels))


def main_text(page: str, tree: tuple | int) -> str:
    """The page's article blocks, one on each line."""
    blocks, kept = text_blocks(page), []
    for block, row in zip(blocks, features(blocks)):
        node = tree
        while not isinstance(node, int):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``, read from its ``html``.

    ``text`` is empty for null and empty pages and for pages without an article.
    Repeated rows are returned as often as they come.
    """
    tree = block_classifier()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = [main_text(page.as_py() or "", tree) for page in rows.column(2)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    plain = pages.select("page_id", "url", "html")
    kinds = {f.name: f.dataType.simpleString() for f in plain.schema}
    return plain.transform(small_batches).mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page under ``folder``, with its length in characters."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )
