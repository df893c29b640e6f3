"""The main text of web pages, by text blocks and a decision tree.

A page is cut at its block-level tags into flat blocks of text.  A block is
described by its words, by the share of them inside links, by the same figures
of its neighbours, and by what encloses it.  A decision tree, trained on the
small labelled table below, says whether it belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickmart.llm.tables import corpus_table
from clickmart.llm.words import small_batches

FEATURES = ("words", "link_share", "previous_words", "previous_link_share", "next_words", "next_link_share",
            "in_article", "in_frame")
# Blocks with the features above and whether they are main text (1) or not (0).
LABELLED_BLOCKS = """
    60 0.00  45 0.00  52 0.00 1 0 1      85 0.05  60 0.00  40 0.10 1 0 1      12 0.00  80 0.00  75 0.00 1 0 1
     7 0.00   3 0.90  64 0.00 1 0 1       4 0.00   0 0.00  90 0.00 1 0 1       3 0.00  70 0.00   8 0.00 1 0 1
     1 0.00   9 0.00   2 0.50 1 0 1      25 0.30  50 0.00  60 0.10 1 0 1       6 0.00   4 1.00   5 0.00 1 0 1
     2 0.00   6 1.00   4 0.00 1 0 1      30 0.00   5 0.00   6 0.00 1 0 1       9 0.40  30 0.00  45 0.00 1 0 1
    55 0.00  40 0.00  60 0.00 0 0 1      90 0.02  70 0.00  30 0.00 0 0 1      35 0.00   6 0.00  48 0.00 0 0 1
    24 0.00  50 0.00   7 0.20 0 0 1      16 0.00  60 0.00  55 0.00 0 0 1      11 0.00  44 0.00  62 0.00 0 0 1
     6 1.00   0 0.00   5 1.00 0 0 0       1 1.00   1 1.00   1 1.00 0 0 0       3 1.00   2 1.00  40 0.00 0 0 0
    12 0.80  60 0.00   3 1.00 0 0 0      22 0.90  10 1.00  14 1.00 0 0 0       4 0.00   2 1.00   5 0.50 0 0 1
     6 0.00   8 0.00   0 0.00 0 0 1       8 0.20   3 0.60   2 1.00 0 0 1       5 0.00   6 0.00   4 0.00 0 0 1
     8 0.95  20 0.00   9 1.00 1 0 1      14 1.00  11 0.90  12 1.00 1 0 1       5 1.00  40 0.00   6 1.00 1 0 1
     7 1.00   0 0.00  60 0.00 1 0 1       6 1.00   2 1.00  45 0.00 1 0 1       3 1.00   4 1.00   0 0.00 1 0 1
     6 0.00   1 1.00   8 0.00 0 1 0      40 0.00   6 0.00   5 0.00 0 1 0      70 0.00  30 0.00  20 0.00 0 1 0
     1 1.00   1 1.00   1 1.00 0 1 0      10 0.10  60 0.00   0 0.00 0 1 0      25 0.00  80 0.00  30 0.00 1 1 0
    50 0.00  45 0.00  44 0.00 1 1 0       4 0.50  90 0.00   3 0.00 1 1 0      12 0.00  15 0.00  18 0.00 1 1 0
     2 0.00   0 0.00  70 0.00 0 1 0      15 0.00   1 0.00  90 0.00 0 1 0       9 0.00  65 0.00  80 0.00 1 1 0
    30 0.10  55 0.00  60 0.00 0 1 0       1 1.00   0 0.00  50 0.00 0 1 0      18 0.00  12 0.00  75 0.00 0 1 0
    45 0.00  52 0.00  12 0.00 0 1 0       7 0.00  95 0.00   9 0.00 0 1 0      11 0.30   2 0.00  48 0.00 0 1 0
    20 0.00  14 0.00  16 0.00 0 1 0      33 0.00   3 0.00  21 0.00 1 1 0      60 0.05  44 0.00  58 0.00 1 1 0
    20 0.10   3 0.00  15 0.00 0 0 1      15 0.00  20 0.10   1 0.00 0 0 1      18 0.12  22 0.00  25 0.08 0 0 1
     3 0.00   0 0.00  20 0.10 0 0 1       5 0.00  18 0.00  30 0.05 0 0 1       4 0.00   2 1.00  26 0.00 0 0 1
    14 0.00   5 0.00   6 0.00 0 0 1      28 0.20  35 0.10   4 0.00 0 0 1      13 0.07  16 0.00  19 0.00 0 0 1
     2 1.00  30 0.00  45 0.00 0 0 0       5 0.80  25 0.00  60 0.00 0 0 0      16 0.95  35 0.00  50 0.00 0 0 0
     3 0.00  25 0.00   4 0.00 0 0 1       4 0.00   3 0.00   2 0.00 0 0 1       2 0.00  40 0.00   3 0.50 0 0 1
     9 0.00  60 0.00   0 0.00 0 0 1       4 0.00  35 0.00   5 1.00 0 0 1      11 0.00  50 0.00   3 0.00 0 0 1
"""
MIN_ROWS, MAX_DEPTH = 2, 6

# Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template iframe object svg math head title select textarea button".split())
# Those whose content is plain characters up to the end tag, or the page's end.
RAW_TEXT = frozenset("script style noscript iframe title textarea".split())
# Elements that frame a page's main text.
FRAMES = frozenset("nav header footer aside form menu dialog".split())
ARTICLES = frozenset("article main".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr del img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Whole names in the class, id or role of elements that hold no main text, with
# what commonly stands before and after them.
FRAME_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|global|top|bottom|left|right|main|primary|secondary|post|article)[_-])?"
    r"(?:ads?|advert|advertisement|banner|sponsored|promo|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|"
    r"footer|sidebar|widget|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|cookies?|"
    r"consent|notice|gdpr|popup|modal|comments?|replies|disqus|search|pagination|pager|tags|complementary|contentinfo)"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|content|form|inner|items?|links?|list|notice|posts|section|slot|"
    r"thread|unit|wrap|wrapper))?(?:$|\s)", re.I)
# Elements that hold the main text whatever they are called.
NEVER_FRAMES = frozenset("html body main article".split())
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""",
                     re.S)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    in_article: bool
    in_frame: bool


class _Page:
    """Collects the text between block-level tags."""

    def __init__(self, html: str):
        self.html = html
        self.ends: dict[str, dict[int, int]] = {}
        self.blocks: list[Block] = []
        # Open elements: tag, whether an article, whether a frame, where the start tag ends.
        self.open: list[tuple[str, bool, bool, int]] = []
        self.parts: list[str] = []
        self.linked, self.links, self.articles, self.frames = 0, 0, 0, 0

    def element_end(self, tag: str, at: int) -> int | None:
        """Where the element ends whose start tag ends at ``at``; None if it is
        never closed."""
        if tag not in self.ends:
            self.ends[tag] = _element_ends(self.html, tag)
        return self.ends[tag].get(at)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            words = text.count(" ") + 1
            self.blocks.append(Block(text, words, min(self.linked, words), self.articles > 0, self.frames > 0))
        self.parts, self.linked = [], 0

    def add_text(self, text: str) -> None:
        self.parts.append(text)
        if self.links:
            self.linked += len(text.split())

    def leave_unclosed_frames(self) -> None:
        """An article ends the frames before it that have no end tag."""
        kept = [found for found in self.open if not found[2] or self.element_end(found[0], found[3]) is not None]
        self.frames -= len(self.open) - len(kept)
        self.open = kept

    def start(self, tag: str, attributes: str, at: int) -> None:
        if tag == "a":
            self.links = 1
        if tag in INLINE and "=" not in attributes or tag in VOID or tag == "a":
            return
        named = " ".join(value.strip("\"'") for value in _NAMED.findall(attributes)) if "=" in attributes else ""
        frame, article = tag in FRAMES or bool(FRAME_NAMES.search(named)), tag in ARTICLES
        if tag in NEVER_FRAMES or tag == "header" and self.articles:
            frame = False  # an article's own header holds its headline
        if article and self.frames:
            self.leave_unclosed_frames()
        if frame or article:
            self.end_block()
            self.open.append((tag, article, frame, at))
            self.articles, self.frames = self.articles + article, self.frames + frame
        elif any(found[0] == tag for found in self.open):
            self.open.append((tag, False, False, at))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end_block()
                for _, article, frame, _ in self.open[at:]:
                    self.articles, self.frames = self.articles - article, self.frames - frame
                del self.open[at:]
                return


def _element_ends(html: str, tag: str) -> dict[int, int]:
    """Where each closed element ``tag`` ends, by the end of its start tag."""
    ends, opened = {}, []
    pattern = rf"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\b|\Z)|<(/?){tag}(?![\w:-])(?:"[^"]*"|'[^']*'|[^'">])*>"""
    for found in re.finditer(pattern, html, re.I | re.S):
        if found[2]:
            if opened:
                ends[opened.pop()] = found.end()
        elif found[2] is not None and not found[0].endswith("/>"):
            opened.append(found.end())
    return ends


def text_blocks(html: str | None) -> list[Block]:
    """The page's shown text as flat blocks, in order."""
    html, at = html or "", 0
    page = _Page(html)
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            page.add_text(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            page.parts.append(" ")
        elif tag not in INLINE:
            page.end_block()
        if found[1]:
            page.end(tag)
        elif tag in HIDDEN and not found[3].endswith("/"):
            if tag in RAW_TEXT:
                closing = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = closing.end() if closing else len(html)
            else:  # what follows an element that is never closed is shown
                at = page.element_end(tag, at) or at
        else:
            page.start(tag, found[3], at)
    page.add_text(html[at:])
    page.end_block()
    return page.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for every block; neighbours off the page are 0."""
    own = np.array([(block.words, block.linked / block.words) for block in blocks]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    where = np.array([(block.in_article, block.in_frame) for block in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]])[:len(own)], np.vstack([own[1:], edge])[:len(own)], where])


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = MAX_DEPTH) -> tuple | float:
    """A decision tree by Gini impurity: a leaf is the share of main text, a
    branch (feature, limit, tree up to the limit, tree beyond it)."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(labels) - 1e-9, None)
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                left = rows[:, feature] <= limit
                if min(left.sum(), (~left).sum()) >= MIN_ROWS:
                    impurity = sum(side.mean() * (1 - side.mean()) * len(side) for side in (labels[left], labels[~left]))
                    best = min(best, (impurity, (feature, float(limit))), key=lambda item: item[0])
    if best[1] is None:
        return share
    feature, limit = best[1]
    left = rows[:, feature] <= limit
    return feature, limit, train_tree(rows[left], labels[left], depth - 1), train_tree(rows[~left], labels[~left], depth - 1)


def classify(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """The tree's share of main text for every row."""
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    left, out = rows[:, feature] <= limit, np.empty(len(rows))
    out[left], out[~left] = classify(low, rows[left]), classify(high, rows[~left])
    return out


@cache
def block_tree() -> tuple | float:
    table = np.array(LABELLED_BLOCKS.split(), float).reshape(-1, len(FEATURES) + 1)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line ends; empty without any."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    chosen = classify(block_tree(), block_features(blocks)) >= 0.5
    return "\n".join(block.text for block, main in zip(blocks, chosen) if main)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page.
    A null or empty page has the empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def extract_pages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return extract_pages(corpus_table(spark, root, "pages"))
