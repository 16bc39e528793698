"""Main text of web pages.

A page is read as a flat list of text blocks.  A decision tree, grown from a
small labelled table, tells content from page furniture by each block's word
count and link density, those of its neighbours, and where the block stands.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag whose quoted values hold no < or >; matching it stops at the next of either.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"<>]*\"|'[^'<>]*')*)>")
QUOTE_OR_END = re.compile("[>\"']")
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
#: Elements whose content is no text, with the pattern that ends them.
SILENT = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in "script style noscript template title select textarea svg iframe object".split()
}
ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr p li dt dd tr td th option".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: A class or id names furniture if it ends in one of these words, or in one and what such a part is made of.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|widget|ads?|advert\w*|sponsor\w*|promo\w*"
    r"|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|social|comments?|respond|related)"
    r"(?:[_-]+(?:\d+|area|articles?|bar|block|body|bottom|box|button|buttons|column|container|content|form|group|icons?|inner|items?|left|links?|list|overlay"
    r"|panel|posts?|right|row|section|slot|stories|text|thread|top|unit|wrap|wrapper))*(?=\s|$)",
    re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Labelled blocks: words and link density of the block, of the one before and of the one after; whether
#: it stands in page furniture; whether it stands in an article; whether it is content.
LABELLED_BLOCKS = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0), (6, 0.0, 2, 1.0, 9, 0.0, 1, 0, 0),
    (30, 0.0, 8, 0.0, 60, 0.0, 1, 0, 0), (55, 0.0, 90, 0.0, 40, 0.0, 1, 0, 0), (12, 0.1, 70, 0.0, 0, 0.0, 1, 0, 0),
    (80, 0.0, 45, 0.0, 12, 0.0, 1, 1, 0), (9, 0.3, 60, 0.0, 0, 0.0, 1, 1, 0), (25, 0.0, 30, 0.0, 50, 0.0, 1, 1, 0),
    (9, 0.0, 7, 0.0, 50, 0.0, 0, 1, 1), (70, 0.0, 9, 0.0, 45, 0.0, 0, 1, 1), (1, 0.0, 60, 0.0, 80, 0.0, 0, 1, 1),
    (3, 0.0, 40, 0.0, 12, 0.0, 0, 1, 1), (120, 0.05, 3, 0.0, 10, 0.1, 0, 1, 1), (14, 0.2, 90, 0.0, 30, 0.0, 0, 1, 1),
    (4, 0.0, 5, 0.0, 2, 0.0, 0, 1, 1), (20, 0.4, 50, 0.0, 60, 0.0, 0, 1, 1), (6, 0.0, 30, 0.0, 11, 0.1, 0, 1, 1),
    (60, 0.0, 8, 0.0, 75, 0.0, 0, 0, 1), (35, 0.1, 60, 0.0, 40, 0.0, 0, 0, 1), (90, 0.0, 2, 1.0, 6, 0.5, 0, 0, 1),
    (18, 0.0, 50, 0.0, 44, 0.0, 0, 0, 1), (25, 0.1, 40, 0.1, 3, 1.0, 0, 0, 1), (7, 0.0, 55, 0.0, 70, 0.0, 0, 0, 1),
    (8, 0.0, 3, 1.0, 65, 0.0, 0, 0, 1), (4, 0.0, 48, 0.0, 52, 0.0, 0, 0, 1), (22, 0.0, 6, 0.0, 30, 0.0, 0, 0, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0), (5, 0.9, 40, 0.0, 4, 1.0, 0, 0, 0), (2, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0),
    (6, 0.0, 3, 1.0, 5, 0.8, 0, 0, 0), (10, 0.7, 4, 1.0, 30, 0.0, 0, 0, 0), (5, 0.0, 8, 0.9, 0, 0.0, 0, 0, 0),
    (4, 0.0, 0, 0.0, 3, 1.0, 0, 0, 0), (30, 0.9, 12, 1.0, 25, 0.9, 0, 0, 0), (7, 0.0, 6, 0.0, 2, 0.0, 0, 0, 0),
]
#: Blocks of links in articles: content where text follows, as a linked headline or a paragraph of links.
LINKED_BLOCKS = [
    (*own, *before, *after, 0, 1, int(after[1] < 0.6))
    for own in ((2, 1.0), (6, 0.6), (12, 1.0), (40, 0.7))
    for before in ((0, 0.0), (3, 1.0), (50, 0.0))
    for after in ((8, 0.0), (50, 0.2), (12, 0.5), (7, 1.0), (15, 0.7))
]


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    furniture: bool
    article: bool


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of everything that is no text, in one pass.

    The name is empty for comments, declarations and elements without text.  A <
    that no > follows is text.  Quoted values may hold a >; where a quote is
    never closed, quotes mean nothing in the rest of the page.
    """
    at, last, quotes = page.find("<"), page.rfind(">"), True
    while at >= 0:
        end, closes, name, attributes = -1, False, "", ""
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif at < last and page.startswith(("<!", "<?"), at):
            end = page.find(">", at) + 1
        elif at < last and (tag := PLAIN_TAG.match(page, at) or TAG_NAME.match(page, at)):
            closes, name, end = bool(tag[1]), tag[2].lower(), tag.end()
            if tag.re is TAG_NAME:
                close = _tag_end(page, end) if quotes else -1
                if close < 0:
                    quotes, close = False, page.find(">", end)
                attributes, end = page[end:close], close + 1
            else:
                attributes = tag[3]
            if name in SILENT and not closes:
                close = SILENT[name].search(page, end)
                name, attributes, end = "", "", close.end() if close else len(page)
        if end > 0:
            yield at, end, closes, name, attributes
        at = page.find("<", max(end, at + 1))


def _tag_end(page: str, at: int) -> int:
    """Where the > stands that ends a tag, outside of quoted values; -1 if nowhere."""
    while found := QUOTE_OR_END.search(page, at):
        if found[0] == ">":
            return found.start()
        at = page.find(found[0], found.end()) + 1
        if not at:
            break
    return -1


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order; blank ones are left out."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # open elements: name, in furniture by tag, or by name only, in an article
    in_link, at, element = False, 0, ""

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape(" ".join(linked)).split())
            _, tagged, named, article = stack[-1] if stack else ("", False, False, False)
            found.append(Block(text, words, min(1.0, in_links / words), tagged or named, article or (unmarked and element in PARAGRAPHS)))
        parts.clear()
        linked.clear()

    page = page or ""
    unmarked = not ARTICLE.search(page)  # then paragraphs and headings are what is written, however short
    for start, end, closes, name, attributes in tags(page):
        parts.append(page[at:start])
        if in_link:
            linked.append(parts[-1])
        at = end
        if name == "a":
            in_link = not closes
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        end_block()
        element = "" if closes else name
        if name in VOID:
            continue
        if not closes:
            _, tagged, named, article = stack[-1] if stack else ("", False, False, False)
            names = " ".join("".join(x) for x in NAMES.findall(attributes)) if attributes else ""
            tagged |= name in FURNITURE_TAGS or (name == "header" and not article)
            if name == "main" or (name == "article" and not (named and FURNITURE_NAMES.search(names))):
                named = False  # wrappers of the content are often named after the sidebar beside it; comments are articles named so
            elif name not in ("html", "body", "article"):
                named |= bool(FURNITURE_NAMES.search(names))
            stack.append((name, tagged, named, article or name in ("article", "main")))
        elif any(x[0] == name for x in stack):
            while stack.pop()[0] != name:
                pass
    parts.append(page[at:])
    if in_link:
        linked.append(parts[-1])
    end_block()
    return found


def features(page: list[Block]) -> np.ndarray:
    """A row per block, with the columns of :data:`LABELLED_BLOCKS` but the label."""
    own = np.array([(b.words, b.link_density) for b in page], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.concatenate([edge, own, edge])
    place = np.array([(b.furniture, b.article) for b in page], float).reshape(-1, 2)
    return np.hstack([own, around[:-2], around[2:], place])


@dataclass
class Node:
    """A test of one feature, or a leaf with the share of content."""

    content: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """A decision tree by Gini impurity."""
    node = Node(float(labels.mean()) if len(labels) else 0.0)
    if depth == 0 or node.content in (0.0, 1.0):
        return node
    best = node.content * (1 - node.content) * len(labels)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if impurity < best - 1e-9:
                best, node.feature, node.limit = impurity, feature, float(limit)
    if node.feature >= 0:
        low = rows[:, node.feature] <= node.limit
        node.low, node.high = grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)
    return node


def refine(node: Node, rows: np.ndarray, labels: np.ndarray, depth: int = 3) -> Node:
    """The tree with each leaf grown on by the rows that reach it."""
    if node.feature < 0:
        return grow(rows, labels, depth)
    low = rows[:, node.feature] <= node.limit
    return Node(node.content, node.feature, node.limit, refine(node.low, rows[low], labels[low]), refine(node.high, rows[~low], labels[~low]))


def content_tree(labelled: list[tuple] = LABELLED_BLOCKS) -> Node:
    """The tree of a labelled table, refined for links in articles."""
    table, linked = np.array(labelled, float), np.array(LINKED_BLOCKS, float)
    both = np.concatenate([table, linked])
    return refine(grow(table[:, :-1], table[:, -1]), both[:, :-1], both[:, -1])


def classify(node: Node, rows: np.ndarray) -> np.ndarray:
    """True for the rows that the tree takes for content."""
    if node.feature < 0:
        return np.full(len(rows), node.content >= 0.5)
    low = rows[:, node.feature] <= node.limit
    return np.where(low, classify(node.low, rows), classify(node.high, rows))


def main_text(page: str | None, tree: Node) -> str:
    """The content blocks of a page, one a line."""
    found = blocks(page)
    if not found:
        return ""
    return "\n".join(b.text for b, content in zip(found, classify(tree, features(found))) if content)


def extract(pages: DataFrame, labelled: list[tuple] = LABELLED_BLOCKS) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html, ...).

    Returns page_id, url, text and n_chars.  Null, empty and text-free pages
    have an empty text.  White space within a block becomes one space, blocks
    are joined by a line feed, and character references are decoded.
    """
    tree = content_tree(labelled)

    @F.pandas_udf("string")
    def text_of(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, tree))

    found = pages.select("page_id", "url", text_of("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
