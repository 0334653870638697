"""Main text of web pages by maximum-scoring subsequence.

A page becomes a sequence of tokens.  Words score positive and tags negative,
and the run of tokens with the highest sum is the main content.  The weights of
tags come from labelled pages: the edges of an article cost so much that the
best run seldom crosses them.  Tags inside an article cost nothing, nor do
inline tags inside a paragraph.  Elements that never hold content, such as menus
and adverts, score nothing and are left out of the text.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.corpus import read, stable_fraction

# About this many labelled pages give the weights.
SAMPLE_PAGES = 5000

# Elements whose content is never text, then elements and whole class names, ids and roles that mark page furniture.
RAW_ELEMENTS = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "title")
FURNITURE_ELEMENTS = {"nav", "aside", "form", "footer", "header", "head", "button", "select", "menu", "dialog"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "popup", "promo", "related", "replies", "respond", "share", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "comment-form", "comment-list", "comments-area", "comments-section",
    "cookie-banner", "cookie-consent", "cookie-notice", "footer-widgets", "left-sidebar", "main-menu", "main-nav",
    "main-navigation", "nav-bar", "nav-links", "nav-menu", "newsletter-signup", "page-footer", "related-articles",
    "related-posts", "right-sidebar", "share-buttons", "sidebar-left", "sidebar-right", "site-footer", "site-header",
    "site-nav", "site-navigation", "social-links", "social-share", "widget-area",
}
# Names on these say something about the whole page or its text, such as which parts it has.
CONTENT_ELEMENTS = {"html", "body", "main", "article"}
INLINE_ELEMENTS = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Outside articles, inline tags within these cost nothing, and list tags cost at most LIST_COST.
PROSE_ELEMENTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}
LIST_ELEMENTS = {"ul", "ol", "li", "dl", "dt", "dd"}
LIST_COST = 0.2
# An unmarked menu has at least this many links of at most this many words on average.
MENU_LINKS = 3
MENU_WORDS = 4
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that a new paragraph, item, cell or row closes when the page leaves them open.
SELF_CLOSING = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}

# Quotes enclose a value only after an equals sign; anywhere else they are ordinary characters.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW_ELEMENTS)})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """An element: its tag, the names on it and around it, whether it holds page furniture, and where it stands."""

    tag: str
    names: frozenset[str]
    furniture: bool
    parent: "Element | None"
    in_article: bool
    in_prose: bool
    around_text: bool = False
    words: int = 0
    linked_words: int = 0
    links: int = 0

    def is_menu(self) -> bool:
        """Whether it consists of several short links and nothing else; articles may have such lists in their text."""
        return (self.links >= MENU_LINKS and self.words == self.linked_words <= MENU_WORDS * self.links
                and not self.in_article and self.tag not in CONTENT_ELEMENTS)


@dataclass
class Block:
    """Text between two tags, or a tag (text is None)."""

    text: str | None
    tag: str = ""
    furniture: bool = False
    in_article: bool = False
    in_prose: bool = False
    names: frozenset[str] = frozenset()


@dataclass
class Weights:
    """Costs of tags, and class names that were only seen outside main content."""

    tags: dict[str, float] = field(default_factory=dict)
    furniture: frozenset[str] = frozenset()
    unseen: float = 0.5


def tokens(page: str, furniture_names: frozenset[str] | set[str]) -> Iterator[Block]:
    """The texts and tags of a page in order; malformed markup never fails.

    An element around the page's ``main`` or its first article is no furniture,
    whatever its name.  Later articles may be comments or teasers.
    """
    open_elements: list[Element] = []
    open_tags: Counter[str] = Counter()
    elements: list[Element] = []
    blocks: list[tuple[Block, Element | None]] = []
    at, articles = 0, 0

    def innermost() -> Element | None:
        return open_elements[-1] if open_elements else None

    def close() -> None:
        open_tags[open_elements.pop().tag] -= 1

    def add_text(piece: str) -> None:
        if piece:
            around = innermost()
            blocks.append((Block(html.unescape(piece), in_article=around is not None and around.in_article,
                                 names=around.names if around else frozenset()), around))

    def add_element(tag: str, attributes: str) -> None:
        nonlocal articles
        parent = innermost()
        inside = parent is not None and parent.in_article
        names = frozenset(word for m in _NAMES.finditer(attributes) for word in "".join(filter(None, m.groups())).lower().split())
        # The heading of an article may stand in a header of its own.
        by_tag = tag in FURNITURE_ELEMENTS and not (tag == "header" and inside)
        by_name = tag not in CONTENT_ELEMENTS and bool(names & furniture_names)
        if tag == "main" or (tag == "article" and not articles):
            holder = parent
            while holder and not holder.around_text:
                holder.furniture, holder.around_text = False, True
                holder = holder.parent
        articles += tag == "article"
        if parent and parent.names:
            names = parent.names | names if names else parent.names
        in_prose = parent is not None and parent.in_prose if tag in INLINE_ELEMENTS else tag in PROSE_ELEMENTS
        elements.append(Element(tag, names, by_tag or by_name, parent, inside or tag == "article", in_prose))
        open_elements.append(elements[-1])
        open_tags[tag] += 1

    for found in _MARKUP.finditer(page):
        add_text(page[at:found.start()])
        at = found.end()
        tag = (found["name"] or "").lower()
        if not tag:
            continue
        around = innermost()
        inside = around is not None and around.in_article
        if found["close"]:
            if open_tags[tag]:
                while open_elements[-1].tag != tag:
                    close()
                close()
        else:
            if tag in SELF_CLOSING and around and around.tag == tag:
                close()
            if tag not in VOID_ELEMENTS and not found["attributes"].endswith("/"):
                add_element(tag, found["attributes"])
            around = innermost()
        blocks.append((Block(None, tag=("/" if found["close"] else "") + tag, in_article=inside and tag != "article",
                             in_prose=around is not None and around.in_prose), around))
    add_text(page[at:])
    for block, around in blocks:
        if block.text is not None and around:
            around.words += len(block.text.split())
    for element in reversed(elements):
        if element.tag == "a":
            element.links, element.linked_words = 1, element.words
        if element.parent:
            element.parent.words += element.words
            element.parent.linked_words += element.linked_words
            element.parent.links += element.links
    for element in elements:
        element.furniture |= element.is_menu()
        element.furniture |= element.parent is not None and element.parent.furniture
    for block, around in blocks:
        block.furniture = around is not None and around.furniture
        yield block


def occurrences(page: str) -> Iterator[tuple[str, str, bool, int]]:
    """What a page tells about its tags, words and class names: (kind, name, inside its article, count)."""
    for block in tokens(page, FURNITURE_NAMES):
        if block.text is None:
            yield "tag", block.tag, block.in_article, 1
        elif size := len(block.text.split()):
            yield "words", "", block.in_article, size
            for name in block.names:
                yield "name", name, block.in_article, size


def learn_weights(counts: dict[tuple[str, str, bool], int]) -> Weights:
    """Weights from summed ``occurrences``: a tag costs the more, the less often it stands inside main content.

    A tag without any example inside an article may still be used in others, so
    it costs no more than an unseen one; only the edges of articles do.
    """
    def count(kind: str, name: str, inside: bool) -> int:
        return counts.get((kind, name, inside), 0)

    odds = (count("words", "", True) + 1) / (count("words", "", False) + 1)
    tags = {name: float(np.clip(np.log((count("tag", name, False) * odds + 1) / (count("tag", name, True) + 1)), 0.05, 10))
            for kind, name, _ in counts if kind == "tag"}
    tags = {name: cost if count("tag", name, True) or name.lstrip("/") == "article" else min(cost, Weights.unseen)
            for name, cost in tags.items()}
    outside = {name for kind, name, _ in counts
               if kind == "name" and count("name", name, False) >= 20 and not count("name", name, True)}
    return Weights(tags, frozenset(outside))


def tag_cost(block: Block, weights: Weights) -> float:
    """What a tag takes from the sum of a run that crosses it."""
    name = block.tag.lstrip("/")
    if block.furniture or block.in_article or (block.in_prose and name in INLINE_ELEMENTS):
        return 0.0
    cost = weights.tags.get(block.tag, weights.unseen)
    return min(cost, LIST_COST) if name in LIST_ELEMENTS else cost


def extract(page: str | None, weights: Weights) -> str:
    """The main text of one page: blocks in page order, joined by one space."""
    blocks = list(tokens(page or "", FURNITURE_NAMES | weights.furniture))
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(blocks):
        if block.text is None:
            total -= tag_cost(block, weights)
        elif not block.furniture:
            total += len(block.text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_run = total, (start, i + 1)
    pieces = []
    for block in blocks[slice(*best_run)]:
        if block.text is None:
            if block.tag.lstrip("/") not in INLINE_ELEMENTS:
                pieces.append(" ")
        elif not block.furniture:
            pieces.append(block.text)
    return " ".join("".join(pieces).split())


def fit(labelled: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Weights from about ``sample_pages`` of the ``html`` values that have an ``article`` element, chosen by hash."""
    marked = labelled.where(F.col("html").contains("<article"))
    share = sample_pages / max(1, marked.count())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Counter()
        for batch in batches:
            for page in batch["html"]:
                for kind, name, inside, count in occurrences(page):
                    totals[kind, name, inside] += count
        yield pd.DataFrame([(*key, count) for key, count in totals.items()], columns=["kind", "name", "inside", "count"])

    sample = marked.where(stable_fraction(F.col("html")) < share).select("html")
    rows = (sample.mapInPandas(counted, "kind string, name string, inside boolean, count long")
            .groupBy("kind", "name", "inside").agg(F.sum("count").alias("count")).collect())
    return learn_weights({(r["kind"], r["name"], r["inside"]): r["count"] for r in rows})


def main_text(page: Column, weights: Weights) -> Column:
    """The main text of each page; null and empty pages, and pages without content, give an empty text."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(page, weights) for page in batch], dtype=object)
    return extracted(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), fit(pages)).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
