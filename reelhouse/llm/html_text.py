"""Main text of web pages by scoring the element tree.

A page is read into a light element tree whose text is gathered in blocks.
Each block passes points for its length and commas to the elements around it,
in full to the nearest and less further up; an element's sum is discounted by
the share of its text that is link text.  The best element is the article's
container.  It is kept with those siblings that score like text, without the
parts that tags or class names mark as menus, notices, adverts, forms or
reader comments.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import ship_library

# Elements whose content is never page text.
RAW = ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "object", "title",
       "annotation", "annotation-xml")
# Elements that never hold the article.
ASIDE = frozenset(("head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"))
# Elements without an end tag.
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "param", "source", "track", "wbr"))
# Elements that begin and end a block of text.
BLOCK = frozenset((
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog",
    "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"))
# An opening tag on the left ends the open elements on the right.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Reader comments are never the article, however long they are.
COMMENT_WORDS = frozenset(("comment", "comments", "disqus", "replies"))
# Words in a class, id or role that mark what is not the article.
ASIDE_WORDS = COMMENT_WORDS | frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "contentinfo", "cookie", "cookies", "footer", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "notification", "pager", "pagination", "popup", "promo",
    "promoted", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "subscription", "toolbar", "widget"))
# Words that may stand beside them in one name: "site-footer" marks an aside, "no-sidebar" does not.
NEUTRAL_WORDS = frozenset((
    "area", "bar", "block", "bottom", "box", "buttons", "consent", "container", "form", "global", "inner", "item",
    "items", "left", "links", "list", "main", "outer", "page", "posts", "primary", "right", "secondary", "section",
    "site", "the", "thread", "top", "unit", "wrap", "wrapper"))
# Elements that are text themselves, whatever they are called.
TEXT_TAGS = frozenset(("html", "body", "main", "article", "p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"))
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text|body)(?:$|[\s_-])", re.I)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(RAW) + r")(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|entry|post|story)(?:$|[\s_-])", re.I)
_SEPARATOR = re.compile(r"[_\-\d]+")


def _attributes(attrs: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attrs)}


def _marks(names: str, words: frozenset[str]) -> bool:
    """Whether a whole name is made of the given words, at least one, and neutral ones."""
    for name in names.lower().split():
        parts = {w for w in _SEPARATOR.split(name) if w}
        if parts & words and parts <= words | ASIDE_WORDS | NEUTRAL_WORDS:
            return True
    return False


class _Page:
    """Elements by number (parents before children) and the page's blocks of text in order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.names = [-1], ["#page"], [""]
        self._never, self._unlikely = [False], [False]  # no article for certain, or by its name only
        self.blocks: list[tuple[int, str, int]] = []  # (element, text, characters of link text)
        self._stack, self._pieces, self._links, self._in_link = [0], [], 0, 0
        at = 0
        for m in _MARKUP.finditer(source):
            if m.start() > at:
                self._text(source[at:m.start()])
            at = m.end()
            if m["tag"]:
                tag = m["tag"].lower()
                if m["end"]:
                    self._close(tag)
                else:
                    self._open(tag, m["attrs"])
        self._text(source[at:])
        self._end_block()
        self.aside = self._asides()

    def _asides(self) -> list[bool]:
        """Which elements are not the article; a name does not count where most of the page's text is inside."""
        chars = [0] * len(self.tag)
        for node, text, _ in self.blocks:
            chars[node] += len(text)
        for node in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
        aside = [False] * len(self.tag)
        for node in range(1, len(self.tag)):
            aside[node] = aside[self.parent[node]] or self._never[node] or (
                self._unlikely[node] and 2 * chars[node] <= chars[0])
        return aside

    def _text(self, raw: str) -> None:
        text = html.unescape(raw) if "&" in raw else raw
        self._pieces.append(text)
        if self._in_link:
            self._links += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._stack[-1], text, self._links))
            self._pieces = []
        self._links = 0

    def _pop_to(self, depth: int) -> None:
        for node in self._stack[depth:]:
            self._in_link -= self.tag[node] == "a"
        del self._stack[depth:]

    def _open(self, tag: str, attrs: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        if tag in BLOCK:
            self._end_block()
            ends = IMPLIED_END.get(tag, ("p",))
            for depth in range(len(self._stack) - 1, 0, -1):
                open_tag = self.tag[self._stack[depth]]
                if open_tag in ends or open_tag == "p":
                    self._pop_to(depth)
                    if open_tag != "p":
                        break
                elif open_tag in BLOCK and not (tag in ("tr", "td", "th") and open_tag in ("td", "th")):
                    break
        if tag in VOID or attrs.rstrip().endswith("/") and tag not in BLOCK:
            return
        given = _attributes(attrs) if attrs.strip() else {}
        names = " ".join(given[a] for a in ("class", "id", "role") if a in given)
        inside = any(self.tag[n] == "article" or self.names[n] and _ARTICLE.search(self.names[n]) for n in self._stack[1:])
        self.parent.append(self._stack[-1])
        self.tag.append(tag)
        self.names.append(names)
        self._never.append(
            tag in ASIDE or tag == "header" and not inside or "hidden" in given
            or given.get("aria-hidden", "").lower() == "true"
            or "display:none" in given.get("style", "").replace(" ", "").lower()
            or tag not in TEXT_TAGS and _marks(names, COMMENT_WORDS))
        self._unlikely.append(tag not in TEXT_TAGS and (
            _marks(names, ASIDE_WORDS) or not inside and _marks(names, frozenset(("header",)))))
        self._stack.append(len(self.tag) - 1)
        self._in_link += tag == "a"

    def _close(self, tag: str) -> None:
        for depth in range(len(self._stack) - 1, 0, -1):
            if self.tag[self._stack[depth]] == tag:
                if tag in BLOCK:
                    self._end_block()
                self._pop_to(depth)
                return
            if tag not in BLOCK and self.tag[self._stack[depth]] in BLOCK:
                return


def main_text(source: str | None) -> str:
    """The article of one page, its blocks joined by line breaks; empty if there is none."""
    if not source:
        return ""
    page = _Page(source)
    blocks = [b for b in page.blocks if not page.aside[b[0]]]
    if not blocks:
        return ""
    size = len(page.tag)
    points, chars, links = [0.0] * size, [0] * size, [0] * size
    for node, text, linked in blocks:
        own = 1.0 + text.count(",") + min(len(text) / 100, 3.0)
        inline = page.tag[node] in ("p", "pre", "td", "li", "h1", "h2", "h3", "h4", "h5", "h6") \
            or page.tag[node] not in BLOCK
        step = 0 if inline else 1
        while node >= 0:
            if step:
                points[node] += own / (1, 2, 6)[min(step, 3) - 1] if step < 4 else own / (3 * step)
            chars[node] += len(text)
            links[node] += linked
            step += 1 if step or page.tag[node] in BLOCK else 0
            node = page.parent[node]
    scores = [p * (1 - min(1.0, links[n] / max(1, chars[n]))) for n, p in enumerate(points)]
    for n in range(size):
        if page.tag[n] in ("article", "main"):
            scores[n] = scores[n] * 2 + 25
        elif page.names[n] and ARTICLE_NAMES.search(page.names[n]):
            scores[n] *= 1.5
    best = max(range(size), key=lambda n: (scores[n] if chars[n] else -1.0, -n))
    above = page.parent[best]
    while above > 0 and page.tag[best] != "article":  # the article around a section of it
        if page.tag[above] in ("article", "main"):
            best = above
            break
        above = page.parent[above]
    kept = {best}
    for n in range(size):  # siblings that read like text
        if n != best and page.parent[n] == page.parent[best] and chars[n] and not page.aside[n]:
            dense = links[n] / chars[n]
            if scores[n] >= max(10.0, scores[best] / 5) and dense < 0.3 \
                    or page.tag[n] == "p" and chars[n] > 80 and dense < 0.25:
                kept.add(n)
    article = [False] * size  # inside an element marked as the article, where lists of links are sources
    for n in range(1, size):
        article[n] = article[page.parent[n]] or page.tag[n] == "article" or page.tag[n] not in (
            "html", "body", "main") and bool(page.names[n] and ARTICLE_NAMES.search(page.names[n]))
    out = []
    for node, text, linked in blocks:
        around = node
        inside = [node]
        while around >= 0 and around not in kept:
            around = page.parent[around]
            inside.append(around)
        menu = any(page.tag[n] in ("ul", "ol", "table", "dl") and links[n] > 0.8 * chars[n] for n in inside if n >= 0)
        if around >= 0 and (article[node] or not (menu and linked)):
            out.append(text)
    return "\n".join(out)


def extracted(html_column: Column | str) -> Column:
    """A column with the main text of a column of pages; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)

    return extract(html_column)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    ship_library(spark)
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
