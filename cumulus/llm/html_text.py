"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass drops blocks in
menus, footers, adverts and the like (by element, class or id, unless that holds most
of the page) and decides the others by link density, length and the density of stop
words.  Blocks that say too little stay open; in the second pass they go with the
article element they are in, or else take the label of the nearest decided blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent words of the languages the pages are in.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he in is it its of on or that the this to was were which will with you
    au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous on ou par pas pour que qui sa se ses son sur un une
    aber als am an auch auf aus bei bin bis das dass dem den der des die ein eine einer es für hat ich im in ist mit nicht oder sich sie sind so und von war wie wird zu zum zur
    al como con de del el en es esta este la las lo los mas no o para pero por que se sin su sus un una y""".split()
)
# Elements whose text is never shown as part of an article.
HIDDEN = frozenset("script style noscript template svg math title textarea select option button iframe object canvas".split())
BOILERPLATE = frozenset("nav aside footer form menu dialog".split())
ARTICLE = frozenset(["article", "main"])
CONTAINERS = frozenset("div section header ul ol dl table span figure details a p li dt dd tr td th blockquote pre h1 h2 h3 h4 h5 h6".split()) | BOILERPLATE | ARTICLE | HIDDEN
# Elements that end an open one of these kinds, up to the list or table they are in.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset("ul ol dl table menu".split())
# Elements that go on inside a block.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr ins del img".split())
# Parts of class and id names that mark what is not the article.
HINTS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr
    login menu modal nav navbar navigation newsletter notice pagination popup promo promotion related reply replies share sharing sidebar signup
    social sponsor sponsored subscribe widget""".split()
)

# Names of comment sections, whose entries are often article elements and may outweigh the article.
COMMENTS = frozenset("comment comments comment-list commentlist comments-area disqus_thread replies".split())

LINKED, LONG, SHORT, STOPS = 0.5, 25, 10, 0.15
# A page with a smaller share of stop words is in another language; there blocks of so many characters are text.
FOREIGN, FULL = 0.03, 100
# Teasers are at least so many times shorter than the main text.
TEASER = 4

GOOD, BAD, OPEN = 1, 0, -1
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(eq=False)
class Element:
    """An open or closed element that says something about the text in it."""

    tag: str
    hidden: bool = False
    linked: bool = False
    mark: Element | None = None  # the innermost boilerplate mark that holds for the text, perhaps this element
    firm: bool = False  # the text is marked whatever its size, and an article in it too
    article: Element | None = None  # the innermost article or main element
    inside: Element | None = None  # the innermost marked element around the text, whether or not its mark holds
    size: int = 0


@dataclass
class Block:
    text: str
    linked: int
    at: Element
    label: int = OPEN
    words: int = 0
    stops: int = 0

    def is_link(self) -> bool:
        return self.linked > LINKED * len(self.text)

    def count_words(self) -> None:
        words = _WORD.findall(self.text.lower())
        self.words, self.stops = len(words), sum(w in STOP_WORDS for w in words)


class Blocks(HTMLParser):
    """Collects a page's blocks, each with the element it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.stack = [Element("")]
        self.open: Counter[str] = Counter()
        self.marked: list[tuple[Element, Element | None]] = []  # with the marked element around each

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pages may hold ``<![anything>``; browsers read it as a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def pop_from(self, k: int) -> None:
        self.open.subtract(e.tag for e in self.stack[k:])
        del self.stack[k:]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.stack[-1]
            self.blocks.append(Block(text, self.linked, at))
            if at.inside:
                at.inside.size += len(text)
        self.parts, self.linked = [], 0

    def close_implied(self, tag: str) -> None:
        """Paragraphs and items end where the next one begins, without an end tag."""
        if self.stack[-1].tag == "p" and tag not in INLINE:
            self.pop_from(len(self.stack) - 1)
        if tag in ENDS and any(self.open[other] for other in ENDS[tag]):
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k].tag in ENDS[tag]:
                    self.pop_from(k)
                if k >= len(self.stack) or self.stack[k].tag in LISTS:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_implied(tag)
        if tag not in CONTAINERS:
            return
        around = self.stack[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        # An article's class may well say "comments-open"; only whole names count there.
        hinted = bool(names) and not HINTS.isdisjoint(names.split() if tag in ARTICLE else re.split(r"[^a-z]+", names))
        if hinted and tag in INLINE:
            self.end_block()
        new = Element(tag, around.hidden or tag in HIDDEN, around.linked or tag == "a", around.mark, around.firm, around.article, around.inside)
        if tag in ARTICLE:
            if around.article is None:  # what wraps the article says nothing about it
                new.mark = None
            new.article = new
        if tag in BOILERPLATE or hinted or (tag == "header" and around.article is None):
            new.firm = around.firm or not COMMENTS.isdisjoint(names.split())
            new.mark = new.inside = new
            self.marked.append((new, around.inside))
        self.stack.append(new)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        closes = next(k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k].tag == tag) if self.open[tag] else 0
        if tag not in INLINE or (closes and self.stack[closes].mark is not self.stack[closes - 1].mark):
            self.end_block()
        if closes:
            self.pop_from(closes)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].hidden:
            self.parts.append(data)
            if self.stack[-1].linked:
                self.linked += len(data)


def decide(block: Block, in_article: bool, foreign: bool) -> int:
    """First pass for a block that no mark settles; ``foreign`` pages have no stop words to go by."""
    if block.is_link():
        return BAD
    if foreign:
        return GOOD if len(block.text) >= FULL else OPEN
    if block.words < SHORT:
        return OPEN
    if block.stops >= STOPS * block.words:
        return GOOD
    # An article may hold tables or lists of names.
    return BAD if block.words >= LONG and not in_article else OPEN


def _is_foreign(blocks: list[Block]) -> bool:
    texts = [b for b in blocks if not b.is_link()]
    return sum(b.stops for b in texts) < FOREIGN * sum(b.words for b in texts)


def _keep_single_links(own: list[Block]) -> None:
    """Between paragraphs of an article one that is mostly a link belongs to it; several in a row are a list of links."""
    links = [False, *(b.label == BAD for b in own), False]
    for k, block in enumerate(own, 1):
        if links[k] and block.words >= SHORT and not links[k - 1] and not links[k + 1]:
            block.label = OPEN


def _settle(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of the nearest decided ones."""
    before, last = [], BAD
    for block in blocks:
        last = last if block.label == OPEN else block.label
        before.append(last)
    after = BAD
    for block, b in zip(reversed(blocks), reversed(before), strict=True):
        # Between unlike neighbours a short block, often a heading, goes with the text after it.
        if block.label == OPEN:
            block.label = after
        else:
            after = block.label


def main_text(html: str | None) -> str:
    """The page's article text; empty if it has none, or for null and empty pages."""
    if not html:
        return ""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    for element, around in reversed(page.marked):
        if around:
            around.size += element.size
    most = sum(len(b.text) for b in page.blocks) / 2
    groups: dict[Element | None, list[Block]] = {}  # by article element, None for what is outside
    for block in page.blocks:
        # A name does not make boilerplate of what is most of the page.  Inner elements are the smaller ones.
        if block.at.firm or (block.at.mark and block.at.mark.size <= most):
            block.label = BAD
        else:
            block.count_words()
            groups.setdefault(block.at.article, []).append(block)
    foreign = _is_foreign([b for own in groups.values() for b in own])
    for at, own in groups.items():
        for block in own:
            block.label = decide(block, at is not None, foreign)
        if at is not None:
            _keep_single_links(own)
    size = {at: sum(len(b.text) for b in own if b.label != BAD) for at, own in groups.items()}
    for at, own in groups.items():
        if at is not None:
            # A short article under a linked headline, next to a far longer text, only announces another page.
            teaser = at.tag == "article" and own[0].is_link() and TEASER * size[at] < max(size.values())
            for block in own:
                block.label = BAD if teaser else GOOD if block.label == OPEN else block.label
    _settle([b for b in page.blocks if b.at.article is None])
    return " ".join(b.text for b in page.blocks if b.label == GOOD)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.  Every row is kept; a column of that name is replaced."""
    texts = F.arrow_udf(lambda html: pa.array([main_text(x.as_py()) for x in html], pa.string()), "string")
    return pages.withColumn("text", texts("html"))
