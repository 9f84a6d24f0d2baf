"""The main text of web pages, by two passes over their blocks.

The first pass decides the clear blocks: what lies in a menu, footer, advert or the like, or is
mostly links, is left out; what is long enough and has stop words as prose does is kept. The second
pass gives each short or unclear block the label of the nearest decided block of the same article,
so that headings, one-word paragraphs and paragraphs that are a link stay with the text around them.

Stop words are listed for a few languages. Where a page has hardly any of them, or a block is very long,
length and links alone decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S
)
#: Elements whose content is not text of the page.
UNREAD = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title", "textarea", "select"}
#: Of these, the ones whose content isn't markup: only their own end tag ends them.
RAW = {"script", "style", "iframe", "title", "textarea", "noscript"}
#: Elements that never hold main text, and the same told by a class, id or role.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
ASIDE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!no-)(?<!no_)(?<!has-)(?<!has_)(?<!with-)(?<!without-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu"""
    r"""|breadcrumbs?|side-?bar|foot(?:er)?|masthead|comments?|disqus|respon[ds]e?s?|repl(?:y|ies)|cookies?|consent|gdpr|notices?"""
    r"""|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|complementary"""
    r"""|contentinfo|search)(?![a-z])""",
    re.I,
)
ARTICLE = {"article", "main"}
#: Elements that hold others; only their ends are matched with their starts.
HOLDERS = {"div", "section", "header", "ul", "ol", "table", "body", *ARTICLE, *ASIDE, *(UNREAD - RAW)}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
STOP_WORDS = frozenset(
    "the of and to in is that for it was on are as with his they at be this have from or had by but not what all were we when "
    "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le "
    "le et les des un une du est pour qui dans par sur plus au avec ce il sont pas "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass".split()
)
#: Characters from which a block can be prose, its least share of stop words, and the share of linked characters that makes it a list of links.
PROSE_LENGTH, STOP_SHARE, LINK_SHARE = 70, 0.08, 0.5
#: Characters from which a block is prose whatever its words, and links in a row that make a list inside an article.
LONG_PROSE, LINK_LIST = 250, 3


@dataclass
class Block:
    """Text between two block-level tags."""

    article: int  # number of the article it lies in, 0 outside
    aside: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    kept: bool | None = None

    @property
    def is_links(self) -> bool:
        return self.linked > LINK_SHARE * len(self.text)


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page that have text, in page order."""
    open_tags: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, article, aside, unread
    articles, in_link, at = 0, False, 0
    block = Block(0, False)

    def closed() -> Iterator[Block]:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            yield block

    def add(text: str) -> None:
        if text and not open_tags[-1][3]:
            text = html.unescape(text) if "&" in text else text
            block.parts.append(text)
            block.linked += len(text) * in_link

    while m := MARKUP.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if m["tag"] is None:
            continue
        tag, ends = m["tag"].lower(), bool(m["end"])
        if tag in RAW and not ends:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "a":
            in_link = not ends
        if tag in INLINE:
            continue
        if tag == "br":
            block.parts.append(" ")
            continue
        yield from closed()
        if tag in HOLDERS and not m["more"].endswith("/"):
            if ends:
                if any(tag == t for t, *_ in open_tags[1:]):
                    while open_tags.pop()[0] != tag:
                        pass
            else:
                holder, article, aside, unread = open_tags[-1]
                if tag == "main" and holder not in ASIDE:
                    aside = False  # the name of what wraps the main text tells of the layout
                if tag in ARTICLE and not aside and not article:
                    articles += 1
                    article = articles
                aside = aside or tag in ASIDE or tag == "header" and not article
                aside = aside or tag not in ("body", *ARTICLE) and bool(ASIDE_NAMES.search(m["more"]))
                open_tags.append((tag, article, aside, unread or tag in UNREAD))
            in_link = False
        block = Block(*open_tags[-1][1:3])
    add(page[at:])
    yield from closed()


def stop_share(text: str) -> float:
    """The share of stop words in the words of a text."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / max(1, len(words))


def decide(found: list[Block]) -> None:
    """Label the blocks that are clear by themselves; short and unclear ones stay undecided."""
    read = [b for b in found if not b.aside and not b.is_links]
    listed = stop_share(" ".join(b.text for b in read)) >= STOP_SHARE / 2  # else the language isn't among the lists
    for links, row in groupby(found, lambda b: b.is_links and not b.aside):
        row = list(row)
        for block in row:
            if block.aside or links and (not block.article or len(row) >= LINK_LIST):
                block.kept = False
            elif not links and len(block.text) >= PROSE_LENGTH:
                prose = not listed or len(block.text) >= LONG_PROSE or stop_share(block.text) >= STOP_SHARE
                block.kept = True if prose else None


def inherit(found: list[Block]) -> None:
    """Label undecided blocks by the nearest decided one of their article, or else by where they lie."""
    near: list[tuple[int, bool] | None] = [None] * len(found)
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: tuple[int, bool, int] | None = None
        for i in order:
            block = found[i]
            if block.kept is not None:
                if not block.aside:
                    last = (i, block.kept, block.article)
            elif last and last[2] == block.article and (near[i] is None or abs(last[0] - i) <= near[i][0]):
                near[i] = (abs(last[0] - i), last[1])
    for block, nearest in zip(found, near, strict=True):
        if block.kept is None:
            block.kept = nearest[1] if nearest else block.article > 0


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by a space; empty for an empty or null page."""
    found = list(blocks(page or ""))
    decide(found)
    with_prose = {b.article for b in found if b.kept}
    inherit(found)
    inside, outside = (sum(len(b.text) for b in found if b.kept and bool(b.article) == within) for within in (True, False))
    if inside > outside:
        found = [b for b in found if b.article]  # prose outside the article is about the site
    elif outside:
        found = [b for b in found if not b.article or b.article in with_prose]  # the others are teasers
    return " ".join(b.text for b in found if b.kept)


def extract(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Replace the markup column ``page`` by the main text, as column ``text``, and add n_chars.

    Columns of these names are replaced, others kept. Null and empty pages give an empty text; equal rows
    each give a row.
    """

    @F.pandas_udf("string")
    def extracted(found: pd.Series) -> pd.Series:
        return found.map(main_text)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (page, text, "n_chars")]
    return pages.select(*others, extracted(F.col(page)).alias(text)).withColumn("n_chars", F.length(text).cast("long"))
