"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with its path of block tags from the
root. Text length and punctuation are summed by path; the two ratios to the
number of blocks are fused, smoothed over neighbouring blocks and held against
the page's threshold. The element that holds the paths above it is the article,
and all its blocks are kept, short ones too. Parts that name themselves menus,
adverts, comments and so on are left out before.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
    "nobr picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never article text.
HIDDEN = frozenset(
    "applet audio button canvas datalist dialog footer head iframe input map math menu nav noscript "
    "object option select svg template video aside".split()
)
# Those that can also wrap a whole page, like any part with a telling name.
WRAPPING = frozenset("form fieldset".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
# Words in a class, id or role that mark a part as no article text.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# A new element of the key closes open ones of the value, up to their container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot select article section div body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl".split())
# What an article that stands directly in the body has besides paragraphs.
PARTS = HEADINGS | LISTS | frozenset("blockquote figure pre table".split())

TAG = re.compile(
    r"<(?:!--(?:>|.*?(?:--!?>|\Z))|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>)", re.S
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Share of the chosen text that the article's element holds at least.
NEARLY_ALL = 0.8
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")


def _marked(attributes: str) -> bool:
    return any(w in MARKS for v in NAMED.findall(attributes) for w in re.split(r"[^a-z]+", v.lower()))


@dataclass
class Element:
    tag: str
    parent: Element | None
    named: bool  # calls itself a menu, advert, comment or the like
    hidden: bool
    length: int = 0  # of all text inside, but for hidden parts
    titled: bool = False  # holds a main heading, or an article

    def chain(self) -> list[Element]:
        """The element and those around it, from the inside."""
        out, at = [], self
        while at:
            out.append(at)
            at = at.parent
        return out


def blocks_of(html: str) -> list[tuple[Element, str]]:
    """(element, text) of each block outside hidden parts and parts that name
    themselves something else than an article. A part with most of the page's text
    and its main heading or article is the page itself, whatever its name."""
    out: list = []
    root = at_element = Element("", None, False, False)
    parts: list[str] = []
    at = 0

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                out.append((at_element, text))
                for e in at_element.chain():
                    e.length += len(text)
            parts.clear()

    while found := TAG.search(html, at):
        if not at_element.hidden:
            parts.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        named = not found[1] and _marked(found[3])
        if tag in INLINE and not (tag in ("span", "a") and named):
            if tag == "br":
                parts.append(" ")
            continue
        if found[1]:
            around = next((e for e in at_element.chain() if e.tag == tag), None)
            if around:
                flush()
                at_element = around.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            at_element = Element(tag, at_element, True, True)
            continue
        flush()
        # An open paragraph or heading ends at the next block.
        closing = CLOSES.get(tag, set()) | {"p"} | (HEADINGS if tag in HEADINGS else set())
        for e in at_element.chain():
            if e.tag in closing:
                at_element = e.parent
                break
            if e.tag in CONTAINERS:
                break
        if tag not in VOID:
            inside = any(e.tag in ("article", "main") for e in at_element.chain())
            named = named and tag not in ("html", "body", "main") and (tag != "article" or inside)
            hidden = at_element.hidden or tag in HIDDEN or tag == "header" and not inside
            at_element = Element(tag, at_element, named or tag in WRAPPING, hidden)
            if tag in ("h1", "article", "main") and not named:
                for e in at_element.chain():
                    e.titled = True
    if not at_element.hidden:
        parts.append(html[at:])
    flush()
    left_out = lambda e: e.named and not (e.titled and 2 * e.length > root.length)
    return [(e, text) for e, text in out if not any(map(left_out, e.chain()))]


def _parts_in_body(blocks: list, chosen: set) -> set[int]:
    """Places of headings, lists and the like from the first to the last chosen
    block that stands directly in the body, with the headings just before and
    the lists just after them."""
    direct = [i for i, (p, _) in enumerate(blocks) if p in chosen and p[-2:-1] in ((), ("body",), ("html",))]
    if not direct:
        return set()
    parts = [next((t for t in p if t not in ("html", "body")), "") for p, _ in blocks]
    first, last = direct[0], direct[-1]
    while first and parts[first - 1] in HEADINGS:
        first -= 1
    while last + 1 < len(parts) and parts[last + 1] in LISTS:
        last += 1
    return {i for i in range(first, last + 1) if parts[i] in PARTS}


def _content(blocks: list) -> set:
    """The tag paths whose ratios of text and punctuation to blocks are those of an article."""
    paths: dict = {}
    for path, text in blocks:
        total = paths.setdefault(path, [0, 0, 0])
        for i, x in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            total[i] += x
    score = {p: (length / n) * (1 + marks / n) for p, (n, length, marks) in paths.items()}
    own = np.array([score[p] for p, _ in blocks])
    weights = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(np.pad(own, 2, mode="edge"), weights / weights.sum(), "valid")
    # The threshold follows the spread of the page, so pages of one kind of block keep all.
    limit = min(own.std(), 0.5 * smooth.max())
    return {p for (p, _), s, o in zip(blocks, smooth, own) if min(s, 2 * o) >= limit}


def _container(found: list[tuple[Element, str]], chosen: list[bool]) -> Element | None:
    """The smallest element with nearly all chosen text, or the article, main part or
    section around it if it has one; null if that is the body."""
    held: dict = {}
    for (element, text), good in zip(found, chosen):
        for e in element.chain() if good else ():
            held[id(e)] = held.get(id(e), 0) + len(text)
    most = max(held.values(), default=0)
    inner = next((e for (element, _), good in zip(found, chosen) if good for e in element.chain() if held[id(e)] >= NEARLY_ALL * most), None)
    around = inner.chain() if inner else []
    own = next((e for tag in ("article", "main") for e in around if e.tag == tag), None)
    if own:
        return own
    # A block of text is no container; a wrapper that adds only a little, such as the title, is.
    around = [e for e in around if e.tag not in ("", "html", "body")]
    if around and around[0].tag in PARTS | {"p", "li"}:
        around = around[1:]
    while len(around) > 1 and around[1].length <= around[0].length / NEARLY_ALL:
        around = around[1:]
    return around[0] if around else None


def main_text(html: str | None) -> str:
    """The article's blocks, two line breaks between them; empty if none."""
    found = blocks_of(html or "")
    if not found:
        return ""
    blocks = [(tuple(e.tag for e in reversed(element.chain()) if e.tag), text) for element, text in found]
    chosen = _content(blocks)
    container = _container(found, [p in chosen for p, _ in blocks])
    if container:
        return "\n\n".join(text for element, text in found if any(e is container for e in element.chain()))
    # The article stands in the body, among other things.
    around = {p[:-1] for p in chosen if p and p[-2:-1] not in ((), ("body",), ("html",))}
    parts = _parts_in_body(blocks, chosen)
    return "\n\n".join(t for i, (p, t) in enumerate(blocks) if p in chosen or i in parts or any(p[:n] in around for n in range(1, len(p))))


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every whole page.

    Character references are decoded and white space within a block is one
    space. Null and empty pages, and pages without an article, give an empty
    text. A column already named ``out`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(v) for v in values], dtype=object)

    return pages.withColumn(out, text(F.col(html)))
