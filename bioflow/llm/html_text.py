"""Main text of web pages by line-block distribution.

Mark-up is stripped so that every block of a page is one line.  The sums of
text lengths over sliding windows of lines surge in the article and dive to nothing
before and after it; all between is kept, short lines and lines of links
included.  Links have no length, and menus, forms and other furniture are skipped.
Where a page marks an article, any text in that element makes a surge, and if it
holds most of the text found, it settles which doubtful lines around it belong to it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WINDOW = 3
#: Characters in a window that make a surge outside article elements.
SURGE = 80

#: Elements whose content is no mark-up: it goes as far as their end tag.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in "script style noscript textarea title iframe".split()}
_HIDDEN = frozenset("template svg annotation annotation-xml object select button canvas video audio".split())
_TAG_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
#: Within a tag: its end, or the start of a quoted value, which may hold any sign.
_TAG_STOP = re.compile(r">|=\s*+([\"'])")
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary "
                    "table tbody td tfoot th thead tr ul".split())
_FURNITURE = frozenset("nav aside footer form menu dialog head fieldset".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be missing, with those that then end them if they stand in the same list or table.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}}
_HOLDERS = frozenset("ul ol menu dl table".split())
#: Texts of other people or about the site; unlike a form or a menu, these never stand around a page's main text.
_APART = frozenset("nav aside footer header dialog".split())
_APART_WORDS = frozenset("ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos "
                         "promotion promotions cookie cookies cookiebar cookiebanner consent gdpr notice notices footer "
                         "comment comments commentlist disqus replies responses respond breadcrumb breadcrumbs pagination "
                         "share sharing social related recommended newsletter subscribe".split())
_FURNITURE_WORDS = _APART_WORDS | frozenset(
    "banner popup modal sidebar widget widgets menu nav navbar navigation toolbar masthead login search".split())
#: Words that make furniture only beside one of those, as in ``cookie-notice``.
_PLAIN_WORDS = frozenset("alert area articles bar block bottom box button buttons container content form icons inner left links "
                         "list main media outer panel posts primary reader readers right secondary section side site stories "
                         "thread top user users wrap wrapper".split())
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORD = re.compile(r"\w+")
_NAME_PARTS = re.compile(r"[\s_-]+")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _furniture(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element looks like furniture, and whether it is of a kind that stands apart from the main text.

    A class or id counts if it is made of furniture words only: ``share-buttons`` does, ``market-share`` and
    ``has-sidebar`` do not.  The id of a heading repeats its text, so it says nothing.
    """
    if name in _FURNITURE or name == "header" and not in_article:
        return True, name in _APART
    found = apart = False
    if attributes and not attributes.isspace():
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        found = ("hidden" in values or values.get("aria-hidden", "").lower() == "true"
                 or "display:none" in "".join(values.get("style", "").lower().split()))
        names = values.get("class", "").split() + [values.get("role", ""), values.get("aria-label", "")]
        for token in names if name in _HEADINGS else [*names, values.get("id", "")]:
            parts = set(_NAME_PARTS.split(token.lower().strip()))
            if parts & _FURNITURE_WORDS and parts <= _FURNITURE_WORDS | _PLAIN_WORDS:
                found, apart = True, apart or not parts.isdisjoint(_APART_WORDS)
    return found, apart


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each tag; comments and raw content are nameless ones.

    No part of the page is read twice, and what is missing (an end tag, say) is looked for once.
    """
    missing: set[object] = set()

    def after(pattern: re.Pattern, start: int) -> int:
        found = None if pattern in missing else pattern.search(html, start)
        if found is None:
            missing.add(pattern)
            return len(html)
        return found.end()

    at = html.find("<")
    while at >= 0:
        if name := _TAG_NAME.match(html, at + 1):
            end = name.end()
            while stop := _TAG_STOP.search(html, end):
                end = stop.end()
                if stop[1] is None:
                    break
                closing = -1 if stop[1] in missing else html.find(stop[1], end)
                if closing < 0:
                    missing.add(stop[1])
                else:
                    end = closing + 1
            else:
                end = len(html)
            tag = name[2].lower()
            yield at, end, name[1], tag, html[name.end():end - 1]
            if tag in _RAW and not name[1]:
                start, end = end, after(_RAW[tag], end)
                end = after(_END, end)
                yield start, end, "", "", ""
        elif html.startswith("<!--", at):
            end = after(_COMMENT_END, at + 2)
            yield at, end, "", "", ""
        elif html.startswith(("<!", "<?", "</"), at):
            end = after(_END, at)
            yield at, end, "", "", ""
        else:
            end = at + 1
        at = html.find("<", end)


_END, _COMMENT_END = re.compile(">"), re.compile("-->")


class _Furniture:
    """The elements that look like furniture, as a tree below the page itself (0), with the text that each holds."""

    def __init__(self) -> None:
        self.parent, self.apart, self.size, self.marked = [0], [False], [0], [0]
        self.open: list[tuple[int, str, int, int]] = []  # element, name, how many of the name and how many lists were open
        self.places: dict[str, list[int]] = defaultdict(list)  # of each name in ``open``

    def enter(self, name: str, apart: bool, same: int, holders: int) -> None:
        self.places[name].append(len(self.open))
        self.parent.append(self.current)
        self.apart.append(apart)
        self.size.append(0)
        self.marked.append(0)
        self.open.append((len(self.parent) - 1, name, same, holders))

    def leave(self, name: str, same: int, holders: int) -> None:
        """End what the end of an element ends, with all that is open in it; ``same`` and ``holders`` are still open."""
        start = len(self.open)
        if self.places[name] and self.open[self.places[name][-1]][2] > same:
            start = self.places[name][-1]
        while start and self.open[start - 1][3] > holders:
            start -= 1
        while len(self.open) > start:
            self.places[self.open.pop()[1]].pop()

    @property
    def current(self) -> int:
        return self.open[-1][0] if self.open else 0

    def kept(self) -> list[bool]:
        """Whether each element stays: those do that hold the article or most of the page's text, in kept ones."""
        count = len(self.parent)
        apart_inside = [0] * count
        for i in range(count - 1, 0, -1):
            up = self.parent[i]
            self.size[up] += self.size[i]
            self.marked[up] += self.marked[i]
            apart_inside[up] += self.size[i] if self.apart[i] else apart_inside[i]
        own, marked, kept = self.size[0] - apart_inside[0], self.marked[0], [True]
        for i in range(1, count):
            holds_article, text = 2 * self.marked[i] > marked, self.size[i] - apart_inside[i]
            if self.apart[i]:
                stays = self.size[i] > own and (holds_article or not marked)
            else:
                stays = 2 * text > own or holds_article
            kept.append(kept[self.parent[i]] and stays)
            if kept[i] and self.apart[i]:
                own += text
        return kept


def lines_of(html: str) -> list[tuple[str, int, bool]]:
    """Every block's text, its length outside links, and whether it lies in an article element.

    Furniture is left out, but never an element that holds the article or most of the page's text: of such an
    element only the furniture inside it goes.  The page is read once, in time that grows with its length.
    """
    furniture, opened = _Furniture(), Counter()
    lines: list[tuple[list[tuple[str, bool, int]], bool]] = []
    words: list[tuple[str, bool, int]] = []  # text, whether it is linked, and the furniture around it
    linked, hidden, holders = False, "", 0

    def close_line() -> None:
        nonlocal words
        if words:
            lines.append((words, article()))
            words = []

    def article() -> bool:
        return opened["article"] + opened["main"] > 0

    def add(text: str) -> None:
        if text and not hidden:
            words.append((text, linked, furniture.current))
            if not linked:
                size = len(text.strip())
                furniture.size[furniture.current] += size
                furniture.marked[furniture.current] += size if article() else 0

    at = 0
    for start, end, slash, name, rest in _tags(html):
        add(html[at:start])
        at = end
        if hidden:
            if name == hidden and not rest.endswith("/"):
                opened[name] += -1 if slash else 1
                hidden = hidden if opened[name] else ""
            continue
        if name in _HIDDEN:
            if not slash and not rest.endswith("/"):
                hidden, opened[name] = name, 1
            continue
        if name in _BLOCKS:
            close_line()
        elif name == "br":
            words.append((" ", linked, furniture.current))
        if name == "a":
            linked = not slash
        if name in _VOID or not name:
            continue
        if slash:
            if opened[name]:
                opened[name] -= 1
                holders -= name in _HOLDERS
                furniture.leave(name, opened[name], holders)
            continue
        while furniture.open and name in _ENDED_BY.get(furniture.open[-1][1], ()) and furniture.open[-1][3] == holders:
            ended = furniture.open[-1][1]
            opened[ended] -= 1
            furniture.leave(ended, opened[ended], holders)
        opened[name] += 1
        found = name not in ("html", "body", "article", "main") and _furniture(name, rest, article())
        if found and found[0]:
            furniture.enter(name, found[1], opened[name], holders)
        holders += name in _HOLDERS
    add(html[at:])
    close_line()

    kept, out = furniture.kept(), []
    for pieces, in_article in lines:
        pieces = [(text, link) for text, link, element in pieces if kept[element]]
        text = " ".join(unescape("".join(text for text, _ in pieces)).split())
        if text:
            # Beside links only letters and digits count: the signs between the entries of a menu are no text.
            free = [text for text, link in pieces if not link]
            own = len(text) if len(free) == len(pieces) else sum(map(len, _WORD.findall(unescape(" ".join(free)))))
            out.append((text, own, in_article))
    return out


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none."""
    lines = lines_of(html or "")
    inside = np.array([in_article for _, _, in_article in lines], dtype=bool)
    lengths = np.array([len(text) if in_article else own for text, own, in_article in lines], dtype=np.int64)
    if not lengths.any():
        return ""
    weights = np.where(inside, SURGE * lengths, lengths)
    sums = np.convolve(weights, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1:]  # of each line and those after it
    high = np.flatnonzero(sums >= min(SURGE, sums.max()))
    silent = np.flatnonzero(sums == 0)
    before, after = silent[silent < high[0]], silent[silent > high[-1]]
    start, end = before[-1] + WINDOW if len(before) else 0, after[0] if len(after) else len(lines)
    kept = np.arange(start, end)
    sure = lengths[kept] > 0
    if 2 * lengths[kept][inside[kept]].sum() > lengths[kept].sum():
        # The element holds most of the text: outside it, links are a menu, and short lines at the ends are no part.
        kept = kept[sure]
        sure = inside[kept] | (lengths[kept] >= SURGE)
    ends = np.flatnonzero(sure)
    return "\n\n".join(lines[i][0] for i in kept[ends[0]:ends[-1] + 1])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded and white space inside a block becomes one
    blank.  A null or empty page has an empty text.  Rows are handled one by
    one, so null ids, repeated rows, other columns and empty tables need no care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {id_type}, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
