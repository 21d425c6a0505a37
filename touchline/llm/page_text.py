"""Main text of web pages: the best-scoring stretch of a page, where words count for it and tags
against it."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the weights are learned from, about, and characters of the longest of them.
FIT_PAGES, FIT_CHARS = 2_000, 200_000

#: Elements that hold no main text.
SIDE_ELEMENTS = frozenset("""head script style noscript template svg iframe object nav header footer aside form
    button select textarea dialog menu""".split())

#: Words in an element's class, id or role that mark it as no main text.
SIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    menu nav navbar navigation breadcrumb breadcrumbs toc sidebar aside widget complementary header masthead topbar
    footer contentinfo copyright legal comment comments commentlist reply replies respond disqus discussion
    cookie cookies consent gdpr notice notices notification alert popup modal overlay dialog newsletter subscribe
    signup login search share sharing social related recommended recommendations toolbar pagination pager skip
    form""".split())

#: Words of compound ids that say where an element stands, not what it holds.
PLACE_NAMES = frozenset("""area bar block bottom box container content inner left list main outer page right section
    site top wrap wrapper""".split())

#: What the score of a stretch inside an element named as no main text counts, against text outside it.
#: Such an element is left out of the text around it, but wins if it holds nearly all of the page.
#: However deep such elements are nested, the score counts something.
SIDE_SHARE, LEAST_SHARE = 0.1, 1e-6

#: Elements that mark the main text, where an author used one.
MAIN_ELEMENTS = ("article", "main")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IN_HEAD = frozenset("base head link meta noscript script style template title".split())
_ENDS_P = frozenset("""address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul""".split())
_CELLS, _ROWS = ("td", "th", "caption"), ("tbody", "thead", "tfoot")
#: Elements whose end tag can be omitted: those that a start tag ends, and those it doesn't look beyond.
_ENDED_BY = {
    **dict.fromkeys(_ENDS_P, (("p",), ("button", "object", "table", *_CELLS))),
    "li": (("li", "p"), ("ul", "ol", "menu", "table", *_CELLS)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt", "p"), ("dl", "table", *_CELLS))),
    **dict.fromkeys(("td", "th"), (_CELLS, ("table",))),
    "tr": (("tr", *_CELLS), ("table",)),
    **dict.fromkeys(_ROWS, ((*_ROWS, "tr", *_CELLS), ("table",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
}
_TABLE_PARTS = frozenset(("table", "tr", *_CELLS, *_ROWS))
_RAW = "script|style|noscript|template|textarea|title|svg|iframe"
#: Attributes: a quoted value can hold any character; elsewhere a tag ends at the next angle bracket. Nothing
#: is tried twice, so pages of unclosed tags take no longer than others.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^<>])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>|<[!?/][^<>]*+>", re.S | re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"(?<!has-)(?<!no-)(?<!with-)(?<!without-)\b[a-z]+(?=\b|_|\d)")


@dataclass(frozen=True)
class PageWeights:
    """What a word adds to a stretch, and what each tag adds (below zero; ``other`` if unknown).

    ``tags`` has weights of element names, and of classes with a dot before them."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other: float = -0.25

    def tag(self, label: str) -> float:
        """The weight of a tag, given its name and classes: that of the known class that counts most
        against it, or else of the name."""
        name, *classes = label.split(" ")
        if name in MAIN_ELEMENTS:  # the bounds of a marked main text are never inside it
            return -30.0
        return min([self.tags[c] for c in classes if c in self.tags], default=self.tags.get(name, self.other))


def _label(name: str, attributes: str) -> str:
    """An element's name and its classes, each with a dot before it."""
    found = _CLASS.search(attributes) if attributes else None
    return " ".join([name, *("." + c for c in "".join(filter(None, found.groups())).lower().split())]) if found else name


def _is_named_side(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element's class or role has a side name, or its id consists mostly of them.

    Ids of headings and sections within a marked main text are the author's anchors, and don't count."""
    if not attributes or name in ("html", "body", *MAIN_ELEMENTS) and "comment" not in attributes:
        return False
    for kind, *values in _NAMED.findall(attributes):
        parts = _NAME_PART.findall("".join(values).lower())
        found = sum(part in SIDE_NAMES for part in parts)
        if kind.lower() != "id":
            if found:
                return True
        elif not (name in _HEADINGS or in_main and name == "section"):
            if 2 * found > sum(part not in PLACE_NAMES for part in parts):
                return True
    return False


class _OpenElements:
    """Elements open at a point of a page, each with the part of the page that its text belongs to
    (None if it holds no main text)."""

    def __init__(self):
        self.names: list[str] = []
        self.labels: list[str] = []
        self.parts: list[int | None] = []
        self.count: Counter = Counter()

    @property
    def part(self) -> int | None:
        return self.parts[-1] if self.parts else 0

    def push(self, name: str, label: str, part: int | None) -> None:
        self.names.append(name)
        self.labels.append(label)
        self.parts.append(part)
        self.count[name] += 1

    def _cut(self, at: int) -> None:
        self.count.subtract(self.names[at:])
        del self.names[at:], self.labels[at:], self.parts[at:]

    def _last(self, wanted: tuple[str, ...], bounds: tuple[str, ...]) -> int | None:
        if any(self.count[name] for name in wanted):
            for at in range(len(self.names) - 1, -1, -1):
                if self.names[at] in wanted:
                    return at
                if self.names[at] in bounds:
                    break
        return None

    def start(self, name: str) -> None:
        """End what the start tag of ``name`` ends."""
        if self.count["head"] and name not in _IN_HEAD:
            self._cut(self.names.index("head"))
        ended, bounds = _ENDED_BY.get(name, ((), ()))
        while (at := self._last(ended, bounds)) is not None:
            self._cut(at)

    def end(self, name: str) -> str:
        """End the last open ``name`` and all within it; inline elements end alone. Returns its label."""
        bounds = () if name in _TABLE_PARTS else ("ul", "ol", *_CELLS) if name == "li" else _CELLS
        at = self._last((name,), ("table",) if name in _TABLE_PARTS else bounds)
        if at is None:
            return name
        label = self.labels[at]
        if name not in _INLINE:
            self._cut(at)
            return label
        own, around = self.parts[at], self.parts[at - 1] if at else 0
        self.parts[at:] = [around if part == own else part for part in self.parts[at:]]
        del self.names[at], self.labels[at], self.parts[at]
        self.count[name] -= 1
        return label


def page_parts(html: str) -> list[tuple[float, list[tuple[str, str]]]]:
    """A page's tags (kind "tag", with name and classes in lower case) and stretches of text (kind "text") in order,
    without comments, scripts and elements that hold no main text.

    The first part is the page without elements named as no main text; each of those is a part of
    its own, with the share that its score counts."""
    parts: list[tuple[float, list[tuple[str, str]]]] = [(1.0, [])]
    opened, at = _OpenElements(), 0

    def add(kind: str, value: str) -> None:
        if opened.part is not None:
            parts[opened.part][1].append((kind, value))

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            add("text", unescape(html[at:m.start()]))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            before = opened.part
            label = opened.end(name)
            if opened.part == before:
                add("tag", label)
            continue
        opened.start(name)
        if name in MAIN_ELEMENTS and "comment" not in m[4]:
            opened.parts = [0] * len(opened.parts)  # side elements around it were never closed
        inside, label = opened.part, _label(name, m[4])
        if name in _VOID or m[4].endswith("/"):
            add("tag", label)
            continue
        if name in SIDE_ELEMENTS and name != "form":
            part = None
        elif inside is not None and (name == "form" or _is_named_side(
                name, m[4], any(opened.count[main] for main in MAIN_ELEMENTS))):
            part = len(parts)
            parts.append((max(LEAST_SHARE, parts[inside][0] * SIDE_SHARE), []))
        else:
            part = inside
            add("tag", label)
        if part != inside and name not in _INLINE:
            add("text", " ")
        opened.push(name, label, part)
    if at < len(html):
        add("text", unescape(html[at:]))
    return parts


def main_text(html: str, weights: PageWeights) -> str:
    """The text of the best-scoring contiguous stretch, its blocks joined by one space.

    One scan of each part keeps the best stretch that ends at each token (the first one among equals).
    """
    best, found = 0.0, []
    for share, tokens in page_parts(html):
        top, best_range, score, start = best / share, None, 0.0, 0
        for i, (kind, value) in enumerate(tokens):
            if score <= 0:
                score, start = 0.0, i
            score += weights.word * len(value.split()) if kind == "text" else weights.tag(value)
            if score > top:
                top, best_range = score, (start, i + 1)
        if best_range:
            best, found = top * share, tokens[slice(*best_range)]
    parts = [value if kind == "text" else "" if value.split(" ")[0] in _INLINE else " " for kind, value in found]
    return " ".join("".join(parts).split())


def learn_weights(pages: list[str]) -> PageWeights:
    """Weights from pages whose author marked the main text with one ``article`` or ``main``.

    A tag or class commoner outside the main text than words are counts against a stretch: the log of how
    much commoner it is, for each of the words that follow it on average. So an element that belongs
    elsewhere costs more than its words bring. All others cost little. Without marked pages the
    defaults hold.
    """
    inside, outside, followed = Counter(), Counter(), Counter()
    for html in pages:
        lowered = html.lower()
        marks = [name for name in MAIN_ELEMENTS if lowered.count(f"<{name}") == 1]
        if not marks:
            continue
        start = lowered.index(f"<{marks[0]}")
        end = lowered.find(f"</{marks[0]}", start)
        end = end if end > 0 else len(html)
        labels: list[str] = []
        at = 0
        for m in [*_TOKEN.finditer(html), None]:
            words = len(html[at:m.start() if m else None].split())
            seen = inside if start < at <= end else outside
            seen[""] += words
            for label in labels:
                seen[label] += 1
                followed[label] += words
            if m:
                at = m.end()
                name, *classes = _label(m[3].lower(), m[4]).split(" ") if m[3] and not m[2] else [""]
                labels = classes or [name] * bool(name)
    if not inside[""]:
        return PageWeights()

    def odds(name: str) -> float:
        return math.log((outside[name] + 1) / (inside[name] + 1))

    tags = {name: -max(0.1, (odds(name) - odds("")) * followed[name] / (inside[name] + outside[name]))
            for name in {*inside, *outside} - {""} if inside[name] + outside[name] > 1}
    return PageWeights(tags=tags)


def fit_page_weights(pages: DataFrame, html_col: str = "html", fit_pages: int = FIT_PAGES) -> PageWeights:
    """Learn weights from an even sample of about ``fit_pages`` pages, chosen by a hash of the page."""
    marked = pages.where(F.length(html_col) <= FIT_CHARS)
    share = min(1.0, fit_pages / max(1, pages.count()))
    chosen = marked.where(F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < int(1_000_000 * share))
    return learn_weights(sorted(row[0] for row in chosen.select(html_col).toLocalIterator()))


def extract_text(pages: DataFrame, weights: PageWeights, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html. It is empty if there is none or the html is
    null. Repeated rows stay repeated. Other columns stay, but for one already named ``text_col``."""

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", weights) for h in html], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, text(F.col(html_col)).alias(text_col))
