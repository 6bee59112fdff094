"""The main text of web pages, found by tag-path ratios.

Blocks of a page that hold the same kind of text stand on the same path of tags from the root. For
each path the length and the punctuation of its text, links left out, are taken per block. Both
ratios are smoothed along the page, so that short paragraphs profit from long neighbours, and fused
by multiplication. Paths well above the page's level hold the article; the element around them is
its container, whose other blocks (headings, lists, short paragraphs) belong to it. Without an article
or main element, that is the innermost element around all these paths, less what is mostly links.

What a page itself declares as menu, footer, advert, form, comment section and the like is left out
before any ratio is taken. Class names can mislead, so they never remove the page's longest article or
an element with most of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|<[!?/][^<>]*>""", re.I | re.S)

BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th
    caption blockquote pre figure figcaption address details summary fieldset center header footer nav aside form menu dialog
    hr""".split())
ASIDE = frozenset("nav footer aside form menu dialog button select header".split())
#: Words in class, id or role that declare a part of a page as something else than its article.
ASIDE_NAMES = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|side-?bar|footer|header|masthead|cookies?"""
    r"""|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended"""
    r"""|comments?|comment-?list|replies|disqus|contentinfo|complementary)(?![a-z])""", re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names that tell of a page's layout or an article's topic or title, whatever word follows.
NO_ASIDE = re.compile(r"(?:has|no|with|without|category|tag|topic)[-_]|(?:entry|post|article)[-_]*header", re.I)
#: Parts that may hold most of a page's text without being its article.
TALK = re.compile(r"(?<![a-z])(?:comments?|comment-?list|replies|disqus)(?![a-z])", re.I)
#: An opening tag ends open elements of these kinds, up to the nearest element of the second group.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
PUNCTUATION = ".,;:!?…。，、；：！？"
#: Weights of a block and its neighbours in the smoothing, and the share of the page's level that selects a path.
SMOOTHING, SELECTED = (0.1, 0.8, 0.1), 0.3
#: Share of the chosen paths' text that an article or main element must hold to be the container.
HOLDS = 0.8


def declared_names(attributes: str) -> list[str]:
    """The names in class, id and role that declare an element as something else than the article."""
    if not ASIDE_NAMES.search(attributes):
        return []
    return [name for values in NAMES.findall(attributes) for name in "".join(values).split()
            if ASIDE_NAMES.search(name) and not NO_ASIDE.match(name)]


class Page:
    """The elements of a page that hold blocks of text, each with its parent, and the blocks in page order."""

    def __init__(self, page: str):
        self.parent, self.tag, self.path, self.aside = [0], [""], [0], [False]
        self.named: dict[int, bool] = {}  # elements that their names declare, and whether as talk
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.open, self.counts = [0], Counter()
        pieces: list[str] = []
        in_link, linked, at = False, 0, 0
        for tag in chain(MARKUP.finditer(page), [None]):
            start = tag.start() if tag else len(page)
            if start > at:
                pieces.append(page[at:start])
                if in_link:
                    linked += start - at
            name = tag[3].lower() if tag and tag[3] else ""
            if tag and name not in BLOCKS and name not in ASIDE:
                at = tag.end()
                if name == "a":
                    in_link = not tag[2]
                elif name == "br":
                    pieces.append(" ")
                continue
            if pieces and not self.aside[self.open[-1]]:
                if text := " ".join(html.unescape("".join(pieces)).split()):
                    self.blocks.append((self.open[-1], text, linked))
            pieces, in_link, linked = [], False, 0
            if tag:
                at = tag.end()
                if tag[2]:
                    self.close({name}, ())
                else:
                    self.close({"p"}, ("td", "th", "li", "blockquote", "button"))
                    if name in IMPLIED_ENDS:
                        self.close(*IMPLIED_ENDS[name])
                    if name != "hr":
                        self.enter(name, tag[4])
        if self.named:
            self.leave_out_named()

    def enter(self, name: str, attributes: str) -> None:
        above = self.open[-1]
        declared = name not in ("html", "body") and (
            name in ASIDE and not (name == "header" and (self.counts["article"] or self.counts["main"])))
        if attributes and name not in ("html", "body") and (names := declared_names(attributes)):
            self.named[len(self.parent)] = any(map(TALK.search, names))
        self.open.append(len(self.parent))
        self.parent.append(above)
        self.tag.append(name)
        self.path.append(self.paths.setdefault((self.path[above], name), len(self.paths) + 1))
        self.aside.append(self.aside[above] or declared)
        self.counts[name] += 1

    def leave_out_named(self) -> None:
        """Drop the blocks in elements that their names declare, but for the longest article and most of the text."""
        held = [0] * len(self.parent)  # characters outside links
        for element, text, linked in self.blocks:
            held[element] += max(0, len(text) - linked)
        for element in range(len(held) - 1, 0, -1):
            held[self.parent[element]] += held[element]
        spared = {e for e, talk in self.named.items() if not talk and 2 * held[e] > held[0]}
        for kind in ("article", "main"):
            element = max((e for e, tag in enumerate(self.tag) if tag == kind and not self.aside[e]), key=held.__getitem__, default=0)
            while element:
                spared.add(element)
                element = self.parent[element]
        for element in range(1, len(held)):  # an element's number is above its parent's
            self.aside[element] |= self.aside[self.parent[element]] or element in self.named and element not in spared
        self.blocks = [block for block in self.blocks if not self.aside[block[0]]]

    def close(self, ends: set[str], until: tuple[str, ...]) -> None:
        """End the innermost open element of the kinds ``ends``, unless one of ``until`` lies within it."""
        if not any(self.counts[x] for x in ends):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if (name := self.tag[self.open[i]]) in ends:
                for element in self.open[i:]:
                    self.counts[self.tag[element]] -= 1
                del self.open[i:]
                return
            if name in until:
                return


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty for null, for an empty page and for one without text."""
    parsed = Page(page or "")
    if not parsed.blocks:
        return ""
    elements, texts, linked = zip(*parsed.blocks)
    lengths = np.array([len(text) for text in texts])
    paths = np.array([parsed.path[e] for e in elements])
    per_path = lambda values: (np.bincount(paths, values) / np.maximum(1, np.bincount(paths)))[paths]
    ratios = np.stack([per_path(np.maximum(0, lengths - linked)),
                       1 + per_path(np.array([sum(map(text.count, PUNCTUATION)) for text in texts]))])
    padded = np.pad(ratios, ((0, 0), (1, 1)), "edge")
    smooth = sum(w * padded[:, i:i + len(texts)] for i, w in enumerate(SMOOTHING))
    fused = per_path(smooth[0] * smooth[1])
    chosen = fused >= SELECTED * np.average(fused, weights=lengths)

    inside = [0] * len(parsed.parent)  # characters on chosen paths in each element
    for element, good in zip(elements, lengths * chosen):
        inside[parsed.parent[element]] += int(good)
    for element in range(len(inside) - 1, 0, -1):
        inside[parsed.parent[element]] += inside[element]
    total = int((lengths * chosen).sum())
    around = max((e for e, n in enumerate(inside) if n >= HOLDS * total and parsed.tag[e] in ("article", "main")), default=None)
    kept = np.ones(len(texts), bool)
    if around is None:
        around = max(e for e, n in enumerate(inside) if n >= total)
        kept = chosen | (2 * per_path(np.array(linked)) <= per_path(lengths)) | np.array([parsed.tag[e] == "h1" for e in elements])
    within = [e == around for e in range(len(inside))]  # an element's number is above its parent's
    for element in range(around + 1, len(within)):
        within[element] = within[parsed.parent[element]]
    return "\n".join(text for element, text, keep in zip(elements, texts, kept) if keep and within[element])


def extract(page: Column) -> Column:
    """The main text of an HTML column."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(x) for x in pages], dtype=object)

    return extracted(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
