"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of tags from the root to it. Per path, the text
length and the punctuation of its nodes are averaged, smoothed over neighbouring paths in page order, fused into one
score and compared with a threshold. The paths above it mark the content; the element that holds nearly all of them
is the article, and every block in it belongs to the text, short headings included. Where no tag says that this element
is the article, content beside it belongs to the text too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, elements whose content is not markup, declarations, and tags. A quote opens a value only after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?]")
# Elements without an end tag.
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run inside a line; all others begin and end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "wbr",
}
# Elements that never hold article text, and class, id or role words of elements that seldom do.
_NEVER = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
_NEVER_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "replies", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words for what readers wrote, which can be longer than the article.
_REPLIES = {"comment", "comments", "disqus", "replies"}
# A name that begins so tells what an element has or lacks, not what it is: has-sidebar, no-comments.
_ABOUT = {"has", "have", "hide", "no", "not", "show", "with", "without"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can be the container of an article.
_CONTAINERS = {"article", "main", "section", "div", "td", "body", "html", "center"}
# A start tag closes open elements of these kinds.
_CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


def text_blocks(page: str) -> list[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """Blocks of a page in order: tag path, numbers of the open containers, and text with single blanks.

    Blocks inside elements that never hold article text are left out. A page header is such an element, a
    header inside an article is not. Forms and elements named like surroundings are left out too, unless the
    article is in them (see :func:`_surroundings`).
    """
    blocks, parts = [], []
    doubtful: dict[int, bool] = {}  # numbers of forms and elements named like surroundings; whether named like replies
    articles: set[int] = set()
    titled: set[int] = set()  # numbers of the elements around a main heading or main element
    stack: list[tuple[str, int, bool]] = []  # name, number, whether its text is left out
    at = number = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not (stack and stack[-1][2]):
            containers = tuple(n for name, n, _ in stack if name in _CONTAINERS)
            path = tuple(name for name, _, _ in stack if name not in _INLINE)
            blocks.append((path, containers, text, [n for _, n, _ in stack]))

    for m in _MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name == "br":
            parts.append(" ")
        elif m[2]:
            if name not in _INLINE:
                flush()
            where = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if where is not None:
                del stack[where:]
        else:
            if name not in _INLINE:
                flush()
                closes = _CLOSES.get(name, set())
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in closes or stack[i][0] == "p":
                        del stack[i:]
                    elif stack[i][0] not in _INLINE:
                        break
            if name in _EMPTY:
                continue
            number += 1
            names = [re.split(r"[^a-z]+", x) for v in _NAMES.findall(m[4] or "") for x in v.strip("\"'").lower().split()]
            words = {w for x in names if x[0] not in _ABOUT for w in x} & _NEVER_WORDS
            inside = {n for n, _, _ in stack}
            never = name in _NEVER or name == "header" and not inside & {"article", "main"}
            if name == "form" or words and name not in ("html", "body", "article", "main"):
                doubtful[number] = bool(words & _REPLIES)
            elif name == "article":
                articles.add(number)
                if words & _REPLIES:
                    doubtful[number] = True
            if name in ("h1", "main"):
                titled.update(n for _, n, _ in stack)
            stack.append((name, number, never or bool(stack and stack[-1][2])))
    parts.append(page[at:])
    flush()
    # An article named like replies is one only beside, or in, an article with the main heading.
    doubtful = {n: replies for n, replies in doubtful.items() if n not in articles or titled & articles - {n}}
    left_out = _surroundings([(len(text), [n for n in within if n in doubtful]) for _, _, text, within in blocks], doubtful, titled)
    return [(path, containers, text) for path, containers, text, within in blocks if left_out.isdisjoint(within)]


def _surroundings(blocks: list[tuple[int, list[int]]], doubtful: dict[int, bool], titled: set[int]) -> set[int]:
    """Which of the ``doubtful`` elements do not hold the article; blocks are (length, doubtful elements around it).

    An element holds the article if it has all text, or more than half of it with the main heading, or nearly all of it
    and is not named like replies.
    """
    held: dict[int, int] = defaultdict(int)
    for length, within in blocks:
        for n in within:
            held[n] += length
    total = sum(length for length, _ in blocks)
    return {
        n
        for n, replies in doubtful.items()
        if not (held[n] == total or 2 * held[n] > total and n in titled or held[n] >= 0.8 * total and not replies)
    }


def content_paths(blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]], share: float = 0.25) -> set[tuple[str, ...]]:
    """Tag paths whose fused, smoothed text and punctuation ratios reach ``share`` of the best path's."""
    totals: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text in blocks:
        t = totals[path]
        t[0] += len(text)
        t[1] += len(_PUNCTUATION.findall(text))
        t[2] += 1
    paths = list(totals)
    ratios = [(totals[p][0] / totals[p][2], totals[p][1] / totals[p][2]) for p in paths]

    def smooth(k: int) -> list[float]:
        return [
            (ratios[max(i - 1, 0)][k] + 2 * ratios[i][k] + ratios[min(i + 1, len(ratios) - 1)][k]) / 4 for i in range(len(ratios))
        ]

    scores = [length * (1 + marks) for length, marks in zip(smooth(0), smooth(1), strict=True)]
    return {p for p, s in zip(paths, scores, strict=True) if s >= share * max(scores)}


def main_text(page: str | None, held: float = 0.9) -> str:
    """The article of a page, its blocks joined by an empty line; empty for a null or empty page.

    The article is the innermost container with at least ``held`` of the content paths' text, widened to the
    ``article`` or ``main`` element around it. Without such an element, blocks on content paths outside the container,
    up to the first and last sentence, and the headings right before kept blocks belong to the article as well.
    """
    blocks = text_blocks(page) if page else []
    if not blocks:
        return ""
    chosen = content_paths(blocks)
    weight: dict[int, int] = defaultdict(int)
    for path, containers, text in blocks:
        if path in chosen:
            for c in containers:
                weight[c] += len(text)
    total = sum(len(text) for path, _, text in blocks if path in chosen)
    holders = [c for c, n in weight.items() if n >= held * total]
    if not holders:
        return "\n\n".join(text for _, _, text in blocks)
    inner = max(holders)
    wide = None
    for path, containers, _ in blocks:
        if inner in containers:
            names = [name for name in path if name in _CONTAINERS]
            wide = next((c for c, name in zip(containers, names, strict=True) if name in ("article", "main")), None)
            break
    if wide is not None:
        return "\n\n".join(text for _, containers, text in blocks if min(wide, inner) in containers)
    # Smoothing also chooses the paths of menus next to the text; beyond the first and last sentence they are no content.
    sentences = [
        i for i, (path, within, text) in enumerate(blocks) if inner in within or path in chosen and _PUNCTUATION.search(text)
    ]
    kept: list[str] = []
    follows = False
    for i in range(sentences[-1], -1, -1):
        path, within, text = blocks[i]
        content = inner in within or path in chosen and i >= sentences[0]
        follows = content or follows and not _HEADINGS.isdisjoint(path)
        if follows:
            kept.append(text)
    return "\n\n".join(reversed(kept))


def extract_main_text(page: Column) -> Column:
    """Main text of an html column (see :func:`main_text`); null and empty pages give an empty string."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text).astype(object)

    return extract(page)
