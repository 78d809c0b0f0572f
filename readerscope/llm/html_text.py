"""Main text of web pages, by page structure and by differencing with the nearest page of the site.

A page is read into blocks of text. Elements that never hold the article (menus, forms, adverts and the like) are left out. Where a page marks
its article, the rest is furniture of the site and the article stays whole. Where it doesn't, the
page is laid beside the page with the nearest URL on the same host: lines in the longest common subsequence of the two belong to the site and
are deleted. Copies of one article would delete each other, so pages that share most of their text aren't laid side by side.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is no text at all.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object")
# Elements that never hold the article.
FURNITURE = ("nav", "footer", "aside", "form", "button", "dialog", "menu", "head")
# Words in an element's class, id or role that say the same.
FURNITURE_WORDS = ("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal",
                   "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related",
                   "replies", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget")
ARTICLE = ("article", "main")
# Elements that hold the article, whatever their class says of what else is on the page.
HOLDERS = ("html", "body", *ARTICLE)
# Elements without an end tag.
VOID = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr")
# Elements that run on within a line.
INLINE = ("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "br", "img", "wbr")

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Classes of an article within the article that say it is a reader's comment.
COMMENT_CLASSES = ("comment", "comment-body", "reply")


def read_blocks(page: str | None) -> list[tuple[bool, str]]:
    """(is in a marked article, text) of each block outside the furniture, in page order.

    Character references are decoded, white space is one space, empty blocks are left out.
    """
    page = page or ""
    blocks: list[tuple[bool, str]] = []
    line: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []  # name, in furniture, in article
    furniture = article = False
    at = 0

    def end_block() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append((article, text))
        line.clear()

    while True:
        tag = _TAG.search(page, at)
        if not furniture and (text := page[at:tag.start() if tag else None]):
            line.append(html.unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            line.append(" ")
        if tag[1]:
            for k in range(len(open_elements) - 1, -1, -1):
                if open_elements[k][0] == name:
                    del open_elements[k:]
                    break
            _, furniture, article = open_elements[-1] if open_elements else ("", False, False)
        elif name in RAW:
            close = re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name == "p" and open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
                _, furniture, article = open_elements[-1] if open_elements else ("", False, False)
            furniture = furniture or name in FURNITURE or (name == "header" and not article) or _is_furniture(name, tag[3], article)
            article = article or name in ARTICLE
            open_elements.append((name, furniture, article))
    end_block()
    return blocks


def _is_furniture(name: str, text: str, in_article: bool) -> bool:
    if not text:
        return False
    attributes = {found[1].lower(): found[2] or found[3] or found[4] or "" for found in _ATTRIBUTE.finditer(text)}
    if ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or _NOT_SHOWN.search(attributes.get("style", ""))):
        return True
    classes = attributes.get("class", "").lower()
    if name in HOLDERS:
        return in_article and not set(classes.split()).isdisjoint(COMMENT_CLASSES)
    # A heading's id is an anchor made from its text.
    anchor = "" if name in HEADINGS else attributes.get("id", "")
    words = re.split(r"[^a-z0-9]+", f"{classes} {anchor} {attributes.get('role', '')}".lower())
    return not set(words).isdisjoint(FURNITURE_WORDS)


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``.

    One bit per line of ``others``; the work is the product of both lengths over the width of a machine word.
    """
    where: dict[str, int] = {}
    for place, line in enumerate(others):
        where[line] = where.get(line, 0) | 1 << place
    full = (1 << len(others)) - 1
    # A zero bit in a row: one more common line ends here.
    rows = [full]
    for line in lines:
        row, hits = rows[-1], rows[-1] & where.get(line, 0)
        rows.append(((row + hits) | (row - hits)) & full)
    common, width = set(), len(others)
    for place in range(len(lines) - 1, -1, -1):
        def length(row: int, upto: int) -> int:
            return upto - (row & ((1 << upto) - 1)).bit_count()
        if length(rows[place + 1], width) == length(rows[place], width):
            continue
        common.add(place)
        # The line's partner is the last place whose prefix still has the full length.
        target = length(rows[place + 1], width)
        while width and length(rows[place + 1], width - 1) == target:
            width -= 1
        width -= 1
    return common


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    Blocks of the main text are joined by line breaks. Null, empty and text-free pages have an empty
    text; pages without a URL have no neighbour, so nothing is deleted from them. Repeated rows each give a row.
    """
    address = F.regexp_replace(F.lower("url"), "^[a-z]+://|[?#].*$", "")
    host = F.substring_index(address, "/", 1)
    return (pages.select("page_id", "url", "html", host.alias("host"), address.alias("address"))
            .repartitionByRange(F.col("host"), F.col("address"), F.col("page_id"))
            .sortWithinPartitions("host", "address", "page_id")
            .mapInPandas(_main_text, "page_id long, url string, text string"))


def _main_text(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages come by address, so the nearest page is the one before or the one after."""
    before = current = None
    for frame in frames:
        texts = []
        for row in frame.itertuples(index=False):
            after = (row.page_id, row.url, row.host, row.address, read_blocks(row.html))
            if current:
                texts.append(_without_site_lines(current, before, after))
            before, current = current, after
        yield pd.DataFrame(texts, columns=["page_id", "url", "text"])
    if current:
        yield pd.DataFrame([_without_site_lines(current, before, None)], columns=["page_id", "url", "text"])


def _without_site_lines(page: tuple, *neighbours: tuple | None) -> tuple:
    page_id, url, host, address, blocks = page
    lines = [text for _, text in blocks]
    if any(marked for marked, _ in blocks):
        return page_id, url, "\n".join(text for marked, text in blocks if marked)
    near = [n for n in neighbours if n and host and n[2] == host]
    near.sort(key=lambda n: -_common_start(address, n[3]))
    for neighbour in near:
        shared = shared_lines(lines, [text for _, text in neighbour[4]])
        if 2 * sum(len(lines[k]) for k in shared) <= sum(map(len, lines)):
            lines = [text for k, text in enumerate(lines) if k not in shared]
            break
    return page_id, url, "\n".join(lines)


def _common_start(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
