"""The visible text of web pages, laid out as a reader sees it.

A page becomes a tree: end tags that HTML lets one leave out are implied, void
elements have no content, and scripts and styles are raw text. Elements that a
browser does not show are left out; one that is merely invisible may still hold
visible ones. Then the tree is rendered: white space collapses except in
``pre``, blocks stand on lines of their own, paragraphs and headings have an
empty line between them, list items are marked and indented, and table cells
are padded so that columns line up; cells of several lines stand below each other.

Null and empty pages give an empty text. Broken markup never fails: unknown end
tags are ignored, open elements end with the page, and a tag that never ends is
text. Time grows with the length of a page, however broken it is.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import read

_OPENING = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag. Values in quotes may hold ">".
_REST = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])))*+)>")
_PLAIN_REST = re.compile(r"([^>]*+)>")
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s]+)))?")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title".split())
_UNSEEN = set("head script style template noscript iframe object canvas select datalist title desc defs metadata symbol".split())
_IN_HEAD = set("base basefont bgsound link meta noscript script style template title".split())
_BLOCKS = set("address article aside body dd details div dl dt fieldset figcaption figure footer form header hr html li main nav section summary tr".split())
_SPACED = set("blockquote h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements that a start tag ends, and where the search for them stops.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "thead": ({"caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
}
#: End tags do not reach out of these, unless they end a part of a table.
_CLOSED = set("table td th caption button object template".split())
_TABLE_PARTS = set("table thead tbody tfoot tr td th caption".split())
#: Elements that "/>" ends; HTML ignores the slash elsewhere.
_DRAWN = set("svg path g rect circle ellipse line polyline polygon use image text tspan stop symbol defs title desc metadata".split())
_DEEPEST = 200  # elements further down join the one at this depth


class Element:
    """A tag, whether it is hidden with all it holds or only invisible itself, and
    its texts and elements in order. Visibility is inherited until it is set anew."""

    def __init__(self, tag: str, attributes: str = "", invisible: bool = False) -> None:
        self.tag = tag
        self.parts: list[str | Element] = []
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
        style = "".join(found.get("style", "").lower().split())
        self.hidden = tag in _UNSEEN or "hidden" in found or "display:none" in style
        visibility = re.findall(r"(?:^|;)visibility:(\w+)", style)
        self.invisible = visibility[-1] in ("hidden", "collapse") if visibility else invisible

    def add(self, text: str) -> None:
        if text and not self.invisible:
            self.parts.append(html.unescape(text))


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of each tag. Comments
    and declarations have no name. Once the quotes of a tag never close, quotes count
    no more, so no part of a page is searched again and again."""
    at, last, rest = 0, page.rfind(">"), _REST
    while opening := _OPENING.search(page, at):
        if opening[0] == "<!--":
            end = page.find("-->", opening.start() + 2)
            at = end + 3 if end >= 0 else len(page)
            yield opening.start(), at, False, "", ""
            continue
        if opening.end() > last:
            return
        found = (_REST if rest is _REST and opening[2] else _PLAIN_REST).match(page, opening.end())
        if not found:
            rest = _PLAIN_REST
            found = rest.match(page, opening.end())
        at, name = found.end(), (opening[2] or "").lower()
        yield opening.start(), at, bool(opening[1]), name, found[1]
        if name in _RAW and not opening[1]:
            # The content is no markup up to the end tag.
            end = re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)


def _close(stack: list[Element], tag: str) -> None:
    """End the innermost open ``tag``, if there is one to end."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag == tag:
            del stack[k:]
            return
        if stack[k].tag in _CLOSED and (tag not in _TABLE_PARTS or stack[k].tag == "table"):
            return


def parse(page: str) -> Element:
    """The tree of a page."""
    root = Element("html")
    stack, at = [root], 0
    for start, end, closes, tag, attributes in _tags(page):
        text, at = page[at:start], end
        if stack[-1].tag == "head" and (text.strip() or tag and not closes and tag not in _IN_HEAD):
            stack.pop()
        stack[-1].add(text)
        if closes:
            _close(stack, tag)
        if closes or not tag:
            continue
        ended, limit = _ENDS.get(tag, ({"p"}, {"div", "td", "li", "table"}) if tag in _BLOCKS | _SPACED else (set(), set()))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in limit:
                break
            if stack[k].tag in ended:
                del stack[k:]
                if tag not in ("tr", "thead", "tbody", "tfoot", "optgroup"):
                    break
        element = Element(tag, attributes, stack[-1].invisible)
        stack[-1].parts.append(element)
        if tag not in _VOID and not (attributes.endswith("/") and tag in _DRAWN) and len(stack) < _DEEPEST:
            stack.append(element)
    if stack[-1].tag == "head" and page[at:].strip():
        stack.pop()
    stack[-1].add(page[at:])
    return root


def _holds(element: Element, tags: set[str]) -> bool:
    """Whether a visible element with one of ``tags`` is inside, nested tables aside."""
    return any(
        isinstance(p, Element) and not p.hidden and (p.tag in tags or p.tag != "table" and _holds(p, tags)) for p in element.parts
    )


def _cell(element: Element) -> str:
    """The text of a cell: one line, unless it holds blocks."""
    text = _tidy(render(element)).strip()
    return text if "\n" in text and _holds(element, _BLOCKS | _SPACED) else " ".join(text.split())


def _cells(row: Element) -> list[str]:
    """The text of each cell of a row, also of cells inside other elements.
    What stands between cells is a cell of its own."""
    cells: list[str] = []
    loose = Element("td")

    def close() -> None:
        if text := _cell(loose):
            cells.append(text)
        loose.parts = []

    for part in row.parts:
        if isinstance(part, str) or part.hidden:
            loose.parts.append(part)
        elif part.tag in ("td", "th"):
            close()
            cells.append(_cell(part))
        elif part.tag != "table" and _holds(part, {"td", "th"}):
            close()
            cells += _cells(part)
        else:
            loose.parts.append(part)
    close()
    return cells


def _rows(table: Element) -> list[list[str]]:
    rows: list[list[str]] = []
    for part in table.parts:
        if isinstance(part, str):
            rows.append([" ".join(part.split())])
        elif part.hidden:
            continue
        elif part.tag != "tr" and part.tag != "table" and _holds(part, {"tr"}):
            rows += _rows(part)
        elif part.tag == "tr" or part.tag != "table" and _holds(part, {"td", "th"}):
            rows.append(_cells(part))
        else:
            whole = Element("td")
            whole.parts = [part]
            rows.append([_cell(whole)])
    return [row for row in rows if any(row)]


def _aligned(rows: list[list[str]]) -> str:
    """Cells of one line side by side in columns. A row with a cell of several
    lines is laid out cell by cell, one below the other."""
    level = [row for row in rows if not any("\n" in cell for cell in row)]
    widths = [max(len(row[k]) for row in level if k < len(row)) for k in range(max(map(len, level), default=0))]
    lines = []
    for row in rows:
        if any("\n" in cell for cell in row):
            lines.append("\n" + "\n\n".join(cell for cell in row if cell) + "\n")
        else:
            lines.append("  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip())
    return "\n".join(lines)


def render(element: Element, kept: bool = False) -> str:
    """The text of an element. ``kept``: white space stays as it is."""
    out: list[str] = []
    number = 0
    for part in element.parts:
        if isinstance(part, str):
            out.append(part if kept else re.sub(r"[ \t\r\n\f]+", " ", part))
        elif part.hidden:
            continue
        elif part.tag == "br":
            out.append("\n")
        elif part.tag == "table":
            out.append(f"\n\n{_aligned(_rows(part))}\n\n")
        elif part.tag == "li":
            number += 1
            mark = "" if part.invisible else f"{number}. " if element.tag == "ol" else "- "
            out.append("\n" + mark + _tidy(render(part, kept)).replace("\n", "\n" + " " * len(mark)))
        else:
            text = render(part, kept or part.tag == "pre")
            around = "\n\n" if part.tag in _SPACED else "\n" if part.tag in _BLOCKS else ""
            out.append(around + text + around)
    return "".join(out)


def _tidy(text: str) -> str:
    text = re.sub(r"(?:(?<! ) +)?\n(?: (?! ))?", "\n", text)
    return re.sub(r"\n{3,}", "\n\n", text).strip("\n ")


def page_text(page: str | None) -> str:
    """The visible text of a page."""
    return _tidy(render(parse(page or "")))


def visible_text(page: str | Column) -> Column:
    """The visible text of a column of pages."""
    return F.pandas_udf(lambda pages: pd.Series([page_text(p) for p in pages], dtype=object), "string")(page)


def extracted_pages(spark: SparkSession, base: str) -> DataFrame:
    """The text of each of ``pages``."""
    return read(spark, base, "pages").select("page_id", "url", visible_text("html").alias("text"))
