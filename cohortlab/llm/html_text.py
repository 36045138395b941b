"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder adds the end tags that HTML lets authors leave out and tracks which
elements are visible.  All visible text is kept, menus and footers too: blocks stand on
lines of their own, paragraphs are set off by empty lines, list items carry markers
and indents, and table cells are padded to columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
_IN_HEAD = frozenset("base link meta title script style template noscript".split())
# Blocks with an empty line around them, and blocks on lines of their own.
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure ul ol dl table".split())
_BLOCKS = _SPACED | frozenset("""html body address article aside center details dialog dd div dt fieldset figcaption
    footer form header hgroup hr legend li main menu nav option search section summary tr caption""".split())
_CELLS = frozenset(["td", "th"])
_ROWS = _CELLS | {"tr", "caption"}
_SECTIONS = _ROWS | {"thead", "tbody", "tfoot", "colgroup"}
# What a start tag ends, and the elements beyond which it does not look.
_ENDS = {"li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
         "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
         "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
         "td": (_CELLS, frozenset(["table"])), "th": (_CELLS, frozenset(["table"])),
         "tr": (_ROWS, frozenset(["table"])), "thead": (_SECTIONS, frozenset(["table"])),
         "tbody": (_SECTIONS, frozenset(["table"])), "tfoot": (_SECTIONS, frozenset(["table"]))}
_PARAGRAPH = (frozenset(["p"]), frozenset(["td", "th", "li", "table", "button", "caption"]))
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
_WHITE = re.compile(r"[ \t\n\r\f]+")
# The limits that HTML itself sets to spans.
_MAX_COLUMNS, _MAX_ROWS = 1_000, 65_534
# The widest cell that others are aligned with, and the most columns that are aligned at all.
_MAX_WIDTH, _MAX_ALIGNED = 80, 100


class _Flow:
    """Text of one box, with pending line breaks and spaces."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def split(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)
        self.space = False

    def put(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def inline(self, text: str) -> None:
        words = _WHITE.sub(" ", text)
        if words[:1] == " " and not self.breaks:
            self.space = True
        if inner := words.strip(" "):
            self.put(inner)
            self.space = words[-1] == " "

    def result(self) -> str:
        return "".join(self.parts)


class _Table:
    """Cells by row and column; columns without any text take no room."""

    def __init__(self):
        self.rows: list[dict[int, str]] = []
        self.open_row = False
        self.column = 0
        # Columns (first, end) that cells of earlier rows still fill, and the last row they do.
        self.spans: list[tuple[int, int, int]] = []
        self.taken: list[tuple[int, int, int]] = []

    def start_row(self) -> None:
        self.rows.append({})
        self.open_row, self.column = True, 0
        self.spans = sorted(s for s in self.spans if s[2] >= len(self.rows))
        self.taken = self.spans[::-1]

    def add(self, text: str, columns: int, rows: int) -> None:
        if not self.open_row:
            self.start_row()
        while self.taken and self.taken[-1][0] <= self.column:
            self.column = max(self.column, self.taken.pop()[1])
        if text:
            self.rows[-1][self.column] = text
        if rows > 1:
            self.spans.append((self.column, self.column + columns, len(self.rows) + rows - 1))
        self.column += columns

    def result(self) -> str:
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, cell in row.items():
                # Very wide cells stand out instead of widening every row.
                fitting = [len(line) for line in cell.split("\n") if len(line) <= _MAX_WIDTH]
                widths[column] = max(fitting + [widths.get(column, 0)])
        columns = sorted(widths)
        aligned = len(columns) <= _MAX_ALIGNED
        lines = []
        for row in self.rows:
            used = columns[:bisect_right(columns, max(row))] if row and aligned else sorted(row)
            for parts in zip_longest(*(row.get(c, "").split("\n") for c in used), fillvalue=""):
                lines.append("  ".join(p.ljust(widths[c] * aligned) for p, c in zip(parts, used)).rstrip())
        return "\n".join(line for line in lines if line)


class _Element:
    __slots__ = ("tag", "gone", "hidden", "folded", "pre", "flow", "table", "count", "span")

    def __init__(self, tag: str, parent: _Element | None):
        self.tag = tag
        self.gone = parent is not None and parent.gone
        self.hidden = parent is not None and parent.hidden
        self.folded = False
        self.pre = parent is not None and parent.pre
        self.flow = parent.flow if parent else _Flow()
        self.table = parent.table if parent else None
        self.count: int | None = None
        self.span = (1, 1)


def _number(text: str | None, default: int) -> int:
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 10 else default


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None)]
        self.depth: Counter[str] = Counter()

    def _end_implied(self, ends: frozenset, limits: frozenset) -> None:
        if not any(map(self.depth.__getitem__, ends)):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in limits:
                return
            if self.open[at].tag in ends:
                self._close(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)
        if tag in _ENDS:
            self._end_implied(*_ENDS[tag])
        elif tag in _BLOCKS:
            self._end_implied(*_PARAGRAPH)
        parent = self.open[-1]
        if tag in _BLOCKS and not parent.gone:
            parent.flow.split(2 if tag in _SPACED else 1)
        if tag in _VOID:
            if tag == "br" and not parent.gone:
                parent.flow.split(min(2, parent.flow.breaks + 1))
            return
        element = _Element(tag, parent)
        named = dict(attrs)
        style = named.get("style") or ""
        element.gone |= tag in _UNSEEN or "hidden" in named or bool(_DISPLAY_NONE.search(style))
        # Only a closed details element's summary shows, and nothing of a closed dialog.
        element.gone |= parent.folded and tag != "summary" or tag == "dialog" and "open" not in named
        element.folded = tag == "details" and "open" not in named
        if seen := _VISIBILITY.search(style):
            element.hidden = seen[1].lower() != "visible"
        element.pre |= tag in ("pre", "textarea")
        if tag in ("ol", "ul", "menu"):
            element.count = _number(named.get("start"), 1) if tag == "ol" else None
        elif tag == "table":
            element.table = _Table()
        elif tag == "tr" and element.table:
            element.table.start_row()
        elif tag == "li" or tag in _CELLS and element.table:
            element.flow = _Flow()
            element.span = (min(_MAX_COLUMNS, max(1, _number(named.get("colspan"), 1))),
                            min(_MAX_ROWS, max(1, _number(named.get("rowspan"), 1))))
        self.open.append(element)
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.depth[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return
            if self.open[at].tag in _CELLS and tag not in _SECTIONS and tag != "table":
                return

    def handle_data(self, text: str) -> None:
        top = self.open[-1]
        if top.gone or top.hidden or top.folded:
            return
        if top.pre:
            if text.strip():
                top.flow.put(text.strip("\n"))
        else:
            top.flow.inline(text)

    def _close(self, at: int) -> None:
        """End the element at a depth and all inside it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.depth[element.tag] -= 1
            parent = self.open[-1]
            if element.gone:
                continue
            if element.tag == "li":
                self._item(element, parent)
            elif element.tag in _CELLS and element.flow is not parent.flow:
                element.table.add(element.flow.result(), *element.span)
            elif element.tag == "tr" and element.table:
                element.table.open_row = False
            elif element.tag == "table" and (text := element.table.result()):
                parent.flow.split(2)
                parent.flow.put(text)
            if element.tag in _BLOCKS:
                parent.flow.split(2 if element.tag in _SPACED else 1)

    def _item(self, item: _Element, parent: _Element) -> None:
        marker = "- "
        if parent.count is not None:
            marker = f"{parent.count}. "
            parent.count += 1
        if text := item.flow.result():
            parent.flow.split(1)
            parent.flow.put(marker + re.sub(r"\n(?!\n)", "\n" + " " * len(marker), text))

    def text(self) -> str:
        self.close()
        self._close(1)
        return self.open[0].flow.result()


def visible_text(html: str | None) -> str:
    """Visible text of one page; null and empty pages give an empty text."""
    page = _Page()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the html of every row by its visible text, in a column named text.

    Each row is rendered for itself, so repeated rows give repeated texts, and no rows
    none.  Broken markup is read as far as it goes.  Other columns stay; one that is
    already named text is replaced.
    """
    @F.pandas_udf("string")
    def visible_texts(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn("text", visible_texts("html")).drop("html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "html"))
