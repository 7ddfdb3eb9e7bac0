"""Visible text of web pages, laid out as a browser would.

The parser keeps a stack of open elements and closes those that HTML lets authors leave open
(paragraphs, list items, table cells and rows, the head). Scripts, styles, the head and elements
hidden by attribute or inline style are left out, as are the parts of formulas and drawings that only
describe or define something; all other text is kept, also visible parts of invisible elements. Blocks
start new lines, paragraphs and headings stand apart, list items get bullets or their numbers and an
indent, and table columns are aligned, cells that span rows or columns included. Marked sections that
HTML doesn't know are comments, as in a browser. Null and empty pages give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import zip_longest
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript datalist object iframe canvas audio video".split())
# Parts that are not shown where they stand, by the element that gives them this meaning.
UNSEEN = {
    "svg": set("title desc defs metadata symbol clippath mask marker pattern".split()),
    "math": set("annotation annotation-xml mphantom".split()),
}
HEAD = set("title base link meta style script template noscript html head".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = APART | set(
    "html body address article aside dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main menu nav option section summary tr caption thead tbody tfoot td th br".split()
)
# Open elements that a start tag ends, and the elements that shield them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
}
SHIELDS = {"td", "th", "table", "li", "button", "caption"}
WIDEST = 40


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


class Box:
    """Lines of one flow of text; ``rows`` are a table's cells."""

    def __init__(self):
        self.lines: list[str] = []
        self.run: list[str] = []
        self.rows: list[list[Cell]] = []
        self.items = 0

    def end_line(self, keep_blanks: bool = False) -> None:
        text = "".join(self.run)
        self.run = []
        if keep_blanks:
            self.lines += text.strip("\n").split("\n") if text.strip() else []
        elif text := " ".join(text.split()):
            self.lines.append(text)

    def stand_apart(self) -> None:
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def contents(self) -> list[str]:
        self.end_line()
        lines = self.lines + aligned(self.rows)
        while lines and not lines[-1]:
            lines.pop()
        return lines


def declared(style: str) -> dict[str, str]:
    """Values of an inline style; important declarations win over others, then later ones."""
    values = {}
    for declaration in sorted(style.lower().split(";"), key=lambda d: "!" in d):
        name, _, value = declaration.partition(":")
        if value := value.partition("!")[0].strip():
            values[name.strip()] = value
    return values


def number(value: str | None, usual: int) -> int:
    """The whole number that an attribute starts with."""
    found = re.match(r"\s*([-+]?\d{1,9})", value or "")
    return int(found[1]) if found else usual


def placed(rows: list[list[Cell]]) -> list[dict[int, Cell]]:
    """Each row's cells by column; cells that reach down from rows above keep theirs."""
    grid, reaching = [], []
    for row in rows:
        column, cells = 0, {}
        here = [(first, last) for first, last, _ in reaching]
        for cell in row:
            while taken := next((last for first, last in here if first <= column < last), 0):
                column = taken
            cells[column] = cell
            reaching.append((column, column + cell.columns, cell.rows))
            column += cell.columns
        reaching = [(first, last, left - 1) for first, last, left in reaching if left > 1]
        grid.append(cells)
    return grid


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows with cells padded to their column's width, of at most WIDEST characters."""
    grid = placed(rows)
    widths = dict.fromkeys(sorted({column for row in grid for column in row}), 0)
    for row in grid:
        for column, cell in row.items():
            if cell.columns == 1:
                widths[column] = max(widths[column], min(WIDEST, max(map(len, cell.lines), default=0)))
    lines = []
    for row in grid:
        texts, used, covered = [], [], 0
        for column, width in widths.items():
            if column < covered:  # by a cell that spans columns, which gets their width too
                used[-1] += 2 + width
            elif column <= max(row, default=-1):
                texts.append(row[column].lines if column in row else [])
                used.append(width)
                covered = column + (row[column].columns if column in row else 1)
        for parts in zip_longest(*texts, fillvalue=""):
            lines.append("  ".join(part.ljust(width) for part, width in zip(parts, used)).rstrip())
    return [line for line in lines if line]


class PageText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, Box, dict]] = []
        self.counts: Counter = Counter()
        self.hidden = 0
        self.visible = True
        self.box = Box()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.counts["head"] and tag not in HEAD:
            self._close("head")
        if tag in CLOSES:
            self._close_first(*CLOSES[tag])
        if tag in BLOCK and tag != "br":
            self._close_first({"p"}, SHIELDS)
        named = dict(attrs)
        style = declared(named.get("style") or "")
        unseen = any(self.counts[outer] and tag in parts for outer, parts in UNSEEN.items())
        hidden = tag in HIDDEN or unseen or "hidden" in named or style.get("display") == "none"
        if not self.hidden and not hidden and tag in BLOCK:
            ended = "".join(self.box.run).strip()
            self.box.end_line(bool(self.counts["pre"]))
            if tag in APART or (tag == "br" and not ended):
                self.box.stand_apart()
        if tag in VOID:
            return
        if not self.hidden and self._placed_apart(tag):
            self.box.run.append(" ")
        self.open.append((tag, hidden, self.visible, self.box, named))
        self.counts[tag] += 1
        self.hidden += hidden
        self.visible = {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility"), self.visible)
        if tag == "li" and "value" in named:
            self.box.items = number(named["value"], self.box.items + 1) - 1
        if not self.hidden and tag in ("li", "td", "th", "table", "ul", "ol"):
            if tag in ("td", "th") and not self.box.rows:
                self.box.rows.append([])
            self.box = Box()
            self.box.items = number(named.get("start"), 1) - 1
        elif not self.hidden and tag == "tr":
            self.box.rows.append([])

    def _placed_apart(self, tag: str) -> bool:
        """Whether a label, a matrix cell or a part of a fraction starts, which is drawn apart from the text before."""
        return tag == "mtd" or (tag == "text" and self.counts["svg"] > 0) or bool(self.open and self.open[-1][0] == "mfrac")

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if not self.hidden and self.visible:
            self.box.run.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section such as ``<![if x]>`` is a comment up to its first ``>``; within drawings and formulas CDATA is text."""
        if self.rawdata.startswith("<![CDATA[", i) and (self.counts["svg"] or self.counts["math"]):
            end = self.rawdata.find("]]>", i)
            self.handle_data(self.rawdata[i + 9 : end if end >= 0 else None])
            return end + 3 if end >= 0 else len(self.rawdata)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _close_first(self, tags: set, shields: set) -> None:
        if any(self.counts[t] for t in tags):
            for tag, *_ in reversed(self.open):
                if tag in tags:
                    self._close(tag)
                if tag in tags or tag in shields:
                    return

    def _close(self, tag: str) -> None:
        while self._close_last() != tag:
            pass

    def _close_last(self) -> str:
        tag, hidden, visible, outer, named = self.open.pop()
        if not self.hidden:
            self._finish(tag, outer, named)
        self.counts[tag] -= 1
        self.hidden -= hidden
        self.visible = visible
        return tag

    def _finish(self, tag: str, outer: Box, named: dict) -> None:
        if tag not in BLOCK:
            return
        self.box.end_line(tag == "pre" or bool(self.counts["pre"]))
        if outer is not self.box:
            lines = self.box.contents()
            if tag in ("td", "th"):
                # HTML's own limits; a rowspan of 0 reaches to the end of the table
                columns = min(max(number(named.get("colspan"), 1), 1), 1000)
                outer.rows[-1].append(Cell(lines, columns, number(named.get("rowspan"), 1) or 65_534))
            elif tag == "li":
                outer.items += 1
                numbered = next((t for t, *_ in reversed(self.open) if t in ("ul", "ol", "menu")), "ul") == "ol"
                mark = f"{outer.items}. " if numbered else "- "
                outer.lines += [(mark if not k else " " * len(mark)) + line if line else "" for k, line in enumerate(lines)]
            else:
                outer.lines += lines
            self.box = outer
        if tag in APART:
            self.box.stand_apart()


def page_text(html: str | None) -> str:
    page = PageText()
    page.feed(html or "")
    page.close()
    while page.open:
        page._close_last()
    return "\n".join(page.box.contents())


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but ``html``, and its visible ``text``."""

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([page_text(h) for h in html], dtype="object")

    others = [c for c in pages.columns if c not in ("html", "text")]
    return pages.select(*others, text("html").alias("text"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
