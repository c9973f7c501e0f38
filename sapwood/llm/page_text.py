"""The visible text of web pages, laid out as a reader sees it.

A tree builder supplies the end tags that HTML lets authors leave out and knows which elements
never show.  Text is laid out as it is read, so deep nesting costs no recursion: paragraphs and
headings stand apart by an empty line, list items carry their mark and indent, and the cells of a
table, each with its own blocks and lists, line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sapwood.llm.page_layout import Flow, Grid
from sapwood.llm.staging import table

_UNSEEN = frozenset("head script style template noscript title iframe object datalist".split())
# Parts of drawings and formulas that are not drawn where they stand.
_UNDRAWN = frozenset("annotation annotation-xml desc metadata defs symbol clippath mask marker pattern mphantom".split())
# What may stand in a head; any other tag, or text, ends a head that was left open.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
_BLOCKS = _SPACED | frozenset(
    "html body div section article aside nav header footer main address form fieldset li dt dd caption "
    "figcaption details summary thead tbody tfoot tr td th hr option text".split())
# An opening tag ends these open elements, as far as the nearest of the limits.
_CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "td", "th"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "td", "th"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "td", "th"])),
    "td": (frozenset(["td", "th"]), frozenset(["table"])),
    "th": (frozenset(["td", "th"]), frozenset(["table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "thead": (frozenset(["thead", "tbody", "tfoot", "caption"]), frozenset(["table"])),
    "tbody": (frozenset(["thead", "tbody", "tfoot", "caption"]), frozenset(["table"])),
    "tfoot": (frozenset(["thead", "tbody", "tfoot", "caption"]), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "body": (frozenset(["head"]), frozenset()),
}
# An end tag reaches no further out than a table, and a block ends no paragraph outside these.
_HOLD_END_TAGS = frozenset(["table"])
_HOLD_PARAGRAPHS = frozenset(["td", "th", "table", "li", "div", "button", "foreignobject"])
_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*([a-z-]+)", re.I)
_TABLE_LEVELS = 8  # tables nested deeper are read as plain blocks


class _Element(NamedTuple):
    """An open element; ``gone`` and ``veiled`` text doesn't show, ``kept`` text keeps its white space."""

    tag: str
    gone: bool = False
    veiled: bool = False
    kept: bool = False
    role: str = ""  # "grid", "cell" or "item" if closing it ends one
    spans: tuple[int, int] = (1, 1)


def _number(given: str | None, default: int, most: int = 10**9) -> int:
    return min(int(given), most) if given and re.fullmatch(r"-?[0-9]{1,9}", given.strip()) else default


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("html")]
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag's open elements
        self.flows = [Flow()]
        self.grids: list[Grid] = []
        self.numbers: list[int] = []  # the next item's, for each open list

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _last(self, tags: frozenset[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close_open(self, tags: frozenset[str], limits: frozenset[str]) -> None:
        at = self._last(tags)
        if at > self._last(limits - tags):
            self.close_to(at)

    def close_to(self, at: int) -> None:
        while len(self.open) > at:
            done = self.open.pop()
            self.places[done.tag].pop()
            if not done.gone:
                self._finish(done)

    def _finish(self, done: _Element) -> None:
        if done.role == "cell":
            text = self.flows.pop().text()
            self.grids[-1].add(text, *done.spans)
        elif done.role == "grid":
            text = self.grids.pop().text()
            if text:
                self.flows[-1].add_block(text)
            self.flows[-1].end_line(2)
        elif done.role == "item":
            self.flows[-1].close_item()
        elif done.tag in _BLOCKS:
            if done.tag in ("ul", "ol"):
                self.numbers.pop()
            elif done.tag in ("thead", "tbody", "tfoot") and self._in_grid():
                self.grids[-1].end_group()
            self.flows[-1].end_line(self._gap(done.tag))

    def _gap(self, tag: str) -> int:
        nested = tag in ("ul", "ol") and self._last(frozenset(["li"])) > self._last(frozenset(["td", "th"]))
        return 2 if tag in _SPACED and not nested else 1

    def _in_grid(self) -> bool:
        """Whether the innermost open table is laid out in columns."""
        return bool(self.places["table"]) and self.open[self.places["table"][-1]].role == "grid"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.close_to(len(self.open) - 1)
        if tag in _CLOSES:
            self._close_open(*_CLOSES[tag])
        if tag in _BLOCKS and tag not in ("option", "text"):
            self._close_open(frozenset(["p"]), _HOLD_PARAGRAPHS)
        outer = self.open[-1]
        if tag in _EMPTY:
            if not outer.gone and tag == "br":
                self.flows[-1].line_break()
            elif not outer.gone and tag == "hr":
                self.flows[-1].end_line()
            return
        given = dict(attrs)
        style = given.get("style") or ""
        display, visibility = _DISPLAY.findall(style), _VISIBILITY.findall(style)
        gone = (outer.gone or tag in _UNSEEN
                or (display[-1].lower() == "none" if display else "hidden" in given)
                or tag in _UNDRAWN and bool(self.places["svg"] or self.places["math"]))
        veiled = visibility[-1].lower() in ("hidden", "collapse") if visibility else outer.veiled
        role = "" if gone else self._begin(tag, given)
        spans = (max(_number(given.get("colspan"), 1, 1000), 1), max(_number(given.get("rowspan"), 1, 65534), 0))
        self.places[tag].append(len(self.open))
        self.open.append(_Element(tag, gone, veiled, outer.kept or tag in ("pre", "textarea"), role, spans))

    def _begin(self, tag: str, given: dict[str, str | None]) -> str:
        """Prepare the layout for a visible element; returns its role."""
        if tag not in _BLOCKS:
            return ""
        if tag in ("td", "th") and self._in_grid():
            self.flows.append(Flow())
            return "cell"
        if tag == "tr" and self._in_grid():
            self.grids[-1].open_row()
            return ""
        self.flows[-1].end_line(self._gap(tag))
        if tag == "table" and len(self.grids) < _TABLE_LEVELS:
            self.grids.append(Grid())
            return "grid"
        if tag in ("ul", "ol"):
            self.numbers.append(_number(given.get("start"), 1))
        if tag != "li":
            return ""
        mark = "- "
        if self._last(frozenset(["ol"])) > self._last(frozenset(["ul"])) and self.numbers:
            number = _number(given.get("value"), self.numbers[-1])
            self.numbers[-1] = number + 1
            mark = f"{number}. "
        self.flows[-1].open_item(mark)
        return "item"

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close_open(frozenset([tag]), _HOLD_END_TAGS)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\r\n\f"):
            self.close_to(len(self.open) - 1)
        if not self.open[-1].gone and not self.open[-1].veiled:
            self.flows[-1].add(data, self.open[-1].kept)


def page_text(html: str | None) -> str | None:
    """Visible text of one page; null stays null and a page without any gives an empty string."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    page.close_to(1)
    return page.flows[0].text()


def with_page_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column by ``text``, its visible text; other columns stay."""
    others = [c for c in pages.columns if c not in ("html", "text")]
    schema = pages.select(*(f"`{c}`" for c in others)).schema.add("text", "string")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([page_text(x.as_py()) for x in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], text], names=[*others, "text"])

    return pages.select("html", *(f"`{c}`" for c in others)).mapInArrow(render, schema)


def rendered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every stored page."""
    return with_page_text(table(spark, root, "pages"))
